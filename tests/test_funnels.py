"""Test the five funnels on hand-computed single sessions. Small differences in their rules affect the counts."""

import pytest

from clickwalk.errors import ConservationError
from clickwalk.jobs.sections import FunnelChart
from clickwalk.operators import pageviews
from clickwalk.operators.funnel import compute_column_balance
from clickwalk.reports import exports, lead_records, lead_sessions, paid, traffic
from tests.builders import (
    APP,
    DOCS,
    SITE,
    at,
    event,
    make_export_record,
    make_lead_pages,
    rows,
    table,
    visit,
)

SEVEN_PAGES = [f"/p{number}" for number in range(1, 8)]


def line(funnel_df):
    """Validate a single-session funnel and format it as "origin > nodes > outcome", appending "..." if truncated."""
    transitions = sorted(funnel_df.collect(), key=lambda row: row.c)
    assert [(row.c, row.n) for row in transitions] == [
        (c, 1) for c in range(len(transitions))
    ]
    assert [row.kind for row in transitions] == ["flow"] * (len(transitions) - 1) + [
        "end"
    ]
    assert [row.src for row in transitions[1:]] == [row.dst for row in transitions[:-1]]
    return " > ".join([transitions[0].src, *(row.dst for row in transitions)]) + (
        "..." if transitions[-1].truncated else ""
    )


def site_funnel(spark, events):
    return traffic.site_funnel(
        pageviews.build_site_walk(table(spark, "web_events", events), SITE), SITE
    )


def make_paid_inputs(spark, events, history=()):
    events = table(spark, "web_events", events)
    campaigns = paid.current_campaigns(table(spark, "campaign_history", history), SITE)
    return pageviews.get_site_views(events, SITE), paid.paid_sessions(
        events, campaigns, SITE
    )


def make_lead_walk(spark, *sessions):
    outcomes = table(
        spark,
        "visitor_outcomes",
        [{"line_no": 1, "email": "booker", "status": "Cancelled"}],
    )
    views = lead_records.clean_lead_views(make_lead_pages(spark, *sessions), SITE)
    return lead_sessions.build_lead_walk(
        views, lead_records.get_latest_outcomes(outcomes), SITE
    )


@pytest.mark.parametrize(
    ("events", "expected"),
    [
        (
            visit("/es/", "/", "/pricing/", "/careers", "/pricing", "/gate"),
            "homepage > /pricing > /gate > booked",
        ),
        (visit("/gate", "/thanks"), "/gate > /thanks > exit"),
        (
            visit("/a", "/b", "/a", "/b", "/a", "/b", "/gate"),
            "/a > /b > /a > /b > /a > /b > booked...",
        ),
        ([event("/b"), event("/a"), event("/b"), event(None, 1)], "/a > /b > exit"),
    ],
)
def test_site_funnel(spark, events, expected):
    assert line(site_funnel(spark, events)) == f"direct / untagged > {expected}"


def test_origin_comes_from_earliest_event_of_any_type(spark):
    events = [
        event("/", 1, click_id="late"),
        event(
            None,
            0,
            event_name="session_start",
            event_source="",
            traffic_source="LinkedIn",
        ),
        event(None, 0, event_name="scroll", event_source="forum"),
        event("/", -1, host="docs.example.com", event_source="google"),
    ]
    assert line(site_funnel(spark, events)) == "linkedin > homepage > exit"


def test_dwell_time_floors_timestamps_and_skips_excluded_pages(spark):
    events = [
        event("/a", 0.9),
        event("/b", 1.1),
        event("/careers", 5),
        event("/c", 4000),
    ]
    views = traffic.sequence_views(
        pageviews.get_site_views(table(spark, "web_events", events), SITE), SITE
    )
    assert rows(views, "view_no", "next_path", "dwell_s") == [
        (1, "/b", 1),
        (2, "/c", 1800),
        (3, None, 0),
    ]


@pytest.mark.parametrize(
    ("events", "expected"),
    [
        (visit("/", "/gate", "/thanks", "/pricing"), "homepage > /gate > booked"),
        (visit("/", "/gate"), "homepage > /gate > exit"),
        ([event("/", 1), event("/gate", 2), event("/thanks", 2)], "homepage > booked"),
        (visit(*SEVEN_PAGES, "/thanks"), " > ".join(SEVEN_PAGES[:6]) + " > booked..."),
    ],
)
def test_paid_form_funnel(spark, events, expected):
    transitions = paid.count_paid_transitions(
        *make_paid_inputs(spark, [view | {"medium": "CPC"} for view in events]), SITE
    )
    assert (
        line(paid.paid_funnel(transitions, SITE, form_only=True))
        == f"other paid > {expected}"
    )


def test_paid_session_landing_on_confirmation_counts_in_outcomes_but_not_funnel(spark):
    inputs = make_paid_inputs(spark, visit("/thanks", "/", click_id="c"))
    conversions = paid.compute_paid_conversions(*inputs, SITE)
    assert paid.count_paid_transitions(*inputs, SITE).isEmpty()
    assert rows(
        paid.count_form_sessions(conversions), "form_touched", "confirmation_only"
    ) == [(0, 1)]
    assert rows(paid.campaign_outcomes(conversions)) == [
        ("google ads (untagged)", 1, 1, 1, 1)
    ]


def test_campaign_id_alone_is_not_paid_and_ids_compare_as_strings(spark):
    events = [
        event("/", session_id=2, campaign_id="9"),
        event("/", campaign_id="10", click_id="c"),
    ]
    _, sessions = make_paid_inputs(spark, [*events, event("/", 1, campaign_id="9")])
    assert rows(sessions) == [("v", 1, "campaign 9", "campaign 9")]


def test_spend_is_summed_per_label_before_truncating_to_whole_units(spark):
    names = [
        (1, "old", -9),
        (1, "Acct | Brand | 5 Jan 2024", 0),
        (2, "Acct | Brand | May 2024", 0),
    ]
    history = [
        {"campaign_id": id_, "campaign_name": name, "updated_at": at(days=day)}
        for id_, name, day in names
    ]
    campaign_days = [(1, 0), (2, 0), (2, 1)]
    stats = [
        {"campaign_id": id_, "stat_date": at(days=day).date(), "cost_micros": 1_250_000}
        for id_, day in campaign_days
    ]
    events = table(spark, "web_events", visit("/", click_id="c"))
    coverage = paid.summarize_paid_coverage(
        paid.filter_paid_page_views(
            events, paid.extract_paid_signals(events, SITE), SITE
        )
    )
    campaigns = paid.current_campaigns(table(spark, "campaign_history", history), SITE)
    assert rows(
        paid.campaign_spend(table(spark, "campaign_stats", stats), campaigns, coverage)
    ) == [("Brand", 3, 0)]


@pytest.mark.parametrize(
    ("email", "pages", "expected"),
    [
        (
            "booker",
            [APP, "/", APP, "/", "/gate"],
            "app dashboard > homepage > homepage > /gate > booked",
        ),
        (
            "booker",
            ["/", "/", "/gate", APP],
            "other / unlisted > homepage > /gate > app",
        ),
        ("stranger", [DOCS, "/gate"], f"other / unlisted > {DOCS} > /gate > exit"),
    ],
)
def test_lead_funnel(spark, email, pages, expected):
    assert (
        line(
            lead_sessions.build_lead_funnel(make_lead_walk(spark, (email, pages)), SITE)
        )
        == expected
    )


def test_lead_totals_count_consecutive_mid_session_app_views_once(spark):
    mixed_pages = [APP, "/", APP, f"{APP}/more", "/", APP]
    walk = make_lead_walk(
        spark,
        ("booker", mixed_pages),
        ("booker", [APP]),
        ("stranger", [DOCS, APP, DOCS]),
    )
    totals = lead_sessions.compute_lead_totals(walk, SITE).first()
    assert (
        totals.included,
        totals.pure_app,
        totals.docs_no_site,
        totals.app_hops_elided,
    ) == (1, 1, 1, 1)
    assert (totals.visitors, totals.visitors_booked, totals.pageviews) == (2, 1, 10)


@pytest.mark.parametrize(
    ("paths", "expected"),
    [
        (["/thanks", "/"], "booked"),
        (["/es/", "/es", "/careers", "/gate"], "/es > /careers > /gate > booked"),
        ([*SEVEN_PAGES, "/thanks"], " > ".join(SEVEN_PAGES[:6]) + " > booked"),
        (SEVEN_PAGES, " > ".join(SEVEN_PAGES[:6]) + " > exit..."),
    ],
)
def test_export_funnel(spark, paths, expected):
    visits = exports.deduplicate_visits(
        table(spark, "visitor_exports", [make_export_record(*paths)] * 2)
    )
    assert (
        line(exports.build_export_funnel(exports.with_steps(visits, SITE), SITE))
        == f"untagged / direct > {expected}"
    )


def test_conservation_check_detects_dropped_session(spark):
    unbalanced_df = site_funnel(spark, visit("/", "/a", "/b")).where("c != 2")
    assert rows(
        compute_column_balance(unbalanced_df, spark.range(1), SITE.max_steps).where(
            "NOT balanced"
        ),
        "c",
    ) == [(2,), (3,)]
    with pytest.raises(
        ConservationError, match="'site', column 2: 1 sessions in, 0 out"
    ):
        FunnelChart.of(unbalanced_df, SITE.max_steps).check("site", 1)
