"""Test named queries against hand-computed results on small datasets with ties, nulls and boundary values.

All names and addresses are synthetic.
"""

from datetime import timedelta

import pytest

from clickwalk.plans.catalog import discover_queries
from clickwalk.sources.schemas import TABLES
from tests.awkward_tables import write_table
from tests.builders import APP, DOCS, START, at, event, make_export_record, visit
from tests.comparison import assert_same_rows

QUERIES = discover_queries()
DIRECT = "direct / untagged"


def day(offset):
    return START.date() + timedelta(offset)


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a query and checks selected columns of the matching rows. Omitted tables are empty."""

    def assert_query_result(query_name, tables, columns, expected, **filters):
        for table in TABLES:
            write_table(tmp_path, table, tables.get(table, []))
        rows = QUERIES[query_name](spark, str(tmp_path)).collect()
        filtered_rows = [
            row
            for row in rows
            if all(row[column] == value for column, value in filters.items())
        ]
        assert_same_rows(
            [tuple(row[column] for column in columns.split()) for row in filtered_rows],
            expected,
        )

    return assert_query_result


# One visitor has sessions 28, 7 and 6 days before the last day. A second visitor has one session on the last day.
TRAFFIC = {
    "web_events": [
        *visit("/", "/", "/a", "/gate", "/a", "/b", "/gate", session_id=1),
        *visit("/a", "/gate", "/b", session_id=2, days=21),
        # These two views share a timestamp, so path is the tiebreaker.
        *(event(path, session_id=3, days=22) for path in ("/gate", "/a")),
        event("/b", visitor_id="w", days=28),
        event("/a", visitor_id="w", session_id=None, days=28),
        event(None, 5, visitor_id="w", days=28),
    ]
}


def test_page_leaks(expect):
    expected = [
        ("/", 1, 1, 0, 0, 0.0, 1),
        ("/a", 3, 2, 0, 0, 0.0, 3),
        ("/b", 3, 1, 1, 2, 2 / 3, 1),
        ("/gate", 3, 0, 0, 0, 0.0, 1),
    ]
    expect(
        "page_leaks",
        TRAFFIC,
        "path sessions entries bounces exits exit_rate on_to_form",
        expected,
    )


def test_top_leak_excludes_flagged_pages(expect):
    flagged_views = [event("/u/a@b", visitor_id=f"x{i}", days=28) for i in range(3)]
    columns = "sessions reached bounces flagged_paths top_leak top_leak_exits"
    tables = {"web_events": TRAFFIC["web_events"] + flagged_views}
    expect(
        "site_dashboard_build",
        tables,
        columns,
        [(7, 2, 4, 1, "/b", 2)],
        period="all",
        audience="all",
    )


def test_host_share(expect):
    views = [
        event("/", host=host, visitor_id=visitor)
        for host, visitor in [("a", "v"), ("a", "w"), ("", "v")]
    ]
    views += [
        event("/", host=None, visitor_id=None),
        event("/", host="A"),
        event("/", host="a", event_name="scroll"),
    ]
    expected = [("a", 2, 0.4, 2), ("(none)", 2, 0.4, 1), ("A", 1, 0.2, 1)]
    expect(
        "host_share", {"web_events": views}, "host pageviews share visitors", expected
    )


def test_heavy_visitors_have_at_least_one_thousandth_of_views(expect):
    views = [
        *visit(*"/" * 1990),
        *visit(*"/" * 7, session_id=2),
        *visit("/", "/", visitor_id="w"),
    ]
    tables = {"web_events": [*views, event("/", visitor_id="light")]}
    expected = [("v", 1997, 2, 1990, 0.9985), ("w", 2, 1, 2, 0.001)]
    expect(
        "heavy_visitors",
        tables,
        "visitor_id views sessions longest_session share",
        expected,
    )


def test_fresh_feed_is_amber_when_null_session_rate_is_high(expect):
    views = [event("/"), event("/", session_id=None), event("/", days=7)]
    tables = {"web_events": views, "deals": [{"deal_id": 1, "created_at": at(days=7)}]}
    expected = [("web_events", 0.5, "amber"), ("deals", None, "green")]
    expect(
        "feed_health_build", tables, "feed no_session_rate health", expected, lag_days=1
    )


def test_bridge_pages(expect):
    expected = [
        ("/a", 1, 1, 0.5, 2.0),
        ("/b", 1, 0, 0.5, 1.0),
        ("/gate", 1, 0, 0.5, 3.0),
    ]
    expect(
        "bridge_pages",
        TRAFFIC,
        "path bridged entered bridge_share mean_steps_to_end",
        expected,
    )


def test_depth_survival(expect):
    expected = [
        (1, 4, 1.0, 1),
        (2, 3, 0.75, 1),
        (3, 2, 0.5, 1),
        (4, 1, 0.25, 0),
        (5, 1, 0.25, 0),
        (6, 1, 0.25, 1),
    ]
    expect("depth_survival", TRAFFIC, "depth sessions share stopped", expected)


def test_audience_window_funnels(expect):
    expected = [
        *(("all", "all", *entry) for entry in [("homepage", 1), ("/a", 2), ("/b", 1)]),
        *(
            ("all", *entry)
            for entry in [
                ("new", "homepage", 1),
                ("new", "/b", 1),
                ("returning", "/a", 2),
            ]
        ),
        *(("28 days", audience, "/a", 2) for audience in ("all", "returning")),
        *(("7 days", audience, "/a", 1) for audience in ("all", "returning")),
        *(
            (period, audience, "/b", 1)
            for period in ("28 days", "7 days")
            for audience in ("all", "new")
        ),
    ]
    expect("audience_window_funnels", TRAFFIC, "period audience dst n", expected, c=0)


def make_lead_views(*sessions):
    records = [
        {
            "email": email,
            "session_key": session_key,
            "ts_utc": str(at(second, days)),
            "page": page,
        }
        for email, session_key, days, pages in sessions
        for second, page in enumerate(pages)
    ]
    return [record | {"line_no": line_no} for line_no, record in enumerate(records)]


# The booked lead's sessions 'a' and 'b' both start at the submission timestamp; 'c' starts after it.
LEAD_FILES = {
    "journey_pages": make_lead_views(
        ("booker", "a", 0, ["/", APP]),
        ("Booker ", "b", 0, ["/", "/gate"]),
        ("booker", "c", 1, [APP]),
        (None, None, 0, [APP, "/", "/gate"]),
        ("reader", "a", 0, [DOCS]),
    ),
    "visitor_outcomes": [
        {
            "line_no": 1,
            "email": "booker",
            "status": "Cancelled",
            "heard_about": "chatgpt",
            "submitted_at": START,
        }
    ],
}


def test_lead_sessions(expect):
    expected = [
        ("", "", f"{APP} > / > /gate", "www", "app dashboard", "lost"),
        ("booker", "a", f"/ > {APP}", "www", "chatgpt", "booked"),
        ("booker", "b", "/ > /gate", "www", "chatgpt", "booked"),
        ("booker", "c", APP, "pure app", "app dashboard", "booked"),
        ("reader", "a", DOCS, "docs, no site", "other / unlisted", "lost"),
    ]
    expect(
        "lead_sessions",
        LEAD_FILES,
        "email session_key route inclusion origin outcome",
        expected,
    )


def test_conversion_steps(expect):
    site = [
        ("booked", 2, 0.5, True),
        ("booked", 6, 0.5, False),
        ("exit", 1, 0.5, True),
        ("exit", 3, 0.5, False),
    ]
    leads = [("app", 1, 1.0, True), ("booked", 2, 1.0, True), ("exit", 2, 1.0, True)]
    expected = [("site", *row) for row in site] + [("leads", *row) for row in leads]
    expect(
        "conversion_steps",
        TRAFFIC | LEAD_FILES,
        "funnel outcome step share is_modal",
        expected,
    )


def test_gate_profile(expect):
    expected = [("all", 0, 2, 1, 1, 1 / 3, 1.0), ("www", 0, 2, 1, 1, 0.5, 1.0)]
    columns = "scope entries arrivals ends_booked ends_lost booked_share booked_to_lost"
    expect("gate_profile", LEAD_FILES, columns, expected)


def test_edge_fate_mix(expect):
    expected = [("/", "/gate", 2, 1, 0.5), ("/", APP, 1, 1, 1.0), (APP, "/", 1, 0, 0.0)]
    expect(
        "edge_fate_mix",
        LEAD_FILES,
        "src dst sessions booked_sessions booked_share",
        expected,
    )


def test_app_usage_mix(expect):
    expected = [
        ("pure app", 0.2, 1, 0),
        ("never app", 0.4, 0, 1),
        ("returns from app", 0.2, 1, 1),
        ("enters and stays", 0.2, 0, 0),
    ]
    expect("app_usage_mix", LEAD_FILES, "mix share start_in_app end_on_gate", expected)


def test_groups_pages_under_eight_views_except_form(expect):
    tables = {
        "journey_pages": make_lead_views(
            (None, "a", 0, ["/eight"] * 8 + ["/seven"] * 7 + ["/one", "/gate"])
        )
    }
    rare_label = "(other site pages)"
    expected = [
        ("__START__", "/eight", 1, 1),
        ("/eight", "/eight", 7, 1),
        ("/eight", rare_label, 1, 1),
        (rare_label, rare_label, 7, 2),
        (rare_label, "/gate", 1, 1),
        ("/gate", "__LOST__", 1, 1),
    ]
    expect("fold_rare_pages", tables, "src dst n merged_edges", expected, scope="all")


def test_absorbing_state_depends_on_lens_for_session_ending_in_app(expect):
    # The app has 2 observed views and a pseudocount of 2 across the 3 site sessions. The base rates are 2/3 and 1/3.
    fate_rows = [("/", 1 / 4), ("__BOOKED__", (1 + 4 / 3) / 4), ("__LOST__", 2 / 3 / 4)]
    event_rows = [
        ("/", 1 / 4),
        ("__APP__", 1 / 4),
        ("__BOOKED__", 2 / 3 / 4),
        ("__EXIT__", 4 / 3 / 4),
    ]
    expected = [("fate", *row) for row in fate_rows] + [
        ("event", *row) for row in event_rows
    ]
    expect(
        "lens_transitions",
        LEAD_FILES,
        "lens dst probability",
        expected,
        scope="www",
        src=APP,
    )


def test_lead_page_gravity(expect):
    # With base rate p: 5 home = 2 form + app + 2p, 4 form = 1 + 2p, and 4 app = home + 2p (+ 1 for the "fate" lens).
    fate_rows = [("/", 37 / 57), ("/gate", 7 / 12), (APP, 85 / 114)]
    event_rows = [("/", 20 / 57), ("/gate", 5 / 12), (APP, 29 / 114)]
    expected = [("fate", *row) for row in fate_rows] + [
        ("event", *row) for row in event_rows
    ]
    expect("lead_page_gravity", LEAD_FILES, "lens page gravity", expected, scope="www")


def test_channel_gravity(expect):
    expected = [
        ("chatgpt", "/", 0.5, 0.5),
        ("chatgpt", "/gate", 0.5, 2 / 3),
        ("chatgpt", APP, 0.5, 1 / 3),
    ]
    expected += [("other / unlisted", page, 0.0, 0.0) for page in ("/", "/gate", APP)]
    expect("channel_gravity", LEAD_FILES, "channel page base_rate gravity", expected)


def test_last_session_attribution_breaks_ties_by_highest_session_key(expect):
    # One of five sessions converts: 5 home = 2 form + app + 0.4, 5 app = home + 0.4, and 4 form = 1.4.
    expected = [
        ("/", 3, 59 / 240),
        ("/gate", 2, 0.35),
        (APP, 3, 31 / 240),
        (DOCS, 1, 0.4 / 3),
    ]
    expect("last_session_gravity", LEAD_FILES, "page visits gravity", expected)


# Single-page sessions, half of them from the booked lead. '/rare' is one view below the ranking threshold.
RANKED = LEAD_FILES | {
    "journey_pages": make_lead_views(
        *(
            ("booker" if i < booked_count else None, f"{page}{i}", 0, [page])
            for page, booked_count, views in [
                ("/small", 7, 8),
                ("/large", 24, 30),
                ("/cold", 0, 17),
                ("/rare", 0, 7),
            ]
            for i in range(views)
        )
    )
}


def test_stronger_smoothing_favors_page_with_more_views(expect):
    expected = [
        (0, 7 / 8, 1, 0),
        (2, 8 / 10, 1, 0),
        (10, 12 / 18, 2, 1),
        (20, 17 / 28, 2, 1),
    ]
    columns = "kappa gravity place place_shift"
    expect(
        "kappa_sensitivity",
        RANKED,
        columns,
        expected,
        scope="all",
        lens="fate",
        page="/small",
    )


def test_lens_disagreement_when_all_pages_tie_under_one_lens(expect):
    expected = [("/small", 1, 3, 2), ("/large", 2, 2, 0), ("/cold", 3, 1, -2)]
    expect(
        "lens_disagreement",
        RANKED,
        "page fate_place event_place places_apart",
        expected,
        scope="all",
    )


def lead(lead_id, days=0, seconds=60, **columns):
    return {"lead_id": lead_id, "submitted_at": at(seconds, days)} | columns


ADS = {
    "web_events": [
        *visit("/", "/gate", click_id="c", campaign_id="1"),
        event("/", visitor_id="w", click_id="c", campaign_id="", days=1),
        event("/gate", visitor_id="shared link", campaign_id="1"),
    ],
    "campaign_history": [
        {"campaign_id": 1, "campaign_name": name, "updated_at": START}
        for name in ("A", "B", None)
    ],
    "campaign_stats": [
        {
            "campaign_id": 1,
            "stat_date": day(0),
            "cost_micros": 2_000_000,
            "ad_clicks": 3,
        },
        {"campaign_id": 1, "stat_date": day(1), "cost_micros": 500_000},
        {
            "campaign_id": 1,
            "stat_date": day(-1),
            "cost_micros": 9_000_000,
            "ad_clicks": 5,
        },
    ],
    "leads": [
        lead(1, visitor_id="v", booked=True),
        lead(2, visitor_id="v"),
        lead(3, seconds=-1, visitor_id="v"),
    ],
}


def test_ads_full_funnel(expect):
    expected = [
        ("B", 3, 1, 1, 2, 1, 3.0),
        ("google ads (untagged)", 0, 1, 0, 0, 0, None),
    ]
    expect(
        "ads_full_funnel",
        ADS,
        "label spend sessions reached routed booked cost_per_booking",
        expected,
    )


def test_ads_report_includes_spend_staleness_and_unbooked_spend(expect):
    costs = [(1, 2_000_000), (2, 7_000_000)]
    stats = [
        {"campaign_id": campaign, "stat_date": day(0), "cost_micros": cost}
        for campaign, cost in costs
    ]
    columns = "last_day spend_through stale_days spend unbooked_spend cost_per_booking"
    expect(
        "ads_funnel_build",
        ADS | {"campaign_stats": stats},
        columns,
        [(day(1), day(0), 1, 9, 7, 9.0)],
    )


def test_click_session_reconciliation(expect):
    expected = [
        (day(-7), "1", 5, 0, None),
        (day(0), "1", 3, 1, 3.0),
        (day(0), "(untagged)", 0, 1, 0.0),
    ]
    expect(
        "click_session_reconciliation",
        ADS,
        "week_start campaign ad_clicks sessions ratio",
        expected,
    )


# Lead 2 is submitted in the last second of a week, and lead 3 in the first second of the next week.
LEADS = {
    "leads": [
        lead(
            1,
            routing_team="enterprise",
            booked=True,
            calendar_shown=True,
            heard_about="chatgpt",
            visitor_id="v",
        ),
        lead(
            2,
            27,
            43_199,
            company_match=True,
            calendar_shown=True,
            heard_about="blog",
            visitor_id="v",
        ),
        lead(
            3,
            27,
            43_200,
            routing_team="growth",
            crm_tier="enterprise",
            booked=True,
            canceled=True,
            utm_source="x",
        ),
    ]
}


def test_weekly_leads(expect):
    expected = [
        (day(0), 1, 1, 1.0, 0.0),
        (day(21), 0, 1, 0.0, 1.0),
        (day(28), 1, 0, None, None),
    ]
    expect(
        "weekly_leads",
        LEADS,
        "week_start booked icp icp_booked_rate abandon_rate",
        expected,
    )


def test_lead_top_values(expect):
    expected = [("heard_about", "blog", 0.5, 1), ("heard_about", "chatgpt", 0.5, 2)]
    expected += [
        ("routing_team", team, 1 / 3, n)
        for n, team in enumerate(["enterprise", "growth", "unknown"], 1)
    ]
    expect("lead_top_values", LEADS, "dimension label share place", expected)


def test_lead_booking_rates(expect):
    expected = [("all", 3, 2, 1, 1, 2 / 3, 1 / 3), ("icp", 2, 1, 0, 1, 0.5, 0.5)]
    expect(
        "lead_booking_rates",
        LEADS,
        "segment routed booked canceled kept booked_rate kept_rate",
        expected,
    )


def test_journey_coverage_excludes_leads_before_tracking_start(expect):
    tables = TRAFFIC | {"leads": [*LEADS["leads"], lead(4, days=-1)]}
    expect(
        "journey_coverage",
        tables,
        "journeys_since journey_eligible journey_ok coverage",
        [(day(0), 3, 2, 2 / 3)],
    )


def test_landing_pages(expect):
    expect(
        "landing_pages",
        TRAFFIC | LEADS,
        "landing_path n booked place",
        [("/", 1, 1, 1), ("/a", 1, 0, 2)],
    )


def test_tile_sources_report_delta_and_share_per_source(expect):
    answers = [
        (0, "chatgpt"),
        (7, "chatgpt"),
        (8, "chatgpt"),
        (9, "chatgpt"),
        (9, "google_search"),
    ]
    tables = TRAFFIC | {
        "leads": [
            lead(n, days, heard_about=answer)
            for n, (days, answer) in enumerate(answers)
        ]
    }
    expected = [
        ("chatgpt", 2, 0.75),
        ("google", 1, 0.25),
        ("recommendation", 0, 0.0),
        ("other / unlisted", 0, 0.0),
    ]
    expect(
        "tile_sources_build",
        tables,
        "source delta share",
        expected,
        metric="leads",
        week_start=day(7),
    )


# Two landing pages each have one ICP lead from search. Only the first page has Search Console data.
SEARCH = {
    "web_events": [
        event(path, visitor_id=path, event_source="google") for path in ("/a", "/b")
    ],
    "leads": [
        lead(lead_id, visitor_id=path, company_match=True)
        for lead_id, path in enumerate(["/a", "/b"])
    ],
    "search_clicks": [
        {"query": query, "landing_path": path, "clicks": n, "click_date": day(0)}
        for query, path, n in [
            (" X", "/de/a/", 1),
            ("w", "/a", 1),
            (None, "/a", 2),
            ("z", "/a", -5),
            ("y", None, 9),
        ]
    ],
}


def test_allocates_page_leads_across_queries_and_ranks_ties_equally(expect):
    expected = [
        ("(unknown)", 2, 1, 1.5, 1),
        ("w", 1, 1, 0.25, 2),
        ("x", 1, 1, 0.25, 2),
        ("z", 0, 0, 0.0, 4),
    ]
    expect("search_query_demand", SEARCH, "query clicks pages icp place", expected)


def test_top_query_excludes_unknown_queries(expect):
    expected = [("/a", 4, 2, 2, "w", 1), ("/b", 0, 0, 0, None, 1)]
    expect(
        "organic_demand_build",
        SEARCH,
        "landing_path clicks unknown_clicks queries top_query place",
        expected,
    )


def test_journey_shape(expect):
    columns = (
        "n median_pages p75_pages median_sessions multi_session_share same_day_share"
    )
    expect("journey_shape", TRAFFIC | LEADS, columns, [(2, 9.5, 10.75, 2.0, 0.5, 0.5)])


def test_attribution_gap(expect):
    expected = [
        (DIRECT, 3, 0, 0.0, None),
        ("chatgpt", 0, 1, 1 / 3, 1.0),
        ("other / unlisted", 0, 2, 2 / 3, 0.5),
    ]
    tables = TRAFFIC | {"leads": [*LEADS["leads"], lead(4, days=29)]}
    expect(
        "attribution_gap",
        tables,
        "channel observed reported reported_share booking_rate",
        expected,
    )


def test_first_and_last_touch_break_start_time_ties_by_session_id(expect):
    sources = {1: "google", 2: "linkedin", 3: "linkedin", 4: "chatgpt"}
    events = [
        event("/careers", session_id=session, event_source=source)
        for session, source in sources.items()
    ]
    tables = {
        "web_events": [*events, event("/", 1, session_id=5)],
        "leads": [
            lead(1, seconds=0, visitor_id="v", booked=True),
            lead(2, company_match=True),
        ],
    }
    credits = [
        ("first", "google organic", 1.0),
        ("last", "chatgpt", 1.0),
        ("even", "linkedin", 0.5),
    ]
    credits += [("even", "google organic", 0.25), ("even", "chatgpt", 0.25)]
    expected = [
        (rule, channel, credit, 0.0, credit) for rule, channel, credit in credits
    ]
    expected += [
        (rule, "(no journey)", 1.0, 1.0, 0.0) for rule in ("first", "last", "even")
    ]
    expect(
        "lead_channel_attribution", tables, "rule observed routed icp booked", expected
    )


def call(call_id, deal_id, **analysis):
    return {
        "call_id": call_id,
        "deal_id": deal_id,
        "held_at": START,
        "analysis": analysis or None,
    }


SALES = LEADS | {
    "deals": [
        {
            "deal_id": 1,
            "lead_id": 1,
            "created_at": at(60),
            "deal_segment": "mid",
            "deal_stage": "won",
        },
        {
            "deal_id": 2,
            "lead_id": 1,
            "created_at": at(61),
            "deal_stage": "lost",
            "amount_cents": 0,
        },
        {
            "deal_id": 3,
            "lead_id": 1,
            "created_at": at(59),
            "deal_segment": "mid",
            "deal_stage": "discovery",
        },
        {"deal_id": 4, "lead_id": 3, "created_at": at(days=40), "deal_segment": "mid"},
        {"deal_id": 5, "created_at": START},
    ],
    "sales_calls": [
        call(1, 1, objections=["Price ", "price", None, ""], judged_stage="won"),
        call(2, 1, objections=["legal"], judged_stage="proposal"),
        call(3, 3, judged_stage="discovery"),
        call(4, 2, competitors=["rival"], judged_stage="won"),
        call(5, 1),
    ],
}


def test_deals_by_segment(expect):
    expected = [("all", "mid", 1, 1, 0.5, 0), ("all", "(no segment)", 1, 1, 0.5, 1)]
    expect(
        "deals_by_segment",
        SALES,
        "cohort segment deals contacts share with_amount",
        expected,
    )


def test_meeting_deal_movement(expect):
    expected = [(day(0), 1, 1, 1, 2, 1, 1), (day(28), 1, 0, 1, 1, 0, 0)]
    expect(
        "meeting_deal_movement",
        SALES,
        "week_start meetings kept with_deal deals won lost",
        expected,
    )


def test_sales_call_trends(expect):
    expected = [
        ("mid", "legal", 1, 1 / 3, 1),
        ("mid", "price", 1, 1 / 3, 2),
        ("(no segment)", "rival", 1, 1.0, 1),
    ]
    expect("sales_call_trends", SALES, "segment label calls share place", expected)


def test_call_stage_gap(expect):
    expected = [("mid", 2, 1, 1, 0, 0), ("(no segment)", 1, 0, 0, 0, 1)]
    expect(
        "call_stage_gap",
        SALES,
        "segment deals agreeing overstated understated other",
        expected,
    )


ENGAGED = {
    "employees": 251,
    "seconds_on_site": 60,
    "page_count": 3,
    "visited_at": START,
}
EXPORTS = {
    "visitor_exports": [
        make_export_record(
            "/blog/a", "/pricing", "/thanks", company_domain="firm.example", **ENGAGED
        ),
        make_export_record("/blog/b", company_domain=" FIRM.example", **ENGAGED),
        make_export_record(
            "/gate", company_domain="small.example", **ENGAGED | {"employees": 250}
        ),
        make_export_record(**ENGAGED),
    ]
}


def test_weekly_kpis(expect):
    charge = {
        "charge_id": 1,
        "account_id": 1,
        "ts": START,
        "amount_cents": 100,
        "status": "succeeded",
    }
    charges = [
        charge,
        charge,
        charge | {"charge_id": 2, "account_id": None},
        charge | {"charge_id": 3, "status": "x"},
    ]
    tables = (
        TRAFFIC
        | LEADS
        | EXPORTS
        | {"charges": charges, "signups": [{"account_id": 1, "created_at": START}]}
    )
    series = {
        "sessions": [1, 0, 0, 2, 1],
        "form_reach": [1, 0, 0, 1],
        "leads": [1, 0, 0, 1, 1],
        "icp_leads": [1, 0, 0, 1],
        "charge_cents": [200],
        **{
            metric: [1]
            for metric in (
                "icp_bookings",
                "signups",
                "icp_accounts",
                "new_paying_accounts",
            )
        },
    }
    expected = [
        (metric, day(7 * week), n)
        for metric, values in series.items()
        for week, n in enumerate(values)
    ]
    expect("weekly_kpis", tables, "metric week_start n", expected)


def test_source_week_over_week_excludes_partial_week(expect):
    expected = [
        (day(0), 1, None, None),
        (day(7), 0, 1, -1.0),
        (day(14), 0, 0, None),
        (day(21), 2, 0, None),
    ]
    columns = "week_start sessions previous_sessions sessions_change"
    expect("source_week_over_week", TRAFFIC, columns, expected, origin=DIRECT)


def test_assistant_sessions_use_first_touch_attribution(expect):
    events = [
        *(
            event("/", session_id=1),
            event("/gate", session_id=1, event_source="AskWex.example"),
        ),
        *(event("/", session_id=2), event("/", 1, session_id=2, event_source="askwex")),
        event("/", session_id=3, traffic_source="chatgpt.com"),
        event("/", session_id=4, traffic_source="chatgpt.com", click_id="c"),
    ]
    expected = [("askwex", 1, 1), ("chatgpt", 1, 0)]
    expect(
        "assistant_sessions",
        {"web_events": events},
        "assistant sessions reached",
        expected,
    )


def test_stage_weekly_rates_use_per_stage_windows(expect):
    actions = [
        ("demo_start", 18),
        ("demo_start", 19),
        ("signup_click", 14),
        ("signup_click", 15),
    ]
    tables = {
        "web_events": TRAFFIC["web_events"]
        + [event(None, days=days, event_name=name) for name, days in actions],
        "leads": [*LEADS["leads"], lead(4, days=1), lead(5, days=2)],
    }
    expected = [
        ("sessions", 3, 2.1),
        ("demo starts", 1, 0.7),
        ("signup clicks", 1, 0.5),
        ("submissions", 3, 21 / 27),
    ]
    expected += [("meetings booked", 1, 7 / 27), ("meetings kept", 0, 0.0)]
    expect("stage_weekly_rates", tables, "stage n per_week", expected)


def test_cohort_rates(expect):
    expected = [("all traffic", 4, 2, 1.0), ("identified", 3, 2, 4 / 3)]
    expected += [("lead site sessions", 3, 1, 2 / 3), ("lead all sessions", 5, 1, 0.4)]
    expect(
        "cohort_rates",
        TRAFFIC | EXPORTS | LEAD_FILES,
        "cohort sessions converted multiple",
        expected,
    )


def test_cohort_content_mix(expect):
    enterprise = [("blog", 2, 2), ("pricing", 1, 0), ("other", 1, 0)]
    submitters = [("homepage", 2, 1), ("form", 3, 0), ("other", 4, 1)]
    expected = [("enterprise visitors", *row) for row in enterprise] + [
        ("submitters", *row) for row in submitters
    ]
    expect(
        "cohort_content_mix",
        TRAFFIC | EXPORTS | LEADS,
        "cohort content views landings",
        expected,
    )


def test_capture_rates(expect):
    expected = [("no_session_id", 3, 1), ("lead_utm", 1, 1), ("lead_visitor_id", 1, 0)]
    expect(
        "capture_rates",
        TRAFFIC | LEADS,
        "measure total n",
        expected,
        week_start=day(28),
    )


def test_flags_anomalies_only_above_double_or_below_half_baseline(expect):
    # Four weekdays each have 1, 3, 5 and 90 signups over the first four weeks, giving a baseline of 4 in week five.
    counts = {
        7 * week + weekday: n
        for week, n in enumerate([1, 3, 5, 90])
        for weekday in range(4)
    }
    counts |= {28: 8, 29: 9, 30: 2, 31: 1}
    signups = [
        {"created_at": at(days=days)} for days, n in counts.items() for _ in range(n)
    ]
    expected = [
        (day(28), "normal"),
        (day(29), "high"),
        (day(30), "normal"),
        (day(31), "low"),
    ]
    expect(
        "metric_anomalies",
        {"signups": signups},
        "metric_date verdict",
        expected,
        baseline=4,
    )


def test_label_privacy_scan(expect):
    entity_pages = [
        f"dashboard.example.com/items/item_{suffix}" for suffix in ("9f", "9f/edit")
    ]
    tables = {
        "web_events": visit("/u/a@b", "/es/u/a@b/", "/u/a%40b", "/u/@b", None),
        "journey_pages": make_lead_views(("a", "a", 0, entity_pages)),
    }
    expected = [("site", "email", 3, 2, 3), ("site", "entity id", 3, 0, 0)]
    expected += [("leads", "email", 2, 0, 0), ("leads", "entity id", 2, 1, 1)]
    expect("label_privacy_scan", tables, "feed finding scanned flagged views", expected)


def test_dwell_quantiles_exclude_last_view_and_cap_outliers(expect):
    # Dwell times are 0, 10, 10 and 1,801 seconds.
    tables = {
        "web_events": [
            *(event("/", second) for second in (0, 0, 10, 20, 1821)),
            event(None, 5),
        ]
    }
    expected = [(page, 4, 455.0, 10, 10, 1800) for page in ("homepage", "(all)")]
    expect(
        "approx_dwell_quantiles",
        tables,
        "page views mean_s p50_s p75_s p95_s",
        expected,
    )
