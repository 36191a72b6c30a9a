"""Edge case tests for the lead, account and trend reports, using hand-computed expected values."""

from datetime import date

from clickwalk.functions.dates import date_literal
from clickwalk.reports import exports, lead_journeys, quality, trends
from clickwalk.sources.literals import create_local_df
from tests.builders import SITE, at, event, make_export_record, rows, table


def lead(lead_id, seconds, visitor_id="v"):
    return {"lead_id": lead_id, "visitor_id": visitor_id, "submitted_at": at(seconds)}


def test_each_lead_journey_ends_at_its_own_submission(spark):
    events = [
        event("/careers", 0),
        event("/gate", 10),
        event("/es/pricing", 10, session_id=2),
        event("/", 11),
    ]
    leads = [
        lead(1, -1),
        lead(2, 9),
        lead(3, 10),
        lead(4, 43_200),
        lead(5, 99, visitor_id=""),
    ]
    events_df = table(spark, "web_events", [*events, event("/", visitor_id="")])
    journeys_df = lead_journeys.lead_journeys(
        table(spark, "leads", leads), events_df, SITE
    )
    assert rows(
        journeys_df, "lead_id", "session_id", "pageviews", "sessions", "landing_path"
    ) == [
        (2, 1, 1, 1, "/careers"),
        (3, 2, 3, 2, "/pricing"),
        (4, 1, 4, 2, "/careers"),
    ]
    assert journeys_df.where("lead_id = 4").first().days_considering == 0.5


def test_page_leads_are_attributed_to_queries_by_click_share(spark):
    demand = [("/a", 10, 5, 0), ("/b", 2, 2, 2), ("/unclicked", 1, 1, 0)]
    pages_df = create_local_df(
        spark, demand, "landing_path string, routed int, icp int, icp_booked int"
    )
    clicks = [
        ("Cheap ", "/a", 2),
        ("cheap", "/es/a/", 1),
        ("best", "/a", 1),
        ("best", "/b", 7),
        ("idle", "/c", 5),
    ]
    clicks += [
        (None, "/a", 1),
        ("none", "/a", None),
        ("none", "/b", -3),
        ("lost", None, 9),
    ]
    clicks_df = create_local_df(
        spark, clicks, "query string, landing_path string, clicks int"
    )
    queries_df = lead_journeys.search_query_demand(
        pages_df, lead_journeys.aggregate_clicks_by_query(clicks_df, SITE)
    )
    assert rows(queries_df, "place", "query", "clicks", "icp") == [
        (1, "best", 8, 3.0),
        (1, "cheap", 3, 3.0),
        (3, "(unknown)", 1, 2.0),
        (4, "idle", 5, 0.0),
        (4, "none", 0, 0.0),
    ]


def test_confirmation_is_unmatched_only_without_a_lead_within_30_minutes(spark):
    offsets = {
        "before": -1800,
        "after": 1800,
        "too early": -1800.000001,
        "too late": 1800.000001,
    }
    events_df = table(
        spark,
        "web_events",
        [event("/thanks", visitor_id=visitor) for visitor in offsets],
    )
    leads_df = table(
        spark,
        "leads",
        [lead(0, seconds, visitor) for visitor, seconds in offsets.items()],
    )
    assert rows(
        quality.submission_reconciliation(events_df, leads_df, SITE),
        "confirmed",
        "leaked",
    ) == [(4, 2)]


def test_export_at_row_cap_reports_missing_days(spark):
    records = [
        make_export_record(
            export_file="Visitors Export 2025-03-01.csv", visited_at=at(days=day)
        )
        for day in (0, 4)
    ]
    date_ranges_df = exports.compute_file_date_ranges(
        table(spark, "visitor_exports", records), row_cap=2
    )
    assert rows(date_ranges_df, "hit_cap", "span_days", "days_lost") == [(True, 5, 2)]


def test_only_weeks_covered_from_monday_to_sunday_are_complete(spark):
    def collect_complete_weeks(first_day, last_day):
        events_df = table(
            spark, "web_events", [event("/", days=first_day), event("/", days=last_day)]
        )
        return rows(trends.get_complete_weeks(events_df))

    assert (
        collect_complete_weeks(0, 6)
        == collect_complete_weeks(-6, 12)
        == [(date(2025, 3, 3),)]
    )
    assert collect_complete_weeks(1, 12) == []


def test_monthly_index_ends_at_latest_event_and_is_empty_without_events(spark):
    def collect_months(events):
        empty_tables = table(spark, "signups", []), table(spark, "leads", [])
        return rows(
            trends.compute_monthly_ratio_index(
                table(spark, "web_events", events), *empty_tables, SITE
            ),
            "month_start",
        )

    assert collect_months([event("/")])[::11] == [
        (date(2024, 4, 1),),
        (date(2025, 3, 1),),
    ]
    assert collect_months([]) == []


def test_streaks_count_weeks_of_growth_and_decline_across_gaps(spark):
    seconds_by_day = {0: 60, 7: 120, 14: 180, 21: 180, 28: 60, 49: 30}
    usage = [
        {"account_id": 1, "usage_date": at(days=day).date(), "used_seconds": n}
        for day, n in seconds_by_day.items()
    ]
    weekly_df = trends.usage_cohorts(
        table(spark, "product_usage", usage), table(spark, "signups", [])
    )
    assert [streak for _, streak in rows(weekly_df, "week_start", "streak")] == [
        0,
        1,
        2,
        0,
        -1,
        -2,
        0,
        1,
    ]


def test_feed_health_reflects_lag_and_empty_feed_is_red(spark):
    feeds = {
        "leads": table(
            spark, "leads", [{"submitted_at": at(days=day)} for day in (-4, -1)]
        ),
        "signups": table(spark, "signups", [{"created_at": at(days=-2)}]),
        "charges": table(spark, "charges", [{"ts": at(days=-8)}]),
        "deals": table(spark, "deals", []),
    }
    assert rows(
        quality.source_freshness(feeds, date_literal(at().date())),
        "feed",
        "missing_days",
        "health",
    ) == [
        ("charges", 0, "red"),
        ("deals", None, "red"),
        ("leads", 2, "green"),
        ("signups", 0, "amber"),
    ]
