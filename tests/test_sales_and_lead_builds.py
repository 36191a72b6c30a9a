"""Tests for the sales report, lead routes and lead files against hand-computed values. All emails are fictitious."""

from datetime import date

import pytest

from clickwalk.jobs.lead_files import build_lead_files
from clickwalk.jobs.lead_journey import ingest_lead_files
from clickwalk.jobs.lead_routes import build_lead_routes
from clickwalk.jobs.output import Output
from clickwalk.jobs.sales_report import build_sales_report
from clickwalk.sources.tables import Tables
from tests.builders import SITE, at, event, make_lead_pages, rows, table
from tests.comparison import assert_same_rows
from tests.test_published_reports import served


def make_tables(spark, **records_by_table):
    return Tables(lambda name: table(spark, name, records_by_table.get(name, [])))


def test_sales_report_counts_and_redacts_flagged_labels(spark, output):
    def make_call(call_id, deal_id, days, *objections, stage=None):
        analysis = {"objections": list(objections), "judged_stage": stage}
        return {
            "call_id": call_id,
            "deal_id": deal_id,
            "held_at": at(days=days),
            "analysis": analysis,
        }

    tables = make_tables(
        spark,
        sales_calls=[
            make_call(1, 1, 0, "a@b", "Price", " price ", stage="proposal"),
            make_call(2, 2, 1, "a@b", "price", "fit", stage="discovery"),
            make_call(3, None, 2, "a@b", "fit", "timing"),
            make_call(4, 1, 14, "unfinished week", stage="won"),
            {"call_id": 5, "held_at": at()},
        ],
        deals=[
            {
                "deal_id": 1,
                "lead_id": 1,
                "created_at": at(days=8),
                "deal_stage": "won",
                "amount_cents": 987654,
            },
            {
                "deal_id": 2,
                "created_at": at(),
                "deal_stage": "contract",
                "deal_segment": "mid",
            },
        ],
        leads=[{"lead_id": 1, "submitted_at": at(days=7), "booked": True}],
    )
    assert rows(build_sales_report(tables, SITE, output)) == [
        (date(2025, 3, 3), 3, 7, "fit", None, None, 1, 1, 0, 0, 0, 0),
        (date(2025, 3, 10), 0, 0, None, None, None, 0, 0, 1, 1, 1, 1),
    ]
    report = served(output, "sales-report")
    assert (report["flagged_labels"], report["flagged_rows"]) == (
        1,
        2,
    ) and "987654" not in str(report)
    assert [
        (row["label"], row["calls"], row["share"])
        for row in report["sales_call_trends"][:2]
    ] == [
        (None, 2, 1.0),
        ("fit", 1, 0.5),
    ]
    assert report["meta"]["date_ranges"]["sales_calls"] == ["2025-03-03", "2025-03-17"]


def test_lead_routes_fit_one_chain_per_channel_and_mask_flagged_pages(spark, output):
    outcome = {
        "line_no": 1,
        "email": "a",
        "status": "Cancelled",
        "heard_about": "chatgpt",
        "submitted_at": at(days=9),
    }
    tables = make_tables(spark, visitor_outcomes=[outcome])
    tables.journey_pages = make_lead_pages(
        spark, ("a", ["/u/a@b", "/gate"]), ("b", ["/u/a@b"])
    )
    # In the pooled model, gravity is (1 + 2 * 0.5) / 3 for the form and (2/3 + 2 * 0.5) / 4 for the landing page.
    assert_same_rows(
        rows(build_lead_routes(tables, SITE, output)),
        [
            ("chatgpt", 1, 1.0, 2, 1, 1.0, 5 / 12, 5 / 12, 1, 1, 1, 1),
            ("other / unlisted", 1, 0.0, 1, 1, 0.0, 5 / 12, 5 / 12, 1, 1, 1, 1),
        ],
    )
    report = served(output, "lead-routes")
    assert [(edge["src"], edge["dst"]) for edge in report["edge_fate_mix"]["rows"]] == [
        ("(withheld 1)", "/gate")
    ]
    last_session = report["last_session_gravity"]
    assert (last_session["sessions"], last_session["date_range"]) == (
        2,
        ["2025-03-03", "2025-03-04"],
    )
    gravity_by_page = {row["page"]: row["gravity"] for row in last_session["rows"]}
    assert gravity_by_page == pytest.approx({"(withheld 1)": 5 / 12, "/gate": 2 / 3})
    assert rows(output.read_table("lead_route_stand_ins")) == [
        ("/u/a@b", "(withheld 1)")
    ]


def test_lead_files_round_trip_and_are_replaced_only_by_newer_builds(spark, output):
    def make_lead(lead_id, email, visitor_id, **overrides):
        defaults = {
            "lead_id": lead_id,
            "submitted_at": at(lead_id),
            "company_match": True,
        }
        return defaults | {"email": email, "visitor_id": visitor_id} | overrides

    special_char_path = '/a,"b"\r\nc'
    tables = make_tables(
        spark,
        leads=[
            make_lead(1, "sam@firm.example", "v"),
            make_lead(
                2,
                " Pat@Firm.example",
                None,
                booked=True,
                canceled=True,
                heard_about="chatgpt",
            ),
            make_lead(3, "pat@firm.example", "v"),
            make_lead(4, "no.fit@firm.example", "v", company_match=False),
        ],
        web_events=[
            event("/de/pricing/", 0.9),
            event(special_char_path, 1.1, host="docs.example.com"),
            event("/logs/", 5000, host="dashboard.example.com"),
            event("/elsewhere", 2, host="staging.example.com"),
        ],
    )
    output.versions("lead_files").add(at(days=-1), spark.range(1).write.csv)
    views_df = build_lead_files(tables, SITE, output)
    build_lead_files(
        make_tables(spark), SITE, Output(spark, output.folder, at(days=-2))
    )
    expected = [
        (at(0), "/pricing", 1),
        (at(1), f"docs.example.com{special_char_path}", 1800),
        (at(5000), "dashboard.example.com/logs/", 0),
    ]
    assert rows(views_df) == [
        ("pat@firm.example", "v|1", view_no, str(ts), page, dwell, "Cancelled", at(2))
        for view_no, (ts, page, dwell) in enumerate(expected, 1)
    ]
    pages_df, outcomes_df = ingest_lead_files(
        f"{output.folder}/private/lead_files", SITE, output
    )
    assert [
        row[1:] for row in rows(pages_df, "line_no", "ts", "page", "dwell_s")
    ] == expected
    assert rows(outcomes_df) == [
        ("pat@firm.example", "booked", "chatgpt", at(2)),
        ("sam@firm.example", "lost", "other / unlisted", at(1)),
    ]
