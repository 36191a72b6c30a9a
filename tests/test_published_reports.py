"""Tests for the published dashboard, demand, gravity and digest reports. Summaries are compared with SQL elsewhere."""

import json
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickwalk.errors import ConservationError
from clickwalk.jobs.dashboards import (
    build_feed_health,
    build_site_dashboard,
    build_tile_sources,
)
from clickwalk.jobs.demand import build_ads_funnel, build_organic_demand
from clickwalk.jobs.gravity_scores import build_gravity_scores
from clickwalk.jobs.output import Output
from clickwalk.jobs.weekly_digest import build_weekly_digest
from clickwalk.reports import traffic
from tests.builders import SITE, START, at, rows
from tests.test_cli import run

# Matches the email addresses and entity ID embedded in the synthetic tables' paths and queries.
IDENTIFIER_PATTERN = "a@b|a%40b|item_[0-9A-F]"


def served(output, key):
    """Load a published JSON document, asserting that it contains no identifiers and matches the stored copy."""
    text = Path(output.document_path(key)).read_text(encoding="utf-8")
    assert not re.search(f"{IDENTIFIER_PATTERN}|robot", text)
    stored_file, built_at = output.store.files()[key]
    assert (Path(stored_file.path).read_text(encoding="utf-8"), built_at) == (
        text,
        output.built_at,
    )
    return json.loads(text)


def test_every_dashboard_slice_has_funnel_and_complete_leak_table(awkward, output):
    summary = {
        (row.period, row.audience): row
        for row in build_site_dashboard(awkward, SITE, output).collect()
    }
    dashboard = served(output, "site-dashboard")
    assert len(dashboard["slices"]) == 9 and dashboard["source_week_over_week"]
    for slice_data in dashboard["slices"]:
        totals, leaks = (
            summary[slice_data["period"], slice_data["audience"]],
            slice_data["leaks"],
        )
        assert (
            slice_data["sankey"]["included"]
            == sum(leak["entries"] for leak in leaks)
            == totals.sessions
        )
        assert sum(leak["exits"] for leak in leaks) == totals.sessions - totals.reached
        assert (
            [leak["path"] for leak in leaks].count(None)
            == slice_data["flagged_paths"]
            == totals.flagged_paths
        )
    assert summary["all", "all"].flagged_paths == 3


def test_flow_conservation_error_aborts_dashboard_build(awkward, output, monkeypatch):
    original_funnels = traffic.audience_funnels
    monkeypatch.setattr(
        traffic,
        "audience_funnels",
        lambda *args: original_funnels(*args).where(~F.col("truncated")),
    )
    with pytest.raises(ConservationError, match="column 6"):
        build_site_dashboard(awkward, SITE, output)
    assert not Path(output.folder).exists()


def test_tile_sources_end_before_today_and_appear_in_feed_health(awkward, output):
    series_df = build_tile_sources(awkward, SITE, output, today=date(2025, 3, 16))
    tiles = served(output, "tile-sources")
    assert sum(map(len, tiles.values())) == series_df.count()
    assert {weeks[-1]["week_start"] for weeks in tiles.values()} == {"2025-03-03"}

    feeds_df = build_feed_health(awkward, SITE, output, today=date(2026, 1, 1))
    health = served(output, "feed-health")
    assert health["builds"] == [
        {"payload_key": "tile-sources", "built_at": START.isoformat()}
    ]
    assert [(feed["feed"], feed["health"]) for feed in health["feeds"]] == rows(
        feeds_df, "feed", "health"
    )
    assert rows(feeds_df.groupBy("health").count()) == [("red", 10)]


def test_ads_report_lists_every_campaign(awkward, output):
    totals = build_ads_funnel(awkward, SITE, output).first()
    report = served(output, "ads-funnel")
    assert len(report["campaigns"]) == totals.campaigns
    assert len(report["click_session_reconciliation"]) == totals.reconciliation_rows
    for metric in ("spend", "ad_clicks", "sessions", "booked"):
        assert (
            sum(campaign[metric] for campaign in report["campaigns"])
            == report["meta"][metric]
            == totals[metric]
        )


def test_organic_demand_reconciles_lead_totals_and_redacts_emails(awkward, output):
    pages_df = build_organic_demand(awkward, SITE, output)
    report = served(output, "organic-demand")
    lead_count = sum(icp for (icp,) in rows(pages_df, "icp"))
    assert sum(page["icp"] for page in report["pages"]) == lead_count > 0
    assert sum(query["icp"] for query in report["queries"]) == pytest.approx(lead_count)
    assert (
        [query["query"] for query in report["queries"]].count(None)
        == report["flagged_queries"]
        == 1
    )
    assert (
        report["flagged_paths"]
        == pages_df.where(F.col("landing_path").rlike(IDENTIFIER_PATTERN)).count()
        > 0
    )
    assert report["date_ranges"]["search_clicks"] == ["2025-02-02", "2025-04-14"]


def test_flagged_pages_are_unredacted_only_in_scores_table(awkward, output):
    models = build_gravity_scores(awkward, SITE, output).collect()
    report = served(output, "gravity-scores")
    scores_df = output.read_table("page_scores")
    assert [check["passed"] for check in report["chain_checks"]] == [True] * 5
    assert all(model["first_day"] < model["last_day"] for model in report["models"])
    assert len(report["gravity_ranking"]) == sum(model.ranked for model in models)
    assert {row["kappa"] for row in report["kappa_sensitivity"]} == {0, 2, 10, 20}
    assert (
        scores_df.where(F.col("page").rlike(IDENTIFIER_PATTERN)).count()
        == sum(model.flagged for model in models)
        > 0
    )


def test_correction_persists_across_runs_and_carries_forward_one_week(
    spark, awkward, output
):
    build_weekly_digest(awkward, SITE, output, today=date(2025, 3, 16))
    # The customer name is fictitious.
    run(
        "correct",
        "tile",
        "leads",
        "2025-03-03",
        "Firm Ltd submitted twice",
        output=output.folder,
    )
    with pytest.raises(ValueError, match="no tile 'leads' in the week of 2025-03-10"):
        run("correct", "tile", "leads", "2025-03-10", "too early", output=output.folder)

    newer_output = Output(spark, output.folder, at(days=1))
    stored_df = build_weekly_digest(
        awkward, SITE, newer_output, today=date(2025, 3, 24)
    )
    assert rows(
        stored_df.where(F.col("label") == "leads"),
        "week_start",
        "correction",
        "carried",
    )[-3:] == [
        (date(2025, 3, 3), "Firm Ltd submitted twice", None),
        (date(2025, 3, 10), None, "Firm Ltd submitted twice"),
        (date(2025, 3, 17), None, None),
    ]
    digest = served(newer_output, "weekly-digest")
    assert (
        max(week["week_start"] for week in digest["latest"] + digest["usage_cohorts"])
        == "2025-03-17"
    )
    assert "Firm" not in str(digest)

    stale_run_df = build_weekly_digest(awkward, SITE, output, today=date(2025, 4, 30))
    assert (
        rows(stale_run_df) == rows(stored_df)
        and served(newer_output, "weekly-digest") == digest
    )
