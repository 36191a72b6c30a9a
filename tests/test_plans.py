"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from clickwalk.jobs import inputs
from clickwalk.operators import pageviews
from clickwalk.operators.funnel import count_transitions
from clickwalk.operators.sessions import drop_reloads
from clickwalk.plans.catalog import discover_queries
from clickwalk.reports import exports, lead_journeys, sales, traffic, trends
from clickwalk.sources.tables import Tables
from tests.builders import SITE

QUERIES = discover_queries()


@pytest.fixture
def plan(capsys, configure):
    """Return a function that captures a DataFrame's physical plan, with auto-broadcast off to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def count_operators(plan_text, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan_text, re.MULTILINE))


def test_site_walk_uses_one_scan_one_shuffle_and_one_sort(awkward, plan):
    plan_text = plan(pageviews.build_site_walk(awkward.web_events, SITE))
    assert [
        count_operators(plan_text, name)
        for name in ("Scan", "Exchange", "Sort", "Window")
    ] == [1, 1, 1, 2]


def test_count_transitions_adds_only_a_partial_aggregate(awkward, plan):
    plan_text = plan(
        count_transitions(
            drop_reloads(pageviews.build_site_walk(awkward.web_events, SITE)),
            SITE.max_steps,
        )
    )
    assert (
        count_operators(plan_text, "Exchange") == 2
        and "partial_count" in plan_text
        and "Join" not in plan_text
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(awkward, plan):
    plan_text = plan(
        traffic.sequence_views(pageviews.get_site_views(awkward.web_events, SITE), SITE)
    )
    pushed_filters = re.search(r"PushedFilters: .*", plan_text).group()
    assert (
        "EqualTo(host,www.example.com)" in pushed_filters
        and "EqualTo(event_name,page_view)" in pushed_filters
    )
    read_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan_text).group(1)
    )
    assert read_columns == [
        "visitor_id",
        "session_id",
        "ts",
        "event_name",
        "host",
        "page_path",
    ]


def test_selecting_only_path_avoids_shuffle(awkward, plan):
    for views_df in (
        pageviews.build_site_walk(awkward.web_events, SITE),
        inputs.load_ordered_lead_views(awkward, SITE),
    ):
        assert count_operators(plan(views_df.select("path")), "Exchange") == 0


def test_unused_measures_are_pruned_for_hot_sessions(awkward, at_scale, plan):
    plan_text = plan(pageviews.build_site_walk(awkward.web_events, SITE).select("path"))
    assert count_operators(plan_text, "Union") == 1 and "Exchange" not in plan_text


def test_lead_view_windows_reuse_join_partitioning(awkward, plan):
    assert (
        count_operators(plan(inputs.load_ordered_lead_views(awkward, SITE)), "Exchange")
        == 2
    )


def test_lead_journeys_plan_has_no_join(awkward, plan):
    assert "Join" not in plan(
        lead_journeys.lead_journeys(awkward.leads, awkward.web_events, SITE)
    )


def test_exported_visits_are_parsed_without_shuffle_or_python_udf(awkward, plan):
    plan_text = plan(
        exports.build_visit_routes(exports.with_steps(awkward.visitor_exports, SITE))
    )
    assert "Exchange" not in plan_text and "Python" not in plan_text


def test_top_n_queries_apply_per_partition_limits(awkward, plan):
    journeys_df = lead_journeys.lead_journeys(awkward.leads, awkward.web_events, SITE)
    assert "TakeOrderedAndProject" in plan(lead_journeys.landing_pages(journeys_df))
    assert (
        count_operators(
            plan(sales.compute_call_trends(awkward.sales_calls, awkward.deals)),
            "WindowGroupLimit",
        )
        == 2
    )


def test_weekly_rates_push_start_date_filter_to_every_scan(awkward, plan, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan_text = plan(trends.stage_weekly_rates(awkward.web_events, awkward.leads, SITE))
    filtered_columns = re.findall(
        r"PushedFilters: .*GreaterThan(?:OrEqual)?\((\w+),", plan_text
    )
    assert filtered_columns == ["event_date", "event_date", "submitted_at"]


@pytest.mark.parametrize(
    ("name", "scans"), [("site_graph", 1), ("paid_funnel", 3), ("ads_full_funnel", 2)]
)
def test_large_feed_scan_count_across_all_query_jobs(
    spark, awkward, at_scale, monkeypatch, name, scans
):
    scan_counter = spark.sparkContext.accumulator(0)

    def count_scan(batches):
        scan_counter.add(1)
        yield from batches

    tables = Tables(lambda table_name: getattr(awkward, table_name))
    tables.web_events = awkward.web_events.coalesce(1).mapInArrow(
        count_scan, awkward.web_events.schema
    )
    monkeypatch.setattr(Tables, "in_folder", lambda _spark, _folder: tables)
    QUERIES[name](spark, "unused").collect()
    assert scan_counter.value == scans


def test_dropped_view_observation_matches_unusable_pageviews_query(spark, awkward_dir):
    observation = Observation()
    QUERIES["site_pageviews"](spark, awkward_dir, left_out=observation).agg(
        F.max("view_no")
    ).collect()
    assert (
        observation.get
        == QUERIES["unusable_pageviews"](spark, awkward_dir).first().asDict()
    )
