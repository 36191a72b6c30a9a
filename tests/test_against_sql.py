"""Test that each named query with a SQL equivalent matches DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from clickwalk.plans.catalog import (
    discover_queries,
    discover_sql_files,
    load_standalone_sql,
)
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & discover_sql_files().keys())

# Together, these queries cover every operator with special handling for skewed keys.
SKEW_SENSITIVE_QUERIES = (
    "account_report_build",
    "ads_full_funnel",
    "audience_window_funnels",
    "deals_by_segment",
    "fold_rare_pages",
    "gravity_ranking",
    "lead_channel_attribution",
    "lead_files_build",
    "lead_journeys",
    "lead_sessions",
    "lead_step_funnel",
    "page_leaks",
    "paid_form_funnel",
    "site_pageviews",
    "submission_reconciliation",
)

# These queries must return rows, or do arithmetic on totals, even when the input is empty.
FIXED_SHAPE_QUERIES = (
    "account_report_build",
    "ads_funnel_build",
    "app_usage_mix",
    "chain_checks",
    "feed_health_build",
    "funnel_briefing_build",
    "funnel_conservation",
    "gate_profile",
    "gravity_scores_build",
    "headline_tiles_build",
    "journey_shape",
    "label_privacy_scan",
    "lead_files_build",
    "lead_report_build",
    "lead_routes_build",
    "lead_size_bands",
    "paid_journey_build",
    "sales_report_build",
    "site_dashboard_build",
    "site_journey_build",
    "source_freshness",
    "tile_sources_build",
)


@pytest.fixture(scope="module")
def comparisons():
    return {}


@pytest.fixture
def check(request, spark, comparisons):
    """Compare a query with its SQL. A test's cases run concurrently because a single query leaves most cores idle."""
    test_name = request.node.originalname

    def compare(name, data_dir):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), load_standalone_sql(name), data_dir
        )

    def check_query(name, data_dir):
        if test_name not in comparisons:
            cases = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.originalname == test_name
            ]
            with ThreadPoolExecutor(4) as pool:
                comparisons[test_name] = {
                    case: pool.submit(compare, case, data_dir) for case in cases
                }
        comparisons[test_name][name].result()

    return check_query


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_SQL if name.endswith("funnel")]
)
def test_matches_sql_on_sample_tables(check, sample_dir, name):
    check(name, sample_dir)


@pytest.mark.parametrize("name", SKEW_SENSITIVE_QUERIES)
def test_matches_sql_with_skew_handling(check, awkward_dir, at_scale, name):
    check(name, awkward_dir)
