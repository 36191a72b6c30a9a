"""Tests that approximate queries match the exact counts within their stated error bounds."""

import pytest

from clickwalk.functions.pages import fine_bucket, bucket_tail_pages
from clickwalk.jobs.output import Output
from clickwalk.operators.pageviews import get_site_views
from clickwalk.plans.catalog import load_standalone_sql
from clickwalk.plans.sketches import queries
from clickwalk.reports import sketches
from clickwalk.sources.tables import Tables
from tests.builders import SITE, rows
from tests.comparison import connect


@pytest.mark.parametrize("tables", ["large_sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "statement", "estimated"),
    [
        (queries.approx_rolling_visitors, "exact_rolling_visitors", 2),
        (queries.approx_page_visitors, "exact_page_visitors", 1),
    ],
)
def test_approx_distinct_counts_are_within_five_percent(
    request, spark, tables, query, statement, estimated
):
    data_dir = request.getfixturevalue(tables)
    with connect(data_dir) as connection:
        exact_rows = sorted(connection.sql(load_standalone_sql(statement)).fetchall())
    for approx_row, exact_row in zip(
        rows(query(spark, data_dir)), exact_rows, strict=True
    ):
        assert approx_row[:-estimated] == exact_row[:-estimated]
        assert approx_row[-estimated:] == pytest.approx(
            exact_row[-estimated:], rel=0.05
        )


def test_estimates_are_unaffected_by_duplicates_and_row_order(spark, large_sample_dir):
    def collect_estimates(events):
        pages = sketches.estimate_page_visitors(
            sketches.path_sketches(get_site_views(events, SITE)),
            bucket_tail_pages([], SITE),
        )
        return rows(pages.drop("views")), rows(
            sketches.estimate_rolling_visitors(events, SITE).drop("pageviews")
        )

    events = Tables.in_folder(spark, large_sample_dir).web_events
    assert collect_estimates(events.union(events).repartition(7)) == collect_estimates(
        events
    )


def test_stored_sketches_can_be_reaggregated_into_different_buckets(
    spark, awkward_dir, tmp_path
):
    queries.approx_page_visitors(spark, awkward_dir, output_dir=str(tmp_path))
    stored_sketches = Output(spark, str(tmp_path)).read_table("path_sketches")
    blog = sketches.estimate_page_visitors(
        stored_sketches, bucket_tail_pages([], SITE, fine_bucket)
    ).where("label = '(other blog)'")
    with connect(awkward_dir) as connection:
        views = connection.sql(load_standalone_sql("site_pageviews")).filter(
            "path ^@ '/blog' OR path ^@ '/glossary'"
        )
        assert (
            rows(blog, "views", "visitors")
            == views.aggregate("count(*), count(DISTINCT visitor_id)").fetchall()
        )


def test_finds_heavy_hitters_when_path_cardinality_exceeds_sketch_capacity(spark):
    repeated_paths_sql = "CASE WHEN id % 500 = 0 THEN '/heavy' WHEN id % 1001 = 1 THEN '/light' WHEN id % 3 = 0 THEN '/'"
    views = spark.range(600_000, numPartitions=12).selectExpr(
        f"{repeated_paths_sql} ELSE '/' || id END AS path"
    )
    exact_counts = dict(views.groupBy("path").count().where("count > 1").collect())
    heavy_hitters = sketches.find_heavy_hitter_pages(views).collect()
    assert sorted(row.path for row in heavy_hitters) == ["/", "/heavy"]
    assert all(
        abs(row.views - exact_counts[row.path]) <= 300 and row.total_views == 600_000
        for row in heavy_hitters
    )


def test_approx_top_pages_returns_no_rows_for_empty_input(spark, empty_dir):
    assert queries.approx_top_pages(spark, empty_dir).collect() == []
