"""Traffic metrics computed from bounded-size sketches, which are mergeable, unlike exact distinct counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwalk.functions.pages import PageNameMapper
from clickwalk.operators import pageviews
from clickwalk.operators.pageviews import SESSION_KEY
from clickwalk.operators.reshape import (
    OVERALL,
    explode_with_overall,
    fill_gaps,
    union_with_label,
)
from clickwalk.settings import SiteSettings
from clickwalk.sinks.scratch import materialize

# HyperLogLog with 2**14 registers: a standard error of 0.8%, and at most 16 KiB per sketch.
_HLL_LG_CONFIG_K = 14
# The frequent-items sketch has a maximum error of 3.5 / _MAX_TRACKED_PATHS of total views.
_MAX_TRACKED_PATHS = 10_000
_MERGE_GROUPS = 256


def _build_hll_sketch(*columns: str) -> Column:
    """Build an HLL sketch of the distinct values, hashing them first because the sketch skips empty strings."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(columns[-1]), F.xxhash64(*columns)), _HLL_LG_CONFIG_K
    )


def _estimate_cardinality(sketch: Column | str) -> Column:
    """Estimate a sketch's distinct count. The self-union makes the estimate independent of insertion order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def _estimate_union_cardinality(sketch_col: str) -> Column:
    return _estimate_cardinality(F.hll_union_agg(sketch_col)).alias(sketch_col)


def estimate_rolling_visitors(
    events: DataFrame, site: SiteSettings, window_days: int = 10
) -> DataFrame:
    """Return page views and estimated visitors and sessions for the rolling window ending on each day.

    Events are aggregated into daily sketches first, so only the sketches are replicated across windows.
    """
    daily_sketches = materialize(
        pageviews.filter_page_view_events(events, site)
        .where(F.col("visitor_id").isNotNull())
        .groupBy("event_date")
        .agg(
            F.count("*").alias("pageviews"),
            _build_hll_sketch("visitor_id").alias("visitors"),
            _build_hll_sketch(*SESSION_KEY).alias("sessions"),
        )
    )
    rolling_counts = (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .withColumn("end_date", F.date_add("event_date", "days_later"))
        .where(F.col("end_date") <= pageviews.latest_event_date(daily_sketches))
        .groupBy("end_date")
        .agg(
            F.sum("pageviews").alias("pageviews"),
            _estimate_union_cardinality("visitors"),
            _estimate_union_cardinality("sessions"),
        )
    )
    return fill_gaps(rolling_counts, [], "end_date", 1)


def path_sketches(views: DataFrame) -> DataFrame:
    """Return the view count and visitor sketch per path. These can be rolled up to any grouping of pages."""
    return views.groupBy("path").agg(
        F.count("*").alias("views"), _build_hll_sketch("visitor_id").alias("visitors")
    )


def estimate_page_visitors(
    sketches: DataFrame, node_mapper: PageNameMapper
) -> DataFrame:
    """Roll up :func:`path_sketches` into views and estimated visitors at path, node and site grain."""
    merge_aggs = [
        F.coalesce(F.sum("views"), F.lit(0)).alias("views"),
        F.hll_union_agg("visitors").alias("visitors"),
    ]
    node_sketches = sketches.groupBy(node_mapper(F.col("path")).alias("label")).agg(
        *merge_aggs
    )
    grains = {
        "path": sketches.withColumnRenamed("path", "label"),
        "node": node_sketches,
        "site": node_sketches.agg(F.lit(OVERALL).alias("label"), *merge_aggs),
    }
    return union_with_label("grain", grains).withColumn(
        "visitors", _estimate_cardinality("visitors")
    )


def compute_dwell_quantiles(
    ordered_views: DataFrame, node_mapper: PageNameMapper
) -> DataFrame:
    """Compute the mean, median and upper quantiles of dwell time per node, excluding each session's last view.

    Dwell time is a capped integer number of seconds, so the full histogram has a bounded size and the
    quantiles computed from it are exact.
    """
    histogram = (
        ordered_views.where(F.col("next_path").isNotNull())
        .groupBy(node_mapper(F.col("path")).alias("node"), "dwell_s")
        .agg(F.count("*").alias("n"))
        .withColumn("page", explode_with_overall("node"))
        .withColumn(
            "up_to", F.sum("n").over(Window.partitionBy("page").orderBy("dwell_s"))
        )
        .withColumn("views", F.sum("n").over(Window.partitionBy("page")))
    )
    quantiles = (
        F.min(
            F.when(
                100 * F.col("up_to") >= percentile * F.col("views"), F.col("dwell_s")
            )
        ).alias(f"p{percentile}_s")
        for percentile in (50, 75, 95)
    )
    mean = F.sum(F.col("n") * F.col("dwell_s")) / F.col("views")
    return histogram.groupBy("page", "views").agg(mean.alias("mean_s"), *quantiles)


def find_heavy_hitter_pages(views: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find paths with an estimated share of views of at least ``min_share``, without shuffling by path.

    The count error is at most 0.035% of total views. Per-task sketches are merged in two levels, so that no
    single task has to read them all.
    """
    max_tracked = F.lit(_MAX_TRACKED_PATHS)
    grouped = views.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
    partial_sketches = grouped.groupBy("merge_group").agg(
        F.call_function("approx_top_k_accumulate", F.col("path"), max_tracked).alias(
            "sketch"
        ),
        F.count("*").alias("views"),
    )
    # Group by a constant so that empty input returns no rows; combining zero sketches would fail.
    merged = partial_sketches.groupBy(F.lit(OVERALL)).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("views").alias("total_views"),
    )
    estimates = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), max_tracked)
    ).alias("path", "views")
    return merged.select(estimates, "total_views").where(
        F.col("views") >= min_share * F.col("total_views")
    )
