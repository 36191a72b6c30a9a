"""Approximate traffic metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwalk.jobs.output import Output
from clickwalk.operators.pageviews import get_site_views
from clickwalk.reports import sketches, traffic
from clickwalk.settings import EXAMPLE_SITE, SiteSettings
from clickwalk.sources.tables import Tables


def approx_rolling_visitors(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Estimate distinct visitors and sessions over a rolling ten-day window ending on each day."""
    return sketches.estimate_rolling_visitors(
        Tables.in_folder(spark, data_dir).web_events, site
    )


def approx_page_visitors(
    spark: SparkSession,
    data_dir: str,
    site: SiteSettings = EXAMPLE_SITE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a visitor sketch per path, then use them to estimate distinct visitors per path, graph node and site."""
    views = get_site_views(Tables.in_folder(spark, data_dir).web_events, site)
    stored_sketches = Output.at(spark, output_dir).replace_table(
        "path_sketches", sketches.path_sketches(views)
    )
    return sketches.estimate_page_visitors(
        stored_sketches, traffic.graph_nodes(stored_sketches, site, weight="views")
    )


def approx_dwell_quantiles(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Estimate the mean, median and upper quantiles of dwell time on the main pages, to validate the time model."""
    views = get_site_views(Tables.in_folder(spark, data_dir).web_events, site)
    return sketches.compute_dwell_quantiles(
        traffic.sequence_views(views, site), traffic.graph_nodes(views, site)
    )


def approx_top_pages(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Find the most viewed paths (heavy hitters) in constant memory, regardless of path cardinality."""
    return sketches.find_heavy_hitter_pages(
        get_site_views(Tables.in_folder(spark, data_dir).web_events, site)
    )
