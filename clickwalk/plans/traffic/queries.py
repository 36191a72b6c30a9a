"""Marketing site traffic queries: page views, steps, the funnel and the page graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from clickwalk.operators import funnel, pageviews
from clickwalk.reports import traffic
from clickwalk.settings import EXAMPLE_SITE, SiteSettings
from clickwalk.sources.tables import Tables


def site_pageviews(
    spark: SparkSession,
    data_dir: str,
    site: SiteSettings = EXAMPLE_SITE,
    observation: Observation | str = "unusable_pageviews",
) -> DataFrame:
    """Return the site's cleaned page views in session order, each with its next page and dwell time."""
    events = Tables.in_folder(spark, data_dir).web_events
    page_views = pageviews.filter_page_view_events(events, site).select(
        *pageviews.SESSION_KEY, "ts", "event_name", "host", "page_path"
    )
    # Count views missing a visitor, session or path as observed metrics, for the caller or a query listener.
    observed_views = page_views.observe(observation, *pageviews.count_invalid_views())
    return traffic.sequence_views(pageviews.get_site_views(observed_views, site), site)


def unusable_pageviews(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Count the page views that all web reports drop because of a missing visitor, session or path."""
    events = Tables.in_folder(spark, data_dir).web_events
    return pageviews.filter_page_view_events(events, site).agg(
        *pageviews.count_invalid_views()
    )


def session_origins(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Return each session's first-touch channel and first reporting day."""
    events = Tables.in_folder(spark, data_dir).web_events
    return pageviews.build_site_sessions(events, site).select(
        *pageviews.SESSION_KEY, "origin", "start_date"
    )


def session_steps(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Return each session's numbered steps and their funnel labels, with reloads collapsed."""
    events = Tables.in_folder(spark, data_dir).web_events
    return traffic.label_steps(pageviews.build_site_steps(events, site), site)


def site_funnel(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Build the site funnel: session origins, pages visited and the number of sessions ending on the form."""
    events = Tables.in_folder(spark, data_dir).web_events
    return traffic.site_funnel(pageviews.build_site_walk(events, site), site)


def site_graph(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Build the page graph: statistics for the main pages, transitions between them and entries by channel."""
    events = Tables.in_folder(spark, data_dir).web_events
    return traffic.site_graph(pageviews.build_site_walk(events, site), site)


def depth_survival(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Count the sessions that reach each page depth."""
    events = Tables.in_folder(spark, data_dir).web_events
    return funnel.depth_survival(
        pageviews.build_site_steps(events, site), site.max_steps
    )


def page_leaks(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Count the sessions per page that enter, bounce, exit or continue to the form."""
    events = Tables.in_folder(spark, data_dir).web_events
    return traffic.page_leaks(pageviews.build_site_steps(events, site), site)


def bridge_pages(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Return the pages visited before the form, with their distance from it."""
    events = Tables.in_folder(spark, data_dir).web_events
    return traffic.bridge_pages(pageviews.build_site_steps(events, site))


def audience_window_funnels(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Build the site funnel for new, returning and all visitors, over the last week, four weeks and all time."""
    events = Tables.in_folder(spark, data_dir).web_events
    return traffic.audience_funnels(traffic.build_audience_steps(events, site), site)
