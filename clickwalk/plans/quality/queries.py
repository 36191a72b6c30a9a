"""Data quality checks for the feeds and their downstream reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwalk.jobs.funnel_audit import audit_funnels
from clickwalk.operators.pageviews import latest_delivery_date, get_site_views
from clickwalk.reports import quality
from clickwalk.reports.lead_records import clean_lead_views
from clickwalk.settings import EXAMPLE_SITE, SiteSettings
from clickwalk.sources.tables import Tables


def funnel_conservation(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Return the inflow and outflow of every stage of all five funnels, failing if any stage does not balance."""
    return audit_funnels(Tables.in_folder(spark, data_dir), site)


def capture_rates(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Compute weekly capture rates for session and attribution data."""
    tables = Tables.in_folder(spark, data_dir)
    return quality.capture_rates(tables.web_events, tables.leads, site)


def submission_reconciliation(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Reconcile tracked submissions with the lead archive, and report confirmations with no matching lead."""
    tables = Tables.in_folder(spark, data_dir)
    return quality.submission_reconciliation(tables.web_events, tables.leads, site)


def host_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's share of the page views in the analytics feed."""
    return quality.host_share(Tables.in_folder(spark, data_dir).web_events)


def heavy_visitors(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Return the visitors, usually bots, that each account for at least 0.1% of the site's page views."""
    return quality.heavy_visitors(
        get_site_views(Tables.in_folder(spark, data_dir).web_events, site)
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, missing days, lag and green/amber/red status of each feed except the search console."""
    tables = Tables.in_folder(spark, data_dir)
    feeds = {
        name: getattr(tables, name)
        for name in quality.FEED_DATE_COLUMNS
        if name != "search_clicks"
    }
    return quality.source_freshness(feeds, latest_delivery_date(tables.web_events))


def metric_anomalies(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Classify daily page views, leads and signups as high, low or normal for that day of the week."""
    tables = Tables.in_folder(spark, data_dir)
    return quality.metric_anomalies(
        tables.web_events, tables.leads, tables.signups, site
    )


def label_privacy_scan(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Count the page names that could appear in a report and contain an email address or an entity id."""
    tables = Tables.in_folder(spark, data_dir)
    page_names = {
        "site": get_site_views(tables.web_events, site).select(
            F.col("path").alias("name")
        ),
        "leads": clean_lead_views(tables.journey_pages, site).select(
            F.col("page").alias("name")
        ),
    }
    return quality.scan_page_names_for_pii(page_names, site)
