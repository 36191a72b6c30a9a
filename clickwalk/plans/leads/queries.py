"""Form submissions: lead profiles, booking rates, and page and channel attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwalk.operators.pageviews import build_site_sessions
from clickwalk.reports import lead_journeys as journeys
from clickwalk.reports import leads
from clickwalk.settings import EXAMPLE_SITE, SiteSettings
from clickwalk.sources.tables import Tables


def _build_journeys(tables: Tables, site: SiteSettings) -> DataFrame:
    return journeys.lead_journeys(tables.leads, tables.web_events, site)


def lead_booking_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute booked and kept meeting rates for all leads and for ideal customer profile (ICP) leads."""
    return leads.compute_booking_rates(Tables.in_folder(spark, data_dir).leads)


def weekly_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads, bookings and abandoned bookings per week."""
    return leads.weekly_leads(Tables.in_folder(spark, data_dir).leads)


def lead_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common self-reported channels, tagged sources, industries, languages and teams."""
    return leads.compute_breakdowns(Tables.in_folder(spark, data_dir).leads)


def lead_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket ICP leads by the number of seats requested."""
    return leads.size_bands(Tables.in_folder(spark, data_dir).leads)


def lead_journeys(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Return each lead's browsing history up to the submission, and the session in which they submitted."""
    return _build_journeys(Tables.in_folder(spark, data_dir), site).select(
        *journeys.JOURNEY_COLUMNS
    )


def journey_coverage(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Compute the share of leads with a matched journey, among those submitted since tracking began."""
    tables = Tables.in_folder(spark, data_dir)
    return journeys.journey_coverage(
        tables.leads, _build_journeys(tables, site), tables.web_events
    )


def journey_shape(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Return the typical number of pages, sessions and days before an ICP lead submits."""
    return journeys.journey_shape(
        _build_journeys(Tables.in_folder(spark, data_dir), site)
    )


def landing_pages(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Return the top 20 landing pages of the sessions in which ICP leads submitted."""
    return journeys.landing_pages(
        _build_journeys(Tables.in_folder(spark, data_dir), site)
    )


def attribution_gap(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Compare the tracked channels of sessions that reached the form with leads' self-reported channels."""
    tables = Tables.in_folder(spark, data_dir)
    form_sessions = build_site_sessions(tables.web_events, site).where(
        F.col("saw_form")
    )
    return leads.attribution_gap(form_sessions, tables.web_events, tables.leads)


def lead_channel_attribution(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Attribute leads and bookings to channels using first-touch, last-touch and multi-touch models."""
    tables = Tables.in_folder(spark, data_dir)
    return journeys.attribute_leads_to_channels(tables.leads, tables.web_events, site)


def organic_icp_demand(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Rank organic search landing pages by ICP leads generated."""
    tables = Tables.in_folder(spark, data_dir)
    return journeys.organic_demand(
        journeys.get_organic_landings(tables.web_events, site),
        _build_journeys(tables, site),
    )


def search_query_demand(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Rank search console queries by their share of the ICP leads generated by their landing pages."""
    clicks = journeys.aggregate_clicks_by_query(
        Tables.in_folder(spark, data_dir).search_clicks, site
    )
    return journeys.search_query_demand(
        organic_icp_demand(spark, data_dir, site), clicks
    )
