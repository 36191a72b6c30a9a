"""Paid traffic: sessions, funnels and spend by campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwalk.jobs import inputs
from clickwalk.jobs.output import Output
from clickwalk.jobs.paid_journey import write_paid_sessions
from clickwalk.operators.pageviews import get_site_views
from clickwalk.operators.skew import materialize_for_skew_check
from clickwalk.reports import paid
from clickwalk.settings import EXAMPLE_SITE, SiteSettings
from clickwalk.sources.tables import Tables


def _count_paid_transitions(tables: Tables, site: SiteSettings) -> DataFrame:
    """Count transitions in paid sessions, filtering first so that unpaid bot traffic is never sorted or split."""
    sessions = inputs.paid_sessions(tables, site)
    views = get_site_views(
        paid.filter_paid_page_views(tables.web_events, sessions, site), site
    )
    return paid.count_paid_transitions(
        materialize_for_skew_check(views), sessions, site
    )


def paid_sessions_table(
    spark: SparkSession,
    data_dir: str,
    site: SiteSettings = EXAMPLE_SITE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the paid sessions with their campaigns, and return the written table."""
    tables = Tables.in_folder(spark, data_dir)
    campaigns = paid.current_campaigns(tables.campaign_history, site)
    return write_paid_sessions(
        tables.web_events, campaigns, site, Output.at(spark, output_dir)
    )


def paid_funnel(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Build the step funnel from ad campaign to confirmed submission or exit."""
    return paid.paid_funnel(
        _count_paid_transitions(Tables.in_folder(spark, data_dir), site), site
    )


def paid_form_funnel(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Build the paid funnel for only the sessions that reached the form."""
    return paid.paid_funnel(
        _count_paid_transitions(Tables.in_folder(spark, data_dir), site),
        site,
        form_only=True,
    )


def campaign_spend(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Return spend and clicks per campaign over the paid funnel's date range."""
    tables = Tables.in_folder(spark, data_dir)
    events = tables.web_events
    campaigns = paid.current_campaigns(tables.campaign_history, site)
    coverage = paid.summarize_paid_coverage(
        paid.filter_paid_page_views(
            events, paid.extract_paid_signals(events, site), site
        )
    )
    return paid.campaign_spend(tables.campaign_stats, campaigns, coverage)


def campaign_outcomes(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Rank paid traffic origins by confirmed submissions."""
    tables = Tables.in_folder(spark, data_dir)
    conversions = paid.compute_paid_conversions(
        get_site_views(tables.web_events, site),
        inputs.paid_sessions(tables, site),
        site,
    )
    return paid.campaign_outcomes(conversions)


def ads_full_funnel(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Build each campaign's funnel from spend to booked meetings, including cost per booking."""
    tables = Tables.in_folder(spark, data_dir)
    campaigns = paid.current_campaigns(tables.campaign_history, site)
    funnel, _ = paid.ads_full_funnel(
        tables.web_events, campaigns, tables.campaign_stats, tables.leads, site
    )
    return funnel.drop("ad_clicks")


def click_session_reconciliation(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Reconcile the ad platform's billed clicks with tracked sessions, per campaign and week."""
    tables = Tables.in_folder(spark, data_dir)
    return paid.reconcile_clicks_with_sessions(
        tables.web_events, tables.campaign_stats, site
    )
