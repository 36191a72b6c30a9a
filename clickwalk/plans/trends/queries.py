"""Business metrics over time and across sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwalk.jobs import inputs
from clickwalk.operators.funnel import summarize_outcome_steps
from clickwalk.operators.pageviews import build_site_walk, get_sessions_with_views
from clickwalk.operators.reshape import union_with_label
from clickwalk.parallel import run_concurrently
from clickwalk.reports import lead_sessions, traffic, trends
from clickwalk.settings import EXAMPLE_SITE, SiteSettings
from clickwalk.sources.tables import Tables


def weekly_kpis(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Compute weekly time series for the ten KPIs covering traffic, leads, signups, accounts and billing."""
    tables = Tables.in_folder(spark, data_dir)
    sessions = get_sessions_with_views(tables.web_events, site)
    return trends.weekly_kpis(
        sessions, tables.leads, tables.signups, tables.visitor_exports, tables.charges
    )


def source_week_over_week(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Compute each channel's week-over-week change in sessions and form reach, using complete weeks only."""
    events = Tables.in_folder(spark, data_dir).web_events
    return trends.source_week_over_week(get_sessions_with_views(events, site), events)


def assistant_sessions(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Count the weekly sessions referred by each AI assistant, and how many of them reach the form."""
    events = Tables.in_folder(spark, data_dir).web_events
    return trends.assistant_sessions(
        get_sessions_with_views(events, site), events, site
    )


def stage_weekly_rates(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Compute the recent weekly volume at each funnel stage, from session to kept meeting."""
    tables = Tables.in_folder(spark, data_dir)
    return trends.stage_weekly_rates(tables.web_events, tables.leads, site)


def cohort_rates(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Compute the conversion rate for four denominators. The denominator affects it more than any site change."""
    tables = Tables.in_folder(spark, data_dir)
    sessions = get_sessions_with_views(tables.web_events, site)
    return trends.cohort_rates(
        sessions,
        inputs.load_export_steps(tables, site),
        inputs.load_ordered_lead_views(tables, site),
        site,
    )


def conversion_steps(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Summarize the number of steps before sessions convert or exit, for all traffic and for leads."""
    tables = Tables.in_folder(spark, data_dir)
    site_funnel, lead_funnel = run_concurrently(
        spark,
        lambda: traffic.site_funnel(build_site_walk(tables.web_events, site), site),
        lambda: lead_sessions.build_lead_funnel(
            inputs.load_ordered_lead_views(tables, site), site
        ),
    )
    return union_with_label(
        "funnel",
        {
            "site": summarize_outcome_steps(site_funnel),
            "leads": summarize_outcome_steps(lead_funnel),
        },
    )


def signup_domain_split(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Count weekly signups by email domain type: business, free mail or neither."""
    return trends.signup_domain_split(Tables.in_folder(spark, data_dir).signups, site)


def monthly_ratio_index(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Compute signups and bookings per site visitor for the last twelve months."""
    tables = Tables.in_folder(spark, data_dir)
    return trends.compute_monthly_ratio_index(
        tables.web_events, tables.signups, tables.leads, site
    )


def usage_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly product usage by monthly signup cohort, with streaks of growth or decline."""
    tables = Tables.in_folder(spark, data_dir)
    return trends.usage_cohorts(tables.product_usage, tables.signups)
