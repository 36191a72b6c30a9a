"""Builds that read Parquet tables. If ``output_dir`` is omitted, they write to a new shared folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickwalk.jobs.account_report import build_account_report
from clickwalk.jobs.dashboards import (
    build_feed_health,
    build_site_dashboard,
    build_tile_sources,
)
from clickwalk.jobs.demand import build_ads_funnel, build_organic_demand
from clickwalk.jobs.funnel_briefing import build_funnel_briefing
from clickwalk.jobs.gravity_scores import build_gravity_scores
from clickwalk.jobs.headline_tiles import build_headline_tiles
from clickwalk.jobs.lead_files import build_lead_files
from clickwalk.jobs.lead_report import build_lead_report
from clickwalk.jobs.lead_routes import build_lead_routes
from clickwalk.jobs.output import Output
from clickwalk.jobs.paid_journey import build_paid_journey
from clickwalk.jobs.sales_report import build_sales_report
from clickwalk.jobs.site_journey import build_site_journey
from clickwalk.settings import EXAMPLE_SITE, SiteSettings
from clickwalk.sources.tables import Tables


def site_journey_build(
    spark: SparkSession,
    data_dir: str,
    site: SiteSettings = EXAMPLE_SITE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the all-traffic funnel and page graph, and return their totals."""
    return build_site_journey(
        Tables.in_folder(spark, data_dir), site, Output.at(spark, output_dir)
    )


def paid_journey_build(
    spark: SparkSession,
    data_dir: str,
    site: SiteSettings = EXAMPLE_SITE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the paid sessions, publish both paid funnels with spend and outcomes, and return their totals."""
    return build_paid_journey(
        Tables.in_folder(spark, data_dir), site, Output.at(spark, output_dir)
    )


def lead_report_build(
    spark: SparkSession,
    data_dir: str,
    site: SiteSettings = EXAMPLE_SITE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the lead report, and return its totals."""
    return build_lead_report(
        Tables.in_folder(spark, data_dir), site, Output.at(spark, output_dir)
    )


def headline_tiles_build(
    spark: SparkSession,
    data_dir: str,
    site: SiteSettings = EXAMPLE_SITE,
    output_dir: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Publish and return the week-over-week headline metrics for the last complete week."""
    return build_headline_tiles(
        Tables.in_folder(spark, data_dir), site, Output.at(spark, output_dir), today
    )


def funnel_briefing_build(
    spark: SparkSession,
    data_dir: str,
    site: SiteSettings = EXAMPLE_SITE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the dated one-page briefing, and return its tiles."""
    return build_funnel_briefing(
        Tables.in_folder(spark, data_dir), site, Output.at(spark, output_dir)
    )


def account_report_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dated account report, and return its funnel stages from identified visit to enterprise account."""
    return build_account_report(
        Tables.in_folder(spark, data_dir), Output.at(spark, output_dir)
    )


def site_dashboard_build(
    spark: SparkSession,
    data_dir: str,
    site: SiteSettings = EXAMPLE_SITE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a funnel and a drop-off table for every period and audience, and return their totals."""
    return build_site_dashboard(
        Tables.in_folder(spark, data_dir), site, Output.at(spark, output_dir)
    )


def tile_sources_build(
    spark: SparkSession,
    data_dir: str,
    site: SiteSettings = EXAMPLE_SITE,
    output_dir: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Publish and return the weekly metrics underlying the headline tiles, by source."""
    return build_tile_sources(
        Tables.in_folder(spark, data_dir), site, Output.at(spark, output_dir), today
    )


def feed_health_build(
    spark: SparkSession,
    data_dir: str,
    site: SiteSettings = EXAMPLE_SITE,
    output_dir: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Publish freshness, anomalies, capture rates and build times, and return the health of each feed."""
    return build_feed_health(
        Tables.in_folder(spark, data_dir), site, Output.at(spark, output_dir), today
    )


def ads_funnel_build(
    spark: SparkSession,
    data_dir: str,
    site: SiteSettings = EXAMPLE_SITE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each campaign's funnel from spend to booked meetings, and return the totals."""
    return build_ads_funnel(
        Tables.in_folder(spark, data_dir), site, Output.at(spark, output_dir)
    )


def organic_demand_build(
    spark: SparkSession,
    data_dir: str,
    site: SiteSettings = EXAMPLE_SITE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish search queries and landing pages ranked by ICP leads generated, and return the pages."""
    return build_organic_demand(
        Tables.in_folder(spark, data_dir), site, Output.at(spark, output_dir)
    )


def gravity_scores_build(
    spark: SparkSession,
    data_dir: str,
    site: SiteSettings = EXAMPLE_SITE,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and validate all five Markov chains, write scores, publish rankings, and return each model's totals."""
    return build_gravity_scores(
        Tables.in_folder(spark, data_dir), site, Output.at(spark, output_dir)
    )


def sales_report_build(
    spark: SparkSession,
    data_dir: str,
    site: SiteSettings = EXAMPLE_SITE,
    output_dir: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Publish call trends, stage gaps and meeting-to-deal conversion, and return totals for each complete week."""
    return build_sales_report(
        Tables.in_folder(spark, data_dir), site, Output.at(spark, output_dir), today
    )


def lead_routes_build(
    spark: SparkSession,
    data_dir: str,
    site: SiteSettings = EXAMPLE_SITE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish per-channel chains, transition outcomes and last-session gravity, and return a summary by channel."""
    return build_lead_routes(
        Tables.in_folder(spark, data_dir), site, Output.at(spark, output_dir)
    )


def lead_files_build(
    spark: SparkSession,
    data_dir: str,
    site: SiteSettings = EXAMPLE_SITE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the two private lead files from the leads and the event feed, and return their page views."""
    return build_lead_files(
        Tables.in_folder(spark, data_dir), site, Output.at(spark, output_dir)
    )
