"""Sessions of known leads across site, app and docs: routes, page graph and funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwalk.jobs import inputs
from clickwalk.reports import lead_records
from clickwalk.reports import lead_sessions as report
from clickwalk.settings import EXAMPLE_SITE, SiteSettings
from clickwalk.sources.tables import Tables


def _load_lead_walk(
    spark: SparkSession, data_dir: str, site: SiteSettings
) -> DataFrame:
    return inputs.load_ordered_lead_views(Tables.in_folder(spark, data_dir), site)


def lead_page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid lead page records with their rejection reasons."""
    return lead_records.get_rejected_records(
        Tables.in_folder(spark, data_dir).journey_pages
    )


def lead_sessions(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Return each lead session with its route and whether it includes the marketing site."""
    return report.build_session_routes(
        *inputs.load_lead_activity(Tables.in_folder(spark, data_dir), site)
    )


def lead_graph_pages(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Return each page viewed by leads, with its statistics and content group."""
    walk = _load_lead_walk(spark, data_dir, site)
    return report.graph_pages(report.count_lead_hops(walk), walk, site)


def lead_graph_edges(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Return transition and entry edges for all lead sessions and for those that include the marketing site."""
    return report.graph_edges(
        report.count_lead_hops(_load_lead_walk(spark, data_dir, site))
    )


def lead_step_funnel(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Build the step funnel for lead sessions, ending in a booking, the app or an exit."""
    return report.build_lead_funnel(_load_lead_walk(spark, data_dir, site), site)


def app_usage_mix(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Count the lead sessions that stay in the app, never enter it, end in it or return from it."""
    return report.app_usage_mix(_load_lead_walk(spark, data_dir, site), site)


def gate_profile(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Summarize how leads reach the form page and the outcomes of sessions that end there."""
    return report.summarize_form_traffic(lead_graph_edges(spark, data_dir, site), site)


def fold_rare_pages(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Merge rare pages to simplify the lead graph for visualization, preserving total traffic."""
    return report.merge_rare_page_edges(lead_graph_edges(spark, data_dir, site), site)


def edge_fate_mix(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Compute the share of sessions whose visitor booked, for each page transition."""
    return report.edge_fate_mix(_load_lead_walk(spark, data_dir, site))
