"""Visits by identified companies: routes, funnel and target accounts for sales outreach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwalk.jobs import inputs
from clickwalk.jobs.account_report import write_account_list
from clickwalk.jobs.output import Output
from clickwalk.operators.pageviews import get_site_views
from clickwalk.reports import accounts, exports
from clickwalk.reports.lead_journeys import lead_journeys
from clickwalk.settings import EXAMPLE_SITE, SiteSettings
from clickwalk.sources.tables import Tables


def export_visit_paths(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Return each exported visit's route through the site and the channel derived from its tags."""
    return exports.build_visit_routes(
        inputs.load_export_steps(Tables.in_folder(spark, data_dir), site)
    )


def export_funnel(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Build the step funnel for visits by identified companies."""
    return exports.build_export_funnel(
        inputs.load_export_steps(Tables.in_folder(spark, data_dir), site), site
    )


def export_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export file's actual date range and whether the row limit truncated it."""
    return exports.compute_file_date_ranges(
        Tables.in_folder(spark, data_dir).visitor_exports
    )


def accounts_never_converted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the large, engaged companies that never submitted the form."""
    return write_account_list(
        Tables.in_folder(spark, data_dir), Output.at(spark, output_dir)
    )


def cohort_content_mix(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Where engaged enterprise visitors land and what they read, beside the same for form submitters."""
    tables = Tables.in_folder(spark, data_dir)
    journeys = lead_journeys(tables.leads, tables.web_events, site)
    views = get_site_views(tables.web_events, site.with_all_pages())
    return accounts.cohort_content_mix(
        exports.deduplicate_visits(tables.visitor_exports), journeys, views, site
    )
