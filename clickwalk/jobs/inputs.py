"""Prepared inputs shared by several jobs and named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickwalk.reports import exports, lead_records, lead_sessions, paid
from clickwalk.settings import SiteSettings
from clickwalk.sources.tables import Tables


def load_lead_activity(
    tables: Tables, site: SiteSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the validated page views and latest outcomes of known leads."""
    return lead_records.clean_lead_views(
        tables.journey_pages, site
    ), lead_records.get_latest_outcomes(tables.visitor_outcomes)


def load_ordered_lead_views(tables: Tables, site: SiteSettings) -> DataFrame:
    """Return the page views of known leads in session order."""
    return lead_sessions.build_lead_walk(*load_lead_activity(tables, site), site)


def load_export_steps(tables: Tables, site: SiteSettings) -> DataFrame:
    """Return the deduplicated visits of identified companies, with their funnel steps."""
    return exports.with_steps(exports.deduplicate_visits(tables.visitor_exports), site)


def paid_sessions(tables: Tables, site: SiteSettings) -> DataFrame:
    """Return the sessions attributed to ads, with their campaigns."""
    return paid.paid_sessions(
        tables.web_events, paid.current_campaigns(tables.campaign_history, site), site
    )
