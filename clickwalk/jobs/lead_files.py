"""Generate the two lead files from the warehouse, so the lead document does not depend on a manual export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwalk.functions.leads import flag_or_false, is_icp, has_active_booking
from clickwalk.functions.pages import normalize_path
from clickwalk.functions.text import first_match, is_non_empty, normalize_identity
from clickwalk.jobs.output import Output
from clickwalk.operators.pageviews import (
    PAGE_VIEW,
    SESSION_KEY,
    has_session,
    group_views_by_session,
)
from clickwalk.operators.ranking import get_latest_per_key
from clickwalk.operators.sessions import build_walk, dwell_seconds
from clickwalk.operators.skew import skew_safe_join, materialize_for_skew_check
from clickwalk.reports.lead_records import CANCELLED, NOT_SCHEDULED, SCHEDULED
from clickwalk.settings import SiteSettings, require_settings
from clickwalk.sinks.scratch import materialize, scratch_scope
from clickwalk.sources.csv_files import OUTCOMES_FILE, PAGES_FILE
from clickwalk.sources.csv_records import write_csv
from clickwalk.sources.schemas import JOURNEY_PAGES, VISITOR_OUTCOMES
from clickwalk.sources.tables import Tables

# Private output folder for the lead files. The lead journey job uses it as its data folder.
LEAD_FILES = "lead_files"

_RECENCY_ORDER = ["submitted_at", "lead_id"]


def _filter_identified_icp_leads(leads: DataFrame) -> DataFrame:
    return (
        leads.where(is_icp())
        .withColumn("email", normalize_identity("email"))
        .where(F.col("email") != "")
    )


def deduplicate_leads_by_email(leads: DataFrame) -> DataFrame:
    """Return one ICP lead per email: the latest booked lead, or the latest lead if none booked."""
    status = first_match(
        [(has_active_booking(), SCHEDULED), (flag_or_false("booked"), CANCELLED)],
        NOT_SCHEDULED,
    )
    icp_leads = _filter_identified_icp_leads(leads).select(
        "email",
        status.alias("status"),
        "heard_about",
        flag_or_false("booked").alias("booked"),
        *_RECENCY_ORDER,
    )
    return get_latest_per_key(icp_leads, ["email"], ["booked", *_RECENCY_ORDER]).drop(
        "booked", "lead_id"
    )


def get_lead_pageviews(
    events: DataFrame, leads: DataFrame, unique_leads: DataFrame, site: SiteSettings
) -> DataFrame:
    """Return the leads' site, app and docs page views, attributing each visitor ID to its latest submitter."""
    submissions = (
        _filter_identified_icp_leads(leads)
        .where(is_non_empty("visitor_id"))
        .select("visitor_id", "email", *_RECENCY_ORDER)
    )
    visitor_emails = get_latest_per_key(
        submissions, ["visitor_id"], _RECENCY_ORDER
    ).drop(*_RECENCY_ORDER)
    visitors = materialize(
        skew_safe_join(
            materialize_for_skew_check(visitor_emails),
            unique_leads.drop("heard_about"),
            ["email"],
            "inner",
        )
    )

    host, path = F.col("host"), F.col("page_path")
    page = F.when(host == site.host, normalize_path(path, site)).otherwise(
        F.concat(host, path)
    )
    is_valid_view = (
        host.isin(*site.all_hosts)
        & (F.col("event_name") == PAGE_VIEW)
        & has_session()
        & path.isNotNull()
    )
    views = skew_safe_join(
        events.where(is_valid_view).select(*SESSION_KEY, "ts", page.alias("path")),
        visitors,
        ["visitor_id"],
        "inner",
    )
    return (
        build_walk(group_views_by_session(materialize_for_skew_check(views)))
        .rows()
        .select(
            "email",
            F.concat_ws("|", *SESSION_KEY).alias("session_key"),
            "view_no",
            F.substring_index(F.col("ts").cast("string"), ".", 1).alias("ts_utc"),
            F.col("path").alias("page"),
            dwell_seconds(site.max_dwell_s).alias("dwell_s"),
            "status",
            "submitted_at",
        )
    )


def _add_line_numbers(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Add an increasing ``line_no``, which may have gaps. ``sort_cols`` must order the rows without ties."""
    return df.orderBy(*sort_cols).withColumn(
        "line_no", F.monotonically_increasing_id() + 1
    )


def build_lead_files(tables: Tables, site: SiteSettings, output: Output) -> DataFrame:
    """Atomically replace both files, unless a newer build wrote them, and return the lead page views.

    The files contain PII, so they are written to the private folder ``LEAD_FILES``, each as a folder of CSV part files.
    """
    require_settings(tables=tables, site=site, output=output)
    with scratch_scope() as retain:
        unique_leads = materialize(deduplicate_leads_by_email(tables.leads))
        views = retain(
            materialize(
                get_lead_pageviews(tables.web_events, tables.leads, unique_leads, site)
            )
        )

        def write_files(folder: str) -> None:
            write_csv(
                _add_line_numbers(views, "session_key", "view_no").select(
                    *JOURNEY_PAGES
                ),
                f"{folder}/{PAGES_FILE}",
            )
            write_csv(
                _add_line_numbers(unique_leads, "email").select(*VISITOR_OUTCOMES),
                f"{folder}/{OUTCOMES_FILE}",
            )

        versions = output.versions(LEAD_FILES)
        if not versions.outdates(output.built_at):
            versions.add(output.built_at, write_files)
            versions.tidy()
        return views
