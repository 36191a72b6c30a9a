"""Build the nightly lead report on form submissions, booking rates and lead journeys."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clickwalk.jobs.output import Output
from clickwalk.jobs.sections import pseudonymize_document
from clickwalk.parallel import run_concurrently
from clickwalk.reports import lead_journeys
from clickwalk.reports.leads import (
    ICP_BREAKDOWNS,
    TEAM_BREAKDOWN,
    compute_booking_rates,
    compute_breakdowns,
    size_bands,
    weekly_leads,
)
from clickwalk.settings import SiteSettings, require_settings
from clickwalk.sinks.documents import RenderedList, records, render_list
from clickwalk.sinks.scratch import materialize, scratch_scope
from clickwalk.sources.literals import create_local_df
from clickwalk.sources.tables import Tables

DOCUMENT_KEY = "lead-report"

_SUMMARY_SCHEMA = (
    "first_day date, last_day date, routed bigint, icp bigint, icp_booked bigint, weeks bigint, "
    "journeys_since date, journey_eligible bigint, journey_ok bigint, coverage double"
)


def _build_journey_sections(
    leads: DataFrame, events: DataFrame, site: SiteSettings
) -> tuple[Row, dict]:
    journeys = materialize(lead_journeys.lead_journeys(leads, events, site))
    coverage, shape, landing_pages = run_concurrently(
        leads.sparkSession,
        lead_journeys.journey_coverage(leads, journeys, events).first,
        lambda: lead_journeys.journey_shape(journeys).first(),
        lambda: records(lead_journeys.landing_pages(journeys).orderBy("place")),
    )
    return coverage, {"shape": shape.asDict(), "landing": landing_pages}


def _build_breakdown_sections(leads: DataFrame) -> dict[str, RenderedList]:
    """Render the breakdowns on executors, because some list every free-text value that leads entered."""
    breakdowns = materialize(compute_breakdowns(leads))
    dimensions = [*ICP_BREAKDOWNS, TEAM_BREAKDOWN]
    sections = (
        breakdowns.where(F.col("dimension") == name).drop("dimension").orderBy("place")
        for name in dimensions
    )
    return dict(
        zip(
            dimensions,
            run_concurrently(
                leads.sparkSession, *(partial(render_list, df) for df in sections)
            ),
            strict=True,
        )
    )


@scratch_scope()
def build_lead_report(tables: Tables, site: SiteSettings, output: Output) -> DataFrame:
    """Publish the report, which has no per-lead rows, and return a single summary row."""
    require_settings(tables=tables, site=site, output=output)
    leads, events = tables.leads, tables.web_events
    submitted_date = F.to_date("submitted_at")
    (coverage, journeys), breakdowns, rates, weeks, sizes, date_range = (
        run_concurrently(
            output.spark,
            lambda: _build_journey_sections(leads, events, site),
            lambda: _build_breakdown_sections(leads),
            lambda: {
                rate.pop("segment"): rate
                for rate in records(compute_booking_rates(leads).orderBy("segment"))
            },
            lambda: records(weekly_leads(leads).orderBy("week_start")),
            lambda: records(size_bands(leads).orderBy("place")),
            leads.agg(
                F.min(submitted_date).alias("first_day"),
                F.max(submitted_date).alias("last_day"),
            ).first,
        )
    )
    meta = date_range.asDict() | coverage.asDict()
    document = {
        "meta": meta,
        "funnel": rates,
        "weekly": weeks,
        **journeys,
        **breakdowns,
        "size_bands": sizes,
    }
    output.publish({DOCUMENT_KEY: pseudonymize_document(document, site)})

    totals = {
        "routed": rates["all"]["routed"],
        "icp": rates["icp"]["routed"],
        "icp_booked": rates["icp"]["booked"],
        "weeks": len(weeks),
    }
    return create_local_df(output.spark, [meta | totals], _SUMMARY_SCHEMA)
