"""Build the identified-traffic funnel document from a folder of overlapping visitor exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwalk.jobs.output import Output
from clickwalk.jobs.sections import FunnelChart, pseudonymize_document
from clickwalk.parallel import run_concurrently
from clickwalk.reports import exports
from clickwalk.settings import SiteSettings, require_settings
from clickwalk.sinks.scratch import materialize, scratch_scope
from clickwalk.sources.csv_files import read_visitor_exports
from clickwalk.sources.literals import create_local_df

DOCUMENT_KEY = "export-journey"

_SUMMARY_SCHEMA = (
    "files bigint, rows_read bigint, duplicate_rows bigint, empty_or_offsite bigint, included bigint, "
    "confirmed bigint, booked bigint, first_day date, last_day date"
)

log = logging.getLogger(__name__)


def ingest_exports(spark: SparkSession, intake_folder: str) -> DataFrame:
    """Return the deduplicated visits from a folder of export files, logging the number of duplicates dropped."""
    records, file_count = read_visitor_exports(spark, intake_folder)
    visits = materialize(exports.deduplicate_visits(records))
    duplicate_count = visits.agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    log.info(
        "%s: dropped %d duplicate records of %d files",
        intake_folder,
        duplicate_count,
        file_count,
    )
    return visits


@scratch_scope()
def build_export_journey(
    intake_folder: str, site: SiteSettings, output: Output
) -> DataFrame:
    """Write the document without company names, and return a summary row that accounts for every input record."""
    require_settings(intake_folder=intake_folder, site=site, output=output)
    records, file_count = read_visitor_exports(output.spark, intake_folder)
    visits = exports.deduplicate_visits(records)
    visits_with_steps = materialize(
        exports.with_steps(visits, site).select(
            "visited_at", "copies", "paths", "origin"
        )
    )
    funnel, totals = run_concurrently(
        output.spark,
        lambda: FunnelChart.of(
            exports.build_export_funnel(visits_with_steps, site), site.max_steps
        ),
        exports.compute_ingestion_totals(visits_with_steps, site).first,
    )
    funnel.check("exports", totals.included)

    meta = {
        "date_range": [totals.first_day, totals.last_day],
        "sessions": totals.included,
        "files": file_count,
        "rows_read": totals.rows_read,
    }
    excluded = {
        "empty or off-site": totals.empty_or_offsite,
        "duplicate export rows": totals.duplicate_rows,
    }
    sankey = funnel.section(
        "identified", excluded, confirmed=totals.confirmed, booked=funnel.booked
    )
    output.write(
        DOCUMENT_KEY, {"meta": meta, "sankey": pseudonymize_document(sankey, site)}
    )
    return create_local_df(
        output.spark,
        [totals.asDict() | {"files": file_count, "booked": funnel.booked}],
        _SUMMARY_SCHEMA,
    )
