"""Account report job: the qualification funnel from identified visits to target accounts for sales outreach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwalk.jobs.output import Output
from clickwalk.parallel import run_concurrently
from clickwalk.reports import accounts, exports
from clickwalk.settings import require_settings
from clickwalk.sinks.documents import records
from clickwalk.sinks.scratch import scratch_scope
from clickwalk.sources.literals import create_local_df
from clickwalk.sources.tables import Tables

DOCUMENT_KEY = "account-report"
ACCOUNT_TABLE = "accounts_never_converted"


def write_account_list(tables: Tables, output: Output) -> DataFrame:
    """Overwrite the table of qualified, unconverted companies. It contains company names, so it is not published."""
    visits_df = exports.deduplicate_visits(tables.visitor_exports)
    return output.replace_table(
        ACCOUNT_TABLE, accounts.find_unconverted_companies(visits_df, tables.leads)
    )


@scratch_scope()
def build_account_report(tables: Tables, output: Output) -> DataFrame:
    """Write the report as a dated snapshot without company names, and return the qualification stages.

    The report includes the exports' actual date range because a file that hits the row cap silently drops days.
    """
    require_settings(tables=tables, output=output)
    stage_df = accounts.summarize_qualification_stages(
        exports.deduplicate_visits(tables.visitor_exports), tables.leads
    )
    coverage_df = exports.compute_file_date_ranges(
        exports.filter_export_records(tables.visitor_exports)
    ).agg(
        F.array(F.min("first_day"), F.max("last_day")).alias("date_range"),
        F.count("*").alias("files"),
        F.count_if("hit_cap").alias("files_at_row_cap"),
        (F.count_if("hit_cap") > 0).alias("hit_row_cap"),
    )
    stage_rows, meta = run_concurrently(
        output.spark, lambda: records(stage_df), coverage_df.first
    )
    stage_order = list(accounts.SALES_QUALIFICATION.stages())
    stage_rows.sort(key=lambda row: stage_order.index(row["stage"]))
    output.write_snapshot(DOCUMENT_KEY, {"meta": meta.asDict(), "stages": stage_rows})
    return create_local_df(output.spark, stage_rows, stage_df.schema.toDDL())
