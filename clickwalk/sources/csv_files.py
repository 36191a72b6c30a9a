"""Readers for the two lead CSV files and the visitor exports. Columns are resolved from each file's own header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwalk.errors import SchemaError
from clickwalk.sinks.files import Location
from clickwalk.sources.csv_records import CsvLayout, CsvRecords, read_csv_records
from clickwalk.sources.schemas import EXPORTED_VISIT, JOURNEY_PAGES, VISITOR_OUTCOMES

PAGES_FILE = "journey_pages.csv"
OUTCOMES_FILE = "visitor_outcomes.csv"
EXPORT_FILE_PATTERN = "*Visitors Export*.csv"

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_PAGES_LAYOUT = CsvLayout(
    JOURNEY_PAGES, ("ts_utc", _DATE_PATTERN), optional={"line_no", "email"}
)
_OUTCOMES_LAYOUT = CsvLayout(
    VISITOR_OUTCOMES,
    ("email", "@"),
    optional={"line_no", "heard_about", "submitted_at"},
)
_EXPORTS_LAYOUT = CsvLayout(
    EXPORTED_VISIT, ("visited_at", _DATE_PATTERN), separator=";"
)


def _read_lead_file(spark: SparkSession, path: str, layout: CsvLayout) -> CsvRecords:
    """Read a file or a directory of part files. A missing ``line_no`` defaults to the record's read position."""
    records = read_csv_records(spark, path, layout)
    if not records.files:
        raise SchemaError(f"{path} has no header")
    return CsvRecords(
        records.rows.withColumn("line_no", F.coalesce("line_no", "position")),
        records.files,
    )


def read_lead_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read page views of known leads. Malformed records have only their location, ``fault`` and ``unparsed`` text."""
    return _read_lead_file(spark, path, _PAGES_LAYOUT).rows.drop("position")


def read_lead_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Read the outcomes of known leads.

    Raises:
        SchemaError: On the first malformed record. Skipping it is unsafe because any record may override another.
    """
    return (
        _read_lead_file(spark, path, _OUTCOMES_LAYOUT)
        .require_sound()
        .select(*VISITOR_OUTCOMES)
    )


def read_visitor_exports(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """Read all export files in ``folder``. Return the records in the ``visitor_exports`` schema and the file count.

    Raises:
        SchemaError: If a file is missing a column, has a malformed record, or would be skipped by Spark as hidden.
    """
    if hidden_files := (
        Location(spark, folder) / f"[._]{EXPORT_FILE_PATTERN}"
    ).matches():
        raise SchemaError(
            f"{folder}/{hidden_files[0]} must be renamed, as Spark skips names that begin with '.' or '_'"
        )
    records = read_csv_records(spark, folder, _EXPORTS_LAYOUT, EXPORT_FILE_PATTERN)
    file_name = F.url_decode(
        F.replace(F.substring_index("file_path", "/", -1), F.lit("+"), F.lit("%2B"))
    )
    return (
        records.require_sound().select(file_name.alias("export_file"), *EXPORTED_VISIT),
        records.files,
    )
