"""Weekly row count documents: a minimal live view, and the read pattern that every dashboard uses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwalk.functions.dates import time_literal, week_start
from clickwalk.sinks.document_store import DocumentStore
from clickwalk.sinks.documents import Document, records

_DOCUMENT_SCHEMA = "weekly array<struct<week_start: date, n: bigint>>"


def build_volume_document(df: DataFrame, time_col: str, built_at: datetime) -> Document:
    """Build a document of weekly row counts as of ``built_at``."""
    weekly_counts = (
        df.where(F.col(time_col) <= time_literal(built_at))
        .groupBy(week_start(time_col))
        .agg(F.count("*").alias("n"))
    )
    return {"weekly": records(weekly_counts.orderBy("week_start"))}


def read_served_volumes(store: DocumentStore, snapshots: DocumentStore) -> DataFrame:
    """Read the weekly counts served for each key, with their source (live or snapshot) and build time."""
    served_df = store.serve(snapshots, _DOCUMENT_SCHEMA, required_section="weekly")
    return served_df.select(
        "payload_key", F.inline("document.weekly"), "served", "built_at"
    )
