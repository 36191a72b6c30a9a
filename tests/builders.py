"""Helpers for building small, hand-written test inputs."""

from __future__ import annotations

import csv
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clickwalk.settings import EXAMPLE_SITE
from clickwalk.sources.literals import create_local_df
from clickwalk.sources.schemas import TABLES, to_ddl

SITE = EXAMPLE_SITE
APP = "dashboard.example.com/logs"
DOCS = "docs.example.com/guide"
# A Monday.
START = datetime(2025, 3, 3, 12)


def at(seconds: float = 0, days: int = 0) -> datetime:
    return START + timedelta(days, seconds)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Columns missing from a row are null."""
    return create_local_df(spark, rows, to_ddl(TABLES[name]))


def event(
    path: str | None, seconds: float = 0, days: int = 0, **overrides: object
) -> dict:
    """Build a web event, defaulting to an on-site page view in session ('v', 1)."""
    ts = at(seconds, days)
    defaults = {
        "visitor_id": "v",
        "session_id": 1,
        "event_name": "page_view",
        "host": SITE.host,
    }
    return (
        defaults
        | {
            "page_path": path,
            "ts": ts,
            "event_date": ts.date(),
            "loaded_at": at(days=days + 1),
        }
        | overrides
    )


def visit(*paths: str, **overrides: object) -> list[dict]:
    """Build one page view per path, one second apart."""
    return [event(path, second, **overrides) for second, path in enumerate(paths)]


def make_lead_pages(spark: SparkSession, *sessions: tuple[str, list[str]]) -> DataFrame:
    """Build the `journey_pages` table from (email, pages) sessions, one session per day."""
    records = [
        {
            "email": email,
            "session_key": str(day),
            "ts_utc": str(at(second, day)),
            "page": page,
        }
        for day, (email, pages) in enumerate(sessions)
        for second, page in enumerate(pages)
    ]
    return table(
        spark,
        "journey_pages",
        [record | {"line_no": line_no} for line_no, record in enumerate(records)],
    )


def make_export_record(*paths: str, **overrides: object) -> dict:
    """Build a visitor export record with the given paths as its viewed pages."""
    urls = ",".join(f"https://{SITE.host}{path}" for path in paths)
    return {"export_file": "Visitors Export.csv", "pages_viewed": urls} | overrides


def write_csv(
    path: Path, records: list[dict], encoding: str = "utf-8", **dialect: object
) -> str:
    """Write records to CSV, using the first record's keys as the header, and return the file path."""
    with path.open("w", encoding=encoding, newline="") as file:
        writer = csv.DictWriter(file, list(records[0]), **dialect)
        writer.writeheader()
        writer.writerows(records)
    return str(path)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    collected = map(tuple, df.select(*columns or "*").collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )
