"""Input tables, validated against their declared schemas before processing."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwalk.errors import SchemaError
from clickwalk.settings import require_settings
from clickwalk.sources.schemas import TABLES, to_ddl

# The (actual, expected) type pairs that can be cast losslessly.
_ALLOWED_CASTS = {("int", "bigint"), ("timestamp", "timestamp_ntz")}


def _cast_column(name: str, target_type: str) -> Column:
    if target_type == "timestamp_ntz":
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        return (epoch + F.lit(timedelta(microseconds=1)) * F.unix_micros(name)).alias(
            name
        )
    return F.col(name).cast(target_type)


def enforce_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Validate ``df`` against the schema of ``table_name`` and select the declared columns, casting where lossless.

    Raises:
        SchemaError: If any columns are missing or have an incompatible type. The message lists all of them.
    """
    schema = TABLES[table_name]
    actual_types = dict(df.dtypes)
    mismatches = {
        name: expected
        for name, expected in schema.items()
        if actual_types.get(name) != expected
    }
    errors = [
        f"{name} is {actual_types.get(name, 'missing')} (expected {expected})"
        for name, expected in mismatches.items()
        if (actual_types.get(name), expected) not in _ALLOWED_CASTS
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.select(
        *(
            _cast_column(name, mismatches[name]) if name in mismatches else name
            for name in schema
        )
    )


class Tables:
    """Lazily loaded input tables with the schemas declared in :mod:`clickwalk.sources.schemas`.

    ``read_fn`` maps a table name to a DataFrame, so ``Tables(spark.table)`` reads from the catalog. Each table
    is read and validated on first access, so only the tables a job uses need to exist.
    """

    web_events: DataFrame
    campaign_history: DataFrame
    campaign_stats: DataFrame
    journey_pages: DataFrame
    visitor_outcomes: DataFrame
    visitor_exports: DataFrame
    leads: DataFrame
    deals: DataFrame
    sales_calls: DataFrame
    signups: DataFrame
    charges: DataFrame
    product_usage: DataFrame
    search_clicks: DataFrame

    def __init__(self, read_fn: Callable[[str], DataFrame]) -> None:
        self._read = read_fn

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Tables:
        """Load tables from ``<data_dir>/<name>.parquet``, each a file or an optionally partitioned directory.

        Schemas are inferred from the files and then validated, because reading Parquet with an explicit
        schema silently fills missing columns with nulls.
        """
        require_settings(data_dir=data_dir)
        return cls(lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet"))

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(f"no table is called {name}")
        df = enforce_schema(self._read(name), name)
        setattr(self, name, df)
        return df


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``table_name`` as they arrive in ``input_dir`` or its subdirectories."""
    reader = spark.readStream.schema(to_ddl(TABLES[table_name])).option(
        "recursiveFileLookup", True
    )
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(input_dir)
