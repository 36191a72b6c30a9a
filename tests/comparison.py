"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from clickwalk.sources.schemas import TABLES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that both lists contain the same rows in any order, comparing floats within a tolerance."""
    float_cols = {
        index
        for row in (*actual, *expected)
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> str:
        return repr(
            [value for index, value in enumerate(row) if index not in float_cols]
        )

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    diffs = [
        pair
        for pair in zip(actual, expected, strict=False)
        if not all(map(_values_equal, *pair))
    ]
    assert (
        not diffs
    ), f"{len(diffs)} of {len(expected)} rows differ, first (actual, expected): {diffs[0]}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL query result."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, types, strict=True))
        assert_same_rows(actual_df.collect(), expected.fetchall())
