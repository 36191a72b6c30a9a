"""Latest-record deduplication, top-N selection and ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwalk.operators.sequences import WindowMeasure, OrderedGroups, position
from clickwalk.operators.skew import materialize_for_skew_check


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` for each key, with nulls sorting lowest.

    Partial aggregation runs before the shuffle, so a key with many versions does not cause skew.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_cols))
    return df.groupBy(*keys).agg(latest.alias("_newest")).select(*keys, "_newest.*")


def count_top_values(
    df: DataFrame, column: str, limit: int, weight_col: str | None = None
) -> DataFrame:
    """Return the ``limit`` most frequent non-null values with their count ``n``, breaking ties by ascending value.

    For pre-aggregated input, ``weight_col`` names the column that holds the counts.
    """
    count = F.sum(weight_col) if weight_col else F.count("*")
    counts = df.where(F.isnotnull(column)).groupBy(column).agg(count.alias("n"))
    return counts.orderBy(F.desc("n"), column).limit(limit)


def collect_top_values(
    df: DataFrame, column: str, limit: int, weight_col: str | None = None
) -> list[str]:
    """Collect the values from :func:`count_top_values` into a list, for use as literals in a query plan."""
    return [
        row[column] for row in count_top_values(df, column, limit, weight_col).collect()
    ]


def get_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number as ``place``.

    Spark applies the limit before and after the shuffle, so no task receives a large group in full.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).where(F.col("place") <= limit)


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    score: Column,
    tiebreaker: str,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a per-group row number as ``place``, ordered by descending ``score`` and then ascending ``tiebreaker``.

    Groups may be of any size, and ``group_cols`` may be empty. Additional ``measures`` are computed in the same pass.
    """
    keyed = materialize_for_skew_check(
        df.withColumns({"_group": F.lit(0), "_descending": -score})
    )
    groups = OrderedGroups.of(
        keyed, group_cols or ["_group"], ["_descending", tiebreaker]
    )
    ranked = groups.annotate(place=position(), **measures).rows()
    return ranked.withColumn("place", F.col("place").cast("int")).drop(
        "_group", "_descending"
    )


def with_rank(df: DataFrame, count_col: str) -> DataFrame:
    """Add a rank as ``place``: 1 plus the number of rows with a greater ``count_col``. ``df`` is read twice.

    Ranking only the distinct counts avoids sorting all rows: counts that sum to n have at most about sqrt(2n) values.
    """
    rows_ahead = F.sum("tied").over(Window.orderBy(F.desc(count_col))) - F.col("tied")
    ranks = (
        df.groupBy(count_col)
        .agg(F.count("*").alias("tied"))
        .select(count_col, (rows_ahead + 1).cast("int").alias("place"))
    )
    return df.join(F.broadcast(ranks), count_col).select(*df.columns, "place")
