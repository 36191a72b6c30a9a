"""Reshape results for reporting: labelled unions, exploded groups, gap filling and shares of totals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwalk.sources.literals import create_local_df

# Label of the grand total row.
OVERALL = "(all)"


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables that have the same columns, prepending each table's name as ``label_col``."""
    labelled = (
        table.select(F.lit(name).alias(label_col), "*")
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def _build_conditional_array(items: Iterable[tuple[Column, Column]]) -> Column:
    """Build an array of the items whose condition holds, avoiding higher-order functions so that codegen applies."""
    return F.concat(
        *(
            F.when(condition, F.array(item)).otherwise(F.array())
            for condition, item in items
        )
    )


def explode_groups(conditions: Mapping[str, Column]) -> Column:
    """Explode a row into one row per group whose condition it meets. Groups may overlap."""
    return F.explode(
        _build_conditional_array(
            (condition, F.lit(name)) for name, condition in conditions.items()
        )
    )


def explode_with_overall(column: str) -> Column:
    """Explode a row into two: one with its own ``column`` value and one with ``OVERALL``."""
    return F.explode(F.array(column, F.lit(OVERALL)))


def explode_records(*records: tuple[Column, Mapping[str, object]]) -> Column:
    """Explode a row into one row per (condition, fields) record whose condition holds, in a single pass."""
    structs = (
        (
            condition,
            F.struct(*(F.lit(value).alias(name) for name, value in fields.items())),
        )
        for condition, fields in records
    )
    return F.inline(_build_conditional_array(structs))


def fill_missing_categories(
    counts: DataFrame, column: str, values: Sequence[object]
) -> DataFrame:
    """Return exactly one row for each of ``values`` in ``column``, filling missing counts with zero."""
    dtypes = dict(counts.dtypes)
    categories = create_local_df(
        counts.sparkSession, [[value] for value in values], f"{column} {dtypes[column]}"
    )
    return categories.join(counts, column, "left").fillna(0)


def share_of_total(count_col: str, group_cols: Sequence[str] = ()) -> Column:
    """Return a count's share of its group's total. Use only for reports with a small, fixed number of rows."""
    return F.try_divide(
        count_col, F.sum(count_col).over(Window.partitionBy(*group_cols))
    )


def fill_gaps(
    df: DataFrame,
    group_cols: Sequence[str],
    period_col: str,
    step_days: int,
    until: Column | None = None,
) -> DataFrame:
    """Add zero-filled rows for the periods missing from each time series, whose dates are ``step_days`` apart.

    A series runs from its first row to its last, or to the period ``until``. It has one row per period,
    so the size of its window partition is bounded by the date range.
    """
    start = F.col(period_col)
    gap_end = F.date_sub(
        F.lead(period_col).over(Window.partitionBy(*group_cols).orderBy(period_col)),
        step_days,
    )
    date_ranges = df.withColumn(
        "_last", F.coalesce(gap_end, start if until is None else until)
    )
    periods = date_ranges.withColumn(
        "_offset",
        F.explode(F.sequence(F.lit(0), F.datediff("_last", start), F.lit(step_days))),
    )
    value_cols = [
        name for name in df.columns if name != period_col and name not in group_cols
    ]
    return periods.select(
        *group_cols,
        F.date_add(start, "_offset").alias(period_col),
        *(
            F.when(F.col("_offset") == 0, F.col(name)).otherwise(0).alias(name)
            for name in value_cols
        ),
    )
