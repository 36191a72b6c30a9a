"""Exact quantiles for columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwalk.operators import sequences as seq
from clickwalk.operators.sequences import OrderedGroups
from clickwalk.operators.skew import materialize_for_skew_check


def _interpolate_quantile(column: str, fraction: float) -> Column:
    """Build an aggregate that linearly interpolates between the two values around a quantile's position."""
    position = (F.col("_total") - 1) * fraction
    is_target_column = F.col("_column") == column
    lower, upper = (
        F.min(F.when(is_target_column & (F.col("_up_to") > rank), F.col("_value")))
        for rank in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * F.max(
        F.when(is_target_column, position - F.floor(position))
    )


def compute_exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], **quantile_specs: tuple[str, float]
) -> DataFrame:
    """Compute each ``name=(column, fraction)`` quantile per group, interpolating linearly and ignoring nulls.

    Spark's built-in ``percentile`` collects a group's distinct values in one task's memory. This instead
    counts each value's frequency and locates the quantiles with a distributed running sum.
    """
    columns = sorted({column for column, _ in quantile_specs.values()})
    frequencies = (
        df.select(*group_cols, *(F.col(column).cast("double") for column in columns))
        .unpivot(list(group_cols), columns, "_column", "_value")
        .where(F.col("_value").isNotNull())
        .groupBy(*group_cols, "_column", "_value")
        .count()
    )
    cumulative = OrderedGroups.of(
        materialize_for_skew_check(frequencies), [*group_cols, "_column"], ["_value"]
    ).annotate(
        _up_to=seq.running_sum("count"), _total=seq.group_aggregate(F.sum, "count")
    )
    quantiles = (
        _interpolate_quantile(*spec).alias(name)
        for name, spec in quantile_specs.items()
    )
    return cumulative.rows().groupBy(*group_cols).agg(*quantiles)
