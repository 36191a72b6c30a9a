"""Skew-safe window functions that stay distributed when one group holds much of a table.

Spark runs a window partition in a single task. :class:`OrderedGroups` uses plain windows for non-skewed
groups, which all share one shuffle and one sort, and splits each hot group into consecutive slices.
The same windows run within every slice; one summary row per slice then carries over state from the
preceding and following slices. The result is identical to a window over the whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickwalk.operators.skew import HotKeys, find_hot_keys, skew_safe_join
from clickwalk.sinks.scratch import materialize

_SLICE = "_slice"
_TIE = "_tie"
# Slices are hash-partitioned across tasks, so each task needs several to balance the load.
_SLICES_PER_TASK = 4

Value = Column | str


@dataclass(frozen=True)
class WindowMeasure:
    """A window function, with the logic to merge its partial results across slices.

    Attributes:
        within: Computes the value over an ordered window of rows.
        summary: Aggregates one slice, given the rows' sort key.
        across: Computes a slice's carry-over value, given the summaries and an ordered window of slices.
        combine: Computes the final value from the within-slice value and the carry-over value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Value) -> WindowMeasure:
    """Return the cumulative sum through the current row, or 0 if all values so far are null."""
    return WindowMeasure(
        within=lambda row_window: F.coalesce(
            F.sum(value).over(_running_frame(row_window)), F.lit(0)
        ),
        summary=lambda _sort_key: F.sum(value),
        across=lambda sums, slice_window: F.sum(sums).over(
            _preceding_frame(slice_window)
        ),
        combine=lambda local_sum, preceding_sum: local_sum
        + F.coalesce(preceding_sum, F.lit(0)),
    )


def running_count(condition: Column) -> WindowMeasure:
    """Return the cumulative count of rows that match ``condition``, through the current row."""
    return running_sum(condition.cast("int"))


def position() -> WindowMeasure:
    """Return the 1-based row number within the group."""
    return running_sum(F.lit(1))


def previous_non_null(value: Value) -> WindowMeasure:
    """Return the last non-null value before the current row."""
    return WindowMeasure(
        within=lambda row_window: F.last(value, ignorenulls=True).over(
            _preceding_frame(row_window)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(F.isnotnull(value), sort_key)),
        across=lambda last_values, slice_window: F.last(
            last_values, ignorenulls=True
        ).over(_preceding_frame(slice_window)),
        combine=F.coalesce,
    )


def following(value: Value) -> WindowMeasure:
    """Return the next row's value (``lead``), or null on a group's last row. ``value`` must not be null."""
    return WindowMeasure(
        within=lambda row_window: F.lead(value).over(row_window),
        summary=lambda sort_key: F.min_by(value, sort_key),
        across=lambda first_values, slice_window: F.lead(first_values).over(
            slice_window
        ),
        combine=F.coalesce,
    )


def first(value: Value) -> WindowMeasure:
    """Return the value from the group's first row."""
    return replace(
        group_aggregate(F.first, value),
        summary=lambda sort_key: F.min_by(value, sort_key),
    )


def last(value: Value) -> WindowMeasure:
    """Return the value from the group's last row."""
    return replace(
        group_aggregate(F.last, value),
        summary=lambda sort_key: F.max_by(value, sort_key),
    )


def group_aggregate(agg_func: Callable[[Value], Column], value: Value) -> WindowMeasure:
    """Aggregate the whole group. ``agg_func`` must be able to merge its own partial results, like sum, min or max."""
    return WindowMeasure(
        within=lambda row_window: agg_func(value).over(_unbounded_frame(row_window)),
        summary=lambda _sort_key: agg_func(value),
        across=lambda partial, slice_window: agg_func(partial).over(
            _unbounded_frame(slice_window)
        ),
        combine=lambda _local_value, group_value: group_value,
    )


def _split_into_slices(
    df: DataFrame, order_cols: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Range-partition hot rows into numbered slices, materialized so that every consumer sees the same boundaries."""
    # A hashed row id lets even long runs of identical rows be split. It also keeps them from compressing
    # so well that AQE coalesces their slices again. Materializing it keeps it stable across task
    # retries and avoids rescanning the source when Spark samples the range boundaries.
    salted = materialize(
        df.withColumn(_TIE, F.xxhash64(F.monotonically_increasing_id()))
    )
    partitioned = salted.repartitionByRange(
        hot_keys.tasks * _SLICES_PER_TASK, *hot_keys.columns, *order_cols, _TIE
    )
    return materialize(partitioned.withColumn(_SLICE, F.spark_partition_id()))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted by the ``order`` columns, ascending.

    Rows that tie in the sort order must be interchangeable for the measures computed on them.

    Attributes:
        ordinary: The rows of the non-skewed groups, each of which fits in one task.
        sliced: The rows of the hot groups, if there are any, with their slice numbers.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> OrderedGroups:
        """Group ``df`` by ``keys``. Hot key detection rescans ``df``, so it should be cheap to compute."""
        hot_keys = find_hot_keys(df, keys)
        if not hot_keys:
            return cls(keys, order_cols, df)
        is_hot = hot_keys.matches()
        return cls(
            keys,
            order_cols,
            df.where(~is_hot),
            _split_into_slices(df.where(is_hot), order_cols, hot_keys),
        )

    def rows(self) -> DataFrame:
        """Return all rows as a single DataFrame."""
        return (
            self.ordinary
            if self.sliced is None
            else self.ordinary.unionByName(self.sliced.drop(_SLICE, _TIE))
        )

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows; later measures see only those that match."""
        return self._each(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> OrderedGroups:
        """Add or replace columns that depend only on the current row."""
        return self._each(lambda df: df.withColumns(columns))

    def annotate(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add one column for each measure."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        columns = {name: measure.within(window) for name, measure in measures.items()}
        sliced = None if self.sliced is None else self._annotate_slices(measures)
        return replace(self, ordinary=self.ordinary.withColumns(columns), sliced=sliced)

    def join(
        self, lookup: DataFrame, on: Sequence[str], how: str = "left"
    ) -> OrderedGroups:
        """Join a lookup table that is unique on the join keys ``on``, which are some or all of the group keys."""
        on = list(on)
        if set(on) == set(self.keys):
            ordinary = self.ordinary.join(lookup, on, how)
        else:
            ordinary = skew_safe_join(self.ordinary, lookup, on, how)
        if self.sliced is None:
            return replace(self, ordinary=ordinary)
        # Both broadcasts hold at most one row per hot key, so they are bounded by the shuffle partition count.
        hot_lookup = lookup.join(
            F.broadcast(self.sliced.select(*on).distinct()), on, "left_semi"
        )
        return replace(
            self,
            ordinary=ordinary,
            sliced=self.sliced.join(F.broadcast(materialize(hot_lookup)), on, how),
        )

    def concatenate(
        self, column: str, separator: str, output_col: str, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per group, with a string column's values concatenated in order as ``output_col``.

        ``keep`` lists columns that are constant within a group. A hot group is sorted and concatenated per
        slice; only those partial results are merged into its final row.
        """

        def concat_ordered(
            df: DataFrame,
            extra_keys: Sequence[str],
            order_cols: Sequence[str],
            text_col: str,
        ) -> DataFrame:
            items = F.sort_array(
                F.collect_list(F.struct(*order_cols, F.col(text_col).alias("_text")))
            )
            return df.groupBy(*self.keys, *keep, *extra_keys).agg(
                F.array_join(items["_text"], separator).alias(output_col)
            )

        concatenated = concat_ordered(self.ordinary, [], self.order, column)
        if self.sliced is None:
            return concatenated
        partials = concat_ordered(self.sliced, [_SLICE], self.order, column)
        return concatenated.unionByName(
            concat_ordered(partials, [], [_SLICE], output_col)
        )

    def _each(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        sliced = None if self.sliced is None else transform(self.sliced)
        return replace(self, ordinary=transform(self.ordinary), sliced=sliced)

    def _annotate_slices(self, measures: Mapping[str, WindowMeasure]) -> DataFrame:
        slice_keys = [*self.keys, _SLICE]
        carryover_measures = {
            f"_inherited_{name}": measure for name, measure in measures.items()
        }
        summaries = self.sliced.groupBy(*slice_keys).agg(
            *(
                measure.summary(F.struct(*self.order)).alias(name)
                for name, measure in carryover_measures.items()
            )
        )
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carryovers = summaries.withColumns(
            {
                name: measure.across(F.col(name), slice_window)
                for name, measure in carryover_measures.items()
            }
        )
        row_window = Window.partitionBy(*slice_keys).orderBy(*self.order, _TIE)
        columns = {
            name: measure.combine(
                measure.within(row_window), F.col(f"_inherited_{name}")
            )
            for name, measure in measures.items()
        }
        # The broadcast has at most one row per slice plus one per hot key, regardless of table size.
        # It is an outer join on a unique key, so the optimizer eliminates it when none of these measures are read.
        joined = self.sliced.join(F.broadcast(carryovers), slice_keys, "left")
        return joined.withColumns(columns).drop(*carryover_measures)


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    /,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add running measures to each probe row, computed over its key's events up to and including its timestamp.

    Both tables are unioned into one timeline, so the cost scales with their combined size, whereas a range join
    would pair each probe with every earlier event of its key. They share only the keys and the time column, which
    is the first of ``order_cols``; the others break ties among events. Measures read event
    columns, which are null on probe rows.
    """
    time_col, *tiebreakers = order_cols
    timeline = events.withColumn("_is_probe", F.lit(False)).unionByName(
        probes.withColumn("_is_probe", F.lit(True)), allowMissingColumns=True
    )
    annotated = OrderedGroups.of(
        timeline, keys, [time_col, "_is_probe", *tiebreakers]
    ).annotate(**measures)
    return annotated.rows().where(F.col("_is_probe")).select(*probes.columns, *measures)
