"""Ingest event batches into a table partitioned by date."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from clickwalk.functions.dates import date_literal
from clickwalk.functions.text import first_match
from clickwalk.operators.pageviews import has_session
from clickwalk.operators.reshape import union_with_label
from clickwalk.operators.skew import (
    find_hot_keys,
    get_hot_key_threshold,
    get_shuffle_partitions,
)
from clickwalk.parallel import run_concurrently
from clickwalk.sinks.scratch import materialize
from clickwalk.sinks.stored_tables import AppendTable
from clickwalk.sources.schemas import WEB_EVENTS
from clickwalk.streaming.job import StreamJob

_CONTENT_COLUMNS = [name for name in WEB_EVENTS if name != "loaded_at"]
_DATE_FIRST_COLUMNS = [
    "event_date",
    *(name for name in _CONTENT_COLUMNS if name != "event_date"),
]
_EVENT_SCHEMA = {"event_key": "binary", **WEB_EVENTS}
_QUARANTINE_SCHEMA = _EVENT_SCHEMA | {"reason": "string"}
_METRIC_NAMES = ("received", "stored", "quarantined", "duplicates", "late")
# Fewer rows than this do not justify a separate task and output file.
_MIN_TASK_ROWS = 10_000
# Up to this fraction of a batch, materializing a subset of rows is cheaper than rescanning the batch for them.
_MAX_ISOLATED_FRACTION = 0.25


def _with_event_key(df: DataFrame) -> DataFrame:
    content = F.to_json(
        F.struct(*_CONTENT_COLUMNS),
        {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
    )
    return df.withColumn("event_key", F.unhex(F.sha2(content, 256)))


def _event_date_in(days: Sequence[date | None]) -> Column:
    """Return a predicate that checks whether ``event_date`` is in ``days``. It never evaluates to null."""
    day = F.col("event_date")
    return (
        F.when(day.isNull(), None in days).otherwise(day.isin(list(filter(None, days))))
        if days
        else F.lit(False)
    )


def _compute_daily_stats(df: DataFrame) -> DataFrame:
    """Compute the row count ``n`` and the duplicate bound ``most_copies`` per ``event_date`` and ``has_session``.

    Duplicates share a hash bucket, so the largest bucket is an upper bound on the copies of any one event.
    Without a hot key, it holds at most about half of a task's share of the rows.
    """
    bucket = F.pmod(
        F.xxhash64(*_CONTENT_COLUMNS),
        F.lit(2 * get_shuffle_partitions(df.sparkSession)),
    )
    bucket_counts = df.groupBy(
        "event_date", has_session().alias("has_session"), bucket
    ).count()
    aggregations = F.sum("count").alias("n"), F.max("count").alias("most_copies")
    return bucket_counts.groupBy("event_date", "has_session").agg(*aggregations)


def _deduplicate_hot_keys(
    df: DataFrame, stats: Sequence[Row]
) -> tuple[DataFrame, Sequence[Row]]:
    """Deduplicate events with too many copies for one task by map-side aggregation, keeping the first ``loaded_at``.

    Only dates that could contain a hot key according to ``stats`` are scanned. Return the remaining rows and
    their daily stats.
    """
    threshold = get_hot_key_threshold(df.sparkSession, sum(row.n for row in stats))
    candidate_days = [row.event_date for row in stats if row.most_copies >= threshold]
    hot_keys = find_hot_keys(df.where(_event_date_in(candidate_days)), _CONTENT_COLUMNS)
    if not hot_keys:
        return df, stats
    earliest = (
        df.where(hot_keys.matches())
        .groupBy(*_CONTENT_COLUMNS)
        .agg(F.min("loaded_at").alias("loaded_at"))
    )
    remaining = df.where(~hot_keys.matches()).unionByName(materialize(earliest))
    return remaining, _compute_daily_stats(remaining).collect()


def _repartition_by_day(df: DataFrame, stats: Sequence[Row]) -> DataFrame:
    """Add a ``task`` partition id and repartition by it, so partitions are evenly sized and span few dates.

    Each date gets a contiguous offset range sized by its row count, and a row's content hash sets its offset in it.
    Range partitioning would evaluate ``df`` an extra time just to sample it.
    """
    counts: Counter[date] = Counter()
    for row in stats:
        counts[row.event_date or date.min] += row.n
    num_tasks = min(
        get_shuffle_partitions(df.sparkSession),
        math.ceil(counts.total() / _MIN_TASK_ROWS),
    )
    if num_tasks <= 1:
        return df.withColumn("task", F.lit(0)).repartition(1)
    map_entries, start = [], 0
    for day, size in sorted(counts.items()):
        map_entries += [
            date_literal(day),
            F.struct(F.lit(start).alias("start"), F.lit(size).alias("size")),
        ]
        start += size
    offset_range = F.create_map(*map_entries)[
        F.coalesce("event_date", date_literal(date.min))
    ]
    offset = offset_range["start"] + F.pmod(
        F.xxhash64(*_CONTENT_COLUMNS), offset_range["size"]
    )
    return df.withColumn(
        "task", (offset * num_tasks / counts.total()).cast("int")
    ).repartitionById(num_tasks, "task")


def _deduplicate_events(df: DataFrame, stats: Sequence[Row]) -> DataFrame:
    """Deduplicate events and add ``event_key``. A single shuffle co-locates duplicates and clusters rows by date."""
    window = Window.partitionBy(*_DATE_FIRST_COLUMNS, "task").orderBy(
        F.asc_nulls_last("loaded_at")
    )
    ranked = _repartition_by_day(df, stats).withColumn(
        "copy", F.row_number().over(window)
    )
    # Add the digest after the shuffle because it does not compress.
    return _with_event_key(ranked.where(F.col("copy") == 1).drop("copy", "task"))


class EventIngest(StreamJob):
    """Deduplicates events, keeping their first delivery time, and quarantines those without a session.

    The feed has no event id, so rows that differ only in ``loaded_at`` are the same event, and ``event_key`` is
    the SHA-256 of the other columns. Duplicates have the same date, so a batch is checked only against the
    ``event_key`` column of the date partitions it touches, however old they are. They also have the same visitor
    and session ids, so each table is deduplicated independently and written without a staging table.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.events = AppendTable(
            spark, f"{folder}/events", _EVENT_SCHEMA, partition="event_date"
        )
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA, partition="event_date"
        )
        self._receipts = AppendTable(
            spark,
            f"{folder}/receipts",
            {"event_date": "date"} | dict.fromkeys(_METRIC_NAMES, "bigint"),
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.select(*WEB_EVENTS)

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        received_stats = materialize(_compute_daily_stats(batch_df))
        existing_days = self._reopened(
            self.events, self.events.partitions_of(received_stats)
        )
        incoming, stats = _deduplicate_hot_keys(batch_df, received_stats.collect())
        # Rows that lack a session or need a key lookup are read several times, so materialize them if they are few.
        isolated = incoming.where(~has_session() | _event_date_in(existing_days))
        isolated_count = sum(
            row.n
            for row in stats
            if not row.has_session or row.event_date in existing_days
        )
        if existing_days and isolated_count <= _MAX_ISOLATED_FRACTION * sum(
            row.n for row in stats
        ):
            isolated = materialize(isolated)
        reason = first_match(
            [
                (F.isnull("visitor_id"), "no visitor id"),
                (F.isnull("session_id"), "no session id"),
            ]
        )

        def append_new_events(
            table: AppendTable, df: DataFrame, with_session: bool
        ) -> None:
            in_scope = has_session() == with_session
            table_stats = [r for r in stats if r.has_session == with_session]
            days = [row.event_date for row in table_stats]
            new = _deduplicate_events(
                self._unknown(
                    table, df.where(in_scope), isolated.where(in_scope), days
                ),
                table_stats,
            )
            table.append(batch_id, new.withColumn("reason", reason), gathered=True)

        run_concurrently(
            self.spark,
            lambda: append_new_events(self.events, incoming, with_session=True),
            lambda: append_new_events(self.quarantine, isolated, with_session=False),
        )
        self._receipts.append(batch_id, self._receipt(batch_id, received_stats))

    def current(self) -> DataFrame:
        """Return ingestion metrics per date. ``late`` counts stored events that arrived more than a day late."""
        return (
            self._receipts.read()
            .groupBy("event_date")
            .agg(*(F.sum(name).alias(name) for name in _METRIC_NAMES))
        )

    @staticmethod
    def _reopened(table: AppendTable, days: list[date]) -> list[date]:
        """Return the ``days`` that already have a partition in ``table``."""
        partitions = {
            day
            for batch_id in table.batches()
            for day in table.batch_partitions(batch_id)
        }
        return [day for day in days if str(day) in partitions]

    @classmethod
    def _unknown(
        cls, table: AppendTable, df: DataFrame, candidates: DataFrame, days: list[date]
    ) -> DataFrame:
        """Return the rows of ``df`` whose event is not yet in ``table``. ``days`` lists the dates in ``df``.

        Only rows for existing partitions need a lookup. They are read from ``candidates``, which must contain them all.
        """
        existing_days = cls._reopened(table, days)
        if not existing_days:
            return df
        needs_lookup = _event_date_in(existing_days)
        keys = table.read(existing_days).select("event_key")
        new = (
            _with_event_key(candidates.where(needs_lookup))
            .join(keys, "event_key", "left_anti")
            .drop("event_key")
        )
        return (
            new if existing_days == days else df.where(~needs_lookup).unionByName(new)
        )

    def _receipt(self, batch_id: str, received_stats: DataFrame) -> DataFrame:
        """Compute a batch's metrics from the rows it wrote, so that a replay produces the same counts."""
        stored = self.events.read_batch(batch_id)
        one = F.lit(1).alias("n")
        is_late = F.datediff(F.to_date("loaded_at"), "event_date") > 1
        not_late = F.lit(False).alias("late")
        inputs = {
            "received": received_stats.select("event_date", "n", not_late),
            "stored": stored.select("event_date", one, is_late.alias("late")),
            "quarantined": self.quarantine.read_batch(batch_id).select(
                "event_date", one, not_late
            ),
        }
        totals = (
            F.sum(F.when(F.col("what") == name, F.col("n")).otherwise(0)).alias(name)
            for name in inputs
        )
        metrics = (
            union_with_label("what", inputs)
            .groupBy("event_date")
            .agg(*totals, F.count_if("late").alias("late"))
        )
        return metrics.withColumn(
            "duplicates", F.col("received") - F.col("stored") - F.col("quarantined")
        )
