"""Base class and helpers for checkpointed streaming jobs with idempotent micro-batches."""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwalk.settings import require_settings
from clickwalk.sinks.scratch import scratch_scope

_WEEK_SECONDS = 7 * 86_400
_SESSION_SHARDS = 256
_HOUR_SECONDS = 3600
_MAX_ID_RANGES = 32


def session_shard() -> Column:
    """Return the ``shard`` column that partitions session state.

    Session ids are start times, so sessions are sharded by start week and a batch touches few shards. Other
    kinds of id weaken partition pruning but not correctness: a session's rows always share a shard.
    """
    week = (F.col("session_id") / _WEEK_SECONDS).cast("bigint")
    return F.pmod(week, F.lit(_SESSION_SHARDS)).cast("int").alias("shard")


def session_range_filter(df: DataFrame) -> Column:
    """Build a pushdown predicate for page skipping from a few ``session_id`` ranges that cover all ids in ``df``.

    Ids are bucketed by hour, with one bucket per hour that the shards span. Ranges are split only at the widest gaps.
    """
    num_buckets = _SESSION_SHARDS * _WEEK_SECONDS // _HOUR_SECONDS
    buckets = df.groupBy(
        F.pmod(F.floor(F.col("session_id") / _HOUR_SECONDS), F.lit(num_buckets))
    )
    bounds = sorted(
        min_max
        for _, *min_max in buckets.agg(
            F.min("session_id"), F.max("session_id")
        ).collect()
    )
    if not bounds:
        return F.lit(False)
    lows = [low for low, _ in bounds]
    highs = list(accumulate((high for _, high in bounds), max))
    splits = sorted(
        sorted(range(1, len(bounds)), key=lambda i: highs[i - 1] - lows[i])[
            : _MAX_ID_RANGES - 1
        ]
    )
    ranges = zip([0, *splits], [*splits, len(bounds)], strict=True)
    return reduce(
        operator.or_,
        (
            F.col("session_id").between(lows[start], highs[end - 1])
            for start, end in ranges
        ),
    )


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder`` and resumes from there on restart.

    Spark replays an interrupted batch with the same batch id. Each table commits a batch only once,
    so a replay completes any unfinished writes without double counting.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        require_settings(folder=folder)
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs. Doing this on the stream allows pushdown to the scan."""

    @abstractmethod
    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        """Update the stored tables with one micro-batch of prepared rows."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or keep running if ``every`` is a trigger interval such as '10 minutes'."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.apply(str(batch_id), batch_df)

        writer = self.prepare(*streams).writeStream.foreachBatch(process_batch)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data and block until the query finishes."""
        self.start(*streams).awaitTermination()
