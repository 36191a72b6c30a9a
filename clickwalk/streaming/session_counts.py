"""Incremental session-level counts that stay correct when a session's rows arrive across batches and out of order."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwalk.functions.pages import fine_bucket, bucket_tail_pages
from clickwalk.operators import graph, pageviews
from clickwalk.operators.funnel import count_transitions, aggregate_transitions
from clickwalk.operators.pageviews import SESSION_KEY
from clickwalk.operators.reshape import explode_records
from clickwalk.operators.sessions import build_walk, drop_reloads
from clickwalk.operators.skew import skew_safe_join, materialize_for_skew_check
from clickwalk.settings import SiteSettings
from clickwalk.sinks.stored_tables import AppendTable, SnapshotTable
from clickwalk.sources.schemas import Schema
from clickwalk.streaming.job import StreamJob, session_range_filter, session_shard

_VIEW_SCHEMA = {
    "visitor_id": "string",
    "session_id": "bigint",
    "ts": "timestamp_ntz",
    "path": "string",
}
_BATCHES_PER_TOTAL = 8


class SessionCounts(StreamJob):
    """Maintains a table of counts ``n`` to which each session contributes independently.

    A late row can change anything about its session. For each session in a batch, the previous contribution
    is therefore retracted and recomputed from all of its rows, using the same operators as the batch reports.
    History scans read only the data pages that hold sessions with similar start times.

    Each batch writes only its delta. Deltas are compacted into the counts snapshot every few batches, and pending
    ones are merged on read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, kept: Schema, key_schema: Schema
    ) -> None:
        super().__init__(spark, folder)
        self._key = list(key_schema)
        self._history = AppendTable(
            spark,
            f"{folder}/history",
            {**kept, "shard": "int"},
            "shard",
            ["session_id"],
        )
        self._changes = AppendTable(
            spark, f"{folder}/changes", {**key_schema, "n": "bigint"}
        )
        self._counts = SnapshotTable(
            spark, f"{folder}/counts", {**key_schema, "n": "bigint"}
        )

    @abstractmethod
    def contribution(self, df: DataFrame) -> DataFrame:
        """Compute the counts contributed by the sessions in ``df``."""

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        self._history.append(batch_id, batch_df.select("*", session_shard()))
        incoming = self._history.read_batch(batch_id)
        history = self._history.read(
            self._history.batch_partitions(batch_id), without=batch_id
        )
        history = history.where(session_range_filter(incoming))
        existing = materialize_for_skew_check(
            skew_safe_join(
                history,
                incoming.select(*SESSION_KEY).distinct(),
                SESSION_KEY,
                "left_semi",
            )
        )
        retractions = self.contribution(existing).withColumn("n", -F.col("n"))
        additions = self.contribution(existing.unionByName(incoming))
        self._changes.append(batch_id, self._totals(additions.unionByName(retractions)))
        if len(pending := self._pending_changes()) >= _BATCHES_PER_TOTAL:
            self._counts.merge(
                batch_id, reduce(DataFrame.unionByName, pending), self._totals
            )

    def current(self) -> DataFrame:
        """Return the counts as of the last completed batch."""
        while True:
            compacted_ids = self._counts.batches()
            counts = reduce(
                DataFrame.unionByName, self._pending_changes(), self._counts.read()
            )
            # Retry after a concurrent compaction, since the snapshot and deltas just read may be inconsistent.
            if compacted_ids == self._counts.batches():
                return self._totals(counts)

    def _pending_changes(self) -> list[DataFrame]:
        batch_ids = self._changes.batches()
        compacted_ids = self._counts.batches()
        pending_ids = takewhile(
            lambda batch_id: batch_id not in compacted_ids, reversed(batch_ids)
        )
        return [self._changes.read_batch(batch_id) for batch_id in pending_ids]

    def _totals(self, counts: DataFrame) -> DataFrame:
        return (
            counts.groupBy(*self._key).agg(F.sum("n").alias("n")).where(F.col("n") != 0)
        )


class LiveFunnel(SessionCounts):
    """The all-traffic funnel. ``named_pages`` is fixed because a changing top-N list would relabel historical data."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        site: SiteSettings,
        named_pages: Sequence[str],
    ) -> None:
        touch_schema = _VIEW_SCHEMA | {"event_date": "date", "channel_rank": "int"}
        key_schema = {
            "kind": "string",
            "c": "int",
            "src": "string",
            "dst": "string",
            "truncated": "boolean",
        }
        super().__init__(spark, folder, touch_schema, key_schema)
        self._site = site
        self._node = bucket_tail_pages(named_pages, site, fine_bucket)

    def prepare(self, events: DataFrame) -> DataFrame:
        return pageviews.get_session_touches(events, self._site)

    def contribution(self, df: DataFrame) -> DataFrame:
        walk = pageviews.build_walk_from_touches(df, self._site)
        return aggregate_transitions(
            count_transitions(drop_reloads(walk), self._site.max_steps), self._node
        )


class LiveTransitions(SessionCounts):
    """Maintains the transition counts between all paths, from which gravity is computed."""

    def __init__(self, spark: SparkSession, folder: str, site: SiteSettings) -> None:
        super().__init__(
            spark, folder, _VIEW_SCHEMA, {"src": "string", "dst": "string"}
        )
        self._site = site

    def prepare(self, events: DataFrame) -> DataFrame:
        return pageviews.get_site_views(events, self._site)

    def contribution(self, df: DataFrame) -> DataFrame:
        path = F.col("path")
        walk = build_walk(pageviews.group_views_by_session(df)).rows()
        transitions = explode_records(
            (F.col("view_no") == 1, {"src": graph.START, "dst": path}),
            (F.lit(True), {"src": path, "dst": F.coalesce("next_path", graph.fate())}),
        )
        with_outcome = walk.withColumn(
            "booked", F.col("last_path") == self._site.form_path
        )
        return (
            with_outcome.select(transitions)
            .groupBy("src", "dst")
            .agg(F.count("*").alias("n"))
        )
