"""Sessionize page views into visits by inactivity gap, including views with no session id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwalk.functions.dates import minutes, week_start, floor_to_seconds
from clickwalk.operators.pageviews import filter_page_view_events
from clickwalk.settings import SiteSettings
from clickwalk.sinks.stored_tables import SnapshotTable
from clickwalk.streaming.job import StreamJob

_VISIT_SCHEMA = {
    "visitor_id": "string",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "views": "bigint",
    "untracked_views": "bigint",
}


def _span_aggregations() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("views").alias("views"),
        F.sum("untracked_views").alias("untracked_views"),
    ]


class GapVisits(StreamJob):
    """Groups page views into visits that end after more than ``gap_minutes`` of inactivity.

    State holds time spans rather than events. Events in the same gap-sized time bucket must belong to one
    visit, so each batch is pre-aggregated to one span per visitor and bucket. This limits even a bot to a few
    hundred rows a week, and a late span simply extends or merges adjacent spans. Spans are partitioned by
    week, and the few near a week boundary are merged on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        site: SiteSettings,
        gap_minutes: int = 30,
    ) -> None:
        super().__init__(spark, folder)
        self._site = site
        self._gap_minutes = gap_minutes
        self._spans = SnapshotTable(
            spark,
            f"{folder}/visits",
            _VISIT_SCHEMA | {"week_start": "date"},
            partition="week_start",
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        views = filter_page_view_events(events, self._site).where(
            F.col("visitor_id").isNotNull()
        )
        return views.select(
            "visitor_id",
            F.col("ts").alias("started_at"),
            F.col("ts").alias("ended_at"),
            F.lit(1).alias("views"),
            F.col("session_id").isNull().cast("int").alias("untracked_views"),
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        bucket = F.floor(
            floor_to_seconds(F.col("started_at")) / (60 * self._gap_minutes)
        ).alias("slot")
        spans = (
            batch_df.groupBy("visitor_id", week_start("started_at"), bucket)
            .agg(*_span_aggregations())
            .drop("slot")
        )
        self._spans.merge(
            batch_id,
            spans,
            lambda combined: self._join_spans(combined, ["visitor_id", "week_start"]),
        )

    def current(self) -> DataFrame:
        """Return all visits, including open ones, as of the last completed batch."""
        spans = self._spans.read()
        gap = minutes(self._gap_minutes)
        week = F.col("week_start")
        in_week = (week_start(F.col("started_at") - gap) == week) & (
            week_start(F.col("ended_at") + gap) == week
        )
        return (
            spans.where(in_week)
            .select(*_VISIT_SCHEMA)
            .unionByName(self._join_spans(spans.where(~in_week), ["visitor_id"]))
        )

    def _join_spans(self, spans: DataFrame, keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("started_at")
        max_previous_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        exceeds_gap = F.col("started_at") > max_previous_end + minutes(
            self._gap_minutes
        )
        flagged = spans.withColumn("after_pause", exceeds_gap)
        numbered = flagged.withColumn("visit", F.count_if("after_pause").over(window))
        return numbered.groupBy(*keys, "visit").agg(*_span_aggregations()).drop("visit")
