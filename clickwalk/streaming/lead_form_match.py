"""Match each lead to the form views just before it, regardless of which feed arrives first."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwalk.functions.dates import minutes, week_start
from clickwalk.functions.text import is_non_empty
from clickwalk.operators import sequences as seq
from clickwalk.operators.pageviews import SESSION_KEY, get_site_views
from clickwalk.operators.ranking import get_latest_per_key
from clickwalk.operators.skew import skew_safe_join
from clickwalk.settings import SiteSettings
from clickwalk.sinks.scratch import materialize
from clickwalk.sinks.stored_tables import AppendTable, SnapshotTable
from clickwalk.streaming.job import StreamJob

_FORM_VIEW_SCHEMA = {
    "visitor_id": "string",
    "session_id": "bigint",
    "ts": "timestamp_ntz",
    "week_start": "date",
}
_LEAD_SCHEMA = {
    "lead_id": "bigint",
    "visitor_id": "string",
    "ts": "timestamp_ntz",
    "week_start": "date",
}
_MATCH_SCHEMA = {
    "form_views": "bigint",
    "last_view_at": "timestamp_ntz",
    "session_id": "bigint",
}


def match_form_views(leads: DataFrame, views: DataFrame, lookback: Column) -> DataFrame:
    """Enrich each lead with its visitor's view count and latest view in the ``lookback`` window ending at ``ts``.

    The count is the difference between running counts at the two window bounds. This avoids a many-to-many
    join, so the cost stays linear even for a bot with many leads and views.
    """
    has_visitor = is_non_empty("visitor_id")
    exclusive_start = (
        F.col("submitted_at") - lookback - F.lit(timedelta(microseconds=1))
    )
    probes = (
        leads.where(has_visitor)
        .withColumnRenamed("ts", "submitted_at")
        .withColumn("ts", F.explode(F.array(exclusive_start, "submitted_at")))
    )
    is_view = F.isnotnull("session_id")
    boundary_stats = seq.as_of_join(
        probes,
        views.select(*SESSION_KEY, "ts"),
        ["visitor_id"],
        ["ts", "session_id"],
        seen=seq.running_count(is_view),
        latest=seq.previous_non_null(F.when(is_view, F.struct("ts", "session_id"))),
    )
    view_count = F.max("seen") - F.min("seen")
    latest_view = F.when(view_count > 0, F.max("latest"))
    matched = (
        boundary_stats.withColumn("ts", F.col("submitted_at"))
        .groupBy(*leads.columns)
        .agg(
            view_count.alias("form_views"),
            latest_view["ts"].alias("last_view_at"),
            latest_view["session_id"].alias("session_id"),
        )
    )
    return matched.unionByName(
        leads.where(~has_visitor).withColumn("form_views", F.lit(0)),
        allowMissingColumns=True,
    )


class LeadFormMatch(StreamJob):
    """Reads events and leads as two streams, and rematches a lead whenever its visitor has new views."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        site: SiteSettings,
        lookback_minutes: int = 30,
    ) -> None:
        super().__init__(spark, folder)
        self._site = site
        self._lookback = minutes(lookback_minutes)
        self._views = AppendTable(
            spark, f"{folder}/form_views", _FORM_VIEW_SCHEMA, partition="week_start"
        )
        self._matches = SnapshotTable(
            spark,
            f"{folder}/matches",
            _LEAD_SCHEMA | _MATCH_SCHEMA,
            partition="week_start",
        )

    def prepare(self, events: DataFrame, leads: DataFrame) -> DataFrame:
        form_views = (
            get_site_views(events, self._site)
            .where(F.col("path") == self._site.form_path)
            .drop("path")
        )
        submissions = leads.select(
            "lead_id", "visitor_id", F.col("submitted_at").alias("ts")
        )
        return form_views.unionByName(submissions, allowMissingColumns=True).select(
            "*", week_start("ts")
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        new_views = batch_df.where(F.col("lead_id").isNull())
        new_leads = batch_df.where(F.col("lead_id").isNotNull())
        self._views.append(batch_id, new_views)

        stored_leads = self._matches.read(self._weeks_within(new_views, self._lookback))
        to_rematch = skew_safe_join(
            stored_leads,
            new_views.select("visitor_id").distinct(),
            ["visitor_id"],
            "left_semi",
        )
        affected_leads = materialize(
            new_leads.select(*_LEAD_SCHEMA).unionByName(
                to_rematch.select(*_LEAD_SCHEMA)
            )
        )
        views = self._views.read(self._weeks_within(affected_leads, -self._lookback))
        # Views are append-only, so a lead's latest result is the one with the highest view count.
        self._matches.merge(
            batch_id,
            match_form_views(affected_leads, views, self._lookback),
            lambda combined: get_latest_per_key(combined, ["lead_id"], ["form_views"]),
        )

    def current(self) -> DataFrame:
        """Return all leads with their matches as of the last completed batch."""
        return self._matches.read().select("lead_id", *_MATCH_SCHEMA)

    def _weeks_within(self, df: DataFrame, offset: Column) -> list[object]:
        """Return the week partitions of ``ts`` and ``ts + offset`` for the rows in ``df``."""
        weeks = F.explode(F.array("week_start", week_start(F.col("ts") + offset)))
        return self._views.partitions_of(df.select(weeks.alias("week_start")))
