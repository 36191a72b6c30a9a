"""Tables maintained by upserting batches, which the caller identifies by id and may supply in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwalk.operators.pageviews import SESSION_KEY, get_site_views
from clickwalk.reports.paid import current_campaigns
from clickwalk.settings import SiteSettings
from clickwalk.sinks.scratch import scratch_scope
from clickwalk.sinks.stored_tables import SnapshotTable
from clickwalk.sources.schemas import TABLES
from clickwalk.streaming.job import session_shard

_SESSION_SCHEMA = {
    "visitor_id": "string",
    "session_id": "bigint",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "views": "bigint",
    "entry_path": "string",
    "exit_path": "string",
    "saw_form": "boolean",
    "confirmed": "boolean",
}


def _merge_partial_sessions(pieces: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per session. Their time ranges may overlap."""
    first = F.min(F.struct("started_at", "entry_path"))
    last = F.max(F.struct("ended_at", "exit_path"))
    return pieces.groupBy(*SESSION_KEY, "shard").agg(
        first["started_at"].alias("started_at"),
        last["ended_at"].alias("ended_at"),
        F.sum("views").alias("views"),
        first["entry_path"].alias("entry_path"),
        last["exit_path"].alias("exit_path"),
        F.bool_or("saw_form").alias("saw_form"),
        F.bool_or("confirmed").alias("confirmed"),
    )


class SessionTable:
    """One row per site session. Late-arriving rows update their session without rereading earlier events."""

    def __init__(self, spark: SparkSession, path: str, site: SiteSettings) -> None:
        self._site = site
        self._table = SnapshotTable(
            spark, path, _SESSION_SCHEMA | {"shard": "int"}, partition="shard"
        )

    @scratch_scope()
    def merge(self, batch_id: str, events: DataFrame) -> None:
        """Upsert the sessions in ``events``, unless this batch has already been merged."""
        path = F.col("path")
        views = get_site_views(events, self._site).select(
            *SESSION_KEY,
            session_shard(),
            F.col("ts").alias("started_at"),
            F.col("ts").alias("ended_at"),
            F.lit(1).alias("views"),
            path.alias("entry_path"),
            path.alias("exit_path"),
            (path == self._site.form_path).alias("saw_form"),
            (path == self._site.confirmation_path).alias("confirmed"),
        )
        self._table.merge(
            batch_id, _merge_partial_sessions(views), _merge_partial_sessions
        )

    def deliveries(self) -> list[str]:
        """Return the ids of the merged batches."""
        return self._table.batches()

    def current(self) -> DataFrame:
        """Return the current snapshot of sessions."""
        return self._table.read().select(*_SESSION_SCHEMA)


class CampaignTable:
    """One row per campaign, with its latest name and its display label."""

    def __init__(self, spark: SparkSession, path: str, site: SiteSettings) -> None:
        self._site = site
        self._table = SnapshotTable(
            spark, path, {**TABLES["campaign_history"], "label": "string"}
        )

    def merge(self, batch_id: str, versions: DataFrame) -> None:
        """Upsert campaign versions. An older version never replaces a newer one."""
        changes = current_campaigns(versions, self._site)
        self._table.merge(
            batch_id, changes, lambda combined: current_campaigns(combined, self._site)
        )

    def current(self) -> DataFrame:
        """Return the current snapshot of campaigns."""
        return self._table.read()
