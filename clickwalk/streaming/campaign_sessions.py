"""Streaming daily counts of ad-click sessions per campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwalk.functions.dates import week_start
from clickwalk.functions.text import empty_to_null, is_non_empty
from clickwalk.operators.pageviews import SESSION_KEY, has_session, filter_site_events
from clickwalk.reports.paid import UNTAGGED_ADS, with_campaign_label
from clickwalk.settings import SiteSettings
from clickwalk.sinks.scratch import materialize
from clickwalk.sinks.stored_tables import AppendTable, SnapshotTable
from clickwalk.streaming.job import StreamJob

_DAY_LABEL_SCHEMA = {"event_date": "date", "label": "string"}
_COUNTED_SESSION_SCHEMA = _DAY_LABEL_SCHEMA | {
    "visitor_id": "string",
    "session_id": "bigint",
    "week_start": "date",
}


class CampaignSessions(StreamJob):
    """Maintains exact distinct session counts per day and campaign label by deduplicating across batches.

    ``campaigns`` is the result of :func:`clickwalk.reports.paid.current_campaigns`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, site: SiteSettings, campaigns: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._site = site
        self._campaigns = campaigns
        self._counted = AppendTable(
            spark, f"{folder}/counted", _COUNTED_SESSION_SCHEMA, partition="week_start"
        )
        self._counts = SnapshotTable(
            spark, f"{folder}/counts", _DAY_LABEL_SCHEMA | {"sessions": "bigint"}
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        clicks = (
            filter_site_events(events, self._site)
            .where(has_session())
            .where(is_non_empty("click_id"))
        )
        return clicks.select(
            *SESSION_KEY,
            "event_date",
            week_start("event_date"),
            empty_to_null("campaign_id").alias("campaign_id"),
        )

    def apply(self, batch: str, batch_df: DataFrame) -> None:
        labelled_df = with_campaign_label(
            batch_df, self._campaigns, without_id=F.lit(UNTAGGED_ADS)
        )
        incoming_df = materialize(
            labelled_df.select(*_COUNTED_SESSION_SCHEMA).distinct()
        )
        existing_df = self._counted.read(self._counted.partitions_of(incoming_df))
        self._counted.append(
            batch,
            incoming_df.join(existing_df, list(_COUNTED_SESSION_SCHEMA), "left_anti"),
        )
        increments_df = self._counted.read_batch(batch).select(
            *_DAY_LABEL_SCHEMA, F.lit(1).alias("sessions")
        )
        self._counts.merge(batch, increments_df, self._totals)

    def current(self) -> DataFrame:
        """Return the counts as of the last committed batch."""
        return self._counts.read()

    @staticmethod
    def _totals(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*_DAY_LABEL_SCHEMA).agg(
            F.sum("sessions").alias("sessions")
        )
