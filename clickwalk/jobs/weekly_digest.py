"""The weekly digest: metrics and streaks for complete weeks, used as input for written commentary.

Users who know why a metric changed can record a correction on its row. Corrections are preserved across runs and
carried forward to the next week's row, so an incorrect explanation is not repeated.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwalk.functions.dates import date_literal
from clickwalk.jobs.output import Output
from clickwalk.operators import pageviews
from clickwalk.operators.ranking import get_latest_per_key
from clickwalk.reports import trends
from clickwalk.settings import SiteSettings, require_settings
from clickwalk.sinks.documents import records
from clickwalk.sinks.scratch import materialize, scratch_scope
from clickwalk.sources.literals import create_local_df
from clickwalk.sources.schemas import to_ddl
from clickwalk.sources.tables import Tables

DOCUMENT_KEY = "weekly-digest"
DIGEST_TABLE = "weekly_digest"
TILE, USAGE = "tile", "usage"

_SERIES_KEY = ["kind", "label"]
_PRIMARY_KEY = [*_SERIES_KEY, "week_start"]
_METRIC_SCHEMA = {
    "amount": "double",
    "active_accounts": "bigint",
    "previous_amount": "double",
    "streak": "int",
}
_ROW_SCHEMA = {
    "kind": "string",
    "label": "string",
    "week_start": "date",
    **_METRIC_SCHEMA,
    "correction": "string",
    "carried": "string",
}


def compute_weekly_metrics(
    tables: Tables, site: SiteSettings, today: date | None = None
) -> DataFrame:
    """Compute each headline metric and usage cohort per complete week, with the previous week's value and the streak.

    The usage feed can lag, so a usage week is included only once the feed has reached that week's Sunday. The week
    containing ``today`` and later weeks are excluded. For headline metrics, ``today`` defaults to the latest event
    delivery date.
    """
    events = tables.web_events
    usage = tables.product_usage
    week_end = F.date_add("week_start", 6)
    sessions = pageviews.get_session_outcomes(events, site)
    tiles = (
        trends.weekly_kpis(
            sessions,
            tables.leads,
            tables.signups,
            tables.visitor_exports,
            tables.charges,
        )
        .where(
            week_end
            < (date_literal(today) if today else pageviews.latest_delivery_date(events))
        )
        .select(
            F.lit(TILE).alias("kind"),
            F.col("metric").alias("label"),
            "week_start",
            F.col("n").alias("amount"),
        )
    )
    cohorts = (
        trends.usage_cohorts(usage, tables.signups)
        .where(
            (week_end <= usage.agg(F.max("usage_date")).scalar())
            & (week_end < date_literal(today or date.max))
        )
        .withColumnsRenamed({"cohort": "label", "minutes": "amount"})
        .withColumn("kind", F.lit(USAGE))
    )
    series = trends.with_streak(tiles, _SERIES_KEY, "amount").unionByName(
        cohorts, allowMissingColumns=True
    )
    return series.withColumn(
        "previous_amount",
        F.lag("amount").over(Window.partitionBy(_SERIES_KEY).orderBy("week_start")),
    )


class WeeklyDigest:
    """The stored metrics table, keyed by ``kind``, ``label`` and ``week_start``. The number of weeks bounds its size."""

    def __init__(self, output: Output) -> None:
        self._output = output
        self._versions = output.versions(DIGEST_TABLE)

    def current(self) -> DataFrame:
        """Return all stored rows, each with its ``correction`` and the previous week's correction as ``carried``."""
        spark = self._output.spark
        latest_path = self._versions.newest()
        return (
            spark.read.schema(to_ddl(_ROW_SCHEMA)).parquet(latest_path)
            if latest_path
            else create_local_df(spark, [], to_ddl(_ROW_SCHEMA))
        )

    def publish(self, metrics: DataFrame) -> None:
        """Upsert rows from :func:`compute_weekly_metrics`, then publish the usage cohorts and each series' latest week.

        Corrections are free text that may name a customer, so they are excluded from the document. This is a no-op
        if the build is older than the stored metrics.
        """
        if self._versions.outdates(self._output.built_at):
            return
        existing_df = self.current()
        updated_df = metrics.join(
            existing_df.select(*_PRIMARY_KEY, "correction"), _PRIMARY_KEY, "left"
        )
        unchanged_df = existing_df.join(metrics, _PRIMARY_KEY, "left_anti").drop(
            "carried"
        )
        self._replace(updated_df.unionByName(unchanged_df), self._output.built_at)

        public_df = self.current().select(*_PRIMARY_KEY, *_METRIC_SCHEMA)
        document = {
            "stored_rows": public_df.count(),
            "latest": records(
                get_latest_per_key(public_df, _SERIES_KEY, ["week_start"]).orderBy(
                    *_SERIES_KEY
                )
            ),
            "usage_cohorts": records(
                public_df.where(F.col("kind") == USAGE)
                .orderBy(*_PRIMARY_KEY)
                .drop("kind")
            ),
        }
        self._output.publish({DOCUMENT_KEY: document})

    def correct(self, corrections: DataFrame) -> None:
        """Record each ``correction`` on the stored row matching its ``kind``, ``label`` and ``week_start``."""
        existing_df = self.current()
        if unmatched := corrections.join(
            existing_df, _PRIMARY_KEY, "left_anti"
        ).first():
            raise ValueError(
                f"the digest has no {unmatched.kind} '{unmatched.label}' in the week of {unmatched.week_start}"
            )
        deduped_corrections = corrections.groupBy(*_PRIMARY_KEY).agg(
            F.max("correction").alias("given")
        )
        corrected_df = existing_df.join(
            deduped_corrections, _PRIMARY_KEY, "left"
        ).withColumn("correction", F.coalesce("given", "correction"))
        # Reuse the stored metrics' build time so a correction does not cause a resumed run to be skipped as stale.
        self._replace(corrected_df, self._versions.built_at() or datetime.min)

    def _replace(self, df: DataFrame, built_at: datetime) -> None:
        previous_correction = F.lag("correction").over(
            Window.partitionBy(*_SERIES_KEY).orderBy("week_start")
        )
        self._versions.add(
            built_at,
            df.withColumn("carried", previous_correction)
            .select(*_ROW_SCHEMA)
            .write.parquet,
        )
        self._versions.tidy()


@scratch_scope()
def build_weekly_digest(
    tables: Tables, site: SiteSettings, output: Output, today: date | None = None
) -> DataFrame:
    """Upsert the weekly metrics, publish the document, and return the full digest table."""
    require_settings(tables=tables, site=site, output=output)
    digest = WeeklyDigest(output)
    digest.publish(materialize(compute_weekly_metrics(tables, site, today)))
    return digest.current()
