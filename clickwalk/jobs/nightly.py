"""Resumable nightly runs that rebuild and publish the live documents."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwalk.jobs import (
    dashboards,
    demand,
    headline_tiles,
    lead_report,
    paid_journey,
    sales_report,
    site_journey,
    weekly_digest,
)
from clickwalk.jobs.output import Output
from clickwalk.operators.reshape import union_with_label
from clickwalk.parallel import run_concurrently
from clickwalk.settings import SiteSettings, require_settings
from clickwalk.sinks.scratch import reuse_scope
from clickwalk.sinks.stored_tables import AppendTable
from clickwalk.sources.literals import create_local_df
from clickwalk.sources.schemas import to_ddl
from clickwalk.sources.tables import Tables

log = logging.getLogger(__name__)

# One row per run attempt (job is null) and one per job attempt (error is set on failure).
_JOURNAL_SCHEMA = {"entry": "int", "start": "int", "job": "string", "error": "string"}


@dataclass(frozen=True)
class NightlyJob:
    """A job definition and the document keys it publishes.

    Attributes:
        sections: DDL schema of the sections in the job's first document that contain the headline metric.
        headline: SQL expression that computes the headline metric from those sections.
        watches_others: Whether the document reports other jobs' build times, and so goes stale when any of them runs.
    """

    job: str
    build: Callable[[Tables, SiteSettings, Output], DataFrame]
    keys: Sequence[str]
    sections: str
    headline: str
    watches_others: bool = False


def _total(array_expr: str) -> str:
    return f"aggregate(array_compact({array_expr}), 0L, (total, n) -> total + n)"


_SANKEY_HEADLINE = ("sankey struct<included bigint>", "sankey.included")

NIGHTLY_JOBS = (
    NightlyJob(
        "site_journey_build",
        site_journey.build_site_journey,
        [site_journey.DOCUMENT_KEY],
        *_SANKEY_HEADLINE,
    ),
    NightlyJob(
        "paid_journey_build",
        paid_journey.build_paid_journey,
        [*paid_journey.DOCUMENT_KEYS.values()],
        *_SANKEY_HEADLINE,
    ),
    NightlyJob(
        "lead_report_build",
        lead_report.build_lead_report,
        [lead_report.DOCUMENT_KEY],
        "funnel struct<all struct<routed bigint>>",
        "funnel.all.routed",
    ),
    NightlyJob(
        "headline_tiles_build",
        headline_tiles.build_headline_tiles,
        [headline_tiles.DOCUMENT_KEY],
        "tiles array<struct<current_n bigint>>",
        "get(tiles.current_n, 0)",
    ),
)

LIVE_REPORTS = (
    NightlyJob(
        "site_dashboard_build",
        dashboards.build_site_dashboard,
        [dashboards.DASHBOARD_KEY],
        "slices array<struct<period string, audience string, sessions bigint>>",
        _total(
            "filter(slices, slice -> slice.period = 'all' AND slice.audience = 'all').sessions"
        ),
    ),
    NightlyJob(
        "tile_sources_build",
        dashboards.build_tile_sources,
        [dashboards.TILE_SOURCES_KEY],
        to_ddl(dict.fromkeys(dashboards.TILE_SOURCES, "array<struct<n bigint>>")),
        _total(f"concat({', '.join(dashboards.TILE_SOURCES)}).n"),
    ),
    NightlyJob(
        "ads_funnel_build",
        demand.build_ads_funnel,
        [demand.ADS_KEY],
        "meta struct<spend bigint>",
        "meta.spend",
    ),
    NightlyJob(
        "organic_demand_build",
        demand.build_organic_demand,
        [demand.ORGANIC_KEY],
        "clicks bigint",
        "clicks",
    ),
    NightlyJob(
        "sales_report_build",
        sales_report.build_sales_report,
        [sales_report.DOCUMENT_KEY],
        "weeks array<struct<calls bigint>>",
        _total("weeks.calls"),
    ),
    NightlyJob(
        "weekly_digest_build",
        weekly_digest.build_weekly_digest,
        [weekly_digest.DOCUMENT_KEY],
        "stored_rows bigint",
        "stored_rows",
    ),
    NightlyJob(
        "feed_health_build",
        dashboards.build_feed_health,
        [dashboards.HEALTH_KEY],
        "feeds array<struct<missing_days bigint>>",
        _total("feeds.missing_days"),
        watches_others=True,
    ),
)


class NightlyRun:
    """A nightly run of the jobs in ``views``, identified by its ``name`` and its output's build time.

    Restarting a run resumes it. A job is marked as finished after its documents are published. If the run crashes
    between those steps, the job is rerun with the same build time, which the store ignores as a duplicate. A failed job
    leaves its existing documents unchanged and aborts the run, unless ``keep_going`` is set.

    With ``side_by_side``, jobs run concurrently to use cores that would otherwise be idle between stages, and a failure
    does not cancel jobs that are already running. Jobs with ``watches_others`` set still wait for the rest to finish.
    """

    def __init__(
        self,
        output: Output,
        views: Sequence[NightlyJob] = NIGHTLY_JOBS,
        name: str = "views",
        keep_going: bool = False,
        side_by_side: bool = False,
    ) -> None:
        self._output = output
        self._views = views
        self._keep_going = keep_going
        self._side_by_side = side_by_side
        self._recording = Lock()
        journal_path = f"{output.folder}/runs/{name}-{output.built_at:%Y%m%dT%H%M%S.%f}"
        self._journal = AppendTable(output.spark, journal_path, _JOURNAL_SCHEMA)

    @classmethod
    def of_reports(cls, output: Output) -> NightlyRun:
        """Create a run for ``LIVE_REPORTS``. They depend on different feeds, so one failure does not block the rest."""
        return cls(output, LIVE_REPORTS, "reports", keep_going=True, side_by_side=True)

    def start(self, tables: Tables, site: SiteSettings) -> DataFrame:
        """Run the unfinished or stale jobs and return :meth:`status`."""
        require_settings(tables=tables, site=site)
        history = self._journal.read().orderBy("entry").collect()
        run_attempt = 1 + sum(row.job is None for row in history)
        completed_jobs = [row.job for row in history if row.job and row.error is None]
        self._record(run_attempt)

        def run_job(view: NightlyJob) -> None:
            if view.job in (
                completed_jobs[-1:] if view.watches_others else completed_jobs
            ):
                log.info("%s is already finished", view.job)
                return
            log.info("building %s", view.job)
            # A rebuilt document must be newer than its first build, but still older than any later run's.
            built_at = self._output.built_at + timedelta(
                microseconds=run_attempt - 1 if view.watches_others else 0
            )
            try:
                view.build(
                    tables,
                    site,
                    Output(
                        self._output.spark,
                        self._output.folder,
                        built_at,
                        self._output.keep,
                    ),
                )
            except Exception as error:
                self._record(
                    run_attempt,
                    view.job,
                    f"{type(error).__name__}: {error}".splitlines()[0],
                )
                if not self._keep_going:
                    raise
                log.error("%s has failed, and the run goes on: %s", view.job, error)
            else:
                self._record(run_attempt, view.job)
                completed_jobs.append(view.job)

        concurrent_views = [
            view
            for view in self._views
            if self._side_by_side and not view.watches_others
        ]
        with reuse_scope():
            if concurrent_views:
                run_concurrently(
                    self._output.spark,
                    *(partial(run_job, view) for view in concurrent_views),
                )
            for view in self._views:
                if view not in concurrent_views:
                    run_job(view)
        return self.status()

    def failures(self) -> dict[str, str]:
        """Return the error for each job whose latest attempt failed, keyed by job name."""
        latest_attempts = (
            self._journal.read()
            .groupBy("job")
            .agg(F.max_by("error", "entry").alias("error"))
        )
        return dict(
            latest_attempts.where(F.col("error").isNotNull()).orderBy("job").collect()
        )

    def status(self) -> DataFrame:
        """Return one status row per job, based on persisted state.

        ``finished_in`` (the latest run attempt that built the job), ``builds`` and ``failures`` come from the journal.
        ``documents``, ``headline`` and ``built_at`` come from the document store.
        """
        store = self._output.store
        succeeded = F.col("error").isNull()
        files = store.files()
        job_keys = [(view.job, key) for view in self._views for key in view.keys]
        document_stats = (
            create_local_df(
                self._output.spark, job_keys, "job string, payload_key string"
            )
            .join(store.build_times(), "payload_key", "left")
            .groupBy("job")
            .agg(
                F.count("built_at").alias("documents"),
                F.max("built_at").alias("built_at"),
            )
        )
        attempt_stats = (
            self._journal.read()
            .groupBy("job")
            .agg(
                F.max(F.when(succeeded, F.col("start"))).alias("finished_in"),
                F.count_if(succeeded).cast("int").alias("builds"),
                F.count_if(~succeeded).cast("int").alias("failures"),
            )
        )

        def read_headline(view: NightlyJob) -> DataFrame:
            document = store.read(view.sections, view.keys[:1], files).select(
                "document.*"
            )
            return document.select(F.expr(view.headline).alias("headline"))

        headline_dfs = run_concurrently(
            self._output.spark, *(partial(read_headline, view) for view in self._views)
        )
        headlines = union_with_label(
            "job",
            {view.job: df for view, df in zip(self._views, headline_dfs, strict=True)},
        )
        status_df = (
            document_stats.join(attempt_stats, "job", "left")
            .fillna(0, ["builds", "failures"])
            .join(headlines, "job", "left")
        )
        return status_df.select(
            "job",
            "finished_in",
            "builds",
            "failures",
            "documents",
            "headline",
            "built_at",
        )

    def _record(
        self, start: int, job: str | None = None, error: str | None = None
    ) -> None:
        with self._recording:
            entry_id = len(self._journal.batches())
            entry_df = create_local_df(
                self._output.spark,
                [(entry_id, start, job, error)],
                to_ddl(_JOURNAL_SCHEMA),
            )
            self._journal.append(str(entry_id), entry_df)
