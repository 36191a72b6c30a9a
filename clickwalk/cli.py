"""Web journey, funnel and attribution analytics on Spark."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, time
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from clickwalk.errors import (
    ConservationError,
    ConvergenceError,
    MissingSettingError,
    SchemaError,
)
from clickwalk.jobs.account_report import build_account_report
from clickwalk.jobs.dashboards import (
    build_feed_health,
    build_site_dashboard,
    build_tile_sources,
)
from clickwalk.jobs.demand import build_ads_funnel, build_organic_demand
from clickwalk.jobs.export_journey import build_export_journey
from clickwalk.jobs.funnel_briefing import build_funnel_briefing
from clickwalk.jobs.gravity_scores import build_gravity_scores
from clickwalk.jobs.headline_tiles import build_headline_tiles
from clickwalk.jobs.lead_files import build_lead_files
from clickwalk.jobs.lead_journey import build_lead_journey
from clickwalk.jobs.lead_report import build_lead_report
from clickwalk.jobs.lead_routes import build_lead_routes
from clickwalk.jobs.nightly import NightlyRun
from clickwalk.jobs.output import Output
from clickwalk.jobs.paid_journey import build_paid_journey
from clickwalk.jobs.sales_report import build_sales_report
from clickwalk.jobs.site_journey import build_site_journey
from clickwalk.jobs.weekly_digest import TILE, USAGE, WeeklyDigest, build_weekly_digest
from clickwalk.plans.catalog import discover_queries
from clickwalk.reports.paid import current_campaigns
from clickwalk.session import build_session
from clickwalk.settings import SiteSettings, require_settings
from clickwalk.sinks.versions import RETAINED_VERSIONS
from clickwalk.sources.tables import Tables, enforce_schema, stream_table
from clickwalk.streaming.campaign_sessions import CampaignSessions
from clickwalk.streaming.event_ingest import EventIngest
from clickwalk.streaming.gap_visits import GapVisits
from clickwalk.streaming.lead_form_match import LeadFormMatch
from clickwalk.streaming.merged_tables import CampaignTable, SessionTable
from clickwalk.streaming.session_counts import LiveFunnel, LiveTransitions

_TABLE_BUILDS = {
    "site-journey": build_site_journey,
    "paid-journey": build_paid_journey,
    "lead-report": build_lead_report,
    "funnel-briefing": build_funnel_briefing,
    "site-dashboard": build_site_dashboard,
    "ads-funnel": build_ads_funnel,
    "organic-demand": build_organic_demand,
    "gravity-scores": build_gravity_scores,
    "lead-routes": build_lead_routes,
    "lead-files": lambda *args: build_lead_files(*args).groupBy("status").count(),
}
_WEEKLY_BUILDS = {
    "headline-tiles": build_headline_tiles,
    "tile-sources": build_tile_sources,
    "feed-health": build_feed_health,
    "weekly-digest": build_weekly_digest,
    "sales-report": build_sales_report,
}
_CSV_BUILDS = {
    "lead-journey": build_lead_journey,
    "export-journey": build_export_journey,
}
_SITE_STREAMS = {
    "transitions": LiveTransitions,
    "visits": GapVisits,
    "lead-forms": LeadFormMatch,
}
_MERGED_TABLES = {
    "sessions": (SessionTable, "web_events"),
    "campaigns": (CampaignTable, "campaign_history"),
}


def _run_query(
    spark: SparkSession, site: SiteSettings, options: argparse.Namespace
) -> None:
    query = discover_queries()[options.name]
    available_args = {"site": site, "output_dir": options.output}
    kwargs = {
        name: value
        for name, value in available_args.items()
        if name in inspect.signature(query).parameters
    }
    result_df = query(spark, options.data, **kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows, truncate=80)


def _run_build(
    spark: SparkSession, site: SiteSettings, options: argparse.Namespace
) -> None:
    tables = Tables.in_folder(spark, options.data)
    output = Output(spark, options.output)
    if options.document in _CSV_BUILDS:
        summary_df = _CSV_BUILDS[options.document](options.data, site, output)
    elif options.document in _WEEKLY_BUILDS:
        summary_df = _WEEKLY_BUILDS[options.document](
            tables, site, output, options.today
        )
    elif options.document == "account-report":
        summary_df = build_account_report(tables, output)
    else:
        summary_df = _TABLE_BUILDS[options.document](tables, site, output)
    summary_df.show(truncate=False)


def _apply_correction(
    spark: SparkSession, _site: SiteSettings, options: argparse.Namespace
) -> None:
    rows = [(options.kind, options.label, options.week, options.text)]
    schema = "kind string, label string, week_start date, correction string"
    WeeklyDigest(Output(spark, options.output)).correct(
        spark.createDataFrame(rows, schema)
    )


def _run_nightly(
    spark: SparkSession, site: SiteSettings, options: argparse.Namespace
) -> None:
    built_at = options.built_at or datetime.combine(datetime.now(UTC).date(), time())
    output = Output(spark, options.output, built_at)
    run = (
        NightlyRun.of_reports(output)
        if options.jobs == "reports"
        else NightlyRun(output)
    )
    run.start(Tables.in_folder(spark, options.data), site).show(truncate=False)
    if failures := run.failures():
        raise SystemExit(
            "\n".join(
                f"clickwalk: {job} has failed: {error}"
                for job, error in failures.items()
            )
        )


def _list_expired(
    spark: SparkSession, _site: SiteSettings, options: argparse.Namespace
) -> None:
    for folder in Output(spark, options.output, keep=options.keep).expired():
        print(folder)


def _run_stream(
    spark: SparkSession, site: SiteSettings, options: argparse.Namespace
) -> None:
    if options.job == "events":
        job = EventIngest(spark, options.state)
    elif options.job == "funnel":
        job = LiveFunnel(
            spark, options.state, site, options.pages or [site.pricing_path]
        )
    elif options.job == "campaigns":
        campaigns_df = current_campaigns(
            Tables.in_folder(spark, options.data).campaign_history, site
        )
        job = CampaignSessions(spark, options.state, site, campaigns_df)
    else:
        job = _SITE_STREAMS[options.job](spark, options.state, site)
    input_dirs = {"web_events": options.events} | (
        {"leads": options.leads} if options.job == "lead-forms" else {}
    )
    require_settings(**input_dirs)
    streams = (
        stream_table(spark, path, table, options.bytes_per_batch)
        for table, path in input_dirs.items()
    )
    job.start(*streams, every=options.every).awaitTermination()
    job.current().show(truncate=80)


def _run_merge(
    spark: SparkSession, site: SiteSettings, options: argparse.Namespace
) -> None:
    table, source = _MERGED_TABLES[options.table]
    table(spark, options.state, site).merge(
        options.name, enforce_schema(spark.read.parquet(options.delivery), source)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickwalk", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    def add_command(
        name: str, action: object, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--site",
            type=Path,
            required=True,
            help="JSON file with the site's settings",
        )
        subparser.set_defaults(action=action)
        return subparser

    query = add_command("query", _run_query, "run a named query")
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("--data", required=True, help="folder of Parquet tables")
    query.add_argument(
        "--output", help="output folder, for queries that also store something"
    )
    query.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    query.add_argument("--rows", type=int, default=20, help="rows to show")

    build = add_command("build", _run_build, "build one document")
    build.add_argument(
        "document",
        choices=[*_TABLE_BUILDS, *_WEEKLY_BUILDS, "account-report", *_CSV_BUILDS],
    )
    build.add_argument(
        "--data",
        required=True,
        help="folder of Parquet tables, or of CSV files for the last two",
    )
    build.add_argument("--output", required=True, help="output folder")
    build.add_argument(
        "--today",
        type=date.fromisoformat,
        help="the day that the weekly documents look back from",
    )

    correct = add_command(
        "correct",
        _apply_correction,
        "record a correction on a row of the weekly digest",
    )
    correct.add_argument("kind", choices=[TILE, USAGE])
    correct.add_argument("label", help="the metric or the cohort")
    correct.add_argument("week", type=date.fromisoformat, help="the week's Monday")
    correct.add_argument("text")
    correct.add_argument("--output", required=True, help="output folder")

    nightly = add_command(
        "nightly",
        _run_nightly,
        "rebuild and publish the live documents, or finish doing so",
    )
    nightly.add_argument(
        "jobs", nargs="?", choices=["views", "reports"], default="views"
    )
    nightly.add_argument("--data", required=True, help="folder of Parquet tables")
    nightly.add_argument("--output", required=True, help="output folder")
    nightly.add_argument(
        "--built-at",
        type=datetime.fromisoformat,
        help="UTC time that names the run; default 00:00",
    )

    expired = add_command(
        "expired",
        _list_expired,
        "list the superseded tables and documents that may be removed",
    )
    expired.add_argument("--output", required=True, help="output folder")
    expired.add_argument(
        "--keep", type=int, default=RETAINED_VERSIONS, help="versions of each to keep"
    )

    stream = add_command(
        "stream", _run_stream, "keep a result current as deliveries arrive"
    )
    stream.add_argument(
        "job", choices=["events", "funnel", "campaigns", *_SITE_STREAMS]
    )
    stream.add_argument(
        "--events", required=True, help="folder in which event deliveries arrive"
    )
    stream.add_argument(
        "--state", required=True, help="folder for the job's tables and checkpoint"
    )
    stream.add_argument("--leads", help="for lead-forms: folder in which leads arrive")
    stream.add_argument(
        "--data", help="for campaigns: folder that holds the campaign history"
    )
    stream.add_argument(
        "--pages", nargs="+", help="for funnel: the pages that keep their names"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '10 minutes'"
    )
    stream.add_argument(
        "--bytes-per-batch",
        type=int,
        help="work off a backlog in batches of about this size",
    )

    merge = add_command("merge", _run_merge, "merge one delivery into a stored table")
    merge.add_argument("table", choices=_MERGED_TABLES)
    merge.add_argument(
        "--delivery",
        required=True,
        help="Parquet file or folder with the delivered rows",
    )
    merge.add_argument(
        "--name", required=True, help="the delivery's name; each name is merged once"
    )
    merge.add_argument("--state", required=True, help="folder of the stored table")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On a missing input or failed check, print the error and exit with status 1."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("clickwalk").setLevel(logging.INFO)
    try:
        site = SiteSettings.from_mapping(
            json.loads(options.site.read_text(encoding="utf-8"))
        )
        options.action(build_session(), site, options)
    except (
        MissingSettingError,
        SchemaError,
        ConservationError,
        ConvergenceError,
        AnalysisException,
    ) as error:
        raise SystemExit(f"clickwalk: {error}") from error
