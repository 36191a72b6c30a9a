"""Dashboard jobs: traffic by period and audience, headline metrics by source, and feed health."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwalk.errors import ConservationError
from clickwalk.functions.channels import (
    EVENT_CHANNELS,
    REPORTED_CHANNELS,
    reported_channel,
)
from clickwalk.functions.dates import date_literal, week_start
from clickwalk.functions.leads import (
    MAILBOX_KINDS,
    flag_or_false,
    is_icp,
    classify_mailbox,
)
from clickwalk.functions.text import first_match
from clickwalk.jobs.output import Output
from clickwalk.jobs.sections import (
    FunnelChart,
    mask_identifying_name,
    pseudonymize_document,
)
from clickwalk.operators import pageviews
from clickwalk.operators.reshape import explode_groups, share_of_total
from clickwalk.parallel import run_concurrently
from clickwalk.reports import quality, traffic, trends
from clickwalk.settings import SiteSettings, require_settings
from clickwalk.sinks.documents import records, render_list
from clickwalk.sinks.scratch import materialize, scratch_scope
from clickwalk.sources.literals import create_local_df
from clickwalk.sources.tables import Tables

DASHBOARD_KEY = "site-dashboard"
TILE_SOURCES_KEY = "tile-sources"
HEALTH_KEY = "feed-health"

# Maps each headline metric that has a breakdown to all of its sources.
TILE_SOURCES = {
    **dict.fromkeys(["sessions", "form_reach"], EVENT_CHANNELS),
    **dict.fromkeys(["leads", "icp_leads", "icp_bookings"], REPORTED_CHANNELS),
    "signups": MAILBOX_KINDS,
}
# The daily metric monitored for anomalies in each feed.
WATCHED_METRICS = {"web_events": "pageviews", "leads": "leads", "signups": "signups"}

_SLICE_KEYS = ["period", "audience"]
_SLICE_SUMMARY_SCHEMA = (
    "period string, audience string, sessions bigint, reached bigint, bounces bigint, funnel_rows bigint, "
    "leak_paths bigint, flagged_paths bigint, top_leak string, top_leak_exits bigint, last_week date"
)
_FEED_SUMMARY_SCHEMA = (
    "feed string, last_day date, missing_days bigint, lag_days int, anomalies bigint, form_leaks bigint, "
    "no_session_rate double, utm_rate double, visitor_id_rate double, health string"
)


@scratch_scope()
def build_site_dashboard(
    tables: Tables, site: SiteSettings, output: Output
) -> DataFrame:
    """Publish a funnel and a leak (drop-off) table per period and audience, and return one summary row per slice.

    Sessions are aggregated once, and only the counts are exploded across overlapping slices. Paths containing an
    identifier are *flagged*: counted, but masked. Nothing is written unless every slice's counts reconcile.
    """
    require_settings(tables=tables, site=site, output=output)
    spark, events_df = output.spark, tables.web_events
    steps_df = materialize(
        traffic.build_audience_steps(events_df, site).drop(
            "view_no", "next_path", "is_step"
        )
    )
    leaks_df = (
        traffic.explode_periods_and_audiences(
            traffic.page_leaks(steps_df, site, ["audience", "period_days"])
        )
        .groupBy(*_SLICE_KEYS, "path")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("sessions", "entries", "bounces", "exits", "on_to_form")
            )
        )
        .withColumns(
            {
                "path": mask_identifying_name("path", site),
                "exit_rate": F.col("exits") / F.col("sessions"),
            }
        )
    )
    sessions_df = steps_df.where(F.col("step") == 1).withColumnRenamed(
        "booked", "reached"
    )
    leaks_df, funnel_rows, week_over_week = run_concurrently(
        spark,
        partial(materialize, leaks_df),
        lambda: traffic.audience_funnels(steps_df, site).collect(),
        lambda: records(
            trends.source_week_over_week(sessions_df, events_df).orderBy(
                "week_start", "origin"
            )
        ),
    )

    is_flagged = F.col("path").isNull()
    exits = F.col("exits")
    totals_df = leaks_df.groupBy(*_SLICE_KEYS).agg(
        F.sum("entries").alias("sessions"),
        F.sum("bounces").alias("bounces"),
        F.sum(exits).alias("exits"),
        F.count("*").alias("leak_paths"),
        F.count_if(is_flagged).alias("flagged_paths"),
        F.min_by(
            "path", F.when(~is_flagged & (exits > 0), F.struct(-exits, "path"))
        ).alias("top_leak"),
        F.max(F.when(is_flagged, 0).otherwise(exits)).alias("top_leak_exits"),
    )
    spine_df = create_local_df(
        spark,
        product(traffic.PERIODS, traffic.AUDIENCES),
        "period string, audience string",
    )
    slices = records(
        spine_df.join(totals_df, _SLICE_KEYS, "left").fillna(0).orderBy(*_SLICE_KEYS)
    )
    leak_dfs = []
    for metrics in slices:
        period, audience = metrics["period"], metrics["audience"]
        slice_rows = [
            row
            for row in funnel_rows
            if (row.period, row.audience) == (period, audience)
        ]
        funnel = FunnelChart.of_rows(slice_rows, site.max_steps)
        funnel.check(f"{period}, {audience}", metrics["sessions"])
        if metrics["exits"] + funnel.booked != metrics["sessions"]:
            raise ConservationError(
                f"leak table '{period}, {audience}' and its funnel disagree on the exits"
            )
        metrics |= {
            "reached": funnel.booked,
            "funnel_rows": len(slice_rows),
            "sankey": funnel.section("site", {}),
        }
        slice_df = leaks_df.where(
            (F.col("period") == period) & (F.col("audience") == audience)
        ).drop(*_SLICE_KEYS)
        leak_dfs.append(slice_df.orderBy(F.desc("exits"), *slice_df.columns))

    rendered_tables = run_concurrently(
        spark, *(partial(render_list, df) for df in leak_dfs)
    )
    sections = [
        metrics | {"leaks": table}
        for metrics, table in zip(slices, rendered_tables, strict=True)
    ]
    output.publish(
        {
            DASHBOARD_KEY: pseudonymize_document(
                {"slices": sections, "source_week_over_week": week_over_week}, site
            )
        }
    )
    last_week = week_over_week[-1]["week_start"] if week_over_week else None
    return create_local_df(
        spark,
        [metrics | {"last_week": last_week} for metrics in slices],
        _SLICE_SUMMARY_SCHEMA,
    )


@scratch_scope()
def build_tile_sources(
    tables: Tables, site: SiteSettings, output: Output, today: date | None = None
) -> DataFrame:
    """Publish and return weekly counts and deltas by source for each headline metric in ``TILE_SOURCES``.

    ``today`` defaults to the latest event delivery date. The partial week containing it is excluded.
    """
    require_settings(tables=tables, site=site, output=output)
    sessions = pageviews.get_session_outcomes(tables.web_events, site).select(
        explode_groups({"sessions": F.lit(True), "form_reach": F.col("reached")}).alias(
            "metric"
        ),
        F.col("origin").alias("source"),
        week_start("start_date"),
    )
    lead_metrics = {
        "leads": F.lit(True),
        "icp_leads": is_icp(),
        "icp_bookings": is_icp() & flag_or_false("booked"),
    }
    leads = tables.leads.select(
        explode_groups(lead_metrics).alias("metric"),
        reported_channel("heard_about").alias("source"),
        week_start("submitted_at"),
    )
    signups = tables.signups.select(
        F.lit("signups").alias("metric"),
        classify_mailbox("email", site).alias("source"),
        week_start("created_at"),
    )
    keys = ["metric", "source", "week_start"]
    counts_df = materialize(
        sessions.unionByName(leads)
        .unionByName(signups)
        .groupBy(*keys)
        .agg(F.count("*").alias("n"))
    )

    as_of_date = (
        date_literal(today)
        if today
        else pageviews.latest_delivery_date(tables.web_events)
    )
    sources = first_match(
        (F.col("metric") == metric, F.lit(list(names)))
        for metric, names in TILE_SOURCES.items()
    )
    week_spine_df = (
        counts_df.groupBy("metric")
        .agg(F.min("week_start").alias("first_week"))
        .withColumn("days", F.datediff(F.trunc(as_of_date, "week"), "first_week") - 7)
        .where(F.col("days") >= 0)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "days", F.lit(7))))
        .select(
            "metric",
            F.explode(sources).alias("source"),
            F.date_add("first_week", "offset").alias("week_start"),
        )
    )
    series_df = (
        week_spine_df.join(counts_df, keys, "left")
        .fillna(0)
        .withColumn(
            "previous_n",
            F.lag("n", 1, 0).over(
                Window.partitionBy("metric", "source").orderBy("week_start")
            ),
        )
        .withColumn("delta", F.col("n") - F.col("previous_n"))
        .withColumn("share", share_of_total("n", ["metric", "week_start"]))
    )
    weekly_rows = records(series_df.orderBy(*keys))
    rows_by_metric = {
        metric: [row for row in weekly_rows if row["metric"] == metric]
        for metric in TILE_SOURCES
    }
    output.publish({TILE_SOURCES_KEY: rows_by_metric})
    return create_local_df(output.spark, weekly_rows, series_df.schema.toDDL())


@scratch_scope()
def build_feed_health(
    tables: Tables,
    site: SiteSettings,
    output: Output,
    today: date | None = None,
    max_no_session_rate: float = 0.1,
) -> DataFrame:
    """Publish data quality checks and return one row per feed with a green, amber or red status.

    Status is based on freshness lag. A fresh feed is downgraded to amber if the last complete week had an anomaly,
    a form confirmation with no matching lead, or more than ``max_no_session_rate`` of page views without a session ID.
    ``today`` defaults to the latest event delivery date.
    """
    require_settings(tables=tables, site=site, output=output)
    events, leads = tables.web_events, tables.leads
    preaggregated = {"web_events": pageviews.count_events(events, site)}
    today = (
        today
        or preaggregated["web_events"].agg(F.to_date(F.max("loaded_at"))).first()[0]
    )
    feeds = {
        name: getattr(tables, name) for name in quality.FEED_DATE_COLUMNS
    } | preaggregated
    freshness, anomaly_checks, capture_rates, reconciliation, build_times = (
        run_concurrently(
            output.spark,
            lambda: records(
                quality.source_freshness(
                    feeds, date_literal(today), counted=preaggregated
                ).orderBy("feed")
            ),
            lambda: records(
                quality.metric_anomalies(events, leads, tables.signups, site).orderBy(
                    "metric", "metric_date"
                )
            ),
            lambda: records(
                quality.capture_rates(events, leads, site).orderBy(
                    "measure", "week_start"
                )
            ),
            lambda: records(
                quality.submission_reconciliation(events, leads, site).orderBy(
                    "week_start"
                )
            ),
            lambda: records(output.store.build_times().orderBy("payload_key")),
        )
    )

    last_full_week = today and today - timedelta(today.weekday() + 7)
    health_by_feed = {row["feed"]: dict(row) for row in freshness}
    if last_full_week:
        anomalies = [row for row in anomaly_checks if row["verdict"] in ("high", "low")]
        anomalous_metrics = [
            row["metric"]
            for row in anomalies
            if 0 <= (row["metric_date"] - last_full_week).days < 7
        ]
        for feed, metric in WATCHED_METRICS.items():
            health_by_feed[feed]["anomalies"] = anomalous_metrics.count(metric)
        rates = {
            row["measure"]: row["rate"]
            for row in capture_rates
            if row["week_start"] == last_full_week
        }
        health_by_feed["web_events"]["no_session_rate"] = rates.get("no_session_id")
        health_by_feed["leads"] |= {
            "form_leaks": sum(
                row["leaked"]
                for row in reconciliation
                if row["week_start"] == last_full_week
            ),
            "utm_rate": rates.get("lead_utm"),
            "visitor_id_rate": rates.get("lead_visitor_id"),
        }
    for row in health_by_feed.values():
        exceeds_no_session_limit = (
            row.get("no_session_rate") or 0
        ) > max_no_session_rate
        if row["health"] == "green" and (
            row.get("anomalies") or row.get("form_leaks") or exceeds_no_session_limit
        ):
            row["health"] = "amber"

    summary_df = create_local_df(
        output.spark, health_by_feed.values(), _FEED_SUMMARY_SCHEMA
    )
    document = {
        "meta": {"today": today, "week_start": last_full_week},
        "feeds": records(summary_df),
        "source_freshness": freshness,
        "metric_anomalies": anomaly_checks,
        "capture_rates": capture_rates,
        "submission_reconciliation": reconciliation,
        "builds": build_times,
    }
    output.publish({HEALTH_KEY: document})
    return summary_df
