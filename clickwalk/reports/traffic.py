"""Reports on all marketing site traffic: the funnel, the page graph and drop-off by page.

Most functions take the ``walk`` from :func:`clickwalk.operators.pageviews.build_site_walk`, or its ``steps``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwalk.functions.pages import PageNameMapper, fine_bucket, bucket_tail_pages
from clickwalk.functions.text import first_match
from clickwalk.operators import graph, pageviews
from clickwalk.operators.funnel import count_transitions, aggregate_transitions
from clickwalk.operators.pageviews import SESSION_KEY
from clickwalk.operators.ranking import collect_top_values
from clickwalk.operators.reshape import explode_groups
from clickwalk.operators.sessions import build_walk, dwell_seconds, drop_reloads
from clickwalk.operators.skew import materialize_for_skew_check
from clickwalk.settings import SiteSettings
from clickwalk.sinks.scratch import materialize, materialize_once

# Dashboard filter options. A period is the feed's last N days, or its full history for None.
PERIODS = {"all": None, "28 days": 28, "7 days": 7}
AUDIENCES = ("all", "new", "returning")


def sequence_views(views: DataFrame, site: SiteSettings) -> DataFrame:
    """Return each view with its sequence number in the session, the next path and its dwell time."""
    walk = build_walk(pageviews.group_views_by_session(views)).rows()
    dwell = dwell_seconds(site.max_dwell_s).alias("dwell_s")
    return walk.select(*SESSION_KEY, "view_no", "ts", "path", "next_path", dwell)


def choose_funnel_nodes(
    steps: DataFrame, site: SiteSettings, weight: str | None = None
) -> PageNameMapper:
    """Return a funnel node mapper that keeps the top pages by step count and buckets the rest by site section."""
    return bucket_tail_pages(
        collect_top_values(steps, "path", site.funnel_pages, weight), site, fine_bucket
    )


def graph_nodes(
    views: DataFrame, site: SiteSettings, weight: str | None = None
) -> PageNameMapper:
    """Return a graph node mapper that keeps the most viewed pages and maps the rest to a single bucket."""
    return bucket_tail_pages(
        collect_top_values(views, "path", site.graph_pages, weight), site
    )


def label_steps(steps: DataFrame, site: SiteSettings) -> DataFrame:
    """Return each step with its path and its funnel ``node`` label."""
    steps = materialize(steps.select(*SESSION_KEY, "step", "steps_total", "path"))
    return steps.withColumn("node", choose_funnel_nodes(steps, site)(F.col("path")))


def site_funnel(walk: DataFrame, site: SiteSettings) -> DataFrame:
    """Build the step funnel from first-touch channel to the form or an exit."""
    transitions = materialize(count_transitions(drop_reloads(walk), site.max_steps))
    return aggregate_transitions(
        transitions, choose_funnel_nodes(transitions, site, "n")
    )


def build_audience_steps(events: DataFrame, site: SiteSettings) -> DataFrame:
    """Return all session steps, labeled with the session's ``audience`` and its shortest matching period in ``PERIODS``.

    A visitor's first session is 'new' and the others are 'returning'.
    """
    touches = materialize_for_skew_check(pageviews.get_session_touches(events, site))
    first_sessions = (
        touches.where(F.col("path").isNotNull())
        .groupBy("visitor_id")
        .agg(
            F.min(F.struct("ts", "session_id"))["session_id"].alias("session_id"),
            F.lit("new").alias("audience"),
        )
    )
    walk = pageviews.build_walk_from_touches(
        touches,
        site,
        materialize_for_skew_check(first_sessions),
        last_form_step=pageviews.last_form_step(site),
    )
    steps_with_age = drop_reloads(walk).withColumn(
        "age", F.datediff(pageviews.latest_event_date(events), "start_date")
    )
    period_days = first_match(
        (F.col("age") < days, days) for days in sorted(filter(None, PERIODS.values()))
    )
    return (
        steps_with_age.withColumn("period_days", period_days)
        .fillna({"audience": "returning"})
        .drop("age", "ts", "dwell_s")
    )


def explode_periods_and_audiences(counts: DataFrame) -> DataFrame:
    """Explode counts of :func:`build_audience_steps` into one row per matching ``period`` and ``audience``."""
    period_conditions = {
        period: F.col("period_days") <= days if days else F.lit(True)
        for period, days in PERIODS.items()
    }
    audiences = F.explode(F.array(F.lit("all"), "audience"))
    return counts.withColumn("period", explode_groups(period_conditions)).withColumn(
        "audience", audiences
    )


def audience_funnels(steps: DataFrame, site: SiteSettings) -> DataFrame:
    """Build a funnel per ``period`` and ``audience`` from :func:`build_audience_steps`, with shared node labels."""
    transitions = materialize(
        count_transitions(steps, site.max_steps, ["audience", "period_days"])
    )
    return aggregate_transitions(
        explode_periods_and_audiences(transitions),
        choose_funnel_nodes(transitions, site, "n"),
        ["period", "audience"],
    )


def build_site_hops(
    walk: DataFrame, site: SiteSettings
) -> tuple[DataFrame, PageNameMapper]:
    """Return the hops between page graph nodes, along with the path-to-node mapper.

    As in a funnel, hops are counted by path first and nodes are chosen from the counts, so the walk is scanned once.
    """
    hops = materialize(graph.count_hops(walk))
    node_mapper = graph_nodes(hops, site, "n")
    return graph.aggregate_hops_by_node(hops, node_mapper), node_mapper


def site_graph(walk: DataFrame, site: SiteSettings) -> DataFrame:
    """Build the page graph as a single table, where ``kind`` is 'page', 'edge' or 'entry'."""
    hops, node_mapper = build_site_hops(walk, site)
    hops = materialize_once(hops)
    labeled_views = walk.select("visitor_id", node_mapper(F.col("path")).alias("path"))
    page_stats = graph.compute_page_stats(hops, labeled_views, "visitor_id").select(
        F.lit("page").alias("kind"),
        F.col("path").alias("src"),
        F.lit("").alias("dst"),
        F.col("visits").alias("n"),
        *("dwell_s", "visitors", "entries", "visits_booked"),
    )
    return page_stats.unionByName(
        graph.count_edges_and_entries(hops), allowMissingColumns=True
    )


def page_leaks(
    steps: DataFrame, site: SiteSettings, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute drop-off metrics per path: sessions, entries, bounces, exits and sessions that continue to the form.

    ``steps`` must include the session's ``last_form_step``. ``group_cols`` are extra session-level grouping columns.
    """
    is_form_page = F.col("path") == site.form_path
    session_pages = steps.groupBy(*SESSION_KEY, *group_cols, "path").agg(
        F.bool_or(F.col("step") == 1).alias("enters"),
        F.bool_or(F.col("steps_total") == 1).alias("bounces"),
        F.bool_or((F.col("step") == F.col("steps_total")) & ~is_form_page).alias(
            "exits"
        ),
        F.bool_or(F.col("step") < F.col("last_form_step")).alias("goes_on"),
    )
    return session_pages.groupBy(*group_cols, "path").agg(
        F.count("*").alias("sessions"),
        F.count_if("enters").alias("entries"),
        F.count_if("bounces").alias("bounces"),
        F.count_if("exits").alias("exits"),
        (F.count_if("exits") / F.count("*")).alias("exit_rate"),
        F.count_if("goes_on").alias("on_to_form"),
    )


def bridge_pages(steps: DataFrame) -> DataFrame:
    """Summarize the intermediate pages, as opposed to entry pages, of sessions that end on the form."""
    step = F.col("step")
    steps_left = F.col("steps_total") - F.col("step")
    session_pages = (
        steps.where(F.col("booked"))
        .groupBy(*SESSION_KEY, "path")
        .agg(
            F.bool_or(step == 1).alias("entered"),
            F.min(F.when((step > 1) & (steps_left > 0), steps_left)).alias(
                "steps_to_end"
            ),
        )
    )
    page_stats = materialize(
        session_pages.groupBy("path").agg(
            F.count("steps_to_end").alias("bridged"),
            F.count_if("entered").alias("entered"),
            F.avg("steps_to_end").alias("mean_steps_to_end"),
        )
    )
    bridge_share = F.col("bridged") / page_stats.agg(F.sum("entered")).scalar()
    return page_stats.where(F.col("bridged") > 0).select(
        "path",
        "bridged",
        "entered",
        bridge_share.alias("bridge_share"),
        "mean_steps_to_end",
    )


def summarize_feed_coverage(page_views: DataFrame) -> DataFrame:
    """Summarize page_view events that have a session id in one row: date range and view, session and visitor counts.

    Events are counted before path filtering, so that a report can show how many sessions it excluded.
    ``longest_session`` is the maximum number of page views in a single session.
    """
    sessions = (
        page_views.where(F.col("session_id").isNotNull())
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("event_date").alias("first_day"),
            F.max("event_date").alias("last_day"),
            F.count("*").alias("n"),
        )
    )
    return sessions.agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("pageviews"),
        F.count("visitor_id").alias("sessions"),
        F.count_distinct("visitor_id").alias("visitors"),
        F.coalesce(F.max(F.when(pageviews.has_session(), F.col("n"))), F.lit(0)).alias(
            "longest_session"
        ),
    )
