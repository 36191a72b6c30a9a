"""Session reports for known leads across the site, app and docs, using actual bookings as the outcome.

The ``walk`` argument is the output of :func:`build_lead_walk`. Many reports cover two scopes: 'all' includes every
session, and 'www' includes sessions that visit the marketing site, the only ones that could have reached the form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwalk.functions import pages
from clickwalk.functions.pages import APP, SITE
from clickwalk.functions.text import first_match
from clickwalk.operators import graph
from clickwalk.operators import sequences as seq
from clickwalk.operators.funnel import (
    BOOKED,
    EXIT,
    count_transitions,
    aggregate_transitions,
)
from clickwalk.operators.graph import BOOKED_END, LOST_END, START, count_views_where
from clickwalk.operators.ranking import collect_top_values
from clickwalk.operators.reshape import (
    explode_groups,
    share_of_total,
    fill_missing_categories,
)
from clickwalk.operators.sequences import OrderedGroups
from clickwalk.operators.sessions import build_walk, drop_reloads
from clickwalk.reports.lead_records import UNKNOWN_VISITOR_DEFAULTS
from clickwalk.settings import SiteSettings

LEAD_SESSION_KEY = ["email", "session_key"]
SCOPES = ("all", SITE)
PURE_APP, DOCS_ONLY = "pure app", "docs, no site"
APP_ORIGIN, APP_OUTCOME = "app dashboard", "app"


def _classify_sessions(views: DataFrame, outcomes: DataFrame) -> OrderedGroups:
    """Build session walks with ``inclusion`` and ``origin``, plus the visitor's ``outcome`` and ``channel``."""
    in_app = F.col("prop") == APP
    sessions = OrderedGroups.of(
        views.withColumnRenamed("page", "path"), LEAD_SESSION_KEY, ["ts", "line_no"]
    )
    walks = build_walk(
        sessions.join(outcomes, ["email"]),
        eligible=~in_app,
        starts_in_app=seq.first(in_app),
        touches_site=seq.group_aggregate(F.max, F.col("prop") == SITE),
        only_app=seq.group_aggregate(F.min, in_app),
    )
    channel = F.coalesce("origin", F.lit(UNKNOWN_VISITOR_DEFAULTS["origin"]))
    return walks.with_columns(
        inclusion=first_match(
            [(F.col("touches_site"), SITE), (F.col("only_app"), PURE_APP)], DOCS_ONLY
        ),
        channel=channel,
        origin=F.when(F.col("starts_in_app"), APP_ORIGIN).otherwise(channel),
        outcome=F.coalesce("outcome", F.lit(UNKNOWN_VISITOR_DEFAULTS["outcome"])),
    )


def build_session_routes(views: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one row per session with its full ``route`` and whether it belongs in the marketing funnel."""
    sessions = _classify_sessions(views, outcomes).annotate(
        started_at=seq.first("ts"), views=seq.group_aggregate(F.sum, F.lit(1))
    )
    stat_cols = ["started_at", "views"]
    category_cols = ["inclusion", "origin", "outcome"]
    routes = sessions.concatenate(
        "path", " > ", "route", keep=stat_cols + category_cols
    )
    return routes.select(*LEAD_SESSION_KEY, *stat_cols, "route", *category_cols)


def build_lead_walk(
    views: DataFrame, outcomes: DataFrame, site: SiteSettings
) -> DataFrame:
    """Annotate each lead page view with its position in the session and the session's classification.

    ``booked`` is the visitor's final outcome, while ``ending`` is the outcome of this session. A booking can
    only happen on the form, and ending in the app counts as a handoff rather than a drop-off. The app can
    therefore be an origin or an outcome, but never a funnel step. Extra columns in ``outcomes`` are preserved.
    """
    booked = F.col("outcome") == BOOKED
    ending_rules = [
        (pages.is_app(F.col("last_path"), site), APP_OUTCOME),
        (booked & (F.col("last_path") == site.form_path), BOOKED),
    ]
    walk = _classify_sessions(views, outcomes).rows()
    return walk.withColumns(
        {"booked": booked, "ending": first_match(ending_rules, EXIT)}
    ).drop("line_no", "submitted_at", "only_app", "next_ts", "previous_view")


def scope() -> Column:
    """Return a generator expression that emits one row for each scope the session belongs to."""
    return explode_groups(
        dict(zip(SCOPES, (F.lit(True), F.col("touches_site")), strict=True))
    )


def _leaves_app(site: SiteSettings) -> Column:
    """Return whether the row is an app view followed by a non-app page."""
    return (F.col("prop") == APP) & ~pages.is_app(F.col("next_path"), site)


def compute_lead_totals(walk: DataFrame, site: SiteSettings) -> DataFrame:
    """Return one row with the date range and counts of visitors, sessions, views and funnel exclusions."""
    is_first_view = F.col("view_no") == 1
    start_day = F.when(is_first_view, F.to_date("ts"))
    categories = {"included": SITE, "pure_app": PURE_APP, "docs_no_site": DOCS_ONLY}
    counts = {
        "sessions": F.count_if(is_first_view),
        "pageviews": F.count("*"),
        **{
            name: F.count_if(is_first_view & (F.col("inclusion") == value))
            for name, value in categories.items()
        },
        "app_hops_elided": F.count_if(
            F.col("touches_site") & (F.col("step") > 0) & _leaves_app(site)
        ),
    }
    visitors = walk.groupBy("email", "booked").agg(
        F.min(start_day).alias("first_day"),
        F.max(start_day).alias("last_day"),
        *(count.alias(name) for name, count in counts.items()),
    )
    return visitors.agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.count("*").alias("visitors"),
        F.count_if("booked").alias("visitors_booked"),
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts),
    )


def build_lead_funnel(walk: DataFrame, site: SiteSettings) -> DataFrame:
    """Build the step funnel for sessions that visit the site, ending in 'booked', 'app' or 'exit'.

    Top pages are ranked by views across all sessions so that the funnel and the graph show the same pages.
    """
    top_pages = collect_top_values(
        walk.where(F.col("prop") != APP), "path", site.funnel_pages
    )
    steps = (
        drop_reloads(walk)
        .where(F.col("touches_site"))
        .withColumn("outcome", F.col("ending"))
    )
    return aggregate_transitions(
        count_transitions(steps, site.max_steps),
        pages.bucket_tail_pages(top_pages, site, pages.coarse_bucket),
    )


def count_lead_hops(walk: DataFrame) -> DataFrame:
    """Count hops across all sessions, keeping the columns needed to filter by scope and session outcome."""
    return graph.count_hops(walk, ["touches_site", "ending"])


def graph_pages(hops: DataFrame, walk: DataFrame, site: SiteSettings) -> DataFrame:
    """Return per-page statistics, with the content group and long-tail bucket that charts can group by."""
    stats = graph.compute_page_stats(
        hops, walk, "email", visits_www=count_views_where(F.col("touches_site"))
    )
    page = F.col("path")
    return stats.select(
        page.alias("page"),
        pages.page_property(page, site).alias("prop"),
        *(
            "visits",
            "dwell_s",
            "visitors",
            "visits_booked",
            "visits_lost",
            "entries",
            "visits_www",
        ),
        pages.coarse_bucket(page, site).alias("bucket"),
        pages.content_group(page, site).alias("content_group"),
    )


def graph_edges(hops: DataFrame) -> DataFrame:
    """Count page transitions and entries by origin for each ``scope``."""
    return graph.count_edges_and_entries(hops.withColumn("scope", scope()), ["scope"])


def merge_rare_page_edges(
    edges: DataFrame, site: SiteSettings, min_views: int = 8
) -> DataFrame:
    """Return the transitions from :func:`graph_edges` with rare pages merged into one node per property."""
    transitions = edges.where(F.col("kind") == graph.EDGE)
    return graph.merge_rare_nodes(
        transitions,
        min_views,
        lambda page: pages.property_bucket(page, site),
        [site.form_path],
        ["scope"],
    )


def summarize_form_traffic(edges: DataFrame, site: SiteSettings) -> DataFrame:
    """Summarize traffic to the form and the outcomes of sessions that end on it, per :func:`graph_edges` scope."""
    src, dst = F.col("src"), F.col("dst")
    from_form = src == site.form_path
    to_form = dst == site.form_path
    metric_conditions = {
        "entries": to_form & (src == START),
        "arrivals": to_form & (src != START) & ~from_form,
        "reloads": to_form & from_form,
        "visits": to_form,
        "ends_booked": from_form & (dst == BOOKED_END),
        "ends_lost": from_form & (dst == LOST_END),
        "all_booked": dst == BOOKED_END,
    }
    totals = (
        edges.where(F.col("kind") == graph.EDGE)
        .groupBy("scope")
        .agg(
            *(
                count_views_where(condition).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
    )
    ratios = {
        "booked_share": F.try_divide("ends_booked", "all_booked"),
        "booked_to_lost": F.try_divide("ends_booked", "ends_lost"),
    }
    return (
        fill_missing_categories(totals, "scope", SCOPES)
        .withColumns(ratios)
        .drop("all_booked")
    )


def edge_fate_mix(walk: DataFrame) -> DataFrame:
    """Count occurrences, sessions and sessions of visitors who booked for each page-to-page transition."""
    session_edges = (
        walk.where(F.col("next_path").isNotNull())
        .groupBy(*LEAD_SESSION_KEY, "booked", "path", "next_path")
        .count()
    )
    return session_edges.groupBy(
        F.col("path").alias("src"), F.col("next_path").alias("dst")
    ).agg(
        F.sum("count").alias("transitions"),
        F.count("*").alias("sessions"),
        F.count_if("booked").alias("booked_sessions"),
        (F.count_if("booked") / F.count("*")).alias("booked_share"),
    )


def app_usage_mix(walk: DataFrame, site: SiteSettings) -> DataFrame:
    """Count sessions by app usage pattern to show how much the funnel hides by skipping app views."""
    in_app = F.col("prop") == APP
    usage_rules = [
        (F.bool_and(in_app), PURE_APP),
        (~F.bool_or(in_app), "never app"),
        (F.bool_or(_leaves_app(site)), "returns from app"),
        (F.lit(True), "enters and stays"),
    ]
    sessions = walk.groupBy(*LEAD_SESSION_KEY, "starts_in_app", "last_path").agg(
        first_match(usage_rules).alias("mix")
    )
    totals = sessions.groupBy("mix").agg(
        F.count("*").alias("sessions"),
        F.count_if("starts_in_app").alias("start_in_app"),
        F.count_if(F.col("last_path") == site.form_path).alias("end_on_gate"),
    )
    return fill_missing_categories(
        totals, "mix", [name for _, name in usage_rules]
    ).select(
        "mix",
        "sessions",
        share_of_total("sessions").alias("share"),
        "start_in_app",
        "end_on_gate",
    )
