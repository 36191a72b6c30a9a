"""Derive the marketing site's page views and sessions from the raw analytics feed.

The feed has no event id, so rows are not deduplicated. The session key combines the visitor id and the
session id, because the session id is only a start time and is not unique across visitors.
"""

from __future__ import annotations

import operator
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwalk.functions.channels import (
    EVENT_CHANNELS,
    channel_rank,
    encode_touch,
    decode_touch_channel,
)
from clickwalk.functions.dates import time_literal, week_start
from clickwalk.functions.pages import normalize_path
from clickwalk.functions.text import empty_to_null, first_match, is_non_empty
from clickwalk.operators import sequences as seq
from clickwalk.operators.funnel import booked_or_exit
from clickwalk.operators.sequences import WindowMeasure, OrderedGroups
from clickwalk.operators.sessions import build_walk, dwell_seconds, drop_reloads
from clickwalk.operators.skew import materialize_for_skew_check
from clickwalk.settings import SiteSettings
from clickwalk.sinks.scratch import materialize_once

SESSION_KEY = ["visitor_id", "session_id"]
# Timestamps can tie within a session; the path is a tiebreaker that makes the order deterministic.
VIEW_ORDER = ["ts", "path"]
PAGE_VIEW = "page_view"
FORM_SUBMIT = "form_submit"


def has_session() -> Column:
    """Return whether both session key columns are non-null."""
    return F.col("visitor_id").isNotNull() & F.col("session_id").isNotNull()


def filter_site_events(events: DataFrame, site: SiteSettings) -> DataFrame:
    """Filter to marketing site events. Most of the feed is product traffic, which would dominate the results."""
    return events.where(F.col("host") == site.host)


def filter_page_view_events(events: DataFrame, site: SiteSettings) -> DataFrame:
    """Filter to the site's page_view events, without validating their ids or path."""
    return filter_site_events(events, site).where(F.col("event_name") == PAGE_VIEW)


def get_site_views(events: DataFrame, site: SiteSettings) -> DataFrame:
    """Return the session key, ``ts`` and normalized ``path`` of valid page views, dropping excluded pages."""
    valid_events = filter_page_view_events(events, site).where(
        has_session() & F.col("page_path").isNotNull()
    )
    views = valid_events.select(
        *SESSION_KEY, "ts", normalize_path(F.col("page_path"), site).alias("path")
    )
    return views.where(~F.col("path").isin(*site.excluded_paths))


def get_views_for_paths(
    events: DataFrame, site: SiteSettings, *paths: str
) -> DataFrame:
    """Return the rows of :func:`get_site_views` for a small set of paths.

    Normalization only trims the ends of a path, so a substring prefilter drops most events first. The root is the
    only normalized path that may not be a substring of its raw path.
    """
    prefilters = (
        F.col("page_path").contains("" if path == "/" else path) for path in paths
    )
    return get_site_views(events.where(reduce(operator.or_, prefilters)), site).where(
        F.col("path").isin(*paths)
    )


def count_invalid_views() -> list[Column]:
    """Build counts of the page_view events that :func:`get_site_views` drops for nulls, by first missing field."""
    return [
        F.count_if(~has_session() | F.col("page_path").isNull()).alias("left_out"),
        F.count_if(F.col("visitor_id").isNull()).alias("no_visitor"),
        F.count_if(
            F.col("visitor_id").isNotNull() & F.col("session_id").isNull()
        ).alias("no_session"),
        F.count_if(has_session() & F.col("page_path").isNull()).alias("no_path"),
    ]


def group_views_by_session(views: DataFrame) -> OrderedGroups:
    """Group page views by session, ordered by timestamp and path."""
    return OrderedGroups.of(views, SESSION_KEY, VIEW_ORDER)


def get_session_touches(events: DataFrame, site: SiteSettings) -> DataFrame:
    """Select the time and channel of every site event with a session; ``path`` is set only on valid page views."""
    path = normalize_path(F.col("page_path"), site)
    valid_path = F.when(
        (F.col("event_name") == PAGE_VIEW) & ~path.isin(*site.excluded_paths), path
    )
    return (
        filter_site_events(events, site)
        .where(has_session())
        .select(
            *SESSION_KEY,
            "ts",
            "event_date",
            channel_rank().alias("channel_rank"),
            valid_path.alias("path"),
        )
    )


def build_site_sessions(events: DataFrame, site: SiteSettings) -> DataFrame:
    """Build one row per session with any site event, using a single aggregation and no window.

    ``origin`` is the channel of the earliest event, which is often not a page view, and ``start_date`` is
    the first reporting day. ``started_at``, ``entry_path`` and ``exit_path`` are null without a valid
    view; ``saw_form`` indicates whether the form page was viewed.
    """
    return _aggregate_sessions(events, site).drop("reached", "viewed")


def _event_time() -> Column:
    return F.coalesce("ts", time_literal(datetime.min))


def _ends_on_form(path: Column, site: SiteSettings) -> Column:
    """Build an aggregate for whether a session's last non-null ``path`` is the form; null if there is none."""
    event_time = _event_time()
    # If several views share the session's last timestamp, the greatest path is the exit page.
    last_view_ts, last_form_ts, last_greater_path_ts = (
        F.max(F.when(condition, event_time))
        for condition in (
            path.isNotNull(),
            path == site.form_path,
            path > site.form_path,
        )
    )
    return F.when(
        last_view_ts.isNotNull(),
        last_form_ts.eqNullSafe(last_view_ts)
        & ~last_greater_path_ts.eqNullSafe(last_view_ts),
    )


def _aggregate_sessions(
    events: DataFrame, site: SiteSettings, *extra_aggs: Column
) -> DataFrame:
    """Compute the :func:`build_site_sessions` columns, ``extra_aggs``, and ``reached`` (null unless ``viewed``).

    Spark uses sort aggregation for the min or max of a string or struct, but hash aggregation when all aggregates
    are fixed-size. ``origin`` and ``reached`` are therefore derived from timestamps, so only queries that select a
    path pay for the sort.
    """
    path, event_time = F.col("path"), _event_time()
    view = F.when(path.isNotNull(), F.struct(*VIEW_ORDER))
    first_ts_by_channel = {
        name: F.min(F.when(F.col("channel_rank") == rank, event_time))
        for rank, name in enumerate(EVENT_CHANNELS)
    }
    origin = first_match(
        (first_ts == F.min(event_time), name)
        for name, first_ts in first_ts_by_channel.items()
    )
    return (
        get_session_touches(events, site)
        .groupBy(*SESSION_KEY)
        .agg(
            origin.alias("origin"),
            F.min("event_date").alias("start_date"),
            F.min(view)["ts"].alias("started_at"),
            F.min(view)["path"].alias("entry_path"),
            F.max(view)["path"].alias("exit_path"),
            F.bool_or(path.eqNullSafe(site.form_path)).alias("saw_form"),
            _ends_on_form(path, site).alias("reached"),
            F.max(F.when(path.isNotNull(), event_time)).isNotNull().alias("viewed"),
            *extra_aggs,
        )
    )


def get_sessions_with_views(
    events: DataFrame, site: SiteSettings, *extra_aggs: Column
) -> DataFrame:
    """Return the :func:`build_site_sessions` rows with a valid view; ``reached`` flags those that end on the form."""
    return (
        _aggregate_sessions(events, site, *extra_aggs)
        .where(F.col("viewed"))
        .drop("viewed")
    )


def _aggregate_landings_and_outcomes(
    events: DataFrame, site: SiteSettings
) -> DataFrame:
    """Aggregate landings and outcomes together: ``entry_path`` can be any page; ``reached`` ignores excluded pages."""
    valid_path = F.when(~F.col("path").isin(*site.excluded_paths), F.col("path"))
    sessions = get_sessions_with_views(
        events, site.with_all_pages(), _ends_on_form(valid_path, site).alias("outcome")
    )
    return sessions.select(
        *SESSION_KEY,
        "origin",
        "start_date",
        "entry_path",
        F.col("outcome").alias("reached"),
    )


def get_session_outcomes(events: DataFrame, site: SiteSettings) -> DataFrame:
    """Return the :func:`get_sessions_with_views` columns that weekly metrics need, computed once per run."""
    sessions = materialize_once(
        _aggregate_landings_and_outcomes(events, site),
        alone=get_sessions_with_views(events, site),
    )
    return sessions.where(F.col("reached").isNotNull()).select(
        "origin", "start_date", "reached"
    )


def get_session_landings(events: DataFrame, site: SiteSettings) -> DataFrame:
    """Return the ``origin`` and ``entry_path`` of sessions that viewed any page, including excluded pages."""
    sessions = materialize_once(
        _aggregate_landings_and_outcomes(events, site),
        alone=get_sessions_with_views(events, site.with_all_pages()),
    )
    return sessions.select(*SESSION_KEY, "origin", "entry_path")


def get_ad_click_sessions(events: DataFrame, site: SiteSettings) -> DataFrame:
    """Return sessions that have an ad click id, with ``start_date`` and the max ``campaign_id`` string, if any."""
    return materialize_once(
        filter_site_events(events, site)
        .where(has_session())
        .groupBy(*SESSION_KEY)
        .agg(
            F.bool_or(is_non_empty("click_id")).alias("clicked"),
            F.min("event_date").alias("start_date"),
            F.max(empty_to_null("campaign_id")).alias("campaign_id"),
        )
        .where(F.col("clicked"))
        .drop("clicked")
    )


def build_walk_from_touches(
    touches: DataFrame,
    site: SiteSettings,
    session_facts: DataFrame | None = None,
    **extra_measures: WindowMeasure,
) -> DataFrame:
    """Build the walk from :func:`get_session_touches`, joining any ``session_facts`` (at most one row per session).

    Non-view events go through the same shuffle as the views and are dropped once the origin is known.
    That is cheaper than aggregating origins separately and joining them back. ``extra_measures`` are computed
    after the steps are numbered.
    """
    sessions = OrderedGroups.of(
        touches.withColumn("is_view", F.isnotnull("path")),
        SESSION_KEY,
        ["is_view", *VIEW_ORDER],
    )
    if session_facts is not None:
        sessions = sessions.join(session_facts, SESSION_KEY)
    walk = build_walk(
        sessions,
        first_touch=seq.group_aggregate(F.min, encode_touch()),
        start_date=seq.group_aggregate(F.min, "event_date"),
    )
    if extra_measures:
        walk = walk.annotate(**extra_measures)
    is_booked = F.col("last_path") == site.form_path
    derived_cols = {
        "dwell_s": dwell_seconds(site.max_dwell_s),
        "origin": decode_touch_channel(F.col("first_touch")),
        "booked": is_booked,
        "outcome": booked_or_exit(is_booked),
    }
    temp_cols = (
        "is_view",
        "event_date",
        "channel_rank",
        "first_touch",
        "next_ts",
        "last_path",
        "previous_view",
    )
    return walk.rows().withColumns(derived_cols).drop(*temp_cols)


def build_site_walk(events: DataFrame, site: SiteSettings) -> DataFrame:
    """Return valid page views with their session position and step, and the session's origin and outcome.

    Analytics captures few real submissions, so ``booked`` here means that the session ended on the form. A large
    feed is scanned once; skew detection and all later passes read the materialized projection.
    """
    return build_walk_from_touches(
        materialize_for_skew_check(get_session_touches(events, site)), site
    )


def build_site_steps(events: DataFrame, site: SiteSettings) -> DataFrame:
    """Build the steps of :func:`build_site_walk` without their origin, which avoids shuffling non-view events."""
    walk = build_walk(
        group_views_by_session(materialize_for_skew_check(get_site_views(events, site)))
    )
    steps = drop_reloads(walk.annotate(last_form_step=last_form_step(site)).rows())
    return steps.withColumn("booked", F.col("last_path") == site.form_path)


def last_form_step(site: SiteSettings) -> WindowMeasure:
    """Return the number of a session's last step on the form, or null if there is none."""
    return seq.group_aggregate(
        F.max, F.when(F.col("path") == site.form_path, F.col("step"))
    )


def count_events(events: DataFrame, site: SiteSettings) -> DataFrame:
    """Return the feed as rows that each represent ``n`` events, aggregated once per run and shared across builds.

    Rows keep the ``event_date``, the site's ``host``, the ``event_name`` of page views and submissions, the
    ``week_start`` of submissions, the ``no_session_id`` flag, and the latest ``loaded_at``.
    """
    host = F.col("host")
    event_name = F.col("event_name")
    submit_week = F.when(event_name == FORM_SUBMIT, week_start("ts"))
    unaggregated = events.withColumns(
        {
            "week_start": submit_week,
            "no_session_id": F.isnull("session_id"),
            "n": F.lit(1),
        }
    )
    # Other hosts and event names are grouped under null, so the row count is bounded by the date range.
    counts = unaggregated.groupBy(
        "event_date",
        F.when(host == site.host, host).alias("host"),
        F.when(event_name.isin(PAGE_VIEW, FORM_SUBMIT), event_name).alias("event_name"),
        "week_start",
        "no_session_id",
    ).agg(F.max("loaded_at").alias("loaded_at"), F.sum("n").alias("n"))
    return materialize_once(counts, alone=unaggregated)


def get_feed_date_bounds(events: DataFrame) -> DataFrame:
    """Return rows that contain the feed's min and max ``event_date`` and ``loaded_at``, computed once per run."""
    time_cols = [name for name in ("event_date", "loaded_at") if name in events.columns]
    bounds = (
        F.struct(*(agg_func(name).alias(name) for name in time_cols))
        for agg_func in (F.min, F.max)
    )
    return materialize_once(
        events.agg(F.array(*bounds).alias("ends")).select(F.inline("ends")),
        alone=events,
    )


def latest_event_date(events: DataFrame) -> Column:
    """Return the feed's last reporting day as a scalar subquery."""
    return get_feed_date_bounds(events).agg(F.max("event_date")).scalar()


def earliest_event_date(events: DataFrame) -> Column:
    """Return the feed's first reporting day as a scalar subquery."""
    return get_feed_date_bounds(events).agg(F.min("event_date")).scalar()


def latest_delivery_date(events: DataFrame) -> Column:
    """Return the latest load date, which serves as the data's as-of date, as a scalar subquery."""
    return get_feed_date_bounds(events).agg(F.to_date(F.max("loaded_at"))).scalar()
