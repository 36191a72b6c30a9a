"""Website activity of leads before form submission, joined on their browser id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwalk.functions.channels import (
    EVENT_CHANNELS,
    GOOGLE_ORGANIC,
    reported_channel,
)
from clickwalk.functions.dates import seconds_between
from clickwalk.functions.leads import flag_or_false, is_icp
from clickwalk.functions.pages import normalize_path
from clickwalk.functions.text import is_non_empty, normalize_identity, fill_empty
from clickwalk.operators import pageviews
from clickwalk.operators import sequences as seq
from clickwalk.operators.pageviews import SESSION_KEY
from clickwalk.operators.quantiles import compute_exact_quantiles
from clickwalk.operators.ranking import get_top_n_per_group, with_row_number, with_rank
from clickwalk.operators.reshape import explode_records
from clickwalk.operators.skew import skew_safe_join, materialize_for_skew_check
from clickwalk.settings import SiteSettings
from clickwalk.sinks.scratch import materialize

JOURNEY_COLUMNS = (
    "lead_id",
    *SESSION_KEY,
    "pageviews",
    "sessions",
    "first_ts",
    "landing_path",
    "days_considering",
)
NO_JOURNEY = "(no journey)"
UNKNOWN_QUERY = "(unknown)"


def lead_journeys(leads: DataFrame, events: DataFrame, site: SiteSettings) -> DataFrame:
    """Return one row per lead with any view up to submission, with its journey metrics and submitting session.

    No pages are excluded. In addition to ``JOURNEY_COLUMNS``, the output includes the lead's ``submitted_at``,
    ``icp`` and ``booked``, so downstream reports do not need to join the leads again.
    """
    submissions = leads.where(is_non_empty("visitor_id")).select(
        "lead_id",
        "visitor_id",
        F.col("submitted_at").alias("ts"),
        is_icp().alias("icp"),
        flag_or_false("booked").alias("booked"),
    )
    submitters = submissions.select("visitor_id").distinct()
    submitter_views = skew_safe_join(
        pageviews.get_site_views(events, site.with_all_pages()),
        submitters,
        ["visitor_id"],
        "left_semi",
    )
    views = (
        pageviews.group_views_by_session(materialize_for_skew_check(submitter_views))
        .annotate(view_no=seq.position(), landing_path=seq.first("path"))
        .rows()
        .select(
            *SESSION_KEY,
            "ts",
            "landing_path",
            (F.col("view_no") == 1).cast("int").alias("opens_session"),
        )
    )
    is_view = F.isnotnull("session_id")
    journeys = seq.as_of_join(
        submissions,
        materialize_for_skew_check(views),
        ["visitor_id"],
        ["ts", "session_id"],
        pageviews=seq.running_count(is_view),
        sessions=seq.running_sum("opens_session"),
        first_ts=seq.group_aggregate(F.min, F.when(is_view, F.col("ts"))),
        latest=seq.previous_non_null(
            F.when(is_view, F.struct("session_id", "landing_path"))
        ),
    )
    days_to_submit = seconds_between(F.col("first_ts"), F.col("ts")) / 86_400
    return (
        journeys.where(F.col("pageviews") > 0)
        .select("*", "latest.*", days_to_submit.alias("days_considering"))
        .select(*JOURNEY_COLUMNS, F.col("ts").alias("submitted_at"), "icp", "booked")
    )


def count_leads_per_session(journeys: DataFrame) -> DataFrame:
    """Count ``routed``, ``booked``, ``icp`` and ``icp_booked`` leads per submitting session."""
    return journeys.groupBy(*SESSION_KEY).agg(
        F.count("*").alias("routed"),
        F.count_if("booked").alias("booked"),
        F.count_if("icp").alias("icp"),
        F.count_if(F.col("icp") & F.col("booked")).alias("icp_booked"),
    )


def journey_coverage(
    leads: DataFrame, journeys: DataFrame, events: DataFrame
) -> DataFrame:
    """Return one row with the share of leads since tracking began that have a journey. The rest block tracking."""
    tracking_start = pageviews.earliest_event_date(events)
    submissions = leads.select(
        "submitted_at", F.lit(False).alias("is_journey")
    ).unionByName(journeys.select("submitted_at", F.lit(True).alias("is_journey")))
    counts = submissions.where(F.to_date("submitted_at") >= tracking_start).agg(
        F.count_if(~F.col("is_journey")).alias("journey_eligible"),
        F.count_if("is_journey").alias("journey_ok"),
    )
    coverage = F.col("journey_ok") / F.greatest("journey_eligible", F.lit(1))
    return counts.select(
        tracking_start.alias("journeys_since"), "*", coverage.alias("coverage")
    )


def journey_shape(journeys: DataFrame) -> DataFrame:
    """Return one row summarizing the page views, sessions and days before submission for ICP leads."""
    same_day = (F.to_date("first_ts") == F.to_date("submitted_at")).alias("same_day")
    icp_journeys = materialize(
        journeys.where(F.col("icp")).select(
            "pageviews", "sessions", "days_considering", same_day
        )
    )
    quantiles = compute_exact_quantiles(
        icp_journeys,
        [],
        median_pages=("pageviews", 0.5),
        p75_pages=("pageviews", 0.75),
        median_sessions=("sessions", 0.5),
        median_days_considering=("days_considering", 0.5),
    )
    shares = icp_journeys.agg(
        F.count("*").alias("n"),
        F.avg((F.col("sessions") > 1).cast("int")).alias("multi_session_share"),
        F.avg(F.col("same_day").cast("int")).alias("same_day_share"),
    )
    return shares.withColumn(
        "quantiles", quantiles.select(F.struct("*")).scalar()
    ).select("n", "quantiles.*", "multi_session_share", "same_day_share")


def landing_pages(journeys: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most common landing pages of the sessions in which ICP leads submitted."""
    counts = (
        journeys.where(F.col("icp"))
        .groupBy("landing_path")
        .agg(F.count("*").alias("n"), F.count_if("booked").alias("booked"))
    )
    return get_top_n_per_group(counts, [], [F.desc("n"), F.col("landing_path")], limit)


def attribute_leads_to_channels(
    leads: DataFrame, events: DataFrame, site: SiteSettings
) -> DataFrame:
    """Attribute leads to the ``observed`` channels of their journeys, alongside the channel they ``reported``.

    Each ``rule`` assigns a total credit of 1 per lead: 'first' (first touch) to the first session, 'last' (last touch)
    to the submitting session, and 'even' (linear) equally to all sessions. Running session counts per visitor and
    channel avoid joining each lead to all of its sessions.
    """
    submissions = leads.select(
        "visitor_id",
        F.col("submitted_at").alias("ts"),
        reported_channel("heard_about").alias("reported"),
        is_icp().alias("icp"),
        flag_or_false("booked").alias("booked"),
    )
    tracked_submissions = submissions.where(is_non_empty("visitor_id"))
    touches = pageviews.get_session_touches(events, site.with_all_pages())
    submitter_touches = skew_safe_join(
        touches,
        tracked_submissions.select("visitor_id").distinct(),
        ["visitor_id"],
        "left_semi",
    )
    views = pageviews.build_walk_from_touches(
        materialize_for_skew_check(submitter_touches), site
    ).select(*SESSION_KEY, "ts", "view_no", "origin")

    origin = F.col("origin")
    is_session_start = F.col("view_no") == 1
    channel_by_column = {
        f"sessions_{index}": channel for index, channel in enumerate(EVENT_CHANNELS)
    }
    journeys = seq.as_of_join(
        tracked_submissions,
        materialize_for_skew_check(views),
        ["visitor_id"],
        ["ts", "session_id"],
        earliest=seq.group_aggregate(
            F.min, F.when(is_session_start, F.struct("ts", "session_id", origin))
        ),
        latest=seq.previous_non_null(origin),
        sessions=seq.running_count(is_session_start),
        **{
            name: seq.running_count(is_session_start & (origin == channel))
            for name, channel in channel_by_column.items()
        },
    ).unionByName(
        submissions.where(~is_non_empty("visitor_id")), allowMissingColumns=True
    )

    has_journey = F.col("latest").isNotNull()
    attribution_rules = [
        (
            F.lit(True),
            "first",
            F.when(has_journey, F.col("earliest.origin")).otherwise(NO_JOURNEY),
            1.0,
        ),
        (F.lit(True), "last", F.coalesce("latest", F.lit(NO_JOURNEY)), 1.0),
        (~has_journey, "even", NO_JOURNEY, 1.0),
        *(
            (F.col(name) > 0, "even", channel, F.try_divide(name, "sessions"))
            for name, channel in channel_by_column.items()
        ),
    ]
    credits = explode_records(
        *(
            (condition, {"rule": rule, "observed": channel, "credit": credit})
            for condition, rule, channel, credit in attribution_rules
        )
    )
    return (
        journeys.select("reported", "icp", "booked", credits)
        .groupBy("rule", "reported", "observed")
        .agg(
            F.sum("credit").alias("routed"),
            *(
                F.sum(F.when(F.col(name), F.col("credit")).otherwise(0)).alias(name)
                for name in ("icp", "booked")
            ),
        )
    )


def get_organic_landings(events: DataFrame, site: SiteSettings) -> DataFrame:
    """Return the organic search sessions, each with its ``landing_path``."""
    sessions = pageviews.get_session_landings(events, site)
    return sessions.where(F.col("origin") == GOOGLE_ORGANIC).select(
        *SESSION_KEY, F.col("entry_path").alias("landing_path")
    )


def organic_demand(landings: DataFrame, journeys: DataFrame) -> DataFrame:
    """Rank the landing pages from :func:`get_organic_landings` by ICP lead count; ties share a rank."""
    pages = materialize(
        landings.join(count_leads_per_session(journeys), SESSION_KEY, "left")
        .groupBy("landing_path")
        .agg(
            F.count("*").alias("sessions"),
            *(F.sum(name).alias(name) for name in ("routed", "icp", "icp_booked")),
        )
        .fillna(0)
    )
    return with_rank(
        pages.withColumn("icp_per_session", F.col("icp") / F.col("sessions")), "icp"
    )


def aggregate_clicks_by_query(
    search_clicks: DataFrame, site: SiteSettings
) -> DataFrame:
    """Sum search console ``clicks`` per ``query`` and ``landing_path``, and materialize the result.

    Queries are trimmed and lowercased, and those withheld by the console become '(unknown)'. Paths are normalized
    like page view paths, and rows with a null path are dropped. Null and negative clicks count as zero.
    """
    query = fill_empty(normalize_identity("query"), UNKNOWN_QUERY)
    return materialize(
        search_clicks.where(F.col("landing_path").isNotNull())
        .groupBy(
            query.alias("query"),
            normalize_path(F.col("landing_path"), site).alias("landing_path"),
        )
        .agg(F.sum(F.greatest("clicks", F.lit(0))).alias("clicks"))
    )


def search_query_demand(demand: DataFrame, clicks: DataFrame) -> DataFrame:
    """Rank search queries by estimated ICP lead count; ties share a rank.

    Search engines do not expose a visit's query, only the click totals in :func:`aggregate_clicks_by_query`. Each page's
    leads from :func:`organic_demand` are therefore allocated to its queries in proportion to their clicks. Leads from
    pages with no clicks go to '(unknown)', so the query totals match the page totals.
    """
    page_clicks = clicks.groupBy("landing_path").agg(
        F.sum("clicks").alias("page_clicks")
    )
    pages = materialize(demand.join(page_clicks, "landing_path", "left").fillna(0))
    click_shares = skew_safe_join(clicks, pages, ["landing_path"]).withColumn(
        "share", F.try_divide("clicks", "page_clicks")
    )
    unattributed_pages = pages.where(
        (F.col("page_clicks") == 0) & (F.col("routed") > 0)
    )
    unattributed_pages = unattributed_pages.withColumns(
        {"query": F.lit(UNKNOWN_QUERY), "share": F.lit(1.0)}
    )
    # Round the sums so that floating-point differences between runs do not affect the ranking.
    credits = (
        F.round(F.sum(F.col("share") * F.col(name)), 12).alias(name)
        for name in ("routed", "icp", "icp_booked")
    )
    queries = materialize(
        click_shares.unionByName(unattributed_pages, allowMissingColumns=True)
        .groupBy("query")
        .agg(
            F.sum("clicks").alias("clicks"),
            F.count_if(F.col("clicks") > 0).alias("pages"),
            *credits,
        )
        .fillna(0)
    )
    cumulative_counts = with_row_number(
        queries.groupBy("icp").count(),
        [],
        F.col("icp"),
        "icp",
        so_far=seq.running_sum("count"),
    )
    ranks = cumulative_counts.select(
        "icp", (F.col("so_far") - F.col("count") + 1).cast("int").alias("place")
    )
    return skew_safe_join(queries, ranks, ["icp"]).select(*queries.columns, "place")
