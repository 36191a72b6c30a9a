"""Paid traffic reports: campaign attribution, spend and conversions.

An analytics conversion only counts here if the confirmation page was viewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwalk.functions.campaigns import (
    campaign_number,
    is_paid_medium,
    shorten_campaign_name,
    unknown_campaign_label,
)
from clickwalk.functions.dates import week_start
from clickwalk.functions.text import (
    empty_to_null,
    first_match,
    is_non_empty,
    null_to_empty,
)
from clickwalk.operators import pageviews
from clickwalk.operators import sequences as seq
from clickwalk.operators.funnel import (
    booked_or_exit,
    count_transitions,
    aggregate_transitions,
)
from clickwalk.operators.pageviews import SESSION_KEY, has_session
from clickwalk.operators.ranking import get_latest_per_key, collect_top_values
from clickwalk.operators.sessions import (
    build_walk,
    with_confirmation_flags,
    drop_reloads,
)
from clickwalk.operators.skew import (
    is_small,
    skew_safe_join,
    materialize_for_skew_check,
)
from clickwalk.parallel import run_concurrently
from clickwalk.reports.lead_journeys import lead_journeys, count_leads_per_session
from clickwalk.reports.traffic import choose_funnel_nodes
from clickwalk.settings import SiteSettings
from clickwalk.sinks.scratch import materialize, materialize_once

UNTAGGED_ADS = "google ads (untagged)"

_PAGE_VIEW_COLUMNS = (
    *SESSION_KEY,
    "ts",
    "event_date",
    "event_name",
    "host",
    "page_path",
)


def current_campaigns(versions: DataFrame, site: SiteSettings) -> DataFrame:
    """Return the latest version of each campaign with its display ``label``.

    Joining the full history would multiply every sum by the number of versions.
    """
    latest_versions = get_latest_per_key(
        versions.select("campaign_id", "campaign_name", "updated_at"),
        ["campaign_id"],
        ["updated_at", "campaign_name"],
    )
    label = F.coalesce(
        shorten_campaign_name(F.col("campaign_name"), site),
        unknown_campaign_label(F.col("campaign_id")),
    )
    return latest_versions.withColumn("label", label)


def with_campaign_label(
    rows: DataFrame, campaigns: DataFrame, without_id: Column
) -> DataFrame:
    """Add a ``label`` by looking up the string ``campaign_id`` in ``rows``, using ``without_id`` for null ids."""
    campaign_id = F.col("campaign_id")
    label_lookup = campaigns.select(
        F.col("campaign_id").alias("campaign_number"), "label"
    )
    joined = skew_safe_join(
        rows.withColumn("campaign_number", campaign_number(campaign_id)),
        label_lookup,
        ["campaign_number"],
    )
    label = F.coalesce("label", unknown_campaign_label(campaign_id), without_id)
    return joined.withColumn("label", label).drop("campaign_number")


def extract_paid_signals(events: DataFrame, site: SiteSettings) -> DataFrame:
    """Return sessions that have a click id or a paid medium, with campaign attributes from their events.

    A campaign id alone does not make a session paid, since it persists in shared and bookmarked links.
    """
    is_paid = is_paid_medium("medium")
    has_click_id = is_non_empty("click_id")
    return (
        pageviews.filter_site_events(events, site)
        .where(has_session())
        .where(has_click_id | is_non_empty("campaign_id") | is_paid)
        .groupBy(*SESSION_KEY)
        .agg(
            F.bool_or(has_click_id).alias("clicked"),
            F.bool_or(is_paid).alias("paid_medium"),
            F.bool_or(
                is_paid & F.lower(null_to_empty("event_source")).contains("linkedin")
            ).alias("linkedin"),
            F.max(empty_to_null("campaign_id")).alias("campaign_id"),
            F.max(F.when(is_paid, empty_to_null("campaign_tag"))).alias("campaign_tag"),
        )
        .where(F.col("clicked") | F.col("paid_medium"))
    )


def paid_sessions(
    events: DataFrame, campaigns: DataFrame, site: SiteSettings
) -> DataFrame:
    """Return each paid session with its campaign ``label``, if any, and its funnel ``origin``."""
    manual_tag_label = shorten_campaign_name(F.col("campaign_tag"), site)
    labelled = with_campaign_label(
        materialize_for_skew_check(extract_paid_signals(events, site)),
        campaigns,
        manual_tag_label,
    )
    labelled = materialize(
        labelled.select(*SESSION_KEY, "label", "linkedin", "clicked")
    )
    label = F.col("label")
    origin_rules = [
        (
            label.isin(collect_top_values(labelled, "label", site.named_campaigns)),
            label,
        ),
        (label.isNotNull(), "other campaigns"),
        (F.col("linkedin"), "linkedin ads"),
        (F.col("clicked"), UNTAGGED_ADS),
    ]
    return labelled.select(
        *SESSION_KEY, "label", first_match(origin_rules, "other paid").alias("origin")
    )


def count_paid_transitions(
    views: DataFrame, paid_df: DataFrame, site: SiteSettings
) -> DataFrame:
    """Count step transitions in paid sessions up to the confirmation page, split by ``reached_form``."""
    sessions = pageviews.group_views_by_session(views).join(
        paid_df.select(*SESSION_KEY, "origin"), SESSION_KEY, "inner"
    )
    before_confirmation = with_confirmation_flags(
        sessions, site.confirmation_path
    ).where(F.col("before_cut"))
    walk = build_walk(
        before_confirmation,
        saw_form=seq.group_aggregate(F.max, F.col("path") == site.form_path),
    )
    steps = drop_reloads(walk.rows()).withColumns(
        {
            "outcome": booked_or_exit(F.col("confirmed")),
            "reached_form": F.col("confirmed") | F.col("saw_form"),
        }
    )
    return materialize(count_transitions(steps, site.max_steps, ["reached_form"]))


def paid_funnel(
    moves: DataFrame, site: SiteSettings, form_only: bool = False
) -> DataFrame:
    """Build the funnel from campaign to confirmed submission, using the output of :func:`count_paid_transitions`.

    With ``form_only``, both the counts and the choice of page nodes use only sessions that reached the form.
    """
    transitions = moves.where(F.col("reached_form")) if form_only else moves
    return aggregate_transitions(
        transitions, choose_funnel_nodes(transitions, site, "n")
    )


def compute_paid_conversions(
    views: DataFrame, paid_df: DataFrame, site: SiteSettings
) -> DataFrame:
    """Compute conversion flags for paid sessions with at least one page view.

    ``submitted``: the confirmation page was viewed. ``reached``: the form or confirmation page was viewed, since
    tracking can miss the form view. ``in_funnel``: the session has a view before any confirmation.
    """
    is_confirmation = F.col("path") == site.confirmation_path
    confirmed_at = F.min(F.when(is_confirmation, F.col("ts")))
    conversion_flags = views.groupBy(*SESSION_KEY).agg(
        F.bool_or(is_confirmation | (F.col("path") == site.form_path)).alias("reached"),
        confirmed_at.isNotNull().alias("submitted"),
        (~confirmed_at.eqNullSafe(F.min("ts"))).alias("in_funnel"),
    )
    return conversion_flags.join(paid_df, SESSION_KEY)


def count_form_sessions(conversions: DataFrame) -> DataFrame:
    """Count funnel sessions, those that reached the form, and those excluded for starting on the confirmation page."""
    return conversions.agg(
        F.count_if("in_funnel").alias("in_funnel"),
        F.count_if(F.col("in_funnel") & F.col("reached")).alias("form_touched"),
        F.count_if(~F.col("in_funnel")).alias("confirmation_only"),
    )


def campaign_outcomes(conversions: DataFrame) -> DataFrame:
    """Count sessions, form visits and submissions per origin, since the funnel only tracks origin for one step."""
    totals = conversions.groupBy("origin").agg(
        F.count("*").alias("sessions"),
        F.count_if("reached").alias("reached"),
        F.count_if("submitted").alias("submitted"),
    )
    # An unpartitioned window is safe: there are only the top campaigns and four other origins to rank.
    rank_window = Window.orderBy(F.desc("submitted"), F.desc("sessions"), "origin")
    return totals.withColumn("place", F.row_number().over(rank_window))


def filter_paid_page_views(
    events: DataFrame,
    paid_df: DataFrame,
    site: SiteSettings,
    may_be_skewed: bool = True,
) -> DataFrame:
    """Return page_view events from paid sessions, regardless of path. Paid reports need nothing else from the feed.

    If ``may_be_skewed`` is set, detecting hot session keys requires an extra scan of the feed.
    """
    page_views = (
        pageviews.filter_page_view_events(events, site)
        .where(has_session())
        .select(*_PAGE_VIEW_COLUMNS)
    )
    if not may_be_skewed and not is_small(paid_df):
        return page_views.join(paid_df.select(*SESSION_KEY), SESSION_KEY, "left_semi")
    return skew_safe_join(
        page_views, paid_df.select(*SESSION_KEY), SESSION_KEY, "left_semi"
    )


def summarize_paid_coverage(page_views: DataFrame) -> DataFrame:
    """Return one row with the date range and count of the views from :func:`filter_paid_page_views`."""
    return page_views.agg(
        F.min("event_date").alias("first_day"),
        F.max("event_date").alias("last_day"),
        F.count("*").alias("pageviews"),
    )


def campaign_spend(
    stats: DataFrame, campaigns: DataFrame, coverage: DataFrame
) -> DataFrame:
    """Sum spend and clicks per campaign label over the date range from :func:`summarize_paid_coverage`.

    Spend is rounded to whole currency units. Labels with no cost are excluded.
    """
    date_range = coverage.select(F.struct("first_day", "last_day")).scalar()
    per_campaign = (
        stats.withColumn("days", date_range)
        .where(
            F.col("stat_date").between(F.col("days.first_day"), F.col("days.last_day"))
        )
        .groupBy("campaign_id")
        .agg(
            F.sum(F.col("cost_micros").cast("decimal(20, 0)")).alias("micros"),
            F.sum("ad_clicks").alias("ad_clicks"),
        )
    )
    return (
        per_campaign.join(campaigns, "campaign_id", "left")
        .groupBy(
            F.coalesce("label", unknown_campaign_label(F.col("campaign_id"))).alias(
                "label"
            )
        )
        .agg(
            F.sum("micros").alias("micros"),
            F.coalesce(F.sum("ad_clicks"), F.lit(0)).alias("ad_clicks"),
        )
        .where(F.col("micros") > 0)
        .select(
            "label",
            F.round(F.col("micros") / 1_000_000).cast("bigint").alias("spend"),
            "ad_clicks",
        )
    )


def ads_full_funnel(
    events: DataFrame,
    campaigns: DataFrame,
    stats: DataFrame,
    leads: DataFrame,
    site: SiteSettings,
) -> tuple[DataFrame, DataFrame]:
    """Compute spend, clicks, sessions, form visits, leads submitted in those sessions and bookings per campaign.

    Also returns the :func:`summarize_paid_coverage` row that defines the spend period. The feed is scanned twice:
    once for paid session signals, and once for the site's page views, which all other metrics reuse.
    """
    spark = events.sparkSession
    view_events = pageviews.filter_page_view_events(events, site).where(has_session())
    paid_df, page_views = run_concurrently(
        spark,
        lambda: paid_sessions(events, campaigns, site),
        lambda: materialize_for_skew_check(view_events.select(*_PAGE_VIEW_COLUMNS)),
    )
    coverage, journeys = run_concurrently(
        spark,
        lambda: materialize_once(
            summarize_paid_coverage(filter_paid_page_views(page_views, paid_df, site))
        ),
        lambda: lead_journeys(leads, page_views, site),
    )
    form_sessions = (
        pageviews.get_views_for_paths(
            page_views, site, site.form_path, site.confirmation_path
        )
        .select(*SESSION_KEY)
        .distinct()
    )
    campaign_totals = (
        paid_df.join(
            form_sessions.withColumn("reached", F.lit(True)), SESSION_KEY, "left"
        )
        .join(count_leads_per_session(journeys), SESSION_KEY, "left")
        .groupBy(F.coalesce("label", "origin").alias("label"))
        .agg(
            F.count("*").alias("sessions"),
            F.count("reached").alias("reached"),
            F.sum("routed").alias("routed"),
            F.sum("booked").alias("booked"),
        )
    )
    funnel = (
        campaign_spend(stats, campaigns, coverage)
        .join(campaign_totals, "label", "full")
        .fillna(0)
    )
    return (
        funnel.withColumn("cost_per_booking", F.try_divide("spend", "booked")),
        coverage,
    )


def reconcile_clicks_with_sessions(
    events: DataFrame, stats: DataFrame, site: SiteSettings
) -> DataFrame:
    """Compare ad platform clicks with analytics sessions per week and campaign id. The expected ratio is 1."""
    platform_clicks = stats.groupBy(
        week_start("stat_date"), F.col("campaign_id").cast("string").alias("campaign")
    ).agg(F.sum("ad_clicks").alias("ad_clicks"))
    analytics_sessions = (
        pageviews.get_ad_click_sessions(events, site)
        .groupBy(
            week_start("start_date"),
            F.coalesce("campaign_id", F.lit("(untagged)")).alias("campaign"),
        )
        .agg(F.count("*").alias("sessions"))
    )
    joined = platform_clicks.join(
        analytics_sessions, ["week_start", "campaign"], "full"
    ).fillna(0)
    return joined.withColumn("ratio", F.try_divide("ad_clicks", "sessions"))
