"""Data quality reports for the source feeds: completeness, freshness and PII checks."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwalk.functions.dates import minutes, week_start
from clickwalk.functions.pages import identifier_patterns
from clickwalk.functions.text import first_match, is_non_empty, fill_empty
from clickwalk.operators import pageviews
from clickwalk.operators import sequences as seq
from clickwalk.operators.pageviews import SESSION_KEY
from clickwalk.operators.reshape import (
    fill_gaps,
    explode_groups,
    union_with_label,
    fill_missing_categories,
)
from clickwalk.operators.skew import materialize_for_skew_check
from clickwalk.settings import SiteSettings
from clickwalk.sinks.scratch import materialize

# Feeds monitored for freshness, mapped to their date or timestamp column.
FEED_DATE_COLUMNS: Mapping[str, str] = {
    "web_events": "event_date",
    "campaign_stats": "stat_date",
    "visitor_exports": "visited_at",
    "leads": "submitted_at",
    "deals": "created_at",
    "sales_calls": "held_at",
    "signups": "created_at",
    "charges": "ts",
    "product_usage": "usage_date",
    "search_clicks": "click_date",
}


def _count_records_where(condition: Column) -> Column:
    """Count records matching ``condition`` in pre-aggregated data, where each row represents ``n`` records."""
    return F.sum(F.when(condition, F.col("n")).otherwise(0))


def capture_rates(events: DataFrame, leads: DataFrame, site: SiteSettings) -> DataFrame:
    """Compute weekly rates of page views missing a session id, and of ad sessions and leads with tracking tags."""

    def build_measure(df: DataFrame, time_col: str, condition: Column) -> DataFrame:
        return df.select(
            week_start(time_col), condition.alias("hit"), F.lit(1).alias("n")
        )

    views = pageviews.filter_page_view_events(
        pageviews.count_events(events, site), site
    )
    measures = {
        "no_session_id": views.select(
            week_start("event_date"), F.col("no_session_id").alias("hit"), "n"
        ),
        "campaign_id": build_measure(
            pageviews.get_ad_click_sessions(events, site),
            "start_date",
            F.isnotnull("campaign_id"),
        ),
        "lead_utm": build_measure(leads, "submitted_at", is_non_empty("utm_source")),
        "lead_visitor_id": build_measure(
            leads, "submitted_at", is_non_empty("visitor_id")
        ),
    }
    return (
        union_with_label("measure", measures)
        .groupBy("measure", "week_start")
        .agg(F.sum("n").alias("total"), _count_records_where(F.col("hit")).alias("n"))
        .withColumn("rate", F.col("n") / F.col("total"))
    )


def submission_reconciliation(
    events: DataFrame, leads: DataFrame, site: SiteSettings, tolerance_minutes: int = 30
) -> DataFrame:
    """Reconcile weekly submission counts: ``tracked`` by analytics, ``archived`` as leads, and ``leaked``.

    A submission is leaked if its session has a confirmation but the visitor has no lead within ``tolerance_minutes``
    before or after it. Only the latest lead as of the end of that window needs to be checked.
    """
    tolerance = minutes(tolerance_minutes)
    confirmations = (
        pageviews.get_views_for_paths(events, site, site.confirmation_path)
        .groupBy(*SESSION_KEY)
        .agg(F.min("ts").alias("confirmed_at"))
        .select(
            "visitor_id",
            "confirmed_at",
            (F.col("confirmed_at") + tolerance).alias("ts"),
        )
    )
    submissions = leads.where(is_non_empty("visitor_id")).select(
        "visitor_id", "submitted_at", F.col("submitted_at").alias("ts")
    )
    joined = seq.as_of_join(
        materialize_for_skew_check(confirmations),
        submissions,
        ["visitor_id"],
        ["ts"],
        last_lead_at=seq.previous_non_null("submitted_at"),
    )
    is_unmatched = F.coalesce(
        F.col("last_lead_at") < F.col("confirmed_at") - tolerance, F.lit(True)
    )
    counts = pageviews.filter_site_events(pageviews.count_events(events, site), site)
    unit_count = F.lit(1).alias("n")
    sources = {
        "tracked": counts.where(F.col("event_name") == pageviews.FORM_SUBMIT).select(
            "week_start", "n"
        ),
        "archived": leads.select(week_start("submitted_at"), unit_count),
    }
    outcomes = {"confirmed": F.lit(True), "leaked": is_unmatched}
    return (
        union_with_label("what", sources)
        .unionByName(
            joined.select(
                explode_groups(outcomes).alias("what"),
                week_start("confirmed_at"),
                unit_count,
            )
        )
        .groupBy("week_start")
        .agg(
            *(
                _count_records_where(F.col("what") == name).alias(name)
                for name in (*sources, *outcomes)
            )
        )
        .withColumn("tracked_ratio", F.try_divide("tracked", "archived"))
    )


def host_share(events: DataFrame) -> DataFrame:
    """Count page views and visitors per host to show why every web report filters on a single host."""
    hosts = materialize(
        events.where(F.col("event_name") == pageviews.PAGE_VIEW)
        .groupBy(fill_empty("host", "(none)").alias("host"))
        .agg(
            F.count("*").alias("pageviews"),
            F.count_distinct("visitor_id").alias("visitors"),
        )
    )
    share = F.col("pageviews") / hosts.agg(F.sum("pageviews")).scalar()
    return hosts.select("host", "pageviews", share.alias("share"), "visitors")


def heavy_visitors(views: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return visitors with at least ``min_share`` of all views, to gauge the bot traffic included in reports."""
    visitors = materialize(
        views.groupBy(*SESSION_KEY)
        .count()
        .groupBy("visitor_id")
        .agg(
            F.sum("count").alias("views"),
            F.count("*").alias("sessions"),
            F.max("count").alias("longest_session"),
        )
    )
    share = F.col("views") / visitors.agg(F.sum("views")).scalar()
    return visitors.withColumn("share", share).where(F.col("share") >= min_share)


def source_freshness(
    feeds: Mapping[str, DataFrame],
    today: Column,
    green_lag: int = 1,
    amber_lag: int = 7,
    counted: Collection[str] = (),
) -> DataFrame:
    """Report actual date coverage and a lag-based ``health`` status for feeds listed in ``FEED_DATE_COLUMNS``.

    Feeds named in ``counted`` are pre-aggregated, with each row representing ``n`` records.
    """
    feed_dates = {
        name: df.select(
            F.to_date(FEED_DATE_COLUMNS[name]).alias("day"),
            "n" if name in counted else F.lit(1).alias("n"),
        )
        for name, df in feeds.items()
    }
    coverage = (
        union_with_label("feed", feed_dates)
        .groupBy("feed")
        .agg(
            F.sum("n").alias("records"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count_distinct("day").alias("days"),
        )
    )
    lag = F.col("lag_days")
    return (
        fill_missing_categories(coverage, "feed", list(feeds))
        .withColumn(
            "missing_days", F.datediff("last_day", "first_day") + 1 - F.col("days")
        )
        .withColumn("lag_days", F.datediff(today, "last_day"))
        .withColumn(
            "health",
            first_match(
                [(lag <= green_lag, "green"), (lag <= amber_lag, "amber")], "red"
            ),
        )
        .drop("days")
    )


def metric_anomalies(
    events: DataFrame, leads: DataFrame, signups: DataFrame, site: SiteSettings
) -> DataFrame:
    """Flag anomalies by comparing each daily metric with its median on the same weekday in the previous four weeks."""
    views = pageviews.filter_page_view_events(
        pageviews.count_events(events, site), site
    )
    unit_count = F.lit(1).alias("n")
    metric_sources = {
        "pageviews": views.select(F.col("event_date").alias("metric_date"), "n"),
        "leads": leads.select(
            F.to_date("submitted_at").alias("metric_date"), unit_count
        ),
        "signups": signups.select(
            F.to_date("created_at").alias("metric_date"), unit_count
        ),
    }
    counts = (
        union_with_label("metric", metric_sources)
        .groupBy("metric", "metric_date")
        .agg(F.sum("n").alias("n"))
    )
    metric_window = Window.partitionBy("metric").orderBy("metric_date")
    lagged_counts = [F.lag("n", lag).over(metric_window) for lag in (7, 14, 21, 28)]
    median = (
        sum(lagged_counts) - F.least(*lagged_counts) - F.greatest(*lagged_counts)
    ) / 2
    n, baseline = F.col("n"), F.col("baseline")
    anomaly_rules = [
        (baseline.isNull(), "no baseline"),
        (n > 2 * baseline, "high"),
        (n < baseline / 2, "low"),
    ]
    return (
        fill_gaps(counts, ["metric"], "metric_date", 1)
        .withColumn("baseline", median)
        .withColumn("verdict", first_match(anomaly_rules, "normal"))
    )


def scan_page_names_for_pii(
    page_names: Mapping[str, DataFrame], site: SiteSettings
) -> DataFrame:
    """Count page names that would leak an email address or entity id, without including them in the output.

    ``page_names`` maps each feed to a DataFrame with one row per view and the page's ``name``.
    """
    pii_checks = {
        finding: F.col("name").rlike(pattern)
        for finding, pattern in identifier_patterns(site).items()
    }

    def scan_feed(views: DataFrame) -> DataFrame:
        results = (
            F.struct(
                F.lit(finding).alias("finding"),
                F.count("*").alias("scanned"),
                F.count_if(is_match).alias("flagged"),
                F.coalesce(F.sum(F.when(is_match, F.col("count"))), F.lit(0)).alias(
                    "views"
                ),
            )
            for finding, is_match in pii_checks.items()
        )
        return (
            views.groupBy("name")
            .count()
            .agg(F.array(*results).alias("results"))
            .select(F.inline("results"))
        )

    scans = union_with_label(
        "feed", {feed: scan_feed(views) for feed, views in page_names.items()}
    )
    return scans.withColumn("clean", F.col("flagged") == 0)
