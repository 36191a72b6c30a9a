"""Weekly business metrics across sources that mostly share no join key. Weeks start on Monday.

``sessions`` arguments are the output of :func:`clickwalk.operators.pageviews.get_sessions_with_views`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwalk.functions.channels import (
    CHATGPT,
    EVENT_CHANNELS,
    GOOGLE_ADS,
    assistant_name,
)
from clickwalk.functions.dates import (
    date_literal,
    in_last_days,
    month_start,
    week_start,
)
from clickwalk.functions.leads import (
    MAILBOX_KINDS,
    flag_or_false,
    is_icp,
    classify_mailbox,
    has_active_booking,
)
from clickwalk.functions.text import first_match
from clickwalk.operators import pageviews
from clickwalk.operators.funnel import BOOKED
from clickwalk.operators.pageviews import SESSION_KEY, has_session
from clickwalk.operators.reshape import (
    OVERALL,
    explode_with_overall,
    fill_gaps,
    explode_groups,
    union_with_label,
    fill_missing_categories,
)
from clickwalk.reports.accounts import filter_enterprise_visits
from clickwalk.reports.exports import filter_export_records, converts
from clickwalk.settings import SiteSettings

HEADLINE_METRICS = (
    "sessions",
    "form_reach",
    "chatgpt_sessions",
    "leads",
    "icp_leads",
    "icp_bookings",
    "signups",
    "icp_accounts",
    "charge_cents",
    "new_paying_accounts",
)

# Funnel stages from visit to meeting, mapped to the lookback window of each stage's source in days.
STAGE_DAYS: Mapping[str, int] = {
    "sessions": 10,
    "demo starts": 10,
    "signup clicks": 14,
    "submissions": 27,
    "meetings booked": 27,
    "meetings kept": 27,
}


def _aggregate_weekly(df: DataFrame, time_col: str, **metrics: Column) -> DataFrame:
    """Aggregate by week and unpivot to ``metric``, ``week_start`` and ``n``, dropping null values."""
    weekly = df.groupBy(week_start(time_col)).agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    return weekly.unpivot("week_start", list(metrics), "metric", "n").where(
        F.col("n").isNotNull()
    )


def _count_or_null(condition: Column) -> Column:
    """Count the rows matching ``condition``, returning null instead of 0."""
    return F.nullifzero(F.count_if(condition))


def weekly_kpis(
    sessions: DataFrame,
    leads: DataFrame,
    signups: DataFrame,
    export_records: DataFrame,
    charges: DataFrame,
) -> DataFrame:
    """Return a weekly series for each of the ``HEADLINE_METRICS``, zero-filled between its first and last week."""
    # Duplicate visits do not affect a distinct count of companies, so no deduplication is needed.
    accounts = filter_enterprise_visits(filter_export_records(export_records)).dropna(
        subset=["company", "visited_at"]
    )
    payments = charges.where(F.col("status") == "succeeded")
    deduplicated_payments = payments.select(
        "charge_id", "ts", "amount_cents"
    ).distinct()
    first_payments = (
        payments.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.min("ts").alias("ts"))
    )
    series = [
        _aggregate_weekly(
            sessions,
            "start_date",
            sessions=F.count("*"),
            form_reach=_count_or_null(F.col("reached")),
            chatgpt_sessions=_count_or_null(F.col("origin") == CHATGPT),
        ),
        _aggregate_weekly(
            leads,
            "submitted_at",
            leads=F.count("*"),
            icp_leads=_count_or_null(is_icp()),
            icp_bookings=_count_or_null(is_icp() & flag_or_false("booked")),
        ),
        _aggregate_weekly(signups, "created_at", signups=F.count("*")),
        _aggregate_weekly(
            accounts, "visited_at", icp_accounts=F.count_distinct("company")
        ),
        _aggregate_weekly(
            deduplicated_payments, "ts", charge_cents=F.sum("amount_cents")
        ),
        _aggregate_weekly(first_payments, "ts", new_paying_accounts=F.count("*")),
    ]
    return fill_gaps(reduce(DataFrame.unionByName, series), ["metric"], "week_start", 7)


def compare_week_over_week(weekly: DataFrame, today: Column) -> DataFrame:
    """Compare each :func:`weekly_kpis` metric for the last complete week as of ``today`` with the previous week."""
    last_week = F.date_sub(F.trunc(today, "week"), 7)
    weeks_back = F.datediff(last_week, "week_start") / 7
    metric_values = (
        weekly.withColumn("weeks_back", weeks_back)
        .groupBy("metric")
        .agg(
            F.sum(F.when(F.col("weeks_back") == 0, F.col("n"))).alias("current_n"),
            F.sum(F.when(F.col("weeks_back") == 1, F.col("n"))).alias("previous_n"),
        )
    )
    return (
        fill_missing_categories(metric_values, "metric", HEADLINE_METRICS)
        .select("metric", last_week.alias("week_start"), "current_n", "previous_n")
        .withColumn("delta", F.col("current_n") - F.col("previous_n"))
        .withColumn("delta_rate", F.try_divide("delta", "previous_n"))
    )


def get_complete_weeks(events: DataFrame) -> DataFrame:
    """Return the ``week_start`` of every week fully covered by the feed's reporting date range."""
    bounds = pageviews.get_feed_date_bounds(events).agg(
        F.next_day(F.date_sub(F.min("event_date"), 1), "Mon").alias("first_monday"),
        F.date_sub(F.max("event_date"), 6).alias("latest_start"),
    )
    span_days = F.datediff("latest_start", "first_monday")
    offsets = bounds.where(span_days >= 0).withColumn(
        "offset", F.explode(F.sequence(F.lit(0), span_days, F.lit(7)))
    )
    return offsets.select(F.date_add("first_monday", "offset").alias("week_start"))


def source_week_over_week(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Return sessions and form reach per complete week and channel, with the week-over-week change in each."""
    counts = (
        sessions.select(
            week_start("start_date"),
            explode_with_overall("origin").alias("origin"),
            "reached",
        )
        .groupBy("week_start", "origin")
        .agg(F.count("*").alias("sessions"), F.count_if("reached").alias("reached"))
    )
    grid = get_complete_weeks(events).withColumn(
        "origin", F.explode(F.lit([*EVENT_CHANNELS, OVERALL]))
    )
    channel_window = Window.partitionBy("origin").orderBy("week_start")
    measures = ("sessions", "reached")
    changes = {
        name: F.try_divide(F.col(name) - F.col(f"previous_{name}"), f"previous_{name}")
        for name in measures
    }
    return (
        grid.join(counts, ["week_start", "origin"], "left")
        .fillna(0)
        .withColumns(
            {f"previous_{name}": F.lag(name).over(channel_window) for name in measures}
        )
        .withColumns({f"{name}_change": change for name, change in changes.items()})
    )


def assistant_sessions(
    sessions: DataFrame, events: DataFrame, site: SiteSettings
) -> DataFrame:
    """Count sessions and form reach per week and AI assistant, using first-touch attribution.

    The channel list names only one assistant and classifies the others as referrals; this report breaks them out.
    """
    assistant = assistant_name(site.assistants)
    first_touch = F.min(
        F.struct("ts", assistant.isNull(), assistant.alias("assistant"))
    )
    first_touches = (
        pageviews.filter_site_events(events, site)
        .groupBy(*SESSION_KEY)
        .agg(first_touch["assistant"].alias("assistant"))
    )
    return (
        sessions.where(F.col("origin") != GOOGLE_ADS)
        .join(first_touches.where(F.col("assistant").isNotNull()), SESSION_KEY)
        .groupBy(week_start("start_date"), "assistant")
        .agg(F.count("*").alias("sessions"), F.count_if("reached").alias("reached"))
    )


def get_recent_sessions(
    events: DataFrame, site: SiteSettings, days: int, last_day: date | None
) -> DataFrame:
    """Return the distinct sessions with a page_view event in the ``days`` reporting days ending on ``last_day``."""
    is_recent = in_last_days("event_date", days, date_literal(last_day))
    return (
        pageviews.filter_page_view_events(events, site)
        .where(has_session())
        .where(is_recent)
        .select(*SESSION_KEY)
        .distinct()
    )


def stage_weekly_rates(
    events: DataFrame, leads: DataFrame, site: SiteSettings
) -> DataFrame:
    """Compute the average weekly volume of each stage in ``STAGE_DAYS``.

    Web stages and lead stages cover different populations, so their ratio is not a valid conversion rate.
    """
    # Collect the date as a literal: unlike a subquery, it lets the scans prune all earlier history.
    (max_event_date,) = events.agg(F.max("event_date")).first()
    last_day = date_literal(max_event_date)

    def explode_stages(
        df: DataFrame, time_col: str, conditions: Mapping[str, Column]
    ) -> DataFrame:
        recent = df.where(
            in_last_days(
                time_col, max(STAGE_DAYS[stage] for stage in conditions), last_day
            )
        )
        windowed_conditions = {
            stage: condition & (F.col("age") < STAGE_DAYS[stage])
            for stage, condition in conditions.items()
        }
        recent_with_age = recent.withColumn(
            "age", F.datediff(last_day, F.to_date(time_col))
        )
        return recent_with_age.select(
            explode_groups(windowed_conditions).alias("stage")
        )

    event_name = F.col("event_name")
    event_stages = {
        "demo starts": event_name == "demo_start",
        "signup clicks": event_name == "signup_click",
    }
    lead_stages = {
        "submissions": F.lit(True),
        "meetings booked": flag_or_false("booked"),
        "meetings kept": has_active_booking(),
    }
    counts = (
        get_recent_sessions(events, site, STAGE_DAYS["sessions"], max_event_date)
        .select(F.lit("sessions").alias("stage"))
        .unionByName(
            explode_stages(
                pageviews.filter_site_events(events, site), "event_date", event_stages
            )
        )
        .unionByName(explode_stages(leads, "submitted_at", lead_stages))
        .groupBy("stage")
        .agg(F.count("*").alias("n"))
    )
    window_days = first_match(
        (F.col("stage") == stage, days) for stage, days in STAGE_DAYS.items()
    )
    return (
        fill_missing_categories(counts, "stage", list(STAGE_DAYS))
        .withColumn("window_days", window_days)
        .select(
            "stage",
            "window_days",
            "n",
            (F.col("n") * 7 / F.col("window_days")).alias("per_week"),
        )
    )


def cohort_rates(
    sessions: DataFrame,
    exported_visits: DataFrame,
    lead_walk: DataFrame,
    site: SiteSettings,
) -> DataFrame:
    """Compute each funnel cohort's conversion rate and its ratio to the all-traffic rate.

    Only outcomes are needed, so no funnel is built. ``exported_visits`` must include each visit's steps.
    """
    lead_cohorts = {
        "lead site sessions": F.col("touches_site"),
        "lead all sessions": F.lit(True),
    }
    lead_sessions = lead_walk.where(F.col("view_no") == 1).select(
        explode_groups(lead_cohorts).alias("cohort"),
        (F.col("ending") == BOOKED).alias("converts"),
    )
    traffic_cohorts = {
        "all traffic": sessions.select(F.col("reached").alias("converts")),
        "identified": exported_visits.select(
            F.when(F.size("paths") > 0, converts(site)).alias("converts")
        ),
    }
    counts = (
        union_with_label("cohort", traffic_cohorts)
        .unionByName(lead_sessions)
        .groupBy("cohort")
        .agg(
            F.count("converts").alias("sessions"),
            F.count_if("converts").alias("converted"),
        )
    )
    traffic_rate = F.max(F.when(F.col("cohort") == "all traffic", F.col("rate"))).over(
        Window.partitionBy()
    )
    return (
        fill_missing_categories(counts, "cohort", [*traffic_cohorts, *lead_cohorts])
        .withColumn("rate", F.try_divide("converted", "sessions"))
        .withColumn("multiple", F.try_divide("rate", traffic_rate))
    )


def signup_domain_split(signups: DataFrame, site: SiteSettings) -> DataFrame:
    """Count weekly signups, split by business or free email domain."""
    counts = (
        signups.withColumn("kind", classify_mailbox("email", site))
        .groupBy(week_start("created_at"))
        .agg(
            F.count("*").alias("signups"),
            *(F.count_if(F.col("kind") == kind).alias(kind) for kind in MAILBOX_KINDS),
        )
    )
    return counts.withColumn("business_share", F.col("business") / F.col("signups"))


def compute_monthly_ratio_index(
    events: DataFrame,
    signups: DataFrame,
    leads: DataFrame,
    site: SiteSettings,
    months: int = 12,
) -> DataFrame:
    """Compute monthly signups and bookings per site visitor. This is an index, not a funnel: users are not tracked."""
    calendar = (
        events.agg(F.trunc(F.max("event_date"), "month").alias("last_month"))
        .where(F.col("last_month").isNotNull())
        .withColumn("offset", F.explode(F.sequence(F.lit(1 - months), F.lit(0))))
        .select(F.add_months("last_month", "offset").alias("month_start"))
    )
    page_views = pageviews.filter_page_view_events(events, site)
    counts = [
        page_views.groupBy(month_start("event_date")).agg(
            F.count_distinct("visitor_id").alias("visitors")
        ),
        signups.groupBy(month_start("created_at")).agg(F.count("*").alias("signups")),
        leads.where(F.col("booked"))
        .groupBy(month_start("submitted_at"))
        .agg(F.count("*").alias("bookings")),
    ]
    monthly_counts = reduce(
        lambda acc, df: acc.join(df, "month_start", "left"), counts, calendar
    ).fillna(0)
    return monthly_counts.withColumns(
        {
            "signup_ratio": F.try_divide("signups", "visitors"),
            "booking_ratio": F.try_divide("bookings", "visitors"),
        }
    )


def with_streak(
    series: DataFrame, partition_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``streak`` to gap-free weekly series: k after k consecutive weeks of growth, -k after k weeks of decline."""
    series_window = Window.partitionBy(*partition_cols).orderBy("week_start")
    direction = F.col("direction")
    direction_changed = ~direction.eqNullSafe(F.lag(direction).over(series_window))
    return (
        series.withColumn(
            "direction",
            F.coalesce(
                F.signum(F.col(value_col) - F.lag(value_col).over(series_window)),
                F.lit(0),
            ),
        )
        .withColumn(
            "turned_in",
            F.max(F.when(direction_changed, F.col("week_start"))).over(series_window),
        )
        .withColumn(
            "streak",
            (direction * (F.datediff("week_start", "turned_in") / 7 + 1)).cast("int"),
        )
        .drop("direction", "turned_in")
    )


def usage_cohorts(usage: DataFrame, signups: DataFrame) -> DataFrame:
    """Compute weekly active accounts, minutes used and the growth or decline ``streak`` per signup-month cohort."""
    cohorts = signups.select(
        "account_id", F.date_format(F.to_date("created_at"), "yyyy-MM").alias("cohort")
    )
    totals = (
        usage.groupBy("account_id", week_start("usage_date"))
        .agg(F.coalesce(F.sum("used_seconds"), F.lit(0)).alias("seconds"))
        .join(cohorts, "account_id", "left")
        .groupBy(F.coalesce("cohort", F.lit("unknown")).alias("cohort"), "week_start")
        .agg(
            F.count_if(F.col("seconds") > 0).alias("active_accounts"),
            F.sum("seconds").alias("seconds"),
        )
    )
    last_week = usage.agg(week_start(F.max("usage_date"))).scalar()
    series = with_streak(
        fill_gaps(totals, ["cohort"], "week_start", 7, until=last_week),
        ["cohort"],
        "seconds",
    )
    return series.select(
        "cohort",
        "week_start",
        "active_accounts",
        (F.col("seconds") / 60).alias("minutes"),
        "streak",
    )
