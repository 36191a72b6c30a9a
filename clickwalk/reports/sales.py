"""Sales pipeline reports: meetings, resulting deals and sales call analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwalk.functions.dates import in_last_days, week_start
from clickwalk.functions.leads import has_active_booking
from clickwalk.functions.text import is_non_empty, normalize_identity, fill_empty
from clickwalk.operators import sequences as seq
from clickwalk.operators.ranking import get_latest_per_key, get_top_n_per_group
from clickwalk.operators.reshape import explode_records, explode_groups
from clickwalk.operators.sequences import OrderedGroups
from clickwalk.operators.skew import skew_safe_join, materialize_for_skew_check

# Stages of a successful deal, in pipeline order.
DEAL_STAGES = ("discovery", "evaluation", "proposal", "contract", "won")
CALL_TOPICS = ("objections", "competitors", "feature_gaps")


def _segment() -> Column:
    return fill_empty("deal_segment", "(no segment)").alias("segment")


def _get_attributable_deals(meetings: DataFrame, deals: DataFrame) -> DataFrame:
    """Join deals to their leads, excluding deals that predate the lead and so cannot be attributed to it."""
    return skew_safe_join(deals, meetings, ["lead_id"], "inner").where(
        F.col("created_at") >= F.col("submitted_at")
    )


def deals_by_segment(
    leads: DataFrame, deals: DataFrame, recent_days: int = 27
) -> DataFrame:
    """Count deals from leads with an active booking by segment, for the all-time and recent lead cohorts."""
    last_day = leads.agg(F.to_date(F.max("submitted_at"))).scalar()
    is_recent = in_last_days("submitted_at", recent_days, last_day)
    active_bookings = leads.where(has_active_booking()).select(
        "lead_id", "submitted_at", is_recent.alias("recent")
    )
    totals = (
        _get_attributable_deals(active_bookings, deals)
        .groupBy("lead_id", "recent", _segment())
        .agg(F.count("*").alias("deals"), F.count("amount_cents").alias("with_amount"))
        .withColumn(
            "cohort",
            explode_groups(
                {"all": F.lit(True), f"{recent_days} days": F.col("recent")}
            ),
        )
        .groupBy("cohort", "segment")
        .agg(
            F.sum("deals").alias("deals"),
            F.count("*").alias("contacts"),
            F.sum("with_amount").alias("with_amount"),
        )
    )
    cohorts = OrderedGroups.of(
        materialize_for_skew_check(totals), ["cohort"], ["segment"]
    ).annotate(total=seq.group_aggregate(F.sum, "deals"))
    share = F.col("deals") / F.col("total")
    return cohorts.rows().select(
        "cohort", "segment", "deals", "contacts", share.alias("share"), "with_amount"
    )


def meeting_deal_movement(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Count booked meetings and all subsequent deals by the week the lead was submitted."""
    meetings = leads.where(F.col("booked")).select(
        "lead_id", "submitted_at", has_active_booking().alias("kept")
    )
    weekly_meetings = meetings.groupBy(week_start("submitted_at")).agg(
        F.count("*").alias("meetings"), F.count_if("kept").alias("kept")
    )
    weekly_deals = (
        _get_attributable_deals(meetings, deals)
        .groupBy(week_start("submitted_at"))
        .agg(
            F.count_distinct("lead_id").alias("with_deal"),
            F.count("*").alias("deals"),
            F.count_if(F.col("deal_stage") == "won").alias("won"),
            F.count_if(F.col("deal_stage") == "lost").alias("lost"),
        )
    )
    weekly_totals = weekly_meetings.join(weekly_deals, "week_start", "left").fillna(0)
    return weekly_totals.withColumn("deal_rate", F.col("with_deal") / F.col("meetings"))


def get_analysed_calls(calls: DataFrame, deals: DataFrame) -> DataFrame:
    """Return ``week_start``, ``segment`` and ``analysis`` for each call with a non-null analysis."""
    analysed_calls = skew_safe_join(
        calls.where(F.col("analysis").isNotNull()),
        deals.select("deal_id", "deal_segment"),
        ["deal_id"],
    )
    return analysed_calls.select(week_start("held_at"), _segment(), "analysis")


def count_call_mentions(analysed_calls: DataFrame) -> DataFrame:
    """Count the ``calls`` from :func:`get_analysed_calls` that mention each label, per week, segment and topic."""

    def extract_labels(topic: str) -> Column:
        return F.array_except(
            F.transform(f"analysis.{topic}", normalize_identity), F.lit([""])
        )

    return (
        analysed_calls.select(
            "week_start",
            "segment",
            explode_records(
                *(
                    (F.lit(True), {"topic": topic, "labels": extract_labels(topic)})
                    for topic in CALL_TOPICS
                )
            ),
        )
        .withColumn("label", F.explode("labels"))
        .groupBy("week_start", "segment", "topic", "label")
        .agg(F.count("*").alias("calls"))
    )


def get_top_mentions(
    mentions: DataFrame, analysed_calls: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top labels from :func:`count_call_mentions` per week, segment and topic.

    Each row includes its ``share`` of calls and its rank as ``place``.
    """
    # Take the top N before joining, or the join would shuffle all labels for a week and segment into one task.
    top_mentions = get_top_n_per_group(
        mentions,
        ["week_start", "segment", "topic"],
        [F.desc("calls"), F.col("label")],
        limit,
    )
    totals = analysed_calls.groupBy("week_start", "segment").count()
    share = F.col("calls") / F.col("count")
    return top_mentions.join(totals, ["week_start", "segment"]).select(
        *mentions.columns, share.alias("share"), "place"
    )


def compute_call_trends(
    calls: DataFrame, deals: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the most mentioned labels per week, segment and topic, without identifying any call or deal."""
    analysed_calls = get_analysed_calls(calls, deals)
    return get_top_mentions(count_call_mentions(analysed_calls), analysed_calls, limit)


def call_stage_gap(calls: DataFrame, deals: DataFrame) -> DataFrame:
    """Compare each deal's CRM stage with the stage inferred from its latest call, aggregated by week and segment."""
    calls_with_stage = calls.select(
        "deal_id", "held_at", "call_id", "analysis.judged_stage"
    ).where(is_non_empty("judged_stage"))
    latest_calls = get_latest_per_key(
        calls_with_stage, ["deal_id"], ["held_at", "call_id"]
    )

    def stage_rank(stage_col: str) -> Column:
        return F.nullifzero(
            F.array_position(F.lit(list(DEAL_STAGES)), F.col(stage_col))
        )

    counts = (
        deals.where(is_non_empty("deal_stage"))
        .join(latest_calls, "deal_id")
        .groupBy(week_start("held_at"), _segment())
        .agg(
            F.count("*").alias("deals"),
            F.count_if(F.col("deal_stage") == F.col("judged_stage")).alias("agreeing"),
            F.count_if(stage_rank("deal_stage") > stage_rank("judged_stage")).alias(
                "overstated"
            ),
            F.count_if(stage_rank("deal_stage") < stage_rank("judged_stage")).alias(
                "understated"
            ),
        )
    )
    return counts.withColumn(
        "other",
        F.col("deals") - F.col("agreeing") - F.col("overstated") - F.col("understated"),
    )
