"""Reports on the lead archive, which holds every routed sales form submission, including repeat submissions.

An ICP lead is one that fits the ideal customer profile; see :func:`clickwalk.functions.leads.is_icp`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwalk.functions.channels import to_reported_channel, reported_channel
from clickwalk.functions.dates import week_start
from clickwalk.functions.leads import (
    SIZE_BANDS,
    UNKNOWN_SIZE,
    flag_or_false,
    is_icp,
    has_active_booking,
    size_band,
)
from clickwalk.functions.text import first_match, is_non_empty, fill_empty
from clickwalk.operators import pageviews
from clickwalk.operators import sequences as seq
from clickwalk.operators.ranking import with_row_number
from clickwalk.operators.reshape import (
    explode_records,
    explode_groups,
    share_of_total,
    fill_missing_categories,
)

# Maximum number of values to report for each ICP breakdown dimension; None means no limit.
ICP_BREAKDOWNS: Mapping[str, int | None] = {
    "heard_about": 8,
    "utm_source": 8,
    "industry": 15,
    "locale": None,
}
TEAM_BREAKDOWN = "routing_team"


def compute_booking_rates(leads: DataFrame) -> DataFrame:
    """Compute routed, booked, canceled and kept counts and booking rates for all leads and for ICP leads."""
    counts = (
        leads.withColumn(
            "segment", explode_groups({"all": F.lit(True), "icp": is_icp()})
        )
        .groupBy("segment")
        .agg(
            F.count("*").alias("routed"),
            F.count_if("booked").alias("booked"),
            F.count_if(F.col("booked") & F.col("canceled")).alias("canceled"),
            F.count_if(has_active_booking()).alias("kept"),
        )
    )
    rates = {
        "booked_rate": F.try_divide("booked", "routed"),
        "kept_rate": F.try_divide("kept", "routed"),
    }
    return fill_missing_categories(counts, "segment", ["all", "icp"]).withColumns(rates)


def weekly_leads(leads: DataFrame) -> DataFrame:
    """Count bookings, ICP leads and leads who saw the calendar but did not book, for each week with leads."""
    booked, icp = flag_or_false("booked"), is_icp()
    counts = leads.groupBy(week_start("submitted_at")).agg(
        F.count("*").alias("routed"),
        F.count_if(booked).alias("booked"),
        F.count_if(icp).alias("icp"),
        F.count_if(icp & booked).alias("icp_booked"),
        F.count_if(icp & booked & F.col("has_recording")).alias("icp_recorded"),
        F.count_if("calendar_shown").alias("shown"),
        F.count_if(F.col("calendar_shown") & ~booked).alias("abandoned"),
    )
    return counts.select(
        "week_start",
        "routed",
        "booked",
        "icp",
        "icp_booked",
        F.try_divide("icp_booked", "icp").alias("icp_booked_rate"),
        "icp_recorded",
        ((F.col("routed") - F.col("booked")) / F.col("routed")).alias(
            "not_booked_rate"
        ),
        "abandoned",
        F.try_divide("abandoned", "shown").alias("abandon_rate"),
    )


def compute_breakdowns(leads: DataFrame) -> DataFrame:
    """Return the most common values per ``dimension``, using all leads for teams and ICP leads for the rest."""
    icp = is_icp()
    icp_records = [
        (icp & is_non_empty(name), {"dimension": name, "label": F.col(name)})
        for name in ICP_BREAKDOWNS
    ]
    team_record = (
        F.lit(True),
        {"dimension": TEAM_BREAKDOWN, "label": fill_empty(TEAM_BREAKDOWN, "unknown")},
    )
    counts = (
        leads.select(explode_records(*icp_records, team_record), "booked")
        .groupBy("dimension", "label")
        .agg(F.count("*").alias("n"), F.count_if("booked").alias("booked"))
    )
    ranked = with_row_number(
        counts,
        ["dimension"],
        F.col("n"),
        "label",
        total=seq.group_aggregate(F.sum, "n"),
    )
    dimension = F.col("dimension")
    rank = F.col("place")
    in_top_n = first_match(
        [
            (dimension == name, rank <= limit)
            for name, limit in ICP_BREAKDOWNS.items()
            if limit
        ],
        True,
    )
    share = F.col("n") / F.col("total")
    return ranked.where(in_top_n).select(
        "dimension", "label", "n", "booked", share.alias("share"), "place"
    )


def size_bands(leads: DataFrame) -> DataFrame:
    """Count ICP leads per self-reported seat count band, ranked smallest first with unknown last."""
    bands = [band for band, _ in SIZE_BANDS] + [UNKNOWN_SIZE]
    counts = (
        leads.where(is_icp())
        .groupBy(size_band("size_text").alias("band"))
        .agg(F.count("*").alias("n"))
    )
    sort_order = F.array_position(F.lit(bands), F.col("band")).cast("int")
    return fill_missing_categories(counts, "band", bands).select(
        "band", sort_order.alias("place"), "n"
    )


def attribution_gap(
    form_sessions: DataFrame, events: DataFrame, leads: DataFrame
) -> DataFrame:
    """Compare each channel's share of form sessions with its share of self-reported lead attribution.

    Both sources cover the same date range but are not linked at the record level. A channel that leads
    report far more often than analytics observes is being misattributed to direct traffic.
    """
    observed_channel = to_reported_channel(F.col("origin")).alias("channel")
    observed = form_sessions.groupBy(observed_channel).agg(
        F.count("*").alias("observed")
    )
    in_tracked_period = F.to_date("submitted_at").between(
        pageviews.earliest_event_date(events), pageviews.latest_event_date(events)
    )
    reported = (
        leads.where(in_tracked_period)
        .groupBy(reported_channel("heard_about").alias("channel"))
        .agg(F.count("*").alias("reported"), F.count_if("booked").alias("booked"))
    )
    return (
        observed.join(reported, "channel", "full")
        .fillna(0)
        .select(
            "channel",
            "observed",
            share_of_total("observed").alias("observed_share"),
            "reported",
            share_of_total("reported").alias("reported_share"),
            F.try_divide("booked", "reported").alias("booking_rate"),
        )
    )
