"""Clean and join the two lead files: known leads' page views (site, app and docs) and their outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwalk.functions.channels import UNLISTED, reported_channel
from clickwalk.functions.pages import mask_entity_id, page_property
from clickwalk.functions.text import (
    first_match,
    normalize_identity,
    null_to_empty,
    fill_empty,
    strip,
)
from clickwalk.operators.funnel import BOOKED
from clickwalk.operators.ranking import get_latest_per_key
from clickwalk.operators.skew import skew_safe_join
from clickwalk.settings import SiteSettings

LOST = "lost"

SCHEDULED = "Meeting Scheduled"
CANCELLED = "Cancelled"
NOT_SCHEDULED = "Not Scheduled"
# Statuses that count as a booking. Cancelled meetings are included because they were booked first.
BOOKED_STATUSES = (SCHEDULED, CANCELLED)

# Default values for visitors missing from the outcome file.
UNKNOWN_VISITOR_DEFAULTS = {"outcome": LOST, "origin": UNLISTED}


def get_latest_outcomes(records: DataFrame) -> DataFrame:
    """Return the ``outcome``, self-reported ``origin`` and ``submitted_at`` from each email's last record in the file."""
    outcomes = records.select(
        "line_no",
        normalize_identity("email").alias("email"),
        F.when(strip("status").isin(*BOOKED_STATUSES), BOOKED)
        .otherwise(LOST)
        .alias("outcome"),
        reported_channel("heard_about").alias("origin"),
        "submitted_at",
    )
    return get_latest_per_key(
        outcomes.where(F.col("email") != ""), ["email"], ["line_no"]
    ).drop("line_no")


def _rejection_reason() -> Column:
    """Return a page record's first validation error, or null if it is valid."""
    raw_timestamp = null_to_empty("ts_utc")
    is_valid_timestamp = (
        raw_timestamp.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
        & raw_timestamp.try_cast("timestamp_ntz").isNotNull()
    )
    rejection_rules = [
        (~is_valid_timestamp, "malformed time"),
        (strip(null_to_empty("page")) == "", "missing page"),
        (
            ~strip(null_to_empty("dwell_s")).rlike(r"^(?:[+-]?\d{1,9})?\z"),
            "malformed dwell",
        ),
    ]
    return first_match(rejection_rules)


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw page records that fail validation, each with its rejection ``reason``."""
    return records.withColumn("reason", _rejection_reason()).where(
        F.col("reason").isNotNull()
    )


def clean_lead_views(records: DataFrame, site: SiteSettings) -> DataFrame:
    """Return valid page records with types cast and entity ids masked. Records without an email count as one visitor."""
    page = strip("page")
    return records.where(_rejection_reason().isNull()).select(
        "line_no",
        normalize_identity("email").alias("email"),
        null_to_empty("session_key").alias("session_key"),
        F.col("ts_utc").try_cast("timestamp_ntz").alias("ts"),
        mask_entity_id(page, site).alias("page"),
        page_property(page, site).alias("prop"),
        fill_empty(strip("dwell_s"), "0").try_cast("bigint").alias("dwell_s"),
    )


def with_outcomes(views: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add the visitor's ``outcome`` and ``origin`` to each view."""
    joined = skew_safe_join(
        views, outcomes.select("email", *UNKNOWN_VISITOR_DEFAULTS), ["email"]
    )
    return joined.fillna(UNKNOWN_VISITOR_DEFAULTS).select(
        *views.columns, *UNKNOWN_VISITOR_DEFAULTS
    )
