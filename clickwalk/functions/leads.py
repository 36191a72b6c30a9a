"""Lead attributes derived from lead archive records. Null flags are treated as false."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwalk.functions.text import (
    empty_to_null,
    first_match,
    is_non_empty,
    normalize_identity,
)
from clickwalk.settings import SiteSettings

ENTERPRISE = "enterprise"

# Seat count bands as (label, inclusive lower bound).
SIZE_BANDS = (("1-9", 1), ("10-49", 10), ("50-99", 50), ("100-499", 100), ("500+", 500))
UNKNOWN_SIZE = "unknown"

MAILBOX_KINDS = BUSINESS, FREE_MAIL, NO_DOMAIN = ("business", "free_mail", "no_domain")


def flag_or_false(col_name: str) -> Column:
    """Coalesce nulls in a boolean column to false."""
    return F.coalesce(col_name, F.lit(False))


def has_active_booking() -> Column:
    """Return whether the lead booked a meeting and did not cancel it."""
    return flag_or_false("booked") & ~flag_or_false("canceled")


def routed_to_enterprise() -> Column:
    """Return whether the lead was routed to the enterprise team, or null if no decision was recorded."""
    return F.when(is_non_empty("routing_team"), F.col("routing_team") == ENTERPRISE)


def is_crm_icp() -> Column:
    """Return whether the CRM lists the company as a target account or in the enterprise tier."""
    return flag_or_false("company_match") | F.col("crm_tier").eqNullSafe(ENTERPRISE)


def is_icp() -> Column:
    """Return whether the lead fits the ideal customer profile, based on routing with the CRM as a fallback."""
    return F.coalesce(routed_to_enterprise(), is_crm_icp())


def size_band(size_text: Column | str) -> Column:
    """Map the first number in a free-text seat count to a size band. Parse it as a double to avoid overflow."""
    seats = empty_to_null(F.regexp_extract(size_text, "[0-9]+", 0)).cast("double")
    return first_match(
        [(seats >= min_seats, band) for band, min_seats in reversed(SIZE_BANDS)],
        UNKNOWN_SIZE,
    )


def email_domain(email: Column | str) -> Column:
    """Extract the lowercase domain after the last '@', or null if there is none."""
    address = normalize_identity(email)
    return F.when(
        address.contains("@"), empty_to_null(F.substring_index(address, "@", -1))
    )


def classify_mailbox(email: Column | str, site: SiteSettings) -> Column:
    """Classify an email address as ``BUSINESS``, ``FREE_MAIL`` or ``NO_DOMAIN``."""
    domain = email_domain(email)
    return first_match(
        [
            (domain.isNull(), NO_DOMAIN),
            (domain.isin(*site.free_mail_domains), FREE_MAIL),
        ],
        BUSINESS,
    )
