"""Column expressions for paid traffic detection, campaign IDs and campaign display names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwalk.functions.text import null_to_empty
from clickwalk.settings import SiteSettings

# utm_medium values that indicate paid traffic.
PAID_MEDIA = ("cpc", "ppc", "paid", "paid_social")

# Launch date suffixes in campaign names, e.g. " | 5 Jan 2024" and " | January 2024".
_LAUNCH_DATE_PATTERNS = (
    r" \| [0-9]{1,2} [A-Za-z]{3,9} [0-9]{4}\z",
    r" \| [A-Za-z]{3,9} [0-9]{4}\z",
)


def is_paid_medium(medium: Column | str) -> Column:
    """Return whether an event's medium indicates paid traffic (case-insensitive)."""
    return F.lower(null_to_empty(medium)).isin(*PAID_MEDIA)


def shorten_campaign_name(name: Column, site: SiteSettings) -> Column:
    """Strip the account prefix and launch date from a campaign name so that it fits on a chart."""
    if site.campaign_prefix:
        name = F.regexp_replace(name, "^" + re.escape(f"{site.campaign_prefix} | "), "")
    for pattern in _LAUNCH_DATE_PATTERNS:
        name = F.regexp_replace(name, pattern, "")
    return name


def campaign_number(campaign_id: Column) -> Column:
    """Cast a URL campaign ID to the ad platform's bigint key. Return null on non-digit input or overflow."""
    return F.when(campaign_id.rlike(r"^[0-9]+\z"), campaign_id.try_cast("bigint"))


def unknown_campaign_label(campaign_id: Column) -> Column:
    """Return the fallback label for a campaign with no known name."""
    return F.concat(F.lit("campaign "), campaign_id.cast("string"))
