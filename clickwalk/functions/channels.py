"""Acquisition channel classification from analytics events, UTM parameters and self-reported attribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwalk.functions.text import (
    empty_to_null,
    first_match,
    is_non_empty,
    null_to_empty,
    strip,
)

GOOGLE_ADS = "google ads"
CHATGPT = "chatgpt"
GOOGLE_ORGANIC = "google organic"
LINKEDIN = "linkedin"
DIRECT = "direct / untagged"
OTHER_REFERRAL = "other referral"
GOOGLE = "google"
RECOMMENDATION = "recommendation"
UNLISTED = "other / unlisted"

# Event channels in priority order, strongest signal first. The order also breaks timestamp ties.
EVENT_CHANNELS = (GOOGLE_ADS, CHATGPT, GOOGLE_ORGANIC, LINKEDIN, DIRECT, OTHER_REFERRAL)
# Channels that leads can self-report.
REPORTED_CHANNELS = (GOOGLE, CHATGPT, RECOMMENDATION, UNLISTED)


def _event_source() -> Column:
    """Return the event's source, falling back to the visitor's first-touch source and then to ''."""
    return F.coalesce(empty_to_null("event_source"), null_to_empty("traffic_source"))


def channel_rank() -> Column:
    """Return the index of an analytics event's channel in ``EVENT_CHANNELS``."""
    source = _event_source()
    source_lower = F.lower(source)
    channel_conditions = {
        GOOGLE_ADS: is_non_empty("click_id"),
        DIRECT: source.isin("", "(direct)", "(none)"),
        CHATGPT: source_lower.contains("chatgpt"),
        GOOGLE_ORGANIC: source_lower.contains("google"),
        LINKEDIN: source_lower.contains("linkedin"),
    }
    rules = [
        (condition, EVENT_CHANNELS.index(channel))
        for channel, condition in channel_conditions.items()
    ]
    return first_match(rules, EVENT_CHANNELS.index(OTHER_REFERRAL))


def assistant_name(assistants: Sequence[str]) -> Column:
    """Return the first of ``assistants`` found in the event's source, or null for ad clicks and non-matches."""
    source_lower = F.lower(_event_source())
    return F.when(
        ~is_non_empty("click_id"),
        first_match((source_lower.contains(name), name) for name in assistants),
    )


def encode_touch() -> Column:
    """Pack ``ts`` and ``channel_rank`` into a struct whose minimum per session is the first touch."""
    return F.struct("ts", "channel_rank")


def decode_touch_channel(encoded_touch: Column) -> Column:
    """Return the channel name for a struct built by :func:`encode_touch`."""
    return F.get(F.lit(list(EVENT_CHANNELS)), encoded_touch["channel_rank"])


def utm_channel(query_string: Column | str) -> Column:
    """Derive the channel from a landing URL's query string."""
    query_params = F.ltrim(strip(null_to_empty(query_string)), F.lit("?"))
    source = F.lower(F.regexp_extract(query_params, "utm_source=([^,&]+)", 1))
    rules = [
        (query_params == "", "untagged / direct"),
        (source == "adwords", GOOGLE_ADS),
        (source.startswith("google"), GOOGLE_ORGANIC),
        (source.contains("chatgpt"), CHATGPT),
        (source.contains("linkedin"), LINKEDIN),
        (source.isin("brevo", "sendinblue"), "email"),
    ]
    return first_match(rules, "other tagged")


def reported_channel(heard_about: Column | str) -> Column:
    """Map a lead's "How did you hear about us?" answer to a self-reported channel."""
    answer = strip(heard_about)
    rules = [
        (answer == "google_search", GOOGLE),
        (answer.isin(CHATGPT, RECOMMENDATION), answer),
    ]
    return first_match(rules, UNLISTED)


def to_reported_channel(channel: Column) -> Column:
    """Align an observed channel with :func:`reported_channel`. Leads don't distinguish paid from organic search."""
    rules = [
        (channel.isin(GOOGLE_ADS, GOOGLE_ORGANIC), GOOGLE),
        (channel.isin(CHATGPT, DIRECT), channel),
    ]
    return first_match(rules, UNLISTED)
