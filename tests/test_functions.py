"""Test column functions against hand-computed values. The email addresses are synthetic."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import functions as F

from clickwalk.functions import campaigns, channels, dates, leads, pages, text
from clickwalk.sources.literals import create_local_df
from tests.builders import SITE, table


def assert_maps(spark, transform, expected, data_type="string"):
    df = create_local_df(spark, [[value] for value in expected], f"value {data_type}")
    assert dict(df.select("value", transform(F.col("value"))).collect()) == expected


def test_strip_trims_all_unicode_whitespace_and_nothing_else(spark):
    padded = {f"{space}a b{space}": "a b" for space in text.WHITE_SPACE}
    one_sided = {"a\t": "a", "\ta": "a", "é ": "é", "~~ ": "~~", " ": ""}
    unchanged = {
        value: value for value in (None, "", "à", "a\N{ZERO WIDTH SPACE}", "\x1fa")
    }
    assert_maps(spark, text.strip, padded | one_sided | unchanged)


def test_normalize_path_strips_one_locale_prefix_and_one_trailing_slash(spark):
    expected = {
        "/es": "/",
        "/es/": "/",
        "/es/pricing/": "/pricing",
        "/es/de/x": "/de/x",
        "/essay": "/essay",
        "/fr/x": "/fr/x",
        "/a//": "/a/",
        "/a/\n": "/a/\n",
        "": "/",
        None: None,
    }
    assert_maps(spark, lambda path: pages.normalize_path(path, SITE), expected)


def test_normalize_path_without_locales_keeps_leading_slashes(spark):
    site = replace(SITE, locales=())
    assert_maps(
        spark,
        lambda path: pages.normalize_path(path, site),
        {"/es/a/": "/es/a", "//a/": "//a"},
    )


def test_extract_site_paths_keeps_only_urls_on_site_host(spark):
    expected = {
        " https://www.example.com/a/?q=1,2 ,,http://www.example.com#top": ["/a", "/"],
        "https://www.example.com/es/a,https://www.example.com/es/a": ["/es/a", "/es/a"],
        "https://www.example.com:443/a,www.example.com/a,https://www.example.com.evil.example/a": [],
        None: [],
    }
    assert_maps(spark, lambda urls: pages.extract_site_paths(urls, SITE), expected)


def test_mask_entity_id_requires_full_match(spark):
    prefix = "dashboard.example.com/items"
    unchanged = {
        page: page
        for page in (f"{prefix}/item_", f"{prefix}/item_AB", f"{prefix}/item_ab/edit")
    }
    masked = {f"{prefix}/item_0af": f"{prefix}/:item"}
    assert_maps(
        spark, lambda page: pages.mask_entity_id(page, SITE), masked | unchanged
    )


def test_tail_bucketing_keeps_homepage_form_and_listed_pages(spark):
    expected = {
        "/": "homepage",
        "/gate": "/gate",
        "/blog/hit": "/blog/hit",
        "/blog/miss": "(other blog)",
        "/features/x": "(other features)",
        "/features": "(other pages)",
    }
    assert_maps(
        spark,
        pages.bucket_tail_pages(["/", "/blog/hit"], SITE, pages.fine_bucket),
        expected,
    )


def test_utm_channels(spark):
    expected = {
        None: "untagged / direct",
        " ? ": "untagged / direct",
        "utm_medium=x": "other tagged",
        "utm_source=AdWords&a=1": "google ads",
        "utm_source=google.chatgpt": "google organic",
        "?utm_source=&utm_source=brevo,x": "email",
        "UTM_SOURCE=google": "other tagged",
    }
    assert_maps(spark, channels.utm_channel, expected)


def test_shorten_campaign_name_strips_prefix_and_launch_date(spark):
    expected = {
        "Acct | Brand - A B | 27 July 2026": "Brand - A B",
        "Acct | Acct | X | Jan 2024": "Acct | X",
        "X | May 2024 | 5 Jan 2024": "X",
        "X | 5 Jan 2024 | May 2024": "X | 5 Jan 2024",
        "acct | x | 2025": "acct | x | 2025",
    }
    assert_maps(
        spark, lambda name: campaigns.shorten_campaign_name(name, SITE), expected
    )


def test_campaign_number_parses_only_plain_digits(spark):
    assert_maps(
        spark,
        campaigns.campaign_number,
        {"007": 7, " 7": None, "+7": None, "7\n": None, "9" * 22: None},
    )


def test_size_band_uses_first_ascii_number(spark):
    expected = {
        "20-40": "10-49",
        "007": "1-9",
        "1,200": "1-9",
        "about 499": "100-499",
        "9" * 400: "500+",
    }
    assert_maps(
        spark,
        leads.size_band,
        expected | dict.fromkeys([None, "", "0", "a few", "１２"], "unknown"),
    )


def test_email_domain_follows_the_last_at_sign(spark):
    assert_maps(
        spark,
        leads.email_domain,
        {" A@b@Firm.Example\t": "firm.example", "a@": None, "a": None, None: None},
    )


def test_is_icp_prefers_routing_team_over_crm_fields(spark):
    cases = [
        ({"routing_team": "growth", "company_match": True}, False),
        ({"routing_team": "enterprise", "company_match": False}, True),
        ({"routing_team": "", "crm_tier": "enterprise"}, True),
        ({"crm_tier": "Enterprise"}, False),
        ({}, False),
    ]
    result_df = table(spark, "leads", [lead for lead, _ in cases]).select(
        leads.is_icp()
    )
    assert [row[0] for row in result_df.collect()] == [icp for _, icp in cases]


def test_weeks_start_on_monday_in_utc(spark):
    expected = {
        datetime(2025, 3, 9, 23, 59): date(2025, 3, 3),
        datetime(2025, 3, 10): date(2025, 3, 10),
    }
    assert_maps(spark, dates.week_start, expected, "timestamp_ntz")
