"""Column expressions to normalize page paths, extract them from URLs and classify them into groups.

Patterns are anchored with ``\\z`` because Java's ``$`` also matches before a trailing newline.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwalk.functions.text import first_match, null_to_empty, strip
from clickwalk.settings import PrefixRules, SiteSettings

# Maps a path to its chart label.
PageNameMapper = Callable[[Column], Column]

HOMEPAGE = "homepage"
SITE, APP, DOCS = "www", "dashboard", "docs"
OTHER_SITE_PAGES = "(other site pages)"

# Chart labels for content groups with a dedicated long-tail bucket.
_GROUP_BUCKETS = {
    "blog": "(blog & content)",
    "landing": "(landing pages)",
    "careers": "(careers)",
}


def _build_prefix_rules(path: Column, rules: PrefixRules) -> list[tuple[Column, str]]:
    return [
        (reduce(operator.or_, map(path.startswith, prefixes)), label)
        for label, prefixes in rules
    ]


def _off_site_bucket_rules(
    page: Column, site: SiteSettings
) -> list[tuple[Column, str]]:
    return [
        (is_app(page, site), "(other app pages)"),
        (is_docs(page, site), "(other docs pages)"),
    ]


def _default_to_root(path: Column) -> Column:
    return F.when(path == "", "/").otherwise(path)


def normalize_path(path: Column, site: SiteSettings) -> Column:
    """Strip the locale prefix and one trailing slash so that each page has a canonical path."""
    prefixes = [f"/{locale}" for locale in site.locales]
    regex = rf"^(?:{'|'.join(map(re.escape, prefixes))})(?=/|\z)|/\z"
    # Run cheap string checks first: most paths are already clean, and the regex costs more than the rest of the scan.
    dirty = path.endswith("/") | F.substring_index(path, "/", 2).isin(prefixes)
    return first_match(
        [
            (path.isin("/", ""), "/"),
            (dirty, _default_to_root(F.regexp_replace(path, regex, ""))),
        ],
        path,
    )


def extract_site_paths(url_list: Column | str, site: SiteSettings) -> Column:
    """Extract on-site paths from a comma-separated URL list, in order, without query strings or fragments."""
    origin_pattern = rf"^[A-Za-z][A-Za-z0-9+.\-]*://{re.escape(site.host)}"
    urls = F.transform(F.split(null_to_empty(url_list), ","), strip)
    site_urls = F.filter(urls, lambda url: url.rlike(origin_pattern + r"(?:[/?#]|\z)"))
    paths = F.transform(
        site_urls, lambda url: F.regexp_extract(url, origin_pattern + "([^?#]*)", 1)
    )
    return F.transform(
        paths, lambda path: _default_to_root(F.regexp_replace(path, r"/\z", ""))
    )


def collapse_consecutive_duplicates(paths: Column) -> Column:
    """Remove consecutive duplicates from an array of paths."""
    return F.filter(
        paths, lambda path, index: ~path.eqNullSafe(F.get(paths, index - 1))
    )


def mask_entity_id(page: Column, site: SiteSettings) -> Column:
    """Replace a customer entity ID with a placeholder so that app pages differing only by ID share one path."""
    if not site.entity_folder:
        return page
    prefix = f"{site.entity_folder}/{site.entity_name}_"
    has_id = page.startswith(prefix) & page.rlike(rf"^{re.escape(prefix)}[0-9a-f]+\z")
    return F.when(has_id, f"{site.entity_folder}/:{site.entity_name}").otherwise(page)


def identifier_patterns(site: SiteSettings) -> dict[str, str]:
    """Return regexes that detect email addresses (plain or URL-encoded) and customer entity IDs."""
    never_match = "(?!)"
    entity_id_pattern = (
        f"{re.escape(site.entity_name)}_[0-9a-fA-F]"
        if site.entity_name
        else never_match
    )
    return {"email": "[A-Za-z0-9](?:@|%40)[A-Za-z0-9]", "entity id": entity_id_pattern}


def contains_identifier(text: Column, site: SiteSettings) -> Column:
    """Return whether a page name or search query matches any of the :func:`identifier_patterns`."""
    return text.rlike("|".join(identifier_patterns(site).values()))


def is_app(page: Column, site: SiteSettings) -> Column:
    """Return whether a page belongs to the product app."""
    return page.startswith(site.app_prefix)


def is_docs(page: Column, site: SiteSettings) -> Column:
    """Return whether a page belongs to the documentation."""
    return page.startswith(site.docs_prefix)


def page_property(page: Column, site: SiteSettings) -> Column:
    """Return a page's web property: marketing site, app or docs."""
    return first_match([(is_app(page, site), APP), (is_docs(page, site), DOCS)], SITE)


def content_group(page: Column, site: SiteSettings) -> Column:
    """Return the high-level content group of a marketing site page, or null for app and docs pages."""
    is_core = page.isin(
        "/", HOMEPAGE, site.pricing_path, site.form_path, site.confirmation_path
    )
    group = first_match(
        [(is_core, "core"), *_build_prefix_rules(page, site.content_groups)], "other"
    )
    return F.when(page_property(page, site) == SITE, group)


def content_section(path: Column, site: SiteSettings) -> Column:
    """Return a page's section, used to compare content consumption across cohorts."""
    exact_match_rules = [
        (path == "/", HOMEPAGE),
        (path == site.pricing_path, "pricing"),
        (path == site.form_path, "form"),
        (path.isin(*site.excluded_paths), "careers & about"),
    ]
    return first_match(
        [*exact_match_rules, *_build_prefix_rules(path, site.reading_sections)], "other"
    )


def fine_bucket(path: Column, site: SiteSettings) -> Column:
    """Return a page's long-tail bucket for high-traffic datasets, with one bucket per site section."""
    return first_match(_build_prefix_rules(path, site.tail_buckets), "(other pages)")


def coarse_bucket(page: Column, site: SiteSettings) -> Column:
    """Return a page's long-tail bucket for small datasets: one per content group, plus one each for app and docs."""
    groups = [
        (_GROUP_BUCKETS.get(group, f"({group})"), prefixes)
        for group, prefixes in site.content_groups
    ]
    return first_match(
        [*_off_site_bucket_rules(page, site), *_build_prefix_rules(page, groups)],
        OTHER_SITE_PAGES,
    )


def property_bucket(page: Column, site: SiteSettings) -> Column:
    """Return the long-tail bucket for a page's web property."""
    return first_match(_off_site_bucket_rules(page, site), OTHER_SITE_PAGES)


def bucket_tail_pages(
    named_pages: Sequence[str],
    site: SiteSettings,
    bucket_fn: Callable[[Column, SiteSettings], Column] | None = None,
) -> PageNameMapper:
    """Return a mapper that labels the homepage, the form and ``named_pages`` individually and buckets the rest.

    Without ``bucket_fn``, all remaining pages map to ``OTHER_SITE_PAGES``.
    """

    def map_page_name(path: Column) -> Column:
        tail_bucket = bucket_fn(path, site) if bucket_fn else OTHER_SITE_PAGES
        return first_match(
            [(path == "/", HOMEPAGE), (path.isin(site.form_path, *named_pages), path)],
            tail_bucket,
        )

    return map_page_name
