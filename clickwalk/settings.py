"""Site-specific configuration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from clickwalk.errors import MissingSettingError

# Ordered (label, path prefixes) pairs; the first label with a matching prefix wins.
PrefixRules = Sequence[tuple[str, Sequence[str]]]

# Locale codes used as path prefixes for translated pages.
LOCALES = ("es", "de", "ja", "it", "el", "nl", "sv", "da", "ar", "pt")

# Buckets for long-tail pages in the all-traffic and paid funnels.
TAIL_BUCKETS = (
    ("(other blog)", ("/blog", "/glossary")),
    ("(other comparisons)", ("/comparisons/",)),
    ("(other industry)", ("/industry/",)),
    ("(other use cases)", ("/use-cases/",)),
    ("(other features)", ("/features/",)),
    ("(other integrations)", ("/integrations",)),
    ("(other partners)", ("/partner", "/app-partner")),
    ("(other customers)", ("/customers", "/case-study")),
    ("(other solutions)", ("/solutions/", "/ai-")),
)

# Coarser content groups for the smaller lead and identified-visitor datasets.
CONTENT_GROUPS = (
    ("blog", ("/blog", "/glossary")),
    (
        "landing",
        (
            "/features",
            "/industry",
            "/use-cases",
            "/comparisons",
            "/integrations",
            "/partner",
            "/app-partner",
            "/case-study",
            "/solutions",
            "/ai-",
        ),
    ),
    ("careers", ("/careers",)),
)

# Site sections used to compare browsing behavior across cohorts.
READING_SECTIONS = (
    ("careers & about", ("/careers",)),
    ("blog", ("/blog", "/glossary")),
    ("features", ("/features",)),
    ("industry", ("/industry",)),
    ("comparisons", ("/comparisons",)),
)


def require_settings(**settings: object) -> None:
    """Raise ``MissingSettingError`` listing any settings that are None or an empty string."""
    missing = [name for name, value in settings.items() if value is None or value == ""]
    if missing:
        raise MissingSettingError(f"missing setting: {', '.join(missing)}")


@dataclass(frozen=True)
class SiteSettings:
    """Configuration for a website's URL structure and chart size limits.

    Attributes:
        host: Hostname of the marketing site. The analytics feed also includes app, docs and test hosts.
        form_path: Path of the sales form page.
        confirmation_path: Path of the page shown after a form submission.
        pricing_path: Path of the pricing page, one of the core pages.
        excluded_paths: Pages excluded from traffic reports because they attract job seekers rather than buyers.
        app_prefix: Prefix of product app pages in the lead files.
        docs_prefix: Prefix of documentation pages in the lead files.
        entity_folder: Parent path of the app's detail pages for customer entities.
        entity_name: Prefix of those entities' ids, as in ``item_3fa9``.
        campaign_prefix: Account name that the ad platform prepends to every campaign name.
        free_mail_domains: Domains of free email providers, which do not identify an employer.
        assistants: Lowercase keywords that identify a traffic source as an AI assistant.
        max_steps: Number of page columns in a funnel.
        funnel_pages: Number of top pages shown individually in a funnel.
        graph_pages: Number of top pages shown individually in the all-traffic graph.
        named_campaigns: Number of campaigns shown individually in the paid funnels.
        max_dwell_s: Maximum dwell time attributed to one page view, in seconds.
    """

    host: str
    form_path: str
    confirmation_path: str
    pricing_path: str = "/pricing"
    excluded_paths: Sequence[str] = ("/careers", "/about-us")
    locales: Sequence[str] = LOCALES
    tail_buckets: PrefixRules = TAIL_BUCKETS
    content_groups: PrefixRules = CONTENT_GROUPS
    reading_sections: PrefixRules = READING_SECTIONS
    app_prefix: str = "dashboard."
    docs_prefix: str = "docs."
    entity_folder: str = ""
    entity_name: str = ""
    campaign_prefix: str = ""
    free_mail_domains: Sequence[str] = ()
    assistants: Sequence[str] = ("chatgpt", "perplexity", "gemini", "copilot")
    max_steps: int = 6
    funnel_pages: int = 12
    graph_pages: int = 60
    named_campaigns: int = 8
    max_dwell_s: int = 1800

    def __post_init__(self) -> None:
        require_settings(
            host=self.host,
            form_path=self.form_path,
            confirmation_path=self.confirmation_path,
        )

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> SiteSettings:
        """Create settings from parsed JSON. Missing required keys raise the same error as empty values."""
        return cls(**{"host": "", "form_path": "", "confirmation_path": "", **values})

    @property
    def all_hosts(self) -> tuple[str, str, str]:
        """The hosts of the marketing site, the app and the docs, which share one domain."""
        domain = self.host.removeprefix("www.")
        return self.host, self.app_prefix + domain, self.docs_prefix + domain

    def with_all_pages(self) -> SiteSettings:
        """Return a copy with no excluded paths, for reports on known buyers."""
        return replace(self, excluded_paths=())


EXAMPLE_SITE = SiteSettings(
    host="www.example.com",
    form_path="/gate",
    confirmation_path="/thanks",
    entity_folder="dashboard.example.com/items",
    entity_name="item",
    campaign_prefix="Acct",
    free_mail_domains=(
        "freemail.example",
        "postbox.example",
        "inboxly.example",
        "mailhut.example",
    ),
    assistants=("chatgpt", "askwex"),
)
