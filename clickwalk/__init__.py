"""Web journey, funnel and attribution analytics on PySpark."""

from clickwalk.settings import EXAMPLE_SITE, SiteSettings

__all__ = ["EXAMPLE_SITE", "SiteSettings"]
