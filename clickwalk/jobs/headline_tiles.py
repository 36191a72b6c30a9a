"""Build the home page's headline metrics, comparing the last complete week with the previous week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from clickwalk.functions.dates import date_literal
from clickwalk.jobs.output import Output
from clickwalk.operators import pageviews
from clickwalk.reports import trends
from clickwalk.settings import SiteSettings, require_settings
from clickwalk.sinks.documents import records
from clickwalk.sinks.scratch import materialize, scratch_scope
from clickwalk.sources.literals import create_local_df
from clickwalk.sources.tables import Tables

DOCUMENT_KEY = "headline-tiles"


@scratch_scope()
def build_headline_tiles(
    tables: Tables, site: SiteSettings, output: Output, today: date | None = None
) -> DataFrame:
    """Publish the tiles with their weekly time series, and return the tiles.

    ``today`` defaults to the latest event delivery date. The partial week that contains it is always excluded.
    """
    require_settings(tables=tables, site=site, output=output)
    sessions = pageviews.get_sessions_with_views(tables.web_events, site)
    weekly = materialize(
        trends.weekly_kpis(
            sessions,
            tables.leads,
            tables.signups,
            tables.visitor_exports,
            tables.charges,
        )
    )
    as_of_date = (
        date_literal(today)
        if today
        else pageviews.latest_delivery_date(tables.web_events)
    )
    comparison = trends.compare_week_over_week(weekly, as_of_date)
    tiles = sorted(
        records(comparison),
        key=lambda tile: trends.HEADLINE_METRICS.index(tile["metric"]),
    )

    series: dict[str, list] = {metric: [] for metric in trends.HEADLINE_METRICS}
    complete_weeks = weekly.where(
        weekly.week_start <= date_literal(tiles[0]["week_start"])
    )
    for week in records(complete_weeks.orderBy("week_start")):
        series[week.pop("metric")].append(week)
    output.publish({DOCUMENT_KEY: {"tiles": tiles, "weekly": series}})
    return create_local_df(output.spark, tiles, comparison.schema.toDDL())
