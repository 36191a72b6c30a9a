"""Jobs that build the demand reports for ad campaigns and organic search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwalk.functions.pages import contains_identifier
from clickwalk.jobs.output import Output
from clickwalk.jobs.sections import mask_identifying_name
from clickwalk.operators.pageviews import get_feed_date_bounds
from clickwalk.operators.ranking import with_rank
from clickwalk.parallel import run_concurrently
from clickwalk.reports import lead_journeys, paid
from clickwalk.reports.lead_journeys import UNKNOWN_QUERY
from clickwalk.reports.quality import FEED_DATE_COLUMNS
from clickwalk.settings import SiteSettings, require_settings
from clickwalk.sinks.documents import render_list
from clickwalk.sinks.scratch import materialize, scratch_scope
from clickwalk.sources.literals import create_local_df
from clickwalk.sources.tables import Tables

ADS_KEY = "ads-funnel"
ORGANIC_KEY = "organic-demand"

_ADS_MEASURES = ("spend", "ad_clicks", "sessions", "reached", "routed", "booked")
_ADS_SUMMARY_SCHEMA = (
    "first_day date, last_day date, spend_through date, stale_days int, campaigns bigint, spend bigint, "
    "ad_clicks bigint, sessions bigint, reached bigint, routed bigint, booked bigint, unbooked_spend bigint, "
    "cost_per_booking double, reconciliation_rows bigint"
)


@scratch_scope()
def build_ads_funnel(tables: Tables, site: SiteSettings, output: Output) -> DataFrame:
    """Publish each campaign's funnel from spend to booked meetings, and return a single summary row.

    Ad platform data lags behind analytics. ``stale_days`` is the number of days with no spend data yet; the missing
    spend understates the cost per booking.
    """
    require_settings(tables=tables, site=site, output=output)
    spark = output.spark
    events = tables.web_events
    stats = tables.campaign_stats
    campaigns = paid.current_campaigns(tables.campaign_history, site)
    by_campaign, date_bounds = paid.ads_full_funnel(
        events, campaigns, stats, tables.leads, site
    )
    funnel, reconciliation, date_range, (spend_through,) = run_concurrently(
        spark,
        lambda: materialize(by_campaign),
        lambda: materialize(paid.reconcile_clicks_with_sessions(events, stats, site)),
        date_bounds.select("first_day", "last_day").first,
        stats.agg(F.max("stat_date")).first,
    )
    totals = funnel.agg(
        F.count("*").alias("campaigns"),
        *(F.sum(name).alias(name) for name in _ADS_MEASURES),
        F.sum(F.when(F.col("booked") == 0, F.col("spend"))).alias("unbooked_spend"),
    )
    totals = (
        totals.fillna(0)
        .withColumn("cost_per_booking", F.try_divide("spend", "booked"))
        .first()
    )
    meta = {
        **date_range.asDict(),
        "spend_through": spend_through,
        "stale_days": date_range.last_day
        and spend_through
        and max((date_range.last_day - spend_through).days, 0),
        **totals.asDict(),
        "reconciliation_rows": reconciliation.count(),
    }
    document = {
        "meta": meta,
        "campaigns": render_list(funnel.orderBy(F.desc("spend"), "label")),
        "click_session_reconciliation": render_list(
            reconciliation.orderBy("week_start", "campaign")
        ),
    }
    output.publish({ADS_KEY: document})
    return create_local_df(spark, [meta], _ADS_SUMMARY_SCHEMA)


def build_organic_demand(
    tables: Tables, site: SiteSettings, output: Output
) -> DataFrame:
    """Publish landing pages and search queries ranked by ICP leads generated, and return the pages.

    Search queries can contain email addresses. Queries and paths that contain an identifier are still counted, but
    are masked in the document and appear unmasked only in the returned DataFrame.
    """
    require_settings(tables=tables, site=site, output=output)
    events = tables.web_events
    with scratch_scope() as retain:
        journeys = lead_journeys.lead_journeys(tables.leads, events, site)
        demand = lead_journeys.organic_demand(
            lead_journeys.get_organic_landings(events, site), journeys
        )
        clicks = lead_journeys.aggregate_clicks_by_query(tables.search_clicks, site)
        queries = materialize(lead_journeys.search_query_demand(demand, clicks))

        is_unknown_query = F.col("query") == UNKNOWN_QUERY
        is_clicked_query = ~is_unknown_query & (F.col("clicks") > 0)
        search_metrics = clicks.groupBy("landing_path").agg(
            F.sum("clicks").alias("clicks"),
            F.sum(F.when(is_unknown_query, F.col("clicks"))).alias("unknown_clicks"),
            F.count_if(is_clicked_query).alias("queries"),
            F.min_by(
                "query", F.when(is_clicked_query, F.struct(-F.col("clicks"), "query"))
            ).alias("top_query"),
        )
        lead_metrics = demand.select("landing_path", "sessions", "icp", "icp_booked")
        pages = with_rank(
            retain(
                materialize(
                    search_metrics.join(lead_metrics, "landing_path", "full").fillna(0)
                )
            ),
            "icp",
        )

        feeds = {
            "search_clicks": tables.search_clicks,
            "web_events": get_feed_date_bounds(events),
            "leads": tables.leads,
        }
        date_cols = {feed: F.to_date(FEED_DATE_COLUMNS[feed]) for feed in feeds}
        date_ranges = {
            feed: feeds[feed].agg(F.min(date_col), F.max(date_col))
            for feed, date_col in date_cols.items()
        }
        masked_page_cols = {
            name: mask_identifying_name(name, site)
            for name in ("landing_path", "top_query")
        }
        masked_query = mask_identifying_name("query", site)
        sections = {
            "date_ranges": lambda: {
                feed: list(date_range.first())
                for feed, date_range in date_ranges.items()
            },
            "clicks": lambda: pages.agg(F.sum("clicks")).first()[0] or 0,
            "flagged_paths": pages.where(
                contains_identifier(F.col("landing_path"), site)
            ).count,
            "flagged_queries": queries.where(
                contains_identifier(F.col("query"), site)
            ).count,
            "pages": lambda: render_list(
                pages.orderBy("place", "landing_path").withColumns(masked_page_cols)
            ),
            "queries": lambda: render_list(
                queries.orderBy("place", "query").withColumn("query", masked_query)
            ),
        }
        output.publish(
            {
                ORGANIC_KEY: dict(
                    zip(
                        sections,
                        run_concurrently(output.spark, *sections.values()),
                        strict=True,
                    )
                )
            }
        )
        return pages
