"""The all-traffic document: the funnel and page graph for all sessions on the marketing site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwalk.functions.pages import SITE
from clickwalk.jobs.output import Output
from clickwalk.jobs.sections import (
    FunnelChart,
    format_edges,
    format_entries,
    format_pages,
    pseudonymize_document,
)
from clickwalk.operators import pageviews
from clickwalk.parallel import run_concurrently
from clickwalk.reports import traffic
from clickwalk.settings import SiteSettings, require_settings
from clickwalk.sinks.documents import records
from clickwalk.sinks.scratch import materialize, materialize_once, scratch_scope
from clickwalk.sources.literals import create_local_df
from clickwalk.sources.tables import Tables

DOCUMENT_KEY = "site-journey"

_SUMMARY_SCHEMA = (
    "first_day date, last_day date, pageviews bigint, included bigint, excluded bigint, reached_form bigint, "
    "flow_rows bigint, end_rows bigint, graph_nodes bigint, graph_edges bigint"
)


def _build_graph_sections(
    session_steps: DataFrame, site: SiteSettings
) -> dict[str, list]:
    graph = materialize(traffic.site_graph(session_steps, site))
    pages = graph.where(F.col("kind") == "page").withColumns(
        {
            "page": F.col("src"),
            "prop": F.lit(SITE),
            "visits": F.col("n"),
            "visits_www": F.col("n"),
        }
    )
    entries = format_entries(graph.withColumn("scope", F.lit("all")))
    return {
        "pages": records(format_pages(pages)),
        "edges": records(format_edges(graph)),
        "entryOrigins": records(entries),
    }


@scratch_scope()
def build_site_journey(tables: Tables, site: SiteSettings, output: Output) -> DataFrame:
    """Publish the site journey document and return a single summary row.

    Events are sorted within each session once and reused for both the funnel and the graph. Nothing is published
    unless their session counts match and each funnel column's inflow equals its outflow.
    """
    require_settings(tables=tables, site=site, output=output)
    events = tables.web_events
    session_steps = materialize(
        pageviews.build_site_walk(events, site).drop("session_id", "ts", "start_date")
    )
    funnel, graph, coverage = run_concurrently(
        output.spark,
        lambda: FunnelChart.of(
            traffic.site_funnel(session_steps, site), site.max_steps
        ),
        lambda: _build_graph_sections(session_steps, site),
        lambda: materialize_once(
            traffic.summarize_feed_coverage(
                pageviews.filter_page_view_events(events, site)
            )
        ).first(),
    )
    funnel.check("site", sum(page["entries"] for page in graph["pages"]))

    excluded_count = coverage.sessions - funnel.entered
    meta = {
        "date_range": [coverage.first_day, coverage.last_day],
        "sessions": funnel.entered,
        "pageviews": coverage.pageviews,
        "visitors": coverage.visitors,
        "graphMode": "reach",
    }
    sankey = funnel.section(
        "site", {"no usable page view": excluded_count}, reachedForm=funnel.booked
    )
    output.publish(
        {
            DOCUMENT_KEY: pseudonymize_document(
                {"meta": meta, **graph, "sankey": sankey}, site
            )
        }
    )

    totals = {
        "included": funnel.entered,
        "excluded": excluded_count,
        "reached_form": funnel.booked,
        "flow_rows": len(funnel.flows),
        "end_rows": len(funnel.ends),
        "graph_nodes": len(graph["pages"]),
        "graph_edges": len(graph["edges"]),
    }
    return create_local_df(output.spark, [coverage.asDict() | totals], _SUMMARY_SCHEMA)
