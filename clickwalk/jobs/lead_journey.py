"""Build the lead document, which contains the page graph and funnel for known leads.

The document has no per-lead rows, but it lists every page, and a page name can contain an email address or entity
ID. These pages are pseudonymized throughout, and their real names are stored only in the private tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwalk.functions.pages import SITE
from clickwalk.jobs.output import Output
from clickwalk.jobs.sections import (
    FunnelChart,
    format_edges,
    format_entries,
    format_pages,
)
from clickwalk.operators.stand_ins import PagePseudonyms
from clickwalk.parallel import run_concurrently
from clickwalk.reports import lead_records, lead_sessions
from clickwalk.reports.lead_sessions import DOCS_ONLY, PURE_APP
from clickwalk.settings import SiteSettings, require_settings
from clickwalk.sinks.documents import Document, RenderedList, render_list
from clickwalk.sinks.scratch import materialize, scratch_scope
from clickwalk.sinks.versions import Versions
from clickwalk.sources.csv_files import (
    OUTCOMES_FILE,
    PAGES_FILE,
    read_lead_outcomes,
    read_lead_pages,
)
from clickwalk.sources.literals import create_local_df

DOCUMENT_KEY = "lead-journey"
QUARANTINE_TABLE = "rejected_lead_pages"
PAGE_TABLE = "lead_graph_pages"
EDGE_TABLE = "lead_graph_edges"
PSEUDONYM_TABLE = "lead_graph_stand_ins"

_SUMMARY_SCHEMA = (
    "first_day date, last_day date, visitors bigint, visitors_booked bigint, sessions bigint, "
    "pageviews bigint, included bigint, pure_app bigint, docs_no_site bigint, app_hops_elided bigint, "
    "booked_sessions bigint"
)


def ingest_lead_files(
    data_folder: str, site: SiteSettings, output: Output
) -> tuple[DataFrame, DataFrame]:
    """Read both CSV files, quarantine malformed page records, and return the page views and outcomes.

    The folder contains either the files themselves or the versioned output of :mod:`clickwalk.jobs.lead_files`.
    """
    folder = Versions(output.spark, data_folder).newest() or data_folder
    outcomes, pages = run_concurrently(
        output.spark,
        lambda: lead_records.get_latest_outcomes(
            read_lead_outcomes(output.spark, f"{folder}/{OUTCOMES_FILE}")
        ),
        lambda: read_lead_pages(output.spark, f"{folder}/{PAGES_FILE}"),
    )
    rejected = lead_records.get_rejected_records(pages).withColumn(
        "reason", F.coalesce("fault", "reason")
    )
    output.replace_table(QUARANTINE_TABLE, rejected.drop("fault"))
    return lead_records.clean_lead_views(pages, site), outcomes


def _summarize_ingestion(quarantine: DataFrame) -> Document:
    """Count the page file's rejected records by reason, and the records recovered from unbalanced quotes."""
    counts = (
        quarantine.groupBy("reason")
        .agg(F.count("*"), F.sum("swallowed"))
        .orderBy("reason")
        .fillna(0)
        .collect()
    )
    return {
        "rejected": {reason: n for reason, n, _ in counts},
        "recovered": sum(recovered for *_, recovered in counts),
    }


def _build_graph_sections(
    walk: DataFrame, site: SiteSettings, output: Output
) -> tuple[dict[str, RenderedList], PagePseudonyms]:
    """Return the rendered graph sections and the page pseudonyms they use.

    Pages are not bucketed, so the lists grow with the data. They are rendered on executors and also stored as tables.
    """
    spark = walk.sparkSession
    hops = materialize(lead_sessions.count_lead_hops(walk))
    pages, edges = run_concurrently(
        spark,
        lambda: output.replace_table(
            PAGE_TABLE, lead_sessions.graph_pages(hops, walk, site)
        ),
        lambda: output.replace_table(EDGE_TABLE, lead_sessions.graph_edges(hops)),
    )
    pseudonyms = PagePseudonyms.of(pages, site)
    output.replace_table(PSEUDONYM_TABLE, pseudonyms.table)
    pages = pseudonyms.apply(pages, "page")
    edges = materialize(pseudonyms.apply(edges, "src", "dst"))
    sections = {
        "pages": format_pages(pages),
        "edges": format_edges(edges.where(F.col("scope") == "all")),
        "edgesWww": format_edges(edges.where(F.col("scope") == SITE)),
        "entryOrigins": format_entries(edges),
    }
    rendered = run_concurrently(
        spark, *(partial(render_list, df) for df in sections.values())
    )
    return dict(zip(sections, rendered, strict=True)), pseudonyms


@scratch_scope()
def build_lead_journey(
    data_folder: str, site: SiteSettings, output: Output
) -> DataFrame:
    """Write the document from the two CSV files in ``data_folder``, and return a single summary row."""
    require_settings(data_folder=data_folder, site=site, output=output)
    walk = materialize(
        lead_sessions.build_lead_walk(
            *ingest_lead_files(data_folder, site, output), site
        )
    )
    steps, (graph, pseudonyms), totals = run_concurrently(
        output.spark,
        lambda: materialize(lead_sessions.build_lead_funnel(walk, site)),
        lambda: _build_graph_sections(walk, site, output),
        lead_sessions.compute_lead_totals(walk, site).first,
    )
    funnel = FunnelChart.of(pseudonyms.apply(steps, "src", "dst"), site.max_steps)
    funnel.check("leads", totals.included)

    excluded = {PURE_APP: totals.pure_app, DOCS_ONLY: totals.docs_no_site}
    counts = {
        name: totals[name]
        for name in ("visitors", "visitors_booked", "sessions", "pageviews")
    }
    document = {
        "meta": {
            "date_range": [totals.first_day, totals.last_day],
            **counts,
            **pseudonyms.counts(),
        },
        "inclusion": {
            "sessionsAll": totals.sessions,
            "sessionsWww": totals.included,
            "excluded": excluded,
        },
        "sankey": funnel.section("icp", excluded, appHopsElided=totals.app_hops_elided),
    }
    if not output.versions(PSEUDONYM_TABLE).outdates(output.built_at):
        output.write(
            DOCUMENT_KEY,
            {
                **document,
                "intake": _summarize_ingestion(output.read_table(QUARANTINE_TABLE)),
                **graph,
            },
        )
    return create_local_df(
        output.spark,
        [totals.asDict() | {"booked_sessions": funnel.booked}],
        _SUMMARY_SCHEMA,
    )
