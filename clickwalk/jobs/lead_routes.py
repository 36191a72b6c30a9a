"""Build the document that analyzes the journeys of known leads by channel and route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwalk.functions.pages import SITE, contains_identifier
from clickwalk.jobs import inputs
from clickwalk.jobs.output import Output
from clickwalk.operators import markov
from clickwalk.operators.markov import MarkovChains
from clickwalk.operators.reshape import union_with_label
from clickwalk.operators.stand_ins import PagePseudonyms
from clickwalk.parallel import run_concurrently
from clickwalk.reports import gravity, lead_sessions
from clickwalk.settings import SiteSettings, require_settings
from clickwalk.sinks.documents import Document, records, render_list
from clickwalk.sinks.scratch import materialize, scratch_scope
from clickwalk.sources.literals import create_local_df
from clickwalk.sources.tables import Tables

DOCUMENT_KEY = "lead-routes"
PSEUDONYM_TABLE = "lead_route_stand_ins"

# Chain labels. Each is also the column name for the mean gravity of a channel's entry pages under that chain.
_OWN = "start_gravity"
_POOLED = "pooled_gravity"
_LAST_SESSION = "last_session_start"
_SUMMARY_SCHEMA = (
    "channel string, sessions bigint, base_rate double, pages bigint, flagged bigint, start_gravity double, "
    "pooled_gravity double, last_session_start double, edges bigint, flagged_edges bigint, transitions bigint, "
    "booked_uses bigint"
)


def _solve_channel_chains(
    channel_chains: MarkovChains, last_session_chain: MarkovChains
) -> DataFrame:
    """Compute page gravity per ``chain`` and ``channel``. Cross-channel chains use an empty ``channel`` string."""
    channel_transitions = channel_chains.transitions
    all_channels = F.lit("")
    transitions = {
        _OWN: channel_transitions,
        _POOLED: channel_transitions.withColumn("channel", all_channels),
        _LAST_SESSION: last_session_chain.transitions.drop(
            *last_session_chain.model
        ).withColumn("channel", all_channels),
    }
    return markov.compute_page_gravity(
        MarkovChains(["chain", "channel"], union_with_label("chain", transitions)),
        outlook=["gravity"],
    )


def _summarize_channels(
    channel_chains: MarkovChains, scores: DataFrame, site: SiteSettings
) -> DataFrame:
    """Summarize each channel's own chain and the mean entry-page gravity of its sessions under each chain."""
    entries = channel_chains.transitions.where(
        F.col("origin").isNotNull()
    ).withColumnRenamed("path", "page")
    cross_channel_scores = (
        scores.groupBy("page").pivot("chain", [_POOLED, _LAST_SESSION]).max("gravity")
    )
    weighted_means = (
        (F.sum(F.col("n") * F.col(chain)) / F.sum("n")).alias(chain)
        for chain in (_OWN, _POOLED, _LAST_SESSION)
    )
    return (
        scores.where(F.col("chain") == _OWN)
        .withColumnRenamed("gravity", _OWN)
        .join(cross_channel_scores, "page")
        .join(
            entries.groupBy("channel", "page").agg(F.sum("n").alias("n")),
            ["channel", "page"],
            "left",
        )
        .groupBy("channel")
        .agg(
            F.sum("n").alias("sessions"),
            F.max("base_rate").alias("base_rate"),
            F.count("*").alias("pages"),
            F.count_if(contains_identifier(F.col("page"), site)).alias("flagged"),
            *weighted_means,
        )
    )


@scratch_scope()
def build_lead_routes(tables: Tables, site: SiteSettings, output: Output) -> DataFrame:
    """Publish per-channel chains, outcomes by transition and last-session gravity; return one row per channel.

    A difference between a channel's own start gravity and its pooled gravity means that its leads behave differently
    on the same pages, rather than just landing on different ones. Flagged pages are pseudonymized, and the mapping is
    stored as a private table. Nothing is stored unless every chain has converged.
    """
    require_settings(tables=tables, site=site, output=output)
    spark, (views, outcomes) = output.spark, inputs.load_lead_activity(tables, site)
    walk = materialize(lead_sessions.build_lead_walk(views, outcomes, site))
    channel_chains, last_session_chain, edges, pseudonyms, populations = (
        run_concurrently(
            spark,
            lambda: gravity.fit_channel_chains(walk),
            lambda: gravity.fit_last_session_chain(views, outcomes, site),
            lambda: materialize(lead_sessions.edge_fate_mix(walk)),
            lambda: PagePseudonyms.of(
                walk.groupBy(F.col("path").alias("page")).agg(
                    F.count("*").alias("visits")
                ),
                site,
            ),
            lambda: {
                scope: stats
                for scope, _lens, *stats in gravity.summarize_lead_populations(
                    walk
                ).collect()
            },
        )
    )
    scores = _solve_channel_chains(channel_chains, last_session_chain)
    output.replace_table(PSEUDONYM_TABLE, pseudonyms.table)

    def build_section(scope: str, df: DataFrame, *sort_cols: Column | str) -> Document:
        session_count, *date_range = populations.get(scope, (0, None, None))
        return {
            "sessions": session_count,
            "date_range": date_range,
            "rows": render_list(df.orderBy(*sort_cols)),
        }

    def get_pseudonymized_scores(chain: str, *columns: str) -> DataFrame:
        pages = scores.where(F.col("chain") == chain).select(
            *columns, "page", "visits", "base_rate", "gravity"
        )
        return pseudonyms.apply(pages, "page")

    edge_totals = edges.agg(
        F.count("*").alias("edges"),
        F.count_if(
            contains_identifier(F.col("src"), site)
            | contains_identifier(F.col("dst"), site)
        ).alias("flagged_edges"),
        F.sum("transitions").alias("transitions"),
        F.sum("booked_sessions").alias("booked_uses"),
    )
    totals = edge_totals.fillna(0).first().asDict()
    page_order = (F.desc("visits"), "page")
    sections = {
        "channels": lambda: [
            row | totals
            for row in records(
                _summarize_channels(channel_chains, scores, site).orderBy("channel")
            )
        ],
        "channel_gravity": lambda: build_section(
            SITE, get_pseudonymized_scores(_OWN, "channel"), "channel", *page_order
        ),
        "last_session_gravity": lambda: build_section(
            "all", get_pseudonymized_scores(_LAST_SESSION), *page_order
        ),
        "edge_fate_mix": lambda: build_section(
            "all",
            pseudonyms.apply(edges, "src", "dst"),
            F.desc("sessions"),
            "src",
            "dst",
        ),
    }
    document = dict(
        zip(sections, run_concurrently(spark, *sections.values()), strict=True)
    )
    output.publish({DOCUMENT_KEY: {"meta": pseudonyms.counts(), **document}})
    return create_local_df(spark, document["channels"], _SUMMARY_SCHEMA)
