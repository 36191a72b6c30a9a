"""Build the gravity document: fit and validate all five Markov chains, then store and rank their page scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwalk.functions.pages import contains_identifier
from clickwalk.jobs.output import Output
from clickwalk.jobs.sections import mask_identifying_name
from clickwalk.operators import markov, pageviews
from clickwalk.parallel import run_concurrently
from clickwalk.reports import gravity, lead_records, lead_sessions
from clickwalk.reports.gravity import MODEL_KEY
from clickwalk.settings import SiteSettings, require_settings
from clickwalk.sinks.documents import records, render_list
from clickwalk.sinks.scratch import scratch_scope
from clickwalk.sources.literals import create_local_df
from clickwalk.sources.tables import Tables

DOCUMENT_KEY = "gravity-scores"
SCORE_TABLE = "page_scores"

_SUMMARY_SCHEMA = (
    "scope string, lens string, sessions bigint, base_rate double, start_gravity double, start_pageviews double, "
    "start_seconds double, pages bigint, flagged bigint, ranked bigint, top_gravity double, bottom_gravity double"
)


@scratch_scope()
def build_gravity_scores(
    tables: Tables, site: SiteSettings, output: Output
) -> DataFrame:
    """Store every page's scores, publish the rankings, and return one summary row per model.

    All models and smoothing values are solved in a single batch. Nothing is stored unless every chain converges and
    passes validation. Pages that contain an identifier are *flagged* and appear unmasked only in the private table.
    """
    require_settings(tables=tables, site=site, output=output)
    lead_views = lead_records.clean_lead_views(tables.journey_pages, site)
    lead_walk = lead_sessions.build_lead_walk(
        lead_views, lead_records.get_latest_outcomes(tables.visitor_outcomes), site
    )
    chains = gravity.fit_all_chains(
        lead_walk, pageviews.build_site_walk(tables.web_events, site), site
    )
    scores_by_kappa = markov.compute_page_gravity(chains, markov.KAPPAS)
    scores = scores_by_kappa.where(F.col("kappa") == markov.DEFAULT_KAPPA)

    site_views = pageviews.get_site_views(tables.web_events, site)
    population_counts = gravity.summarize_lead_populations(lead_views).unionByName(
        gravity.site_population(site_views)
    )
    populations = create_local_df(
        output.spark, population_counts.collect(), population_counts.schema.toDDL()
    )
    checks = (
        gravity.chain_checks(chains, scores, populations, site)
        .orderBy(*MODEL_KEY)
        .collect()
    )
    markov.require_sound(checks)
    metric_cols = ("gravity", "pageviews_left", "seconds_left")
    output.replace_table(
        SCORE_TABLE, scores.select(*MODEL_KEY, "page", "visits", *metric_cols)
    )

    entries = (
        chains.transitions.where(F.col("origin").isNotNull())
        .groupBy(*MODEL_KEY, F.col("path").alias("page"))
        .agg(F.sum("n").alias("entries"))
    )
    start_aliases = zip(
        metric_cols, ("start_gravity", "start_pageviews", "start_seconds"), strict=True
    )
    totals = (
        scores.join(entries, [*MODEL_KEY, "page"], "left")
        .groupBy(*MODEL_KEY)
        .agg(
            F.max("base_rate").alias("base_rate"),
            *(
                (F.sum(F.col("entries") * F.col(metric)) / F.sum("entries")).alias(name)
                for metric, name in start_aliases
            ),
            F.count("*").alias("pages"),
            F.count_if(contains_identifier(F.col("page"), site)).alias("flagged"),
        )
    )
    ranking = gravity.gravity_ranking(scores, site)
    ranking_stats = ranking.groupBy(*MODEL_KEY).agg(
        F.count("*").alias("ranked"),
        F.max("gravity").alias("top_gravity"),
        F.min("gravity").alias("bottom_gravity"),
    )
    models = (
        populations.join(totals, MODEL_KEY)
        .join(ranking_stats, MODEL_KEY, "left")
        .fillna({"ranked": 0})
    )

    sensitivity = markov.kappa_sensitivity(scores_by_kappa, MODEL_KEY)
    masked_page = mask_identifying_name("page", site)
    sections = {
        "models": lambda: records(models.orderBy(*MODEL_KEY)),
        "entry_gravity": lambda: records(
            markov.entry_gravity(chains, scores).orderBy(*MODEL_KEY, "origin")
        ),
        "gravity_ranking": lambda: render_list(
            ranking.orderBy(*MODEL_KEY, "place").withColumn("page", masked_page)
        ),
        "kappa_sensitivity": lambda: render_list(
            sensitivity.orderBy(*MODEL_KEY, "kappa", "place").withColumn(
                "page", masked_page
            )
        ),
    }
    document = dict(
        zip(sections, run_concurrently(output.spark, *sections.values()), strict=True)
    )
    output.publish(
        {
            DOCUMENT_KEY: document
            | {"chain_checks": [check.asDict() for check in checks]}
        }
    )
    return create_local_df(output.spark, document["models"], _SUMMARY_SCHEMA)
