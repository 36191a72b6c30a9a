"""Page gravity: the probability that a visitor on a page eventually converts, under each model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwalk.jobs import inputs
from clickwalk.operators import markov
from clickwalk.operators.markov import MarkovChains, compute_page_gravity
from clickwalk.operators.pageviews import get_site_views, build_site_walk
from clickwalk.reports import gravity
from clickwalk.reports.lead_records import clean_lead_views
from clickwalk.settings import EXAMPLE_SITE, SiteSettings
from clickwalk.sources.tables import Tables

_OUTLOOK_COLUMNS = ("page", "visits", "gravity", "pageviews_left", "seconds_left")


def _build_all_chains(tables: Tables, site: SiteSettings) -> MarkovChains:
    return gravity.fit_all_chains(
        inputs.load_ordered_lead_views(tables, site),
        build_site_walk(tables.web_events, site),
        site,
    )


def lens_transitions(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Return the smoothed page transition probabilities for leads under both attribution models (lenses)."""
    return gravity.lens_transitions(
        gravity.fit_lead_chains(
            inputs.load_ordered_lead_views(Tables.in_folder(spark, data_dir), site)
        )
    )


def lead_page_gravity(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Return the booking probability and expected remaining views and time for each page in the lead chains."""
    chains = gravity.fit_lead_chains(
        inputs.load_ordered_lead_views(Tables.in_folder(spark, data_dir), site)
    )
    return compute_page_gravity(chains).select(*chains.model, *_OUTLOOK_COLUMNS)


def site_page_gravity(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Return the probability of ending on the form and expected remaining views and time for each main page."""
    walk = build_site_walk(Tables.in_folder(spark, data_dir).web_events, site)
    return compute_page_gravity(gravity.fit_site_chain(walk, site)).select(
        *_OUTLOOK_COLUMNS
    )


def unfolded_site_gravity(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Compute gravity for every path, without merging low-traffic pages."""
    walk = build_site_walk(Tables.in_folder(spark, data_dir).web_events, site)
    scores = compute_page_gravity(
        gravity.fit_path_level_site_chain(walk), outlook=["gravity", "pageviews_left"]
    )
    return scores.select(
        F.col("page").alias("path"), "visits", "gravity", "pageviews_left"
    )


def entry_gravity(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Compare each model's predicted conversion rate at session start with the observed rate, per origin."""
    chains = _build_all_chains(Tables.in_folder(spark, data_dir), site)
    return markov.entry_gravity(
        chains, compute_page_gravity(chains, outlook=["gravity"])
    )


def gravity_ranking(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Rank each model's high-traffic pages by gravity and compare them with its base rate."""
    chains = _build_all_chains(Tables.in_folder(spark, data_dir), site)
    return gravity.gravity_ranking(
        compute_page_gravity(chains, outlook=["gravity"]), site
    )


def kappa_sensitivity(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Measure ranking stability as the smoothing parameter kappa increases from zero."""
    chains = _build_all_chains(Tables.in_folder(spark, data_dir), site)
    return markov.kappa_sensitivity(
        compute_page_gravity(chains, markov.KAPPAS, ["gravity"]), chains.model
    )


def chain_checks(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Check whether each fitted chain conserves session counts and is consistent with its base rate."""
    tables = Tables.in_folder(spark, data_dir)
    lead_totals = gravity.summarize_lead_populations(
        clean_lead_views(tables.journey_pages, site)
    )
    site_totals = gravity.site_population(get_site_views(tables.web_events, site))
    chains = _build_all_chains(tables, site)
    return gravity.chain_checks(
        chains, compute_page_gravity(chains), lead_totals.unionByName(site_totals), site
    )


def channel_gravity(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Compute page gravity per self-reported channel, to show whether channels differ in more than volume."""
    chains = gravity.fit_channel_chains(
        inputs.load_ordered_lead_views(Tables.in_folder(spark, data_dir), site)
    )
    return compute_page_gravity(chains, outlook=["gravity"]).select(
        "channel", "page", "visits", "base_rate", "gravity"
    )


def last_session_gravity(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Compute page gravity with each booking attributed to the visitor's last session before it."""
    chain = gravity.fit_last_session_chain(
        *inputs.load_lead_activity(Tables.in_folder(spark, data_dir), site), site
    )
    return compute_page_gravity(chain, outlook=["gravity"]).select(
        "page", "visits", "base_rate", "gravity"
    )


def lens_disagreement(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Compare the pages associated with visitors who book with the pages on which bookings occur."""
    return gravity.lens_disagreement(
        gravity.fit_lead_chains(
            inputs.load_ordered_lead_views(Tables.in_folder(spark, data_dir), site)
        )
    )


def page_removal_effect(
    spark: SparkSession, data_dir: str, site: SiteSettings = EXAMPLE_SITE
) -> DataFrame:
    """Compute each main page's removal effect: the share of form reach lost if its visitors dropped off there."""
    walk = build_site_walk(Tables.in_folder(spark, data_dir).web_events, site)
    return gravity.compute_site_removal_effects(gravity.fit_site_chain(walk, site))
