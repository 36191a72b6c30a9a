"""Markov chains fitted to site traffic and lead sessions; see :mod:`clickwalk.operators.markov`.

The absorbing state that follows a session's last page is a modelling choice, identified by the ``lens`` column:

* 'fate': the visitor's eventual outcome. Measures whether a page's visitors eventually book.
* 'event': the session's own outcome. Measures whether a walk from the page ends in a booking.
* 'reach': whether the session ended on the form. This is the only option for anonymous traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwalk.functions.pages import SITE
from clickwalk.functions.text import first_match
from clickwalk.operators import graph, markov
from clickwalk.operators.funnel import BOOKED
from clickwalk.operators.graph import BOOKED_END, LOST_END
from clickwalk.operators.markov import MarkovChains
from clickwalk.operators.pageviews import SESSION_KEY
from clickwalk.operators.reshape import explode_records
from clickwalk.operators.skew import skew_safe_join, materialize_for_skew_check
from clickwalk.parallel import run_concurrently
from clickwalk.reports.lead_sessions import (
    APP_OUTCOME,
    LEAD_SESSION_KEY,
    count_lead_hops,
    build_lead_walk,
    scope,
)
from clickwalk.reports.traffic import build_site_hops
from clickwalk.settings import SiteSettings

MODEL_KEY = ["scope", "lens"]
FATE, EVENT = "fate", "event"
APP_END, EXIT_END = "__APP__", "__EXIT__"


def _site_model_columns() -> dict[str, Column]:
    return {"scope": F.lit("site"), "lens": F.lit("reach")}


def _event_end_state() -> Column:
    ending = F.col("ending")
    return first_match(
        [(ending == BOOKED, BOOKED_END), (ending == APP_OUTCOME, APP_END)], EXIT_END
    )


def _fit_reach_chain(hops: DataFrame) -> MarkovChains:
    return MarkovChains.fit(
        hops.withColumns({**_site_model_columns(), "end_state": graph.fate()}),
        MODEL_KEY,
    )


def fit_lead_chains(walk: DataFrame) -> MarkovChains:
    """Fit four chains to a lead walk: both scopes under the 'fate' and 'event' lenses."""
    end_states = {FATE: graph.fate(), EVENT: _event_end_state()}
    lenses = explode_records(
        *(
            (F.lit(True), {"lens": lens, "end_state": state})
            for lens, state in end_states.items()
        )
    )
    return MarkovChains.fit(
        count_lead_hops(walk).withColumn("scope", scope()).select("*", lenses),
        MODEL_KEY,
    )


def fit_site_chain(walk: DataFrame, site: SiteSettings) -> MarkovChains:
    """Fit a chain whose states are the nodes of the all-traffic graph."""
    hops, _ = build_site_hops(walk, site)
    return _fit_reach_chain(hops)


def fit_path_level_site_chain(walk: DataFrame) -> MarkovChains:
    """Fit an all-traffic chain with one state per path."""
    return _fit_reach_chain(graph.count_hops(walk))


def fit_all_chains(
    lead_walk: DataFrame, site_walk: DataFrame, site: SiteSettings
) -> MarkovChains:
    """Fit the four lead chains and the site chain, and union them so they can be solved together."""
    lead_chains, site_chain = run_concurrently(
        site_walk.sparkSession,
        lambda: fit_lead_chains(lead_walk),
        lambda: fit_site_chain(site_walk, site),
    )
    return MarkovChains(
        MODEL_KEY, lead_chains.transitions.unionByName(site_chain.transitions)
    )


def fit_channel_chains(walk: DataFrame) -> MarkovChains:
    """Fit one 'event' chain per self-reported ``channel``, using lead sessions that include a site view."""
    hops = graph.count_hops(walk.where(F.col("touches_site")), ["channel", "ending"])
    return MarkovChains.fit(
        hops.withColumn("end_state", _event_end_state()), ["channel"]
    )


def fit_last_session_chain(
    views: DataFrame, outcomes: DataFrame, site: SiteSettings
) -> MarkovChains:
    """Fit a lead chain that attributes each booking only to the last session before it.

    This is a compromise between the 'fate' lens, which credits all of a booked visitor's sessions, and the 'event' lens.
    """
    session_starts = views.groupBy(*LEAD_SESSION_KEY).agg(
        F.min("ts").alias("started_at")
    )
    credited_sessions = (
        skew_safe_join(
            materialize_for_skew_check(session_starts),
            outcomes.where(F.col("outcome") == BOOKED),
            ["email"],
            "inner",
        )
        .where(F.col("started_at") <= F.col("submitted_at"))
        .groupBy("email")
        .agg(
            F.max(F.struct("started_at", "session_key"))["session_key"].alias(
                "credited_session"
            )
        )
    )
    walk = build_lead_walk(
        views, outcomes.join(credited_sessions, "email", "left"), site
    )
    hops = graph.count_hops(
        walk.withColumn(
            "booked", F.col("session_key").eqNullSafe(F.col("credited_session"))
        )
    )
    end_state = F.when(F.col("booked"), BOOKED_END).otherwise(EXIT_END)
    return MarkovChains.fit(
        hops.withColumns({"lens": F.lit("last session"), "end_state": end_state}),
        ["lens"],
    )


def lens_transitions(chains: MarkovChains) -> DataFrame:
    """Compute smoothed transition probabilities for the chains from :func:`fit_lead_chains`."""
    return markov.compute_transition_probabilities(
        chains, F.when(F.col("lens") == EVENT, EXIT_END).otherwise(LOST_END)
    )


def gravity_ranking(gravity: DataFrame, site: SiteSettings) -> DataFrame:
    """Rank each model's frequently visited pages by gravity, excluding the form, which would always rank first."""
    return markov.rank_by_gravity(
        gravity.where(F.col("page") != site.form_path), MODEL_KEY
    ).select(
        *MODEL_KEY,
        "page",
        "visits",
        "gravity",
        "base_rate",
        "multiple",
        "points_over_base",
        "place",
    )


def lens_disagreement(chains: MarkovChains) -> DataFrame:
    """Compare each frequently visited page's gravity and rank under both lenses of :func:`fit_lead_chains`.

    A large positive ``places_apart`` indicates a page that influences who eventually books, typically in the
    product. A negative value indicates a page where the booking itself is made.
    """
    ranked = markov.rank_by_gravity(
        markov.compute_page_gravity(chains, outlook=["gravity"]), MODEL_KEY
    )
    pivot_columns = (
        F.max(F.when(F.col("lens") == lens, F.col(metric))).alias(f"{lens}_{metric}")
        for metric in ("gravity", "place")
        for lens in (FATE, EVENT)
    )
    pivoted = ranked.groupBy("scope", "page", "visits").agg(*pivot_columns)
    return pivoted.withColumn(
        "places_apart", F.col("event_place") - F.col("fate_place")
    )


def compute_site_removal_effects(chain: MarkovChains) -> DataFrame:
    """Compute the removal effect of each node from :func:`fit_site_chain`. The site settings bound the node count."""
    nodes = sorted(
        row.path for row in chain.transitions.select("path").distinct().collect()
    )
    return markov.compute_removal_effects(chain, nodes).drop(*MODEL_KEY)


def _summarize_population(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy(*MODEL_KEY).agg(
        F.count("*").alias("sessions"),
        F.to_date(F.min("started_at")).alias("first_day"),
        F.to_date(F.max("started_at")).alias("last_day"),
    )


def summarize_lead_populations(views: DataFrame) -> DataFrame:
    """Recompute from the views the session count and date range of each non-empty :func:`fit_lead_chains` chain."""
    sessions = views.groupBy(*LEAD_SESSION_KEY).agg(
        F.bool_or(F.col("prop") == SITE).alias("touches_site"),
        F.min("ts").alias("started_at"),
    )
    return _summarize_population(
        sessions.withColumn("scope", scope()).withColumn(
            "lens", F.explode(F.lit([FATE, EVENT]))
        )
    )


def site_population(views: DataFrame) -> DataFrame:
    """Compute the same summary as :func:`summarize_lead_populations` for the chain from :func:`fit_site_chain`."""
    return _summarize_population(
        views.groupBy(*SESSION_KEY)
        .agg(F.min("ts").alias("started_at"))
        .withColumns(_site_model_columns())
    )


def chain_checks(
    chains: MarkovChains, gravity: DataFrame, populations: DataFrame, site: SiteSettings
) -> DataFrame:
    """Validate chains and their solution against ``populations``. Only 'fate' allows bookings from non-form pages."""
    sessions = populations.select(*MODEL_KEY, "sessions")
    return markov.validate_chains(
        chains, gravity, sessions, site.form_path, books_anywhere=F.col("lens") == FATE
    )
