"""Absorbing Markov chains over page transitions.

Pages are the transient states, and session outcomes are the absorbing states. A page's *gravity* is
its absorption probability: the probability that a session on that page eventually ends in ``__BOOKED__``.

To reduce noise on low-traffic pages, additive smoothing gives each page ``kappa`` pseudo-count transitions
to the absorbing states, split by the base rate p, the share of sessions that end booked. With n(i, j) the
observed transitions and v(i) the views of page i:

    Q(i, j) = n(i, j) / (v(i) + kappa)         b(i) = (n(i, booked) + kappa * p) / (v(i) + kappa)
    gravity = b + Q gravity        pageviews_left = 1 + Q pageviews_left
    seconds_left = mean dwell + Q seconds_left
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from clickwalk.errors import ConservationError
from clickwalk.operators.graph import BOOKED_END, count_views_where
from clickwalk.operators.linear_systems import LinearSystems, solve
from clickwalk.operators.ranking import with_row_number
from clickwalk.operators.reshape import OVERALL, explode_with_overall
from clickwalk.operators.skew import skew_safe_join, materialize_for_skew_check
from clickwalk.sinks.scratch import materialize

DEFAULT_KAPPA = 2
# From no smoothing to heavy smoothing.
KAPPAS = (0, DEFAULT_KAPPA, 10, 20)
MIN_RANKED_VISITS = 8
OUTLOOK_METRICS = ("gravity", "pageviews_left", "seconds_left")
# Maximum error that validation allows in a value x, relative to 1 + x.
CHECK_TOLERANCE = 1e-5


def _is_session_start() -> Column:
    return F.col("origin").isNotNull()


def _is_session_end() -> Column:
    return F.col("next_path").isNull()


def _is_booked_end() -> Column:
    return _is_session_end() & (F.col("end_state") == BOOKED_END)


@dataclass(frozen=True)
class MarkovChains:
    """Observed transitions of several chains, keyed by the ``model`` columns.

    ``transitions`` are hops (see :mod:`clickwalk.operators.graph`) with their session's ``end_state``.
    Model keys come from fixed sets, such as scopes, lenses or channels, so per-model tables are tiny.
    """

    model: Sequence[str]
    transitions: DataFrame

    @classmethod
    def fit(cls, hops: DataFrame, model_cols: Sequence[str]) -> MarkovChains:
        """Materialize the transition counts so that downstream steps do not rescan the page views."""
        columns = ("path", "next_path", "origin", "end_state", "n", "dwell_s")
        return cls(list(model_cols), materialize(hops.select(*model_cols, *columns)))

    def pages(self) -> DataFrame:
        """Aggregate counts per model and ``page``, and add the model's ``base_rate``."""
        base_rates = self.transitions.groupBy(*self.model).agg(
            F.try_divide(
                count_views_where(_is_booked_end()),
                count_views_where(_is_session_end()),
            ).alias("base_rate")
        )
        pages = self.transitions.groupBy(*self.model, F.col("path").alias("page")).agg(
            F.sum("n").alias("visits"),
            F.sum("dwell_s").alias("dwell_s"),
            count_views_where(_is_session_end()).alias("ends"),
            count_views_where(_is_booked_end()).alias("booked_ends"),
        )
        return pages.join(F.broadcast(base_rates), list(self.model))


def compute_transition_probabilities(
    chains: MarkovChains, failure_state: Column, kappa: float = DEFAULT_KAPPA
) -> DataFrame:
    """Compute each page's smoothed transition probabilities. Non-booking pseudo-counts go to ``failure_state``."""
    pages = materialize(
        chains.pages().select(
            *chains.model, F.col("page").alias("src"), "visits", "base_rate"
        )
    )
    observed = chains.transitions.select(
        *chains.model,
        F.col("path").alias("src"),
        F.coalesce("next_path", "end_state").alias("dst"),
        "n",
    )
    prior_edges = pages.select(
        *chains.model,
        "src",
        F.explode(F.array(F.lit(BOOKED_END), failure_state)).alias("dst"),
        F.lit(0).alias("n"),
    )
    counts = (
        observed.unionByName(prior_edges)
        .groupBy(*chains.model, "src", "dst")
        .agg(F.sum("n").alias("n"))
    )
    dst, base_rate = F.col("dst"), F.col("base_rate")
    prior = (
        F.when(dst == BOOKED_END, base_rate)
        .when(dst == failure_state, 1 - base_rate)
        .otherwise(0)
    )
    probability = (F.col("n") + kappa * prior) / (F.col("visits") + kappa)
    return skew_safe_join(
        materialize_for_skew_check(counts), pages, [*chains.model, "src"]
    ).select(
        *chains.model, "src", "dst", "n", probability.alias("probability"), "base_rate"
    )


def _build_constant_terms(kappa: Column | float) -> dict[str, Column]:
    """Build the constant terms of a page's equations, scaled by v(i) + kappa so that edge weights stay raw counts."""
    smoothed_views = (F.col("visits") + kappa).cast("double")
    return {
        "gravity": F.col("booked_ends") + kappa * F.col("base_rate"),
        "pageviews_left": smoothed_views,
        "seconds_left": F.col("dwell_s") / F.col("visits") * smoothed_views,
    }


def compute_page_gravity(
    chains: MarkovChains,
    kappas: Sequence[float] = (DEFAULT_KAPPA,),
    outlook: Sequence[str] = OUTLOOK_METRICS,
) -> DataFrame:
    """Compute ``visits``, ``base_rate`` and the requested ``OUTLOOK_METRICS`` per model, ``kappa`` and ``page``.

    Smoothing only changes the share of a page's traffic that is absorbed, so all kappas share one edge table.
    Self-loops (reloads) appear on both sides of their equation and cancel out.
    """
    columns, unknowns = {}, {}
    for kappa_idx, kappa in enumerate(kappas):
        columns[f"leak_{kappa_idx}"] = (F.col("ends") + kappa).cast("double")
        columns |= {
            f"{name}_{kappa_idx}": _build_constant_terms(kappa)[name]
            for name in outlook
        }
        unknowns |= {f"{name}_{kappa_idx}": f"leak_{kappa_idx}" for name in outlook}
    states = (
        chains.pages()
        .withColumns(columns)
        .select(*chains.model, "page", "visits", "base_rate", *columns)
    )
    edges = (
        chains.transitions.where(F.col("next_path") != F.col("path"))
        .withColumnsRenamed({"path": "state", "next_path": "neighbour"})
        .select(
            *chains.model,
            "state",
            "neighbour",
            F.col("n").cast("double").alias("weight"),
        )
    )
    solution = solve(
        LinearSystems(
            states.withColumnRenamed("page", "state"),
            edges,
            list(chains.model),
            unknowns,
        )
    )

    def build_metrics_struct(kappa_idx: int) -> Column:
        gravity, pageviews, seconds = (
            F.col(f"{name}_{kappa_idx}") for name in OUTLOOK_METRICS
        )
        # Clamp to the theoretical bounds, which floating-point error can violate.
        clamped = (
            F.least(F.greatest(gravity, F.lit(0)), F.lit(1)),
            F.greatest(pageviews, F.lit(1)),
            seconds,
        )
        metric_cols = (
            clamped[OUTLOOK_METRICS.index(name)].alias(name) for name in outlook
        )
        return F.struct(F.lit(kappas[kappa_idx]).alias("kappa"), *metric_cols)

    by_kappa = solution.select(
        "*", F.inline(F.array(*map(build_metrics_struct, range(len(kappas)))))
    )
    return by_kappa.select(
        *chains.model,
        "kappa",
        F.col("state").alias("page"),
        "visits",
        "base_rate",
        *outlook,
    )


def compute_error_bounds(chains: MarkovChains, solution: DataFrame) -> DataFrame:
    """Bound the error of any page's value x, relative to 1 + x, for each model and each of the ``OUTLOOK_METRICS``.

    The ``solution``, for a single kappa, is substituted into equations rebuilt from the transitions, so the bounds
    are independent of the solver. The residual can accumulate once per remaining page view.
    """
    keys = [*chains.model, "page"]
    kappa = F.col("kappa")
    next_page_metrics = solution.select(
        *chains.model, F.col("page").alias("next_path"), *OUTLOOK_METRICS
    )
    weighted_sums = (
        skew_safe_join(
            chains.transitions.where(~_is_session_end()),
            next_page_metrics,
            [*chains.model, "next_path"],
            "inner",
        )
        .groupBy(*chains.model, F.col("path").alias("page"))
        .agg(
            *(
                F.sum(F.col("n") * F.col(name)).alias(f"onward_{name}")
                for name in OUTLOOK_METRICS
            )
        )
    )

    def max_residual(name: str) -> Column:
        implied = (_build_constant_terms(kappa)[name] + F.col(f"onward_{name}")) / (
            F.col("visits") + kappa
        )
        return F.max(F.abs(implied - F.col(name)))

    def error_bound(name: str) -> Column:
        margin = 1 - max_residual("pageviews_left")
        scale = F.max(F.col("pageviews_left") / (1 + F.abs(name)))
        return (
            F.when(margin.between(0.5, 1), max_residual(name) * scale / margin)
            .otherwise(math.inf)
            .alias(name)
        )

    pages = (
        chains.pages()
        .join(solution.select(*keys, "kappa", *OUTLOOK_METRICS), keys, "left")
        .join(weighted_sums, keys, "left")
    )
    return (
        pages.fillna(0).groupBy(*chains.model).agg(*map(error_bound, OUTLOOK_METRICS))
    )


def entry_gravity(chains: MarkovChains, gravity: DataFrame) -> DataFrame:
    """Compute mean entry-page gravity and the observed booking rate per model and origin, including '(all)'."""
    entries = (
        chains.transitions.where(_is_session_start())
        .groupBy(*chains.model, F.col("path").alias("page"), "origin", "end_state")
        .agg(F.sum("n").alias("n"))
    )
    return (
        entries.join(gravity, [*chains.model, "page"])
        .withColumn("origin", explode_with_overall("origin"))
        .groupBy(*chains.model, "origin")
        .agg(
            F.sum("n").alias("sessions"),
            (F.sum(F.col("n") * F.col("gravity")) / F.sum("n")).alias("predicted"),
            (count_views_where(F.col("end_state") == BOOKED_END) / F.sum("n")).alias(
                "observed"
            ),
        )
    )


def rank_by_gravity(
    gravity: DataFrame, model_cols: Sequence[str], min_visits: int = MIN_RANKED_VISITS
) -> DataFrame:
    """Rank pages with at least ``min_visits`` per model and kappa as ``place``, and add lift over the base rate."""
    eligible = gravity.where(F.col("visits") >= min_visits)
    # Round so that floating-point noise between runs does not reorder pages with equal gravity.
    ranked = with_row_number(
        eligible, [*model_cols, "kappa"], F.round("gravity", 11), "page"
    )
    return ranked.withColumns(
        {
            "multiple": F.try_divide("gravity", "base_rate"),
            "points_over_base": 100 * (F.col("gravity") - F.col("base_rate")),
        }
    )


def kappa_sensitivity(gravity: DataFrame, model_cols: Sequence[str]) -> DataFrame:
    """Return each page's gravity and rank per kappa, with the rank change from the default as ``place_shift``."""
    default_rank = F.max(F.when(F.col("kappa") == DEFAULT_KAPPA, F.col("place")))
    rank_shift = F.col("place") - default_rank.over(
        Window.partitionBy(*model_cols, "page")
    )
    ranked = rank_by_gravity(gravity, model_cols)
    return ranked.select(
        *model_cols,
        "kappa",
        "page",
        "visits",
        "gravity",
        "place",
        rank_shift.alias("place_shift"),
    )


def validate_chains(
    chains: MarkovChains,
    gravity: DataFrame,
    session_counts: DataFrame,
    form_path: str,
    books_anywhere: Column,
) -> DataFrame:
    """Validate each chain, returning one row per model with its diagnostics and a ``passed`` flag.

    ``gravity`` is for a single kappa, and ``session_counts`` holds an independent session count per model.
    Every session must enter once and be absorbed once, and only models that match ``books_anywhere``
    may book on a page other than the form. Summing the gravity equations over all pages also gives an identity
    that a correct solution satisfies: start gravity = p + kappa * sum(p - gravity) / sessions. Finally, the
    bounds from :func:`compute_error_bounds` must be within tolerance for all three metrics.
    """
    flows = chains.transitions.groupBy(*chains.model, F.col("path").alias("page")).agg(
        count_views_where(_is_session_start()).alias("entries"),
        count_views_where(_is_session_end()).alias("absorbed"),
        count_views_where(_is_booked_end() & (F.col("path") != form_path)).alias(
            "booked_off_gate"
        ),
    )
    diagnostics = (
        flows.join(gravity, [*chains.model, "page"])
        .groupBy(*chains.model)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("entries", "absorbed", "booked_off_gate")
            ),
            F.max("base_rate").alias("base_rate"),
            F.try_divide(
                F.sum(F.col("entries") * F.col("gravity")), F.sum("entries")
            ).alias("start_gravity"),
            F.min("gravity").alias("min_gravity"),
            F.max("gravity").alias("max_gravity"),
            F.sum(F.col("kappa") * (F.col("base_rate") - F.col("gravity"))).alias(
                "shrinkage"
            ),
        )
    )
    expected_start_gravity = F.col("base_rate") + F.col("shrinkage") / F.col("sessions")
    passed = (
        (F.col("entries") == F.col("sessions"))
        & (F.col("absorbed") == F.col("sessions"))
        & (F.col("min_gravity") >= 0)
        & (F.col("max_gravity") <= 1)
        & (books_anywhere | (F.col("booked_off_gate") == 0))
        & (F.abs(F.col("start_gravity") - expected_start_gravity) <= CHECK_TOLERANCE)
        & (F.greatest(*OUTLOOK_METRICS) <= CHECK_TOLERANCE)
    )
    checks = session_counts.join(
        diagnostics.join(compute_error_bounds(chains, gravity), chains.model),
        chains.model,
        "left",
    )
    return checks.withColumn("passed", passed.eqNullSafe(True)).drop(
        "shrinkage", *OUTLOOK_METRICS
    )


def require_sound(checks: Sequence[Row]) -> None:
    """Raise ``ConservationError`` with the diagnostics of the first failed row from :func:`validate_chains`."""
    for check in checks:
        if not check.passed:
            raise ConservationError(f"a chain fails its checks: {check.asDict()}")


def compute_removal_effects(chains: MarkovChains, pages: Sequence[str]) -> DataFrame:
    """Compute, per model, the share of conversions lost if each of a few ``pages`` became a non-converting exit.

    Gravity measures how likely a page's visitors are to convert; the removal effect measures how much conversions
    depend on the page. Each page gets its own chain, unsmoothed so that the intact chain reproduces the base rate
    exactly.
    """
    is_removed = F.col("path") == F.col("removed")
    variants = chains.transitions.withColumn(
        "removed", F.explode(F.lit(list(pages)).cast("array<string>"))
    )
    pruned = variants.withColumns(
        {name: F.when(~is_removed, F.col(name)) for name in ("next_path", "end_state")}
    )
    model_cols = [*chains.model, "removed"]
    entry_rates = entry_gravity(
        MarkovChains(model_cols, variants),
        compute_page_gravity(MarkovChains(model_cols, pruned), [0], ["gravity"]),
    )
    return entry_rates.where(F.col("origin") == OVERALL).select(
        *chains.model,
        F.col("removed").alias("page"),
        F.col("observed").alias("base_rate"),
        F.col("predicted").alias("rate_without"),
        (1 - F.try_divide("predicted", "observed")).alias("removal_effect"),
    )
