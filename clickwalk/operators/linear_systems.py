"""Batch solver for the sparse linear systems of absorbing Markov chains of any size.

A state's traffic either follows a link or is absorbed (its *leak*), which gives the equation

    (leak + sum(weight)) * x[state] = constant + sum(weight * x[neighbour])

Every system is solved in three stages:

1. While a system has more states than fit in one task, low-degree states are eliminated exactly (a Schur
   complement). This removes a site's long tail and shortens the cycles created by bots, for which an iterative
   solver would need about one iteration per page view of the bot.
2. The reduced system is solved by :mod:`clickwalk.operators.block_sweeps` until its residuals meet the error bound.
   If that stalls, a cycle has too many branches for the first stage, which is then rerun with higher limits.
3. The eliminated states are recovered by back substitution in reverse order, which does not amplify the error.

Elimination uses leaks instead of diagonals and is therefore subtraction-free (Grassmann, Taksar and Heyman, 1985).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwalk.operators.block_sweeps import (
    Equations,
    is_in_systems,
    sweep_until_converged,
)
from clickwalk.operators.skew import skew_safe_join
from clickwalk.sinks.scratch import materialize, release, scratch_scope

BLOCK_STATES_CONF = "spark.clickwalk.blockStates"

# Limits for eliminating a state: (maximum degree, maximum number of new links per removed link).
_CHEAP, _COSTLY = (64, 4), (256, 64)
_MAX_LEVELS = 64
# Stop eliminating once a level removes less than this fraction of the block size.
_MIN_PROGRESS = 0.005


@dataclass(frozen=True)
class LinearSystems:
    """Systems of equations keyed by the ``system`` columns, which must be low-cardinality and non-null.

    Attributes:
        states: One row per system and ``state``, with its leaks and constants as doubles. Other columns pass through.
        links: Rows of ``state``, ``neighbour`` and ``weight`` within a system, without self-loops. The weights of
            duplicate links are summed.
        unknowns: Maps each constant column, which will be replaced by its solution, to its leak column. All leaks
            share the same ``links`` table.
    """

    states: DataFrame
    links: DataFrame
    system: list[str]
    unknowns: Mapping[str, str]

    @property
    def key(self) -> list[str]:
        """The key columns that identify a term."""
        return [*self.system, "state", "neighbour"]

    @property
    def weights(self) -> dict[str, str]:
        """The weight column for each leak. Each needs its own because the weights diverge during elimination."""
        return {leak: f"weight_{leak}" for leak in self.unknowns.values()}

    @property
    def amounts(self) -> dict[str, str]:
        """A mapping from each weight, leak and constant column to its leak column."""
        leak_by_weight = {weight: leak for leak, weight in self.weights.items()}
        return {
            **leak_by_weight,
            **{leak: leak for leak in self.weights},
            **self.unknowns,
        }

    @property
    def others(self) -> list[str]:
        """The pass-through columns."""
        return [
            name
            for name in self.states.columns
            if name not in (*self.system, "state", *self.amounts)
        ]

    def terms(self) -> DataFrame:
        """Union states and links into one table, in which state rows have a null ``neighbour``."""
        weights = (F.col("weight").alias(name) for name in self.weights.values())
        links = self.links.select(*self.system, "state", "neighbour", *weights)
        return self.states.unionByName(links, allowMissingColumns=True)

    def totals(self) -> list[Column]:
        """Return aggregate expressions that sum terms and retain the pass-through columns."""
        return [
            *(F.sum(name).alias(name) for name in self.amounts),
            *(F.max(name).alias(name) for name in self.others),
        ]


def _choose_pivots(
    terms: DataFrame, systems: LinearSystems, level: int, max_degree: int, max_fill: int
) -> DataFrame:
    """Select an independent set of low-degree states, with their terms (``own``) and incoming links (``arriving``).

    Among adjacent candidates, the one with less fill-in takes priority. The links of high-degree states are only
    counted, never collected.
    """
    system_cols = systems.system
    key_cols = [*systems.system, "pivot"]
    pivot = F.col("pivot")
    endpoints = F.explode(F.array_compact(F.array("state", "neighbour"))).alias("pivot")
    incident_terms = terms.select(
        *system_cols,
        endpoints,
        F.struct(*terms.drop(*system_cols).columns).alias("term"),
    )
    is_own = F.col("term.state") == pivot
    in_degree = F.col("inward")
    out_degree = F.col("outward")
    diagonals = {
        f"diagonal_{leak}": F.sum(
            F.when(is_own, F.coalesce(f"term.{leak}", f"term.{weight}"))
        )
        for leak, weight in systems.weights.items()
    }
    degrees = {"inward": F.count_if(~is_own), "outward": F.count_if(is_own) - 1}
    candidates = (
        incident_terms.groupBy(*key_cols)
        .agg(*(expr.alias(name) for name, expr in (degrees | diagonals).items()))
        .where(
            (in_degree + out_degree <= max_degree)
            & (in_degree * out_degree <= max_fill * (in_degree + out_degree))
        )
        .where(F.array_min(F.array(*diagonals)) > 0)
        .select(
            *key_cols,
            *diagonals,
            (in_degree * out_degree - in_degree - out_degree).alias("fill"),
        )
    )
    own_terms, incoming_links = (
        F.collect_list(F.when(condition, F.col("term")))
        for condition in (is_own, ~is_own)
    )
    with scratch_scope() as keep:
        adjacency = materialize(
            skew_safe_join(incident_terms, candidates, key_cols, "inner")
            .groupBy(*candidates.columns)
            .agg(own_terms.alias("own"), incoming_links.alias("arriving"))
            .withColumn(
                "turn",
                F.struct("fill", F.xxhash64(pivot, F.lit(level)).alias("luck"), pivot),
            )
        )
        neighbours = F.explode(
            F.array_compact(F.concat("own.neighbour", "arriving.state"))
        ).alias("pivot")
        neighbour_priorities = (
            adjacency.select(*system_cols, neighbours, "turn")
            .groupBy(*key_cols)
            .agg(F.min("turn").alias("rival"))
        )
        pivots = adjacency.join(neighbour_priorities, key_cols, "left").where(
            F.col("rival").isNull() | (F.col("turn") < F.col("rival"))
        )
        return keep(
            materialize(pivots.select(*key_cols, *diagonals, "own", "arriving"))
        )


def _eliminate_pivots(
    terms: DataFrame, pivots: DataFrame, systems: LinearSystems
) -> DataFrame:
    """Eliminate the pivots by replacing each link to a pivot with that pivot's terms, scaled by weight / diagonal."""
    system_cols = systems.system
    key_cols = systems.key
    scaled_amounts = (
        (
            F.col("term")[name]
            * F.col("link")[systems.weights[leak]]
            / F.col(f"diagonal_{leak}")
        ).alias(name)
        for name, leak in systems.amounts.items()
    )
    substituted_terms = (
        pivots.withColumn("link", F.explode("arriving"))
        .withColumn("term", F.explode("own"))
        .select(*system_cols, "link.state", "term.neighbour", *scaled_amounts)
        # Drop self-loops, which appear on both sides of the equation and cancel out.
        .where(~F.col("state").eqNullSafe(F.col("neighbour")))
    )
    tombstones = pivots.select(
        *system_cols, F.inline(F.concat("own", "arriving"))
    ).select(*key_cols, F.lit(True).alias("gone"))
    changes = substituted_terms.unionByName(tombstones, allowMissingColumns=True)
    return (
        terms.unionByName(changes, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(*systems.totals(), F.max("gone").alias("gone"))
        .where(F.col("gone").isNull())
        .drop("gone")
    )


def _back_substitute(
    pivots: DataFrame, solved: DataFrame, systems: LinearSystems
) -> DataFrame:
    """Solve for the pivots using the solutions of the states that remained after their elimination."""
    system_cols = systems.system
    unknowns = systems.unknowns
    terms = pivots.drop("arriving").select("*", F.inline("own")).drop("own")
    # Avoid skew on null join keys by substituting the state itself, which also has no match in the join.
    terms = terms.withColumn("neighbour", F.coalesce("neighbour", "state"))
    neighbour_values = solved.select(
        *system_cols,
        F.col("state").alias("neighbour"),
        F.struct(*unknowns).alias("known"),
    )

    def solve_for(name: str, leak: str) -> Column:
        contribution = F.coalesce(
            name, F.col(systems.weights[leak]) * F.col("known")[name]
        )
        return F.sum(contribution / F.col(f"diagonal_{leak}")).alias(name)

    return (
        skew_safe_join(terms, neighbour_values, [*system_cols, "neighbour"])
        .groupBy(*system_cols, "state")
        .agg(
            *(solve_for(*unknown) for unknown in unknowns.items()),
            *(F.max(name).alias(name) for name in systems.others),
        )
    )


def _build_equations(terms: DataFrame, systems: LinearSystems) -> Equations:
    system_cols = systems.system
    weights = systems.weights
    diagonals = {
        leak: F.col(leak) + F.coalesce(weight, F.lit(0.0))
        for leak, weight in weights.items()
    }
    return Equations(
        terms.groupBy(*system_cols, "state")
        .agg(*systems.totals())
        .withColumns(diagonals)
        .drop(*weights.values()),
        terms.where(F.col("neighbour").isNotNull()).select(
            *system_cols, "state", "neighbour", *weights.values()
        ),
        system_cols,
        {name: (leak, weights[leak]) for name, leak in systems.unknowns.items()},
    )


def _sizes(df: DataFrame, system_cols: list[str]) -> Counter[tuple]:
    return Counter(
        {
            tuple(key): count
            for *key, count in df.groupBy(*system_cols).count().collect()
        }
    )


def solve(systems: LinearSystems, max_sweeps: int = 400) -> DataFrame:
    """Solve all systems and return ``states`` with the leaks dropped and the constants replaced by solutions.

    Every elimination level and sweep is materialized, so at most one is recomputed after an executor loss. The
    ``BLOCK_STATES_CONF`` setting (default 4096) controls how many states a task solves together.

    Raises:
        ConvergenceError: if a system has no solution or does not converge within ``max_sweeps``.
    """
    system_cols = systems.system
    block_size = int(systems.states.sparkSession.conf.get(BLOCK_STATES_CONF, "4096"))
    terms, sizes, pivot_levels = (
        systems.terms(),
        _sizes(systems.states, system_cols),
        [],
    )
    with scratch_scope() as keep:
        for limits in (_CHEAP, _COSTLY):
            for _ in range(_MAX_LEVELS):
                oversized = [key for key, size in sizes.items() if size > block_size]
                if not oversized:
                    break
                prev_terms = (
                    terms
                    if pivot_levels
                    else materialize(terms.groupBy(*systems.key).agg(*systems.totals()))
                )
                pivot_levels.append(
                    _choose_pivots(
                        prev_terms.where(is_in_systems(system_cols, oversized)),
                        systems,
                        len(pivot_levels),
                        *limits,
                    )
                )
                terms = materialize(
                    _eliminate_pivots(prev_terms, pivot_levels[-1], systems)
                )
                release(prev_terms)
                sizes -= (pivot_counts := _sizes(pivot_levels[-1], system_cols))
                if pivot_counts.total() < _MIN_PROGRESS * block_size:
                    break
            reduced_solution = sweep_until_converged(
                _build_equations(terms, systems),
                sizes,
                block_size,
                max_sweeps,
                limits is _CHEAP,
            )
            if reduced_solution is not None:
                break

        solved = keep(reduced_solution).select(
            *system_cols, "state", *systems.others, *systems.unknowns
        )
        for pivots in reversed(pivot_levels):
            solved = solved.unionByName(
                keep(materialize(_back_substitute(pivots, solved, systems)))
            )
        return solved
