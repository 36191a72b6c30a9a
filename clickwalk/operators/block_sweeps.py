"""Block Jacobi iteration for the equations of absorbing Markov chains, with a guaranteed error bound.

The states of a system are partitioned into blocks of bounded size. Each *sweep* solves all blocks exactly and in
parallel, exchanging only boundary values, so a single-block system converges in one sweep. The highest-traffic
states share a block, which most walks never leave. Every few sweeps, reduced rank extrapolation (Sidi, "Vector
Extrapolation Methods with Applications", 2017) is applied to accelerate convergence.

Convergence is tested on residuals, because a small change between sweeps does not bound the error. If no residual
exceeds r, a state's error is at most r times its expected number of steps to absorption. The expected steps are
estimated alongside the solution. Each unknown, and each system, is excluded from further sweeps once its bound is met.
"""

from __future__ import annotations

import math
import operator
import sys
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwalk.errors import ConvergenceError
from clickwalk.functions.text import first_match
from clickwalk.operators.ranking import get_top_n_per_group
from clickwalk.sinks.scratch import materialize, release, scratch_scope

# The error of a value x is guaranteed to be at most TOLERANCE * (1 + |x|).
TOLERANCE = 1e-10

# When walks are too long to reach TOLERANCE, residuals up to this fraction of the largest value are treated as zero.
_ROUNDING_ERROR = 1e-14
# The expected steps only scale the error bound, so a loose residual threshold is sufficient.
_STEPS_RESIDUAL = 0.5
_SWEEPS_PER_CYCLE = 8
# Maximum number of Neumann series terms to try for a block before falling back to matrix factorisation.
_SERIES_TERMS = 1000
# Above this many expected steps a chain is considered non-absorbing: its matrix is singular up to rounding error.
_DIVERGENCE_THRESHOLD = 1e13

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Unknowns = Mapping[str, tuple[str, str]]


@dataclass(frozen=True)
class Equations:
    """``diagonal * x[state] = constant + sum(weight * x[neighbour])`` for every state of every ``system``.

    ``unknowns`` maps each constant column to its diagonal column in ``states`` and its weight column in ``links``.
    """

    states: DataFrame
    links: DataFrame
    system: list[str]
    unknowns: Unknowns


def _value_by_system(
    system_cols: list[str], values: Mapping[tuple, object], default: object = None
) -> Column:
    def is_system(key: tuple) -> Column:
        return reduce(
            operator.and_,
            (F.col(name) == part for name, part in zip(system_cols, key, strict=True)),
        )

    return first_match(
        ((is_system(key), F.lit(value)) for key, value in values.items()), default
    )


def is_in_systems(system_cols: list[str], system_keys: Iterable[tuple]) -> Column:
    """Return a predicate matching rows whose ``system_cols`` values are in a small set of ``system_keys``."""
    return _value_by_system(system_cols, dict.fromkeys(system_keys, True), False)


def _partition_into_blocks(
    equations: Equations, block_counts: Mapping[tuple, int], block_size: int
) -> Equations:
    """Assign a block to each state and to both link endpoints, splitting only the systems in ``block_counts``."""
    system_cols, (traffic_col, _) = equations.system, next(
        iter(equations.unknowns.values())
    )
    if not block_counts:
        block_ids = {"block": F.lit(0), "neighbour_block": F.lit(0)}
        return replace(
            equations,
            states=equations.states.withColumns(block_ids),
            links=equations.links.withColumns(block_ids),
        )
    top_states = get_top_n_per_group(
        equations.states, system_cols, [F.desc(traffic_col), F.col("state")], block_size
    )
    # Small enough to broadcast: at most one block of states per system.
    core_states = materialize(top_states.select(*system_cols, "state", "place"))

    def assign_block(df: DataFrame, state_col: str, block_col: str) -> DataFrame:
        hashed_block = 1 + F.pmod(
            F.hash(state_col), _value_by_system(system_cols, block_counts) - 1
        )
        joined = df.join(
            F.broadcast(core_states.withColumnRenamed("state", state_col)),
            [*system_cols, state_col],
            "left",
        )
        return joined.withColumn(
            block_col, F.when(F.col("place").isNull(), hashed_block).otherwise(0)
        ).drop("place")

    links = assign_block(
        assign_block(equations.links, "state", "block"), "neighbour", "neighbour_block"
    )
    return replace(
        equations,
        states=assign_block(equations.states, "state", "block"),
        links=materialize(links),
    )


def _solve_block(
    state: np.ndarray, neighbour: np.ndarray, share: np.ndarray, constants: np.ndarray
) -> np.ndarray:
    """Solve ``x = constants + sum(share * x[neighbour])`` for each row of constants; return inf if unsolvable."""
    size = constants.shape[1]
    scale = abs(constants).max(axis=1, keepdims=True)
    solutions, terms = constants.copy(), constants
    for _ in range(_SERIES_TERMS):
        terms = np.array(
            [np.bincount(state, share * term[neighbour], size) for term in terms]
        )
        solutions += terms
        if not (abs(terms) > np.finfo(float).eps * scale).any():
            return solutions
    matrix = np.eye(size)
    np.subtract.at(matrix, (state, neighbour), share)
    try:
        solutions = np.linalg.solve(matrix, constants.T).T
    except np.linalg.LinAlgError:
        return np.full_like(constants, math.inf)
    return np.where(abs(solutions) > _DIVERGENCE_THRESHOLD * scale, math.inf, solutions)


def _sweep_block(
    states: pa.Table, links: pa.Table, unknowns: Unknowns, is_cycle_start: bool
) -> pa.Table:
    """For each unknown u, replace the cross-block contribution in ``change_u`` with the update that solves the block.

    ``missed_u`` and ``left_u`` are set to the residuals before and after the update, both divided by the diagonal.
    """
    state_ids, results = states["state"].combine_chunks(), {}
    state, neighbour = (
        pc.index_in(links[endpoint], state_ids).to_numpy()
        for endpoint in ("state", "neighbour")
    )
    for matrix_cols in set(unknowns.values()):
        group = [name for name in unknowns if unknowns[name] == matrix_cols]
        diagonal = states[matrix_cols[0]].to_numpy()
        diagonal = np.where(diagonal > 0, diagonal, math.nan)
        share = links[matrix_cols[1]].to_numpy() / diagonal[state]
        boundary_sums, prev_residuals, constants, estimates = (
            np.array([states[prefix + name].to_numpy() for name in group])
            for prefix in ("change_", "left_", "constant_", "")
        )

        def compute_residual_delta(
            values: np.ndarray, share: np.ndarray = share
        ) -> np.ndarray:
            return np.array(
                [
                    np.bincount(state, share * row[neighbour], len(state_ids)) - row
                    for row in values
                ]
            )

        with np.errstate(invalid="ignore"):
            residuals = boundary_sums / diagonal + (
                constants / diagonal + compute_residual_delta(estimates)
                if is_cycle_start
                else prev_residuals
            )
            changes = _solve_block(state, neighbour, share, residuals)
            outputs = {
                "missed_": residuals,
                "change_": changes,
                "left_": residuals + compute_residual_delta(changes),
            }
        results |= {
            prefix + name: values[i]
            for prefix, values in outputs.items()
            for i, name in enumerate(group)
        }
    return pa.table(
        {name: results.get(name, states[name]) for name in states.column_names}
    )


def _sweep(
    states: DataFrame,
    inner: DataFrame,
    borders: DataFrame | None,
    todo: Equations,
    number: int,
) -> DataFrame:
    """Update the estimate of each unconverged unknown u and append the change to the cycle's ``changes_u``.

    The first sweep of a cycle recomputes residuals from the equations so that rounding errors do not accumulate.
    Later sweeps propagate only the previous change, which preserves its full precision however small it is.
    """
    system_cols = todo.system
    unknowns = dict(todo.unknowns)
    is_cycle_start = number % _SWEEPS_PER_CYCLE == 0
    columns = states.columns
    change_cols = [f"change_{name}" for name in unknowns]
    if borders is not None:
        value_exprs = (
            F.col(name if is_cycle_start else f"change_{name}").alias(name)
            for name in unknowns
        )
        sum_exprs = (
            F.sum(F.col(weight) * F.col(name)).alias(f"change_{name}")
            for name, (_, weight) in unknowns.items()
        )
        neighbour_values = states.select(
            *system_cols, F.col("state").alias("neighbour"), *value_exprs
        )
        # Nothing relies on this join's output partitioning, so AQE can split partitions skewed by high-degree states.
        boundary_sums = (
            borders.join(neighbour_values, [*system_cols, "neighbour"])
            .groupBy(*system_cols, "state")
            .agg(*sum_exprs)
        )
        states = (
            states.drop(*change_cols)
            .join(boundary_sums, [*system_cols, "state"], "left")
            .fillna(0.0, change_cols)
        )

    schema = states.schema.toNullable()
    solved = (
        states.groupBy(*system_cols, "block")
        .cogroup(inner.toDF(*inner.columns).groupBy(*system_cols, "block"))
        .applyInArrow(
            lambda block, links: _sweep_block(block, links, unknowns, is_cycle_start),
            schema,
        )
    )
    updates = {}
    for name, change in zip(unknowns, map(F.col, change_cols), strict=True):
        updates[name] = F.col(name) + change
        updates[f"changes_{name}"] = (
            F.array(change)
            if is_cycle_start
            else F.array_append(f"changes_{name}", change)
        )
    return solved.withColumns(updates).select(*columns)


def _extrapolate(states: DataFrame, todo: Equations) -> DataFrame:
    """Add to each estimate the linear combination of the cycle's changes that minimises the least-squares residual."""
    system_cols = todo.system
    last = _SWEEPS_PER_CYCLE - 1
    changes = F.col("changes")
    histories = (
        F.struct(
            F.lit(name).alias("name"),
            F.col(diagonal).alias("traffic"),
            F.col(f"changes_{name}").alias("changes"),
        )
        for name, (diagonal, _) in todo.unknowns.items()
    )
    terms = [changes[sweep] - changes[sweep + 1] for sweep in range(last)] + [
        changes[last]
    ]
    products = (
        F.sum(F.col("traffic") * left * right) for left in terms[:-1] for right in terms
    )
    sums = (
        states.select(*system_cols, F.inline(F.array(*histories)))
        .groupBy(*system_cols, "name")
        .agg(F.array(*products))
    )

    coeffs_by_unknown: dict[str, dict] = {name: {} for name in todo.unknowns}
    for *key, name, inner_products in sums.collect():
        gram, target = np.hsplit(np.reshape(inner_products, (last, -1)), [last])
        norms = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1))
        coeffs = (
            np.linalg.lstsq(
                gram / norms / norms[:, None], target.ravel() / norms, rcond=1e-13
            )[0]
            / norms
        )
        coeffs_by_unknown[name][tuple(key)] = [0.0, *coeffs.tolist()]

    def extrapolate_column(name: str) -> Column:
        corrections = F.zip_with(
            _value_by_system(system_cols, coeffs_by_unknown[name]),
            f"changes_{name}",
            lambda share, change: share * change,
        )
        return F.aggregate(corrections, F.col(name), lambda acc, x: acc + x)

    return states.withColumns(
        {name: extrapolate_column(name) for name in todo.unknowns}
    )


def _find_unconverged(
    states: DataFrame, todo: Equations, is_multi_block: Column
) -> list[tuple[tuple, str]]:
    """Return the (system key, unknown) pairs whose residual does not yet satisfy the error bound."""

    def build_convergence_stats(name: str, diagonal: str) -> Column:
        residual = F.abs(f"left_{name}") + F.when(
            is_multi_block, F.abs(f"missed_{name}")
        ).otherwise(0)
        error_factor = (
            F.col(f"steps_{diagonal}") / (1 + F.abs(name)) / (1 - _STEPS_RESIDUAL)
        )
        return F.array(F.max(residual), F.max(error_factor), F.max(F.abs(name))).alias(
            name
        )

    unconverged = []
    stat_exprs = (
        build_convergence_stats(name, diagonal)
        for name, (diagonal, _) in todo.unknowns.items()
    )
    for row in states.groupBy(F.struct(*todo.system)).agg(*stat_exprs).collect():
        if not np.isfinite(row[1:]).all():
            raise ConvergenceError("a chain has states from which no walk ever ends")
        for name, (diagonal, _) in todo.unknowns.items():
            (residual, error_factor, max_abs), steps_col = (
                row[name],
                f"steps_{diagonal}",
            )
            steps_converged = (
                steps_col not in todo.unknowns or row[steps_col][0] <= _STEPS_RESIDUAL
            )
            is_close = (
                name == steps_col
                or residual * error_factor <= TOLERANCE
                or residual <= _ROUNDING_ERROR * max_abs
            )
            if not (steps_converged and is_close):
                unconverged.append((tuple(row[0]), name))
    return unconverged


def sweep_until_converged(
    equations: Equations,
    sizes: Mapping[tuple, int],
    block_size: int,
    max_sweeps: int,
    abort_on_stall: bool,
) -> DataFrame | None:
    """Return the materialized states with constants replaced by solutions. ``sizes`` is the state count per system.

    If ``abort_on_stall`` is set, return None when the expected steps have not roughly converged after two cycles.

    Raises:
        ConvergenceError: if a system has no solution or does not converge within ``max_sweeps``.
    """
    system_cols = equations.system
    block_counts = {
        key: -(-n // block_size) for key, n in sizes.items() if n > block_size
    }
    step_unknowns = {
        f"steps_{matrix_cols[0]}": matrix_cols
        for matrix_cols in equations.unknowns.values()
    }
    constants = {name: name for name in equations.unknowns} | {
        name: diagonal for name, (diagonal, _) in step_unknowns.items()
    }
    init_cols = {
        f"constant_{name}": F.col(constant) for name, constant in constants.items()
    }
    init_cols |= {
        prefix + name: F.lit(0.0)
        for name in constants
        for prefix in ("", "change_", "missed_", "left_")
    }
    init_cols |= {
        f"changes_{name}": F.array().cast("array<double>") for name in constants
    }
    is_intra_block = F.col("block") == F.col("neighbour_block")
    is_active = F.lit(True)

    with scratch_scope() as keep:
        pending = replace(
            _partition_into_blocks(equations, block_counts, block_size),
            unknowns={**equations.unknowns, **step_unknowns},
        )
        states, intra_block_links, cross_block_links = (
            pending.states.withColumns(init_cols),
            pending.links.where(is_intra_block),
            None,
        )
        for iteration in range(max_sweeps):
            prev_states, active_states = states, states.where(is_active)
            if iteration and iteration % _SWEEPS_PER_CYCLE == 0:
                active_states = _extrapolate(active_states, pending)
            updated_states = _sweep(
                active_states,
                intra_block_links.where(is_active),
                cross_block_links,
                pending,
                iteration,
            )
            states = materialize(updated_states.union(states.where(~is_active)))
            if iteration:
                release(prev_states)
            unconverged = _find_unconverged(
                states.where(is_active),
                pending,
                is_in_systems(system_cols, block_counts),
            )
            if not unconverged:
                return keep(states)
            if (
                abort_on_stall
                and iteration == 2 * _SWEEPS_PER_CYCLE
                and any(name in step_unknowns for _, name in unconverged)
            ):
                return None
            pending = replace(
                pending,
                unknowns={name: pending.unknowns[name] for _, name in unconverged},
            )
            is_active, cross_block_links = is_in_systems(
                system_cols, sorted({key for key, _ in unconverged})
            ), pending.links.where(~is_intra_block)
    raise ConvergenceError(f"the chains have not converged after {max_sweeps} sweeps")
