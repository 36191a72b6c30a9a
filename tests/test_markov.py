"""Tests for the Markov model against hand-computed values and a dense NumPy solution."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwalk.errors import ConvergenceError
from clickwalk.operators import block_sweeps, markov
from clickwalk.operators.graph import BOOKED_END, LOST_END
from clickwalk.operators.linear_systems import BLOCK_STATES_CONF, LinearSystems, solve
from clickwalk.sources.literals import create_local_df
from tests.builders import rows
from tests.comparison import assert_same_rows

TRANSITION_SCHEMA = "model string, path string, next_path string, origin string, end_state string, n bigint, dwell_s bigint"
FORECAST_COLUMNS = ("page", "gravity", "pageviews_left", "seconds_left")
FOUR_SESSIONS = [("AG", True), ("A", False), ("AAG", False), ("G", True)]


def dwell(page):
    return 30 if page == "G" else 10


def fit_chains(spark, **models):
    transition_counts = Counter(
        (
            model,
            page,
            next_page,
            None if index else "direct",
            BOOKED_END if booked else LOST_END,
        )
        for model, sessions in models.items()
        for pages, booked in sessions
        for index, (page, next_page) in enumerate(
            zip(pages, [*pages[1:], None], strict=True)
        )
    )
    transition_rows = [
        (*transition, n, n * dwell(transition[1]))
        for transition, n in transition_counts.items()
    ]
    return markov.MarkovChains.fit(
        create_local_df(spark, transition_rows, TRANSITION_SCHEMA), ["model"]
    )


def solve_dense(sessions, kappa):
    pages = sorted({page for pages, _ in sessions for page in pages})
    page_index = {page: index for index, page in enumerate(pages)}
    transitions = np.zeros((len(pages), len(pages)))
    visits = np.zeros(len(pages))
    bookings = np.zeros(len(pages))
    for route, booked in sessions:
        states = [page_index[page] for page in route]
        np.add.at(visits, states, 1)
        np.add.at(transitions, (states[:-1], states[1:]), 1)
        bookings[states[-1]] += booked
    booking_probs = (bookings + kappa * bookings.sum() / len(sessions)) / (
        visits + kappa
    )
    rhs = np.column_stack(
        [booking_probs, np.ones(len(pages)), [dwell(page) for page in pages]]
    )
    solution = np.linalg.solve(
        np.eye(len(pages)) - transitions / (visits + kappa)[:, None], rhs
    )
    return [
        (page, *values) for page, values in zip(pages, solution.tolist(), strict=True)
    ]


def long_tail_sessions():
    """Return sessions over one hub and hundreds of low-traffic pages, plus a bot session looping over 40 other pages."""
    rng = Random(3)
    human_sessions = [
        (
            [
                rng.choice(["hub", f"p{rng.randrange(1200)}"])
                for _ in range(rng.randint(1, 6))
            ],
            index % 5 == 0,
        )
        for index in range(1500)
    ]
    return [
        *human_sessions,
        ([f"ring{index}" for index in range(40)] * 2000 + ["hub"], False),
    ]


def test_gravity_matches_hand_computed_values(spark):
    gravity_df = markov.compute_page_gravity(
        fit_chains(spark, only=FOUR_SESSIONS), kappas=[0, 2]
    )
    expected = [
        (0, "A", 4 / 9, 2.0, 100 / 3),
        (0, "G", 2 / 3, 1.0, 30.0),
        (2, "A", 0.44, 1.6, 24.0),
        (2, "G", 0.6, 1.0, 30.0),
    ]
    assert_same_rows(rows(gravity_df, "kappa", *FORECAST_COLUMNS), expected)


def test_smoothed_probabilities_match_hand_computed_values(spark):
    result_df = markov.compute_transition_probabilities(
        fit_chains(spark, only=FOUR_SESSIONS), F.lit(LOST_END)
    ).where("src = 'A'")
    expected = [
        ("A", 1, 1 / 6),
        ("G", 2, 2 / 6),
        (BOOKED_END, 0, 1 / 6),
        (LOST_END, 1, 2 / 6),
    ]
    assert_same_rows(rows(result_df, "dst", "n", "probability"), expected)


def test_removal_effects_match_hand_computed_values(spark):
    effects_df = markov.compute_removal_effects(
        fit_chains(spark, only=FOUR_SESSIONS), ["A", "G"]
    )
    assert_same_rows(
        rows(effects_df, "page", "rate_without", "removal_effect"),
        [("A", 1 / 6, 2 / 3), ("G", 0.0, 1.0)],
    )


def test_reloads_do_not_change_gravity(spark):
    sessions_with_reloads = [
        ("".join(page * 3 for page in pages), booked) for pages, booked in FOUR_SESSIONS
    ]
    gravity_df = markov.compute_page_gravity(
        fit_chains(spark, only=sessions_with_reloads)
    )
    assert_same_rows(rows(gravity_df, "page", "gravity"), [("A", 0.44), ("G", 0.6)])


def solve_dense_models(models):
    return [
        (model, kappa, *state)
        for model, sessions in models.items()
        for kappa in (0, 2)
        for state in solve_dense(sessions, kappa)
    ]


def make_cyclic_system(spark, size, leak, fan=2):
    """Build a cycle of ``size`` states, each with absorption weight ``leak`` and edges to the next ``fan`` states."""
    states = [(1, str(state), leak, 1.0) for state in range(size)]
    edges = [
        (1, str(state), str((state + 1 + step) % size), 1.0)
        for state in range(size)
        for step in range(fan)
    ]
    return LinearSystems(
        create_local_df(spark, states, "id int, state string, leak double, x double"),
        create_local_df(
            spark, edges, "id int, state string, neighbour string, weight double"
        ),
        ["id"],
        {"x": "leak"},
    )


@pytest.fixture
def sweeps(monkeypatch):
    """Record each sweep's pending unknowns and its intra-block edge count per system."""
    calls, original_sweep = [], block_sweeps._sweep

    def spy_sweep(states, inner_edges, boundary_edges, pending, iteration):
        calls.append(
            (
                set(pending.unknowns),
                dict(inner_edges.groupBy(*pending.system).count().collect()),
            )
        )
        return original_sweep(states, inner_edges, boundary_edges, pending, iteration)

    monkeypatch.setattr(block_sweeps, "_sweep", spy_sweep)
    return calls


@pytest.mark.parametrize("block_states", [4096, 950])
def test_long_tail_and_small_chains_match_dense_solution(
    spark, configure, block_states
):
    configure(BLOCK_STATES_CONF, block_states)
    models = {"large": long_tail_sessions(), "small": FOUR_SESSIONS}
    gravity_df = markov.compute_page_gravity(fit_chains(spark, **models), [0, 2])
    assert_same_rows(
        rows(gravity_df, "model", "kappa", *FORECAST_COLUMNS),
        solve_dense_models(models),
    )


def test_bot_cycles_spanning_many_blocks_match_dense_solution(
    spark, at_scale, configure
):
    configure(BLOCK_STATES_CONF, 600)
    models = {
        f"circle of {size}": [
            *FOUR_SESSIONS,
            ([f"r{page}" for page in range(size)] * 1000 + ["A", "G"], True),
        ]
        for size in (2000, 5000)
    }
    gravity_df = markov.compute_page_gravity(fit_chains(spark, **models), [0, 2])
    assert_same_rows(
        rows(gravity_df, "model", "kappa", *FORECAST_COLUMNS),
        solve_dense_models(models),
    )


@pytest.mark.parametrize(
    ("branches", "block_states", "n_sweeps"), [(3, 900, 1), (10, 1380, 18)]
)
def test_state_elimination_handles_branching_bot_cycle(
    spark, configure, sweeps, branches, block_states, n_sweeps
):
    configure(BLOCK_STATES_CONF, block_states)
    page_ids = (
        np.cumsum(1 + np.random.default_rng(0).integers(branches, size=500_000)) % 1500
    )
    models = {
        "branching": [
            *FOUR_SESSIONS,
            ([f"r{page_id}" for page_id in page_ids] + ["A", "G"], True),
        ]
    }
    gravity_df = markov.compute_page_gravity(fit_chains(spark, **models), [0, 2])
    assert_same_rows(
        rows(gravity_df, "model", "kappa", *FORECAST_COLUMNS),
        solve_dense_models(models),
    )
    assert len(sweeps) == n_sweeps


def test_dense_graph_sweeps_only_requested_unconverged_unknowns(
    spark, configure, sweeps
):
    configure(BLOCK_STATES_CONF, 30)
    rng = Random(1)
    dense_sessions = [
        ([f"p{rng.randrange(60)}" for _ in range(2000)], index % 3 == 0)
        for index in range(6)
    ]
    models = {"tangle": dense_sessions, "small": FOUR_SESSIONS}
    gravity_df = markov.compute_page_gravity(
        fit_chains(spark, **models), [0, 20_000], ["gravity", "seconds_left"]
    )
    expected = [
        (model, kappa, page, gravity, seconds)
        for model, sessions in models.items()
        for kappa in (0, 20_000)
        for page, gravity, _, seconds in solve_dense(sessions, kappa)
    ]
    assert_same_rows(rows(gravity_df.drop("visits", "base_rate")), expected)
    assert not any(
        name.startswith("pageviews") for unknowns, _ in sweeps for name in unknowns
    )
    assert "gravity_1" in sweeps[1][0] and sweeps[-1][0] <= {
        "gravity_0",
        "seconds_left_0",
    }
    assert [set(edge_counts) for _, edge_counts in sweeps[:2]] == [
        {"tangle", "small"},
        {"tangle"},
    ]


def test_all_kappas_share_one_edge_set(spark, sweeps):
    chains = fit_chains(spark, only=long_tail_sessions()[:-1])
    for kappas in ([2], markov.KAPPAS):
        markov.compute_page_gravity(chains, kappas)
    assert len(sweeps) == 2 and sweeps[0][1] == sweeps[1][1]


@pytest.mark.parametrize("block_states", [4096, 5])
def test_non_absorbing_chain_raises_convergence_error(spark, configure, block_states):
    configure(BLOCK_STATES_CONF, block_states)
    with pytest.raises(ConvergenceError, match="no walk ever ends"):
        solve(make_cyclic_system(spark, size=7, leak=0.0))


def test_unconverged_solve_raises_and_cleans_up_scratch_tables(
    spark, configure, tmp_path, monkeypatch
):
    table_counts = []
    original_release = block_sweeps.release

    def spy_release(*tables):
        table_counts.append(len(list(tmp_path.iterdir())))
        original_release(*tables)

    configure(BLOCK_STATES_CONF, 10)
    monkeypatch.setattr(
        "clickwalk.sinks.scratch.shared_folder", lambda _spark: str(tmp_path)
    )
    monkeypatch.setattr(block_sweeps, "release", spy_release)
    with pytest.raises(ConvergenceError, match="after 4 sweeps"):
        solve(make_cyclic_system(spark, size=40, leak=0.001, fan=12), max_sweeps=4)
    assert (
        len(table_counts) == 3
        and len(set(table_counts)) == 1
        and not list(tmp_path.iterdir())
    )


@pytest.mark.parametrize(
    ("sessions", "error", "form", "passed"),
    [
        (4, 0.0, "G", True),
        (5, 0.0, "G", False),
        (4, 0.01, "G", False),
        (4, 0.0, "A", False),
    ],
)
def test_validation_detects_missing_sessions_wrong_values_and_non_form_bookings(
    spark, sessions, error, form, passed
):
    chains = fit_chains(spark, only=FOUR_SESSIONS)
    gravity_df = markov.compute_page_gravity(chains).withColumn(
        "gravity", F.col("gravity") + error
    )
    counts_df = create_local_df(
        spark, [("only", sessions)], "model string, sessions bigint"
    )
    assert (
        markov.validate_chains(
            chains, gravity_df, counts_df, form, books_anywhere=F.lit(False)
        )
        .first()
        .passed
        is passed
    )


@pytest.mark.parametrize("value", markov.OUTLOOK_METRICS)
def test_single_page_metric_error_is_bounded_and_fails_validation(spark, value):
    sessions = long_tail_sessions()[:200]
    chains = fit_chains(spark, only=sessions)
    error = F.when(
        F.col("page") == sessions[0][0][0], 1e-4 * (1 + F.col(value))
    ).otherwise(0)
    perturbed_df = markov.compute_page_gravity(chains).withColumn(
        value, F.col(value) + error
    )
    bounds = markov.compute_error_bounds(chains, perturbed_df).first()
    assert all(
        0.99e-4 < bounds[name] < 0.01 if name == value else bounds[name] < 1e-12
        for name in markov.OUTLOOK_METRICS
    )
    counts_df = create_local_df(
        spark, [("only", len(sessions))], "model string, sessions bigint"
    )
    assert (
        not markov.validate_chains(
            chains, perturbed_df, counts_df, "G", books_anywhere=F.lit(True)
        )
        .first()
        .passed
    )
