"""Tests for periodic run detection, checked against a brute-force search over all periods."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwalk.llm import periodic_runs
from clickwalk.llm.arrays import scramble
from clickwalk.llm.periodic_runs import (
    find_cubic_runs,
    find_periodic_runs,
    most_repeated_run,
    synchronising_set,
)
from tests.builders import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


def brute_force(words, min_length=24, min_repeats=3):
    """Return the runs as (start, length, period) and the words left after collapsing each run to one period."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // 3 + 1):
        breaks = np.flatnonzero(np.r_[True, codes[:-period] != codes[period:], True])
        for i in np.flatnonzero(np.diff(breaks) > 2 * period):
            min_periods.setdefault(
                (int(breaks[i]), int(breaks[i + 1] - breaks[i]) - 1 + period), period
            )
    runs = [
        (*span, period)
        for span, period in min_periods.items()
        if span[1] >= max(min_length, min_repeats * period)
    ]
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return sorted(runs, key=lambda run: run[::2]), [
        word for i, word in enumerate(words) if i not in dropped_indices
    ]


def nested_repeats(random, depth):
    """Generate nested repeats over a small alphabet, many with lengths close to the three-period threshold."""
    if not depth:
        return random.choices("abc", k=random.randint(1, 6))
    unit = [
        word
        for _ in range(random.randint(1, 2))
        for word in nested_repeats(random, depth - 1)
    ][:400]
    size = random.choice(
        [3 * len(unit) - 1, 3 * len(unit), random.randint(len(unit), 7 * len(unit))]
    )
    return (unit * 7)[:size] + random.choices("abcd", k=random.randint(0, 2))


def generate_edge_cases():
    random, fibonacci = Random(0), ["a"]
    while len(fibonacci) < 2000:
        fibonacci = [new for old in fibonacci for new in ("ab" if old == "a" else "a")]
    yield from (
        fibonacci,
        ["a"] * 23,
        ["a"] * 24,
        (["a"] * 90 + ["b"]) * 3,
        (["a", "b"] * 70 + ["c"]) * 4,
    )
    for period in range(1, 140):
        unit = [str(random.randrange(50)) for _ in range(period)]
        yield from (unit * 3, ["x", *(unit * 3)[:-1], "y"])
    yield from (nested_repeats(random, random.randint(1, 4)) for _ in range(400))


@pytest.mark.parametrize("limits", [(24, 3), (1, 3), (10, 5)])
def test_runs_match_brute_force(spark, limits):
    texts = [
        *(" \t\n"[n % 3].join(words) for n, words in enumerate(generate_edge_cases())),
        *EDGE_CASE_TEXTS,
        "é\xa0x " * 30,
    ]
    records = [*enumerate(texts), (0, texts[0]), (None, texts[2])]
    expected = []
    for doc_id, text in records:
        words = [word.decode() for word in (text or "").encode().split()]
        runs, collapsed_words = brute_force(words, *limits)
        expected.append((doc_id, len(words), runs, " ".join(collapsed_words)))
    actual = find_periodic_runs(documents(spark, records), *limits).collect()
    assert sorted(actual, key=lambda row: str(row[0])) == sorted(
        expected, key=lambda row: str(row[0])
    )


def test_hash_collisions_do_not_affect_results(monkeypatch):
    monkeypatch.setattr(
        periodic_runs, "scramble", lambda values: scramble(values) >> 62 << 62
    )
    for words in list(generate_edge_cases())[::9]:
        codes = np.unique(words, return_inverse=True)[1]
        assert (
            find_cubic_runs(codes, np.array([len(codes)])).tolist()
            == brute_force(words, 1)[0]
        )


def test_synchronising_set_satisfies_size_density_and_consistency_conditions():
    scale = 32
    window_hashes = np.tile(scramble(np.arange(5000)), 2)
    positions = synchronising_set(
        window_hashes, scale, find_cubic_runs(np.arange(1), np.array([1]))
    )
    assert (
        len(positions) < 3 * len(window_hashes) / scale
        and np.diff(positions).max() <= scale
    )
    assert (positions[positions < 5000 - scale] + 5000).tolist() == positions[
        positions >= 5000
    ].tolist()


def test_finds_runs_in_million_word_document(spark):
    unit = " ".join(map(str, range(150_000)))
    runs_df = find_periodic_runs(
        documents(spark, [(1, f"start {unit} {unit} {unit} {unit} {'la ' * 400_000}")])
    )
    assert rows(runs_df, "runs", most_repeated_run(F.col("runs")), "collapsed") == [
        (
            [(1, 600_000, 150_000), (600_001, 400_000, 1)],
            (600_001, 400_000, 1),
            f"start {unit} la",
        )
    ]


def test_ties_resolve_to_first_run_and_empty_input_returns_no_rows(spark):
    runs_df = find_periodic_runs(
        documents(spark, [(1, "a b " * 30 + "c " * 30), (2, "none")])
    )
    assert rows(runs_df, "doc_id", most_repeated_run(F.col("runs"))) == [
        (1, (0, 60, 2)),
        (2, None),
    ]
    assert rows(find_periodic_runs(documents(spark, []))) == []
