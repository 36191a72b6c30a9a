"""Tests for nearest-neighbour search, checked against exact all-pairs scoring."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwalk.llm.neighbours import build_index
from clickwalk.sources.literals import create_local_df
from tests.builders import rows
from tests.llm.corpora import with_conflicting_columns


def embeddings(spark, records):
    return with_conflicting_columns(
        create_local_df(spark, records, "vec_id long, embedding array<double>")
    )


def recall(results, vectors, k):
    """Return recall@k for (query_id, rank, vec_id, score) rows, asserting that ranks and scores are correct."""
    hits = 0
    for start in range(0, len(results), k):
        (query_id, *_), ranks, ids, scores = zip(
            *results[start : start + k], strict=True
        )
        exact_scores = vectors @ vectors[query_id]
        assert ranks == tuple(range(1, k + 1)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert scores == pytest.approx(exact_scores[list(ids)], rel=1e-12)
        exact_scores[query_id] = -math.inf
        hits += len(np.intersect1d(ids, np.argsort(-exact_scores, kind="stable")[:k]))
    return hits / len(results)


def clustered(random):
    return 3 * random.normal(size=(40, 16))[
        random.integers(40, size=4000)
    ] + random.normal(size=(4000, 16))


def of_many_lengths(random):
    return random.normal(size=(4000, 16)) * random.lognormal(size=(4000, 1))


def with_a_crowd(random):
    return np.where(
        random.random((4000, 1)) < 1 / 3, 1.0, random.normal(size=(4000, 16))
    )


@pytest.mark.parametrize("draw", [clustered, of_many_lengths, with_a_crowd])
def test_calibrated_recall_holds_on_full_query_set(spark, draw):
    vectors = draw(np.random.default_rng(1))
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(df, sample_values=16 * 2000, tile_rows=300)
    results = rows(
        index.search(
            df.where(F.col("vec_id") % 8 == 0),
            k=10,
            calibration_queries=100,
            tile_rows=300,
        )
    )
    assert len(results) == 5000 and recall(results, vectors, 10) >= 0.93


def test_clustered_vectors_probe_few_leaves_and_more_for_higher_recall(spark):
    df = embeddings(spark, enumerate(clustered(np.random.default_rng(1)).tolist()))
    index = build_index(df)
    queries = df.where(F.col("vec_id") < 100).toArrow()
    low_recall_leaves, high_recall_leaves = (
        index.calibrate(queries, 10, target).leaves for target in (0.5, 0.95)
    )
    assert low_recall_leaves < high_recall_leaves < index.tree.leaves / 10


def test_scanned_fraction_decreases_as_table_grows_beyond_sample(spark):
    vectors = np.random.default_rng(1).normal(size=(32_000, 8))
    scanned_fractions = []
    for size in (1000, 32_000):
        df = embeddings(spark, enumerate(vectors[:size].tolist()))
        index = build_index(df, sample_values=8 * 500)
        scanned_fractions.append(
            index.calibrate(df.where(F.col("vec_id") < 100).toArrow(), 10, 0.95).scanned
        )
    results = rows(
        index.search(df.where(F.col("vec_id") % 40 == 0), k=10, calibration_queries=100)
    )
    assert (
        scanned_fractions[1] < scanned_fractions[0] / 3
        and len(results) == 8000
        and recall(results, vectors, 10) >= 0.93
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (3, [2.0]),
        (4, [-1.0, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    df = embeddings(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    neighbours_df = build_index(df).search(
        df.where((F.col("vec_id") == 1) | (F.col("vec_id") >= 10)), k=20
    )
    assert rows(neighbours_df) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]


@pytest.mark.parametrize("indexed", [[], [(1, [1.0])]])
def test_returns_no_neighbours_when_index_has_no_other_vectors(spark, indexed):
    assert (
        rows(
            build_index(embeddings(spark, indexed)).search(
                embeddings(spark, [(1, [1.0])]), k=3
            )
        )
        == []
    )
