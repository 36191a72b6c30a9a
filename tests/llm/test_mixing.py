"""Tests for temperature mixing, checked against hand-computed weights and a sequential reference sampler."""

import math
import struct
from collections import Counter
from itertools import count, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from clickwalk.llm.mixing import (
    MAX_EPOCHS,
    SourceSizeHistogram,
    mix_sources,
    build_source_mix,
)
from clickwalk.llm.packing import resolve_vocabulary_file
from clickwalk.sources.literals import create_local_df
from tests.builders import rows
from tests.llm.corpora import random_text, with_conflicting_columns

# With an exponent of 0.5, sources of 16,000, 4,000 and 1,000 tokens have weights in the ratio 4 : 2 : 1.
SIZES = SourceSizeHistogram(np.array([16_000.0, 4_000.0, 1_000.0]), np.ones(3))
ENTROPY_AT_EXPONENT_HALF = -sum(share / 7 * math.log2(share / 7) for share in (4, 2, 1))


def corpus(spark, extra_rows=()):
    sources = ["hot"] * 1600 + ["small"] * 400 + [None] * 100
    records = [
        *((doc_id, "x" * 10, source) for doc_id, source in enumerate(sources)),
        *extra_rows,
    ]
    return with_conflicting_columns(
        create_local_df(spark, records, "doc_id long, text string, source string")
    )


@pytest.mark.parametrize(
    ("entropy", "max_repeats", "exponent"),
    [
        (ENTROPY_AT_EXPONENT_HALF, math.inf, 0.5),
        (9, 3, 0.5),
        (9, math.inf, 0),
        (0, math.inf, 1),
        (9, 1, 1),
    ],
)
def test_bisection_stops_at_target_entropy_or_max_repeats(
    entropy, max_repeats, exponent
):
    assert SIZES.choose_exponent(21_000, entropy, max_repeats) == pytest.approx(
        exponent, abs=1e-9
    )


def test_each_source_fills_its_budget_in_whole_epochs_of_permuted_blocks(
    spark, at_scale
):
    dirty_rows = [
        (0, "x" * 10, "hot"),
        (None, "lost", "hot"),
        (-1, None, "hot"),
        (-2, "", "empty"),
    ]
    mixed_df = mix_sources(
        corpus(spark, dirty_rows),
        F.length("text"),
        target_entropy=ENTROPY_AT_EXPONENT_HALF,
        block_tokens=100,
    )
    samples = rows(mixed_df, "source", "position", "epoch", "block", "doc_id")
    doc_counts = {
        source: Counter(row[-1] for row in group)
        for source, group in groupby(samples, key=lambda row: row[0])
    }
    assert {
        source: Counter(counts.values()) for source, counts in doc_counts.items()
    } == {
        "hot": {1: 1200},
        "small": {1: 200, 2: 200},
        None: {3: 100},
    }
    epoch_blocks = [
        key for key, _ in groupby(row[2:4] for row in samples if row[0] is None)
    ]
    orders = [
        [block for epoch, block in epoch_blocks if epoch == target_epoch]
        for target_epoch in range(3)
    ]
    assert (
        all(sorted(order) == list(range(10)) for order in orders)
        and orders[0] != orders[1] != orders[2]
    )
    assert Counter(source for source, position, *_ in samples if position < 0.1) == {
        "hot": 120,
        "small": 60,
        None: 30,
    }


def spark_hash(*parts):
    """Compute Spark's ``xxhash64`` for values given as raw bytes."""
    hashed = 42
    for part in parts:
        hashed = xxh64_intdigest(part, hashed)
    return hashed - (hashed >> 63 << 64)


def brute_force(source_tokens):
    """Return the sampled (doc_id, epoch) pairs for ``{source: {doc_id: token_count}}``, grid-searching the exponent."""
    sizes = np.array([sum(tokens.values()) for tokens in source_tokens.values()])
    weights = sizes ** np.linspace(1, 0, 1_000_001)[:, None]
    weights /= weights.sum(axis=1, keepdims=True)
    entropy = -(weights * np.log2(weights)).sum(axis=1)
    feasible = (entropy <= entropy[[0, -1]].mean()) & (
        (weights * sizes.sum() / sizes).max(axis=1) <= MAX_EPOCHS
    )
    seed, samples = struct.pack("<i", 0), []
    for (source, tokens), size, weight in zip(
        source_tokens.items(), sizes, weights[feasible][-1], strict=True
    ):

        def sort_key(doc_id, epoch, source=source, n_blocks=math.ceil(size / 2**14)):
            doc_hash = spark_hash(seed, struct.pack("<q", doc_id))
            return (
                spark_hash(
                    seed,
                    source.encode(),
                    struct.pack("<i", epoch),
                    struct.pack("<q", doc_hash % n_blocks),
                ),
                doc_hash,
            )

        queue = (
            (doc_id, epoch)
            for epoch in count()
            for _, doc_id in sorted((sort_key(n, epoch), n) for n in tokens)
        )
        remaining_tokens = round(weight * sizes.sum())
        while remaining_tokens > 0:
            samples.append(next(queue))
            remaining_tokens -= tokens[samples[-1][0]]
    return sorted(samples)


def test_mix_matches_brute_force_with_equal_sources_and_oversized_document(
    spark, tmp_path
):
    random = Random(1)
    tokenizer = Tokenizer.from_file(resolve_vocabulary_file())
    shared_texts = [random_text(random, 40) for _ in range(30)]
    texts = {
        "a": shared_texts,
        "b": shared_texts,
        "web": [random_text(random, 80) for _ in range(200)],
        "book": [random_text(random, 40_000)],
    }
    records = list(
        enumerate(
            (text, source)
            for source, source_texts in texts.items()
            for text in source_texts
        )
    )
    source_tokens = {source: {} for source in texts}
    for doc_id, (text, source) in records:
        source_tokens[source][doc_id] = (
            len(tokenizer.encode(text, add_special_tokens=False)) + 1
        )
    docs_df = create_local_df(
        spark,
        [(n, *row) for n, row in records],
        "doc_id long, text string, source string",
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    actual = rows(
        build_source_mix(spark, str(tmp_path)), "doc_id", "epoch", "source", "weight"
    )
    weights = {source: weight for *_, source, weight in actual}
    assert [row[:2] for row in actual] == brute_force(source_tokens)
    assert (
        weights["a"] == weights["b"] and [row[2] for row in actual].count("book") == 1
    )


def test_skewed_source_is_spread_across_partitions(spark, at_scale, configure):
    configure("spark.sql.adaptive.enabled", "false")
    mixed_df = mix_sources(
        corpus(spark), F.length("text"), block_tokens=100
    ).withColumn("task", F.spark_partition_id())
    partition_sizes = Counter(
        partition
        for source, partition in rows(mixed_df, "source", "task")
        if source == "hot"
    )
    assert max(partition_sizes.values()) < 0.75 * partition_sizes.total()


def test_sampling_depends_on_seed_but_not_row_order(spark):
    docs_df = corpus(spark)
    baseline, reordered, reseeded = (
        rows(
            mix_sources(df, F.length("text"), budget=5000, seed=seed),
            "doc_id",
            "position",
        )
        for df, seed in ((docs_df, 0), (docs_df.repartition(5), 0), (docs_df, 1))
    )
    assert baseline == reordered != reseeded and 500 <= len(baseline) <= 503


def test_empty_corpus_returns_no_rows_and_infeasible_budget_raises(spark):
    assert rows(mix_sources(corpus(spark).limit(0), F.length("text"))) == []
    with pytest.raises(ValueError, match="cannot fill"):
        mix_sources(corpus(spark), F.length("text"), budget=50_000, max_repeats=2)
