"""Mix sources with temperature sampling, downweighting large sources without over-repeating small ones.

A source with fraction p of all tokens gets a weight proportional to p ** exponent. An exponent of 1 keeps the
original distribution, and 0 makes it uniform. Lowering it increases both the entropy of the mix and the number
of epochs over the smallest source, so bisection finds the point where either reaches its threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwalk.llm.frames import (
    deduplicate_by_id,
    add_running_total,
    salted_join,
    store,
)
from clickwalk.llm.packing import token_count, resolve_vocabulary_file

# Up to about this many epochs, repeated data is nearly as effective as new data (Muennighoff et al., 2023).
MAX_EPOCHS = 4

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class SourceSizeHistogram:
    """Number of ``sources`` per size in ``tokens``. A corpus of n tokens has fewer than sqrt(2n) distinct sizes."""

    tokens: np.ndarray
    sources: np.ndarray

    def normalizer(self, exponent: float) -> float:
        """Return the sum of ``tokens ** exponent`` over all sources."""
        return float(self.sources @ self.tokens**exponent)

    def weights(self, exponent: float) -> np.ndarray:
        """Return the sampling weight of a single source of each size."""
        return self.tokens**exponent / self.normalizer(exponent)

    def entropy(self, exponent: float) -> float:
        """Return the entropy of the mix, in bits."""
        weights = self.weights(exponent)
        return float(-self.sources @ (weights * np.log2(weights)))

    def choose_exponent(
        self, budget: float, target_entropy: float, max_repeats: float
    ) -> float:
        """Bisect [0, 1] for the smallest exponent that exceeds neither ``target_entropy`` nor ``max_repeats``."""
        low, high = 0.0, 1.0
        for _ in range(_BISECTION_STEPS):
            mid = (low + high) / 2
            repeats = np.max(budget * self.weights(mid) / self.tokens, initial=0)
            exceeds_limit = self.entropy(mid) > target_entropy or repeats > max_repeats
            low, high = (mid, high) if exceeds_limit else (low, mid)
        return high


def _allocate_source_budgets(
    sources: DataFrame,
    budget: int | None,
    target_entropy: float | None,
    max_repeats: float,
) -> DataFrame:
    histogram = (
        sources.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    sizes = SourceSizeHistogram(
        *(column.to_numpy().astype(float) for column in histogram.columns)
    )
    corpus_tokens = sizes.normalizer(1)
    budget = corpus_tokens if budget is None else budget
    if corpus_tokens and not 0 <= budget <= max_repeats * corpus_tokens:
        raise ValueError(
            f"{corpus_tokens:.0f} tokens cannot fill a budget of {budget} in {max_repeats} repeats"
        )
    if target_entropy is None:
        target_entropy = (sizes.entropy(1) + sizes.entropy(0)) / 2
    exponent = sizes.choose_exponent(budget, target_entropy, max_repeats)
    weight = F.pow("source_tokens", exponent) / sizes.normalizer(exponent)
    return sources.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "budget": F.round(weight * budget).cast("long"),
        }
    )


def mix_sources(
    docs: DataFrame,
    tokens: Column,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_repeats: float = math.inf,
    block_tokens: int = 1 << 14,
    seed: int = 0,
) -> DataFrame:
    """Sample documents so that each ``source`` fills its temperature-scaled share of a token budget.

    Each source's documents are grouped into blocks, and the block order is randomized for every epoch. Documents
    are included in full if they start within the source's budget, and none is repeated until all have been
    sampled once. The sample depends on ``seed`` and is independent of input row order.

    Null is treated as a separate source, and sources of equal size get equal weights. Documents with null or
    non-positive ``tokens`` or a null ``doc_id`` are excluded, and rows are deduplicated by ``doc_id``. Other
    columns are ignored, and empty input produces empty output.

    Args:
        tokens: Expression over ``docs`` giving each document's token count.
        budget: Number of tokens to sample. Defaults to the corpus size.
        target_entropy: In bits. Defaults to the midpoint between the original and uniform distributions' entropies.
        max_repeats: Maximum number of epochs per source. Takes precedence over ``target_entropy``.

    Returns:
        One row per sample: ``doc_id``, ``source``, ``epoch``, ``block``, ``tokens``, ``position``, and the
        source's ``weight`` and ``exponent``. Positions are in [0, 1), and sorting by them interleaves the
        sources evenly.
    """
    # Wrap the source in a struct to make it a null-safe join key.
    doc_sizes = store(
        deduplicate_by_id(docs).select(
            "doc_id", F.struct("source").alias("origin"), tokens.alias("tokens")
        )
    )
    doc_sizes = doc_sizes.where(F.col("tokens") > 0)
    sources = store(
        doc_sizes.groupBy("origin").agg(
            F.sum("tokens").alias("source_tokens"), F.count("*").alias("count")
        )
    )
    budgets = _allocate_source_budgets(
        sources, budget, target_entropy, max_repeats
    ).where(F.col("budget") > 0)
    source_tokens = F.col("source_tokens")
    n_blocks = F.ceil(source_tokens / block_tokens)
    n_epochs = F.ceil(F.col("budget") / source_tokens).cast("int")
    candidates = (
        salted_join(
            doc_sizes, budgets, ["origin"], spread_by=["doc_id"], counts=sources
        )
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
        .withColumn("block", F.pmod("draw", n_blocks))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), n_epochs - 1)))
        .withColumn("turn", F.xxhash64(F.lit(seed), "origin", "epoch", "block"))
    )
    with_offsets = add_running_total(
        candidates,
        ["origin", "epoch"],
        ["turn", "block", "draw", "doc_id"],
        F.col("tokens"),
    )
    return (
        with_offsets.withColumn(
            "position",
            (F.col("epoch") * source_tokens + F.col("before")) / F.col("budget"),
        )
        .where(F.col("position") < 1)
        .select(
            "doc_id",
            "origin.source",
            "epoch",
            "block",
            "tokens",
            "position",
            "weight",
            "exponent",
        )
    )


def build_source_mix(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a corpus-sized mix, counting end-of-document tokens, with source entropy targeted halfway to uniform."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokens = token_count(spark, "text", resolve_vocabulary_file(tokenizer_dir)) + 1
    return mix_sources(docs, tokens, max_repeats=MAX_EPOCHS)


def write_mixed_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    tokenizer_dir: str | None = None,
) -> None:
    """Write the sampled texts in training order, one row per sample."""
    texts = deduplicate_by_id(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    sampled = texts.join(
        build_source_mix(spark, data_dir, tokenizer_dir).hint("shuffle_hash"), "doc_id"
    )
    sampled.orderBy("position", "doc_id").write.parquet(output_dir)
