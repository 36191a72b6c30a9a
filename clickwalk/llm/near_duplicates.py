"""Near-duplicate document grouping with MinHash and locality-sensitive hashing (LSH).

Documents whose signatures match on a band share a bucket. A bucket can hold a third of the
corpus, so its pairs are never enumerated:

1. Deduplicate documents with identical shingle sets.
2. Compare each bucket member with the bucket's *pivot*, the member whose buckets have the largest total size.
   The pivot is usually the text the others derive from, so this merges most near duplicates.
3. Apply an exact prefix filter on the rarest shingles to buckets that still span several groups. These are often
   templated pages, similar but below the threshold. Drop members that cannot gain a link and re-bucket the rest.
4. Partition the remaining comparisons into tiles of bounded size. Each task compares the groups in a tile and
   emits only the links that merge two of them, so no link that could change a group is lost.
5. Compute connected components from the links by alternating large-star and small-star.

Signatures are only used to prune pairs. Every link is verified against the two full shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwalk.llm.arrays import (
    Batches,
    to_binary_array,
    byte_view,
    explode_indices,
    hash_words,
    counts_to_offsets,
    scramble,
    split_batches_by_bytes,
    split_words,
)
from clickwalk.llm.frames import deduplicate_by_id, salted_join, store
from clickwalk.sinks.scratch import release, scratch_scope

_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_digest binary, signature binary"
_PIVOT_LINK_SCHEMA = "doc_id long, pivot struct<company long, doc_id long>"
_TILE_ROW_SCHEMA = "tile long, side int, doc_id long, group long, signature binary"

_BATCH_BYTES = 2 << 20
# Sized so that the shingle-by-hash-function matrix fits in the CPU cache.
_SHINGLES_PER_STEP = 512
# Tolerance in standard deviations. A pair at the threshold fails the signature filter once in a million times.
_SIGNATURE_SLACK = 5
# Per-document overhead, in shingles, which bounds the number of short documents in a block.
_DOCUMENT_WEIGHT = 512
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """MinHash and LSH settings that define near duplicates and control candidate generation.

    Text is split on ASCII whitespace, with A to Z lowercased. Its shingle set holds the distinct sequences of
    ``shingle_words`` consecutive words, or a single shingle of all its words if it has fewer. Two texts are linked if
    the Jaccard similarity of their sets is at least ``threshold``.

    A pair of similarity s shares a band with probability 1 - (1 - s ** band_rows) ** bands. The defaults miss
    one in 760,000 pairs that are exactly at the threshold, and one in 400 million at 0.8.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 50
    band_rows: int = 5

    @property
    def size(self) -> int:
        """The number of hash functions."""
        return self.bands * self.band_rows

    @cached_property
    def exact_threshold(self) -> Fraction:
        """The threshold as an exact fraction, so that rounding cannot exclude a pair on the boundary."""
        return Fraction(str(self.threshold))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes."""
        words, word_counts = split_words(pc.ascii_lower(texts))
        # Zero padding stops shingles from crossing text boundaries and completes a short text's only shingle.
        width = self.shingle_words
        padded = np.insert(
            hash_words(words), np.repeat(np.cumsum(word_counts), width), 0
        )
        shingles = np.zeros(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            shingles = shingles * _ODD_MULTIPLIER + padded[offset:][: len(shingles)]
        sets = []
        for start, count in zip(
            counts_to_offsets(word_counts + width).tolist(),
            word_counts.tolist(),
            strict=False,
        ):
            hashes = np.sort(
                shingles[start : start + min(count, max(count - width + 1, 1))]
            )
            sets.append(np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))
        return sets

    def sign(self, sets: list[np.ndarray]) -> pa.Array:
        """Compute each set's signature: the low 16 bits of its minimum under each hash function."""
        # Multiplying by a random odd number is a universal hash (Dietzfelbinger et al., 1997).
        multipliers = scramble(np.arange(self.size)).astype(np.uint32)[:, None] | 1
        minima = np.full((len(sets), self.size), ~np.uint32(0))
        for set_minima, shingles in zip(minima, sets, strict=True):
            keys = (shingles >> 32).astype(np.uint32)
            for start in range(0, len(keys), _SHINGLES_PER_STEP):
                np.minimum(
                    set_minima,
                    (multipliers * keys[start : start + _SHINGLES_PER_STEP]).min(
                        axis=1
                    ),
                    out=set_minima,
                )
        return to_binary_array(
            minima.astype(np.uint16).ravel(), np.full(len(sets), self.size)
        )

    def buckets(self, signature: str) -> Column:
        """Return the LSH bucket key for each band of a signature."""
        width = 2 * self.band_rows
        starts = F.sequence(F.lit(1), F.lit(width * self.bands), F.lit(width))
        return F.transform(
            starts,
            lambda start: F.xxhash64(start, F.substring(signature, start, width)),
        )

    def minima(self, signatures: pa.Array) -> np.ndarray:
        """Decode signatures into an array of shape (documents, bands, band_rows)."""
        return (
            byte_view(signatures)[0]
            .view(np.uint16)
            .reshape(-1, self.bands, self.band_rows)
        )

    def may_be_linked(self, equal_minima: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs with enough matching MinHash values to remain candidates."""
        stddev = math.sqrt(self.size * self.threshold * (1 - self.threshold))
        match_counts = np.bitwise_count(
            np.packbits(equal_minima.reshape(-1, self.size), axis=1)
        ).sum(axis=1)
        return match_counts >= self.size * self.threshold - _SIGNATURE_SLACK * stddev

    def is_enough(
        self, overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check the Jaccard threshold, given two sets' intersection size and the sum of their sizes."""
        return (
            overlap * self.exact_threshold.denominator
            >= self.exact_threshold.numerator * (size_sum - overlap)
        )

    def are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two non-empty shingle sets meet the Jaccard threshold."""
        overlap = int(
            np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
        )
        return self.is_enough(overlap, len(left) + len(right))


def _compute_signatures(batches: Batches, minhash: MinHash) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        sets = minhash.shingle_sets(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "set_digest": [
                    hashlib.sha256(shingles).digest()[:16] for shingles in sets
                ],
                "signature": minhash.sign(sets),
            }
        )


def _find_candidates(
    distinct_sets: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return documents with shared ``buckets``, including their text and a ``rank`` by those buckets' total size."""
    members = distinct_sets.select(
        "doc_id", F.explode(minhash.buckets("signature")).alias("bucket")
    )
    shared_buckets = store(members.groupBy("bucket").count().where(F.col("count") > 1))
    memberships = (
        salted_join(
            members,
            shared_buckets.hint("shuffle_hash"),
            ["bucket"],
            spread_by=["doc_id"],
        )
        .groupBy("doc_id")
        .agg(F.sum("count").alias("company"), F.collect_list("bucket").alias("buckets"))
    )
    candidate_metadata = distinct_sets.join(memberships, "doc_id").select(
        "doc_id",
        "n_shingles",
        "signature",
        "buckets",
        F.struct("company", "doc_id").alias("rank"),
    )
    # Use a hash join to avoid sorting the texts.
    return texts.join(candidate_metadata.hint("shuffle_hash"), "doc_id")


def _link_to_pivots(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Return verified links from documents to their buckets' pivots, identifying each ``pivot`` by its rank."""

    @F.arrow_udf("boolean")
    def passes_signature_filter(
        signatures: pa.Array, pivot_signatures: pa.Array
    ) -> pa.Array:
        return pa.array(
            minhash.may_be_linked(
                minhash.minima(signatures) == minhash.minima(pivot_signatures)
            )
        )

    def verify_pairs(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            pivots = batch["pivot_text"].dictionary_encode()
            sets, pivot_sets = minhash.shingle_sets(
                batch["text"]
            ), minhash.shingle_sets(pivots.dictionary)
            pairs = zip(sets, pivots.indices.to_numpy(), strict=True)
            is_linked = [
                minhash.are_linked(shingles, pivot_sets[pivot_idx])
                for shingles, pivot_idx in pairs
            ]
            yield batch.select(["doc_id", "pivot"]).filter(is_linked)

    members = candidates.select("doc_id", "rank", F.explode("buckets").alias("bucket"))
    pivots = store(
        members.groupBy("bucket").agg(
            F.max("rank").alias("pivot"), F.count("*").alias("count")
        )
    )
    pivot_docs = candidates.withColumnsRenamed(
        {"rank": "pivot", "signature": "pivot_signature", "text": "pivot_text"}
    )
    pivot_counts = pivot_docs.select("pivot", F.col("pivot.company").alias("count"))
    pairs = (
        salted_join(members, pivots, ["bucket"], spread_by=["doc_id"])
        .where(F.col("rank") != F.col("pivot"))
        .select("doc_id", "pivot")
        .distinct()
    )
    candidate_pairs = (
        salted_join(
            pairs,
            pivot_docs.select("pivot", "pivot_signature"),
            ["pivot"],
            spread_by=["doc_id"],
            counts=pivot_counts,
        )
        .join(candidates.select("doc_id", "signature", "text"), "doc_id")
        .where(passes_signature_filter("signature", "pivot_signature"))
    )
    return (
        salted_join(
            candidate_pairs,
            pivot_docs.select("pivot", "pivot_text"),
            ["pivot"],
            ["doc_id"],
            counts=pivot_counts,
        )
        .select("doc_id", "pivot", "text", "pivot_text")
        .mapInArrow(verify_pairs, _PIVOT_LINK_SCHEMA)
    )


def _unsettled(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the members of buckets that still span several groups, each with its current ``group``."""
    assignments = groups.toDF("doc_id", "group").hint("shuffle_hash")
    grouped = candidates.join(assignments, "doc_id", "left").withColumn(
        "group", F.coalesce("group", "doc_id")
    )
    members = grouped.select("doc_id", "group", F.explode("buckets").alias("bucket"))
    # Skip two-member buckets: one member is the pivot, so the pair has already been compared.
    unresolved_buckets = store(
        _find_cross_group_keys(members, "bucket").where(F.col("count") > 2)
    )
    doc_ids = salted_join(
        members, unresolved_buckets, ["bucket"], spread_by=["doc_id"], how="left_semi"
    ).select("doc_id")
    return grouped.join(
        doc_ids.distinct().hint("shuffle_hash"), "doc_id", "left_semi"
    ).drop("buckets", "rank")


def _find_cross_group_keys(rows: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Return keys that occur in several groups, with their row ``count``, ``first_group`` and any extra aggregates."""
    group_bounds = F.min("group").alias("first_group"), F.max("group").alias(
        "last_group"
    )
    key_stats = rows.groupBy(key).agg(
        F.count("*").alias("count"), *group_bounds, *extra_aggs
    )
    return key_stats.where(F.col("first_group") != F.col("last_group")).drop(
        "last_group"
    )


def _explode_shingles(batches: Batches, minhash: MinHash) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        sets = minhash.shingle_sets(batch["text"])
        parent_rows = batch.select(["doc_id", "group"]).take(
            explode_indices(np.array(list(map(len, sets))))[0]
        )
        yield parent_rows.append_column(
            "shingle", pa.array(np.concatenate(sets).view(np.int64))
        )


def _regroup_by_prefix(unresolved_docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign ``bucket`` keys by prefix filtering, so that any two linked documents in different groups share one.

    With shingles sorted rarest first, two sets' overlap is bounded by the number of shingles either has from their
    first common one onward. Each shingle therefore caps the size of a matching set, and late shingles allow no match
    (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Shingles with the same
    ``first_group`` share a bucket.
    """
    numer, denom, size = *minhash.exact_threshold.as_integer_ratio(), F.col(
        "n_shingles"
    )
    shingles = unresolved_docs.mapInArrow(
        partial(_explode_shingles, minhash=minhash),
        "doc_id long, group long, shingle long",
    )
    frequencies = store(_find_cross_group_keys(shingles, "shingle").drop("first_group"))
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
    prefix = F.slice(
        "shared",
        1,
        F.greatest(F.size("shared") - F.ceil(size * numer / denom) + 1, F.lit(0)).cast(
            "int"
        ),
    )
    prefixes = store(
        salted_join(
            shingles.drop("group"),
            frequencies.hint("shuffle_hash"),
            ["shingle"],
            spread_by=["doc_id"],
        )
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(rarest_first.alias("shared"))
        .join(unresolved_docs.select("doc_id", "group", size), "doc_id")
        .select(
            "doc_id",
            "group",
            size,
            F.size("shared").alias("held"),
            F.posexplode(prefix).alias("place", "shingle"),
        )
        .withColumn(
            "allows",
            F.floor(
                (F.col("held") - F.col("place")).cast("long") * (numer + denom) / numer
            )
            - size,
        )
    )
    size_bounds = store(
        _find_cross_group_keys(
            prefixes,
            "shingle",
            F.min(size).alias("smallest"),
            F.max("allows").alias("allowed"),
        )
    )
    return (
        salted_join(prefixes, size_bounds, ["shingle"], spread_by=["doc_id"])
        .where((F.col("smallest") <= F.col("allows")) & (size <= F.col("allowed")))
        .select("doc_id", F.col("first_group").alias("bucket"))
        .distinct()
    )


def _tiles(
    unresolved_docs: DataFrame, members: DataFrame, block_shingles: int
) -> DataFrame:
    """Split multi-group buckets into blocks and replicate each member to every tile (block pair) it is compared in.

    If a bucket's largest group exceeds one block, it gets dedicated blocks, numbered last. These are paired with the
    other blocks, but never with each other.
    """
    dedicated_weight = F.when(
        F.col("top.weight") > block_shingles, F.col("top.weight")
    ).otherwise(0)
    unresolved_buckets = store(
        members.join(unresolved_docs, "doc_id")
        .groupBy("bucket", "group")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"),
        )
        .groupBy("bucket")
        .agg(
            F.sum("n").alias("n"),
            F.sum("weight").alias("weight"),
            F.max(F.struct("weight", "group")).alias("top"),
        )
        .where(F.col("weight") > F.col("top.weight"))
        .select(
            "bucket",
            F.col("n").alias("count"),
            F.col("top.group").alias("largest"),
            F.ceil(dedicated_weight / block_shingles).alias("own_blocks"),
            F.ceil((F.col("weight") - dedicated_weight) / block_shingles).alias(
                "mixed_blocks"
            ),
        )
    )

    n_dedicated = F.col("own_blocks")
    n_mixed = F.col("mixed_blocks")
    doc_hash = F.xxhash64("doc_id")
    is_dedicated = (F.col("group") == F.col("largest")) & (n_dedicated > 0)
    return (
        salted_join(members, unresolved_buckets, ["bucket"], spread_by=["doc_id"])
        .join(unresolved_docs.select("doc_id", "group", "signature"), "doc_id")
        .withColumn(
            "block",
            F.when(is_dedicated, n_mixed + F.pmod(doc_hash, n_dedicated)).otherwise(
                F.pmod(doc_hash, n_mixed)
            ),
        )
        .withColumn(
            "partner",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(is_dedicated, n_mixed).otherwise(n_mixed + n_dedicated) - 1,
                )
            ),
        )
        .withColumn(
            "tile",
            F.xxhash64(
                "bucket", F.least("block", "partner"), F.greatest("block", "partner")
            ),
        )
        .withColumn("side", (F.col("block") > F.col("partner")).cast("int"))
        .select("tile", "side", "doc_id", "group", "signature")
    )


def _generate_candidate_pairs(
    tile: pa.Table, group_ids: np.ndarray, minhash: MinHash
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index in a tile's first block with the rows from other groups that pass the signature filter."""
    minima = minhash.minima(tile["signature"].combine_chunks())
    first_block, second_block = (
        np.flatnonzero(tile["side"].to_numpy() == side) for side in (0, 1)
    )
    for position, row_idx in enumerate(first_block):
        candidates = second_block if len(second_block) else first_block[position + 1 :]
        candidates = candidates[group_ids[candidates] != group_ids[row_idx]]
        if (
            passes_filter := minhash.may_be_linked(
                minima[candidates] == minima[row_idx]
            )
        ).any():
            yield row_idx, candidates[passes_filter]


def _link_within_tiles(
    tiles: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find links that merge groups. Each tile emits fewer links than it has rows, and gets only the texts it needs."""

    def filter_paired_rows(tile: pa.Table) -> pa.Table:
        is_paired = np.zeros(len(tile), bool)
        for row_idx, candidates in _generate_candidate_pairs(
            tile, tile["group"].to_numpy(), minhash
        ):
            is_paired[row_idx] = is_paired[candidates] = True
        return tile.filter(is_paired)

    def merge_groups(tile: pa.Table) -> pa.Table:
        sets = minhash.shingle_sets(tile["text"].combine_chunks())
        group_ids = tile["group"].to_numpy().copy()
        links = []
        sizes, (vocabulary, shingle_ids) = np.array(
            list(map(len, sets))
        ), np.unique_inverse(np.concatenate(sets))
        starts = counts_to_offsets(sizes)
        last_seen_row = np.full(len(vocabulary), -1)
        for row_idx, candidates in _generate_candidate_pairs(tile, group_ids, minhash):
            last_seen_row[shingle_ids[starts[row_idx] : starts[row_idx + 1]]] = row_idx
            other_idx, offsets = explode_indices(sizes[candidates])
            overlap = np.bincount(
                other_idx[
                    last_seen_row[shingle_ids[starts[candidates][other_idx] + offsets]]
                    == row_idx
                ],
                minlength=len(candidates),
            )
            for other_idx in candidates[
                minhash.is_enough(overlap, sizes[row_idx] + sizes[candidates])
            ]:
                if group_ids[other_idx] != group_ids[row_idx]:
                    group_ids[group_ids == group_ids[other_idx]] = group_ids[row_idx]
                    links.append((row_idx, other_idx))
        endpoints = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table(
            [tile["doc_id"].take(rows) for rows in endpoints], ["doc_id", "other_id"]
        )

    paired_rows = tiles.groupBy("tile").applyInArrow(
        filter_paired_rows, _TILE_ROW_SCHEMA
    )
    return (
        paired_rows.join(texts, "doc_id")
        .groupBy("tile")
        .applyInArrow(merge_groups, "doc_id long, other_id long")
    )


def _large_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(
        edges, least.withColumnRenamed("node", "low"), ["low"], spread_by=["high"]
    )
    return joined.select("high", F.col("least").alias("low"))


def _small_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = salted_join(
        edges, least.withColumnRenamed("node", "high"), ["high"], spread_by=["low"]
    )
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Compute the connected components of the graph whose edges are the first two columns of ``links``.

    Large-star and small-star alternate until every component is a star (Kiveris et al., SoCC 2014). The edge count
    never grows, and a chain of n nodes takes about log n rounds. Every step is materialised, so losing an
    executor recomputes at most one step. Self-loops, duplicate edges and edges with a null endpoint are ignored.

    Returns:
        Each ``node`` and its ``component``, which is the smallest node reachable from it. The smallest node of
        each component is omitted.
    """
    high, low = F.col("high"), F.col("low")
    edges = links.select(
        F.greatest(*links.columns[:2]).alias("high"),
        F.least(*links.columns[:2]).alias("low"),
    )
    edges = store(edges.where(high > low).distinct())
    for step in cycle([_large_star, _small_star]):
        endpoints = edges.select(F.explode(F.array(high, low)).alias("node"), low)
        min_neighbours = store(
            endpoints.groupBy("node").agg(
                F.min(low).alias("least"), F.count("*").alias("count")
            )
        )
        if min_neighbours.where(
            (F.col("least") < F.col("node")) & (F.col("count") > 1)
        ).isEmpty():
            break
        previous_edges = edges
        edges = store(step(edges, min_neighbours).distinct())
        release(previous_edges, min_neighbours)
    release(min_neighbours)
    return edges.toDF("node", "component")


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = 1 << 18
) -> DataFrame:
    """Group documents into connected components of near duplicates, as defined by :class:`MinHash`.

    Texts are never truncated. A null or blank text has an empty shingle set and matches nothing, not even
    another such text. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``,
    keeping the greatest text. Other columns are ignored. Empty input produces empty output.

    Args:
        block_shingles: Approximate block size in shingles; a task compares two blocks at a time. This affects
            performance but never the result.

    Returns:
        One row per document: ``doc_id``, its shingle count as ``n_shingles``, the smallest ``doc_id`` in its
        group as ``component_id``, and ``kept``, which is true when ``doc_id`` equals ``component_id``.
    """
    texts = deduplicate_by_id(
        docs.select(
            F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
        )
    )
    signatures = store(
        texts.mapInArrow(
            partial(_compute_signatures, minhash=minhash), _SIGNATURE_SCHEMA
        )
    )
    has_words = F.col("n_shingles") > 0
    with scratch_scope() as keep:
        distinct_sets = store(
            signatures.where(has_words)
            .groupBy("set_digest", "n_shingles", "signature")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("count"))
        )
        candidates = store(_find_candidates(distinct_sets, texts, minhash))
        pivot_links = _link_to_pivots(candidates, minhash).select(
            "doc_id", F.col("pivot.doc_id").alias("other_id")
        )
        pivot_components = connected_components(pivot_links)
        unresolved_docs = store(_unsettled(candidates, pivot_components))
        release(candidates)
        tiles = _tiles(
            unresolved_docs,
            store(_regroup_by_prefix(unresolved_docs.drop("signature"), minhash)),
            block_shingles,
        )
        links = _link_within_tiles(
            tiles, unresolved_docs.select("doc_id", "text"), minhash
        ).union(pivot_components)
        nodes = distinct_sets.select(
            "set_digest", "count", F.col("doc_id").alias("node")
        )
        groups = keep(store(nodes.join(connected_components(links), "node", "left")))
    grouped = salted_join(
        signatures.where(has_words), groups, ["set_digest"], spread_by=["doc_id"]
    )
    component = F.coalesce("component", "node", "doc_id")
    return grouped.unionByName(
        signatures.where(~has_words), allowMissingColumns=True
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.75."""
    return group_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def write_without_near_copies(
    spark: SparkSession, data_dir: str, output_dir: str
) -> None:
    """Write the document with the smallest ``doc_id`` in each near-duplicate group, preserving all columns."""
    docs = deduplicate_by_id(spark.read.parquet(f"{data_dir}/documents.parquet"))
    duplicate_ids = group_near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    docs.join(duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti").write.parquet(
        output_dir
    )
