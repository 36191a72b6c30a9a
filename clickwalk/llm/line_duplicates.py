"""Find exact and near-duplicate lines with a deletion-neighbourhood join.

Every variant of a line within the edit distance threshold is hashed to a join key. A line is compared only with
the earliest line for each of its keys, so a footer with a million versions needs a million comparisons. The
number of variants grows with line length, so they are generated only for a line's first occurrence, and only
if it shares a segment with another line; the remaining lines provably have no near-duplicate.

The smaller side of every join grows with the corpus, so shuffled hash joins are used to avoid both
broadcasting that side and sorting the larger one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwalk.llm.arrays import (
    Batches,
    as_bytes,
    to_list_array,
    chunk_by_size,
    explode_indices,
    hash_words,
    counts_to_offsets,
    scramble,
    split_batches_by_bytes,
    split_words,
)
from clickwalk.llm.frames import deduplicate_by_id, salted_join, store
from clickwalk.sinks.scratch import scratch_scope

_BATCH_BYTES = 1 << 20
_VARIANTS_PER_STEP = 1 << 17

_LINE_KEY = ["doc_id", "line_no"]
_LINE_SCHEMA = "doc_id long, line_no int, digest binary, parts array<long>"
_VARIANT_SCHEMA = "doc_id long, line_no int, key long"
_DISTANCE_SCHEMA = (
    "doc_id long, line_no int, earlier struct<doc_id long, line_no int>, distance int"
)


def edit_distance(left: Sequence, right: Sequence, limit: int) -> int:
    """Return the Levenshtein distance, capped at ``limit + 1``, in time linear in the length (Ukkonen, 1985)."""
    # Furthest position reached in `left` on each diagonal, using the edits made so far.
    furthest = {0: -1}
    for edits in range(limit + 1):
        prev, furthest = furthest, {}
        for diag in range(max(-edits, -len(left)), min(edits, len(right)) + 1):
            end = min(len(left), len(right) - diag)
            pos = min(
                end,
                max(
                    prev.get(diag, -2) + 1,
                    prev.get(diag - 1, -2),
                    prev.get(diag + 1, -2) + 1,
                ),
            )
            while pos < end and left[pos] == right[pos + diag]:
                pos += 1
            furthest[diag] = pos
        if furthest.get(len(right) - len(left)) == len(left):
            return edits
    return limit + 1


class HashedSequences:
    """Concatenated sequences of hashed symbols, with constant-time hashing of any slice.

    A sequence's hash is the sum of its symbols, each multiplied by a random positional weight. Prefix sums with the
    weights shifted by up to ``max_edits`` positions give the hash of any slice after deletions or insertions.
    """

    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, max_edits: int
    ) -> None:
        self._symbols = symbols
        self._lengths = lengths
        self._max_edits = max_edits
        self._firsts = counts_to_offsets(lengths)
        self._places = explode_indices(lengths)[1]
        self._weights = scramble(
            np.arange(lengths.max(initial=0) + 2 * max_edits)
        ) | np.uint64(1)
        self._sums: dict[int, np.ndarray] = {}

    def _hash(
        self, seq_ids: np.ndarray, start: np.ndarray, end: np.ndarray, shift: int
    ) -> np.ndarray:
        """Hash the given slices as if they were shifted left by ``shift`` positions."""
        if shift not in self._sums:
            weighted = (
                self._symbols * self._weights[self._max_edits - shift :][self._places]
            )
            self._sums[shift] = np.cumulative_sum(weighted, include_initial=True)
        offsets = self._firsts[seq_ids]
        return self._sums[shift][offsets + end] - self._sums[shift][offsets + start]

    def part_keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each sequence's segment keys, starts and ends. Any two sequences within ``max_edits`` share a key.

        If the shorter of two such sequences is split into ``max_edits + 1`` segments, at least one is unedited and
        occurs in the other sequence at nearly the same position (Li et al., "Pass-Join", 2011).
        """
        max_edits = self._max_edits
        seq_ids = np.arange(len(self._lengths))
        keys = []
        for len_diff in range(max_edits + 1):
            length = np.maximum(self._lengths - len_diff, 0)
            for part in range(max_edits + 1):
                for shift in range(
                    max(-part, len_diff - max_edits + part),
                    min(part, len_diff + max_edits - part) + 1,
                ):
                    boundaries = (
                        length * boundary // (max_edits + 1) + shift
                        for boundary in (part, part + 1)
                    )
                    start, end = (
                        np.clip(boundary, 0, self._lengths) for boundary in boundaries
                    )
                    key = self._hash(seq_ids, start, end, shift) + scramble(
                        ~(length * (max_edits + 1) + part)
                    )
                    keys.append((key.view(np.int64), start, end))
        return tuple(np.column_stack(column) for column in zip(*keys, strict=True))

    def variant_keys(
        self, fixed_start: np.ndarray, fixed_end: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of sequence indices and keys for all variants that leave the fixed span unchanged.

        A variant has ``max_edits`` gaps, each marking a deletion in this sequence or a possible one in another.
        Gap positions are part of the key, so two sequences share a key if and only if they are within ``max_edits``
        (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007).
        """

        def mark_gaps(
            seq_ids: np.ndarray,
            start: np.ndarray,
            key: np.ndarray,
            gaps: int,
            deleted: int,
        ) -> Iterator:
            length = self._lengths[seq_ids]
            if gaps == self._max_edits:
                yield seq_ids, (key + self._hash(seq_ids, start, length, deleted)).view(
                    np.int64
                )
                return
            for deletes in (0, 1):
                n_positions = length - start + 1 - deletes
                for chunk in chunk_by_size(n_positions, _VARIANTS_PER_STEP):
                    parent, pos = explode_indices(n_positions[chunk])
                    parent += chunk.start
                    pos += start[parent]
                    is_editable = (pos + deletes <= fixed_start[seq_ids[parent]]) | (
                        pos >= fixed_end[seq_ids[parent]]
                    )
                    parent = parent[is_editable]
                    pos = pos[is_editable]
                    prefix_key = key[parent] + self._hash(
                        seq_ids[parent], start[parent], pos, deleted
                    )
                    prefix_key += scramble(~(pos - deleted))
                    yield from mark_gaps(
                        seq_ids[parent],
                        pos + deletes,
                        prefix_key,
                        gaps + 1,
                        deleted + deletes,
                    )

        count = len(self._lengths)
        return mark_gaps(
            np.arange(count),
            np.zeros(count, np.int64),
            np.zeros(count, np.uint64),
            0,
            0,
        )


@dataclass(frozen=True)
class LineSimilarity:
    """Criteria for treating two lines as duplicates. Whitespace only separates words, so indentation is ignored.

    Attributes:
        unit: The unit that one edit inserts, deletes or replaces.
        max_edits: Maximum edit distance. A line of n units has about (2n) ** max_edits variants.
        min_length: Minimum length for fuzzy matching, since one edit changes too much of a shorter line. Lines with
            fewer words are compared with each other by character; lines with fewer characters must match exactly.
    """

    unit: Literal["word", "character"] = "word"
    max_edits: int = 1
    min_length: int = 8

    def __post_init__(self) -> None:
        if (
            self.unit not in ("word", "character")
            or not 0 <= self.max_edits < self.min_length
        ):
            raise ValueError(
                "unit must be 'word' or 'character', and max_edits must lie in [0, min_length)"
            )

    def sequences(
        self, words: pa.Array, counts: np.ndarray
    ) -> tuple[HashedSequences, np.ndarray]:
        """Return tokenized lines as hashed word or character sequences, along with their lengths."""
        use_chars = (counts < self.min_length) | (self.unit == "character")
        char_lines = pc.binary_join(to_list_array(words, counts).filter(use_chars), " ")
        code_points = np.frombuffer(
            "".join(char_lines.to_pylist()).encode("utf-32-le"), np.uint32
        )
        lengths = counts.copy()
        lengths[use_chars] = pc.utf8_length(char_lines).to_numpy()
        is_character = np.repeat(use_chars, lengths)
        symbols = np.empty(lengths.sum(), np.uint64)
        symbols[is_character] = scramble(scramble(code_points))
        symbols[~is_character] = hash_words(words)[~np.repeat(use_chars, counts)]
        return HashedSequences(symbols, lengths, self.max_edits), lengths

    def distance(self, left: bytes, right: bytes) -> int:
        """Return the edit distance between two lines, capped at ``max_edits + 1``."""

        def tokenize(line: bytes) -> Sequence:
            words = line.split()
            return (
                words
                if self.unit == "word" and len(words) >= self.min_length
                else b" ".join(words).decode()
            )

        return edit_distance(tokenize(left), tokenize(right), self.max_edits)


def _fingerprint_lines(batches: Batches, similarity: LineSimilarity) -> Batches:
    """Compute the digest and segment keys of every non-blank line."""
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        lines = pc.split_pattern(batch["text"], "\n")
        row, line_no = explode_indices(pc.list_value_length(lines).to_numpy())
        words, counts = split_words(lines.flatten())
        normalized = as_bytes(pc.binary_join(to_list_array(words, counts), " "))
        sequences, lengths = similarity.sequences(words, counts)
        meets_min_length = lengths >= similarity.min_length
        keys, _, _ = sequences.part_keys()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                "line_no": line_no.astype(np.int32),
                "digest": pa.array(
                    [hashlib.sha256(line).digest()[:16] for line in normalized],
                    pa.binary(),
                ),
                "parts": to_list_array(
                    keys[meets_min_length].ravel(), meets_min_length * keys.shape[1]
                ),
            }
        ).filter(counts > 0)


def _generate_variants(batches: Batches, similarity: LineSimilarity) -> Batches:
    """Generate each line's variant keys, skipping the intersection of its shared segments, where no match differs."""
    for batch in split_batches_by_bytes(batches, "line", _BATCH_BYTES):
        sequences, _ = similarity.sequences(*split_words(batch["line"]))
        _, starts, ends = sequences.part_keys()
        counts = pc.list_value_length(batch["shared_parts"]).to_numpy()
        shared = (
            explode_indices(counts)[0],
            batch["shared_parts"].flatten().to_numpy(),
        )
        offsets = counts_to_offsets(counts)[:-1]
        fixed_span = np.maximum.reduceat(starts[shared], offsets), np.minimum.reduceat(
            ends[shared], offsets
        )
        for row, key in sequences.variant_keys(*fixed_span):
            yield batch.select(_LINE_KEY).take(row).append_column("key", pa.array(key))


def _compute_distances(batches: Batches, similarity: LineSimilarity) -> Batches:
    for batch in split_batches_by_bytes(batches, "line", _BATCH_BYTES):
        distances = map(
            similarity.distance,
            as_bytes(batch["line"]),
            as_bytes(batch["earlier_line"]),
        )
        yield batch.select([*_LINE_KEY, "earlier"]).append_column(
            "distance", pa.array(distances, pa.int32())
        )


def _find_candidates(first_occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Return lines that share a segment with another line, with their text and the shared segments' indices."""
    segments = first_occurrences.select(
        "earlier.*", F.posexplode("parts").alias("part", "key")
    )
    shared_keys = store(segments.groupBy("key").count().where(F.col("count") > 1))
    candidates_by_doc = (
        salted_join(
            segments,
            shared_keys.hint("shuffle_hash"),
            ["key"],
            spread_by=_LINE_KEY,
            how="left_semi",
        )
        .repartition("doc_id")
        .groupBy(*_LINE_KEY)
        .agg(F.collect_list("part").alias("shared_parts"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("line_no", "shared_parts")).alias("wanted"))
    )
    return (
        texts.join(candidates_by_doc.hint("shuffle_hash"), "doc_id")
        .select("doc_id", "wanted", F.split("text", "\n").alias("lines"))
        .select("doc_id", "lines", F.inline("wanted"))
        .select(
            *_LINE_KEY, "shared_parts", F.get("lines", F.col("line_no")).alias("line")
        )
    )


def _find_near_duplicate_lines(
    candidates: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return candidates within ``max_edits`` of an earlier candidate, each with its earliest match."""
    line_id = F.struct(*_LINE_KEY)
    variants = candidates.mapInArrow(
        partial(_generate_variants, similarity=similarity), _VARIANT_SCHEMA
    )
    key_stats = variants.groupBy("key").agg(
        F.min(line_id).alias("earlier"), F.count("*").alias("count")
    )
    shared_keys = store(key_stats.where(F.col("count") > 1))
    pairs = (
        salted_join(
            variants, shared_keys.hint("shuffle_hash"), ["key"], spread_by=_LINE_KEY
        )
        .where(line_id != F.col("earlier"))
        .select(*_LINE_KEY, "earlier")
        .distinct()
    )
    match_counts = shared_keys.groupBy("earlier").agg(F.sum("count").alias("count"))
    earlier_lines = candidates.select(
        line_id.alias("earlier"), F.col("line").alias("earlier_line")
    )
    return (
        salted_join(
            pairs, earlier_lines, ["earlier"], spread_by=_LINE_KEY, counts=match_counts
        )
        .join(candidates.select(*_LINE_KEY, "line"), _LINE_KEY)
        .mapInArrow(
            partial(_compute_distances, similarity=similarity), _DISTANCE_SCHEMA
        )
        .where(F.col("distance") <= similarity.max_edits)
        .groupBy(*_LINE_KEY)
        .agg(
            F.min("earlier").alias("earlier"),
            F.min_by("distance", "earlier").alias("distance"),
        )
    )


def find_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Find lines within the edit distance threshold of an earlier line, which may itself be a duplicate.

    Lines are split on line feeds, zero-indexed and ordered by ``doc_id``, then line number. They are compared in
    full regardless of length. Blank lines are never duplicates, so null or empty text has none. Rows with a null
    ``doc_id`` are dropped, and rows sharing a ``doc_id`` are deduplicated, keeping the maximum text. Other
    columns are ignored, and empty input produces empty output.

    Returns:
        ``doc_id``, ``line_no``, a struct of the same fields for the ``earlier`` line, and their ``distance``. Exact
        duplicates reference the first occurrence; near-duplicates reference the earliest line within the threshold.
    """
    texts = deduplicate_by_id(
        docs.select(
            F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
        )
    )
    line_id = F.struct(*_LINE_KEY)
    with scratch_scope() as keep:
        lines = store(
            texts.mapInArrow(
                partial(_fingerprint_lines, similarity=similarity), _LINE_SCHEMA
            )
        )
        first_occurrences = store(
            lines.groupBy("digest").agg(
                F.min(line_id).alias("earlier"),
                F.count("*").alias("count"),
                F.first("parts").alias("parts"),
            )
        )
        duplicate_digests = first_occurrences.where(F.col("count") > 1).drop("parts")
        exact_duplicates = (
            salted_join(
                lines,
                duplicate_digests.hint("shuffle_hash"),
                ["digest"],
                spread_by=_LINE_KEY,
            )
            .where(line_id != F.col("earlier"))
            .select(*_LINE_KEY, "earlier", F.lit(0).alias("distance"))
        )
        near_duplicates = _find_near_duplicate_lines(
            store(_find_candidates(first_occurrences, texts)), similarity
        )
        return keep(store(exact_duplicates.unionByName(near_duplicates)))


def drop_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Remove the given ``lines`` (``doc_id``, ``line_no``) from each document's ``text``.

    IDs are handled as in :func:`find_duplicate_lines`. Text with no lines to remove is unchanged, even if null.

    Returns:
        One row per document: ``document``, a struct of all input columns regardless of name, with the updated
        text; and ``n_removed``, the number of lines removed.
    """
    dropped = lines.groupBy("doc_id").agg(
        F.collect_set(F.col("line_no").cast("int")).alias("dropped")
    )

    def rebuild_text(doc_lines: Column) -> Column:
        kept_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(doc_lines) - 1), "dropped"
        )
        return F.array_join(
            F.transform(kept_line_nos, lambda line_no: doc_lines[line_no]), "\n"
        )

    # Bind the split text to a lambda argument to evaluate it once. A column could be inlined and re-split per line.
    new_text = F.when(
        F.col("dropped").isNotNull(),
        F.transform(F.array(F.split("document.text", "\n")), rebuild_text)[0],
    )
    return (
        deduplicate_by_id(docs)
        .select("doc_id", F.struct("*").alias("document"))
        .join(dropped.hint("shuffle_hash"), "doc_id", "left")
        .select(
            F.col("document")
            .withField("text", F.coalesce(new_text, "document.text"))
            .alias("document"),
            F.coalesce(F.array_size("dropped"), F.lit(0))
            .cast("long")
            .alias("n_removed"),
        )
    )


def deduplicate_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within one word edit of an earlier line, or one character edit for short lines."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_lines(docs, find_duplicate_lines(docs)).select(
        "document.*", "n_removed"
    )


def write_without_repeated_lines(
    spark: SparkSession, data_dir: str, output_dir: str
) -> None:
    """Write the deduplicated ``documents``, plus ``removed_lines``, mapping each removed line to its earlier match."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    duplicates = find_duplicate_lines(docs)
    duplicates.write.parquet(f"{output_dir}/removed_lines.parquet")
    drop_lines(docs, duplicates).select("document.*").write.parquet(
        f"{output_dir}/documents.parquet"
    )
