"""Exact substring deduplication using suffix indexes that are built per shard and then merged.

A *window* is a byte string of exactly the minimum length. A single suffix index over the corpus would shuffle
all suffixes once per byte of that length, so the windows are first partitioned into groups that cannot
match each other, each small enough for one task:

1. A window's *anchor* is its minimizer (the substring with the smallest hash), so equal windows have equal
   anchors. Adjacent windows usually share an anchor and are processed together as one *segment*.
2. A segment with a unique anchor contains no duplicates. The remaining segments are deduplicated by content.
3. Segments that share an anchor are shuffled to the same task, which builds a Burrows-Wheeler transform (BWT)
   per shard and merges them. Consecutive rows with a window-length common prefix are one repeated window.
   Segments of a skewed anchor that would overload a task are first split again using longer anchors.
4. The earliest position in each such range of rows is the first occurrence. All other windows are removed.

Hashes are used only for partitioning. Window equality is always decided by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwalk.llm.arrays import (
    Batches,
    to_list_array,
    byte_lengths,
    byte_view,
    chunk_by_size,
    counts_to_offsets,
    runs,
    split_batches_by_bytes,
)
from clickwalk.llm.frames import deduplicate_by_id, salted_join, store
from clickwalk.sinks.scratch import release, scratch_scope

# A run of windows is packed into one integer: its start offset, followed by this many bits for the window count.
_COUNT_BITS = 16
_RUN_SCHEMA = "doc_id long, run long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start long, length long>>, kept binary"

# Terminates every string in a shard. Terminators sort before all other symbols, and by position among themselves.
END_SYMBOL = 0

_BATCH_BYTES = 2 << 20
_SEGMENTS_PER_GROUP = 1 << 13
_MIN_LENGTHS = range(8, 1 << _COUNT_BITS)
# Two ranks and an index are packed into one sort key, which limits a shard to about a million symbols.
_RANK_BITS = 21
# The next three limits keep a task's arrays within the CPU cache.
_WINDOWS_PER_SCAN = 1 << 15
_SHARD_BYTES = 1 << 13
_MERGE_BYTES = 1 << 15
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class BurrowsWheelerTransform(NamedTuple):
    """Sorted suffixes, each given by its preceding symbol (``precedes``) and start position (``starts``)."""

    precedes: np.ndarray
    starts: np.ndarray


def compute_shard_bwt(
    symbols: np.ndarray, positions: np.ndarray
) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard by prefix doubling. ``positions`` holds each symbol's original position."""
    is_end = symbols == END_SYMBOL
    indices = np.arange(len(symbols))
    rank = np.where(is_end, np.cumsum(is_end), symbols.astype(np.int64) + len(symbols))
    prefix_length = 1
    while True:
        keys = rank << 2 * _RANK_BITS | indices
        keys[:-prefix_length] |= rank[prefix_length:] << _RANK_BITS
        keys.sort()
        order = keys & (1 << _RANK_BITS) - 1
        rank_pairs = keys >> _RANK_BITS
        differs = rank_pairs[1:] != rank_pairs[:-1]
        if differs.all():
            return BurrowsWheelerTransform(symbols[order - 1], positions[order])
        rank[order] = counts_to_offsets(differs)
        prefix_length *= 2


def merge_bwts(
    shards: Sequence[BurrowsWheelerTransform], depth: int
) -> tuple[BurrowsWheelerTransform, np.ndarray]:
    """Merge per-shard BWTs by interleaving their rows until they are sorted by the first ``depth`` symbols.

    Suffixes are never compared directly. Each pass bucket-sorts the current interleave by preceding symbol, giving
    the interleave for prefixes that are one symbol longer (Holt and McMillan, "Merging of multi-string BWTs", 2014).
    The pass in which a row first differs from the previous row gives their longest common prefix (LCP). Later passes
    skip rows that differ from both neighbours (Egidi and Manzini, "Lightweight BWT and LCP merging", 2017).

    Returns:
        The merged BWT and its LCP array, capped at ``depth``.
    """
    precedes, starts = (np.concatenate(column) for column in zip(*shards, strict=True))
    # The last-to-first (LF) mapping takes each row to the row in the same shard whose suffix is one symbol longer.
    lf_mapping = np.empty(len(precedes), np.intp)
    for offset, shard in zip(
        counts_to_offsets([len(shard.starts) for shard in shards]), shards, strict=False
    ):
        lf_mapping[offset + np.argsort(shard.precedes, kind="stable")] = (
            offset + np.arange(len(shard.starts))
        )
    bucket = np.empty_like(precedes)
    bucket[lf_mapping] = precedes

    interleave = np.argsort(bucket, kind="stable")
    rows = interleave.copy()
    positions = np.arange(len(bucket))
    first_symbols = bucket[interleave]
    is_tied = (first_symbols == np.roll(first_symbols, 1)) & (
        first_symbols != END_SYMBOL
    )
    lcp = is_tied * depth
    for length in range(1, depth):
        is_active = is_tied.copy()
        is_active[:-1] |= is_tied[1:]
        resolved = np.flatnonzero(~is_active)
        interleave[positions[resolved]] = rows[resolved]
        # Resolved rows sort into the first bucket and are dropped. A stable sort on single bytes is a counting sort.
        bucket[rows[resolved]] = END_SYMBOL
        rows = lf_mapping.take(rows)
        order = bucket.take(rows).argsort(kind="stable")[len(resolved) :]
        rows = rows.take(order)
        block_ids = np.cumsum(~is_tied, dtype=np.int32).take(order)
        positions = positions[is_active]
        is_tied = is_tied[is_active]
        new_boundaries = 1 + np.flatnonzero(
            is_tied[1:] & (block_ids[1:] != block_ids[:-1])
        )
        is_tied[new_boundaries] = False
        lcp[positions[new_boundaries]] = length
    interleave[positions] = rows
    return BurrowsWheelerTransform(precedes[interleave], starts[interleave]), lcp


class _Segments(NamedTuple):
    """Runs of windows that share an anchor. ``position`` is an offset into the batch's concatenated texts."""

    anchor: np.ndarray
    row: np.ndarray
    position: np.ndarray
    windows: np.ndarray


def _doubling_steps(width: int, target_width: int) -> list[int]:
    """Return the shifts that widen a sliding aggregate from ``width`` to ``target_width`` items."""
    steps = []
    while width < target_width:
        steps.append(min(width, target_width - width))
        width += steps[-1]
    return steps


def _find_anchors(
    data: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position of each window's anchor and the hashes of all candidate anchors."""
    hashes = np.ndarray(len(data) - 7, np.uint64, data, strides=1) * _ODD_MULTIPLIER
    for step in _doubling_steps(8, anchor_length):
        hashes ^= hashes >> 29
        hashes = hashes[:-step] * _ODD_MULTIPLIER + hashes[step:]
    # Pack the position into the low bits so that the minimum also gives the argmin, with ties going to the leftmost.
    keys = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(1, length - anchor_length + 1):
        keys = np.minimum(keys[:-step], keys[step:])
    return keys.astype(np.uint32), hashes


def _split_into_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_length: int
) -> _Segments:
    """Split concatenated texts into segments. A text's segments do not depend on the adjacent texts."""
    anchor_starts = np.full(len(data), -1)
    anchor_hashes = np.empty(len(data), np.uint64)
    for start in range(0, len(data) - length + 1, _WINDOWS_PER_SCAN):
        indices, hashes = _find_anchors(
            data[start : start + _WINDOWS_PER_SCAN + length - 1], length, anchor_length
        )
        anchor_starts[start : start + len(indices)] = indices + np.int64(start)
        anchor_hashes[start : start + len(hashes)] = hashes
    for start, end in zip(
        np.maximum(offsets[:-1], offsets[1:] - length + 1), offsets[1:], strict=True
    ):
        anchor_starts[start:end] = -1
    position, n_windows = runs(anchor_starts)
    is_within_text = anchor_starts[position] >= 0
    position = position[is_within_text]
    n_windows = n_windows[is_within_text]
    row = np.searchsorted(offsets, position, side="right") - 1
    return _Segments(
        anchor_hashes[anchor_starts[position]].view(np.int64), row, position, n_windows
    )


def _decode_runs(
    run_lists: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack each row's runs into batch-relative start positions and window counts."""
    starts, n_windows = np.divmod(run_lists.flatten().to_numpy(), 1 << _COUNT_BITS)
    return (
        np.repeat(offsets[:-1], pc.list_value_length(run_lists).fill_null(0).to_numpy())
        + starts,
        n_windows,
    )


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, lengths = runs(mask)
    return starts[mask[starts]], lengths[mask[starts]]


def _coverage_mask(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside the given ranges, which must not overlap."""
    boundaries = np.sort(np.concatenate([[0, size], starts, starts + lengths]))
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def _extract_anchors(batches: Batches, length: int, anchor_length: int) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        data, offsets = byte_view(batch["text"])
        anchor, row, position, n_windows = _split_into_segments(
            data, offsets, length, anchor_length
        )
        run = (position - offsets[row]) << _COUNT_BITS | n_windows
        yield pa.record_batch(
            {"anchor": anchor, "doc_id": batch["doc_id"].take(row), "run": run}
        )


def _extract_shared_segments(
    batches: Batches, length: int, anchor_length: int
) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        data, offsets = byte_view(batch["text"])
        segments = _split_into_segments(data, offsets, length, anchor_length)
        is_shared = ~np.isin(
            segments.position, _decode_runs(batch["runs"], offsets)[0], kind="table"
        )
        anchor, row, position, n_windows = (column[is_shared] for column in segments)
        text, ends = data.tobytes(), position + n_windows + length - 1
        content = [
            text[start:end]
            for start, end in zip(position.tolist(), ends.tolist(), strict=True)
        ]
        yield pa.record_batch(
            {
                "anchor": anchor,
                "doc_id": batch["doc_id"].take(row),
                "start": batch["start"].to_numpy()[row] + position - offsets[row],
                "content": pa.array(content, pa.binary()),
            }
        )


def _find_first_window_runs(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the runs of first-occurrence windows within ``segments``, which must be sorted by anchor."""
    position_order = pc.sort_indices(
        segments, [("doc_id", "ascending"), ("start", "ascending")]
    ).to_numpy()
    segments = segments.take(position_order)
    data, offsets = byte_view(segments["content"])
    # UTF-8 never uses byte 255, so adding one safely frees 0 for the end symbol.
    symbols = np.insert(data + 1, offsets[1:], END_SYMBOL)
    offsets = offsets + np.arange(len(offsets))
    # Spread each anchor's segments round-robin across shards so that the merge handles their long common prefixes.
    shard_count = min(len(segments), max(2, len(symbols) // _SHARD_BYTES))
    shard_ids = np.repeat(position_order % shard_count, np.diff(offsets))
    shards = (np.flatnonzero(shard_ids == shard) for shard in range(shard_count))
    merged, lcp = merge_bwts(
        [compute_shard_bwt(symbols[shard], shard) for shard in shards], length
    )

    is_first = np.zeros(len(symbols), bool)
    is_first[np.minimum.reduceat(merged.starts, np.flatnonzero(lcp < length))] = True
    position, n_windows = _find_true_runs(
        is_first & _coverage_mask(offsets[:-1], np.diff(offsets) - length, len(symbols))
    )
    row = np.searchsorted(offsets, position, side="right") - 1
    start = segments["start"].to_numpy()[row] + position - offsets[row]
    return pa.record_batch(
        {
            "doc_id": segments["doc_id"].take(row),
            "run": start << _COUNT_BITS | n_windows,
        }
    )


def _find_first_windows(group: pa.Table, length: int) -> pa.Table:
    """Find the first-occurrence windows in a group of distinct segments, processing anchors in chunks."""
    (segments,) = group.sort_by("anchor").combine_chunks().to_batches()
    _, counts = runs(segments["anchor"].to_numpy())
    has_shared_anchor = np.repeat(counts > 1, counts)
    unique = segments.filter(~has_shared_anchor)
    shared = segments.filter(has_shared_anchor)
    n_windows = byte_lengths(unique["content"]) - length + 1
    results = [
        pa.record_batch(
            {
                "doc_id": unique["doc_id"],
                "run": unique["start"].to_numpy() << _COUNT_BITS | n_windows,
            }
        )
    ]
    row_offsets = counts_to_offsets(counts[counts > 1])
    for chunk in chunk_by_size(
        np.diff(counts_to_offsets(byte_lengths(shared["content"]))[row_offsets]),
        _MERGE_BYTES,
    ):
        results.append(
            _find_first_window_runs(
                shared[row_offsets[chunk.start] : row_offsets[chunk.stop]], length
            )
        )
    return pa.Table.from_batches(results)


def _remove_repeated_bytes(batches: Batches, length: int) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        data, offsets = byte_view(batch["text"])
        is_window = _coverage_mask(
            offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0), len(data)
        )
        starts, n_windows = _find_true_runs(
            is_window
            & ~_coverage_mask(*_decode_runs(batch["runs"], offsets), len(data))
        )
        ends = starts + n_windows + length - 1
        row = np.searchsorted(offsets, starts, side="right") - 1

        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (starts[1:] > ends[:-1]) | (row[1:] != row[:-1])
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        row = row[is_span_start]
        spans = pa.StructArray.from_arrays(
            [starts - offsets[row], ends - starts], ["start", "length"]
        )
        span_counts = np.bincount(row, minlength=len(batch))

        kept_offsets = (
            offsets - counts_to_offsets(ends - starts)[counts_to_offsets(span_counts)]
        )
        buffers = [
            None,
            pa.py_buffer(kept_offsets),
            pa.py_buffer(data[~_coverage_mask(starts, ends - starts, len(data))]),
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": to_list_array(spans, span_counts),
                "kept": pa.Array.from_buffers(
                    pa.large_binary(), len(batch), buffers
                ).cast(pa.binary()),
            }
        )


def _get_first_occurrences(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the earliest ``doc_id`` and ``start`` for each key."""
    grouped_df = df.groupBy(*keys).agg(
        F.min(F.struct("doc_id", "start")).alias("place")
    )
    return grouped_df.select("*", "place.*").drop("place")


def _collect_runs_by_document(runs_df: DataFrame) -> DataFrame:
    # Repartition first, since map-side partial aggregation into lists would barely reduce the shuffle size.
    return (
        runs_df.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("run").alias("runs"))
    )


def _find_unique_runs(
    texts_df: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return the window runs whose anchor occurs only once in the corpus."""
    extract_anchors = partial(
        _extract_anchors, length=length, anchor_length=anchor_length
    )
    anchors_df = texts_df.mapInArrow(extract_anchors, f"anchor long, {_RUN_SCHEMA}")
    run_aggs = [F.min(name).alias(name) for name in ("doc_id", "run")]
    return (
        anchors_df.groupBy("anchor")
        .agg(F.count("*").alias("n"), *run_aggs)
        .where(F.col("n") == 1)
        .drop("anchor", "n")
    )


def _find_first_shared_runs(
    annotated_df: DataFrame, length: int, anchor_length: int, max_rivals: int
) -> DataFrame:
    """Find the first occurrences among the windows that ``annotated_df`` does not list as unique.

    The ``start`` column of ``annotated_df`` is the offset of each ``text`` within its document.
    """
    extract_segments = partial(
        _extract_shared_segments, length=length, anchor_length=anchor_length
    )
    occurrences_df = store(
        annotated_df.mapInArrow(
            extract_segments, "anchor long, doc_id long, start long, content binary"
        )
    )
    segments_df = store(_get_first_occurrences(occurrences_df, "anchor", "content"))
    release(occurrences_df)
    group_key = F.pmod(
        F.xxhash64("anchor"), F.lit(1 + segments_df.count() // _SEGMENTS_PER_GROUP)
    )

    def find_first_runs(df: DataFrame) -> DataFrame:
        return df.groupBy(group_key).applyInArrow(
            lambda table: _find_first_windows(table, length), _RUN_SCHEMA
        )

    hot_keys_df = store(
        segments_df.groupBy("anchor").count().where(F.col("count") > max_rivals)
    )
    if anchor_length == length or hot_keys_df.isEmpty():
        return find_first_runs(segments_df)
    # A phrase that occurs in many contexts is a hot key. A longer anchor includes some context, reducing the skew.
    non_skewed_df, skewed_df = (
        salted_join(
            segments_df, hot_keys_df, ["anchor"], spread_by=["doc_id", "start"], how=how
        )
        for how in ("left_anti", "left_semi")
    )
    resplit_df = skewed_df.select(
        "doc_id",
        "start",
        F.col("content").alias("text"),
        F.array().cast("array<long>").alias("runs"),
    )
    return find_first_runs(non_skewed_df).union(
        _find_first_shared_runs(
            resplit_df, length, min(2 * anchor_length, length), max_rivals
        )
    )


def remove_repeated_passages(
    docs_df: DataFrame, min_length: int = 100, max_rivals: int = 4096
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs earlier in the corpus.

    Texts are processed as UTF-8 bytes without truncation, and null is treated as empty. Occurrences are ordered by
    ``doc_id``, then by offset, and may overlap within a document. Matches never cross document boundaries and are
    always evaluated against the original input. Rows with a null ``doc_id`` are dropped; rows that share one are
    deduplicated, keeping the greatest text. Other columns are ignored, and empty input gives empty output.

    Args:
        max_rivals: Maximum number of distinct segments per anchor that a task indexes. Above this, the anchor's
            segments are split again using longer anchors. Affects performance only, never the result.

    Returns:
        One row per document: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as ``start`` and ``length``,
        and the ``kept`` bytes. A removal can split a multi-byte character; use ``make_valid_utf8`` to repair it.
    """
    if min_length not in _MIN_LENGTHS:
        raise ValueError(
            f"min_length must lie between {_MIN_LENGTHS[0]} and {_MIN_LENGTHS[-1]} bytes"
        )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    texts_df = deduplicate_by_id(
        docs_df.select(F.col("doc_id").cast("long"), text_bytes.alias("text"))
    )
    anchor_length = max(8, min_length // 3)
    unique_runs_df = store(
        _collect_runs_by_document(
            _find_unique_runs(texts_df, min_length, anchor_length)
        )
    )
    # Use shuffle hash joins to avoid sorting the texts.
    annotated_df = texts_df.join(unique_runs_df.hint("shuffle_hash"), "doc_id", "left")
    with scratch_scope() as keep:
        shared_runs_df = _find_first_shared_runs(
            annotated_df.withColumn("start", F.lit(0)),
            min_length,
            anchor_length,
            max_rivals,
        )
        first_runs_df = keep(store(_collect_runs_by_document(shared_runs_df)))
    return (
        annotated_df.join(
            first_runs_df.withColumnRenamed("runs", "more_runs").hint("shuffle_hash"),
            "doc_id",
            "left",
        )
        .select(
            "doc_id",
            "text",
            F.flatten(F.array_compact(F.array("runs", "more_runs"))).alias("runs"),
        )
        .mapInArrow(partial(_remove_repeated_bytes, length=min_length), _RESULT_SCHEMA)
    )


def summarize_passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal counts for repeats of at least 100 bytes, with a digest of the remaining bytes."""
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(docs_df, min_length=100).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def write_without_repeated_passages(
    spark: SparkSession, data_dir: str, output_dir: str
) -> None:
    """Write each document's deduplicated text and removed spans to Parquet."""
    deduplicated_df = remove_repeated_passages(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    deduplicated_df.select("doc_id", text.alias("text"), "removed").write.parquet(
        output_dir
    )
