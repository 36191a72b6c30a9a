"""Detect periodic runs: spans in which a text repeats verbatim, as in spam or looping generator output.

Testing every period would be quadratic in the text length. Instead, each scale t = 4, 8, 16, ... uses a *string
synchronising set* (Kempa and Kociumaka, STOC 2019): about 2/t of the positions, sampled by the hashes of the next 2t
words so that equal contexts are sampled consistently. A run with a period from 2t to 4t - 1 then contains two sampled
positions with equal contexts, one period apart, so only the distances between such pairs are candidate periods.

A synchronising set excludes highly periodic regions, where it would have to sample every position. Runs with the
smallest periods are detected directly, and the runs found at each scale mark these regions for larger scales.
Hashes only generate candidates: every run is verified against the words, so a collision cannot change the result.
"""

from __future__ import annotations

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwalk.llm.arrays import (
    Batches,
    to_list_array,
    chunk_by_size,
    explode_indices,
    counts_to_offsets,
    scramble,
    split_batches_by_bytes,
    split_words,
)

_FIRST_SCALE = 4
_BATCH_BYTES = 1 << 19
_COMPARISONS_AT_ONCE = 1 << 20
_EXCLUDED_HASH = np.iinfo(np.uint64).max
_RUN_DTYPE = np.dtype([("start", np.int64), ("length", np.int64), ("period", np.int64)])
_RESULT_SCHEMA = "doc_id long, n_words long, runs array<struct<start long, length long, period long>>, collapsed string"


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def _to_cubic_runs(
    starts: np.ndarray, match_lengths: np.ndarray, periods: np.ndarray | int
) -> np.ndarray:
    """Convert spans of words that recur one period later into runs, keeping those of at least three periods."""
    runs = np.empty(len(starts), _RUN_DTYPE)
    runs["start"], runs["length"], runs["period"] = (
        starts,
        match_lengths + periods,
        periods,
    )
    return runs[match_lengths >= 2 * periods]


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any interval."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, np.minimum(starts, size), 1)
    np.add.at(deltas, np.minimum(ends, size), -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _is_within_known_run(
    known_runs: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the intervals contained in a single known run. ``known_runs`` must be sorted by start."""
    max_ends = np.maximum.accumulate(
        np.append(0, known_runs["start"] + known_runs["length"])
    )
    return max_ends[np.searchsorted(known_runs["start"], starts, "right")] >= ends


def _merge_primitive_runs(known_runs: np.ndarray, new_runs: np.ndarray) -> np.ndarray:
    """Merge in runs with larger periods, dropping any inside a known run, whose period they merely multiply."""
    new_runs = new_runs[
        ~_is_within_known_run(
            known_runs, new_runs["start"], new_runs["start"] + new_runs["length"]
        )
    ]
    merged = np.concatenate([known_runs, new_runs])
    return merged[np.lexsort((merged["period"], merged["start"]))]


def synchronising_set(
    window_hashes: np.ndarray, scale: int, known_runs: np.ndarray
) -> np.ndarray:
    """Return the positions where the first or last of the next ``scale + 1`` window hashes is the minimum.

    Windows with a period of at most ``scale / 3``, identified from ``known_runs``, are excluded.
    """
    dense = known_runs[
        (3 * known_runs["period"] <= scale) & (known_runs["length"] >= scale)
    ]
    is_periodic = _coverage_mask(
        dense["start"], dense["start"] + dense["length"] - scale + 1, len(window_hashes)
    )
    ranks = minima = np.where(is_periodic, _EXCLUDED_HASH, window_hashes >> 1)
    for shift in (1, *(1 << bit for bit in range(scale.bit_length() - 1))):
        minima = np.minimum(minima[:-shift], minima[shift:])
    return np.flatnonzero(
        ((ranks[:-scale] == minima) | (ranks[scale:] == minima))
        & (minima != _EXCLUDED_HASH)
    )


def _find_candidate_periods(
    sync_set: np.ndarray, context_hashes: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sampled positions whose context recurs within this scale's period range, and those periods."""
    bits = len(context_hashes).bit_length()
    keys = np.sort(
        context_hashes[sync_set] >> bits << bits | sync_set.astype(np.uint64)
    )
    context_hashes = keys >> bits
    sync_set = (keys & np.uint64((1 << bits) - 1)).astype(np.int64)
    left_idx = np.arange(len(keys))
    positions = []
    periods = []
    # Equal contexts are more than scale / 3 apart, so the loop terminates within a dozen iterations.
    for step in count(1):
        left_idx = left_idx[left_idx + step < len(keys)]
        left_idx = left_idx[context_hashes[left_idx + step] == context_hashes[left_idx]]
        distances = sync_set[left_idx + step] - sync_set[left_idx]
        left_idx = left_idx[distances < 4 * scale]
        distances = distances[distances < 4 * scale]
        positions.append(sync_set[left_idx[distances >= 2 * scale]])
        periods.append(distances[distances >= 2 * scale])
        if not len(left_idx):
            return np.concatenate(positions), np.concatenate(periods)


def _verify_candidate_periods(
    words: np.ndarray, positions: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Verify candidate periods against the words and return the maximal runs around the candidate positions.

    A run produces at least one candidate per period, so the intervals around its candidates overlap and extend
    past both of its ends. Overlapping intervals are merged and compared once, which keeps the work linear.
    """
    order = np.lexsort((positions, periods))
    positions = positions[order]
    periods = periods[order]
    lows = np.maximum(positions - periods, 0)
    highs = np.minimum(positions + 2 * periods, len(words) - periods)
    is_start = np.ones(len(order), bool)
    is_start[1:] = (periods[1:] != periods[:-1]) | (lows[1:] > highs[:-1])
    lows, periods, sizes = (
        lows[is_start],
        periods[is_start],
        highs[np.roll(is_start, -1)] - lows[is_start],
    )
    runs = [np.empty(0, _RUN_DTYPE)]
    for chunk in chunk_by_size(sizes, _COMPARISONS_AT_ONCE):
        # Append a sentinel position that never matches to separate each interval from the next.
        interval_idx, offset = explode_indices(sizes[chunk] + 1)
        word_idx = lows[chunk][interval_idx] + offset
        period = periods[chunk][interval_idx]
        starts, match_lengths = _find_true_runs(
            (words[word_idx] == words.take(word_idx + period, mode="clip"))
            & (offset < sizes[chunk][interval_idx])
        )
        runs.append(_to_cubic_runs(word_idx[starts], match_lengths, period[starts]))
    return np.concatenate(runs)


def find_cubic_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return all runs of at least three periods, sorted by start and period.

    The texts concatenated in ``words`` must be ordered by descending ``lengths`` and use disjoint word IDs.
    """
    runs = np.empty(0, _RUN_DTYPE)
    for period in range(1, 2 * _FIRST_SCALE):
        runs = _merge_primitive_runs(
            runs,
            _to_cubic_runs(*_find_true_runs(words[:-period] == words[period:]), period),
        )
    window_hashes, scale = scramble(words), 1
    while size := lengths[lengths >= 6 * scale].sum():
        window_hashes = window_hashes[: size - scale + 1]
        context_hashes = scramble(
            window_hashes[:-scale] * np.uint64(3) + window_hashes[scale:]
        )
        if scale >= _FIRST_SCALE:
            positions, periods = _find_candidate_periods(
                synchronising_set(window_hashes, scale, runs), context_hashes, scale
            )
            is_new = ~_is_within_known_run(
                runs, positions, positions + periods + 2 * scale
            )
            runs = _merge_primitive_runs(
                runs,
                _verify_candidate_periods(words, positions[is_new], periods[is_new]),
            )
        window_hashes, scale = context_hashes, 2 * scale
    return runs


def _find_runs_in_batches(
    batches: Batches, min_length: int, min_repeats: int
) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        words, lengths = split_words(batch["text"])
        order = np.argsort(-lengths, kind="stable")
        doc_idx, offset = explode_indices(lengths[order])
        words = words.take(counts_to_offsets(lengths)[order][doc_idx] + offset)
        lengths = lengths[order]
        # Give each text a disjoint range of word IDs so the whole batch can be searched as one sequence.
        runs = find_cubic_runs(
            words.dictionary_encode().indices.to_numpy() + doc_idx * len(words), lengths
        )
        runs = runs[
            runs["length"] >= np.maximum(min_length, min_repeats * runs["period"])
        ]
        start, length, period = (
            np.ascontiguousarray(runs[name]) for name in _RUN_DTYPE.names
        )
        run_structs = pa.StructArray.from_arrays(
            [offset[start], length, period], _RUN_DTYPE.names
        )
        keep_mask = ~_coverage_mask(start + period, start + length, len(words))
        columns = {
            "doc_id": batch["doc_id"].take(order),
            "n_words": lengths,
            "runs": to_list_array(
                run_structs, np.bincount(doc_idx[start], minlength=len(order))
            ),
            "collapsed": pc.binary_join(
                to_list_array(
                    words.filter(keep_mask),
                    np.bincount(doc_idx[keep_mask], None, len(order)),
                ),
                " ",
            ),
        }
        yield pa.record_batch(columns)


def find_periodic_runs(
    docs: DataFrame, min_length: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Find every run of at least ``min_length`` words and ``min_repeats`` periods in each row's full ``text``.

    A run is a periodic span of words that cannot be extended with the same minimal period. Runs may overlap and nest.
    Words are split on ASCII whitespace, indexed from 0 and compared exactly; a null or empty text has none.
    No shuffle is needed, and a text of n words takes O(n log n) time. Rows are processed independently, including
    duplicates and rows with a null ``doc_id``. Other columns are ignored, and empty input produces empty output.

    Returns:
        ``doc_id``, ``n_words``, ``runs`` (``start``, ``length`` and ``period``, sorted by start and then period) and
        ``collapsed``: the words left after removing all but the first period of each run, joined by single spaces.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be at least 3")
    find_runs = partial(
        _find_runs_in_batches, min_length=min_length, min_repeats=min_repeats
    )
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).mapInArrow(find_runs, _RESULT_SCHEMA)


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest exact length/period ratio (the first on ties), or null if there are no runs."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_repeats)


def write_collapsed_runs(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write the runs and collapsed text of each document that has at least one run."""
    doc_runs = find_periodic_runs(spark.read.parquet(f"{data_dir}/documents.parquet"))
    doc_runs.where(F.size("runs") > 0).write.parquet(output_dir)
