"""Exact document deduplication, ignoring whitespace.

Each partition counts its text fingerprints in quotient filters, one per fingerprint range, and the filters
are then merged by range. Only documents whose fingerprint occurs more than once are grouped by their bytes,
so a fingerprint collision costs an extra comparison but never drops a document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwalk.llm.arrays import (
    Batches,
    as_bytes,
    explode_indices,
    runs,
    split_batches_by_bytes,
)
from clickwalk.llm.frames import deduplicate_by_id, salted_join, store
from clickwalk.sinks.scratch import scratch_scope

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_BATCH_BYTES = 4 << 20
# A partition starts a new set of filters after this many Arrow batches of fingerprints.
_BATCHES_PER_FILTER = 256
_FINGERPRINTS_PER_RANGE = 1 << 20
_MIN_RANGE_BITS = 5
_MAX_FINGERPRINT_BITS = 60
_MAX_LOAD = 0.95
_FILTER_SCHEMA = "range long, bits long, remainder_bits long, occupied binary, run_ends binary, counters binary, slots binary"


def _pack_bitmap(positions: np.ndarray, size: int) -> bytes:
    flags = np.zeros(size, bool)
    flags[positions] = True
    return np.packbits(flags).tobytes()


def _unpack_bitmap(bitmap: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)


class CountingQuotientFilter(NamedTuple):
    """A compact, sorted multiset of ``bits``-bit fingerprints (Pandey et al., SIGMOD 2017).

    A fingerprint's leading bits (the quotient) select its home slot, and only the remainder is stored.
    Remainders with the same quotient form a sorted run, which starts at the home slot or right after the
    previous run. A count above one is stored in the slot after its remainder. Three bitmaps mark which
    quotients are ``occupied``, which slots are ``run_ends`` and which are ``counters``.
    """

    bits: int
    remainder_bits: int
    occupied: bytes
    run_ends: bytes
    counters: bytes
    slots: bytes

    @classmethod
    def from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> CountingQuotientFilter:
        """Build the smallest filter for ``fingerprints``, which must be non-empty, distinct and ascending."""
        entry_idx, is_counter = explode_indices(1 + (counts > 1))
        quotient_bits = min(bits, int(len(entry_idx) / _MAX_LOAD).bit_length())
        quotient, remainder = np.divmod(
            fingerprints[entry_idx], 1 << (bits - quotient_bits)
        )
        rank = np.arange(len(entry_idx))
        slot_idx = np.maximum.accumulate(quotient - rank) + rank
        slots = np.zeros(8 * (slot_idx[-1] // 8 + 1), "<i8")
        slots[slot_idx] = np.where(is_counter, counts[entry_idx], remainder)
        slot_bytes = (int(slots.max()).bit_length() + 7) // 8
        run_starts, run_lengths = runs(quotient)
        return cls(
            bits,
            bits - quotient_bits,
            _pack_bitmap(quotient, 1 << quotient_bits),
            _pack_bitmap(slot_idx[run_starts + run_lengths - 1], len(slots)),
            _pack_bitmap(slot_idx[is_counter == 1], len(slots)),
            slots.view(np.uint8).reshape(-1, 8)[:, :slot_bytes].tobytes(),
        )

    @classmethod
    def merge(cls, filters: Iterable[CountingQuotientFilter]) -> CountingQuotientFilter:
        """Merge ``filters`` and sum their counts. Quotients may get wider, but no fingerprint bits are lost."""
        filters = list(filters)
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.items() for cqf in filters), strict=True)
        )
        # The stable sort detects each filter's presorted run and only has to merge them.
        order = np.argsort(fingerprints, kind="stable")
        starts, _ = runs(fingerprints[order])
        return cls.from_sorted(
            fingerprints[order[starts]],
            np.add.reduceat(counts[order], starts),
            filters[0].bits,
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        counters = _unpack_bitmap(self.counters)
        packed_slots = np.frombuffer(self.slots, np.uint8).reshape(
            len(counters), len(self.slots) // len(counters)
        )
        slots = np.zeros(len(counters), "<i8")
        slots.view(np.uint8).reshape(-1, 8)[:, : packed_slots.shape[1]] = packed_slots

        quotients = np.flatnonzero(_unpack_bitmap(self.occupied))
        ends = np.flatnonzero(_unpack_bitmap(self.run_ends)) + 1
        starts = np.maximum(quotients, np.concatenate([[0], ends[:-1]]))
        run_idx, offset = explode_indices(ends - starts)
        values = slots[starts[run_idx] + offset]
        is_counter = counters[starts[run_idx] + offset]
        counts = np.where(np.roll(is_counter, -1), np.roll(values, -1), 1)
        return (quotients[run_idx] << self.remainder_bits | values)[
            ~is_counter
        ], counts[~is_counter]


def _compute_digests(batches: Batches) -> Batches:
    whitespace = _WHITE_SPACE.encode()
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        digests = [
            hashlib.sha256(text.translate(None, whitespace)).hexdigest()
            for text in as_bytes(batch["text"])
        ]
        lengths = pc.utf8_length(batch["text"]).cast(pa.int64())
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "length": lengths, "text_sha256": digests}
        )


def _find_duplicate_fingerprints(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Return fingerprints with a ``count`` above one. Even a hot key uses only two slots of a partition's filter."""
    range_bits = min(
        bits,
        max(
            _MIN_RANGE_BITS,
            (fingerprints.count() // _FINGERPRINTS_PER_RANGE).bit_length(),
        ),
    )
    suffix_bits = bits - range_bits

    def build_range_filters(values: np.ndarray) -> Iterator[dict]:
        values, counts = np.unique(values, return_counts=True)
        ranges, suffixes = np.divmod(values, 1 << suffix_bits)
        for start, length in zip(*runs(ranges), strict=True):
            range_slice = slice(start, start + length)
            cqf = CountingQuotientFilter.from_sorted(
                suffixes[range_slice], counts[range_slice], suffix_bits
            )
            yield {"range": int(ranges[start]), **cqf._asdict()}

    def build_filters(batches: Batches) -> Batches:
        while arrays := [
            batch["fingerprint"].to_numpy()
            for batch in islice(batches, _BATCHES_PER_FILTER)
        ]:
            yield pa.RecordBatch.from_pylist(
                list(build_range_filters(np.concatenate(arrays)))
            )

    def merge_filters(filters: pa.Table) -> pa.Table:
        partial_filters = (
            CountingQuotientFilter(**row)
            for row in filters.drop_columns("range").to_pylist()
        )
        suffixes, counts = CountingQuotientFilter.merge(partial_filters).items()
        totals = pa.table(
            {
                "fingerprint": filters["range"][0].as_py() << suffix_bits | suffixes,
                "count": counts,
            }
        )
        return totals.filter(counts > 1)

    filters = fingerprints.mapInArrow(build_filters, _FILTER_SCHEMA)
    return filters.groupBy("range").applyInArrow(
        merge_filters, "fingerprint long, count long"
    )


def _verify_candidates(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Group candidates by their bytes, ignoring whitespace, and return each one's ``keep_id`` and ``group_size``."""
    content = (
        F.regexp_replace("text", f"[{_WHITE_SPACE}]+", "")
        .cast("binary")
        .alias("content")
    )
    # Use a hash join to avoid sorting the texts.
    candidates = texts.join(candidates.hint("shuffle_hash"), "doc_id")
    candidates = store(candidates.select("doc_id", "length", "fingerprint", content))
    groups = candidates.groupBy("fingerprint", "content").agg(
        F.min_by("doc_id", F.struct(-F.col("length"), "doc_id")).alias("keep_id"),
        F.count("*").alias("count"),
    )
    members = salted_join(
        candidates, store(groups), ["fingerprint", "content"], spread_by=["doc_id"]
    )
    return members.select("doc_id", "keep_id", F.col("count").alias("group_size"))


def group_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 56) -> DataFrame:
    """Group documents whose ``text`` is identical after removing ASCII whitespace.

    Each group keeps the document with the most characters, breaking ties by smallest ``doc_id``. Null, empty
    and blank texts form one group, and texts of any length are compared in full. Rows with a null ``doc_id``
    are dropped; rows that share one are deduplicated to the text that sorts last. Other columns are ignored,
    and empty input gives empty output. ``fingerprint_bits`` affects performance but never the result.

    Returns:
        One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, and the ``text_sha256`` of the
        text with whitespace removed.
    """
    if not 1 <= fingerprint_bits <= _MAX_FINGERPRINT_BITS:
        raise ValueError(
            f"fingerprint_bits must lie between 1 and {_MAX_FINGERPRINT_BITS}"
        )
    texts = deduplicate_by_id(
        docs.select(
            F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
        )
    )
    leading_bits = F.conv(
        F.substring("text_sha256", 1, _MAX_FINGERPRINT_BITS // 4), 16, 10
    ).cast("long")
    digests = texts.mapInArrow(
        _compute_digests, "doc_id long, length long, text_sha256 string"
    )
    digests = store(
        digests.withColumn(
            "fingerprint",
            F.shiftright(leading_bits, _MAX_FINGERPRINT_BITS - fingerprint_bits),
        )
    )
    with scratch_scope() as keep:
        duplicate_keys = store(
            _find_duplicate_fingerprints(
                digests.select("fingerprint"), fingerprint_bits
            )
        )
        candidates = salted_join(
            digests,
            duplicate_keys,
            ["fingerprint"],
            spread_by=["doc_id"],
            how="left_semi",
        )
        groups = keep(store(_verify_candidates(candidates, texts)))
    keep_id = F.coalesce("keep_id", "doc_id")
    return digests.join(groups, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document in ``data_dir`` to the document kept from its exact-duplicate group."""
    return group_exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def write_without_copies(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write the deduplicated documents to Parquet, preserving all columns."""
    docs = deduplicate_by_id(spark.read.parquet(f"{data_dir}/documents.parquet"))
    duplicate_ids = group_exact_duplicates(docs).where(~F.col("kept")).select("doc_id")
    docs.join(duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti").write.parquet(
        output_dir
    )
