"""Vectorized NumPy and Arrow helpers for processing record batches in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterator[pa.RecordBatch]

_ROW_OVERHEAD_BYTES = 64
# Masks that keep the first 0 to 8 bytes of a little-endian integer.
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def scramble(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64-bit values with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def explode_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's parent list index and its position within that list."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - counts_to_offsets(counts)[parent_indices],
    )


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split consecutive items into slices whose total size exceeds ``limit`` by at most their last item."""
    starts, _ = runs(counts_to_offsets(sizes)[:-1] // limit)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Build a list array from flat ``values`` and the list lengths in ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Build a binary array whose entry ``i`` holds the raw bytes of the next ``counts[i]`` values."""
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(counts) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )


def byte_lengths(strings: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for nulls."""
    return pc.binary_length(strings).fill_null(0).to_numpy().astype(np.int64)


def byte_view(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' concatenated bytes, and the value offsets into it."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def chunk_texts(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of about ``max_bytes`` each, without splitting any text.

    Unused Arrow memory is released after the last slice. A Python worker would otherwise hold its peak
    allocation while idle, and an executor can have more idle workers than active ones.
    """
    yield from chunk_by_size(byte_lengths(texts) + _ROW_OVERHEAD_BYTES, max_bytes)
    pa.default_memory_pool().release_unused()


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Batches:
    """Split batches to hold about ``max_bytes`` of ``column`` each, since Spark sizes them by row count."""
    for batch in batches:
        for chunk in chunk_texts(batch[column], max_bytes):
            yield batch[chunk]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and each text's word count (0 for nulls)."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), pc.list_value_length(words).fill_null(0).to_numpy().astype(
        np.int64
    )


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Convert the values to a NumPy array of Python ``bytes`` objects."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word to 64 bits. Most words pack into two integers with their length and take a vectorized path."""
    data, offsets = byte_view(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    uint64_windows = np.ndarray(len(data) + 9, "<u8", np.pad(data, (0, 16)), strides=1)
    head = uint64_windows[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    tail = uint64_windows[starts + 8] & _PREFIX_BYTE_MASKS[np.clip(lengths - 8, 0, 7)]
    hashes = scramble(scramble(head) + (tail | lengths.astype(np.uint64) << 56))
    long_indices = np.flatnonzero(lengths > 15)
    hashes[long_indices] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(words.take(long_indices))), np.uint64
    )
    return hashes


class WordCache:
    """Memoizes an expensive per-word function, since most words repeat.

    ``compute`` maps an array of words to an array with one value per word. Once the cache reaches
    ``max_bytes``, entries not used by the current call are evicted.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 48 << 20
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._known = self._computed(pa.array([], pa.string()))

    def _computed(self, words: pa.Array) -> pa.Table:
        return pa.table({"word": words, "value": self._compute(words)})

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        dict_indices = pc.index_in(self._known["word"], encoded.dictionary)
        hits = self._known.filter(dict_indices.is_valid())
        dict_indices = dict_indices.drop_null().to_numpy()
        is_miss = np.ones(len(encoded.dictionary), bool)
        is_miss[dict_indices] = False
        new_entries = self._computed(encoded.dictionary.filter(is_miss))
        self._known = pa.concat_tables(
            [self._known if self._known.nbytes < self._max_bytes else hits, new_entries]
        )
        row_by_dict_index = np.argsort(
            np.concatenate([dict_indices, np.flatnonzero(is_miss)])
        )
        values = pa.concat_tables([hits, new_entries])["value"].combine_chunks()
        return values.take(row_by_dict_index).take(encoded.indices)
