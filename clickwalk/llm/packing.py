"""Build training sequences by power-of-two decomposition, with no padding and no crossing of document boundaries.

A document of 5,000 tokens is split into pieces of 4,096, 512, 256, 128 and 8 tokens, following the binary
representation of its length. Each piece is one sequence. Sequences are bucketed by length, and batches with a
fixed token count are sampled from each bucket (Pouransari et al., "Dataset Decomposition", 2024).
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from clickwalk.llm.arrays import (
    Batches,
    WordCache,
    to_binary_array,
    to_list_array,
    byte_view,
    counts_to_offsets,
    split_batches_by_bytes,
    split_words,
    chunk_texts,
)
from clickwalk.llm.frames import add_running_total, share, store
from clickwalk.settings import require_settings

VOCABULARY_FILENAME = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
# A sequence ID stores log2(length) in this many low bits and the index within its bucket in the high bits.
_EXPONENT_BITS = 5
_BATCH_BYTES = 8 << 20
# Inserted between words encoded in a single call, so word boundaries can be recovered from the token IDs.
_SEPARATOR = "~"
_WORDS_PER_CALL = 256
_PLAIN_WORD_PATTERN = "^[a-zß-öø-ÿ]+$"
_PROBE_TEXT = f" One Two\tthree\n\n4,  five's {_SEPARATOR} Six.\r\n\x0b\x0cseven, über unbelievably"


def resolve_vocabulary_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production vocabulary in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    require_settings(tokenizer_dir=tokenizer_dir)
    return os.path.join(tokenizer_dir, VOCABULARY_FILENAME)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Normalize "Word," to "word ,", which reduces the number of distinct words by a third."""
    data, offsets = byte_view(texts.fill_null(""))
    data, is_lower = data.copy(), data - ord("a") < 26
    capitals = 1 + np.flatnonzero(
        (data[:-2] == ord(" ")) & (data[1:-1] - ord("A") < 26) & is_lower[2:]
    )
    data[capitals] += ord("a") - ord("A")
    punctuation = 1 + np.flatnonzero(
        is_lower[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    )
    return to_binary_array(
        np.insert(data, punctuation, ord(" ")),
        np.diff(offsets + np.searchsorted(punctuation, offsets)),
    )


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    # Disable tokenizer parallelism by default because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


class TextEncoder:
    """Encodes texts to the same token IDs as the tokenizer, without adding special tokens.

    If the tokenizer ignores case and whitespace, a text's IDs are the concatenation of its words' IDs. Each distinct
    word is then encoded once and cached, and plain lowercase words go directly to the BPE merges. This path is many
    times faster and is enabled only if it matches the tokenizer's output on a probe text.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merges_only = Tokenizer(self._tokenizer.model)
        self._merges_only.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        self._divider_ids, probe_ids = _encode(
            self._tokenizer, [_SEPARATOR, _PROBE_TEXT]
        )
        self._word_ids = WordCache(self._encode_words)
        sep_encodings = (
            _encode(tokenizer, [f" {_SEPARATOR} "])
            for tokenizer in (self._tokenizer, self._merges_only)
        )
        is_valid_separator = len(self._divider_ids) == 1 and all(
            ids == [self._divider_ids] for ids in sep_encodings
        )
        if (
            not is_valid_separator
            or self(pa.array([_PROBE_TEXT]))[0].tolist() != probe_ids
        ):
            self._word_ids = None

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the token count per text. Null texts have no tokens."""
        if self._word_ids is None:
            ids = pa.array(
                _encode(self._tokenizer, texts.fill_null("").to_pylist()),
                pa.list_(pa.uint32()),
            )
            return ids.flatten().to_numpy(), np.diff(ids.offsets).astype(np.int64)
        words, counts = split_words(_normalize_texts(texts))
        ids = self._word_ids(words)
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.to_numpy()[counts_to_offsets(counts)]
        ).astype(np.int64)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = np.array(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN), bool)
        has_sep = np.array(pc.match_substring(words, _SEPARATOR), bool)
        plain_idx, sep_idx, other_idx = (
            np.flatnonzero(mask) for mask in (is_plain, has_sep, ~is_plain & ~has_sep)
        )
        word_strings = words.to_numpy(zero_copy_only=False)
        encoded = [
            self._encode_together(self._merges_only, word_strings[plain_idx].tolist()),
            pa.array(
                _encode(self._tokenizer, word_strings[sep_idx].tolist()),
                pa.list_(pa.uint32()),
            ),
            self._encode_together(self._tokenizer, word_strings[other_idx].tolist()),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([plain_idx, sep_idx, other_idx]))
        )

    def _encode_together(self, tokenizer: Tokenizer, words: list[str]) -> pa.Array:
        starts = range(0, len(words), _WORDS_PER_CALL)
        chunks = (
            f" {_SEPARATOR} ".join([*words[start : start + _WORDS_PER_CALL], ""])
            for start in starts
        )
        ids = np.fromiter(
            chain.from_iterable(_encode(tokenizer, [chunk])[0] for chunk in chunks),
            np.uint32,
        )
        word_ends = np.flatnonzero(np.isin(ids, self._divider_ids))
        return to_list_array(
            np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1
        )


def token_count(spark: SparkSession, text: Column | str, tokenizer_file: str) -> Column:
    """Return the number of tokens in ``text``, or 0 if it is null."""
    encoder = share(spark, TextEncoder(tokenizer_file))

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    encoder.value(texts[chunk])[1]
                    for chunk in chunk_texts(texts, _BATCH_BYTES)
                ]
            )
        )

    return count_tokens(text)


def _require_power_of_two(**values: int) -> None:
    for name, value in values.items():
        if value < 1 or value.bit_count() != 1:
            raise ValueError(f"{name} must be a power of two, not {value}")


def _piece_lengths(
    doc_tokens: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each piece, longest first within each document."""
    lengths = max_length >> np.arange(max_length.bit_length())
    piece_counts = doc_tokens[:, None] // lengths
    piece_counts[:, 1:] &= 1
    doc_idx, length_idx = np.divmod(
        np.repeat(np.arange(piece_counts.size), piece_counts.ravel()), len(lengths)
    )
    return doc_idx, lengths[length_idx]


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split the token IDs into pieces with power-of-two lengths.

    Each row is treated as a document: duplicate rows are packed once per occurrence, and a null ``doc_id`` is
    preserved. A null or empty text yields one piece containing only ``end_id``; a long text yields as many
    ``max_length`` pieces as fit. Other columns are ignored, and empty input produces empty output.

    Returns:
        One row per piece: ``doc_id``, ``start`` (token offset within the document), ``length``, ``doc_tokens``
        and ``ids``, encoded as little-endian unsigned 32-bit integers.
    """
    _require_power_of_two(max_length=max_length)
    encoder = share(docs.sparkSession, TextEncoder(tokenizer_file))

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            ids, counts = encoder.value(batch["text"])
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4", copy=False)
            doc_tokens = counts + 1
            doc_idx, lengths = _piece_lengths(doc_tokens, max_length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": counts_to_offsets(lengths)[:-1]
                    - counts_to_offsets(doc_tokens)[doc_idx],
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": to_binary_array(ids, lengths),
                }
            )

    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def bucket_pieces(
    pieces: DataFrame, batch_tokens: int = 1 << 19, seed: int = 0
) -> DataFrame:
    """Shuffle the pieces in each length bucket and assign them round-robin to batches of ``batch_tokens`` tokens.

    ``pieces`` must have ``doc_id``, ``start`` and ``length``; other columns from :func:`split_into_pieces` are passed
    through. Round-robin assignment puts duplicates of a document in different batches, if there are enough batches.

    Returns:
        The pieces with a unique ``sequence_id``, their ``offset`` in that sequence (always 0) and a ``batch``
        index, which starts at 0 in each bucket. Only the last batch of a bucket can be partial.
    """
    _require_power_of_two(batch_tokens=batch_tokens)
    hashed = store(pieces).withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id", "start")
    )
    ranked = add_running_total(
        hashed, ["length"], ["draw", "doc_id", "start"], F.lit(1)
    )
    rank = F.col("before")
    batch_size = F.ceil(batch_tokens / F.col("length"))
    full_batches = F.floor(F.col("total") / batch_size)
    return ranked.select(
        *pieces.drop("sequence_id", "offset", "batch").columns,
        (F.shiftleft(rank, _EXPONENT_BITS) + F.bit_count(F.col("length") - 1)).alias(
            "sequence_id"
        ),
        F.lit(0).cast("long").alias("offset"),
        F.when(rank < full_batches * batch_size, rank % full_batches)
        .otherwise(full_batches)
        .alias("batch"),
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and batch assignment of each document piece, with a CRC-32 of its token IDs."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = split_into_pieces(
        docs, resolve_vocabulary_file(tokenizer_dir), END_OF_DOCUMENT
    )
    return bucket_pieces(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def write_training_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    tokenizer_dir: str | None = None,
) -> None:
    """Write the token IDs as Parquet partitioned by length, keeping each batch contiguous in a single file."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sequences = bucket_pieces(
        split_into_pieces(docs, resolve_vocabulary_file(tokenizer_dir), END_OF_DOCUMENT)
    )
    partitioned = sequences.repartition("length", "batch").sortWithinPartitions(
        "length", "batch", "sequence_id"
    )
    partitioned.write.partitionBy("length").parquet(output_dir)
