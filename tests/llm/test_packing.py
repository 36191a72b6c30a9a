"""Tests that sequence packing preserves the tokenizer's exact token ids."""

import os
from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickwalk.llm.arrays import WordCache
from clickwalk.llm.packing import (
    TextEncoder,
    bucket_pieces,
    split_into_pieces,
    resolve_vocabulary_file,
)
from tests.builders import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1f",
    "\xa0",
    "~",
    "'s",
    "'",
    "\u0301",
    "A",
    "Σ",
    "İ",
    "7",
    ".",
    "<|endoftext|>",
    "\0",
]
EDGE_CASE_FRAGMENTS += [" Ab", "ab", ",", "!", " J", "\u030c", "àßí", "<|Endoftext|>"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return TextEncoder(path), Tokenizer.from_file(path)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=5)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    ids, counts = encoder(pa.array(texts, pa.string()))
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_word_cache_stays_correct_after_eviction():
    cache = WordCache(pc.utf8_reverse, max_bytes=500)
    random = Random(1)
    for _ in range(20):
        words = ["same", *random_text(random, 30).split(), "same"]
        assert cache(pa.array(words)).to_pylist() == [word[::-1] for word in words]


def test_pieces_follow_binary_decomposition_and_reconstruct_each_document(spark):
    random = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(random, n_words) for n_words in (3, 50, 700, 60_000)),
    ]
    pieces_df = split_into_pieces(
        documents(spark, enumerate(texts)), resolve_vocabulary_file(), end_id=2
    )
    tokenizer = Tokenizer.from_file(resolve_vocabulary_file())
    actual = rows(
        bucket_pieces(pieces_df),
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
        "sequence_id",
        "offset",
    )
    assert len({piece[5] for piece in actual}) == len(actual)
    for text, (_, doc_pieces) in zip(
        texts, groupby(actual, key=lambda piece: piece[0]), strict=True
    ):
        _, starts, lengths, doc_tokens, ids, _, offsets = zip(*doc_pieces, strict=True)
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        remainder_lengths = [
            1 << bit for bit in reversed(range(12)) if len(expected) >> bit & 1
        ]
        assert (
            list(lengths)
            == [4096] * (len(expected) // 4096) + remainder_lengths
            == [len(part) // 4 for part in ids]
        )
        assert np.frombuffer(b"".join(ids), "<u4").tolist() == expected
        assert list(starts) == np.cumsum([0, *lengths[:-1]]).tolist()
        assert set(doc_tokens) == {len(expected)} and set(offsets) == {0}


def test_fills_batches_and_assigns_duplicate_rows_to_different_batches(spark):
    docs_df = documents(
        spark, [(doc_id, "a b c") for doc_id in [*range(20), 5, 5, None]]
    )
    bucketed_df = bucket_pieces(
        split_into_pieces(docs_df, resolve_vocabulary_file(), end_id=2), batch_tokens=16
    )
    actual = rows(bucketed_df, "doc_id", "batch", "sequence_id")
    assert Counter(batch for _, batch, _ in actual) == {
        0: 4,
        1: 4,
        2: 4,
        3: 4,
        4: 4,
        5: 3,
    }
    assert len({batch for doc_id, batch, _ in actual if doc_id == 5}) == 3
    assert (
        len({sequence_id for *_, sequence_id in actual}) == 23 and actual[0][0] is None
    )


def test_empty_input_returns_no_pieces_and_non_power_of_two_max_length_raises(spark):
    assert (
        rows(
            bucket_pieces(
                split_into_pieces(
                    documents(spark, []), resolve_vocabulary_file(), end_id=2
                )
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="power of two"):
        split_into_pieces(
            documents(spark, []), resolve_vocabulary_file(), end_id=2, max_length=3000
        )
