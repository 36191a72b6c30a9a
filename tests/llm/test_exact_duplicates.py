"""Test exact deduplication and counting quotient filters against dictionary-based counts."""

import hashlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickwalk.llm.exact_duplicates import (
    CountingQuotientFilter,
    group_exact_duplicates,
)
from tests.builders import rows
from tests.llm.corpora import documents, random_text, make_dirty_corpus


@settings(deadline=None, database=None, derandomize=True)
@given(st.data(), st.sampled_from([0, 3, 8, 55]))
def test_merging_filters_sums_counts_exactly(data, bits):
    counts_strategy = st.dictionaries(
        st.integers(0, 2**bits - 1), st.integers(1, 2**40) | st.just(1), min_size=1
    )
    parts = data.draw(st.lists(counts_strategy, min_size=1, max_size=5))
    filters = [
        CountingQuotientFilter.from_sorted(*np.array(sorted(part.items())).T, bits)
        for part in parts
    ]
    merged = zip(*CountingQuotientFilter.merge(filters).items(), strict=True)
    assert list(merged) == sorted(sum(map(Counter, parts), Counter()).items())


@pytest.mark.parametrize("fingerprint_bits", [56, 6])
def test_groups_are_exact_despite_fingerprint_collisions(
    spark, at_scale, fingerprint_bits
):
    rng = Random(1)
    long_text = random_text(rng, 100_000)
    texts = [
        *(random_text(rng, 5) for _ in range(150)),
        *["hot"] * 80,
        long_text,
        long_text,
        f"{long_text}!",
    ]
    docs_df, text_by_id = make_dirty_corpus(
        spark, [*texts, "é b", "éb", "\x0bé\x0cb", "é\r\nb", "é\xa0b", "É b"]
    )

    normalized = {
        doc_id: b"".join(text.encode().split()) for doc_id, text in text_by_id.items()
    }
    expected = []
    for doc_id in sorted(text_by_id):
        group = [
            other_id
            for other_id in text_by_id
            if normalized[other_id] == normalized[doc_id]
        ]
        canonical_id = min(
            group, key=lambda other_id: (-len(text_by_id[other_id]), other_id)
        )
        expected.append(
            (
                doc_id,
                canonical_id,
                len(group),
                doc_id == canonical_id,
                hashlib.sha256(normalized[doc_id]).hexdigest(),
            )
        )
    assert rows(group_exact_duplicates(docs_df, fingerprint_bits)) == expected


def test_empty_input_returns_no_groups(spark):
    assert rows(group_exact_duplicates(documents(spark, []))) == []
