"""Tests for repeated passage removal, checked against a brute-force sliding-window implementation."""

from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickwalk.llm.repeated_passages import (
    merge_bwts,
    remove_repeated_passages,
    compute_shard_bwt,
)
from tests.builders import rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    random_text,
    make_dirty_corpus,
)


def brute_force(texts, length):
    seen, result = set(), []
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = True
            seen.add(data[start : start + length])
        spans = [
            list(run)
            for removed, run in groupby(
                range(len(data)), removed_mask.tolist().__getitem__
            )
            if removed
        ]
        deduped_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        result.append(
            (doc_id, len(data), [(span[0], len(span)) for span in spans], deduped_bytes)
        )
    return result


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text("ab", max_size=12), min_size=1, max_size=4),
        min_size=1,
        max_size=4,
    )
)
def test_merged_shard_bwts_match_global_suffix_sort(shards):
    shard_bytes = [
        "".join(f"{string}\0" for string in shard).encode() for shard in shards
    ]
    text = b"".join(shard_bytes)
    offsets = np.cumsum([0, *map(len, shard_bytes)])
    symbols = np.frombuffer(text, np.uint8)
    positions = np.split(np.arange(len(text)), offsets[1:-1])
    merged, lcp = merge_bwts(
        [compute_shard_bwt(symbols[shard], shard) for shard in positions], 20
    )
    suffixes = sorted(
        (text[start : text.index(0, start)], start) for start in range(len(text))
    )
    assert merged.starts.tolist() == [start for _, start in suffixes]
    assert merged.precedes.tolist() == [text[start - 1] for _, start in suffixes]
    assert lcp.tolist()[1:] == [
        len(commonprefix([a, b])) for (a, _), (b, _) in zip(suffixes, suffixes[1:])
    ]


@pytest.mark.parametrize("max_rivals", [4096, 2])
def test_matches_brute_force_on_duplicates_edits_overlaps_and_boundaries(
    spark, at_scale, max_rivals
):
    random = Random(1)
    base = random_text(random, 300)
    passage = random_text(random, 60)
    long_text = random_text(random, 30_000)
    min_passage = "".join(random.choices("0123456789", k=100))
    texts = [
        *[base] * 25,
        *(apply_random_edits(random, base, 6) for _ in range(10)),
        *(
            f"{random_text(random, 20)} {passage} {random_text(random, 20)}"
            for _ in range(30)
        ),
        *(
            min_passage,
            min_passage[:99],
            f"<{min_passage}>",
            min_passage[:50],
            min_passage[50:],
            min_passage + min_passage,
        ),
        *("a" * 100, "a" * 101, "é" * 400, "to and fro " * 80),
        f"{long_text} {long_text[70_000:71_000]}",
    ]
    docs_df, clean_texts = make_dirty_corpus(spark, texts)
    assert rows(
        remove_repeated_passages(docs_df, max_rivals=max_rivals)
    ) == brute_force(clean_texts, 100)


@pytest.mark.parametrize("max_rivals", [4096, 1])
def test_matches_brute_force_with_short_windows_on_binary_alphabet(spark, max_rivals):
    random = Random(2)
    docs_df, clean_texts = make_dirty_corpus(
        spark,
        ("".join(random.choices("ab", k=random.randrange(300))) for _ in range(200)),
    )
    assert rows(
        remove_repeated_passages(docs_df, min_length=17, max_rivals=max_rivals)
    ) == brute_force(clean_texts, 17)


@pytest.mark.parametrize(
    ("found", "expected"), [([], []), ([(1, None)], [(1, 0, [], b"")])]
)
def test_handles_empty_input_and_null_text(spark, found, expected):
    assert rows(remove_repeated_passages(documents(spark, found))) == expected
