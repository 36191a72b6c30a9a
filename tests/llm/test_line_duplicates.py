"""Test line deduplication against a brute-force reference that compares each line with all earlier lines."""

from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickwalk.llm.arrays import hash_words, scramble
from clickwalk.llm.line_duplicates import (
    LineSimilarity,
    HashedSequences,
    drop_lines,
    edit_distance,
    find_duplicate_lines,
    deduplicate_document_lines,
)
from tests.builders import rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    random_text,
    make_dirty_corpus,
)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_token != right_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def brute_force(text_by_id, similarity):
    first_seen, duplicates = {}, []
    for doc_id, text in sorted(text_by_id.items()):
        for line_no, line in enumerate(text.split("\n")):
            by_word = (
                similarity.unit == "word" and len(line.split()) >= similarity.min_length
            )
            tokens = tuple(line.encode().split()) if by_word else " ".join(line.split())
            if tokens in first_seen:
                duplicates.append((doc_id, line_no, first_seen[tokens], 0))
            elif tokens:
                candidates = (
                    seq
                    for seq in first_seen
                    if min(len(seq), len(tokens)) >= similarity.min_length
                )
                scored = (
                    (first_seen[seq], edit_distance(tokens, seq, similarity.max_edits))
                    for seq in candidates
                )
                duplicates += [
                    (doc_id, line_no, *match)
                    for match in scored
                    if match[1] <= similarity.max_edits
                ][:1]
                first_seen[tokens] = (doc_id, line_no)
    return duplicates


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.text("ab", min_size=4, max_size=8),
    st.text("ab", min_size=4, max_size=8),
    st.integers(0, 3),
)
def test_variant_keys_overlap_iff_within_max_edits(left, right, max_edits):
    distance = levenshtein(left, right)
    assert edit_distance(left, right, max_edits) == min(distance, max_edits + 1)

    token_hashes = scramble(np.frombuffer((left + right).encode(), np.uint8))
    sequences = HashedSequences(
        token_hashes, np.array([len(left), len(right)]), max_edits
    )
    keys = defaultdict(set)
    for sequence_ids, batch_keys in sequences.variant_keys(
        np.zeros(2, int), np.zeros(2, int)
    ):
        for sequence_id, key in zip(sequence_ids, batch_keys, strict=True):
            keys[sequence_id].add(key)
    assert bool(keys[0] & keys[1]) == (distance <= max_edits)
    assert distance > max_edits or np.intersect1d(*sequences.part_keys()[0]).size


def test_word_hash_depends_on_every_byte_and_ignores_adjacent_words():
    words = [
        "a" * n_before + char + "a" * n_after
        for n_before in range(20)
        for n_after in range(20)
        for char in "b\0é"
    ]
    hashes = hash_words(pa.array(words)).tolist()
    assert (
        len(set(hashes)) == len(words)
        and hash_words(pa.array(words[::-1])).tolist() == hashes[::-1]
    )


@pytest.mark.parametrize(
    "similarity",
    [LineSimilarity(), LineSimilarity("character", max_edits=2, min_length=10)],
)
def test_duplicate_lines_match_brute_force(spark, at_scale, similarity):
    rng = Random(1)
    originals = [random_text(rng, rng.randint(6, 12)) for _ in range(12)]
    lines = [
        *(
            apply_random_edits(rng, rng.choice(originals), rng.randint(0, 3))
            for _ in range(150)
        ),
        *(" ".join(rng.choices("ab", k=rng.randint(7, 11))) for _ in range(120)),
        *("".join(rng.choices("aé", k=rng.randint(8, 14))) for _ in range(120)),
        *(
            f"this page was last seen by visitor {number} of the day"
            for number in range(60)
        ),
        *["footer", "  footer\r", "", " "] * 15,
    ]
    rng.shuffle(lines)
    docs_df, text_by_id = make_dirty_corpus(
        spark, ("\n".join(lines[i : i + 6]) for i in range(0, len(lines), 6))
    )
    assert rows(find_duplicate_lines(docs_df, similarity)) == brute_force(
        text_by_id, similarity
    )


def test_keeps_first_occurrence_and_preserves_other_columns(spark):
    long_line = random_text(Random(1), 30_000)
    texts = [f"menu\n\n{long_line}\nmenu", f"{long_line} more\n\nown", "menu", None]
    docs_df = documents(spark, [*enumerate(texts), (2, "menu")])
    cleaned_df = drop_lines(docs_df, find_duplicate_lines(docs_df))
    assert rows(cleaned_df, "document.doc_id", "document.text", "n_removed") == [
        (0, f"menu\n\n{long_line}", 1),
        (1, "\nown", 1),
        (2, "", 1),
        (3, None, 0),
    ]
    assert rows(cleaned_df.select("document.*").drop("text")) == rows(
        docs_df.drop("text").distinct()
    )


def test_removes_short_lines_within_one_character_edit_of_earlier_line(spark, tmp_path):
    texts = ["Page 1 of 20\nRead more\nSo.", "Page 2 of 20\nRead more!\nRead less\nNo."]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(deduplicate_document_lines(spark, str(tmp_path))) == [
        (0, texts[0], 0),
        (1, "Read less\nNo.", 2),
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert rows(drop_lines(docs_df, find_duplicate_lines(docs_df))) == []
