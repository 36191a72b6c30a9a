"""Tests for near-duplicate grouping, checked against a brute-force all-pairs comparison."""

from itertools import combinations, pairwise
from random import Random

import pytest

from clickwalk.llm import near_duplicates
from clickwalk.llm.near_duplicates import connected_components, group_near_duplicates
from clickwalk.sources.literals import create_local_df
from tests.builders import rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    random_text,
    make_dirty_corpus,
)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force(texts):
    doc_words = {
        doc_id: text.encode().lower().split() for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
        }
        for doc_id, words in doc_words.items()
    }
    pairs = combinations(filter(shingles.get, shingles), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    group_ids = find_connected_components(texts, edges)
    return [
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id in sorted(texts)
    ]


def test_connected_components_with_long_chain_star_and_random_edges(spark, at_scale):
    random = Random(1)
    chain = random.sample(range(40), 40)
    star_edges = [(150, node) for node in range(100, 200)]
    edges = [
        *pairwise(chain),
        *star_edges,
        *((random.randrange(200, 300), random.randrange(200, 300)) for _ in range(40)),
    ]
    components_df = connected_components(
        create_local_df(spark, [*edges, edges[0], (None, 1)], "a long, b long")
    )
    assert rows(components_df) == [
        pair
        for pair in find_connected_components(range(300), edges).items()
        if pair[0] != pair[1]
    ]


@pytest.mark.parametrize("block_shingles", [1 << 18, 2500])
def test_groups_match_brute_force(spark, at_scale, block_shingles):
    random = Random(1)
    base = random_text(random, 200)
    passage = random_text(random, 60)
    long_text = random_text(random, 20_000)
    at_threshold = random_text(random, 12).split()
    below_threshold = random_text(random, 104).split()
    chain_words = random_text(random, 200).split()
    texts = [
        *[base] * 30,
        *(apply_random_edits(random, base, random.randint(1, 9)) for _ in range(60)),
        *(f"{passage} {random_text(random, random.randint(6, 25))}" for _ in range(60)),
        *(
            f"{passage} {tail} {end}"
            for tail in (random_text(random, 22) for _ in range(5))
            for end in "ab"
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 60, 10)),
        *(
            " ".join(at_threshold),
            " ".join(at_threshold[:10]),
            " ".join(below_threshold),
            " ".join(below_threshold[:78]),
        ),
        *(
            "one two",
            "ONE\n two",
            "one two three",
            "É",
            "é",
            "a a a a a a a a",
            "a a a a a",
        ),
        *(
            long_text,
            apply_random_edits(random, long_text, 300),
            f"{long_text[:60_000]} {random_text(random, 10_000)}",
        ),
    ]
    docs_df, clean_texts = make_dirty_corpus(spark, random.sample(texts, len(texts)))
    assert rows(
        group_near_duplicates(docs_df, block_shingles=block_shingles)
    ) == brute_force(clean_texts)


def test_prefix_filter_alone_has_no_false_negatives_at_threshold(spark, monkeypatch):
    link_to_pivots = near_duplicates._link_to_pivots
    monkeypatch.setattr(
        near_duplicates, "_link_to_pivots", lambda *args: link_to_pivots(*args).limit(0)
    )
    monkeypatch.setattr(
        near_duplicates, "_unsettled", lambda df, _: df.withColumn("group", df.doc_id)
    )
    random, texts = Random(2), []
    for _ in range(150):
        shared_text = random_text(random, random.randint(7, 30))
        for _ in range(3):
            texts.append(
                f"{random_text(random, random.randint(0, 3))} {shared_text} {random_text(random, random.randint(0, 4))}"
            )
    docs_df, clean_texts = make_dirty_corpus(spark, texts)
    assert rows(group_near_duplicates(docs_df)) == brute_force(clean_texts)


@pytest.mark.parametrize("n_pages", [4000, 16_000])
def test_pages_sharing_only_a_template_skip_tile_comparison(
    spark, monkeypatch, n_pages
):
    tile_row_counts = []
    link_within_tiles = near_duplicates._link_within_tiles

    def count_and_link(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return link_within_tiles(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_link_within_tiles", count_and_link)
    random = Random(3)
    template = random_text(random, 100)
    pages = [f"{template} {random_text(random, 22)}" for _ in range(n_pages)]
    variants = [f"{page} {random_text(random, 30)}" for page in pages[: n_pages // 20]]
    actual = rows(group_near_duplicates(documents(spark, enumerate(pages + variants))))
    assert [(row[0], row[2]) for row in actual] == [
        (n, n % n_pages) for n in range(n_pages + len(variants))
    ]
    sample = {n: text for n, text in enumerate(pages + variants) if n % n_pages < 100}
    assert [row for row in actual if row[0] in sample] == brute_force(sample)
    assert tile_row_counts[0] <= 2 * len(variants)


def test_empty_input_returns_no_groups(spark):
    assert rows(group_near_duplicates(documents(spark, []))) == []
