"""Test the Merkle manifest against reference trees built in plain Python."""

import hashlib
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from clickwalk.llm.manifest import build_manifest, surplus_rows, verify_manifest
from clickwalk.sources.literals import create_local_df
from tests.builders import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, with_conflicting_columns

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes, fanout):
    """Return the Merkle root and each leaf's inclusion proof, with one (slot, siblings) pair per level."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, slot = divmod(leaf_index // leaves_per_node, fanout)
            proof.append(
                (
                    slot,
                    sibling_groups[group_index][:slot]
                    + sibling_groups[group_index][slot + 1 :],
                )
            )
        nodes, leaves_per_node = [
            sha256_hex(*group) for group in sibling_groups
        ], leaves_per_node * fanout
    return nodes[0], proofs


def brute_force(records, fanout=2):
    shards = defaultdict(list)
    for row in sorted(
        records, key=lambda row: (row[0] is not None, row[0], hash_leaf(row))
    ):
        shards[row[2]].append(row)
    shard_names = sorted(
        shards, key=lambda name: (name is not None, (name or "").encode())
    )
    trees = [
        build_merkle_tree([hash_leaf(row) for row in shards[name]], fanout)
        for name in shard_names
    ]
    root, shard_proofs = build_merkle_tree(
        [shard_root for shard_root, _ in trees], fanout
    )
    return [
        (
            row[0],
            name,
            position,
            hash_leaf(row),
            shard_root,
            root,
            leaf_proofs[position] + shard_proof,
        )
        for name, (shard_root, leaf_proofs), shard_proof in zip(
            shard_names, trees, shard_proofs, strict=True
        )
        for position, row in enumerate(shards[name])
    ]


def index_by_position(manifest_rows):
    return {(row[1], row[2]): tuple(row) for row in manifest_rows}


def corpus():
    rng = Random(0)
    shard_sizes = {
        "en": 700,
        None: 5,
        "": 1,
        "de": 256,
        "é": 257,
        "Z": 2,
        "😀": 3,
        "￿": 1,
    }
    langs = [lang for lang, size in shard_sizes.items() for _ in range(size)]
    ids = rng.sample(range(-2000, 2000), len(langs))
    records = [
        (n, rng.choice(["a", None]), lang, n % 7, random_text(rng, 3))
        for n, lang in zip(ids, langs, strict=True)
    ]
    records += [
        (5000 + n, "-", "en", None, text)
        for n, text in enumerate((*EDGE_CASE_TEXTS, "long " * 100_000))
    ]
    return [
        *records,
        *[records[0]] * 40,
        (records[1][0], "b", "en", 1, "same id"),
        (None, None, None, None, None),
    ]


@pytest.mark.parametrize("fanout", [2, 5, 17])
def test_manifest_matches_brute_force(spark, at_scale, fanout):
    docs_df = (
        with_conflicting_columns(create_local_df(spark, corpus(), SCHEMA))
        .withColumn("digest", F.lit(1))
        .repartition(5)
    )
    actual = build_manifest(docs_df, fanout=fanout).collect()
    assert len(actual) == len(corpus()) and index_by_position(
        actual
    ) == index_by_position(brute_force(corpus(), fanout))


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark):
    row = (1, "web", "en", 1, "x")
    assert rows(build_manifest(create_local_df(spark, [row], SCHEMA))) == [
        (1, "en", 0, *[hash_leaf(row)] * 3, [])
    ]
    empty_df = create_local_df(spark, [], SCHEMA)
    assert rows(verify_manifest(build_manifest(empty_df), empty_df)) == []


def test_detects_changed_missing_and_added_rows_and_tampered_proofs(spark, at_scale):
    records = [(n, "web", "ab"[n % 2], 1, f"text {n}") for n in range(9)]
    manifest_df = build_manifest(create_local_df(spark, records, SCHEMA), fanout=3)
    changed = (3, "web", "b", 1, "other")
    added = (20, "web", "a", 1, "new")
    current_df = with_conflicting_columns(
        create_local_df(
            spark, [*records[:3], changed, *records[5:], records[8], added], SCHEMA
        )
    )
    tampered_df = manifest_df.withColumn(
        "proof",
        F.when(F.col("doc_id") == 6, F.reverse("proof")).otherwise(F.col("proof")),
    )
    failed_df = verify_manifest(tampered_df, current_df).where(~F.col("verified"))
    assert rows(failed_df, "doc_id", F.col("folded_root").isNull()) == [
        (3, False),
        (4, True),
        (6, False),
    ]
    assert rows(surplus_rows(manifest_df, current_df), "doc_id", "surplus") == [
        (3, -1),
        (3, 1),
        (4, -1),
        (8, 1),
        (20, 1),
    ]
