"""Build and verify a Merkle manifest: one root digest for a dataset and an inclusion proof for each row.

Each shard, such as a language, has a tree over its rows in ID order, and a top-level tree combines the shard roots
(*subroots*). Each level is built with a pivot: conditional aggregates put a parent's children into one column per
slot. Hashing those columns gives the parent's digest, and excluding a child's own column gives its siblings.

Nodes are shuffled in *tiles* of up to 256 adjacent nodes, so several levels can be built per shuffle. Ten billion
rows need five tiers of tiles, each 256 times smaller than the one below. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwalk.llm.frames import salted_join, store
from clickwalk.sinks.scratch import scratch_scope

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_TILE_NODES = 256
_PROOF_SCHEMA = "array<struct<slot int, siblings array<string>>>"


def sha256_concat(*cols: Column | str) -> Column:
    """Concatenate string or string array columns and return their SHA-256 digest as lowercase hex."""
    return F.sha2(F.concat_ws("", *cols), 256)


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return a row's digest. Values are length-prefixed to make the encoding unambiguous; null is encoded as ``-``."""
    values = (F.col(name).cast("string") for name in fields)
    return sha256_concat(
        *(
            F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
            for value in values
        )
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf and its inclusion proof. Return null if the leaf is null."""

    def hash_parent(node: Column, step: Column) -> Column:
        return sha256_concat(F.array_insert(step["siblings"], step["slot"] + 1, node))

    return F.when(leaf.isNotNull(), F.aggregate(proof, leaf, hash_parent))


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _index_nodes(nodes: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the nodes with their ``index`` within their ``tree`` and its ``width``, plus the maximum width.

    Range partitions are numbered independently, so the window processes only one count per partition and tree.
    """
    sorted_nodes = store(
        nodes.repartitionByRange("tree", *order_by)
        .sortWithinPartitions("tree", *order_by)
        .withColumns(
            {"part": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    tree_window = Window.partitionBy("tree")
    offset = (
        F.sum("nodes").over(tree_window.orderBy("part"))
        - F.col("nodes")
        - F.col("first")
    )
    partition_offsets = store(
        sorted_nodes.groupBy("tree", "part")
        .agg(F.count("*").alias("nodes"), F.min("serial").alias("first"))
        .select(
            "tree",
            "part",
            offset.alias("shift"),
            F.sum("nodes").over(tree_window).alias("width"),
        )
    )
    index = (F.col("serial") + F.col("shift")).alias("index")
    indexed_nodes = sorted_nodes.join(partition_offsets, ["tree", "part"]).select(
        *nodes.columns, index, "width"
    )
    return indexed_nodes, partition_offsets.agg(F.max("width")).first()[0] or 0


def _build_parent_level(nodes: DataFrame, fanout: int) -> DataFrame:
    """Build the parent level. ``members`` holds a node's bottom-level descendants in its tile, with partial proofs."""
    slots = [f"slot_{slot}" for slot in range(fanout)]
    index = F.col("index")
    is_root = F.col("width") == 1
    digests = [F.col(name)["digest"] for name in slots]

    def extend_proofs(slot: int) -> Column:
        siblings = F.array_compact(F.array(*digests[:slot], *digests[slot + 1 :]))
        step = F.struct(F.lit(slot).alias("slot"), siblings.alias("siblings"))
        child_members = F.coalesce(F.col(slots[slot])["members"], F.array())
        return F.transform(
            child_members,
            lambda member: member.withField(
                "proof", F.array_append(member["proof"], step)
            ),
        )

    child = F.struct("digest", "members")
    pivot_aggs = (
        F.max(F.when(index % fanout == slot, child)).alias(name)
        for slot, name in enumerate(slots)
    )
    members = F.when(is_root, F.col("slot_0.members")).otherwise(
        F.concat(*map(extend_proofs, range(fanout)))
    )
    return (
        nodes.groupBy(
            "tree", "tile", "width", _integer_divide(index, fanout).alias("index")
        )
        .agg(*pivot_aggs)
        .select(
            "tree",
            "tile",
            "index",
            _integer_divide(F.col("width") + fanout - 1, fanout).alias("width"),
            F.when(is_root, digests[0])
            .otherwise(sha256_concat(*digests))
            .alias("digest"),
            members.alias("members"),
        )
    )


def _build_tiers(
    nodes: DataFrame, max_width: int, payload: Column, fanout: int
) -> list[DataFrame]:
    """Build tiers of tile roots until each tree has a single root. Members of the lowest tier carry ``payload``."""
    tiers: list[DataFrame] = []
    while max_width > 1 or not tiers:
        levels = 1
        while fanout**levels < max_width and fanout ** (levels + 1) <= _TILE_NODES:
            levels += 1
        member = F.struct(
            payload.alias("facts"), F.array().cast(_PROOF_SCHEMA).alias("proof")
        )
        nodes = nodes.withColumn(
            "tile", _integer_divide(F.col("index"), fanout**levels)
        ).repartition("tree", "tile")
        nodes = nodes.withColumn("members", F.array(member))
        for _ in range(levels):
            nodes = _build_parent_level(nodes, fanout)
        tiers.append(store(nodes.drop("tile")))
        nodes = tiers[-1].drop("members")
        max_width = -(-max_width // fanout**levels)
        payload = F.struct("tree", "index")
    return tiers


def _propagate_proofs(tiers: Sequence[DataFrame]) -> DataFrame:
    """Return each leaf's payload with its full ``proof`` and the ``root``. Each join is one-to-one on tiles."""
    proofs = tiers[-1].select(
        "tree",
        "index",
        F.col("digest").alias("root"),
        F.array().cast(_PROOF_SCHEMA).alias("proof"),
    )
    for tier in reversed(tiers):
        inherited_cols = proofs.drop("tree", "index", "proof").columns
        proofs = (
            tier.join(proofs, ["tree", "index"])
            .select(F.explode("members").alias("member"), *inherited_cols, "proof")
            .select(
                "member.facts.*",
                *inherited_cols,
                F.concat("member.proof", "proof").alias("proof"),
            )
        )
    return proofs


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    shard_by: str = "lang",
    fanout: int = 2,
) -> DataFrame:
    """Build a Merkle manifest over every row's ``fields``, with one tree per ``shard_by`` value, nulls first.

    Each group of ``fanout`` consecutive nodes, including a final partial group, is hashed into a parent until one
    node remains. A single leaf is its own subroot, and a single subroot is the root. Null and empty values hash
    differently, and text is never truncated. Every row is a leaf, including duplicates, ordered by ``doc_id``
    (nulls first) and then by digest. Other columns are ignored, and empty input produces empty output.

    Returns:
        One row per leaf: ``doc_id``, ``shard``, ``position`` within the shard, ``leaf``, ``subroot``, ``root``, and
        ``proof``, which lists the node's ``slot`` and its ``siblings`` (left to right) at each level from the leaf up.
    """
    if not 2 <= fanout <= _TILE_NODES:
        raise ValueError(f"fanout must lie between 2 and {_TILE_NODES}")
    # The struct makes the shard a null-safe join key. The row ID lets heavily duplicated rows span partitions.
    tree = F.struct(F.col(shard_by).alias("shard")).alias("tree")
    row_id = F.monotonically_increasing_id().alias("copy")
    with scratch_scope() as keep:
        leaves = store(
            docs.select(tree, "doc_id", leaf_digest(fields).alias("digest"), row_id)
        )
        leaf_payload = F.struct(
            "doc_id",
            "tree.shard",
            F.col("index").alias("position"),
            F.col("digest").alias("leaf"),
        )
        tiers = _build_tiers(
            *_index_nodes(leaves, ["doc_id", "digest", "copy"]), leaf_payload, fanout
        )

        shard_payload = F.struct(
            "tree", "index", F.col("digest").alias("subroot")
        ).alias("of_shard")
        subroots = tiers[-1].select(F.lit(0).alias("tree"), shard_payload, "digest")
        tiers += _build_tiers(
            *_index_nodes(subroots, ["of_shard"]), F.col("of_shard"), fanout
        )
        return keep(store(_propagate_proofs(tiers)))


def verify_manifest(
    manifest: DataFrame, docs: DataFrame, fields: Sequence[str] = DOCUMENT_FIELDS
) -> DataFrame:
    """Verify each manifest leaf against the dataset's current rows.

    A leaf is matched to a row by digest, falling back to the unlisted row with the same ``doc_id`` and the smallest
    digest. If neither exists, the row is missing. One matching row verifies all of its duplicates; use
    :func:`surplus_rows` to compare counts.

    Returns:
        The manifest plus ``folded_root``, the root recomputed from the row and proof (null for a missing row), and
        ``verified``, whether it matches the recorded root.
    """
    actual = store(docs.select("doc_id", leaf_digest(fields).alias("leaf")).distinct())
    expected = manifest.groupBy("doc_id", "leaf").count()
    unlisted = (
        actual.join(expected, "leaf", "left_anti")
        .groupBy("doc_id")
        .agg(F.min("leaf").alias("changed_to"))
    )
    unmatched = store(
        expected.join(actual, "leaf", "left_anti")
        .join(unlisted, "doc_id", "left")
        .drop("doc_id")
    )
    actual_leaf = F.when(F.col("count").isNull(), F.col("leaf")).otherwise(
        F.col("changed_to")
    )
    return (
        salted_join(manifest, unmatched, ["leaf"], spread_by=["position"], how="left")
        .select(
            *manifest.columns,
            compute_root_from_proof(actual_leaf, F.col("proof")).alias("folded_root"),
        )
        .withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))
    )


def surplus_rows(
    manifest: DataFrame, docs: DataFrame, fields: Sequence[str] = DOCUMENT_FIELDS
) -> DataFrame:
    """Return each ``doc_id`` and ``leaf`` with a nonzero ``surplus``: its dataset count minus its manifest count."""
    actual = docs.select(
        "doc_id", leaf_digest(fields).alias("leaf"), F.lit(1).alias("surplus")
    )
    deltas = actual.union(manifest.select("doc_id", "leaf", F.lit(-1)))
    return (
        deltas.groupBy("doc_id", "leaf")
        .agg(F.sum("surplus").alias("surplus"))
        .where(F.col("surplus") != 0)
    )


def write_manifest(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write the manifest for the documents in ``data_dir``."""
    build_manifest(spark.read.parquet(f"{data_dir}/documents.parquet")).write.parquet(
        output_dir
    )


def write_manifest_audit(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Verify ``manifest.parquet`` in ``data_dir`` and write the failed leaves and any added or removed rows."""
    manifest, docs = (
        spark.read.parquet(f"{data_dir}/{table}.parquet")
        for table in ("manifest", "documents")
    )
    failed = verify_manifest(manifest, docs).where(~F.col("verified"))
    failed.drop("proof", "verified").write.parquet(
        f"{output_dir}/failed_leaves.parquet"
    )
    surplus_rows(manifest, docs).write.parquet(f"{output_dir}/surplus_rows.parquet")
