"""Approximate maximum inner product search with empirically calibrated recall.

The top levels of a hierarchical k-means tree (Muja and Lowe, "Scalable Nearest Neighbor Algorithms", 2014) are fitted
on a sample, and every vector is assigned to a leaf. Tasks then use all of each leaf's rows to split it into
subclusters (the ``twig`` column) of a few dozen vectors. A query probes leaves in best-bin-first order, scanning the
highest-scoring subclusters of each first. A brute-force search on a sample of the queries provides ground truth, and
the search budget is increased until it reaches the target recall.

Each query is then routed only to the leaves that it probes. Neither the vectors nor the queries are broadcast:
they are cogrouped in tiles of bounded size, so a large or heavily queried leaf is spread over many tasks.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clickwalk.llm.arrays import (
    Batches,
    to_list_array,
    chunk_by_size,
    explode_indices,
    runs,
)
from clickwalk.llm.frames import draw, deduplicate_by_id, store
from clickwalk.sinks.scratch import release
from clickwalk.sources.literals import create_local_df

_LEAF_ASSIGNMENT_SCHEMA = "vec_id long, embedding array<double>, leaf long"
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "query_id": "int64",
        "vec_id": "int64",
        "leaf": "int64",
        "depth": "double",
        "score": "double",
    }
)
_TILE_KEY = ["pack", "row_part"]
_QUERIES_PER_STEP = 256
_LLOYD_STEPS = 10
_MAX_DEPTH = 32
_GROWTH_FACTOR = 1.1
_DEPTH_STEPS = 256
# Well above the relative floating-point error of a matrix product.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class _Node:
    """An internal tree node. Each child is another node or a leaf ID, and has a cluster centre."""

    centres: np.ndarray
    children: list[_Node | int]
    # Offset of this node's children in the tree's flat list of branches.
    first_branch: int


class SearchBudget(NamedTuple):
    """The number of ``leaves`` to probe, the fraction of each to scan, and the estimated overall fraction scanned."""

    leaves: int
    depth: float
    scanned: float


def _reach(counts: np.ndarray, variances: np.ndarray) -> np.ndarray:
    """Estimate cluster radii: along any direction, n points extend about sqrt(2 ln n) standard deviations."""
    return np.sqrt(2 * np.log(counts) * variances)


def _estimate_cluster_scores(
    queries: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Estimate the maximum inner product for each query and cluster."""
    return (
        queries @ centres.T
        + np.hypot.reduce(queries, axis=1, keepdims=True, initial=0) * radii
    )


def _nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centres.T - (centres * centres).sum(axis=1) / 2, axis=1)


def _run_kmeans(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return up to ``n_clusters`` non-empty clusters using Lloyd's algorithm."""
    centres = rng.choice(vectors, n_clusters, replace=False)
    for _ in range(_LLOYD_STEPS):
        labels = _nearest_centre(vectors, centres)
        clusters = [vectors[labels == label] for label in np.unique(labels)]
        centres = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


class KMeansTree:
    """A hierarchical k-means tree that partitions space into ``leaves``, numbered consecutively in each subtree."""

    def __init__(self, sample: np.ndarray, branching: int, leaf_size: int) -> None:
        self.dimensions, self.leaves = sample.shape[1], 0
        rng, branches = np.random.default_rng(0), []

        def build_subtree(vectors: np.ndarray, depth: int) -> _Node:
            clusters = _run_kmeans(
                vectors, min(branching, math.ceil(len(vectors) / leaf_size)), rng
            )
            children: list[_Node | int] = []
            for cluster in clusters:
                if leaf_size < len(cluster) < len(vectors) and depth < _MAX_DEPTH:
                    children.append(build_subtree(cluster, depth + 1))
                else:
                    children.append(self.leaves)
                    self.leaves += 1
            centres = np.array([cluster.mean(axis=0) for cluster in clusters])
            radii = np.array(
                [
                    _reach(len(cluster), cluster.var(axis=0).mean())
                    for cluster in clusters
                ]
            )
            branches.extend(zip(centres, radii, children, strict=True))
            return _Node(centres, children, len(branches) - len(children))

        self._root = build_subtree(np.unique(sample, axis=0), 1)
        centres, radii, self._branches = zip(*branches, strict=True)
        self._centres = np.array(centres)
        self._reach = np.array(radii)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centre at every level."""
        leaves = np.empty(len(vectors), np.int64)
        stack = [(self._root, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, int):
                leaves[rows] = node
            else:
                labels = _nearest_centre(vectors[rows], node.centres)
                stack += [
                    (node.children[child], rows[labels == child])
                    for child in np.unique(labels)
                ]
        return leaves

    def best_bins(self, queries: np.ndarray) -> Iterator[Iterator[int]]:
        """Iterate over all leaves for each query, always expanding the branch with the highest estimated score."""
        return (
            self._traverse(row.tolist())
            for row in -_estimate_cluster_scores(queries, self._centres, self._reach)
        )

    def _traverse(self, priorities: list[float]) -> Iterator[int]:
        queue, node = [], self._root
        while True:
            if isinstance(node, int):
                yield node
            else:
                for branch in range(
                    node.first_branch, node.first_branch + len(node.children)
                ):
                    heapq.heappush(queue, (priorities[branch], branch))
            if not queue:
                return
            node = self._branches[heapq.heappop(queue)[1]]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return deduplicate_by_id(vectors, "vec_id", "embedding").where(
        is_finite & F.exists("embedding", lambda x: x != 0)
    )


def _to_padded_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    """Convert embeddings to a matrix, truncating or zero-padding each row to ``dimensions``."""
    embeddings = pc.list_slice(rows["embedding"], 0, dimensions)
    matrix = np.zeros((len(rows), dimensions))
    has_value = (
        np.arange(dimensions) < pc.list_value_length(embeddings).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(embeddings).to_numpy()
    return matrix


def _limit_duplicate_vectors(vectors: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the row indices of the first ``max_copies`` occurrences of each distinct vector."""
    _, inverse = np.unique(
        vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
    )
    order = np.argsort(inverse, kind="stable")
    return np.sort(order[explode_indices(runs(inverse[order])[1])[1] < max_copies])


def _assign_subclusters(
    rows: pa.Table, dimensions: int, branching: int, subcluster_size: int
) -> pa.Table:
    """Split each leaf in a tile with its own k-means tree and append the subcluster ID as ``twig``."""
    rows = rows.sort_by([("leaf", "ascending"), ("vec_id", "ascending")])
    vectors = _to_padded_matrix(rows, dimensions)
    subcluster_ids = np.zeros(len(rows), np.int64)
    for start, size in zip(*runs(rows["leaf"].to_numpy()), strict=True):
        leaf_vectors = vectors[start : start + size]
        local_ids = (
            KMeansTree(leaf_vectors, branching, subcluster_size).assign(leaf_vectors)
            if size > subcluster_size
            else 0
        )
        subcluster_ids[start : start + size] = start + local_ids
    return rows.append_column("twig", pa.array(subcluster_ids))


class _Subclusters:
    """Subcluster statistics for one tile. Rows must be sorted by ``twig``, and therefore by ``leaf``."""

    def __init__(self, rows: pa.Table, vectors: np.ndarray) -> None:
        starts, self._sizes = runs(rows["twig"].to_numpy())
        self.leaf, self.of_row = (
            rows["leaf"].to_numpy()[starts],
            explode_indices(self._sizes)[0],
        )
        self._centres = np.add.reduceat(vectors, starts) / self._sizes[:, None]
        squared_deviations = np.square(vectors - self._centres[self.of_row]).mean(
            axis=1
        )
        self._reach = _reach(
            self._sizes, np.add.reduceat(squared_deviations, starts) / self._sizes
        )

    def depths(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the scan depth for each query and subcluster.

        This is the fraction of the leaf's rows in higher-scoring subclusters, or 0 if those hold at most ``k`` rows.
        """
        _, leaf_idx, subcluster_counts = np.unique(
            self.leaf, return_inverse=True, return_counts=True
        )
        totals = np.bincount(leaf_idx, self._sizes)
        scores = _estimate_cluster_scores(queries, self._centres, self._reach)
        order = np.lexsort((-scores, np.broadcast_to(leaf_idx, scores.shape)))
        preceding_rows = (
            np.cumsum(self._sizes[order], axis=1)
            - self._sizes[order]
            - np.repeat(totals.cumsum() - totals, subcluster_counts)
        )
        np.put_along_axis(
            scores,
            order,
            (preceding_rows > k) * preceding_rows / totals[leaf_idx],
            axis=1,
        )
        return scores


def _search_rows(
    queries: pa.Table, rows: pa.Table, k: int, dimensions: int, depth: float
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k``, scanning its ``leaves`` up to ``depth``, or all rows if that column is absent."""
    if not len(rows):
        return
    rows = rows.sort_by([("twig", "ascending"), ("vec_id", "ascending")])
    vectors = _to_padded_matrix(rows, dimensions)
    subclusters = _Subclusters(rows, vectors)
    # Ties go to the smaller ID, so copies of a vector beyond the first k + 1 cannot appear in any result.
    candidate_idx = _limit_duplicate_vectors(vectors, k + 1)
    vectors = vectors[candidate_idx]
    vec_ids = rows["vec_id"].to_numpy()[candidate_idx]
    subcluster_idx = subclusters.of_row[candidate_idx]
    for batch in queries.to_batches(_QUERIES_PER_STEP):
        query_vectors = _to_padded_matrix(batch, dimensions)
        query_ids = batch["vec_id"].to_numpy()
        depths = subclusters.depths(query_vectors, k)
        if "leaves" in batch.column_names:
            scores = np.full((len(query_vectors), len(vectors)), -np.inf)
            probe_queries = pc.list_parent_indices(batch["leaves"]).to_numpy()
            probe_leaves = batch["leaves"].flatten().to_numpy()
            probe_mask = np.zeros(
                (max(probe_leaves.max(), subclusters.leaf[-1]) + 1, len(query_vectors)),
                bool,
            )
            probe_mask[probe_leaves, probe_queries] = True
            probe_mask = probe_mask[subclusters.leaf] & (depths.T < depth)
            for start, size in zip(*runs(subcluster_idx), strict=True):
                query_mask = probe_mask[subcluster_idx[start]]
                scores[query_mask, start : start + size] = (
                    query_vectors[query_mask] @ vectors[start : start + size].T
                )
        else:
            scores = query_vectors @ vectors.T
        scores[query_ids[:, None] == vec_ids] = -np.inf

        # Matrix products can round equal vectors differently, so rescore each pair in or near the top k individually.
        effective_k = min(k, len(vectors))
        tolerance = (
            _ROUNDING_TOLERANCE
            * np.abs(query_vectors).sum(axis=1)
            * np.abs(vectors).max()
        )
        cutoff = np.partition(scores, -effective_k, axis=1)[:, -effective_k] - tolerance
        query_idx, row_idx = np.nonzero(
            (scores >= cutoff[:, None]) & (scores > -np.inf)
        )
        pair_scores = (query_vectors[query_idx] * vectors[row_idx]).sum(axis=1)
        top_k = np.lexsort((vec_ids[row_idx], -pair_scores, query_idx))[
            explode_indices(runs(query_idx)[1])[1] < k
        ]
        query_idx = query_idx[top_k]
        row_idx = row_idx[top_k]
        columns = [
            query_ids[query_idx],
            vec_ids[row_idx],
            subclusters.leaf[subcluster_idx[row_idx]],
            depths[query_idx, subcluster_idx[row_idx]],
            pair_scores[top_k],
        ]
        yield pa.record_batch(columns, _SEARCH_RESULT_SCHEMA)


def _geometric_steps(limit: int) -> list[int]:
    """Return integers from 1 to ``limit``, increasing by about 10% per step."""
    steps = [1]
    while steps[-1] < limit:
        steps.append(min(limit, math.ceil(steps[-1] * _GROWTH_FACTOR)))
    return steps


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )


def _assign_leaves(batches: Batches, tree: KMeansTree) -> Batches:
    for batch in batches:
        yield batch.append_column(
            "leaf", pa.array(tree.assign(_to_padded_matrix(batch, tree.dimensions)))
        )


def _plan_probes(
    batches: Batches,
    tree: KMeansTree,
    sizes: list[int],
    packs: np.ndarray,
    visits: int,
    k: int,
) -> Batches:
    """Emit one row per query and pack, listing the leaves to probe in that pack."""
    for batch in batches:
        for start in range(0, len(batch), _QUERIES_PER_STEP):
            chunk = batch.slice(start, _QUERIES_PER_STEP)
            probe_keys = []
            for query_idx, leaves in enumerate(
                tree.best_bins(_to_padded_matrix(chunk, tree.dimensions))
            ):
                n_candidates = 0
                for n_probes, leaf in enumerate(leaves, 1):
                    probe_keys.append(query_idx * tree.leaves + leaf)
                    n_candidates += sizes[leaf]
                    if n_probes >= visits and n_candidates > k:
                        break
            query_idx, leaf = np.divmod(np.sort(probe_keys), tree.leaves)
            starts, counts = runs(query_idx * tree.leaves + packs[leaf])
            probes = chunk.take(query_idx[starts]).append_column(
                "pack", pa.array(packs[leaf[starts]])
            )
            yield probes.append_column("leaves", to_list_array(leaf, counts))


@dataclass(frozen=True)
class VectorIndex:
    """The top-level tree and the materialised ``rows`` with their ``leaf`` and ``twig``. See :func:`build_index`.

    Adjacent small leaves are shuffled together as a pack. ``packs`` maps each leaf to its pack, and ``row_parts``
    holds the number of hash partitions per pack, which is more than one for oversized packs.
    """

    tree: KMeansTree
    rows: DataFrame
    leaf_sizes: np.ndarray
    packs: np.ndarray
    row_parts: np.ndarray

    def brute_force(self, queries: pa.Table, k: int) -> DataFrame:
        """Return the exact top ``k`` for a small set of queries, using one full scan."""
        dimensions = self.tree.dimensions

        def search_all(rows: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _search_rows(queries, rows, k, dimensions, 1.0), _SEARCH_RESULT_SCHEMA
            )

        return _select_top_k(
            self.rows.groupBy(*_TILE_KEY).applyInArrow(
                search_all, from_arrow_schema(_SEARCH_RESULT_SCHEMA)
            ),
            k,
        )

    def calibrate(self, queries: pa.Table, k: int, recall: float) -> SearchBudget:
        """Find the smallest search budget that reaches ``recall`` with a margin of two standard errors."""
        ground_truth = self.brute_force(queries, k).toArrow()
        if not len(ground_truth):
            return SearchBudget(1, 1.0, 0.0)
        query_idx = pc.index_in(
            ground_truth["query_id"], queries["vec_id"].combine_chunks()
        ).to_numpy()
        probe_order = np.array(
            [
                list(leaves)
                for leaves in self.tree.best_bins(
                    _to_padded_matrix(queries, self.tree.dimensions)
                )
            ]
        )
        leaf_ranks = np.argsort(probe_order)[query_idx, ground_truth["leaf"].to_numpy()]
        depths = ground_truth["depth"].to_numpy()
        matched_queries = np.unique(query_idx)
        sizes = self.leaf_sizes[probe_order]

        def meets_recall_target(budget: SearchBudget) -> bool:
            is_found = (leaf_ranks < budget.leaves) & (depths < budget.depth)
            recalls = (
                np.bincount(query_idx, is_found)[matched_queries]
                / np.bincount(query_idx)[matched_queries]
            )
            return (
                recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= recall
            )

        depth_grid = [step / _DEPTH_STEPS for step in _geometric_steps(_DEPTH_STEPS)]
        rows_scanned = {
            depth: np.minimum(sizes, depth * sizes + k).mean(axis=0).cumsum()
            for depth in depth_grid
        }
        budgets = (
            SearchBudget(
                leaves, depth, rows_scanned[depth][leaves - 1] / self.leaf_sizes.sum()
            )
            for leaves, depth in product(
                _geometric_steps(self.tree.leaves), reversed(depth_grid)
            )
        )
        return next(
            filter(
                meets_recall_target, sorted(budgets, key=lambda budget: budget.scanned)
            )
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        calibration_queries: int = 256,
        tile_rows: int = 8192,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` rows by inner product, or all rows if there are fewer.

        ``queries`` has ``vec_id`` and ``embedding`` columns, and is cleaned as in :func:`build_index`. A query never
        matches the row with its own ID. Ties go to the smaller ``vec_id``.

        Args:
            recall: Target recall, measured on a sample of ``calibration_queries`` queries.
            tile_rows: Approximate number of queries per tile.

        Returns:
            ``query_id``, a 1-based ``rank``, ``vec_id``, and the double-precision inner product as ``score``.
        """
        queries = _filter_valid_vectors(queries)
        dimensions = self.tree.dimensions
        budget = self.calibrate(
            draw(queries, "vec_id", calibration_queries).toArrow(), k, recall
        )
        sizes = self.leaf_sizes.tolist()
        depth = budget.depth
        plan_probes = partial(
            _plan_probes,
            tree=self.tree,
            sizes=sizes,
            packs=self.packs,
            visits=budget.leaves,
            k=k,
        )
        probes = store(
            queries.mapInArrow(
                plan_probes,
                "vec_id long, embedding array<double>, pack long, leaves array<long>",
            )
        )

        def search_tile(tile_queries: pa.Table, rows: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _search_rows(tile_queries, rows, k, dimensions, depth),
                _SEARCH_RESULT_SCHEMA,
            )

        grouped_queries, grouped_rows = (
            side.groupBy(*_TILE_KEY, "query_part")
            for side in self._tiles(probes, tile_rows)
        )
        candidates = grouped_queries.cogroup(grouped_rows).applyInArrow(
            search_tile, from_arrow_schema(_SEARCH_RESULT_SCHEMA)
        )
        return _select_top_k(candidates, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _tiles(self, probes: DataFrame, tile_rows: int) -> tuple[DataFrame, DataFrame]:
        """Hash-partition each pack's queries and rows, replicating each side across the other side's partitions."""
        query_counts = probes.groupBy("pack").count().collect()
        partition_counts = [
            (pack, self.row_parts[pack], math.ceil(count / tile_rows))
            for pack, count in query_counts
        ]
        pack_lookup = F.broadcast(
            create_local_df(
                probes.sparkSession,
                partition_counts,
                "pack long, row_parts long, query_parts long",
            )
        )

        def partition_and_replicate(
            rows: DataFrame, partition_col: str, replica_col: str
        ) -> DataFrame:
            replica_ids = F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1))
            replicated = (
                rows.join(pack_lookup, "pack")
                .withColumn(partition_col, _hash_partition_id(f"{partition_col}s"))
                .withColumn(replica_col, replica_ids)
            )
            # Both sides share lineage, so re-alias the columns to avoid ambiguous references in cogroup.
            return replicated.toDF(*replicated.columns).drop("row_parts", "query_parts")

        return partition_and_replicate(
            probes, "query_part", "row_part"
        ), partition_and_replicate(self.rows, "row_part", "query_part")


def _hash_partition_id(partition_count_col: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), partition_count_col)


def build_index(
    vectors: DataFrame,
    branching: int = 16,
    leaf_size: int = 32,
    sample_values: int = 1 << 21,
    tile_rows: int = 8192,
) -> VectorIndex:
    """Build an index that assigns every ``embedding`` to a leaf of a k-means tree.

    Vectors that are null, empty or all zero, or have a null or non-finite component, are dropped. Shorter vectors
    are zero-padded. Rows with a null ``vec_id`` are dropped, and the rest are deduplicated by ``vec_id``, keeping
    the greatest vector. Other columns are ignored. Searching an empty index returns no results.

    Args:
        sample_values: Total number of vector components sampled to fit the top-level tree, which also
            bounds its size. The default is 32,768 vectors of 64 dimensions.
        leaf_size: Nodes with more vectors than this are split. The top-level tree counts sampled vectors, and the
            subtrees count all their rows.
        tile_rows: Approximate number of rows per tile. Larger leaves are hash-partitioned, and each partition is
            subclustered separately.
    """
    vectors = _filter_valid_vectors(vectors)
    dimensions = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    sample = _to_padded_matrix(
        draw(vectors, "vec_id", max(1, sample_values // dimensions)).toArrow(),
        dimensions,
    )
    tree = KMeansTree(sample if len(sample) else np.zeros((1, 1)), branching, leaf_size)
    assignments = store(
        vectors.mapInArrow(partial(_assign_leaves, tree=tree), _LEAF_ASSIGNMENT_SCHEMA)
    )
    leaf_sizes = np.zeros(tree.leaves, np.int64)
    packs = np.empty(tree.leaves, np.int64)
    for leaf, size in assignments.groupBy("leaf").count().collect():
        leaf_sizes[leaf] = size
    for pack, leaves in enumerate(chunk_by_size(leaf_sizes, tile_rows)):
        packs[leaves] = pack
    row_parts = np.maximum(
        np.rint(np.bincount(packs, leaf_sizes) / tile_rows), 1
    ).astype(np.int64)

    leaf_metadata = zip(range(tree.leaves), packs, row_parts[packs], strict=True)
    leaf_lookup = F.broadcast(
        create_local_df(
            vectors.sparkSession, leaf_metadata, "leaf long, pack long, row_parts long"
        )
    )
    tiles = assignments.join(leaf_lookup, "leaf").select(
        *assignments.columns, "pack", _hash_partition_id("row_parts").alias("row_part")
    )
    schema = f"{_LEAF_ASSIGNMENT_SCHEMA}, pack long, row_part long, twig long"
    subclustered = tiles.groupBy(*_TILE_KEY).applyInArrow(
        lambda tile: _assign_subclusters(tile, dimensions, branching, leaf_size), schema
    )
    rows = store(subclustered)
    release(assignments)
    return VectorIndex(tree, rows, leaf_sizes, packs, row_parts)


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of each embedding whose ``vec_id`` is a multiple of 20."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return build_index(embeddings).search(
        embeddings.where(F.col("vec_id") % 20 == 0), k=20
    )


def write_neighbour_graph(
    spark: SparkSession, data_dir: str, output_dir: str, k: int = 20
) -> None:
    """Write one row per embedding, listing its ``k`` approximate nearest neighbours."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    sorted_neighbours = F.sort_array(
        F.collect_list(F.struct("rank", "vec_id", "score"))
    )
    results = build_index(embeddings).search(embeddings, k)
    results.groupBy("query_id").agg(
        sorted_neighbours.alias("neighbours")
    ).write.parquet(output_dir)
