"""Page transition graphs, including reloads.

All operators here start from *hops*, the aggregated transitions between ordered page views. Each view has
exactly one hop, to the next page or out of its session, so page statistics, edges, entries and Markov chains
can all be derived from the hops without rescanning the views.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwalk.functions.pages import PageNameMapper
from clickwalk.operators.reshape import explode_records
from clickwalk.operators.skew import skew_safe_join, materialize_for_skew_check
from clickwalk.sinks.scratch import materialize

START = "__START__"
BOOKED_END = "__BOOKED__"
LOST_END = "__LOST__"
EDGE, ENTRY = "edge", "entry"


def count_hops(views: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count views as ``n`` and sum ``dwell_s``, grouped by ``path``, ``next_path`` and the session's ``booked`` flag.

    ``next_path`` is null for a session's last view. ``origin`` is kept only for its first view.
    """
    entry_origin = F.when(F.col("view_no") == 1, F.col("origin")).alias("origin")
    return views.groupBy(*group_cols, "path", "next_path", "booked", entry_origin).agg(
        F.count("*").alias("n"), F.sum("dwell_s").alias("dwell_s")
    )


def aggregate_hops_by_node(hops: DataFrame, to_node: PageNameMapper) -> DataFrame:
    """Map paths to chart node names and re-aggregate the hops."""
    next_node = F.when(F.isnotnull("next_path"), to_node(F.col("next_path")))
    mapped = hops.withColumns({"path": to_node(F.col("path")), "next_path": next_node})
    return mapped.groupBy(*hops.drop("n", "dwell_s").columns).agg(
        F.sum("n").alias("n"), F.sum("dwell_s").alias("dwell_s")
    )


def count_views_where(condition: Column) -> Column:
    """Return an aggregate expression over hops that counts the views matching ``condition``."""
    return F.sum(F.when(condition, F.col("n")).otherwise(0))


def compute_page_stats(
    hops: DataFrame, views: DataFrame, visitor_col: str, **extra_aggs: Column
) -> DataFrame:
    """Compute visits, dwell time, entries, visits by outcome, distinct visitors and ``extra_aggs`` per ``path``.

    Distinct visitor counts are not additive across hops, so they are computed from ``views``.
    """
    visitors = views.groupBy("path").agg(
        F.count_distinct(visitor_col).alias("visitors")
    )
    return (
        hops.unionByName(visitors, allowMissingColumns=True)
        .groupBy("path")
        .agg(
            F.sum("n").alias("visits"),
            F.sum("dwell_s").alias("dwell_s"),
            F.sum("visitors").alias("visitors"),
            count_views_where(F.col("origin").isNotNull()).alias("entries"),
            count_views_where(F.col("booked")).alias("visits_booked"),
            count_views_where(~F.col("booked")).alias("visits_lost"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )


def fate() -> Column:
    """Return the end state of a hop's session: ``BOOKED_END`` or ``LOST_END``."""
    return F.when(F.col("booked"), BOOKED_END).otherwise(LOST_END)


def count_edges_and_entries(
    hops: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate hops into counts ``n`` by ``kind``, ``src`` and ``dst``.

    'edge' rows lead from the start state through the pages to an end state. 'entry' rows break down
    session starts by origin.
    """
    path = F.col("path")
    is_entry = F.isnotnull("origin")
    records = explode_records(
        (
            F.lit(True),
            {"kind": EDGE, "src": path, "dst": F.coalesce("next_path", fate())},
        ),
        (is_entry, {"kind": EDGE, "src": START, "dst": path}),
        (is_entry, {"kind": ENTRY, "src": F.col("origin"), "dst": path}),
    )
    return (
        hops.select(*group_cols, records, "n")
        .groupBy(*group_cols, "kind", "src", "dst")
        .agg(F.sum("n").alias("n"))
    )


def merge_rare_nodes(
    edges: DataFrame,
    min_views: int,
    to_bucket: PageNameMapper,
    protected: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge pages with fewer than ``min_views`` views into their buckets, preserving total traffic."""
    edges = materialize(edges.select(*group_cols, "src", "dst", "n"))
    rare_pages = (
        edges.groupBy(*group_cols, "src")
        .agg(F.sum("n").alias("views"))
        .where(
            (F.col("views") < min_views)
            & ~F.col("src").isin(START, BOOKED_END, LOST_END, *protected)
        )
        .select(
            *group_cols,
            F.col("src").alias("page"),
            to_bucket(F.col("src")).alias("bucket"),
        )
    )

    def remap_endpoint(df: DataFrame, node_col: str) -> DataFrame:
        joined = skew_safe_join(
            df, rare_pages.withColumnRenamed("page", node_col), [*group_cols, node_col]
        )
        return joined.withColumn(node_col, F.coalesce("bucket", node_col)).drop(
            "bucket"
        )

    remapped = remap_endpoint(
        materialize_for_skew_check(remap_endpoint(edges, "src")), "dst"
    )
    return remapped.groupBy(*group_cols, "src", "dst").agg(
        F.sum("n").alias("n"), F.count("*").alias("merged_edges")
    )
