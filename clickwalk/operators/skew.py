"""Hot key detection and skew-safe joins.

A crawler's session, a shared mailbox or a missing id can account for a large share of a table. Adaptive
query execution does not split such a key in a window, nor in a join whose other side is an aggregate, so
operators check for skew here first. The check only affects the execution strategy, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwalk.sinks.files import Location
from clickwalk.sinks.scratch import materialize, shared_folder

HOT_KEY_ROWS_CONF = "spark.clickwalk.hotKeyRows"
SALT = "_salt"

# Below this row count, processing a key in one task is faster than distributing it.
_MIN_HOT_ROWS = 200_000
# Expected number of sampled rows for a key of that size; 100 estimates the size to within about 10%.
_PROBE_HITS = 100
# Maximum row count for which sampling is skipped, and maximum number of files worth opening to check it.
_SMALL_ROWS, _SMALL_FILES = 500_000, 200


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _has_broadcastable_sources(df: DataFrame) -> bool:
    """Return whether every source of ``df`` is within Spark's auto-broadcast threshold."""
    broadcast_threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return all(
        sources.apply(index).stats().sizeInBytes() <= broadcast_threshold
        for index in range(sources.size())
    )


def is_small(df: DataFrame) -> bool:
    """Check, without running a job, whether the sources of ``df`` are known to be too small for skew to matter.

    Byte size alone is not enough, because Parquet compresses duplicate rows to almost nothing. Larger inputs need
    the shared folder, so this fails fast if it is missing instead of failing later when a table grows.
    """
    shared_folder(df.sparkSession)
    if not _has_broadcastable_sources(df):
        return False
    files = [unquote(uri) for uri in df.inputFiles() if uri.endswith(".parquet")]
    row_counts = (Location(df.sparkSession, file).parquet_rows() for file in files)
    return len(files) <= _SMALL_FILES and sum(row_counts) <= _SMALL_ROWS


def materialize_for_skew_check(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is small, so that hot key detection does not repeat its scans and shuffles."""
    return df if is_small(df) else materialize(df)


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot keys in a set of key columns, and the estimated number of tasks their rows need."""

    columns: Sequence[str]
    hashes: Sequence[int] = ()
    tasks: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return F.xxhash64(*self.columns).isin(*self.hashes)

    def spread(self, df: DataFrame) -> DataFrame:
        """Salt hot key rows by their source partition id, which is deterministic across task retries."""
        salt = F.spark_partition_id() % get_shuffle_partitions(df.sparkSession)
        return df.withColumn(SALT, F.when(self.matches(), salt).otherwise(0))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate hot key rows once per salt value. ``lookup_df`` must have one row per key."""
        max_salt = F.when(
            self.matches(), get_shuffle_partitions(lookup_df.sparkSession) - 1
        ).otherwise(0)
        return lookup_df.withColumn(SALT, F.explode(F.sequence(F.lit(0), max_salt)))


def get_hot_key_threshold(spark: SparkSession, total_rows: int) -> float:
    """Return the row count at which :func:`find_hot_keys` treats a key as hot, given the table's ``total_rows``."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, "0")) or max(
        _MIN_HOT_ROWS, total_rows / get_shuffle_partitions(spark)
    )


def find_hot_keys(df: DataFrame, key_columns: Sequence[str]) -> HotKeys:
    """Estimate which keys are hot by sampling the key columns in one pass with minimal shuffle.

    A key is hot if it alone has more rows than the average shuffle partition, so there are at most as many
    hot keys as shuffle partitions. Set ``HOT_KEY_ROWS_CONF`` to use a fixed row threshold instead.
    """
    if is_small(df):
        return HotKeys(key_columns)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    fixed_threshold = int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, "0"))
    min_rows = fixed_threshold or _MIN_HOT_ROWS
    min_samples = min(_PROBE_HITS, min_rows)
    sample_counts_df = (
        df.select(F.xxhash64(*key_columns).alias("key"))
        .sample(min_samples / min_rows, seed=0)
        .rollup("key")
        .agg(F.count("*").alias("hits"))
        .where(F.col("hits") >= min_samples)
        .orderBy(F.desc("hits"))
        .limit(num_partitions + 1)
    )
    sample_counts = dict(sample_counts_df.collect())
    samples_per_partition = sample_counts.pop(None, 0) / num_partitions
    threshold = (
        min_samples if fixed_threshold else max(min_samples, samples_per_partition)
    )
    hot_counts = {
        key: count for key, count in sample_counts.items() if count >= threshold
    }
    return HotKeys(
        key_columns,
        list(hot_counts),
        min(num_partitions, math.ceil(sum(hot_counts.values()) / threshold)),
    )


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which must have at most one row per join key.

    The lookup table is broadcast if it is known to be small. Otherwise only the hot keys are salted.
    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    if is_small(df):
        return df.join(lookup_df, list(on), how)
    if is_small(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    hot_keys = find_hot_keys(df, on)
    if not hot_keys:
        return df.join(lookup_df, list(on), how)
    return (
        hot_keys.spread(df)
        .join(hot_keys.replicate(lookup_df), [*on, SALT], how)
        .drop(SALT)
    )
