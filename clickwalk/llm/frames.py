"""DataFrame helpers shared by the corpus operators.

Corpus keys can be heavily skewed: a single source, line or text can account for a third of the rows. All operators
handle this the same way: aggregate by key, which reduces the data before the shuffle, :func:`store` the aggregate,
and join it back with :func:`salted_join`, which uses the aggregate's counts to decide how many tasks each key needs.
"""

from __future__ import annotations

import pickle
from collections.abc import Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwalk.operators.skew import HOT_KEY_ROWS_CONF, get_shuffle_partitions
from clickwalk.sinks.scratch import materialize
from clickwalk.sources.literals import create_local_df

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Up to this many rows per key, a single task is faster than salting across several.
_ROWS_PER_SALT = 200_000


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and have Spark delete its upstream shuffle files.

    Shuffle files can be as large as the corpus and would otherwise remain until a later garbage collection.
    """
    conf = df.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def salted_join(
    df: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``summary`` with one row per key, salting hot keys to spread them across tasks.

    A hot key's rows are salted by the hash of ``spread_by``, and its summary row is replicated for each salt.
    The number of salted keys is capped at the shuffle partition count, which bounds the broadcast of their
    hashes. Any remaining key has fewer rows than an average partition.

    Args:
        how: 'inner', 'left', 'left_semi' or 'left_anti'.
        counts: The row ``count`` per key, or an upper bound on it. Required if ``summary`` has no such column.
    """
    spark, key_hash = df.sparkSession, F.xxhash64(*on)
    partitions = get_shuffle_partitions(spark)
    rows_per_salt = int(spark.conf.get(HOT_KEY_ROWS_CONF, "0")) or _ROWS_PER_SALT
    hot_keys = (
        (summary if counts is None else counts)
        .where(F.col("count") > rows_per_salt)
        .select(key_hash, F.ceil(F.col("count") / rows_per_salt).alias("salts"))
        .orderBy(F.desc("salts"))
        .take(partitions)
    )
    if not hot_keys:
        return df.join(summary, list(on), how)
    salt_counts = {
        hot_key: min(num_salts, partitions) for hot_key, num_salts in hot_keys
    }
    hot_df = F.broadcast(
        create_local_df(spark, list(salt_counts.items()), "hot_key long, salts long")
    )
    is_hot = key_hash == F.col("hot_key")
    num_salts = F.coalesce("salts", F.lit(1))
    salted = df.join(hot_df, is_hot, "left").select(
        *df.columns, F.pmod(F.xxhash64(*spread_by), num_salts).alias("salt")
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt")
    replicated = summary.join(hot_df, is_hot, "left").select(
        *summary.columns, exploded_salts
    )
    return salted.join(replicated.hint("shuffle_hash"), [*on, "salt"], how).drop("salt")


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per non-null ``key``.

    Among rows that share a key, the one with the greatest ``content_col`` value is kept. Keys are usually
    unique already, so they are checked first to avoid shuffling the content.
    """
    df = df.where(F.col(key).isNotNull())
    if df.groupBy(key).count().where(F.col("count") > 1).isEmpty():
        return df
    row_structs = df.select(key, content_col, F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct(content_col, F.col("row").cast("string")))
    return store(row_structs.groupBy(key).agg(max_row.alias("row")).select("row.*"))


def draw(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Deterministically sample the ``sample_size`` rows whose unique ``key`` hashes lowest, in hash order.

    A limit alone would send the first ``sample_size`` rows of every partition to a single task. Prefiltering
    on a hash threshold reduces its input to about twice the sample size.
    """
    fraction = (2 * sample_size + 100) / max(df.count(), 1)
    key_hash = F.xxhash64(key)
    return (
        df.where(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash)
        .limit(sample_size)
    )


def add_running_total(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add ``before``, the cumulative weight of the preceding rows in each group, and the group's ``total``.

    The first ``order_by`` column must be a 64-bit hash, and the ``group_by`` columns must not be null. The hash's
    leading bits split each group into buckets that are summed in parallel, so no task processes a whole group.
    ``df`` is read twice.
    """
    bucket_bits = (4 * get_shuffle_partitions(df.sparkSession)).bit_length()
    bucketed = df.withColumn("slice", F.shiftright(order_by[0], 64 - bucket_bits))
    group_window = Window.partitionBy(*group_by)
    bucket_offsets = (
        bucketed.groupBy(*group_by, "slice")
        .agg(F.sum(weight).alias("weight"))
        .select(
            *group_by,
            "slice",
            (
                F.sum("weight").over(group_window.orderBy("slice")) - F.col("weight")
            ).alias("before"),
            F.sum("weight").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy(*group_by, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_weight = F.col("before") + F.sum(weight).over(running_window) - weight
    return (
        bucketed.join(bucket_offsets, [*group_by, "slice"])
        .withColumn("before", preceding_weight)
        .drop("slice")
    )


class _PickleByValue:
    """Unpickles as the wrapped object. A plain broadcast would pickle the object's class only by reference."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size to the Python workers, each of which caches its copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
