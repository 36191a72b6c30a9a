"""Test the corpus operators' shared DataFrame helpers against plain sorts, joins and sums."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from clickwalk.llm.frames import draw, add_running_total, salted_join
from tests.builders import rows


@pytest.mark.parametrize("size", [0, 5, 10_000])
def test_draw_returns_first_rows_in_hash_order(spark, size):
    df = spark.range(size)
    assert draw(df, "id", 20).collect() == df.orderBy(F.xxhash64("id")).take(20)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_with_more_hot_keys_than_partitions(
    spark, at_scale, how
):
    id_col = F.col("id")
    df = spark.range(600).withColumn(
        "key", F.when(id_col < 400, id_col % 5).when(id_col < 550, id_col)
    )
    counts_df = (
        df.groupBy("key").count().where(F.col("key").isNull() | (F.col("key") % 4 != 0))
    )
    assert rows(salted_join(df, counts_df, ["key"], ["id"], how)) == rows(
        df.join(counts_df, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions_without_aqe(
    spark, at_scale, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    joined_df = salted_join(df, df.groupBy("key").count(), ["key"], ["id"])
    sizes = [
        n
        for _, n in joined_df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(sizes) == 3000 and max(sizes) < 500


def test_partitioned_running_totals_match_cumulative_sum_per_group(spark):
    df = spark.range(600).withColumns(
        {"hot": F.col("id") % 50 > 0, "turn": F.xxhash64("id")}
    )
    actual = rows(
        add_running_total(df, ["hot"], ["turn"], F.col("id")),
        "hot",
        "turn",
        "id",
        "before",
        "total",
    )
    for group in (False, True):
        weights, prefix_sums, totals = zip(
            *(row[2:] for row in actual if row[0] == group), strict=True
        )
        assert [*prefix_sums, *set(totals)] == list(accumulate(weights, initial=0))
