"""Spark configuration for the corpus tests."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Use few partitions, as these operators run many short stages. Three still spread duplicates across tasks."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
