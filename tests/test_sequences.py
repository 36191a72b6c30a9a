"""Tests for the skew-handling operators against brute-force Python implementations."""

from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwalk.operators import sequences as seq
from clickwalk.operators.quantiles import compute_exact_quantiles
from clickwalk.operators.ranking import (
    get_latest_per_key,
    collect_top_values,
    with_row_number,
)
from clickwalk.operators.sequences import OrderedGroups
from clickwalk.operators.skew import SALT, find_hot_keys, is_small, skew_safe_join
from clickwalk.sinks.scratch import materialize
from clickwalk.sources.literals import create_local_df
from tests.builders import rows
from tests.comparison import assert_same_rows

SCHEMA = "key string, time bigint, value bigint"


@pytest.fixture(params=["plain", "spread"])
def route(request):
    if request.param == "spread":
        request.getfixturevalue("at_scale")


@pytest.fixture(scope="module")
def records():
    """Return rows with two hot keys, many low-frequency keys and enough nulls to produce all-null slices."""
    rng = Random(7)
    keys = ["hot"] * 300 + ["warm"] * 60 + [f"k{rng.randrange(60)}" for _ in range(140)]
    times = rng.sample(range(10_000), len(keys))
    return [
        (key, time, rng.choice([None] * 9 + [time % 50]))
        for key, time in zip(keys, times, strict=True)
    ]


def group_by_key(records):
    return [
        list(group)
        for _, group in groupby(sorted(records), key=lambda record: record[0])
    ]


def test_window_measures_match_python_reference(spark, route, records):
    annotated = OrderedGroups.of(
        create_local_df(spark, records, SCHEMA), ["key"], ["time"]
    ).annotate(
        position=seq.position(),
        so_far=seq.running_sum("value"),
        previous=seq.previous_non_null("value"),
        following=seq.following("time"),
        first=seq.first("value"),
        last=seq.last("value"),
        largest=seq.group_aggregate(F.max, "value"),
    )
    expected = []
    for group in group_by_key(records):
        seen = []
        max_value = max(
            (value for *_, value in group if value is not None), default=None
        )
        for index, record in enumerate(group):
            previous = seen[-1] if seen else None
            seen += [] if record[2] is None else [record[2]]
            next_time = group[index + 1][1] if index + 1 < len(group) else None
            expected.append(
                (
                    *record,
                    index + 1,
                    sum(seen),
                    previous,
                    next_time,
                    group[0][2],
                    group[-1][2],
                    max_value,
                )
            )
    assert_same_rows(annotated.rows().collect(), expected)


def test_window_measures_skip_slices_emptied_by_filter(spark, route, records):
    groups = OrderedGroups.of(
        create_local_df(spark, records, SCHEMA), ["key"], ["time"]
    ).where("value IS NOT NULL")
    result_df = (
        groups.annotate(following=seq.following("time"))
        .rows()
        .where("following IS NOT NULL")
    )
    non_null_groups = group_by_key(
        record for record in records if record[2] is not None
    )
    expected = [
        (row[1], next_row[1])
        for group in non_null_groups
        for row, next_row in zip(group, group[1:], strict=False)
    ]
    assert rows(result_df, "time", "following") == sorted(expected)


def test_concatenation_keeps_every_value_in_order(spark, route, records):
    text_df = create_local_df(spark, records, SCHEMA).withColumn(
        "text", F.col("time").cast("string")
    )
    concatenated_df = OrderedGroups.of(text_df, ["key"], ["time"]).concatenate(
        "text", " > ", "route"
    )
    expected = [
        (group[0][0], " > ".join(str(time) for _, time, _ in group))
        for group in group_by_key(records)
    ]
    assert rows(concatenated_df) == expected


def test_hot_key_of_duplicate_rows_is_split_into_balanced_slices(spark, at_scale):
    duplicates_df = spark.range(0, 4000, numPartitions=1).selectExpr(
        "'robot' AS key", "0 AS time"
    )
    groups = OrderedGroups.of(duplicates_df, ["key"], ["time"])
    assert groups.ordinary.isEmpty()
    assert (
        groups.sliced.groupBy(*groups.sliced.columns)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 400
    )
    assert rows(groups.annotate(position=seq.position()).rows(), "position") == [
        (n,) for n in range(1, 4001)
    ]


def test_default_hot_key_threshold_is_per_task_row_share(spark):
    skewed_df = spark.range(3_000_000).selectExpr(
        "if(id % 3 = 0, -1, if(id % 12 = 1, -2, id)) AS key"
    )
    hot_keys = find_hot_keys(skewed_df, ["key"])
    assert rows(skewed_df.where(hot_keys.matches()).distinct()) == [(-1,)]


def test_is_small_rejects_highly_compressed_large_table(spark):
    assert is_small(materialize(spark.range(1000).selectExpr("1 AS key")))
    assert not is_small(materialize(spark.range(1_000_000).selectExpr("1 AS key")))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, at_scale, records, how):
    facts_df = create_local_df(
        spark, records + [(None, 0, 0)] * 50, SCHEMA
    ).repartition(6)
    lookup_df = create_local_df(
        spark, [("hot", "a"), ("k1", "b"), ("absent", "c")], "key string, name string"
    )
    assert rows(skew_safe_join(facts_df, lookup_df, ["key"], how)) == rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_only_hot_keys_are_salted(spark, at_scale, records):
    facts_df = create_local_df(spark, records, SCHEMA).repartition(6)
    salt_counts_df = (
        find_hot_keys(facts_df, ["key"])
        .spread(facts_df)
        .groupBy("key")
        .agg(F.count_distinct(SALT).alias("salts"))
    )
    assert rows(salt_counts_df.where("salts > 1"), "key") == [("hot",), ("warm",)]


def test_as_of_join_counts_events_at_or_before_probe_time(spark, route, records):
    probes = [
        (key, time + offset) for key, time, _ in records[::9] for offset in (-1, 0)
    ] + [("unseen", 5)]
    events_df = create_local_df(spark, records, SCHEMA).withColumn(
        "event_time", F.col("time")
    )
    result_df = seq.as_of_join(
        create_local_df(spark, probes, "key string, time bigint"),
        events_df,
        ["key"],
        ["time"],
        events=seq.running_count(F.isnotnull("event_time")),
        latest=seq.previous_non_null("event_time"),
    )
    matched_times = [
        [time for key, time, _ in records if key == probe[0] and time <= probe[1]]
        for probe in probes
    ]
    expected = [
        (*probe, len(times), max(times, default=None))
        for probe, times in zip(probes, matched_times, strict=True)
    ]
    assert_same_rows(result_df.collect(), expected)


def test_row_number_orders_by_score_descending(spark, route, records):
    ranked_df = with_row_number(
        create_local_df(spark, records, SCHEMA), [], F.col("time") % 7, "time"
    )
    expected_order = sorted(
        (time for _, time, _ in records), key=lambda time: (-(time % 7), time)
    )
    assert rows(ranked_df, "place", "time") == list(enumerate(expected_order, 1))


def test_quantiles_match_numpy(spark, route, records):
    result_df = compute_exact_quantiles(
        create_local_df(spark, records, SCHEMA),
        ["key"],
        middle=("value", 0.5),
        upper=("time", 0.75),
    )
    expected = []
    for group in group_by_key(records):
        values = [value for *_, value in group if value is not None]
        upper_quartile = float(np.quantile([time for _, time, _ in group], 0.75))
        expected.append(
            (group[0][0], float(np.median(values)) if values else None, upper_quartile)
        )
    assert_same_rows(result_df.collect(), expected)


def test_tie_breaks_prefer_smaller_value_and_higher_version(spark):
    versions_df = create_local_df(
        spark,
        [("b", 1, None), ("b", 1, 5), ("a", 2, None), ("a", 1, 9), (None, 0, 0)],
        SCHEMA,
    )
    assert collect_top_values(versions_df, "key", 5) == ["a", "b"]
    assert rows(get_latest_per_key(versions_df, ["key"], ["time", "value"])) == [
        (None, 0, 0),
        ("a", 2, None),
        ("b", 1, 5),
    ]
