"""Test that the Bloom filter cascade is exact and that the URL filter matches brute-force rule evaluation."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from clickwalk.llm.url_filter import (
    URL_RULES,
    build_cascade,
    classify_urls,
    filter_listed_keys,
)
from clickwalk.sources.literals import create_local_df
from tests.builders import rows
from tests.llm.corpora import with_conflicting_columns

RULE_SCHEMA = "host string, path string, verdict string"


def pages(spark, records):
    return with_conflicting_columns(
        create_local_df(spark, records, "page_id long, url string")
    ).withColumn("host", F.lit("x"))


def keys(spark, end, step=1):
    return spark.range(0, end, step).select(F.col("id").cast("string").alias("key"))


def test_cascade_eliminates_false_positives_within_its_universe(spark):
    cascade = build_cascade(keys(spark, 30_000, 10), keys(spark, 20_000), min_hashes=3)
    assert len(cascade.levels) > 3
    assert rows(keys(spark, 20_000).where(cascade.contains(F.col("key")))) == rows(
        keys(spark, 20_000, 10)
    )


def test_cascade_exceeding_size_limit_raises(spark):
    with pytest.raises(ValueError, match="more than 100 bytes"):
        build_cascade(keys(spark, 1000), keys(spark, 2000), max_bytes=100)


def test_key_list_too_large_for_one_cascade_is_applied_in_chunks(spark):
    records = [(i, [str(i + 1000), None, str(i), str(i)]) for i in range(1000)]
    df = create_local_df(
        spark, [*records, (1000, []), (1001, None)], "number long, keys array<string>"
    )
    listed_df = keys(spark, 2000, 3)
    with pytest.raises(ValueError, match="more than 400 bytes"):
        build_cascade(listed_df, keys(spark, 2000), max_bytes=400)
    expected = [
        (i, [key for key in row_keys if key and int(key) % 3 == 0])
        for i, row_keys in records
    ]
    assert rows(filter_listed_keys(df, listed_df, max_bytes=400)) == [
        *expected,
        (1000, []),
        (1001, None),
    ]


def test_parses_and_classifies_example_urls(spark):
    expected = {
        "HTTP://WWW.Example.COM/en/A?q=/x": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "//x://a.b.example.com/en/#top": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://Ä.net:80/es/": ("Ä.net:80", "/es/", None, "allow"),
        "http://net/fr/\n"
        + "a" * 100_000: ("net", "/fr/\n" + "a" * 100_000, "net/fr/", "block"),
        "http://casino.com/": ("casino.com", "/", "com/", "allow"),
        "http://my-casino7.org/": ("my-casino7.org", "/", None, "block"),
        "http://occasino.org/casino": ("occasino.org", "/casino", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    pages_df = pages(spark, [(None, None), (None, None), *enumerate(expected)])
    classified_df = classify_urls(
        pages_df, create_local_df(spark, URL_RULES, RULE_SCHEMA), ["casino"]
    )
    assert [row[1:5] for row in rows(classified_df)] == [expected[""]] * 2 + list(
        expected.values()
    )


def test_classification_matches_brute_force_on_random_rules(spark):
    rng = Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices("abcde", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("ab/", k=rng.randint(0, 4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(200)
    ]
    urls = ["http://" + "".join(generate_host_and_path()) for _ in range(1000)]

    def classify_brute_force(url):
        host, path = re.match("http://([^/]*)(.*)", url).groups()
        matching_rules = [
            (h + p, v)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(
            matching_rules,
            key=lambda rule: (len(rule[0]), rule[1], rule[0]),
            default=(None, "allow"),
        )

    rules_df = create_local_df(spark, [*rules, ("a", None, "block")], RULE_SCHEMA)
    classified_df = classify_urls(pages(spark, enumerate(urls)), rules_df)
    assert [row[3:5] for row in rows(classified_df)] == list(
        map(classify_brute_force, urls)
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        rows(
            classify_urls(
                pages(spark, []), create_local_df(spark, URL_RULES, RULE_SCHEMA)
            )
        )
        == []
    )
    classified_df = classify_urls(
        pages(spark, [(1, "http://a/")]), create_local_df(spark, [], RULE_SCHEMA)
    )
    assert rows(classified_df) == [(1, "a", "/", None, "allow", None)]
