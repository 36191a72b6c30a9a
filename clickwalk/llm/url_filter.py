"""URL allowlists and blocklists, applied in a single projection using only built-in functions.

Each URL has only a few candidate lookup keys: a parent domain followed by a path prefix, or a word in its
host. The candidate keys of all pages form the universe of a Bloom filter cascade, which gives an exact
membership test for them. Pages are never joined or shuffled, so very large hosts cause no data skew.
A list too large for one cascade is hash-partitioned by key and applied in one pass per partition.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwalk.llm.frames import store
from clickwalk.sinks.scratch import release, scratch_scope
from clickwalk.sources.literals import create_local_df

ALLOW, BLOCK = "allow", "block"

# Production rules as (host, path prefix, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
# Hostname keywords that indicate adult, advertising, gambling, pill and spam sites.
BLOCKED_HOST_WORDS = (
    *("adult", "escort", "porn", "xxx"),
    *("ads", "adserver", "popunder"),
    *("bets", "betting", "casino", "poker"),
    *("pills", "viagra"),
    *("malware", "phishing", "spam", "warez"),
)

# A cascade is embedded in every query plan that uses it. This limit fits about 5 million keys out of 100 billion.
MAX_CASCADE_BYTES = 32 << 20

_WORDS_PER_ROW = 4096
_WORD = "word"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class CascadeTooLargeError(ValueError):
    """Raised when the listed keys do not fit into one cascade of the allowed size."""


def _bit_positions(key: Column, depth: int, n_hashes: int, n_words: int) -> Column:
    seeds = F.sequence(F.lit(1), F.lit(n_hashes))
    return F.transform(
        seeds,
        lambda seed: F.pmod(F.xxhash64(F.lit(depth), seed, key), F.lit(64 * n_words)),
    )


@dataclass(frozen=True)
class _BloomFilter:
    """A Bloom filter of ``size`` 64-bit ``words``, stored as a comma-separated string. ``depth`` seeds its hashes."""

    depth: int
    hashes: int
    size: int
    words: str

    @classmethod
    def of(
        cls, keys: DataFrame, depth: int, n_hashes: int, n_words: int
    ) -> _BloomFilter:
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (F.col("position") % 64).cast("int")
        )
        zeros_df = keys.sparkSession.range(n_words).select(
            F.col("id").alias("word"), F.lit(0).cast("long").alias("bits")
        )
        ordered_words = F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
        chunks_df = (
            keys.select(
                F.explode(_bit_positions(F.col("key"), depth, n_hashes, n_words)).alias(
                    "position"
                )
            )
            .select(F.shiftright("position", 6).alias("word"), bit_mask.alias("bits"))
            .unionByName(zeros_df)
            .groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
            .groupBy(F.floor(F.col("word") / _WORDS_PER_ROW))
            .agg(F.array_join(ordered_words.cast("array<string>"), ","))
        )
        return cls(
            depth,
            n_hashes,
            n_words,
            ",".join(words for _, words in sorted(chunks_df.collect())),
        )

    def lets_through(self, key: Column) -> Column:
        # The optimizer constant-folds this into one array; a literal for each word would be slow to build.
        words = F.split(F.lit(self.words), ",").cast("array<long>")
        return F.forall(
            _bit_positions(key, self.depth, self.hashes, self.size),
            lambda position: F.getbit(
                words[F.shiftright(position, 6)], (position % 64).cast("int")
            )
            == 1,
        )


@dataclass(frozen=True)
class BloomCascade:
    """A key set that takes a few bytes per key and supports lookups without a join (Larisch et al., "CRLite", 2017).

    The first filter stores the listed keys. The second stores the first's false positives (unlisted keys), the
    third stores the second's false positives (listed keys), and so on until none remain. Membership tests are
    exact only for keys in the universe that the cascade was built over.
    """

    levels: tuple[_BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Return whether a key from the universe is listed. The first level that rejects it determines the result."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.lets_through(key) & ~is_member
        return is_member


def build_cascade(
    listed_keys: DataFrame,
    universe: DataFrame,
    min_hashes: int = 4,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> BloomCascade:
    """Build a cascade that distinguishes ``listed_keys`` from all other keys in ``universe``.

    Both inputs have a string column ``key``; nulls are ignored and duplicates are allowed. The universe is
    scanned twice, and only the few keys that pass the first level are shuffled.

    Args:
        min_hashes: Minimum number of hash functions per level. Each one halves the false positive rate, so
            fewer give a smaller, deeper cascade.

    Raises:
        CascadeTooLargeError: If building the next level would make the cascade exceed ``max_bytes``.
    """
    listed_keys, universe = (
        df.select("key").dropna() for df in (listed_keys, universe)
    )
    levels: list[_BloomFilter] = []
    with scratch_scope():
        level_keys, probe_keys = store(listed_keys.distinct()), universe
        n_probe_keys = universe.agg(F.approx_count_distinct("key")).first()[0]
        while n_level_keys := level_keys.count():
            # Use enough hash functions that false positives do not outnumber the keys in this level.
            n_hashes = max(min_hashes, (n_probe_keys // n_level_keys).bit_length())
            n_words = math.ceil(n_level_keys * n_hashes / math.log(2) / 64)
            if 8 * (n_words + sum(level.size for level in levels)) > max_bytes:
                raise CascadeTooLargeError(
                    f"the listed keys need a cascade of more than {max_bytes} bytes"
                )
            levels.append(_BloomFilter.of(level_keys, len(levels), n_hashes, n_words))
            matched_keys = probe_keys.where(
                levels[-1].lets_through(F.col("key"))
            ).distinct()
            level_keys, probe_keys, n_probe_keys = (
                store(matched_keys.exceptAll(level_keys)),
                level_keys,
                n_level_keys,
            )
    return BloomCascade(tuple(levels))


def _in_hash_partition(key: Column, part: int, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)) == part


def _may_be_listed(cascade: BloomCascade, part: int, parts: int, key: Column) -> Column:
    return key.isNotNull() & (
        ~_in_hash_partition(key, part, parts) | cascade.contains(key)
    )


def filter_listed_keys(
    df: DataFrame, listed_keys: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> DataFrame:
    """Filter each row's ``keys`` array to the values in the ``key`` column of ``listed_keys``, preserving order.

    The list can be any size: it is repeatedly split by hash until each partition fits a cascade of ``max_bytes``.
    Rows are materialized between passes, so no query plan embeds more than one cascade. Null keys never match.
    """
    if max_bytes < 8:
        raise ValueError("a cascade needs at least 8 bytes")
    universe = df.select(F.explode_outer("keys").alias("key"))
    pending, materialized_dfs = [(0, 1)], []
    while pending:
        partition_id, n_partitions = pending.pop()
        in_partition = _in_hash_partition(F.col("key"), partition_id, n_partitions)
        try:
            cascade = build_cascade(
                listed_keys.where(in_partition),
                universe.where(in_partition),
                max_bytes=max_bytes,
            )
        except CascadeTooLargeError:
            pending += [
                (partition_id, 2 * n_partitions),
                (partition_id + n_partitions, 2 * n_partitions),
            ]
            continue
        df = df.withColumn(
            "keys",
            F.filter(
                "keys", partial(_may_be_listed, cascade, partition_id, n_partitions)
            ),
        )
        if pending:
            df = store(df)
            release(*materialized_dfs)
            materialized_dfs = [df]
    return df


def _key(kind: Column | str, entry: Column) -> Column:
    return F.concat(F.lit(kind), F.lit(" "), entry)


def _build_candidate_rule_keys(rules: DataFrame) -> Column:
    """Build candidate keys for a row's host and path, limited to the domain depths and path lengths in ``rules``."""
    rule_sizes = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()
    depths, lengths = (
        F.lit(sorted(values)).cast("array<int>") for values in rule_sizes
    )
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.filter(depths, lambda depth: depth <= F.size(labels)),
        lambda depth: F.array_join(F.slice(labels, -depth, depth), "."),
    )
    prefixes = F.transform(
        F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.left("path", n)
    )
    names = F.flatten(
        F.transform(
            domains,
            lambda host: F.transform(prefixes, lambda path: F.concat(host, path)),
        )
    )
    return F.flatten(
        F.transform(names, lambda name: F.array(_key(ALLOW, name), _key(BLOCK, name)))
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_words: Sequence[str] = (),
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Classify each page's ``url`` as allowed or blocked.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased, and the
    path from there to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Each row is
    classified independently regardless of URL length, including duplicates and rows with a null ``page_id``.
    Other columns are ignored, and empty input gives empty output.

    Args:
        rules: Rows of ``host``, ``path`` (starting with ``/``) and ``verdict``; rows containing a null are
            ignored. A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
            longest matching rule takes precedence, and ties resolve to block.
        blocked_words: Lowercase keywords. If no rule matches, a host containing one as a token delimited by
            dots, hyphens or digits is blocked. All other URLs are allowed.
        max_bytes: Maximum size of a cascade. Affects the number of passes but never the result.

    Returns:
        ``page_id``, ``host``, ``path``, the applied ``rule`` (host and path, or null), the ``verdict``, and
        the first ``blocked_word`` if it determined the verdict.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    lower_case_host = F.translate(
        "host", string.ascii_uppercase, string.ascii_lowercase
    )
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "host", lower_case_host
    )
    rules = rules.select(lower_case_host.alias("host"), "path", "verdict").dropna()
    words_df = pages.sparkSession.range(1).select(
        F.explode(F.lit(list(blocked_words)).cast("array<string>")).alias("word")
    )
    listed_keys = rules.select(
        _key(F.col("verdict"), F.concat("host", "path")).alias("key")
    ).union(words_df.select(_key(_WORD, F.col("word"))))

    word_keys = F.transform(F.split("host", "[^a-z]+"), lambda word: _key(_WORD, word))
    matched_df = filter_listed_keys(
        urls.withColumn("keys", F.concat(_build_candidate_rule_keys(rules), word_keys)),
        listed_keys,
        max_bytes,
    )

    def parse_key(key: Column) -> Column:
        kind = F.substring_index(key, " ", 1)
        name = F.substr(key, F.length(kind) + 2)
        return F.struct(
            F.length(name).alias("length"), kind.alias("kind"), name.alias("name")
        )

    matched_rules = F.filter("entries", lambda entry: entry["kind"] != _WORD)
    matched_words = F.filter("entries", lambda entry: entry["kind"] == _WORD)
    fallback_verdict = F.when(F.col("blocked_word").isNull(), ALLOW).otherwise(BLOCK)
    return (
        matched_df.withColumn("entries", F.transform("keys", parse_key))
        .withColumn("best", F.array_max(matched_rules))
        .withColumn(
            "blocked_word",
            F.when(F.col("best").isNull(), F.get(matched_words, 0)["name"]),
        )
        .select(
            *urls.columns,
            F.col("best.name").alias("rule"),
            F.coalesce("best.kind", fallback_verdict).alias("verdict"),
            "blocked_word",
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict for each page's URL, with the rule or keyword that determined it."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(pages, rules, BLOCKED_HOST_WORDS)


def write_url_verdicts(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write the classified URLs as Parquet, partitioned by verdict."""
    url_verdicts(spark, data_dir).write.partitionBy("verdict").parquet(output_dir)
