"""Detect license statements with ordered signature rules, in a single projection of built-in functions.

Text is tokenized into words, so matching ignores case, punctuation, line breaks and comment markers. Rules
are prefiltered by keyword, so only a few patterns run per document. When matches overlap, the more specific
one is kept: "Lesser General Public License" is not also reported as "General Public License".
"""

from __future__ import annotations

import json
import string
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwalk.llm.license_rules import LICENSE_RULES, Rule

# Generic mentions of three license families, reported even when a more specific rule also matches.
BASE_PHRASES = (
    Rule("mit", "mit", "mit license", 0.75),
    Rule("apache", "apache", "apache license", 0.75),
    Rule("gpl", "general", "general public license", 0.75),
)

# All ASCII characters except digits and lowercase letters.
_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULES_BY_KEYWORD_SCHEMA = "map<string, array<struct<priority int, label string, confidence double, pattern string>>>"
_MATCHES_SCHEMA = "array<struct<first_word int, last_word int, priority int, label string, confidence double>>"
_CHUNK_SIZES = (1 << 15, 1 << 10, 1 << 5)


def _filter_rules_by_keyword(words: Column, rules: Sequence[Rule]) -> Column:
    """Return the rules whose keyword appears in ``words``."""
    rules_by_keyword = defaultdict(list)
    for priority, rule in enumerate(rules):
        word_pattern = f" ({rule.pattern})(?= )"
        rules_by_keyword[rule.keyword].append(
            {
                "priority": priority,
                "label": rule.label,
                "confidence": rule.confidence,
                "pattern": word_pattern,
            }
        )
    rule_map = F.from_json(
        F.lit(json.dumps(rules_by_keyword)), _RULES_BY_KEYWORD_SCHEMA
    )
    return F.flatten(
        F.transform(
            F.array_intersect(words, F.map_keys(rule_map)),
            lambda keyword: rule_map[keyword],
        )
    )


def _matches(words: Column, rules: Sequence[Rule]) -> Column:
    """Return all matches, sorted by start position, then longest first, then rule order."""
    padded = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))

    # No built-in returns all match positions, so wrap each match in markers that cannot occur in a word.
    def mark_matches(rule: Column) -> Column:
        marked = F.regexp_replace(padded, rule["pattern"], F.lit(" <$1>"))
        return rule.withField("words", F.split(F.trim(marked), " "))

    def extract_matches(rule: Column) -> Column:
        def find_positions(marker: str) -> Column:
            return F.array_compact(
                F.transform(
                    rule["words"], lambda word, i: F.when(word.contains(marker), i)
                )
            )

        fields = [rule[name] for name in ("priority", "label", "confidence")]
        return F.zip_with(
            find_positions("<"),
            find_positions(">"),
            lambda first, last: F.struct(first, last, *fields),
        )

    def add_sort_key(match: Column) -> Column:
        return F.struct(match["first_word"], -match["last_word"], match.alias("match"))

    matching = F.filter(
        _filter_rules_by_keyword(words, rules),
        lambda rule: F.regexp_like(padded, rule["pattern"]),
    )
    matches = F.flatten(
        F.transform(F.transform(matching, mark_matches), extract_matches)
    ).cast(_MATCHES_SCHEMA)
    return F.sort_array(F.transform(matches, add_sort_key))["match"]


def _resolve_overlaps(matches: Column) -> Column:
    """Resolve overlaps left to right: drop nested matches, and prefer the earlier rule on a partial overlap."""

    def merge_match(acc: Column, match: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        is_disjoint = last.isNull() | (match["first_word"] > last["last_word"])
        replaces_last = (match["last_word"] > last["last_word"]) & (
            match["priority"] < last["priority"]
        )
        return (
            F.when(is_disjoint, F.concat(acc, F.array(match)))
            .when(
                replaces_last,
                F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(match)),
            )
            .otherwise(acc)
        )

    # A fold copies its accumulator at every step. Only the last match can change, so seed each chunk with just that.
    def fold_in_chunks(acc: Column, pending: Column, sizes: Sequence[int]) -> Column:
        def merge_chunk(acc: Column, chunk: Column) -> Column:
            finalized = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
            return F.concat(
                finalized, fold_in_chunks(F.slice(acc, -1, 1), chunk, sizes[1:])
            )

        if not sizes:
            return F.aggregate(pending, acc, merge_match)
        starts = F.sequence(F.lit(1), F.size(pending) + 1, F.lit(sizes[0]))
        return F.aggregate(
            F.transform(starts, lambda start: F.slice(pending, start, sizes[0])),
            acc,
            merge_chunk,
        )

    return fold_in_chunks(F.array().cast(_MATCHES_SCHEMA), matches, _CHUNK_SIZES)


def distinct_labels(matches: Column) -> Column:
    """Return the sorted, distinct labels of ``matches``."""
    return F.array_sort(F.array_distinct(matches["label"]))


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = LICENSE_RULES) -> DataFrame:
    """Find license statements in each document's full ``text``. Earlier ``rules`` take priority, including in ties.

    Words are zero-indexed runs of digits, letters and non-ASCII characters, with A to Z lowercased. Null or
    empty text has no words. Every row is scanned independently regardless of length, including duplicates and
    rows with a null ``doc_id``. Other columns are ignored, and empty input produces empty output.

    Returns:
        ``doc_id``, ``n_words``, all ``matches``, the ``detections`` left after resolving overlaps, and
        ``score``, the highest detection confidence or 0 if there are none. Each match has
        ``first_word``, ``last_word``, ``priority`` (its rule's index), ``label`` and ``confidence``.
    """
    lowered = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.array_remove(F.split(lowered, _WORD_SEPARATOR_PATTERN), "")
    n_words = F.size("words").cast("long")
    return (
        docs.select("doc_id", words.alias("words"))
        .select(
            "doc_id",
            n_words.alias("n_words"),
            _matches(F.col("words"), rules).alias("matches"),
        )
        .withColumn("detections", _resolve_overlaps(F.col("matches")))
        .withColumn(
            "score", F.coalesce(F.array_max("detections.confidence"), F.lit(0.0))
        )
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, with the count and position range of its ``BASE_PHRASES`` matches."""
    scanned = scan_licenses(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        LICENSE_RULES + BASE_PHRASES,
    )
    base_matches = F.filter(
        "matches", lambda match: match["priority"] >= len(LICENSE_RULES)
    )
    base = F.col("base")
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["first_word"]).cast("long").alias("first_word"),
        F.array_max(base["first_word"]).cast("long").alias("last_word"),
        F.array_join(distinct_labels(base), ",").alias("base_labels"),
        F.array_join(distinct_labels(F.concat(base, "detections")), ",").alias(
            "labels"
        ),
        "score",
    )


def write_license_statements(
    spark: SparkSession, data_dir: str, output_dir: str
) -> None:
    """Write one row per license statement, with its word span and the rule that matched."""
    scanned = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    # With a non-outer generator, the optimizer would infer a filter that evaluates the whole scan twice.
    statements = scanned.select("doc_id", F.inline_outer("detections")).where(
        F.col("label").isNotNull()
    )
    statements.write.parquet(output_dir)
