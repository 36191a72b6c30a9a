"""Test the license scanner against a brute-force reference that runs every rule on every text."""

import re
from random import Random

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickwalk.llm.license_rules import LICENSE_RULES, Rule
from clickwalk.llm.licenses import distinct_labels, scan_licenses
from tests.builders import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "# SPDX-License-Identifier: Apache-2.0 OR GPL-2.0-or-later": [
        "apache-2.0",
        "gpl-2.0",
    ],
    " * under the GNU Lesser\n * General Public License": ["lgpl"],
    "the GNU Affero General Public Licence v3.0, not the GNU GPL": ["agpl-3.0", "gpl"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "It is no longer licensed under the MIT license.": ["disclaimed"],
    "Licensed under CC BY-NC 4.0. All rights reserved.": [
        "all-rights-reserved",
        "cc-by-nc",
    ],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "© 2021. Tous droits réservés.": ["all-rights-reserved", "copyright"],
    "Er kam mit dem Apache. Submit license plates; a general public licensee. MİT license": [],
}


def tokenize(text):
    return [
        word.decode()
        for word in re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
    ]


def find_all_matches(text):
    normalized = f" {' '.join(tokenize(text))} "
    return sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) - 1,
            priority,
        )
        for priority, rule in enumerate(LICENSE_RULES)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    )


def test_selects_most_specific_match_for_each_notice(spark):
    scanned_df = scan_licenses(documents(spark, enumerate(NOTICES)))
    actual = rows(
        scanned_df.select("doc_id", distinct_labels(scanned_df.detections), "score")
    )
    assert [labels for _, labels, _ in actual] == list(NOTICES.values())
    assert [score for *_, score in actual][4:] == [0.9, 0.1, 0.9, 0.95, 0.6, 0.0]


def test_keyword_prefilter_has_no_false_negatives(spark):
    rng = Random(1)
    long_text = f"{random_text(rng, 20_000)} mit\tLICENSE, mit license"
    texts = [*EDGE_CASE_TEXTS, *NOTICES, " ".join(NOTICES), long_text]
    records = [(None, texts[-2]), *enumerate(texts), (len(texts) - 1, long_text)]
    actual = rows(
        scan_licenses(documents(spark, records)), "doc_id", "n_words", "matches"
    )
    assert [
        (doc_id, n_words, sorted(match[:3] for match in matches))
        for doc_id, n_words, matches in actual
    ] == [
        (doc_id, len(tokenize(text)), find_all_matches(text))
        for doc_id, text in records
    ]


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@pytest.mark.parametrize("first", range(0, len(LICENSE_RULES), 50))
@given(data=st.data())
def test_every_match_contains_rule_keyword(first, data):
    for rule in LICENSE_RULES[first : first + 50]:
        phrase = data.draw(st.from_regex(rule.pattern, fullmatch=True))
        assert rule.keyword in phrase.split() == tokenize(phrase), rule


def test_resolves_overlaps_by_containment_then_priority(spark):
    patterns = {
        "inner": "b",
        "right": "c d",
        "twin": "c d",
        "outer": "a b c",
        "tail": "d e",
    }
    rules = [
        Rule(label, pattern[0], pattern, 0.5) for label, pattern in patterns.items()
    ]
    scanned_df = scan_licenses(
        documents(spark, enumerate(["a b c", "c d", "a b c d e", "b c d b"])), rules
    )
    assert [labels for _, labels in rows(scanned_df, "doc_id", "detections.label")] == [
        ["outer"],
        ["right"],
        ["right"],
        ["inner", "right", "inner"],
    ]


def test_resolves_long_chain_of_overlapping_matches(spark):
    rules = [Rule("first", "a", "a b", 0.5), Rule("second", "b", "b a", 0.5)]
    scanned_df = scan_licenses(documents(spark, [(1, "b " + "a b " * 100_000)]), rules)
    assert rows(scanned_df, F.size("matches"), "detections.first_word") == [
        (200_000, list(range(1, 200_000, 2)))
    ]


def test_empty_input_returns_no_detections(spark):
    assert rows(scan_licenses(documents(spark, []))) == []
