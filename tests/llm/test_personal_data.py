"""Tests for PII detection: patterns against reference regexes, marginals against enumeration, and held-out accuracy.

All names, addresses, numbers and secrets are synthetic test data.
"""

import hashlib
import re
from dataclasses import replace
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwalk.llm.personal_data import (
    KINDS,
    find_personal_data,
    find_pattern_spans,
    summarize_personal_data,
    detect_pii_spans,
    redact_spans,
    generate_synthetic_examples,
    tag_texts,
    train_tagger,
    write_redacted,
)
from clickwalk.llm.skip_chain import TokenGraph, run_belief_propagation
from tests.builders import rows
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FILLER = "the work went on as before and nothing else happened. "


def brute_force(text):
    """Return (kind, start, end) for each valid match, ordered by start and then by kind in ``PATTERNS`` order."""
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", match[0])[::-1]
            luhn_sum = sum(
                int(char)
                for i, digit in enumerate(digits)
                for char in str(int(digit) << i % 2)
            )
            is_valid = {
                "email": True,
                "ip": kind == "ip" and max(map(int, match[0].split("."))) <= 255,
                "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }
            spans += [(kind, *match.span())] * is_valid[kind]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def corpus(spark, sample_dir):
    return spark.read.parquet(f"{sample_dir}/documents.parquet")


@pytest.fixture(scope="module")
def model(corpus):
    return train_tagger(
        generate_synthetic_examples(corpus.where(F.col("doc_id") % 2 == 0))
    )


def extract_tagged_values(model, text):
    return [
        (kind, text[start:end]) for kind, start, end, _ in tag_texts(model, [text])[0]
    ]


def test_pattern_spans_match_reference_regexes():
    random = Random(0)
    fragments = [
        *"@@...  --+()_aé😀0",
        "0000",
        "00 00",
        "1.2",
        "255.",
        "256",
        "a.b",
        "@x.y",
        "+1 (5",
    ]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(random.choices(fragments, k=random.randint(0, 25)))
        actual = [
            (KINDS[label - 1], start, end)
            for start, end, label in find_pattern_spans(text)
        ]
        assert sorted(actual) == sorted(brute_force(text))
        seen_kinds.update(kind for kind, *_ in actual)
    assert seen_kinds == PATTERNS.keys()


@pytest.mark.parametrize(
    ("text", "tolerance"), [("one Ann Lee 4-5", 1e-5), ("Ann a ANN b Anns Bob", 0.02)]
)
def test_belief_propagation_matches_exact_marginals(text, tolerance):
    graph = TokenGraph([text], [[]])
    random = np.random.default_rng(0)
    n_tokens = len(graph.starts)
    scores, chain, skip = (
        random.normal(scale=0.5, size=shape)
        for shape in ((3, n_tokens), (2, 3, 3), (3, 3))
    )
    edge_types = np.isin(np.arange(n_tokens - 1), graph.joints).astype(int)
    skip_edges = list(
        zip(np.repeat(graph.firsts, graph.fan), graph.repeats, strict=True)
    )
    assert skip_edges == ([(0, 2), (0, 4)] if "ANN" in text else [])
    labellings = np.array(list(product(range(3), repeat=n_tokens)))
    totals = scores[labellings, np.arange(n_tokens)].sum(1) + chain[
        edge_types, labellings[:, :-1], labellings[:, 1:]
    ].sum(1)
    weights = np.exp(
        totals
        + sum(skip[labellings[:, src], labellings[:, dst]] for src, dst in skip_edges)
    )
    exact_marginals = (
        np.array([weights @ (labellings == label) for label in range(3)])
        / weights.sum()
    )
    assert (
        abs(
            run_belief_propagation(graph, scores, chain, skip, rounds=12).tokens
            - exact_marginals
        ).max()
        < tolerance
    )


def test_held_out_accuracy_depends_on_skip_edges(corpus, model):
    held_out = generate_synthetic_examples(
        corpus.where(F.col("doc_id") % 2 == 1), count=600, seed=1
    ).collect()
    expected = {(n, *span) for n, row in enumerate(held_out) for span in row.spans}

    def compute_precision_recall(tagger):
        tagged = tag_texts(tagger, [row.text for row in held_out])
        predicted = {(n, *span[:3]) for n, spans in enumerate(tagged) for span in spans}
        return len(predicted & expected) / len(predicted), len(
            predicted & expected
        ) / len(expected)

    assert min(compute_precision_recall(model)) > 0.9
    assert (
        min(compute_precision_recall(replace(model, skip=np.zeros_like(model.skip))))
        < 0.75
    )


def test_name_label_propagates_to_distant_mentions_only_within_same_document(model):
    base_text = (
        f"{FILLER * 300}then Okafor left. {FILLER * 300}we thanked OKAFOR for it."
    )
    assert extract_tagged_values(model, base_text) == []
    assert [
        value
        for _, value in extract_tagged_values(
            model, f"we met Dr. Okafor and {base_text}"
        )
    ] == ["Okafor", "Okafor", "OKAFOR"]
    assert [
        value
        for _, value in extract_tagged_values(model, f"{base_text} Ask Mrs. Okafor now")
    ] == ["Okafor", "OKAFOR", "Okafor"]
    assert (
        tag_texts(model, ["we met Dr. Okafor and Dr.", f"Okafor left. {base_text}"])[1]
        == []
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "hello, my name is Ines Valdorra and I live here",
            [("name", "Ines Valdorra")],
        ),
        (
            "reach me under ines [at] postbox [dot] org today",
            [("email", "ines [at] postbox [dot] org")],
        ),
        ("the office has (202) 555-0143 as its line", [("phone", "(202) 555-0143")]),
        (
            "a typo in 4111 1111 1111 1112 hides nothing",
            [("card", "4111 1111 1111 1112")],
        ),
        ("it lists 078-05-1120 as well", [("id_number", "078-05-1120")]),
        (
            'set token = "9f86d081884c7d659a2feaa0c55ad015" first',
            [("secret", "9f86d081884c7d659a2feaa0c55ad015")],
        ),
        (
            "Apache Spark 4.1.2 came out on 2025-03-14 in New York and cost $120.50, see order 4471902285.",
            [],
        ),
    ],
)
def test_tagger_detects_pii_missed_by_patterns(model, text, expected):
    assert extract_tagged_values(model, text) == expected


def test_detection_and_redaction_handle_edge_cases(spark, model):
    long_text = f"{'a' * 200_000} {'7' * 200_000}.1.1.1 {FILLER * 10_000}😀 a@b.co"
    overlapping = "at +4111 1111 1117 or 10.0.0.1@a.io now"
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, long_text),
        (11, overlapping),
        (11, overlapping),
        (None, "a@b.co"),
    ]
    actual = rows(find_personal_data(documents(spark, records), model))
    pattern_matches = [
        (doc_id, [span[:3] for span in spans if span.by_pattern])
        for doc_id, spans in actual
        if spans
    ]
    assert len(actual) == len(records) and len(brute_force(overlapping)) == 4
    assert sorted(pattern_matches, key=str) == [
        (10, [("email", len(long_text) - 6, len(long_text))]),
        *[(11, brute_force(overlapping))] * 2,
        (None, [("email", 0, 6)]),
    ]
    redacted_col = redact_spans("text", detect_pii_spans(spark, "text", model))
    assert rows(
        documents(spark, [(1, overlapping), (2, None), (3, "plain")]),
        "doc_id",
        redacted_col,
    ) == [
        (1, "at <phone> or <email> now"),
        (2, None),
        (3, "plain"),
    ]


def test_handles_empty_corpus_and_empty_training_set(spark):
    empty_df = documents(spark, [])
    untrained_model = train_tagger(
        generate_synthetic_examples(empty_df, count=40).limit(0)
    )
    assert rows(find_personal_data(empty_df, untrained_model)) == []
    assert extract_tagged_values(untrained_model, "Dr. Okafor, a@b.co") == [
        ("email", "a@b.co")
    ]


def test_sample_summary_matches_reference_with_few_false_positives(
    spark, sample_dir, corpus, model, monkeypatch
):
    monkeypatch.setattr(
        "clickwalk.llm.personal_data.train_tagger", lambda _examples: model
    )
    texts = dict(rows(corpus, "doc_id", "text"))
    false_positives = 0
    actual = rows(summarize_personal_data(spark, sample_dir))
    for doc_id, *counts, digest, spans in actual:
        expected = ["{}:{}:{}".format(*span) for span in brute_force(texts[doc_id])]
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest() and {
            *expected
        } <= {*spans.split(",")}
        false_positives += bool(spans) and not re.search(r"\d", texts[doc_id])
    assert len(actual) == len(texts) and false_positives <= 0.01 * len(texts)


def test_write_redacted_preserves_other_columns(spark, tmp_path, model, monkeypatch):
    monkeypatch.setattr(
        "clickwalk.llm.personal_data.train_tagger", lambda _examples: model
    )
    documents(spark, [(1, "ask Dr. Okafor at a@b.co now")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    write_redacted(spark, str(tmp_path), f"{tmp_path}/clean")
    assert rows(spark.read.parquet(f"{tmp_path}/clean")) == [
        (1, "ask Dr. <name> at <email> now", *CONFLICTING_COLUMNS)
    ]
