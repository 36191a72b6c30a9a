"""Test string kernels against their definitions and the toxicity model on held-out texts. The insults are synthetic."""

import math
from collections import Counter
from itertools import combinations
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from clickwalk.llm import toxicity
from clickwalk.llm.arrays import scramble
from clickwalk.llm.string_kernels import KernelSVM, PhraseKernel, SubsequenceKernel
from clickwalk.llm.toxicity import (
    TrainingConfig,
    fit_toxicity_model,
    toxicity_score,
    toxicity_scores,
    train_toxicity,
)
from clickwalk.sources.literals import create_local_df
from tests.builders import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)

INSULTS = ("grobnik", "fumpster", "dolthead")


def labels(spark, label_rows):
    return with_conflicting_columns(
        create_local_df(spark, label_rows, "doc_id long, toxic int")
    )


def scores(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", toxicity_score(spark, "text", model)
    )
    return [score for _, score in rows(scored_df)]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    clean = [random_text(rng, 12) for _ in range(300)]
    toxic = [
        f"{random_text(rng, 5)} {INSULTS[i % 3]} {random_text(rng, 6)}"
        for i in range(60)
    ]
    texts = [
        *enumerate(clean + toxic),
        (0, clean[0]),
        (None, toxic[0]),
        (-1, None),
        (-2, ""),
        (-3, toxic[1]),
    ]
    label_rows = [(i, int(i >= 300)) for i in range(360)] + [
        (-1, 1),
        (-2, 0),
        (-3, None),
        (None, 1),
        (0, 0),
    ]
    return train_toxicity(
        documents(spark, texts),
        labels(spark, label_rows),
        training=TrainingConfig(landmarks=128),
    )


def test_subsequence_kernel_matches_brute_force():
    kernel = SubsequenceKernel((2, 4), decay=0.5, max_gaps=3)
    words = ["banana", "bandana", "é", "aaaaaaaa", "cab"]

    def extract_features(word):
        padded, weights = f"^{word}$", Counter()
        for indices in (
            combo
            for size in kernel.lengths
            for combo in combinations(range(len(padded)), size)
        ):
            gaps = indices[-1] - indices[0] + 1 - len(indices)
            weights["".join(padded[i] for i in indices)] += kernel.decay**gaps * (
                gaps <= kernel.max_gaps
            )
        return Counter(
            {
                key: value / math.hypot(*weights.values())
                for key, value in weights.items()
            }
        )

    vectors = list(map(extract_features, words))
    words = pa.array(words)
    expected = np.array(
        [
            [sum(left[key] * right[key] for key in left) for right in vectors]
            for left in vectors
        ]
    )
    assert kernel.matrix(words, words) == pytest.approx(expected)
    assert kernel.apply(words, kernel.expansion(words, np.arange(5))) == pytest.approx(
        expected @ np.arange(5)
    )


def test_phrase_windows_count_each_word_subsequence_once():
    kernel = PhraseKernel()
    sentences = [[1, 2, 3, 1, 2, 4, 3, 3], [2, 1, 3], [4], [1, 4, 4, 2, 3]]

    def extract_features(words):
        weights = Counter()
        for indices in (
            combo
            for size in kernel.lengths
            for combo in combinations(range(len(words)), size)
        ):
            gaps = indices[-1] - indices[0] + 1 - len(indices)
            weights[tuple(words[i] for i in indices)] += kernel.decay**gaps * (
                gaps <= kernel.max_gaps
            )
        return weights

    vectors = list(map(extract_features, sentences))
    sentence_ids = np.repeat(np.arange(4), list(map(len, sentences)))
    expected = np.array(
        [
            [sum(left[key] * right[key] for key in left) for right in vectors]
            for left in vectors
        ]
    )
    windows = kernel.windows(
        scramble(np.concatenate(sentences)), sentence_ids, np.arange(len(sentence_ids))
    )
    membership = np.eye(4)[sentence_ids]
    assert membership.T @ kernel.matrix(windows, windows) @ membership == pytest.approx(
        expected
    )


def test_landmark_svm_approximates_full_kernel_svm():
    rng = Random(1)
    kernel = SubsequenceKernel()
    cost = 10.0
    words = pa.array(
        [
            (
                random_text(rng, 1)
                if n % 2
                else rng.choice(INSULTS) + random_text(rng, 1)[:2]
            )
            for n in range(400)
        ]
    )
    train = words[:200]
    test = words[200:]
    targets = np.tile([1.0, -1.0], 100)
    # Solve the dual by coordinate ascent. Adding 1 to the kernel models the bias; margins are offset by -1.
    gram = (kernel.matrix(train, train) + 1) * np.outer(targets, targets) + np.eye(
        200
    ) / (2 * cost)
    duals = np.zeros(200)
    for i in rng.choices(range(200), k=200_000):
        duals[i] = max(0, duals[i] + (1 + targets[i] - gram[i] @ duals) / gram[i, i])
    exact_margins = (kernel.matrix(test, train) + 1) @ (duals * targets) - 1
    assert KernelSVM.fit(kernel, train, targets, train, cost).margins(
        test
    ) == pytest.approx(exact_margins, abs=1e-3)
    approx_margins = KernelSVM.fit(kernel, train, targets, train[:40], cost).margins(
        test
    )
    assert (np.sign(approx_margins) == np.sign(exact_margins)).all() and abs(
        approx_margins - exact_margins
    ).mean() < 0.15


def make_sentence(rng, is_toxic=False):
    harmless = "you are kind|take the trash out|go to bed|what the hell is that|these are trash cans|a road to hell"
    phrase = rng.choice(
        ["you are trash", "go to hell"] if is_toxic else harmless.split("|")
    )
    padding = ["well", "now", "so", "and", "then", "i", "think", "today", "ok"]
    prefix, suffix = (rng.choices(padding, k=rng.randrange(4)) for _ in range(2))
    return " ".join([*prefix, phrase, *suffix]) + "."


def test_learns_toxic_phrases_of_harmless_words_even_with_gaps(spark):
    rng, is_toxic = Random(1), np.arange(900) % 3 == 0
    model = fit_toxicity_model(
        pa.array([make_sentence(rng, toxic) for toxic in is_toxic]),
        is_toxic,
        TrainingConfig(),
    )
    insults = [
        "You are TRASH!",
        "sir, go to hell",
        "you are such trash",
        "go straight to hell",
        "you really are trash",
    ]
    assert min(scores(spark, model, [*insults, "Fine. " * 50_000 + insults[0]])) >= 0.7
    harmless = [
        "trash",
        "hell",
        "you are",
        "they are trash collectors",
        "here you are. Trash is due",
        "to hell go",
    ]
    assert (
        max(
            scores(
                spark,
                model,
                [
                    *harmless,
                    *EDGE_CASE_TEXTS,
                    *(make_sentence(rng) for _ in range(100)),
                ],
            )
        )
        < 0.7
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    rng, results = Random(1), []
    texts = [f"{random_text(rng, 8)} {INSULTS[0] * (i % 4 == 0)}" for i in range(200)]
    for flipped in (False, True):
        label_rows = [
            (n, int((n % 4 == 0) != (flipped and crc32(str(n).encode()) % 3 == 1)))
            for n in range(200)
        ]
        documents(spark, enumerate(texts)).write.parquet(
            f"{tmp_path}/{flipped}/documents.parquet"
        )
        labels(spark, label_rows).write.parquet(f"{tmp_path}/{flipped}/labels.parquet")
        results.append(rows(toxicity_scores(spark, f"{tmp_path}/{flipped}")))
    assert (
        results[0] == results[1]
        and [row[-1] for row in results[0]] == [1, 0, 0, 0] * 50
    )


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "Grobnik!",
        "g.r.o.b.n.i.k",
        "so f u m p s t e r",
        "fumxpster",
        "dollthead",
        "dolth3ad",
        "oh,grobnik",
    ]
    assert (
        min(scores(spark, model, [*obfuscated, "grbnik", "gr*bnik", "fuuumpster"]))
        >= 0.7
    )


def test_unseen_clean_and_edge_case_texts_score_below_threshold(spark, model):
    rng = Random(2)
    clean_scores = scores(
        spark,
        model,
        [*EDGE_CASE_TEXTS, "x" * 100_000, *(random_text(rng, 50) for _ in range(100))],
    )
    assert 0 <= min(clean_scores) and max(clean_scores) < 0.7


def test_long_text_does_not_dilute_score_of_trailing_insult(spark, model):
    long_score, short_score = scores(
        spark, model, ["well and good. " * 100_000 + "grobnik", "grobnik"]
    )
    assert long_score == pytest.approx(short_score) and short_score > 0.9


@pytest.mark.parametrize(
    ("marks", "ceiling"), [([], 0.5), ([(1, 0)], 0.5), ([(1, 1)], 1)]
)
def test_returns_scores_with_insufficient_labels(spark, marks, ceiling):
    model = train_toxicity(documents(spark, [(1, "some words")]), labels(spark, marks))
    assert all(
        0 <= score <= ceiling
        for score in scores(spark, model, ["some words", "others", None])
    )
    assert scores(spark, model, []) == []


def test_model_is_independent_of_batch_size(monkeypatch):
    rng = Random(9)
    endings = ["you are kind", "the trash is out", "you are trash", INSULTS[0]]
    texts = [
        f"{random_text(rng, 6)}. {random_text(rng, 3)} {endings[i % 4]}"
        for i in range(400)
    ]
    is_toxic = np.array(
        [i % 4 >= 2 for i in range(400)] + [False] * len(EDGE_CASE_TEXTS)
    )
    texts = pa.array([*texts, *EDGE_CASE_TEXTS])
    config = TrainingConfig(landmarks=64, refits=2)
    baseline_scores = fit_toxicity_model(texts, is_toxic, config).score(texts)
    monkeypatch.setattr(toxicity, "_READING_BYTES", 300)
    monkeypatch.setattr(toxicity, "_HASHES_AT_ONCE", 97)
    assert fit_toxicity_model(texts, is_toxic, config).score(texts) == pytest.approx(
        baseline_scores
    )
    assert np.mean((baseline_scores >= toxicity.TOXICITY_THRESHOLD) == is_toxic) >= 0.98
