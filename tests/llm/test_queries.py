"""Tests for the named queries and the pipeline, using the sample tables and a synthetic corpus with known cases."""

import hashlib
import zlib
from collections import Counter
from importlib.resources import files
from random import Random

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from clickwalk.llm.exact_duplicates import exact_duplicate_groups
from clickwalk.llm.licenses import BASE_PHRASES, license_findings
from clickwalk.llm.near_duplicates import near_duplicate_groups
from clickwalk.llm.neighbours import find_nearest_neighbours
from clickwalk.llm.packing import pack_documents, resolve_vocabulary_file
from clickwalk.llm.repeated_passages import summarize_passage_removals
from clickwalk.llm.toxicity import toxicity_scores
from clickwalk.llm.url_filter import url_verdicts
from clickwalk.sinks.scratch import materialize
from clickwalk.sources.literals import create_local_df
from tests.builders import rows
from tests.comparison import assert_same_rows
from tests.llm import test_repeated_passages
from tests.llm.corpora import random_text, with_conflicting_columns
from tests.llm.test_licenses import tokenize
from tests.llm.test_neighbours import recall

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "query", [url_verdicts, exact_duplicate_groups, near_duplicate_groups]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(
            (files("clickwalk.llm") / f"{query.__name__}.sql").read_text(
                encoding="utf-8"
            )
        )
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


@pytest.mark.parametrize("query", [license_findings, url_verdicts])
def test_scan_plans_have_no_python_udfs_joins_or_shuffles(
    spark, sample_dir, capsys, query
):
    query(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "Join", "Exchange", "from_json")
        if keyword in plan
    ]


def test_license_findings_count_base_phrases_at_any_position(spark, sample_dir, texts):
    actual = rows(license_findings(spark, sample_dir))
    for doc_id, n_words, n_base, first, last, base_labels, labels, score in actual:
        words = tokenize(texts[doc_id])
        matches = [
            (i, rule.label)
            for i, word in enumerate(words)
            for rule in BASE_PHRASES
            if word == rule.keyword
            and words[i : i + len(rule.pattern.split())] == rule.pattern.split()
        ]
        starts = [i for i, _ in matches] or [None]
        assert (n_words, n_base, first, last) == (
            len(words),
            len(matches),
            starts[0],
            starts[-1],
        )
        assert base_labels == ",".join(sorted({label for _, label in matches}))
        assert {label for _, label in matches} <= set(labels.split(",")) and (
            score > 0
        ) == bool(labels)
    assert len(actual) == len(texts) and any(row[2] for row in actual)


def test_piece_checksums_match_tokenizer_ids(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_file())
    ids = {
        n: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for n, text in texts.items()
    }
    packed_tokens = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in rows(
        pack_documents(spark, sample_dir)
    ):
        assert (start, doc_tokens) == (packed_tokens[doc_id], len(ids[doc_id]))
        assert checksum == zlib.crc32(
            np.array(ids[doc_id][start : start + length], "<u4")
        )
        packed_tokens[doc_id] += length
    assert packed_tokens == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }


def test_passage_removal_summary_matches_brute_force(spark, sample_dir, texts):
    assert rows(summarize_passage_removals(spark, sample_dir)) == [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in test_repeated_passages.brute_force(
            texts, 100
        )
    ]


def test_toxicity_recall_and_false_positives_on_held_out_labels(
    spark, large_sample_dir
):
    labels_df = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, large_sample_dir)
        .where(F.col("held_out"))
        .join(labels_df, "doc_id")
    )
    predictions = rows(held_out_df, "doc_id", "toxic", "predicted")
    assert all(zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id, *_ in predictions)
    confusion_matrix = Counter(row[1:] for row in predictions)
    assert (
        confusion_matrix[1, 1]
        >= 0.9 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 100
    )
    assert confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]


def test_nearest_neighbour_recall_for_every_twentieth_vector(spark, large_sample_dir):
    table = pq.read_table(f"{large_sample_dir}/embeddings.parquet").sort_by("vec_id")
    results = rows(find_nearest_neighbours(spark, large_sample_dir))
    assert (
        len(results) == len(table)
        and recall(results, np.array(table["embedding"].to_pylist()), 20) >= 0.9
    )


def test_each_pipeline_stage_removes_expected_documents(spark, tmp_path):
    random = Random(1)
    texts = [
        random_text(random, 40_000 if doc_id == 2 else 150) for doc_id in range(100)
    ]
    # "grobnik" is a made-up insult that marks the toxic documents.
    texts += [f"{random_text(random, 30)} grobnik" for _ in range(20)]
    texts += [
        texts[0],
        f"{texts[1]}\nonly this is new",
        f"first {texts[2]} last",
        None,
        "",
    ]
    records = [
        (n, text, "en", None if n % 10 == 0 else "hot", len(text or ""))
        for n, text in enumerate(texts)
    ]
    docs_df = with_conflicting_columns(
        create_local_df(
            spark,
            [*records, records[5], (None, "no id", None, None, 5)],
            DOCUMENT_SCHEMA,
        )
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = create_local_df(
        spark, [(n, int(n >= 100)) for n in range(115)], "doc_id long, toxic int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    raw, non_toxic, passage_deduped, near_deduped, mixed = (
        Counter(n for n, *_ in rows(df)) for df in results[:-1]
    )
    assert raw - non_toxic == Counter(range(100, 120))
    assert non_toxic - passage_deduped == Counter([120, 5, None])
    assert rows(results[2].where(F.col("doc_id") == 121), "text", "n_chars") == [
        ("only this is new", 16)
    ]
    assert passage_deduped - near_deduped == Counter([122])
    assert mixed.keys() < near_deduped.keys() and min(
        mixed[n] for n in range(0, 100, 10)
    ) >= 1 < max(mixed.values())
    assert (
        Counter(n for (n,) in rows(results[-1].where(F.col("start") == 0), "doc_id"))
        == mixed
    )
    assert all(
        zlib.crc32(ids) == checksum
        for ids, checksum in rows(results[-1], "ids", "ids_crc32")
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    create_local_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_local_df(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
