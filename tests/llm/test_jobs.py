"""Test the output of each CLI job on a synthetic corpus with one case per job."""

from random import Random

import pytest

from clickwalk.llm.__main__ import JOBS
from clickwalk.sources.literals import create_local_df
from tests.builders import rows
from tests.llm.corpora import documents, random_text

CLEAN_TEXTS = [random_text(Random(seed), 40) for seed in range(60)]
TOXIC_TEXTS = [f"{random_text(Random(seed), 8)} grobnik" for seed in range(60, 80)]
TEXTS = [
    *CLEAN_TEXTS,
    *TOXIC_TEXTS,
    CLEAN_TEXTS[0],
    f"{CLEAN_TEXTS[1]} and two more",
    "Released under the MIT License.",
]
COPY, NEAR_COPY, NOTICE = 80, 81, 82
DOCUMENTS = [(doc_id, text, "web", "en", None) for doc_id, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (
            DOCUMENTS,
            "doc_id long, text string, source string, lang string, n_chars long",
        ),
        "labels": (
            [(doc_id, int(doc_id >= len(CLEAN_TEXTS))) for doc_id in range(COPY)],
            "doc_id long, toxic int",
        ),
        "pages": (
            [(1, "http://a.net/es/x"), (2, "http://a.net/de/x")],
            "page_id long, url string",
        ),
        "embeddings": (
            [(1, [1.0, 0.0]), (2, [2.0, 1.0]), (3, [0.0, 3.0])],
            "vec_id long, embedding array<float>",
        ),
    }
    for name, (records, schema) in tables.items():
        create_local_df(spark, records, schema).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture
def written(spark, data_dir, tmp_path):
    def run_job(job, table=""):
        JOBS[job](spark, data_dir, f"{tmp_path}/result")
        return spark.read.parquet(f"{tmp_path}/result/{table}")

    return run_job


@pytest.mark.parametrize(
    ("job", "dropped"),
    [
        ("drop-toxic", range(len(CLEAN_TEXTS), COPY)),
        ("drop-copies", [COPY]),
        ("drop-near-copies", [COPY, NEAR_COPY]),
    ],
)
def test_filter_jobs_write_remaining_documents_unchanged(written, job, dropped):
    assert rows(written(job)) == [row for row in DOCUMENTS if row[0] not in dropped]


def test_drop_repeated_lines_writes_removed_lines_and_cleaned_documents(
    spark, written, tmp_path
):
    assert rows(written("drop-repeated-lines", "removed_lines.parquet")) == [
        (COPY, 0, (0, 0), 0)
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/result/documents.parquet"))[COPY] == (
        COPY,
        "",
        "web",
        "en",
        None,
    )


def test_drop_repeated_passages_removes_duplicate_spans(written):
    texts = dict(rows(written("drop-repeated-passages"), "doc_id", "text"))
    assert texts == dict(enumerate(TEXTS)) | {COPY: "", NEAR_COPY: " and two more"}


def test_scan_licenses_detects_license_notice(written):
    assert rows(written("scan-licenses"), "doc_id", "label", "last_word") == [
        (NOTICE, "mit", 4)
    ]


def test_filter_urls_partitions_output_by_verdict(written):
    assert rows(written("filter-urls", "verdict=block"), "page_id", "rule") == [
        (1, "net/es/")
    ]


def test_link_neighbours_writes_nearest_neighbours_for_every_vector(written):
    assert rows(written("link-neighbours"), "query_id", "neighbours.vec_id") == [
        (1, [2, 3]),
        (2, [3, 1]),
        (3, [2, 1]),
    ]


def test_mix_with_single_source_only_shuffles(written):
    sampled = [row[1:] for row in rows(written("mix"), "position", "doc_id", "text")]
    assert sorted(sampled) == list(enumerate(TEXTS)) != sampled


def test_pack_partitions_output_by_sequence_length(written):
    assert {len(ids) for (ids,) in rows(written("pack", "length=16"), "ids")} == {
        4 * 16
    }


def test_collapse_runs_writes_only_documents_with_runs(spark, tmp_path):
    documents(spark, enumerate(["buy " + "it now " * 20, "plain"])).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    JOBS["collapse-runs"](spark, str(tmp_path), f"{tmp_path}/result")
    assert rows(spark.read.parquet(f"{tmp_path}/result")) == [
        (0, 41, [(1, 40, 2)], "buy it now")
    ]


def test_audit_reports_document_changed_since_manifest(spark, data_dir, tmp_path):
    JOBS["manifest"](spark, data_dir, f"{tmp_path}/manifest.parquet")
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs_df.replace(TEXTS[NOTICE], "All rights reserved.").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    JOBS["audit"](spark, str(tmp_path), f"{tmp_path}/audit")
    assert rows(
        spark.read.parquet(f"{tmp_path}/audit/failed_leaves.parquet"), "doc_id"
    ) == [(NOTICE,)]
