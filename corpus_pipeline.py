"""Pipeline that converts raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns, whatever their names. Null text is treated as empty, and a null source as a
separate source. The second stage drops rows without a ``doc_id`` and deduplicates by id. Empty input produces
empty output.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwalk.llm.frames import deduplicate_by_id, store
from clickwalk.llm.line_duplicates import drop_lines, find_duplicate_lines
from clickwalk.llm.mixing import MAX_EPOCHS, mix_sources
from clickwalk.llm.near_duplicates import group_near_duplicates
from clickwalk.llm.packing import (
    END_OF_DOCUMENT,
    bucket_pieces,
    split_into_pieces,
    token_count,
    resolve_vocabulary_file,
)
from clickwalk.llm.toxicity import TOXICITY_THRESHOLD, toxicity_score, train_toxicity
from clickwalk.session import build_session
from clickwalk.sinks.scratch import release, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the ``labels`` in ``sf_dir``, with one third held out.

    Rows are scored independently, and a long text is scored by its most toxic sentence. Null and empty texts are kept.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = train_toxicity(
        docs, labels.where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)
    )
    return docs.where(toxicity_score(spark, "text", model) < TOXICITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences. Drop documents left blank and update ``n_chars`` to match.

    Lines and texts are compared in full, regardless of length. Texts that were already null or blank are kept.
    """
    cleaned = drop_lines(docs, find_duplicate_lines(docs))
    is_unchanged = F.col("n_removed") == 0
    document = F.col("document")
    if "n_chars" in docs.columns:
        length = F.length("document.text").cast(docs.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars", F.when(is_unchanged, document["n_chars"]).otherwise(length)
        )
    filtered_docs = cleaned.where(is_unchanged | F.col("document.text").rlike(r"\S"))
    return filtered_docs.select(document.alias("document")).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Texts are compared in full, regardless of length, after line deduplication: a near duplicate whose shared lines
    were removed there no longer matches. Null and blank texts never match and are all kept.
    """
    duplicate_ids = group_near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    nested_docs = deduplicate_by_id(docs).select(
        "doc_id", F.struct("*").alias("document")
    )
    return nested_docs.join(
        duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti"
    ).select("document.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the sources. A document appears once per epoch in which it is sampled, always with its original id.

    Documents are sampled whole, even if one exceeds its source's token budget. An empty text counts as one token.
    """
    num_tokens = token_count(spark, "text", resolve_vocabulary_file()) + 1
    sampled_ids = mix_sources(docs, num_tokens, max_repeats=MAX_EPOCHS).select("doc_id")
    nested_docs = deduplicate_by_id(docs).select(
        "doc_id", F.struct("*").alias("document")
    )
    return nested_docs.join(sampled_ids.hint("shuffle_hash"), "doc_id").select(
        "document.*"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into training sequences with token ``ids`` and a batch assignment.

    A long text yields as many full sequences as fit, and an empty text only the end-of-document token. Repeated
    rows each yield their own sequences.
    """
    chunks = split_into_pieces(docs, resolve_vocabulary_file(), END_OF_DOCUMENT)
    return bucket_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, materializing each result before releasing the previous."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    materialized = []
    for _, stage in STAGES:
        with scratch_scope() as retain:
            docs = retain(store(stage(spark, docs, sf_dir)))
        release(*materialized)
        materialized = [docs]
    return docs


def main() -> None:
    """Write the training sequences to a new directory, partitioned by length."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.partitionBy("length").parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
