"""Detect and redact personally identifiable information (PII).

Regexes with validation find well-formed email addresses, IP addresses, card numbers and phone numbers. A skip-chain
conditional random field (CRF, :mod:`clickwalk.llm.skip_chain`) then tags each full document using those matches as
features. It adds PII with no fixed format: names, obfuscated addresses, local or mistyped numbers, ID numbers and
secrets. Its skip edges link repeated mentions, so "Dr. Okafor" helps detect a standalone "Okafor" pages later.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwalk.llm.arrays import chunk_texts
from clickwalk.llm.frames import draw, share
from clickwalk.llm.skip_chain import SkipChainModel, Span, TokenGraph
from clickwalk.llm.surrogates import generate_surrogate_example
from clickwalk.sources.literals import create_local_df

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "name", "id_number", "secret")

_LABELS = {kind: label for label, kind in enumerate(KINDS, 1)}
_BATCH_BYTES = 1 << 17
_MAX_FILLER_LINE_LENGTH = 2000
_SPANS_SCHEMA = "array<struct<kind string, start long, end long, by_pattern boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("by_pattern", pa.bool_()),
        ]
    )
)

# These patterns avoid starting a match in the middle of a character run, which would take quadratic time.
_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield start, cursor


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping regex matches for each PII kind, dropping those that fail validation."""
    spans = [(start, end, _LABELS["email"]) for start, end in _find_email_spans(text)]
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            spans += [
                (*match.span(), _LABELS[kind])
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def generate_synthetic_examples(
    docs: DataFrame, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` labelled texts for :func:`train_tagger` by embedding synthetic PII in corpus text.

    Filler comes from up to ``count`` lines. Lines with a digit or an @ are skipped, as they may contain unlabelled PII.
    """
    line = F.col("line")
    lines = (
        draw(
            docs.select("doc_id", "text").where(F.col("doc_id").isNotNull()),
            "doc_id",
            count // 4,
        )
        .select(F.explode(F.split("text", "\n")).alias("line"))
        .where(
            (F.length(line) <= _MAX_FILLER_LINE_LENGTH)
            & line.rlike(r"\p{L}")
            & ~line.rlike("[0-9@]")
        )
        .distinct()
        .orderBy(F.xxhash64(line), line)
    )
    rng = Random(seed)
    filler_lines = [row.line for row in lines.take(count)]
    examples = (generate_surrogate_example(rng, filler_lines) for _ in range(count))
    schema = "text string, spans array<struct<kind string, start long, end long>>"
    return create_local_df(docs.sparkSession, examples, schema)


def train_tagger(
    examples: DataFrame,
    max_texts: int = 20_000,
    max_bytes: int = 8 << 20,
    epochs: int = 3,
) -> SkipChainModel:
    """Train the CRF on full annotated texts: rows with ``text`` and ``spans`` of (kind, start, end).

    Training runs on the driver, on a deterministic sample of at most ``max_texts`` texts and about ``max_bytes``.
    Null texts are dropped, null spans are treated as empty, and rows are deduplicated. A model trained without
    examples predicts no additional spans.

    Raises:
        KeyError: If a span's kind is not in ``KINDS``.
    """
    examples = (
        examples.select("text", "spans").where(F.col("text").isNotNull()).distinct()
    )
    num_texts, total_bytes = examples.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    sample_size = min(max_texts, num_texts * max_bytes // (total_bytes or 1))
    sample = (
        draw(examples.withColumn("key", F.struct("text", "spans")), "key", sample_size)
        .drop("key")
        .collect()
    )
    labelled = [
        (
            text,
            find_pattern_spans(text),
            [(start, end, _LABELS[kind]) for kind, start, end, *_ in spans or ()],
        )
        for text, spans in sample
    ]
    return SkipChainModel.fit(labelled or [("", [], [])], len(KINDS) + 1, epochs)


def tag_texts(
    model: SkipChainModel, texts: list[str]
) -> list[list[tuple[str, int, int, bool]]]:
    """Return each text's spans as (kind, start, end, by_pattern), sorted by start and then in ``KINDS`` order."""
    matches = [find_pattern_spans(text) for text in texts]
    graph = TokenGraph(texts, matches)
    predictions = graph.spans(model.predict(graph) * (graph.labels(matches) == 0))
    tagged = []
    for pattern_spans, model_spans in zip(matches, predictions, strict=True):
        spans = [(start, label, end, True) for start, end, label in pattern_spans]
        spans += [(start, label, end, False) for start, end, label in model_spans]
        tagged.append(
            [
                (KINDS[label - 1], start, end, by_pattern)
                for start, label, end, by_pattern in sorted(spans)
            ]
        )
    return tagged


def detect_pii_spans(
    spark: SparkSession, text: Column | str, model: SkipChainModel
) -> Column:
    """Return all PII spans in ``text`` as (``kind``, ``start``, ``end``, ``by_pattern``), sorted by start and kind.

    Offsets are in code points, and ``end`` is exclusive. All regex spans are kept, even if different kinds overlap;
    model spans never overlap another span. A null or empty text has no spans. Each text is tagged as a single graph
    regardless of length, using about 100 bytes of memory per character. Rows are tagged independently, including
    duplicates, and no shuffle is needed.
    """
    broadcast_model = share(spark, model)

    def detect_spans(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        batches = (
            tag_texts(broadcast_model.value, texts[chunk].to_pylist())
            for chunk in chunk_texts(texts, _BATCH_BYTES)
        )
        return pa.array(
            [spans for batch in batches for spans in batch], _SPANS_ARROW_TYPE
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in filters on its result.
    return F.arrow_udf(detect_spans, _SPANS_SCHEMA).asNondeterministic()(text)


def find_personal_data(
    docs: DataFrame, model: SkipChainModel | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` (even if null) and the ``spans`` :func:`detect_pii_spans` finds in its ``text``.

    If ``model`` is omitted, one is trained on the output of :func:`generate_synthetic_examples`. Other columns are
    ignored, and empty input produces empty output.
    """
    model = model or train_tagger(generate_synthetic_examples(docs))
    return docs.select(
        "doc_id", detect_pii_spans(docs.sparkSession, "text", model).alias("spans")
    )


def _redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def redact(text: str, text_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in text_spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"<{span['kind']}>"]
            cursor = max(cursor, span["end"])
        return "".join(parts) + text[cursor:]

    pairs = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    return pa.array(
        [
            redact(text, text_spans) if text_spans else text
            for text, text_spans in pairs
        ],
        pa.string(),
    )


def redact_spans(text: Column | str, spans: Column | str) -> Column:
    """Replace each span with a placeholder such as ``<email>``, merging overlapping spans. Nulls are preserved."""
    return F.arrow_udf(_redact_batch, "string")(text, spans)


def summarize_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex match counts by kind, a SHA-256 of its regex spans, and all detected spans."""

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return find_personal_data(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    ).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def write_redacted(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write the documents with PII in ``text`` replaced by placeholders, preserving all other columns."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    spans = detect_pii_spans(
        spark, "text", train_tagger(generate_synthetic_examples(docs))
    )
    docs.withColumn("text", redact_spans("text", spans)).write.parquet(output_dir)
