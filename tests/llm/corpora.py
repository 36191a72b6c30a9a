"""Small synthetic corpora, including the edge-case rows that every operator must handle."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwalk.sources.literals import create_local_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "count",
    "row",
    "document",
    "length",
    "start",
    "score",
    "kept",
    "tokens",
    "words",
    "lines",
    "key",
    "a.b",
)
EDGE_CASE_TEXTS = (None, "", " \t\n", "x", "ÄÖ ß İ 中文 😀", None, "")


def random_text(rng: Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices("abcdeéfghiklmnoprstu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    """Apply `n_edits` random word substitutions, deletions or insertions to the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[random_text(rng, 1)], [], [words[index], random_text(rng, 1)]]
        )
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows and add the conflicting columns."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )


def make_dirty_corpus(
    spark: SparkSession, texts: Iterable[str]
) -> tuple[DataFrame, dict[int, str]]:
    """Return a shuffled DataFrame of the given and edge-case texts, and the expected text per ID after cleaning.

    The DataFrame also contains a duplicate row, two texts with the same ID, and a row with a null ID.
    """
    texts = [*texts, *EDGE_CASE_TEXTS]
    rows = [(7 * i - 20, text) for i, text in enumerate(texts)]
    text_by_id = {doc_id: text or "" for doc_id, text in rows}
    rows += [rows[0], (rows[1][0], ""), (None, texts[2])]
    Random(0).shuffle(rows)
    return documents(spark, rows), text_by_id
