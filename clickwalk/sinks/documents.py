"""Serialization of reports to JSON documents for dashboards."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwalk.sinks.files import Location, TemporaryFolder
from clickwalk.sinks.scratch import shared_folder

Document = Mapping[str, Any]


@dataclass(frozen=True)
class RenderedList:
    """A list within a document, backed by part files of JSON items that each end with a comma."""

    parts: list[Location]


def render_list(rows: DataFrame) -> RenderedList:
    """Serialize ``rows`` to JSON on the executors, preserving order. Use for lists that grow with the data."""
    folder = TemporaryFolder(rows.sparkSession, shared_folder(rows.sparkSession))
    json_rows = rows.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    json_rows.write.mode("append").text(folder.path, compression="none", lineSep=",")
    parts = (
        folder / name
        for name in sorted(
            folder.names("part-"), key=lambda name: int(name.split("-")[1])
        )
    )
    return RenderedList([part for part in parts if part.size()])


def records(rows: DataFrame) -> list[dict[str, Any]]:
    """Collect rows to the driver as dictionaries. Use only for results bounded by the settings or the date range."""
    return [row.asDict(recursive=True) for row in rows.collect()]


def _iter_json_chunks(value: Any) -> Iterator[str | tuple[Location, int]]:
    """Yield a value as JSON text chunks, with a (file, byte count) tuple for each part of a rendered list."""
    if isinstance(value, RenderedList):
        yield "["
        for part in value.parts:
            yield part, part.size() - (1 if part is value.parts[-1] else 0)
        yield "]"
    elif isinstance(value, Mapping):
        yield "{"
        for index, (key, member) in enumerate(value.items()):
            yield f"{',' if index else ''}{json.dumps(key)}:"
            yield from _iter_json_chunks(member)
        yield "}"
    elif isinstance(value, list):
        yield "["
        for index, item in enumerate(value):
            yield "," if index else ""
            yield from _iter_json_chunks(item)
        yield "]"
    else:
        yield json.dumps(
            value,
            separators=(",", ":"),
            allow_nan=False,
            default=lambda dt: dt.isoformat(),
        )


def write_document(spark: SparkSession, path: str, document: Document) -> None:
    """Atomically replace the file at ``path``, so that readers see either the old or the new document.

    Rendered lists are streamed as bytes and never loaded into memory.
    """
    with Location(spark, path).writing() as stream:
        for is_text, chunks in groupby(
            _iter_json_chunks(document), key=lambda chunk: isinstance(chunk, str)
        ):
            if is_text:
                stream.write("".join(chunks).encode())
            else:
                for part, length in chunks:
                    part.copy_into(stream, length)
