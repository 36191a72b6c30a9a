"""A document store that dashboards query by key.

Each document is an immutable JSON file. A small *manifest* table maps each key to the file for its latest build, so
documents are never stored in rows and the current versions can be resolved without opening them.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from datetime import datetime
from functools import reduce
from posixpath import dirname
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwalk.functions.dates import time_literal
from clickwalk.operators.ranking import get_latest_per_key
from clickwalk.operators.reshape import union_with_label
from clickwalk.sinks.documents import Document, write_document
from clickwalk.sinks.files import Location
from clickwalk.sinks.stored_tables import AppendTable
from clickwalk.sinks.versions import RETAINED_VERSIONS, Versions
from clickwalk.sources.literals import create_local_df
from clickwalk.sources.schemas import to_ddl

# payload_file is relative to the store root, so that the store can be relocated.
_MANIFEST_SCHEMA = {
    "payload_key": "string",
    "payload_file": "string",
    "bytes": "bigint",
    "built_at": "timestamp_ntz",
}
# Serializes publishing across concurrent builds in this process.
_WRITE_LOCK = Lock()

_FilesByKey = dict[str, tuple[Location, datetime]]


class DocumentStore:
    """A single-writer store for JSON documents of any size that serves the latest build for each key."""

    def __init__(
        self, spark: SparkSession, path: str, keep: int = RETAINED_VERSIONS
    ) -> None:
        self._spark = spark
        self._root = Location(spark, path)
        self._keep = keep
        self._manifest = AppendTable(spark, f"{path}/manifest", _MANIFEST_SCHEMA)

    def _payloads(self, key: str) -> Versions:
        return Versions(self._spark, f"{self._root.path}/payloads/{key}", self._keep)

    def _write(self, key: str, document: Document, built_at: datetime) -> Location:
        def write_payload(folder: str) -> None:
            write_document(self._spark, f"{folder}/document.json", document)

        return (
            Location(self._spark, self._payloads(key).add(built_at, write_payload))
            / "document.json"
        )

    def publish(self, documents: Mapping[str, Document], built_at: datetime) -> None:
        """Atomically upsert documents by key. Publishing the same or an older build is a no-op."""
        with _WRITE_LOCK:
            latest_build_times = dict(self.build_times().collect())
            keys_to_upsert = [
                key
                for key in documents
                if key not in latest_build_times or latest_build_times[key] < built_at
            ]
            files = {
                key: self._write(key, documents[key], built_at)
                for key in keys_to_upsert
            }
            root_prefix_len = len(self._root.path) + 1
            if entries := [
                (key, file.path[root_prefix_len:], file.size(), built_at)
                for key, file in files.items()
            ]:
                self._manifest.append(
                    uuid.uuid4().hex,
                    create_local_df(
                        self._spark, entries, to_ddl(_MANIFEST_SCHEMA)
                    ).coalesce(1),
                )
            for key, file in files.items():
                self._payloads(key).tidy(live=dirname(file.path))

    def builds(self) -> DataFrame:
        """Read the manifest: ``payload_key``, ``payload_file``, ``bytes`` and ``built_at`` for every published build."""
        return self._manifest.read()

    def current(self) -> DataFrame:
        """Return the latest manifest row for each key."""
        return get_latest_per_key(self.builds(), ["payload_key"], ["built_at"])

    def build_times(self) -> DataFrame:
        """Return the latest build time for each key."""
        return (
            self.builds()
            .groupBy("payload_key")
            .agg(F.max("built_at").alias("built_at"))
        )

    def files(self) -> _FilesByKey:
        """Return the current file and its build time for each key."""
        return {
            row.payload_key: (self._root / row.payload_file, row.built_at)
            for row in self.current().collect()
        }

    def expired(self) -> list[str]:
        """List the folders of superseded document versions that are past the retention limit."""
        live_folders = {
            key: dirname(file.path) for key, (file, _) in self.files().items()
        }
        return [
            folder
            for key in sorted(live_folders)
            for folder in self._payloads(key).expired(live_folders[key])
        ]

    def read(
        self,
        schema: str,
        keys: Collection[str] | None = None,
        files: _FilesByKey | None = None,
    ) -> DataFrame:
        """Read ``payload_key``, ``built_at`` and the parsed ``document`` for ``keys``, or for all keys by default.

        Missing or malformed files are skipped. The streaming parser ignores fields not in ``schema``, however large.
        For repeated reads, pass the result of :meth:`files` so that the manifest is read only once.
        """
        reader = self._spark.read.schema(schema).options(
            multiLine=True, mode="DROPMALFORMED"
        )
        parsed = (
            reader.json(file.path).select(
                F.lit(key), time_literal(built_at), F.struct("*")
            )
            for key, (file, built_at) in (
                self.files() if files is None else files
            ).items()
            if (keys is None or key in keys) and file.exists()
        )
        output_schema = (
            f"payload_key string, built_at timestamp_ntz, document struct<{schema}>"
        )
        return reduce(
            DataFrame.union, parsed, create_local_df(self._spark, [], output_schema)
        )

    def serve(
        self, snapshots: DocumentStore, schema: str, required_section: str
    ) -> DataFrame:
        """Return the live document for each key if it is valid, falling back to its dated snapshot.

        A document is valid if :meth:`read` returns a non-null ``required_section``. The result has ``payload_key``,
        ``served`` ('live' or 'snapshot'), ``built_at`` and the parsed ``document``.
        """
        candidates = union_with_label(
            "served", {"live": self.read(schema), "snapshot": snapshots.read(schema)}
        )
        valid_documents = candidates.where(
            F.col("document")[required_section].isNotNull()
        )
        prioritized = valid_documents.withColumn("is_live", F.col("served") == "live")
        return get_latest_per_key(prioritized, ["payload_key"], ["is_live"]).drop(
            "is_live"
        )
