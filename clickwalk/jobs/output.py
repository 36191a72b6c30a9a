"""Output location for a build's documents and tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from clickwalk.settings import require_settings
from clickwalk.sinks.document_store import DocumentStore
from clickwalk.sinks.documents import Document, write_document
from clickwalk.sinks.files import Location
from clickwalk.sinks.scratch import materialize, new_scratch_path
from clickwalk.sinks.versions import RETAINED_VERSIONS, Versions

log = logging.getLogger(__name__)


class Output:
    """An output folder, the build time in UTC, and the number of versions of each result to ``keep``.

    ``documents/`` and ``store/`` contain only aggregates and may be served to dashboards. ``private/``
    contains any data with IDs, emails or company names.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        built_at: datetime | None = None,
        keep: int = RETAINED_VERSIONS,
    ) -> None:
        require_settings(output_folder=folder)
        built_at = built_at or datetime.now(UTC)
        self.spark = spark
        self.folder = str(folder)
        self.built_at = (
            built_at.astimezone(UTC).replace(tzinfo=None)
            if built_at.tzinfo
            else built_at
        )
        self.keep = keep
        self.store = DocumentStore(spark, f"{folder}/store", keep)

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> Output:
        """Create an output at ``folder``, or at a new path in the session's shared scratch folder if it is None."""
        return cls(
            spark, new_scratch_path(spark, "output") if folder is None else folder
        )

    def document_path(self, key: str) -> str:
        """Return the path of a document's JSON file."""
        return f"{self.folder}/documents/{key}.json"

    def write(self, key: str, document: Document) -> None:
        """Write a document's JSON file, overwriting any existing one."""
        write_document(self.spark, self.document_path(key), document)

    def write_snapshot(self, key: str, document: Document) -> None:
        """Write a snapshot of a document for the build date, keeping snapshots from earlier dates."""
        snapshot_date = self.built_at.date()
        self.write(
            f"{key}-{snapshot_date}", {"snapshot_date": snapshot_date, **document}
        )

    def publish(self, documents: Mapping[str, Document]) -> None:
        """Publish documents to the store as one batch and copy them to their JSON files.

        Neither step overwrites a newer build. The files are synced from the store, so rerunning a build repairs any
        left stale by an interrupted run.
        """
        self.store.publish(documents, self.built_at)
        for key, (stored_file, built_at) in self.store.files().items():
            if key in documents and built_at == self.built_at:
                with Location(self.spark, self.document_path(key)).writing() as stream:
                    stored_file.copy_into(stream, stored_file.size())

    def versions(self, name: str) -> Versions:
        """Return the versions of a private dataset."""
        return Versions(self.spark, f"{self.folder}/private/{name}", self.keep)

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a private table and return a DataFrame that reads the written data.

        If the table is newer than this build, leave it unchanged and return a scratch copy of ``df`` instead.
        """
        versions = self.versions(name)
        if versions.outdates(self.built_at):
            log.warning("%s stays as it is: it was built after %s", name, self.built_at)
            return materialize(df)
        version_path = versions.add(self.built_at, df.write.parquet)
        versions.tidy()
        return self.spark.read.schema(df.schema).parquet(version_path)

    def read_table(self, name: str) -> DataFrame:
        """Read the latest version of a private table."""
        if not (latest_path := self.versions(name).newest()):
            raise FileNotFoundError(f"{self.folder} has no table {name}")
        return self.spark.read.parquet(latest_path)

    def expired(self) -> list[str]:
        """List the superseded table and document versions from earlier runs that a retention job may delete."""
        table_names = Location(self.spark, f"{self.folder}/private").names()
        return [
            *(
                folder
                for name in table_names
                for folder in self.versions(name).expired()
            ),
            *self.store.expired(),
        ]
