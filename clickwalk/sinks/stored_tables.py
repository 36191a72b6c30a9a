"""Parquet tables with atomic, idempotent batch commits.

Each batch is written to a hidden staging directory and then renamed to ``batch=<number>-<name>``, so the
directory listing doubles as the commit log. Files are never overwritten: a failed job leaves the table
unchanged, and files never disappear during a query. Each table supports a single writer.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from clickwalk.sinks.files import Location
from clickwalk.sinks.scratch import materialize
from clickwalk.sources.literals import create_local_df
from clickwalk.sources.schemas import Schema, to_ddl

_BATCH = "batch="


class _BatchedTable:
    """Base class implementing the directory layout of append and snapshot tables.

    ``partition`` names a non-null date or small-number column used to partition each batch. Partition files
    are sorted by the ``order`` columns, so a filter on the first one lets Parquet skip most pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition: str | None = None,
        order: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = schema
        self._partition = partition
        self._order = order
        # Committed batches are immutable, so a long-running job only needs to list each one once.
        self._partition_names = cache(
            lambda folder: (self._root / folder).names(f"{partition}=")
        )

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return list(self._folders())

    def partitions_of(self, df: DataFrame) -> list[object]:
        """Collect the distinct partition values of ``df``. The result size is bounded by the date range."""
        return [row[0] for row in df.select(self._partition).distinct().collect()]

    def _folders(self) -> dict[str, str]:
        return {folder.partition("-")[2]: folder for folder in self._root.names(_BATCH)}

    def _parts(
        self, folder: str, partitions: Collection[object] | None = None
    ) -> dict[str, str]:
        """Map a batch's partition values to relative paths. An unpartitioned table has the single key ''."""
        if not self._partition:
            return {"": folder}
        paths = {
            name.partition("=")[2]: f"{folder}/{name}"
            for name in self._partition_names(folder)
        }
        return (
            paths
            if partitions is None
            else {key: paths[key] for key in map(str, partitions) if key in paths}
        )

    def _load(self, relative_paths: Iterable[str]) -> DataFrame:
        paths = [f"{self._root.path}/{path}" for path in relative_paths]
        if not paths:
            return create_local_df(self._spark, [], to_ddl(self._schema))
        reader = self._spark.read.schema(to_ddl(self._schema)).option(
            "basePath", self._root.path
        )
        return reader.parquet(*paths).select(*self._schema)

    def _commit(
        self, batch: str, build_df: Callable[[], DataFrame], gathered: bool = False
    ) -> None:
        if not re.fullmatch(r"[\w.-]+", batch):
            raise ValueError(
                f"a batch name may hold only letters, digits, '_', '.' and '-': {batch!r}"
            )
        folders = self._folders()
        if batch in folders:
            return
        seq_no = 1 + max(
            (
                int(folder[len(_BATCH) :].partition("-")[0])
                for folder in folders.values()
            ),
            default=0,
        )
        df = build_df().select(*self._schema)
        staging_dir = self._root / f"_draft-{uuid.uuid4().hex}"
        if self._partition:
            # Rebalance to avoid small files while still splitting skewed partitions.
            df = df if gathered else df.hint("rebalance", self._partition)
            sorted_df = df.sortWithinPartitions(self._partition, *self._order)
            sorted_df.write.partitionBy(self._partition).parquet(staging_dir.path)
        else:
            df.write.parquet(staging_dir.path)
        staging_dir.move_to(self._root / f"{_BATCH}{seq_no:08d}-{batch}")


class AppendTable(_BatchedTable):
    """An append-only table containing the rows of all committed batches."""

    def append(self, batch: str, df: DataFrame, gathered: bool = False) -> None:
        """Append ``df``, unless a batch with this name has already been committed.

        Set ``gathered`` to skip the shuffle when each partition's rows are already colocated in a few tasks.
        """
        self._commit(batch, lambda: df, gathered)

    def read(
        self, partitions: Collection[object] | None = None, without: str | None = None
    ) -> DataFrame:
        """Read the table, optionally selecting ``partitions`` and excluding the batch named by ``without``."""
        folders = (
            folder for batch, folder in self._folders().items() if batch != without
        )
        return self._load(
            path
            for folder in folders
            for path in self._parts(folder, partitions).values()
        )

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows appended by ``batch``."""
        return self._load(self._parts(self._folders()[batch]).values())

    def batch_partitions(self, batch: str) -> list[str]:
        """Return the partitions that ``batch`` wrote to."""
        return list(self._parts(self._folders()[batch]))


class SnapshotTable(_BatchedTable):
    """A copy-on-write table in which each partition is read from the latest batch that wrote to it."""

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to ``partitions``."""
        return self._load(self._newest_parts(partitions))

    def superseded(self) -> list[str]:
        """List the directories that are no longer in the current snapshot. Retention is left to the caller.

        The batch directories themselves must be kept, even if empty, because they form the commit log.
        """
        paths = {
            path
            for folder in self._folders().values()
            for path in self._parts(folder).values()
        }
        return [
            f"{self._root.path}/{path}"
            for path in sorted(paths.difference(self._newest_parts()))
        ]

    def merge(
        self,
        batch: str,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert ``updates_df``, unless a batch with this name has already been committed.

        ``merge_fn`` reduces the union of existing rows and updates to one row per key. Only the affected
        partitions are read and rewritten, and ``merge_fn`` must return at least one row for each.
        """

        def build_merged_df() -> DataFrame:
            if not self._partition:
                return merge_fn(self.read().unionByName(updates_df))
            incoming_df = materialize(updates_df)
            return merge_fn(
                self.read(self.partitions_of(incoming_df)).unionByName(incoming_df)
            )

        self._commit(batch, build_merged_df)

    def _newest_parts(self, partitions: Collection[object] | None = None) -> list[str]:
        latest_paths: dict[str, str] = {}
        for folder in self._folders().values():
            latest_paths.update(self._parts(folder, partitions))
        return list(latest_paths.values())
