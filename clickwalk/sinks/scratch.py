"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from clickwalk.errors import MissingSettingError
from clickwalk.sinks.files import TemporaryFolder

_scope_temp_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "made_in_scope", default=None
)
_scope_materializer: ContextVar[Callable[[DataFrame], DataFrame] | None] = ContextVar(
    "copy_in_scope", default=None
)
_scope_cache_entries: ContextVar[Sequence[_CacheEntry]] = ContextVar(
    "known_in_scope", default=()
)
_folder_by_dataframe: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)
_local_folder_by_session: WeakKeyDictionary[SparkSession, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured on a cluster. In local mode, it defaults to a per-session temporary directory
    that is deleted when the application exits; the session configuration is not modified.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise MissingSettingError(
            "missing setting: spark.checkpoint.dir, a folder that all executors share"
        )
    if spark not in _local_folder_by_session:
        _local_folder_by_session[spark] = TemporaryFolder(
            spark, tempfile.gettempdir()
        ).path
    return _local_folder_by_session[spark]


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory, for use when no output path is specified."""
    return f"{shared_folder(spark)}/clickwalk-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize ``rows`` to avoid recomputation or truncate lineage. ``options`` are passed to the writer.

    The result is a Parquet table on shared storage. Unlike a cache it survives executor loss, and unlike
    an RDD checkpoint it gives downstream plans column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, shared_folder(spark))
    if (temp_folders := _scope_temp_folders.get()) is not None:
        temp_folders.append(folder)
    rows.write.mode("append").options(**options).parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _folder_by_dataframe[materialized_df] = folder
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete the files of tables returned by :func:`materialize`. The tables must not be read afterwards."""
    for table in tables:
        _folder_by_dataframe.pop(table).remove()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside the block on exit, so they don't accumulate in long-running jobs.

    Yields a function that exempts a table from cleanup and transfers it to the enclosing scope, if any.
    """
    temp_folders: list[TemporaryFolder] = []
    outer_scope_folders = _scope_temp_folders.get()

    def retain(table: DataFrame) -> DataFrame:
        temp_folders.remove(_folder_by_dataframe[table])
        if outer_scope_folders is not None:
            outer_scope_folders.append(_folder_by_dataframe[table])
        return table

    token = _scope_temp_folders.set(temp_folders)
    try:
        yield retain
    finally:
        _scope_temp_folders.reset(token)
        for folder in temp_folders:
            folder.remove()


@dataclass
class _CacheEntry:
    """A DataFrame shared between builds and its materialized copy, populated on first use."""

    rows: DataFrame
    table: DataFrame | None = None
    lock: Lock = field(default_factory=Lock)


@contextmanager
def reuse_scope() -> Iterator[None]:
    """Share :func:`materialize_once` results between the builds inside the block, and delete them on exit."""
    cache_entries: list[_CacheEntry] = []
    temp_folders: list[TemporaryFolder] = []
    lock = Lock()

    def get_or_materialize(rows: DataFrame) -> DataFrame:
        with lock:
            entry = next(
                (entry for entry in cache_entries if entry.rows.sameSemantics(rows)),
                None,
            )
            if entry is None:
                cache_entries.append(entry := _CacheEntry(rows))
        with entry.lock:
            if entry.table is None:
                # The cached copy must outlive the scratch scope of whichever build requests it first.
                folders_token = _scope_temp_folders.set(temp_folders)
                try:
                    entry.table = materialize(rows)
                finally:
                    _scope_temp_folders.reset(folders_token)
            return entry.table

    token = _scope_materializer.set(get_or_materialize)
    cache_token = _scope_cache_entries.set(cache_entries)
    try:
        yield
    finally:
        _scope_cache_entries.reset(cache_token)
        _scope_materializer.reset(token)
        for folder in temp_folders:
            folder.remove()


def materialize_once(rows: DataFrame, alone: DataFrame | None = None) -> DataFrame:
    """Materialize ``rows`` at most once per :func:`reuse_scope` and return the cached copy.

    Outside a scope, return ``rows``, or ``alone`` if given: some aggregates are only worth computing when shared.
    """
    if (materializer := _scope_materializer.get()) is not None:
        return materializer(rows)
    return rows if alone is None else alone


def get_cached_copy(rows: DataFrame) -> DataFrame | None:
    """Return the copy of ``rows`` cached by :func:`materialize_once` in this scope, if any, without computing it."""
    return next(
        (
            entry.table
            for entry in _scope_cache_entries.get()
            if entry.rows.sameSemantics(rows)
        ),
        None,
    )
