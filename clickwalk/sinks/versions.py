"""Versioned full-refresh outputs, stored as immutable directories named by build timestamp.

Readers use the name that sorts last, so an older build cannot replace a newer one even if they run concurrently, and
the next build never removes files in use. A long-running application deletes its own expired versions. Versions from
earlier applications are never deleted, only listed for an external retention job.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from datetime import datetime
from posixpath import basename
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import SparkSession

from clickwalk.sinks.files import Location, OwnedFolder

# Retain the latest version, plus the previous two for in-flight readers.
RETAINED_VERSIONS = 3

_VERSION_PREFIX = "built-"
_VERSION_NAME_PATTERN = re.compile(
    rf"{_VERSION_PREFIX}(\d{{8}}T\d{{6}}\.\d{{6}})-(\d+)-[0-9a-f]{{32}}"
)

_folders_by_context: WeakKeyDictionary[SparkContext, dict[str, OwnedFolder]] = (
    WeakKeyDictionary()
)


class Versions:
    """Manages the versions of one output, retaining the latest ``keep`` versions."""

    def __init__(
        self, spark: SparkSession, path: str, keep: int = RETAINED_VERSIONS
    ) -> None:
        if keep < 1:
            raise ValueError("at least one version must be kept")
        self._root = Location(spark, path)
        self._keep = keep
        self._own = _folders_by_context.setdefault(spark.sparkContext, {})

    def _names(self) -> list[str]:
        return [
            name
            for name in self._root.names(_VERSION_PREFIX)
            if _VERSION_NAME_PATTERN.fullmatch(name)
        ]

    def newest(self) -> str | None:
        """Return the path of the latest version, if any."""
        return next(
            (f"{self._root.path}/{name}" for name in reversed(self._names())), None
        )

    def built_at(self) -> datetime | None:
        """Return the build timestamp of the latest version, if any."""
        return next(
            (
                datetime.fromisoformat(_VERSION_NAME_PATTERN.fullmatch(name)[1])
                for name in reversed(self._names())
            ),
            None,
        )

    def outdates(self, built_at: datetime) -> bool:
        """Return whether the latest version is newer than ``built_at``."""
        return built_at < (self.built_at() or datetime.min)

    def add(self, built_at: datetime, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` on a staging directory, commit it atomically as a new version, and return its path.

        If versions share a build timestamp, as happens when a run is resumed, the later attempt takes precedence.
        """
        timestamp = re.sub("[-:]", "", built_at.isoformat(timespec="microseconds"))
        attempt = 1 + max(
            (
                int(_VERSION_NAME_PATTERN.fullmatch(name)[2])
                for name in self._names()
                if timestamp in name
            ),
            default=0,
        )
        name = f"{_VERSION_PREFIX}{timestamp}-{attempt:06d}-{uuid.uuid4().hex}"
        staging_dir = OwnedFolder(self._root, "_draft")
        try:
            write_fn(staging_dir.path)
        except Exception:
            staging_dir.remove()
            raise
        staging_dir.rename(name)
        self._own[name] = staging_dir
        return staging_dir.path

    def _expired_names(self, live: str | None) -> list[str]:
        names = [
            name for name in self._names() if live is None or name <= basename(live)
        ]
        return names[: -self._keep]

    def tidy(self, live: str | None = None) -> None:
        """Delete the :meth:`expired` versions that were created by this application."""
        for name in self._expired_names(live):
            if name in self._own:
                self._own.pop(name).remove()

    def expired(self, live: str | None = None) -> list[str]:
        """Return the paths of the versions beyond the retention limit.

        If ``live`` gives the published version's path, retention is counted back from that version. Newer versions
        are unpublished and must not cause the one being read to expire.
        """
        return [f"{self._root.path}/{name}" for name in self._expired_names(live)]
