"""File operations on any storage that Spark can access: HDFS, an object store or a local disk."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = self._hadoop("fs.Path")(self.path)
        self._fs = self._path.getFileSystem(self._conf)

    def _hadoop(self, class_name: str) -> JavaObject:
        return getattr(self.spark._jvm, f"org.apache.hadoop.{class_name}")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def parquet_rows(self) -> int:
        """Read the row count from this Parquet file's footer."""
        parquet = self.spark._jvm.org.apache.parquet.hadoop
        with closing(parquet.ParquetFileReader.open(self._conf, self._path)) as reader:
            return reader.getRecordCount()

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names in this folder that start with ``prefix``, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the sorted names of the matching files."""
        return sorted(
            status.getPath().getName()
            for status in self._fs.globStatus(self._path) or ()
        )

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def move_to(self, target: Location, replace: bool = False) -> None:
        """Atomically rename this path to ``target``. Fails if the target exists, unless ``replace`` is set."""
        rename_enum = self._hadoop("fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        context = self._hadoop("fs.FileContext").getFileContext(
            self._fs.getUri(), self._conf
        )
        context.rename(self._path, target._path, options)

    @contextmanager
    def writing(self) -> Iterator[JavaObject]:
        """Yield an output stream to a temporary file that replaces this file if the block exits without error."""
        temp_path = self._hadoop("fs.Path")(
            self._path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        with closing(self._fs.create(temp_path, False)) as stream:
            yield stream
        Location(self.spark, temp_path.toString()).move_to(self, replace=True)

    def copy_into(self, stream: JavaObject, length: int) -> None:
        """Append this file's first ``length`` bytes to an output stream, using a fixed-size buffer."""
        with closing(self._fs.open(self._path)) as source:
            self.spark._jvm.org.apache.commons.io.IOUtils.copyLarge(
                source, stream, 0, length
            )


class OwnedFolder(Location):
    """A uniquely named folder written only by the current run. These are the only paths that are ever deleted."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self._parent = parent

    def rename(self, name: str) -> None:
        """Atomically rename the folder. The target must not already exist."""
        target = self._parent / name
        self.move_to(target)
        self.path, self._path = target.path, target._path

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


class TemporaryFolder(OwnedFolder):
    """A new, empty folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(Location(spark, parent), "clickwalk-scratch")
        self.make_folder()
        self._fs.deleteOnExit(self._path)
