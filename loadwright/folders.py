"""Folder operations on any file system Spark can write to (HDFS, object stores, local disk)."""

from __future__ import annotations

import logging
import uuid
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


class HadoopFolder:
    """A folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> HadoopFolder:
        return HadoopFolder(self._spark, f"{self.path}/{name}")

    def count(self, pattern: str) -> int:
        """Count the entries under this folder that match a glob pattern."""
        return len(self._matches(pattern))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        paths = (status.getPath().toString() for status in self._matches(pattern))
        return sorted(path.removeprefix(f"{self.path}/") for path in paths)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._location)

    def touch(self, name: str) -> None:
        """Create an empty file, creating this folder if needed."""
        self._files.create(self._to_path(self._location, name), False).close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file via a temporary file and rename, so readers never see partial data."""
        temp_path = self._to_path(self._location, f"_draft-{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self._files.rename(temp_path, self._to_path(self._location, name)):
            raise OSError(f"cannot create {name} in {self.path}")

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._to_path(self._location, name))) as stream:
            return stream.readAllBytes().decode()

    def move(self, source: str, destination: str) -> None:
        """Rename an entry within this folder; both paths are relative to it."""
        src_path, dst_path = (
            self._to_path(self._location, name) for name in (source, destination)
        )
        self._files.mkdirs(dst_path.getParent())
        if not self._files.rename(src_path, dst_path):
            raise OSError(f"cannot move {source} to {destination} in {self.path}")

    def _matches(self, pattern: str):
        escaped_path = "".join(f"\\{c}" if c in "\\*?[]{}" else c for c in self.path)
        return self._files.globStatus(self._to_path(f"{escaped_path}/{pattern}")) or []


class OwnedFolder(HadoopFolder):
    """A folder created by the current run. Only these folders support deletion."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._files.exists(self._location):
            raise FileExistsError(f"{self.path} exists already")
        self.create()

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the Spark application shuts down gracefully."""
        self._files.deleteOnExit(self._location)

    def keep_on_exit(self) -> None:
        """Cancel the deletion scheduled by :meth:`remove_on_exit`."""
        self._files.cancelDeleteOnExit(self._location)

    def discard(self) -> None:
        """Try to remove the folder, logging errors so cleanup cannot fail a successful job."""
        try:
            self.remove()
        except (OSError, Py4JJavaError):
            log.warning("could not remove %s", self.path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._location, True)
