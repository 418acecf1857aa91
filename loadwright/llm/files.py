"""File I/O on shared storage from within Spark tasks, for formats that have no Spark writer."""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import TaskContext


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and path."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, resolved_path = resolve_filesystem(path)
    return filesystem.open_input_file(resolved_path)


class PartFile:
    """A task output file, written to a hidden temporary path and renamed once complete.

    The final name ends in a content hash, so a retried task either overwrites a file with
    identical content or adds a new one, and never modifies a file that is already referenced.
    Readers use the manifest that Spark commits for the successful tasks.
    """

    def __init__(self, folder: str, file_index: int, suffix: str):
        self._files, self._folder = resolve_filesystem(folder)
        self._stem = f"part-{TaskContext.get().partitionId():07}-{file_index:05}"
        self._suffix = suffix
        self._draft = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        self._stream = self._files.open_output_stream(
            self._draft, None, buffer_size=1 << 20
        )
        self._content = xxhash.xxh3_64()
        self.size = 0

    def write(self, data: bytes) -> None:
        """Append bytes to the file."""
        self._stream.write(data)
        self._content.update(data)
        self.size += len(data)

    def publish(self) -> str:
        """Close the file, move it to its final path and return the file name."""
        self._stream.close()
        name = f"{self._stem}-{self._content.hexdigest()}{self._suffix}"
        self._files.move(self._draft, f"{self._folder}/{name}")
        return name
