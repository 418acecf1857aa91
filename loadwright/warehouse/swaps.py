"""Replacement of a subset of a table's data files, with rollback from any point."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable

from loadwright.folders import HadoopFolder

SWAP_DIR_PREFIX = "_swap-"
OPEN, CLOSED = "_OPEN", "_CLOSED"
DATA_FILE_GLOB = "[^_.]*"


class FileSwap:
    """A single file swap, with its own hidden working directory inside the table directory.

    New files are staged in ``new`` and prefixed with the swap name when moved into place. Replaced
    files are backed up in ``old``. Any process can therefore roll back a swap that is still marked
    as open, using only the file names.
    """

    def __init__(self, table_folder: HadoopFolder, name: str, partition_depth: int):
        self._table, self.name = table_folder, name
        self._home = SWAP_DIR_PREFIX + name
        self._partitions = "*=*/" * partition_depth
        self.path = f"{table_folder.path}/{self._home}"

    @classmethod
    def undo_unfinished(cls, table_folder: HadoopFolder, partition_depth: int) -> bool:
        """Roll back swaps left open by a failed or killed writer; return whether any were found."""
        open_markers = table_folder.find(f"{SWAP_DIR_PREFIX}*/{OPEN}")
        for marker in open_markers:
            cls(
                table_folder,
                posixpath.dirname(marker).removeprefix(SWAP_DIR_PREFIX),
                partition_depth,
            ).undo()
        return bool(open_markers)

    def apply(self, partitions: Iterable[str]) -> list[str]:
        """Back up the partitions' files, move staged files in, and return the replaced paths."""
        replaced_files = [
            f"{partition}/{name}"
            for partition in partitions
            for name in (self._table / partition).find(DATA_FILE_GLOB)
        ]
        self._table.touch(f"{self._home}/{OPEN}")
        for path in replaced_files:
            self._table.move(path, f"{self._home}/old/{path}")
        for path in self._files_in("new"):
            partition_dir, name = posixpath.split(path)
            target_path = posixpath.join(partition_dir, f"{self.name}-{name}")
            self._table.move(f"{self._home}/new/{path}", target_path)
        self._close()
        return replaced_files

    def undo(self) -> None:
        """Move the new files back to staging and restore the old ones. Safe to retry."""
        for path in self._table.find(f"{self._partitions}{self.name}-*"):
            self._table.move(path, f"{self._home}/new/{path}")
        for path in self._files_in("old"):
            self._table.move(f"{self._home}/old/{path}", path)
        self._close()

    def _files_in(self, subdir: str) -> list[str]:
        return (self._table / f"{self._home}/{subdir}").find(
            self._partitions + DATA_FILE_GLOB
        )

    def _close(self) -> None:
        self._table.move(f"{self._home}/{OPEN}", f"{self._home}/{CLOSED}")
