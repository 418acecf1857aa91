"""Partitioning by merge key, so a batch reads and rewrites only the partitions it affects."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_RANGE_WIDTH = 1 << 26


@dataclass(frozen=True)
class KeyRanges:
    """Spec for an innermost partition column that is derived from a key and hidden from loads.

    Each range covers ``width`` consecutive values of an integer key; aim for a few million rows per
    range. Ranges are assigned round-robin to ``folders`` partitions, which caps the partition count
    for sparse keys. If ``width`` is None, keys of any type are hash-partitioned.
    """

    key: str
    width: int | None = DEFAULT_RANGE_WIDTH
    folders: int = 4096

    def __post_init__(self):
        if self.folders < 1 or (self.width is not None and self.width < 1):
            raise ValueError("the width and the number of folders must be positive")

    def folder_of(self, key: Column) -> Column:
        """Return the partition number for ``key``, which must have the key column's stored type."""
        if self.width is None:
            return F.pmod(F.xxhash64(key), F.lit(self.folders)).cast("int")
        range_index = F.call_function("div", key, F.lit(self.width))
        return F.pmod(range_index, F.lit(self.folders)).cast("int")
