"""Sort specifications that can be parsed from config and evaluated as comparison predicates."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadwright.functions.columns import column

# Maps each sort direction to (descending, nulls_first).
DIRECTIONS = {
    "asc": (False, True),
    "asc_nulls_first": (False, True),
    "asc_nulls_last": (False, False),
    "desc": (True, False),
    "desc_nulls_first": (True, True),
    "desc_nulls_last": (True, False),
}


@dataclass(frozen=True)
class SortKey:
    """A sort column with its direction and null ordering."""

    name: str
    descending: bool = False
    nulls_first: bool = True

    def order(self) -> Column:
        """Return the sort expression to pass to ``orderBy``."""
        sort_column = column(self.name)
        if self.descending:
            return (
                sort_column.desc_nulls_first()
                if self.nulls_first
                else sort_column.desc_nulls_last()
            )
        return (
            sort_column.asc_nulls_first()
            if self.nulls_first
            else sort_column.asc_nulls_last()
        )

    def precedes(self, left: Column, right: Column) -> Column:
        """Return whether ``left`` sorts before ``right``, assuming they differ."""
        comparison = left > right if self.descending else left < right
        return F.coalesce(comparison, (left if self.nulls_first else right).isNull())


Order = Iterable[str | tuple[str, str | None] | SortKey]
"""Column names (ascending) or ``(name, direction)`` pairs."""


def parse_sort_keys(order: Order) -> list[SortKey]:
    """Parse a sort specification. Directions are case-insensitive and default to ascending."""
    keys = []
    for item in order:
        if isinstance(item, SortKey):
            keys.append(item)
            continue
        name, direction = (item, None) if isinstance(item, str) else item
        direction = (direction or "asc").lower()
        if direction not in DIRECTIONS:
            raise ValueError(
                f"unknown direction {direction!r}; use one of {list(DIRECTIONS)}"
            )
        keys.append(SortKey(name, *DIRECTIONS[direction]))
    return keys


def row_precedes(
    keys: Sequence[SortKey], left: Sequence[Column], right: Sequence[Column]
) -> Column:
    """Return whether the key values in ``left`` sort strictly before those in ``right``."""
    precedes = F.lit(False)
    for key, x, y in reversed(list(zip(keys, left, right, strict=True))):
        precedes = F.when(x.eqNullSafe(y), precedes).otherwise(key.precedes(x, y))
    return precedes
