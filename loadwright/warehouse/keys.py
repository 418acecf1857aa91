"""Surrogate keys that stay unique across loads."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.frames import create_literal_df
from loadwright.functions.columns import column
from loadwright.operators.ranking import add_sequence
from loadwright.warehouse.databases import Warehouse
from loadwright.warehouse.tables import Table

COUNTER_SCHEMA = "id int, next_value bigint"
COUNTER_ID = 1


class KeyCounter:
    """A persistent counter that allocates blocks of keys, starting at 1, to one load at a time.

    Each reservation is persisted before it is returned. A load that fails afterwards leaves a gap
    in the sequence, and no key is ever allocated twice.
    """

    def __init__(self, warehouse: Warehouse, name: str, min_value: int = 1):
        """Open or create the counter. Use ``min_value`` to skip externally assigned keys."""
        self.table = warehouse.table(name, COUNTER_SCHEMA)
        if self.table.read().isEmpty() or self.next_value() < min_value:
            self._set(min_value)

    def next_value(self) -> int:
        """Return the next unallocated key."""
        return (
            self.table.read().where(F.col("id") == COUNTER_ID).collect()[0].next_value
        )

    def reserve(self, count: int) -> range:
        """Reserve and return the next ``count`` keys."""
        if count < 0:
            raise ValueError("cannot reserve a negative number of keys")
        start = self.next_value()
        if count:
            self._set(start + count)
        return range(start, start + count)

    def _set(self, next_value: int) -> None:
        rows = [(COUNTER_ID, next_value)]
        self.table.overwrite(
            create_literal_df(self.table.spark, rows, self.table.schema)
        )


@dataclass(frozen=True)
class SurrogateKey:
    """Configuration for assigning surrogate keys to inserted rows."""

    name: str
    order_by: Sequence[str]
    counter: KeyCounter | None = None
    """Without a counter, keys continue after the table's maximum key, so the keys of deleted
    rows may be reused."""
    greatest: int | None = None
    """The table's maximum key, if the load tracks it. Avoids one scan per batch."""

    def assign(self, df: DataFrame, row_count: int, table: Table) -> DataFrame:
        """Assign surrogate keys to the ``row_count`` rows about to be inserted into ``table``."""
        if self.counter is not None:
            start = self.counter.reserve(row_count).start
        else:
            start = 1 + (
                get_max_key(table, self.name)
                if self.greatest is None
                else self.greatest
            )
        if not row_count:
            return df.withColumn(self.name, F.lit(start).cast("bigint"))
        return add_sequence(
            df, self.name, self.order_by, start=start, row_count=row_count
        )


def get_max_key(table: Table, name: str) -> int:
    """Return the maximum value of a key column, or 0 if the table is empty."""
    if table.is_empty():
        return 0
    return table.read().agg(F.max(column(name))).collect()[0][0] or 0
