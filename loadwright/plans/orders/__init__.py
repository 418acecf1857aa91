"""Jobs that process the order feed."""

from loadwright.plans.orders.feed import (
    conform_schema,
    sequence_from_start,
    write_overwrite_append,
)
from loadwright.plans.orders.merges import (
    orders_enriched_load,
    tracked_orders_load,
    upsert_partition_moves,
)

__all__ = [
    "conform_schema",
    "orders_enriched_load",
    "sequence_from_start",
    "tracked_orders_load",
    "upsert_partition_moves",
    "write_overwrite_append",
]
