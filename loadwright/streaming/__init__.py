"""Structured Streaming consumers that update target tables as files arrive.

Every consumer produces the same result regardless of micro-batch boundaries, arrival order, or
micro-batches being replayed after a restart.
"""

from loadwright.streaming.consumers import (
    append_once,
    count_once,
    keep_latest,
    register_exports,
    route_to_folders,
)
from loadwright.streaming.deliveries import catch_up, read_deliveries

__all__ = [
    "append_once",
    "catch_up",
    "count_once",
    "keep_latest",
    "read_deliveries",
    "register_exports",
    "route_to_folders",
]
