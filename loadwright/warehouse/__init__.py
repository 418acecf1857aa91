"""Warehouse layer: target tables, merges, key counters, the audit log and resumable batch loads."""

from loadwright.warehouse.audit import AuditLog
from loadwright.warehouse.batches import BatchLoader, LateBatchError
from loadwright.warehouse.change_logs import apply_change_log
from loadwright.warehouse.configured import (
    LoadError,
    LoadReport,
    LoadSettings,
    check_load,
    run_load,
)
from loadwright.warehouse.databases import Warehouse, open_table
from loadwright.warehouse.intake import ingest_lines, store_routes
from loadwright.warehouse.key_ranges import KeyRanges
from loadwright.warehouse.keys import KeyCounter, SurrogateKey
from loadwright.warehouse.merging import MergeOutcome, merge_into, try_merge
from loadwright.warehouse.tables import ConstraintViolation, Table, partition_label

__all__ = [
    "AuditLog",
    "BatchLoader",
    "ConstraintViolation",
    "KeyCounter",
    "KeyRanges",
    "LateBatchError",
    "LoadError",
    "LoadReport",
    "LoadSettings",
    "MergeOutcome",
    "SurrogateKey",
    "Table",
    "Warehouse",
    "apply_change_log",
    "check_load",
    "ingest_lines",
    "merge_into",
    "open_table",
    "partition_label",
    "run_load",
    "store_routes",
    "try_merge",
]
