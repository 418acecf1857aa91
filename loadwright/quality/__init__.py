"""Data quality checks for sources and target tables."""

from loadwright.quality.comparison import profile_frames, reconcile
from loadwright.quality.layout import partitioning_findings, schema_findings
from loadwright.quality.rows import (
    constraint_report,
    duplicate_findings,
    interval_problems,
    null_findings,
    orphan_keys,
    surrogate_key_findings,
)
from loadwright.quality.suite import Expectations, ValidationError

__all__ = [
    "Expectations",
    "ValidationError",
    "constraint_report",
    "duplicate_findings",
    "interval_problems",
    "null_findings",
    "orphan_keys",
    "partitioning_findings",
    "profile_frames",
    "reconcile",
    "schema_findings",
    "surrogate_key_findings",
]
