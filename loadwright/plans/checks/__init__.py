"""Data quality checks and row count reconciliation across the sources."""

from loadwright.plans.checks.accounting import configured_load_run
from loadwright.plans.checks.sources import (
    check_constraints,
    check_lookup_intervals,
    check_not_null,
    check_orphan_keys,
    check_surrogate_key,
    check_unique,
)

__all__ = [
    "check_constraints",
    "check_lookup_intervals",
    "check_not_null",
    "check_orphan_keys",
    "check_surrogate_key",
    "check_unique",
    "configured_load_run",
]
