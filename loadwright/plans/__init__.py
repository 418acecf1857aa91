"""Built-in jobs, grouped by domain.

Each job is a function of ``(spark, source_base)`` that returns its result as a DataFrame. A job
that writes tables also takes a ``warehouse``; without one it does a trial run in a new scratch
warehouse. Where a result can be expressed in plain SQL, a reference query ``<job>.sql`` is stored
next to the job's module. The tests run it in DuckDB and compare the results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from loadwright.plans import (
    checks,
    customers,
    migration,
    orders,
    payments,
    staff,
    streams,
)

Job = Callable[..., DataFrame]

JOB_PACKAGES = (staff, orders, payments, customers, checks, streams, migration)


def all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: getattr(package, name)
        for package in JOB_PACKAGES
        for name in package.__all__
    }
