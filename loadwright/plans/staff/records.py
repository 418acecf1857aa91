"""Extract reader, change log definition and pay formulas shared by the staff jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwright.operators.changes import ChangeLog
from loadwright.sources import read_source

STAFF_LOG = ChangeLog(
    keys=["emp_id"], code="op_code", position="change_id", effective_at="changed_at"
)

NET_PAY = [
    {"name": "tax_amt", "expr": "gross_sal * tax_rate / 100"},
    {"name": "net_sal", "expr": "gross_sal - tax_amt"},
]
NET_PAY_BUCKETS = {
    "LOW": "net_sal < 90000",
    "MID": "net_sal >= 90000 AND net_sal < 110000",
    "HIGH": "net_sal >= 110000",
}


def read_distinct_staff(
    spark: SparkSession, source_base: str, *col_names: str
) -> DataFrame:
    """Read distinct employee rows with ``emp_id`` and ``col_names`` (all columns by default)."""
    employees = read_source(spark, source_base, "employees")
    return (
        employees.select("emp_id", *col_names) if col_names else employees
    ).distinct()
