"""Data quality checks to run on the raw sources before loading them."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright import quality
from loadwright.operators import union_by_name
from loadwright.sources import read_source
from loadwright.warehouse import ConstraintViolation, Warehouse

log = logging.getLogger(__name__)

REQUIRED_PAYMENT_COLUMNS = (
    "tx_id",
    "tx_ts",
    "customer_id",
    "dept_id",
    "currency",
    "amount",
    "region_id",
)
CANDIDATE_KEYS = (
    ("employees", ["emp_id"]),
    ("employee_changes", ["change_id"]),
    ("employee_changes", ["emp_id", "changed_at"]),
    ("order_feed", ["order_id"]),
    ("order_feed", ["order_id", "batch_no"]),
    ("payments", ["customer_id", "ref_no"]),
)
CANDIDATE_SURROGATE_KEYS = (
    ("employee_changes", "change_id"),
    ("employee_changes", "emp_id"),
    ("payments", "tx_id"),
    ("payments", "tx_sk"),
)
# Each entry is (table, foreign key, referenced dimension).
FOREIGN_KEYS = (
    ("employees", "dept_id", "departments"),
    ("payments", "dept_id", "departments"),
    ("order_feed", "customer_id", "customer_master"),
    ("payments", "customer_id", "customer_master"),
)
STAFF_CONSTRAINTS = {
    "id_present": "emp_id IS NOT NULL",
    "salary_not_negative": "gross_sal >= 0",
    "rate_in_range": "tax_rate BETWEEN 0 AND 100",
    "flag_known": "active_flg IN ('Y', 'N')",
    "name_not_blank": "trim(emp_name) <> ''",
}


def check_not_null(
    spark: SparkSession,
    source_base: str,
    table: str = "payments",
    required: Sequence[str] = REQUIRED_PAYMENT_COLUMNS,
) -> DataFrame:
    """Report required columns that contain nulls or are missing from the source."""
    findings = quality.null_findings(read_source(spark, source_base, table), required)
    return findings.select(
        F.col("subject").alias("column_name"), "code", "n_violations"
    )


def check_unique(
    spark: SparkSession,
    source_base: str,
    keys: Sequence[tuple[str, Sequence[str]]] = CANDIDATE_KEYS,
) -> DataFrame:
    """Report candidate merge keys that are not unique, with duplicate counts."""
    return union_by_name(
        quality.duplicate_findings(read_source(spark, source_base, table), key).select(
            F.lit(table).alias("table_name"),
            "code",
            F.col("n_violations").alias("n_keys"),
            "n_rows",
            "max_rows",
        )
        for table, key in keys
    )


def check_surrogate_key(
    spark: SparkSession,
    source_base: str,
    keys: Sequence[tuple[str, str]] = CANDIDATE_SURROGATE_KEYS,
) -> DataFrame:
    """Report candidate surrogate keys that are missing, null or duplicated."""
    return union_by_name(
        quality.surrogate_key_findings(
            read_source(spark, source_base, table), key
        ).select(F.lit(table).alias("table_name"), "code", "n_violations")
        for table, key in keys
    )


def check_orphan_keys(
    spark: SparkSession,
    source_base: str,
    foreign_keys: Sequence[tuple[str, str, str]] = FOREIGN_KEYS,
) -> DataFrame:
    """Report orphan foreign key values, which would cause dropped rows or nulls in a join."""
    return union_by_name(
        quality.orphan_keys(
            read_source(spark, source_base, table),
            read_source(spark, source_base, dimension),
            key,
        ).select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), "*")
        for table, key, dimension in foreign_keys
    )


def check_lookup_intervals(spark: SparkSession, source_base: str) -> DataFrame:
    """Report customers whose reference range is invalid, overlaps another or follows a gap."""
    bounds = ("min_ref_no", "max_ref_no")
    customers = read_source(spark, source_base, "customer_master").select(
        "customer_id", *bounds
    )
    return quality.interval_problems(customers, bounds, "customer_id")


def check_constraints(
    spark: SparkSession,
    source_base: str,
    warehouse: Warehouse | None = None,
    constraints: Mapping[str, str] = STAFF_CONSTRAINTS,
) -> DataFrame:
    """Try to write the staff extract to a table with constraints, and report on each constraint.

    The write succeeds only if every row satisfies every constraint.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    employees = read_source(spark, source_base, "employees")
    target = warehouse.table("staff_checked", employees.schema)
    target.add_constraints(constraints)
    try:
        target.overwrite(employees)
    except ConstraintViolation as exc:
        log.warning("%s", exc)
    return quality.constraint_report(employees, target.definition().constraints)
