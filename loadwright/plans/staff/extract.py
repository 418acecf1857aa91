"""Jobs that ingest, route, rank and transform the staff extract."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright import operators
from loadwright.operators.ranges import BOUNDS
from loadwright.operators.routing import Rules
from loadwright.plans.staff.records import (
    NET_PAY,
    NET_PAY_BUCKETS,
    STAFF_LOG,
    read_distinct_staff,
)
from loadwright.sources import read_source
from loadwright.sources.schemas import EMPLOYEE_RECORD
from loadwright.warehouse import Warehouse, ingest_lines, store_routes

SALARY_BUCKETS = {
    "LOW": "gross_sal < 3000",
    "MID": "gross_sal BETWEEN 3000 AND 7000",
    "HIGH": "gross_sal > 7000",
}
ACTIVITY_ROUTES = {"ACTIVE": "active_flg = 'Y'", "INACTIVE": "active_flg <> 'Y'"}

MONTHLY_PAY = (
    {"name": "gross_sal", "expr": "coalesce(gross_sal, 0)"},
    *NET_PAY,
    {"name": "emp_name"},
    {"name": "gross_sal", "expr": "gross_sal / 12"},
    {"name": "is_active", "expr": "active_flg = 'Y'"},
    {"name": "load_ts", "expr": "current_timestamp()"},
)
MONTHLY_PAY_COLUMNS = (
    "emp_id",
    "emp_name",
    "gross_sal",
    "tax_amt",
    "net_sal",
    "is_active",
    "load_ts",
)


def csv_ingest_quarantine(
    spark: SparkSession, source_base: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load valid staff CSV records into a typed table and quarantine invalid ones."""
    warehouse = warehouse or Warehouse.scratch(spark)
    lines = read_source(spark, source_base, "employee_lines")
    validated = ingest_lines(
        lines, EMPLOYEE_RECORD, warehouse, "staff_intake", required=["emp_id"]
    )
    return validated.drop("file_name", "line")


def salary_bucket_load(
    spark: SparkSession,
    source_base: str,
    warehouse: Warehouse | None = None,
    rules: Rules = SALARY_BUCKETS,
) -> DataFrame:
    """Append staff to a table partitioned by salary bucket."""
    warehouse = warehouse or Warehouse.scratch(spark)
    staff = read_source(spark, source_base, "employees")
    columns = ["emp_id", "emp_name", "dept_id", "gross_sal"]
    return store_routes(
        staff, rules, warehouse, "staff_by_salary", columns, "bucket"
    ).combined


def active_split_load(
    spark: SparkSession,
    source_base: str,
    warehouse: Warehouse | None = None,
    rules: Rules = ACTIVITY_ROUTES,
) -> DataFrame:
    """Append staff to a table partitioned by active status."""
    warehouse = warehouse or Warehouse.scratch(spark)
    staff = read_source(spark, source_base, "employees")
    columns = ["emp_id", "emp_name", "dept_id", "active_flg"]
    return store_routes(staff, rules, warehouse, "staff_by_activity", columns).combined


def route_counts(spark: SparkSession, source_base: str) -> DataFrame:
    """Count the staff rows that match each net pay, active status and null key routing rule."""
    staff = operators.derive_columns(
        read_source(spark, source_base, "employees"), NET_PAY
    )
    rules = NET_PAY_BUCKETS | {
        "ACTIVE": ACTIVITY_ROUTES["ACTIVE"],
        "NO_ID": "emp_id IS NULL",
    }
    return operators.count_routes(staff, rules)


def derive_columns_ordered(
    spark: SparkSession,
    source_base: str,
    column_specs: Sequence[Mapping[str, str]] = MONTHLY_PAY,
    condition: str | None = "net_sal >= 0",
    output_columns: Sequence[str] = MONTHLY_PAY_COLUMNS,
) -> DataFrame:
    """Derive the configured columns in order, then filter. The defaults compute monthly pay."""
    derived = operators.derive_columns(
        read_source(spark, source_base, "employees"), column_specs
    )
    return operators.select_columns(
        operators.filter_rows(derived, condition), output_columns
    )


def union_by_name(spark: SparkSession, source_base: str) -> DataFrame:
    """Union the extract with the change log's inserts and updates by column name."""
    employees = read_source(spark, source_base, "employees")
    changes = read_source(spark, source_base, "employee_changes")
    inserts = changes.where(STAFF_LOG.is_insert)
    updates = changes.where(STAFF_LOG.is_update)
    branches = {
        "extract": employees.select("emp_id", "dept_id", "emp_name", "active_flg"),
        "inserts": inserts.select("dept_id", "emp_id", "active_flg", "emp_name"),
        "updates": updates.select("active_flg", "emp_name", "dept_id", "emp_id"),
    }
    return operators.union_by_name(
        df.select(F.lit(name).alias("branch"), "*") for name, df in branches.items()
    )


def rank_within_department(spark: SparkSession, source_base: str) -> DataFrame:
    """Rank staff by salary per department using ``row_number``, ``rank`` and ``dense_rank``."""
    staff = read_source(spark, source_base, "employees").select(
        "emp_id", "dept_id", "gross_sal"
    )
    return operators.rank_rows(
        staff,
        {"row_no": "row_number", "sal_rank": "rank", "sal_dense_rank": "dense_rank"},
        order_by=[("gross_sal", "desc")],
        partition_by=["dept_id"],
        break_ties_by=["emp_id"],
        unique_by=staff.columns,
    )


def lookup_range_bounds(spark: SparkSession, source_base: str) -> DataFrame:
    """Match salaries to tax slabs under each combination of inclusive and exclusive bounds."""
    staff = read_distinct_staff(spark, source_base, "gross_sal")
    slabs = read_source(spark, source_base, "tax_slabs")

    def lookup_tax_slabs(bounds: str) -> DataFrame:
        with_slabs = operators.lookup_range(
            staff,
            slabs,
            "gross_sal",
            ("slab_min", "slab_max"),
            values=["slab_min", "tax_rate"],
            bounds=bounds,
        )
        return with_slabs.select(F.lit(bounds).alias("bounds"), "*")

    return operators.union_by_name(map(lookup_tax_slabs, BOUNDS))
