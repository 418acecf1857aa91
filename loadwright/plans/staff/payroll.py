"""Payroll table loads and payroll reports."""

from __future__ import annotations

import calendar
import datetime
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.text import parse_iso_date
from loadwright.operators import (
    MergeRule,
    add_sequence,
    aggregate,
    clean_text,
    conform,
    derive_columns,
    latest_per_key,
    lookup_point,
    lookup_range,
)
from loadwright.operators.changes import DD_INSERT, DD_UPDATE, build_daily_snapshots
from loadwright.plans.staff.records import NET_PAY, NET_PAY_BUCKETS, STAFF_LOG
from loadwright.quality import (
    Expectations,
    ValidationError,
    duplicate_findings,
    null_findings,
    profile_frames,
)
from loadwright.sources import read_source
from loadwright.sources.schemas import EMPLOYEE_RECORD
from loadwright.warehouse import (
    AuditLog,
    BatchLoader,
    KeyCounter,
    KeyRanges,
    SurrogateKey,
    Table,
    Warehouse,
    merge_into,
)
from loadwright.warehouse.keys import get_max_key

log = logging.getLogger(__name__)

PAYROLL_SCHEMA = (
    "emp_sk bigint, emp_id bigint, emp_name string, dept_id bigint, dept_name string, "
    "gross_sal double, tax_rate double, tax_amt double, net_sal double, hire_date date, "
    "active_flg string, load_ts timestamp, dw_op string"
)
PAYROLL_EXPECTATIONS = Expectations(
    PAYROLL_SCHEMA,
    not_null=["emp_id"],
    surrogate_key="emp_sk",
    partition_by=["dept_id"],
)
# Ranges are wide because employee IDs are sparse and the table is also partitioned by department.
PAYROLL_RANGE_WIDTH = 1 << 32
STAGING_COLUMNS = (
    "emp_sk",
    "emp_id",
    "emp_name",
    "dept_id",
    "dept_name",
    "range_dept_id",
    "range_dept_name",
    "tax_amt",
    "net_sal",
    "bucket",
)
GROSS_PAY_BUCKETS = {
    "LOW": "gross_sal < 25000",
    "MID": "gross_sal >= 25000 AND gross_sal < 50000",
    "HIGH": "gross_sal >= 50000",
}


def clean_active_staff(staff: DataFrame) -> DataFrame:
    """Trim names, fill in defaults and filter to active employees."""
    cleaned = clean_text(
        staff, trim=["emp_name"], defaults={"gross_sal": "0", "active_flg": "'N'"}
    )
    return cleaned.where(F.col("active_flg") == "Y")


def apply_tax_slabs(
    staff: DataFrame, tax_slabs: DataFrame, raw_df: DataFrame
) -> DataFrame:
    """Replace each employee's tax rate with the matching slab rate and derive tax and net pay.

    ``raw_df`` is the upstream source of ``staff``, used because it is cheaper to sample.
    """
    with_tax_rate = lookup_range(
        staff.drop("tax_rate"),
        tax_slabs,
        "gross_sal",
        ("slab_min", "slab_max"),
        values=["tax_rate"],
        prefer=["slab_min"],
        sample_from=raw_df,
    )
    return derive_columns(with_tax_rate, NET_PAY)


def build_payroll_rows(
    staff: DataFrame, departments: DataFrame, tax_slabs: DataFrame, raw_df: DataFrame
) -> DataFrame:
    """Build payroll insert rows by adding tax, department and load metadata to active employees."""
    with_tax = apply_tax_slabs(staff, tax_slabs, raw_df)
    with_dept = lookup_point(
        with_tax, departments, ["dept_id"], ["dept_name"], sample_from=raw_df
    )
    return with_dept.withColumns(
        {
            "hire_date": parse_iso_date(F.col("hire_date")),
            "load_ts": F.current_timestamp(),
            "dw_op": F.lit(DD_INSERT),
        }
    )


def open_payroll_target(
    warehouse: Warehouse, name: str, key_range_width: int | None
) -> Table:
    """Open the payroll target, creating it partitioned by department if it is absent.

    A merge reads its ``emp_id`` column to find the departments that it has to rewrite. With a
    width, departments are divided into ranges of ``emp_id``, and it reads only those of its batch.
    """
    ranges = KeyRanges("emp_id", key_range_width) if key_range_width else None
    partition_by = PAYROLL_EXPECTATIONS.partition_by
    return warehouse.table(name, PAYROLL_SCHEMA, partition_by, key_ranges=ranges)


def payroll_load(
    spark: SparkSession,
    source_base: str,
    warehouse: Warehouse | None = None,
    target_name: str = "emp_payroll",
    write_mode: str = "overwrite",
    key_range_width: int | None = None,
) -> DataFrame:
    """Load the payroll target from the raw staff extract, then validate and audit it.

    In append mode the surrogate keys continue after the stored ones. Give a ``key_range_width``
    if a new target is to be merged into later; see :func:`payroll_target`.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    source_names = ("employees", "departments", "tax_slabs")
    sources = {name: read_source(spark, source_base, name) for name in source_names}
    employees, departments, tax_slabs = sources.values()
    target = open_payroll_target(warehouse, target_name, key_range_width)

    n_existing, max_key = 0, 0
    if write_mode == "append":
        n_existing, max_key = (
            target.read().agg(F.count("*"), F.zeroifnull(F.max("emp_sk"))).first()
        )
    staff = clean_active_staff(employees.drop("tax_rate"))
    with_sk = add_sequence(
        staff, "emp_sk", ["emp_id"], start=max_key + 1, unique_by=staff.columns
    )
    df = conform(
        build_payroll_rows(with_sk, departments, tax_slabs, employees), PAYROLL_SCHEMA
    )
    buckets = {
        f"bucket_{n}": F.count_if(F.expr(cond)) for n, cond in GROSS_PAY_BUCKETS.items()
    }
    counts = dict(target.write(df, write_mode, written=F.count("*"), **buckets))
    target_profile = (target_name, n_existing + counts.pop("written"), PAYROLL_SCHEMA)
    log.info("salary buckets: %s", counts)

    source_profiles = (
        profile_frames(sources).select("stage", "n_rows", "schema_text").collect()
    )
    for name, n_rows, schema_text in [*source_profiles, target_profile]:
        log.info("%s has %d rows of %s", name, n_rows, schema_text)
        counts[f"rows_{name}"] = n_rows
    issues = PAYROLL_EXPECTATIONS.issues(spark, target.name)
    AuditLog(warehouse).record(
        f"{target_name}/{uuid.uuid4().hex}", metrics=counts, issues=issues
    )
    if issues:
        raise ValidationError(target.name, issues)
    return target.read()


def payroll_incremental_merge(
    spark: SparkSession,
    source_base: str,
    warehouse: Warehouse | None = None,
    target_name: str = "emp_payroll",
    key_range_width: int | None = PAYROLL_RANGE_WIDTH,
) -> DataFrame:
    """Merge the staff extract and then each new batch of changes into the payroll table.

    Existing employees keep their surrogate keys; new keys come from a persistent counter. If a run
    fails after merging a batch but before writing its audit record, the retry changes only
    ``load_ts`` and the ``dw_op`` of the employees inserted by that batch.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    departments = read_source(spark, source_base, "departments")
    tax_slabs = read_source(spark, source_base, "tax_slabs")
    target = open_payroll_target(warehouse, target_name, key_range_width)
    counter = KeyCounter(
        warehouse, f"{target_name}_counter", get_max_key(target, "emp_sk") + 1
    )
    surrogate_key = SurrogateKey("emp_sk", ["emp_id"], counter)
    values = {
        name: f"s.{name}" for name in target.schema.names if name != surrogate_key.name
    }
    rule = MergeRule(
        ["emp_id"], update=values | {"dw_op": F.lit(DD_UPDATE)}, insert=values
    )

    def prepare_changes(changes: DataFrame) -> DataFrame:
        upserts = changes.where(STAFF_LOG.has_key & STAFF_LOG.is_upsert)
        projected = upserts.drop("op_code", "changed_at", "tax_rate")
        latest = latest_per_key(projected, ["batch_no", "emp_id"], ["change_id"])
        return build_payroll_rows(
            clean_active_staff(latest), departments, tax_slabs, changes
        )

    def merge_batch(batch_df: DataFrame) -> dict[str, int]:
        return merge_into(target, batch_df, rule, surrogate_key, unique_source=True)

    loader = BatchLoader(AuditLog(warehouse), target_name, target)
    employees = read_source(spark, source_base, "employees").drop("tax_rate")
    extract = build_payroll_rows(
        clean_active_staff(employees).distinct(), departments, tax_slabs, employees
    )
    loader.load_one("extract", extract, merge_batch)
    loader.load_all(
        read_source(spark, source_base, "employee_changes"),
        "batch_no",
        merge_batch,
        prepare_changes,
    )
    PAYROLL_EXPECTATIONS.require(spark, target.name)
    return target.read().drop("tax_amt", "hire_date", "active_flg", "load_ts")


def net_pay_staging(
    spark: SparkSession, source_base: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the net pay staging table using each employee's own tax rate.

    Each row includes the assigned department, the department whose ID range contains ``emp_id``,
    and a net pay bucket.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    employees = conform(read_source(spark, source_base, "employees"), EMPLOYEE_RECORD)
    departments = read_source(spark, source_base, "departments")
    source_findings = duplicate_findings(employees, ["emp_id"]).unionByName(
        null_findings(employees, ["emp_id"]), allowMissingColumns=True
    )
    for finding in source_findings.collect():
        log.warning("the staff extract has %s (%s)", finding.code, finding.n_violations)

    active = clean_text(
        employees.where(F.col("active_flg") == "Y").distinct(), trim=["emp_name"]
    )
    with_dept = lookup_point(
        derive_columns(active, NET_PAY), departments, ["dept_id"], ["dept_name"]
    )
    with_range_dept = lookup_range(
        with_dept,
        departments,
        "emp_id",
        ("min_emp_id", "max_emp_id"),
        values={"dept_id": "range_dept_id", "dept_name": "range_dept_name"},
    )
    bucket = F.coalesce(
        *(F.when(F.expr(cond), name) for name, cond in NET_PAY_BUCKETS.items())
    )
    with_sk = add_sequence(
        with_range_dept,
        "emp_sk",
        ["emp_id", "range_dept_id"],
        sample_from=employees.withColumnRenamed("dept_id", "range_dept_id"),
    )
    staging_df = with_sk.withColumn("bucket", bucket).select(*STAGING_COLUMNS)
    target = warehouse.store("net_pay_staging", staging_df)
    Expectations(surrogate_key="emp_sk").require(spark, target.name)
    return target.read()


def payroll_department_totals(spark: SparkSession, source_base: str) -> DataFrame:
    """Return active headcount, gross pay and net pay (at slab tax rates) per department."""
    employees = read_source(spark, source_base, "employees")
    staff = (
        clean_active_staff(employees)
        .select("emp_id", "dept_id", "gross_sal")
        .distinct()
    )
    totals = aggregate(
        apply_tax_slabs(staff, read_source(spark, source_base, "tax_slabs"), employees),
        ["dept_id"],
        {
            "headcount": "count(*)",
            "n_no_slab": "count_if(tax_rate IS NULL)",
            "total_gross": "sum(gross_sal)",
            "total_net": "sum(net_sal)",
        },
    )
    departments = read_source(spark, source_base, "departments").select(
        "dept_id", "dept_name"
    )
    with_dept = totals.join(departments, "dept_id", "left")
    return with_dept.select("dept_id", "dept_name", *totals.columns[1:])


def month_end_payroll(
    spark: SparkSession, source_base: str, year: int = 2024
) -> DataFrame:
    """Return month-end active headcount and gross pay per department, including late changes."""
    month_ends = [
        datetime.date(year, m, calendar.monthrange(year, m)[1]) for m in range(1, 13)
    ]
    employees = read_source(spark, source_base, "employees")
    snapshots = build_daily_snapshots(
        employees.select("emp_id", "dept_id", "gross_sal", "active_flg"),
        read_source(spark, source_base, "employee_changes"),
        STAFF_LOG,
        month_ends,
        "month_end",
    )
    return aggregate(
        snapshots.where(F.col("active_flg") == "Y"),
        ["month_end", "dept_id"],
        {"headcount": "count(*)", "total_gross": "sum(coalesce(gross_sal, 0))"},
    )
