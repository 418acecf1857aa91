"""Upsert strategies for merging the staff change log into a staff table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.concurrency import run_in_parallel
from loadwright.operators import MergeRule, latest_per_key, union_by_name
from loadwright.plans.staff.records import STAFF_LOG, read_distinct_staff
from loadwright.quality import Expectations
from loadwright.scratch import stage
from loadwright.sources import read_source
from loadwright.warehouse import AuditLog, Warehouse, merge_into, try_merge
from loadwright.warehouse.audit import OK


def upsert_selected_columns(
    spark: SparkSession, source_base: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update department and salary, and insert new employees with a subset of columns."""
    warehouse = warehouse or Warehouse.scratch(spark)
    staff = read_distinct_staff(spark, source_base).withColumn("outcome", F.lit("kept"))
    target = warehouse.store("staff_positions", staff)
    upsert_values = {"dept_id": "s.dept_id", "gross_sal": "s.gross_sal"}
    insert_only_values = {"emp_name": "s.emp_name", "active_flg": "s.active_flg"}
    rule = MergeRule(
        ["emp_id"],
        update=upsert_values | {"outcome": "'updated'"},
        insert=upsert_values | insert_only_values | {"outcome": "'inserted'"},
    )
    merge_into(
        target, _read_latest_upserts(spark, source_base), rule, unique_source=True
    )
    return target.read()


def upsert_update_only(
    spark: SparkSession, source_base: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply salary increases to active employees, ignoring decreases and unmatched source rows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    staff = read_distinct_staff(
        spark, source_base, "emp_name", "gross_sal", "tax_rate", "active_flg"
    )
    target = warehouse.store("staff_pay", staff.withColumn("updated", F.lit(False)))
    rule = MergeRule(
        ["emp_id"],
        condition="t.active_flg = 'Y' AND s.gross_sal > t.gross_sal",
        update={
            "gross_sal": "s.gross_sal",
            "tax_rate": "s.tax_rate",
            "updated": "true",
        },
        insert={},
    )
    salary_changes = _read_latest_upserts(spark, source_base, "gross_sal", "tax_rate")
    merge_into(target, salary_changes, rule, unique_source=True)
    return target.read()


def upsert_all_columns(
    spark: SparkSession, source_base: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update all columns of matched rows and insert the rest, including rows with a null key."""
    warehouse = warehouse or Warehouse.scratch(spark)
    target = warehouse.store("staff_records", read_distinct_staff(spark, source_base))
    changes = read_source(spark, source_base, "employee_changes")
    null_key_upserts = changes.where(STAFF_LOG.is_upsert & ~STAFF_LOG.has_key)
    source = _read_latest_upserts(spark, source_base).unionByName(null_key_upserts)
    counts = merge_into(target, source, MergeRule(["emp_id"]))
    issues = Expectations(not_null=["emp_id"]).issues(spark, target.name)
    AuditLog(warehouse).record("staff_records", OK, counts, issues)
    return target.read()


def upsert_with_fallback(
    spark: SparkSession, source_base: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run valid, ambiguous and misconfigured merges and report their status and target row counts.

    The misconfigured merge runs twice: with and without the overwrite fallback.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    staff = stage(read_distinct_staff(spark, source_base)).frame
    changes = read_source(spark, source_base, "employee_changes").where(
        STAFF_LOG.has_key
    )
    latest = latest_per_key(changes, ["emp_id"], ["change_id"])
    valid_rule = MergeRule(["emp_id"])
    invalid_rule = MergeRule(condition="t.emp_id = s.staff_no")
    scenarios = {
        "clean": (latest, valid_rule, False),
        "ambiguous": (changes, valid_rule, False),
        "broken": (latest, invalid_rule, False),
        "broken_fallback": (latest, invalid_rule, True),
    }

    def run_scenario(scenario: str) -> DataFrame:
        source, rule, fallback = scenarios[scenario]
        target = warehouse.store(f"staff_{scenario}", staff)
        outcome = try_merge(
            target, source.select(staff.columns), rule, overwrite_fallback=fallback
        )
        return target.read().agg(
            F.lit(scenario).alias("scenario"),
            F.lit(outcome.ok).alias("ok"),
            F.lit(outcome.code).alias("code"),
            F.count("*").alias("target_rows"),
            F.count_if(F.col("active_flg") == "Y").alias("active_rows"),
        )

    return union_by_name(run_in_parallel(spark, run_scenario, scenarios))


def _read_latest_upserts(
    spark: SparkSession, source_base: str, *col_names: str
) -> DataFrame:
    """Read the latest upsert per employee, limiting the data columns to ``col_names`` if given."""
    changes = read_source(spark, source_base, "employee_changes")
    upserts = changes.where(STAFF_LOG.has_key & STAFF_LOG.is_upsert)
    if col_names:
        upserts = upserts.select("emp_id", "changed_at", "change_id", *col_names)
    return STAFF_LOG.latest(upserts)
