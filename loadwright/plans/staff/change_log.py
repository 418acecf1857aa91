"""Change data capture (CDC) jobs that apply the staff change log and derive tables from it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.changes import (
    build_history,
    build_current_state,
    validate_changes,
)
from loadwright.plans.staff.records import STAFF_LOG, read_distinct_staff
from loadwright.quality import ValidationError, duplicate_findings, reconcile
from loadwright.sources import read_source
from loadwright.warehouse import AuditLog, Warehouse, apply_change_log

log = logging.getLogger(__name__)

TRACKED_COLUMNS = ["dept_id", "gross_sal", "active_flg"]


def update_strategy_load(
    spark: SparkSession, source_base: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply the change log's inserts, updates and deletes in order, quarantining invalid ones."""
    warehouse = warehouse or Warehouse.scratch(spark)
    cdc_defaults = {
        "dw_op": F.lit(None).cast("string"),
        "change_id": F.lit(None).cast("bigint"),
    }
    target = warehouse.store(
        "staff", read_distinct_staff(spark, source_base).withColumns(cdc_defaults)
    )
    changes = read_source(spark, source_base, "employee_changes")
    rejects = warehouse.table(
        "staff_rejects", changes.withColumn("reason", F.lit("")).schema
    )
    counts = apply_change_log(
        target,
        changes,
        STAFF_LOG,
        rejects,
        operation_column="dw_op",
        rejects_mode="overwrite",
    )
    log.info("applied the change log: %s", counts)
    AuditLog(warehouse).record("staff", metrics=counts)
    return target.read()


def update_strategy_rejects(
    spark: SparkSession, source_base: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write invalid changes and their rejection reasons without applying the change log."""
    warehouse = warehouse or Warehouse.scratch(spark)
    validated = validate_changes(
        read_source(spark, source_base, "employees"),
        read_source(spark, source_base, "employee_changes"),
        STAFF_LOG,
    )
    rejects = warehouse.store(
        "staff_rejects", validated.where(F.col("reason").isNotNull())
    )
    return rejects.read().select("change_id", "emp_id", "op_code", "reason")


def employee_history_load(
    spark: SparkSession, source_base: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each employee's department, salary and active flag."""
    warehouse = warehouse or Warehouse.scratch(spark)
    history = build_history(
        read_source(spark, source_base, "employees"),
        read_source(spark, source_base, "employee_changes"),
        STAFF_LOG,
        TRACKED_COLUMNS,
    )
    target = warehouse.store("staff_history", history)
    findings = duplicate_findings(
        target.read().where("is_current"), ["emp_id"]
    ).collect()
    if findings:
        raise ValidationError(target.name, [finding.code for finding in findings])
    return target.read()


def reconcile_source_target(spark: SparkSession, source_base: str) -> DataFrame:
    """Report differences between the loaded extract and the staff system's current state."""
    current_state = build_current_state(
        read_source(spark, source_base, "employees"),
        read_source(spark, source_base, "employee_changes"),
        STAFF_LOG,
    )
    return reconcile(current_state, read_distinct_staff(spark, source_base), ["emp_id"])
