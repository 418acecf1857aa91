"""Config-driven loads of the main sources, with row count reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loadwright.frames import create_literal_df
from loadwright.warehouse import LoadSettings, Warehouse, check_load, run_load

REPORT_SCHEMA = (
    "source_name string, rows_read bigint, rows_rejected bigint, rows_repeated bigint, "
    "rows_loaded bigint, max_sk bigint"
)
NIGHTLY_LOADS = (
    {
        "source_name": "employees",
        "merge_keys": ["emp_id"],
        "partition_columns": ["dept_id"],
        "not_null_columns": ["emp_id", "dept_id"],
    },
    {
        "source_name": "order_feed",
        "merge_keys": ["order_id", "batch_no"],
        "partition_columns": ["batch_no"],
        "not_null_columns": ["customer_id", "order_date"],
    },
    {
        "source_name": "payments",
        "merge_keys": ["tx_id"],
        "partition_columns": ["batch_no"],
        "not_null_columns": ["tx_ts", "amount"],
    },
)


def configured_load_run(
    spark: SparkSession,
    source_base: str,
    warehouse: Warehouse | None = None,
    loads: Sequence[Mapping[str, Any]] = NIGHTLY_LOADS,
) -> DataFrame:
    """Run each configured load and report its read, rejected, duplicate and loaded row counts.

    All settings are validated before the first load writes anything.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    defaults = {
        "source_base": source_base,
        "target_database": warehouse.database,
        "target_location": warehouse.folder.path,
    }
    settings = [
        LoadSettings.from_mapping(
            {**defaults, "target_table": load["source_name"], **load}
        )
        for load in loads
    ]
    for load in settings:
        check_load(spark, load)
    reports = [(load.source_name, *astuple(run_load(spark, load))) for load in settings]
    return create_literal_df(spark, reports, REPORT_SCHEMA)
