"""Append-only audit log of load runs."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.frames import create_literal_df
from loadwright.warehouse.databases import Warehouse

RUN_SCHEMA = "run_id string, status string, metrics_json string, issues_json string"
OK, FAILED, SKIPPED = "ok", "failed", "skipped"


class AuditLog:
    """An audit table with one row per run, holding its timestamp, status, metrics and issues."""

    def __init__(self, warehouse: Warehouse, name: str = "audit_log"):
        self.table = warehouse.table(name, f"ts timestamp, {RUN_SCHEMA}")

    def record(
        self,
        run_id: str,
        status: str | None = None,
        metrics: Mapping[str, int | None] | None = None,
        issues: Sequence[str] = (),
    ) -> None:
        """Append one run. ``status`` defaults to ``failed`` if there are issues, else ``ok``."""
        status = status or (FAILED if issues else OK)
        row = (
            run_id,
            status,
            _to_compact_json(dict(metrics or {})),
            _to_compact_json(list(issues)),
        )
        self.record_runs(create_literal_df(self.table.spark, [row], RUN_SCHEMA))

    def record_runs(self, runs_df: DataFrame) -> None:
        """Append a DataFrame of runs matching ``RUN_SCHEMA``, adding the current timestamp."""
        self.table.append(runs_df.withColumn("ts", F.current_timestamp()))

    def succeeded(self, prefix: str) -> set[str]:
        """Return the successful run IDs that start with ``prefix``."""
        runs_df = self.table.read().where(
            (F.col("status") == OK) & F.col("run_id").startswith(prefix)
        )
        return {row.run_id for row in runs_df.select("run_id").collect()}


def _to_compact_json(value: object) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))
