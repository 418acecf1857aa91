"""Apply a change data capture (CDC) log to a target table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.columns import column
from loadwright.operators import MergeRule, latest_per_key
from loadwright.operators.changes import ChangeLog, validate_changes
from loadwright.scratch import stage
from loadwright.warehouse.merging import merge_into
from loadwright.warehouse.tables import Table


def apply_change_log(
    target: Table,
    changes_df: DataFrame,
    change_log: ChangeLog,
    rejects: Table,
    operation_column: str | None = None,
    rejects_mode: str = "append",
) -> dict[str, int]:
    """Apply the changes in a single merge, with the same result as applying them sequentially.

    Invalid changes are written to ``rejects`` with their ``reason``. The operation code of each
    row's latest change is stored in ``operation_column``, if given. Returns the ``inserted``,
    ``updated``, ``deleted`` and ``rejected`` change counts.
    """
    is_valid = F.col("reason").isNull()
    metrics = {
        "inserted": F.count_if(is_valid & change_log.is_insert),
        "updated": F.count_if(is_valid & change_log.is_update),
        "deleted": F.count_if(is_valid & change_log.is_delete),
        "rejected": F.count_if(~is_valid),
    }
    with stage(
        validate_changes(target.read(), changes_df, change_log), **metrics
    ) as validated:
        rejects.write(validated.frame.where(~is_valid), rejects_mode)
        # Each change contains the full record, so only the latest valid change per key matters.
        latest_df = latest_per_key(
            validated.frame.where(is_valid), change_log.keys, [change_log.position]
        )
        latest_df = latest_df.withColumn("_deletes", change_log.is_delete).drop(
            "reason"
        )
        if operation_column:
            latest_df = latest_df.withColumn(operation_column, column(change_log.code))
        rule = MergeRule(
            change_log.keys, delete_when="s._deletes", insert_when="NOT s._deletes"
        )
        merge_into(target, latest_df, rule, unique_source=True)
        return validated.metrics
