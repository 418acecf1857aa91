"""Catalog tables created outside loadwright, loaded with Spark's native ``INSERT``.

Their name, format, schema, partitioning and location are preserved. ``INSERT OVERWRITE`` is not
atomic on plain files, so the new rows are fully materialized first. The rows they replace are
backed up to scratch space and restored if the write fails.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from loadwright.frames import run_with_metrics
from loadwright.functions.columns import columns, quoted, to_sql_literal
from loadwright.scratch import StagedFrame, stage
from loadwright.session import clone_session_with
from loadwright.warehouse.tables import Metrics, Table

log = logging.getLogger(__name__)

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


class ExistingTable(Table):
    """An externally created table in any format that Spark can insert into."""

    def _replace_all(self, df: DataFrame, metrics: Metrics) -> dict[str, Any]:
        with stage(df, **metrics) as new_data:
            self._put_or_restore(
                lambda staged: self._overwrite(staged, "static"), new_data, self.read()
            )
        return new_data.metrics

    def _replace_some(
        self, df: DataFrame, labels: Collection[str], metrics: Metrics
    ) -> dict[str, Any]:
        if not labels:
            return run_with_metrics(
                df,
                metrics,
                lambda output_df: self._writer(output_df).insertInto(self.name),
            )
        if not self.partition_by:
            return self._replace_all(df, metrics)

        with stage(df, _labels=F.collect_set(self.label()), **metrics) as new_data:
            observed_metrics = dict(new_data.metrics)
            incoming_labels = set(observed_metrics.pop("_labels"))
            append_labels = incoming_labels - set(labels)
            affected_labels = {*labels, *append_labels}
            if any(
                None in json.loads(label)
                for label in affected_labels - (set(labels) & incoming_labels)
            ):
                # Spark cannot truncate just a numeric column's null partition; rewrite the table.
                retained_df = self.read().where(~self.label().isin(list(labels)))
                self._replace_all(
                    new_data.frame.select(retained_df.columns).union(retained_df), {}
                )
                return observed_metrics

            def overwrite_partitions(staged: StagedFrame) -> None:
                self._overwrite(staged, "dynamic")
                for stale_label in affected_labels - set(staged.metrics["_labels"]):
                    self._empty_partition(stale_label)

            # Spark overwrites whole partitions, so include existing rows where we only append.
            if append_labels:
                self.read_partitions(append_labels).write.parquet(
                    new_data.folder.path, mode="append"
                )
            self._put_or_restore(
                overwrite_partitions, new_data, self.read_partitions(affected_labels)
            )
        return observed_metrics

    def _put_or_restore(
        self,
        write: Callable[[StagedFrame], None],
        new_data: StagedFrame,
        existing_df: DataFrame,
    ) -> None:
        backup = stage(existing_df, _labels=F.collect_set(self.label()))
        backup.folder.keep_on_exit()
        log.info(
            "until %s is written, its replaced rows are in %s",
            self.name,
            backup.folder.path,
        )
        try:
            write(new_data)
        except Exception:
            write(backup)
            backup.release()
            raise
        finally:
            self.spark.catalog.refreshTable(self.name)
        backup.release()

    def _overwrite(self, staged: StagedFrame, mode: str) -> None:
        reader = clone_session_with(self.spark, OVERWRITE_MODE, mode).read.schema(
            self.schema
        )
        self._writer(reader.parquet(staged.folder.path)).insertInto(
            self.name, overwrite=True
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.select(columns(self._stored_names)).write

    def _empty_partition(self, label: str) -> None:
        partition_values = zip(self.partition_by, json.loads(label))
        partition_spec = ", ".join(
            f"{quoted(name)} = {to_sql_literal(value)}"
            for name, value in partition_values
        )
        null_literals = ", ".join(
            "NULL" for name in self.schema.names if name not in self.partition_by
        )
        session = clone_session_with(self.spark, OVERWRITE_MODE, "static")
        session.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({partition_spec}) SELECT {null_literals} WHERE false"
        )
