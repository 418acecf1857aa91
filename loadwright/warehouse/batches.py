"""Resumable batch-by-batch loading of a feed."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.columns import column
from loadwright.scratch import stage
from loadwright.warehouse.audit import FAILED, OK, AuditLog
from loadwright.warehouse.tables import Table

log = logging.getLogger(__name__)

LoadBatch = Callable[[DataFrame], Mapping[str, int]]
"""A function that loads one batch and returns its metrics."""


class LateBatchError(ValueError):
    """Raised when a batch arrives after a later one was loaded in an order-dependent load."""


class BatchLoader:
    """Runs the batches of a named load, skipping those that have already succeeded.

    A batch is finished when its ``ok`` audit row exists, so progress and audit share one write and
    cannot diverge. If a run crashes just before that write, the batch is replayed, so the load
    function must be idempotent for the latest batch.

    Progress is tracked per generation of ``target``: overwriting the target makes all batches
    pending again.
    """

    def __init__(self, audit: AuditLog, load_name: str, target: Table | None = None):
        self._audit = audit
        generation_suffix = (
            f"@{target.generation}" if target and target.generation else ""
        )
        self._prefix = f"{load_name}{generation_suffix}/"
        self._finished = audit.succeeded(self._prefix)

    def is_finished(self, batch_id: object) -> bool:
        """Return whether this or an earlier run has loaded the batch."""
        return f"{self._prefix}{batch_id}" in self._finished

    def finished_numbers(self) -> list[int]:
        """Return the numeric IDs of finished batches in ascending order."""
        batch_ids = (run_id.removeprefix(self._prefix) for run_id in self._finished)
        return sorted(
            int(batch_id)
            for batch_id in batch_ids
            if re.fullmatch("-?[0-9]{1,19}", batch_id)
        )

    def load_one(
        self, batch_id: object, batch_df: DataFrame, load_batch: LoadBatch
    ) -> None:
        """Load and audit one batch, skipping it if it is already finished."""
        run_id = f"{self._prefix}{batch_id}"
        if self.is_finished(batch_id):
            log.info("skipping %s, which is finished", run_id)
            return
        try:
            metrics = load_batch(batch_df)
        except Exception as error:
            self._audit.record(run_id, FAILED, issues=[type(error).__name__])
            raise
        self._audit.record(run_id, OK, metrics)
        self._finished.add(run_id)

    def load_all(
        self,
        feed_df: DataFrame,
        batch_column: str,
        load_batch: LoadBatch,
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
        any_order: bool = False,
    ) -> None:
        """Load the feed's pending batches in ascending order.

        ``prepare`` applies target-independent transformations to all pending batches at once and
        must preserve the batch column. Its result is staged to avoid rereading the feed per batch.
        A pending batch that precedes a finished one could restore stale values, so it raises
        ``LateBatchError`` before anything is loaded. Set ``any_order`` to skip this check when the
        result does not depend on batch order.
        """
        pending_ids = [
            b
            for b in list_batch_numbers(feed_df, batch_column)
            if not self.is_finished(b)
        ]
        if not pending_ids:
            return
        latest_id = max(self.finished_numbers(), default=pending_ids[0])
        if pending_ids[0] < latest_id and not any_order:
            run_id = f"{self._prefix}{pending_ids[0]}"
            self._audit.record(run_id, FAILED, issues=[LateBatchError.__name__])
            raise LateBatchError(
                f"{run_id} came after batch {latest_id}; reload the target in full"
            )
        pending_df = prepare(feed_df.where(column(batch_column).isin(pending_ids)))
        with stage(pending_df, partition_by=[batch_column]) as staged:
            for batch_id in pending_ids:
                self.load_one(
                    batch_id,
                    staged.frame.where(column(batch_column) == batch_id),
                    load_batch,
                )


def list_batch_numbers(feed_df: DataFrame, batch_column: str) -> list[int]:
    """Return the distinct batch numbers in ascending order, raising if any row has none."""
    batch_id = column(batch_column)
    batch_ids, null_count = feed_df.agg(
        F.collect_set(batch_id), F.count_if(batch_id.isNull())
    ).collect()[0]
    if null_count:
        raise ValueError(f"{null_count} rows have no {batch_column}")
    return sorted(batch_ids)
