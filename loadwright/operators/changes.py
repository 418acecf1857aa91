"""Change data capture (CDC): validate change logs and build state and history from them."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions.columns import all_of, column, columns
from loadwright.operators.aggregation import latest_per_key
from loadwright.operators.windows import (
    SlicedWindow,
    last_before,
    next_value,
    running_count,
)

# Change log operation codes.
DD_INSERT = "DD_INSERT"
DD_UPDATE = "DD_UPDATE"
DD_DELETE = "DD_DELETE"
DD_REJECT = "DD_REJECT"


@dataclass(frozen=True)
class ChangeLog:
    """Column layout of a change log in which each row holds the full after-image of a record."""

    keys: Sequence[str]
    code: str
    """The operation code column. Codes must match exactly."""
    position: str
    """The log sequence column. Values must be unique and non-null."""
    effective_at: str
    """The effective time column. Values must be non-null."""

    @property
    def has_key(self) -> Column:
        """Whether all key columns are non-null."""
        return all_of(key.isNotNull() for key in columns(self.keys))

    @property
    def is_insert(self) -> Column:
        """Whether the code is an insert; never null."""
        return column(self.code).eqNullSafe(DD_INSERT)

    @property
    def is_update(self) -> Column:
        """Whether the code is an update; never null."""
        return column(self.code).eqNullSafe(DD_UPDATE)

    @property
    def is_upsert(self) -> Column:
        """Whether the code is an insert or an update; never null."""
        return self.is_insert | self.is_update

    @property
    def is_delete(self) -> Column:
        """Whether the code is a delete; never null."""
        return column(self.code).eqNullSafe(DD_DELETE)

    @property
    def is_valid(self) -> Column:
        """Whether the row is an insert, update or delete with a non-null key; never null."""
        return self.has_key & (self.is_upsert | self.is_delete)

    def latest(self, changes: DataFrame) -> DataFrame:
        """Return the latest change per key by effective time, breaking ties by log position."""
        return latest_per_key(changes, self.keys, [self.effective_at, self.position])

    def timeline(self, extract: DataFrame, changes: DataFrame) -> DataFrame:
        """Union the extract with the valid changes. Extract rows get a null time and sort first."""
        return extract.unionByName(
            changes.where(self.is_valid), allowMissingColumns=True
        )


def validate_changes(
    initial_keys: DataFrame, changes: DataFrame, log: ChangeLog
) -> DataFrame:
    """Validate changes in log order, adding a rejection ``reason`` that is null if accepted.

    ``initial_keys`` holds the keys that exist before the first change. The log need not be
    replayed: a key exists after any insert and is absent after any delete, whether or not that
    change was accepted. The most recent insert or delete therefore determines the prior state.
    """
    exists_after = F.when(log.is_insert, True).when(log.is_delete, False)
    seed_df = (
        initial_keys.select(columns(log.keys))
        .distinct()
        .withColumn("_leaves", F.lit(True))
    )
    events = changes.withColumn("_leaves", exists_after).unionByName(
        seed_df, allowMissingColumns=True
    )
    window = SlicedWindow.fitted_to(changes, log.keys, [log.position])
    with_prior_state = window.compute(
        events, {"_present": last_before(F.col("_leaves"))}
    )

    existed_before = F.col("_present").eqNullSafe(True)
    reason = (
        F.when(~log.has_key, "null_key")
        .when(column(log.code) == DD_REJECT, "flagged")
        .when(~log.is_valid, "unknown_code")
        .when(log.is_insert & existed_before, "already_present")
        .when(~log.is_insert & ~existed_before, "not_found")
    )
    return with_prior_state.where(column(log.position).isNotNull()).select(
        *columns(changes.columns), reason.alias("reason")
    )


def build_current_state(
    extract: DataFrame, changes: DataFrame, log: ChangeLog
) -> DataFrame:
    """Apply the latest valid change per key to the extract, dropping deleted keys."""
    latest_records = log.latest(log.timeline(extract, changes))
    return latest_records.where(~log.is_delete).select(columns(extract.columns))


def build_history(
    extract: DataFrame, changes: DataFrame, log: ChangeLog, tracked: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history, with one row per key and period of unchanged ``tracked`` columns.

    Extract rows become the initial versions, with a null ``valid_from``. If changes to a key share
    an effective time, only the last in the log applies. A delete closes the current version
    without opening a new one.
    """
    effective_at = column(log.effective_at)
    state = F.struct(F.when(~log.is_delete, F.struct(columns(tracked))).alias("record"))
    events = log.timeline(extract, changes).select(
        *columns([*log.keys, log.effective_at, log.position]), state.alias("_state")
    )
    window = SlicedWindow.fitted_to(events, log.keys, [log.effective_at])

    deduped = latest_per_key(events, [*log.keys, log.effective_at], [log.position])
    record = F.col("_state.record")
    transitions = window.compute(
        deduped, {"_previous": last_before(F.col("_state"))}
    ).where(~record.eqNullSafe(F.col("_previous.record")))
    periods = window.compute(
        transitions,
        {
            "version_no": running_count(record.isNotNull()),
            "valid_to": next_value(effective_at),
        },
    )
    return periods.where(record.isNotNull()).select(
        *columns(log.keys),
        "version_no",
        *(record[name].alias(name) for name in tracked),
        effective_at.alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def build_daily_snapshots(
    extract: DataFrame,
    changes: DataFrame,
    log: ChangeLog,
    days: Sequence[datetime.date],
    day_column: str = "day",
) -> DataFrame:
    """Return an end-of-day snapshot of the existing records for each of the given days.

    Changes are first deduplicated to the latest per key and snapshot period, so each window
    partition has at most as many rows as there are days.
    """
    if not days:
        raise ValueError("at least one day is needed")
    days = sorted(set(days))
    snapshot_days = F.lit(days)
    day = column(log.effective_at).cast("date")
    period_index = F.coalesce(
        *(F.when(day <= end, i) for i, end in enumerate(days)), F.lit(0)
    )
    events = (
        log.timeline(extract, changes)
        .select(columns([*extract.columns, log.code, log.effective_at, log.position]))
        .withColumn("_period", period_index)
        .where(day.isNull() | (day <= days[-1]))
    )
    deduped = latest_per_key(
        events, [*log.keys, "_period"], [log.effective_at, log.position]
    )
    period_window = Window.partitionBy(*columns(log.keys)).orderBy("_period")
    snapshot_count = F.lead("_period", default=len(days)).over(period_window) - F.col(
        "_period"
    )
    valid_days = F.slice(snapshot_days, F.col("_period") + 1, F.col("_lasts"))
    return (
        deduped.withColumn("_lasts", snapshot_count)
        .where(~log.is_delete)
        .select(F.explode(valid_days).alias(day_column), *columns(extract.columns))
    )
