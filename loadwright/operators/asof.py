"""As-of lookups that find the nearest prior or next right row without a full inequality join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loadwright.functions.columns import all_of, column, columns, require_columns
from loadwright.operators.aggregation import latest_per_key
from loadwright.operators.joins import LookupColumns, ColumnNames
from loadwright.operators.ranges import lookup_range
from loadwright.operators.windows import SlicedWindow, last_before
from loadwright.sizes import fits_broadcast

DIRECTIONS = ("prior", "next")
MAX_BROADCAST_VERSIONS = 20_000


def lookup_asof(
    left: DataFrame,
    right: DataFrame,
    left_time: str,
    right_time: str,
    on: ColumnNames = (),
    values: ColumnNames | None = None,
    direction: str = "prior",
    prefer: Sequence[str] = (),
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join each left row to the right row with the same keys that is nearest in time.

    Each left row appears exactly once. All looked-up values, including nulls, come from the same
    right row. Null keys and null times never match.

    Args:
        on: Equality join keys.
        values: Right columns to add. Defaults to all non-key columns.
        direction: ``prior`` for the latest right time at or before the left time, ``next`` for
            the earliest at or after it.
        prefer: Right columns used to break ties on time; the highest values take precedence.
        sample_from: A DataFrame that is cheaper to sample than ``left`` and has the same
            distribution of keys and times.
    """
    if direction not in DIRECTIONS:
        raise ValueError(
            f"unknown direction {direction!r}; use one of {list(DIRECTIONS)}"
        )
    lookup = LookupColumns.resolve(left, right, on, values)
    (left_time,) = require_columns(left, [left_time])
    right_time, *prefer = require_columns(right, [right_time, *prefer])
    version_keys = [*lookup.key_aliases, "_time"]
    candidates = right.select(
        *lookup.right_columns(),
        column(right_time).alias("_time"),
        F.struct(F.lit(0), *columns(prefer)).alias("_rank"),
    ).where(all_of(key.isNotNull() for key in columns(version_keys)))
    versions = latest_per_key(candidates, version_keys, ["_rank"]).drop("_rank")

    sample_df = left if sample_from is None else sample_from
    if _is_small_timeline(candidates):
        return _asof_join_by_intervals(
            left, versions, lookup, left_time, direction, sample_df
        )

    sort_order = "asc" if direction == "prior" else "desc"
    window = SlicedWindow.fitted_to(
        _asof_join_by_window(sample_df, candidates, lookup, left_time, direction),
        lookup.key_aliases,
        [("_time", sort_order), ("_turn", sort_order)],
    )
    timeline = _asof_join_by_window(left, versions, lookup, left_time, direction)
    filled = window.compute(timeline, {"_nearest": last_before(F.col("_version"))})
    nearest = F.when(F.col("_time").isNotNull(), F.col("_nearest"))
    return filled.where(F.col("_version").isNull()).select(
        *columns(left.columns), *(nearest[name].alias(name) for name in lookup.outputs)
    )


def _is_small_timeline(candidates: DataFrame) -> bool:
    is_non_string_time = not isinstance(candidates.schema["_time"].dataType, StringType)
    return (
        is_non_string_time
        and fits_broadcast(candidates)
        and candidates.count() <= MAX_BROADCAST_VERSIONS
    )


def _asof_join_by_intervals(
    left: DataFrame,
    versions: DataFrame,
    lookup: LookupColumns,
    left_time: str,
    direction: str,
    sample_from: DataFrame,
) -> DataFrame:
    """Range-join on the validity intervals of a small timeline to avoid shuffling the left side."""
    time_window = Window.partitionBy(*lookup.key_aliases).orderBy("_time")
    if direction == "prior":
        adjacent_time = F.lead("_time")
        range_columns = ("_time", "_neighbour")
        bounds = "[)"
    else:
        adjacent_time = F.lag("_time")
        range_columns = ("_neighbour", "_time")
        bounds = "(]"
    return lookup_range(
        left,
        versions.withColumn("_neighbour", adjacent_time.over(time_window)),
        left_time,
        range_columns,
        on=dict(zip(lookup.left_keys, lookup.key_aliases)),
        values=lookup.outputs,
        bounds=bounds,
        open_ended=True,
        sample_from=sample_from,
    )


def _asof_join_by_window(
    left: DataFrame,
    versions: DataFrame,
    lookup: LookupColumns,
    left_time: str,
    direction: str,
) -> DataFrame:
    """Union both sides into one timeline. On equal times, ``_turn`` sorts the version first."""
    keys = [
        column(key).alias(alias)
        for key, alias in zip(lookup.left_keys, lookup.key_aliases)
    ]
    tiebreaker = F.lit(1 if direction == "prior" else -1)
    left_rows = left.select(
        "*", *keys, column(left_time).alias("_time"), tiebreaker.alias("_turn")
    )
    version_rows = versions.select(
        *lookup.key_aliases,
        "_time",
        F.lit(0).alias("_turn"),
        F.struct(columns(lookup.outputs)).alias("_version"),
    )
    return left_rows.unionByName(version_rows, allowMissingColumns=True)
