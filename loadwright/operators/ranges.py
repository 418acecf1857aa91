"""Range lookups implemented as equi-joins, for interval tables of any size."""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.arrays import first_where
from loadwright.functions.columns import all_of, column, columns, require_columns
from loadwright.operators.aggregation import latest_per_key
from loadwright.operators.grids import MAX_COORDINATE, Grid, position
from loadwright.operators.joins import LookupColumns, ColumnNames, join_tables
from loadwright.operators.skew import find_hot_keys, skew_safe_join
from loadwright.scratch import stage
from loadwright.sizes import fits_broadcast

# Operators that compare a value with the lower and upper bound, by interval notation.
BOUNDS = {
    "[)": (operator.ge, operator.lt),
    "(]": (operator.gt, operator.le),
    "[]": (operator.ge, operator.le),
    "()": (operator.gt, operator.lt),
}
MAX_BROADCAST_CELLS = 1_000_000
UNROLLED_ENTRIES = 3


def lookup_range(
    left: DataFrame,
    right: DataFrame,
    value: str,
    between: tuple[str, str],
    on: ColumnNames = (),
    values: ColumnNames | None = None,
    bounds: str = "[)",
    prefer: Sequence[str] = (),
    open_ended: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Left join each row to the right rows whose interval contains ``value``.

    Args:
        value: the left column to look up; a number, date, time or string.
        between: the right columns with the lower and upper bound.
        on: additional equi-join keys, as in an effective-dated lookup.
        values: the right columns to add; defaults to all non-key columns.
        bounds: which bounds are inclusive: ``[)``, ``(]``, ``[]`` or ``()``.
        prefer: right columns used to choose among multiple matches; the highest values win.
            Without them, overlapping intervals produce one row per match.
        open_ended: whether a null bound means unbounded. By default it matches nothing.
        sample_from: a cheaper DataFrame with the same key and value distribution as ``left``.
    """
    if bounds not in BOUNDS:
        raise ValueError(f"unknown bounds {bounds!r}; use one of {list(BOUNDS)}")
    lookup = LookupColumns.resolve(left, right, on, values)
    (value,) = require_columns(left, [value])
    low, high = columns(require_columns(right, between))
    endpoints = right.select(F.coalesce(low, high))
    common_type = left.select(column(value)).union(endpoints).schema[0].dataType

    preference = F.struct(F.lit(0), *columns(require_columns(right, prefer)))
    intervals = right.select(
        *lookup.right_columns(),
        low.cast(common_type).alias("_low"),
        high.cast(common_type).alias("_high"),
        preference.alias("_preference"),
    )
    valid = F.coalesce(F.col("_low") <= F.col("_high"), F.lit(open_ended))
    intervals = intervals.where(
        valid & all_of(k.isNotNull() for k in columns(lookup.key_aliases))
    )

    join = _GridJoin(intervals, lookup, value, bounds)
    sample_source = left if sample_from is None else sample_from
    if len(join.grid.levels) > 1 or (
        not join.is_small and (prefer or join.has_hot_intervals())
    ):
        joined = join.through_distinct_values(
            left, sample_source, pick_one=bool(prefer)
        )
    elif prefer:
        joined = join.best_match(left)
    else:
        joined = join.all_matches(left, intervals, sample_source, "left")
    return joined.select(columns([*left.columns, *lookup.outputs]))


class _GridJoin:
    """Range join strategies for an interval table indexed by a grid."""

    def __init__(
        self, intervals: DataFrame, lookup: LookupColumns, value: str, bounds: str
    ):
        bound_type = intervals.schema["_low"].dataType
        self.intervals = intervals
        self.lookup = lookup
        self.value_name = value
        self.bounds = bounds
        self.extent = [*lookup.key_aliases, "_low", "_high"]
        self.value = column(value).cast(bound_type)
        self.point = position(self.value, bound_type)
        self.start = F.coalesce(
            position(column("_low"), bound_type), F.lit(-MAX_COORDINATE)
        )
        self.end = F.coalesce(
            position(column("_high"), bound_type), F.lit(MAX_COORDINATE)
        )

        self.grid = Grid.fitted_to(intervals, self.start, self.end)
        fanout = self.grid.size / max(1, self.grid.interval_count)
        self.is_small = self.grid.size <= MAX_BROADCAST_CELLS and fits_broadcast(
            intervals, fanout
        )
        self.pairs = [*lookup.pairs(), (column("_cell"), column("_listed_cell"))]
        if len(self.grid.levels) > 1:
            self.pairs.append((column("_level"), column("_listed_level")))

    def has_hot_intervals(self) -> bool:
        """Return whether so many rows share one interval that its cells would overload a task."""
        interval_hash = F.xxhash64(*self.extent)
        return bool(
            find_hot_keys(self.intervals, interval_hash, self.grid.interval_count)
        )

    def all_matches(
        self, left: DataFrame, intervals: DataFrame, sample_from: DataFrame, how: str
    ) -> DataFrame:
        """Return one row per match. A left join is correct only for a single-level grid."""
        return skew_safe_join(
            self._located(left),
            self._listed(intervals),
            self.pairs,
            how,
            self._holds(column("_low"), column("_high")),
            self._located(sample_from),
            allow_broadcast=self.is_small,
            unique_right=True,
        )

    def best_match(self, left: DataFrame) -> DataFrame:
        """Pick the preferred match with a broadcast join. Requires a small, single-level grid."""
        entry = F.struct("_preference", "_low", "_high", *columns(self.lookup.outputs))
        best_first = F.sort_array(F.collect_list(entry), asc=False).alias("_entries")
        by_cell = (
            self._listed(self.intervals)
            .groupBy([b for _, b in self.pairs])
            .agg(best_first)
        )

        def matches(entry: Column) -> Column:
            return self._holds(entry["_low"], entry["_high"])

        # Most cells have few entries, so unroll the first checks to avoid the slower array scan.
        unrolled = [F.get("_entries", i) for i in range(UNROLLED_ENTRIES)]
        fallback = F.when(
            F.size("_entries") > UNROLLED_ENTRIES,
            first_where(F.col("_entries"), matches),
        )
        return (
            self._located(left)
            .join(F.broadcast(by_cell), all_of(a == b for a, b in self.pairs), "left")
            .withColumn(
                "_best",
                F.coalesce(*(F.when(matches(e), e) for e in unrolled), fallback),
            )
            .withColumns({name: F.col("_best")[name] for name in self.lookup.outputs})
        )

    def through_distinct_values(
        self, left: DataFrame, sample_from: DataFrame, pick_one: bool
    ) -> DataFrame:
        """Match distinct values to distinct intervals on all levels, then join back to both inputs.

        Unmatched rows are handled separately, because only an inner range join can be salted on
        both sides.
        """
        probe_keys = list(dict.fromkeys([*self.lookup.left_keys, self.value_name]))
        interval_key = F.struct(self.extent).alias("_extent")
        distinct_values = left.select(columns(probe_keys)).distinct()
        distinct_intervals = self.intervals.select(self.extent).distinct()
        matches = self.all_matches(
            distinct_values, distinct_intervals, sample_from, "inner"
        )
        matches = stage(matches.select(*columns(probe_keys), interval_key)).frame

        payloads = self.intervals.select(
            interval_key, "_preference", *columns(self.lookup.outputs)
        )
        lookup_df = join_tables(payloads, matches, ["_extent"]).drop("_extent")
        if pick_one:
            best_df = latest_per_key(lookup_df, probe_keys, ["_preference"])
            return join_tables(
                left, best_df, probe_keys, "left", sample_from, unique_right=True
            )
        matched_df = join_tables(left, lookup_df, probe_keys, "inner", sample_from)
        unmatched_df = join_tables(left, matches, probe_keys, "anti", sample_from)
        return matched_df.unionByName(unmatched_df, allowMissingColumns=True)

    def _listed(self, intervals: DataFrame) -> DataFrame:
        """Explode each interval into one row per cell that it overlaps at its grid level."""
        level = column("_listed_level")
        cells = F.sequence(
            self.grid.cell(self.start, level), self.grid.cell(self.end, level)
        )
        with_level = intervals.withColumn(
            "_listed_level", self.grid.level(self.start, self.end)
        )
        return with_level.withColumn("_listed_cell", F.explode(cells))

    def _located(self, df: DataFrame) -> DataFrame:
        """Emit each row once per grid level, with the cell that contains its value."""
        num_levels = len(self.grid.levels)
        level = (
            F.explode(F.lit(list(range(num_levels)))) if num_levels > 1 else F.lit(0)
        )
        with_level = df.withColumn("_level", level)
        return with_level.withColumn(
            "_cell", self.grid.cell(self.point, F.col("_level"))
        )

    def _holds(self, low: Column, high: Column) -> Column:
        above, below = BOUNDS[self.bounds]
        return (low.isNull() | above(self.value, low)) & (
            high.isNull() | below(self.value, high)
        )
