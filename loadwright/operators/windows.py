"""Skew-tolerant ordered windows over groups of any size, including a single global group.

A standard window sends each group to one task. Here, hot groups are detected by sampling and
range-partitioned into slices at fixed pivot rows. The window runs within each slice, and the result
is combined with a carry-over from the other slices, derived from a one-row-per-slice summary. Slice
assignment depends only on a row's values, so results are exact and safe under task retries. The
data is shuffled once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DatetimeType,
    NumericType,
    StructType,
)

from loadwright.functions.arrays import with_opaque_column
from loadwright.functions.columns import all_of, column, columns
from loadwright.functions.ordering import Order, SortKey, row_precedes, parse_sort_keys
from loadwright.operators.aggregation import latest_per_key
from loadwright.operators.skew import find_hot_hashes, row_salt, sample_slice_boundaries
from loadwright.scratch import stage
from loadwright.sizes import fits_broadcast

_PIVOT_FORMAT = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed into steps so that it can be evaluated per slice."""

    within: Callable[[WindowSpec], Column]
    """Computes the partial result within one slice."""
    summary: Callable[[Sequence[SortKey]], Column]
    """Aggregates a slice into the summary that other slices need."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry-over from the summaries of the other slices."""
    combine: Callable[[Column, Column], Column]
    """Combines the partial result with the carry-over, which may be null."""
    same_for_ties: bool = False
    """Whether rows with equal sort keys can be evaluated independently."""


def row_number(finer_order: Sequence[SortKey] = ()) -> WindowFunction:
    """Number rows 1..N in window order, or in ``finer_order``, which extends it to break ties."""
    base = _counting_function(F.row_number, lambda _: F.count("*"), same_for_ties=False)
    if not finer_order:
        return base
    order_cols = [key.order() for key in finer_order]
    return replace(base, within=lambda w: base.within(w.orderBy(*order_cols)))


def rank() -> WindowFunction:
    """Rank each row as 1 plus the number of rows that sort strictly before it."""
    return _counting_function(F.rank, lambda _: F.count("*"), same_for_ties=True)


def dense_rank() -> WindowFunction:
    """Rank each row as 1 plus the number of distinct sort key values strictly before it."""
    return _counting_function(
        F.dense_rank,
        lambda keys: F.count_distinct(_keys_struct(keys)),
        same_for_ties=True,
    )


def running_count(condition: Column) -> WindowFunction:
    """Count the rows that meet the condition, up to and including the current row."""
    return WindowFunction(
        within=lambda w: F.count_if(condition).over(
            w.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda _: F.count_if(condition),
        across=_sum_before,
        combine=_add_offset,
    )


def running_union(sketch: Column) -> WindowFunction:
    """Union the HyperLogLog sketches of all rows up to and including the current row."""

    def union_preceding(summary: Column, window: WindowSpec) -> Column:
        # An empty union yields a sketch with the default precision, which may not match the inputs.
        has_preceding = F.count(summary).over(_preceding_rows(window)) > 0
        return F.when(
            has_preceding, F.hll_union_agg(summary).over(_preceding_rows(window))
        )

    return WindowFunction(
        within=lambda w: F.hll_union_agg(sketch).over(
            w.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda _: F.hll_union_agg(sketch),
        across=union_preceding,
        combine=lambda inner, inherited: F.coalesce(
            F.hll_union(inner, inherited), inner
        ),
    )


def max_before(value: Column) -> WindowFunction:
    """Compute the maximum value over all preceding rows."""
    return WindowFunction(
        within=lambda w: F.max(value).over(_preceding_rows(w)),
        summary=lambda _: F.max(value),
        across=lambda summary, w: F.max(summary).over(_preceding_rows(w)),
        combine=F.greatest,
    )


def last_before(value: Column) -> WindowFunction:
    """Get the last non-null value among preceding rows. Rows with a value must not tie."""
    return WindowFunction(
        within=lambda w: F.last(value, ignorenulls=True).over(_preceding_rows(w)),
        summary=lambda keys: _first_or_last_value(value, keys, last=True),
        across=lambda summary, w: F.last(summary, ignorenulls=True).over(
            _preceding_rows(w)
        ),
        combine=F.coalesce,
        same_for_ties=True,
    )


def next_value(value: Column) -> WindowFunction:
    """Get the value of the next row, or null for the last row of a group."""
    value_struct = F.struct(value.alias("value"))
    return WindowFunction(
        within=lambda w: F.lead(value_struct).over(w),
        summary=lambda keys: _first_or_last_value(value_struct, keys, last=False),
        across=lambda summary, w: F.lead(summary).over(w),
        combine=lambda inner, inherited: F.coalesce(inner, inherited)["value"],
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A window specification with the slice boundaries of its hot groups."""

    partition_by: Sequence[str]
    order_by: Sequence[SortKey]
    hot_groups: Sequence[int]
    """Hashes of the groups that are split into slices."""
    pivots: Mapping[str, int]
    """Slice boundaries as JSON, in sort order, each mapped to how often it was sampled."""

    @classmethod
    def fitted_to(
        cls,
        df: DataFrame,
        partition_by: Sequence[str],
        order_by: Order,
        row_count: int | None = None,
    ) -> SlicedWindow:
        """Choose slice boundaries from a sample of ``df``.

        The window is correct for any DataFrame with these columns, so fit it to the cheapest one
        with a similar distribution, such as the source before it is deduplicated or joined.
        """
        order_keys = parse_sort_keys(order_by)
        if not order_keys:
            raise ValueError("an ordered window needs at least one order column")
        keys = [*parse_sort_keys(partition_by), *order_keys]
        values = [
            _group_hash(partition_by),
            F.to_json(_keys_struct(keys), _PIVOT_FORMAT),
        ]
        boundaries = sample_slice_boundaries(
            df, values, [key.order() for key in keys], row_count
        )
        hot_hashes = (
            find_hot_hashes(group for group, _ in boundaries) if partition_by else {0}
        )
        pivots = Counter(row for group, row in boundaries if group in hot_hashes)
        return cls(list(partition_by), order_keys, list(hot_hashes), pivots)

    @property
    def has_hot_ties(self) -> bool:
        """Whether rows with identical partition and sort keys fill more than one slice."""
        return any(count > 1 for count in self.pivots.values())

    def compute(
        self,
        df: DataFrame,
        functions: Mapping[str, WindowFunction],
        unique_by: Sequence[str] = (),
    ) -> DataFrame:
        """Add one column per window function.

        If ``unique_by`` is given, rows are deduplicated on those columns, which must include the
        window's keys. Deduplication reuses the window's shuffle, and needs a separate one only
        when there might be too many duplicates for one task.
        """
        group_cols = columns(self.partition_by)
        order_cols = [key.order() for key in self.order_by]
        key_names = {*self.partition_by, *(key.name for key in self.order_by)}
        if unique_by and not key_names <= set(unique_by):
            raise ValueError(
                f"rows that are unique by {unique_by} may differ in {key_names}"
            )
        if unique_by and (self.has_hot_ties or not (group_cols or self.pivots)):
            df, unique_by = latest_per_key(df, unique_by), ()

        if not self.pivots:
            if unique_by:
                df = latest_per_key(df.repartition(*group_cols), unique_by)
            window = Window.partitionBy(*group_cols).orderBy(*order_cols)
            window_cols = {
                name: fn.combine(fn.within(window), F.lit(None))
                for name, fn in functions.items()
            }
            return df.withColumns(window_cols)

        sliced = self._with_slice_number(df)
        if unique_by:
            sliced = latest_per_key(
                sliced.repartition(*group_cols, "_slice"), ["_slice", *unique_by]
            )
        carry_df = self._inherited(sliced, list(functions.values()))
        same_group = all_of(
            g.eqNullSafe(column(f"_of_{i}")) for i, g in enumerate(group_cols)
        )
        join_condition = same_group & (
            column("_slice") == column(f"_of_{len(group_cols)}")
        )
        slice_window = Window.partitionBy(*group_cols, "_slice", "_lane").orderBy(
            *order_cols
        )
        partial_cols = {
            f"_inner_{i}": fn.within(slice_window)
            for i, fn in enumerate(functions.values())
        }
        result_cols = {
            name: fn.combine(F.col(f"_inner_{i}"), F.col(f"_inherited_{i}"))
            for i, (name, fn) in enumerate(functions.items())
        }
        # There is one row per slice, capped by MAX_SLICES, which bounds the size in bytes only for
        # fixed-width types. For other types, measure the size and use a salted join if it is large.
        num_salts = self._lanes(functions)
        carry_schema = StructType(carry_df.schema.fields[len(group_cols) + 1 :])
        if not (_has_fixed_width(carry_schema) or fits_broadcast(carry_df)):
            carry_df = stage(carry_df).frame
        if _has_fixed_width(carry_schema) or fits_broadcast(carry_df):
            carry_df = F.broadcast(carry_df)
        else:
            max_salt = column(f"_of_{len(group_cols)}") % 2 * (num_salts - 1)
            carry_df = carry_df.withColumn(
                "_of_lane", F.explode(F.sequence(F.lit(0), max_salt))
            )
            join_condition &= column("_lane") == column("_of_lane")
        salt = F.when(F.col("_slice") % 2 == 1, row_salt(df, num_salts)).otherwise(0)
        return (
            sliced.withColumn("_lane", salt if num_salts > 1 else F.lit(0))
            .withColumns(partial_cols)
            .join(carry_df, join_condition, "left")
            .withColumns(result_cols)
            .drop("_slice", "_lane", *partial_cols, *carry_df.columns)
        )

    def _is_hot(self) -> Column:
        return _group_hash(self.partition_by).isin(*self.hot_groups)

    def _with_slice_number(self, df: DataFrame) -> DataFrame:
        """Assign slice 2p to rows after p pivots, and hot ties to the odd slice at their pivot.

        Uses a binary search over the pivots, unrolled to one step per tree level, because looping
        over an array would fall out of codegen and be many times slower.
        """
        keys = [*parse_sort_keys(self.partition_by), *self.order_by]
        key_cols = columns(key.name for key in keys)
        pivot = [column("_node")["pivot"][f"k{i}"] for i in range(len(keys))]
        node_index = column("_node")["place"]
        child_index = 2 * node_index + row_precedes(keys, pivot, key_cols).cast("int")
        node_type = df.select(
            F.lit(0).alias("place"), _keys_struct(keys).alias("pivot")
        ).schema

        def with_tree_node(
            input_df: DataFrame, level: Sequence[str], index: Column
        ) -> DataFrame:
            nodes_json = ",".join(
                f'{{"place":{i},"pivot":{values}}}' for i, values in enumerate(level)
            )
            nodes = F.from_json(
                F.lit(f"[{nodes_json}]"), ArrayType(node_type), _PIVOT_FORMAT
            )
            return with_opaque_column(input_df, "_node", F.get(nodes, index))

        depth = len(self.pivots).bit_length()
        padded = list(self.pivots)
        padded += padded[-1:] * (2**depth - len(padded))
        index = F.lit(0)
        for stride in (2**level for level in range(depth, 0, -1)):
            df, index = (
                with_tree_node(df, padded[stride // 2 - 1 :: stride], index),
                child_index,
            )

        hot_slice = 2 * child_index
        if self.has_hot_ties:
            df = with_tree_node(df, padded, child_index)
            hot_slice = 2 * node_index + all_of(
                a.eqNullSafe(b) for a, b in zip(pivot, key_cols)
            ).cast("int")
        slice_number = F.coalesce(F.when(self._is_hot(), hot_slice), F.lit(0))
        return df.withColumn("_slice", slice_number).drop("_node")

    def _lanes(self, functions: Mapping[str, WindowFunction]) -> int:
        """Return the number of salt buckets per hot-tie slice, or 1 if salting does not apply."""
        can_salt = self.has_hot_ties and all(
            fn.same_for_ties for fn in functions.values()
        )
        return 2 * max(self.pivots.values()) if can_salt else 1

    def _inherited(
        self, sliced: DataFrame, functions: Sequence[WindowFunction]
    ) -> DataFrame:
        """Return one row per slice of a hot group, with each window function's carry-over."""
        slice_keys = columns([*self.partition_by, "_slice"])
        summaries = [
            fn.summary(self.order_by).alias(f"_sum_{i}")
            for i, fn in enumerate(functions)
        ]
        group_hash = F.min(_group_hash(self.partition_by)).alias("_group")
        summary_df = (
            sliced.where(self._is_hot()).groupBy(slice_keys).agg(group_hash, *summaries)
        )
        window = Window.partitionBy("_group", *columns(self.partition_by)).orderBy(
            "_slice"
        )
        return summary_df.select(
            *(key.alias(f"_of_{i}") for i, key in enumerate(slice_keys)),
            *(
                fn.across(F.col(f"_sum_{i}"), window).alias(f"_inherited_{i}")
                for i, fn in enumerate(functions)
            ),
        )


def _counting_function(
    function: Callable[[], Column],
    summary: Callable[[Sequence[SortKey]], Column],
    same_for_ties: bool,
) -> WindowFunction:
    return WindowFunction(
        lambda w: function().over(w).cast("bigint"),
        summary,
        _sum_before,
        _add_offset,
        same_for_ties,
    )


def _has_fixed_width(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_has_fixed_width(field.dataType) for field in data_type)
    return isinstance(data_type, BooleanType | NumericType | DatetimeType)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_before(summary: Column, window: WindowSpec) -> Column:
    return F.sum(summary).over(_preceding_rows(window))


def _add_offset(inner: Column, inherited: Column) -> Column:
    return inner + F.coalesce(inherited, F.lit(0))


def _keys_struct(keys: Sequence[SortKey]) -> Column:
    return F.struct([column(key.name).alias(f"k{i}") for i, key in enumerate(keys)])


def _group_hash(partition_by: Sequence[str]) -> Column:
    return F.xxhash64(*columns(partition_by)) if partition_by else F.lit(0)


def _first_or_last_value(value: Column, keys: Sequence[SortKey], last: bool) -> Column:
    """Aggregate to the first or last non-null value in the given order."""
    directions = {(key.descending, key.nulls_first) for key in keys}
    if directions not in ({(False, True)}, {(True, False)}):
        raise ValueError(
            "this measure needs order columns that are all 'asc' or all 'desc'"
        )
    agg_fn = F.max_by if last != keys[0].descending else F.min_by
    return agg_fn(value, F.when(value.isNotNull(), _keys_struct(keys)))
