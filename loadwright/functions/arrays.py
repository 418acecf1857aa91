"""Helpers for searching and unnesting array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LINEAR_SCAN_LENGTH = 512


def first_where(array: Column, condition: Callable[[Column], Column]) -> Column:
    """Return the first element that satisfies the condition, or null if none does."""
    return F.get(F.filter(array, condition), 0)


def index_in_sorted(array: Column, value: Column) -> Column:
    """Return the first index of a value in a sorted array without nulls, or null if not found.

    Short arrays use Spark's faster linear scan; long ones use binary search to avoid quadratic
    cost across repeated lookups.
    """
    size = F.size(array)

    def search_step(lower_bound: Column, bit: Column) -> Column:
        candidate = lower_bound + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(array, candidate - 1) < value, candidate).otherwise(
            lower_bound
        )

    bits = F.sequence(F.floor(F.log2(size)).cast("int"), F.lit(0), F.lit(-1))
    binary_result = F.aggregate(
        bits, F.lit(0), search_step, lambda i: F.when(F.get(array, i) == value, i)
    )
    linear_result = bind_once(
        F.array_position(array, value).cast("int") - 1, lambda i: F.when(i >= 0, i)
    )
    return F.when(size <= MAX_LINEAR_SCAN_LENGTH, linear_result).otherwise(
        binary_result
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def with_opaque_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column behind an optimization barrier so that it is computed only once.

    With plain ``withColumn``, the optimizer inlines the expression at every reference in a
    downstream filter or join, and chaining such columns grows the plan exponentially.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def unnest(
    df: DataFrame,
    array: Column | str,
    element_column: str,
    position_column: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode an array into ``element_column``, with 1-based positions in ``position_column``.

    With ``keep_empty``, rows with a null or empty array are kept with position 0 and a null element.
    """
    # Use an outer explode: for an inner one, Spark infers a filter that evaluates the array
    # a second time.
    exploded = df.select(
        "*", F.posexplode_outer(array).alias(position_column, element_column)
    )
    if not keep_empty:
        exploded = exploded.where(F.col(position_column).isNotNull())
    return exploded.withColumn(
        position_column, F.coalesce(F.col(position_column) + 1, F.lit(0))
    )
