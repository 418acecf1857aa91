"""Grouped aggregations. Partial aggregation before the shuffle makes them robust to key skew."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.frames import union_by_name
from loadwright.functions.columns import (
    Expression,
    column,
    columns,
    expression,
    require_columns,
)


def aggregate(
    df: DataFrame,
    group_by: Sequence[str],
    aggregates: Mapping[str, Expression],
    split_distinct: bool = False,
) -> DataFrame:
    """Evaluate named aggregates per group, or globally if ``group_by`` is empty.

    For DISTINCT aggregates of different arguments, Spark copies each row per argument, and a task
    holds every copy with the state of all other aggregates. ``split_distinct`` instead runs a
    separate, column-pruned pass per DISTINCT argument written in SQL; use it when the input is
    cheap to rescan.
    """
    if not aggregates:
        raise ValueError("an aggregation needs at least one aggregate")
    keys = columns(group_by)
    passes = (
        _group_by_distinct_argument(group_by, aggregates)
        if split_distinct
        else [list(aggregates)]
    )
    results = [
        df.groupBy(keys).agg(
            *(expression(aggregates[name]).alias(name) for name in names)
        )
        for names in passes
    ]
    if len(results) == 1:
        return results[0]
    # The results are co-partitioned. A union preserves that, whereas a null-safe join would shuffle.
    merge_exprs = [
        F.first(column(name), ignorenulls=True).alias(name) for name in aggregates
    ]
    return union_by_name(results, allow_missing=True).groupBy(keys).agg(*merge_exprs)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values (nulls lowest).

    Without ``order_by``, rows are compared on all non-key columns so the result is deterministic.
    """
    keys = require_columns(df, keys)
    value_cols = [name for name in df.columns if name not in keys]
    if not value_cols:
        return df.distinct()
    row = F.struct(columns(value_cols))
    latest = F.max_by(row, F.struct(columns(order_by))) if order_by else F.max(row)
    output_cols = [
        column(name) if name in keys else F.col("_latest")[name].alias(name)
        for name in df.columns
    ]
    return df.groupBy(columns(keys)).agg(latest.alias("_latest")).select(output_cols)


def _group_by_distinct_argument(
    group_by: Sequence[str], aggregates: Mapping[str, Expression]
) -> list[list[str]]:
    """Group aggregate names by DISTINCT argument, if there are several and they are independent."""
    sql_by_name = {
        n: value.lower() if isinstance(value, str) else ""
        for n, value in aggregates.items()
    }
    by_argument = defaultdict(list)
    for name, sql in sql_by_name.items():
        by_argument[frozenset(re.findall(r"\bdistinct\b\s*([^)]*)", sql))].append(name)

    # An aggregate may reference another's result or share a name with a grouping column.
    references = " ".join([*group_by, *map(str, aggregates.values())])
    has_dependencies = any(
        re.search(rf"(?<!\w){re.escape(n)}(?!\w)", references, re.I) for n in aggregates
    )
    if has_dependencies or sum(map(bool, by_argument)) < 2:
        return [list(aggregates)]
    return list(by_argument.values())
