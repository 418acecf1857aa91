"""Approximate profiles of key and measure columns, used to size and partition loads."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from loadwright.functions.columns import column, columns
from loadwright.operators.windows import SlicedWindow, running_union
from loadwright.scratch import stage

BUCKETS_PER_SHARE = 16


def estimate_distinct_counts(
    df: DataFrame, batch_col: str, names: Sequence[str], precision: int = 14
) -> DataFrame:
    """Count non-nulls and estimate per-batch and cumulative distinct values for each column.

    One pass builds a HyperLogLog sketch per batch and column. Cumulative estimates merge those
    sketches, in slices when there are many batches. The standard error is about
    ``1.04 / sqrt(2 ** precision)``.
    """

    def profile(name: str) -> Column:
        value = column(name)
        if not isinstance(df.schema[name].dataType, IntegerType | LongType):
            value = F.when(value.isNotNull(), F.xxhash64(value))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n_filled"),
            F.hll_sketch_agg(value, precision).alias("sketch"),
        )

    per_batch = df.groupBy(column(batch_col)).agg(
        F.array(*map(profile, names)).alias("_sketches")
    )
    sketches = stage(
        per_batch.select(column(batch_col), F.inline("_sketches")), rows=F.count("*")
    )
    window = SlicedWindow.fitted_to(
        sketches.frame, ["column_name"], [batch_col], sketches.metrics["rows"]
    )
    return window.compute(
        sketches.frame, {"_to_date": running_union(F.col("sketch"))}
    ).select(
        column(batch_col),
        "column_name",
        "n_filled",
        F.hll_sketch_estimate("sketch").alias("approx_distinct"),
        F.hll_sketch_estimate("_to_date").alias("approx_distinct_to_date"),
    )


def estimate_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    accuracy: int = 5000,
) -> DataFrame:
    """Return ``(pct, n_values, approx_value)`` per group, with a rank error of ``1 / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    summary = (
        df.where(column(value_col).isNotNull())
        .groupBy(columns(group_by))
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx(column(value_col), fractions, accuracy).alias(
                "_values"
            ),
        )
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "_values")
    return summary.select(
        "*", F.explode(by_percentile).alias("pct", "approx_value")
    ).select(*columns(group_by), "pct", "n_values", "approx_value")


def find_frequent_values(
    df: DataFrame, names: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find values, including null, that occur in at least a ``support`` fraction of the rows.

    Returns ``(column_name, key_value, n_rows)``. The first pass counts rows by hash bucket, using
    fixed memory regardless of cardinality. Only values in buckets that reach the threshold are
    then counted individually, so the long tail is never shuffled and the counts are exact.
    """
    min_count = support * df.count()
    num_buckets = math.ceil(BUCKETS_PER_SHARE / support)

    def bucket(name: str) -> Column:
        return F.pmod(F.xxhash64(column(name)), F.lit(num_buckets))

    counts = (
        _unpivot_columns(df, names, bucket=bucket)
        .groupBy("column_name", "bucket")
        .count()
    )
    frequent_buckets = counts.where(F.col("count") >= min_count).collect()

    def is_candidate(name: str) -> Column:
        return bucket(name).isin(
            [row.bucket for row in frequent_buckets if row.column_name == name]
        )

    return (
        _unpivot_columns(
            df, names, key_value=lambda n: column(n).cast("string"), keep=is_candidate
        )
        .where("keep")
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("n_rows"))
        .where(F.col("n_rows") >= min_count)
    )


def _unpivot_columns(
    df: DataFrame, names: Sequence[str], **fields: Callable[[str], Column]
) -> DataFrame:
    """Return one row per input row and named column, with ``column_name`` and the given fields."""

    def build_struct(name: str) -> Column:
        values = (compute(name).alias(field) for field, compute in fields.items())
        return F.struct(F.lit(name).alias("column_name"), *values)

    return df.select(F.inline(F.array(*map(build_struct, names))))
