"""Global sorts, top-N reports and sorted file exports."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.frames import create_literal_df
from loadwright.functions.ordering import Order, parse_sort_keys
from loadwright.operators.joins import join_tables
from loadwright.operators.skew import MAX_SLICES, row_salt
from loadwright.scratch import stage

LEADERS_PER_ROW = 4


def sort_rows(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort by multiple keys, each with its own direction; an empty ``order_by`` is a no-op."""
    order = [key.order() for key in parse_sort_keys(order_by)]
    return df.orderBy(order) if order else df


def top_rows(
    df: DataFrame,
    order_by: Order,
    n: int,
    position_col: str = "row_no",
    distinct: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits only its local top rows.

    With ``distinct``, duplicate rows count once. An oversized set of top candidates is deduplicated
    first; the full input is deduplicated only if fewer than ``n`` candidates remain.
    """
    order = [key.order() for key in parse_sort_keys(order_by)]
    if not order:
        raise ValueError("a top-N report needs an order")
    if distinct:
        candidates = stage(
            df.orderBy(order).limit(LEADERS_PER_ROW * n).distinct(), rows=F.count("*")
        )
        df = candidates.frame if candidates.metrics["rows"] >= n else df.distinct()
    row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(order).limit(n).select(row_number.alias(position_col), "*")


def export_sorted(
    df: DataFrame, order_by: Order, path: str, position_col: str = "row_no"
) -> DataFrame:
    """Write Parquet files whose rows are globally sorted when read in file name order.

    ``path`` must not exist. Returns the exported rows with their 1-based position across the files.
    """
    order = [key.order() for key in parse_sort_keys(order_by)]
    if not order:
        raise ValueError("a sorted export needs an order")
    # Salt the sort key so a long run of tied rows can be split across files.
    salted = df.withColumn("_lane", row_salt(df, MAX_SLICES))
    writer = salted.orderBy(*order, "_lane").drop("_lane").write
    writer.option("maxRecordsPerFile", 0).parquet(path)
    return _with_row_positions(
        df.sparkSession.read.schema(df.schema).parquet(path), position_col
    )


def _with_row_positions(exported_df: DataFrame, position_col: str) -> DataFrame:
    """Add global row numbers from per-file row counts. There is one file per shuffle partition."""
    with_metadata = exported_df.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    row_counts = dict(with_metadata.groupBy("_file").count().collect())
    files = sorted(row_counts, key=lambda name: int(name.split("-")[1]))
    offsets = zip(files, accumulate((row_counts[name] for name in files), initial=1))
    offsets_df = create_literal_df(
        exported_df.sparkSession, offsets, "_file string, _start bigint"
    )
    row_number = (F.col("_start") + F.col("_row")).alias(position_col)
    with_offsets = join_tables(with_metadata, offsets_df, ["_file"])
    return with_offsets.select(row_number, "*").drop("_file", "_row", "_start")
