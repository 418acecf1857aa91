"""Helpers for building DataFrames and collecting metrics."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def as_schema(schema: StructType | str) -> StructType:
    """Parse a DDL string into a schema, or return an existing ``StructType`` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so no Python worker is needed."""
    schema = as_schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("a union needs at least one frame")
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=allow_missing), dfs
    )


def run_with_metrics(
    df: DataFrame, metrics: Mapping[str, Column], action: Callable[[DataFrame], None]
) -> dict[str, Any]:
    """Run ``action`` on the DataFrame and return the metrics observed in the same pass."""
    if not metrics:
        action(df)
        return {}
    observation = Observation()
    action(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return observation.get
