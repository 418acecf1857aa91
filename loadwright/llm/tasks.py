"""Helpers for broadcasting models to Spark tasks and aggregating their vector results."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.ragged import RaggedArray

Value = TypeVar("Value")

# Number of vector elements per shuffled row.
BLOCK_WIDTH = 16


class CachedBroadcast(Generic[Value]):
    """A broadcast variable that is deserialised once per Python worker and cached across tasks."""

    def __init__(self, spark: SparkSession, value: Value):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Value:
        """The worker-local value, deserialised on first access."""
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["packed"])
            del cache["packed"]
        return cache["value"]


def sum_over_rows(
    df: DataFrame,
    compute_vectors: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``compute_vectors`` yields for each record batch.

    Each partition computes a partial sum, and a shuffle aggregates these by block. The driver
    collects a single vector regardless of partition count, and task retries are not double-counted.
    """
    n_blocks = -(-size // BLOCK_WIDTH)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(n_blocks * BLOCK_WIDTH)
        for batch in batches:
            for vector in compute_vectors(batch):
                partial_sum[:size] += vector
        blocks = partial_sum.reshape(n_blocks, BLOCK_WIDTH)
        nonzero_indices = np.flatnonzero(blocks.any(axis=1))
        sums = RaggedArray.from_matrix(blocks[nonzero_indices]).to_lists()
        yield pa.record_batch({"block": nonzero_indices, "sums": sums})

    sum_exprs = ", ".join(f"sum(sums[{i}])" for i in range(BLOCK_WIDTH))
    totals = (
        df.mapInArrow(sum_partition, "block bigint, sums array<double>")
        .groupBy("block")
        .agg(F.expr(f"array({sum_exprs}) AS sums"))
        .toArrow()
    )
    result = np.zeros((n_blocks, BLOCK_WIDTH))
    sums = RaggedArray.from_lists(totals["sums"]).values
    result[totals["block"].to_numpy()] = sums.reshape(-1, BLOCK_WIDTH)
    return result.ravel()[:size]
