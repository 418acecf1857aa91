"""Staging of intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from loadwright.folders import OwnedFolder
from loadwright.frames import run_with_metrics

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadwright-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/loadwright/{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class StagedFrame:
    """A materialized DataFrame. When used as a context manager, deletes its files on exit."""

    frame: DataFrame
    metrics: dict[str, Any]
    folder: OwnedFolder

    def release(self) -> None:
        """Delete the staged files; ``frame`` cannot be read afterwards."""
        self.folder.discard()

    def __enter__(self) -> StagedFrame:
        return self

    def __exit__(self, *_exc_info) -> None:
        self.release()


def stage(
    df: DataFrame, partition_by: Sequence[str] = (), **metrics: Column
) -> StagedFrame:
    """Write a DataFrame to scratch storage, collecting ``metrics``, and read it back.

    This truncates the lineage, freezes non-deterministic values and gives Spark accurate size
    statistics. If the result is never released because a lazy DataFrame still depends on it, its
    files remain until the application exits.
    """
    spark = df.sparkSession
    folder = OwnedFolder(spark, scratch_path(spark, "stage"))
    folder.remove_on_exit()

    def write(output_df: DataFrame) -> None:
        output_df.write.parquet(
            folder.path, mode="append", partitionBy=list(partition_by)
        )

    try:
        metric_values = run_with_metrics(df, metrics, write)
    except Exception:
        folder.remove()
        raise
    return StagedFrame(
        spark.read.schema(df.schema).parquet(folder.path), metric_values, folder
    )
