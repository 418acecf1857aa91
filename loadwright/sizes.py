"""DataFrame size estimates based on plan statistics and session config, without running a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the files and other inputs that the DataFrame reads."""
    leaves = _optimized_plan(df).collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def fits_broadcast(df: DataFrame, copies: float = 1) -> bool:
    """Whether so many copies of the frame are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = _sql_settings(df.sparkSession).autoBroadcastJoinThreshold()
    return int(_optimized_plan(df).stats().sizeInBytes()) <= threshold / max(1, copies)


def estimate_input_splits(df: DataFrame) -> float:
    """Estimate the maximum number of input splits. The result is below 1 for a tiny input."""
    conf = _sql_settings(df.sparkSession)
    min_split_bytes = min(conf.filesOpenCostInBytes(), conf.filesMaxPartitionBytes())
    return input_bytes(df) / max(1, min_split_bytes)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return _sql_settings(spark).numShufflePartitions()


def _optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _sql_settings(spark: SparkSession):
    """Return the session's ``SQLConf``, which parses sizes such as ``10m`` into bytes."""
    return spark._jsparkSession.sessionState().conf()
