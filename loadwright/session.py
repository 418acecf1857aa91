"""SparkSession configuration for warehouse loads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

AQE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
# Static settings that must be applied before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing a Column's Python call site takes longer than building the Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every batch reruns the same queries, and their generated code exceeds the default cache size.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def configure_session(
    spark: SparkSession, shuffle_partitions: int | None = None, adaptive: bool = True
) -> SparkSession:
    """Configure ANSI mode, the UTC time zone and adaptive query execution on a running session.

    The number of shuffle partitions is left unchanged unless ``shuffle_partitions`` is given.
    """
    spark.conf.set("spark.sql.ansi.enabled", True)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for conf_key in AQE_SETTINGS:
        spark.conf.set(conf_key, adaptive)
    if shuffle_partitions is not None:
        spark.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
    return spark


def build_session(
    master: str | None = None,
    shuffle_partitions: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the launcher's setting."""
    builder = SparkSession.builder.appName("loadwright")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    return configure_session(spark, shuffle_partitions)


def clone_session_with(spark: SparkSession, conf_key: str, value: str) -> SparkSession:
    """Clone the session with one setting overridden, leaving the original unchanged."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), {conf_key: value}
    )
