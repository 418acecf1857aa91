"""Shared constants and helpers for the payment jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.sources import read_source

DEFAULT_RATE = 1.0
CUSTOMER_RANGE_WIDTH = 1 << 22


def deduplicate_payments(payments: DataFrame, *columns: str) -> DataFrame:
    """Return one row per payment with ``tx_id`` and ``columns``, assuming duplicates are exact."""
    return payments.select("tx_id", *columns).distinct()


def payment_day() -> Column:
    """Return the payment date, independent of the session time zone."""
    return F.col("tx_ts").cast("date").alias("tx_date")


def read_current_rates(spark: SparkSession, source_base: str) -> DataFrame:
    """Read the manually maintained rates table, keeping the maximum rate per currency."""
    return (
        read_source(spark, source_base, "rates")
        .groupBy("ccy")
        .agg(F.max("rate").alias("rate"))
    )
