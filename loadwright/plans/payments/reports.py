"""Control totals, spot checks and data profiling for payments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators import aggregate, join_tables, lookup_point, top_rows
from loadwright.operators.sketches import (
    estimate_distinct_counts,
    find_frequent_values,
    estimate_percentiles,
)
from loadwright.quality import profile_frames
from loadwright.scratch import stage
from loadwright.sources import read_source

CUSTOMER_AGGREGATES = {
    "n_rows": "count(*)",
    "n_tx": "count(DISTINCT tx_id)",
    "n_depts": "count(DISTINCT dept_id)",
    "total_amount": "sum(amount)",
    "avg_amount": "try_divide(cast(sum(amount) AS double), count(amount))",
    "last_ts": "max(tx_ts)",
}
CONTROL_TOTALS = {
    "n_rows": "count(*)",
    "n_tx": "count(DISTINCT tx_id)",
    "n_customers": "count(DISTINCT customer_id)",
    "n_amounts": "count(amount)",
    "total_amount": "sum(amount)",
    "min_amount": "min(amount)",
    "max_amount": "max(amount)",
}


def aggregate_grouped(
    spark: SparkSession,
    source_base: str,
    group_by: Sequence[str] = ("customer_id", "currency"),
    aggregates: Mapping[str, str] = CUSTOMER_AGGREGATES,
) -> DataFrame:
    """Compute the configured payment aggregates, by default totals per customer and currency."""
    payments = read_source(spark, source_base, "payments")
    return aggregate(payments, group_by, aggregates, split_distinct=True)


def aggregate_global(spark: SparkSession, source_base: str) -> DataFrame:
    """Return one row of control totals for the whole payments table."""
    return aggregate(read_source(spark, source_base, "payments"), [], CONTROL_TOTALS)


def top_payments(spark: SparkSession, source_base: str, n: int = 100) -> DataFrame:
    """Return the top ``n`` payments by amount for a post-load spot check."""
    payments = read_source(spark, source_base, "payments").where(
        F.col("amount").isNotNull()
    )
    candidates = payments.select("tx_id", "customer_id", "currency", "amount")
    return top_rows(candidates, [("amount", "desc"), "tx_id"], n, distinct=True)


def profile_stages(spark: SparkSession, source_base: str) -> DataFrame:
    """Report the row count and schema after each load stage to trace added or dropped rows."""
    payments = read_source(spark, source_base, "payments")
    source = payments.select("tx_id", "dept_id", "currency", "amount")
    departments = read_source(spark, source_base, "departments").select(
        "dept_id", "dept_name"
    )
    rates = read_source(spark, source_base, "rates")

    deduplicated = stage(source.distinct()).frame
    filtered = deduplicated.where(F.col("amount") > 0)
    joined = join_tables(filtered, departments, ["dept_id"], sample_from=source)
    joined = joined.select(*source.columns, "dept_name")
    with_rates = lookup_point(joined, rates, {"currency": "ccy"}, sample_from=source)
    return profile_frames(
        {
            "source": source,
            "deduplicated": deduplicated,
            "filtered": filtered,
            "joined": joined,
            "looked_up": with_rates,
        }
    )


def approx_key_counts(
    spark: SparkSession,
    source_base: str,
    columns: Sequence[str] = ("tx_id", "customer_id", "ref_no", "dept_id"),
) -> DataFrame:
    """Estimate per-batch and cumulative distinct counts for the key columns."""
    return estimate_distinct_counts(
        read_source(spark, source_base, "payments"), "batch_no", columns
    )


def approx_amount_quantiles(
    spark: SparkSession,
    source_base: str,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate amount percentiles per currency to help choose routing thresholds."""
    estimates = estimate_percentiles(
        read_source(spark, source_base, "payments"), ["currency"], "amount", percentiles
    )
    return estimates.withColumnsRenamed(
        {"n_values": "n_amounts", "approx_value": "approx_amount"}
    )


def approx_hot_keys(
    spark: SparkSession,
    source_base: str,
    columns: Sequence[str] = ("customer_id", "dept_id", "currency"),
    min_fraction: float = 0.01,
) -> DataFrame:
    """Find join and partition key values that are frequent enough to cause data skew."""
    hot_keys = find_frequent_values(
        read_source(spark, source_base, "payments"), columns, min_fraction
    )
    return hot_keys.withColumnRenamed("n_rows", "approx_rows")
