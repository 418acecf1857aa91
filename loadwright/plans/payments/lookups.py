"""Joins and lookups from payments to customers, orders and exchange rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators import (
    aggregate,
    clean_text,
    join_tables,
    lookup_asof,
    lookup_point,
    lookup_range,
)
from loadwright.operators.joins import normalize_join_type
from loadwright.plans.payments.records import (
    DEFAULT_RATE,
    read_current_rates,
    deduplicate_payments,
    payment_day,
)
from loadwright.sources import read_source


def join_full_outer(
    spark: SparkSession,
    source_base: str,
    on: Sequence[str] = ("customer_id",),
    how: str = "full",
) -> DataFrame:
    """Join payments to customers, recording in ``side`` which inputs each row came from."""
    if normalize_join_type(how) in ("semi", "anti"):
        raise ValueError(
            f"a {how} join has no customer side; use inner, left, right or full"
        )
    payments = read_source(spark, source_base, "payments").select(
        *on, "tx_id", "amount"
    )
    customers = read_source(spark, source_base, "customer_master").select(
        *on, "customer_name"
    )
    joined = join_tables(payments, customers.withColumn("known", F.lit(True)), on, how)
    side = (
        F.when(F.col("tx_id").isNull(), "customer_only")
        .when(F.col("known"), "both")
        .otherwise("tx_only")
    )
    return joined.withColumn("side", side).drop("known")


def lookup_point_coverage(spark: SparkSession, source_base: str) -> DataFrame:
    """Report the row fan-out and default rate usage of a point lookup, per currency.

    All rows of a currency match the same rates, so the lookup runs on per-currency totals.
    """
    totals = aggregate(
        read_source(spark, source_base, "payments"),
        ["currency"],
        {"rows_in": "count(*)", "amount": "sum(amount)"},
    )
    with_rates = lookup_point(
        totals, read_source(spark, source_base, "rates"), {"currency": "ccy"}
    )
    return aggregate(
        with_rates,
        ["currency"],
        {
            "rows_in": "max(rows_in)",
            "rows_out": "sum(rows_in)",
            "rows_defaulted": "sum(if(rate IS NULL, rows_in, 0))",
            "converted_total": F.sum(
                F.col("amount") * F.coalesce("rate", F.lit(DEFAULT_RATE))
            ),
        },
    )


def lookup_range_large(spark: SparkSession, source_base: str) -> DataFrame:
    """Join each payment to every customer whose reference number range contains its ``ref_no``."""
    payments = read_source(spark, source_base, "payments")
    return lookup_range(
        deduplicate_payments(payments, "ref_no"),
        read_source(spark, source_base, "customer_master"),
        "ref_no",
        ("min_ref_no", "max_ref_no"),
        values={"customer_id": "owner_id", "customer_name": "owner_name"},
        sample_from=payments,
    )


def lookup_asof_prior(spark: SparkSession, source_base: str) -> DataFrame:
    """Join each payment to its customer's latest order on or before the payment date."""
    return lookup_asof(
        read_source(spark, source_base, "payments").select(
            "tx_id", "customer_id", payment_day()
        ),
        read_source(spark, source_base, "order_feed"),
        "tx_date",
        "order_date",
        on=["customer_id"],
        values={
            "order_id": "order_id",
            "order_date": "order_date",
            "amount": "order_amount",
        },
        prefer=["order_id", "batch_no"],
    )


def lookup_asof_next(spark: SparkSession, source_base: str) -> DataFrame:
    """Join each payment to the first rate version that starts on or after the payment date."""
    return lookup_asof(
        read_source(spark, source_base, "payments").select(
            "tx_id", "currency", payment_day()
        ),
        read_source(spark, source_base, "rates_hist"),
        "tx_date",
        "eff_start",
        on={"currency": "ccy"},
        values=["rate_id", "eff_start", "rate"],
        direction="next",
        prefer=["rate_id"],
    )


def converted_revenue_monthly(spark: SparkSession, source_base: str) -> DataFrame:
    """Compute monthly revenue per customer segment in the base currency.

    Each payment uses the historical rate as of its date, falling back to the current rate and then
    to 1.0. Rates depend only on date and currency, so payments are aggregated before the lookups.
    """
    payments = read_source(spark, source_base, "payments")
    valid_payments = payments.where(
        "tx_ts IS NOT NULL AND amount IS NOT NULL AND customer_id IS NOT NULL"
    )
    segments = clean_text(
        read_source(spark, source_base, "customer_master").select(
            "customer_id", "segment"
        ),
        trim=["segment"],
        upper=["segment"],
        defaults={"segment": "'UNKNOWN'"},
    )
    with_date = valid_payments.withColumn("tx_date", payment_day())
    deduplicated = deduplicate_payments(
        with_date, "customer_id", "tx_date", "currency", "amount"
    )
    daily_totals = aggregate(
        join_tables(
            deduplicated, segments, ["customer_id"], sample_from=valid_payments
        ),
        ["tx_date", "currency", "segment"],
        {"n_tx": "count(*)", "amount": "sum(amount)"},
    )
    with_historical_rate = lookup_asof(
        daily_totals,
        read_source(spark, source_base, "rates_hist").where(F.col("rate").isNotNull()),
        "tx_date",
        "eff_start",
        on={"currency": "ccy"},
        values={"rate": "dated"},
        prefer=["rate_id"],
        sample_from=with_date,
    )
    with_rates = with_historical_rate.join(
        read_current_rates(spark, source_base).toDF("currency", "listed"),
        "currency",
        "left",
    )
    return aggregate(
        with_rates.withColumn("tx_month", F.trunc("tx_date", "month")),
        ["tx_month", "segment"],
        {
            "n_tx": "sum(n_tx)",
            "n_current": "sum(if(dated IS NULL AND listed IS NOT NULL, n_tx, 0))",
            "n_default": "sum(if(dated IS NULL AND listed IS NULL, n_tx, 0))",
            "revenue": F.sum(
                F.col("amount") * F.coalesce("dated", "listed", F.lit(DEFAULT_RATE))
            ),
        },
    )
