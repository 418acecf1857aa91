"""Jobs that clean and classify the customer master."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators import clean_text, tag_routes, union_by_name
from loadwright.sources import read_source

CONTACT_DEFAULTS = {"segment": "'UNKNOWN'", "customer_name": "email"}
ACTIVITY_LISTS = {
    "ordered": "has_ordered",
    "never_paid": "has_paid IS NULL",
    "ordered_never_paid": "has_ordered AND has_paid IS NULL",
}


def clean_text_columns(
    spark: SparkSession,
    source_base: str,
    trim: Sequence[str] = ("customer_name", "email", "segment", "phone"),
    lower: Sequence[str] = ("email",),
    upper: Sequence[str] = ("segment",),
    defaults: Mapping[str, str] = CONTACT_DEFAULTS,
) -> DataFrame:
    """Standardise customer names, email addresses and segments."""
    customers = read_source(spark, source_base, "customer_master")
    cleaned = clean_text(customers, trim, lower, upper, defaults)
    return cleaned.select("customer_id", "customer_name", "email", "segment")


def join_semi_anti(spark: SparkSession, source_base: str) -> DataFrame:
    """List the customers who ordered, who never paid, and who ordered but never paid.

    Orders and payments are first aggregated to one row of flags per customer. One join then covers
    all three existence checks, whereas separate semi or anti joins would rescan the fact tables.
    """
    orders = read_source(spark, source_base, "order_feed")
    payments = read_source(spark, source_base, "payments").where(F.col("amount") > 0)
    flag_dfs = [
        orders.select("customer_id", F.lit(True).alias("has_ordered")),
        payments.select("customer_id", F.lit(True).alias("has_paid")),
    ]
    activity = (
        union_by_name(flag_dfs, allow_missing=True)
        .groupBy("customer_id")
        .agg(
            F.max("has_ordered").alias("has_ordered"),
            F.max("has_paid").alias("has_paid"),
        )
    )
    customers = read_source(spark, source_base, "customer_master")
    flagged = customers.join(activity, "customer_id", "left")
    tagged = tag_routes(flagged, ACTIVITY_LISTS, "list_name")
    return tagged.select("list_name", "customer_id", "customer_name")
