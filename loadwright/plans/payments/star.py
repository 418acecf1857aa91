"""Star schema load for the customer dimension and the payment fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.frames import create_literal_df
from loadwright.operators import MergeRule, aggregate, lookup_point
from loadwright.plans.payments.records import CUSTOMER_RANGE_WIDTH, deduplicate_payments
from loadwright.quality import Expectations, ValidationError, orphan_keys
from loadwright.sources import read_source
from loadwright.warehouse import (
    AuditLog,
    BatchLoader,
    KeyCounter,
    KeyRanges,
    SurrogateKey,
    Warehouse,
    merge_into,
)
from loadwright.warehouse.merging import MergeScope

DIMENSION_SCHEMA = (
    "customer_sk bigint, customer_id bigint, customer_name string, added_in_batch int"
)
FACT_SCHEMA = (
    "tx_id bigint, batch_no int, tx_ts timestamp_ntz, customer_sk bigint, currency string, "
    "amount decimal(14,2)"
)
NO_CUSTOMER = 0


def payment_star_load(
    spark: SparkSession, source_base: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load customers and payments into a star schema and return payment totals per customer.

    Each batch first inserts inferred members (dimension rows with a null name) for its unknown
    customers, so a fact is never written before the row it references. Payments without a customer
    reference the default row with key 0.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    ranges = KeyRanges("customer_id", CUSTOMER_RANGE_WIDTH)
    dimension = warehouse.table("dim_customer", DIMENSION_SCHEMA, key_ranges=ranges)
    facts = warehouse.table("fact_payment", FACT_SCHEMA, key_ranges=KeyRanges("tx_id"))
    counter = KeyCounter(warehouse, "dim_customer_counter")
    key = SurrogateKey("customer_sk", ["customer_id"], counter)

    def insert_new_customers(customers: DataFrame) -> dict[str, int]:
        rule = MergeRule(["customer_id"], update={})
        return merge_into(dimension, customers, rule, key, unique_source=True)

    def seed_dimension(customer_master: DataFrame) -> dict[str, int]:
        counts = insert_new_customers(
            customer_master.select("customer_id", "customer_name")
        )
        default_row = create_literal_df(
            spark, [(NO_CUSTOMER, None, None, None)], DIMENSION_SCHEMA
        )
        merge_into(
            dimension,
            default_row,
            MergeRule(["customer_sk"], update={}),
            unique_source=True,
        )
        return counts

    def prepare_payments(payments: DataFrame) -> DataFrame:
        return deduplicate_payments(
            payments, "batch_no", "tx_ts", "customer_id", "currency", "amount"
        )

    def load_batch(batch: DataFrame) -> dict[str, int]:
        customer_counts = insert_new_customers(
            batch.selectExpr("customer_id", "batch_no AS added_in_batch")
            .dropna()
            .distinct()
        )
        keyed = lookup_point(
            batch,
            MergeScope.of(dimension, batch, ["customer_id"]).rows,
            ["customer_id"],
            ["customer_sk"],
            defaults={"customer_sk": NO_CUSTOMER},
            unique_right=True,
        )
        counts = merge_into(facts, keyed, MergeRule(["tx_id"]), unique_source=True)
        return counts | {"customers_added": customer_counts["inserted"]}

    loader = BatchLoader(AuditLog(warehouse), "payment_star", facts)
    loader.load_one(
        "master", read_source(spark, source_base, "customer_master"), seed_dimension
    )
    loader.load_all(
        read_source(spark, source_base, "payments"),
        "batch_no",
        load_batch,
        prepare_payments,
    )

    Expectations(surrogate_key="customer_sk").require(spark, dimension.name)
    if not orphan_keys(facts.read(), dimension.read(), "customer_sk").isEmpty():
        raise ValidationError(facts.name, ["orphan_keys_in_customer_sk"])
    aggregates = {"n": "count(*)", "total_amount": "sum(amount)"}
    return (
        dimension.read()
        .join(
            aggregate(facts.read(), ["customer_sk"], aggregates), "customer_sk", "left"
        )
        .select(
            *dimension.schema.names,
            F.zeroifnull("n").alias("n_payments"),
            "total_amount",
        )
    )
