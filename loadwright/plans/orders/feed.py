"""Jobs that load, conform and assign sequence numbers to the raw order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators import (
    MergeRule,
    add_sequence,
    aggregate,
    conform,
    latest_per_key,
)
from loadwright.operators.projection import Fields
from loadwright.scratch import stage
from loadwright.sources import read_source
from loadwright.warehouse import Warehouse, merge_into, open_table
from loadwright.warehouse.batches import list_batch_numbers

PARTNER_FIELDS = (
    ("status", None),
    ("ORDER_ID", "string"),
    ("amount", "decimal(16,1)"),
    ("order_date", "timestamp_ntz"),
    ("batch_no", "bigint"),
    ("discount", "decimal(5,2)"),
)
# Maps each feed column to its name in the partner table.
PARTNER_COLUMNS = {
    "order_id": "order_no",
    "customer_id": "buyer_id",
    "order_date": "ordered_on",
    "amount": "amount",
    "status": "state",
    "note": "note",
    "batch_no": "batch_no",
}


def write_overwrite_append(
    spark: SparkSession, source_base: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Exercise a reload: load a table, rebuild it batch by batch, and return per-batch totals."""
    warehouse = warehouse or Warehouse.scratch(spark)
    feed = read_source(spark, source_base, "order_feed")
    target = warehouse.table("orders_raw", feed.schema)
    target.append(feed)

    batches = [
        feed.where(F.col("batch_no") == n) for n in list_batch_numbers(feed, "batch_no")
    ]
    if batches:
        target.overwrite(batches[0])
    reopened = warehouse.table("orders_raw", feed.schema)
    for batch in batches[1:]:
        reopened.append(batch.select(feed.columns[::-1]))
    return aggregate(
        reopened.read(),
        ["batch_no"],
        {
            "n_rows": "count(*)",
            "n_orders": "count(DISTINCT order_id)",
            "n_customers": "count(DISTINCT customer_id)",
            "total_amount": "sum(amount)",
        },
    )


def conform_schema(
    spark: SparkSession, source_base: str, fields: Fields = PARTNER_FIELDS
) -> DataFrame:
    """Conform the order feed to the given fields, with lower-case column names."""
    conformed = conform(read_source(spark, source_base, "order_feed"), fields)
    return conformed.toDF(*(name.lower() for name in conformed.columns))


def sequence_from_start(
    spark: SparkSession, source_base: str, start: int = 2_147_483_600
) -> DataFrame:
    """Assign global and per-batch surrogate keys to order versions by date, from ``start``."""
    raw = read_source(spark, source_base, "order_feed").select(
        "order_id", "batch_no", "order_date"
    )
    order_cols = ["order_date", "order_id", "batch_no"]
    sequenced = add_sequence(
        raw, "order_sk", order_cols, start=start, unique_by=order_cols
    )
    # The second window scans its input several times, so stage it to avoid recomputing the first.
    staged = stage(sequenced, row_count=F.count("*"))
    return add_sequence(
        staged.frame, "batch_sk", order_cols[:2], ["batch_no"], start, **staged.metrics
    )


def reload_existing_table(
    spark: SparkSession, source_base: str, table_name: str
) -> DataFrame:
    """Reload an externally defined orders table, recording which operation inserted each order.

    The first batch overwrites the table, new orders in the second are appended by position, and the
    latest version of each order in the batches after the first is upserted. The table must have the
    :data:`PARTNER_COLUMNS`, in that order, and keeps its own types and layout.
    """
    target = open_table(spark, table_name)
    feed = read_source(spark, source_base, "order_feed")
    first, second = [*list_batch_numbers(feed, "batch_no"), None, None][:2]
    batch_no = F.col("batch_no")

    def with_note(orders: DataFrame, note: str) -> DataFrame:
        return orders.withColumn("note", F.lit(note)).select(*PARTNER_COLUMNS)

    initial_orders = with_note(feed.where(batch_no == first).distinct(), "overwritten")
    target.overwrite(initial_orders.withColumnsRenamed(PARTNER_COLUMNS))

    existing_keys = target.read().selectExpr("order_no AS order_id")
    new_orders = (
        feed.where(batch_no == second)
        .distinct()
        .join(existing_keys, "order_id", "anti")
    )
    target.append_by_position(with_note(new_orders, "appended"))

    latest = with_note(
        latest_per_key(feed.where(batch_no > first), ["order_id"], ["batch_no"]),
        "merged",
    )
    rule = MergeRule(["order_no"], preserve=["note"])
    merge_into(
        target, latest.withColumnsRenamed(PARTNER_COLUMNS), rule, unique_source=True
    )
    return spark.table(table_name)
