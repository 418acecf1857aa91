"""Incremental merges of the order feed, in which later batches correct earlier ones.

Targets are partitioned into ranges of ``key_range_width`` order ids. Each batch reads and rewrites
only the ranges that contain its orders.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators import MergeRule, join_tables
from loadwright.quality import Expectations
from loadwright.sources import read_source
from loadwright.warehouse import (
    AuditLog,
    BatchLoader,
    KeyCounter,
    KeyRanges,
    SurrogateKey,
    Table,
    Warehouse,
    merge_into,
)
from loadwright.warehouse.key_ranges import DEFAULT_RANGE_WIDTH
from loadwright.warehouse.keys import get_max_key

ENRICHED_SCHEMA = (
    "order_sk bigint, order_id bigint, customer_id bigint, order_date date, "
    "amount decimal(14,2), customer_name string"
)
MONTHLY_SCHEMA = (
    "order_id bigint, order_month string, order_date date, amount decimal(14,2), status string, "
    "n_moves bigint"
)
TRACKED_SCHEMA = (
    "order_sk bigint, order_id bigint, first_batch int, last_batch int, times_merged bigint, "
    "customer_id bigint, amount decimal(14,2), status string"
)
TRACKED_COUNTER = "orders_tracked_counter"


def orders_enriched_load(
    spark: SparkSession,
    source_base: str,
    warehouse: Warehouse | None = None,
    key_range_width: int = DEFAULT_RANGE_WIDTH,
) -> DataFrame:
    """Enrich each order batch with customer names and upsert it with stable surrogate keys."""
    warehouse = warehouse or Warehouse.scratch(spark)
    customers = read_source(spark, source_base, "customer_master")
    customer_names = customers.select("customer_id", "customer_name")
    ranges = KeyRanges("order_id", key_range_width)
    target = warehouse.table("orders_enriched", ENRICHED_SCHEMA, key_ranges=ranges)
    key = SurrogateKey(
        "order_sk", ["order_id"], greatest=get_max_key(target, "order_sk")
    )

    def prepare_orders(feed: DataFrame) -> DataFrame:
        return join_tables(
            feed.drop("status").distinct(),
            customer_names,
            ["customer_id"],
            sample_from=feed,
        )

    def merge_batch(batch: DataFrame) -> dict[str, int]:
        nonlocal key
        rule = MergeRule(["order_id"])
        counts = merge_into(
            target, batch, rule, key, unique_source=True, sample_from=batch
        )
        key = replace(key, greatest=key.greatest + counts["inserted"])
        return counts

    loader = BatchLoader(AuditLog(warehouse), "orders_enriched", target)
    loader.load_all(
        read_source(spark, source_base, "order_feed"),
        "batch_no",
        merge_batch,
        prepare_orders,
    )
    Expectations(not_null=["order_id"], surrogate_key="order_sk").require(
        spark, target.name
    )
    return target.read()


def upsert_partition_moves(
    spark: SparkSession,
    source_base: str,
    warehouse: Warehouse | None = None,
    key_range_width: int = DEFAULT_RANGE_WIDTH,
) -> DataFrame:
    """Keep orders partitioned by month, moving those whose date is corrected and counting moves."""
    warehouse = warehouse or Warehouse.scratch(spark)
    ranges = KeyRanges("order_id", key_range_width)
    target = warehouse.table(
        "orders_by_month", MONTHLY_SCHEMA, ["order_month"], key_ranges=ranges
    )
    assignments = {
        name: f"s.{name}" for name in ("order_month", "order_date", "amount", "status")
    }
    rule = MergeRule(
        ["order_id"],
        update=assignments
        | {"n_moves": "t.n_moves + if(t.order_month <=> s.order_month, 0, 1)"},
        insert=assignments | {"n_moves": "0"},
    )

    def prepare_orders(feed: DataFrame) -> DataFrame:
        orders = feed.drop("customer_id").distinct()
        return orders.withColumn("order_month", F.date_format("order_date", "yyyy-MM"))

    merge_batch = partial(merge_into, target, rule=rule, unique_source=True)
    loader = BatchLoader(AuditLog(warehouse), "orders_by_month", target)
    loader.load_all(
        read_source(spark, source_base, "order_feed"),
        "batch_no",
        merge_batch,
        prepare_orders,
    )
    Expectations(unique=["order_id"], partition_by=["order_month"]).require(
        spark, target.name
    )
    return target.read()


def load_tracked_orders(
    feed: DataFrame,
    warehouse: Warehouse,
    counter: KeyCounter,
    key_range_width: int = DEFAULT_RANGE_WIDTH,
) -> Table:
    """Merge the feed's pending batches into a table that tracks each order's merge count.

    All progress is persisted in the warehouse, so calling this again resumes an interrupted load.
    """
    ranges = KeyRanges("order_id", key_range_width)
    target = warehouse.table("orders_tracked", TRACKED_SCHEMA, key_ranges=ranges)
    key = SurrogateKey("order_sk", ["order_id"], counter)
    assignments = {name: f"s.{name}" for name in ("customer_id", "amount", "status")}
    assignments["last_batch"] = "s.batch_no"
    rule = MergeRule(
        ["order_id"],
        update=assignments | {"times_merged": "t.times_merged + 1"},
        insert=assignments | {"times_merged": "1", "first_batch": "s.batch_no"},
        update_when="s.batch_no > t.last_batch",
    )
    merge_batch = partial(merge_into, target, rule=rule, key=key, unique_source=True)
    loader = BatchLoader(AuditLog(warehouse), "orders_tracked", target)
    loader.load_all(
        feed.drop("order_date"), "batch_no", merge_batch, lambda df: df.distinct()
    )
    return target


def tracked_orders_load(
    spark: SparkSession,
    source_base: str,
    warehouse: Warehouse | None = None,
    key_range_width: int = DEFAULT_RANGE_WIDTH,
) -> DataFrame:
    """Merge new order batches with stable surrogate keys, resuming any interrupted run."""
    warehouse = warehouse or Warehouse.scratch(spark)
    feed = read_source(spark, source_base, "order_feed")
    counter = KeyCounter(warehouse, TRACKED_COUNTER)
    return load_tracked_orders(feed, warehouse, counter, key_range_width).read()
