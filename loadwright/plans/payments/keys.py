"""Surrogate keys, sequence numbers and rankings for payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators import add_sequence, add_sparse_key, rank_rows
from loadwright.plans.payments.records import deduplicate_payments
from loadwright.quality import Expectations
from loadwright.sources import read_source
from loadwright.warehouse import (
    AuditLog,
    BatchLoader,
    KeyCounter,
    Warehouse,
    partition_label,
)

KEYED_SCHEMA = (
    "tx_sk bigint, tx_id bigint, batch_no int, block_start bigint, block_end bigint"
)


def rank_global(spark: SparkSession, source_base: str) -> DataFrame:
    """Compute the global rank and dense rank of each payment by amount."""
    payments = read_source(spark, source_base, "payments").select("tx_id", "amount")
    ranks = {"amount_rank": "rank", "amount_dense_rank": "dense_rank"}
    return rank_rows(payments, ranks, ["amount"], unique_by=payments.columns)


def sequence_per_group(spark: SparkSession, source_base: str) -> DataFrame:
    """Number each customer's payments in timestamp order, tolerating skew across customers."""
    payments = read_source(spark, source_base, "payments").select(
        "tx_id", "customer_id", "tx_ts"
    )
    return add_sequence(
        payments,
        "seq_no",
        order_by=["tx_ts", "tx_id"],
        partition_by=["customer_id"],
        unique_by=payments.columns,
    )


def sequence_sparse(
    spark: SparkSession, source_base: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write all raw payments, including duplicates, with unique keys assigned without a shuffle."""
    warehouse = warehouse or Warehouse.scratch(spark)
    keyed = add_sparse_key(read_source(spark, source_base, "payments"), "row_sk")
    target = warehouse.store(
        "payment_rows", keyed.select("row_sk", "tx_id", "batch_no", "amount")
    )
    Expectations(surrogate_key="row_sk").require(spark, target.name)
    return target.read()


def sequence_across_loads(
    spark: SparkSession, source_base: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Assign each new payment batch a block of surrogate keys from a persistent counter."""
    warehouse = warehouse or Warehouse.scratch(spark)
    target = warehouse.table("payment_keys", KEYED_SCHEMA, ["batch_no"], gather=False)
    counter = KeyCounter(warehouse, "payment_keys_counter")

    def append_batch(batch: DataFrame) -> dict[str, int]:
        row_count, batch_no = batch.agg(F.count("*"), F.max("batch_no")).first()
        block = counter.reserve(row_count)
        keyed = add_sequence(
            batch, "tx_sk", ["tx_id"], start=block.start, row_count=len(block)
        )
        block_bounds = {"block_start": F.lit(block[0]), "block_end": F.lit(block[-1])}
        # Each batch overwrites its own partition, so retrying after a crash adds no duplicates.
        target.replace_partitions(
            keyed.withColumns(block_bounds), [partition_label(batch_no)]
        )
        return {"inserted": len(block)}

    BatchLoader(AuditLog(warehouse), "payment_keys", target).load_all(
        read_source(spark, source_base, "payments"),
        "batch_no",
        append_batch,
        prepare=lambda payments: deduplicate_payments(payments, "batch_no"),
        any_order=True,
    )
    Expectations(surrogate_key="tx_sk").require(spark, target.name)
    return target.read()
