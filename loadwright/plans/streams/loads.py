"""Streaming loads. Each run processes the data that arrived since the previous run, then stops.

``inbox`` is the landing directory for Parquet files and defaults to the source table itself.
``checkpoint`` is the target's checkpoint location and defaults to a path in the warehouse.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright import streaming
from loadwright.frames import as_schema
from loadwright.operators import conform, lookup_range
from loadwright.plans.payments.records import DEFAULT_RATE, payment_day
from loadwright.plans.staff.records import STAFF_LOG, read_distinct_staff
from loadwright.sources import read_source
from loadwright.sources.schemas import SOURCE_SCHEMAS
from loadwright.streaming.consumers import DELETED_COLUMN, REGISTER_SCHEMA
from loadwright.streaming.deliveries import DELIVERY_ID_COLUMN, SideOutput
from loadwright.warehouse import KeyRanges, Warehouse

STAFF_SCHEMA = (
    "emp_id bigint, emp_name string, dept_id bigint, gross_sal double, active_flg string, "
    f"change_id bigint, changed_at timestamp_ntz, {DELETED_COLUMN} boolean"
)
CONVERTED_SCHEMA = (
    "tx_id bigint, currency string, amount decimal(14,2), rate_id bigint, rate double, "
    "home_amount double, batch_no int"
)
LEDGER_SCHEMA = (
    "tx_id bigint, tx_month date, tx_date date, currency string, amount decimal(14,2), "
    f"batch_no int, {DELIVERY_ID_COLUMN} bigint"
)
DAILY_SCHEMA = (
    "tx_date date, currency string, n_tx bigint, total_amount decimal(24,2), group_key string, "
    f"{DELIVERY_ID_COLUMN} bigint, tx_month date"
)
# Employee IDs are allocated in sparse blocks, so the key ranges are wide.
STAFF_RANGE_WIDTH = 1 << 30
MAPPING_FOLDERS = KeyRanges("mapping_name", width=None, folders=32)
STREAMED_PAYMENT_COLUMNS = ["tx_id", "batch_no", "tx_ts", "currency", "amount"]
# Redelivered payments are exact duplicates, so deduplication only scans their batch's partition.
PAYMENT_KEY_COLUMNS = ["batch_no", "tx_id"]
REQUIRED_ORDER_COLUMNS = ("customer_id", "order_date", "amount")


def stream_employee_upsert(
    spark: SparkSession,
    source_base: str,
    warehouse: Warehouse | None = None,
    inbox: str | None = None,
    checkpoint: str | None = None,
    key_range_width: int = STAFF_RANGE_WIDTH,
) -> DataFrame:
    """Apply the change stream to the staff table, handling late and out-of-order events."""
    warehouse = warehouse or Warehouse.scratch(spark)
    changes = _read_source_stream(spark, source_base, "employee_changes", inbox)
    ranges = KeyRanges("emp_id", key_range_width)
    target = warehouse.table("staff_live", STAFF_SCHEMA, key_ranges=ranges)
    if target.is_empty():
        staff = read_distinct_staff(
            spark, source_base, "emp_name", "dept_id", "gross_sal", "active_flg"
        )
        target.append(
            conform(staff.withColumn(DELETED_COLUMN, F.lit(False)), STAFF_SCHEMA)
        )
    invalid_output = SideOutput(warehouse, "staff_live_invalid", changes.schema)
    writer = streaming.keep_latest(changes, STAFF_LOG, target, invalid_output)
    streaming.catch_up(writer, checkpoint or _checkpoint_path(warehouse, "staff_live"))
    return target.read().where(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)


def convert_payments(payments: DataFrame, rate_versions: DataFrame) -> DataFrame:
    """Convert to home currency using the latest rate version effective on each payment's date."""
    with_rate = lookup_range(
        payments.withColumn("tx_date", payment_day()),
        rate_versions,
        "tx_date",
        ("eff_start", "eff_end"),
        on={"currency": "ccy"},
        values=["rate_id", "rate"],
        prefer=["rate_id"],
    )
    rate = F.coalesce("rate", F.lit(DEFAULT_RATE))
    return with_rate.withColumns({"rate": rate, "home_amount": F.col("amount") * rate})


def stream_payment_rates(
    spark: SparkSession,
    source_base: str,
    warehouse: Warehouse | None = None,
    inbox: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Convert incoming payments to home currency and write each exactly once."""
    warehouse = warehouse or Warehouse.scratch(spark)
    payments = _read_source_stream(
        spark, source_base, "payments", inbox, STREAMED_PAYMENT_COLUMNS
    )
    convert = partial(
        convert_payments, rate_versions=read_source(spark, source_base, "rates_hist")
    )
    target = warehouse.table(
        "payments_converted", CONVERTED_SCHEMA, ["batch_no"], gather=False
    )
    writer = streaming.append_once(payments, PAYMENT_KEY_COLUMNS, target, convert)
    streaming.catch_up(
        writer, checkpoint or _checkpoint_path(warehouse, "payments_converted")
    )
    return target.read().drop("batch_no")


def stream_daily_totals(
    spark: SparkSession,
    source_base: str,
    warehouse: Warehouse | None = None,
    inbox: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Maintain daily totals per currency, updating past days when late payments arrive."""
    warehouse = warehouse or Warehouse.scratch(spark)
    payments = _read_source_stream(
        spark, source_base, "payments", inbox, STREAMED_PAYMENT_COLUMNS
    )
    with_dates = payments.select("*", payment_day()).withColumn(
        "tx_month", F.trunc("tx_date", "month")
    )
    totals = warehouse.table("daily_totals", DAILY_SCHEMA, ["tx_month"])
    writer = streaming.count_once(
        with_dates,
        keys=PAYMENT_KEY_COLUMNS,
        group_by=["tx_month", "tx_date", "currency"],
        sums={"n_tx": F.count("*"), "total_amount": F.sum("amount")},
        ledger=warehouse.table(
            "payments_counted",
            LEDGER_SCHEMA,
            ["batch_no", DELIVERY_ID_COLUMN],
            gather=False,
        ),
        totals=totals,
        usable=F.col("tx_ts").isNotNull(),
        unusable=SideOutput(warehouse, "payments_undated", with_dates.schema),
    )
    streaming.catch_up(
        writer, checkpoint or _checkpoint_path(warehouse, "daily_totals")
    )
    return totals.read().drop("group_key", DELIVERY_ID_COLUMN, "tx_month")


def route_orders(orders: DataFrame) -> DataFrame:
    """Assign each order one route: quarantine if a required column is null, else by amount."""
    reason = F.coalesce(
        *(
            F.when(F.col(name).isNull(), f"null_values_in_{name}")
            for name in REQUIRED_ORDER_COLUMNS
        )
    )
    route = (
        F.when(reason.isNotNull(), "QUARANTINE")
        .when(F.col("amount") < 3000, "LOW")
        .when(F.col("amount") <= 7000, "MID")
        .otherwise("HIGH")
    )
    return orders.withColumns({"reason": reason, "route": route})


def stream_order_routing(
    spark: SparkSession,
    source_base: str,
    warehouse: Warehouse | None = None,
    inbox: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Route incoming orders to amount-bucket or quarantine directories and return the output."""
    warehouse = warehouse or Warehouse.scratch(spark)
    routed = route_orders(_read_source_stream(spark, source_base, "order_feed", inbox))
    output_dir = warehouse.folder / "order_routes"
    output_dir.create()
    writer = streaming.route_to_folders(routed, "route", output_dir.path)
    streaming.catch_up(
        writer, checkpoint or _checkpoint_path(warehouse, "order_routes")
    )
    output_df = spark.read.schema(routed.schema).parquet(output_dir.path)
    return output_df.select("route", "order_id", "batch_no", "amount", "reason")


def stream_mapping_catalog(
    spark: SparkSession,
    source_base: str,
    warehouse: Warehouse | None = None,
    inbox: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Maintain a registry of the latest export for each mapping as documents arrive."""
    warehouse = warehouse or Warehouse.scratch(spark)
    exports = _read_source_stream(spark, source_base, "mapping_exports", inbox).drop(
        "folder"
    )
    registry = warehouse.table(
        "mapping_register", REGISTER_SCHEMA, key_ranges=MAPPING_FOLDERS
    )
    malformed_output = SideOutput(
        warehouse, "mapping_register_malformed", exports.schema
    )
    writer = streaming.register_exports(exports, registry, malformed_output)
    streaming.catch_up(
        writer, checkpoint or _checkpoint_path(warehouse, "mapping_register")
    )
    return registry.read().drop(DELIVERY_ID_COLUMN)


def _read_source_stream(
    spark: SparkSession,
    source_base: str,
    name: str,
    inbox: str | None,
    col_names: Sequence[str] = (),
) -> DataFrame:
    """A source as a stream with its declared schema, or with the ``kept`` columns of that."""
    source_schema = as_schema(SOURCE_SCHEMAS[name])
    schema = StructType(
        [source_schema[column] for column in col_names or source_schema.names]
    )
    # A glob pattern lets the path match either a single file or a directory.
    source_glob = f"{source_base.rstrip('/')}/{{{name}}}.parquet"
    return streaming.read_deliveries(spark, inbox or source_glob, schema)


def _checkpoint_path(warehouse: Warehouse, target_name: str) -> str:
    return f"{warehouse.folder.path}/stream-progress/{target_name}"
