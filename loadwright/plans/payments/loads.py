"""Load jobs for the payment fact table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.ordering import Order, parse_sort_keys
from loadwright.operators import (
    MergeRule,
    aggregate,
    export_sorted,
    lookup_point,
    lookup_range,
)
from loadwright.operators.routing import Rules
from loadwright.plans.payments.records import (
    CUSTOMER_RANGE_WIDTH,
    DEFAULT_RATE,
    read_current_rates,
    deduplicate_payments,
    payment_day,
)
from loadwright.quality import Expectations
from loadwright.scratch import scratch_path
from loadwright.sources import read_source
from loadwright.warehouse import (
    AuditLog,
    BatchLoader,
    KeyRanges,
    SurrogateKey,
    Table,
    Warehouse,
    merge_into,
    store_routes,
)
from loadwright.warehouse.audit import FAILED, OK

FACT_SCHEMA = "fact_sk bigint, fact_id bigint, dept_id bigint, metric decimal(14,2), dept_name string"
RATED_SCHEMA = (
    "tx_sk bigint, tx_id bigint, tx_ts timestamp_ntz, currency string, amount decimal(14,2), "
    "rate double"
)
TOTALS_SCHEMA = (
    "customer_id bigint, currency string, n_tx bigint, total_amount decimal(24,2), "
    "first_batch int, last_batch int, recent array<int>"
)
# The second rule for large payments overrides the first.
ATTENTION_ROUTES = (
    ("large", "amount >= 500"),
    ("refund", "amount < 0"),
    ("unassigned", "customer_id IS NULL OR dept_id IS NULL"),
    ("noted", "memo <> ''"),
    ("large", "amount >= 1000"),
)
EXPORT_ORDER = (
    ("currency", "asc_nulls_first"),
    ("amount", "desc_nulls_last"),
    ("tx_id", "asc"),
)


def fact_enriched_load(
    spark: SparkSession, source_base: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge payments into the fact table with department names and surrogate keys."""
    warehouse = warehouse or Warehouse.scratch(spark)
    payments = read_source(spark, source_base, "payments")
    facts = payments.selectExpr("tx_id AS fact_id", "dept_id", "amount AS metric")
    departments = read_source(spark, source_base, "departments")
    enriched = lookup_point(facts, departments, ["dept_id"], ["dept_name"])
    target = warehouse.table(
        "fact_enriched", FACT_SCHEMA, gather=False, key_ranges=KeyRanges("fact_id")
    )
    return _merge_and_validate(target, enriched, facts, "fact_id", "fact_sk")


def payment_rate_load(
    spark: SparkSession, source_base: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge payments into the target with their current exchange rate, defaulting to 1.0."""
    warehouse = warehouse or Warehouse.scratch(spark)
    payments = read_source(spark, source_base, "payments")
    enriched = lookup_point(
        payments.select("tx_id", "tx_ts", "currency", "amount"),
        read_current_rates(spark, source_base),
        {"currency": "ccy"},
        defaults={"rate": DEFAULT_RATE},
    )
    target = warehouse.table(
        "payments_rated", RATED_SCHEMA, gather=False, key_ranges=KeyRanges("tx_id")
    )
    return _merge_and_validate(target, enriched, payments, "tx_id", "tx_sk")


def payment_rate_history_load(
    spark: SparkSession, source_base: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Join payments to all rate versions effective on their date and append by column position."""
    warehouse = warehouse or Warehouse.scratch(spark)
    payments = read_source(spark, source_base, "payments")
    enriched = lookup_range(
        payments.select("tx_id", payment_day(), "currency", "amount"),
        read_source(spark, source_base, "rates_hist"),
        "tx_date",
        ("eff_start", "eff_end"),
        on={"currency": "ccy"},
        values=["rate_id", "rate"],
    )
    target = warehouse.table("payments_dated_rates", enriched.schema)
    target.append_by_position(enriched)
    return target.read()


def write_partitioned(
    spark: SparkSession, source_base: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the payments partitioned by department, and total what each partition holds."""
    warehouse = warehouse or Warehouse.scratch(spark)
    payments = read_source(spark, source_base, "payments")
    target = warehouse.store(
        "payments_by_department", payments, partition_by=["dept_id"]
    )
    Expectations(partition_by=["dept_id"]).require(spark, target.name)
    return aggregate(
        target.read(),
        ["dept_id"],
        {
            "n_rows": "count(*)",
            "total_amount": "sum(amount)",
            "first_ts": "min(tx_ts)",
            "last_ts": "max(tx_ts)",
        },
    )


def upsert_running_totals(
    spark: SparkSession,
    source_base: str,
    warehouse: Warehouse | None = None,
    key_range_width: int = CUSTOMER_RANGE_WIDTH,
) -> DataFrame:
    """Idempotently add each new batch to the running totals per customer and currency.

    Batches may arrive out of order. Each row tracks its applied batches that were not yet in the
    audit log when the run began, so a retry after a crash is detected even if other batches were
    loaded in between.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    ranges = KeyRanges("customer_id", key_range_width)
    target = warehouse.table("customer_totals", TOTALS_SCHEMA, key_ranges=ranges)
    loader = BatchLoader(AuditLog(warehouse), "customer_totals", target)
    completed_batches = F.expr(
        f"array({', '.join(map(str, loader.finished_numbers()))})"
    )
    keys = ["customer_id", "currency"]
    rule = MergeRule(
        keys,
        update={
            "n_tx": "t.n_tx + s.n_tx",
            "total_amount": "t.total_amount + s.total_amount",
            "first_batch": "least(t.first_batch, s.batch_no)",
            "last_batch": "greatest(t.last_batch, s.batch_no)",
            "recent": F.array_append(
                F.array_except("t.recent", completed_batches), F.col("s.batch_no")
            ),
        },
        insert={
            "n_tx": "s.n_tx",
            "total_amount": "s.total_amount",
            "first_batch": "s.batch_no",
            "last_batch": "s.batch_no",
            "recent": "array(s.batch_no)",
        },
        update_when="NOT array_contains(t.recent, s.batch_no)",
    )

    def compute_batch_totals(payments: DataFrame) -> DataFrame:
        deduplicated = deduplicate_payments(
            payments.dropna(subset=keys), "batch_no", *keys, "amount"
        )
        aggregates = {"n_tx": "count(*)", "total_amount": "coalesce(sum(amount), 0)"}
        return aggregate(deduplicated, ["batch_no", *keys], aggregates)

    merge_batch = partial(
        merge_into, target, rule=rule, unique_source=True, unique_target=True
    )
    payments = read_source(spark, source_base, "payments")
    loader.load_all(
        payments, "batch_no", merge_batch, compute_batch_totals, any_order=True
    )
    return target.read().drop("recent")


def route_overlapping_groups(
    spark: SparkSession,
    source_base: str,
    warehouse: Warehouse | None = None,
    rules: Rules = ATTENTION_ROUTES,
) -> DataFrame:
    """Write each payment to every route whose rule it matches, with one partition per route."""
    warehouse = warehouse or Warehouse.scratch(spark)
    payments = read_source(spark, source_base, "payments")
    columns = ["tx_id", "customer_id", "amount"]
    routes = store_routes(
        payments, rules, warehouse, "payment_lists", columns, mode="overwrite"
    )
    return routes.combined


def sorted_export(
    spark: SparkSession,
    source_base: str,
    path: str | None = None,
    order_by: Order = EXPORT_ORDER,
    export_columns: Sequence[str] = ("tx_id", "currency", "amount"),
) -> DataFrame:
    """Export payments to globally sorted files and return each row's position in the output.

    The files contain ``export_columns`` and the sort columns.
    """
    sort_keys = parse_sort_keys(order_by)
    columns = list(dict.fromkeys([*export_columns, *(key.name for key in sort_keys)]))
    payments = read_source(spark, source_base, "payments").select(columns)
    return export_sorted(payments, sort_keys, path or scratch_path(spark, "export"))


def audit_payment_batches(payments: DataFrame, audit: AuditLog) -> None:
    """Record each payment batch as a run in the audit log, with its counts and failed checks."""
    row_count = F.count("*")
    distinct_id_count = F.count_distinct("tx_id")
    failures = {
        "null_values_in_customer_id": F.count("customer_id") < row_count,
        "null_values_in_amount": F.count("amount") < row_count,
        "duplicate_keys_in_tx_id": distinct_id_count < row_count,
    }
    batches = payments.groupBy("batch_no").agg(
        F.struct(row_count.alias("rows"), distinct_id_count.alias("ids")).alias(
            "metrics"
        ),
        F.array([F.when(failed, code) for code, failed in failures.items()]).alias(
            "codes"
        ),
    )
    issues = F.array_compact("codes")
    audit.record_runs(
        batches.select(
            F.concat(F.lit("batch-"), F.col("batch_no").cast("string")).alias("run_id"),
            F.when(F.size(issues) == 0, OK).otherwise(FAILED).alias("status"),
            F.to_json("metrics").alias("metrics_json"),
            F.to_json(issues).alias("issues_json"),
        )
    )


def _merge_and_validate(
    target: Table,
    source: DataFrame,
    raw: DataFrame,
    natural_key: str,
    surrogate_key: str,
) -> DataFrame:
    """Upsert ``source`` into ``target`` and validate the natural and surrogate keys.

    Surrogate key assignment sorts new rows by key, so the target need not repartition by range.
    """
    key = SurrogateKey(surrogate_key, [natural_key])
    rule = MergeRule([natural_key])
    merge_into(
        target, source, rule, key, unique_source=True, drop_copies=True, sample_from=raw
    )
    checks = Expectations(not_null=[natural_key], surrogate_key=surrogate_key)
    checks.require(target.spark, target.name)
    return target.read()
