"""Tests for partial merges: partition pruning, file rewrites and failure recovery."""

from __future__ import annotations

import datetime
from contextlib import contextmanager
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loadwright.folders import HadoopFolder
from loadwright.operators import MergeRule
from loadwright.plans import orders, payments, staff
from loadwright.warehouse import (
    AuditLog,
    KeyRanges,
    LateBatchError,
    merge_into,
    try_merge,
)
from loadwright.warehouse.existing_tables import ExistingTable
from loadwright.warehouse.own_tables import ManagedTable
from tests.support import (
    assert_same_rows,
    get_input_files,
    physical_plan,
    setting,
    unreadable,
    write_sources,
)

SCHEMA = "id bigint, part bigint, n int"
TARGET_ROWS = [(0, None, 0), *((i, i % 10, 0) for i in range(1, 3000))]
# The first row leaves its partition empty, the second moves to a new one, the third is an insert.
SOURCE_ROWS = [(0, 5, 1), (1, 77, 1), (9000, 2, 1)]
MERGED_ROWS = SOURCE_ROWS + TARGET_ROWS[2:]


@contextmanager
def failing(owner, method, at_call, for_good=False):
    """A made-up outage of one call of a method, or of that call and all later ones."""
    call_counter = count()
    original_method = getattr(owner, method)

    def call_or_fail(*args, **kwargs):
        call_index = next(call_counter)
        if call_index == at_call or (for_good and call_index > at_call):
            raise OSError("made-up outage")
        return original_method(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, call_or_fail)
        yield


@pytest.fixture
def sources_with(tmp_path_factory):
    return lambda **tables: str(
        write_sources(tmp_path_factory.mktemp("sources"), tables)
    )


def order(order_id, batch_no, month=1):
    order_date = datetime.date(2024, month, 1)
    return {
        "order_id": order_id,
        "batch_no": batch_no,
        "customer_id": 1,
        "order_date": order_date,
    }


def payment(batch_no, customer_id=1):
    record = {"customer_id": customer_id, "currency": "X", "amount": Decimal(10)}
    return {"tx_id": batch_no + 10 * customer_id, "batch_no": batch_no, **record}


def make_change_record(emp_id, batch_no, dept_id):
    record = {
        "emp_id": emp_id,
        "dept_id": dept_id,
        "active_flg": "Y",
        "op_code": "DD_UPDATE",
    }
    return {"change_id": batch_no + 10 * emp_id, "batch_no": batch_no, **record}


@pytest.mark.parametrize("writer_dies", [False, True])
def test_merge_rolls_back_after_failure_at_any_step(
    spark, warehouse, frame, writer_dies
):
    table = warehouse.store("t", frame(SCHEMA, *TARGET_ROWS), partition_by=["part"])
    for step in count():
        with failing(HadoopFolder, "move", step, for_good=writer_dies):
            result = try_merge(
                table,
                frame(SCHEMA, *SOURCE_ROWS),
                MergeRule(["id"]),
                unique_source=True,
            )
        if result.ok:
            break
        table = warehouse.table("t") if writer_dies else table
        assert_same_rows(
            spark.sql(f"SELECT id, part, n FROM {table.name}"), TARGET_ROWS
        )
    assert step >= 7
    assert_same_rows(table.read(), MERGED_ROWS)


def test_retry_completes_failed_rollback_first(warehouse, frame):
    table = warehouse.store("t", frame(SCHEMA, *TARGET_ROWS), partition_by=["part"])
    with failing(HadoopFolder, "move", 4, for_good=True):
        assert not try_merge(table, frame(SCHEMA, *SOURCE_ROWS), MergeRule(["id"])).ok
    assert try_merge(table, frame(SCHEMA, *SOURCE_ROWS), MergeRule(["id"])).ok
    assert_same_rows(table.read(), MERGED_ROWS)


@pytest.mark.parametrize(
    "step, deserted",
    [("_overwrite", None), ("_overwrite", 42), ("_empty_partition", 42)],
)
def test_failed_merge_into_externally_created_table_rolls_back(
    warehouse, frame, step, deserted
):
    original_rows = [(0, deserted, 0), *TARGET_ROWS[1:]]
    frame(SCHEMA, *original_rows).write.saveAsTable(
        warehouse.qualified("t"), partitionBy="part"
    )
    table = warehouse.table("t")
    with failing(ExistingTable, step, 0):
        assert not try_merge(table, frame(SCHEMA, *SOURCE_ROWS), MergeRule(["id"])).ok
    assert_same_rows(table.read().select("id", "part", "n"), original_rows)
    assert try_merge(table, frame(SCHEMA, *SOURCE_ROWS), MergeRule(["id"])).ok
    assert_same_rows(table.read().select("id", "part", "n"), MERGED_ROWS)


@pytest.mark.parametrize(
    "job", [orders.upsert_partition_moves, staff.payroll_incremental_merge]
)
def test_job_recovers_from_failed_cross_partition_update(
    spark, warehouse, sources_with, job
):
    feed = [order(1, 1, month=1), order(2, 1, month=2), order(1, 2, month=3)]
    changes = [
        make_change_record(1, 1, dept_id=1),
        make_change_record(2, 1, dept_id=2),
        make_change_record(1, 2, dept_id=3),
    ]
    job(
        spark,
        sources_with(order_feed=feed[:2], employee_changes=changes[:2]),
        warehouse,
    )
    table_name = (
        "orders_by_month" if job is orders.upsert_partition_moves else "emp_payroll"
    )
    original_rows = spark.table(warehouse.qualified(table_name)).collect()

    all_batches_path = sources_with(order_feed=feed, employee_changes=changes)
    for step in range(3):
        with failing(HadoopFolder, "move", step), pytest.raises(
            OSError, match="made-up"
        ):
            job(spark, all_batches_path, warehouse)
        assert_same_rows(spark.table(warehouse.qualified(table_name)), original_rows)
    assert_same_rows(
        job(spark, all_batches_path, warehouse), job(spark, all_batches_path).collect()
    )


@pytest.mark.parametrize(
    "rule", [MergeRule(["id"]), MergeRule(condition="s.id = t.ID")]
)
@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_unaffected_key_ranges_are_not_read_or_rewritten(
    warehouse, frame, rule, partition_by
):
    table = warehouse.table(
        "t", SCHEMA, partition_by, key_ranges=KeyRanges("id", width=1000)
    )
    table.append(frame(SCHEMA, *TARGET_ROWS))
    with unreadable(
        f for f in get_input_files(table.read()) if f.parent.name != "key_range=0"
    ):
        counts = merge_into(table, frame("id int, part int, n int", *SOURCE_ROWS), rule)
    assert counts == {"inserted": 1, "updated": 2, "deleted": 0}
    assert_same_rows(table.read(), MERGED_ROWS)


@pytest.mark.parametrize(
    "job, settings",
    [
        (orders.orders_enriched_load, {}),
        (orders.tracked_orders_load, {"key_range_width": 1000}),
        (orders.upsert_partition_moves, {}),
        (payments.upsert_running_totals, {}),
        (staff.payroll_incremental_merge, {}),
    ],
)
def test_job_batch_prunes_unaffected_key_ranges(
    spark, warehouse, sources_with, monkeypatch, job, settings
):
    other_range_id = 2**33
    tables = {
        "order_feed": [
            order(other_range_id, 1),
            order(1, 1),
            order(1, 2, month=2),
            order(2, 2),
        ],
        "payments": [payment(1, other_range_id), payment(1), payment(2), payment(2, 2)],
        "employee_changes": [
            make_change_record(other_range_id, 1, 1),
            make_change_record(1, 1, 1),
            make_change_record(1, 2, 2),
            make_change_record(2, 2, 1),
        ],
    }
    base_path = sources_with(customer_master=[{"customer_id": 1}], **tables)
    expected = job(spark, base_path, **settings).collect()
    checked_tables = []

    def merge_with_pruning_check(table, *args, **kwargs):
        unaffected_files = [
            f for f in get_input_files(table.read()) if f.parent.name != "key_range=0"
        ]
        if not unaffected_files:
            return merge_into(table, *args, **kwargs)
        checked_tables.append(table.name)
        with unreadable(unaffected_files):
            return merge_into(table, *args, **kwargs)

    monkeypatch.setattr(f"{job.__module__}.merge_into", merge_with_pruning_check)
    assert_same_rows(job(spark, base_path, warehouse, **settings), expected)
    assert len(checked_tables) == 1 and len(expected) == 3


def test_superseded_files_from_previous_runs_are_listed_but_not_deleted(
    warehouse, frame
):
    warehouse.store("t", frame(SCHEMA, *TARGET_ROWS), partition_by=["part"])
    reopened_table = warehouse.table("t")
    for _ in range(3):
        merge_into(reopened_table, frame(SCHEMA, (1, 1, 5)), MergeRule(["id"]))
    empty_snapshot_path, backup_path = reopened_table.superseded_folders()
    assert empty_snapshot_path.endswith("v00000000")
    assert len(list(Path(backup_path.removeprefix("file:")).rglob("*.parquet"))) == 1


def test_full_load_resets_incremental_batch_progress(spark, warehouse, sources_with):
    base_path = sources_with(
        employees=[{"emp_id": 1, "dept_id": 1, "active_flg": "Y"}],
        employee_changes=[
            make_change_record(1, 1, dept_id=2),
            make_change_record(2, 1, dept_id=2),
        ],
    )
    for job, expected in [
        (staff.payroll_incremental_merge, [(1, 2), (2, 2)]),
        (staff.payroll_load, [(1, 1)]),
        (staff.payroll_incremental_merge, [(1, 2), (2, 2)]),
    ]:
        assert_same_rows(
            job(spark, base_path, warehouse).select("emp_id", "dept_id"), expected
        )


@pytest.mark.parametrize("crash_before_audit", [False, True])
def test_running_totals_apply_late_batch_once(
    spark, warehouse, sources_with, crash_before_audit
):
    def load_batches(*batch_numbers):
        base_path = sources_with(payments=list(map(payment, batch_numbers)))
        return payments.upsert_running_totals(spark, base_path, warehouse)

    if crash_before_audit:
        with failing(AuditLog, "record", 1), pytest.raises(OSError):
            load_batches(2, 4)
    else:
        load_batches(2, 4)
    assert_same_rows(load_batches(1, 2, 3, 4), [(1, "X", 4, Decimal("40.00"), 1, 4)])


def test_running_totals_shuffle_once_per_batch(
    spark, sources_with, monkeypatch, no_broadcast
):
    null_overrides = [{"customer_id": None}, {"currency": None}, {"amount": None}]
    rows = [
        payment(1),
        payment(1, 2),
        payment(2),
        payment(2),
        payment(3),
        payment(3, 6),
    ]
    rows += [payment(2, i) | override for i, override in enumerate(null_overrides, 3)]
    plans = []
    original_write = ManagedTable._replace_some

    def capture_plan_and_write(table, df, partition_labels, metrics):
        if partition_labels:
            plans.append(physical_plan(df))
        return original_write(table, df, partition_labels, metrics)

    monkeypatch.setattr(ManagedTable, "_replace_some", capture_plan_and_write)
    assert_same_rows(
        payments.upsert_running_totals(spark, sources_with(payments=rows)),
        [
            (1, "X", 3, Decimal("30.00"), 1, 3),
            (2, "X", 1, Decimal("10.00"), 1, 1),
            (5, "X", 1, Decimal("0.00"), 2, 2),
            (6, "X", 1, Decimal("10.00"), 3, 3),
        ],
    )
    assert [plan.count("Exchange") for plan in plans] == [1, 1]


def test_single_shuffle_merge_limits_output_file_count(spark, warehouse, no_broadcast):
    table = warehouse.table(
        "t", "id bigint, n int", key_ranges=KeyRanges("id", 10, folders=6)
    )
    table.append(spark.range(0, 3000, 2).selectExpr("id", "0 AS n"))
    source_df = spark.range(0, 3000, 3).selectExpr("id", "1 AS n")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        merge_into(
            table, source_df, MergeRule(["id"]), unique_source=True, unique_target=True
        )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        shuffle_partitions
        <= len(get_input_files(table.read()))
        < shuffle_partitions + 6
    )
    expected = [(i, int(i % 3 == 0)) for i in range(3000) if i % 2 == 0 or i % 3 == 0]
    assert_same_rows(table.read(), expected)


def test_ordered_load_rejects_late_batch(spark, warehouse, sources_with):
    orders.tracked_orders_load(spark, sources_with(order_feed=[order(1, 3)]), warehouse)
    late_source_path = sources_with(order_feed=[order(1, 2), order(1, 3), order(1, 4)])
    with pytest.raises(LateBatchError, match="after batch 3"):
        orders.tracked_orders_load(spark, late_source_path, warehouse)
    assert_same_rows(
        warehouse.table("orders_tracked").read().select("last_batch"), [(3,)]
    )
    failed_runs_df = AuditLog(warehouse).table.read().where(F.col("status") == "failed")
    assert_same_rows(failed_runs_df.select("run_id"), [("orders_tracked/2",)])
