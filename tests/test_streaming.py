"""Tests for stream consumers when batches are late, out of order, or replayed after a crash."""

from __future__ import annotations

import datetime
import re
import shutil

import pytest
from pyspark.sql import functions as F

from loadwright import streaming
from loadwright.operators.changes import ChangeLog
from loadwright.plans import streams
from loadwright.sources import read_source
from loadwright.streaming.consumers import REGISTER_SCHEMA
from loadwright.streaming.deliveries import SideOutput, catch_up
from loadwright.warehouse import Warehouse
from tests.support import assert_same_rows, get_input_files, unreadable


@pytest.fixture
def deliver_twice(spark, frame, tmp_path):
    """Process each batch, then replay it from the prior checkpoint to simulate crash recovery."""

    def run_with_replay(consumer, schema, *batches):
        input_dir = str(tmp_path / "inbox")
        checkpoint_dir = tmp_path / "checkpoint"
        checkpoint_dir.mkdir()
        for batch_index, rows in enumerate(batches):
            frame(schema, *rows).write.parquet(f"{input_dir}/{batch_index}")
            checkpoint_copy = shutil.copytree(
                checkpoint_dir, tmp_path / f"before_{batch_index}"
            )
            for checkpoint in (checkpoint_copy, checkpoint_dir):
                catch_up(
                    consumer(streaming.read_deliveries(spark, input_dir, schema)),
                    str(checkpoint),
                )

    return run_with_replay


def test_late_change_does_not_overwrite_newer_record(warehouse, deliver_twice):
    schema = "id int, op string, pos int, at int"
    change_log = ChangeLog(["id"], "op", "pos", "at")
    target = warehouse.table("t", "id int, pos int, at int, is_deleted boolean")
    invalid_output = SideOutput(warehouse, "invalid", schema)
    deliver_twice(
        lambda stream: streaming.keep_latest(
            stream, change_log, target, invalid_output
        ),
        schema,
        [(1, "DD_DELETE", 1, 9), (2, "DD_UPDATE", 2, 9), (None, "DD_INSERT", 3, 9)],
        [(1, "DD_INSERT", 4, 1), (2, "DD_DELETE", 5, 1), (2, None, 6, 99)],
    )
    assert_same_rows(target.read(), [(1, 1, 9, True), (2, 2, 9, False)])
    assert_same_rows(invalid_output.table.read().select("pos"), [(3,), (6,)])


def test_rows_are_appended_exactly_once(warehouse, deliver_twice):
    schema = "id int, part int"
    target = warehouse.table("t", schema, ["part"])
    deliver_twice(
        lambda stream: streaming.append_once(stream, ["part", "id"], target),
        schema,
        [(1, 1), (1, 1), (2, 2)],
        [(2, 2), (3, 3)],
    )
    assert_same_rows(target.read(), [(1, 1), (2, 2), (3, 3)])


def test_rows_are_aggregated_exactly_once_including_null_group(
    warehouse, deliver_twice
):
    schema = "id int, kind string, amount bigint"
    ledger = warehouse.table("ledger", f"{schema}, delivery_id bigint")
    totals = warehouse.table(
        "totals", "kind string, total bigint, group_key string, delivery_id bigint"
    )
    invalid_output = SideOutput(warehouse, "unusable", schema)
    deliver_twice(
        lambda stream: streaming.count_once(
            stream,
            keys=["id"],
            group_by=["kind"],
            sums={"total": F.sum("amount")},
            ledger=ledger,
            totals=totals,
            usable=F.col("id") > 0,
            unusable=invalid_output,
        ),
        schema,
        [(1, None, 5), (2, "", None), (3, "a", None), (None, "a", 1)],
        [(1, None, 5), (4, None, 2), (5, "a", 4)],
    )
    assert_same_rows(
        totals.read().select("kind", "total"), [(None, 7), ("", None), ("a", 4)]
    )
    assert invalid_output.table.read().count() == 1


def test_routing_is_idempotent_on_replay(spark, deliver_twice, tmp_path):
    routes_dir = tmp_path / "routes"
    deliver_twice(
        lambda stream: streaming.route_to_folders(stream, "route", str(routes_dir)),
        "id int, route string",
        [(1, "a"), (1, "a")],
        [(2, "b")],
    )
    assert_same_rows(
        spark.read.parquet(str(routes_dir)), [(1, "a"), (1, "a"), (2, "b")]
    )
    assert sorted(path.name for path in routes_dir.glob("route=*")) == [
        "route=a",
        "route=b",
    ]


def test_older_export_is_counted_without_overwriting_latest(warehouse, deliver_twice):
    schema = "doc_id bigint, exported_at timestamp_ntz, xml_text string"
    older_ts = datetime.datetime(2024, 1, 1)
    newer_ts = datetime.datetime(2024, 6, 1)
    registry = warehouse.table("register", REGISTER_SCHEMA)
    malformed_output = SideOutput(warehouse, "malformed", schema)
    # The second document is intentionally truncated.
    deliver_twice(
        lambda stream: streaming.register_exports(stream, registry, malformed_output),
        schema,
        [
            (1, newer_ts, '<MAPPING NAME="m"><CONNECTOR/></MAPPING>'),
            (2, newer_ts, "<MAPPING"),
        ],
        [(3, older_ts, '<MAPPING NAME="m"/>')],
    )
    assert_same_rows(registry.read().drop("delivery_id"), [("m", 1, newer_ts, 2, 0, 1)])
    assert_same_rows(malformed_output.table.read().select("xml_text"), [("<MAPPING",)])


@pytest.mark.parametrize(
    "job, source, key",
    [
        (streams.stream_employee_upsert, "employee_changes", "change_id"),
        (streams.stream_payment_rates, "payments", "tx_id"),
        (streams.stream_daily_totals, "payments", "tx_id"),
        (streams.stream_order_routing, "order_feed", "order_id"),
        (streams.stream_mapping_catalog, "mapping_exports", "doc_id"),
    ],
)
def test_job_resumes_from_checkpoint(
    spark, sources, warehouse, tmp_path, job, source, key
):
    base_path = str(sources["awkward"])
    stream_paths = {name: str(tmp_path / name) for name in ("inbox", "checkpoint")}
    for bucket in (1, 0):
        batch_df = read_source(spark, base_path, source).where(
            F.pmod(F.hash(key), F.lit(2)) == bucket
        )
        batch_df.write.parquet(f"{stream_paths['inbox']}/{bucket}")
        result_df = job(spark, base_path, warehouse, **stream_paths)
    assert_same_rows(result_df, job(spark, base_path).collect())


@pytest.mark.parametrize(
    "job, source, last, tables",
    [
        (streams.stream_employee_upsert, "employee_changes", "emp_id", ["staff_live"]),
        (
            streams.stream_daily_totals,
            "payments",
            "tx_ts",
            ["payments_counted", "daily_totals"],
        ),
        (
            streams.stream_mapping_catalog,
            "mapping_exports",
            "xml_text",
            ["mapping_register"],
        ),
    ],
)
def test_small_batch_reads_only_affected_partitions(
    spark, sources, tmp_path, job, source, last, tables
):
    base_path = str(sources["ordinary"])
    input_dir = str(tmp_path)
    source_df = read_source(spark, base_path, source)
    late_df = source_df.orderBy(F.desc(last), *source_df.columns).limit(1)
    baseline_warehouse = Warehouse.scratch(spark)
    test_warehouse = Warehouse.scratch(spark)

    def get_file_partitions(warehouse):
        """Map each data file to its table and top-level partition."""
        files = (
            file
            for name in tables
            for file in get_input_files(warehouse.table(name).read())
        )
        return {
            file: re.search(r"(\w+)/v\d{8}/([^/]+)", str(file)).groups()
            for file in files
        }

    source_df.exceptAll(late_df).write.parquet(f"{input_dir}/first")
    for warehouse in (baseline_warehouse, test_warehouse):
        job(spark, base_path, warehouse, input_dir)
    original_files = get_file_partitions(baseline_warehouse)
    late_df.write.parquet(f"{input_dir}/second")
    expected = job(spark, base_path, baseline_warehouse, input_dir).collect()
    changed_partitions = {
        partition
        for file, partition in get_file_partitions(baseline_warehouse).items()
        if file not in original_files
    }
    assert len(changed_partitions) == len(tables)
    with unreadable(
        file
        for file, partition in get_file_partitions(test_warehouse).items()
        if partition not in changed_partitions
    ):
        result_df = job(spark, base_path, test_warehouse, input_dir)
    assert_same_rows(result_df, expected)
