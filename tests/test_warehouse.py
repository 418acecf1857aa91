"""Tests for stored tables, key counters, the audit log, resumable batches and staging."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loadwright.folders import OwnedFolder
from loadwright.scratch import get_shared_folder, stage
from loadwright.warehouse import (
    AuditLog,
    BatchLoader,
    ConstraintViolation,
    KeyCounter,
    Warehouse,
)
from tests.support import assert_same_rows, setting

SCHEMA = "part int, id int, name string"


def test_append_matches_columns_by_name_and_preserves_schema_order(warehouse, frame):
    table = warehouse.table("t", SCHEMA, ["part"])
    table.append(frame("NAME string, id bigint, part int", ("a", 1, None)))
    reopened_table = warehouse.table("t", "other int")
    reopened_table.append(frame(SCHEMA, (7, 2, "b")))
    assert_same_rows(table.read(), [(None, 1, "a"), (7, 2, "b")])
    with pytest.raises(ValueError, match="has the columns"):
        table.append(frame("id int", (1,)))
    with pytest.raises(ValueError, match="write mode"):
        table.write(table.read(), "upsert")


def test_table_handle_reflects_writes_from_another_handle(spark, warehouse, frame):
    first_handle = warehouse.table("t", SCHEMA)
    spark.sql(f"ANALYZE TABLE {first_handle.name} COMPUTE STATISTICS")
    warehouse.table("t").overwrite(frame(SCHEMA, (1, 1, "a")))
    first_handle.append(frame(SCHEMA, (2, 2, "b")))
    assert (first_handle.read().count(), first_handle.generation) == (2, 1)


def test_table_can_be_overwritten_from_itself(spark, warehouse, frame):
    table = warehouse.store(
        "t", frame(SCHEMA, (1, 1, "a"), (2, 2, "b")), partition_by=["part"]
    )
    table.overwrite(table.read().where("id = 2").withColumn("part", F.lit(3)))
    assert_same_rows(spark.sql(f"SELECT part, id FROM {table.name}"), [(3, 2)])


def test_rejects_empty_string_partition_value(warehouse, frame):
    with pytest.raises(PySparkException, match="empty text"):
        warehouse.store("t", frame(SCHEMA, (1, 1, "")), partition_by=["name"])


@pytest.mark.parametrize("smallest_split", ["1", "4194304"])
def test_writes_one_file_per_partition(spark, warehouse, smallest_split):
    df = spark.range(600, numPartitions=12).withColumn("part", F.col("id") % 5)
    with setting(spark, "spark.sql.files.openCostInBytes", smallest_split):
        assert (
            len(warehouse.store("t", df, partition_by=["part"]).read().inputFiles())
            == 5
        )


def test_unregistered_table_recovers_last_complete_snapshot(spark, frame, tmp_path):
    def open_in_new_database():
        new_warehouse = Warehouse(spark, f"db_{uuid.uuid4().hex}", str(tmp_path))
        return new_warehouse.table("t", SCHEMA, ["part"])

    open_in_new_database().overwrite(frame(SCHEMA, (1, 1, "kept")))
    frame(SCHEMA, (1, 1, "half")).write.parquet(
        str(tmp_path / "t/v00000002"), partitionBy="part"
    )
    assert_same_rows(open_in_new_database().read(), [(1, 1, "kept")])
    open_in_new_database().overwrite(frame(SCHEMA, (1, 1, "next")))
    assert_same_rows(open_in_new_database().read(), [(1, 1, "next")])


def test_unregistered_table_recovers_original_definition(spark, frame, tmp_path):
    def open_in_new_database(*table_args):
        return Warehouse(spark, f"db_{uuid.uuid4().hex}", str(tmp_path)).table(
            "t", *table_args
        )

    table = open_in_new_database(SCHEMA, ["part"])
    table.append(frame(SCHEMA, (1, 1, "a")))
    table.add_constraints({"positive": "id > 0"})
    reopened_table = open_in_new_database("id bigint, other string", ["other"])
    assert (reopened_table.partition_by, reopened_table.definition().constraints) == (
        ["part"],
        {"positive": "id > 0"},
    )
    assert_same_rows(reopened_table.read(), [(1, 1, "a")])


def test_stale_catalog_entry_is_refreshed(spark, warehouse, frame):
    table = warehouse.store("t", frame(SCHEMA, (1, 1, "a")))
    spark.sql(
        f"ALTER TABLE {table.name} SET LOCATION '{warehouse.folder.path}/t/v00000000'"
    )
    assert warehouse.table("t", SCHEMA).read().count() == 1


def test_orphan_files_from_interrupted_append_are_not_committed(warehouse, frame):
    table = warehouse.table("t", SCHEMA)
    task_output_path = (
        f"{table.definition().location}/_temporary/0/task_1_0001_m_000000"
    )
    frame(SCHEMA, (1, 1, "a")).write.parquet(task_output_path)
    table.append(frame(SCHEMA, (1, 1, "a")))
    assert table.read().count() == 1


def test_location_supports_special_characters(spark, frame, tmp_path):
    database = f"db_{uuid.uuid4().hex}"
    table = Warehouse(spark, database, str(tmp_path / "it's 5% é")).table(
        "t", SCHEMA, ["part"]
    )
    table.overwrite(frame(SCHEMA, (1, 1, "a")))
    Warehouse(spark, database).table("t", SCHEMA).append(frame(SCHEMA, (2, 2, "b")))
    assert table.read().count() == 2


def test_externally_created_table_keeps_file_format(spark, warehouse):
    spark.range(3).write.format("orc").saveAsTable(warehouse.qualified("theirs"))
    df = warehouse.store("theirs", spark.range(5)).read()
    assert df.count() == 5 and all(path.endswith(".orc") for path in df.inputFiles())
    with pytest.raises(ValueError, match="there is no table"):
        warehouse.table("absent")


def test_append_by_position_ignores_names(warehouse, frame):
    table = warehouse.table("t", SCHEMA, ["part"])
    table.append_by_position(frame("id int, part int, text string", (1, 2, "a")))
    assert_same_rows(table.read(), [(1, 2, "a")])


def test_only_snapshots_from_current_run_are_deleted(warehouse, frame):
    df = frame(SCHEMA, (1, 1, "a"))
    warehouse.store("t", df)
    reopened_table = warehouse.table("t", SCHEMA)
    for _ in range(3):
        reopened_table.overwrite(df)
    assert [int(name[1:]) for name in (warehouse.folder / "t").find("v*")] == [
        0,
        1,
        3,
        4,
    ]


def test_constraints_are_persisted_and_enforced_on_every_write(warehouse, frame):
    table = warehouse.store("t", frame(SCHEMA, (1, 1, "a")))
    constraints = {"named": r"name <> '' AND name NOT RLIKE '\\d'"}
    table.add_constraints(constraints)
    table.add_constraints(constraints)
    reopened_table = warehouse.table("t", SCHEMA)
    assert reopened_table.definition().constraints == constraints

    for mode, name in (("append", "a1"), ("overwrite", None)):
        with pytest.raises(ConstraintViolation) as exc_info:
            reopened_table.write(frame(SCHEMA, (2, 2, "fine"), (3, 3, name)), mode)
        assert exc_info.value.broken == {"named": 1}
    with pytest.raises(ConstraintViolation):
        table.add_constraints({"large": "id > 5"})
    assert_same_rows(table.read(), [(1, 1, "a")])


def test_key_counter_reserves_disjoint_ranges(warehouse):
    counter = KeyCounter(warehouse, "counter")
    assert_same_rows(counter.table.read(), [(1, 1)])
    assert counter.reserve(2**32) == range(1, 2**32 + 1)
    assert not counter.reserve(0)
    assert KeyCounter(warehouse, "counter").reserve(1).start == 2**32 + 1
    assert counter.next_value() == 2**32 + 2


def test_audit_log_preserves_quotes(warehouse):
    AuditLog(warehouse).record("it's", metrics={"é": 1, "a": 2}, issues=['say "no"'])
    AuditLog(warehouse).record("plain")
    assert_same_rows(
        AuditLog(warehouse).table.read().where("ts IS NOT NULL").drop("ts"),
        [
            ("it's", "failed", '{"é":1,"a":2}', r'["say \"no\""]'),
            ("plain", "ok", "{}", "[]"),
        ],
    )


def test_new_run_resumes_from_failed_batch(warehouse, frame):
    source_df = frame("batch int, v int", (10, 1), (2, 2), (1, 3))
    attempted_batches = []

    def load_batch(batch_df):
        attempted_batches.append(batch_df.first().batch)
        if attempted_batches == [1, 2]:
            raise OSError("made-up outage")
        return {}

    with pytest.raises(OSError):
        BatchLoader(AuditLog(warehouse), "x").load_all(source_df, "batch", load_batch)
    for _ in range(2):
        BatchLoader(AuditLog(warehouse), "x").load_all(source_df, "batch", load_batch)
    assert attempted_batches == [1, 2, 2, 10]
    with pytest.raises(ValueError, match="have no batch"):
        BatchLoader(AuditLog(warehouse), "x").load_all(
            frame("batch int", (None,)), "batch", load_batch
        )


def test_staging_uses_session_shared_folder_and_cleans_up(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    with stage(spark.range(5), total=F.sum("id")) as staged:
        path = Path(staged.folder.path.removeprefix("file:"))
        assert path.is_relative_to(get_shared_folder(spark))
        assert (staged.frame.count(), staged.metrics) == (5, {"total": 10})
    assert not path.exists()


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))
