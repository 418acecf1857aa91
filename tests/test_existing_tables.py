"""Tests for loading into existing catalog tables created with plain SQL."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from loadwright.operators import MergeRule
from loadwright.warehouse import SurrogateKey, merge_into, open_table
from tests.support import assert_same_rows, setting

SCHEMA = "sk bigint, id int, part string"


@pytest.fixture(
    params=["parquet", "parquet PARTITIONED BY (part)", "orc PARTITIONED BY (part)"]
)
def name(request, spark, warehouse):
    spark.sql(
        f"CREATE TABLE {warehouse.database}.theirs ({SCHEMA}) USING {request.param}"
    )
    spark.sql(f"INSERT INTO {warehouse.database}.theirs VALUES (9, 9, 'old')")
    return f"{warehouse.database}.theirs"


def test_overwrite_append_and_merge_preserve_table_definition(spark, frame, name):
    def get_definition():
        return (
            spark.sql(f"SHOW CREATE TABLE {name}").first()[0],
            table.definition().location,
        )

    table = open_table(spark, name)
    original_definition = get_definition()
    with setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        table.overwrite(
            frame("part string, id int, sk int", (None, 1, 1), ("it's", 2, 2))
        )
    table.append_by_position(frame("a int, b int, c string", (3, 3, "b")))
    source_df = frame("id int, part string", (1, "b"), (4, "c"))
    counts = merge_into(table, source_df, MergeRule(["id"]), SurrogateKey("sk", ["id"]))

    assert counts == {"inserted": 1, "updated": 1, "deleted": 0}
    assert_same_rows(
        spark.table(name), [(1, 1, "b"), (2, 2, "it's"), (3, 3, "b"), (4, 4, "c")]
    )
    assert get_definition() == original_definition


def test_rejected_and_failed_writes_leave_table_unchanged(spark, frame, name):
    table = open_table(spark, name)
    with pytest.raises(ValueError, match="takes 3 columns"):
        table.append_by_position(frame("a int, b int", (1, 2)))
    with pytest.raises(PySparkException):
        merge_into(table, table.read(), MergeRule(["id"], update={"sk": "s.part"}))
    with pytest.raises(PySparkException):
        table.overwrite(frame("sk int, id bigint, part string", (1, 2**40, "a")))
    assert_same_rows(spark.table(name), [(9, 9, "old")])
