"""Tests for DataFrame merges and merges into stored tables."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from loadwright.operators import AmbiguousMergeError, MergeRule, merge_rows
from loadwright.warehouse import (
    KeyCounter,
    KeyRanges,
    SurrogateKey,
    merge_into,
    try_merge,
)
from tests.support import assert_same_rows

SCHEMA = "id int, name string, n int"
TARGET_ROWS = [(1, "a", 10), (2, "b", 20), (None, "c", 30)]
SOURCE_ROWS = [(1, None, 11), (3, "d", 33), (None, "e", 44)]
MERGE_CASES = {
    "whole rows": (MergeRule(["id"]), [*TARGET_ROWS[1:], *SOURCE_ROWS]),
    "chosen columns": (
        MergeRule(["ID"], update={"N": "s.n"}),
        [(1, "a", 11), *TARGET_ROWS[1:], (3, None, 33), (None, None, 44)],
    ),
    "own insert list": (
        MergeRule(["id"], update={"n": "t.n + s.n"}, insert={"name": "upper(s.name)"}),
        [(1, "a", 21), *TARGET_ROWS[1:], (3, "D", None), (None, "E", None)],
    ),
    "update only": (MergeRule(["id"], insert={}), [SOURCE_ROWS[0], *TARGET_ROWS[1:]]),
    "insert only": (MergeRule(["id"], update={}), [*TARGET_ROWS, *SOURCE_ROWS[1:]]),
    "condition alone": (
        MergeRule(condition="t.id <=> s.id"),
        [TARGET_ROWS[1], *SOURCE_ROWS],
    ),
    "guards": (
        MergeRule(["id"], update_when="s.n < t.n", insert_when="s.id IS NOT NULL"),
        [*TARGET_ROWS, SOURCE_ROWS[1]],
    ),
    "delete": (
        MergeRule(["id"], delete_when="s.name IS NULL"),
        [*TARGET_ROWS[1:], *SOURCE_ROWS[1:]],
    ),
}


@pytest.fixture
def table(warehouse, frame):
    return warehouse.store("t", frame(SCHEMA, *TARGET_ROWS))


@pytest.mark.parametrize("case", MERGE_CASES)
def test_merge_applies_rule(frame, table, case):
    rule, expected = MERGE_CASES[case]
    assert_same_rows(
        merge_rows(frame(SCHEMA, *TARGET_ROWS), frame(SCHEMA, *SOURCE_ROWS), rule),
        expected,
    )
    merge_into(table, frame(SCHEMA, *SOURCE_ROWS), rule)
    assert_same_rows(table.read(), expected)


@pytest.mark.parametrize(
    "rule",
    [
        *(rule for rule, _ in MERGE_CASES.values() if rule.keys),
        MergeRule(["id"], update={"n": "t.n + bonus"}, insert={"n": "bonus"}),
        MergeRule(["id"], update={"id": "s.id + 10"}),
        MergeRule(["id"], condition="t.n > 10"),
        MergeRule(["id", "name"], preserve=["n"]),
    ],
)
def test_unique_target_hint_does_not_change_result(
    warehouse, frame, no_broadcast, rule
):
    target_df = frame(
        SCHEMA, *TARGET_ROWS, (1, "again", 12), (None, "c", 30), (4, "f", None)
    )
    source_df = frame(SCHEMA, *SOURCE_ROWS, (None, "g", 55), (4, "f", 66)).selectExpr(
        "*", "5 AS bonus"
    )
    results = []
    for unique_target in (False, True):
        table = warehouse.table(
            f"t_{unique_target:d}", SCHEMA, key_ranges=KeyRanges("id", width=2)
        )
        table.append(target_df)
        counts = merge_into(
            table, source_df, rule, unique_source=True, unique_target=unique_target
        )
        results.append(
            (counts, sorted(warehouse.spark.table(table.name).collect(), key=repr))
        )
    assert results[0] == results[1]


@pytest.mark.parametrize("source_is_stored", [False, True])
def test_merge_returns_row_counts(warehouse, frame, table, source_is_stored):
    source_df = frame(SCHEMA, *SOURCE_ROWS, (2, "x", 0))
    source_df = (
        warehouse.store("s", source_df).read() if source_is_stored else source_df
    )
    counts = merge_into(table, source_df, MERGE_CASES["delete"][0])
    assert counts == {"inserted": 2, "updated": 1, "deleted": 1}


@pytest.mark.parametrize(
    "settings", [{}, {"condition": "t.id = s.id", "update": {"n": "s.n"}}]
)
def test_rejects_rules_that_could_drop_merge_key(settings):
    with pytest.raises(ValueError):
        MergeRule(**settings)


def test_merge_is_ambiguous_only_when_target_row_has_multiple_matches(frame):
    target_df = frame(SCHEMA, *TARGET_ROWS)
    unmatched_df = frame(SCHEMA, *SOURCE_ROWS[1:], *SOURCE_ROWS[1:])
    duplicate_keys_df = frame(SCHEMA, (1, "x", 5), (1, "y", 15))
    assert merge_rows(target_df, unmatched_df, MergeRule(["id"])).count() == 7
    assert (
        merge_rows(
            target_df, duplicate_keys_df, MergeRule(["id"], "s.n > t.n", insert={})
        ).count()
        == 3
    )
    for rule in (
        MergeRule(["id"]),
        MergeRule(["id"], "s.n > 0"),
        MergeRule(condition="s.id = t.id"),
    ):
        with pytest.raises(AmbiguousMergeError):
            merge_rows(target_df, duplicate_keys_df, rule)


@pytest.mark.parametrize("partition_by", [[], ["n"]])
def test_failed_merge_leaves_table_unchanged(warehouse, frame, partition_by):
    table = warehouse.store("t", frame(SCHEMA, *TARGET_ROWS), partition_by=partition_by)
    with pytest.raises(PySparkException):
        merge_into(
            table,
            table.read().where("id = 1"),
            MergeRule(["id"], update={"id": "s.name"}),
        )
    assert_same_rows(table.read(), TARGET_ROWS)


def test_rewrites_only_affected_partitions_and_clears_emptied_ones(warehouse, frame):
    names = [None, "it's ${a}/b=%", *"cdefghijk"]
    rows = [(i, name, 0) for i, name in enumerate(names)]
    table = warehouse.store("t", frame(SCHEMA, *rows), partition_by=["name"])
    unaffected_files = {path for path in table.read().inputFiles() if "name=k" in path}

    moved_rows = [(0, "c", 1), (1, "new", 1)]
    merge_into(table, frame(SCHEMA, *moved_rows), MergeRule(["id"]))
    assert_same_rows(table.read(), [*moved_rows, *rows[2:]])
    assert unaffected_files and unaffected_files < set(table.read().inputFiles())


def test_merge_without_matches_only_appends(table, frame):
    original_files = set(table.read().inputFiles())
    merge_into(table, frame(SCHEMA, (9, "z", 9)), MergeRule(["id"]))
    assert original_files < set(table.read().inputFiles())


@pytest.mark.parametrize("with_counter", [False, True])
def test_matched_rows_keep_their_surrogate_keys(warehouse, frame, with_counter):
    table = warehouse.table("t", "sk bigint, id int, n int")
    key = SurrogateKey(
        "sk", ["id"], KeyCounter(warehouse, "counter") if with_counter else None
    )
    merge_into(table, frame("id int, n int", (8, 1), (5, 1)), MergeRule(["id"]), key)
    merge_into(
        table,
        frame("sk int, id int, n int", (0, 8, 2), (0, 1, 2)),
        MergeRule(["id"]),
        key,
    )
    assert_same_rows(table.read(), [(1, 5, 1), (2, 8, 2), (3, 1, 2)])


INVALID_RULE = MergeRule(condition="t.id = s.missing")


def test_fallback_is_disabled_by_default(table, frame):
    result = try_merge(table, frame(SCHEMA, *SOURCE_ROWS), INVALID_RULE)
    assert (result.ok, result.code) == (
        False,
        "merge_failed",
    ) and "missing" in result.message
    assert_same_rows(table.read(), TARGET_ROWS)


def test_fallback_overwrites_table(table, frame):
    result = try_merge(
        table, frame(SCHEMA, *SOURCE_ROWS), INVALID_RULE, overwrite_fallback=True
    )
    assert (result.ok, result.code) == (True, "overwrite_fallback_ok")
    assert_same_rows(table.read(), SOURCE_ROWS)


def test_failed_fallback_leaves_table_unchanged(table, frame):
    result = try_merge(
        table, frame("id int", (1,)), INVALID_RULE, overwrite_fallback=True
    )
    assert (result.ok, result.code) == (False, "overwrite_fallback_failed")
    assert_same_rows(table.read(), TARGET_ROWS)


def test_invalid_rows_do_not_trigger_fallback(table, frame):
    table.add_constraints({"positive": "n > 0"})
    for rows in ([SOURCE_ROWS[0], SOURCE_ROWS[0]], [(1, "a", -1)]):
        result = try_merge(
            table, frame(SCHEMA, *rows), MergeRule(["id"]), overwrite_fallback=True
        )
        assert result.code == "merge_failed"
    assert_same_rows(table.read(), TARGET_ROWS)


def test_overflow_does_not_trigger_fallback(table, frame):
    rule = MergeRule(["id"], update={"n": "t.n + s.n"}, insert={})
    result = try_merge(
        table, frame(SCHEMA, (1, "a", 2**31 - 1)), rule, overwrite_fallback=True
    )
    assert result.code == "merge_failed" and "OVERFLOW" in result.message
    assert_same_rows(table.read(), TARGET_ROWS)
