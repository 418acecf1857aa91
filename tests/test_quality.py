"""Tests for data quality checks on rows and table definitions."""

from __future__ import annotations

import pytest

from loadwright import quality
from loadwright.quality import Expectations, ValidationError
from tests.support import assert_same_rows


def test_null_check_continues_after_missing_column(frame):
    df = frame("a int, b string", (None, ""), (None, " "))
    findings_df = quality.null_findings(df, ["gone", "A", "b"]).select(
        "code", "n_violations"
    )
    assert_same_rows(
        findings_df, [("not_null_check_failed_gone", None), ("null_values_in_A", 2)]
    )


def test_duplicate_check_treats_null_keys_as_equal(frame):
    df = frame("a int, b int", *[(None, 1)] * 3, (1, 1), (1, 1), (1, 2))
    findings_df = quality.duplicate_findings(df, ["a", "b"]).drop(
        "check_name", "subject"
    )
    assert_same_rows(findings_df, [("duplicate_keys_in_a_b", 2, 5, 3)])
    assert (
        quality.duplicate_findings(df, ["a", "x"]).first().code
        == "unique_check_failed_a_x"
    )
    assert quality.duplicate_findings(df, []).isEmpty()


@pytest.mark.parametrize("kind", ["int", "bigint", "double"])
@pytest.mark.parametrize(("count_values", "repeats"), [(True, 2), (False, 3)])
def test_surrogate_key_findings(frame, kind, count_values, repeats):
    valid_df = frame(f"k {kind}", *zip(range(-130, 130)))
    assert quality.surrogate_key_findings(valid_df, "k", count_values).isEmpty()
    invalid_df = valid_df.union(frame(f"k {kind}", (-1,), (-1,), (None,), (None,)))
    assert_same_rows(
        quality.surrogate_key_findings(invalid_df, "k", count_values).select(
            "code", "n_violations"
        ),
        [("surrogate_key_nulls_in_k", 2), ("surrogate_key_duplicates_in_k", repeats)],
    )


def test_detects_interval_gaps_and_overlaps_per_key(frame):
    rows = [
        ("a", 1, 0, 9),
        ("a", 2, 1, 2),
        ("a", 3, 9, 10),
        ("a", 4, 11, 12),
        ("b", 5, 3, 4),
    ]
    violations_df = quality.interval_problems(
        frame("k string, id int, lo int, hi int", *rows), ("lo", "hi"), "id", ["k"]
    )
    assert_same_rows(
        violations_df.select("id", "problem", "reach"),
        [(2, "overlap", 9), (4, "gap", 10)],
    )


@pytest.fixture
def table(warehouse, frame):
    df = frame("part int, sk bigint, pay decimal(9,2)", (1, 1, None), (2, 1, None))
    return warehouse.store("t", df, partition_by=["part"])


@pytest.mark.parametrize(
    ("fields", "codes"),
    [
        ([("PART", "integer"), ("sk", "long"), ("pay", None)], []),
        ("part int, sk bigint, pay decimal", ["type_mismatch_pay"]),
        (
            "part int, Id int",
            ["field_count_mismatch", "name_mismatch_at_1", "type_mismatch_id"],
        ),
        (
            "part int, sk bigint, pay decimal(9,2), x int",
            ["field_count_mismatch", "missing_actual_field_at_3"],
        ),
    ],
)
def test_schema_findings(spark, table, fields, codes):
    assert_same_rows(
        quality.schema_findings(spark, table.name, fields).select("code"), zip(codes)
    )


def test_partitioning_findings(spark, table):
    assert quality.partitioning_findings(spark, table.name, ["PART"]).isEmpty()
    finding = quality.partitioning_findings(
        spark, table.name, ["SK", "part", "pay"]
    ).first()
    assert (finding.code, finding.subject) == ("missing_partition_cols", "sk, pay")


def test_missing_table_is_reported_as_finding(spark):
    assert Expectations(not_null=["a"]).issues(spark, "absent") == ["cannot_read_table"]
    finding = quality.partitioning_findings(spark, "absent", []).first()
    assert finding.code == "describe_detail_failed"


def test_expectations_report_all_failed_checks(spark, table):
    Expectations(table.schema, ["sk"], ["part"], "part", ["part"]).require(
        spark, table.name
    )
    with pytest.raises(ValidationError) as exc_info:
        Expectations("part int", ["pay"], ["pay"], "sk", ["sk"]).require(
            spark, table.name
        )
    assert exc_info.value.codes == [
        "duplicate_keys_in_pay",
        "field_count_mismatch",
        "missing_partition_cols",
        "null_values_in_pay",
        "surrogate_key_duplicates_in_sk",
    ]
