"""Tests for row-level operators, routing, aggregation and unions."""

from __future__ import annotations

import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loadwright import operators as ops
from loadwright.functions.text import parse_iso_date, strip
from loadwright.plans.payments import aggregate_grouped
from tests.support import assert_same_rows, physical_plan, setting


def test_derived_columns_can_reference_earlier_results(frame):
    column_specs = [
        {"name": "b", "expr": "a * 2"},
        {"name": "a", "expr": F.col("b") + 1},
        {"name": "skipped"},
        {"expr": "1"},
        {"name": "c", "expr": "a + b"},
    ]
    assert_same_rows(
        ops.derive_columns(frame("a int", (5,)), column_specs), [(11, 10, 21)]
    )


@pytest.mark.parametrize(
    ("condition", "kept"), [(None, 3), (" ", 3), ("a > 1", 1), ("a <> 2", 1)]
)
def test_filter_keeps_only_matching_rows(frame, condition, kept):
    assert (
        ops.filter_rows(frame("a int", (1,), (2,), (None,)), condition).count() == kept
    )


def test_select_rejects_unknown_columns(frame):
    assert ops.select_columns(frame("a int, `b.c` int"), ["B.C", "a"]).columns == [
        "b.c",
        "a",
    ]
    with pytest.raises(ValueError, match="nope"):
        ops.select_columns(frame("a int"), ["nope"])


def test_clean_text_applies_steps_in_fixed_order(frame):
    df = frame("Name string, mail string", (None, " A@X "), ("  ", None), (" a\t", "b"))
    cleaned_df = ops.clean_text(
        df,
        trim=["name", "mail", "absent"],
        lower=["mail"],
        defaults={"NAME": "mail", "x": "1"},
    )
    assert cleaned_df.columns == ["Name", "mail"]
    assert_same_rows(cleaned_df, [("a@x", "a@x"), ("", None), ("a\t", "b")])


def test_conform_matches_names_ignoring_case(frame):
    fields = [("added", "date"), ("emp_id", "integer"), ("kept", ""), ("untyped", None)]
    conformed_df = ops.conform(
        frame("EMP_ID string, extra int, kept double", ("7", 1, 0.5)), fields
    )
    assert conformed_df.dtypes[:3] == [
        ("added", "date"),
        ("emp_id", "int"),
        ("kept", "double"),
    ]
    assert_same_rows(conformed_df, [(None, 7, 0.5, None)])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_conform_raises_on_invalid_cast(spark, frame, ansi):
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        with pytest.raises(PySparkException, match="cannot convert n to int: seven"):
            ops.conform(frame("n string", ("seven",)), "n int").collect()


def test_routes_are_independent_and_duplicate_names_use_last_rule(frame):
    df = frame("n int", (1,), (5,), (9,), (None,))
    rules = [
        ("big", "n > 0"),
        ("odd", "n % 2 = 1"),
        ("big", "n > 4"),
        ("none", "n < 0"),
    ]
    expected = [(1, "odd"), (5, "odd"), (9, "odd"), (5, "big"), (9, "big")]
    assert_same_rows(ops.tag_routes(df, rules), expected)
    assert_same_rows(ops.count_routes(df, rules), [("big", 2), ("odd", 3), ("none", 0)])
    route_dfs = ops.split_routes(df, rules)
    assert_same_rows(
        [(row.n, name) for name in route_dfs for row in route_dfs[name].collect()],
        expected,
    )


def test_tag_routes_scans_once_with_predicate_pushdown(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "t"))
    tagged_df = ops.tag_routes(
        spark.read.parquet(str(tmp_path / "t")), {"a": "id < 1", "b": "id > 1"}
    )
    assert physical_plan(tagged_df).count("FileScan") == 1
    assert "Or(LessThan(id,1),GreaterThan(id,1))" in physical_plan(tagged_df)


def test_aggregation(frame):
    df = frame("g string, n int", ("a", 1), ("a", 1), (None, 2))
    agg_exprs = {"total": "sum(n)", "kinds": "count(DISTINCT n)"}
    assert_same_rows(ops.aggregate(df, ["g"], agg_exprs), [("a", 2, 1), (None, 2, 1)])
    assert_same_rows(ops.aggregate(df.limit(0), [], agg_exprs), [(None, 0)])
    with pytest.raises(ValueError):
        ops.aggregate(df, ["g"], {})


@pytest.mark.parametrize(
    "group_by, further",
    [
        (["g", "x"], {"total": "sum(n)", "top": "map('n', max(n))"}),
        (["G"], {"once": "sum(distinct n)", "both": "count(DISTINCT n, x)"}),
        (["g"], {"total": "sum(n)", "mean": "try_divide(total, count(DISTINCT x))"}),
        (["g"], {"g": "count(*)"}),
        ([], {"total": "sum(n)"}),
    ],
)
def test_split_distinct_does_not_change_result(frame, group_by, further):
    nan = float("nan")
    records = [
        ("a", 1, 0.0),
        ("a", 1, 0.0),
        ("a", 2, -0.0),
        ("A", 1, nan),
        ("A", 1, nan),
    ]
    records += [(None, 1, 2.0), (None, None, None), ("", None, None)]
    df = frame("g string, n int, x double", *records).repartition(3)
    agg_exprs = {
        "ns": "count(DISTINCT n)",
        **further,
        "xs": "count(DISTINCT x)",
        "all": F.count("*"),
    }
    for input_df in (df, df.limit(0)):
        expected_df = ops.aggregate(input_df, group_by, agg_exprs)
        split_df = ops.aggregate(input_df, group_by, agg_exprs, split_distinct=True)
        assert split_df.dtypes == expected_df.dtypes
        assert_same_rows(split_df, expected_df.collect())


def test_grouped_distinct_counts_avoid_expand_and_join(spark, sources):
    plan = physical_plan(aggregate_grouped(spark, str(sources["ordinary"])))
    assert "Expand" not in plan and "Join" not in plan
    assert plan.count("Exchange") == 5


def test_latest_per_key_keeps_whole_rows(frame):
    df = frame("v string, k int, t int", ("old", 1, 1), (None, 1, 2), ("only", 2, None))
    assert_same_rows(
        ops.latest_per_key(df, ["k"], ["t"]), [(None, 1, 2), ("only", 2, None)]
    )
    assert_same_rows(ops.latest_per_key(df, ["k"]), [("old", 1, 1), ("only", 2, None)])


def test_union_matches_by_name(frame):
    dfs = [frame("a int, b int", (1, 2)), frame("b int, a int", (2, 1))]
    assert_same_rows(ops.union_by_name(dfs), [(1, 2), (1, 2)])


def test_strip_matches_python_str_strip(frame):
    texts = ["", " \t\n", "\xa0a b\x1f\x85", "a" + " " * 200_000 + "b ", "​a"]
    stripped_df = frame("t string", *zip(texts)).select(strip(F.col("t")))
    assert_same_rows(stripped_df, [(text.strip(),) for text in texts])


def test_parse_iso_date_requires_exact_format(frame):
    texts = [
        "2020-02-29",
        "2021-02-29",
        "2020-2-9",
        "2020-02-29 ",
        "2020-02-29\n",
        "2020",
    ]
    dates_df = (
        frame("t string", *zip(texts)).select(parse_iso_date(F.col("t"))).dropna()
    )
    assert_same_rows(dates_df, [(datetime.date(2020, 2, 29),)])
