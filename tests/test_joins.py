"""Tests for equi-joins and point, range and as-of lookups against naive implementations."""

from __future__ import annotations

import datetime
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadwright import operators as ops
from loadwright.operators.grids import Grid
from loadwright.operators.ranges import BOUNDS
from tests.support import assert_same_rows, max_partition_fraction

HYPOTHESIS_SETTINGS = settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 1 and a fifth have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 10 > 2 THEN int(id % 500) END AS k"
    )
    return spark.range(12_000, numPartitions=3).selectExpr(
        "id", key_expr, "int(id % 97) AS at"
    )


@pytest.mark.parametrize(
    "how", ["inner", "left", "right_outer", "FULL", "left_semi", "anti"]
)
def test_join_matches_native_spark_join(facts, frame, either_size, how):
    dim_df = frame(
        "k bigint, name string", (1, "a"), (1, "b"), (4, None), (None, "c"), (-1, "d")
    )
    expected = facts.join(dim_df, "k", how)
    joined_df = ops.join_tables(facts, dim_df, ["k"], how)
    assert_same_rows(joined_df.select(expected.columns), expected.collect())


def test_join_splits_hot_key_across_partitions(spark, facts, no_broadcast):
    dim_df = spark.range(500).selectExpr("id AS k", "id * 2 AS twice")
    assert max_partition_fraction(facts.join(dim_df, "k", "left")) > 0.33
    assert max_partition_fraction(ops.join_tables(facts, dim_df, ["k"], "left")) < 0.25


def test_point_lookup_applies_defaults_to_unmatched_rows_and_null_values(
    frame, either_size
):
    left = frame("currency string", ("a",), ("b",), ("c",), (None,))
    rates_df = frame(
        "ccy string, rate double", ("a", 2.0), ("a", 3.0), ("b", None), (None, 9.0)
    )
    result = ops.lookup_point(
        left, rates_df, {"currency": "ccy"}, defaults={"rate": 1.0}
    )
    assert_same_rows(
        result, [("a", 2.0), ("a", 3.0), ("b", 1.0), ("c", 1.0), (None, 1.0)]
    )


def test_rejects_invalid_join_and_lookup_arguments(frame):
    df = frame("k int, name string")
    with pytest.raises(ValueError, match="already has"):
        ops.lookup_point(df, df, ["k"])
    with pytest.raises(ValueError, match="join kind"):
        ops.join_tables(df, df, ["k"], "cross")
    with pytest.raises(ValueError, match="direction"):
        ops.lookup_asof(df, df, "k", "k", direction="nearest")
    with pytest.raises(ValueError, match="bounds"):
        ops.lookup_range(df, df, "k", ("k", "k"), bounds="<>")


def naive_range_join(left, right, bounds):
    lower_op, upper_op = BOUNDS[bounds]
    return left.join(
        right, lower_op(left.v, right.lo) & upper_op(left.v, right.hi), "left"
    ).collect()


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("bigint", st.integers(-(2**63), 2**63 - 1) | st.integers(-9, 9)),
        ("double", st.floats()),
        ("date", st.dates(datetime.date(1900, 1, 1))),
        ("timestamp_ntz", st.datetimes(datetime.datetime(1900, 1, 1))),
        ("string", st.text("aAb0é\U0001f33f", max_size=9)),
    ],
)
@HYPOTHESIS_SETTINGS
@given(data=st.data())
def test_range_lookup_matches_inequality_join(frame, kind, values, data):
    points = [None, *data.draw(st.lists(values, min_size=4, max_size=12))]
    endpoints = st.sampled_from(points)
    intervals = data.draw(
        st.lists(st.tuples(endpoints, endpoints), min_size=20, max_size=40)
    )
    bounds = data.draw(st.sampled_from(sorted(BOUNDS)))
    left = frame(f"v {kind}", *zip(points))
    right = frame(f"lo {kind}, hi {kind}", *intervals)
    result = ops.lookup_range(left, right, "v", ("lo", "hi"), bounds=bounds)
    assert_same_rows(result, naive_range_join(left, right, bounds))


@pytest.fixture
def mixed_widths(frame):
    """Return lookup points and mostly narrow intervals, some up to 15 orders of magnitude wider."""
    rng = random.Random(3)
    starts = [rng.randrange(10 ** rng.randint(3, 17)) for _ in range(400)]
    widths = [10 ** rng.choice([0, 1, 1, 1, 1, 2, 9, 16]) for _ in starts]
    points = [start + rng.randint(-1, 11) for start in starts]
    return (
        frame("v bigint", *zip(points), *zip(points[:9]), (None,)),
        frame("lo bigint, hi bigint", *((s, s + w) for s, w in zip(starts, widths))),
    )


def test_mixed_interval_widths_use_multiple_grid_levels(mixed_widths, either_size):
    left, right = mixed_widths
    grid = Grid.fitted_to(right, right.lo.cast("double"), right.hi.cast("double"))
    assert len(grid.levels) > 1 and grid.size < 500_000
    result = ops.lookup_range(left, right, "v", ("lo", "hi"))
    assert_same_rows(result, naive_range_join(left, right, "[)"))


@pytest.mark.parametrize("widest", [10**2, 10**17])
def test_range_lookup_returns_only_preferred_match(mixed_widths, either_size, widest):
    left, right = mixed_widths
    right = right.where(right.hi - right.lo <= widest)
    intervals = [tuple(row) for row in right.collect()]
    expected = [
        (
            v,
            *max(
                (i for i in intervals if v is not None and i[0] <= v < i[1]),
                default=(None,) * 2,
            ),
        )
        for (v,) in left.collect()
    ]
    assert_same_rows(
        ops.lookup_range(left, right, "v", ("lo", "hi"), prefer=["lo", "hi"]), expected
    )


def test_range_lookup_avoids_quadratic_comparisons_on_duplicate_intervals(
    spark, no_broadcast
):
    """100,000 lookup values fall just outside an interval shared by 100,000 rows."""
    ids_df = spark.range(300_000)
    right = ids_df.selectExpr("id", "if(id % 3 = 0, 0, id * 10) AS lo").withColumn(
        "hi", F.expr("lo + 3")
    )
    left = ids_df.selectExpr("if(id % 3 = 0 AND id > 0, 3, id * 10) AS v")
    result = ops.lookup_range(left, right, "v", ("lo", "hi"))
    assert_same_rows(
        result.agg(F.count("*"), F.count_distinct("id")), [(399_999, 300_000)]
    )


def test_null_endpoints_are_unbounded_only_when_open_ended(frame):
    left = frame("v int", (-99,), (5,), (None,))
    right = frame("lo int, hi int, name string", (None, 0, "below"), (0, None, "above"))
    default_df = ops.lookup_range(left, right, "v", ("lo", "hi"), values=["name"])
    unbounded_df = ops.lookup_range(
        left, right, "v", ("lo", "hi"), values=["name"], open_ended=True
    )
    assert_same_rows(default_df, [(-99, None), (5, None), (None, None)])
    assert_same_rows(unbounded_df, [(-99, "below"), (5, "above"), (None, None)])


@pytest.mark.parametrize("direction", ["prior", "next"])
@pytest.mark.parametrize("keyed", [True, False])
def test_asof_lookup_matches_brute_force(facts, frame, either_size, direction, keyed):
    rng = random.Random(8)
    versions = [
        (
            rng.choice([None, 1, 1, 4]),
            rng.choice([None, *range(20, 80, 9)]),
            i,
            rng.choice([None, i]),
        )
        for i in range(60)
    ]
    left = facts.withColumn("at", F.nullif("at", F.lit(50))).drop("id")
    sign = 1 if direction == "prior" else -1

    def find_asof_match(key, ts):
        candidates = [
            v for v in versions if None not in (ts, v[1]) and sign * v[1] <= sign * ts
        ]
        candidates = [
            v for v in candidates if not keyed or (key is not None and v[0] == key)
        ]
        return max(candidates, key=lambda v: (sign * v[1], v[2]), default=[None] * 4)[
            1:
        ]

    result = ops.lookup_asof(
        left,
        frame("k int, since bigint, version int, payload int", *versions),
        "at",
        "since",
        on=["k"] if keyed else [],
        values=["since", "version", "payload"],
        direction=direction,
        prefer=["version"],
    )
    assert_same_rows(result, [(*row, *find_asof_match(*row)) for row in left.collect()])


def test_asof_lookup_splits_hot_key_with_identical_timestamps(
    facts, frame, no_broadcast
):
    left = facts.withColumn("at", F.when(F.col("k") == 1, 5).otherwise(F.col("at")))
    result = ops.lookup_asof(
        left, frame("k int, since int", (1, 3)), "at", "since", on=["k"]
    )
    assert result.where("since = 3").count() == left.where("k = 1").count()
    assert max_partition_fraction(result) < 0.3
