"""Tests for skew handling in joins, merges and chained windows when broadcasting is unavailable."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from loadwright.operators import (
    MergeRule,
    join_tables,
    lookup_range,
    merge_rows,
    rank_rows,
)
from loadwright.operators.merge import build_insert_rows, revised_rows
from loadwright.operators.sketches import estimate_distinct_counts
from loadwright.operators.skew import salt_bucket_count
from loadwright.operators.windows import SlicedWindow, last_before
from loadwright.plans import orders, staff
from loadwright.scratch import stage
from loadwright.sizes import input_bytes
from tests.support import (
    assert_same_rows,
    max_partition_fraction,
    physical_plan,
    setting,
)

N = 20_000


def test_join_salts_single_partition_string_input(spark, frame, no_broadcast):
    left = spark.range(N, numPartitions=1).selectExpr("'hot' AS k", "string(id) AS v")
    joined_df = join_tables(
        stage(left).frame, frame("k string, w int", ("hot", 1)), ["k"], "left"
    )
    assert max_partition_fraction(joined_df) < 0.4


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_salts_right_side_hot_key(spark, frame, no_broadcast, how):
    right = spark.range(N).selectExpr("if(id % 4 = 0, NULL, 1) AS k", "id AS w")
    left = frame("k int, v int", (1, 1), (1, 2), (2, 3), (None, 4))
    joined_df = join_tables(left, right, ["k"], how)
    unmatched = [(3, 1, 0), (4, 1, 0)] if how == "left" else []
    counts_df = joined_df.groupBy("v").agg(F.count("*"), F.count_distinct("w"))
    assert_same_rows(counts_df, [(1, 15_000, 15_000), (2, 15_000, 15_000), *unmatched])
    assert max_partition_fraction(joined_df) < 0.4


def test_join_keeps_all_matches_when_both_sides_are_skewed(spark, no_broadcast):
    left = spark.range(2000).selectExpr("if(id < 1500, 0, id) AS k", "id AS v")
    right = spark.range(1800).selectExpr("if(id < 1600, 0, id) AS k", "id AS w")
    joined_df = join_tables(left, right, ["k"], "left")
    n_matches = 1500 * 1600 + 200
    assert_same_rows(
        joined_df.agg(F.count("*"), F.count("w")), [(n_matches + 300, n_matches)]
    )


def test_salt_bucket_count_is_sized_per_hot_key(spark):
    buckets_df = spark.range(3).select(
        "id", salt_bucket_count(F.col("id"), {0: 100, 1: 2})
    )
    assert_same_rows(buckets_df, [(0, 128), (1, 4), (2, 1)])


def test_merge_salts_equi_join_keys_from_condition(spark, frame, no_broadcast):
    target = stage(spark.range(N).selectExpr("1 AS k", "id AS v")).frame
    rule = MergeRule(
        condition="s.other + 1 = t.k AND t.v > 5", update={"v": "0"}, insert={}
    )
    updated_df = revised_rows(target, frame("other bigint", (0,)), rule)
    assert updated_df.where("v = 0").count() == N - 5
    assert max_partition_fraction(updated_df) < 0.4


def test_merge_salts_unmatched_hot_source_key(spark, frame, no_broadcast):
    target = frame("k bigint, v bigint", (0, -1), (-5, -1), (None, -1))
    source = spark.range(N).selectExpr("least(id, 100) AS k", "id AS v")
    rule = MergeRule(keys=["k"])
    assert "_right_lane" in physical_plan(revised_rows(target, source, rule))
    assert_same_rows(
        merge_rows(target, source, rule), [(-5, -1), (None, -1), *source.collect()]
    )


@pytest.mark.parametrize(
    "rule, new_keys",
    [
        (MergeRule(keys=["K"]), [2]),
        (MergeRule(keys=["k"], condition="t.active AND t.K >= 0"), [0, 2]),
        (MergeRule(condition="t.k = s.k AND active"), [0, 2]),
    ],
)
def test_hot_target_keys_are_deduplicated_before_finding_inserts(
    spark, frame, no_broadcast, rule, new_keys
):
    target = stage(
        spark.range(N).selectExpr("id % 2 AS k", "k = 1 AS active", "id AS v")
    ).frame
    inserts_df = build_insert_rows(target, frame("k bigint", (0,), (1,), (2,)), rule)
    assert "HashAggregate" in physical_plan(inserts_df)
    assert sorted(row.k for row in inserts_df.collect()) == new_keys


def test_missing_target_key_column_raises_at_any_size(frame, either_size):
    with pytest.raises(AnalysisException):
        build_insert_rows(
            frame("v int", (1,)), frame("k int, v int", (1, 1)), MergeRule(keys=["k"])
        )


@pytest.mark.parametrize(
    "condition", ["t.k = s.k OR t.v = s.v", "t.k < s.k", "t.k = 1"]
)
def test_merge_rejects_non_equi_join_condition(frame, condition):
    df = frame("k int, v int", (1, 1))
    with pytest.raises(ValueError, match="no equality"):
        merge_rows(df, df, MergeRule(condition=condition))


@pytest.mark.parametrize("value, is_broadcast", [("id", True), ("array(id)", False)])
def test_only_fixed_width_summaries_are_broadcast_without_size_check(
    spark, no_broadcast, value, is_broadcast
):
    window = SlicedWindow.fitted_to(spark.range(N), [], ["id"])
    lagged_df = window.compute(spark.range(N), {"x": last_before(F.expr(value))})
    assert ("BroadcastExchange" in physical_plan(lagged_df)) == is_broadcast
    assert lagged_df.where("x IS NULL").count() == 1


def test_many_batch_sketches_are_merged_in_parallel(spark, either_size):
    feed_df = spark.range(N).selectExpr("int(id / 5) AS batch", "id % 15000 AS k")
    counts_df = estimate_distinct_counts(feed_df, "batch", ["k"])
    estimates = dict(counts_df.select("batch", "approx_distinct_to_date").collect())
    exact = {batch: min(5 * (batch + 1), 15_000) for batch in range(N // 5)}
    assert estimates == pytest.approx(exact, rel=0.03)
    assert max_partition_fraction(counts_df) < 0.6


def test_broadcast_size_estimate_accounts_for_interval_replication(spark):
    intervals = stage(
        spark.range(2000).selectExpr("id * 9 AS low", "id * 9 + 100 AS high")
    ).frame

    def is_broadcast(size_multiplier):
        threshold = str(int(size_multiplier * input_bytes(intervals)))
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
            result = lookup_range(spark.range(N), intervals, "id", ("low", "high"))
            return "BroadcastExchange" in physical_plan(result)

    assert is_broadcast(500) and not is_broadcast(3)


@pytest.mark.parametrize(
    "job", [staff.rank_within_department, orders.sequence_from_start]
)
def test_window_is_computed_once(spark, data_root, job):
    with setting(spark, "spark.sql.shuffle.partitions", "200"):
        result = job(spark, str(data_root / "sf0.1"))
        plan = physical_plan(result)
        assert plan.count("FileScan") == 2 and plan.count("row_number()") == 1
        assert max_partition_fraction(result) < 0.06


@pytest.mark.parametrize("distinct_values", [2, 1000])
def test_tiebreaker_applies_to_row_number_but_not_rank(spark, distinct_values):
    df = spark.range(4000).selectExpr("id", f"id % {distinct_values} AS v")
    ranks = {"n": "row_number", "r": "rank", "d": "dense_rank"}
    ranked_df = rank_rows(
        df.union(df),
        ranks,
        ["v"],
        break_ties_by=[("id", "desc")],
        unique_by=["id", "v"],
    )
    n_tied = 4000 // distinct_values
    expected = [
        (i, v, v * n_tied + n_tied - i // distinct_values, v * n_tied + 1, v + 1)
        for i, v in df.collect()
    ]
    assert_same_rows(ranked_df, expected)
