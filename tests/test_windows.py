"""Compare sliced windows, ranks, sequences and sorts with Spark's single-task equivalents."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loadwright import operators as ops
from loadwright.functions.ordering import parse_sort_keys
from loadwright.operators import windows
from loadwright.operators.windows import SlicedWindow
from tests.support import (
    assert_same_rows,
    max_partition_fraction,
    physical_plan,
    setting,
)

NUM_ROWS = 18_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return data with ties and edge cases; `grp` is 'hot' in 1/3 of rows and null in 1/5."""
    return spark.range(NUM_ROWS, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 > 2 THEN string(id % 700) END AS grp",
        "CASE WHEN id % 5 < 2 THEN 7 WHEN id % 11 > 0 THEN hash(id) % 900 END AS tied",
        """get(array('', 'a"\\\\', 'é', '～', '\U0001f33f', string(id)), int(id % 7)) AS text""",
        "get(array(double('NaN'), double('inf'), -0.0D, 0.0D, id / 7), int(id % 13 % 6)) AS real",
        "timestamp_micros(hash(id) * 1000003L) AS time",
        "date_from_unix_date(hash(id) % 9000000) AS far_day",
        "unhex(md5(string(id % 5000))) AS bytes",
        "CAST(hash(id, 1) / 100 AS decimal(14, 2)) AS money",
    )


def reference_window(partition_by, order_by):
    return Window.partitionBy(*partition_by).orderBy(
        *[key.order() for key in parse_sort_keys(order_by)]
    )


@pytest.mark.parametrize("groups", [[], ["grp"]])
@pytest.mark.parametrize(
    "order",
    [
        ["tied"],
        [("tied", "DESC"), ("text", "asc_nulls_last")],
        [("real", "desc_nulls_first")],
        ["time"],
        ["far_day"],
        ["bytes"],
        [("text", "desc"), "money"],
    ],
)
def test_ranks_match_native_window(skewed, groups, order):
    ranked_df = ops.rank_rows(skewed, {"r": "rank", "d": "dense_rank"}, order, groups)
    numbered_df = ops.rank_rows(
        ranked_df, {"n": "row_number"}, [*order, "id"], groups, sample_from=skewed
    )
    window = reference_window(groups, order)
    tiebreak_window = reference_window(groups, [*order, "id"])
    expected_df = skewed.select(
        "id",
        F.rank().over(window),
        F.dense_rank().over(window),
        F.row_number().over(tiebreak_window),
    )
    assert_same_rows(numbered_df.select("id", "r", "d", "n"), expected_df.collect())


@pytest.mark.parametrize("groups", [[], ["grp"]])
@pytest.mark.parametrize("direction", ["asc", "desc"])
def test_running_measures_match_native_window(skewed, groups, direction):
    order = [("tied", direction), ("id", direction)]
    sparse_id = F.when(F.col("id") % 4001 == 0, F.col("id"))
    money = F.col("money")
    measures = {
        "count": windows.running_count(money > 0),
        "max": windows.max_before(money),
        "last": windows.last_before(sparse_id),
        "next": windows.next_value(F.col("text")),
    }
    actual_df = SlicedWindow.fitted_to(skewed, groups, order).compute(skewed, measures)
    window = reference_window(groups, order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "id",
        F.count_if(money > 0).over(window),
        F.max(money).over(preceding_window),
        F.last(sparse_id, True).over(preceding_window),
        F.lead("text").over(window),
    )
    assert_same_rows(actual_df.select("id", *measures), expected_df.collect())


def test_unrepresentative_sample_does_not_affect_results(skewed):
    biased_sample_df = skewed.where("id > 15000").withColumn("grp", F.lit("3"))
    for groups in ([], ["grp"]):
        numbered_df = ops.add_sequence(
            skewed, "n", ["id"], groups, sample_from=biased_sample_df
        )
        expected_df = skewed.select(
            "id", F.row_number().over(reference_window(groups, ["id"]))
        )
        assert_same_rows(numbered_df.select("id", "n"), expected_df.collect())


def test_row_numbers_are_gap_free_within_large_ties(skewed):
    ranked_df = ops.rank_rows(skewed, {"n": "row_number", "r": "rank"}, ["tied"])
    rows = sorted(ranked_df.select("n", "r").collect())
    assert [row.n for row in rows] == list(range(1, NUM_ROWS + 1))
    assert [row.r for row in rows] == sorted(row.r for row in rows)


@pytest.mark.parametrize(
    ("method", "groups", "order"),
    [("row_number", [], "id"), ("row_number", ["grp"], "id"), ("rank", [], "tied")],
)
def test_skewed_groups_and_ties_are_split_across_partitions(
    skewed, method, groups, order
):
    ranked_df = ops.rank_rows(skewed, {"n": method}, [order], groups)
    assert "SinglePartition" not in physical_plan(ranked_df)
    assert max_partition_fraction(ranked_df) < 0.3


@pytest.mark.parametrize("groups", [[], ["grp"], ["money"]])
@pytest.mark.parametrize("copies", [3, NUM_ROWS])
def test_deduplication_adds_shuffle_only_for_hot_keys(skewed, groups, copies):
    df = skewed.select("id", "grp", "money")
    duplicates_df = df.where("id = 6").withColumn(
        "_", F.explode(F.sequence(F.lit(1), F.lit(copies)))
    )
    input_df = df.union(duplicates_df.drop("_"))
    numbered_df = ops.add_sequence(
        input_df, "n", ["id"], groups, unique_by=input_df.columns
    )
    expected_df = df.withColumn(
        "n", F.row_number().over(reference_window(groups, ["id"]))
    )
    assert ("Exchange hashpartitioning(id#" in physical_plan(numbered_df)) == (
        copies == NUM_ROWS
    )
    assert_same_rows(numbered_df, expected_df.collect())


def test_sliced_window_scales_to_many_slices(spark):
    df = spark.range(600_000).selectExpr("id", "string(id % 3) AS a", "id % 1000 AS b")
    with setting(spark, "spark.sql.shuffle.partitions", "300"):
        window = SlicedWindow.fitted_to(df, ["a"], ["b", "id"])
    assert len(window.pivots) > 1000
    numbered_df = window.compute(df, {"n": windows.row_number()})
    assert_same_rows(
        numbered_df.agg(F.count_distinct("a", "n"), F.max("n")), [(600_000, 200_000)]
    )


def test_sequence_exceeds_int32_max_without_overflow(frame):
    df = frame("g int, v int", (1, 3), (1, 1), (2, 2))
    numbered_df = ops.add_sequence(df, "k", ["v"], ["g"], start=2**31 - 1)
    assert_same_rows(numbered_df, [(1, 1, 2**31 - 1), (1, 3, 2**31), (2, 2, 2**31 - 1)])


@pytest.mark.parametrize(
    ("ranks", "order"),
    [({"n": "rank"}, []), ({"n": "best"}, ["v"]), ({"n": "rank"}, [("v", "up")])],
)
def test_rank_rows_rejects_invalid_arguments(frame, ranks, order):
    with pytest.raises(ValueError):
        ops.rank_rows(frame("v int"), ranks, order)


def test_sort_directions(frame):
    df = frame("v int", (2,), (None,), (1,))
    assert ops.sort_rows(df, [("v", "ASC_nulls_last")]).collect() == [
        (1,),
        (2,),
        (None,),
    ]
    assert ops.sort_rows(df, []) is df


def test_top_rows_deduplicates_before_limit_when_distinct(frame):
    df = frame("v int", *[(9,)] * 50, (8,), (7,))
    assert_same_rows(
        ops.top_rows(df, [("v", "desc")], 2, distinct=True), [(1, 9), (2, 8)]
    )
    assert_same_rows(ops.top_rows(df, [("v", "desc")], 2), [(1, 9), (2, 9)])


def test_exported_files_are_sorted_and_balanced(spark, skewed, tmp_path):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        df = skewed.select("id", "tied").dropna()
        returned_rows = ops.export_sorted(
            df, [("tied", "desc")], str(tmp_path / "out")
        ).collect()
    rows_by_file = [
        pq.read_table(path).to_pylist()
        for path in sorted(tmp_path.glob("out/*.parquet"))
    ]
    written_rows = [row for file_rows in rows_by_file for row in file_rows]
    assert [row["tied"] for row in written_rows] == sorted(
        (row.tied for row in returned_rows), reverse=True
    )
    assert [row["id"] for row in written_rows] == [
        row.id for row in sorted(returned_rows)
    ]
    assert max(map(len, rows_by_file)) < 0.3 * len(written_rows)
