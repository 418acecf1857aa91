"""Tests for job properties: error bounds, side outputs, idempotency and query plans."""

from __future__ import annotations

import inspect
import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loadwright.concurrency import run_in_parallel
from loadwright.mappings import type_model
from loadwright.plans import all_jobs, migration, payments, staff
from loadwright.plans.orders.merges import load_tracked_orders
from loadwright.sources import read_source
from loadwright.warehouse import KeyCounter, Warehouse
from tests.brute_force import EXPECTED
from tests.support import (
    assert_same_rows,
    equivalent_sql,
    physical_plan,
    read_records,
    run_sql,
)

JOBS = all_jobs()
PARAMETRIZE_SOURCES = pytest.mark.parametrize(
    "source", ["ordinary", "awkward", "empty"]
)
IDEMPOTENT_LOADS = (
    "conversion_handover",
    "fact_enriched_load",
    "mapping_catalog_build",
    "orders_enriched_load",
    "payment_star_load",
    "payroll_incremental_merge",
    "payroll_load",
    "sequence_across_loads",
    "update_strategy_load",
    "upsert_running_totals",
)


def read_table(warehouse, name):
    return warehouse.spark.table(warehouse.qualified(name))


@PARAMETRIZE_SOURCES
def test_distinct_estimates_are_within_five_percent(spark, sources, source):
    records = read_records(sources[source], "payments")
    result = payments.approx_key_counts(spark, str(sources[source])).collect()
    assert len(result) == 4 * len({record["batch_no"] for record in records})
    for batch, column, n_non_null, batch_estimate, cumulative_estimate in result:
        non_null = [record for record in records if record[column] is not None]
        batch_values = [
            record[column] for record in non_null if record["batch_no"] == batch
        ]
        cumulative_values = {
            record[column] for record in non_null if record["batch_no"] <= batch
        }
        assert n_non_null == len(batch_values)
        assert batch_estimate == pytest.approx(len(set(batch_values)), rel=0.05)
        assert cumulative_estimate == pytest.approx(len(cumulative_values), rel=0.05)


@PARAMETRIZE_SOURCES
def test_percentiles_are_input_values_within_rank_error(spark, sources, source):
    amounts = defaultdict(list)
    for record in read_records(sources[source], "payments"):
        if record["amount"] is not None:
            amounts[record["currency"]].append(record["amount"])
    result = payments.approx_amount_quantiles(spark, str(sources[source])).collect()
    assert len(result) == 5 * len(amounts)
    for currency, pct, n, amount in result:
        ordered = sorted(amounts[currency])
        ranks = range(
            bisect_left(ordered, amount) + 1, bisect_right(ordered, amount) + 1
        )
        assert n == len(ordered)
        assert min(abs(rank - n * pct / 100) for rank in ranks) <= 0.001 * n + 1


@PARAMETRIZE_SOURCES
def test_sparse_keys_are_unique_and_stable(spark, sources, source):
    keyed_df = payments.sequence_sparse(spark, str(sources[source]))
    rows = keyed_df.collect()
    assert len({row.row_sk for row in rows if row.row_sk >= 0}) == len(rows)
    assert_same_rows(keyed_df.repartition(3), rows)
    _, expected = run_sql(
        "SELECT tx_id, batch_no, amount FROM payments", sources[source]
    )
    assert_same_rows([row[1:] for row in rows], expected)


class FailingKeyCounter(KeyCounter):
    """Key counter that fails after reserving keys, before they are assigned to rows."""

    def reserve(self, count):
        raise OSError(f"made-up outage after reserving {super().reserve(count)}")


def test_failed_batch_leaves_target_rows_and_keys_unchanged(spark, sources, warehouse):
    feed_df = read_source(spark, str(sources["awkward"]), "order_feed").where(
        "batch_no < 11"
    )
    counter = KeyCounter(warehouse, "counter")
    load_tracked_orders(feed_df.where("batch_no = 2"), warehouse, counter)
    before = read_table(warehouse, "orders_tracked").collect()
    with pytest.raises(OSError, match="made-up"):
        load_tracked_orders(feed_df, warehouse, FailingKeyCounter(warehouse, "counter"))
    assert_same_rows(read_table(warehouse, "orders_tracked"), before)
    after = load_tracked_orders(feed_df, warehouse, counter).read().collect()
    assert {row[:2] for row in before} < {row[:2] for row in after}


@PARAMETRIZE_SOURCES
def test_type_model_predicts_only_training_labels(spark, sources, source):
    rows = migration.transformation_type_model(spark, str(sources[source])).collect()
    training_labels = {row.declared_type for row in rows if not row.held_out} - {None}
    assert {row.predicted_type for row in rows} <= training_labels
    assert all(row.held_out == (row.doc_id % 5 == 0) for row in rows)
    assert_same_rows(
        migration.transformation_type_model(spark, str(sources[source])), rows
    )


def test_type_model_beats_prefix_baseline_on_held_out_documents(spark, data_root):
    exports_df = read_source(spark, str(data_root / "sf0.01"), "mapping_exports")
    predictions_df = type_model.predict_types(exports_df, F.col("doc_id") % 5 == 0)
    report = type_model.held_out_accuracy(predictions_df).first()
    assert report.n_held_out >= 100
    assert report.model_accuracy > report.baseline_accuracy > 0.5


def test_type_model_falls_back_to_prefix_baseline_beyond_max_types(spark, data_root):
    exports_df = read_source(spark, str(data_root / "sf0.01"), "mapping_exports")
    rows = type_model.predict_types(
        exports_df, F.col("doc_id") % 5 == 0, max_types=1
    ).collect()
    assert len({row.predicted_type for row in rows}) > 1
    assert all(row.predicted_type == row.baseline_type for row in rows)


def test_type_model_predicts_null_without_training_rows(spark, sources):
    exports_df = read_source(spark, str(sources["ordinary"]), "mapping_exports")
    predictions_df = type_model.predict_types(exports_df, F.lit(True))
    assert_same_rows(predictions_df.select("predicted_type").distinct(), [(None,)])


@pytest.fixture(scope="module")
def reruns(spark, sources):
    """Run each idempotent load twice and return the rows from both runs, keyed by job name."""

    def run_twice(name):
        args = spark, str(sources["awkward"]), Warehouse.scratch(spark)
        return [JOBS[name](*args).drop("load_ts").collect() for _ in range(2)]

    return dict(
        zip(IDEMPOTENT_LOADS, run_in_parallel(spark, run_twice, IDEMPOTENT_LOADS))
    )


@pytest.mark.parametrize("name", IDEMPOTENT_LOADS)
def test_load_is_idempotent(reruns, name):
    assert_same_rows(*reruns[name])


def test_payroll_load_appends_with_new_keys_and_audits_each_run(
    spark, sources, warehouse
):
    source_dir = str(sources["awkward"])
    initial_rows = staff.payroll_load(spark, source_dir, warehouse, "pay").collect()
    all_rows = staff.payroll_load(
        spark, source_dir, warehouse, "pay", "append"
    ).collect()
    assert sorted(row.emp_sk for row in all_rows) == list(
        range(1, 2 * len(initial_rows) + 1)
    )
    assert len({row.load_ts for row in initial_rows} - {None}) == 1

    runs = read_table(warehouse, "audit_log").orderBy("ts").collect()
    assert [(run.status, run.issues_json) for run in runs] == [("ok", "[]")] * 2
    metrics = json.loads(runs[0].metrics_json)
    assert metrics["rows_pay"] == len(initial_rows)
    assert metrics["bucket_MID"] == sum(
        25000 <= row.gross_sal < 50000 for row in initial_rows
    )


def test_incremental_merge_continues_key_sequence_after_full_load(
    spark, sources, warehouse
):
    n_loaded = staff.payroll_load(spark, str(sources["awkward"]), warehouse).count()
    merged_df = staff.payroll_incremental_merge(
        spark, str(sources["awkward"]), warehouse
    )
    _, sql_rows = run_sql(
        equivalent_sql(staff.payroll_incremental_merge), sources["awkward"]
    )
    # The reference SQL assumes an empty target. Here, rows matching the full load are updates.
    expected = [
        (*row[:-1], "DD_UPDATE") if row[0] <= n_loaded else row for row in sql_rows
    ]
    assert_same_rows(merged_df, expected)


def test_update_strategy_load_accounts_for_every_change(spark, sources, warehouse):
    for _ in range(2):
        staff.update_strategy_load(spark, str(sources["awkward"]), warehouse)
    counts = json.loads(read_table(warehouse, "audit_log").first().metrics_json)
    assert sum(counts.values()) == len(
        read_records(sources["awkward"], "employee_changes")
    )
    assert read_table(warehouse, "staff_rejects").count() == counts["rejected"]


def test_csv_ingest_writes_valid_and_quarantined_records(spark, sources, warehouse):
    rows = staff.csv_ingest_quarantine(
        spark, str(sources["awkward"]), warehouse
    ).collect()
    status_counts = Counter(row.status for row in rows)
    quarantine_df = read_table(warehouse, "staff_intake_quarantine")
    assert read_table(warehouse, "staff_intake").count() == status_counts["ok"] == 7
    assert quarantine_df.count() == status_counts["bad"]
    assert quarantine_df.columns == ["line_id", "file_name", "line"]


@pytest.mark.parametrize(
    "name",
    [
        "converted_revenue_monthly",
        "join_full_outer",
        "lookup_asof_next",
        "lookup_asof_prior",
        "lookup_range_bounds",
        "lookup_range_large",
        "orders_enriched_load",
        "payroll_department_totals",
        "upsert_all_columns",
    ],
)
def test_lookup_results_match_with_and_without_broadcast(spark, sources, request, name):
    with_broadcast = JOBS[name](spark, str(sources["awkward"])).collect()
    request.getfixturevalue("no_broadcast")
    without_broadcast = JOBS[name](spark, str(sources["awkward"]))
    assert_same_rows(without_broadcast, with_broadcast)
    assert "NestedLoop" not in physical_plan(without_broadcast)
    assert "Cartesian" not in physical_plan(without_broadcast)


@pytest.mark.parametrize(
    "name", ["lookup_asof_next", "lookup_range_bounds", "lookup_range_large"]
)
def test_small_range_tables_use_broadcast_hash_join(spark, sources, name):
    plan = physical_plan(JOBS[name](spark, str(sources["ordinary"])))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "name", ["rank_global", "lookup_asof_prior", "converted_revenue_monthly"]
)
def test_unused_wide_columns_are_pruned(spark, sources, name):
    assert "memo" not in physical_plan(JOBS[name](spark, str(sources["ordinary"])))


@pytest.mark.parametrize(
    "name",
    [
        "field_lineage_paths",
        "mapping_fields",
        "mapping_logic",
        "mapping_connector_check",
    ],
)
def test_documents_are_parsed_once(spark, sources, name):
    assert (
        physical_plan(JOBS[name](spark, str(sources["ordinary"]))).count("MapInArrow")
        == 1
    )


def test_analyses_return_same_rows_from_stored_catalog(spark, sources, warehouse):
    source_dir = str(sources["awkward"])
    migration.mapping_catalog_build(spark, source_dir, warehouse)

    def check_job(name):
        result = JOBS[name](spark, source_dir, catalog=warehouse)
        assert "mapping_exports" not in physical_plan(result)
        expected = EXPECTED[name](sources["awkward"]) if name in EXPECTED else None
        assert_same_rows(result, expected or JOBS[name](spark, source_dir).collect())

    names = [
        name
        for name, job in JOBS.items()
        if "catalog" in inspect.signature(job).parameters
    ]
    assert len(run_in_parallel(spark, check_job, names)) > 20


def test_handover_writes_open_findings_and_review_issues(spark, sources, warehouse):
    rows = migration.conversion_handover(
        spark, str(sources["ordinary"]), warehouse
    ).collect()
    for table, count_col in (
        ("findings", "n_findings"),
        ("review_issues", "n_review_issues"),
    ):
        counts_df = read_table(warehouse, f"handover_{table}").groupBy("doc_id").count()
        assert_same_rows(
            counts_df, [(row.doc_id, row[count_col]) for row in rows if row[count_col]]
        )
    code_df = read_table(warehouse, "handover_code").where("target_fields > 0")
    assert code_df.count() == code_df.where("size(target_schemas) > 0").count() > 0
