"""Tests for job boundary conditions, defaults and tie-breaking, using hand-computed examples."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from loadwright.plans import checks, migration, orders, payments, staff, streams
from tests.support import assert_same_rows, write_sources

TAX_SLABS = (
    "slab_min slab_max tax_rate",
    (0.0, 100.0, 10.0),
    (100.0, 200.0, 20.0),
    (150.0, 200.0, 50.0),
)
RATE_VERSIONS = (
    "rate_id ccy eff_start eff_end rate",
    (1, "X", date(2024, 1, 1), date(2024, 1, 3), 2.0),
    (2, "X", date(2024, 1, 2), date(2024, 1, 3), 3.0),
)
THREE_DAY_TRANSACTIONS = (
    "tx_id batch_no tx_ts currency amount",
    (1, 1, datetime(2024, 1, 1), "X", Decimal(10)),
    (2, 1, datetime(2024, 1, 2, 23, 59, 59), "X", Decimal(10)),
    (3, 1, datetime(2024, 1, 3), "X", Decimal(10)),
    (4, 1, datetime(2024, 1, 1), "x", Decimal(10)),
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner that takes each source table as (space-separated columns, *rows)."""

    def run_job(job, columns, job_kwargs=None, **tables):
        records = {
            name: [dict(zip(header.split(), row)) for row in rows]
            for name, (header, *rows) in tables.items()
        }
        source_dir = str(write_sources(tmp_path, records))
        return job(spark, source_dir, **(job_kwargs or {})).select(columns.split())

    return run_job


def test_payroll_uses_highest_matching_slab_with_inclusive_lower_bound(run):
    employees = (
        "emp_id gross_sal active_flg",
        *(
            (5, 100.0, "Y"),
            (4, 150.0, "Y"),
            (3, 200.0, "Y"),
            (2, None, "Y"),
            (2, None, "Y"),
        ),
        *((1, 50.0, "y"), (0, 50.0, None)),
    )
    assert_same_rows(
        run(
            staff.payroll_load,
            "emp_sk emp_id net_sal",
            employees=employees,
            tax_slabs=TAX_SLABS,
        ),
        [(1, 2, 0.0), (2, 3, None), (3, 4, 75.0), (4, 5, 80.0)],
    )


def test_range_lookup_respects_inclusive_and_exclusive_bounds(run):
    tables = {"employees": ("emp_id gross_sal", (1, 100.0)), "tax_slabs": TAX_SLABS}
    assert_same_rows(
        run(staff.lookup_range_bounds, "bounds slab_min", **tables),
        [("[)", 100.0), ("(]", 0.0), ("[]", 0.0), ("[]", 100.0), ("()", None)],
    )


def test_mid_salary_bucket_has_inclusive_bounds(run):
    employees = "emp_id gross_sal", *enumerate([2999.99, 3000.0, 7000.0, 7000.01, None])
    assert_same_rows(
        run(staff.salary_bucket_load, "emp_id bucket", employees=employees),
        enumerate(["LOW", "MID", "MID", "HIGH"]),
    )


def test_tied_salaries_share_rank_and_nulls_sort_last(run):
    employees = (
        "emp_id gross_sal",
        (1, None),
        (2, 5.0),
        (4, 9.0),
        (3, 9.0),
        (3, 9.0),
        (5, None),
    )
    columns = "emp_id row_no sal_rank sal_dense_rank"
    assert_same_rows(
        run(staff.rank_within_department, columns, employees=employees),
        [(3, 1, 1, 1), (4, 2, 1, 1), (2, 3, 3, 2), (1, 4, 4, 3), (5, 5, 4, 3)],
    )


def test_sequences_sort_null_dates_first_and_avoid_int32_overflow(run):
    day = date(2024, 1, 1)
    feed = (
        "order_id batch_no order_date",
        (1, 2, day),
        (1, 1, day),
        (2, 1, None),
        (2, 1, None),
    )
    columns = "order_id batch_no order_sk batch_sk"
    int32_max = 2**31 - 1
    assert_same_rows(
        run(orders.sequence_from_start, columns, {"start": int32_max}, order_feed=feed),
        [
            (2, 1, int32_max, int32_max),
            (1, 1, 2**31, 2**31),
            (1, 2, 2**31 + 1, int32_max),
        ],
    )


def test_order_update_with_unknown_customer_is_ignored(run):
    feed = (
        "order_id batch_no customer_id",
        (7, 1, 1),
        (8, 1, 1),
        (7, 2, 99),
        (8, 2, 2),
        (3, 2, 1),
    )
    tables = {"order_feed": feed, "customer_master": ("customer_id", (1,), (2,))}
    assert_same_rows(
        run(orders.orders_enriched_load, "order_sk order_id customer_id", **tables),
        [(1, 7, 1), (2, 8, 2), (3, 3, 1)],
    )


def test_partition_moves_use_null_safe_month_comparison(run):
    days = date(2024, 1, 1), date(2024, 1, 31), None, None, date(2024, 2, 1)
    feed = "order_id batch_no order_date", *((1, n, day) for n, day in enumerate(days))
    moves_df = run(
        orders.upsert_partition_moves, "order_month n_moves", order_feed=feed
    )
    assert_same_rows(moves_df, [("2024-02", 2)])


def test_routes_orders_by_amount_and_quarantines_incomplete_orders(run):
    amounts = [*map(Decimal, ("2999.99", "3000", "7000", "7000.01")), None]
    rows = [(i, 1, date(2024, 1, 1), amount) for i, amount in enumerate(amounts)]
    feed = "order_id customer_id order_date amount", *rows
    assert_same_rows(
        run(streams.stream_order_routing, "order_id route", order_feed=feed),
        enumerate(["LOW", "MID", "MID", "HIGH", "QUARANTINE"]),
    )


def test_rate_effective_period_includes_start_and_excludes_end(run):
    tables = {"payments": THREE_DAY_TRANSACTIONS, "rates_hist": RATE_VERSIONS}
    assert_same_rows(
        run(payments.payment_rate_history_load, "tx_id rate_id", **tables),
        [(1, 1), (2, 1), (2, 2), (3, None), (4, None)],
    )
    assert_same_rows(
        run(streams.stream_payment_rates, "tx_id home_amount", **tables),
        [(1, 20.0), (2, 30.0), (3, 10.0), (4, 10.0)],
    )


def test_unknown_customers_are_inserted_into_dimension_in_batch_order(run):
    transactions = (
        "tx_id batch_no customer_id amount",
        *(
            (1, 1, 9, Decimal(1)),
            (1, 1, 9, Decimal(1)),
            (2, 2, 3, None),
            (3, 2, 9, Decimal(2)),
        ),
        (4, 2, None, Decimal(5)),
    )
    columns = "customer_sk customer_id added_in_batch n_payments total_amount"
    customers = "customer_id", (5,)
    assert_same_rows(
        run(
            payments.payment_star_load,
            columns,
            payments=transactions,
            customer_master=customers,
        ),
        [
            (0, None, None, 1, Decimal("5.00")),
            (1, 5, None, 0, None),
            (2, 9, 1, 2, Decimal("3.00")),
            (3, 3, 2, 1, None),
        ],
    )


def test_run_level_hints_override_fix_pass_hints(run):
    # Synthetic response containing only the keywords that the rules match on.
    response = "```python\nx\n```\n```sql\nmerge into t using s on t.own = s.own\n```"
    outputs = (
        "output_id doc_id stage attempt intended_logic response",
        *(
            (i, 1, stage, 1, "MERGE_KEYS=own", response)
            for i, stage in enumerate(["draft", "fix"])
        ),
    )
    default_count, override_count = (
        run(
            migration.fix_pass_scores, "n_findings", job_kwargs, model_outputs=outputs
        ).first()[0]
        for job_kwargs in ({}, {"merge_keys": ["other"]})
    )
    assert override_count > default_count


def test_rejects_join_type_without_customer_columns(run):
    with pytest.raises(ValueError, match="no customer side"):
        run(payments.join_full_outer, "side", {"how": "left_semi"})


def test_all_load_configs_are_validated_before_any_load_runs(run, spark, warehouse):
    loads = [
        {"source_name": name, "merge_keys": ["emp_id"]}
        for name in ("employees", "payments")
    ]
    with pytest.raises(ValueError, match="unknown columns"):
        run(
            checks.configured_load_run,
            "rows_read",
            {"warehouse": warehouse, "loads": loads},
        )
    assert spark.catalog.listTables(warehouse.database) == []
