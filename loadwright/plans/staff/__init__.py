"""Jobs for the staff extract and its change log."""

from loadwright.plans.staff.change_log import (
    employee_history_load,
    reconcile_source_target,
    update_strategy_load,
    update_strategy_rejects,
)
from loadwright.plans.staff.extract import (
    active_split_load,
    csv_ingest_quarantine,
    derive_columns_ordered,
    lookup_range_bounds,
    rank_within_department,
    route_counts,
    salary_bucket_load,
    union_by_name,
)
from loadwright.plans.staff.payroll import (
    month_end_payroll,
    net_pay_staging,
    payroll_department_totals,
    payroll_incremental_merge,
    payroll_load,
)
from loadwright.plans.staff.upserts import (
    upsert_all_columns,
    upsert_selected_columns,
    upsert_update_only,
    upsert_with_fallback,
)

__all__ = [
    "active_split_load",
    "csv_ingest_quarantine",
    "derive_columns_ordered",
    "employee_history_load",
    "lookup_range_bounds",
    "month_end_payroll",
    "net_pay_staging",
    "payroll_department_totals",
    "payroll_incremental_merge",
    "payroll_load",
    "rank_within_department",
    "reconcile_source_target",
    "route_counts",
    "salary_bucket_load",
    "union_by_name",
    "update_strategy_load",
    "update_strategy_rejects",
    "upsert_all_columns",
    "upsert_selected_columns",
    "upsert_update_only",
    "upsert_with_fallback",
]
