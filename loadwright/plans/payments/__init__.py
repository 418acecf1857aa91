"""Jobs for the payment fact table."""

from loadwright.plans.payments.keys import (
    rank_global,
    sequence_across_loads,
    sequence_per_group,
    sequence_sparse,
)
from loadwright.plans.payments.loads import (
    fact_enriched_load,
    payment_rate_history_load,
    payment_rate_load,
    route_overlapping_groups,
    sorted_export,
    upsert_running_totals,
    write_partitioned,
)
from loadwright.plans.payments.lookups import (
    converted_revenue_monthly,
    join_full_outer,
    lookup_asof_next,
    lookup_asof_prior,
    lookup_point_coverage,
    lookup_range_large,
)
from loadwright.plans.payments.reports import (
    aggregate_global,
    aggregate_grouped,
    approx_amount_quantiles,
    approx_hot_keys,
    approx_key_counts,
    profile_stages,
    top_payments,
)
from loadwright.plans.payments.star import payment_star_load

__all__ = [
    "aggregate_global",
    "aggregate_grouped",
    "approx_amount_quantiles",
    "approx_hot_keys",
    "approx_key_counts",
    "converted_revenue_monthly",
    "fact_enriched_load",
    "join_full_outer",
    "lookup_asof_next",
    "lookup_asof_prior",
    "lookup_point_coverage",
    "lookup_range_large",
    "payment_rate_history_load",
    "payment_rate_load",
    "payment_star_load",
    "profile_stages",
    "rank_global",
    "route_overlapping_groups",
    "sequence_across_loads",
    "sequence_per_group",
    "sequence_sparse",
    "sorted_export",
    "top_payments",
    "upsert_running_totals",
    "write_partitioned",
]
