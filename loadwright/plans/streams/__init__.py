"""Streaming loads."""

from loadwright.plans.streams.loads import (
    stream_daily_totals,
    stream_employee_upsert,
    stream_mapping_catalog,
    stream_order_routing,
    stream_payment_rates,
)

__all__ = [
    "stream_daily_totals",
    "stream_employee_upsert",
    "stream_mapping_catalog",
    "stream_order_routing",
    "stream_payment_rates",
]
