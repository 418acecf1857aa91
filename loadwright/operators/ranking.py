"""Per-group or global ranks and surrogate key sequences, without a single-task bottleneck."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.columns import column
from loadwright.functions.ordering import Order, parse_sort_keys
from loadwright.operators import windows
from loadwright.operators.aggregation import latest_per_key
from loadwright.operators.windows import SlicedWindow
from loadwright.scratch import stage

RANK_METHODS = {
    "row_number": windows.row_number,
    "rank": windows.rank,
    "dense_rank": windows.dense_rank,
}


def rank_rows(
    frame: DataFrame,
    ranks: Mapping[str, str],
    order_by: Order,
    partition_by: Sequence[str] = (),
    *,
    break_ties_by: Order = (),
    unique_by: Sequence[str] = (),
    sample_from: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add bigint rank columns, given as ``{column: method}``.

    The methods are ``row_number``, ``rank`` and ``dense_rank``. Row numbers are deterministic
    only if the sort order has no ties.

    Args:
        break_ties_by: extra sort keys for row numbers only. All ranks still share one shuffle.
        unique_by: deduplicate on these columns, which must include the partition and order
            columns. This saves one shuffle compared with deduplicating first.
        sample_from: a cheaper DataFrame with the same key distribution. For row numbers, pass it
            only if ``frame`` has no large groups of tied rows.
        row_count: the row count of the DataFrame being sampled, if known.
    """
    unknown = sorted(set(ranks.values()) - set(RANK_METHODS))
    if unknown:
        raise ValueError(f"unknown rank methods {unknown}; use {list(RANK_METHODS)}")
    order = parse_sort_keys(order_by)
    tiebreakers = parse_sort_keys(break_ties_by)
    methods = RANK_METHODS | {
        "row_number": lambda: windows.row_number([*order, *tiebreakers])
    }
    measures = {name: methods[method]() for name, method in ranks.items()}
    sample_source = frame if sample_from is None else sample_from
    window = SlicedWindow.fitted_to(sample_source, partition_by, order, row_count)
    row_number_measures = {
        name: m for name, m in measures.items() if not m.same_for_ties
    }
    if not (row_number_measures and window.has_hot_ties and sample_from is None):
        return window.compute(frame, measures, unique_by)
    if unique_by:
        deduplicated = latest_per_key(frame, unique_by)
        return rank_rows(
            deduplicated, ranks, order, partition_by, break_ties_by=tiebreakers
        )

    # Materialize a unique ID as a tiebreaker so large groups of ties can be split across tasks.
    with_id = stage(add_sparse_key(frame, "_tie")).frame
    tiebreak_window = SlicedWindow.fitted_to(
        with_id, partition_by, [*order, *tiebreakers, "_tie"]
    )
    numbered = tiebreak_window.compute(with_id, row_number_measures)
    rank_measures = {name: m for name, m in measures.items() if m.same_for_ties}
    ranked = (
        window.compute(stage(numbered).frame, rank_measures)
        if rank_measures
        else numbered
    )
    return ranked.select(
        [column(name) for name in dict.fromkeys([*frame.columns, *ranks])]
    )


def add_sequence(
    frame: DataFrame,
    name: str,
    order_by: Order,
    partition_by: Sequence[str] = (),
    start: int = 1,
    **options: Any,
) -> DataFrame:
    """Add a consecutive bigint key from ``start``, restarting for each ``partition_by`` group.

    ``options`` are passed to :func:`rank_rows`.
    """
    numbered = rank_rows(frame, {name: "row_number"}, order_by, partition_by, **options)
    return numbered.withColumn(name, column(name) + F.lit(start - 1))


def add_sparse_key(frame: DataFrame, name: str) -> DataFrame:
    """Add a unique, non-consecutive 64-bit key without a shuffle.

    The keys are stable only once materialized: recomputing the DataFrame may change them.
    """
    return frame.withColumn(name, F.monotonically_increasing_id())
