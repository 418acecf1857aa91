"""Transformations from DataFrames to DataFrames, usable with ``DataFrame.transform``."""

from loadwright.frames import union_by_name
from loadwright.operators.aggregation import aggregate, latest_per_key
from loadwright.operators.asof import lookup_asof
from loadwright.operators.joins import join_tables, lookup_point
from loadwright.operators.merge import AmbiguousMergeError, MergeRule, merge_rows
from loadwright.operators.projection import (
    clean_text,
    conform,
    derive_columns,
    filter_rows,
    select_columns,
)
from loadwright.operators.ranges import lookup_range
from loadwright.operators.ranking import add_sequence, add_sparse_key, rank_rows
from loadwright.operators.routing import count_routes, split_routes, tag_routes
from loadwright.operators.sorting import export_sorted, sort_rows, top_rows

__all__ = [
    "AmbiguousMergeError",
    "MergeRule",
    "add_sequence",
    "add_sparse_key",
    "aggregate",
    "clean_text",
    "conform",
    "count_routes",
    "derive_columns",
    "export_sorted",
    "filter_rows",
    "join_tables",
    "latest_per_key",
    "lookup_asof",
    "lookup_point",
    "lookup_range",
    "merge_rows",
    "rank_rows",
    "select_columns",
    "sort_rows",
    "split_routes",
    "tag_routes",
    "top_rows",
    "union_by_name",
]
