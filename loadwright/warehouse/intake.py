"""Loads that split their input by routing rules, or into valid and quarantined records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright.frames import as_schema
from loadwright.functions.columns import column, columns
from loadwright.operators.routing import Rules, tag_routes
from loadwright.operators.skew import repartition_if_small
from loadwright.scratch import stage
from loadwright.sources.delimited import BAD, OK, parse_lines
from loadwright.warehouse.databases import Warehouse


@dataclass(frozen=True)
class RoutedTable:
    """A table partitioned by route, exposed in full and as one DataFrame per route."""

    combined: DataFrame
    groups: dict[str, DataFrame]
    """DataFrames keyed by route name. Each scans only its own partition."""


def store_routes(
    df: DataFrame,
    rules: Rules,
    warehouse: Warehouse,
    name: str,
    output_columns: Sequence[str],
    route_column: str = "route",
    mode: str = "append",
) -> RoutedTable:
    """Write ``output_columns`` for all routes in a single scan, partitioned by route."""
    rules = dict(rules)
    routed_df = tag_routes(df, rules, route_column).select(
        columns([route_column, *output_columns])
    )
    stored_df = warehouse.store(
        name, routed_df, mode, [route_column], gather=False
    ).read()
    return RoutedTable(
        stored_df,
        {route: stored_df.where(column(route_column) == route) for route in rules},
    )


def ingest_lines(
    lines_df: DataFrame,
    schema: StructType | str,
    warehouse: Warehouse,
    name: str,
    required: Sequence[str] = (),
    mode: str = "overwrite",
) -> DataFrame:
    """Parse CSV lines into table ``name`` and write invalid lines to ``<name>_quarantine``.

    ``lines_df`` has a ``line`` column plus any source metadata columns, as read from a table of raw
    lines or by :func:`loadwright.sources.read_lines`. Returns every line with its parse status.
    """
    parsed_df = stage(
        parse_lines(repartition_if_small(lines_df), schema, required)
    ).frame
    valid_df = parsed_df.where(F.col("status") == OK).select(
        columns(as_schema(schema).names)
    )
    warehouse.store(name, valid_df, mode)
    invalid_df = parsed_df.where(F.col("status") == BAD).select(
        columns(lines_df.columns)
    )
    warehouse.store(f"{name}_quarantine", invalid_df, mode)
    return parsed_df
