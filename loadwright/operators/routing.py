"""Route rows to named groups using independent conditions.

A row goes to every route whose condition is true and is dropped if it matches none. If a route
name is repeated, its last condition is used.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.columns import Expression, any_of, column, expression

Rules = Mapping[str, Expression] | Iterable[tuple[str, Expression]]


def split_routes(frame: DataFrame, rules: Rules) -> dict[str, DataFrame]:
    """Return one DataFrame per route, for routes with different downstream steps."""
    return {
        name: frame.where(condition)
        for name, condition in _parse_conditions(rules).items()
    }


def tag_routes(
    frame: DataFrame, rules: Rules, route_column: str = "route"
) -> DataFrame:
    """Emit each row once per matching route, tagged with the route name, in a single scan."""
    conditions = _parse_conditions(rules)
    route_names = F.array(
        [F.when(condition, name) for name, condition in conditions.items()]
    )
    return (
        frame.where(any_of(conditions.values()))
        .withColumn(route_column, F.explode(route_names.cast("array<string>")))
        .where(column(route_column).isNotNull())
    )


def count_routes(frame: DataFrame, rules: Rules) -> DataFrame:
    """Return ``(route, n_rows)`` for every route, including empty ones, in a single scan."""
    counts = [
        F.struct(F.lit(name).alias("route"), F.count_if(condition).alias("n_rows"))
        for name, condition in _parse_conditions(rules).items()
    ]
    if not counts:
        raise ValueError("counting routes needs at least one rule")
    return frame.agg(F.array(counts).alias("routes")).select(F.inline("routes"))


def _parse_conditions(rules: Rules) -> dict[str, Column]:
    return {name: expression(condition) for name, condition in dict(rules).items()}
