"""Helpers for referencing columns and combining conditions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import lru_cache, reduce, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Built = TypeVar("Built")

Expression = str | Column
"""A Spark SQL expression string, or a column built with the DataFrame API."""


def quoted(name: str) -> str:
    """Quote an identifier for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str | None) -> str:
    """Escape a string as a SQL literal, for statements that do not support parameters."""
    if text is None:
        return "NULL"
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a builder function by its arguments and the active SparkContext.

    Columns are immutable, and building each one takes many JVM calls.
    """
    cached = lru_cache(maxsize=4096)(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached(SparkContext._active_spark_context, *args))


@built_once
def column(name: str, side: str | None = None, /) -> Column:
    """Reference a column by literal name (dots included), with an optional DataFrame alias."""
    return F.col(f"{side}.{quoted(name)}" if side else quoted(name))


def columns(names: Iterable[str], side: str | None = None) -> list[Column]:
    """Reference multiple columns by their literal names."""
    return [column(name, side) for name in names]


def expression(value: Expression) -> Column:
    """Parse a SQL expression string, or return an existing column unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def is_blank(value: Expression | None) -> bool:
    """Return whether a setting is None, empty or only whitespace."""
    return value is None or (isinstance(value, str) and not value.strip())


def find_column(df: DataFrame, name: str) -> str | None:
    """Resolve a column name case-insensitively, preferring an exact match; None if not found."""
    if name in df.columns:
        return name
    return next(
        (candidate for candidate in df.columns if candidate.lower() == name.lower()),
        None,
    )


def require_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Resolve column names case-insensitively, raising ``ValueError`` if any are missing."""
    names = list(names)
    missing = [name for name in names if find_column(df, name) is None]
    if missing:
        raise ValueError(f"unknown columns {missing}; the frame has {df.columns}")
    return [find_column(df, name) for name in names]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    conditions = list(conditions)
    return reduce(operator.and_, conditions) if conditions else F.lit(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    conditions = list(conditions)
    return reduce(operator.or_, conditions) if conditions else F.lit(False)
