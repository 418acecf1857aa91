"""Config-driven row-level transformations: derive, filter, clean and conform."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from loadwright.frames import as_schema
from loadwright.functions.columns import (
    Expression,
    column,
    columns,
    expression,
    find_column,
    is_blank,
    require_columns,
)

Fields = StructType | str | Sequence[tuple[str, DataType | str | None]]
"""A schema, a DDL string, or ``(name, type)`` pairs in which a blank type means any type."""


def parse_fields(fields: Fields) -> list[tuple[str, DataType | None]]:
    """Parse a field spec, normalizing type aliases such as ``int`` and ``integer``."""
    if isinstance(fields, StructType | str):
        return [(field.name, field.dataType) for field in as_schema(fields)]

    def parse_type(data_type: DataType | str | None) -> DataType | None:
        if isinstance(data_type, DataType):
            return data_type
        return None if is_blank(data_type) else DataType.fromDDL(data_type)

    return [(name, parse_type(data_type)) for name, data_type in fields]


def derive_columns(
    frame: DataFrame, entries: Iterable[Mapping[str, Expression]]
) -> DataFrame:
    """Add or replace columns from ``{"name": ..., "expr": ...}`` entries, in order.

    Entries can reference columns derived earlier. Entries without a name or expression are skipped.
    """
    for entry in entries:
        if not is_blank(entry.get("name")) and not is_blank(entry.get("expr")):
            frame = frame.withColumn(entry["name"], expression(entry["expr"]))
    return frame


def filter_rows(frame: DataFrame, condition: Expression | None) -> DataFrame:
    """Keep the rows where the condition is true; a blank condition keeps all rows."""
    return frame if is_blank(condition) else frame.where(condition)


def select_columns(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns in the given order, raising an error for unknown names."""
    return frame.select(columns(require_columns(frame, names)))


def clean_text(
    frame: DataFrame,
    trim: Iterable[str] = (),
    lower: Iterable[str] = (),
    upper: Iterable[str] = (),
    defaults: Mapping[str, Expression] | None = None,
) -> DataFrame:
    """Trim spaces, then lowercase, then uppercase, then fill nulls.

    Defaults are expressions evaluated after cleaning and any earlier defaults. They do not replace
    empty strings. Missing columns are skipped, so one config can be reused across sources.
    """
    cleaned: dict[str, Column] = {}
    for transform, names in ((F.trim, trim), (F.lower, lower), (F.upper, upper)):
        for name in filter(None, (find_column(frame, name) for name in names)):
            cleaned[name] = transform(cleaned.get(name, column(name)))
    fill_entries = [
        {
            "name": source_name,
            "expr": F.coalesce(column(source_name), expression(default)),
        }
        for name, default in (defaults or {}).items()
        if (source_name := find_column(frame, name))
    ]
    return derive_columns(frame.withColumns(cleaned), fill_entries)


def conform(frame: DataFrame, fields: Fields) -> DataFrame:
    """Conform the DataFrame to the target schema's column names, types and order.

    Names match case-insensitively, missing columns become nulls and extra columns are dropped.
    A value that cannot be cast fails the job, whether or not the session is in ANSI mode.
    """
    return frame.select(
        [
            _conform_column(frame, name, dtype).alias(name)
            for name, dtype in parse_fields(fields)
        ]
    )


def cast_or_fail(
    value: Column, source_type: DataType, target_type: DataType, name: str
) -> Column:
    """Cast a value, raising an error with the column name and value if the cast fails."""
    if source_type.simpleString() == target_type.simpleString():
        return value
    error_prefix = F.lit(f"cannot convert {name} to {target_type.simpleString()}: ")
    cast_error = F.raise_error(F.concat(error_prefix, value.cast("string")))
    return F.when(
        value.isNotNull(), F.coalesce(value.try_cast(target_type), cast_error)
    )


def _conform_column(
    frame: DataFrame, name: str, target_type: DataType | None
) -> Column:
    source_name = find_column(frame, name)
    if source_name is None:
        return F.lit(None).cast("string" if target_type is None else target_type)
    if target_type is None:
        return column(source_name)
    return cast_or_fail(
        column(source_name), frame.schema[source_name].dataType, target_type, name
    )
