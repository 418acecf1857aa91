"""Derive the expected Spark schema for each mapping target."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.arrays import bind_once, unnest
from loadwright.functions.text import first_non_empty
from loadwright.mappings.exports import parse_well_formed_exports

# Spark types and the declared type names that map to them.
SIMPLE_TYPES = {
    "string": (
        "string",
        "char",
        "nchar",
        "varchar",
        "varchar2",
        "nvarchar",
        "nstring",
        "text",
    ),
    "smallint": ("smallint", "small integer"),
    "int": ("int", "integer"),
    "bigint": ("bigint",),
    "double": ("double", "float", "real"),
    "date": ("date",),
    "timestamp_ntz": ("date/time", "datetime", "timestamp"),
    "binary": ("binary",),
}
DECIMAL_TYPES = ("decimal", "number", "numeric")
MAX_PRECISION = 38
DEFAULT_DECIMAL_TYPE = "decimal(38,18)"
FALLBACK_TYPE = "string"


def build_target_schemas(exports: DataFrame) -> DataFrame:
    """Return one row per target, with a DDL schema of its named fields for creating the table.

    Decimals keep their precision and scale. Fields whose type has no Spark equivalent fall back
    to string and are listed in ``untyped_fields`` for manual review. Fields are deduplicated by
    lowercased name, keeping the first; the duplicates are listed in ``repeated_fields``.
    """

    def format_column_ddl(field: Column) -> Column:
        name = F.replace(field["name"], F.lit("`"), F.lit("``"))
        return F.format_string(
            "`%s` %s", name, F.coalesce(field["type"], F.lit(FALLBACK_TYPE))
        )

    def format_list(values: Column) -> Column:
        return first_non_empty(F.array_join(values, ", "))

    parsed = parse_well_formed_exports(exports, ["targets", "fields"])
    targets = unnest(parsed, "targets", "target", "target_pos")
    resolved = targets.withColumn(
        "fields", resolve_fields(F.col("target.fields"), spark_type)
    )
    untyped = F.filter("kept", lambda field: field["type"].isNull())
    duplicates = F.filter(
        "fields", lambda field: ~field["counts"] & (field["name"] != "")
    )
    return resolved.withColumn(
        "kept", F.filter("fields", lambda field: field["counts"])
    ).select(
        "doc_id",
        "target_pos",
        F.lower("target.name").alias("target_name"),
        F.size("kept").alias("n_fields"),
        format_list(F.transform("kept", format_column_ddl)).alias("schema_ddl"),
        format_list(untyped["name"]).alias("untyped_fields"),
        format_list(duplicates["name"]).alias("repeated_fields"),
    )


def resolve_fields(fields: Column, type_of: Callable[[Column], Column]) -> Column:
    """Resolve each field to ``(name, type, counts)``.

    ``counts`` is true for the first occurrence of each non-empty, lowercased name.
    """

    def resolve_all(names: Column) -> Column:
        def resolve_field(field: Column, i: Column) -> Column:
            name = F.get(names, i)
            is_first = (name != "") & (F.array_position(names, name) == i + 1)
            is_included = is_first.eqNullSafe(True).alias("counts")
            return F.struct(
                name.alias("name"), type_of(field).alias("type"), is_included
            )

        return F.transform(fields, resolve_field)

    return bind_once(
        F.transform(fields["name"], lambda name: F.lower(name)), resolve_all
    )


def column_type(field: Column) -> Column:
    """Return the column type that :func:`build_target_schemas` assigns to a field."""
    return F.coalesce(spark_type(field), F.lit(FALLBACK_TYPE))


def spark_type(field: Column) -> Column:
    """Map a field's declared type, precision and scale to a Spark type, or null if unsupported."""
    precision = field["precision"].try_cast("int")
    scale = first_non_empty(field["scale"], F.lit("0")).try_cast("int")
    is_valid_decimal = precision.between(1, MAX_PRECISION) & scale.between(0, precision)
    decimal_type = F.when(
        first_non_empty(field["precision"]).isNull(), DEFAULT_DECIMAL_TYPE
    ).when(is_valid_decimal, F.format_string("decimal(%d,%d)", precision, scale))

    def resolve_type(type_name: Column) -> Column:
        simple_cases = (
            F.when(type_name.isin(*names), dtype)
            for dtype, names in SIMPLE_TYPES.items()
        )
        return F.coalesce(
            *simple_cases, F.when(type_name.isin(*DECIMAL_TYPES), decimal_type)
        )

    return bind_once(F.lower(F.trim(field["datatype"])), resolve_type)
