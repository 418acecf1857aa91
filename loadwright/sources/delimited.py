"""CSV sources: a fail-fast reader for trusted files, and per-line validation for dirty ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType, NumericType, StructType

from loadwright.frames import as_schema
from loadwright.functions.arrays import with_opaque_column
from loadwright.functions.columns import all_of, column, columns
from loadwright.functions.text import parse_iso_date

OK, BAD, SKIPPED = "ok", "bad", "skipped"

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas.
# Spark's CSV parser silently repairs misplaced quotes, so line validation does not use it.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    header: bool = True,
    **options: str,
) -> DataFrame:
    """Read CSV files that are expected to be clean. A malformed record fails the job."""
    defaults = {
        "header": header,
        "mode": "FAILFAST",
        "escape": '"',
        "enforceSchema": False,
    }
    return spark.read.schema(schema).options(**defaults | options).csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(file_name, line)`` rows for :func:`parse_lines`."""
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")
    )


def parse_lines(
    lines_df: DataFrame,
    schema: StructType | str,
    required: Sequence[str] = (),
    line_column: str = "line",
) -> DataFrame:
    """Parse one CSV record per row, adding a ``status`` column and the schema's columns.

    Null lines, empty lines and the header are ``skipped``. A line is ``bad`` if it has invalid
    quoting, the wrong number of fields, a value of the wrong type or a null ``required`` field.
    Parsed columns are populated only for ``ok`` lines. Whitespace is not trimmed, and an empty
    field is null unless it is quoted.
    """
    schema = as_schema(schema)
    line = column(line_column)
    is_well_formed = line.rlike(rf"\A{FIELD}(?:,{FIELD}){{{len(schema) - 1}}}\z")
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD}),"), 1
    )
    unquoted = F.array([_unquote(F.get("_raw", i)) for i in range(len(schema))])
    split_df = with_opaque_column(
        with_opaque_column(lines_df, "_raw", F.when(is_well_formed, raw_fields)),
        "_texts",
        unquoted,
    )

    tokens = [F.get("_texts", i) for i in range(len(schema))]
    parsed_fields = [
        _parse_field(token, field.dataType).alias(field.name)
        for token, field in zip(tokens, schema)
    ]
    values = {name: F.col("_record")[name] for name in schema.names}
    has_valid_types = all_of(
        token.isNull() | value.isNotNull()
        for token, value in zip(tokens, values.values())
    )
    has_required_fields = all_of(values[name].isNotNull() for name in required)
    status = (
        F.when(
            line.isNull() | (line == "") | (F.col("_texts") == F.lit(schema.names)),
            SKIPPED,
        )
        .when(F.col("_raw").isNotNull() & has_valid_types & has_required_fields, OK)
        .otherwise(BAD)
    )
    validated_df = split_df.withColumn("_record", F.struct(parsed_fields)).withColumn(
        "status", status
    )
    output_columns = [
        F.when(F.col("status") == OK, value).alias(name)
        for name, value in values.items()
    ]
    return validated_df.select(*columns(lines_df.columns), "status", *output_columns)


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).when(field != "", field)


def _parse_field(text: Column, data_type: DataType) -> Column:
    """Strictly parse a field as ``data_type``, returning null if the text is invalid."""
    value = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(INTEGER_PATTERN), value)
    if isinstance(data_type, NumericType):
        return F.when(
            text.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value
        )
    return parse_iso_date(text) if isinstance(data_type, DateType) else value
