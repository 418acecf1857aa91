"""Schema and partitioning checks. These read catalog metadata and never scan rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple, TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadwright.catalog import describe_table, read_table
from loadwright.frames import create_literal_df
from loadwright.operators.projection import Fields, parse_fields
from loadwright.quality.rows import FINDINGS_SCHEMA

Fact = TypeVar("Fact")


class Difference(NamedTuple):
    """A mismatch between a table's actual and expected definition."""

    subject: str
    code: str
    actual: str | None = None
    expected: str | None = None


def schema_findings(
    spark: SparkSession, table_name: str, expected: Fields
) -> DataFrame:
    """Compare a table's columns with a field list by position, ignoring case and nullability."""
    actual = _inspect_table(
        spark, table_name, lambda: read_table(spark, table_name).schema
    )
    if actual is None:
        return build_layout_findings(
            spark, "schema", [Difference(table_name, "cannot_read_table")]
        )
    return build_layout_findings(
        spark, "schema", find_schema_differences(actual, expected)
    )


def find_schema_differences(
    actual: StructType, expected: Fields
) -> Iterator[Difference]:
    """Yield each mismatch between a schema and the expected fields."""
    expected_fields = [
        (name.lower(), dtype and dtype.simpleString())
        for name, dtype in parse_fields(expected)
    ]
    if len(actual) != len(expected_fields):
        yield Difference(
            "columns",
            "field_count_mismatch",
            str(len(actual)),
            str(len(expected_fields)),
        )
    for i, (name, dtype) in enumerate(expected_fields):
        if i >= len(actual):
            field_ddl = f"{name} {dtype}" if dtype else name
            yield Difference(name, f"missing_actual_field_at_{i}", None, field_ddl)
            continue
        actual_name = actual[i].name.lower()
        actual_dtype = actual[i].dataType.simpleString()
        if actual_name != name:
            yield Difference(name, f"name_mismatch_at_{i}", actual_name, name)
        if dtype and actual_dtype != dtype:
            yield Difference(name, f"type_mismatch_{name}", actual_dtype, dtype)


def build_layout_findings(
    spark: SparkSession, check_name: str, diffs: Iterable[Difference]
) -> DataFrame:
    """Convert differences to findings with additional ``actual`` and ``expected`` columns."""
    rows = [(check_name, d.subject, d.code, None, d.actual, d.expected) for d in diffs]
    return create_literal_df(
        spark, rows, f"{FINDINGS_SCHEMA}, actual string, expected string"
    )


def partitioning_findings(
    spark: SparkSession, table_name: str, expected: Sequence[str]
) -> DataFrame:
    """Check that the expected columns are among a table's partition columns, in any order.

    The subject of a ``missing_partition_cols`` finding lists the missing columns.
    """
    definition = _inspect_table(
        spark, table_name, lambda: describe_table(spark, table_name)
    )
    if definition is None:
        failure = Difference(table_name, "describe_detail_failed")
        return build_layout_findings(spark, "partitioning", [failure])
    actual_cols, expected_cols = (
        list(map(str.lower, names)) for names in (definition.partition_by, expected)
    )
    missing = ", ".join(name for name in expected_cols if name not in actual_cols)
    diff = Difference(
        missing,
        "missing_partition_cols",
        ", ".join(actual_cols),
        ", ".join(expected_cols),
    )
    return build_layout_findings(spark, "partitioning", [diff] if missing else [])


def _inspect_table(
    spark: SparkSession, table_name: str, inspect_fn: Callable[[], Fact]
) -> Fact | None:
    """Return ``inspect_fn()``, or None if the table does not exist or cannot be inspected."""
    try:
        return inspect_fn() if spark.catalog.tableExists(table_name) else None
    except AnalysisException:
        return None
