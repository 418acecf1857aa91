"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import inspect
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import compress
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from loadwright.frames import as_schema
from loadwright.sources.schemas import SOURCE_SCHEMAS


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match as multisets, tolerating floating-point error from summation order."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for a, b in zip(actual_rows, expected_rows):
        assert len(a) == len(b) and all(
            map(_same_value, a, b)
        ), f"got {a}, expected {b}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_schema(df: DataFrame, ddl: str) -> None:
    """Assert that column names, types and order match the DDL schema."""
    assert df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in as_schema(ddl)
    ]


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, with AQE off to prevent coalescing."""
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        partition_ids = df.select(F.spark_partition_id(), "*").toArrow()[0].to_pylist()
    return max(Counter(partition_ids).values()) / len(partition_ids)


def get_input_files(df: DataFrame) -> set[Path]:
    """Return the local paths of a DataFrame's input files."""
    return {Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()}


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt files so that any attempt to read them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        assert file.exists(), "an untouched file was replaced"
        file.write_bytes(content)


def equivalent_sql(job: Callable) -> str | None:
    """Return the job's DuckDB reference query, if any. The query omits load timestamps."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None


def run_sql(sql: str, source_dir: Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the source tables and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in SOURCE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{source_dir / name}.parquet'")
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def read_records(source_dir: Path, name: str) -> list[dict]:
    """Read a source table as a list of dictionaries."""
    return pq.read_table(source_dir / f"{name}.parquet").to_pylist()


def write_sources(source_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> Path:
    """Write all source tables as Parquet. Omitted tables are empty; omitted columns are null."""
    for name, ddl in SOURCE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, ())), to_arrow_schema(as_schema(ddl))
        )
        pq.write_table(table, source_dir / f"{name}.parquet")
    return source_dir


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort by non-float values first, so that floating-point error does not affect the order."""

    def sort_key(row: tuple):
        float_mask = [
            isinstance(value, float) and not math.isnan(value) for value in row
        ]
        exact_values = [
            "" if is_float else repr(value) for value, is_float in zip(row, float_mask)
        ]
        return exact_values, list(compress(row, float_mask))

    return sorted(map(tuple, rows), key=sort_key)


def _same_value(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-7) or (a != a and b != b)
    return a == b
