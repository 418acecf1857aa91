"""Read table metadata from the Spark catalog."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loadwright.functions.columns import columns

COLUMN_ORDER_PROPERTY = "loadwright.columns"
CONSTRAINT_PROPERTY_PREFIX = "loadwright.constraint."
KEY_RANGES_PROPERTY = "loadwright.key_ranges"
# Derived partition column for tables partitioned by key range. Not part of the declared schema.
KEY_RANGE = "key_range"


@dataclass(frozen=True)
class TableMetadata:
    """Catalog metadata for a table."""

    location: str | None
    column_names: list[str]
    """In declared order. Spark itself moves partition columns to the end."""
    partition_by: list[str]
    constraints: dict[str, str]
    key_ranges: dict[str, Any] | None
    is_own: bool
    """Whether this library created the table and manages its directory layout."""


def describe_table(spark: SparkSession, name: str) -> TableMetadata:
    """Fetch a table's metadata without reading its data files."""
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").collect()[0][0]
    )
    properties = metadata.get("table_properties", {})
    stored_order = [entry["name"] for entry in metadata["columns"]]
    declared_order = json.loads(properties.get(COLUMN_ORDER_PROPERTY, "[]"))
    key_ranges = json.loads(properties.get(KEY_RANGES_PROPERTY, "null"))
    snapshot_match = re.search(r"/v[0-9]{8}$", metadata.get("location", ""))

    def get_declared_columns(names: list[str]) -> list[str]:
        return [
            name
            for name in dict.fromkeys(names)
            if not (key_ranges and name == KEY_RANGE)
        ]

    return TableMetadata(
        location=metadata.get("location"),
        column_names=get_declared_columns([*declared_order, *stored_order]),
        partition_by=get_declared_columns(metadata.get("partition_columns", [])),
        key_ranges=key_ranges,
        is_own=bool(declared_order and snapshot_match),
        constraints={
            key.removeprefix(CONSTRAINT_PROPERTY_PREFIX): condition
            for key, condition in properties.items()
            if key.startswith(CONSTRAINT_PROPERTY_PREFIX)
        },
    )


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table with its columns in declared order."""
    return spark.table(name).select(columns(describe_table(spark, name).column_names))
