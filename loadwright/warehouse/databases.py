"""Look up and create target tables by name."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Sequence
from dataclasses import asdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadwright.catalog import describe_table
from loadwright.folders import HadoopFolder
from loadwright.frames import as_schema
from loadwright.functions.columns import quoted, to_sql_literal
from loadwright.scratch import scratch_path
from loadwright.warehouse.existing_tables import ExistingTable
from loadwright.warehouse.key_ranges import KeyRanges
from loadwright.warehouse.own_tables import (
    TableDefinition,
    ManagedTable,
    list_complete_snapshots,
)
from loadwright.warehouse.tables import Table


def open_table(spark: SparkSession, name: str, gather: bool = True) -> Table:
    """Open a catalog table for loading, whether it was created by loadwright or externally."""
    definition = describe_table(spark, name)
    if not definition.is_own:
        return ExistingTable(spark, name, definition, gather)
    folder = HadoopFolder(spark, posixpath.dirname(definition.location))
    return ManagedTable(spark, name, folder, gather=gather)


class Warehouse:
    """A catalog database and the storage location for its new tables."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark, self.database = spark, database
        location_clause = (
            f"LOCATION {to_sql_literal(HadoopFolder(spark, location).path)}"
            if location
            else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} {location_clause}")
        location = location or unquote(spark.catalog.getDatabase(database).locationUri)
        self.folder = HadoopFolder(spark, location)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space for trial runs."""
        return cls(
            spark, f"scratch_{uuid.uuid4().hex}", scratch_path(spark, "warehouse")
        )

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a table in this warehouse."""
        return f"{quoted(self.database)}.{quoted(name)}"

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
        gather: bool = True,
        key_ranges: KeyRanges | None = None,
    ) -> Table:
        """Open a table, or create an empty one if it does not exist and a schema is given.

        An existing table keeps its definition, even if it was created externally. With ``gather``,
        rows are repartitioned by the partition columns before a write to avoid many small files.
        Disable it when each write touches only a few partitions.
        """
        if not re.fullmatch(r"\w+", name):
            raise ValueError(f"{name!r} is not a plain table name")
        folder = self.folder / name.lower()
        qualified_name = self.qualified(name)
        if self.spark.catalog.tableExists(qualified_name):
            return open_table(self.spark, qualified_name, gather)
        if list_complete_snapshots(folder):
            return ManagedTable(self.spark, qualified_name, folder, gather=gather)
        if schema is None:
            raise ValueError(f"there is no table {qualified_name}")
        schema = as_schema(schema).toNullable()
        if key_ranges and key_ranges.key not in schema.names:
            raise ValueError(
                f"{qualified_name} has no column {key_ranges.key} to be ranged by"
            )
        definition = TableDefinition(
            schema.toDDL(), list(partition_by), key_ranges and asdict(key_ranges)
        )
        return ManagedTable(self.spark, qualified_name, folder, definition, gather)

    def store(
        self,
        name: str,
        df: DataFrame,
        mode: str = "overwrite",
        partition_by: Sequence[str] = (),
        gather: bool = True,
    ) -> Table:
        """Write a DataFrame to a table, creating the table with the same schema if needed."""
        table = self.table(name, df.schema, partition_by, gather)
        table.write(df, mode)
        return table
