"""Base class for target tables with validated, atomic writes."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from loadwright.catalog import KEY_RANGE, TableMetadata, describe_table
from loadwright.functions.columns import column, columns
from loadwright.operators.projection import conform
from loadwright.quality.rows import constraint_report
from loadwright.sizes import estimate_input_splits
from loadwright.warehouse.key_ranges import KeyRanges

WRITE_MODES = ("overwrite", "append")

Metrics = Mapping[str, Column]


class ConstraintViolation(ValueError):
    """Raised when rows violate a table's named constraints."""

    def __init__(self, table_name: str, broken: Mapping[str, int]):
        super().__init__(f"rows break constraints of {table_name}: {dict(broken)}")
        self.broken = dict(broken)


def partition_label(*values: int) -> str:
    """Return the label for the given partition values; see :meth:`Table.label`."""
    return json.dumps(list(map(str, values)), separators=(",", ":"))


class Table(ABC):
    """A stored, single-writer table. Get one from a warehouse or from ``open_table``.

    Writes match columns by name, cast them to the table schema and enforce its constraints.
    They return the given ``metrics``, aggregated over the written rows. Extra columns prefixed
    with an underscore are available to metrics but are not written.
    """

    def __init__(
        self, spark: SparkSession, name: str, metadata: TableMetadata, gather: bool
    ):
        self.spark = spark
        self.name = name
        self._gathers = gather
        stored_schema = spark.table(name).schema
        self.schema = StructType(
            [stored_schema[name] for name in metadata.column_names]
        )
        self.partition_by = metadata.partition_by
        self.key_ranges = (
            KeyRanges(**metadata.key_ranges) if metadata.key_ranges else None
        )
        self.folder_columns = [
            *self.partition_by,
            *([KEY_RANGE] if self.key_ranges else []),
        ]
        self._stored_names = stored_schema.names

    @property
    def generation(self) -> int:
        """A version that changes on overwrite, where supported, but not on merge or append."""
        return 0

    def definition(self) -> TableMetadata:
        """Return the table's current catalog metadata."""
        return describe_table(self.spark, self.name)

    def read(self) -> DataFrame:
        """Read the table with its columns in declared order."""
        return self._stored().select(columns(self.schema.names))

    def read_partitions(
        self, labels: Collection[str], partition_columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the partitions with the given labels, pruning all others."""
        names = self.folder_columns if partition_columns is None else partition_columns
        df = self._stored().where(self._label(columns(names)).isin(list(labels)))
        return df.select(columns(self.schema.names))

    def is_empty(self) -> bool:
        """Return True only if the table has no rows."""
        return self._stored().isEmpty()

    def folders_decided_by(self, column_names: Collection[str]) -> list[str]:
        """Return the partition columns that can be derived from the given columns."""
        available = {name.lower() for name in column_names}
        return [
            name
            for name in self.folder_columns
            if self._origin(name).lower() in available
        ]

    def label(self, partition_columns: Sequence[str] | None = None) -> Column:
        """Build a row's partition label: a JSON array of all or the given partition columns."""
        return self._label(self.folder_values(partition_columns))

    def folder_values(
        self, partition_columns: Sequence[str] | None = None
    ) -> list[Column]:
        """Return value expressions for the given partition columns, or for all by default."""

        def build_partition_expr(name: str) -> Column:
            source_name = self._origin(name)
            cast_value = column(source_name).try_cast(self.schema[source_name].dataType)
            return (
                cast_value
                if source_name == name
                else self.key_ranges.folder_of(cast_value)
            )

        names = self.folder_columns if partition_columns is None else partition_columns
        return [build_partition_expr(name) for name in names]

    def write(
        self, df: DataFrame, mode: str, num_tasks: int | None = None, **metrics: Column
    ) -> dict[str, Any]:
        """Overwrite or append according to ``mode``. ``num_tasks`` sets the write parallelism."""
        if mode not in WRITE_MODES:
            raise ValueError(
                f"unknown write mode {mode!r}; use one of {list(WRITE_MODES)}"
            )
        write_fn = self.overwrite if mode == "overwrite" else self.append
        return write_fn(df, num_tasks, **metrics)

    def append(
        self, df: DataFrame, num_tasks: int | None = None, **metrics: Column
    ) -> dict[str, Any]:
        """Append rows to the table."""
        return self._replace_some(self._prepared(df, num_tasks), (), metrics)

    def append_by_position(self, df: DataFrame) -> None:
        """Append rows, matching columns by position instead of by name, like SQL INSERT."""
        if len(df.columns) != len(self.schema):
            raise ValueError(
                f"{self.name} takes {len(self.schema)} columns, not {df.columns}"
            )
        self.append(df.toDF(*self.schema.names))

    def overwrite(
        self, df: DataFrame, num_tasks: int | None = None, **metrics: Column
    ) -> dict[str, Any]:
        """Replace all rows and start a new generation. ``df`` may read from this table."""
        return self._replace_all(self._prepared(df, num_tasks), metrics)

    def replace_partitions(
        self,
        df: DataFrame,
        labels: Collection[str],
        gathered: bool = False,
        **metrics: Column,
    ) -> dict[str, Any]:
        """Clear the given partitions and insert ``df``, whose rows may belong to any partition.

        ``df`` may read from this table. Set ``gathered`` to skip the shuffle when it already
        contains all ``folder_columns`` and is ordered by them.
        """
        return self._replace_some(self._prepared(df, None, gathered), labels, metrics)

    @abstractmethod
    def _replace_all(self, df: DataFrame, metrics: Metrics) -> dict[str, Any]:
        """Overwrite the whole table with a prepared DataFrame."""

    @abstractmethod
    def _replace_some(
        self, df: DataFrame, labels: Collection[str], metrics: Metrics
    ) -> dict[str, Any]:
        """Write a prepared DataFrame, replacing the rows of the given partitions."""

    def _stored(self) -> DataFrame:
        return self.spark.table(self.name)

    def _origin(self, partition_column: str) -> str:
        return (
            partition_column
            if partition_column in self.partition_by
            else self.key_ranges.key
        )

    @staticmethod
    def _label(values: Sequence[Column]) -> Column:
        return F.to_json(
            F.array([value.cast("string") for value in values]).cast("array<string>")
        )

    def _prepared(
        self, df: DataFrame, num_tasks: int | None, gathered: bool = False
    ) -> DataFrame:
        """Enforce the schema and constraints, then repartition to write few, evenly sized files."""
        expected = {name.lower() for name in self.schema.names}
        aux_columns = [
            n for n in df.columns if n.startswith("_") and n.lower() not in expected
        ]
        aux_columns += [KEY_RANGE] if self.key_ranges and gathered else []
        if sorted(n.lower() for n in df.columns if n not in aux_columns) != sorted(
            expected
        ):
            raise ValueError(
                f"{self.name} has the columns {self.schema.names}, not {df.columns}"
            )
        output_df = conform(
            df, StructType([*self.schema, *(df.schema[n] for n in aux_columns)])
        )
        self._enforce(output_df, self.definition().constraints)
        for name in self.partition_by:
            if isinstance(self.schema[name].dataType, StringType):
                output_df = output_df.withColumn(name, _require_non_empty(name))
        if gathered:
            return output_df
        if self.key_ranges:
            key = column(self.key_ranges.key)
            output_df = output_df.withColumn(KEY_RANGE, self.key_ranges.folder_of(key))

        if self.folder_columns and self._gathers and not num_tasks:
            if estimate_input_splits(output_df) >= 1:
                # Rebalancing sends a small partition to one task and splits a large one over many.
                return output_df.hint("rebalance", *columns(self.folder_columns))
            # For small inputs, opening files dominates write time, so spread it across all cores.
            num_tasks = (
                self.spark.sparkContext.defaultParallelism
                if self.partition_by
                else None
            )
        return (
            output_df.repartition(num_tasks, *columns(self.partition_by))
            if num_tasks
            else output_df
        )

    def _enforce(self, df: DataFrame, constraints: Mapping[str, str]) -> None:
        if not constraints:
            return
        failed = constraint_report(df, constraints).where("NOT passed").collect()
        if failed:
            violation_counts = {
                row.constraint_name: row.n_false + row.n_unknown for row in failed
            }
            raise ConstraintViolation(self.name, violation_counts)


def _require_non_empty(name: str) -> Column:
    """Fail on empty strings in a partition column, which would silently read back as null."""
    error_expr = F.raise_error(f"the partition column {name} cannot hold empty text")
    return F.when(column(name) == "", error_expr).otherwise(column(name))
