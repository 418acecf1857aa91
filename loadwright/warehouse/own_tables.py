"""Parquet tables created and managed by a warehouse.

Each is a regular catalog table whose location is a versioned snapshot directory. An overwrite
writes the next snapshot in full before pointing the catalog at it. A partial write swaps files
within the current snapshot and is rolled back if it does not complete.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loadwright.catalog import (
    COLUMN_ORDER_PROPERTY,
    CONSTRAINT_PROPERTY_PREFIX,
    KEY_RANGE,
    KEY_RANGES_PROPERTY,
    describe_table,
)
from loadwright.folders import HadoopFolder, OwnedFolder
from loadwright.frames import as_schema, run_with_metrics
from loadwright.functions.columns import columns, quoted, to_sql_literal
from loadwright.session import clone_session_with
from loadwright.warehouse import swaps
from loadwright.warehouse.swaps import FileSwap
from loadwright.warehouse.tables import Metrics, Table

SNAPSHOT_GLOB = "v[0-9]*"
# Marks a snapshot as complete and stores its generation number.
COMPLETE_MARKER = "_COMPLETE"
TABLE_DEFINITION_GLOB = "design-*.json"
_CATALOG_UTILS_CLASS = "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"


@dataclass(frozen=True)
class TableDefinition:
    """Metadata needed to register a table, also saved in its directory for catalog recovery."""

    columns: str
    partition_by: list[str]
    key_ranges: dict[str, Any] | None = None
    constraints: dict[str, str] = field(default_factory=dict)

    @classmethod
    def load(cls, folder: HadoopFolder) -> TableDefinition:
        """Load the latest definition from the table directory."""
        return cls(
            **json.loads(folder.read_text(folder.find(TABLE_DEFINITION_GLOB)[-1]))
        )

    def save(self, folder: HadoopFolder) -> None:
        """Save this definition as the latest version in the table directory."""
        name = TABLE_DEFINITION_GLOB.replace(
            "*", f"{folder.count(TABLE_DEFINITION_GLOB):04d}"
        )
        folder.write_text(name, json.dumps(asdict(self), indent=2))

    def properties(self) -> str:
        """Format metadata with no native catalog field as SQL table properties."""
        props = {COLUMN_ORDER_PROPERTY: json.dumps(as_schema(self.columns).names)}
        props |= (
            {KEY_RANGES_PROPERTY: json.dumps(self.key_ranges)}
            if self.key_ranges
            else {}
        )
        props |= {
            CONSTRAINT_PROPERTY_PREFIX + n: expr for n, expr in self.constraints.items()
        }
        return ", ".join(
            f"{to_sql_literal(key)} = {to_sql_literal(value)}"
            for key, value in props.items()
        )

    def register(self, spark: SparkSession, name: str, snapshot: HadoopFolder) -> None:
        """Register the table in the catalog."""
        derived_columns = [KEY_RANGE] if self.key_ranges else []
        columns_ddl = ", ".join(
            [self.columns, *(f"{column} int" for column in derived_columns)]
        )
        partition_columns = ", ".join(
            map(quoted, [*self.partition_by, *derived_columns])
        )
        partition_clause = (
            f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
        )
        # With this setting, partitions are discovered from directories instead of tracked in the
        # catalog, so changing the table location switches all of them atomically.
        clone_session_with(
            spark, "spark.sql.hive.manageFilesourcePartitions", "false"
        ).sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_clause} "
            f"LOCATION {to_sql_literal(snapshot.path)} TBLPROPERTIES ({self.properties()})"
        )


class ManagedTable(Table):
    """A table whose directory layout is managed by this library."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: HadoopFolder,
        definition: TableDefinition | None = None,
        gather: bool = True,
    ):
        """Open the table in ``folder``, or create it there from ``definition``.

        The latest complete snapshot is the source of truth. The catalog entry is repaired if it is
        stale after a crash, or missing because there is no persistent metastore.
        """
        self._folder = folder
        is_new = not list_complete_snapshots(folder)
        snapshot = self._snapshot()
        if not spark.catalog.tableExists(name):
            snapshot.create()
            (definition if is_new else TableDefinition.load(folder)).register(
                spark, name, snapshot
            )
        metadata = describe_table(spark, name)
        if HadoopFolder(spark, metadata.location).path != snapshot.path:
            _set_table_location(spark, name, snapshot)

        super().__init__(spark, name, metadata, gather)
        if is_new:
            TableDefinition(
                self.schema.toDDL(), self.partition_by, metadata.key_ranges
            ).save(folder)
            snapshot.touch(COMPLETE_MARKER)
        self._own_snapshots: list[OwnedFolder] = []
        self._own_swaps: set[str] = set()
        self._may_be_half_swapped = not is_new
        self._settle()

    @property
    def generation(self) -> int:
        """The version of the snapshot created by the last overwrite."""
        return int(self._snapshot().read_text(COMPLETE_MARKER) or 0)

    def is_empty(self) -> bool:
        """Return whether the table has no data files or partitions, without running a Spark job."""
        self._settle()
        return not self._snapshot().count(swaps.DATA_FILE_GLOB)

    def add_constraints(self, constraints: Mapping[str, str]) -> None:
        """Add named SQL constraints to the table definition. Existing rows must satisfy them."""
        existing = self.definition().constraints
        changed = {
            name: expr
            for name, expr in constraints.items()
            if existing.get(name) != expr
        }
        if not changed:
            return
        self._enforce(self.read(), changed)
        definition = replace(
            TableDefinition.load(self._folder), constraints=existing | changed
        )
        definition.save(self._folder)
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ({definition.properties()})"
        )

    def superseded_folders(self) -> list[str]:
        """List the directories holding only superseded data, for a retention policy to remove."""
        snapshot = self._snapshot()
        snapshot_dirs = [
            f"{self._folder.path}/{name}" for name in self._folder.find(SNAPSHOT_GLOB)
        ]
        closed = map(
            posixpath.dirname, snapshot.find(f"{swaps.SWAP_DIR_PREFIX}*/{swaps.CLOSED}")
        )
        swap_dirs = [f"{snapshot.path}/{name}" for name in closed]
        return [path for path in snapshot_dirs if path < snapshot.path] + swap_dirs

    def _snapshot(self) -> HadoopFolder:
        return self._folder / max(
            list_complete_snapshots(self._folder), default=_snapshot_name(0)
        )

    def _stored(self) -> DataFrame:
        self._settle()
        return super()._stored()

    def _replace_all(
        self, df: DataFrame, metrics: Metrics, generation: int | None = None
    ) -> dict[str, Any]:
        version = 1 + max(
            (int(name[1:]) for name in self._folder.find(SNAPSHOT_GLOB)), default=0
        )
        generation = version if generation is None else generation
        snapshot = OwnedFolder(
            self.spark, f"{self._folder.path}/{_snapshot_name(version)}"
        )
        try:
            metric_values = self._save(df, snapshot.path, metrics)
            snapshot.write_text(COMPLETE_MARKER, str(generation))
            _set_table_location(self.spark, self.name, snapshot)
        except Exception:
            snapshot.remove()
            _set_table_location(self.spark, self.name, self._snapshot())
            raise

        # Keep the previous snapshot for in-flight readers. Delete older ones only if this
        # instance wrote them; snapshots from earlier runs are left to a retention policy.
        self._own_snapshots.append(snapshot)
        while len(self._own_snapshots) > 2:
            self._own_snapshots.pop(0).discard()
        return metric_values

    def _replace_some(
        self, df: DataFrame, labels: Collection[str], metrics: Metrics
    ) -> dict[str, Any]:
        if self.is_empty() or (labels and not self.folder_columns):
            return self._replace_all(df, metrics, self.generation)
        snapshot = self._snapshot()
        swap = FileSwap(snapshot, uuid.uuid4().hex, len(self.folder_columns))
        swap_dir = OwnedFolder(self.spark, swap.path)
        try:
            metric_values = self._save(df, f"{swap.path}/new", metrics)
            replaced_files = swap.apply(map(self._partition_folder, labels))
        except BaseException:
            self._may_be_half_swapped = True
            self._settle()
            swap_dir.discard()
            raise
        self.spark.catalog.refreshTable(self.name)

        # Delete the replaced files only if this instance also wrote them.
        self._own_swaps.add(swap.name)
        swap_ids = {
            posixpath.basename(path).partition("-")[0] for path in replaced_files
        }
        if swap_ids <= self._own_swaps or snapshot.path in (
            own.path for own in self._own_snapshots
        ):
            swap_dir.discard()
        return metric_values

    def _settle(self) -> None:
        """Roll back any incomplete swap. A failed rollback is retried on the next table access."""
        if self._may_be_half_swapped:
            if FileSwap.undo_unfinished(self._snapshot(), len(self.folder_columns)):
                self.spark.catalog.refreshTable(self.name)
            self._may_be_half_swapped = False

    def _partition_folder(self, label: str) -> str:
        to_path_segment = getattr(
            self.spark._jvm, _CATALOG_UTILS_CLASS
        ).getPartitionPathString
        return "/".join(map(to_path_segment, self.folder_columns, json.loads(label)))

    def _save(self, df: DataFrame, path: str, metrics: Metrics) -> dict[str, Any]:
        def write(observed_df: DataFrame) -> None:
            output_df = observed_df.select(columns(self._stored_names))
            output_df.write.parquet(
                path, mode="append", partitionBy=self.folder_columns
            )

        return run_with_metrics(df, metrics, write)


def list_complete_snapshots(folder: HadoopFolder) -> list[str]:
    """Return the names of the fully written snapshots in a table directory."""
    return [
        posixpath.dirname(path)
        for path in folder.find(f"{SNAPSHOT_GLOB}/{COMPLETE_MARKER}")
    ]


def _snapshot_name(version: int) -> str:
    return f"v{version:08d}"


def _set_table_location(spark: SparkSession, name: str, snapshot: HadoopFolder) -> None:
    spark.sql(f"ALTER TABLE {name} SET LOCATION {to_sql_literal(snapshot.path)}")
