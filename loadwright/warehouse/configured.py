"""Configuration-driven, end-to-end table loads."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from loadwright.catalog import read_table
from loadwright.frames import as_schema
from loadwright.functions.columns import (
    any_of,
    column,
    columns,
    find_column,
    require_columns,
)
from loadwright.operators import MergeRule, add_sequence, conform, latest_per_key
from loadwright.quality import Expectations, ValidationError
from loadwright.scratch import stage
from loadwright.sources import read_database, read_source
from loadwright.warehouse.audit import FAILED, OK, AuditLog
from loadwright.warehouse.databases import Warehouse
from loadwright.warehouse.key_ranges import KeyRanges
from loadwright.warehouse.keys import SurrogateKey
from loadwright.warehouse.merging import MERGE_OK, try_merge
from loadwright.warehouse.tables import Table

LOAD_MODES = ("overwrite", "append", "merge")
# Up to this many partitions, skip the extra shuffle and let each task write to all of them.
FEW_PARTITIONS = 8


class LoadError(RuntimeError):
    """Raised when a configured load fails to write its rows to the target."""


@dataclass(frozen=True)
class LoadSettings:
    """Configuration for a single table load."""

    source_base: str
    source_name: str
    target_database: str
    target_table: str
    merge_keys: Sequence[str]
    surrogate_key: str = "row_sk"
    partition_columns: Sequence[str] = ()
    not_null_columns: Sequence[str] = ()
    write_mode: str = "overwrite"
    """``overwrite``, ``append``, or ``merge`` (upsert on the merge keys)."""
    enforce_schema: bool = True
    """Conform the source to the target schema. If false, the schemas must already match."""
    overwrite_fallback: bool = False
    """Overwrite the target with the source if a merge fails."""
    source_format: str = "parquet"
    """A file format; ``table`` if ``source_base`` is a catalog database; ``jdbc`` if a URL."""
    source_schema: str | None = None
    slice_column: str | None = None
    """The integer partition column for parallel ``jdbc`` reads."""
    target_schema: str | None = None
    """DDL for the target columns after the surrogate key. Defaults to the source schema."""
    target_location: str | None = None
    """The directory of the target database. Defaults to the location chosen by the catalog."""
    key_range_width: int | None = None
    """The range width for partitioning a new target by its first merge key, an integer column."""

    def __post_init__(self):
        if self.write_mode not in LOAD_MODES:
            raise ValueError(
                f"unknown write mode {self.write_mode!r}; use one of {LOAD_MODES}"
            )
        if not self.merge_keys:
            raise ValueError("a load needs at least one merge key")

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> LoadSettings:
        """Build settings from parsed JSON or command-line options, rejecting unknown keys."""
        unknown_keys = sorted(set(settings) - {field.name for field in fields(cls)})
        if unknown_keys:
            raise ValueError(f"unknown settings: {unknown_keys}")
        return cls(**settings)


@dataclass(frozen=True)
class LoadReport:
    """Metrics for a load. Each source row is rejected, dropped as a duplicate, or loaded."""

    rows_read: int
    rows_rejected: int
    rows_repeated: int
    rows_loaded: int
    max_sk: int | None


def run_load(spark: SparkSession, settings: LoadSettings) -> LoadReport:
    """Apply not-null checks, deduplicate, assign surrogate keys, write, validate and audit.

    Rejected rows go to ``<target_table>_rejects``. Nothing is written if the settings reference an
    unknown column. Validation failures are recorded in the audit log and then raised.
    """
    source_df = check_load(spark, settings)
    if settings.source_format == "jdbc":
        # The source is read several times, so stage it to query the database only once.
        source_df = stage(source_df).frame
    violates_not_null = any_of(
        value.isNull() for value in columns(settings.not_null_columns)
    )
    partition_hash = F.xxhash64(F.lit(0), *columns(settings.partition_columns))
    rows_read, rows_rejected, partition_count = source_df.agg(
        F.count("*"),
        F.count_if(violates_not_null),
        F.approx_count_distinct(partition_hash),
    ).first()

    warehouse = Warehouse(spark, settings.target_database, settings.target_location)
    schema = StructType(
        [StructField(settings.surrogate_key, LongType()), *source_df.schema]
    )
    range_width = settings.key_range_width
    target = warehouse.table(
        settings.target_table,
        schema,
        settings.partition_columns,
        gather=partition_count > FEW_PARTITIONS,
        key_ranges=(
            KeyRanges(find_column(source_df, settings.merge_keys[0]), range_width)
            if range_width
            else None
        ),
    )
    if list(map(str.lower, target.partition_by)) != list(
        map(str.lower, settings.partition_columns)
    ):
        raise ValueError(
            f"{target.name} exists and is partitioned by {target.partition_by}"
        )
    audit = AuditLog(warehouse)
    run_id = f"{settings.target_table}/{uuid.uuid4().hex}"
    try:
        _write_rejects(source_df.where(violates_not_null), warehouse, settings)
        outcome = _load(
            source_df.where(~violates_not_null),
            rows_read - rows_rejected,
            target,
            settings,
        )
    except Exception as error:
        audit.record(run_id, FAILED, issues=[type(error).__name__])
        raise

    duplicate_count = rows_read - rows_rejected - outcome.rows
    report = LoadReport(
        rows_read, rows_rejected, duplicate_count, outcome.rows, outcome.max_sk
    )
    issues = Expectations(
        fields=schema if settings.enforce_schema else None,
        not_null=settings.not_null_columns,
        surrogate_key=settings.surrogate_key,
        partition_by=settings.partition_columns,
    ).issues(spark, target.name)
    audit.record(run_id, FAILED if issues else outcome.status, asdict(report), issues)
    if issues:
        raise ValidationError(target.name, issues)
    return report


def check_load(spark: SparkSession, settings: LoadSettings) -> DataFrame:
    """Validate the settings against the source and return its DataFrame. Nothing is written."""
    source_df = _open_source(spark, settings)
    if settings.target_schema:
        target_schema = as_schema(settings.target_schema)
        if (
            not settings.enforce_schema
            and target_schema.simpleString() != source_df.schema.simpleString()
        ):
            raise ValueError(
                "the source differs from the target schema, which is not enforced"
            )
        source_df = conform(source_df, target_schema)
    require_columns(
        source_df,
        [*settings.merge_keys, *settings.partition_columns, *settings.not_null_columns],
    )
    if find_column(source_df, settings.surrogate_key):
        raise ValueError(f"the source has a column {settings.surrogate_key} of its own")
    return source_df


def _open_source(spark: SparkSession, settings: LoadSettings) -> DataFrame:
    base = settings.source_base
    name = settings.source_name
    schema = settings.source_schema
    if settings.source_format == "table":
        df = read_table(spark, f"{base}.{name}")
        return conform(df, schema) if schema else df
    if settings.source_format != "jdbc":
        return read_source(spark, base, name, schema, settings.source_format)
    if not schema:
        raise ValueError(f"the database source {name!r} needs a declared schema")
    return read_database(spark, {"url": base}, name, schema, settings.slice_column)


class _LoadOutcome(NamedTuple):
    rows: int
    max_sk: int | None
    status: str = OK


def _load(
    valid_df: DataFrame, row_count: int, target: Table, settings: LoadSettings
) -> _LoadOutcome:
    """Write one row per merge key and return the loaded row count, max surrogate key and status."""
    surrogate_key = SurrogateKey(settings.surrogate_key, settings.merge_keys)

    def get_target_stats() -> _LoadOutcome:
        return _LoadOutcome(
            *target.read().agg(F.count("*"), F.max(column(surrogate_key.name))).first()
        )

    if settings.write_mode == "merge":
        deduplicated_df = latest_per_key(valid_df, settings.merge_keys)
        outcome = try_merge(
            target,
            deduplicated_df,
            MergeRule(settings.merge_keys),
            surrogate_key,
            unique_source=True,
            overwrite_fallback=settings.overwrite_fallback,
        )
        if not outcome.ok:
            raise LoadError(f"{outcome.code}: {outcome.message}")
        status = OK if outcome.code == MERGE_OK else outcome.code
        return _LoadOutcome(deduplicated_df.count(), get_target_stats().max_sk, status)

    stats_before = (
        get_target_stats() if settings.write_mode == "append" else _LoadOutcome(0, None)
    )
    next_sk = (stats_before.max_sk or 0) + 1
    keyed_df = add_sequence(
        valid_df,
        surrogate_key.name,
        surrogate_key.order_by,
        start=next_sk,
        unique_by=surrogate_key.order_by,
        row_count=row_count,
    )
    target.write(keyed_df, settings.write_mode)
    stats_after = get_target_stats()
    return _LoadOutcome(stats_after.rows - stats_before.rows, stats_after.max_sk)


def _write_rejects(
    rejected_df: DataFrame, warehouse: Warehouse, settings: LoadSettings
) -> None:
    reasons = [
        F.when(column(n).isNull(), f"null_values_in_{n}")
        for n in settings.not_null_columns
    ]
    rejected_df = rejected_df.withColumn("reject_reason", F.concat_ws(",", *reasons))
    mode = "overwrite" if settings.write_mode == "overwrite" else "append"
    warehouse.store(f"{settings.target_table}_rejects", rejected_df, mode)
