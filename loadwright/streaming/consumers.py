"""Idempotent consumers for file streams.

These consumers accept arbitrarily late data, so no watermark could bound a state store. State is
kept in the target tables instead, and each micro-batch is applied as an idempotent merge.
Aggregating consumers store the last applied batch ID in each row's ``delivery_id``. Their target
is tied to a single checkpoint, because a new checkpoint restarts batch IDs at 0.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loadwright.functions.columns import column, columns
from loadwright.mappings.exports import mapping_name, parse_exports
from loadwright.operators import MergeRule, aggregate
from loadwright.operators.changes import ChangeLog
from loadwright.scratch import stage
from loadwright.streaming.deliveries import DELIVERY_ID_COLUMN, SideOutput
from loadwright.warehouse import Table, merge_into

DELETED_COLUMN = "is_deleted"
REGISTER_SCHEMA = (
    "mapping_name string, doc_id bigint, exported_at timestamp_ntz, n_exports bigint, "
    f"n_transformations bigint, n_connectors bigint, {DELIVERY_ID_COLUMN} bigint"
)
_NOT_YET_APPLIED = f"s.{DELIVERY_ID_COLUMN} > t.{DELIVERY_ID_COLUMN}"


def keep_latest(
    changes_df: DataFrame,
    change_log: ChangeLog,
    target: Table,
    invalid_output: SideOutput,
) -> DataStreamWriter:
    """Upsert the latest change for each key into the target.

    The target needs the change log's time and position columns (null for rows that predate all
    changes) and a boolean ``is_deleted``. Deleted keys are kept as tombstones, so that an older,
    late-arriving change cannot reinsert them.
    """

    def get_version(alias: str) -> Column:
        return F.struct(columns([change_log.effective_at, change_log.position], alias))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_output.write(batch_df.where(~change_log.is_valid), batch_id)
        latest_df = change_log.latest(batch_df.where(change_log.is_valid)).withColumn(
            DELETED_COLUMN, change_log.is_delete
        )
        rule = MergeRule(
            change_log.keys, update_when=get_version("s") > get_version("t")
        )
        merge_into(target, latest_df, rule, unique_source=True)

    return changes_df.writeStream.foreachBatch(process_batch)


def append_once(
    stream_df: DataFrame,
    keys: Sequence[str],
    target: Table,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Apply ``prepare`` and append the rows, skipping any whose non-null key is in the target.

    If duplicates always share the same partition values, include the target's partition columns
    in ``keys`` so that only the partitions a micro-batch touches are scanned.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        _insert_new(target, prepare(batch_df), keys)

    return stream_df.writeStream.foreachBatch(process_batch)


def count_once(
    stream_df: DataFrame,
    *,
    keys: Sequence[str],
    group_by: Sequence[str],
    sums: Mapping[str, Column],
    ledger: Table,
    totals: Table,
    usable: Column,
    unusable: SideOutput,
) -> DataStreamWriter:
    """Maintain running totals per group, counting each key once despite duplicate or late rows.

    ``ledger`` records the micro-batch in which each key was first seen, and only those rows are
    added to ``totals``. ``sums`` must be additive aggregates. Both tables need a ``delivery_id``
    column, and ``totals`` also needs a ``group_key`` string for null-safe matching of groups.
    To let each micro-batch prune unrelated files, partition ``ledger`` by ``delivery_id`` (after
    any key columns) and ``totals`` by group columns that are never null.
    """
    updated_totals = {
        name: F.coalesce(
            column(name, "t") + column(name, "s"), column(name, "t"), column(name, "s")
        )
        for name in sums
    }
    rule = MergeRule(
        ["group_key", *totals.partition_by],
        update=updated_totals | {DELIVERY_ID_COLUMN: f"s.{DELIVERY_ID_COLUMN}"},
        insert={name: column(name, "s") for name in totals.schema.names},
        update_when=_NOT_YET_APPLIED,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        unusable.write(batch_df.where(~usable.eqNullSafe(True)), batch_id)
        _insert_new(
            ledger,
            batch_df.where(usable).withColumn(DELIVERY_ID_COLUMN, F.lit(batch_id)),
            keys,
        )
        first_seen_df = ledger.read().where(F.col(DELIVERY_ID_COLUMN) == batch_id)
        increments_df = aggregate(first_seen_df, [*group_by, DELIVERY_ID_COLUMN], sums)
        keyed_df = increments_df.withColumn(
            "group_key", F.to_json(F.struct(columns(group_by)))
        )
        merge_into(totals, keyed_df, rule, unique_source=True)

    return stream_df.writeStream.foreachBatch(process_batch)


def route_to_folders(
    stream_df: DataFrame, route_column: str, path: str
) -> DataStreamWriter:
    """Write the stream to ``path`` as Parquet, partitioned by ``route_column``.

    Spark's file sink logs which files belong to which micro-batch, so a reader of ``path`` sees
    each micro-batch exactly once.
    """
    return (
        stream_df.writeStream.format("parquet")
        .partitionBy(route_column)
        .option("path", path)
    )


def register_exports(
    exports_df: DataFrame, registry: Table, malformed_output: SideOutput
) -> DataStreamWriter:
    """Upsert each mapping's export count and latest export metadata, using ``REGISTER_SCHEMA``."""
    metadata_columns = ("exported_at", "doc_id", "n_transformations", "n_connectors")
    is_newer = F.expr("(s.exported_at, s.doc_id) > (t.exported_at, t.doc_id)")
    latest_values = {
        n: F.when(is_newer, column(n, "s")).otherwise(column(n, "t"))
        for n in metadata_columns
    }
    rule = MergeRule(
        ["mapping_name"],
        update=latest_values
        | {
            "n_exports": "t.n_exports + s.n_exports",
            DELIVERY_ID_COLUMN: f"s.{DELIVERY_ID_COLUMN}",
        },
        insert={name: column(name, "s") for name in registry.schema.names},
        update_when=_NOT_YET_APPLIED,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sections = ["mappings", "transformations", "connectors"]
        documents_df = parse_exports(batch_df, sections, keep=["exported_at"]).select(
            "doc_id",
            "exported_at",
            "xml_text",
            "well_formed",
            mapping_name(),
            F.size("transformations").alias("n_transformations"),
            F.size("connectors").alias("n_connectors"),
        )
        with stage(documents_df) as parsed:
            malformed_df = parsed.frame.where("NOT well_formed")
            malformed_output.write(
                malformed_df.select("doc_id", "exported_at", "xml_text"), batch_id
            )
            updates_df = aggregate(
                parsed.frame.where("well_formed"),
                ["mapping_name"],
                {
                    "n_exports": F.count("*"),
                    "newest": F.max(F.struct(*metadata_columns)),
                },
            ).select(
                "mapping_name",
                "n_exports",
                "newest.*",
                F.lit(batch_id).alias(DELIVERY_ID_COLUMN),
            )
            merge_into(registry, updates_df, rule, unique_source=True)

    return exports_df.writeStream.foreachBatch(process_batch)


def _insert_new(target: Table, df: DataFrame, keys: Sequence[str]) -> None:
    deduplicated_df = df.select(columns(target.schema.names)).dropDuplicates(list(keys))
    merge_into(target, deduplicated_df, MergeRule(keys, update={}), unique_source=True)
