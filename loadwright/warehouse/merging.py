"""Merges into stored tables that rewrite only the affected partitions."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.columns import column, require_columns
from loadwright.operators.merge import (
    ACTION,
    DELETE,
    INSERT,
    KEEP,
    UPDATE,
    MergeRule,
    can_merge_in_single_shuffle,
    merge_in_single_shuffle,
    get_match_columns,
    build_insert_rows,
    check_no_ambiguous_matches,
    revised_rows,
)
from loadwright.operators.ranking import add_sequence
from loadwright.scratch import stage
from loadwright.sizes import fits_broadcast
from loadwright.warehouse.keys import SurrogateKey
from loadwright.warehouse.tables import Table

log = logging.getLogger(__name__)

MAX_PARTITIONS = 1_000_000

# Outcome codes reported by try_merge.
MERGE_OK = "merge_ok"
MERGE_FAILED = "merge_failed"
FALLBACK_OK = "overwrite_fallback_ok"
FALLBACK_FAILED = "overwrite_fallback_failed"

MergeTransform = Callable[..., DataFrame]
""":func:`revised_rows` with the source and rule already bound."""


@dataclass(frozen=True)
class MergeOutcome:
    """The result of :func:`try_merge`."""

    code: str
    message: str = ""

    @property
    def ok(self) -> bool:
        """Whether the merge or its overwrite fallback succeeded."""
        return self.code in (MERGE_OK, FALLBACK_OK)


@dataclass(frozen=True)
class MergeScope:
    """The subset of the target table that source rows can match."""

    rows: DataFrame
    partitions: list[str] | None
    """Labels of the partitions in scope, if the merge keys determine all partition columns."""

    @classmethod
    def of(cls, table: Table, source: DataFrame, keys: Collection[str]) -> MergeScope:
        """Prune target partitions using the merge keys that have the same name on both sides."""
        pruning_columns = table.folders_decided_by(keys)
        if not pruning_columns:
            return cls(table.read(), None)
        labels = _collect_partition_labels(source.select(table.label(pruning_columns)))
        is_exact = pruning_columns == table.folder_columns
        return cls(
            table.read_partitions(labels, pruning_columns), labels if is_exact else None
        )


def merge_into(
    table: Table,
    source: DataFrame,
    rule: MergeRule,
    key: SurrogateKey | None = None,
    *,
    unique_source: bool = False,
    unique_target: bool = False,
    drop_copies: bool = False,
    sample_from: DataFrame | None = None,
) -> dict[str, int]:
    """Merge ``source`` into a table; return the ``inserted``, ``updated`` and ``deleted`` counts.

    Only affected partitions are rewritten. If the merge keys determine a row's partition or key
    range, the read is pruned to those partitions too. A failure at any step leaves the table
    unchanged, regardless of its size. The source is evaluated more than once and must be
    deterministic.

    Args:
        key: assigns surrogate keys to inserted rows. Updated rows keep their keys.
        unique_source: assume the source has no duplicate keys after ``drop_copies`` is applied.
            Skips the check for ambiguous matches.
        unique_target: a hint that the target has no hot key; does not affect results. If keys alone
            determine matches and partitions, and no surrogate ``key`` is given, a large
            ``unique_source`` is merged in a single shuffle that also clusters rows for writing.
        drop_copies: deduplicate the source on all columns.
        sample_from: a cheaper DataFrame with the same distribution of ``key.order_by`` as the
            source. Lets the initial load of a table skip staging.
    """
    if key is not None:
        rule = replace(rule, preserve=[*rule.preserve, key.name])
    is_initial_load = table.is_empty()
    if (
        is_initial_load
        and key is not None
        and key.counter is None
        and sample_from is not None
    ):
        inserts_df = build_insert_rows(
            table.read().limit(0), source, rule, unique_source=True
        )
        inserts_df = inserts_df.drop(key.name, ACTION)
        unique_by = inserts_df.columns if drop_copies else ()
        inserts_df = add_sequence(
            inserts_df,
            key.name,
            key.order_by,
            unique_by=unique_by,
            sample_from=sample_from,
        )
        counts = table.append(inserts_df, inserted=F.count("*"))
    else:
        source = source.distinct() if drop_copies else source
        counts = _merge(
            table, source, rule, key, is_initial_load, unique_source, unique_target
        )
    counts = {"inserted": 0, "updated": 0, "deleted": 0} | counts
    log.info("merged into %s: %s", table.name, counts)
    return counts


def try_merge(
    table: Table,
    source: DataFrame,
    rule: MergeRule,
    key: SurrogateKey | None = None,
    *,
    unique_source: bool = False,
    overwrite_fallback: bool = False,
    fallback_tasks: int | None = None,
) -> MergeOutcome:
    """Run :func:`merge_into` and report a failure instead of raising it.

    With ``overwrite_fallback``, an ``AnalysisException`` causes the whole table to be overwritten
    with the source. Runtime failures never trigger the fallback, whether they are data errors (such
    as an ambiguous match or a failed cast) or cluster errors.
    """
    try:
        merge_into(table, source, rule, key, unique_source=unique_source)
        return MergeOutcome(MERGE_OK)
    except Exception as error:
        error_message = _summarize_error(error)
        log.warning("merge into %s failed: %s", table.name, error_message)
        if not (overwrite_fallback and isinstance(error, AnalysisException)):
            return MergeOutcome(MERGE_FAILED, error_message)
    try:
        fallback_df = (
            source if key is None else key.assign(source, source.count(), table)
        )
        table.overwrite(fallback_df, fallback_tasks)
        return MergeOutcome(FALLBACK_OK, error_message)
    except Exception as error:
        return MergeOutcome(
            FALLBACK_FAILED, f"{error_message}; then: {_summarize_error(error)}"
        )


def _summarize_error(error: Exception) -> str:
    """Return the first line of an error message, omitting Spark's plan or stack trace."""
    return str(error).partition("\n")[0]


def _merge(
    table: Table,
    source: DataFrame,
    rule: MergeRule,
    key: SurrogateKey | None,
    is_initial_load: bool,
    unique_source: bool,
    unique_target: bool,
) -> dict[str, int]:
    if is_initial_load:
        scope = MergeScope(table.read().limit(0), None)
    else:
        scope = MergeScope.of(
            table, source, get_match_columns(table.read(), source, rule)
        )
    insert_only = is_initial_load or rule.only_inserts
    if not (unique_source or insert_only):
        check_no_ambiguous_matches(scope.rows, source, rule)
    inserts_df = build_insert_rows(
        scope.rows, source, rule, unique_source or is_initial_load
    )
    transform = partial(
        revised_rows, source=source, rule=rule, unique_source=unique_source
    )

    with ExitStack() as cleanup:
        if key is not None:
            staged = cleanup.enter_context(stage(inserts_df, rows=F.count("*")))
            inserts_df = key.assign(staged.frame, staged.metrics["rows"], table)
        partitions = (
            [] if insert_only else _find_affected_partitions(table, scope, transform)
        )
        if not partitions:
            return table.append(inserts_df, inserted=F.count("*"))
        target_df = table.read_partitions(partitions)
        single_shuffle = (
            unique_source
            and unique_target
            and key is None
            and scope.partitions is not None
            and can_merge_in_single_shuffle(target_df, source, rule)
            and not fits_broadcast(source)
        )
        if single_shuffle:
            merged_df = _merge_with_partition_keys(table, target_df, source, rule)
        else:
            merged_df = transform(target_df).unionByName(inserts_df)
        return _rewrite_partitions(
            table, partitions, merged_df, rule.deletes, gathered=single_shuffle
        )


def _find_affected_partitions(
    table: Table, scope: MergeScope, transform: MergeTransform
) -> list[str]:
    """Find partitions to rewrite from the merge keys, or by scanning only the required columns."""
    if scope.partitions is not None:
        return scope.partitions
    revised_df = transform(scope.rows, carried=[table.label().alias("_origin")])
    changed_df = revised_df.where(column(ACTION) != KEEP).select("_origin")
    return (
        _collect_partition_labels(changed_df)
        if table.folder_columns
        else [row[0] for row in changed_df.take(1)]
    )


def _merge_with_partition_keys(
    table: Table, target_df: DataFrame, source: DataFrame, rule: MergeRule
) -> DataFrame:
    """Merge with the partition columns as leading keys. The rule's keys must determine them."""
    partition_exprs = dict(zip(table.folder_columns, table.folder_values()))
    keys = list(
        dict.fromkeys([*partition_exprs, *require_columns(target_df, rule.keys)])
    )
    return merge_in_single_shuffle(
        target_df.withColumns(partition_exprs),
        source.withColumns(partition_exprs),
        replace(rule, keys=keys),
    )


def _rewrite_partitions(
    table: Table,
    partitions: list[str],
    merged_df: DataFrame,
    has_deletes: bool,
    gathered: bool,
) -> dict[str, int]:
    count_before = table.read_partitions(partitions).count() if has_deletes else None
    merged_df = merged_df.where(column(ACTION) != DELETE)
    actions = {"inserted": INSERT, "updated": UPDATE, "kept": KEEP}
    metrics = {
        name: F.count_if(column(ACTION) == action) for name, action in actions.items()
    }
    counts = dict(table.replace_partitions(merged_df, partitions, gathered, **metrics))
    retained_count = counts.pop("kept") + counts["updated"]
    return (
        counts
        if count_before is None
        else counts | {"deleted": count_before - retained_count}
    )


def _collect_partition_labels(labels_df: DataFrame) -> list[str]:
    """Collect the distinct partition labels from a single-column DataFrame."""
    labels = [row[0] for row in labels_df.distinct().take(MAX_PARTITIONS + 1)]
    if len(labels) > MAX_PARTITIONS:
        raise ValueError(
            f"a merge cannot touch more than {MAX_PARTITIONS} partitions at once"
        )
    return labels
