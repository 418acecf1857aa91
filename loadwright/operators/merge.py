"""MERGE as a DataFrame transformation. In expressions, ``t`` is the target and ``s`` the source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions.columns import (
    Expression,
    all_of,
    column,
    columns,
    expression,
    find_column,
    is_blank,
    require_columns,
)
from loadwright.operators.joins import join_tables
from loadwright.operators.projection import conform, cast_or_fail
from loadwright.operators.skew import skew_safe_join
from loadwright.sizes import fits_broadcast

ACTION = "_action"
KEEP = "keep"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
_EQUALITY_FINDER = "org.apache.spark.sql.catalyst.planning.ExtractEquiJoinKeys"


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows match one target row, making the result ambiguous."""


@dataclass(frozen=True)
class MergeRule:
    """The match condition and the update, insert and delete clauses of a merge.

    Unmatched target rows are always retained. Null keys never match.
    """

    keys: Sequence[str] = ()
    """Equi-join key columns, with the same names in source and target."""
    condition: Expression | None = None
    """An additional match condition. Without ``keys``, it must contain an equi-join predicate."""
    update: Mapping[str, Expression] | None = None
    """Assignments for matched rows. None updates all shared columns; empty disables updates."""
    insert: Mapping[str, Expression] | None = None
    """Non-key assignments for inserted rows. None reuses ``update``; empty disables inserts."""
    update_when: Expression | None = None
    insert_when: Expression | None = None
    delete_when: Expression | None = None
    """Matched rows that satisfy this condition are deleted instead of updated."""
    preserve: Sequence[str] = ()
    """Columns that an update never changes, such as a surrogate key."""

    def __post_init__(self):
        if not self.keys and is_blank(self.condition):
            raise ValueError("a merge needs keys or a condition")
        if not self.keys and self.update and self.insert is None:
            raise ValueError(
                "without keys, say what to insert, or new rows would lack their key"
            )

    @property
    def deletes(self) -> bool:
        """Whether the rule can delete target rows."""
        return not is_blank(self.delete_when)

    @property
    def only_inserts(self) -> bool:
        """Whether the rule leaves all existing target rows unchanged."""
        return self.update is not None and not self.update and not self.deletes


def merge_rows(target: DataFrame, source: DataFrame, rule: MergeRule) -> DataFrame:
    """Merge the source into the target and return the result. Raise on ambiguous matches.

    A full outer join supports neither broadcasting nor splitting skewed keys, so the result is the
    union of a left join and an anti join. With a small source, target rows are not shuffled.
    """
    check_no_ambiguous_matches(target, source, rule)
    merged = revised_rows(target, source, rule).unionByName(
        build_insert_rows(target, source, rule)
    )
    return merged.where(column(ACTION) != DELETE).drop(ACTION)


def get_match_columns(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> list[str]:
    """Return the shared columns that must be equal for a source and target row to match."""
    if rule.keys:
        return list(rule.keys)
    key_pairs = _extract_equi_join_keys(
        target.alias("t"), source.alias("s"), rule.condition
    )
    equalities = {(a.lower(), b.lower()) for a, b in key_pairs}

    def is_join_key(name: str, data_type: str) -> bool:
        source_expr = f"s.{name}"
        cast_expr = f"cast(s.{name} as {data_type})"
        return bool(equalities & {(f"t.{name}", source_expr), (f"t.{name}", cast_expr)})

    return [
        name
        for name, data_type in target.dtypes
        if is_join_key(name.lower(), data_type)
    ]


def check_no_ambiguous_matches(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> None:
    """Raise :class:`AmbiguousMergeError` if multiple source rows match one target row."""
    if rule.keys:
        key_counts = source.groupBy(columns(rule.keys)).agg(F.count("*").alias("_rows"))
        duplicate_keys = key_counts.where("_rows > 1").join(
            target, list(rule.keys), "semi"
        )
        if duplicate_keys.isEmpty():
            return
        if is_blank(rule.condition):
            raise AmbiguousMergeError(
                f"several source rows match one target row on {rule.keys}"
            )
        source = join_tables(source, duplicate_keys, rule.keys, "semi")
    target_with_id = target.withColumn("_row", F.monotonically_increasing_id())
    matches = _join(
        source.alias("s"), target_with_id.alias("t"), rule, ("s", "t"), "inner"
    )
    if not matches.groupBy("_row").count().where("count > 1").isEmpty():
        raise AmbiguousMergeError(
            f"several source rows match one target row on {rule.condition}"
        )


def revised_rows(
    target: DataFrame,
    source: DataFrame,
    rule: MergeRule,
    carried: Sequence[Column] = (),
    unique_source: bool = False,
) -> DataFrame:
    """Return each target row with its post-merge values and the ``ACTION`` that applies to it.

    ``carried`` lists extra named columns to pass through, computed from the pre-merge row.
    ``unique_source`` declares that source keys are unique and therefore cannot be skewed.
    """
    pre_merge = target.select("*", *carried)
    flagged_source = source.withColumn("_found", F.lit(True))
    sides = pre_merge.alias("t"), flagged_source.alias("s")
    joined = _join(*sides, rule, ("t", "s"), "left", unique_right=unique_source)
    updates = _cast_to_target_types(
        joined, target, _update_assignments(target, source, rule)
    )
    action = _target_row_action(rule, updates)
    is_updated = column(ACTION) == UPDATE

    def merge_column(name: str) -> Column:
        old = column(name, "t")
        if name not in updates:
            return old
        return F.when(is_updated, updates[name]).otherwise(old).alias(name)

    return joined.withColumn(ACTION, action).select(
        *map(merge_column, pre_merge.columns), ACTION
    )


def build_insert_rows(
    target: DataFrame, source: DataFrame, rule: MergeRule, unique_source: bool = False
) -> DataFrame:
    """Return the rows to insert, with the target schema plus the ``ACTION`` column.

    ``unique_source`` declares that source keys are unique and therefore cannot be skewed.
    """
    # An anti join cannot split a skewed key on its right side, so deduplicate a large target.
    existing = (
        target
        if fits_broadcast(target)
        else _distinct_match_values(target, source, rule)
    )
    unmatched = _join(
        source.alias("s"), existing.alias("t"), rule, ("s", "t"), "anti", unique_source
    )
    inserts = _insert_assignments(target, source, rule)
    to_insert = unmatched.where(
        _condition_or_default(rule.insert_when, True) if inserts else F.lit(False)
    )
    values = to_insert.select([value.alias(name) for name, value in inserts.items()])
    return conform(values, target.schema).withColumn(ACTION, F.lit(INSERT))


def can_merge_in_single_shuffle(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> bool:
    """Return whether the rule matches only on keys of identical types and never assigns to them."""
    assigned = {name.lower() for name in [*(rule.update or ()), *(rule.insert or ())]}
    target_types, source_types = (
        df.select(columns(rule.keys)).dtypes for df in (target, source)
    )
    return (
        is_blank(rule.condition)
        and all(a == b for (_, a), (_, b) in zip(target_types, source_types))
        and assigned.isdisjoint(key.lower() for key in rule.keys)
    )


def merge_in_single_shuffle(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> DataFrame:
    """Compute :func:`revised_rows` and :func:`build_insert_rows` in one shuffle, sorted by key.

    The merge must satisfy :func:`can_merge_in_single_shuffle`, and source keys must be unique.
    The target may have duplicate keys, but all rows for a key are processed by a single task.
    """
    keys = require_columns(target, rule.keys)
    joined = _full_outer_join_by_window(target, source, keys)
    updates = _cast_to_target_types(
        joined, target, _update_assignments(target, source, rule)
    )
    inserts = _cast_to_target_types(
        joined, target, _insert_assignments(target, source, rule)
    )
    should_insert = (
        _condition_or_default(rule.insert_when, True) if inserts else F.lit(False)
    )
    action = F.when(column("_stored"), _target_row_action(rule, updates)).otherwise(
        INSERT
    )

    def merge_column(name: str) -> Column:
        old = column(name, "t")
        if name in keys:
            return old
        inserted = F.when(column(ACTION) == INSERT, inserts.get(name))
        return inserted.when(
            column(ACTION) == UPDATE, updates.get(name, old)
        ).otherwise(old)

    with_action = joined.where(column("_stored") | should_insert).withColumn(
        ACTION, action
    )
    return with_action.select(
        *(merge_column(name).alias(name) for name in target.columns), ACTION
    )


def _full_outer_join_by_window(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join ``t`` and ``s`` using a window, since a join cannot use range partitioning.

    ``_stored`` flags rows present in the target, and ``_found`` flags rows present in the source.
    """
    key_aliases = [f"_key_{i}" for i in range(len(keys))]

    def build_aliases(df: DataFrame, prefix: str) -> dict[str, str]:
        aliases = {name: f"_{prefix}_{i}" for i, name in enumerate(df.columns)}
        return aliases | dict(zip(require_columns(df, keys), key_aliases))

    target_aliases = build_aliases(target, "t")
    source_aliases = build_aliases(source, "s")
    target_rows = target.toDF(*target_aliases.values()).withColumn(
        "_stored", F.lit(True)
    )
    source_rows = source.toDF(*source_aliases.values()).withColumn(
        "_stored", F.lit(False)
    )
    df = target_rows.unionByName(
        source_rows, allowMissingColumns=True
    ).repartitionByRange(*key_aliases)

    source_first = Window.partitionBy(*key_aliases).orderBy("_stored")
    running_window = source_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    has_key = all_of(key.isNotNull() for key in columns(key_aliases))

    def get_source_value(name: str) -> Column:
        return F.when(has_key, F.first(name).over(running_window)).otherwise(
            column(name)
        )

    window_columns = {
        name: get_source_value(name)
        for name in source_aliases.values()
        if name not in key_aliases
    }
    window_columns["_found"] = F.when(~get_source_value("_stored"), True)
    window_columns["_is_new"] = ~(
        has_key & F.lead("_stored", default=False).over(source_first)
    )
    df = df.withColumns(window_columns).where("_stored OR _is_new")
    return _with_aliased_columns(
        _with_aliased_columns(df, "t", target_aliases), "s", source_aliases
    )


def _with_aliased_columns(
    df: DataFrame, alias: str, internal_names: Mapping[str, str]
) -> DataFrame:
    """Expose each internal column as ``alias.name``. Spark plans this as a plain projection."""
    projection = [
        column(internal).outer().alias(name)
        for name, internal in internal_names.items()
    ]
    return df.lateralJoin(
        df.sparkSession.sql("SELECT 1").select(projection).alias(alias)
    )


def _target_row_action(rule: MergeRule, updates: Mapping[str, Column]) -> Column:
    """Build the ``ACTION`` expression for target rows. ``_found`` is null for unmatched rows."""
    return (
        F.when(column("_found").isNull(), KEEP)
        .when(_condition_or_default(rule.delete_when, False), DELETE)
        .when(
            _condition_or_default(rule.update_when, True), UPDATE if updates else KEEP
        )
        .otherwise(KEEP)
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    rule: MergeRule,
    aliases: tuple[str, str],
    how: str,
    unique_left: bool = False,
    unique_right: bool = False,
) -> DataFrame:
    key_pairs = list(
        zip(columns(rule.keys, aliases[0]), columns(rule.keys, aliases[1]))
    )
    key_pairs = key_pairs or [
        (F.expr(a), F.expr(b))
        for a, b in _extract_equi_join_keys(left, right, rule.condition)
    ]
    condition = (
        None
        if is_blank(rule.condition)
        else _condition_or_default(rule.condition, True)
    )
    return skew_safe_join(
        left,
        right,
        key_pairs,
        how,
        condition,
        unique_left=unique_left,
        unique_right=unique_right,
    )


def _distinct_match_values(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return the distinct values of the target columns used in the merge keys and condition."""
    names = [find_column(target, key) or key for key in rule.keys]
    if not is_blank(rule.condition):
        join_plan = _analysed_join(target.alias("t"), source.alias("s"), rule.condition)
        target_refs = (
            join_plan.references().intersect(join_plan.left().outputSet()).toSeq()
        )
        names += [target_refs.apply(i).name() for i in range(target_refs.size())]
    return target.select(columns(dict.fromkeys(names))).distinct()


def _analysed_join(left: DataFrame, right: DataFrame, condition: Expression):
    return left.join(right, expression(condition))._jdf.queryExecution().analyzed()


def _extract_equi_join_keys(
    left: DataFrame, right: DataFrame, condition: Expression
) -> list[tuple[str, str]]:
    """Use Catalyst to extract the (left, right) equi-join key expressions from a condition."""
    join_plan = _analysed_join(left, right, condition)
    extracted = getattr(left.sparkSession._jvm, _EQUALITY_FINDER).unapply(join_plan)
    if extracted.isEmpty():
        raise ValueError(
            f"the merge condition {condition} demands no equality between target and source, "
            "so every row would have to be compared with every other"
        )
    left_keys = extracted.get()._2()
    right_keys = extracted.get()._3()
    return [
        (left_keys.apply(i).sql(), right_keys.apply(i).sql())
        for i in range(left_keys.size())
    ]


def _condition_or_default(condition: Expression | None, default: bool) -> Column:
    return F.lit(default) if is_blank(condition) else expression(condition)


def _resolve_assignments(
    target: DataFrame, source: DataFrame, assignments: Mapping[str, Expression] | None
) -> dict[str, Column]:
    if assignments is None:
        return {
            name: column(name, "s")
            for name in target.columns
            if find_column(source, name)
        }
    return dict(
        zip(require_columns(target, assignments), map(expression, assignments.values()))
    )


def _update_assignments(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> dict[str, Column]:
    preserved = require_columns(target, rule.preserve)
    assignments = _resolve_assignments(target, source, rule.update)
    return {name: value for name, value in assignments.items() if name not in preserved}


def _insert_assignments(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> dict[str, Column]:
    if rule.insert is not None and not rule.insert:
        return {}
    keys = {name: column(name, "s") for name in require_columns(target, rule.keys)}
    return keys | _resolve_assignments(
        target, source, rule.insert or rule.update or None
    )


def _cast_to_target_types(
    joined: DataFrame, target: DataFrame, values: Mapping[str, Column]
) -> dict[str, Column]:
    """Cast assigned values to the types of their target columns."""
    value_schema = joined.select(*values.values()).schema
    return {
        name: cast_or_fail(value, field.dataType, target.schema[name].dataType, name)
        for (name, value), field in zip(values.items(), value_schema)
    }
