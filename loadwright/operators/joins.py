"""Skew-tolerant equi-joins and point lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.columns import column, columns, find_column, require_columns
from loadwright.operators.skew import skew_safe_join

# Maps Spark's join type aliases, with underscores removed, to their canonical names.
JOIN_TYPES = {
    "inner": "inner",
    "left": "left",
    "leftouter": "left",
    "right": "right",
    "rightouter": "right",
    "full": "full",
    "fullouter": "full",
    "outer": "full",
    "semi": "semi",
    "leftsemi": "semi",
    "anti": "anti",
    "leftanti": "anti",
}

ColumnNames = Sequence[str] | Mapping[str, str]
"""Column names, or a mapping where they differ: left to right for keys, old to new for values."""


def normalize_join_type(how: str) -> str:
    """Return the canonical name for a Spark join type alias."""
    join_type = JOIN_TYPES.get(how.lower().replace("_", ""))
    if join_type is None:
        raise ValueError(
            f"unknown join kind {how!r}; use one of {sorted(set(JOIN_TYPES.values()))}"
        )
    return join_type


def join_tables(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
    unique_right: bool = False,
) -> DataFrame:
    """Join on shared key columns, which appear once in the result. Null keys never match.

    Put the larger side on the left. A small right side is broadcast automatically. See
    :func:`skew_safe_join` for details on broadcasting, ``sample_from`` and ``unique_right``.
    """
    join_type = normalize_join_type(how)
    if not on:
        raise ValueError("a join needs at least one key")
    left_keys = require_columns(left, on)
    right_keys = require_columns(right, on)
    key_pairs = list(zip(columns(left_keys, "l"), columns(right_keys, "r")))
    sample_df = None if sample_from is None else sample_from.alias("l")

    if join_type in ("semi", "anti"):
        distinct_keys = right.select(columns(right_keys)).distinct()
        return skew_safe_join(
            left.alias("l"),
            distinct_keys.alias("r"),
            key_pairs,
            join_type,
            sample_from=sample_df,
        )

    left_values = [field for field in left.schema if field.name not in left_keys]
    right_values = [name for name in right.columns if name not in right_keys]
    base_join_type = "left" if join_type in ("left", "full") else "inner"
    joined = skew_safe_join(
        left.alias("l"),
        right.alias("r"),
        key_pairs,
        base_join_type,
        sample_from=sample_df,
        unique_right=unique_right,
    ).select(
        *columns([*left_keys, *(field.name for field in left_values)], "l"),
        *columns(right_values, "r"),
    )
    if join_type == base_join_type:
        return joined

    # Spark can neither broadcast nor split the preserved side of an outer join, so unmatched
    # right rows come from a separate anti join against the distinct left keys.
    left_nulls = [F.lit(None).cast(field.dataType) for field in left_values]
    unmatched = join_tables(right, left, on, "anti")
    return joined.union(
        unmatched.select(*columns(right_keys), *left_nulls, *columns(right_values))
    )


@dataclass(frozen=True)
class LookupColumns:
    """The validated join keys and value columns of a lookup."""

    left_keys: list[str]
    right_keys: list[str]
    values: dict[str, str]

    @classmethod
    def resolve(
        cls,
        left: DataFrame,
        right: DataFrame,
        on: ColumnNames,
        values: ColumnNames | None,
    ) -> LookupColumns:
        """Resolve names against both schemas. ``values`` defaults to all non-key right columns."""
        keys = _as_mapping(on)
        right_keys = require_columns(right, keys.values())
        if values is None:
            values = [name for name in right.columns if name not in right_keys]
        renames = _as_mapping(values)
        conflicts = [name for name in renames.values() if find_column(left, name)]
        if conflicts:
            raise ValueError(
                f"the left side already has {conflicts}; rename them through 'values'"
            )
        source_columns = require_columns(right, renames)
        return cls(
            require_columns(left, keys),
            right_keys,
            dict(zip(source_columns, renames.values())),
        )

    @property
    def key_aliases(self) -> list[str]:
        """Aliases for the right keys that avoid collisions with left columns."""
        return [f"_key_{i}" for i in range(len(self.right_keys))]

    @property
    def outputs(self) -> list[str]:
        """The names of the columns that the lookup adds."""
        return list(self.values.values())

    def right_columns(self) -> list[Column]:
        """Return the aliased right keys followed by the renamed value columns."""
        renames = [*zip(self.right_keys, self.key_aliases), *self.values.items()]
        return [column(old).alias(new) for old, new in renames]

    def pairs(self) -> list[tuple[Column, Column]]:
        """Return the join keys as (left key, aliased right key) pairs."""
        return list(zip(columns(self.left_keys), columns(self.key_aliases)))


def lookup_point(
    left: DataFrame,
    right: DataFrame,
    on: ColumnNames,
    values: ColumnNames | None = None,
    defaults: Mapping[str, Any] | None = None,
    sample_from: DataFrame | None = None,
    unique_right: bool = False,
) -> DataFrame:
    """Add value columns from ``right`` using a left equi-join.

    ``defaults`` maps output columns to constants that fill both unmatched rows and matched nulls.
    Duplicate keys on the right produce one output row per match.
    """
    lookup = LookupColumns.resolve(left, right, on, values)
    if not lookup.left_keys:
        raise ValueError("a point lookup needs at least one key")
    defaults = dict(defaults or {})
    unknown_columns = sorted(set(defaults) - set(lookup.outputs))
    if unknown_columns:
        raise ValueError(
            f"defaults for columns that are not looked up: {unknown_columns}"
        )
    lookup_df = right.select(lookup.right_columns())
    joined = skew_safe_join(
        left,
        lookup_df,
        lookup.pairs(),
        sample_from=sample_from,
        unique_right=unique_right,
    )
    filled = {
        name: F.coalesce(column(name), F.lit(value)) for name, value in defaults.items()
    }
    return joined.drop(*lookup.key_aliases).withColumns(filled)


def _as_mapping(names: ColumnNames) -> dict[str, str]:
    return dict(names) if isinstance(names, Mapping) else {name: name for name in names}
