"""Hot-key detection and salting shared by joins and windows.

Sampling only affects how rows are distributed across tasks. It never changes the results.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DatetimeType, NumericType, StringType

from loadwright.functions.columns import all_of, column
from loadwright.sizes import fits_broadcast, estimate_input_splits, shuffle_partitions

# Work is planned in slices, each about a quarter of a shuffle partition's target size.
SLICES_PER_PARTITION = 4
MAX_SLICES = 32_768
MIN_SLICE_ROWS = 500
SAMPLE_ROWS_PER_SLICE = 20
SAMPLE_SEED = 17

_ATOMIC_TYPES = (NumericType, DatetimeType, StringType, BinaryType)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input with fewer splits than cores, to parallelize expensive per-row work.

    Larger inputs are returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if estimate_input_splits(df) >= cores else df.repartition(cores)


def sample_slice_boundaries(
    df: DataFrame,
    values: Sequence[Column],
    order: Sequence[Column],
    row_count: int | None = None,
) -> list[Row]:
    """Return the ``values`` of the rows that split the sorted input into roughly equal slices.

    Boundaries come from a sample whose size is limited by ``MAX_SLICES``, regardless of input
    size. An input that fits in one slice needs no splitting and has no boundaries.
    """
    total = df.count() if row_count is None else row_count
    partitions = shuffle_partitions(df.sparkSession)
    slices = min(
        SLICES_PER_PARTITION * partitions, MAX_SLICES, math.ceil(total / MIN_SLICE_ROWS)
    )
    if slices <= 1:
        return []
    size = slices * SAMPLE_ROWS_PER_SLICE
    sample = (
        df.sample(fraction=size / total, seed=SAMPLE_SEED)
        .orderBy(*order)
        .limit(2 * size)
    )
    is_boundary = (F.monotonically_increasing_id() + 1) % SAMPLE_ROWS_PER_SLICE == 0
    return sample.where(is_boundary).select(*values).collect()


def find_hot_hashes(boundary_hashes: Iterable[int]) -> dict[int, int]:
    """Return the slice count of each key hash that spans more than one slice."""
    return {
        key_hash: slices
        for key_hash, slices in Counter(boundary_hashes).items()
        if slices > 1
    }


def find_hot_keys(
    df: DataFrame, key_hash: Column, row_count: int | None = None
) -> dict[int, int]:
    """Sample a DataFrame to find its hot key hashes; see :func:`find_hot_hashes`."""
    cols = [column("key_hash")]
    boundaries = sample_slice_boundaries(
        df.select(key_hash.alias("key_hash")), cols, cols, row_count
    )
    return find_hot_hashes(boundary.key_hash for boundary in boundaries)


def row_salt(df: DataFrame, num_buckets: int | Column) -> Column:
    """Return a salt in ``[0, num_buckets)`` that distributes rows, including exact duplicates.

    The salt depends on a row's atomic values and input partition but not on row order, so a task
    retried after an executor is lost assigns every row the same salt.
    """
    values = [
        column(f.name) for f in df.schema if isinstance(f.dataType, _ATOMIC_TYPES)
    ]
    return F.pmod(F.hash(F.spark_partition_id(), *values), F.lit(num_buckets))


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    key_pairs: Sequence[tuple[Column, Column]],
    how: str = "left",
    condition: Column | None = None,
    sample_from: DataFrame | None = None,
    allow_broadcast: bool = True,
    unique_left: bool = False,
    unique_right: bool = False,
) -> DataFrame:
    """Inner, left, semi or anti join on ``(left key, right key)`` pairs and an optional condition.

    The right side is broadcast if it is small enough. Otherwise each hot left key, including null,
    is salted into as many buckets as it needs, and its right rows are replicated to each bucket.
    Hot right keys are salted the same way in inner joins, and in left joins without a condition.
    ``sample_from`` is a cheaper DataFrame with the same key distribution as ``left``.
    ``unique_left`` and ``unique_right`` declare that a side has no hot keys, skipping detection.
    """
    if not key_pairs:
        raise ValueError("a join needs at least one pair of keys")
    join_expr = all_of(
        [a == b for a, b in key_pairs] + ([] if condition is None else [condition])
    )
    if not allow_broadcast:
        right = right.hint("merge")
    elif fits_broadcast(right):
        return left.join(F.broadcast(right), join_expr, how)

    left_hash, right_hash = _comparable_hashes(left, right, key_pairs)
    # Null keys never match, so they are not worth salting on the right side.
    left_hash_or_null, right_hash_or_null = (
        F.when(all_of(key.isNotNull() for key in keys), key_hash)
        for keys, key_hash in zip(zip(*key_pairs), (left_hash, right_hash))
    )
    salt_right = not unique_right and (
        how == "inner" or (how == "left" and condition is None)
    )
    sample_source = left if sample_from is None else sample_from
    hot_left = {} if unique_left else find_hot_keys(sample_source, left_hash)
    hot_right = (
        find_hot_keys(right.where(right_hash_or_null.isNotNull()), right_hash)
        if salt_right
        else {}
    )

    left_salt_cols, right_salt_cols = {}, {}
    if hot_left:
        left_salt_cols["_left_lane"] = row_salt(
            left, salt_bucket_count(left_hash, hot_left)
        )
        right_salt_cols["_for_left_lane"] = _explode_salts(
            salt_bucket_count(right_hash, hot_left)
        )
        join_expr &= F.col("_left_lane") == F.col("_for_left_lane")
    if hot_right:
        right_salt_cols["_right_lane"] = row_salt(
            right, salt_bucket_count(right_hash_or_null, hot_right)
        )
        left_salt_cols["_copies"] = salt_bucket_count(left_hash_or_null, hot_right)
        left_salt_cols["_for_right_lane"] = _explode_salts(left_salt_cols["_copies"])
        join_expr &= F.col("_right_lane") == F.col("_for_right_lane")
    joined = left.withColumns(left_salt_cols).join(
        right.withColumns(right_salt_cols), join_expr, how
    )
    if hot_right:
        # A replicated left row matches in at least one salt bucket, so drop its unmatched copies.
        joined = joined.where("_right_lane IS NOT NULL OR _copies = 1")
    return joined.drop(*left_salt_cols, *right_salt_cols)


def salt_bucket_count(key_hash: Column, hot_keys: Mapping[int, int]) -> Column:
    """Return each key's salt bucket count, up to two per slice.

    Counts are powers of two to limit the number of CASE branches.
    """
    by_bucket_count = defaultdict(list)
    for hot_hash, slices in hot_keys.items():
        by_bucket_count[1 << slices.bit_length()].append(hot_hash)
    cases = (
        F.when(key_hash.isin(hashes), count)
        for count, hashes in by_bucket_count.items()
    )
    return F.coalesce(*cases, F.lit(1))


def _explode_salts(num_buckets: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_buckets - 1))


def _comparable_hashes(
    left: DataFrame, right: DataFrame, key_pairs: Sequence[tuple[Column, Column]]
) -> tuple[Column, Column]:
    """Hash both sides' keys in their common type, since 1 and 1L are equal but hash differently."""
    left_keys, right_keys = zip(*key_pairs)
    common_schema = left.select(*left_keys).union(right.select(*right_keys)).schema

    def hash_keys(keys: Sequence[Column]) -> Column:
        return F.xxhash64(
            *(key.cast(field.dataType) for key, field in zip(keys, common_schema))
        )

    return hash_keys(left_keys), hash_keys(right_keys)
