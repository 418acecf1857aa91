"""Row keys, deterministic sampling and schema-preserving DataFrame filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.columns import column

_UNIFORM_BITS = 53


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a composite key that handles null or duplicate ids. It sorts by id, nulls last."""
    return F.struct(
        column(id_column).isNull().alias("unnamed"),
        column(id_column).alias("id"),
        F.xxhash64(*map(column, content_columns)).alias("content"),
    )


def deterministic_uniform(seed: int, *values: Column | str) -> Column:
    """Hash the seed and values to a uniform number in [0, 1) that is stable across retries."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 64 - _UNIFORM_BITS)
    return bits / float(1 << _UNIFORM_BITS)


def is_held_out(id_column: str, n_folds: int) -> Column:
    """Flag holdout rows: the id is null or its string's CRC-32 is divisible by ``n_folds``."""
    checksum = F.crc32(column(id_column).cast("string").cast("binary"))
    return F.coalesce(checksum % n_folds == 0, F.lit(True))


def bounded_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing their values, independent of partitioning."""
    sample_key = deterministic_uniform(seed, *map(column, df.columns))
    return (
        df.where(sample_key < 2 * max_rows / max(1, df.count()))
        .orderBy(sample_key)
        .limit(max_rows)
    )


def pack_rows(df: DataFrame, **helper_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add helper columns without name collisions."""
    aliased_columns = (value.alias(name) for name, value in helper_columns.items())
    return df.select(F.struct("*").alias("row"), *aliased_columns)


def unpack_rows(df: DataFrame) -> DataFrame:
    """Restore the original columns nested by :func:`pack_rows`."""
    return df.select("row.*")


def exclude_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Anti-join ``df`` against the ``key`` column of ``keys_df``."""
    return unpack_rows(
        pack_rows(df, key=key).join(keys_df.select("key"), "key", "anti")
    )


def select_one_per_key(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` against the ``key`` column of ``keys_df`` and deduplicate by key."""
    matched_df = pack_rows(df, key=key).join(keys_df.select("key"), "key", "semi")
    return unpack_rows(
        matched_df.groupBy("key").agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
