"""Profiling and reconciliation to find dropped, duplicated or changed rows between load stages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.frames import union_by_name
from loadwright.functions.columns import all_of, column, columns


def profile_frames(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(stage_no, stage, n_rows, schema_text)`` for each DataFrame, in input order."""

    def profile_stage(stage_no: int, name: str, df: DataFrame) -> DataFrame:
        schema_text = ";".join(
            f"{f.name}:{f.dataType.simpleString()}" for f in df.schema
        )
        return df.agg(
            F.lit(stage_no).alias("stage_no"),
            F.lit(name).alias("stage"),
            F.count("*").alias("n_rows"),
            F.lit(schema_text).alias("schema_text"),
        )

    return union_by_name(
        profile_stage(n, *stage) for n, stage in enumerate(stages.items(), start=1)
    )


def reconcile(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose rows differ between source and target. Both must be unique by key.

    ``difference`` is ``missing_in_target``, ``missing_in_source`` or ``values_differ``. For the
    last, ``changed_columns`` lists the target columns that differ. Comparisons are null-safe.
    """
    join_cond = all_of(
        a.eqNullSafe(b) for a, b in zip(columns(keys, "s"), columns(keys, "t"))
    )
    joined = (
        source.withColumn("_in_source", F.lit(True))
        .alias("s")
        .join(
            target.withColumn("_in_target", F.lit(True)).alias("t"), join_cond, "full"
        )
    )
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(~column(name, "s").eqNullSafe(column(name, "t")), name)
            for name in target.columns
            if name not in keys
        ),
    )
    difference = (
        F.when(F.col("_in_target").isNull(), "missing_in_target")
        .when(F.col("_in_source").isNull(), "missing_in_source")
        .when(changed_columns != "", "values_differ")
    )
    return joined.select(
        *(F.coalesce(column(key, "s"), column(key, "t")).alias(key) for key in keys),
        difference.alias("difference"),
        F.when(F.col("_in_source") & F.col("_in_target"), changed_columns).alias(
            "changed_columns"
        ),
    ).where(F.col("difference").isNotNull())
