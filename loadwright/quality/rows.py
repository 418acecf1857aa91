"""Row-level data quality checks.

Key checks return a findings DataFrame with one row per failed check, empty if all pass. A check
whose column is missing is also reported as a finding and does not stop the other checks.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from loadwright.frames import create_literal_df
from loadwright.functions.columns import (
    Expression,
    column,
    columns,
    expression,
    find_column,
)
from loadwright.operators.windows import SlicedWindow, max_before

FINDINGS_SCHEMA = "check_name string, subject string, code string, n_violations bigint"


def build_metadata_findings(
    spark: SparkSession, check_name: str, failures: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build findings from ``(subject, code)`` pairs for failures detected without scanning rows."""
    rows = [(check_name, subject, code, None) for subject, code in failures]
    return create_literal_df(spark, rows, FINDINGS_SCHEMA)


def null_findings(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Count nulls in the given columns in a single pass."""
    resolved = {
        name: resolved_name
        for name in col_names
        if (resolved_name := find_column(df, name))
    }
    failures = [
        (name, f"not_null_check_failed_{name}")
        for name in col_names
        if name not in resolved
    ]
    findings = build_metadata_findings(df.sparkSession, "not_null", failures)
    if not resolved:
        return findings
    counts = [
        (name, f"null_values_in_{name}", F.count_if(column(resolved_name).isNull()))
        for name, resolved_name in resolved.items()
    ]
    return _build_count_findings(df, "not_null", counts).unionByName(findings)


def duplicate_findings(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count duplicated key values, treating nulls as equal.

    In addition to the standard findings columns, ``n_rows`` is the number of rows with a duplicated
    key and ``max_rows`` is the row count of the most frequent one. An empty ``key`` list passes.
    """
    subject = "_".join(key)
    resolved_names = [find_column(df, name) for name in key]
    if not key or None in resolved_names:
        failures = [(subject, f"unique_check_failed_{subject}")] if key else []
        null_bigint = F.lit(None).cast("bigint")
        findings = build_metadata_findings(df.sparkSession, "unique", failures)
        return findings.withColumns({"n_rows": null_bigint, "max_rows": null_bigint})
    duplicates = (
        df.groupBy(columns(resolved_names))
        .agg(F.count("*").alias("_rows"))
        .where("_rows > 1")
    )
    return duplicates.agg(
        F.lit("unique").alias("check_name"),
        F.lit(subject).alias("subject"),
        F.lit(f"duplicate_keys_in_{subject}").alias("code"),
        F.count("*").alias("n_violations"),
        F.sum("_rows").alias("n_rows"),
        F.max("_rows").alias("max_rows"),
    ).where("n_violations > 0")


def surrogate_key_findings(
    df: DataFrame, name: str, count_values: bool = True
) -> DataFrame:
    """Count a surrogate key's nulls and duplicated values with a single group-by.

    If ``count_values`` is false, duplicates are counted as excess rows instead. This allows packing
    64 adjacent integer keys into one bitmap, so consecutive keys shuffle 64 times less data.
    """
    resolved_name = find_column(df, name)
    if resolved_name is None:
        failures = [(name, f"surrogate_key_validation_failed_{name}")]
        return build_metadata_findings(df.sparkSession, "surrogate_key", failures)
    key = column(resolved_name)
    row_count = F.count("*").alias("rows")
    if count_values or not isinstance(df.schema[resolved_name].dataType, IntegralType):
        groups = df.groupBy(key.alias("group")).agg(row_count)
        n_duplicates = (
            F.count_if(F.col("rows") > 1) if count_values else F.sum(F.col("rows") - 1)
        )
    else:
        bit_position = F.coalesce(key.bitwiseAND(63).cast("int"), F.lit(0))
        bitmap = F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
        )
        groups = df.groupBy(F.shiftright(key, 6).alias("group")).agg(
            row_count, bitmap.alias("bits")
        )
        n_duplicates = F.sum(F.col("rows") - F.bit_count("bits"))
    n_nulls = F.sum(F.when(F.col("group").isNull(), F.col("rows")))
    counts = [
        (name, f"surrogate_key_nulls_in_{name}", n_nulls),
        (name, f"surrogate_key_duplicates_in_{name}", n_duplicates),
    ]
    return _build_count_findings(groups, "surrogate_key", counts)


def constraint_report(
    df: DataFrame, constraints: Mapping[str, Expression]
) -> DataFrame:
    """Return ``(constraint_name, n_false, n_unknown, passed)`` per constraint in a single pass.

    A row satisfies a constraint only if it evaluates to true; null counts as a violation.
    """
    if not constraints:
        raise ValueError("at least one constraint is needed")
    counts = [
        F.struct(
            F.lit(name).alias("constraint_name"),
            F.count_if(~expression(condition)).alias("n_false"),
            F.count_if(expression(condition).isNull()).alias("n_unknown"),
        )
        for name, condition in constraints.items()
    ]
    report = df.agg(F.array(counts).alias("counts")).select(F.inline("counts"))
    return report.withColumn("passed", F.col("n_false") + F.col("n_unknown") == 0)


def orphan_keys(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return ``(key_value, n_rows)`` for each non-null ``key`` value missing from the dimension."""
    grouped = df.where(column(key).isNotNull()).groupBy(column(key))
    orphans = grouped.agg(F.count("*").alias("n_rows")).join(dimension, key, "anti")
    return orphans.select(column(key).alias("key_value"), "n_rows")


def interval_problems(
    df: DataFrame, between: tuple[str, str], tiebreaker: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return lookup rows whose half-open intervals would cause duplicate or missed matches.

    ``problem`` is ``null_bound``, ``empty``, ``overlap`` or ``gap``. The last two compare the lower
    bound with ``reach``, the maximum upper bound of all preceding intervals with the same ``keys``.
    ``tiebreaker`` orders intervals with the same lower bound.
    """
    low, high = columns(between)
    valid_df = df.where(low < high)
    window = SlicedWindow.fitted_to(valid_df, keys, [between[0], tiebreaker])
    with_prev_max = window.compute(valid_df, {"reach": max_before(high)})
    invalid_df = df.where(low.isNull() | high.isNull() | (low >= high))
    problem = (
        F.when(low.isNull() | high.isNull(), "null_bound")
        .when(low >= high, "empty")
        .when(low < F.col("reach"), "overlap")
        .when(low > F.col("reach"), "gap")
    )
    return (
        with_prev_max.unionByName(invalid_df, allowMissingColumns=True)
        .select(*columns(df.columns), problem.alias("problem"), "reach")
        .where(F.col("problem").isNotNull())
    )


def _build_count_findings(
    df: DataFrame, check_name: str, counts: Sequence[tuple[str, str, Column]]
) -> DataFrame:
    """Build a finding for each ``(subject, code, aggregate)`` whose aggregate is positive."""
    finding_structs = [
        F.struct(
            F.lit(check_name).alias("check_name"),
            F.lit(subject).alias("subject"),
            F.lit(code).alias("code"),
            count.alias("n_violations"),
        )
        for subject, code, count in counts
    ]
    findings = df.agg(F.array(finding_structs).alias("found")).select(F.inline("found"))
    return findings.where("n_violations > 0")
