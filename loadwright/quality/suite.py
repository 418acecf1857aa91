"""Post-load validation of a target table against its expectations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loadwright.frames import union_by_name
from loadwright.operators.projection import Fields
from loadwright.quality.layout import (
    build_layout_findings,
    partitioning_findings,
    schema_findings,
)
from loadwright.quality.rows import (
    duplicate_findings,
    null_findings,
    surrogate_key_findings,
)


class ValidationError(RuntimeError):
    """Raised when a table fails validation."""

    def __init__(self, table_name: str, codes: Sequence[str]):
        super().__init__(f"{table_name} failed validation: {', '.join(codes)}")
        self.codes = list(codes)


@dataclass(frozen=True)
class Expectations:
    """Data quality expectations for a target table. Omitted expectations are not checked."""

    fields: Fields | None = None
    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    surrogate_key: str | None = None
    partition_by: Sequence[str] = ()

    def findings(
        self, spark: SparkSession, table_name: str, count_values: bool = True
    ) -> DataFrame:
        """Run all configured checks without stopping on failure and return their findings.

        ``count_values`` is forwarded to :func:`surrogate_key_findings`.
        """
        if not spark.catalog.tableExists(table_name):
            return schema_findings(spark, table_name, self.fields or [])
        df = spark.table(table_name)
        results = [
            build_layout_findings(spark, "schema", []),
            null_findings(df, self.not_null),
        ]
        if self.fields is not None:
            results.append(schema_findings(spark, table_name, self.fields))
        if self.unique:
            results.append(
                duplicate_findings(df, self.unique).drop("n_rows", "max_rows")
            )
        if self.surrogate_key:
            results.append(surrogate_key_findings(df, self.surrogate_key, count_values))
        if self.partition_by:
            results.append(partitioning_findings(spark, table_name, self.partition_by))
        return union_by_name(results, allow_missing=True)

    def issues(self, spark: SparkSession, table_name: str) -> list[str]:
        """Return the sorted finding codes. At most a few findings per column are collected."""
        findings = self.findings(spark, table_name, count_values=False)
        return sorted(finding.code for finding in findings.collect())

    def require(self, spark: SparkSession, table_name: str) -> None:
        """Raise :class:`ValidationError` if any check fails."""
        codes = self.issues(spark, table_name)
        if codes:
            raise ValidationError(table_name, codes)
