"""Validate a stored table against the target schemas declared in mappings."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright.catalog import read_table
from loadwright.functions.arrays import bind_once, unnest, with_opaque_column
from loadwright.functions.text import first_non_empty
from loadwright.mappings.exports import parse_well_formed_exports
from loadwright.mappings.schemas import resolve_fields
from loadwright.quality import Expectations
from loadwright.scratch import stage

# Declared type names mapped to their Spark ``simpleString`` form.
TYPE_ALIASES = {
    "byte": "tinyint",
    "short": "smallint",
    "integer": "int",
    "long": "bigint",
    "real": "float",
    "dec": "decimal(10,0)",
    "numeric": "decimal(10,0)",
    "date/time": "timestamp",
    "timestamp_ltz": "timestamp",
}


@dataclass(frozen=True)
class MappingValidation:
    """The result of validating a table against mappings."""

    findings: DataFrame
    """``(doc_id, code, actual, expected)``; ``doc_id`` is null for table-level checks."""
    dropped_fields: DataFrame
    """``(doc_id, field_pos, field_name)`` for unnamed and duplicate fields."""
    n_mappings: int
    """The number of exports that had a target to validate against."""


def declared_type(field: Column) -> Column:
    """Normalize a field's declared type to Spark's ``simpleString`` form, keeping unknown names."""
    precision = first_non_empty(field["precision"], F.lit("10"))
    scale = first_non_empty(field["scale"], F.lit("0"))

    def normalize_type(name: Column) -> Column:
        alias_cases = (
            F.when(name == alias, canonical)
            for alias, canonical in TYPE_ALIASES.items()
        )
        decimal_type = F.when(
            name == "decimal", F.format_string("decimal(%s,%s)", precision, scale)
        )
        return F.coalesce(decimal_type, *alias_cases, name)

    return bind_once(
        F.lower(first_non_empty(field["datatype"], F.lit("string"))), normalize_type
    )


def validate_against_mappings(
    table_name: str,
    exports: DataFrame,
    enforce_schema: bool = True,
    expectations: Expectations = Expectations(),
    type_of: Callable[[Column], Column] = declared_type,
) -> MappingValidation:
    """Compare a catalog table, by position, with the first target of each well-formed export.

    The ``expectations`` are checked once, regardless of ``enforce_schema``. For a table created
    from :func:`loadwright.mappings.schemas.build_target_schemas`, pass that module's
    ``column_type`` as ``type_of``.
    """
    spark = exports.sparkSession
    actual_schema = read_table(spark, table_name).schema
    targets = parse_well_formed_exports(exports, ["targets", "fields"]).where(
        "size(targets) > 0"
    )
    fields = resolve_fields(F.get("targets.fields", 0), type_of).alias("fields")
    declared = stage(targets.select("doc_id", fields), n_mappings=F.count("*"))

    violation_count = F.col("n_violations").cast("string")
    findings = expectations.findings(spark, table_name).select(
        F.lit(None).cast("bigint").alias("doc_id"),
        "code",
        F.coalesce("actual", violation_count).alias("actual"),
        F.coalesce("expected", F.when(violation_count.isNotNull(), "0")).alias(
            "expected"
        ),
    )
    if enforce_schema:
        findings = _find_schema_differences(declared.frame, actual_schema).union(
            findings
        )
    dropped = unnest(declared.frame, "fields", "field", "field_pos").where(
        "NOT field.counts"
    )
    dropped = dropped.select(
        "doc_id", "field_pos", F.col("field.name").alias("field_name")
    )
    return MappingValidation(findings, dropped, **declared.metrics)


def _find_schema_differences(
    declared_df: DataFrame, actual_schema: StructType
) -> DataFrame:
    actual_names = F.lit([field.name.lower() for field in actual_schema])
    actual_types = F.lit([field.dataType.simpleString() for field in actual_schema])

    def check_equal(
        code: str, suffix: Column, actual: Column, expected: Column
    ) -> Column:
        finding = F.struct(
            F.concat(F.lit(code), suffix.cast("string")).alias("code"),
            actual.cast("string").alias("actual"),
            expected.cast("string").alias("expected"),
        )
        return F.when(~actual.eqNullSafe(expected), finding)

    def compare_field(field: Column, i: Column) -> Column:
        definition = F.concat_ws(" ", field["name"], field["type"])
        missing = F.array(
            check_equal("missing_actual_field_at_", i, F.lit(None), definition)
        )
        mismatches = F.array(
            check_equal("name_mismatch_at_", i, F.get(actual_names, i), field["name"]),
            check_equal(
                "type_mismatch_", field["name"], F.get(actual_types, i), field["type"]
            ),
        )
        return F.when(i >= len(actual_schema), missing).otherwise(mismatches)

    count_mismatch = check_equal(
        "field_count_mismatch", F.lit(""), F.lit(len(actual_schema)), F.size("wanted")
    )
    findings = F.array_prepend(
        F.flatten(F.transform("wanted", compare_field)), count_mismatch
    )
    expected_df = with_opaque_column(
        declared_df, "wanted", F.filter("fields", lambda field: field["counts"])
    )
    findings_df = unnest(
        expected_df, F.array_compact(findings), "finding", "finding_pos"
    )
    return findings_df.select("doc_id", "finding.*")
