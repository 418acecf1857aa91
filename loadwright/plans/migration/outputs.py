"""Jobs that extract, lint and score the stored outputs of code generation models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.conversions import rules, scoring
from loadwright.conversions.blocks import with_code_blocks
from loadwright.conversions.handover import write_handover_tables
from loadwright.conversions.lint import (
    explode_findings,
    extract_mapping_facts,
    with_findings,
    with_mapping_facts,
)
from loadwright.conversions.reviews import explode_issues
from loadwright.operators.skew import repartition_if_small
from loadwright.plans.migration.exports import Catalog, read_exports
from loadwright.scratch import stage
from loadwright.sources import read_source
from loadwright.warehouse import Warehouse


def extract_code_blocks(spark: SparkSession, source_base: str) -> DataFrame:
    """Extract the first Python block and the first SQL block from each response."""
    return with_code_blocks(_read_model_outputs(spark, source_base)).select(
        "output_id", "py_code", "sql_code"
    )


def split_ddl_dml(spark: SparkSession, source_base: str) -> DataFrame:
    """Extract the table definition (DDL) and the load statement (DML) from each response."""
    return with_code_blocks(_read_model_outputs(spark, source_base)).select(
        "output_id", "ddl", "dml"
    )


def review_issues(spark: SparkSession, source_base: str) -> DataFrame:
    """Return one row per issue listed in a stored review."""
    reviews = _read_model_outputs(spark, source_base).where(F.col("stage") == "review")
    return explode_issues(reviews).select(
        "output_id", "doc_id", "issue_pos", "issue_type", "msg"
    )


def lint_io_rules(spark: SparkSession, source_base: str) -> DataFrame:
    """Flag saved code that lacks reads, writes, row checks, keys or basic tuning."""
    findings = _lint_files(_read_saved_code(spark, source_base), rules.io_rules)
    return findings.select("output_id", "rule", "severity")


def lint_payroll_rules(spark: SparkSession, source_base: str) -> DataFrame:
    """Flag saved code that violates the payroll conventions."""
    findings = _lint_files(_read_saved_code(spark, source_base), rules.payroll_rules)
    return findings.select("output_id", "rule", "severity")


def lint_merge_rules(spark: SparkSession, source_base: str) -> DataFrame:
    """Flag saved code whose merge is missing, is unconditional or ignores a hinted key."""
    findings = _lint_files(_read_saved_code(spark, source_base), rules.merge_rules)
    return findings.select("output_id", "rule", F.col("detail").alias("hint"))


def lint_partition_rules(spark: SparkSession, source_base: str) -> DataFrame:
    """Flag partitioning that is missing, differs between Python and SQL or omits hinted columns."""
    findings = _lint_files(_read_saved_code(spark, source_base), rules.partition_rules)
    return findings.select("output_id", "rule", F.col("detail").alias("missing"))


def lint_mapping_coverage(
    spark: SparkSession,
    source_base: str,
    extra_targets: Sequence[str] = (),
    catalog: Catalog = None,
) -> DataFrame:
    """Flag saved code that never references its mapping's targets, fields or transformations."""
    facts = _stage_mapping_facts(spark, source_base, catalog, extra_targets)
    saved_code = with_mapping_facts(_read_saved_code(spark, source_base), facts)
    return _lint_files(saved_code, rules.coverage_rules).select("output_id", "rule")


def lint_findings(
    spark: SparkSession,
    source_base: str,
    extra_targets: Sequence[str] = (),
    catalog: Catalog = None,
) -> DataFrame:
    """Run all lint rules on the code in each raw response, and return one row per finding."""
    responses = _read_model_outputs(spark, source_base).where(
        F.col("response").isNotNull()
    )
    linted = scoring.lint_responses(
        responses, _stage_mapping_facts(spark, source_base, catalog, extra_targets)
    )
    return explode_findings(linted, ["output_id", "doc_id", "stage"])


def candidate_vote(
    spark: SparkSession,
    source_base: str,
    extra_targets: Sequence[str] = (),
    catalog: Catalog = None,
) -> DataFrame:
    """Select the best draft of each mapping, with its score, rule violations and code."""
    facts = _stage_mapping_facts(spark, source_base, catalog, extra_targets)
    return scoring.select_best_drafts(_read_model_outputs(spark, source_base), facts)


def fix_pass_scores(
    spark: SparkSession,
    source_base: str,
    extra_targets: Sequence[str] = (),
    merge_keys: Sequence[str] = (),
    partition_columns: Sequence[str] = (),
    catalog: Catalog = None,
) -> DataFrame:
    """Report the findings that remain after each stored fix pass, starting from the best draft.

    ``merge_keys`` and ``partition_columns`` apply to every pass, overriding its own hints.
    """
    facts = _stage_mapping_facts(spark, source_base, catalog, extra_targets)
    hints = scoring.RunHints(merge_keys, partition_columns)
    return scoring.replay_fixes(_read_model_outputs(spark, source_base), facts, hints)


def conversion_handover(
    spark: SparkSession,
    source_base: str,
    warehouse: Warehouse | None = None,
    extra_targets: Sequence[str] = (),
    merge_keys: Sequence[str] = (),
    partition_columns: Sequence[str] = (),
    catalog: Catalog = None,
) -> DataFrame:
    """Write each mapping's final code and open findings, and report which conversions are ready."""
    tables = write_handover_tables(
        read_exports(spark, source_base, catalog),
        _read_model_outputs(spark, source_base),
        warehouse or Warehouse.scratch(spark),
        extra_targets,
        scoring.RunHints(merge_keys, partition_columns),
    )
    code_cols = ["pass_no", *scoring.CODE_COLUMNS, "n_findings"]
    code_df = tables["code"].read()
    return code_df.select(
        "doc_id", "mapping_name", "status", *code_cols, "review_id", "n_review_issues"
    )


def evaluation_accuracy(
    spark: SparkSession,
    source_base: str,
    use_hints: bool = False,
    catalog: Catalog = None,
) -> DataFrame:
    """Return a ``summary`` row with the pass rate of saved cases, and one row per ``failure``."""
    cases = _read_model_outputs(spark, source_base).where(F.col("stage") == "saved")
    facts = _stage_mapping_facts(spark, source_base, catalog)
    id_cols = ["output_id", "doc_id", "model_name"]
    results = stage(scoring.evaluate_cases(cases, facts, id_cols, use_hints)).frame
    summary = scoring.compute_pass_rate(results).select(
        F.lit("summary").alias("row_kind"), "*"
    )
    failures = (
        results.where("NOT passed")
        .drop("passed")
        .withColumn("row_kind", F.lit("failure"))
    )
    return summary.unionByName(failures, allowMissingColumns=True)


def model_scoreboard(
    spark: SparkSession, source_base: str, catalog: Catalog = None
) -> DataFrame:
    """Score each model on its first drafts' lint results, to choose one for future conversions."""
    drafts = _read_model_outputs(spark, source_base).where(F.col("stage") == "draft")
    return scoring.score_models(
        drafts, _stage_mapping_facts(spark, source_base, catalog)
    )


def _read_model_outputs(spark: SparkSession, source_base: str) -> DataFrame:
    return repartition_if_small(read_source(spark, source_base, "model_outputs"))


def _read_saved_code(spark: SparkSession, source_base: str) -> DataFrame:
    return _read_model_outputs(spark, source_base).where(
        "py_file IS NOT NULL OR sql_file IS NOT NULL"
    )


def _stage_mapping_facts(
    spark: SparkSession,
    source_base: str,
    catalog: Catalog,
    extra_targets: Sequence[str] = (),
) -> DataFrame:
    """Stage the mapping facts so exports are parsed once and joins get accurate size statistics."""
    exports = read_exports(spark, source_base, catalog)
    return stage(extract_mapping_facts(exports, extra_targets)).frame


def _lint_files(saved_code: DataFrame, rule_pack: rules.RulePack) -> DataFrame:
    linted = with_findings(
        saved_code, "py_file", "sql_file", "intended_logic", [rule_pack]
    )
    return explode_findings(linted, ["output_id"], [rule_pack])
