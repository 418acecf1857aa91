"""Select the best draft conversions, replay fix passes and compute pass rates.

The functions take stored model outputs and the result of ``extract_mapping_facts`` for the
corresponding source exports.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.conversions.blocks import with_code_blocks
from loadwright.conversions.lint import (
    MERGE_KEYS_HINT,
    PARTITION_COLUMNS_HINT,
    with_findings,
    with_mapping_facts,
)
from loadwright.conversions.rules import ISSUE_PREFIX
from loadwright.functions.text import first_non_empty
from loadwright.operators import latest_per_key
from loadwright.scratch import stage

MAX_SCORE = 100
PENALTY_PER_FINDING = 5
MAX_FIX_PASSES = 3
CODE_COLUMNS = ("py_code", "ddl", "dml")


@dataclass(frozen=True)
class RunHints:
    """Run-level merge keys and partition columns that override hints in individual notes."""

    merge_keys: Sequence[str] = ()
    partition_columns: Sequence[str] = ()

    def appended_to(self, note: Column) -> Column:
        """Append one line per configured hint to a user's note."""
        hints = {
            MERGE_KEYS_HINT: self.merge_keys,
            PARTITION_COLUMNS_HINT: self.partition_columns,
        }
        lines = [
            F.lit(f"{hint}={','.join(names)}") for hint, names in hints.items() if names
        ]
        return F.concat_ws("\n", note, *lines)


def lint_responses(outputs: DataFrame, facts: DataFrame) -> DataFrame:
    """Add the code blocks extracted from each ``response`` and their lint ``findings``."""
    return _lint_blocks(with_code_blocks(with_mapping_facts(outputs, facts)))


def select_best_drafts(outputs: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each mapping's top-scoring draft and its code, breaking ties by earliest attempt."""
    return (
        _select_top_candidates(outputs, facts)
        .select("*", *_build_score_columns())
        .drop("findings")
    )


def score_models(outputs: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the total, clean and issue-free response counts and the mean score per model."""
    scored = lint_responses(outputs, facts).select(
        "model_name", *_build_score_columns()
    )
    return scored.groupBy("model_name").agg(
        F.count("*").alias("n_responses"),
        F.count_if(F.col("n_findings") == 0).alias("n_clean"),
        F.count_if(~F.col("rules").contains(ISSUE_PREFIX)).alias("n_without_issues"),
        F.avg("score").alias("mean_score"),
    )


def replay_fixes(
    outputs: DataFrame, facts: DataFrame, hints: RunHints = RunHints()
) -> DataFrame:
    """Return one row per stored fix pass, with the lint results after applying that pass.

    Replay starts from the mapping's best draft, and each pass replaces only the blocks it contains.
    Retried passes use their latest output. Passes after the first clean pass are excluded.
    """
    passes = _replay_fix_passes(
        outputs, facts, _select_top_candidates(outputs, facts), hints
    )
    scored = passes.select(
        "doc_id", "pass_no", "output_id", "draft_findings", *_build_score_columns()
    )
    return scored.withColumn("is_clean", F.col("n_findings") == 0)


def get_final_code(
    outputs: DataFrame, facts: DataFrame, hints: RunHints = RunHints()
) -> DataFrame:
    """Return each drafted mapping's code blocks and ``findings`` after :func:`replay_fixes`.

    ``pass_no`` is the last applied fix pass, or 0 if the best draft has no fixes.
    """
    drafts = stage(_select_top_candidates(outputs, facts)).frame
    output_columns = ["doc_id", "pass_no", *CODE_COLUMNS, "findings"]
    passes = _replay_fix_passes(outputs, facts, drafts, hints).select(output_columns)
    versions = (
        drafts.withColumn("pass_no", F.lit(0)).select(output_columns).union(passes)
    )
    return latest_per_key(versions, ["doc_id"], ["pass_no"])


def evaluate_cases(
    cases: DataFrame,
    facts: DataFrame,
    id_columns: Sequence[str],
    use_hints: bool = False,
) -> DataFrame:
    """Return each case's ``id_columns`` and whether it ``passed`` all rules (null if no code).

    Cases are evaluated on their raw ``response`` if present, otherwise on their code files.
    Author hints are ignored unless ``use_hints`` is set.
    """
    has_response = F.col("response").isNotNull()
    cases_with_code = with_code_blocks(with_mapping_facts(cases, facts)).withColumns(
        {
            "python": F.when(has_response, F.col("py_code")).otherwise(
                F.col("py_file")
            ),
            "sql": F.when(has_response, _combine_sql()).otherwise(F.col("sql_file")),
        }
    )
    linted = with_findings(
        cases_with_code, "python", "sql", "intended_logic" if use_hints else None
    )
    scored = linted.select(
        *id_columns,
        F.when(has_response, "response").otherwise("files").alias("code_source"),
        *_build_score_columns(),
        F.coalesce("python", "sql").isNotNull().alias("has_code"),
    )
    passed = F.when(F.col("has_code"), F.col("n_findings") == 0)
    return scored.withColumn("passed", passed).drop("has_code")


def compute_pass_rate(results: DataFrame, *group_by: str) -> DataFrame:
    """Return ``(n_cases, n_passed, accuracy)`` for cases with code, overall or per group."""
    n_cases = F.count("passed")
    n_passed = F.count_if("passed")
    return results.groupBy(*group_by).agg(
        n_cases.alias("n_cases"),
        n_passed.alias("n_passed"),
        F.try_divide(n_passed, n_cases).alias("accuracy"),
    )


def _select_top_candidates(outputs: DataFrame, facts: DataFrame) -> DataFrame:
    drafts = outputs.where((F.col("stage") == "draft") & F.col("doc_id").isNotNull())
    draft_columns = ["output_id", "attempt", "model_name", *CODE_COLUMNS, "findings"]
    scored = lint_responses(drafts, facts).select(
        "doc_id", *draft_columns, *_build_score_columns()
    )
    best = F.min_by(
        F.struct(*draft_columns), F.struct(-F.col("score"), "attempt", "output_id")
    )
    best_per_doc = scored.groupBy("doc_id").agg(
        F.count("*").alias("n_candidates"), best.alias("best")
    )
    return best_per_doc.select("doc_id", "n_candidates", "best.*")


def _replay_fix_passes(
    outputs: DataFrame, facts: DataFrame, drafts: DataFrame, hints: RunHints
) -> DataFrame:
    baseline = drafts.select(
        "doc_id",
        F.lit(0).alias("pass_no"),
        *CODE_COLUMNS,
        F.size("findings").alias("draft_findings"),
    )
    fix_outputs = (
        outputs.where("stage = 'fix' AND doc_id IS NOT NULL")
        .where(F.col("attempt").between(1, MAX_FIX_PASSES))
        .selectExpr(
            "doc_id", "attempt AS pass_no", "output_id", "intended_logic", "response"
        )
    )
    fixes = with_code_blocks(
        latest_per_key(fix_outputs, ["doc_id", "pass_no"], ["output_id"])
    )

    # Each mapping is deduplicated to one row per pass, so the window partitions stay small.
    pass_window = Window.partitionBy("doc_id").orderBy("pass_no")
    blocks = {
        name: F.expr(f"if(pass_no = 0, {name}, nullif({name}, ''))")
        for name in CODE_COLUMNS
    }
    forward_filled = {
        name: F.last(block, True).over(pass_window) for name, block in blocks.items()
    }
    forward_filled["draft_findings"] = F.first("draft_findings").over(pass_window)
    versions = (
        baseline.unionByName(fixes, allowMissingColumns=True)
        .withColumns(forward_filled)
        .where((F.col("pass_no") > 0) & F.col("draft_findings").isNotNull())
        .withColumn("intended_logic", hints.appended_to(F.col("intended_logic")))
    )
    linted = _lint_blocks(versions.join(facts, "doc_id", "left"))
    preceding_window = pass_window.rowsBetween(Window.unboundedPreceding, -1)
    after_clean = F.min(F.size("findings")).over(preceding_window).eqNullSafe(0)
    return linted.withColumn("_after_clean", after_clean).where("NOT _after_clean")


def _combine_sql() -> Column:
    """Concatenate the DDL and DML, returning null if both are null or empty."""
    return first_non_empty(
        F.concat_ws(
            "\n\n", first_non_empty(F.col("ddl")), first_non_empty(F.col("dml"))
        )
    )


def _lint_blocks(df: DataFrame) -> DataFrame:
    """Lint the code blocks, falling back to the full response if there is no Python block."""
    python_code = first_non_empty(F.col("py_code"), F.col("response"))
    return with_findings(df, python_code, _combine_sql(), "intended_logic")


def _build_score_columns() -> list[Column]:
    n_findings = F.size("findings")
    return [
        n_findings.alias("n_findings"),
        F.greatest(F.lit(0), MAX_SCORE - PENALTY_PER_FINDING * n_findings).alias(
            "score"
        ),
        F.array_join(F.sort_array("findings.rule"), ",").alias("rules"),
    ]
