"""Consolidate each mapping's drafts, fixes and reviews into the handover tables."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.concurrency import run_in_parallel
from loadwright.conversions.lint import explode_findings, extract_mapping_facts
from loadwright.conversions.reviews import explode_issues
from loadwright.conversions.scoring import RunHints, get_final_code
from loadwright.mappings.exports import parse_exports
from loadwright.mappings.logic import summarize
from loadwright.mappings.schemas import build_target_schemas
from loadwright.operators import latest_per_key
from loadwright.scratch import stage
from loadwright.warehouse import Table, Warehouse

REQUIRED_PARTS = ("mappings", "sources", "targets", "fields", "transformations")
STATUS_EXPR = """CASE
    WHEN NOT well_formed THEN 'malformed'
    WHEN py_code IS NULL THEN 'not_converted'
    WHEN n_findings > 0 THEN 'needs_fix'
    WHEN review_id IS NULL OR n_review_issues > 0 THEN 'needs_review'
    ELSE 'ready'
END"""


def write_handover_tables(
    exports: DataFrame,
    outputs: DataFrame,
    warehouse: Warehouse,
    extra_targets: Sequence[str] = (),
    hints: RunHints = RunHints(),
    prefix: str = "handover_",
) -> dict[str, Table]:
    """Overwrite the three handover tables and return them by name. Responses are never executed.

    ``code`` has one row per export with its status, final code, summary and target schemas.
    ``findings`` holds the remaining lint findings for that code, and ``review_issues`` holds the
    issues raised by the latest review. Outputs with no matching export are ignored.
    """
    with ExitStack() as cleanup:

        def materialize(df: DataFrame) -> DataFrame:
            return cleanup.enter_context(stage(df)).frame

        parsed = materialize(parse_exports(exports, REQUIRED_PARTS))
        facts = materialize(extract_mapping_facts(parsed, extra_targets))
        final_code = materialize(
            get_final_code(outputs, facts, hints).join(facts, "doc_id", "semi")
        )
        reviews = materialize(
            _get_latest_reviews(outputs).join(facts, "doc_id", "semi")
        )
        issues = explode_issues(reviews).drop("response")
        table_dfs = {
            "code": _build_overview(parsed, final_code, reviews, issues),
            "findings": explode_findings(final_code, ["doc_id", "pass_no"]),
            "review_issues": issues,
        }

        def write_table(name: str) -> Table:
            return warehouse.store(prefix + name, table_dfs[name])

        return dict(
            zip(table_dfs, run_in_parallel(warehouse.spark, write_table, table_dfs))
        )


def _get_latest_reviews(outputs: DataFrame) -> DataFrame:
    reviews = outputs.where("stage = 'review' AND doc_id IS NOT NULL").selectExpr(
        "doc_id", "output_id AS review_id", "attempt", "response"
    )
    return latest_per_key(reviews, ["doc_id"], ["attempt", "review_id"]).drop("attempt")


def _build_overview(
    parsed: DataFrame, final_code: DataFrame, reviews: DataFrame, issues: DataFrame
) -> DataFrame:
    schema = F.struct("target_pos", "target_name", "schema_ddl")
    schemas = F.sort_array(F.collect_list(schema)).alias("target_schemas")
    issue_counts = reviews.join(
        issues.groupBy("doc_id").count(), "doc_id", "left"
    ).select("doc_id", "review_id", F.zeroifnull("count").alias("n_review_issues"))
    overview_df = parsed.select("doc_id", "well_formed")
    for detail_df in (
        summarize(parsed),
        build_target_schemas(parsed).groupBy("doc_id").agg(schemas),
        final_code.withColumn("n_findings", F.size("findings").cast("bigint")).drop(
            "findings"
        ),
        issue_counts,
    ):
        overview_df = overview_df.join(detail_df, "doc_id", "left")
    return overview_df.withColumn("status", F.expr(STATUS_EXPR)).drop("well_formed")
