"""Apply lint rules to a DataFrame of conversions in a single pass, without adding a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.conversions.rules import ALL_PACKS, Rule, RulePack
from loadwright.functions.arrays import unnest, with_opaque_column
from loadwright.functions.columns import (
    Expression,
    built_once,
    expression,
    to_sql_literal,
)
from loadwright.functions.text import SPACE, strip
from loadwright.mappings.exports import non_empty_names, parse_exports
from loadwright.mappings.outlines import parse_outlines
from loadwright.operators import lookup_point

MERGE_KEYS_HINT = "MERGE_KEYS"
PARTITION_COLUMNS_HINT = "PARTITION_COLUMNS"
LINE_BREAK = r"[\n\x0b\f\r\x1c-\x1e\x85\u2028\u2029]"


def extract_mapping_facts(
    exports: DataFrame, extra_targets: Sequence[str] = ()
) -> DataFrame:
    """Return ``(doc_id, mapping)`` with the names that conversions of each export should reference.

    ``extra_targets`` are aliases that the code may use for the target. In ``mapping``,
    ``target_fields`` is null unless the first target declares fields.
    """
    fields = F.get("targets.fields", 0)
    aliases = F.lit([name.lower() for name in extra_targets]).cast("array<string>")
    targets = F.concat(non_empty_names(F.col("targets")), aliases)
    mapping = F.struct(
        F.when(F.col("well_formed"), targets).alias("targets"),
        F.when(F.size(fields) > 0, non_empty_names(fields)).alias("target_fields"),
        non_empty_names(F.col("transformations")).alias("transformations"),
        (F.length("xml_text") > 0).alias("malformed"),
    )
    parsed = parse_exports(exports, ["targets", "fields", "transformations"])
    return parsed.select("doc_id", mapping.alias("mapping"))


def extract_case_facts(cases: DataFrame) -> DataFrame:
    """Run :func:`extract_mapping_facts` on each case's ``outline_json``, falling back to its XML."""
    has_outline = (F.col("outline_json") != "").eqNullSafe(True)
    parsed_outlines = parse_outlines(cases.where(has_outline))
    return extract_mapping_facts(parsed_outlines).union(
        extract_mapping_facts(cases.where(~has_outline))
    )


def with_mapping_facts(
    conversions: DataFrame, facts: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Join the output of :func:`extract_mapping_facts` to each conversion; null if unmatched."""
    return lookup_point(
        conversions,
        facts,
        ["doc_id"],
        ["mapping"],
        sample_from=sample_from,
        unique_right=True,
    )


def with_findings(
    conversions: DataFrame,
    python: Expression,
    sql: Expression,
    hints: Expression | None = None,
    packs: Iterable[RulePack] = ALL_PACKS,
) -> DataFrame:
    """Add ``findings``, an array of ``(rule, detail)`` that is empty for clean code.

    ``python`` and ``sql`` hold the code in each language, and ``hints`` is user-supplied text with
    ``MERGE_KEYS=`` and ``PARTITION_COLUMNS=`` lines. Any of them may be null. Matching is
    case-insensitive.
    """
    hint_text = F.lit("") if hints is None else expression(hints)
    temp_columns = {
        "_py": F.lower(F.coalesce(expression(python), F.lit(""))),
        "_sql": F.lower(F.coalesce(expression(sql), F.lit(""))),
        "_has_sql": expression(sql).isNotNull(),
        "_merge_keys": parse_hint_names(hint_text, MERGE_KEYS_HINT),
        "_partitions": parse_hint_names(hint_text, PARTITION_COLUMNS_HINT),
    }
    findings = F.flatten(F.array_compact(F.concat(*map(_evaluate_rule_pack, packs))))
    return with_opaque_column(
        conversions.withColumns(temp_columns), "findings", findings
    ).drop(*temp_columns)


def explode_findings(
    linted_df: DataFrame,
    id_columns: Sequence[str],
    packs: Iterable[RulePack] = ALL_PACKS,
) -> DataFrame:
    """Return one row per finding: ``id_columns``, then rule, severity, message and detail."""
    rules = [rule for pack in packs for rule in pack()]

    def lookup_rule_attribute(name: str) -> Column:
        cases = (
            f"WHEN {to_sql_literal(r.id)} THEN {to_sql_literal(getattr(r, name))}"
            for r in rules
        )
        return F.expr(f"CASE finding.rule {' '.join(cases)} END").alias(name)

    return unnest(linted_df, "findings", "finding", "finding_pos").select(
        *id_columns,
        "finding.rule",
        lookup_rule_attribute("severity"),
        lookup_rule_attribute("message"),
        "finding.detail",
    )


def parse_hint_names(hint_text: Column, hint: str) -> Column:
    """Return the lowercased names on the last ``<hint>=`` line, or null if there is none."""
    lines = F.filter(
        F.split(hint_text, LINE_BREAK),
        lambda line: line.rlike(rf"(?i)\A{SPACE}*+{hint}="),
    )
    hint_value = F.regexp_replace(F.try_element_at(lines, F.lit(-1)), r"\A[^=]*=", "")
    return F.array_remove(
        F.transform(F.split(F.lower(hint_value), ","), lambda name: strip(name)), ""
    )


@built_once
def _evaluate_rule_pack(pack: RulePack) -> Column:
    return F.array([_evaluate_rule(rule) for rule in pack()])


def _evaluate_rule(rule: Rule) -> Column:
    """Return the rule's findings for a row as an array; null or empty if the rule does not fire."""
    rule_id = f"{to_sql_literal(rule.id)} AS rule"
    if rule.names is None:
        return F.when(
            rule.fires, F.expr(f"array(struct({rule_id}, string(NULL) AS detail))")
        )
    details = rule.names if rule.per_name else F.array(F.concat_ws(", ", rule.names))
    findings = F.transform(
        F.array_remove(details, ""),
        lambda detail: F.struct(F.expr(rule_id), detail.alias("detail")),
    )
    return F.when(rule.fires, findings)
