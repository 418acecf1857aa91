"""Small test cases with hand-computed results, independent of SQL and brute-force references."""

from __future__ import annotations

from loadwright import operators as ops
from loadwright.conversions.lint import (
    explode_findings,
    extract_mapping_facts,
    with_findings,
    with_mapping_facts,
)
from loadwright.conversions.rules import ALL_PACKS
from loadwright.mappings import logic
from loadwright.plans.staff.records import NET_PAY, NET_PAY_BUCKETS
from tests.support import assert_same_rows

EXPORT = """<MAPPING NAME="m_Crew">
  <SOURCE NAME="RAW_CREW"><SOURCEFIELD NAME="CREW_NO" DATATYPE="integer"/></SOURCE>
  <TARGET NAME="DIM_CREW"><TARGETFIELD NAME="CREW_NO" DATATYPE="integer"/></TARGET>
  <TRANSFORMATION NAME="FIL_ABOARD" TYPE="Filter">
    <TABLEATTRIBUTE NAME="Filter Condition" VALUE="ABOARD = 1"/>
  </TRANSFORMATION>
</MAPPING>"""


def test_operators_compose_into_pipeline(frame):
    staff_df = frame(
        "emp_id int, dept_id int, gross_sal double, tax_rate double, active_flg string",
        (150, 2, 125000.0, 20.0, "Y"),
        (7, 1, 60000.0, 25.0, "Y"),
        (8, 1, 99000.0, 10.0, "N"),
    )
    departments_df = frame(
        "dept_id int, name string, first_id int, next_id int", (1, "Deck", 1, 150)
    )
    actual_df = (
        staff_df.transform(ops.derive_columns, NET_PAY)
        .transform(ops.filter_rows, "active_flg = 'Y'")
        .transform(
            ops.lookup_point, departments_df, ["dept_id"], ["name"], {"name": "?"}
        )
        .transform(
            ops.lookup_range,
            departments_df,
            "emp_id",
            ("first_id", "next_id"),
            values={"name": "block"},
        )
        .transform(ops.tag_routes, NET_PAY_BUCKETS)
        .transform(ops.add_sequence, "sk", ["emp_id"])
        .transform(ops.select_columns, ["sk", "net_sal", "name", "block", "route"])
    )
    assert_same_rows(
        actual_df,
        [(1, 45000.0, "Deck", "Deck", "LOW"), (2, 100000.0, "?", None, "MID")],
    )


def test_mapping_is_tagged_summarized_and_classified(frame):
    exports_df = frame("doc_id bigint, xml_text string", (1, EXPORT))
    assert_same_rows(logic.tag_intents(exports_df), [(1, "filter,read", "dim_crew")])
    assert_same_rows(
        logic.summarize(exports_df),
        [(1, "m_Crew", "raw_crew", "dim_crew", "fil_aboard[Filter]", 1, 1)],
    )
    assert_same_rows(
        logic.classify_logic(exports_df).select("category", "origin", "detail"),
        [("filters", "attribute", "ABOARD = 1"), ("filters", "type", None)],
    )


def test_lint_accepts_configured_target_name(frame):
    exports_df = frame("doc_id bigint, xml_text string", (1, EXPORT))
    code_df = frame(
        "doc_id bigint, py string",
        (1, "rows.select('crew_no').write.saveAsTable('Roster')"),
    )

    def get_violated_rules(*extra_targets):
        linted_df = with_findings(
            with_mapping_facts(
                code_df, extract_mapping_facts(exports_df, extra_targets)
            ),
            "py",
            "NULL",
        )
        return {finding.rule for finding in explode_findings(linted_df, []).collect()}

    assert get_violated_rules("roster") == {
        "I1",
        "N1",
        "N20",
        "N21",
        "N22",
        "N23",
        "N24",
        "N26",
    }
    assert get_violated_rules() - get_violated_rules("roster") == {"I3"}


def test_rule_packs_define_nine_issue_rules_and_twenty_eight_note_rules(spark):
    expected_ids = [f"I{n}" for n in range(1, 10)] + [f"N{n}" for n in range(1, 29)]
    assert sorted(rule.id for pack in ALL_PACKS for rule in pack()) == sorted(
        expected_ids
    )
