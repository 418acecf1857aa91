"""Tests for Spark schemas derived from mapping targets."""

from __future__ import annotations

from loadwright.frames import as_schema
from loadwright.mappings.schemas import column_type, build_target_schemas
from loadwright.mappings.validation import validate_against_mappings
from loadwright.plans import migration
from loadwright.quality import Expectations
from tests.brute_force.mappings import documents, find, low
from tests.support import assert_same_rows

EXPORT = """<MAPPING>
  <TARGET NAME="Pay">
    <TARGETFIELD NAME="ID" DATATYPE="Integer" PRECISION="10"/>
    <TARGETFIELD NAME="net `pay`" DATATYPE="decimal" PRECISION="12" SCALE="2"/>
    <TARGETFIELD NAME="free" DATATYPE="number"/>
    <TARGETFIELD NAME="huge" DATATYPE="decimal" PRECISION="99"/>
    <TARGETFIELD NAME="shape" DATATYPE="geometry"/>
    <TARGETFIELD DATATYPE="string"/>
    <TARGETFIELD NAME="id" DATATYPE="string"/>
  </TARGET>
  <TARGET/>
</MAPPING>"""


def deduplicate_field_names(fields):
    return [name for name in dict.fromkeys(map(low, fields)) if name]


def test_declared_types_produce_valid_table_schema(spark, frame, warehouse):
    rows = build_target_schemas(
        frame("doc_id bigint, xml_text string", (1, EXPORT))
    ).collect()
    ddl = (
        "`id` int, `net ``pay``` decimal(12,2), `free` decimal(38,18), "
        "`huge` string, `shape` string"
    )
    expected = [
        (1, 1, "pay", 5, ddl, "huge, shape", "id"),
        (1, 2, None, 0, None, None, None),
    ]
    assert_same_rows(rows, expected)
    Expectations(ddl).require(spark, warehouse.table("pay", ddl).name)


def test_every_target_has_valid_ddl_with_expected_field_names(spark, sources):
    rows = migration.mapping_target_schemas(spark, str(sources["awkward"])).collect()
    assert_same_rows(
        [
            (*row[:2], as_schema(row.schema_ddl).names if row.n_fields else [])
            for row in rows
        ],
        [
            (doc_id, position, deduplicate_field_names(find(target, "TARGETFIELD")))
            for doc_id, document in documents(sources["awkward"]).items()
            for position, target in enumerate(find(document, "TARGET"), start=1)
        ],
    )


def test_target_schemas_have_no_duplicate_columns(spark, data_root):
    schemas_df = migration.mapping_target_schemas(spark, str(data_root / "sf0.1"))
    names_df = schemas_df.selectExpr(
        "regexp_extract_all(schema_ddl, '`([^`]*)`') AS names"
    )
    assert names_df.where("size(names) > size(array_distinct(names))").isEmpty()


def test_table_created_from_mapping_passes_validation(frame, warehouse):
    exports_df = frame(
        "doc_id bigint, xml_text string", (1, EXPORT), (2, "<MAPPING/>"), (3, None)
    )
    table = warehouse.table(
        "pay", build_target_schemas(exports_df).where("n_fields > 0").first().schema_ddl
    )
    result = validate_against_mappings(table.name, exports_df, type_of=column_type)
    assert (result.findings.collect(), result.n_mappings) == ([], 1)
    assert_same_rows(result.dropped_fields, [(1, 6, None), (1, 7, "id")])


def test_findings_report_actual_and_expected_values(spark, frame, warehouse):
    table = warehouse.table(
        "pay", "ID int, gross decimal(12,3), free string, huge string"
    )
    exports_df = frame("doc_id bigint, xml_text string", (1, EXPORT))
    assert_same_rows(
        validate_against_mappings(table.name, exports_df).findings.drop("doc_id"),
        [
            ("field_count_mismatch", "4", "5"),
            ("name_mismatch_at_1", "gross", "net `pay`"),
            ("type_mismatch_net `pay`", "decimal(12,3)", "decimal(12,2)"),
            ("type_mismatch_free", "string", "number"),
            ("type_mismatch_huge", "string", "decimal(99,0)"),
            ("missing_actual_field_at_4", None, "shape geometry"),
        ],
    )
    findings_df = Expectations("key long").findings(spark, table.name)
    assert_same_rows(
        findings_df.select("actual", "expected"),
        [("4", "1"), ("id", "key"), ("int", "bigint")],
    )
