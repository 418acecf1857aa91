"""Tests for the CLI and the config-driven load it runs."""

from __future__ import annotations

import json

import pytest

from loadwright.cli import main
from loadwright.conversions.lint import extract_case_facts
from loadwright.sources import read_cases
from loadwright.warehouse import LoadSettings
from tests.support import assert_same_rows


@pytest.fixture
def command(warehouse, capsys):
    """Run a CLI command against a temporary warehouse; return its exit code and parsed report."""

    def run(*args):
        exit_code = main([*map(str, args), "--target-database", warehouse.database])
        stdout = capsys.readouterr().out
        return exit_code, json.loads(stdout) if stdout.startswith("{") else None

    return run


@pytest.fixture
def load(command, tmp_path):
    def run(records, *extra_args):
        (tmp_path / "people.csv").write_text("\n".join(["id,team,name", *records]))
        return command(
            "load",
            *(
                "--source-base",
                tmp_path,
                "--source-name",
                "people",
                "--source-format",
                "csv",
            ),
            *(
                "--source-schema",
                "id int, team int, name string",
                "--target-table",
                "people",
            ),
            *(
                "--merge-keys",
                "id",
                "--not-null-columns",
                "id,team",
                "--partition-columns",
                "team",
            ),
            *extra_args,
        )

    return run


def read_table(warehouse, name):
    return warehouse.spark.table(warehouse.qualified(name))


def test_load_reconciles_row_counts_and_preserves_keys_across_write_modes(
    load, warehouse
):
    exit_code, report = load(["5,1,a", "5,1,a", "2,1,b", "3,,c"])
    assert exit_code == 0 and list(report.values()) == [4, 1, 1, 2, 2]
    assert load(["5,2,moved", "1,1,d"], "--write-mode", "merge")[1]["max_sk"] == 3
    assert load(["9,1,e"], "--write-mode", "append", "--partition-columns", "name") == (
        1,
        None,
    )
    assert load(["9,1,e"], "--write-mode", "append")[1]["max_sk"] == 4
    assert_same_rows(
        read_table(warehouse, "people").select("row_sk", "id", "team", "name"),
        [(1, 2, 1, "b"), (2, 5, 2, "moved"), (3, 1, 1, "d"), (4, 9, 1, "e")],
    )
    assert_same_rows(
        read_table(warehouse, "people_rejects"), [(3, None, "c", "null_values_in_team")]
    )
    assert_same_rows(read_table(warehouse, "audit_log").select("status"), [("ok",)] * 3)


def test_load_enforces_target_schema_unless_disabled(load, warehouse):
    schema_args = ("--target-schema", "id bigint, team int, note string")
    assert load(["1,1,a"], *schema_args, "--no-enforce-schema")[0] == 1
    assert load(["1,1,a"], *schema_args)[0] == 0
    assert_same_rows(read_table(warehouse, "people").select("id", "note"), [(1, None)])


@pytest.mark.parametrize("source_format", ["table", "jdbc"])
def test_load_reads_catalog_and_jdbc_tables(
    command, frame, warehouse, connection, source_format
):
    people_df = frame("id int, name string", (4, "a"), (2, "b"))
    warehouse.store("raw_people", people_df)
    people_df.write.jdbc(connection["url"], "raw_people", "overwrite")
    base = warehouse.database if source_format == "table" else connection["url"]
    command(
        *(
            "load",
            "--source-base",
            base,
            "--source-name",
            "raw_people",
            "--slice-column",
            '"id"',
        ),
        *(
            "--source-format",
            source_format,
            "--source-schema",
            "id bigint, name string",
        ),
        *("--target-table", "people", "--merge-keys", "id"),
    )
    assert_same_rows(read_table(warehouse, "people"), [(1, 2, "b"), (2, 4, "a")])


def test_load_rejects_unknown_settings_and_columns_before_writing(
    load, spark, warehouse
):
    assert load(["1,1,a"], "--merge-keys", "nope") == (1, None)
    assert spark.catalog.listTables(warehouse.database) == []
    with pytest.raises(SystemExit):
        load(["1,1,a"], "--colour", "red")
    with pytest.raises(ValueError, match="colour"):
        LoadSettings.from_mapping({"colour": "red"})


def test_ingest_quarantines_malformed_lines_with_file_name(
    command, warehouse, tmp_path
):
    # The unclosed quote is intentional.
    (tmp_path / "a.csv").write_text('id,name\n1,"open\n2,b\n')
    options = ("--schema", "id int, name string", "--target-table", "t")
    assert command("ingest", tmp_path, *options) == (
        0,
        {"bad": 1, "ok": 1, "skipped": 1},
    )
    assert_same_rows(read_table(warehouse, "t"), [(2, "b")])
    assert_same_rows(read_table(warehouse, "t_quarantine"), [("a.csv", '1,"open')])


def test_catalog_reads_directory_with_mixed_encodings(command, warehouse, tmp_path):
    template = '<?xml version="1.0" encoding="{}"?><MAPPING NAME="é"><SOURCE NAME="S"/></MAPPING>'
    (tmp_path / "inner").mkdir()
    (tmp_path / "inner" / "a.XML").write_bytes(
        template.format("windows-1252").encode("cp1252")
    )
    (tmp_path / "b.xml").write_bytes(template.format("UTF-16").encode("utf-16"))
    # This file is intentionally truncated.
    (tmp_path / "c.xml").write_text("<MAPPING>")
    exit_code, row_counts = command("catalog", tmp_path)
    assert (exit_code, row_counts["mappings"], row_counts["quarantine"]) == (0, 2, 1)
    names_df = read_table(warehouse, "catalog_fields").select(
        "mapping_name", "table_name"
    )
    assert_same_rows(names_df, [("é", "s")] * 2)
    quarantined_row = read_table(warehouse, "catalog_quarantine").first()
    assert (
        quarantined_row.file_name.endswith("c.xml")
        and quarantined_row.xml_text == b"<MAPPING>"
    )


def test_catalog_quarantines_empty_files(command, warehouse, tmp_path):
    (tmp_path / "a b+5%é.xml").write_text("<MAPPING/>")
    (tmp_path / "no text+5%é.xml").touch()
    _, row_counts = command("catalog", tmp_path)
    assert (row_counts["mappings"], row_counts["quarantine"]) == (1, 1)
    assert (
        read_table(warehouse, "catalog_quarantine")
        .first()
        .file_name.endswith("/no text+5%é.xml")
    )


def test_validate_checks_existing_table_against_mapping(
    command, spark, warehouse, tmp_path
):
    query = "SELECT 1 AS id, CAST(NULL AS string) AS name"
    spark.sql(f"CREATE TABLE {warehouse.qualified('people')} USING parquet AS {query}")
    mapping_path = tmp_path / "people.xml"

    def validate(id_type, *options):
        fields = (
            f'<TARGETFIELD NAME="ID" DATATYPE="{id_type}"/>'
            + '<TARGETFIELD NAME="name"/>' * 2
        )
        mapping_path.write_text(f"<TARGET>{fields}</TARGET>")
        exit_code, report = command(
            "validate", mapping_path, "--target-table", "people", *options
        )
        assert [field["field_pos"] for field in report["dropped_fields"]] == [3]
        return exit_code, [
            (f["code"], f["actual"], f["expected"]) for f in report["findings"]
        ]

    assert validate("integer", "--surrogate-key", "id") == (0, [])
    assert validate("bigint") == (1, [("type_mismatch_id", "int", "bigint")])
    options = (
        "--no-enforce-schema",
        "--not-null-columns",
        "name",
        "--partition-columns",
        "id",
    )
    findings = [("missing_partition_cols", "", "id"), ("null_values_in_name", "1", "0")]
    assert validate("bigint", *options) == (1, findings)
    mapping_path.write_text("<MAPPING/>")
    assert command("validate", mapping_path, "--target-table", "people") == (1, None)


def test_superseded_lists_directories_from_previous_loads(load, command):
    for _ in range(2):
        load(["1,1,a"], "--key-range-width", "100")
    _, report = command("superseded", "--target-table", "people")
    assert [folder[-2:] for folder in report["folders"]] == ["00", "01"]


def test_evaluate_reads_mapping_from_ast_json(spark, tmp_path):
    # The last AST is intentionally truncated.
    ast_by_case = {
        "objects": '{"targets": [{"name": "Pay", "fields": [{"name": "Net"}]}]}',
        "names": '{"targets": ["Pay"], "transforms": ["Step"]}',
        "broken": '{"targets": [',
    }
    for case, ast_json in ast_by_case.items():
        (tmp_path / f"{case}.py").write_text("pass")
        (tmp_path / f"{case}.ast.json").write_text(ast_json)
    cases_df = read_cases(spark, str(tmp_path))
    assert_same_rows(
        extract_case_facts(cases_df)
        .join(cases_df.where("py_file = 'pass'"), "doc_id")
        .select("mapping.*"),
        [
            (["pay"], ["net"], [], None),
            (["pay"], None, ["step"], None),
            (None, None, [], True),
        ],
    )


def test_evaluate_reports_accuracy_and_failed_cases(spark, tmp_path, capsys):
    # Placeholder code containing only the keywords that the lint rules match on.
    py_code = "spark.read count() row_number( surrogate merge( repartition( partitionBy( .write t f"
    mapping_xml = '<MAPPING><TARGET NAME="t"><TARGETFIELD NAME="f"/></TARGET></MAPPING>'
    for case in ("clean", "overruled"):
        (tmp_path / f"{case}.py").write_text(py_code)
        (tmp_path / f"{case}.sql").write_text("row_number() over f partitioned by t")
        (tmp_path / f"{case}.xml").write_text(mapping_xml)
    (tmp_path / "overruled.txt").write_text(f"```python\n{py_code}```")
    (tmp_path / "no_code.txt").write_text("Nothing to convert.")

    assert (
        main(["evaluate", str(tmp_path), "--failures", str(tmp_path / "failed")]) == 0
    )
    assert json.loads(capsys.readouterr().out) == {
        "n_cases": 2,
        "n_passed": 1,
        "accuracy": 0.5,
    }
    (failure,) = spark.read.json(str(tmp_path / "failed")).collect()
    assert failure.case_name.endswith("/overruled") and failure.rules == "N16"


def test_run_passes_settings_to_job(spark, sources, tmp_path):
    args = [
        "run",
        "top_payments",
        "--source-base",
        str(sources["ordinary"]),
        "--settings",
    ]
    assert main([*args, '{"n": 3}', "--output", str(tmp_path / "top")]) == 0
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3
    assert main([*args, '{"m": 3}']) == 1


def test_jobs_are_listed_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "Load the payroll target" in capsys.readouterr().out
