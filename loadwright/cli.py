"""CLI for configured loads, file ingestion, migration analysis and built-in jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loadwright.conversions.lint import extract_case_facts
from loadwright.conversions.scoring import evaluate_cases, compute_pass_rate
from loadwright.mappings.catalog import build_catalog
from loadwright.mappings.schemas import column_type
from loadwright.mappings.validation import declared_type, validate_against_mappings
from loadwright.plans import all_jobs
from loadwright.quality import Expectations, ValidationError
from loadwright.scratch import stage
from loadwright.session import build_session
from loadwright.sources import read_cases, read_documents, read_lines
from loadwright.warehouse import (
    LoadError,
    LoadSettings,
    Warehouse,
    ingest_lines,
    run_load,
)
from loadwright.warehouse.configured import LOAD_MODES
from loadwright.warehouse.own_tables import ManagedTable
from loadwright.warehouse.tables import WRITE_MODES

MAX_DISPLAYED_FINDINGS = 200


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 on invalid input or a load or validation error."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in sorted(all_jobs().items()):
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("loadwright").setLevel(logging.INFO)
    spark = build_session(options.master, options.shuffle_partitions)
    try:
        options.action(spark, options)
    except (ValueError, AnalysisException, ValidationError, LoadError) as error:
        print(f"loadwright: {error}", file=sys.stderr)
        return 1
    return 0


def _run_load_command(spark: SparkSession, options: argparse.Namespace) -> None:
    values = {
        field.name: getattr(options, field.name) for field in fields(LoadSettings)
    }
    settings = LoadSettings(
        **{name: value for name, value in values.items() if value is not None}
    )
    print(json.dumps(asdict(run_load(spark, settings))))


def _run_ingest_command(spark: SparkSession, options: argparse.Namespace) -> None:
    validated_df = ingest_lines(
        read_lines(spark, options.path),
        options.schema,
        _create_warehouse(spark, options),
        options.target_table,
        options.required,
        options.write_mode,
    )
    print(
        json.dumps(
            dict(validated_df.groupBy("status").count().collect()), sort_keys=True
        )
    )


def _run_catalog_command(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = build_catalog(
        read_documents(spark, options.path), _create_warehouse(spark, options)
    )
    print(json.dumps({name: table.read().count() for name, table in tables.items()}))


def _run_evaluate_command(spark: SparkSession, options: argparse.Namespace) -> None:
    cases = read_cases(spark, options.path)
    with stage(
        evaluate_cases(cases, extract_case_facts(cases), ["case_name"])
    ) as results:
        if options.failures:
            results.frame.where("NOT passed").drop("passed").write.json(
                options.failures
            )
        print(json.dumps(compute_pass_rate(results.frame).first().asDict()))


def _run_validate_command(spark: SparkSession, options: argparse.Namespace) -> None:
    table = _create_warehouse(spark, options).table(options.target_table)
    exports = read_documents(spark, options.path)
    expectations = Expectations(
        not_null=options.not_null_columns,
        surrogate_key=options.surrogate_key,
        partition_by=options.partition_columns,
    )
    resolve_type = column_type if options.converted_types else declared_type
    result = validate_against_mappings(
        table.name, exports, options.enforce_schema, expectations, resolve_type
    )
    if options.enforce_schema and not result.n_mappings:
        raise ValueError(f"{options.path} holds no well-formed mapping with a target")

    def collect_for_display(df: DataFrame) -> list[dict]:
        joined = (
            exports.select("doc_id", "file_name")
            .join(df, "doc_id", "right")
            .drop("doc_id")
        )
        return [
            row.asDict()
            for row in joined.orderBy(joined.columns).take(MAX_DISPLAYED_FINDINGS)
        ]

    findings = collect_for_display(result.findings)
    dropped = collect_for_display(result.dropped_fields)
    total = result.findings.count()
    print(
        json.dumps(
            {"n_findings": total, "findings": findings, "dropped_fields": dropped}
        )
    )
    if findings:
        raise ValidationError(
            table.name, sorted({finding["code"] for finding in findings})
        )


def _run_superseded_command(spark: SparkSession, options: argparse.Namespace) -> None:
    table = _create_warehouse(spark, options).table(options.target_table)
    folders = table.superseded_folders() if isinstance(table, ManagedTable) else []
    print(json.dumps({"folders": folders}))


def _run_job_command(spark: SparkSession, options: argparse.Namespace) -> None:
    job = all_jobs()[options.job]
    settings = dict(options.settings)
    job_params = list(inspect.signature(job).parameters)[2:]
    unknown_settings = sorted(set(settings) - set(job_params))
    if unknown_settings:
        raise ValueError(
            f"unknown settings {unknown_settings}; {options.job} takes {job_params}"
        )
    if options.target_database:
        if "warehouse" not in job_params:
            raise ValueError(f"{options.job} does not write to a target database")
        settings["warehouse"] = _create_warehouse(spark, options)
    if options.catalog_database:
        if "catalog" not in job_params:
            raise ValueError(f"{options.job} does not read a mapping catalog")
        settings["catalog"] = Warehouse(
            spark, options.catalog_database, options.catalog_location
        )
    result = job(spark, options.source_base, **settings)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.target_database, options.target_location)


def _parse_names(text: str) -> list[str]:
    return [name.strip() for name in text.split(",") if name.strip()]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loadwright", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the ready-made jobs")

    def add_command(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=help_text, description=help_text, allow_abbrev=False
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--master", help="Spark master; by default the launcher's"
        )
        subparser.add_argument("--shuffle-partitions", type=int)
        return subparser

    load = add_command(
        "load", _run_load_command, "load one table as its settings describe"
    )
    load.add_argument(
        "--source-base", required=True, help="folder, database name or JDBC URL"
    )
    load.add_argument("--source-name", required=True)
    load.add_argument(
        "--source-format", help="parquet (default), orc, csv, json, table or jdbc"
    )
    load.add_argument("--source-schema", help="DDL; needed for csv, json and jdbc")
    load.add_argument(
        "--slice-column", help="integer column by which jdbc reads in parallel"
    )
    load.add_argument("--target-table", required=True)
    load.add_argument("--target-schema", help="DDL; by default the source's columns")
    load.add_argument("--write-mode", choices=LOAD_MODES)
    load.add_argument("--surrogate-key")
    load.add_argument(
        "--merge-keys", type=_parse_names, required=True, help="comma-separated"
    )
    load.add_argument("--partition-columns", type=_parse_names)
    load.add_argument("--not-null-columns", type=_parse_names)
    load.add_argument(
        "--enforce-schema", action=argparse.BooleanOptionalAction, help="default: on"
    )
    load.add_argument("--overwrite-fallback", action="store_true")
    load.add_argument(
        "--key-range-width", type=int, help="values of the first key per folder"
    )

    ingest = add_command(
        "ingest", _run_ingest_command, "load CSV files and quarantine their bad lines"
    )
    ingest.add_argument("path", help="file or folder")
    ingest.add_argument("--schema", required=True, help="DDL of one record")
    ingest.add_argument("--target-table", required=True)
    ingest.add_argument(
        "--required", type=_parse_names, default=[], help="columns that must be filled"
    )
    ingest.add_argument("--write-mode", choices=WRITE_MODES, default="overwrite")

    catalog = add_command(
        "catalog",
        _run_catalog_command,
        "build the mapping catalog from a folder of XML files",
    )
    catalog.add_argument("path")

    evaluate = add_command(
        "evaluate",
        _run_evaluate_command,
        "report how many conversions in a folder are clean",
    )
    evaluate.add_argument(
        "path", help="folder of <name>.txt, .py, .sql, .xml and .ast.json files"
    )
    evaluate.add_argument(
        "--failures", help="new folder for the failed cases, as JSON lines"
    )

    validate = add_command(
        "validate", _run_validate_command, "check a stored table against its mapping"
    )
    validate.add_argument("path", help="XML file of the mapping, or a folder of them")
    validate.add_argument("--target-table", required=True)
    validate.add_argument(
        "--enforce-schema", action=argparse.BooleanOptionalAction, default=True
    )
    validate.add_argument(
        "--converted-types", action="store_true", help="varchar is string, etc."
    )
    validate.add_argument("--not-null-columns", type=_parse_names, default=[])
    validate.add_argument("--surrogate-key")
    validate.add_argument("--partition-columns", type=_parse_names, default=[])

    superseded = add_command(
        "superseded", _run_superseded_command, "list a table's folders of replaced rows"
    )
    superseded.add_argument("--target-table", required=True)

    run = add_command("run", _run_job_command, "run a ready-made job")
    run.add_argument("job", choices=sorted(all_jobs()), metavar="job")
    run.add_argument("--source-base", required=True)
    run.add_argument(
        "--settings", type=json.loads, default={}, help="further arguments, as JSON"
    )
    run.add_argument(
        "--output", help="new folder for the result; without it, a preview is shown"
    )
    run.add_argument(
        "--catalog-database", help="a built mapping catalog to read instead of XML"
    )
    run.add_argument("--catalog-location", help="folder of that database's tables")

    for command_parser in (load, ingest, catalog, validate, superseded, run):
        command_parser.add_argument(
            "--target-database", required=command_parser is not run
        )
        command_parser.add_argument(
            "--target-location", help="folder for the database's tables"
        )
    return parser
