"""Jobs that catalog the exported mappings and plan their migration."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.mappings import (
    consistency,
    dependencies,
    lineage,
    logic,
    schemas,
    type_model,
)
from loadwright.mappings.catalog import CATALOG, build_catalog, read_stored_exports
from loadwright.scratch import stage
from loadwright.sources import read_source
from loadwright.warehouse import Warehouse

log = logging.getLogger(__name__)

HOLD_OUT_EVERY = 5

Catalog = Warehouse | None
"""A warehouse containing a prebuilt catalog. Jobs that receive one skip XML parsing."""


def mapping_catalog_build(
    spark: SparkSession, source_base: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the stored catalog, and report each document as parsed or quarantined."""
    catalog = build_catalog(
        read_exports(spark, source_base), warehouse or Warehouse.scratch(spark)
    )
    valid = catalog["mappings"].read()
    malformed = catalog["quarantine"].read()
    return valid.select(
        "doc_id", F.lit("ok").alias("status"), *valid.columns[1:]
    ).unionByName(
        malformed.select("doc_id", F.lit("malformed").alias("status")),
        allowMissingColumns=True,
    )


def mapping_fields(
    spark: SparkSession, source_base: str, catalog: Catalog = None
) -> DataFrame:
    """List every source and target field with its declared type."""
    return CATALOG["fields"].from_exports(read_exports(spark, source_base, catalog))


def mapping_ports(
    spark: SparkSession, source_base: str, catalog: Catalog = None
) -> DataFrame:
    """List every transformation with its ports and their expressions."""
    return CATALOG["ports"].from_exports(read_exports(spark, source_base, catalog))


def mapping_attributes(
    spark: SparkSession, source_base: str, catalog: Catalog = None
) -> DataFrame:
    """Every transformation's settings, such as filter and join conditions."""
    return CATALOG["attributes"].from_exports(read_exports(spark, source_base, catalog))


def mapping_lineage_edges(
    spark: SparkSession, source_base: str, catalog: Catalog = None
) -> DataFrame:
    """List every field-to-field connector."""
    return CATALOG["connectors"].from_exports(read_exports(spark, source_base, catalog))


def mapping_logic(
    spark: SparkSession, source_base: str, catalog: Catalog = None
) -> DataFrame:
    """List the filters, joins, lookups and other logic that each conversion must reproduce."""
    return logic.classify_logic(read_exports(spark, source_base, catalog))


def mapping_intents(
    spark: SparkSession, source_base: str, catalog: Catalog = None
) -> DataFrame:
    """List the operations that each mapping uses, and its first target."""
    return logic.tag_intents(read_exports(spark, source_base, catalog))


def mapping_summary(
    spark: SparkSession, source_base: str, catalog: Catalog = None
) -> DataFrame:
    """Return one human-readable summary row per mapping."""
    return logic.summarize(read_exports(spark, source_base, catalog))


def mapping_pattern_groups(
    spark: SparkSession, source_base: str, catalog: Catalog = None
) -> DataFrame:
    """Group mappings that have the same structure and can share a conversion template."""
    return logic.group_by_shape(read_exports(spark, source_base, catalog))


def mapping_target_schemas(
    spark: SparkSession, source_base: str, catalog: Catalog = None
) -> DataFrame:
    """Build the Spark schema of every target, for creating and validating its table."""
    return schemas.build_target_schemas(read_exports(spark, source_base, catalog))


def mapping_connector_check(
    spark: SparkSession, source_base: str, catalog: Catalog = None
) -> DataFrame:
    """Report dangling or type-mismatched connectors that need fixing before conversion."""
    return consistency.check_connectors(read_exports(spark, source_base, catalog))


def mapping_schema_drift(
    spark: SparkSession, source_base: str, catalog: Catalog = None
) -> DataFrame:
    """Report target schema drift between consecutive exports of each mapping."""
    return consistency.detect_schema_drift(read_exports(spark, source_base, catalog))


def field_lineage_paths(
    spark: SparkSession, source_base: str, catalog: Catalog = None
) -> DataFrame:
    """Trace every target field back to its source fields."""
    return lineage.trace_fields(read_exports(spark, source_base, catalog))


def table_impact(
    spark: SparkSession, source_base: str, catalog: Catalog = None
) -> DataFrame:
    """List all downstream tables that a change to each table can affect."""
    return dependencies.find_downstream_tables(
        _read_table_usage(spark, source_base, catalog)
    )


def mapping_run_waves(
    spark: SparkSession, source_base: str, catalog: Catalog = None
) -> DataFrame:
    """Compute the execution order of mappings, and flag those blocked by dependency cycles."""
    return dependencies.assign_run_waves(_read_table_usage(spark, source_base, catalog))


def mapping_migration_groups(
    spark: SparkSession, source_base: str, catalog: Catalog = None
) -> DataFrame:
    """Group mappings that share written tables and so must be migrated together."""
    return dependencies.find_migration_groups(
        _read_table_usage(spark, source_base, catalog)
    )


def transformation_type_model(
    spark: SparkSession, source_base: str, catalog: Catalog = None
) -> DataFrame:
    """Predict every transformation's type, and log the accuracy on held-out documents."""
    is_held_out = F.col("doc_id") % HOLD_OUT_EVERY == 0
    exports = read_exports(spark, source_base, catalog)
    predictions = stage(type_model.predict_types(exports, is_held_out)).frame
    log.info(
        "held-out accuracy: %s",
        type_model.held_out_accuracy(predictions).first().asDict(),
    )
    return predictions.drop("baseline_type")


def read_exports(
    spark: SparkSession, source_base: str, catalog: Catalog = None
) -> DataFrame:
    """Read the parsed documents from ``catalog`` if given, otherwise the raw exports."""
    if catalog is None:
        return read_source(spark, source_base, "mapping_exports")
    return read_stored_exports(catalog)


def _read_table_usage(
    spark: SparkSession, source_base: str, catalog: Catalog
) -> DataFrame:
    return dependencies.extract_table_usage(read_exports(spark, source_base, catalog))
