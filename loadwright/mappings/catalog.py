"""Catalog tables of mapping exports. Names are lowercased; types and expressions keep their case.

Each table is built by unnesting parsed documents row by row, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.concurrency import run_in_parallel
from loadwright.functions.arrays import unnest
from loadwright.mappings.exports import (
    CONNECTOR,
    INNER_PARTS,
    LAYOUT,
    effective_settings,
    mapping_name,
    parse_exports,
    port_expression,
)
from loadwright.warehouse import Table, Warehouse

PREFIX = "catalog_"
DOCUMENTS = "documents"


@dataclass(frozen=True)
class CatalogTable:
    """A catalog table definition: the document parts it needs and the function that builds it."""

    parts: tuple[str, ...]
    from_parsed: Callable[[DataFrame], DataFrame]

    def from_exports(self, exports: DataFrame) -> DataFrame:
        """Build only this table from ``(doc_id, xml_text)`` rows."""
        return self.from_parsed(parse_exports(exports, self.parts))


def _build_mappings(parsed: DataFrame) -> DataFrame:
    counts = {
        "n_sources": F.size("sources"),
        "n_targets": F.size("targets"),
        "n_fields": F.size(F.flatten(F.concat("sources.fields", "targets.fields"))),
        "n_transformations": F.size("transformations"),
        "n_ports": F.size(F.flatten("transformations.ports")),
        "n_connectors": F.size("connectors"),
    }
    return parsed.where("well_formed").select(
        "doc_id",
        mapping_name(),
        *(n.cast("bigint").alias(name) for name, n in counts.items()),
    )


def _build_fields(parsed: DataFrame) -> DataFrame:
    def build_role_struct(role: str) -> Column:
        return F.struct(F.lit(role).alias("role"), F.col(f"{role}s").alias("tables"))

    mappings = parsed.select("doc_id", mapping_name(), "sources", "targets")
    roles = mappings.select(
        "*", F.inline(F.array(build_role_struct("source"), build_role_struct("target")))
    )
    tables = unnest(roles, "tables", "table", "table_pos")
    return unnest(tables, "table.fields", "field", "field_pos", keep_empty=True).select(
        "doc_id",
        "mapping_name",
        "role",
        "table_pos",
        F.lower("table.name").alias("table_name"),
        "field_pos",
        F.lower("field.name").alias("field_name"),
        "field.datatype",
        F.col("field.precision").alias("field_precision"),
        F.col("field.scale").alias("field_scale"),
    )


def explode_transformations(parsed: DataFrame) -> DataFrame:
    """Return one row per transformation: its position, name, type and full ``element`` struct."""
    return unnest(parsed, "transformations", "element", "transformation_pos").select(
        "doc_id",
        "transformation_pos",
        F.lower("element.name").alias("transformation"),
        F.col("element.type").alias("transformation_type"),
        "element",
    )


def _build_transformations(parsed: DataFrame) -> DataFrame:
    return explode_transformations(parsed).drop("element")


def _build_attributes(parsed: DataFrame) -> DataFrame:
    settings = effective_settings(F.col("element"))
    return unnest(
        explode_transformations(parsed), settings, "setting", "setting_pos"
    ).select(
        "doc_id",
        "transformation_pos",
        "transformation",
        F.col("setting.name").alias("attr_name"),
        F.col("setting.value").alias("attr_value"),
    )


def _build_ports(parsed: DataFrame) -> DataFrame:
    ports = unnest(
        explode_transformations(parsed),
        "element.ports",
        "port",
        "port_pos",
        keep_empty=True,
    )
    return ports.select(
        "doc_id",
        "transformation_pos",
        "transformation",
        "transformation_type",
        "port_pos",
        F.lower("port.name").alias("port_name"),
        "port.datatype",
        F.col("port.precision").alias("port_precision"),
        F.col("port.scale").alias("port_scale"),
        port_expression(F.col("port")).alias("expression"),
    )


def _build_connectors(parsed: DataFrame) -> DataFrame:
    return unnest(parsed, "connectors", "edge", "edge_pos").select(
        "doc_id",
        "edge_pos",
        *(F.lower(f"edge.{attr}").alias(attr) for attr in CONNECTOR),
    )


def _build_quarantine(parsed: DataFrame) -> DataFrame:
    source_columns = [
        name for name in ("doc_id", "file_name", "xml_text") if name in parsed.columns
    ]
    return parsed.where("NOT well_formed").select(source_columns)


CATALOG = {
    "mappings": CatalogTable(
        (
            "mappings",
            "sources",
            "targets",
            "fields",
            "transformations",
            "ports",
            "connectors",
        ),
        _build_mappings,
    ),
    "fields": CatalogTable(("mappings", "sources", "targets", "fields"), _build_fields),
    "transformations": CatalogTable(("transformations",), _build_transformations),
    "attributes": CatalogTable(("transformations", "settings"), _build_attributes),
    "ports": CatalogTable(("transformations", "ports"), _build_ports),
    "connectors": CatalogTable(("connectors",), _build_connectors),
    "quarantine": CatalogTable((), _build_quarantine),
}


def build_catalog(
    exports: DataFrame, warehouse: Warehouse, prefix: str = PREFIX
) -> dict[str, Table]:
    """Parse each document once, store the result, and overwrite every table in ``CATALOG``."""
    metadata_columns = [
        name for name in ("file_name", "exported_at") if name in exports.columns
    ]
    parsed = parse_exports(exports, [*LAYOUT, *INNER_PARTS], metadata_columns)
    stored_docs = warehouse.store(prefix + DOCUMENTS, parsed).read()

    def write_table(name: str) -> Table:
        return warehouse.store(prefix + name, CATALOG[name].from_parsed(stored_docs))

    return dict(zip(CATALOG, run_in_parallel(warehouse.spark, write_table, CATALOG)))


def read_stored_exports(warehouse: Warehouse, prefix: str = PREFIX) -> DataFrame:
    """Read a catalog's parsed documents, which every analysis accepts in place of raw exports."""
    return warehouse.table(prefix + DOCUMENTS).read()
