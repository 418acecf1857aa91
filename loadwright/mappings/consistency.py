"""Validate connectors within an export, and detect schema drift between exports of a mapping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.arrays import index_in_sorted, unnest
from loadwright.mappings.exports import declared_mapping_name, parse_well_formed_exports
from loadwright.operators.windows import SlicedWindow, last_before
from loadwright.scratch import stage

# This character is invalid in XML, so composite keys joined with it are unambiguous.
NAME_SEPARATOR = "\x01"


def check_connectors(exports: DataFrame) -> DataFrame:
    """Return connectors with an undeclared endpoint or mismatched endpoint types.

    Each document is checked within its own row, so no shuffle is needed.
    """
    parts = [
        "sources",
        "targets",
        "fields",
        "transformations",
        "ports",
        "place",
        "connectors",
    ]

    def build_key(instance: Column, field: Column) -> Column:
        return F.concat(F.lower(instance), F.lit(NAME_SEPARATOR), F.lower(field))

    def extract_declarations(instances_column: str, members_field: str) -> Column:
        def to_declarations(instance: Column) -> Column:
            return F.transform(
                instance[members_field],
                lambda f: _declaration_struct(
                    build_key(instance["name"], f["name"]), f["place"], f["datatype"]
                ),
            )

        return F.flatten(F.transform(instances_column, to_declarations))

    def resolve_endpoints(edge: Column) -> Column:
        keys = {
            side: build_key(edge[f"{side}_instance"], edge[f"{side}_field"])
            for side in ("from", "to")
        }
        return F.struct(
            [
                _lookup_first_declaration("declared", key).alias(side)
                for side, key in keys.items()
            ]
        )

    declarations = F.concat(
        extract_declarations("sources", "fields"),
        extract_declarations("targets", "fields"),
        extract_declarations("transformations", "ports"),
    )
    documents = _with_index(
        parse_well_formed_exports(exports, parts),
        "declared",
        _sort_declarations(declarations),
    )
    from_endpoint = F.col("ends.from")
    to_endpoint = F.col("ends.to")
    problem = (
        F.when(from_endpoint.isNull(), "unknown_from")
        .when(to_endpoint.isNull(), "unknown_to")
        .when(from_endpoint["type"] != to_endpoint["type"], "type_change")
    )
    return (
        unnest(
            documents, F.transform("connectors", resolve_endpoints), "ends", "edge_pos"
        )
        .select(
            "doc_id",
            "edge_pos",
            problem.alias("problem"),
            from_endpoint["type"].alias("from_type"),
            to_endpoint["type"].alias("to_type"),
        )
        .where(F.col("problem").isNotNull())
    )


def detect_schema_drift(exports: DataFrame) -> DataFrame:
    """Return fields added, removed or retyped in the first target since the previous export."""
    schemas = stage(_extract_target_schemas(exports), rows=F.count("*"))
    window = SlicedWindow.fitted_to(
        schemas.frame,
        ["mapping_name"],
        ["exported_at", "doc_id"],
        schemas.metrics["rows"],
    )
    schema_pairs = window.compute(
        schemas.frame, {"previous": last_before(F.struct("doc_id", "schema"))}
    )
    schema_pairs = schema_pairs.where(F.col("previous.schema") != F.col("schema"))
    schema_pairs = _with_index(schema_pairs, "old", F.col("previous.schema"))
    schema_pairs = _with_index(schema_pairs, "new", F.col("schema"))

    field_types = F.transform(
        F.array_union("old_keys", "new_keys"),
        lambda name: F.struct(
            name.alias("field_name"),
            _lookup_first_declaration("old", name)["type"].alias("old_type"),
            _lookup_first_declaration("new", name)["type"].alias("new_type"),
        ),
    )
    old_type = F.col("field.old_type")
    new_type = F.col("field.new_type")
    change = F.when(old_type.isNull(), "added").when(new_type.isNull(), "removed")
    return (
        unnest(schema_pairs, field_types, "field", "field_pos")
        .where(~old_type.eqNullSafe(new_type))
        .select(
            "doc_id",
            F.col("previous.doc_id").alias("previous_doc_id"),
            "mapping_name",
            "field.field_name",
            change.otherwise("retyped").alias("change"),
            old_type,
            new_type,
        )
    )


def _extract_target_schemas(exports: DataFrame) -> DataFrame:
    """Extract the first target's schema from each document that declares a mapping name."""

    def to_declaration(field: Column, position: Column) -> Column:
        type_parts = [
            F.coalesce(field[part], F.lit(""))
            for part in ("datatype", "precision", "scale")
        ]
        return _declaration_struct(
            F.lower(field["name"]), position, F.concat_ws(":", *type_parts)
        )

    fields = F.flatten(F.slice("targets.fields", 1, 1))
    return (
        parse_well_formed_exports(
            exports, ["mappings", "targets", "fields"], keep=["exported_at"]
        )
        .select(
            "doc_id",
            "exported_at",
            declared_mapping_name().alias("mapping_name"),
            _sort_declarations(F.transform(fields, to_declaration)).alias("schema"),
        )
        .where(F.col("mapping_name").isNotNull())
    )


def _declaration_struct(key: Column, position: Column, data_type: Column) -> Column:
    return F.struct(
        key.alias("key"), position.alias("place"), F.lower(data_type).alias("type")
    )


def _sort_declarations(declarations: Column) -> Column:
    """Drop declarations with a null key and sort the rest by key, then by position."""
    return F.sort_array(F.filter(declarations, lambda entry: entry["key"].isNotNull()))


def _with_index(df: DataFrame, name: str, declarations: Column) -> DataFrame:
    """Add the sorted declarations as column ``name``, and their keys as ``<name>_keys``."""
    # Use transform: Spark would inline a plain field access and rebuild the keys on every lookup.
    keys = F.transform(name, lambda entry: entry["key"])
    return df.withColumn(name, declarations).withColumn(f"{name}_keys", keys)


def _lookup_first_declaration(index_name: str, key: Column) -> Column:
    """Return a key's first declaration from the columns added by :func:`_with_index`, or null."""
    return F.get(index_name, index_in_sorted(F.col(f"{index_name}_keys"), key))
