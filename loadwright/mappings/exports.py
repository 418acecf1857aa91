"""Define the layout of mapping exports and parse the parts that a job needs."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.arrays import bind_once
from loadwright.functions.text import first_non_empty
from loadwright.mappings.elements import DOCUMENT_ORDER, Selector, extract_elements
from loadwright.operators.skew import repartition_if_small

UNKNOWN_MAPPING = "unknown_mapping"

# The elements and attributes of the export format.
FIELD = {
    "name": "NAME",
    "datatype": "DATATYPE",
    "precision": "PRECISION",
    "scale": "SCALE",
}
PORT_ATTRIBUTES = FIELD | {
    "expression": "EXPRESSION",
    "expr": "EXPR",
    "default_value": "DEFAULTVALUE",
}
SETTING_ATTRIBUTES = {
    "name": "NAME",
    "other_name": "name",
    "value": "VALUE",
    "other_value": "value",
}
CONNECTOR = {
    "from_instance": "FROMINSTANCE",
    "from_field": "FROMFIELD",
    "to_instance": "TOINSTANCE",
    "to_field": "TOFIELD",
}
POSITION_ATTRIBUTES = {"place": DOCUMENT_ORDER}
LAYOUT: dict[str, Selector] = {
    "mappings": ("MAPPING", {"name": "NAME"}),
    "sources": (
        "SOURCE",
        {"name": "NAME", "fields": ("SOURCEFIELD", FIELD | POSITION_ATTRIBUTES)},
    ),
    "targets": (
        "TARGET",
        {"name": "NAME", "fields": ("TARGETFIELD", FIELD | POSITION_ATTRIBUTES)},
    ),
    "transformations": (
        "TRANSFORMATION",
        {
            "name": "NAME",
            "type": "TYPE",
            "ports": ("TRANSFORMFIELD", PORT_ATTRIBUTES | POSITION_ATTRIBUTES),
            "settings": ("TABLEATTRIBUTE", SETTING_ATTRIBUTES),
        },
    ),
    "connectors": ("CONNECTOR", CONNECTOR),
}
INNER_PARTS = ("fields", "ports", "settings", "place")


def parse_exports(
    exports: DataFrame, parts: Collection[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse ``(doc_id, xml_text)`` rows into ``doc_id``, ``well_formed`` and arrays of elements.

    ``parts`` names the entries of ``LAYOUT`` and ``INNER_PARTS`` to extract; the rest of each
    document is only checked for well-formedness. ``keep`` names extra input columns to pass
    through. ``xml_text`` is retained only for malformed documents. Already parsed documents,
    such as those from a stored catalog, are not parsed again.
    """
    unknown = sorted(set(parts) - {*LAYOUT, *INNER_PARTS})
    if unknown:
        raise ValueError(f"unknown parts of an export: {unknown}")

    def prune(spec: str | Selector) -> str | Selector:
        if isinstance(spec, str):
            return spec
        tag, field_specs = spec
        return tag, {
            n: prune(s)
            for n, s in field_specs.items()
            if n in parts or n not in INNER_PARTS
        }

    selectors = {
        name: prune(selector) for name, selector in LAYOUT.items() if name in parts
    }
    passthrough_cols = ["doc_id", *keep, "xml_text"]
    if "well_formed" in exports.columns:
        return repartition_if_small(
            exports.select(*passthrough_cols, "well_formed", *selectors)
        )
    return extract_elements(
        repartition_if_small(exports.select(passthrough_cols)), "xml_text", selectors
    )


def parse_well_formed_exports(
    exports: DataFrame, parts: Collection[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Run :func:`parse_exports` and filter out malformed documents."""
    return (
        parse_exports(exports, parts, keep)
        .where("well_formed")
        .drop("well_formed", "xml_text")
    )


def declared_mapping_name() -> Column:
    """Return the document's last non-null mapping name, or null. Requires ``mappings``."""
    return F.try_element_at(F.array_compact("mappings.name"), F.lit(-1))


def mapping_name() -> Column:
    """Return the declared mapping name, falling back to ``UNKNOWN_MAPPING``."""
    return F.coalesce(declared_mapping_name(), F.lit(UNKNOWN_MAPPING)).alias(
        "mapping_name"
    )


def non_empty_names(elements: Column) -> Column:
    """Return the non-empty element names in lowercase."""
    return F.transform(
        F.filter(elements["name"], lambda name: name != ""), lambda n: F.lower(n)
    )


def port_expression(port: Column) -> Column:
    """Return a port's ``expression`` or ``expr``, falling back to its default value."""
    return first_non_empty(port["expression"], port["expr"], port["default_value"])


def effective_settings(transformation: Column) -> Column:
    """Return a transformation's ``(name, value)`` settings, deduplicated by name (keeping the last)."""
    pairs = F.transform(
        transformation["settings"],
        lambda s: F.struct(
            first_non_empty(s["name"], s["other_name"]).alias("name"),
            first_non_empty(s["value"], s["other_value"]).alias("value"),
        ),
    )

    def deduplicate_by_name(reversed_pairs: Column) -> Column:
        names = reversed_pairs["name"]
        return F.filter(
            reversed_pairs, lambda s, i: F.array_position(names, s["name"]) == i + 1
        )

    return F.reverse(bind_once(F.reverse(pairs), deduplicate_by_name))
