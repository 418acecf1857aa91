"""Classify mapping logic using keywords in transformation types and setting names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.arrays import bind_once, unnest
from loadwright.functions.text import first_non_empty, contains_any
from loadwright.mappings.catalog import explode_transformations
from loadwright.mappings.exports import (
    effective_settings,
    mapping_name,
    port_expression,
    parse_well_formed_exports,
)

# Keywords matched against setting names, by category.
SETTING_KEYWORDS = {
    "filters": ("cond", "filter"),
    "joins": ("join",),
    "lookups": ("lookup", "lkp"),
    "aggregations": ("group", "agg"),
}
# Regex patterns matched against the lowercased transformation type, by category.
TYPE_PATTERNS = {
    "filters": "^filter",
    "joins": "^join",
    "lookups": "lookup",
    "aggregations": "^agg",
    "routers": "^router",
    "update_strategy": "update",
}
# Mapping tag for each transformation category; joins are tagged separately by join type.
CATEGORY_TAGS = {
    "filters": "filter",
    "lookups": "lookup",
    "aggregations": "aggregate",
    "routers": "router",
    "update_strategy": "merge",
}


def classify_logic(exports: DataFrame) -> DataFrame:
    """Return one row per category matched by a setting, transformation type or port expression."""
    parsed = parse_well_formed_exports(
        exports, ["transformations", "settings", "ports"]
    )
    transformations = explode_transformations(parsed).withColumns(
        {
            "settings": effective_settings(F.col("element")),
            "kind": F.lower("transformation_type"),
        }
    )

    def build_item(
        origin: str, categories: Column, name: Column, detail: Column
    ) -> Column:
        fields = {
            "origin": F.lit(origin),
            "categories": categories,
            "item": name,
            "detail": detail,
        }
        return F.struct([value.alias(key) for key, value in fields.items()])

    def classify_setting(setting: Column) -> Column:
        name = F.lower(setting["name"])
        matches = {
            category: contains_any(name, *keywords)
            for category, keywords in SETTING_KEYWORDS.items()
        }
        return build_item(
            "attribute", _names_where(matches), setting["name"], setting["value"]
        )

    def classify_port(port: Column) -> Column:
        return build_item(
            "port", F.lit(["expressions"]), F.lower(port["name"]), port_expression(port)
        )

    matches = {
        category: F.col("kind").rlike(pattern)
        for category, pattern in TYPE_PATTERNS.items()
    }
    matches["filters"] &= F.size("settings") > 0
    null_string = F.lit(None).cast("string")
    items = F.concat(
        F.transform(
            F.filter("settings", lambda s: s["value"].isNotNull()), classify_setting
        ),
        F.array(build_item("type", _names_where(matches), null_string, null_string)),
        F.transform(
            F.filter("element.ports", lambda p: port_expression(p).isNotNull()),
            classify_port,
        ),
    )
    return unnest(transformations, items, "found", "found_pos").select(
        "doc_id",
        "transformation",
        F.explode("found.categories").alias("category"),
        "found.origin",
        "found.item",
        "found.detail",
    )


def tag_intents(exports: DataFrame) -> DataFrame:
    """Return each document's sorted operation tags and the name of its first target."""

    def get_tags(transformation: Column) -> Column:
        has_condition = F.exists(
            transformation["settings"],
            lambda s: F.lower(first_non_empty(s["name"], s["other_name"])).contains(
                "cond"
            ),
        )

        def tag_by_type(type_name: Column) -> Column:
            matches = {
                tag: type_name.rlike(TYPE_PATTERNS[c])
                for c, tag in CATEGORY_TAGS.items()
            }
            matches["filter"] |= has_condition
            join_tag = (
                F.when(type_name.contains("left"), "join:left")
                .when(type_name.contains("right"), "join:right")
                .otherwise("join:inner")
            )
            return F.array_append(
                _names_where(matches), F.when(type_name.contains("join"), join_tag)
            )

        return bind_once(F.lower(transformation["type"]), tag_by_type)

    tags = F.array_append(F.flatten(F.transform("transformations", get_tags)), "read")
    first_target = first_non_empty(F.lower(F.get("targets.name", 0)), F.lit("target"))
    return parse_well_formed_exports(
        exports, ["targets", "transformations", "settings"]
    ).select(
        "doc_id",
        F.array_join(F.sort_array(F.array_distinct(tags)), ",").alias("intents"),
        F.when(F.size("targets") > 0, first_target).alias("target_name"),
    )


def summarize(exports: DataFrame) -> DataFrame:
    """Summarize each document with formatted table and transformation lists and field counts."""

    def format_name(element: Column) -> Column:
        return first_non_empty(F.lower(element["name"]), F.lit("?"))

    def format_name_with_type(transformation: Column) -> Column:
        type_suffix = F.concat(
            F.lit("["), first_non_empty(transformation["type"]), F.lit("]")
        )
        return F.concat_ws("", format_name(transformation), type_suffix)

    def format_list(col_name: str, formatter, default: str | None) -> Column:
        text = F.array_join(F.transform(col_name, formatter), ", ")
        return F.when(F.size(col_name) > 0, text).otherwise(default).alias(col_name)

    parts = ["mappings", "sources", "targets", "fields", "transformations"]
    return parse_well_formed_exports(exports, parts).select(
        "doc_id",
        mapping_name(),
        format_list("sources", format_name, "-"),
        format_list("targets", format_name, "-"),
        format_list("transformations", format_name_with_type, None),
        F.size(F.flatten("sources.fields")).cast("bigint").alias("source_fields"),
        F.size(F.flatten("targets.fields")).cast("bigint").alias("target_fields"),
    )


def group_by_shape(exports: DataFrame) -> DataFrame:
    """Count documents grouped by source count, target count and transformation types."""
    types = F.transform(
        "transformations.type", lambda t: first_non_empty(F.lower(t), F.lit("?"))
    )
    return (
        parse_well_formed_exports(exports, ["sources", "targets", "transformations"])
        .groupBy(
            F.size("sources").cast("bigint").alias("n_sources"),
            F.size("targets").cast("bigint").alias("n_targets"),
            F.array_join(F.sort_array(types), ",").alias("pattern"),
        )
        .agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc_id"))
    )


def _names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true."""
    return F.array_compact(
        F.array([F.when(condition, name) for name, condition in conditions.items()])
    )
