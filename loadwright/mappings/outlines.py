"""Parse mappings provided as JSON outlines instead of XML exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTLINE_LISTS_SCHEMA = (
    "targets array<string>, transformations array<string>, transforms array<string>"
)
ELEMENT_SCHEMA = "name string, fields array<struct<name: string>>"


def parse_outlines(outlines: DataFrame, json_col: str = "outline_json") -> DataFrame:
    """Convert outlines to the parsed export layout, with target, field and transformation names.

    An outline lists ``targets`` and ``transformations`` (or ``transforms``), each as a plain name
    or as an object with a ``name``; a target may list its ``fields``. Input that is not a JSON
    object is marked as malformed.
    """

    def parse_element(entry: Column) -> Column:
        json_object = F.when(entry.startswith("{"), entry)
        return F.from_json(
            json_object.otherwise(F.to_json(F.struct(entry.alias("name")))),
            ELEMENT_SCHEMA,
        )

    def parse_elements(*aliases: str) -> Column:
        non_empty_lists = (
            F.when(F.size(f"lists.{name}") > 0, F.col(f"lists.{name}"))
            for name in aliases
        )
        return F.transform(
            F.coalesce(*non_empty_lists, F.array()), parse_element
        ).alias(aliases[0])

    well_formed = F.json_object_keys(json_col).isNotNull()
    return outlines.withColumn(
        "lists", F.from_json(json_col, OUTLINE_LISTS_SCHEMA)
    ).select(
        "doc_id",
        F.when(~well_formed, F.col(json_col)).alias("xml_text"),
        well_formed.alias("well_formed"),
        parse_elements("targets"),
        parse_elements("transformations", "transforms"),
    )
