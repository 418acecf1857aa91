"""Parse the JSON issue list at the end of a stored review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.arrays import unnest
from loadwright.functions.columns import columns
from loadwright.functions.text import SPACE, first_match

ISSUE_LIST = rf"(?s)\A(?>.*?```json{SPACE}*+(?=\[))(\[.*?\]){SPACE}*+```"
JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
DEFAULT_ISSUE_TYPE = "issue"


def explode_issues(reviews: DataFrame, text_column: str = "response") -> DataFrame:
    """Add ``(issue_pos, issue_type, msg)``, one row per entry of the first fenced JSON array.

    A review whose array is missing or not strictly valid JSON produces no rows. The array is
    truncated before its first non-object entry.
    """
    extracted = reviews.withColumn("_list", first_match(F.col(text_column), ISSUE_LIST))
    parsed = extracted.withColumns(
        {
            "_entries": _parse_issue_entries(F.col("_list")),
            "_shapes": _parse_masked_entries(F.col("_list")),
        }
    )
    is_object = F.transform(
        "_shapes", lambda entry: entry.startswith("{").eqNullSafe(True)
    )
    n_leading_objects = F.array_position(F.array_append(is_object, False), False) - 1
    issues = unnest(
        parsed,
        F.slice("_entries", 1, n_leading_objects.cast("int")),
        "_entry",
        "issue_pos",
    )
    parsed_issues = issues.withColumn(
        "_issue", F.from_json("_entry", "type string, msg string")
    )
    return parsed_issues.select(
        *columns(reviews.columns),
        "issue_pos",
        F.coalesce("_issue.type", F.lit(DEFAULT_ISSUE_TYPE)).alias("issue_type"),
        F.coalesce("_issue.msg", F.lit("")).alias("msg"),
    )


# Spark's JSON parser ignores trailing text after a complete value. To reject it, one function below
# wraps the list in an array and the other in an object: no trailing text is valid in both.


def _parse_issue_entries(text: Column) -> Column:
    """Return the text of each entry, or null if the list is invalid."""
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    return F.get(F.from_json(wrapped, "array<array<string>>", STRICT_JSON), 0)


def _parse_masked_entries(text: Column) -> Column:
    """Parse the entries with all strings emptied, so that only JSON objects start with a brace."""
    wrapped = F.concat(
        F.lit('{"list":'), F.regexp_replace(text, JSON_STRING, '""'), F.lit("}")
    )
    return F.from_json(wrapped, "map<string,array<string>>", STRICT_JSON)["list"]
