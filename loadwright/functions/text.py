"""String predicates and strict parsing helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadwright.functions.columns import all_of, any_of

# Unicode whitespace, plus the four ASCII separator control characters.
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace, unlike ``trim``, which only removes spaces."""
    # The lookbehind avoids repeatedly scanning long runs of interior whitespace.
    return F.regexp_replace(
        text, rf"\A{SPACE}++|{SPACE}(?<!{SPACE}{{2}}){SPACE}*+\z", ""
    )


def first_non_empty(*texts: Column) -> Column:
    """Return the first non-null, non-empty string, or null if there is none."""
    return F.coalesce(*(F.nullif(text, F.lit("")) for text in texts))


def first_match(text: Column, pattern: str) -> Column:
    """Extract group 1 of the first match. Unlike ``regexp_extract``, return null if no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def contains_any(text: Column, *substrings: str) -> Column:
    """Return whether the text contains any of the substrings."""
    return any_of(text.contains(substring) for substring in substrings)


def contains_all(text: Column, *substrings: str) -> Column:
    """Return whether the text contains all of the substrings."""
    return all_of(text.contains(substring) for substring in substrings)


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null for invalid input."""
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))
