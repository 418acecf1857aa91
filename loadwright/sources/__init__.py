"""Readers. Each one applies a declared schema and infers nothing."""

from loadwright.sources.delimited import parse_lines, read_csv, read_lines
from loadwright.sources.documents import read_cases, read_documents
from loadwright.sources.tables import read_source

__all__ = [
    "parse_lines",
    "read_cases",
    "read_csv",
    "read_documents",
    "read_lines",
    "read_source",
]
