"""Regex-based detection, formatting and redaction of text spans."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from loadwright.functions.columns import column
from loadwright.llm.texts import make_arrow_udf


class Span(NamedTuple):
    """A labelled text range ``[start, end)``, measured in code points."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SpanRule:
    """A regex rule that finds leftmost, non-overlapping matches.

    Matches that fail the ``test`` predicate are dropped and their text is not rescanned.
    """

    kind: str
    pattern: str
    clue: str
    """An RE2 prefilter that skips most texts quickly. It must match any text ``pattern`` matches."""
    test: Callable[[regex.Match], bool] = bool

    def find(self, text: str) -> Iterator[Span]:
        """Iterate over the spans this rule matches in ``text``."""
        matches = filter(self.test, regex.finditer(self.pattern, text))
        return (Span(self.kind, *match.span()) for match in matches)


def find_spans(texts: pa.Array, rules: Iterable[SpanRule]) -> list[list[Span]]:
    """Return the matching spans for each text, sorted by start offset and then by rule order."""
    spans_by_text = [[] for _ in range(len(texts))]
    for rule in rules:
        for row in np.flatnonzero(pc.match_substring_regex(texts, rule.clue)).tolist():
            spans_by_text[row] += rule.find(texts[row].as_py())
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_text]


def format_spans(spans: Column) -> Column:
    """Format an array of spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def redact_spans(text_column: str, spans: Column) -> Column:
    """Replace each span with a ``[KIND]`` placeholder. Spans must be sorted by start offset.

    Overlapping spans are merged and take the kind of the first span. Null text stays null.
    """
    text = F.make_valid_utf8(column(text_column).cast("string"))
    return make_arrow_udf(_redact_texts, "string")(text, spans)


def _redact_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        map(_redact_text, texts.to_pylist(), spans.to_pylist()), pa.string()
    )


def _redact_text(text: str | None, spans: Sequence[dict] | None) -> str | None:
    if not text or not spans:
        return text
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
