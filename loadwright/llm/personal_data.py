"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Strict rules match the standard formats, and their matches are always kept. Loose rules also
generate overlapping candidates: obfuscated addresses, IPv6, national phone formats and mistyped
card numbers. Boosted trees score each candidate on its format and context. Those whose calibrated
probability meets the threshold for their kind are added in descending order of probability, unless
they overlap a span that has already been selected.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.columns import column
from loadwright.llm.boosting import (
    BoostedTrees,
    PlattCalibration,
    find_precision_threshold,
)
from loadwright.llm.personal_formats import (
    KINDS,
    LOOSE_RULES,
    STRICT_RULES,
    expand_candidates,
    features,
)
from loadwright.llm.ragged import RaggedArray
from loadwright.llm.rows import bounded_sample, deterministic_uniform
from loadwright.llm.spans import Span, find_spans, redact_spans
from loadwright.llm.texts import map_texts, sanitise_text
from loadwright.scratch import stage

SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, probability: double>>"
)
CALIBRATION_SHARE = 0.3
CANDIDATES_PER_BATCH = 10_000

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "probability": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class CandidateModel:
    """A calibrated classifier for loose-rule candidates, with a decision threshold per kind."""

    trees: BoostedTrees
    calibration: PlattCalibration
    thresholds: Mapping[str, float]


@dataclass(frozen=True)
class PersonalDataDetector:
    """A trained detector; see :func:`fit_detector`. Without a model, only strict rules apply."""

    model: CandidateModel | None = None

    def spans(self, text_column: str = "text") -> Column:
        """Return the spans found in the full text as :data:`SPANS_TYPE`, sorted by start and kind.

        Offsets are in code points and the end is exclusive. The probability is null for strict-rule
        matches. A null or empty text has no spans. Results do not depend on other columns or rows.
        """
        return map_texts(partial(_detect_spans, self.model), SPANS_TYPE, text_column)

    def redact(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Replace each span with a placeholder such as ``[EMAIL]``, keeping all rows and columns."""
        return docs.withColumn(
            text_column, redact_spans(text_column, self.spans(text_column))
        )


def fit_detector(
    examples: DataFrame,
    text_column: str = "text",
    spans_column: str = "spans",
    precision: float = 0.98,
    max_candidates: int = 50_000,
    seed: int = 0,
) -> PersonalDataDetector:
    """Train a detector on texts and their ground-truth spans, an array of ``(kind, start, end)``.

    A candidate is labelled positive if it exactly matches a ground-truth span. At most
    ``max_candidates`` are sampled and split by text into a training set for the trees and a holdout
    set, which is used for calibration and to find the per-kind threshold that reaches
    ``precision``. Null texts are treated as empty and null spans are ignored. If the examples
    produce no candidates, the detector uses only the strict rules.
    """
    texts = examples.select(
        sanitise_text(text_column).alias("text"),
        column(spans_column).alias("spans"),
        deterministic_uniform(seed, column(text_column)).alias("lot"),
    )
    schema = "lot double, start bigint, kind string, label boolean, values binary"
    with stage(texts.mapInArrow(_label_candidates, schema)) as labelled:
        sample = bounded_sample(labelled.frame, max_candidates, seed).toArrow()
    if not len(sample):
        return PersonalDataDetector()

    feature_matrix = RaggedArray.from_binary(
        sample["values"].combine_chunks()
    ).values.reshape(len(sample), -1)
    random_draws, kinds, labels = (
        sample[name].to_numpy() for name in ("lot", "kind", "label")
    )
    is_holdout = random_draws < CALIBRATION_SHARE
    trees = BoostedTrees.fit(feature_matrix[~is_holdout], labels[~is_holdout])
    margins, kinds, labels = (
        trees.margins(feature_matrix[is_holdout]),
        kinds[is_holdout],
        labels[is_holdout],
    )
    calibration = PlattCalibration.fit(margins, labels)
    probabilities = calibration(margins)
    thresholds = {
        kind: find_precision_threshold(
            probabilities[kinds == kind], labels[kinds == kind], precision
        )
        for kind in KINDS
    }
    return PersonalDataDetector(CandidateModel(trees, calibration, thresholds))


def is_strict(span: Column) -> Column:
    """Return whether the span was matched by a strict rule."""
    return F.isnull(span.probability)


def _detect_spans(model: CandidateModel | None, texts: pa.Array) -> pa.Array:
    likely_spans = [[] for _ in range(len(texts))]
    for row_indices, spans, feature_matrix in (
        _iter_candidate_batches(texts) if model else ()
    ):
        probabilities = model.calibration(model.trees.margins(feature_matrix)).tolist()
        for row_index, span, probability in zip(row_indices, spans, probabilities):
            if probability >= model.thresholds[span.kind]:
                likely_spans[row_index].append((*span, probability))
    return pa.array(
        map(_resolve_span_overlaps, find_spans(texts, STRICT_RULES), likely_spans),
        _SPANS_ARROW_TYPE,
    )


def _iter_candidate_batches(
    texts: pa.Array,
) -> Iterator[tuple[tuple[int], tuple[Span], np.ndarray]]:
    """Yield the row indices, spans and features of all candidates in batches of bounded size."""

    def iter_candidates() -> Iterator[tuple[int, Span, list[int]]]:
        for row_index, loose_spans in enumerate(find_spans(texts, LOOSE_RULES)):
            text = texts[row_index].as_py() if loose_spans else ""
            yield from (
                (row_index, span, features(text, span))
                for span in expand_candidates(text, loose_spans)
            )

    candidates = iter_candidates()
    while batch := list(islice(candidates, CANDIDATES_PER_BATCH)):
        row_indices, spans, feature_vectors = zip(*batch)
        yield row_indices, spans, np.array(feature_vectors, np.uint8)


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ground_truth = {
            (row_index, Span(span["kind"], span["start"], span["end"]))
            for row_index, spans in enumerate(batch["spans"].to_pylist())
            for span in filter(None, spans or ())
        }
        for row_indices, spans, feature_matrix in _iter_candidate_batches(
            batch["text"]
        ):
            labelled = {
                "lot": batch["lot"].take(list(row_indices)),
                "start": [span.start for span in spans],
                "kind": [span.kind for span in spans],
                "label": [
                    candidate in ground_truth for candidate in zip(row_indices, spans)
                ],
                "values": list(map(bytes, feature_matrix)),
            }
            yield pa.record_batch(labelled)


def _resolve_span_overlaps(
    strict: list[Span], likely: list[tuple[str, int, int, float]]
) -> list[tuple]:
    """Keep all strict spans and add non-overlapping candidates, most probable and then longest first."""
    selected = [(*span, None) for span in strict]
    if not likely:
        return selected
    covered = np.zeros(max(end for _, _, end, _ in selected + likely), bool)
    for span in strict:
        covered[span.start : span.end] = True
    for kind, start, end, probability in sorted(
        likely, key=lambda c: (-c[3], c[1] - c[2])
    ):
        if not covered[start:end].any():
            covered[start:end] = True
            selected.append((kind, start, end, probability))
    return sorted(selected, key=lambda span: span[1])
