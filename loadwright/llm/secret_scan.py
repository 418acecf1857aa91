"""Credential detection using regex rules for known formats and statistical randomness tests.

Random tokens have uniformly distributed p-values under :mod:`randomness`, while ordinary tokens
almost never exceed :data:`CLEARLY_RANDOM_P_VALUE`. The count above that value therefore predicts
the number of random tokens in any range below it, and any excess counts as false discoveries. The
threshold is lowered as far as the target false discovery rate (FDR) allows. The tests have more
power on long tokens, so each stratum (encoding and length bucket) gets its own threshold, estimated
from all distinct tokens in the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.columns import column
from loadwright.llm.randomness import RandomnessTest, infer_encoding
from loadwright.llm.spans import SpanRule, Span, find_spans
from loadwright.llm.tasks import CachedBroadcast
from loadwright.llm.texts import map_texts
from loadwright.operators.skew import repartition_if_small
from loadwright.scratch import stage

KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"
CLEARLY_RANDOM_P_VALUE = 0.1
MIN_P_VALUE = 0.002
BANDS_PER_DOUBLING = 2

_ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']? *[:=]"""
STRICT_RULES = (
    SpanRule(
        "assign",
        rf"""(?ai){_ASSIGNMENT} *["']?([A-Za-z0-9+/_.=-]+)""",
        f"(?i){_ASSIGNMENT}",
        lambda match: len(match[2]) >= 6,
    ),
    SpanRule("access", "AKIA[A-Z0-9]{16,}", "AKIA"),
    SpanRule("hex", "[0-9a-f]{24,}", "[0-9a-f]{24}"),
)

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "p_value": pa.float64(),
}
_TOKEN_FIELDS = {"stratum": pa.string(), "token": pa.int64(), "is_new": pa.bool_()}
_SCAN_RESULT_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, p_value: double, "
    "stratum: string, token: bigint, is_new: boolean>>"
)


def scan_for_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    false_discovery_rate: float = 0.05,
    min_length: int = 20,
) -> DataFrame:
    """Scan documents for secrets and return ``(doc_id, spans)`` for every input row.

    Each span is ``(kind, start, end, p_value)``, with code point offsets and an exclusive end.
    Spans are ordered by start, then kind. Rule matches are always reported and have a null p-value.
    A ``random`` span is a token of at least ``min_length`` characters that passed the randomness
    tests and is not already fully covered by rule matches.

    Texts are scanned in full, and null or empty texts have no spans. Rows with null or duplicate
    ids are processed normally, and duplicate tokens count once when estimating thresholds. Empty
    input produces empty output, and other columns are ignored. Secret values are never written out.
    """
    if not 8 <= min_length <= 1000:
        raise ValueError("min_length must lie between 8 and 1000")
    pattern = f"[A-Za-z0-9+/_-]{{{min_length},}}"
    test = CachedBroadcast(docs.sparkSession, RandomnessTest())
    findings = map_texts(
        partial(_scan_texts, SpanRule(RANDOM_KIND, pattern, pattern), test),
        _SCAN_RESULT_TYPE,
        text_column,
    )
    scanned_df = repartition_if_small(docs).select(
        column(id_column).alias("doc_id"), findings.alias("found")
    )
    scanned_df = stage(scanned_df).frame

    tokens_df = scanned_df.select(F.inline("found")).where("p_value IS NOT NULL")
    # P-values are ranks among a fixed number of simulations, which bounds the histogram's size.
    histogram = (
        tokens_df.groupBy("stratum", "p_value").agg(F.count_distinct("token")).collect()
    )
    thresholds = compute_fdr_thresholds(histogram, false_discovery_rate)
    threshold_map = F.create_map(
        *(F.lit(x) for pair in thresholds.items() for x in pair)
    )
    threshold_map = threshold_map.cast("map<string, double>")

    def should_report(span: Column) -> Column:
        return is_strict(span) | (
            span.is_new & (span.p_value >= threshold_map[span.stratum])
        )

    spans = F.transform(
        F.filter("found", should_report), lambda span: span.dropFields(*_TOKEN_FIELDS)
    )
    return scanned_df.select("doc_id", spans.alias("spans"))


def is_strict(span: Column) -> Column:
    """Return whether the span came from a strict rule rather than the randomness test."""
    return F.isnull(span.p_value)


def compute_fdr_thresholds(
    histogram: Iterable[tuple[str, float, int]], max_fdr: float
) -> Mapping[str, float]:
    """Return the minimum p-value at which a token is classified as random, per stratum.

    ``histogram`` holds ``(stratum, p_value, count)`` rows. The number of random tokens comes from
    Storey's estimator. Among tokens at or above the threshold, the fraction in excess of the
    predicted count is at most ``max_fdr``.
    """
    strata = defaultdict(list)
    for stratum, p_value, count in histogram:
        strata[stratum].append((p_value, count))
    thresholds = {}
    for stratum, entries in strata.items():
        p_values, counts = np.array(sorted(entries, reverse=True)).T
        n_random = (counts[p_values >= CLEARLY_RANDOM_P_VALUE].sum() + 1) / (
            1 - CLEARLY_RANDOM_P_VALUE
        )
        estimated_fdr = 1 - n_random * (1 - p_values) / np.cumsum(counts)
        thresholds[stratum] = float(
            p_values[estimated_fdr <= max_fdr].min(initial=CLEARLY_RANDOM_P_VALUE)
        )
    return thresholds


def _scan_texts(
    runs: SpanRule, test: CachedBroadcast[RandomnessTest], texts: pa.Array
) -> pa.Array:
    """Return each text's strict rule matches and candidate tokens with p >= ``MIN_P_VALUE``."""
    candidates = list(map(_extract_tokens, texts, find_spans(texts, [runs])))
    encodings = {
        token: infer_encoding(token)
        for doc_tokens in candidates
        for token in doc_tokens.values()
    }
    tokens = [token for token, encoding in encodings.items() if encoding]
    p_values = test.value.p_values(tokens, [encodings[token] for token in tokens])
    scored_tokens = {
        token: {
            "p_value": p_value,
            "stratum": f"{encodings[token]} {int(BANDS_PER_DOUBLING * np.log2(len(token)))}",
            "token": xxhash.xxh3_64_intdigest(token.encode()) >> 1,
        }
        for token, p_value in zip(tokens, p_values.tolist())
        if p_value >= MIN_P_VALUE
    }
    findings = map(
        partial(_merge_spans, scored_tokens),
        find_spans(texts, STRICT_RULES),
        candidates,
    )
    return pa.array(findings, pa.list_(pa.struct(_SPAN_FIELDS | _TOKEN_FIELDS)))


def _extract_tokens(text: pa.Scalar, spans: list[Span]) -> dict[Span, str]:
    full_text = text.as_py() if spans else ""
    return {span: full_text[span.start : span.end] for span in spans}


def _merge_spans(
    judged: dict[str, dict], strict: list[Span], tokens: dict[Span, str]
) -> list[dict]:
    covered = np.zeros(max((span.end for span in strict), default=0), bool)
    for span in strict:
        covered[span.start : span.end] = True
    findings = [span._asdict() for span in strict]
    for span, token in tokens.items():
        if token in judged:
            is_new = bool(covered[span.start : span.end].sum() < len(token))
            findings.append({**span._asdict(), **judged[token], "is_new": is_new})
    return sorted(findings, key=lambda span: span["start"])
