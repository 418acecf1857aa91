"""Test PII detection and redaction. All addresses and numbers are synthetic test data."""

from __future__ import annotations

import time
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from loadwright.llm.boosting import (
    BoostedTrees,
    PlattCalibration,
    find_precision_threshold,
    sigmoid,
)
from loadwright.llm.personal_data import fit_detector
from loadwright.llm.personal_examples import EXAMPLE_SCHEMA, generate_synthetic_examples
from loadwright.llm.personal_formats import LOOSE_RULES, STRICT_RULES
from loadwright.llm.spans import find_spans
from tests.llm.corpus import make_edge_case_documents
from tests.llm.plain_rules import PII_RULES, reference_spans
from tests.support import assert_same_rows

REDACTIONS = {
    "🙂 é ann.lee@mail.example.org.": "🙂 é [EMAIL].",
    "write to ann [at] example [dot] org today": "write to [EMAIL] today",
    "from 192.0.2.7 and 2001:db8:85a3::8a2e:370:7334 alike": "from [IP] and [IP] alike",
    "it is 4111 1111 1111 1111 now": "it is [CARD] now",
    "my visa card 4111 1111 1111 1112 has a typo": "my visa card [CARD] has a typo",
    "try +1 (202) 555-0143 or (202) 555-0199 later": "try [PHONE] or [PHONE] later",
    "both +12025550143@example.org at once": "both [EMAIL] at once",
}
NON_PII_TEXTS = (
    "the order 4111111111111112 has shipped",
    "a bare 47369625730991 that fails the check",
    "on 2024-03-15 we released version 2.10.3",
    "ISBN 978-0-306-40615-7",
    "pi is 3.141592653589793 or so",
    "we met at 12:30:45 in the hall",
)


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def test_strict_rules_match_reference_implementation():
    rng = Random(10)
    fragments = [
        *"a.@+- ()é1",
        "255",
        "256",
        "007",
        "1.2",
        ".3",
        "b.c",
        "@x.y",
        "4111111111111111",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(20_000)
    ]
    detected = find_spans(pa.array(texts), STRICT_RULES)
    assert detected == [reference_spans(PII_RULES, text) for text in texts]
    assert {span.kind for spans in detected for span in spans} == set(PII_RULES)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a.", "a@", "+1", "1:", "(1", "a at "]
)
def test_long_repetitive_texts_take_linear_time(unit):
    start_time = time.process_time()
    find_spans(
        pa.array([unit * 100_000 + " @ a@b.c 1.1.1 +1"]), STRICT_RULES + LOOSE_RULES
    )
    assert time.process_time() - start_time < 5


def test_trees_learn_feature_interaction_and_calibration_recovers_parameters():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 20, (3000, 5))
    labels = (features[:, 0] > 12) ^ (features[:, 3] > 4)
    trees = BoostedTrees.fit(features[:2000], labels[:2000])
    assert ((trees.margins(features[2000:]) > 0) == labels[2000:]).all()

    margins = rng.normal(size=20_000)
    calibration = PlattCalibration.fit(
        margins, rng.random(20_000) < sigmoid(2 * margins - 1)
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx((2, -1), abs=0.1)


def test_selects_lowest_threshold_meeting_target_precision():
    probs = np.array([0.3, 0.6, 0.7, 0.8, 0.9])
    labels = np.array([1, 1, 0, 1, 1])
    assert [
        find_precision_threshold(probs, labels, target) for target in (0.75, 0.9)
    ] == [0.5, 0.8]
    assert find_precision_threshold(probs, 1 - labels, 0.9) == np.inf


def test_model_improves_recall_over_rules_with_high_precision(spark, detector):
    held_out = (
        generate_synthetic_examples(spark, 1500, seed=1)
        .select("spans", detector.spans())
        .collect()
    )
    true_spans = {(i, *span) for i, (spans, _) in enumerate(held_out) for span in spans}
    detected = {
        (i, *s[:3]): s.probability
        for i, (_, spans) in enumerate(held_out)
        for s in spans
    }
    model_spans = {
        span for span, probability in detected.items() if probability is not None
    }
    assert len(model_spans) > len(true_spans) / 2
    assert len(model_spans & true_spans) / len(model_spans) > 0.95
    assert len(detected.keys() & true_spans) / len(true_spans) > 0.93


def test_redaction_masks_only_pii(table, detector):
    long_prefix = "word " * 200_000
    cases = [
        *REDACTIONS.items(),
        (long_prefix + "a@example.org", long_prefix + "[EMAIL]"),
    ]
    cases += [(text, text) for text in NON_PII_TEXTS]
    docs = table(
        [(i, text) for i, (text, _) in enumerate(cases)] + make_edge_case_documents()
    )
    redacted_df = detector.redact(docs)
    assert redacted_df.columns == docs.columns
    expected = [
        (i, text) for i, (_, text) in enumerate(cases)
    ] + make_edge_case_documents()
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)
    assert detector.redact(table([])).collect() == []


@pytest.mark.parametrize(
    "examples", [[], [(None, None), ("call 202-555-0199", [None])]]
)
def test_falls_back_to_strict_rules_without_usable_examples(frame, table, examples):
    detector = fit_detector(frame(EXAMPLE_SCHEMA, *examples))
    redacted_df = detector.redact(table([(1, "a@example.org or 202-555-0199")]))
    assert redacted_df.first().text == "[EMAIL] or 202-555-0199"
