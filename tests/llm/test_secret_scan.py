"""Test secret scanning. All credentials are synthetic test data and grant no access."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from loadwright.llm.randomness import (
    ENCODINGS,
    RandomnessTest,
    run_randomness_tests,
    infer_encoding,
)
from loadwright.llm.secret_scan import (
    STRICT_RULES,
    compute_fdr_thresholds,
    scan_for_secrets,
)
from loadwright.llm.spans import find_spans
from tests.llm.corpus import make_edge_case_documents, generate_text
from tests.llm.plain_rules import SECRET_RULES, reference_spans
from tests.support import assert_same_rows

NON_SECRET_STRINGS = (
    "getCustomerAccountBalanceById",
    "usr/local/share/applications",
    "MAXIMUM_NUMBER_OF_RETRIES_2",
    "internationalisations",
    "ABCDEF0123456789ABCDEF0123456789",
    "A00000000000000000000001",
    "12345678901234567890123",
    "-" * 40,
)


def random_token(rng: Random, encoding: str, length: int) -> str:
    return "".join(rng.choices("".join(ENCODINGS[encoding]), k=length))


def test_strict_rules_match_reference_implementation():
    rng = Random(11)
    fragments = [*"=: \"'é_", "Token", "apikey", "AKIA", "Z9" * 4, "0af" * 4, "abc"]
    fragments += ["to\N{KELVIN SIGN}en", "ſecret"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(20_000)
    ]
    detected = find_spans(pa.array(texts), STRICT_RULES)
    assert detected == [reference_spans(SECRET_RULES, text) for text in texts]
    assert {span.kind for spans in detected for span in spans} == set(SECRET_RULES)


def test_each_randomness_test_detects_its_target_pattern():
    rng = np.random.default_rng(0)
    noise = rng.integers(0, 8, 160)
    few_symbols = rng.choice([0, 7, 8, 15], 160)
    alternating = noise + np.tile([0, 8], 80)
    ascending = np.repeat(np.arange(16), 10)
    p_values = run_randomness_tests(
        np.array([few_symbols, noise, alternating, ascending]), [10, 6]
    )
    assert (np.diag(p_values) < 1e-6).all()
    assert p_values[3, 0] > 0.99 and p_values[2, 0] > 0.01


@pytest.mark.parametrize("encoding", ENCODINGS)
@pytest.mark.parametrize("length", [20, 300])
def test_random_tokens_have_uniform_p_values(encoding, length):
    rng = Random(length)
    tokens = [random_token(rng, encoding, length) for _ in range(2000)]
    assert infer_encoding("".join(tokens)) == encoding
    p_values = RandomnessTest().p_values(tokens, [encoding] * len(tokens))
    assert np.quantile(p_values, [0.1, 0.5, 0.9]) == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.06
    )


def test_thresholds_control_false_discovery_rate_per_stratum():
    rng = np.random.default_rng(1)
    key_p_values = rng.random(2000).round(3)
    word_p_values = (0.002 + rng.exponential(0.01, 50_000)).round(3)
    histogram = [("long", p, n) for p, n in Counter(key_p_values).items()]
    histogram += [
        ("short", p, n) for p, n in Counter([*key_p_values, *word_p_values]).items()
    ]
    thresholds = compute_fdr_thresholds(histogram, 0.05)
    false_pos = (word_p_values >= thresholds["short"]).sum()
    true_pos = (key_p_values >= thresholds["short"]).sum()
    assert false_pos / (false_pos + true_pos) < 0.07 and true_pos > 1800
    assert thresholds["long"] < 0.01 < thresholds["short"]


def test_flags_random_keys_but_not_ordinary_tokens(table):
    rng = Random(12)
    encodings = "base62", "base64", "base32"
    keys = [
        random_token(rng, encoding, n) for encoding in encodings for n in range(24, 64)
    ]
    identifiers = [
        generate_text(rng, 6, "aa").title().replace(" ", "") for _ in range(300)
    ]
    docs = [
        (i, f"é see {token} here")
        for i, token in enumerate([*keys, *NON_SECRET_STRINGS, *identifiers])
    ]
    flagged = dict(scan_for_secrets(table(docs)).where("size(spans) > 0").collect())
    assert sum(i < len(keys) for i in flagged) >= 0.95 * len(keys)
    assert sum(i >= len(keys) for i in flagged) <= 0.05 * len(flagged)
    assert not flagged.keys() & range(len(keys), len(keys) + len(NON_SECRET_STRINGS))
    assert all(
        [s[:3] for s in flagged[i]] == [("random", 6, len(docs[i][1]) - 5)]
        for i in flagged
    )


def test_edge_case_input_produces_only_strict_rule_spans(table):
    assignment = f'token = "{random_token(Random(13), "hex", 40)}"'
    rows = [
        (1, assignment),
        (1, assignment),
        (None, "w " * 300_000 + "PASSWORD: hunter2"),
    ]
    rows += [(2, "Z" * 1_200_000), *make_edge_case_documents()]
    scan_results = scan_for_secrets(table(rows)).collect()
    assert_same_rows(
        [(doc_id, [span[:3] for span in spans]) for doc_id, spans in scan_results],
        [(doc_id, reference_spans(SECRET_RULES, text)) for doc_id, text in rows],
    )
    assert scan_for_secrets(table([])).collect() == []
