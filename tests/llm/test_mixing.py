"""Test the domain classifier on held-out texts and sampling rates against optimality conditions."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from loadwright.frames import create_literal_df
from loadwright.llm.domains import fit_domain_classifier
from loadwright.llm.mixing import fit_mixture
from tests.llm.corpus import DOCS_SCHEMA, make_edge_case_documents, generate_text
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id bigint, domain string"
DOMAINS = ("aa",) * 6 + ("bb",) * 3 + ("cc",)


def make_corpus(n_docs=600):
    """Generate documents, 60% in domain "aa", and append "cc" text to every seventh one."""
    rng = Random(9)
    texts = [generate_text(rng, 20 + i % 50, DOMAINS[i % 10]) for i in range(n_docs)]
    texts[::7] = [f"{text} {generate_text(rng, 40, 'cc')}" for text in texts[::7]]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [(i, DOMAINS[i % 10]) for i in range(300) if i % 7]
    labels += [*labels[:5], (None, "xx"), (3, None), (10**9, "xx")]
    docs = create_literal_df(spark, make_corpus() * 2, DOCS_SCHEMA)
    labels = create_literal_df(spark, labels, LABELS_SCHEMA)
    return fit_domain_classifier(docs, labels, max_examples=200)


def get_domain_tokens_and_rates(mixture):
    """Return the posterior-weighted token counts per domain and the sampling rate for each row."""
    rows = mixture.rates().collect()
    tokens = [
        [row.n_tokens * row.posteriors[d] for d in ("aa", "bb", "cc")] for row in rows
    ]
    return np.array(tokens), np.array([row.rate for row in rows])


def test_classifier_predicts_domain_of_held_out_documents(table, classifier):
    assert classifier.domains == ("aa", "bb", "cc")
    single_domain_df = table([row for row in make_corpus()[300:] if row[0] % 7])
    for i, (n_tokens, posteriors) in single_domain_df.select(
        "doc_id", classifier.membership()
    ).collect():
        assert n_tokens == 20 + i % 50 and sum(posteriors) == pytest.approx(1)
        assert posteriors[classifier.domains.index(DOMAINS[i % 10])] > 0.8


def test_expected_token_totals_match_feasible_targets(table, classifier):
    weights = {"aa": 1, "bb": 2, "cc": 2, "unknown": 5}
    mixture = fit_mixture(
        table(make_corpus()), classifier, weights, total_tokens=20_000
    )
    tokens, rates = get_domain_tokens_and_rates(mixture)
    assert rates @ tokens == pytest.approx([4000, 8000, 8000], abs=3)
    assert list(mixture.expected_tokens.values()) == pytest.approx(rates @ tokens)
    assert rates.min() >= 0
    sampled_tokens = mixture.rates().selectExpr("sum(copies * n_tokens)").first()[0]
    assert sampled_tokens == pytest.approx(20_000, rel=0.1)


def test_rates_are_optimal_when_bounds_are_active(table, classifier):
    mixture = fit_mixture(
        table(make_corpus()), classifier, {"bb": 1, "cc": 3}, 30_000, max_rate=2
    )
    tokens, rates = get_domain_tokens_and_rates(mixture)
    assert (rates.min(), rates.max()) == (0, 2)
    posteriors = tokens / tokens.sum(axis=1, keepdims=True)
    residual = np.linalg.solve(
        tokens.T @ posteriors, rates @ tokens - [0, 7500, 22_500]
    )
    assert np.abs(np.clip(rates - posteriors @ residual, 0, 2) - rates).mean() < 0.005


def test_sample_replicates_rows_by_copy_count(table, classifier):
    docs = table(make_corpus(100) + make_edge_case_documents())
    mixture = fit_mixture(docs, classifier, {"aa": 1, "bb": 2, "cc": 1.9})
    rates = mixture.rates(seed=3).collect()
    assert len(rates) == docs.count() and {0, 1, 2} <= {row.copies for row in rates}
    sampled_df = mixture.sample(seed=3)
    assert sampled_df.columns == docs.columns
    expected = Counter(row.doc_id for row in rates for _ in range(row.copies))
    assert Counter(row.doc_id for row in sampled_df.collect()) == expected


def test_rates_default_to_one_without_labels_or_tokens(table, classifier):
    docs = table(make_corpus(5))
    untrained_classifier = fit_domain_classifier(docs, table([], LABELS_SCHEMA))
    assert_same_rows(
        fit_mixture(docs, untrained_classifier, {"aa": 1}).sample(), docs.collect()
    )
    zero_token_mixture = fit_mixture(table([(1, None), (2, "")]), classifier, {"aa": 1})
    assert_same_rows(
        zero_token_mixture.rates().select("rate", "copies"), [(1.0, 1)] * 2
    )
    assert fit_mixture(table([]), classifier, {"aa": 1}).sample().collect() == []
    with pytest.raises(ValueError, match="not negative"):
        fit_mixture(docs, classifier, {"aa": -1})
