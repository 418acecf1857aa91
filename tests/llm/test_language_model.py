"""Test the hidden Markov model against path enumeration and scores against a Python reference."""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from loadwright.llm.hmm import HiddenMarkovModel
from loadwright.llm.language_model import fit_language_model
from loadwright.llm.ragged import RaggedArray
from loadwright.llm.vocabulary import SUFFIX_BUCKETS
from tests.llm.corpus import make_edge_case_documents, reference_tokenize, generate_text
from tests.support import assert_same_rows, physical_plan

SEQUENCES = [[0, 3], [2], [1, 1, 0, 3, 2], [3, 0, 0]]


def to_ragged(sequences):
    return RaggedArray.from_lists(pa.array(sequences))


def random_model():
    dirichlet = np.random.default_rng(0).dirichlet
    return HiddenMarkovModel(
        dirichlet([1] * 3), dirichlet([1] * 3, 3), dirichlet([1] * 4, 3)
    )


def path_probabilities(model, sequence):
    return {
        path: model.initial[path[0]]
        * math.prod(model.transitions[transition] for transition in pairwise(path))
        * math.prod(model.emissions[emission] for emission in zip(path, sequence))
        for path in product(range(3), repeat=len(sequence))
    }


def test_forward_algorithm_sums_over_all_paths():
    model = random_model()
    expected = [
        math.log10(sum(path_probabilities(model, s).values())) for s in SEQUENCES
    ]
    assert model.log10_likelihoods(to_ragged(SEQUENCES)) == pytest.approx(expected)


def test_expected_counts_match_path_enumeration():
    model = random_model()
    initial_counts = np.zeros(3)
    transition_counts = np.zeros((3, 3))
    emission_counts = np.zeros((3, 4))
    for sequence in SEQUENCES:
        paths = path_probabilities(model, sequence)
        for path, probability in paths.items():
            weight = probability / sum(paths.values())
            initial_counts[path[0]] += weight
            np.add.at(transition_counts, (list(path[:-1]), list(path[1:])), weight)
            np.add.at(emission_counts, (list(path), sequence), weight)
    expected = np.r_[initial_counts, transition_counts.ravel(), emission_counts.ravel()]
    assert model.expected_counts(to_ragged(SEQUENCES)) == pytest.approx(expected)


def test_scores_match_per_word_reference(table):
    rng = Random(3)
    train_rows = [
        (i, generate_text(rng, 40)) for i in range(30)
    ] + make_edge_case_documents()[:9]
    eval_rows = (
        train_rows + make_edge_case_documents() + [(77, generate_text(rng, 50, "bb"))]
    )
    model = fit_language_model(
        table(train_rows), n_states=3, iterations=2, symbol_words=8, frequent_words=40
    )

    counts = Counter(
        word for _, text in train_rows for word in [*reference_tokenize(text), ""]
    )
    top_words = sorted(counts, key=lambda word: (-counts[word], word))[:8]

    def to_symbol(word):
        suffix_bucket = int.from_bytes(word.encode()[-3:], "big") % SUFFIX_BUCKETS
        return (
            SUFFIX_BUCKETS + top_words.index(word)
            if word in top_words
            else suffix_bucket
        )

    symbol_counts = Counter(
        {suffix_bucket: 0.1 for suffix_bucket in range(SUFFIX_BUCKETS)}
    )
    for word, count in counts.items():
        symbol_counts[to_symbol(word)] += count + 0.1

    def compute_expected_row(doc_id, text):
        words = [*reference_tokenize(text), ""]
        smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
        state_probs, score = model.states.initial, 0.0
        for word in words:
            joint = state_probs * model.states.emissions[:, to_symbol(word)]
            score += math.log10(
                joint.sum() * (counts[word] + 0.1) / symbol_counts[to_symbol(word)]
            )
            state_probs = joint / joint.sum() @ model.states.transitions
        unigram_score = sum(
            math.log10((counts[word] + 0.1) / smoothed_total) for word in words
        )
        return (
            doc_id,
            len(words),
            sum(word in counts for word in words),
            unigram_score,
            score,
        )

    assert (model.vocabulary.n_tokens, model.vocabulary.n_words) == (
        counts.total(),
        len(counts),
    )
    assert_same_rows(
        model.score(table(eval_rows)), [compute_expected_row(*row) for row in eval_rows]
    )


def test_hidden_states_learn_languages_regardless_of_partitioning(table):
    rng = Random(4)
    rows = [
        (i, generate_text(rng, 120, language))
        for i, language in enumerate(["aa", "bb"] * 40)
    ]
    single_partition_model, multi_partition_model = (
        fit_language_model(
            table(rows[:60]).repartition(n), iterations=3, segment_tokens=50
        )
        for n in (1, 5)
    )
    assert single_partition_model.states.emissions == pytest.approx(
        multi_partition_model.states.emissions
    )
    for row in single_partition_model.score(table(rows[60:])).collect():
        assert row.score > row.unigram_score + 0.1 * row.n_tokens


def test_skewed_long_word_lookup_is_split_across_tasks(table, no_broadcast):
    docs = table([(i, "x" * 100) for i in range(3000)])
    scores = fit_language_model(docs, iterations=1).score(docs)
    assert "_left_lane" in physical_plan(scores)
    expected_per_doc = 2, 2, 2 * math.log10(3000.1 / 6000.3)
    assert_same_rows(
        scores.drop("score"), [(i, *expected_per_doc) for i in range(3000)]
    )


def test_empty_tables(table):
    model = fit_language_model(table([]), iterations=1)
    assert model.score(table([])).collect() == []
    expected = (1, 3, 0, 0.0, -3 * math.log10(SUFFIX_BUCKETS))
    assert_same_rows(model.score(table([(1, "never seen")])), [expected])
