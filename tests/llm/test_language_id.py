"""Test the string kernel against n-gram sets and the language identifier on held-out texts."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
import regex

from loadwright.llm import string_kernel
from loadwright.llm.language_id import KernelSettings, fit_language_identifier
from loadwright.llm.string_kernel import NgramSpectra
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def grams(text):
    normalised = regex.sub(
        r"[^\p{L}\p{M}]+", " ", "".join(c.lower()[0] for c in f" {text} ")
    )
    return {
        normalised[i : i + n]
        for n in range(1, 5)
        for i in range(len(normalised) - n + 1)
    }


def cosine_kernel(left, right):
    left, right = list(map(grams, left)), list(map(grams, right))
    return np.array(
        [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in right] for a in left]
    )


def make_labelled_documents(seed, n_per_lang, n_words):
    rng = Random(seed)
    return [
        (i, generate_text(rng, n_words, lang), lang)
        for i, lang in enumerate([*SYLLABLES] * n_per_lang)
    ]


@pytest.mark.parametrize("stretch", [17, 1 << 19])
def test_kernel_counts_shared_ngrams(monkeypatch, stretch):
    monkeypatch.setattr(string_kernel, "CHARACTERS_AT_ONCE", stretch)
    texts = [
        *EDGE_CASE_TEXTS[1:-1],
        *(text for _, text, _ in make_labelled_documents(0, 2, 30)),
    ]
    landmarks = NgramSpectra.of(texts[::2], 4)
    similarities = (
        NgramSpectra.of(texts, 4).times(landmarks.grams, landmarks.presence())
        * landmarks.scales
    )
    assert similarities == pytest.approx(cosine_kernel(texts, texts[::2]))


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(table):
    examples = make_labelled_documents(1, 5, 20)
    texts = [text for _, text, _ in examples]
    mixed_texts = [f"{a[:60]} {b[:30]}" for a, b in zip(texts, texts[1:])]
    weights = np.linalg.solve(
        cosine_kernel(texts, texts) + 0.1 * np.eye(15), np.tile(np.eye(3), (5, 1))
    )
    raw_scores = cosine_kernel(mixed_texts, texts) @ weights
    clipped_scores = np.maximum(raw_scores, 0)

    model = fit_language_identifier(table(examples + examples[:4], LABELLED_SCHEMA))
    predictions = (
        table(list(enumerate(mixed_texts)))
        .select("doc_id", model.predict())
        .orderBy("doc_id")
    )
    languages, scores = zip(*(prediction for _, prediction in predictions.collect()))
    assert list(languages) == [
        [*SYLLABLES][lang_index] for lang_index in raw_scores.argmax(axis=1)
    ]
    assert scores == pytest.approx(
        clipped_scores.max(axis=1) / clipped_scores.sum(axis=1), abs=1e-4
    )


def test_learns_rare_language_from_bounded_sample(table):
    rng = Random(2)
    majority_rows = [(i, generate_text(rng, 30), "aa") for i in range(1000)]
    invalid_rows = [(1, None, "xx"), (2, "123", "xx"), (None, "text", None)]
    settings = KernelSettings(n_landmarks=24, max_examples=90)
    model = fit_language_identifier(
        table(
            majority_rows + make_labelled_documents(3, 12, 30) + invalid_rows,
            LABELLED_SCHEMA,
        ),
        settings=settings,
    )
    assert model.languages == tuple(SYLLABLES)
    long_prefix_row = (0, "1 " * 400_000 + generate_text(rng, 20, "bb"), "bb")
    held_out = table(
        [*make_labelled_documents(4, 50, 6), long_prefix_row], LABELLED_SCHEMA
    )
    predictions = held_out.select("lang", model.predict()).collect()
    assert all(lang == prediction.language for lang, prediction in predictions)


def test_texts_without_letters_are_undetermined_and_filtered_out(table):
    model = fit_language_identifier(
        table(make_labelled_documents(5, 10, 30), LABELLED_SCHEMA)
    )
    rows = [*make_edge_case_documents(), (1, generate_text(Random(0), 20, "cc"))]
    docs = table(rows)
    for text, (language, score) in docs.select("text", model.predict()).collect():
        assert (language == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= score <= (language != "und")
    identified_df = model.keep_identified(docs, min_score=0)
    assert identified_df.columns == docs.columns
    rows_with_letters = [row for row in rows if any(map(str.isalpha, row[1] or ""))]
    assert_same_rows(identified_df.select("doc_id", "text"), rows_with_letters)
    assert_same_rows(
        model.keep_identified(docs, "text", 0.9, ["cc"]).select("doc_id"), [(1,)]
    )


def test_empty_tables(table):
    model = fit_language_identifier(table([], LABELLED_SCHEMA))
    assert tuple(table([(1, "text")]).select(model.predict()).first()[0]) == (
        "und",
        0.0,
    )
    assert model.keep_identified(table([])).collect() == []
