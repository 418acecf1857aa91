"""Language identification by kernel ridge regression on a string kernel.

A one-vs-rest regression is fitted per language. The kernel is approximated from a few hundred
landmark passages (the Nystroem method): tasks aggregate the normal equations, whose size depends
only on the landmarks. The solution is converted to one weight per n-gram and language, so a batch
of texts is scored with a single matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions.columns import column
from loadwright.llm.rows import pack_rows, deterministic_uniform, unpack_rows
from loadwright.llm.string_kernel import NgramSpectra
from loadwright.llm.tasks import sum_over_rows
from loadwright.llm.texts import (
    map_texts,
    to_struct_array,
    iter_text_slices,
    sanitise_text,
)
from loadwright.operators.skew import repartition_if_small
from loadwright.scratch import StagedFrame, stage

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_LANGUAGES = 1000
SLICE_BYTES = 128 << 10
# Components along which the landmarks barely vary are dropped from the approximation.
MIN_EIGENVALUE = 1e-5


@dataclass(frozen=True)
class KernelSettings:
    """Training hyperparameters. Landmark and example budgets are split evenly across languages."""

    longest_gram: int = 4
    n_landmarks: int = 256
    landmark_chars: int = 2000
    max_examples: int = 20_000
    """Maximum number of labelled rows to sample. Each sampled text is read in full."""
    ridge: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model; see :func:`fit_language_identifier`."""

    languages: tuple[str, ...]
    longest_gram: int
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, text_column: str = "text") -> Column:
        """Return a ``(language, score)`` struct column that depends only on each row's full text.

        The score is the top language's share of the positive regression outputs, between 0 and 1.
        Ties go to the language that sorts first. Null texts and texts without letters get ``und``
        with score 0, as do all texts if the model has no languages.
        """
        predict_fn = partial(
            _predict_languages,
            self.languages,
            self.longest_gram,
            self.grams,
            self.weights,
        )
        return map_texts(
            predict_fn, "language string, score double", text_column, SLICE_BYTES
        )

    def keep_identified(
        self,
        docs: DataFrame,
        text_column: str = "text",
        min_score: float = 0.5,
        languages: Collection[str] | None = None,
    ) -> DataFrame:
        """Filter to rows predicted as one of ``languages`` with a score of at least ``min_score``.

        All columns are preserved, and ``languages`` defaults to all of the model's languages. With
        that default, a model with no languages only drops texts without letters, as it cannot
        classify the rest.
        """
        if not self.languages and languages is None:
            return docs.where(sanitise_text(text_column).rlike(LETTER))
        predictions = pack_rows(
            repartition_if_small(docs), guess=self.predict(text_column)
        )
        is_allowed = F.col("guess.language").isin(
            *(self.languages if languages is None else languages)
        )
        return unpack_rows(
            predictions.where(is_allowed & (F.col("guess.score") >= min_score))
        )


def fit_language_identifier(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    settings: KernelSettings = KernelSettings(),
) -> LanguageIdentifier:
    """Train on rows with a language label and at least one letter, ignoring all other columns.

    Examples are deduplicated. If there are none, the returned model has no languages.
    """
    labelled = docs.select(
        sanitise_text(text_column).alias("text"),
        column(language_column).cast("string").alias("language"),
    ).where(F.isnotnull("language") & F.col("text").rlike(LETTER))
    keyed_docs = labelled.withColumn(
        "lot", deterministic_uniform(settings.seed, "text")
    )
    counts = keyed_docs.groupBy("language").agg(F.approx_count_distinct("lot"))
    counts = dict(counts.limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} holds more than {MAX_LANGUAGES} languages")
    if not counts:
        return LanguageIdentifier((), settings.longest_gram, np.empty(0), np.empty(0))

    languages = tuple(sorted(counts))
    with _sample_examples(keyed_docs, counts, settings.max_examples) as examples:
        landmarks = _select_landmarks(examples.frame, len(languages), settings)
        n = len(landmarks.scales)
        width = len(landmarks.scales) + len(languages)
        compute_terms = partial(
            _compute_normal_equations, landmarks, languages, settings.longest_gram
        )
        sums = sum_over_rows(
            repartition_if_small(examples.frame), compute_terms, n * width
        ).reshape(n, width)

    eigenvalues, eigenvectors = np.linalg.eigh(
        _compute_kernel(landmarks, landmarks, landmarks.presence())
    )
    above_threshold = eigenvalues > MIN_EIGENVALUE
    whitening = eigenvectors[:, above_threshold] / np.sqrt(eigenvalues[above_threshold])
    covariance = whitening.T @ sums[:, :n] @ whitening + settings.ridge * np.eye(
        above_threshold.sum()
    )
    landmark_weights = whitening @ np.linalg.solve(
        covariance, whitening.T @ sums[:, n:]
    )
    weights = landmarks.transposed_times(landmark_weights).astype(np.float32)
    return LanguageIdentifier(
        languages, settings.longest_gram, landmarks.grams, weights
    )


def _predict_languages(
    languages: tuple[str, ...],
    longest_gram: int,
    grams: np.ndarray,
    weights: np.ndarray,
    texts: pa.Array,
) -> pa.Array:
    if not languages:
        return to_struct_array(
            language=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
        )
    outputs = NgramSpectra.of(texts.to_pylist(), longest_gram).times(grams, weights)
    clipped_outputs = np.maximum(outputs, 0)
    scores = clipped_outputs.max(axis=1) / np.maximum(
        clipped_outputs.sum(axis=1), np.finfo(float).tiny
    )
    has_letter = pc.match_substring_regex(texts, LETTER)
    predicted_languages = pa.array(languages).take(outputs.argmax(axis=1))
    return to_struct_array(
        language=pc.if_else(has_letter, predicted_languages, UNDETERMINED),
        score=pc.if_else(has_letter, scores, 0.0),
    )


def _sample_examples(
    keyed_docs: DataFrame, counts: dict[str, int], max_examples: int
) -> StagedFrame:
    """Sample each language's distinct texts by lowest sampling key (``lot``), ranked in ``place``.

    Rows whose key is far too large to be selected are filtered out before the shuffle.
    """
    quota = max(1, max_examples // len(counts))
    cutoffs = [(1.25 * quota + 50) / max(1, count) for count in counts.values()]
    cutoff = F.map_from_arrays(F.lit(list(counts)), F.lit(cutoffs))[F.col("language")]
    rank = F.row_number().over(Window.partitionBy("language").orderBy("lot"))
    with stage(keyed_docs.where(F.col("lot") < cutoff).distinct()) as candidates:
        ranked_keys = candidates.frame.select("language", "lot", rank.alias("place"))
        sampled_keys = F.broadcast(ranked_keys.where(F.col("place") <= quota))
        return stage(candidates.frame.join(sampled_keys, ["language", "lot"]))


def _select_landmarks(
    examples: DataFrame, n_languages: int, settings: KernelSettings
) -> NgramSpectra:
    """Return the n-gram spectra of the middle passages of each language's top-ranked examples."""
    length = settings.landmark_chars
    passage = F.substring(
        "text", F.expr(f"int(greatest(0, len(text) - {length}) / 2) + 1"), length
    )
    top_examples = examples.where(
        F.col("place") <= -(-settings.n_landmarks // n_languages)
    )
    passages = sorted(row[0] for row in top_examples.select(passage).collect())
    return NgramSpectra.of(passages, settings.longest_gram)


def _compute_kernel(
    texts: NgramSpectra, landmarks: NgramSpectra, presence: np.ndarray
) -> np.ndarray:
    return texts.times(landmarks.grams, presence) * landmarks.scales


def _compute_normal_equations(
    landmarks: NgramSpectra,
    languages: tuple[str, ...],
    longest_gram: int,
    batch: pa.RecordBatch,
) -> Iterator[np.ndarray]:
    presence = landmarks.presence()
    for row_slice in iter_text_slices(batch["text"], SLICE_BYTES):
        texts, labels = (
            batch[name][row_slice].to_pylist() for name in ("text", "language")
        )
        kernel = _compute_kernel(
            NgramSpectra.of(texts, longest_gram), landmarks, presence
        )
        targets = np.eye(len(languages))[[languages.index(label) for label in labels]]
        yield (kernel.T @ np.hstack([kernel, targets])).ravel()
