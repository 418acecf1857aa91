"""A text classifier that predicts domain probabilities, trained on labelled documents."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.columns import column
from loadwright.llm.ragged import RaggedArray, lengths_to_offsets
from loadwright.llm.rows import bounded_sample
from loadwright.llm.texts import (
    dictionary_encode_words,
    map_texts,
    to_struct_array,
    encode_word_suffixes,
    hash_words,
)
from loadwright.operators.skew import repartition_if_small

FEATURE_BITS = 16
# The first features encode a word's last byte, which captures markup and all-caps text.
ENDING_FEATURES = 256
MAX_DOMAINS = 256
SLICE_BYTES = 2 << 20
BATCH_EXAMPLES = 128
LEARNING_RATE = 2.0
L1_PENALTY = 0.003


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression on the square roots of hashed word frequencies."""

    domains: tuple[str, ...]
    weights: np.ndarray
    """Weight matrix with one row per domain and the bias in the last column."""

    def membership(self, text_column: str = "text") -> Column:
        """Classify each full text, returning a ``(n_tokens, posteriors)`` struct.

        Posteriors follow the order of ``domains``. Text is tokenized on ASCII whitespace; null or
        empty text has no tokens.
        """
        result_type = "n_tokens bigint, posteriors array<double>"
        return map_texts(
            partial(_predict_memberships, self.weights),
            result_type,
            text_column,
            SLICE_BYTES,
        )


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    domain_column: str = "domain",
    max_examples: int = 10_000,
    epochs: int = 8,
    seed: int = 0,
) -> DomainClassifier:
    """Train a domain classifier on ``docs`` joined to ``labels`` by ID.

    Samples up to ``max_examples`` labels and pairs each with one full text. Labels are
    deduplicated, and those with a null ID, a null domain or no matching document are skipped.
    If no labels remain, the classifier has no domains.
    """
    domain_labels = labels.select(
        column(id_column).alias("id"),
        column(domain_column).cast("string").alias("domain"),
    )
    sampled_labels = F.broadcast(
        bounded_sample(domain_labels.dropna().distinct(), max_examples, seed)
    )
    texts = (
        repartition_if_small(docs)
        .select(column(id_column), column(text_column))
        .toDF("id", "text")
    )
    bag_of_words = map_texts(
        _build_arrow_bags_of_words,
        "features array<int>, values array<float>",
        "text",
        SLICE_BYTES,
    )
    examples = (
        texts.join(sampled_labels, "id")
        .select("id", "domain", bag_of_words.alias("bag"))
        .groupBy("id", "domain")
        .agg(F.min("bag").alias("bag"))
        .select("id", "domain", "bag.*")
        .orderBy("id", "domain")
        .toArrow()
        .combine_chunks()
    )
    pa.default_memory_pool().release_unused()
    domains, targets = np.unique(examples["domain"].to_numpy(), return_inverse=True)
    if len(domains) > MAX_DOMAINS:
        raise ValueError(f"{domain_column} holds more than {MAX_DOMAINS} domains")

    features, values = (
        RaggedArray.from_lists(examples[name]) for name in ("features", "values")
    )
    weights = _train_softmax(
        features, values, np.eye(len(domains))[targets], epochs, seed
    )
    return DomainClassifier(tuple(domains), weights)


def classify(weights: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and posterior probabilities for each text in a batch."""
    n_tokens, features, values = _build_bags_of_words(texts)
    return n_tokens, _compute_posteriors(weights, features, values)


def _train_softmax(
    features: RaggedArray,
    values: RaggedArray,
    targets: np.ndarray,
    epochs: int,
    seed: int,
) -> np.ndarray:
    """Train softmax regression with AdaGrad and L1 regularization.

    AdaGrad quickly learns rare, domain-specific words; L1 shrinks uninformative weights to zero.
    """
    weights = np.zeros((targets.shape[1], (1 << FEATURE_BITS) + 1))
    squared_gradient_sum = np.full_like(weights, 1e-2)
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        order = rng.permutation(len(targets))
        for start in range(0, len(order), BATCH_EXAMPLES):
            batch_indices = order[start : start + BATCH_EXAMPLES]
            batch = features.take(batch_indices), values.take(batch_indices).values
            gradient = _compute_gradient(weights, *batch, targets[batch_indices])
            squared_gradient_sum += gradient**2
            step_sizes = LEARNING_RATE / np.sqrt(squared_gradient_sum)
            weights -= step_sizes * gradient
            weights -= np.clip(
                weights, -L1_PENALTY * step_sizes, L1_PENALTY * step_sizes
            )
    return weights


def _predict_memberships(weights: np.ndarray, texts: pa.Array) -> pa.Array:
    n_tokens, posteriors = classify(weights, texts)
    return to_struct_array(
        n_tokens=n_tokens, posteriors=RaggedArray.from_matrix(posteriors).to_lists()
    )


def _build_bags_of_words(texts: pa.Array) -> tuple[np.ndarray, RaggedArray, np.ndarray]:
    """Return the token count, distinct feature indices and feature values for each text."""
    word_ids, vocabulary = dictionary_encode_words(texts)
    hashes = hash_words(pc.utf8_lower(pc.ascii_trim(vocabulary, ".,;:!?")))
    buckets = (hashes % ((1 << FEATURE_BITS) - ENDING_FEATURES)).astype(
        np.int64
    ) + ENDING_FEATURES
    rows = word_ids.owners().astype(np.uint32) << FEATURE_BITS
    lookup_tables = buckets, encode_word_suffixes(vocabulary, 1)
    keys = np.concatenate(
        [rows | table.astype(np.uint32)[word_ids.values] for table in lookup_tables]
    )
    keys, counts = np.unique(keys, return_counts=True)
    rows, features = np.divmod(keys, 1 << FEATURE_BITS)
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    values = np.sqrt(counts / word_ids.lengths[rows]).astype(np.float32)
    return word_ids.lengths, RaggedArray(offsets, features.astype(np.int32)), values


def _build_arrow_bags_of_words(texts: pa.Array) -> pa.Array:
    _, features, values = _build_bags_of_words(texts)
    return to_struct_array(
        features=features.to_lists(), values=features.to_lists(pa.array(values))
    )


def _compute_posteriors(
    weights: np.ndarray, features: RaggedArray, values: np.ndarray
) -> np.ndarray:
    logits = np.empty((len(features), len(weights)))
    for domain, domain_weights in enumerate(weights):
        terms = RaggedArray(features.offsets, domain_weights[features.values] * values)
        logits[:, domain] = terms.sums() + domain_weights[-1]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _compute_gradient(
    weights: np.ndarray, features: RaggedArray, values: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    errors = _compute_posteriors(weights, features, values) - targets
    weighted_errors = errors[features.owners()].T * values
    weight_gradients = [
        np.bincount(features.values, row, 1 << FEATURE_BITS) for row in weighted_errors
    ]
    return np.c_[weight_gradients, errors.sum(axis=0)]
