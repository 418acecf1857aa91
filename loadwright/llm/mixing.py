"""Resample a corpus to match target domain weights, using soft domain assignments.

A document with ``t`` tokens and posteriors ``p``, sampled at rate ``r``, contributes an expected
``r * t * p`` tokens to the domains. Accelerated projected gradient descent fits a non-negative
sampling rate per document so that the totals match the targets in the least-squares sense.
Residuals are preconditioned with the inverse of the domain overlap matrix, so a step size of 1 is
appropriate regardless of how similar the domains are.

A document's rate is derived from its posteriors and the few values broadcast at each step. Tasks
replay those steps, so rates are never stored or collected and failed tasks can be retried safely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.domains import SLICE_BYTES, DomainClassifier, classify
from loadwright.llm.ragged import RaggedArray
from loadwright.llm.rows import pack_rows, row_key, deterministic_uniform, unpack_rows
from loadwright.llm.tasks import sum_over_rows
from loadwright.llm.texts import map_texts, make_arrow_udf
from loadwright.operators.skew import repartition_if_small
from loadwright.scratch import stage

ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class DescentHistory:
    """The momentum and per-domain residual of each gradient descent step."""

    initial_rate: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Replay the steps to compute each document's sampling rate from its posteriors."""
        prev_rates = rates = np.full(len(posteriors), self.initial_rate)
        for momentum, residual in self.steps:
            unclipped = (
                rates
                + momentum * (rates - prev_rates)
                - (posteriors * residual).sum(axis=1)
            )
            prev_rates = rates
            rates = np.clip(unclipped, 0, self.max_rate)
        return rates


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates for one corpus; see :func:`fit_mixture`."""

    docs: DataFrame
    id_column: str
    text_column: str
    classifier: DomainClassifier
    memberships: DataFrame
    path: DescentHistory
    target_tokens: Mapping[str, float]
    expected_tokens: Mapping[str, float]
    """Differs from ``target_tokens`` when the targets are infeasible within the rate bounds."""

    def rates(self, seed: int = 0) -> DataFrame:
        """Return ``(doc_id, n_tokens, posteriors, rate, copies)`` for every row.

        ``posteriors`` is a map keyed by domain. ``copies`` is the stochastically rounded rate, so
        its expected value equals the rate. Rounding is deterministic for a given seed and row.
        """
        domains = F.lit(list(self.classifier.domains)).cast("array<string>")
        rate = make_arrow_udf(
            partial(_compute_rates_from_posteriors, self.path), "double"
        )("membership.posteriors")
        return self.memberships.withColumn("rate", rate).select(
            F.col("key.id").alias("doc_id"),
            "membership.n_tokens",
            F.map_from_arrays(domains, "membership.posteriors").alias("posteriors"),
            "rate",
            _sample_copy_count(seed).alias("copies"),
        )

    def sample(self, seed: int = 0) -> DataFrame:
        """Return each row, with all its columns, repeated ``copies`` times; see :meth:`rates`.

        The texts are reclassified to avoid shuffling them.
        """
        compute_rates = partial(
            _compute_rates_from_texts, self.classifier.weights, self.path
        )
        packed = pack_rows(
            repartition_if_small(self.docs),
            key=row_key(self.id_column, self.text_column),
            rate=map_texts(compute_rates, "double", self.text_column, SLICE_BYTES),
        )
        return unpack_rows(
            packed.select(
                "row", F.explode(F.array_repeat(F.lit(0), _sample_copy_count(seed)))
            )
        )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> Mixture:
    """Fit sampling rates in ``[0, max_rate]`` over all rows to match relative domain ``weights``.

    Domains without a weight get a target of zero. Weights of domains unknown to the classifier are
    redistributed among the others. If ``total_tokens`` is omitted, the highest-weighted domain
    keeps its token count. Optimisation stops once every domain is within ``tolerance`` of its
    target, as a fraction of the total, or the loss plateaus.

    Null and empty texts have no tokens and do not affect the totals. Rows with null or duplicate
    ids are counted normally, and identical texts get identical rates. If there are no tokens or no
    known domain has a weight, every rate is 1. Other columns are ignored.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()) or max_rate <= 0:
        raise ValueError(
            "weights must be finite and not negative, and max_rate positive"
        )
    key = row_key(id_column, text_column)
    membership = classifier.membership(text_column)
    classified = repartition_if_small(docs).select(
        key.alias("key"), membership.alias("membership")
    )
    classified = stage(classified, rows=F.count("*"))
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, classified.metrics["rows"] // ROWS_PER_TASK)
    corpus = classified.frame.select("membership.*").coalesce(n_partitions)

    n_domains = len(classifier.domains)
    overlap = sum_over_rows(
        corpus, _compute_overlap_terms, n_domains * n_domains
    ).reshape(n_domains, n_domains)
    domain_tokens = overlap.sum(axis=1)
    proportions = np.array(
        [weights.get(domain, 0.0) for domain in classifier.domains], float
    )
    history, targets, totals = (
        DescentHistory(1.0, max_rate),
        domain_tokens,
        domain_tokens,
    )
    if domain_tokens.any() and proportions.any():
        proportions /= proportions.sum()
        default_total = domain_tokens[proportions.argmax()] / proportions.max()
        targets = proportions * (
            default_total if total_tokens is None else total_tokens
        )
        history, totals = _run_nesterov_descent(
            corpus, overlap, targets, max_rate, tolerance, max_steps
        )
    by_domain = (dict(zip(classifier.domains, x.tolist())) for x in (targets, totals))
    return Mixture(
        docs, id_column, text_column, classifier, classified.frame, history, *by_domain
    )


def _run_nesterov_descent(
    corpus: DataFrame,
    overlap: np.ndarray,
    targets: np.ndarray,
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> tuple[DescentHistory, np.ndarray]:
    """Run Nesterov's method with adaptive restart, resetting momentum when the loss increases."""
    preconditioner = np.linalg.pinv(overlap, rcond=1e-9, hermitian=True)
    history = DescentHistory(min(targets.sum() / overlap.sum(), max_rate), max_rate)
    prev_totals = totals = history.initial_rate * overlap.sum(axis=1)
    abs_tolerance = tolerance * targets.sum()
    steps_since_restart = 0
    while (
        len(history.steps) < max_steps
        and np.abs(totals - targets).max() > abs_tolerance
    ):
        momentum = steps_since_restart / (steps_since_restart + 3)
        residual = preconditioner @ (
            totals + momentum * (totals - prev_totals) - targets
        )
        history = replace(history, steps=(*history.steps, (momentum, residual)))
        prev_totals, totals = totals, sum_over_rows(
            corpus, partial(_compute_token_total_terms, history), len(targets)
        )
        prev_loss, loss = (
            (x - targets) @ preconditioner @ (x - targets)
            for x in (prev_totals, totals)
        )
        if 0 <= prev_loss - loss <= tolerance * prev_loss:
            break
        steps_since_restart = steps_since_restart + 1 if loss < prev_loss else 0
    return history, totals


def _to_posterior_matrix(posteriors: pa.Array) -> np.ndarray:
    rows = RaggedArray.from_lists(posteriors)
    return rows.values.reshape(len(rows), rows.lengths.max(initial=0))


def _compute_rates_from_posteriors(
    path: DescentHistory, posteriors: pa.Array
) -> pa.Array:
    return pa.array(path.rates(_to_posterior_matrix(posteriors)), pa.float64())


def _compute_rates_from_texts(
    weights: np.ndarray, path: DescentHistory, texts: pa.Array
) -> pa.Array:
    return pa.array(path.rates(classify(weights, texts)[1]), pa.float64())


def _sample_copy_count(seed: int) -> Column:
    return F.floor(F.col("rate") + deterministic_uniform(seed, "key")).cast("int")


def _compute_overlap_terms(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    posteriors = _to_posterior_matrix(batch["posteriors"])
    yield ((posteriors.T * batch["n_tokens"].to_numpy()) @ posteriors).ravel()


def _compute_token_total_terms(
    path: DescentHistory, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    posteriors = _to_posterior_matrix(batch["posteriors"])
    yield (path.rates(posteriors) * batch["n_tokens"].to_numpy()) @ posteriors
