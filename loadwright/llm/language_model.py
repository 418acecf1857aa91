"""Score texts with a hidden Markov language model trained on the corpus itself.

Hidden states emit symbols. Each of the most frequent words has its own symbol. Any other word is
generated in two steps: a state emits its suffix bucket, and the word is drawn from that bucket in
proportion to its smoothed count. The model therefore covers the full vocabulary, which stays in a
distributed table, while the part held in task memory has a fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.columns import column
from loadwright.llm.hmm import HiddenMarkovModel
from loadwright.llm.ragged import RaggedArray, bounded_slices, concat_ranges
from loadwright.llm.tasks import CachedBroadcast, sum_over_rows
from loadwright.llm.texts import map_texts, lookup_word_indices, to_struct_array
from loadwright.llm.vocabulary import (
    SUFFIX_BUCKETS,
    Vocabulary,
    get_suffix_buckets,
    tokenize_texts,
)
from loadwright.operators.joins import join_tables
from loadwright.operators.skew import repartition_if_small
from loadwright.scratch import stage

SYMBOL_TYPE = "<u2"
MAX_SYMBOL_WORDS = (1 << 16) - SUFFIX_BUCKETS
# Words below this count are modelled better by their suffix bucket.
MIN_SYMBOL_COUNT = 5
# Mean emission pseudocount per state and symbol, distributed by overall symbol frequency.
EMISSION_PRIOR = 0.3
# Limit on tokens * states per forward-backward pass, which stores three values per cell.
CELLS_PER_BATCH = 3_000_000


@dataclass(frozen=True)
class Alphabet:
    """Word-to-symbol mapping. Suffix buckets come first, then words with their own symbol."""

    words: pa.Array
    """The frequent words. Their counts are broadcast; other counts are looked up with a join."""
    counts: np.ndarray
    weights: np.ndarray
    """The smoothed count of each symbol. Each suffix bucket reserves mass for one unseen word."""

    @classmethod
    def of(
        cls,
        vocabulary: Vocabulary,
        symbol_words: int,
        frequent_words: int,
        smoothing: float,
    ) -> Alphabet:
        """Build an alphabet from a vocabulary."""
        words, counts = vocabulary.most_frequent(max(symbol_words, frequent_words))
        n_word_symbols = min(symbol_words, int((counts >= MIN_SYMBOL_COUNT).sum()))
        word_counts = counts[:n_word_symbols]
        buckets = get_suffix_buckets(words[:n_word_symbols])
        bucket_tokens = vocabulary.tokens_by_ending - np.bincount(
            buckets, word_counts, SUFFIX_BUCKETS
        )
        bucket_words = vocabulary.words_by_ending - np.bincount(
            buckets, minlength=SUFFIX_BUCKETS
        )
        return cls(
            words,
            counts,
            np.r_[
                bucket_tokens + smoothing * (bucket_words + 1), word_counts + smoothing
            ],
        )

    def symbols(self, words: pa.Array) -> np.ndarray:
        """Return the symbol id for each word in an array of distinct words."""
        ranks = lookup_word_indices(
            words, self.words[: len(self.weights) - SUFFIX_BUCKETS]
        )
        symbols = np.where(
            ranks >= 0, SUFFIX_BUCKETS + ranks, get_suffix_buckets(words)
        )
        return symbols.astype(SYMBOL_TYPE)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model; see :func:`fit_language_model`."""

    vocabulary: Vocabulary
    alphabet: CachedBroadcast[Alphabet]
    states: HiddenMarkovModel
    smoothing: float

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return ``(doc_id, n_tokens, n_known, unigram_score, score)`` for every row.

        ``score`` is the exact log10 probability of the full text, without truncation, and
        ``unigram_score`` is its log10 probability under a smoothed unigram model. A null or empty
        text contains only the end token. Rows with null or duplicate ids are scored normally,
        empty input produces empty output, and other columns are ignored.
        """
        score_struct = map_texts(
            partial(_score_texts, self.alphabet, self.states, self.smoothing),
            "n_tokens bigint, n_known bigint, log_counts double, score double, rare array<string>",
            text_column,
        )
        scored = repartition_if_small(docs).select(
            column(id_column).alias("doc_id"), score_struct.alias("s")
        )
        scored = stage(
            scored.selectExpr("monotonically_increasing_id() AS row", "doc_id", "s.*")
        ).frame

        # All rare words were scored as unseen; correct the scores for those in the vocabulary.
        correction = F.sum(F.log10(F.col("count") / self.smoothing + 1))
        # The join key may be skewed: a very long word, or one rare in training, can be in most texts.
        rare_words = scored.select("row", F.explode("rare").alias("word"))
        row_corrections = (
            join_tables(
                rare_words,
                self.vocabulary.table.drop("ending"),
                ["word"],
                unique_right=True,
            )
            .groupBy("row")
            .agg(F.count("*").alias("n_seen"), correction.alias("gain"))
        )
        smoothed_total = self.vocabulary.n_tokens + self.smoothing * (
            self.vocabulary.n_words + 1
        )
        log_counts = F.col("log_counts") + F.zeroifnull("gain")
        return scored.join(row_corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("n_seen")).alias("n_known"),
            (log_counts - F.col("n_tokens") * math.log10(smoothed_total)).alias(
                "unigram_score"
            ),
            (F.col("score") + F.zeroifnull("gain")).alias("score"),
        )


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    n_states: int = 8,
    iterations: int = 6,
    symbol_words: int = 16_384,
    frequent_words: int = 262_144,
    segment_tokens: int = 512,
    smoothing: float = 0.1,
    seed: int = 0,
) -> LanguageModel:
    """Train on the full corpus with Baum-Welch, summing expected counts across partitions.

    Tokenization splits on ASCII whitespace, lowercases A-Z and appends one end token per text.
    For training only, texts are split into consecutive segments of ``segment_tokens`` to bound
    task memory. Null texts are treated as empty and rows are not deduplicated. With empty input,
    all symbols are equally likely. ``frequent_words`` affects performance but not results.
    """
    if not 0 <= symbol_words <= MAX_SYMBOL_WORDS:
        raise ValueError(f"symbol_words must lie between 0 and {MAX_SYMBOL_WORDS}")
    if min(n_states, segment_tokens, smoothing) <= 0:
        raise ValueError("n_states, segment_tokens and smoothing must be positive")
    texts = repartition_if_small(docs.select(column(text_column)))
    vocabulary = Vocabulary.count(texts, text_column)
    alphabet = Alphabet.of(vocabulary, symbol_words, frequent_words, smoothing)
    broadcast_alphabet = CachedBroadcast(docs.sparkSession, alphabet)

    hmm = HiddenMarkovModel.near(alphabet.weights, n_states, seed)
    prior = EMISSION_PRIOR * alphabet.weights / alphabet.weights.mean()
    symbols = map_texts(
        partial(_encode_texts, broadcast_alphabet), "binary", text_column
    )
    with stage(texts.select(symbols.alias("symbols"))) as sequences:
        for _ in range(iterations):
            e_step = partial(_compute_expected_counts, hmm, segment_tokens)
            hmm = hmm.refitted(sum_over_rows(sequences.frame, e_step, hmm.size), prior)
    return LanguageModel(vocabulary, broadcast_alphabet, hmm, smoothing)


def _encode_texts(alphabet: CachedBroadcast[Alphabet], texts: pa.Array) -> pa.Array:
    token_ids, words = tokenize_texts(texts)
    return token_ids.mapped(alphabet.value.symbols(words)).to_binary()


def _compute_expected_counts(
    states: HiddenMarkovModel, segment_tokens: int, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    sequences = RaggedArray.from_binary(batch["symbols"], SYMBOL_TYPE)
    n_segments = -(-sequences.lengths // segment_tokens)
    starts = np.repeat(
        sequences.offsets[:-1], n_segments
    ) + segment_tokens * concat_ranges(0, n_segments)
    segments = RaggedArray(np.append(starts, len(sequences.values)), sequences.values)
    by_length = np.argsort(segments.lengths, kind="stable")
    for chunk in bounded_slices(
        segments.lengths[by_length], CELLS_PER_BATCH // len(states.initial)
    ):
        yield states.expected_counts(segments.take(by_length[chunk]))


def _score_texts(
    shared: CachedBroadcast[Alphabet],
    states: HiddenMarkovModel,
    smoothing: float,
    texts: pa.Array,
) -> pa.Array:
    """Score texts, treating words outside the frequent set as unseen and listing them in ``rare``."""
    alphabet = shared.value
    token_ids, words = tokenize_texts(texts)
    symbols = alphabet.symbols(words)
    counts = np.append(alphabet.counts, 0)[lookup_word_indices(words, alphabet.words)]
    log_counts = np.log10(counts + smoothing)
    log_prob_given_symbols = token_ids.mapped(
        log_counts - np.log10(alphabet.weights)[symbols]
    ).sums()
    rare_ids = token_ids.where((counts == 0)[token_ids.values])
    return to_struct_array(
        n_tokens=token_ids.lengths,
        n_known=token_ids.lengths - rare_ids.lengths,
        log_counts=token_ids.mapped(log_counts).sums(),
        score=states.log10_likelihoods(token_ids.mapped(symbols))
        + log_prob_given_symbols,
        rare=rare_ids.to_lists(words.take(rare_ids.values)),
    )
