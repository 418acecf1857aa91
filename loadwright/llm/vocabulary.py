"""Corpus word counts: a full vocabulary table, and the frequent words for lookup within tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.ragged import RaggedArray
from loadwright.llm.texts import (
    dictionary_encode_words,
    iter_text_slices,
    sanitise_text,
    encode_word_suffixes,
)
from loadwright.scratch import stage

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = ""
SUFFIX_BYTES = 3
SUFFIX_BUCKETS = 1021
MAX_FREQUENT_WORD_BYTES = 64
MAX_PENDING_BYTES = 24 << 20


def tokenize_texts(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """ASCII-lowercase each text, dictionary-encode its words and append :data:`END_TOKEN`."""
    codes, words = dictionary_encode_words(pc.ascii_lower(texts))
    return codes.ended_with(len(words)), pa.concat_arrays(
        [words, pa.array([END_TOKEN], words.type)]
    )


def get_suffix_buckets(words: pa.Array) -> np.ndarray:
    """Hash each word's suffix to a bucket id below :data:`SUFFIX_BUCKETS`."""
    return encode_word_suffixes(words, SUFFIX_BYTES) % SUFFIX_BUCKETS


@dataclass(frozen=True)
class Vocabulary:
    """Token counts for a corpus."""

    table: DataFrame
    """``(word, ending, count)`` for every distinct token. It grows with the corpus."""
    tokens_by_ending: np.ndarray
    words_by_ending: np.ndarray

    @classmethod
    def count(cls, docs: DataFrame, text_column: str) -> Vocabulary:
        """Count all tokens in the corpus, pre-aggregating within each task to avoid hot keys."""
        partial_counts = docs.select(sanitise_text(text_column)).mapInArrow(
            _count_tokens, "word string, ending bigint, count bigint"
        )
        table = stage(
            partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
        ).frame
        totals = np.zeros((2, SUFFIX_BUCKETS), np.int64)
        for bucket, *sums in (
            table.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
        ):
            totals[:, bucket] = sums
        return cls(table, *totals)

    @property
    def n_tokens(self) -> int:
        """The total number of tokens."""
        return int(self.tokens_by_ending.sum())

    @property
    def n_words(self) -> int:
        """The number of distinct tokens."""
        return int(self.words_by_ending.sum())

    def most_frequent(self, limit: int) -> tuple[pa.Array, np.ndarray]:
        """Return up to ``limit`` words and counts, most frequent first, skipping overlong words."""
        short_words = self.table.where(
            F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES
        )
        histogram = short_words.groupBy("count").agg(F.count("*").alias("words"))
        histogram = histogram.orderBy(F.desc("count")).limit(limit + 1).toArrow()
        excluded_counts = histogram["count"].to_numpy()[
            np.cumsum(histogram["words"].to_numpy()) > limit
        ]
        top_words = short_words.where(
            F.col("count") > int(excluded_counts.max(initial=0))
        )
        top_words = top_words.toArrow().sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        return top_words["word"].combine_chunks(), top_words["count"].to_numpy()


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        for row_slice in iter_text_slices(batch[0]):
            codes, words = tokenize_texts(batch[0][row_slice])
            pending.append(
                pa.record_batch({"word": words, "count": np.bincount(codes.values)})
            )
            if sum(counts.nbytes for counts in pending) >= MAX_PENDING_BYTES:
                yield _sum_token_counts(pa.concat_batches(pending))
                pending = []
    if pending:
        yield _sum_token_counts(pa.concat_batches(pending))


def _sum_token_counts(counts: pa.RecordBatch) -> pa.RecordBatch:
    encoded = counts["word"].dictionary_encode()
    sums = np.bincount(encoded.indices.to_numpy(), counts["count"].to_numpy()).astype(
        np.int64
    )
    words = encoded.dictionary
    return pa.record_batch(
        {"word": words, "ending": get_suffix_buckets(words), "count": sums}
    )
