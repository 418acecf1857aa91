"""The blended-spectrum presence kernel, which counts distinct character n-grams two texts share.

All n-gram lengths up to a maximum are weighted equally, and the shared count is normalised by the
geometric mean of the two texts' n-gram counts. Letters are lowercased and any other character is
treated as a word boundary.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from loadwright.llm.ragged import mark_run_starts

# Fibonacci hashing constant (2**64 / golden ratio): an odd multiplier with good bit mixing.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Each occurrence is packed into a uint64: the text index in these low bits, the n-gram hash above.
TEXT_BITS = np.uint64(16)
TEXT_MASK = np.uint64((1 << 16) - 1)
CHARACTERS_AT_ONCE = 1 << 19
BOUNDARY = ord(" ")


@dataclass(frozen=True)
class NgramSpectra:
    """A sparse text-by-n-gram presence matrix with L2-normalised rows."""

    grams: np.ndarray
    """Sorted hashes of the distinct n-grams."""
    gram_of: np.ndarray
    text_of: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], max_ngram_length: int) -> NgramSpectra:
        """Build spectra from full texts, processing in chunks and deduplicating n-grams per text."""
        if len(texts) > TEXT_MASK:
            raise ValueError(f"at most {TEXT_MASK} texts can be compared at once")
        characters, char_text_ids = _normalise_texts(texts)
        occurrences = np.empty(0, np.uint64)
        for start in range(0, len(characters), CHARACTERS_AT_ONCE):
            chunk = slice(start, start + CHARACTERS_AT_ONCE + max_ngram_length - 1)
            chunk_occurrences = _find_ngram_occurrences(
                characters[chunk], char_text_ids[chunk], max_ngram_length
            )
            occurrences = np.sort(np.concatenate([occurrences, *chunk_occurrences]))
            occurrences = occurrences[mark_run_starts(occurrences)]
        ngrams = occurrences >> TEXT_BITS
        text_ids = (occurrences & TEXT_MASK).view(np.int64)
        is_new = mark_run_starts(ngrams)
        ngram_counts = np.bincount(text_ids, minlength=len(texts))
        return cls(
            ngrams[is_new],
            np.cumsum(is_new) - 1,
            text_ids,
            np.maximum(ngram_counts, 1) ** -0.5,
        )

    def presence(self) -> np.ndarray:
        """Return the dense, unscaled presence matrix, with n-grams as rows and texts as columns."""
        present = np.zeros((len(self.grams), len(self.scales)), bool)
        present[self.gram_of, self.text_of] = True
        return present

    def times(self, ngrams: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a matrix with rows indexed by sorted ``ngrams``, ignoring unmatched n-grams."""
        rows = np.searchsorted(ngrams, self.grams)
        shared = rows < len(ngrams)
        shared[shared] = ngrams[rows[shared]] == self.grams[shared]
        left, right = (
            x.astype(np.float32)
            for x in (self.presence()[shared], matrix[rows[shared]])
        )
        return left.T @ right * self.scales[:, None]

    def transposed_times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the transpose by a matrix that has a row for each text."""
        weights = (values[self.text_of] for values in (matrix * self.scales[:, None]).T)
        return np.stack(
            [np.bincount(self.gram_of, w, len(self.grams)) for w in weights], axis=1
        )


def _normalise_texts(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points, with single spaces around words, and their text indices."""
    code_points = np.frombuffer(f" {'  '.join(texts)} ".encode("utf-32-le"), "<u4")
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.uint16), [len(text) + 2 for text in texts]
    )
    char_map = np.zeros(code_points.max() + 1, np.uint32)
    char_map[code_points] = BOUNDARY
    for code_point in np.flatnonzero(char_map).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            char_map[code_point] = ord(chr(code_point).lower()[0])
    characters = char_map[code_points[: len(text_ids)]]
    keep_mask = (characters != BOUNDARY) | mark_run_starts(characters, text_ids)
    return characters[keep_mask], text_ids[keep_mask]


def _find_ngram_occurrences(
    characters: np.ndarray, text_ids: np.ndarray, max_ngram_length: int
) -> list[np.ndarray]:
    char_hashes = characters * MULTIPLIER
    char_hashes ^= char_hashes >> np.uint64(32)
    hashes = np.zeros(len(char_hashes) + 1, np.uint64)
    occurrences = []
    for offset in range(min(max_ngram_length, len(char_hashes))):
        hashes = (hashes[:-1] + char_hashes[offset:]) * MULTIPLIER
        packed = hashes & ~TEXT_MASK | text_ids[offset:]
        occurrences.append(packed[text_ids[offset:] == text_ids[: len(hashes)]])
    return occurrences
