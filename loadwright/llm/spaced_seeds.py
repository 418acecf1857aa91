"""Spaced-seed hashing and alignment verification over sequences of word hashes."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from loadwright.llm.ragged import RaggedArray

# Fibonacci hashing constant (2**64 / golden ratio): an odd multiplier with good bit mixing.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BITS_PER_SEED = 6


@dataclass(frozen=True)
class OverlapRule:
    """Criteria for overlap between a document and a test item, with seeds that find every match.

    An overlap is ``window`` consecutive words that match with at most ``max_substitutions``
    mismatches. Items shorter than the window must match exactly and in full, and are ignored if
    they have fewer than ``min_item_words`` words. Insertions and deletions end an alignment.

    A mask hashes the words at its 1 positions and skips those at its 0 positions. The masks are
    rejected if any allowed placement of substitutions would go undetected.
    """

    window: int = 13
    max_substitutions: int = 3
    min_item_words: int = 8
    masks: tuple[str, ...] = ("111011", "110111", "1101000011")

    def __post_init__(self) -> None:
        if not self.masks or any(set(mask) - {"0"} != {"1"} for mask in self.masks):
            raise ValueError("masks consist of zeros and at least one one")
        if min(map(len, self.masks)) > self.min_item_words:
            raise ValueError(
                f"no mask fits into an item of {self.min_item_words} words"
            )
        seed_placements = [
            {shift + i for i in _get_set_bit_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substitutions in combinations(range(self.window), self.max_substitutions):
            if not any(seed.isdisjoint(substitutions) for seed in seed_placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {substitutions}"
                )

    def seeds(
        self, words: RaggedArray, bloom_filter: BloomFilter | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return seed rows, positions and hashes, sorted by row and optionally Bloom-filtered."""
        seeds_by_mask = []
        for mask_index, mask in enumerate(self.masks):
            n = max(0, len(words.values) - len(mask) + 1)
            hashes = np.full(n, mask_index, np.uint64)
            for i in _get_set_bit_positions(mask):
                hashes += words.values[i : i + n]
                hashes *= MULTIPLIER
            starts = (
                np.arange(n) if bloom_filter is None else bloom_filter.passing(hashes)
            )
            rows = np.searchsorted(words.offsets, starts, "right") - 1
            within_row = starts + len(mask) <= words.offsets[rows + 1]
            starts = starts[within_row]
            rows = rows[within_row]
            seeds_by_mask.append(
                (rows, starts - words.offsets[rows], hashes[starts].view(np.int64))
            )
        rows, positions, hashes = map(np.concatenate, zip(*seeds_by_mask))
        order = np.argsort(rows, kind="stable")
        return rows[order], positions[order], hashes[order]

    def verify(
        self, is_match: np.ndarray, n_item_words: int
    ) -> list[tuple[int, int, int]]:
        """Return ``(start, length, substitutions)`` for each overlap in one alignment.

        An overlap is a run of qualifying windows, trimmed to its first and last matching words.
        """
        window = min(self.window, n_item_words)
        max_mismatches = self.max_substitutions if n_item_words >= self.window else 0
        if (
            n_item_words < min(self.min_item_words, self.window)
            or len(is_match) < window
        ):
            return []
        kernel = np.ones(window, int)
        qualifying = np.convolve(is_match, kernel, "valid") >= window - max_mismatches
        edges = np.flatnonzero(
            np.diff(np.convolve(qualifying, kernel) > 0, prepend=0, append=0)
        )
        overlaps = []
        for start, stop in edges.reshape(-1, 2):
            matches = start + np.flatnonzero(is_match[start:stop])
            length = int(matches[-1] - matches[0]) + 1
            overlaps.append((int(matches[0]), length, length - len(matches)))
        return overlaps


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of seed hashes, with all bits for a hash in one 64-bit cell.

    It has no false negatives. Exceeding its capacity only raises the false positive rate.
    """

    cells: np.ndarray

    @staticmethod
    def shifts(n_cells: int) -> list[int]:
        """Return the right shifts that extract a hash's cell index, then each of its bit indices."""
        cell_shift = 64 - (n_cells - 1).bit_length()
        return [cell_shift - 6 * i for i in range(1 + BITS_PER_SEED)]

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that the filter might contain."""
        cell_shift, first_shift, *remaining_shifts = map(
            np.uint64, self.shifts(len(self.cells))
        )
        cells = self.cells.take((hashes >> cell_shift).view(np.int64))
        indices = np.flatnonzero(cells >> (hashes >> first_shift & 63) & 1)
        for shift in remaining_shifts:
            indices = indices[cells[indices] >> (hashes[indices] >> shift & 63) & 1 > 0]
        return indices


def _get_set_bit_positions(mask: str) -> list[int]:
    return [i for i, bit in enumerate(mask) if bit == "1"]
