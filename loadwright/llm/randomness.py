"""Statistical tests for whether a token was drawn at random from its encoding's alphabet.

Randomly generated keys have p-values distributed uniformly between 0 and 1. Structured tokens such
as words, names, paths and counters have p-values concentrated near 0.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

# Character classes for each encoding, ordered by increasing alphabet size.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": ("+/", digits, ascii_uppercase, ascii_lowercase),
    "base64url": ("-_", digits, ascii_uppercase, ascii_lowercase),
}
SIMULATIONS = 4000
# By this length, the combined statistic has nearly converged to its asymptotic distribution.
MAX_SIMULATED_LENGTH = 96
CHARACTERS_AT_ONCE = 500_000

_ALPHABETS = {name: frozenset("".join(classes)) for name, classes in ENCODINGS.items()}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers the token.

    Returns None if the token is all digits or no alphabet covers it. Letter-only tokens are treated
    as base62, since they are more likely to be words than single-case keys.
    """
    if token.isdigit():
        return None
    if token.isalpha():
        return "base62"
    return next(
        (name for name, alphabet in _ALPHABETS.items() if alphabet >= set(token)), None
    )


def run_randomness_tests(symbols: np.ndarray, class_sizes: Sequence[int]) -> np.ndarray:
    """Return four p-values for each row of alphabet indices.

    The tests are chi-squared uniformity over characters, chi-squared over character classes, a runs
    test on the lower and upper halves of the alphabet, and serial correlation.
    """
    n = symbols.shape[1]
    alphabet_size = sum(class_sizes)
    classes = np.repeat(np.arange(len(class_sizes)), class_sizes)
    in_upper_half = symbols >= alphabet_size / 2
    n_transitions = (in_upper_half[:, 1:] != in_upper_half[:, :-1]).sum(axis=1)
    z_scores = (symbols - (alphabet_size - 1) / 2) / math.sqrt(
        (alphabet_size * alphabet_size - 1) / 12
    )
    lag_product_sums = (z_scores[:, 1:] * z_scores[:, :-1]).sum(axis=1)
    p_values = [
        _chi_squared_test(symbols, np.full(alphabet_size, 1 / alphabet_size)),
        _chi_squared_test(classes[symbols], np.array(class_sizes) / alphabet_size),
        2 * _normal_tail(np.abs(2 * n_transitions - (n - 1)) / math.sqrt(n - 1)),
        2 * _normal_tail(np.abs(lag_product_sums) / math.sqrt(n - 1)),
    ]
    return np.stack(p_values, axis=1)


class RandomnessTest:
    """Combines the individual randomness tests using Fisher's method.

    On short tokens the tests are neither exact nor independent, so the combined statistic is ranked
    against a seeded Monte Carlo null distribution for the same encoding and length.
    """

    def __init__(self) -> None:
        self._simulated: dict[tuple[str, int], np.ndarray] = {}

    def p_values(self, tokens: Sequence[str], encodings: Sequence[str]) -> np.ndarray:
        """Return each token's p-value: the fraction of simulated statistics at least as large."""
        groups = defaultdict(list)
        for index, (token, encoding) in enumerate(zip(tokens, encodings)):
            groups[encoding, len(token)].append(index)
        p_values = np.empty(len(tokens))
        for (encoding, length), indices in groups.items():
            alphabet = "".join(ENCODINGS[encoding]).encode()
            char_to_index = bytes.maketrans(alphabet, bytes(range(len(alphabet))))
            null_distribution = self._simulate(
                encoding, min(length, MAX_SIMULATED_LENGTH)
            )
            for batch in np.array_split(
                indices, 1 + len(indices) * length // CHARACTERS_AT_ONCE
            ):
                encoded = (
                    "".join(tokens[index] for index in batch)
                    .encode()
                    .translate(char_to_index)
                )
                statistics = _compute_fisher_statistic(
                    np.frombuffer(encoded, np.uint8).reshape(-1, length), encoding
                )
                p_values[batch] = (
                    1 - np.searchsorted(null_distribution, statistics) / SIMULATIONS
                )
        return p_values

    def _simulate(self, encoding: str, length: int) -> np.ndarray:
        if (encoding, length) not in self._simulated:
            size = len(_ALPHABETS[encoding])
            symbols = np.random.default_rng([size, length]).integers(
                0, size, (SIMULATIONS, length)
            )
            self._simulated[encoding, length] = np.sort(
                _compute_fisher_statistic(symbols, encoding)
            )
        return self._simulated[encoding, length]


def _compute_fisher_statistic(symbols: np.ndarray, encoding: str) -> np.ndarray:
    p_values = run_randomness_tests(
        symbols, [len(char_class) for char_class in ENCODINGS[encoding]]
    )
    return -2 * np.log(np.maximum(p_values, np.finfo(float).tiny)).sum(axis=1)


def _chi_squared_test(categories: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """Return Pearson's chi-squared p-value per row, using the Wilson-Hilferty approximation."""
    rows = np.arange(len(categories))[:, None]
    n_bins = len(probabilities)
    counts = np.bincount(
        (rows * n_bins + categories).ravel(), minlength=len(categories) * n_bins
    )
    expected = categories.shape[1] * probabilities
    statistic = ((counts.reshape(-1, n_bins) - expected) ** 2 / expected).sum(axis=1)
    variance = 2 / (9 * (n_bins - 1))
    return _normal_tail(
        (np.cbrt(statistic / (n_bins - 1)) - 1 + variance) / math.sqrt(variance)
    )


def _normal_tail(z: np.ndarray) -> np.ndarray:
    return np.fromiter(map(math.erfc, (z / math.sqrt(2)).tolist()), float) / 2
