"""The forward-backward algorithm for hidden Markov models, vectorised across sequences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from loadwright.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

# Initial self-transition weight. A high value helps states converge on languages and topics.
INITIAL_PERSISTENCE = 0.9


@dataclass(frozen=True)
class HiddenMarkovModel:
    """A discrete HMM defined by its initial, transition and emission probabilities."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def near(
        cls, frequencies: np.ndarray, n_states: int, seed: int
    ) -> HiddenMarkovModel:
        """Initialise a model whose emissions are random perturbations of the symbol frequencies."""
        noise = np.random.default_rng(seed).normal(size=(n_states, len(frequencies)))
        transitions = (
            INITIAL_PERSISTENCE * np.eye(n_states)
            + (1 - INITIAL_PERSISTENCE) / n_states
        )
        emissions = _normalise(frequencies * np.exp(noise))
        return cls(np.full(n_states, 1 / n_states), transitions, emissions)

    @property
    def size(self) -> int:
        """The number of parameters, which is also the length of the expected counts vector."""
        return self.initial.size + self.transitions.size + self.emissions.size

    def log10_likelihoods(self, sequences: RaggedArray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        steps, positions = _group_by_time_step(sequences)
        scales = np.empty(len(positions))
        for step_slice, _, _, scale in self._forward(steps):
            scales[step_slice] = scale
        return RaggedArray(sequences.offsets, np.log10(scales)[positions]).sums()

    def expected_counts(self, sequences: RaggedArray) -> np.ndarray:
        """Return the Baum-Welch initial, transition and emission counts for non-empty sequences."""
        steps, _ = _group_by_time_step(sequences)
        n_states, n_symbols = self.emissions.shape
        posteriors = np.empty((n_states, len(steps.values)))
        transition_sums = np.zeros_like(self.transitions)
        next_message = np.empty((n_states, 0))
        for step_slice, emission_probs, forward, scale in reversed(
            list(self._forward(steps))
        ):
            n_continuing = next_message.shape[1]
            backward = np.ones_like(forward)
            backward[:, :n_continuing] = self.transitions @ next_message
            transition_sums += forward[:, :n_continuing] @ next_message.T
            np.multiply(forward, backward, out=posteriors[:, step_slice])
            next_message = backward
            next_message *= emission_probs
            next_message /= scale
        initial_counts = posteriors[:, : len(sequences)].sum(axis=1)
        emission_counts = (
            np.bincount(steps.values, weights, n_symbols) for weights in posteriors
        )
        return np.concatenate(
            [
                initial_counts,
                (transition_sums * self.transitions).ravel(),
                *emission_counts,
            ]
        )

    def refitted(
        self, counts: np.ndarray, emission_prior: np.ndarray
    ) -> HiddenMarkovModel:
        """Return a model re-estimated from summed counts, smoothed to avoid zero probabilities."""
        n = len(self.initial)
        initial_counts, transition_counts, emission_counts = np.split(
            counts, [n, n + n * n]
        )
        return HiddenMarkovModel(
            _normalise(initial_counts + 1 / n),
            _normalise(transition_counts.reshape(n, n) + 1 / n),
            _normalise(emission_counts.reshape(n, -1) + emission_prior),
        )

    def _forward(
        self, steps: RaggedArray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each step's slice, emission probabilities, scaled forward probabilities and scale.

        The scale is the probability of the step's symbol given all earlier symbols.
        """
        bounds = steps.offsets.tolist()
        transposed_transitions = np.ascontiguousarray(self.transitions.T)
        predicted = self.initial[:, None]
        for start, stop in zip(bounds, bounds[1:]):
            emission_probs = self.emissions.take(steps.values[start:stop], axis=1)
            forward = emission_probs * predicted[:, : stop - start]
            scale = forward.sum(axis=0)
            forward /= scale
            yield slice(start, stop), emission_probs, forward, scale
            predicted = transposed_transitions @ forward


def _group_by_time_step(sequences: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the symbols grouped by time step, longest sequence first, and their new positions."""
    lengths = sequences.lengths
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    time_steps = concat_ranges(np.zeros_like(lengths), lengths)
    offsets = lengths_to_offsets(np.bincount(time_steps))
    positions = offsets[time_steps] + np.repeat(rank, lengths)
    symbols = np.empty(len(positions), np.intp)
    symbols[positions] = sequences.values
    return RaggedArray(offsets, symbols), positions


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
