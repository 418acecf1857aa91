"""Gradient-boosted trees for binary classification, with probability calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Features are integers in [0, N_BINS), so each value maps to its own histogram bin.
N_BINS = 64


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per array row in level order."""

    features: np.ndarray
    limits: np.ndarray
    """Split thresholds. Values above a node's threshold go to its right child."""
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.25,
        l2: float = 1.0,
    ) -> BoostedTrees:
        """Fit trees sequentially, each taking a Newton step on the ensemble's logistic loss."""
        shape = n_trees, (1 << depth) - 1
        model = cls(
            np.zeros(shape, int), np.zeros(shape, int), np.zeros((n_trees, 1 << depth))
        )
        rows = np.arange(len(values))
        margins = np.zeros(len(values))
        bins = values + np.arange(values.shape[1]) * N_BINS
        for features, thresholds, leaves in zip(
            model.features, model.limits, model.leaves
        ):
            probabilities = sigmoid(margins)
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            nodes = np.zeros(len(values), int)
            for width in (1 << level for level in range(depth)):
                level = slice(width - 1, 2 * width - 1)
                splits = _find_best_splits(bins, nodes, width, residuals, hessians, l2)
                features[level], thresholds[level] = splits
                nodes = 2 * nodes + (values[rows, splits[0][nodes]] > splits[1][nodes])
            residual_sum, hessian_sum = (
                np.bincount(nodes, x, len(leaves)) for x in (residuals, hessians)
            )
            leaves[:] = learning_rate * residual_sum / (hessian_sum + l2)
            margins += leaves[nodes]
        return model

    def margins(self, values: np.ndarray) -> np.ndarray:
        """Predict the log odds for each row."""
        rows = np.arange(len(values))[:, None]
        trees = np.arange(len(self.leaves))
        nodes = np.zeros((len(values), len(trees)), int)
        for _ in range(self.features.shape[1].bit_length()):
            go_right = (
                values[rows, self.features[trees, nodes]] > self.limits[trees, nodes]
            )
            nodes = 2 * nodes + 1 + go_right
        return self.leaves[trees, nodes - self.features.shape[1]].sum(axis=1)


@dataclass(frozen=True)
class PlattCalibration:
    """Platt scaling: a logistic model that maps margins to calibrated probabilities."""

    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, margins: np.ndarray, labels: np.ndarray, iterations: int = 30
    ) -> PlattCalibration:
        """Fit on held-out data. Label smoothing keeps the coefficients finite."""
        n_positive = labels.sum()
        n_negative = len(labels) - n_positive
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        design = np.c_[margins, np.ones(len(margins))]
        coefficients = np.zeros(2)
        for _ in range(iterations):
            probabilities = sigmoid(design @ coefficients)
            hessian = (
                design.T * probabilities * (1 - probabilities)
            ) @ design + 1e-6 * np.eye(2)
            coefficients += np.linalg.solve(
                hessian, design.T @ (targets - probabilities)
            )
        return cls(*coefficients)

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)


def find_precision_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that achieves ``precision``, or infinity if none does."""
    for threshold in np.unique(np.r_[0.5, probabilities[probabilities > 0.5]]):
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= precision:
            return float(threshold)
    return np.inf


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    width: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    l2: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest gain for each node in a tree level."""
    n_features = bins.shape[1]
    histogram_indices = (bins + nodes[:, None] * (n_features * N_BINS)).ravel()
    left_residual, left_hessian = (
        np.bincount(
            histogram_indices, np.repeat(x, n_features), width * n_features * N_BINS
        )
        .reshape(width, n_features, N_BINS)
        .cumsum(axis=2)
        for x in (residuals, hessians)
    )
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    gains = left_residual**2 / (left_hessian + l2) + right_residual**2 / (
        right_hessian + l2
    )
    return np.divmod(gains.reshape(width, -1).argmax(axis=1), N_BINS)
