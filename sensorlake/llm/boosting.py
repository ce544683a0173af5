"""Gradient-boosted trees for binary classification (Friedman, 2001), on features binned from 0 to 63.

The trees are complete and stored as arrays, so a task can score a batch without looping over rows.
"""

from dataclasses import dataclass

import numpy as np

LEVELS = 64

_LEARNING_RATE = 0.3
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble. Node ``n`` routes a row to ``2n + 1`` if its feature exceeds the threshold, else ``2n``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        scores = np.zeros(len(rows))
        row_indices = np.arange(len(rows))
        for features, thresholds, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.ones(len(rows), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                node = 2 * node + (rows[row_indices, features[node]] > thresholds[node])
            scores += leaves[node - len(leaves)]
        return scores


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 50, depth: int = 5
) -> BoostedTrees:
    """Minimise the logistic loss with Newton boosting, choosing each level's splits from histograms."""
    n_leaves, n_features = 1 << depth, rows.shape[1]
    model = BoostedTrees(
        np.zeros((trees, n_leaves), int),
        np.zeros((trees, n_leaves), int),
        np.zeros((trees, n_leaves)),
    )
    bins = rows + LEVELS * np.arange(n_features)
    row_indices = np.arange(len(rows))
    log_odds = np.zeros(len(rows))
    for features, thresholds, leaves in zip(model.features, model.cuts, model.leaves):
        probability = sigmoid(log_odds)
        residuals, hessians = labels - probability, probability * (1 - probability)
        hist_weights = [
            np.repeat(values, n_features) for values in (residuals, hessians)
        ]
        node = np.ones(len(rows), np.int64)
        for n_nodes in (1 << level for level in range(depth)):
            hist_indices = (
                bins + ((node - n_nodes) * n_features * LEVELS)[:, None]
            ).ravel()
            grad, hess = (
                np.bincount(hist_indices, values, n_nodes * n_features * LEVELS)
                .reshape(n_nodes, n_features, LEVELS)
                .cumsum(2)
                for values in hist_weights
            )
            gain = _split_score(grad, hess) + _split_score(
                grad[..., -1:] - grad, hess[..., -1:] - hess
            )
            best_split = gain.reshape(n_nodes, -1).argmax(axis=1)
            features[n_nodes : 2 * n_nodes], thresholds[n_nodes : 2 * n_nodes] = (
                np.divmod(best_split, LEVELS)
            )
            node = 2 * node + (rows[row_indices, features[node]] > thresholds[node])
        grad, hess = (
            np.bincount(node - n_leaves, values, n_leaves)
            for values in (residuals, hessians)
        )
        leaves[:] = _LEARNING_RATE * grad / (hess + _L2_PENALTY)
        log_odds += leaves[node - n_leaves]
    return model


def fit_calibration(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling (Platt, 1999) on held-out log odds and return the slope and intercept."""
    n_positives = labels.sum()
    targets = np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    inputs = np.column_stack([log_odds, np.ones(len(labels))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probability = sigmoid(inputs @ coefficients)
        hessian = inputs.T @ (
            inputs * (probability * (1 - probability))[:, None]
        ) + np.eye(2)
        coefficients += np.linalg.solve(
            hessian, inputs.T @ (targets - probability) - coefficients
        )
    return coefficients


def _split_score(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    return grad * grad / (hess + _L2_PENALTY)
