"""Gradient-boosted trees for binary classification (Friedman, 2001), on integer features from 0 to 63."""

from dataclasses import dataclass

import numpy as np

FEATURE_VALUES = 64


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node n branches to 2n, or to 2n + 1 for a value above its split threshold."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of features."""
        trees = np.arange(len(self.leaves))
        leaf_count = self.leaves.shape[1]
        nodes = np.ones((len(rows), len(trees)), np.int64)
        for _ in range(leaf_count.bit_length() - 1):
            nodes = 2 * nodes + (
                np.take_along_axis(rows, self.features[trees, nodes], 1)
                > self.cuts[trees, nodes]
            )
        return _sigmoid(self.leaves[trees, nodes - leaf_count].sum(axis=1))


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 5,
    learning_rate: float = 0.3,
    l2: float = 1.0,
) -> BoostedTrees:
    """Fit trees level by level to the Newton steps of the log loss. With no rows, the model always predicts 0.5."""
    shape = (trees, 1 << depth)
    n_bins = rows.shape[1] * FEATURE_VALUES
    model = BoostedTrees(
        np.zeros(shape, np.int64), np.zeros(shape, np.int64), np.zeros(shape)
    )
    feature_bins = rows + np.arange(0, n_bins, FEATURE_VALUES)
    margins = np.zeros(len(rows))
    for features, thresholds, leaves in zip(model.features, model.cuts, model.leaves):
        probs = _sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        bin_weights = [
            np.repeat(values, rows.shape[1]) for values in (residuals, hessians)
        ]
        nodes = np.ones(len(rows), np.int64)
        for n_nodes in (1 << level for level in range(depth)):
            bin_indices = ((nodes - n_nodes)[:, None] * n_bins + feature_bins).ravel()
            g_left, h_left = (
                np.bincount(bin_indices, values, n_nodes * n_bins)
                .reshape(n_nodes, -1, FEATURE_VALUES)
                .cumsum(axis=2)
                for values in bin_weights
            )
            gains = g_left**2 / (h_left + l2) + (g_left[..., -1:] - g_left) ** 2 / (
                h_left[..., -1:] - h_left + l2
            )
            best_splits = gains.reshape(n_nodes, -1).argmax(axis=1)
            features[n_nodes : 2 * n_nodes], thresholds[n_nodes : 2 * n_nodes] = divmod(
                best_splits, FEATURE_VALUES
            )
            nodes = 2 * nodes + (
                rows[np.arange(len(rows)), features[nodes]] > thresholds[nodes]
            )
        nodes -= len(leaves)
        leaves += (
            learning_rate
            * np.bincount(nodes, residuals, len(leaves))
            / (np.bincount(nodes, hessians, len(leaves)) + l2)
        )
        margins += leaves[nodes]
    return model


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
