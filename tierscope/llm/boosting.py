"""Gradient-boosted trees for binary classification, stored as NumPy arrays for local inference within a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32
_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree. Node ``i`` routes rows above its threshold to ``2i + 2`` and others to ``2i + 1``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample."""
        row_indices = np.arange(len(samples))
        nodes = np.zeros(len(samples), np.int64)
        for _ in range(len(self.features).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (samples[row_indices, self.features[nodes]] > self.cuts[nodes])
            )
        return self.leaves[nodes - len(self.features)]


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose positive-class log odds are ``slope`` times the summed outputs plus ``intercept``."""

    trees: tuple[Tree, ...]
    slope: float = 1.0
    intercept: float = 0.0

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each sample."""
        return _sigmoid(self.slope * self._margins(samples) + self.intercept)

    def calibrated(self, samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy of the model calibrated on held-out samples with Platt scaling (Platt, 1999)."""
        design = np.column_stack([self._margins(samples), np.ones(len(samples))])
        n_positive = labels.sum()
        targets = np.where(
            labels,
            (n_positive + 1) / (n_positive + 2),
            1 / (len(labels) - n_positive + 2),
        )
        coefficients = np.zeros(2)
        for _ in range(25):
            probs = _sigmoid(design @ coefficients)
            hessian = (design.T * (probs * (1 - probs))) @ design + 1e-3 * np.eye(2)
            coefficients -= np.linalg.solve(hessian, (probs - targets) @ design)
        return BoostedTrees(self.trees, *coefficients)

    def _margins(self, samples: np.ndarray) -> np.ndarray:
        return sum(
            (tree.predict(samples) for tree in self.trees), np.zeros(len(samples))
        )


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 50,
    depth: int = 6,
    learning_rate: float = 0.5,
) -> BoostedTrees:
    """Fit an ensemble by Newton boosting on the logistic loss, with histogram-based split finding."""
    bin_edges = np.stack([_compute_bin_edges(column) for column in samples.T])
    bins = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    trees, margins = [], np.zeros(len(samples))
    for _ in range(n_trees):
        probs = _sigmoid(margins)
        trees.append(
            _grow_tree(
                bins,
                bin_edges,
                labels - probs,
                probs * (1 - probs),
                depth,
                learning_rate,
            )
        )
        margins += trees[-1].predict(samples)
    return BoostedTrees(tuple(trees))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper bin edges for a feature. The last edge is infinite."""
    values = np.unique(column)
    if len(values) >= _BINS:
        values = np.unique(np.quantile(column, np.arange(1, _BINS) / _BINS))
    return np.pad(values, (0, _BINS - len(values)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    n_rows, n_features = bins.shape
    bin_offsets = bins + _BINS * np.arange(n_features)
    hist_weights = [np.repeat(values, n_features) for values in (residuals, hessians)]
    nodes = np.zeros(n_rows, np.int64)
    split_features = []
    split_thresholds = []
    for level in range(depth):
        hist_indices = (bin_offsets + (nodes * edges.size)[:, None]).ravel()
        left_grad, left_hess = (
            np.bincount(hist_indices, values, 2**level * edges.size)
            .reshape(-1, *edges.shape)
            .cumsum(axis=2)
            for values in hist_weights
        )
        right_grad = left_grad[..., -1:] - left_grad
        right_hess = left_hess[..., -1:] - left_hess
        gains = left_grad**2 / (left_hess + _LEAF_L2_PENALTY) + right_grad**2 / (
            right_hess + _LEAF_L2_PENALTY
        )
        features, split_bins = np.divmod(
            gains.reshape(2**level, -1).argmax(axis=1), _BINS
        )
        split_features.append(features)
        split_thresholds.append(edges[features, split_bins])
        nodes = 2 * nodes + (
            bins[np.arange(n_rows), features[nodes]] > split_bins[nodes]
        )
    leaves = np.bincount(nodes, residuals, 2**depth) / (
        np.bincount(nodes, hessians, 2**depth) + _LEAF_L2_PENALTY
    )
    return Tree(
        np.concatenate(split_features),
        np.concatenate(split_thresholds),
        learning_rate * leaves,
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
