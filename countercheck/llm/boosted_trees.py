"""Histogram gradient boosting for binary classification, with the trees flattened into arrays."""

from typing import NamedTuple

import numpy as np

from countercheck.llm.arrays import sigmoid

_NUM_BINS = 128
_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 1e-3


class TreeEnsemble(NamedTuple):
    """Complete binary trees, one per row of each array. Node i has children 2i + 1 and 2i + 2.

    A sample goes right if its value for the node's feature exceeds the node's threshold. A node
    with too little gain to split has an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1, traversing all trees at once, level by level."""
        n_trees, n_nodes = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.base + self.leaves[trees, nodes - n_nodes].sum(axis=1))


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, n_trees: int, depth: int, rate: float
) -> TreeEnsemble:
    """Fit boosted trees on the logistic loss, using quantile bin edges as split candidates."""
    edges = np.array([_bin_edges(column) for column in samples.T])
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, samples.T)], np.uint8
    )
    ensemble = TreeEnsemble(
        features=np.zeros((n_trees, 2**depth - 1), np.int64),
        thresholds=np.zeros((n_trees, 2**depth - 1)),
        leaves=np.zeros((n_trees, 2**depth)),
        base=np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)),
    )
    margins = np.full(len(labels), ensemble.base)
    sample_ids = np.arange(len(labels))
    for tree in range(n_trees):
        probabilities = sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        node_ids = np.zeros(len(labels), np.int64)
        for n_nodes in 2 ** np.arange(depth):
            features, bins = _find_best_splits(
                binned, node_ids, n_nodes, residuals, hessians
            )
            ensemble.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
            ensemble.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                features, bins
            ]
            node_ids = 2 * node_ids + (
                binned[features[node_ids], sample_ids] > bins[node_ids]
            )
        residual_sum, hessian_sum = (
            np.bincount(node_ids, x, 2**depth) for x in (residuals, hessians)
        )
        ensemble.leaves[tree] = rate * residual_sum / (hessian_sum + _L2_REGULARIZATION)
        margins += ensemble.leaves[tree, node_ids]
    return ensemble


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper quantile bin edges, midway between distinct values. The last is infinite."""
    values = np.append(np.unique(column).astype(np.float64), np.inf)
    quantiles = np.quantile(
        column, np.arange(1, _NUM_BINS + 1) / _NUM_BINS, method="lower"
    )
    lower_idx = np.searchsorted(values, quantiles)
    return (values[lower_idx] + values[lower_idx + 1]) / 2


def _find_best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left bin of the highest-gain split for each node in a level."""
    histogram_idx = node_ids * _NUM_BINS + binned

    def cumulate_histograms(values: np.ndarray) -> np.ndarray:
        histograms = np.array(
            [np.bincount(idx, values, n_nodes * _NUM_BINS) for idx in histogram_idx]
        )
        return (
            histograms.reshape(-1, n_nodes, _NUM_BINS).cumsum(axis=2).transpose(1, 0, 2)
        )

    cum_residual = cumulate_histograms(residuals)
    cum_hessian = cumulate_histograms(hessians)
    left = cum_residual**2 / (cum_hessian + _L2_REGULARIZATION)
    right = (cum_residual[..., -1:] - cum_residual) ** 2 / (
        cum_hessian[..., -1:] - cum_hessian + _L2_REGULARIZATION
    )
    gains = (left + right - left[..., -1:]).reshape(n_nodes, -1)
    best = np.where(
        gains.max(axis=1) >= _MIN_SPLIT_GAIN, gains.argmax(axis=1), _NUM_BINS - 1
    )
    return np.divmod(best, _NUM_BINS)
