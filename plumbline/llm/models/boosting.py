"""Gradient-boosted trees for binary classification (Friedman 2001), and isotonic calibration.

Both are fitted in memory on a bounded sample with a small number of dense features.
"""

from dataclasses import dataclass

import numpy as np

_BINS = 64
_LEAF_PENALTY = 1.0
_MIN_LEAF_ROWS = 3


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row of each array. Node i has children 2i + 1 and 2i + 2."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        x: np.ndarray,
        y: np.ndarray,
        trees: int = 60,
        depth: int = 3,
        learning_rate: float = 0.2,
    ) -> "BoostedTrees":
        """Fit the trees by Newton boosting on the logistic loss, with histogram-based splits."""
        edges = np.stack([_bin_edges(values) for values in x.T])
        bins = np.stack(
            [np.searchsorted(cuts, values) for cuts, values in zip(edges, x.T)]
        )
        base = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
        margins = np.full(len(y), base)
        features, thresholds, leaves = [], [], []
        for _ in range(trees):
            probs = 1 / (1 + np.exp(-margins))
            residuals, hessians = y - probs, probs * (1 - probs)
            nodes = np.zeros(len(y), int)
            for level in range(depth):
                feature, split_bin = _find_best_splits(
                    bins, nodes, 2**level, residuals, hessians
                )
                features.extend(feature)
                thresholds.extend(edges[feature, split_bin])
                nodes = 2 * nodes + (
                    bins[feature[nodes], np.arange(len(y))] > split_bin[nodes]
                )
            residual_sum, hessian_sum = (
                np.bincount(nodes, stat, 2**depth) for stat in (residuals, hessians)
            )
            leaves.append(learning_rate * residual_sum / (hessian_sum + _LEAF_PENALTY))
            margins += leaves[-1][nodes]
        arrays = [
            np.reshape(values, (trees, -1)) for values in (features, thresholds, leaves)
        ]
        return cls(base, *arrays)

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row."""
        trees = np.arange(len(self.leaves))
        n_internal = self.features.shape[1]
        nodes = np.zeros((len(x), len(trees)), int)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(x, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return self.base + self.leaves[trees, nodes - n_internal].sum(axis=1)


@dataclass(frozen=True)
class Isotonic:
    """A non-decreasing, piecewise linear map from scores to the observed positive rate."""

    scores: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, y: np.ndarray) -> "Isotonic":
        """Fit using the pool adjacent violators algorithm (PAVA)."""
        unique_scores, inverse, counts = np.unique(
            scores, return_inverse=True, return_counts=True
        )
        pools = []
        for score, n_positive, n_rows in zip(
            unique_scores, np.bincount(inverse, y), counts
        ):
            min_score = score
            while pools and pools[-1][2] * n_rows >= n_positive * pools[-1][3]:
                min_score, _, prev_positive, prev_rows = pools.pop()
                n_positive = n_positive + prev_positive
                n_rows = n_rows + prev_rows
            pools.append((min_score, score, n_positive, n_rows))
        pools = np.array(pools)
        return cls(pools[:, :2].ravel(), np.repeat(pools[:, 2] / pools[:, 3], 2))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.shares).clip(0, 1)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges at midpoints between distinct values, padded with infinity."""
    distinct = np.unique(values)
    edges = np.append((distinct[1:] + distinct[:-1]) / 2, np.inf)
    indices = np.linspace(0, max(len(edges), _BINS) - 1, _BINS).round().astype(int)
    return edges[np.minimum(indices, len(edges) - 1)]


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split feature and last left bin. All bins go left if there is no gain."""
    flat_indices = nodes * _BINS + bins
    histograms = [
        [np.bincount(column, weights, n_nodes * _BINS) for column in flat_indices]
        for weights in (residuals, hessians, None)
    ]
    left = (
        np.reshape(histograms, (3, len(bins), n_nodes, _BINS))
        .swapaxes(1, 2)
        .cumsum(axis=3)
    )
    parent = left[..., -1:]
    right = parent - left

    def score(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + _LEAF_PENALTY)

    is_valid = np.minimum(left[2], right[2]) >= _MIN_LEAF_ROWS
    gains = np.where(is_valid, score(left) + score(right) - score(parent), 0).reshape(
        n_nodes, -1
    )
    feature, split_bin = np.divmod(gains.argmax(axis=1), _BINS)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, _BINS - 1)
