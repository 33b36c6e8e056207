"""Gradient-boosted oblivious trees for binary classification.

An oblivious tree uses the same split for every node in a level. Inference therefore takes only a
few vectorized comparisons, which makes it cheap enough to run on every DOM node of every page.
"""

from typing import NamedTuple

import numpy as np

_BINS = 32
# Target sample size per tree, L2 regularization on leaf values, and learning rate.
_TREE_ROWS, _RIDGE, _STEP = 6_000, 2.0, 0.3


class BoostedTrees(NamedTuple):
    """A tree ensemble, stored as per-level split features and thresholds and per-leaf log-odds."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, columns: np.ndarray, labels: np.ndarray, trees: int, depth: int, seed: int
    ) -> "BoostedTrees":
        """Minimize log loss with Newton boosting. `columns` has shape (n_features, n_samples).

        Each tree selects its splits from a random half of the features, using rows sampled in
        proportion to their gradient magnitude. Leaf values are then fitted on all rows.
        """
        rng = np.random.default_rng(seed)
        bin_edges = [_cut_points(column) for column in columns]
        bins = np.stack(
            [np.searchsorted(*pair) for pair in zip(bin_edges, columns)], 1
        ).astype(np.uint8)
        shape = (trees, depth)
        model = cls(
            np.zeros(shape, int),
            np.zeros(shape, np.float32),
            np.zeros((trees, 1 << depth)),
        )
        log_odds = np.zeros(len(labels))
        for features, thresholds, leaves in zip(*model):
            probs = 0.5 + np.tanh(log_odds / 2) / 2
            residuals, hessians = labels - probs, probs * (1 - probs)
            sample_probs = np.minimum(
                abs(residuals) * _TREE_ROWS / (abs(residuals).sum() + 1e-9), 1
            )
            rows = np.flatnonzero(rng.random(len(sample_probs)) < sample_probs)
            feature_subset = rng.permutation(len(columns))[: (len(columns) + 1) // 2]
            weights = (
                residuals[rows] / sample_probs[rows],
                hessians[rows] / sample_probs[rows],
            )
            splits = _find_best_splits(bins[rows][:, feature_subset], *weights, depth)
            for level, (feature_idx, bin_idx) in enumerate(splits):
                features[level] = feature_subset[feature_idx]
                thresholds[level] = bin_edges[feature_subset[feature_idx]].take(
                    bin_idx, mode="clip"
                )
            leaf_idx = _get_leaf_indices(columns, features, thresholds)
            resid_sum, hess_sum = (
                np.bincount(leaf_idx, w, len(leaves)) for w in (residuals, hessians)
            )
            leaves[:] = _STEP * resid_sum / (hess_sum + _RIDGE)
            log_odds += leaves[leaf_idx]
        return model

    def log_odds(self, columns: np.ndarray) -> np.ndarray:
        """Predict each sample's log-odds by summing its leaf values over all trees."""
        return sum(
            leaves.take(_get_leaf_indices(columns, *splits))
            for *splits, leaves in zip(*self)
        )


def _get_leaf_indices(
    columns: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf_idx = np.zeros(columns.shape[1], np.uint16)
    for feature, threshold in zip(features, thresholds):
        leaf_idx += leaf_idx
        leaf_idx += columns[feature] > threshold
    return leaf_idx


def _cut_points(column: np.ndarray) -> np.ndarray:
    values = np.unique(column)
    if len(values) < _BINS:
        return values
    return np.unique(np.quantile(column, np.arange(1, _BINS) / _BINS, method="lower"))


def _find_best_splits(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> list[tuple[int, int]]:
    """Return the highest-gain split per level as (feature index, last bin of the left child)."""
    n_rows, n_features = bins.shape
    weights = np.repeat(residuals, n_features), np.repeat(hessians, n_features)
    feature_bins = bins + np.arange(n_features) * _BINS
    node = np.zeros(n_rows, int)
    splits = []
    for level in range(depth):
        shape = (1 << level, n_features, _BINS)
        hist_idx = (feature_bins + node[:, None] * n_features * _BINS).ravel()
        left_resid, left_hess = (
            np.bincount(hist_idx, w, np.prod(shape)).reshape(shape).cumsum(2)
            for w in weights
        )
        right_resid = left_resid[..., -1:] - left_resid
        right_hess = left_hess[..., -1:] - left_hess
        gains = left_resid**2 / (left_hess + _RIDGE) + right_resid**2 / (
            right_hess + _RIDGE
        )
        splits.append(divmod(gains.sum(axis=0).argmax(), _BINS))
        node = 2 * node + (bins[:, splits[-1][0]] > splits[-1][1])
    return splits
