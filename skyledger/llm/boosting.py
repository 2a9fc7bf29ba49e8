"""Histogram-based gradient-boosted trees for binary classification on binned integer features."""

from dataclasses import dataclass
from typing import Self

import numpy as np

# Every feature value is an integer in [0, NUM_BINS).
NUM_BINS = 32
TREES = 80
DEPTH = 6
LEARNING_RATE = 0.25
L2_PENALTY = 4.0
# Per-tree subsampling: approximate row count (weighted by gradient magnitude) and fraction of features.
ROWS_PER_TREE, FEATURES_PER_TREE = 10_000, 0.4
_ROWS_PER_BATCH = 1 << 14


def _find_leaf_indices(
    features: np.ndarray, split_features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the leaf index of each sample (column of `features`) in one complete binary tree.

    Node i has children 2i and 2i + 1.
    """
    n_samples = features.shape[1]
    values = features.ravel()
    offsets = split_features * n_samples
    sample_ids = np.arange(n_samples)
    node_ids = np.ones(n_samples, np.intp)
    for _ in range(len(split_features).bit_length() - 1):
        node_ids += node_ids + (
            values.take(offsets.take(node_ids) + sample_ids) > thresholds.take(node_ids)
        )
    return node_ids - len(split_features)


def _grow_tree(
    features: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow a tree level by level and return the split feature and threshold of each internal node.

    A node with no gain routes all samples to its left child.
    """
    n_features, n_samples = features.shape
    split_features = np.zeros(1 << depth, np.intp)
    thresholds = np.full(1 << depth, NUM_BINS, np.uint8)
    bin_ids = features + NUM_BINS * np.arange(n_features)[:, None]
    node_ids = np.zeros(n_samples, np.intp)
    tiled_weights = np.tile(gradients, n_features), np.tile(hessians, n_features)
    for n_nodes in (1 << level for level in range(depth)):
        hist_indices = (bin_ids + node_ids * (n_features * NUM_BINS)).ravel()
        cum_grad, cum_hess = (
            np.bincount(hist_indices, weights, n_nodes * n_features * NUM_BINS)
            .reshape(n_nodes, n_features, NUM_BINS)
            .cumsum(axis=2)
            for weights in tiled_weights
        )
        left_score = cum_grad**2 / (cum_hess + L2_PENALTY)
        right_score = (cum_grad[..., -1:] - cum_grad) ** 2 / (
            cum_hess[..., -1:] - cum_hess + L2_PENALTY
        )
        gains = (left_score + right_score - left_score[..., -1:]).reshape(n_nodes, -1)
        best_feature, best_threshold = np.divmod(gains.argmax(axis=1), NUM_BINS)
        best_threshold[gains.max(axis=1) <= 1e-9] = NUM_BINS
        split_features[n_nodes : 2 * n_nodes], thresholds[n_nodes : 2 * n_nodes] = (
            best_feature,
            best_threshold,
        )
        node_ids = 2 * node_ids + (
            features[best_feature[node_ids], np.arange(n_samples)]
            > best_threshold[node_ids]
        )
    return split_features, thresholds


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble with one row per tree: split features (`splits`), thresholds (`limits`) and leaf `values`."""

    splits: np.ndarray
    limits: np.ndarray
    values: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = TREES,
        depth: int = DEPTH,
    ) -> Self:
        """Fit the ensemble by Newton boosting on the logistic loss.

        `features` has shape (n_features, n_samples). Subsampling uses a fixed seed.
        """
        rng = np.random.default_rng(0)
        margins = np.zeros(len(labels))
        trees = []
        for _ in range(n_trees):
            probs = 1 / (1 + np.exp(-margins))
            gradients, hessians = labels - probs, probs * (1 - probs)
            sampling_probs = np.minimum(
                np.abs(gradients) * ROWS_PER_TREE / np.abs(gradients).sum(), 1
            )
            sample_ids = np.flatnonzero(
                rng.random(len(sampling_probs)) < sampling_probs
            )
            feature_ids = rng.permutation(len(features))[
                : int(np.ceil(FEATURES_PER_TREE * len(features)))
            ]
            subsample = features[feature_ids].take(sample_ids, axis=1)
            split_features, thresholds = _grow_tree(
                subsample,
                gradients[sample_ids] / sampling_probs[sample_ids],
                hessians[sample_ids] / sampling_probs[sample_ids],
                depth,
            )
            leaf_ids = _find_leaf_indices(
                features, feature_ids[split_features], thresholds
            )
            leaf_grad, leaf_hess = (
                np.bincount(leaf_ids, weights, 1 << depth)
                for weights in (gradients, hessians)
            )
            leaf_values = LEARNING_RATE * leaf_grad / (leaf_hess + L2_PENALTY)
            margins += leaf_values[leaf_ids]
            trees.append((feature_ids[split_features], thresholds, leaf_values))
        return cls(*map(np.stack, zip(*trees, strict=True)))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log odds of the positive class for each sample (column of `features`)."""
        margins = np.zeros(features.shape[1])
        for start in range(0, len(margins), _ROWS_PER_BATCH):
            batch_slice = slice(start, start + _ROWS_PER_BATCH)
            batch = np.ascontiguousarray(features[:, batch_slice])
            for split_features, thresholds, leaf_values in zip(
                self.splits, self.limits, self.values, strict=True
            ):
                margins[batch_slice] += leaf_values.take(
                    _find_leaf_indices(batch, split_features, thresholds)
                )
        return margins
