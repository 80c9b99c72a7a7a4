"""Histogram-based gradient-boosted decision trees for binary classification, fitted on a bounded sample.

The model is three small arrays, so nodes can be scored in the same task that parses their page. MLlib's trees
would require one Spark row per node, plus a shuffle to regroup the nodes by page.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.logistic import sigmoid

BINS = 32
# Scoring batch size. Each batch goes through all trees before the next one starts, for cache locality.
ROWS_IN_CACHE = 4_096


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees in heap order. A row goes right if its feature exceeds the threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def logits(self, rows: np.ndarray) -> np.ndarray:
        scores = np.zeros(len(rows))
        for start in range(0, len(rows), ROWS_IN_CACHE):
            batch = slice(start, start + ROWS_IN_CACHE)
            for features, thresholds, leaf_values in zip(
                self.features, self.thresholds, self.leaves
            ):
                scores[batch] += leaf_values[
                    _get_leaf_indices(rows[batch], features, thresholds)
                ]
        return scores


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    *,
    num_trees: int = 90,
    depth: int = 6,
    learning_rate: float = 0.3,
    l2_penalty: float = 2.0,
    rows_per_tree: int = 8_000,
) -> BoostedTrees:
    """Fit an ensemble in which each tree takes a Newton step on the logistic loss, splitting by second-order gain.

    Split gains are estimated from about ``rows_per_tree`` rows, sampled in proportion to their absolute gradient
    and weighted by inverse sampling probability. Leaf values are fitted on all rows.
    """
    bin_edges = np.array([_compute_bin_edges(column) for column in rows.T])
    bins = np.column_stack(
        [
            np.searchsorted(edges, column).astype(np.uint8)
            for edges, column in zip(bin_edges, rows.T)
        ]
    )
    logits = np.zeros(len(rows))
    trees = []
    rng = np.random.default_rng(0)
    for _ in range(num_trees):
        probs = sigmoid(logits)
        gradient = probs - labels
        hessian = probs * (1 - probs)
        sample_probs = np.minimum(
            np.abs(gradient) * rows_per_tree / max(np.abs(gradient).sum(), 1e-300), 1
        )
        sampled = np.flatnonzero(rng.random(len(rows)) < sample_probs)
        weighted_stats = (
            gradient[sampled] / sample_probs[sampled],
            hessian[sampled] / sample_probs[sampled],
        )
        features, split_bins = _find_best_splits(
            bins[sampled], *weighted_stats, depth, l2_penalty
        )
        leaf_indices = _get_leaf_indices(bins, features, split_bins)
        leaf_values = (
            -learning_rate
            * np.bincount(leaf_indices, gradient, 1 << depth)
            / (np.bincount(leaf_indices, hessian, 1 << depth) + l2_penalty)
        )
        logits += leaf_values[leaf_indices]
        trees.append((features, bin_edges[features, split_bins], leaf_values))
    return BoostedTrees(*map(np.array, zip(*trees)))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return quantile bin edges. Low-cardinality features use their distinct values, as quantiles can miss rare flags."""
    distinct = np.unique(column)
    values = distinct if len(distinct) < BINS else np.sort(column)
    return np.append(
        values[np.arange(BINS - 1) * len(values) // (BINS - 1)], np.inf
    ).astype(column.dtype)


def _find_best_splits(
    bins: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    depth: int,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Grow one tree level by level, returning each split's feature and the highest bin that goes left."""
    num_features = bins.shape[1]
    node_indices = np.zeros(len(bins), np.int64)
    splits = []
    offset_bins = bins + np.arange(num_features) * BINS
    repeated_stats = [np.repeat(values, num_features) for values in (gradient, hessian)]
    for level in range(depth):
        histogram_indices = (
            offset_bins + node_indices[:, None] * (num_features * BINS)
        ).ravel()
        left_grad, left_hess = (
            np.bincount(histogram_indices, values, num_features * BINS << level)
            .reshape(-1, num_features, BINS)
            .cumsum(axis=2)
            for values in repeated_stats
        )
        right_grad = left_grad[..., -1:] - left_grad
        right_hess = left_hess[..., -1:] - left_hess
        gains = left_grad**2 / (left_hess + l2_penalty) + right_grad**2 / (
            right_hess + l2_penalty
        )
        best_splits = gains.reshape(1 << level, -1).argmax(axis=1)
        splits.append(best_splits)
        node_indices = 2 * node_indices + (
            offset_bins[np.arange(len(bins)), best_splits[node_indices] // BINS]
            > best_splits[node_indices]
        )
    return np.divmod(np.concatenate(splits), BINS)


def _get_leaf_indices(
    rows: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    flat_values = rows.ravel()
    row_offsets = np.arange(len(rows)) * rows.shape[1]
    node_indices = np.zeros(len(rows), np.int64)
    for _ in range(len(features).bit_length()):
        node_indices = (
            2 * node_indices
            + 1
            + (
                flat_values.take(row_offsets + features.take(node_indices))
                > thresholds.take(node_indices)
            )
        )
    return node_indices - len(features)
