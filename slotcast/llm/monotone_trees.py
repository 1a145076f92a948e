"""Gradient-boosted trees with monotonic constraints, stored as flat arrays of nodes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from slotcast.llm.boosting import (
    bin_edges,
    histogram,
    leaf_gain,
    leaf_value,
    loss_terms,
    prior_logit,
    sigmoid,
    to_bins,
)

BINS = 64
MIN_LEAF_EXAMPLES = 3
# A row goes right if its feature exceeds the threshold. Both children of a leaf point to the leaf itself.
NODE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("left", "i4"),
        ("right", "i4"),
        ("value", "f8"),
    ]
)


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored in a single array of nodes."""

    nodes: np.ndarray
    roots: np.ndarray
    depth: int
    intercept: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1. Traversal is vectorised over all rows and trees, one level at a time."""
        node_indices = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            node = self.nodes[node_indices]
            goes_right = (
                np.take_along_axis(features, node["feature"], axis=1)
                > node["threshold"]
            )
            node_indices = np.where(goes_right, node["right"], node["left"])
        return sigmoid(self.intercept + self.nodes["value"][node_indices].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    num_trees: int = 60,
    max_depth: int = 3,
    learning_rate: float = 0.15,
) -> Forest:
    """Fit an ensemble that is non-decreasing in features with constraint 1 and non-increasing in those with -1.

    A constrained split must order its children's values accordingly, and their midpoint then bounds
    every leaf below them. With no training examples, the model always predicts 0.5.
    """
    edges = [bin_edges(column, BINS) for column in features.T]
    bins = to_bins(features, edges)
    intercept = prior_logit(labels)
    logits = np.full(len(labels), intercept)
    nodes = []

    def grow_tree(
        rows: np.ndarray,
        terms: np.ndarray,
        remaining_depth: int,
        lower: float,
        upper: float,
    ) -> int:
        histograms = np.stack(
            [histogram(column, terms, BINS) for column in bins[:, rows]], axis=1
        )
        split = (
            _find_best_split(histograms, constraints, lower, upper)
            if remaining_depth
            else None
        )
        if split is None:
            value = learning_rate * np.clip(leaf_value(terms.sum(axis=1)), lower, upper)
            logits[rows] += value
            nodes.append((0, np.inf, len(nodes), len(nodes), value))
            return len(nodes) - 1
        feature, split_bin, midpoint = split
        child_bounds = {
            0: [(lower, upper)] * 2,
            1: [(lower, midpoint), (midpoint, upper)],
            -1: [(midpoint, upper), (lower, midpoint)],
        }
        goes_left = bins[feature, rows] <= split_bin
        children = [
            grow_tree(rows[mask], terms[:, mask], remaining_depth - 1, *bounds)
            for mask, bounds in zip(
                (goes_left, ~goes_left), child_bounds[constraints[feature]]
            )
        ]
        nodes.append((feature, edges[feature][split_bin], *children, 0.0))
        return len(nodes) - 1

    roots = [
        grow_tree(
            np.arange(len(labels)),
            loss_terms(logits, labels),
            max_depth,
            -np.inf,
            np.inf,
        )
        for _ in range(num_trees)
    ]
    return Forest(np.array(nodes, NODE), np.array(roots), max_depth, intercept)


def _find_best_split(
    histograms: np.ndarray, constraints: np.ndarray, lower: float, upper: float
) -> tuple[int, int, float] | None:
    """Return the best split's feature, last left bin and midpoint of the child values, or None if no valid split has gain."""
    left_sums = histograms.cumsum(axis=2)
    node_sums = (left_sums, left_sums[:, :, -1:] - left_sums, left_sums[:, :, -1:])
    values = [np.clip(leaf_value(sums), lower, upper) for sums in node_sums]
    left_gain, right_gain, parent_gain = map(leaf_gain, node_sums, values)
    is_valid = np.minimum(node_sums[0][2], node_sums[1][2]) >= MIN_LEAF_EXAMPLES
    is_valid &= constraints[:, None] * (values[1] - values[0]) >= 0
    gains = np.where(is_valid, left_gain + right_gain - parent_gain, 0)
    best = np.unravel_index(gains.argmax(), gains.shape)
    return (
        (*best, (values[0][best] + values[1][best]) / 2) if gains[best] > 1e-9 else None
    )
