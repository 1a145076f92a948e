"""Shared helpers for the two boosted quality models: feature binning and Newton steps on the logistic loss."""

from __future__ import annotations

import numpy as np

# L2 regularization strength for leaf values.
L2_PENALTY = 1.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def prior_logit(labels: np.ndarray) -> float:
    """Return the prior log odds of label 1, with add-one smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute bin edges near the quantiles, each at the midpoint of the widest nearby gap between values."""
    values = np.sort(values)
    gaps = np.diff(values)
    chunks = np.array_split(np.arange(len(gaps)), num_bins - 1)
    split_indices = np.array(
        [chunk[gaps[chunk].argmax()] for chunk in chunks if len(chunk)], int
    )
    split_indices = split_indices[gaps[split_indices] > 0]
    return values[split_indices] + gaps[split_indices] / 2


def to_bins(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Return one row of bin indices per feature. Edge ``b`` is the inclusive upper bound of bin ``b``."""
    return np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, features.T)
        ]
    )


def loss_terms(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return three rows: each example's residual (negative gradient), Hessian and a count of 1."""
    probs = sigmoid(logits)
    return np.array([labels - probs, probs * (1 - probs), np.ones(len(labels))])


def histogram(cells: np.ndarray, terms: np.ndarray, num_cells: int) -> np.ndarray:
    """Sum the loss terms per cell."""
    return np.array([np.bincount(cells, term, num_cells) for term in terms], np.float64)


def leaf_value(sums: np.ndarray) -> np.ndarray:
    """Compute a leaf's Newton step from its summed loss terms."""
    return sums[0] / (sums[1] + L2_PENALTY)


def leaf_gain(sums: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Return twice the estimated loss reduction from adding ``value`` to a leaf's logits."""
    return value * (2 * sums[0] - value * (sums[1] + L2_PENALTY))
