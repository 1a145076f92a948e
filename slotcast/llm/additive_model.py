"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are a sum of lookup tables over the bins of one or two features. Round-robin boosting
adds one shallow tree to each table per cycle, so that no feature dominates a correlated one.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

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

# Bins per feature for main effects (1) and pairwise interactions (2).
BINS = {1: 64, 2: 16}
MIN_LEAF_EXAMPLES = 3
TREE_DEPTH = 2


@dataclass(frozen=True)
class Term:
    """The per-bin log-odds contribution of a feature or feature pair."""

    features: tuple[int, ...]
    edges: list[np.ndarray]
    table: np.ndarray

    def cells(self, features: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        return np.ravel_multi_index(
            to_bins(features[:, self.features], self.edges), self.table.shape
        )


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept plus additive terms. Each term's table can be inspected or plotted independently."""

    intercept: float
    terms: list[Term]

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return sigmoid(
            self.intercept
            + sum(term.table.ravel()[term.cells(features)] for term in self.terms)
        )


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    num_pairs: int = 5,
    num_cycles: int = 40,
    learning_rate: float = 0.04,
) -> AdditiveModel:
    """Fit one main effect per feature, then the ``num_pairs`` interactions that best explain the residuals.

    With no training examples, the model always predicts 0.5.
    """
    intercept = prior_logit(labels)
    feature_indices = range(features.shape[1])
    logits = np.full(len(labels), intercept)

    def init_terms(order: int) -> list[Term]:
        edges = [bin_edges(column, BINS[order]) for column in features.T]
        return [
            Term(
                term_features,
                [edges[i] for i in term_features],
                np.zeros((BINS[order],) * order),
            )
            for term_features in combinations(feature_indices, order)
        ]

    def fit_tree(term: Term, cells: np.ndarray) -> tuple[float, np.ndarray]:
        sums = histogram(cells, loss_terms(logits, labels), term.table.size).reshape(
            3, *term.table.shape
        )
        return (
            _fit_interaction_tree(sums)
            if len(term.features) == 2
            else _fit_main_effect_tree(sums, TREE_DEPTH)
        )

    def boost(terms: list[Term]) -> list[Term]:
        for term, cells in [
            (term, term.cells(features)) for term in terms
        ] * num_cycles:
            step = learning_rate * fit_tree(term, cells)[1]
            term.table[...] += step
            logits[:] += step.ravel()[cells]
        return terms

    main_effects = boost(init_terms(1))
    candidates = sorted(
        init_terms(2), key=lambda term: -fit_tree(term, term.cells(features))[0]
    )
    return AdditiveModel(intercept, main_effects + boost(candidates[:num_pairs]))


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    """Return a leaf's gain, or negative infinity if it has fewer than ``MIN_LEAF_EXAMPLES`` examples."""
    return np.where(
        sums[2] >= MIN_LEAF_EXAMPLES, leaf_gain(sums, leaf_value(sums)), -np.inf
    )


def _fit_main_effect_tree(sums: np.ndarray, depth: int) -> tuple[float, np.ndarray]:
    """Fit a greedy tree on one feature and return its gain and per-bin values."""
    left = sums.cumsum(axis=1)
    total = sums.sum(axis=1)
    gains = _leaf_gain(left) + _leaf_gain(total[:, None] - left)
    if not depth or gains.max() <= _leaf_gain(total):
        return float(_leaf_gain(total)), np.full(sums.shape[1], leaf_value(total))
    gains, values = zip(
        *(
            _fit_main_effect_tree(child, depth - 1)
            for child in np.split(sums, [gains.argmax() + 1], axis=1)
        )
    )
    return sum(gains), np.concatenate(values)


def _fit_interaction_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split on each of two features and return its gain and per-cell values.

    The splits are chosen jointly because a pure interaction is not detectable from either feature alone.
    """
    prefix_sums = sums.cumsum(axis=1).cumsum(axis=2)
    row_sums = prefix_sums[:, :, -1:]
    col_sums = prefix_sums[:, -1:, :]
    total = prefix_sums[:, -1:, -1:]
    quadrants = [
        prefix_sums,
        row_sums - prefix_sums,
        col_sums - prefix_sums,
        total - row_sums - col_sums + prefix_sums,
    ]
    gains = sum(map(_leaf_gain, quadrants))
    if not np.isfinite(gains.max()):
        return 0.0, np.zeros(gains.shape)
    split_row, split_col = np.unravel_index(gains.argmax(), gains.shape)
    values = np.array(
        [leaf_value(quadrant[:, split_row, split_col]) for quadrant in quadrants]
    )
    cell_row, cell_col = np.indices(gains.shape)
    return (
        float(gains.max()),
        values[2 * (cell_row > split_row) + (cell_col > split_col)],
    )
