"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) in NumPy.

Tokens are encoded as *types*, each with a list of feature names, so features are computed once per
distinct word shape. All sequences in a batch are processed together, one position per step. State 0
should be the most common state: decoding skips tokens that are guaranteed to have it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from slotcast.llm.arrays import (
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    reduce_runs,
)

# A token's state depends on the features of the tokens at these relative offsets.
CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
_BOUNDARY_FEATURE = "edge of the sequence"


class Sequences(NamedTuple):
    """Concatenated non-empty sequences, with each token stored as an index into ``features``."""

    types: np.ndarray
    features: Sequence[Sequence[str]]
    lengths: np.ndarray


def _pack_by_position(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Return token indices ordered by position (longest sequence first) and each step's (previous, current) slices."""
    batch_sizes = np.bincount(lengths - 1)[::-1].cumsum()[::-1]
    sequence_ids = np.argsort(-lengths, kind="stable")[concat_ranges(0, batch_sizes)]
    positions = counts_to_run_ids(batch_sizes)
    steps = [
        slice(*bounds) for bounds in pairwise(counts_to_offsets(batch_sizes).tolist())
    ]
    step_pairs = [
        (slice(prev.start, prev.start + curr.stop - curr.start), curr)
        for prev, curr in pairwise(steps)
    ]
    return counts_to_offsets(lengths)[sequence_ids] + positions, step_pairs


class _ContextFeatures:
    """In-vocabulary context features for the selected tokens (by default, all tokens in input order)."""

    def __init__(
        self,
        sequences: Sequences,
        feature_ids: dict[str, int],
        tokens: np.ndarray | slice = slice(None),
    ):
        types, features, lengths = sequences
        padding = max(map(abs, CONTEXT_OFFSETS))
        positions = np.arange(len(types)) + padding * (counts_to_run_ids(lengths) + 1)
        padded = np.full(len(types) + padding * (len(lengths) + 1), len(features))
        padded[positions] = types
        self.neighbours = [
            padded[positions[tokens] + offset] for offset in CONTEXT_OFFSETS
        ]
        ids_by_type = [
            [feature_ids[name] for name in names if name in feature_ids]
            for names in (*features, [_BOUNDARY_FEATURE])
        ]
        self.feature_counts = np.array([len(ids) for ids in ids_by_type])
        self.feature_ids = np.array(
            [feature_id for ids in ids_by_type for feature_id in ids]
        )

    def emissions(self, weights: np.ndarray) -> np.ndarray:
        """Return emission scores with shape ``(n_states, n_tokens)``."""
        offsets = counts_to_offsets(self.feature_counts)
        type_scores = (
            reduce_runs(table[self.feature_ids], offsets, dtype=np.float32)
            for table in weights
        )
        return np.ascontiguousarray(
            sum(
                table.take(types, axis=0)
                for table, types in zip(type_scores, self.neighbours)
            ).T
        )


class _PackedBatch(_ContextFeatures):
    """Context features for all tokens, in ``_pack_by_position`` order."""

    def __init__(self, sequences: Sequences, feature_ids: dict[str, int]):
        self.tokens, self.links = _pack_by_position(sequences.lengths)
        super().__init__(sequences, feature_ids, self.tokens)


@dataclass(frozen=True)
class Crf:
    """A CRF with emission weights indexed by (offset, feature, state) and a state transition matrix."""

    feature_ids: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, sequences: Sequences) -> np.ndarray:
        """Return the states on the highest-scoring path through each sequence.

        If state 0 outscores all others at a token regardless of its neighbours, every optimal path uses it.
        Viterbi runs only on the segments between such tokens, so even a million-word line takes few steps.
        """
        scores = _ContextFeatures(sequences, self.feature_ids).emissions(self.weights)
        transitions = self.transitions.astype(np.float32)
        max_gain = (transitions - transitions[:, :1]).max(axis=0, initial=0) + (
            transitions - transitions[:1]
        ).max(axis=1, initial=0)
        ambiguous = np.flatnonzero(
            (scores[1:] + max_gain[1:, None] >= scores[0]).any(axis=0)
        )
        is_boundary = np.zeros(scores.shape[1] + 1, bool)
        is_boundary[counts_to_offsets(sequences.lengths)] = True
        is_run_start = np.diff(ambiguous, prepend=-2) > 1
        is_run_end = np.diff(ambiguous, append=len(is_boundary)) > 1
        scores = scores[:, ambiguous]
        scores[:, is_run_start & ~is_boundary[ambiguous]] += transitions[0, :, None]
        scores[:, is_run_end & ~is_boundary[ambiguous + 1]] += transitions[:, :1]
        lengths = np.diff(
            np.flatnonzero(is_run_start | is_boundary[ambiguous]), append=len(ambiguous)
        )
        states = np.zeros(len(sequences.types), np.int64)
        states[ambiguous] = _viterbi(scores, transitions, lengths)
        return states


def _viterbi(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the best path for each concatenated sequence, given scores of shape ``(n_states, n_tokens)``."""
    tokens, step_pairs = _pack_by_position(lengths)
    best_scores = scores.take(tokens, axis=1)
    for prev, curr in step_pairs:
        incoming_scores = (best_scores[:, None, prev] + transitions[:, :, None]).max(
            axis=0
        )
        # Keep scores relative to state 0 to avoid losing precision on long sequences.
        best_scores[:, curr] += incoming_scores - incoming_scores[0]
    path = best_scores.argmax(axis=0)
    for prev, curr in reversed(step_pairs):
        path[prev] = (best_scores[:, prev] + transitions[:, path[curr]]).argmax(axis=0)
    states = np.empty_like(path)
    states[tokens] = path
    return states


def fit_crf(
    sequences: Sequences,
    states: np.ndarray,
    n_states: int,
    steps: int = 60,
    l2_penalty: float = 0.1,
) -> Crf:
    """Fit a CRF by maximising the L2-regularised log-likelihood of ``states`` with Adam."""
    feature_names = sorted(
        {
            _BOUNDARY_FEATURE,
            *(name for features in sequences.features for name in features),
        }
    )
    crf = Crf(
        {name: feature_id for feature_id, name in enumerate(feature_names)},
        np.zeros((len(CONTEXT_OFFSETS), len(feature_names), n_states)),
        np.zeros((n_states, n_states)),
    )
    batch = _PackedBatch(sequences, crf.feature_ids)
    one_hot_labels = np.eye(n_states)[:, states[batch.tokens]]
    adam_state = [
        (param, np.zeros_like(param), np.zeros_like(param))
        for param in (crf.weights, crf.transitions)
    ]
    for step in range(1, steps + 1):
        for (param, first_moment, second_moment), gradient in zip(
            adam_state, _compute_gradients(crf, batch, one_hot_labels)
        ):
            gradient -= l2_penalty * param
            first_moment += 0.2 * (gradient - first_moment)
            second_moment += 0.1 * (gradient**2 - second_moment)
            param += (
                0.15
                * first_moment
                / (1 - 0.8**step)
                / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-8)
            )
    return crf


def _compute_gradients(
    crf: Crf, batch: _PackedBatch, one_hot_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute observed minus expected feature counts using the scaled forward-backward algorithm."""
    scores = batch.emissions(crf.weights).astype(np.float64)
    exp_emissions = np.exp(scores - scores.max(axis=0))
    exp_transitions = np.exp(crf.transitions)
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    transition_grad = np.zeros_like(exp_transitions)
    for prev, curr in batch.links:
        forward[:, curr] *= exp_transitions.T @ forward[:, prev]
        forward[:, curr] /= forward[:, curr].sum(axis=0)
    for prev, curr in reversed(batch.links):
        message = exp_emissions[:, curr] * backward[:, curr]
        message /= (forward[:, prev] * (exp_transitions @ message)).sum(axis=0)
        backward[:, prev] = exp_transitions @ message
        transition_grad += one_hot_labels[:, prev] @ one_hot_labels[
            :, curr
        ].T - exp_transitions * (forward[:, prev] @ message.T)
    marginals = forward * backward
    errors = one_hot_labels - marginals / marginals.sum(axis=0)

    weight_grad = np.zeros_like(crf.weights)
    for offset_grad, types in zip(weight_grad, batch.neighbours):
        type_grad = np.array(
            [np.bincount(types, error, len(batch.feature_counts)) for error in errors]
        ).T
        np.add.at(
            offset_grad,
            batch.feature_ids,
            np.repeat(type_grad, batch.feature_counts, axis=0),
        )
    return weight_grad, transition_grad
