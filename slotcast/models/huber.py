"""Robust linear regression on bags of terms, fitting multiple labels at once.

MLlib's Huber regression estimates the loss scale jointly with the weights and fits one label per
run. Here the threshold is fixed and each pass over the data updates every model: tasks aggregate
the loss, gradient and Hessian over their partitions, and only those sums are sent to the driver.

The Hessian is approximated by a dense block for the most frequent terms and a diagonal for the rest,
so the sums scale linearly with vocabulary size. L-BFGS compensates for the omitted off-diagonal entries.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.text import json_literal
from slotcast.models.terms import vocabulary
from slotcast.sources.scratch import materialize

# Size of the dense Hessian block, which covers the intercept and the most frequent terms.
DENSE_TERMS = 256
MAX_PASSES = 500
GRADIENT_TOLERANCE = 1e-10

# Number of partial sums merged at each node of the tree aggregation.
_FAN_IN = 16
_HISTORY_SIZE = 20
_SUMS_SCHEMA = "model string, sums binary"


@dataclass(frozen=True)
class LinearModels:
    """Fitted models keyed by name. Each weight vector holds the intercept followed by one weight per term."""

    terms: Sequence[str]
    weights: Mapping[str, np.ndarray]
    objectives: Mapping[str, float]

    def predict(self, model: Column, terms: Column) -> Column:
        """Score a bag of terms with the named model. Out-of-vocabulary terms are ignored."""
        lookup = {
            name: dict(zip(["", *self.terms], weights.tolist()))
            for name, weights in self.weights.items()
        }
        weights = F.try_element_at(
            json_literal(lookup, "map<string, map<string, double>>"), model
        )
        return F.aggregate(
            terms,
            weights[""],
            lambda acc, term: acc
            + F.coalesce(F.try_element_at(weights, term), F.lit(0.0)),
        )


class _Optimizer:
    """Damped Newton / L-BFGS optimiser for a single model. ``trial`` is the weight vector to evaluate next."""

    def __init__(self, size: int, penalty: float):
        self.trial = np.zeros(size)
        self.objective = math.inf
        self.weights = self.gradient = self._blocks = self._diagonals = None
        self._ridge = np.r_[0.0, np.full(size - 1, 2 * penalty)]
        self._dense = min(size, DENSE_TERMS)
        self._history = deque(maxlen=_HISTORY_SIZE if size > DENSE_TERMS else 0)
        self._caution = self._length = 1.0

    def advance(self, sums: np.ndarray) -> None:
        """Accept the trial and reduce damping if the objective improves; otherwise increase damping and backtrack."""
        size, trial = len(self.trial), self.trial
        [loss], loss_gradient, diagonals, blocks = np.split(
            sums[1:] / sums[0], [1, 1 + size, 1 + 3 * size]
        )
        objective = float(loss + self._ridge @ trial**2 / 2)
        gradient = loss_gradient + self._ridge * trial
        if objective <= self.objective * (1 + 1e-13):
            if self.weights is not None:
                self._caution, self._length = max(self._caution / 3, 1e-6), 1.0
                if (trial - self.weights) @ (gradient - self.gradient) > 0:
                    self._history.append(
                        (trial - self.weights, gradient - self.gradient)
                    )
            self.weights, self.objective, self.gradient = trial, objective, gradient
            self._diagonals, self._blocks = diagonals.reshape(2, size), blocks.reshape(
                2, self._dense, self._dense
            )
        else:
            self._caution, self._length = min(self._caution * 5, 1.0), self._length / 2
        self.trial = self.weights - self._length * self._direction()

    def _solve(self, vector: np.ndarray) -> np.ndarray:
        """Apply the approximate inverse Hessian. Damping (``_caution``) interpolates from Newton (0) to IRLS (1)."""
        hessian_weights = np.array([1, self._caution])
        ridge = self._ridge
        block = np.tensordot(hessian_weights, self._blocks, 1) + np.diag(
            ridge[: self._dense]
        )
        diagonal_solution = (
            vector[self._dense :]
            / (hessian_weights @ self._diagonals + ridge)[self._dense :]
        )
        return np.r_[np.linalg.solve(block, vector[: self._dense]), diagonal_solution]

    def _direction(self) -> np.ndarray:
        direction, alphas = self.gradient, []
        for step, grad_delta in reversed(self._history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        direction = self._solve(direction)
        for step, grad_delta in self._history:
            direction = direction + step * (
                alphas.pop() - grad_delta @ direction / (step @ grad_delta)
            )
        return direction


def _serialize_sums(sums: Mapping[str, np.ndarray]) -> Iterator[pd.DataFrame]:
    for model, values in sums.items():
        yield pd.DataFrame({"model": [model], "sums": [values.tobytes()]})


def _compute_model_sums(
    rows: pd.DataFrame, terms: pd.Index, weights: np.ndarray
) -> np.ndarray:
    """Return the row count, loss, gradient, and inlier/outlier Hessian diagonals and blocks as one flat array."""
    size = len(weights)
    dense_size = min(len(weights), DENSE_TERMS)
    exploded = rows["terms"].reset_index(drop=True).explode().dropna()
    flat_idx = np.r_[
        np.arange(len(rows)) * size,
        exploded.index.to_numpy() * size + terms.get_indexer(exploded) + 1,
    ]
    flat_idx, term_counts = np.unique(flat_idx, return_counts=True)
    row_idx, col_idx = np.divmod(flat_idx, size)
    dense_features = np.zeros((len(rows), dense_size))
    dense_features[row_idx[col_idx < dense_size], col_idx[col_idx < dense_size]] = (
        term_counts[col_idx < dense_size]
    )

    sample_weights = rows["count"].to_numpy(float)
    threshold = rows["threshold"].to_numpy()
    residual = rows["target"].to_numpy() - np.bincount(
        row_idx, term_counts * weights[col_idx]
    )
    clipped = np.clip(residual, -threshold, threshold)
    irls_weights = sample_weights * threshold / np.maximum(np.abs(residual), threshold)
    curvatures = [
        irls_weights * (clipped == residual),
        irls_weights * (clipped != residual),
    ]
    return np.concatenate(
        [
            [
                sample_weights.sum(),
                sample_weights @ (clipped * (residual - clipped / 2)),
            ],
            -np.bincount(
                col_idx, term_counts * (sample_weights * clipped)[row_idx], size
            ),
            *(
                np.bincount(col_idx, term_counts**2 * curvature[row_idx], size)
                for curvature in curvatures
            ),
            *(
                ((dense_features.T * curvature) @ dense_features).ravel()
                for curvature in curvatures
            ),
        ]
    )


def _compute_partition_sums(
    terms: Broadcast, trials: Mapping[str, np.ndarray], batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    sums = {}
    for batch in batches:
        for model, rows in batch[batch["model"].isin(trials)].groupby("model"):
            sums[model] = sums.get(model, 0) + _compute_model_sums(
                rows, terms.value, trials[model]
            )
    yield from _serialize_sums(sums)


def _merge_sums(partial_sums) -> dict[str, np.ndarray]:
    """Merge serialised partial sums per model, sorting first so that the result is independent of arrival order."""
    sums = {}
    for model, values in sorted(
        (model, bytes(values)) for model, values in partial_sums
    ):
        sums[model] = sums.get(model, 0) + np.frombuffer(values)
    return sums


def _merge_sum_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    yield from _serialize_sums(
        _merge_sums(row for batch in batches for row in batch.itertuples(index=False))
    )


def _run_training_pass(
    rows: DataFrame,
    num_partitions: int,
    terms: Broadcast,
    trials: Mapping[str, np.ndarray],
) -> dict[str, np.ndarray]:
    partial_sums = rows.mapInPandas(
        partial(_compute_partition_sums, terms, trials), _SUMS_SCHEMA
    )
    while num_partitions > _FAN_IN:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        partial_sums = partial_sums.repartition(num_partitions).mapInPandas(
            _merge_sum_batches, _SUMS_SCHEMA
        )
    return _merge_sums(partial_sums.collect())


def fit(examples: DataFrame, penalty: float) -> LinearModels:
    """Fit each model by minimising the mean Huber loss plus ``penalty`` times the sum of squared weights.

    ``examples`` has a ``model`` name, ``terms``, a ``target`` and the ``threshold`` at which the
    loss switches from quadratic to linear. The intercept is not penalised. Convergence takes about
    ten passes for a small vocabulary and a few dozen for a large one.
    """
    deduped = materialize(
        examples.groupBy("model", "terms", "target", "threshold").count()
    )
    terms = vocabulary(deduped)
    num_partitions = max(1, len(deduped.inputFiles()))
    terms_bc = examples.sparkSession.sparkContext.broadcast(pd.Index(terms))
    solvers = {
        row.model: _Optimizer(len(terms) + 1, penalty)
        for row in deduped.select("model").distinct().collect()
    }
    unconverged = list(solvers)
    for _ in range(MAX_PASSES):
        trials = {model: solvers[model].trial for model in unconverged}
        for model, sums in _run_training_pass(
            deduped.coalesce(num_partitions), num_partitions, terms_bc, trials
        ).items():
            solvers[model].advance(sums)
        unconverged = [
            model
            for model in unconverged
            if np.abs(solvers[model].gradient).max() > GRADIENT_TOLERANCE
        ]
        if not unconverged:
            weights = {model: solver.weights for model, solver in solvers.items()}
            return LinearModels(
                terms,
                weights,
                {model: solver.objective for model, solver in solvers.items()},
            )
    raise RuntimeError(
        f"No convergence for {', '.join(unconverged)} after {MAX_PASSES} passes"
    )
