"""Least-squares gradient boosting on bags of terms. Each split tests for the presence of a single term.

The root is node 1. From node ``n``, a row goes to ``2n + 1`` if it contains the split term, otherwise to ``2n``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

TREE_SCHEMA = "struct<splits: map<bigint, string>, leaves: map<bigint, double>>"
MIN_LEAF_ROWS = 3


class BoostingStage(NamedTuple):
    """The tree added in one boosting iteration and the updated ensemble prediction for each row."""

    splits: dict[int, str]
    leaves: dict[int, float]
    estimates: np.ndarray


def encode_threshold_terms(features: Column) -> Column:
    """Encode a map of small integers as terms: ``x`` = 2 gives ``x>=1`` and ``x>=2``; null gives ``x is null``."""

    def encode_entry(entry: Column) -> Column:
        repeated_keys = F.array_repeat(entry["key"], entry["value"])
        threshold_terms = F.transform(
            repeated_keys, lambda name, i: F.concat_ws(">=", name, i + 1)
        )
        return F.coalesce(
            threshold_terms, F.array(F.concat(entry["key"], F.lit(" is null")))
        )

    return F.flatten(F.transform(F.map_entries(features), encode_entry))


def sort_deterministically(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sort rows by content so that floating-point sums and tie-breaking do not depend on shuffle order."""
    return pdf.assign(order=pdf["terms"].map("\n".join)).sort_values(
        ["order", "target", "weight"], ignore_index=True
    )


def grow_trees(
    pdf: pd.DataFrame, depth: int, learning_rate: float
) -> Iterator[BoostingStage]:
    """Yield boosting stages indefinitely, fitted on the ``terms``, ``target`` and ``weight`` columns.

    The learning rate is not applied to the first tree. Zero-weight rows get predictions but do not
    affect the fit. Trees are grown level-wise, splitting all nodes of a level at once.
    """
    exploded_terms = pdf["terms"].map(np.unique).explode().dropna()
    term_idx, vocab = pd.factorize(exploded_terms, sort=True)
    row_idx = exploded_terms.index.to_numpy()
    stride = len(vocab) + 1
    target = pdf["target"].to_numpy()
    weight = pdf["weight"].to_numpy(float)
    estimates = np.zeros(len(pdf))
    for shrinkage in chain([1.0], repeat(learning_rate)):
        stats, row_node, splits = (
            (weight * (target - estimates), weight, weight > 0),
            np.ones(len(pdf), np.int64),
            {},
        )
        entry_stats = [stat[row_idx] for stat in stats]
        for _ in range(depth):
            node_idx, node_ids = pd.factorize(row_node)
            bin_idx, bin_keys = pd.factorize(node_idx[row_idx] * stride + term_idx)
            bin_node, bin_term = np.divmod(bin_keys, stride)
            right_stats = np.array([np.bincount(bin_idx, stat) for stat in entry_stats])
            left_stats = (
                np.array([np.bincount(node_idx, stat) for stat in stats])[:, bin_node]
                - right_stats
            )
            best_term = _update_best_splits(
                right_stats,
                left_stats,
                bin_node,
                bin_term,
                np.full(len(node_ids), stride),
            )
            splits.update(
                zip(
                    node_ids[best_term < stride].tolist(),
                    vocab.to_numpy()[best_term[best_term < stride]],
                )
            )
            row_node = 2 * row_node
            row_node[row_idx[term_idx == best_term[node_idx[row_idx]]]] += 1
        node_idx, node_ids = pd.factorize(row_node)
        leaf_values = (
            shrinkage
            * np.bincount(node_idx, stats[0])
            / np.maximum(np.bincount(node_idx, weight), 1)
        )
        estimates = estimates + leaf_values[node_idx]
        yield BoostingStage(
            splits, dict(zip(node_ids.tolist(), leaf_values.tolist())), estimates
        )


def _update_best_splits(
    right: np.ndarray,
    left: np.ndarray,
    node_idx: np.ndarray,
    term_idx: np.ndarray,
    best_term: np.ndarray,
) -> np.ndarray:
    """Set each node's ``best_term`` in place to the term that most reduces squared error; lowest index wins ties."""
    valid = np.minimum(right[2], left[2]) >= MIN_LEAF_ROWS
    (right_sum, right_w, _), (left_sum, left_w, _), node_idx = (
        right[:, valid],
        left[:, valid],
        node_idx[valid],
    )
    gain = (
        (right_sum / right_w - left_sum / left_w) ** 2
        * right_w
        * left_w
        / (right_w + left_w)
    )
    best_gain = np.zeros(len(best_term))
    np.maximum.at(best_gain, node_idx, gain)
    is_best = gain > best_gain[node_idx] * (1 - 1e-9)
    np.minimum.at(best_term, node_idx[is_best], term_idx[valid][is_best])
    return best_term


def predict(trees: Column, depth: Column, terms: Column) -> Column:
    """Score a bag of terms by summing its leaf values over an array of ``TREE_SCHEMA`` structs."""

    def get_leaf_value(tree: Column) -> Column:
        def get_child(node: Column, _: Column) -> Column:
            return 2 * node + F.when(
                F.array_contains(terms, F.try_element_at(tree["splits"], node)), 1
            ).otherwise(0)

        leaf_id = F.aggregate(
            F.sequence(F.lit(1), depth), F.lit(1).cast("long"), get_child
        )
        return F.try_element_at(tree["leaves"], leaf_id)

    return F.aggregate(trees, F.lit(0.0), lambda acc, tree: acc + get_leaf_value(tree))
