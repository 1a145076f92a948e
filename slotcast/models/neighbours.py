"""K-nearest-neighbour engagement estimates based on past matches.

Similarity is the cosine similarity of two matches' value counts, averaged over the features. Nearly
all matches share some value, so joining on shared values would amount to a cross join. Instead, both
sides are hash-partitioned into blocks. Each task scores a pair of blocks with a matrix product and
emits only the top k candidates per match.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotcast.functions.numbers import share_or_zero
from slotcast.operators.bookings import BOOKING_KEYS
from slotcast.operators.features import FEATURES, LABELS, feature_terms
from slotcast.sources.scratch import materialize

_BLOCK_COLUMNS = ["upcoming_block", "past_block"]
_CANDIDATE_SCHEMA = (
    "tournament_id bigint, match_id bigint, label string, similarity double, match_date date, "
    "content_id string, target double"
)


def _vectorize_terms(
    bags: pd.Series, terms: pd.Index, weights: Mapping[str, float]
) -> np.ndarray:
    """Build term count vectors, normalised and weighted per feature so that their dot product is the similarity."""
    counts = np.zeros((len(bags), len(terms)))
    row_idx = np.repeat(np.arange(len(bags)), bags.map(len))
    np.add.at(counts, (row_idx, terms.get_indexer(np.concatenate(bags.to_list()))), 1)
    features = np.array([term.partition("=")[0] for term in terms])
    for feature in np.unique(features):
        feature_counts = counts[:, features == feature]
        norms = np.maximum(np.linalg.norm(feature_counts, axis=1, keepdims=True), 1)
        counts[:, features == feature] = (
            feature_counts / norms * math.sqrt(weights[feature] / sum(weights.values()))
        )
    return counts


def _top_k_in_blocks(
    upcoming: pd.DataFrame, past: pd.DataFrame, count: int, weights: Mapping[str, float]
) -> pd.DataFrame:
    if upcoming.empty or past.empty:
        return pd.DataFrame()
    terms = pd.Index(
        sorted({term for bag in [*upcoming["terms"], *past["terms"]] for term in bag})
    )
    scores = (
        _vectorize_terms(upcoming["terms"], terms, weights)
        @ _vectorize_terms(past["terms"], terms, weights).T
    )
    same_tournament = (
        upcoming["tournament"].to_numpy()[:, None] == past["tournament"].to_numpy()
    )
    similarity = np.where(same_tournament, -1, np.round(scores, 9))

    results = []
    for label in LABELS:
        labelled = past[past[label] >= 0]
        sorted_candidates = labelled.sort_values(
            ["match_date", "content_id", label], ascending=[False, True, True]
        )
        candidate_idx = sorted_candidates.index.to_numpy()
        top_k_idx = candidate_idx[
            np.argsort(-similarity[:, candidate_idx], axis=1, kind="stable")[:, :count]
        ]
        query_idx = np.repeat(np.arange(len(upcoming)), top_k_idx.shape[1])
        neighbour_idx = top_k_idx.ravel()
        results.append(
            upcoming[BOOKING_KEYS]
            .iloc[query_idx]
            .assign(
                label=label,
                similarity=similarity[query_idx, neighbour_idx],
                match_date=past["match_date"].to_numpy()[neighbour_idx],
                content_id=past["content_id"].to_numpy()[neighbour_idx],
                target=past[label].to_numpy()[neighbour_idx],
            )
        )
    return pd.concat(results, ignore_index=True).query("similarity >= 0")


def _replicate_across_blocks(
    df: DataFrame, block_col: str, num_blocks: int, replica_col: str, num_replicas: int
) -> DataFrame:
    return df.withColumn(
        block_col, F.pmod(F.hash(*df.columns), F.lit(num_blocks))
    ).withColumn(replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))))


def estimate_with_knn(
    upcoming: DataFrame,
    training: DataFrame,
    count: int = 5,
    feature_weights: Mapping[str, float] | None = None,
    block_size: int = 2000,
) -> DataFrame:
    """Estimate each match's labels as similarity-weighted means over its nearest neighbours in other tournaments.

    The search is exact. Ties are broken by latest match date, then lowest content id and label value.
    Each feature has weight 1 unless overridden in ``feature_weights``.
    """
    weights = {**dict.fromkeys(FEATURES, 1.0), **(feature_weights or {})}
    queries = materialize(
        upcoming.select(*BOOKING_KEYS, "tournament", feature_terms().alias("terms"))
    )
    past = materialize(
        training.distinct().select(
            "content_id",
            "match_date",
            "tournament",
            feature_terms().alias("terms"),
            *LABELS,
        )
    )
    query_blocks, past_blocks = (
        max(1, math.ceil(df.count() / block_size)) for df in (queries, past)
    )
    candidates = (
        _replicate_across_blocks(
            queries, "upcoming_block", query_blocks, "past_block", past_blocks
        )
        .groupBy(*_BLOCK_COLUMNS)
        .cogroup(
            _replicate_across_blocks(
                past, "past_block", past_blocks, "upcoming_block", query_blocks
            ).groupBy(*_BLOCK_COLUMNS)
        )
        .applyInPandas(
            lambda left, right: _top_k_in_blocks(left, right, count, weights),
            _CANDIDATE_SCHEMA,
        )
    )
    rank_window = Window.partitionBy(*BOOKING_KEYS, "label").orderBy(
        F.desc("similarity"), F.desc("match_date"), "content_id", "target"
    )
    return (
        candidates.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= count)
        .groupBy(*BOOKING_KEYS, "label")
        .agg(
            share_or_zero(
                F.sum(F.col("similarity") * F.col("target")), F.sum("similarity")
            ).alias("estimate"),
            F.sort_array(F.collect_list(F.struct("place", "content_id")))[
                "content_id"
            ].alias("neighbours"),
        )
    )
