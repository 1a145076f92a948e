"""Two quality filters based on document-level text statistics.

Both train on a sample of at most ``max_examples`` rows of ``labels`` (``doc_id``, ``quality`` 0 or
1), then score every document in one pass without a shuffle. Scores depend only on the text.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.additive_model import fit_additive_model
from slotcast.llm.frames import Columns, temp_column_name, with_text_columns
from slotcast.llm.monotone_trees import fit_forest
from slotcast.llm.statistics import (
    COUNT_COLUMNS,
    FEATURE_COLUMNS,
    feature_matrix,
    sample_labelled_examples,
    text_statistics,
)
from slotcast.llm.texts import Texts

# Hard rules: the minimum word count, and the maximum percentage of words in repeated passages.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Increasing these features must never raise the score, regardless of label noise.
MONOTONE_DECREASING_FEATURES = (
    "symbol_share",
    "capital_share",
    "top_word_share",
    "repeat_word_share",
    "dup_line_share",
)


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    min_score: float = 0.5,
    max_examples: int = 20_000,
) -> DataFrame:
    """Classify ``docs`` (``doc_id``, ``text``) using hard rules and monotone boosted trees.

    Adds or replaces the ``text_statistics`` counts, ``base_failed`` (a hard rule failed),
    ``tree_score`` (the probability of quality 1) and ``kept``. A null or empty text fails the rules.
    Duplicate rows and null ids get no special handling. With no labels every score is 0.5, so
    by default only the hard rules reject documents.
    """
    constraints = np.array(
        [-(name in MONOTONE_DECREASING_FEATURES) for name in FEATURE_COLUMNS]
    )
    forest = fit_forest(
        *sample_labelled_examples(docs, labels, max_examples), constraints
    )

    def classify(texts: Texts) -> Columns:
        stats = text_statistics(texts)
        n_words = stats["n_words"]
        score = forest.probability(feature_matrix(stats))
        failed = (n_words < MIN_WORDS) | (
            100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        return {
            **stats,
            "base_failed": failed,
            "tree_score": score,
            "kept": ~failed & (score >= min_score),
        }

    counts_ddl = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    return with_text_columns(
        docs,
        classify,
        f"{counts_ddl}, base_failed boolean, kept boolean, tree_score double",
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, **kwargs) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, with their columns unchanged."""
    row_col = temp_column_name()
    scored = apply_quality_rules(
        docs.select("doc_id", "text", F.struct("*").alias(row_col)), labels, **kwargs
    )
    return scored.filter("kept").select(f"{row_col}.*")


def score_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DataFrame:
    """Add (or replace) ``score``: the probability of quality 1 under an additive model with interactions.

    A null text is scored as an empty string. Duplicate rows and null ids get no special handling.
    With no labels every score is 0.5.
    """
    model = fit_additive_model(*sample_labelled_examples(docs, labels, max_examples))
    return with_text_columns(
        docs,
        lambda texts: {
            "score": model.probability(feature_matrix(text_statistics(texts)))
        },
        "score double",
    )
