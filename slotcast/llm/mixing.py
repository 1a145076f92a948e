"""Mix sources to target weights using weighted sampling without replacement.

Each source gets a word budget. It is first allocated to full epochs, which include every document once.
For the remainder, documents are ordered by the exponential key ``-ln(u) / quality`` (Efraimidis and
Spirakis, 2006), and selected as long as each brings the cumulative size closer to the remaining budget.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.arrays import reduce_runs
from slotcast.llm.frames import (
    Columns,
    look_up,
    row_key,
    store,
    temp_column_name,
    with_text_columns,
)
from slotcast.llm.texts import Texts, between
from slotcast.operators.grouping import with_distributed_rank

# Quality floor, also used for null and NaN: such documents are sampled last, but can still fill a budget.
MIN_QUALITY = 1e-6


def with_size_and_quality(docs: DataFrame) -> DataFrame:
    """Add (or replace) ``size``, the word count, and a heuristic ``quality`` weight.

    Quality is the fraction of words that have a lower-case or non-ASCII letter in their last two bytes
    and differ from the previous word. Text that is null or has no words gets 0 for both columns.
    """

    def compute_metrics(texts: Texts) -> Columns:
        words = texts.words()
        last_bytes = texts.data[[words.ends - 1, words.ends - 2]]
        is_clean = (between(last_bytes, "a", "z") | (last_bytes >= 0x80)).any(axis=0)
        hashes = words.hashes()
        is_clean[1:] &= (hashes[1:] != hashes[:-1]) | (
            words.text[1:] != words.text[:-1]
        )
        return {
            "size": words.counts,
            "quality": reduce_runs(is_clean, words.offsets)
            / np.maximum(words.counts, 1),
        }

    return with_text_columns(docs, compute_metrics, "size long, quality double")


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, with sources in code point order, nulls last."""
    sources = with_distributed_rank(
        docs.select("source").distinct(), [F.col("source").asc_nulls_last()]
    )
    weights = F.array(*(F.lit(float(weight)) for weight in pattern))
    return sources.select(
        "source", weights[(F.col("position") - 1) % len(pattern)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each row of ``docs`` (``doc_id``, ``text``, ``source``, ``size``, ``quality``).

    A total of ``budget`` times the corpus size is split between sources by their ``weights`` (``source``,
    ``weight``). Each source is capped at ``max_epochs`` times its own size, and the excess is redistributed.
    Adds, or replaces, ``source_size``, ``target`` and ``copies``. Documents are never split, so a source
    misses its target by at most half a document. The result is deterministic for a given seed.

    Null is treated as its own source. A source without a positive weight gets no budget, and a null
    size counts as 0. Duplicate rows all count, and are selected or dropped together.
    """
    source_hash = F.xxhash64("source")
    size = F.coalesce("size", F.lit(0))
    candidates = store(
        docs.groupBy(source_hash.alias("source"), _sampling_key(seed).alias("key")).agg(
            F.sum(size).alias("size")
        )
    )
    weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy(source_hash.alias("source"))
        .agg(F.sum("weight").alias("weight"))
    )
    source_sizes = candidates.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _allocate_budget(
        store(source_sizes.join(weights, "source", "left").fillna({"weight": 0})),
        budget,
        max_epochs,
    )

    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    is_closer_to_target = F.col("running_total") - F.col("size") / 2 < F.col(
        "target"
    ) - full_epochs * F.col("source_size")
    cutoff_keys = (
        look_up(
            with_distributed_rank(candidates, ["key"], by=["source"], running="size"),
            targets,
            "source",
            "key",
        )
        .filter(is_closer_to_target)
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
    )
    join_key = temp_column_name()
    plan_col = temp_column_name()
    plans = targets.join(cutoff_keys, "source", "left").select(
        F.col("source").alias(join_key),
        F.struct(
            "source_size", "target", full_epochs.alias("epochs"), "last_key"
        ).alias(plan_col),
    )
    planned_docs = look_up(
        docs.withColumn(join_key, source_hash), store(plans), join_key, row_key()
    )
    plan = F.col(plan_col)
    copies = plan["epochs"] + F.when(
        _sampling_key(seed) <= plan["last_key"], 1
    ).otherwise(0)
    columns = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": copies,
    }
    return planned_docs.withColumns(columns).drop(join_key, plan_col)


def apply_mix_plan(planned_docs: DataFrame) -> DataFrame:
    """Explode the output of ``plan_mix`` into one row per copy, numbered by ``epoch`` from 1."""
    return planned_docs.filter(F.col("copies") > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), "copies"))
    )


def _sampling_key(seed: int) -> Column:
    """Build the sampling key. Its random value is a hash of the row, so it is stable across task retries."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_key()), 12) + 0.5
    ) / 2**52
    return -F.log(uniform) / F.greatest(
        F.nanvl(F.col("quality").cast("double"), F.lit(0.0)), F.lit(MIN_QUALITY)
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate by water-filling: increase the words per unit of weight until no further source reaches its cap."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_num_uncapped = 0.0, None
    while True:
        is_uncapped = weight * words_per_weight < cap
        total_size, capped_size, uncapped_weight, num_uncapped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(~is_uncapped, cap)),
            F.sum(F.when(is_uncapped, weight)),
            F.count_if(is_uncapped),
        ).first()
        if not uncapped_weight or num_uncapped == prev_num_uncapped:
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = max(
            words_per_weight,
            (budget * total_size - (capped_size or 0)) / uncapped_weight,
        )
        prev_num_uncapped = num_uncapped
