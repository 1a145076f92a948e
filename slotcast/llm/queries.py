"""Queries that run each corpus operator on its table in a data directory, with production settings.

Each returns a report of counts, classifications and digests that can be stored and compared across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.decontamination import mark_contamination
from slotcast.llm.jaccard import jaccard_join
from slotcast.llm.language_id import fit_text_model, identify_languages
from slotcast.llm.language_model import fit_language_model
from slotcast.llm.mixing import cyclic_weights, plan_mix, with_size_and_quality
from slotcast.llm.pii import find_pii, fit_tagger
from slotcast.llm.pii_examples import generate_synthetic_examples
from slotcast.llm.pii_patterns import PATTERN_KINDS
from slotcast.llm.quality import apply_quality_rules, score_quality
from slotcast.llm.repeats import remove_repeats
from slotcast.llm.statistics import COUNT_COLUMNS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold`` of a deterministic split by id. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page, using a text model trained on the documents."""
    model = fit_text_model(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(10, 0)
    scores = fit_language_model(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings, and report each document's removed spans and a digest of the rest."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(read_table(spark, data_dir, "documents"), length=200).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "removed",
    )


def plan_default_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the corpus, cycling source weights 5, 2 and 1, with at most two epochs per source."""
    return plan_mix(
        with_size_and_quality(docs),
        cyclic_weights(docs, (5, 2, 1)),
        budget=1.5,
        max_epochs=2,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words that the default mix samples from each document."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_default_mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated with benchmark items, and which ones."""
    marked = mark_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return marked.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        "leaks",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels for 75% of the ids."""
    held_out = _in_fold(4, 2)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return score_quality(read_table(spark, data_dir, "documents"), labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and link count, at a Jaccard threshold of 0.9 on three-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"),
        width=3,
        threshold=0.9,
        count_links=True,
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's regex match counts by kind, a digest of them, and all spans as ``kind:start:end``."""

    def format_spans(column: str) -> Column:
        return F.array_join(
            F.transform(
                column, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("base_spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_pii(
        read_table(spark, data_dir, "documents"),
        fit_tagger(generate_synthetic_examples(spark)),
    ).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text counts and whether it passes the hard rules and the boosted trees."""
    scored = apply_quality_rules(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return scored.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "tree_score")
