"""Build a training mix from raw documents: filter, deduplicate, decontaminate, mask PII and mix sources.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every stage
except the last preserves its input columns. Part of the ``slotcast.llm`` subpackage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.decontamination import drop_contaminated
from slotcast.llm.frames import store
from slotcast.llm.jaccard import drop_near_duplicates
from slotcast.llm.mixing import apply_mix_plan
from slotcast.llm.pii import fit_tagger, mask_pii
from slotcast.llm.pii_examples import generate_synthetic_examples
from slotcast.llm.quality import drop_low_quality
from slotcast.llm.queries import read_table, plan_default_mix


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the hard rules or the tree model trained on ``labels``, e.g. null or empty text."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words are not clustered."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), width=5, threshold=0.8
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars`` if present. All rows are kept and null text stays null."""
    masked_df = mask_pii(docs, fit_tagger(generate_synthetic_examples(spark)))
    return (
        masked_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the default mix: one row per document per ``epoch`` that includes it, with the ``plan_mix`` columns."""
    return apply_mix_plan(plan_default_mix(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
