from collections import Counter

import pytest
from pyspark.sql import functions as F

from slotcast.llm.mixing import (
    cyclic_weights,
    plan_mix,
    apply_mix_plan,
    with_size_and_quality,
)
from slotcast.llm.queries import plan_default_mix
from slotcast.sources.scratch import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    split_words,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = create_small_dataframe(
        spark, "source string", zip(["b", None, "é", "B", "", "b"])
    )
    assert dict(cyclic_weights(docs_df, (5, 2, 1)).collect()) == {
        "": 5,
        "B": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


def test_size_is_word_count_and_quality_is_higher_for_prose(spark):
    texts = [
        "Plain words, here.",
        "BUY!! NOW!! cheap x### x###",
        "a a a a",
        *EDGE_CASE_TEXTS,
    ]
    rows_by_id = collect_by_id(with_size_and_quality(documents(spark, texts)))
    assert [rows_by_id[doc_id]["size"] for doc_id in range(len(texts))] == [
        len(split_words(text)) for text in texts
    ]
    assert [rows_by_id[doc_id].quality for doc_id in range(5)] == [1, 0.2, 0.25, 0, 0]


def test_redistributes_excess_budget_and_fills_full_epochs_before_sampling(spark):
    # Weights 5, 2, 1, 5 split a 1,500-word budget. "a" is capped at 200, and its excess pushes
    # the null source past its cap of 700, leaving 600 for the other sources.
    doc_counts = {"a": 10, "b": 30, "c": 25, None: 35}
    rows = [
        (n, generate_text(n, 10), source)
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    rows += [(None, None, "a"), (None, None, "a"), (900, "", "c")]
    docs_df = create_small_dataframe(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {"target": F.lit("x"), "key": F.lit("given")}
    )
    plan_df = plan_default_mix(docs_df)
    plan_rows = plan_df.collect()
    assert len(plan_rows) == len(rows) and {row.key for row in plan_rows} == {"given"}
    assert {row.source: row.target for row in plan_rows} == pytest.approx(
        {"a": 200, "b": 400, "c": 200, None: 700}
    )
    assert {row.source: row.source_size for row in plan_rows} == {
        "a": 100,
        "b": 300,
        "c": 250,
        None: 350,
    }
    copy_counts = Counter((row.source, row.copies) for row in plan_rows if row["size"])
    assert copy_counts == {
        ("a", 2): 10,
        ("b", 2): 10,
        ("b", 1): 20,
        ("c", 1): 20,
        ("c", 0): 5,
        (None, 2): 35,
    }
    assert apply_mix_plan(plan_df).agg(F.sum("size")).first()[0] == 1500
    assert Counter(plan_default_mix(docs_df.repartition(5)).collect()) == Counter(
        plan_rows
    )


def test_sampling_probability_is_proportional_to_quality(spark):
    quality = F.when(F.col("id") % 3 == 0, 4.0).when(F.col("id") % 3 == 1, 1.0)
    columns = {
        "doc_id": F.col("id"),
        "text": F.lit("x"),
        "size": F.lit(1),
        "quality": quality,
    }
    docs_df = spark.range(60_100).withColumns(
        {**columns, "source": F.when(F.col("id") < 60_000, "s").otherwise("unlisted")}
    )
    plan_df = plan_mix(
        docs_df,
        create_small_dataframe(spark, WEIGHTS_SCHEMA, [("s", 1.0), ("absent", 9.0)]),
        budget=0.02,
    )
    copies_by_quality = dict(plan_df.groupBy("quality").agg(F.sum("copies")).collect())
    assert sum(copies_by_quality.values()) == 1202 and copies_by_quality[None] == 0
    assert copies_by_quality[4.0] / copies_by_quality[1.0] == pytest.approx(4, rel=0.2)


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_default_mix(create_small_dataframe(spark, DOCUMENTS_SCHEMA, [])).collect()
        == []
    )
