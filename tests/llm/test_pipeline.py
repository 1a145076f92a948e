"""The test corpus, including its email address, is synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from slotcast.llm.frames import store
from slotcast.sources.scratch import create_small_dataframe
from tests.llm.corpus import apply_random_edits, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(900, 25)
CLEAN_DOCS = {
    doc_id: generate_text(doc_id, 100 + 7 * doc_id) for doc_id in range(30)
} | {30: generate_text(30, 120_000)}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 150).upper().replace(" ", "### ")
    for doc_id in range(100, 115)
} | {120: None, 121: ""}
DUPLICATE_DOCS = {
    200: CLEAN_DOCS[3],
    201: apply_random_edits(CLEAN_DOCS[20], 1, 2),
    None: CLEAN_DOCS[4],
}
CONTAMINATED_DOCS = {
    300: f"{generate_text(300, 80)} {BENCHMARK_ITEM} {generate_text(301, 80)}"
}
PII_DOCS = {400: f"{generate_text(400, 80)} ann@example.org {generate_text(401, 80)}"}


@pytest.fixture
def folder(spark, tmp_path):
    labels = [
        *((doc_id, 1) for doc_id in range(20)),
        *((doc_id, 0) for doc_id in range(100, 110)),
    ]
    create_small_dataframe(spark, "doc_id long, quality int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    create_small_dataframe(
        spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_changes_only_targeted_documents(spark, folder):
    texts = (
        CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | PII_DOCS
    )
    rows = [
        (doc_id, text, None, ("a", None)[(doc_id or 0) % 2], len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs = create_small_dataframe(
        spark, DOCUMENTS_SCHEMA, [*rows, rows[0]]
    ).withColumns({"kept": F.lit(0), "size": F.lit("x")})
    schema, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        docs = store(stage(spark, docs, folder))
        results.append(docs.collect())

    id_counts = [Counter(row.doc_id for row in result) for result in results]
    assert id_counts[0] == Counter(
        [0, *CLEAN_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS, *PII_DOCS]
    )
    assert id_counts[1] == Counter([*CLEAN_DOCS, *CONTAMINATED_DOCS, *PII_DOCS])
    assert id_counts[2] == id_counts[3] == Counter([*CLEAN_DOCS, *PII_DOCS])
    masked = CLEAN_DOCS | {400: PII_DOCS[400].replace("ann@example.org", "[EMAIL]")}
    assert {row.doc_id: (row.text, row.n_chars) for row in results[3]} == {
        k: (v, len(v)) for k, v in masked.items()
    }
    assert set(id_counts[4].values()) <= {1, 2} and all(
        id_counts[4][doc_id] == 2 for doc_id in range(1, 30, 2)
    )


def test_pipeline_handles_empty_corpus(spark, folder):
    create_small_dataframe(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).collect() == []
