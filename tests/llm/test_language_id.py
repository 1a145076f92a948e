"""Tests for language identification. All pages and URLs are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotcast.llm import web_pages
from slotcast.llm.language_id import fit_text_model, identify_languages
from slotcast.llm.queries import read_table
from slotcast.llm.texts import Texts
from slotcast.sources.scratch import create_small_dataframe
from tests.llm.corpus import collect_by_id

PAGES_SCHEMA = "page_id long, url string, html string"
TEXT_BY_LANGUAGE = {
    "de": "der die und nicht schon ich auch eine durch werden ",
    "en": "the and with that this which would there have what ",
    "fr": "le les des vous avec pour que elle aux nous mais ",
}


def test_extracts_fields_from_html_and_urls(spark):
    cases = {
        (
            "HTTP://a@News.Example.co.uk.:80/a@b",
            "<HTML xml:lang='PT-br'><nav>x</nav>a<!-- <p> -->b&amp;c<script>d",
        ): (*("news.example.co.uk", "example.co.uk", "pt", "a b c"),),
        (
            "a.b.example.de/x",
            '<meta content="de, en" http-equiv="Content-Language">1 < 2',
        ): (*("a.b.example.de", "example.de", "de", "1 < 2"),),
        (None, '<html data-lang="fr" lang="english"><p lang="es">x'): (
            "",
            "",
            None,
            "x",
        ),
    }
    html = F.col("html")
    host = web_pages.extract_host(F.col("url"))
    columns = [
        host,
        web_pages.extract_domain(host),
        web_pages.extract_declared_language(html),
        F.trim(web_pages.extract_visible_text(html)),
    ]
    assert list(
        map(
            tuple,
            create_small_dataframe(spark, "url string, html string", cases)
            .select(columns)
            .collect(),
        )
    ) == [*cases.values()]


def test_text_model_is_accurate_on_held_out_documents(spark, data_root):
    docs_df = read_table(spark, str(data_root / "sf0.01"), "documents")
    model = fit_text_model(docs_df.filter("doc_id % 4 > 0"))
    held_out = docs_df.filter("doc_id % 4 = 0").toArrow()
    predictions = model.log_likelihoods(Texts(held_out["text"].combine_chunks()))[
        0
    ].argmax(axis=1)
    assert (
        np.mean(np.array(model.languages)[predictions] == held_out["lang"].to_pylist())
        > 0.95
    )


def test_each_signal_determines_language_when_others_are_missing(spark):
    labelled = [*TEXT_BY_LANGUAGE.items(), (None, "ignored"), ("en", None)]
    model = fit_text_model(
        create_small_dataframe(spark, "lang string, text string", labelled)
    )
    crawl = [
        (f"http://site{n}.test", f"<html lang=en>{TEXT_BY_LANGUAGE['en'] * 9}")
        for n in range(60)
    ]
    crawl += [("http://www.maison.test", TEXT_BY_LANGUAGE["fr"] * 9)] * 40 + [
        ("http://de.maison.test", TEXT_BY_LANGUAGE["de"] * 9)
    ] * 15
    cases = {
        (None, None): "en",
        ("http://new.test", "<html lang=de>"): "de",
        ("http://new.at", ""): "de",
        ("http://new.maison.test", "<html lang=xx>123"): "fr",
        ("http://de.maison.test", None): "de",
        (
            "http://www.maison.test",
            f"<html lang=en>{TEXT_BY_LANGUAGE['de'] * 20_000}",
        ): "de",
    }
    pages_df = create_small_dataframe(
        spark,
        PAGES_SCHEMA,
        [(page_id, *page) for page_id, page in enumerate([*cases, *crawl])],
    )
    rows_by_id = collect_by_id(
        identify_languages(
            pages_df.withColumns({"lang": F.lit(1), "host": F.lit(2)}), model
        ),
        "page_id",
    )
    assert [rows_by_id[page_id].lang for page_id in range(len(cases))] == [
        *cases.values()
    ]
    assert rows_by_id[0].text_lang is None and rows_by_id[
        0
    ].confidence == pytest.approx(61 / 119, abs=0.01)
    assert all(
        sum(row.posterior.values()) == pytest.approx(1) for row in rows_by_id.values()
    )
    assert identify_languages(pages_df.limit(0), model).collect() == []


def test_language_is_null_without_training_data(spark):
    model = fit_text_model(
        create_small_dataframe(spark, "lang string, text string", [])
    )
    rows = identify_languages(
        create_small_dataframe(
            spark, PAGES_SCHEMA, [(None, "a.test", "<html lang=de>x")] * 2
        ),
        model,
    ).collect()
    assert [(row.declared_lang, row.lang) for row in rows] == [("de", None)] * 2
