"""Identify the language of web pages by Bayesian fusion of text, markup and URL signals.

    posterior(language) ~ P(text | language) * P(declared code | language) * P(language | host)

Only the text model needs labels. The other two factors are estimated from the pages themselves, using
each page's text posterior as a soft vote. Markup is therefore weighted by its reliability in this crawl,
and the prior of a host with few pages is smoothed towards its domain, then its TLD, then the whole crawl.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.text import json_literal
from slotcast.llm.arrays import reduce_runs, to_list_array
from slotcast.llm.frames import (
    Columns,
    look_up,
    map_batches,
    share,
    store,
    with_text_columns,
)
from slotcast.llm.texts import Texts, between, iter_text_chunks, lower_case
from slotcast.llm.web_pages import (
    extract_declared_language,
    extract_domain,
    extract_host,
    extract_tld,
    extract_visible_text,
)
from slotcast.sources.scratch import collect_bounded

# The text model has one weight per language and bucket of hashed byte trigrams.
MAX_LANGUAGES = 250
BUCKET_BITS = 16
# Country-code TLDs by primary language, and the prior weight given to that language under those TLDs.
COUNTRY_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}
COUNTRY_SHARE = 0.8
# Half-life, in letters, of the probability that a page's text is mostly foreign-language banners (initially 0.5).
BANNER_LETTERS = 100


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes over byte trigrams: the log probability of each bucket (column) by language (row)."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log likelihoods, shifted so the best language is 0, and its trigram count.

        Each byte appears in three trigrams, so the log likelihoods are divided by three.
        """
        buckets, offsets = _trigrams(texts)
        sums = np.column_stack(
            [
                reduce_runs(row[buckets], offsets, dtype=np.float64)
                for row in self.log_probabilities
            ]
        )
        return (sums - sums.max(axis=1, keepdims=True)) / 3, np.diff(offsets)


def fit_text_model(docs: DataFrame) -> TextModel:
    """Fit the model from trigram counts of ``text`` by ``lang``. Rows without a language are ignored."""
    labelled = docs.select(
        F.lower("lang").alias("lang"), F.col("text").cast("string")
    ).filter(F.length("lang") > 0)
    language_rows = collect_bounded(
        labelled.select("lang").distinct(), MAX_LANGUAGES, "languages"
    )
    languages = sorted(row.lang for row in language_rows)

    def count_trigrams(batch: pa.RecordBatch) -> Iterator[Columns]:
        for language in pc.unique(batch["lang"]).to_pylist():
            column = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = sum(
                np.bincount(_trigrams(texts)[0], minlength=1 << BUCKET_BITS)
                for _, texts in iter_text_chunks(column)
            )
            yield {
                "cell": languages.index(language) << BUCKET_BITS
                | np.flatnonzero(counts),
                "n": counts[counts > 0],
            }

    cells = (
        map_batches(labelled, count_trigrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n"))
        .toArrow()
    )
    counts = np.bincount(
        cells[0].to_numpy(), cells[1].to_numpy(), len(languages) << BUCKET_BITS
    )
    counts = counts.reshape(len(languages), 1 << BUCKET_BITS)
    # Smooth every language with the same uniform mass, so an unseen trigram favours none of them.
    probabilities = 0.99 * counts / np.maximum(
        counts.sum(axis=1, keepdims=True), 1
    ) + 0.01 / (1 << BUCKET_BITS)
    return TextModel(languages, np.log(probabilities).astype(np.float32))


def identify_languages(
    pages: DataFrame, model: TextModel, smoothing: float = 10.0
) -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``, ``html``); other columns are ignored.

    Returns ``page_id``, ``host``, ``declared_lang``, ``text_lang`` (null without letters), and the
    fused ``lang`` with its ``confidence`` and the whole ``posterior``. Ties go to the first language
    by code. Each level of the address hierarchy counts the one above as ``smoothing`` pages.

    A null or unknown piece of evidence is left out of the product. Repeated rows each vote. If the
    model knows no language, the last four columns are null.
    """
    html = F.col("html").cast("string")
    evidence = pages.select(
        "page_id",
        extract_host(F.col("url").cast("string")).alias("host"),
        extract_declared_language(html).alias("declared_lang"),
        extract_visible_text(html).alias("text"),
    )
    if not model.languages:
        types = {
            "text_lang": "string",
            "lang": "string",
            "confidence": "double",
            "posterior": "map<string, double>",
        }
        return evidence.drop("text").withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in types.items()}
        )
    broadcast_model = share(pages.sparkSession, model)
    num_languages = len(model.languages)

    def score_texts(texts: Texts) -> Columns:
        log_likelihoods, trigram_counts = broadcast_model.value.log_likelihoods(texts)
        votes = (
            np.exp(log_likelihoods)
            / np.exp(log_likelihoods).sum(axis=1, keepdims=True)
            * (trigram_counts > 0)[:, None]
        )
        banner_prob = 0.5 ** (1 + trigram_counts[:, None] / BANNER_LETTERS)
        likelihood = (1 - banner_prob) * votes + banner_prob / num_languages
        offsets = np.arange(len(texts) + 1) * num_languages
        return {
            "likelihood": to_list_array(likelihood.ravel(), offsets),
            "votes": to_list_array(votes.ravel(), offsets),
        }

    evidence = store(
        with_text_columns(
            evidence, score_texts, "likelihood array<double>, votes array<double>"
        ).drop("text")
    )
    crawl_prior, markup_likelihood = _markup_likelihoods(evidence, model.languages)
    host_priors = store(_host_priors(evidence, model.languages, crawl_prior, smoothing))
    prior = F.coalesce(
        _leave_one_out_shares("host_votes", "votes", F.col("domain_prior"), smoothing),
        F.lit(crawl_prior.tolist()),
    )
    joint = F.zip_with(
        F.zip_with("likelihood", markup_likelihood, lambda a, b: a * b),
        prior,
        lambda a, b: a * b,
    )
    language_codes = F.lit(model.languages)

    def get_top_language(weights_col: str) -> Column:
        return F.when(
            F.array_max(weights_col) > 0,
            language_codes[F.array_position(weights_col, F.array_max(weights_col)) - 1],
        )

    return (
        look_up(evidence, host_priors, "host", "page_id", "left")
        .withColumn("joint", _normalize_weights(joint))
        .select(
            *("page_id", "host", "declared_lang"),
            get_top_language("votes").alias("text_lang"),
            get_top_language("joint").alias("lang"),
            F.array_max("joint").alias("confidence"),
            F.map_from_arrays(language_codes, "joint").alias("posterior"),
        )
    )


def _trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter, and per-text offsets. Non-letters map to 0."""
    data = lower_case(texts.data[: texts.offsets[-1]])
    is_letter = between(data, "a", "z") | (data >= 0x80)
    letters = (data * is_letter).astype(np.uint32)
    codes = (np.roll(letters, 1) << 16 | letters << 8 | np.roll(letters, -1))[is_letter]
    buckets = (codes * np.uint32(0x9E3779B1)) >> (32 - BUCKET_BITS)
    return buckets.astype(np.intp), np.searchsorted(
        np.flatnonzero(is_letter), texts.offsets
    )


def _sum_votes(votes_col: str, languages: list[str]) -> Column:
    return F.array(*(F.sum(F.col(votes_col)[i]) for i in range(len(languages))))


def _normalize_weights(weights: Column) -> Column:
    """Scale an array so that it sums to 1."""
    return F.aggregate(
        weights,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(weights, lambda w: w / total),
    )


def _leave_one_out_shares(
    group_votes_col: str, own_votes_col: str, parent_prior: Column, smoothing: float
) -> Column:
    """Return a group's smoothed language distribution, excluding the member's own votes to avoid double counting."""
    other_votes = F.zip_with(
        group_votes_col,
        own_votes_col,
        lambda total, own: F.greatest(total - own, F.lit(0.0)),
    )
    return _normalize_weights(
        F.zip_with(
            other_votes, parent_prior, lambda count, prior: count + smoothing * prior
        )
    )


def _markup_likelihoods(
    evidence: DataFrame, languages: list[str]
) -> tuple[np.ndarray, Column]:
    """Return the crawl-wide language prior, and a column of P(declared code | language) for each page.

    Each language starts with eight pseudo-counts for its own code and two spread evenly over all codes.
    """
    declared_index = F.coalesce(
        F.array_position(F.lit(languages), F.col("declared_lang")), F.lit(0)
    )
    votes = np.zeros((len(languages) + 1, len(languages)))
    for index, vote_totals in (
        evidence.groupBy(declared_index).agg(_sum_votes("votes", languages)).collect()
    ):
        votes[index] = vote_totals
    confusion = votes[1:] + 8 * np.eye(len(languages)) + 2 / len(languages)
    likelihoods = np.vstack(
        [np.ones(len(languages)), confusion / confusion.sum(axis=0)]
    )
    crawl_prior = (votes.sum(axis=0) + 1) / (votes.sum() + len(languages))
    return (
        crawl_prior,
        json_literal(likelihoods.tolist(), "array<array<double>>")[declared_index],
    )


def _host_priors(
    evidence: DataFrame, languages: list[str], crawl_prior: np.ndarray, smoothing: float
) -> DataFrame:
    """Return each host's vote totals, and a prior estimated from the rest of its domain and TLD."""
    hosts = (
        evidence.filter(F.col("host") != "")
        .groupBy("host")
        .agg(_sum_votes("votes", languages).alias("host_votes"))
    )
    hosts = store(hosts.withColumn("domain", extract_domain(F.col("host"))))
    domains = hosts.groupBy("domain").agg(
        _sum_votes("host_votes", languages).alias("domain_votes")
    )
    domains = store(domains.withColumn("suffix", extract_tld(F.col("domain"))))
    suffixes = store(
        domains.groupBy("suffix").agg(
            _sum_votes("domain_votes", languages).alias("suffix_votes")
        )
    )

    country_priors = (
        F.when(
            F.col("suffix").isin(COUNTRY_SUFFIXES[language].split()),
            F.lit(
                (COUNTRY_SHARE * one_hot + (1 - COUNTRY_SHARE) * crawl_prior).tolist()
            ),
        )
        for language, one_hot in zip(languages, np.eye(len(languages)))
        if language in COUNTRY_SUFFIXES
    )
    suffix_prior = F.coalesce(*country_priors, F.lit(crawl_prior.tolist()))
    domains = store(
        look_up(domains, suffixes, "suffix", "domain").select(
            "domain",
            "domain_votes",
            _leave_one_out_shares(
                "suffix_votes", "domain_votes", suffix_prior, smoothing
            ).alias("prior"),
        )
    )
    return look_up(hosts, domains, "domain", "host").select(
        "host",
        "host_votes",
        _leave_one_out_shares(
            "domain_votes", "host_votes", F.col("prior"), smoothing
        ).alias("domain_prior"),
    )
