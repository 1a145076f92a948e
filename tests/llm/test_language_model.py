import math
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from slotcast.llm import frames, language_model, parcels, vocabulary
from slotcast.llm.elias_fano import EliasFano, TrieLevel
from slotcast.llm.language_model import fit_language_model
from slotcast.llm.ngram_trie import QUANTISATION_STEPS, Trie, pack_id_pair, write_trie
from slotcast.llm.queries import language_model_scores
from slotcast.sources.scratch import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    split_words,
)

END, RARE = " end", " rare"


def load_from_bytes(cls, encoded):
    return cls(np.frombuffer(encoded, np.uint8))


class ReferenceModel:
    """Dictionary-based reference implementation of the language model, without quantisation."""

    def __init__(self, texts, least_count):
        tokenized_texts = [[*split_words(text, lower=True), END] for text in texts]
        self.words = Counter(word for tokens in tokenized_texts for word in tokens)
        self.frequent = {
            word for word, count in self.words.items() if count >= least_count
        } | {END}
        self.grams, self.followers = Counter(), {}
        for tokens in tokenized_texts:
            ids = [END, *map(self.word_class, tokens)]
            self.grams.update(
                tuple(ids[max(end - n, 0) : end])
                for n in (1, 2, 3)
                for end in range(max(n, 2), len(ids) + 1)
            )
        for ngram, count in self.grams.items():
            if len(ngram) > 1:
                self.followers.setdefault(ngram[:-1], {})[ngram[-1]] = (count - 0.9) / (
                    self.grams[ngram[:-1]] + 10
                )

    def word_class(self, word):
        return word if word in self.frequent else RARE

    def probability(self, context, word):
        if not context:
            return (self.grams[(word,)] + (word in (END, RARE))) / (
                self.words.total() + 2
            )
        discounted_probs = self.followers.get(context, {})
        return discounted_probs.get(word, 0) + (
            1 - sum(discounted_probs.values())
        ) * self.probability(context[1:], word)

    def figures(self, text):
        tokens = [*split_words(text, lower=True), END]
        ids = [END, *map(self.word_class, tokens)]
        rare_total = self.grams[(RARE,)] + len(self.words.keys() - self.frequent)
        score = sum(
            math.log10(self.probability(tuple(ids[max(i - 2, 0) : i]), ids[i]))
            for i in range(1, len(ids))
        )
        score += sum(
            math.log10((self.words[w] + 1) / (rare_total + 1))
            for w in tokens
            if w not in self.frequent
        )
        base_score = sum(
            math.log10(
                (self.words[w] + 0.1)
                / (self.words.total() + 0.1 * (len(self.words) + 1))
            )
            for w in tokens
        )
        return (
            len(tokens),
            sum(word in self.words for word in tokens),
            base_score,
            score,
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**40) | st.integers(0, 50), min_size=1),
    st.lists(st.integers(0, 2**41)),
)
def test_elias_fano_round_trip_and_successor(values, probes):
    values, probes = np.sort(values), np.array([*probes, *values, 0, max(values) + 1])
    sequence = load_from_bytes(EliasFano, EliasFano.encode(values))
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert (
        sequence.successor(probes).tolist() == np.searchsorted(values, probes).tolist()
    )


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 100_000 << 8, 100_000))
    assert 8 * len(EliasFano.encode(values)) < 10.1 * len(values)


@settings(deadline=None, database=None)
@given(st.sets(st.tuples(st.integers(0, 5), st.integers(0, 9))))
def test_trie_level_finds_exactly_the_encoded_pairs(pairs):
    pairs, queries = sorted(pairs), [
        (parent, word) for parent in range(-1, 6) for word in range(25)
    ]
    level = load_from_bytes(
        TrieLevel, TrieLevel.encode(*np.array(pairs, np.int64).reshape(-1, 2).T, 6)
    )
    assert len(level) == len(pairs)
    assert level.find(*np.array(queries).T).tolist() == [
        pairs.index(query) if query in pairs else -1 for query in queries
    ]


@pytest.mark.parametrize("frequent_words", [1000, 0])
def test_scores_match_reference_model(spark, frequent_words):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 5 * seed, 12 + seed % 2 * 900) for seed in range(40)),
        *[generate_text(1, 30)] * 3,
    ]
    texts = [
        *train_texts,
        "never seen WORDS",
        generate_text(99, 150_000, 20),
        generate_text(1, 30).upper(),
    ]
    reference = ReferenceModel(train_texts, least_count=2)
    model = fit_language_model(
        documents(spark, train_texts), frequent_words=frequent_words
    )
    rows_by_id = collect_by_id(model.score(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        row, (n_tokens, n_known, base_score, score) = rows_by_id[
            doc_id
        ], reference.figures(text)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            n_tokens,
            n_known,
            reference.words.total(),
        )
        assert row.base_score == pytest.approx(base_score)
        assert row.score == pytest.approx(score, abs=2 * n_tokens / QUANTISATION_STEPS)


def test_scores_are_independent_of_broadcast_vocabulary_and_pass_count(
    spark, monkeypatch
):
    texts = [generate_text(seed, 80, 15 + seed % 3 * 200) for seed in range(30)]

    def fit_and_score(frequent_words):
        model = fit_language_model(
            documents(spark, texts[:24]), frequent_words=frequent_words
        )
        assert 0 < len(model.scorer.vocabulary.hashes) <= frequent_words
        return sorted(model.score(documents(spark, texts)).drop("base_score").collect())

    full_broadcast_scores = fit_and_score(1000)
    monkeypatch.setattr(language_model, "PASS_TOKENS", 1000, raising=False)
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    assert fit_and_score(20) == full_broadcast_scores


def test_infrequent_word_lookup_does_not_shuffle_full_texts(spark, monkeypatch, capsys):
    session = spark.newSession()
    original_write = DataFrameWriter.parquet
    excerpt_bytes = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        original_write(writer, path)
        if "excerpt" in writer._df.columns:
            excerpt_bytes.extend(
                len(row.excerpt) for row in session.read.parquet(path).collect()
            )

    texts = [
        f"{generate_text(seed, 500, 10)} seldom{seed // 2} {generate_text(seed, 500, 10)}"
        for seed in range(6)
    ]
    docs_df = frames.store(documents(session, texts))
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    fit_language_model(docs_df, frequent_words=10).score(docs_df)
    shuffle_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out
    )
    assert shuffle_inputs and not [
        columns for columns in shuffle_inputs if re.search(r"\b(ids|text)#", columns)
    ]
    # Each excerpt holds the infrequent word, two context words per side and the end marker, at four bytes each.
    assert set(excerpt_bytes) == {24}


def test_infrequent_word_scores_match_full_broadcast_at_any_position_and_distance(
    spark, monkeypatch
):
    texts = [
        " ".join(words) for size in range(8) for words in product("ab", repeat=size)
    ]
    texts += [
        " ".join(words).replace("?", f"w{i}")
        for i, words in enumerate(product("ab?", repeat=4))
    ]
    train_df = documents(spark, [*texts[::2], "a " * 3000])

    def fit_and_score(frequent_words):
        model = fit_language_model(train_df, frequent_words=frequent_words)
        assert 0 < len(model.scorer.vocabulary.hashes) <= frequent_words
        return sorted(model.score(documents(spark, texts)).drop("base_score").collect())

    full_broadcast_scores = fit_and_score(1000)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 5)
    monkeypatch.setattr(frames, "HOT_ROWS", 100)
    monkeypatch.setattr(vocabulary, "HOT_ROWS", 100)
    assert fit_and_score(1) == full_broadcast_scores


@pytest.fixture
def counting_loads(monkeypatch):
    """Capture the number of records per shard for each word-count shuffle."""
    shard_loads = []
    original_map_shards = parcels.ShuffleBlockCodec.map_shards

    def spy_map_shards(codec, blocks_df, *args):
        if "words" in codec.fields:
            shard_loads.append(
                [row[1] for row in blocks_df.groupBy("shard").sum("records").collect()]
            )
        return original_map_shards(codec, blocks_df, *args)

    monkeypatch.setattr(parcels.ShuffleBlockCodec, "map_shards", spy_map_shards)
    return shard_loads


def test_trigrams_are_counted_in_one_shuffle(spark, counting_loads):
    text = " ".join(f"w{i}" for i in range(99))
    fit_language_model(documents(spark, [text, text]).coalesce(1))
    assert sum(map(sum, counting_loads)) == 100


def test_hot_context_is_preaggregated_before_shuffling_to_one_shard(
    spark, monkeypatch, counting_loads
):
    monkeypatch.setattr(language_model, "HOT_ROWS", 100)
    monkeypatch.setattr(parcels, "SHARD_RECORDS", 300)
    text = " ".join(f"of the w{i}" for i in range(400))
    fit_language_model(
        spark.range(4, numPartitions=4).select(F.lit(text).alias("text"))
    )
    loads_by_batch, loads_by_context, _ = counting_loads
    assert max(loads_by_batch) < sum(loads_by_batch) / 8 and loads_by_context == [400]


def test_scores_are_independent_of_context_skew(spark, monkeypatch):
    skewed_texts = [" ".join(f"of the w{i % 40}" for i in range(100))]
    sparse_texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        *["of the w3", "of the end", generate_text(1, 200, 30)] * 2,
    ]
    docs_df = (
        documents(spark, skewed_texts)
        .coalesce(1)
        .union(documents(spark, sparse_texts).coalesce(1))
    )

    def fit_and_score():
        return sorted(
            fit_language_model(docs_df, frequent_words=20)
            .score(docs_df)
            .drop("base_score")
            .collect()
        )

    scores_without_hot_keys = fit_and_score()
    monkeypatch.setattr(language_model, "HOT_ROWS", 10)
    assert fit_and_score() == scores_without_hot_keys


def test_trie_distinguishes_large_word_ids(tmp_path):
    word_ids = 5 + np.array([0, 2**21, 2**30])
    quantised_scores = np.array([1, 2, 3])
    path = str(tmp_path / "0.trie")
    write_trie(
        path,
        pack_id_pair(word_ids, word_ids),
        quantised_scores,
        10 * quantised_scores,
        pack_id_pair(np.arange(3), word_ids),
        100 * quantised_scores,
    )
    matched_indices, scores = Trie(path).look_up(
        pack_id_pair(word_ids, word_ids), word_ids[::-1]
    )
    assert (matched_indices.tolist(), scores.tolist()) == ([0, 1, 2], [11, 220, 33])


def test_passage_seen_once_scores_higher_than_its_permutation(spark):
    model = fit_language_model(documents(spark, ["a b c d", "d c b a"]))
    rows_by_id = collect_by_id(model.score(documents(spark, ["a b c d", "b d a c"])))
    assert rows_by_id[0].score > rows_by_id[1].score


def test_scores_edge_case_rows_without_training_data(spark):
    model = fit_language_model(documents(spark, []))
    docs_df = create_small_dataframe(
        spark,
        "doc_id long, text string",
        [(1, "a b"), (1, "a b"), (1, None), (None, "c")],
    )
    rows = model.score(
        docs_df.withColumns({"row": F.lit(0), "score": F.lit("x")})
    ).collect()
    assert sorted(row.n_tokens for row in rows) == [1, 2, 3, 3]
    assert [row.score for row in rows] == pytest.approx(
        [row.n_tokens * math.log10(0.5) for row in rows], abs=0.01
    )
    assert {(row.n_known, row.train_tokens) for row in rows} == {(0, 0)}
    assert model.score(documents(spark, [])).collect() == []


def test_model_outperforms_baseline_on_held_out_texts(spark, data_root):
    rows = language_model_scores(spark, str(data_root / "sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 10 == 0) for row in rows
    )
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)
