"""A trigram language model with sharded counting, storage and lookup.

Tokens are the lower-cased words of a text plus one end token. Smoothing is interpolated absolute
discounting: ``P(w | h) = (count(h w) - discount) / (count(h) + strength) + backoff(h) * P(w | shorter h)``,
where ``backoff(h)`` is the remaining probability mass. N-grams are never pruned, even singletons.

Every word seen more than once has its own id, regardless of corpus size. Singletons and unseen words share
one rare-word class within n-grams, so the model learns where out-of-vocabulary words are likely. Only the
most frequent words (the head) are broadcast. The rest (the tail) and the tries stay on shared storage:
scoring shuffles each token's n-gram to the shard that stores it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.arrays import changes, mix64, reduce_runs, run_offsets, sum_by_key
from slotcast.llm.frames import (
    HOT_ROWS,
    Columns,
    look_up,
    map_batches,
    share,
    store,
    with_text_columns,
)
from slotcast.llm.ngram_trie import (
    ID_BITS,
    ID_MASK,
    QUANTISATION_STEPS,
    Trie,
    pack_id_pair,
    quantise,
    write_trie,
)
from slotcast.llm.parcels import ShuffleBlockCodec, shard_count
from slotcast.llm.texts import Texts
from slotcast.llm.vocabulary import (
    ENCODED_SCHEMA,
    END,
    FIRST_WORD_ID,
    NO_WORD_ID,
    RARE,
    Tokens,
    Vocabulary,
    count_words,
    encode_texts,
    collect_tail_tokens,
    materialize_with_row_ids,
    explode_non_head_tokens,
    build_passages,
)
from slotcast.operators.grouping import union_all
from slotcast.sources.folders import StoragePath
from slotcast.sources.scratch import create_scratch_folder

# Above this token count the shuffle runs in several passes, each freeing its disk space for the next.
PASS_TOKENS = 30_000_000
MAX_PASSES = 4
# Number of consecutive rows aggregated in the same shard, which keeps the deltas between row ids small.
NEIGHBOURING_ROWS = 128
# Tokens per trie lookup batch: small enough for the working arrays to fit in the CPU cache.
LOOKUP_TOKENS = 1 << 15
# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. Its table and trie files exist for the lifetime of the Spark application."""

    scorer: _Scorer
    words: DataFrame
    trie_bytes: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every row of ``docs`` (``doc_id``, ``text``); other columns are ignored.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
        ``score`` (log10 probability) and ``base_score``, that of an add-0.1 unigram model. A null text
        is empty and so is one end mark. Repeated rows and null ids are scored like any other.
        """
        vocabulary = self.scorer.vocabulary
        scorer = share(docs.sparkSession, self.scorer)
        texts = docs.select("doc_id", F.col("text").cast("string"))
        schema = f"n_tokens long, known long, base double, steps long, {ENCODED_SCHEMA}"
        head_scores = materialize_with_row_ids(
            with_text_columns(
                texts, lambda chunk: scorer.value.score_words(chunk), schema
            ).drop("text")
        )
        tail_scores = store(
            self._score_other_words(head_scores).join(
                head_scores.select("row", "excerpt"), "row"
            )
        )
        tries = self.scorer.tries
        num_tokens = head_scores.agg(F.sum("n_tokens")).first()[0] or 0
        encoded = build_passages(head_scores, tail_scores)
        num_passes = _num_passes(num_tokens)
        sums_codec = _sorted_sums_codec(
            shard_count(docs.sparkSession, num_tokens // num_passes)
        )

        def compute_ngram_gains(part: int) -> DataFrame:
            requests = map_batches(
                encoded.filter(F.col("row") % num_passes == part),
                tries.ask,
                tries.questions.schema,
            )
            results = tries.questions.map_portions(
                requests, partial(tries.answer, sums_codec), sums_codec.schema
            )
            return store(sums_codec.totals(results, "row", "steps"))

        metric_cols = ("known", "base", "steps")
        partial_scores = union_all(
            head_scores.select("row", *metric_cols),
            tail_scores.select("row", *metric_cols),
            *map(compute_ngram_gains, range(num_passes)),
        )
        totals = partial_scores.groupBy("row").agg(
            *(F.sum(name).alias(name) for name in metric_cols)
        )
        train_tokens = F.lit(vocabulary.tokens).cast("long")
        base_total = F.log10(train_tokens + BASE_SMOOTHING * (vocabulary.types + 1))
        return totals.join(
            head_scores.select("doc_id", "row", "n_tokens"), "row"
        ).select(
            "doc_id",
            "n_tokens",
            F.col("known").alias("n_known"),
            train_tokens.alias("train_tokens"),
            (F.col("base") - F.col("n_tokens") * base_total).alias("base_score"),
            (F.col("steps") / QUANTISATION_STEPS).alias("score"),
        )

    def _score_other_words(self, encoded: DataFrame) -> DataFrame:
        """Return per-row metrics and ids for non-head tokens. The rare-word class uses add-one smoothing."""

        def quantise_column(probability: Column) -> Column:
            return F.rint(F.log10(probability) * QUANTISATION_STEPS).cast("long")

        scorer = self.scorer
        vocabulary = self.scorer.vocabulary
        count = F.coalesce("count", F.lit(0))
        rare_steps = int(scorer.word_steps[RARE]) + quantise_column(
            (count + 1) / (2 * int(vocabulary.counts[RARE]) + 1)
        )
        backoff = scorer.left_over(F.col("followers")) / (
            F.col("count") + scorer.strength
        )
        tail_steps = quantise_column(
            count / (vocabulary.tokens + FIRST_WORD_ID)
        ) + quantise_column(backoff)
        tokens = look_up(
            explode_non_head_tokens(encoded), self.words, "word", "row", "left"
        )
        return tokens.groupBy("row").agg(
            F.count("count").alias("known"),
            F.sum(F.log10(count + BASE_SMOOTHING)).alias("base"),
            F.sum(F.when(count > 1, tail_steps).otherwise(rare_steps)).alias("steps"),
            collect_tail_tokens(),
        )


def fit_language_model(
    docs: DataFrame,
    discount: float = 0.9,
    strength: float = 10.0,
    frequent_words: int = 1_000_000,
) -> LanguageModel:
    """Count the n-grams in ``text`` and build the tries. Null text is treated as empty; duplicate rows all count.

    At most ``frequent_words`` words are broadcast; this affects performance, never results. Empty input
    gives a model in which the end token and an unknown word are equally likely.
    """
    if not (0 < discount <= 1 and strength >= 0 and frequent_words >= 0):
        raise ValueError(
            "discount must be in (0, 1], and strength and frequent_words at least 0"
        )
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("string"))
    vocabulary, tail, singletons = count_words(texts, frequent_words)
    num_tokens = vocabulary.tokens
    counter = _NgramCounter(
        shard_count(spark, num_tokens),
        _num_passes(num_tokens),
        len(vocabulary.counts),
        num_tokens,
    )

    # The n-gram table is not needed once the tries are written.
    with create_scratch_folder(spark).short_lived_child() as folder:
        with create_scratch_folder(spark).short_lived_child() as ids_folder:
            ngrams = counter.count_ngrams(
                encode_texts(texts, vocabulary, tail, ids_folder), folder
            )
        followers = store(counter.count_followers(ngrams), folder / "followers")
        ids, counts = (
            column.to_numpy()
            for column in followers.filter(F.col("id") < counter.head).toArrow().columns
        )
        words = union_all(store(tail.join(followers, "id")), singletons)
        ngrams = ngrams.union(store(counter.tail_unigrams(ngrams), folder / "unigrams"))

        tries = _TrieLookup(create_scratch_folder(spark).qualified(), counter.shards)
        scorer = _Scorer(
            vocabulary,
            np.bincount(ids, counts, counter.head),
            discount,
            strength,
            tries,
        )
        broadcast_scorer = share(spark, scorer)

        def build_tries(part: int) -> int:
            trie_sizes = counter.ngrams.map_part(
                ngrams,
                part,
                counter.passes,
                lambda *shard: broadcast_scorer.value.build(*shard),
                "bytes long",
            )
            return (
                store(trie_sizes, folder / f"written-{part}")
                .agg(F.sum("bytes"))
                .first()[0]
                or 0
            )

        return LanguageModel(
            scorer, words, sum(map(build_tries, range(counter.passes)))
        )


def _num_passes(tokens: int) -> int:
    return min(tokens // PASS_TOKENS + 1, MAX_PASSES)


def _sorted_sums_codec(num_shards: int) -> ShuffleBlockCodec:
    return ShuffleBlockCodec(
        num_shards,
        {"keys": np.int64, "sums": np.int64},
        in_planes=True,
        as_gaps=("keys",),
    )


def _totals(
    pairs: np.ndarray, next_ids: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct trigrams and the total count of each."""
    pairs, pair_indices = np.unique(pairs, return_inverse=True)
    keys, counts = sum_by_key(pack_id_pair(pair_indices, next_ids), counts)
    return pairs[keys >> ID_BITS], (keys & ID_MASK).astype(np.int32), counts


def _ngram_records(
    pairs: np.ndarray, next_ids: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Convert the ``_totals`` of complete contexts to ``_NgramCounter.ngrams`` fields, including follower counts."""
    context_offsets = run_offsets(pairs)
    is_trigram = next_ids != NO_WORD_ID
    bigrams = pairs[context_offsets[:-1]]
    followers = reduce_runs(is_trigram, context_offsets, dtype=np.int32)
    return (
        np.append(bigrams, pack_id_pair(pairs & ID_MASK, next_ids)[is_trigram]),
        np.append(
            np.full(len(bigrams), NO_WORD_ID), pairs[is_trigram] >> ID_BITS
        ).astype(np.int32),
        np.append(reduce_runs(counts, context_offsets), counts[is_trigram]),
        np.append(
            followers, np.repeat(followers, np.diff(context_offsets))[is_trigram]
        ),
    )


@dataclass(frozen=True)
class _NgramCounter:
    """Counts n-grams from token ids. Ids below ``head`` are broadcast.

    An n-gram's followers are the distinct tokens seen after it. A unigram, keyed ``(v, NO_WORD_ID), NO_WORD_ID``,
    and a bigram, keyed ``(v, w), NO_WORD_ID``, store their own follower count; a trigram, keyed ``(v, w), u``,
    stores that of "u v".

    Trigrams are partitioned by context, so one shuffle computes both counts and followers. To handle skew, hot
    contexts are instead pre-aggregated across all shards and then merged in a second shuffle.
    """

    shards: int
    passes: int
    head: int
    tokens: int

    @property
    def ngrams(self) -> ShuffleBlockCodec:
        fields = {
            "pairs": np.int64,
            "earlier": np.int32,
            "counts": np.int64,
            "followers": np.int32,
        }
        return ShuffleBlockCodec(self.shards, fields, in_planes=True)

    @property
    def _counts(self) -> ShuffleBlockCodec:
        fields = {"contexts": np.int64, "words": np.int32, "times": np.int64}
        return ShuffleBlockCodec(
            math.ceil(self.shards / self.passes), fields, in_planes=True
        )

    @property
    def _batch_counts(self) -> ShuffleBlockCodec:
        return replace(self._counts, fields={**self._counts.fields, "hot": np.int32})

    def count_ngrams(self, encoded: DataFrame, folder: StoragePath) -> DataFrame:
        """Store all bigram and trigram counts as shuffle blocks by trie shard. Each pass covers a subset of contexts."""
        batch_codec = self._batch_counts
        counts_codec = self._counts
        ngram_codec = self.ngrams
        combined_schema = ", ".join(
            [ngram_codec.schema, *(f"{name} binary" for name in counts_codec.fields)]
        )

        def run_pass(part: int) -> DataFrame:
            batch_counts = map_batches(
                encoded, lambda batch: self._count(batch, part), batch_codec.schema
            )
            totals = store(
                batch_codec.map_shards(batch_counts, self._total, combined_schema),
                folder / f"ngrams-{part}",
            )
            complete_ngrams = totals.filter(F.isnotnull("pairs")).drop(
                *counts_codec.fields
            )
            hot_counts = totals.filter(F.isnotnull("contexts")).drop(
                *ngram_codec.fields
            )
            hot_ngrams = counts_codec.map_shards(
                hot_counts,
                lambda _, *fields: self._send(*_totals(*fields)),
                ngram_codec.schema,
            )
            return complete_ngrams.union(
                store(hot_ngrams, folder / f"hot-ngrams-{part}")
            )

        return union_all(*map(run_pass, range(self.passes)))

    def count_followers(self, ngrams: DataFrame) -> DataFrame:
        """Return each word's ``id`` and its number of distinct ``followers``."""
        sums_codec = _sorted_sums_codec(self.shards)

        def count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            word_ids, followers = np.unique(
                self._bigrams(batch)[0] >> ID_BITS, return_counts=True
            )
            yield sums_codec.pack(word_ids, word_ids, followers)

        return sums_codec.totals(
            map_batches(ngrams, count_batch, sums_codec.schema), "id", "followers"
        )

    def tail_unigrams(self, ngrams: DataFrame) -> DataFrame:
        """Return shuffle blocks that replicate each tail word's counts to the shards whose bigrams contain it."""
        occurrence_codec = ShuffleBlockCodec(
            self.shards, self._counts.fields, in_planes=True
        )

        def emit_occurrences(batch: pa.RecordBatch) -> Iterator[Columns]:
            pairs, counts = self._bigrams(batch)
            word_ids = np.append(pairs >> ID_BITS, pairs & ID_MASK).astype(np.int32)
            is_tail = word_ids >= self.head
            prefix_counts = np.append(counts, np.zeros_like(counts))
            yield occurrence_codec.pack(
                word_ids[is_tail],
                np.tile(pairs, 2)[is_tail],
                word_ids[is_tail],
                prefix_counts[is_tail],
            )

        def aggregate_unigrams(
            _: int, pairs: np.ndarray, word_ids: np.ndarray, prefix_counts: np.ndarray
        ) -> Columns:
            order = np.argsort(word_ids)
            pairs = pairs[order]
            word_ids = word_ids[order]
            prefix_counts = prefix_counts[order]
            runs = run_offsets(word_ids)
            counts = np.repeat(reduce_runs(prefix_counts, runs), np.diff(runs))
            followers = np.repeat(
                reduce_runs(prefix_counts > 0, runs, dtype=np.int32), np.diff(runs)
            )
            return self.ngrams.pack(
                pairs,
                pack_id_pair(word_ids, NO_WORD_ID),
                np.full_like(word_ids, NO_WORD_ID),
                counts,
                followers,
            )

        return occurrence_codec.map_shards(
            map_batches(ngrams, emit_occurrences, occurrence_codec.schema),
            aggregate_unigrams,
            self.ngrams.schema,
        )

    def _bigrams(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        pairs, earlier, counts, _ = self.ngrams.unpack(batch)
        return pairs[earlier == NO_WORD_ID], counts[earlier == NO_WORD_ID]

    def _count(self, batch: pa.RecordBatch, part: int) -> Iterator[Columns]:
        """Count the trigram centred on each token.

        A context is hot if it has more trigrams than the batch's share of ``HOT_ROWS``. Hot contexts are partitioned
        by the full trigram, except for the first record, which goes to the context's own shard to flag it as hot.
        """
        tokens = Tokens(batch)
        ids, is_owned = tokens.ids, tokens.own_middles()
        pairs = pack_id_pair(np.roll(ids, 1), ids)
        next_ids = np.where(ids == END, NO_WORD_ID, np.roll(ids, -1))
        pass_indices = np.flatnonzero((mix64(pairs) % self.passes == part) & is_owned)
        pairs, next_ids, counts = _totals(
            pairs[pass_indices],
            next_ids[pass_indices],
            np.ones(len(pass_indices), np.int64),
        )
        context_sizes = np.diff(run_offsets(pairs))
        is_hot = np.repeat(
            context_sizes > math.ceil(HOT_ROWS * is_owned.sum() / self.tokens),
            context_sizes,
        )
        partition_keys = np.where(
            is_hot & ~changes(pairs), mix64(pairs).view(np.int64) + next_ids, pairs
        )
        yield self._batch_counts.pack(
            partition_keys, pairs, next_ids, counts, is_hot.astype(np.int32)
        )

    def _total(
        self,
        _: int,
        pairs: np.ndarray,
        next_ids: np.ndarray,
        counts: np.ndarray,
        hot: np.ndarray,
    ) -> Columns:
        """Sum the counts. Contexts that were hot in any batch are reshuffled; the rest are complete and go to their tries."""
        hot_pairs = np.unique(pairs[hot > 0])
        pairs, next_ids, counts = _totals(pairs, next_ids, counts)
        is_hot = pc.is_in(pairs, pa.array(hot_pairs)).to_numpy(zero_copy_only=False)
        hot_blocks = pa.table(
            self._counts.pack(
                pairs[is_hot], pairs[is_hot], next_ids[is_hot], counts[is_hot]
            )
        )
        pairs = pairs[~is_hot]
        next_ids = next_ids[~is_hot]
        counts = counts[~is_hot]
        complete_blocks = pa.table(self._send(pairs, next_ids, counts))
        return pa.concat_tables(
            [complete_blocks, hot_blocks], promote_options="default"
        ).to_pydict()

    def _send(self, *totals: np.ndarray) -> Columns:
        """Partition the bigrams and trigrams of complete contexts by trie shard."""
        keys, *fields = _ngram_records(*totals)
        return self.ngrams.pack(keys, keys, *fields)


@dataclass(frozen=True)
class _Scorer:
    """Executor-side operations that need the head vocabulary, whose ``followers`` are indexed by word id.

    Every token is first scored as if its bigram were unknown. The tries store the score gain from longer matches.
    """

    vocabulary: Vocabulary
    followers: np.ndarray
    discount: float
    strength: float
    tries: _TrieLookup

    def left_over(self, followers):
        """Return the count mass a context reserves for back-off. Accepts Spark columns or NumPy arrays."""
        return self.strength + self.discount * followers

    @cached_property
    def word_steps(self) -> np.ndarray:
        """Quantised log probability of each head word, plus its back-off weight, applied in advance for the next token."""
        counts = self.vocabulary.counts
        probabilities = self.vocabulary.probabilities(np.arange(len(counts)), counts)
        return quantise(probabilities) + quantise(
            self._backoffs(counts, self.followers)
        )

    def build(self, shard: int, *fields: np.ndarray) -> Columns:
        """Interpolate one shard's probabilities and write its trie."""
        return {
            "bytes": [
                write_trie(self.tries.location(shard), *self._interpolate(*fields))
            ]
        }

    def _interpolate(
        self,
        pairs: np.ndarray,
        earlier: np.ndarray,
        counts: np.ndarray,
        followers: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Compute the sorted keys and quantised scores to pass to ``write_trie``."""
        order = np.argsort(pairs)
        is_unigram = pairs[order] & ID_MASK == NO_WORD_ID
        is_trigram = earlier[order] != NO_WORD_ID
        tail_rows = order[is_unigram]
        bigram_rows = order[~is_unigram & ~is_trigram]
        trigram_rows = order[is_trigram]

        def get_word_values(
            ids: np.ndarray, head_values: np.ndarray, shard_values: np.ndarray
        ) -> np.ndarray:
            values = head_values.take(ids, mode="clip")
            is_tail = ids >= len(head_values)
            values[is_tail] = shard_values[
                tail_rows[np.searchsorted(pairs[tail_rows] >> ID_BITS, ids[is_tail])]
            ]
            return values

        bigrams = pairs[bigram_rows]
        v, w = bigrams >> ID_BITS, bigrams & ID_MASK
        context_counts = get_word_values(v, self.vocabulary.counts, counts)
        backoff = self._backoffs(
            context_counts, get_word_values(v, self.followers, followers)
        )
        unigram_probs = self.vocabulary.probabilities(
            w, get_word_values(w, self.vocabulary.counts, counts)
        )
        bigram_probs = (counts[bigram_rows] - self.discount) / (
            context_counts + self.strength
        ) + backoff * unigram_probs
        applied_steps = quantise(backoff) + quantise(unigram_probs)

        trigrams = pack_id_pair(
            np.searchsorted(bigrams, pairs[trigram_rows]), earlier[trigram_rows]
        )
        order = np.argsort(trigrams, kind="stable")
        trigrams = trigrams[order]
        trigram_rows = trigram_rows[order]
        trigram_scores = (counts[trigram_rows] - self.discount) / self.left_over(
            followers[trigram_rows]
        ) + bigram_probs[trigrams >> ID_BITS]
        return (
            bigrams,
            quantise(bigram_probs) - applied_steps,
            quantise(self._backoffs(counts[bigram_rows], followers[bigram_rows])),
            trigrams,
            quantise(trigram_scores) - applied_steps[trigrams >> ID_BITS],
        )

    def score_words(self, texts: Texts) -> Columns:
        """Return each text's partial metrics from the head vocabulary alone, along with its token ids."""
        ids, offsets, encoded = self.vocabulary.encode(texts)
        counts = self.vocabulary.counts[ids]
        is_head = ids != RARE
        return {
            "n_tokens": np.diff(offsets),
            "known": reduce_runs(is_head & (counts > 0), offsets),
            "base": reduce_runs(
                is_head * np.log10(counts + BASE_SMOOTHING), offsets, dtype=np.float64
            ),
            "steps": reduce_runs(is_head * self.word_steps[ids], offsets),
            **encoded,
        }

    def _backoffs(self, counts: np.ndarray, followers: np.ndarray) -> np.ndarray:
        return np.divide(
            self.left_over(followers),
            counts + self.strength,
            np.ones(len(counts)),
            where=followers > 0,
        )


@dataclass(frozen=True)
class _TrieLookup:
    """Executor-side operations that query the trie shards."""

    folder: str
    shards: int

    @property
    def questions(self) -> ShuffleBlockCodec:
        fields = {"pairs": np.int64, "earlier": np.int32, "rows": np.int64}
        return ShuffleBlockCodec(self.shards, fields, in_planes=True, as_gaps=("rows",))

    def location(self, shard: int) -> str:
        return f"{self.folder}/{shard // 1000}/{shard}.trie"

    def ask(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Emit a lookup request for each token's trigram, partitioned by shard."""
        tokens = Tokens(batch)
        ids, is_owned = tokens.ids, tokens.own_ends()
        pairs = pack_id_pair(np.roll(ids, 1)[is_owned], ids[is_owned])
        rows = np.repeat(batch["row"].to_numpy(), tokens.sizes)[is_owned]
        yield self.questions.pack(pairs, pairs, np.roll(ids, 2)[is_owned], rows)

    def answer(
        self,
        sums: ShuffleBlockCodec,
        shard: int,
        pairs: np.ndarray,
        earlier: np.ndarray,
        rows: np.ndarray,
    ) -> Columns:
        """Look up the tokens and return each row's quantised score gain, as shuffle blocks encoded with ``sums``."""
        order = np.argsort(pairs)
        gains = np.zeros(len(pairs), np.int64)
        runs = run_offsets(rows)
        trie = Trie(self.location(shard))
        for start in range(0, len(order), LOOKUP_TOKENS):
            batch_indices = order[start : start + LOOKUP_TOKENS]
            matched, steps = trie.look_up(pairs[batch_indices], earlier[batch_indices])
            gains[batch_indices[matched]] = steps
        return sums.pack(
            rows[runs[:-1]] // NEIGHBOURING_ROWS,
            rows[runs[:-1]],
            reduce_runs(gains, runs),
        )
