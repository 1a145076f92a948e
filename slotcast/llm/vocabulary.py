"""Corpus vocabulary and token encoding. Every word that occurs more than once gets a unique id.

The most frequent words (the *head*) are broadcast. Ids for the rest (the *tail*) are resolved with a join.
Only a text's *excerpt* is joined: its non-head tokens, their neighbours and the end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.arrays import (
    from_list_array,
    counts_to_offsets,
    reduce_runs,
    to_list_array,
)
from slotcast.llm.frames import (
    HOT_ROWS,
    Columns,
    look_up,
    map_batches,
    share,
    store,
    with_text_columns,
)
from slotcast.llm.ngram_trie import ID_BITS, ID_MASK
from slotcast.llm.texts import Texts, iter_text_chunks
from slotcast.sources.folders import StoragePath
from slotcast.sources.scratch import broadcast_if_small, create_small_dataframe

# END also serves as the start token. Singletons model out-of-vocabulary words: both map to RARE.
END, RARE, FIRST_WORD_ID = 0, 1, 2
# Padding id for the unused positions of a lower-order n-gram.
NO_WORD_ID = 2**31 - 1
# A text's token ids (RARE for every non-head word), its excerpt's token ids, and the hashes of its non-head words.
ENCODED_SCHEMA = "ids binary, excerpt binary, others array<long>"


@dataclass(frozen=True)
class Vocabulary:
    """Head word hashes, counts for the two special tokens and the head words, and the size of the tail."""

    hashes: np.ndarray
    counts: np.ndarray
    tail_types: int
    tail_tokens: int

    @property
    def types(self) -> int:
        """Number of distinct tokens in the corpus."""
        return (
            len(self.hashes)
            + self.tail_types
            + int(self.counts[RARE])
            + bool(self.counts[END])
        )

    @cached_property
    def tokens(self) -> int:
        """Total number of tokens in the corpus."""
        return int(self.counts.sum()) + self.tail_tokens

    def probabilities(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities, with add-one smoothing on the two special tokens so they are never zero."""
        return (counts + (ids < FIRST_WORD_ID)) / (self.tokens + FIRST_WORD_ID)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, Columns]:
        """Encode texts using only the head. Return token ids, per-text offsets and the ``ENCODED_SCHEMA`` columns."""
        words = texts.words(lower=True)
        hashes = words.hashes().view(np.int64)
        head_idx = self._index.get_indexer(hashes)
        ids = np.insert(
            np.where(head_idx < 0, RARE, head_idx + FIRST_WORD_ID),
            words.offsets[1:],
            END,
        ).astype(np.int32)
        offsets = counts_to_offsets(words.counts + 1)
        is_non_head = ids == RARE
        in_excerpt = np.any(
            [ids == END, *(np.roll(is_non_head, shift) for shift in range(-2, 3))],
            axis=0,
        )
        excerpts = _serialize_ids(
            ids[in_excerpt], counts_to_offsets(reduce_runs(in_excerpt, offsets))
        )
        non_head_hashes = to_list_array(
            hashes[head_idx < 0],
            counts_to_offsets(reduce_runs(head_idx < 0, words.offsets)),
        )
        return (
            ids,
            offsets,
            {
                "ids": _serialize_ids(ids, offsets),
                "excerpt": excerpts,
                "others": non_head_hashes,
            },
        )


def _serialize_ids(ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [ids[start:end].tobytes() for start, end in pairwise(offsets.tolist())]


def materialize_with_row_ids(
    rows: DataFrame, folder: StoragePath | None = None
) -> DataFrame:
    """Add a unique ``row`` id and materialize the result."""
    return store(rows.withColumn("row", F.monotonically_increasing_id()), folder)


def explode_non_head_tokens(encoded: DataFrame) -> DataFrame:
    """Return one row per non-head token: its ``row`` id, its index in ``others`` (``place``) and its ``word`` hash."""
    return encoded.select("row", F.posexplode("others").alias("place", "word"))


def collect_tail_tokens() -> Column:
    """Collect the packed positions and ids of tail tokens from ``explode_non_head_tokens`` rows with an ``id``."""
    packed = F.shiftleft(F.col("place").cast("long"), ID_BITS) + F.col("id")
    return F.collect_list(F.when(F.col("id") != RARE, packed)).alias("tail")


def build_passages(encoded: DataFrame, excerpts: DataFrame) -> DataFrame:
    """Union the unshuffled full texts with each ``excerpt`` and its ``tail``, in the schema ``Tokens`` expects."""
    full_texts = encoded.select("row", "ids", F.lit(False).alias("is_excerpt"))
    excerpts = excerpts.select(
        "row", F.col("excerpt").alias("ids"), F.lit(True).alias("is_excerpt"), "tail"
    )
    return full_texts.unionByName(excerpts, allowMissingColumns=True)


class Tokens:
    """A batch of ``build_passages`` rows. Each ends in ``END``, so rolling ``ids`` gives each token's context.

    Every trigram is assigned to one passage: the excerpt if it contains a non-head word, otherwise the full text.
    """

    def __init__(self, batch: pa.RecordBatch):
        self.ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), np.int32).copy()
        self.sizes = pc.binary_length(batch["ids"]).to_numpy() // self.ids.itemsize
        self._outside = self.ids == RARE
        self._in_excerpt = np.repeat(
            batch["is_excerpt"].to_numpy(zero_copy_only=False), self.sizes
        )
        (tail, offsets), non_head_idx = from_list_array(batch["tail"]), np.flatnonzero(
            self._outside
        )
        non_head_starts = np.searchsorted(
            non_head_idx, counts_to_offsets(self.sizes)[:-1]
        )
        self.ids[
            non_head_idx[
                np.repeat(non_head_starts, np.diff(offsets)) + (tail >> ID_BITS)
            ]
        ] = (tail & ID_MASK)

    def own_middles(self) -> np.ndarray:
        """Return whether the trigram centred on each token is assigned to that token's passage."""
        return self._own(np.roll(self._outside, -1) & (self.ids != END))

    def own_ends(self) -> np.ndarray:
        """Return whether the trigram ending at each token is assigned to that token's passage."""
        return self._own(np.roll(self._outside, 2) & np.roll(self.ids != END, 1))

    def _own(self, third_is_non_head: np.ndarray) -> np.ndarray:
        return (
            self._outside | np.roll(self._outside, 1) | third_is_non_head
        ) == self._in_excerpt


def encode_texts(
    texts: DataFrame, vocabulary: Vocabulary, tail: DataFrame, folder: StoragePath
) -> DataFrame:
    """Encode and materialize the texts the vocabulary was built from, and return their ``build_passages`` rows."""
    head = share(texts.sparkSession, vocabulary)
    encoded = with_text_columns(
        texts, lambda chunk: head.value.encode(chunk)[2], ENCODED_SCHEMA
    ).drop("text")
    encoded = materialize_with_row_ids(encoded, folder / "head")
    head.destroy()
    # The tail counts come from these same texts, so skewed join keys can be detected without a shuffle.
    if tail.where(F.col("count") > HOT_ROWS).isEmpty():
        matched = explode_non_head_tokens(encoded).join(
            broadcast_if_small(tail), "word"
        )
    else:
        matched = look_up(explode_non_head_tokens(encoded), tail, "word", "row")
    excerpts = encoded.select("row", "excerpt").join(
        matched.groupBy("row").agg(collect_tail_tokens()), "row", "left"
    )
    return build_passages(encoded, store(excerpts, folder / "excerpts"))


def count_words(
    texts: DataFrame, limit: int
) -> tuple[Vocabulary, DataFrame, DataFrame]:
    """Count the words in ``text`` and return the vocabulary, the materialized tail and the singletons.

    Both DataFrames have the columns ``word`` (a hash), ``count`` and ``id``. The minimum count for the head
    is the smallest power of two, at least 2, that admits no more than ``limit`` words.
    """

    def count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        hashes = np.concatenate(
            [
                chunk.words(lower=True).hashes()
                for _, chunk in iter_text_chunks(batch["text"])
            ]
        )
        yield dict(
            zip(("word", "count"), np.unique(hashes.view(np.int64), return_counts=True))
        )

    words = store(
        map_batches(texts, count_batch, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    bit_length = F.length(F.bin("count")).alias("bits")
    buckets = (
        words.groupBy(bit_length)
        .agg(F.count("*").alias("types"), F.sum("count").alias("tokens"))
        .collect()
    )
    min_head_bits = next(
        bits
        for bits in range(2, 64)
        if sum(bucket.types for bucket in buckets if bucket.bits >= bits) <= limit
    )
    is_head = F.col("count") >= 2 ** (min_head_bits - 1)
    is_rare = F.col("count") == 1
    head = (
        words.where(is_head)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    rare = [bucket for bucket in buckets if bucket.bits == 1]
    tail = [bucket for bucket in buckets if 1 < bucket.bits < min_head_bits]
    counts = np.append(
        [texts.count(), sum(bucket.tokens for bucket in rare)], head["count"].to_numpy()
    )
    tail_types = sum(bucket.types for bucket in tail)
    tail_tokens = sum(bucket.tokens for bucket in tail)
    if len(counts) + tail_types > NO_WORD_ID:
        raise ValueError(
            "The corpus has more repeated words than 32-bit ids can tell apart"
        )
    return (
        Vocabulary(head["word"].to_numpy(), counts, tail_types, tail_tokens),
        _with_contiguous_ids(words.where(~is_head & ~is_rare), len(counts)),
        words.where(is_rare).withColumn("id", F.lit(RARE).cast("long")),
    )


def _with_contiguous_ids(words: DataFrame, first: int) -> DataFrame:
    """Add a contiguous ``id`` starting at ``first``. Row ids pack the partition id above a 33-bit row counter."""
    words = materialize_with_row_ids(words).withColumn("task", F.shiftright("row", 33))
    partition_ids, sizes = (
        column.to_numpy() for column in words.groupBy("task").count().toArrow().columns
    )
    start_ids = zip(partition_ids.tolist(), (first + counts_to_offsets(sizes)).tolist())
    words = words.join(
        F.broadcast(
            create_small_dataframe(
                words.sparkSession, "task long, start long", start_ids
            )
        ),
        "task",
    )
    return words.select(
        "word", "count", (F.col("start") + F.col("row") % 2**33).alias("id")
    )
