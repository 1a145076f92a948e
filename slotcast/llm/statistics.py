"""Document-level text statistics used by the quality rules and the quality classifier."""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.arrays import changes, mix64, reduce_runs, run_offsets
from slotcast.llm.frames import row_key, store, with_text_columns
from slotcast.llm.texts import Texts, Words, hash_spans, is_space, window_hashes

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURE_COLUMNS = (
    "log_words",
    "word_length",
    "words_per_line",
    "byte_entropy",
    "symbol_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeat_word_share",
    "dup_line_share",
)
# Length in words of the n-grams used to detect repetition.
REPEAT_WIDTH = 5
# Words of up to this many bytes are mostly function words, in any alphabetic language.
SHORT_WORD_LENGTH = 3

_BYTES = np.arange(256, dtype=np.uint8)
_BEGINS_WORD_CHARACTER = ~is_space(_BYTES) & (_BYTES & 0xC0 != 0x80)


def text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Compute ``COUNT_COLUMNS`` and ``FEATURE_COLUMNS`` for each text. Ratios with a zero denominator are 0.

    - ``word_chars``: code points in words; ``n_symbols``: those among ``#*$%&|<>``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by 5-grams that occur more than once in the text.
    """
    words, ends = texts.words(), texts.offsets[1:] - 1
    histogram = np.array(
        [
            np.bincount(texts.data[start:end], minlength=256)
            for start, end in zip(texts.offsets, ends)
        ]
    )
    word_chars = histogram[:, _BEGINS_WORD_CHARACTER].sum(axis=1)
    hashes = words.hashes()
    n_lines, n_dup_lines = _count_lines(texts, words)
    n_repeat_words = _count_repeated_words(words, hashes)
    n_distinct, top_count = _count_distinct_words(words, hashes)
    byte_shares = histogram / np.maximum(texts.sizes, 1)[:, None]
    per_word, per_char, per_line = (
        1 / np.maximum(count, 1) for count in (words.counts, word_chars, n_lines)
    )

    def count_chars(characters: str) -> np.ndarray:
        return histogram[:, list(characters.encode())].sum(axis=1)

    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": (n_symbols := count_chars("#*$%&|<>")),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "log_words": np.log1p(words.counts),
        "word_length": word_chars * per_word,
        "words_per_line": words.counts * per_line,
        "byte_entropy": -(
            byte_shares * np.log2(np.where(histogram, byte_shares, 1))
        ).sum(axis=1),
        "symbol_share": n_symbols * per_char,
        "capital_share": count_chars(string.ascii_uppercase) * per_char,
        "digit_share": count_chars(string.digits) * per_char,
        "punctuation_share": count_chars(".,;:!?") * per_char,
        "short_word_share": reduce_runs(
            words.ends - words.starts <= SHORT_WORD_LENGTH, words.offsets
        )
        * per_word,
        "distinct_word_share": n_distinct * per_word,
        "top_word_share": top_count * per_word,
        "repeat_word_share": n_repeat_words * per_word,
        "dup_line_share": n_dup_lines * per_line,
    }


def feature_matrix(statistics) -> np.ndarray:
    """Stack ``FEATURE_COLUMNS`` into a matrix with one row per text."""
    return np.column_stack(
        [np.asarray(statistics[name], np.float64) for name in FEATURE_COLUMNS]
    )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample up to ``max_examples`` labelled documents by hash and return their features and 0/1 ``quality``.

    Rows with a null id or label are dropped; multiple labels for the same document are averaged.
    """
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    doc_labels = store(doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi"))
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    # Only the lowest sample keys can be selected, so filter first to reduce the sort input.
    sampled = (
        doc_labels.filter(sample_key * doc_labels.count() < 2 * max_examples + 100)
        .orderBy(sample_key)
        .limit(max_examples)
    )
    examples = with_text_columns(
        docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id"),
        text_statistics,
        ", ".join(f"{name} double" for name in FEATURE_COLUMNS),
    )
    table = (
        examples.select(row_key().alias("row"), "label", *FEATURE_COLUMNS)
        .orderBy("row")
        .limit(max_examples)
        .toArrow()
    )
    return feature_matrix(table), table["label"].to_numpy()


def _count_lines(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    ends = np.flatnonzero(texts.data == ord("\n"))
    words_before = np.searchsorted(words.starts, ends)
    has_words = np.diff(words_before, prepend=0) > 0
    text_idx = words.text[words_before[has_words] - 1]
    hashes = hash_spans(
        texts.data, np.append(0, ends[:-1] + 1)[has_words], ends[has_words]
    )
    first_occurrences = np.unique(hashes + mix64(~text_idx), return_index=True)[1]
    n_lines = np.bincount(text_idx, minlength=len(texts))
    return n_lines, n_lines - np.bincount(
        text_idx[first_occurrences], minlength=len(texts)
    )


def _count_repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    starts = words.window_starts(REPEAT_WIDTH)
    ngram_keys = window_hashes(hashes, REPEAT_WIDTH)[starts] + words.text[starts].view(
        np.uint64
    )
    order = np.argsort(ngram_keys)
    duplicate_idx = np.flatnonzero(~changes(ngram_keys[order]))
    covered = np.zeros(len(words), bool)
    covered[
        np.add.outer(
            starts[order[np.append(duplicate_idx, duplicate_idx - 1)]],
            np.arange(REPEAT_WIDTH),
        )
    ] = True
    return reduce_runs(covered, words.offsets)


def _count_distinct_words(
    words: Words, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word count and the highest word frequency for each text."""
    keys = np.sort(words.text.view(np.uint64) << 44 | hashes >> 20)
    runs = run_offsets(keys)
    offsets = np.searchsorted(runs, words.offsets)
    return np.diff(offsets), reduce_runs(np.diff(runs), offsets, np.maximum)
