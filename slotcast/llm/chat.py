"""Convert conversations to training examples using only native Spark expressions.

Every assistant turn becomes an example, with all preceding turns as context and a loss mask covering
only that reply. Each turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.frames import look_up, store

START = "<|im_start|>"
END = "<|im_end|>"
ROLE_BREAK = "<|line|>"
ASSISTANT = "assistant"
# Examples generated per task for one conversation. Total output size is quadratic in conversation length.
EXAMPLES_PER_TASK = 32


def escape(text: Column) -> Column:
    """Escape special tokens by adding one backslash between "<" and "|". Other text is unchanged."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse ``escape``, restoring the original text exactly."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def expand_conversations(
    turns_df: DataFrame, keep_unanswered: bool = False, train_end_marker: bool = False
) -> DataFrame:
    """Build one example per assistant turn in ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``portion``, ``n_turns`` (turns in the example), ``is_last`` (true for a conversation's
    last example), ``text``, and the loss mask as code point offsets ``loss_start`` and ``loss_end``.
    ``train_end_marker`` extends the mask over the reply's end marker. ``keep_unanswered`` adds an
    example with an empty mask when a conversation does not end in a reply, so no turn is lost.

    Turns are ordered by ``turn`` (nulls last), then role and text. Null roles and texts become empty strings,
    duplicate rows are kept, and rows with a null ``conv_id`` form one conversation. Other columns are ignored.

    Text is shuffled once. Examples are generated in chunks of ``EXAMPLES_PER_TASK`` (``portion``, 0-based)
    to spread long conversations across tasks. No chunk collects more than the last example contains.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    chunks_df = (
        _replicate_turns(
            turns_df.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        )
        .groupBy("conv_id", "portion")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(F.isnull("turn"), "turn", "role", "text"))
            ).alias("turns")
        )
    )

    def is_example_end(position: Column) -> Column:
        is_reply = F.element_at("turns", position)["role"] == ASSISTANT
        return is_reply | (F.lit(keep_unanswered) & (position == F.size("turns")))

    rendered_df = chunks_df.select(
        "conv_id",
        "portion",
        F.filter(F.sequence(F.lit(1), F.size("turns")), is_example_end).alias("ends"),
        F.transform("turns", _render_turn).alias("turns"),
    ).withColumn("last_end", F.array_max("ends"))
    ends_in_chunk = F.slice(
        "ends", F.col("portion") * EXAMPLES_PER_TASK + 1, EXAMPLES_PER_TASK
    )

    examples_df = rendered_df.withColumn("n_turns", F.explode(ends_in_chunk)).select(
        "conv_id",
        "portion",
        "n_turns",
        (F.col("n_turns") == F.col("last_end")).alias("is_last"),
        F.array_join(F.slice("turns", 1, F.col("n_turns")), "").alias("text"),
        F.element_at("turns", F.col("n_turns")).alias("target"),
    )
    header = f"{START}{ASSISTANT}\n"
    text_length = F.length("text")
    is_reply = F.col("target").startswith(header)
    mask = {
        "loss_start": text_length - F.length("target") + len(header),
        "loss_end": text_length - len("\n" if train_end_marker else f"{END}\n"),
    }
    masked_df = examples_df.withColumns(
        {
            name: F.when(is_reply, offset).otherwise(text_length)
            for name, offset in mask.items()
        }
    )
    return masked_df.drop("target")


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into an array of ``(role, text)`` structs."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(START) + 1)), "\n", 2)
        role = F.replace(parts[0], F.lit(ROLE_BREAK), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(
        F.array_remove(F.split(text, f"{re.escape(END)}\n"), ""), parse_turn
    )


def extract_trainable_text() -> Column:
    """Extract and unescape the text covered by an example's loss mask."""
    return unescape(
        F.substring(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )


def audit_examples(examples_df: DataFrame) -> DataFrame:
    """Compute per-conversation checksums of the turns and trainable text parsed from the examples.

    Compare them with the source to verify that formatting is lossless and the masks cover exactly the replies.
    Each chunk is parsed in the partition that produced it; only the replies of multi-chunk
    conversations are shuffled again.
    """
    turns = F.when(F.col("is_last"), parse_turns(F.col("text")))
    plain_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    # Drop the context text before the aggregation, which may sort and spill its input.
    digests_df = examples_df.withColumn("turns", turns).select(
        "conv_id",
        "portion",
        F.col("n_turns").alias("position"),
        F.array_size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(plain_turns, ""), 256).alias("turns_sha256"),
        extract_trainable_text().alias("loss"),
        F.length("text").alias("formatted_chars"),
    )

    def concat_loss_text(order_col: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct(order_col, "loss")))["loss"], ""
        )

    is_only_chunk = (F.col("portion") == 0) & F.isnotnull("turns_sha256")
    chunks_df = (
        digests_df.groupBy("conv_id", "portion")
        .agg(
            F.max("n_turns").alias("n_turns"),
            F.max("turns_sha256").alias("turns_sha256"),
            F.sum(F.length("loss")).alias("loss_chars"),
            concat_loss_text("position").alias("loss"),
            F.sum("formatted_chars").alias("formatted_chars"),
            F.count("*").alias("n_examples"),
        )
        .withColumns(
            {
                "loss_sha256": F.when(is_only_chunk, F.sha2("loss", 256)),
                "loss": F.when(~is_only_chunk, F.col("loss")),
            }
        )
    )
    return chunks_df.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.sum("loss_chars").alias("loss_chars"),
        F.coalesce(
            F.max("loss_sha256"), F.sha2(concat_loss_text("portion"), 256)
        ).alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
        F.sum("n_examples").alias("n_examples"),
    )


def _render_turn(turn: Column) -> Column:
    role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit(ROLE_BREAK))
    return F.concat(
        F.lit(START), role, F.lit("\n"), escape(turn["text"]), F.lit(f"{END}\n")
    )


def _replicate_turns(turns_df: DataFrame) -> DataFrame:
    """Replicate each turn to every ``portion`` of its conversation. The reply count does not scan ``text``."""
    keyed_df = turns_df.withColumn("conversation", F.struct("conv_id"))
    # Flooring leaves room in the last chunk for the extra example with unanswered turns.
    last_chunk = (
        F.floor(F.count("*") / EXAMPLES_PER_TASK).cast("int").alias("last_portion")
    )
    long_convs_df = store(
        keyed_df.filter(F.col("role") == ASSISTANT)
        .groupBy("conversation")
        .agg(last_chunk)
        .filter("last_portion > 0")
    )
    chunk_id = F.explode(F.sequence(F.lit(0), F.coalesce("last_portion", F.lit(0))))
    return look_up(keyed_df, long_convs_df, "conversation", "turn", "left").select(
        *turns_df.columns, chunk_id.alias("portion")
    )
