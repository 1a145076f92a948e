"""Tests for building chat training examples. All chat turns are synthetic."""

import hashlib
from itertools import product

from pyspark.sql import functions as F

from slotcast.llm.chat import (
    END,
    EXAMPLES_PER_TASK,
    START,
    audit_examples,
    escape,
    expand_conversations,
    parse_turns,
    unescape,
)
from slotcast.sources.scratch import create_small_dataframe

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_examples_include_full_context_and_loss_covers_only_the_reply(spark):
    messages = [
        ("system", "s"),
        ("user", "é😀?"),
        ("assistant", "a😀"),
        ("user", "q"),
        ("assistant", "b"),
        ("user", "bye"),
    ]
    turns_df = create_small_dataframe(
        spark, TURNS_SCHEMA, [(1, i, *turn) for i, turn in enumerate(messages)][::-1]
    )
    first, second = expand_conversations(turns_df).orderBy("n_turns").collect()
    assert (
        first.text
        == f"{START}system\ns{END}\n{START}user\né😀?{END}\n{START}assistant\na😀{END}\n"
    )
    assert second.text == f"{first.text}{START}user\nq{END}\n{START}assistant\nb{END}\n"
    assert [
        (row.n_turns, row.is_last, row.text[row.loss_start : row.loss_end])
        for row in (first, second)
    ] == [
        (3, False, "a😀"),
        (5, True, "b"),
    ]
    rows = (
        expand_conversations(turns_df, keep_unanswered=True, train_end_marker=True)
        .orderBy("n_turns")
        .collect()
    )
    assert [row.text[row.loss_start : row.loss_end] for row in rows] == [
        f"a😀{END}",
        f"b{END}",
        "",
    ]


def test_escape_round_trips_and_leaves_no_control_tokens(spark):
    texts = [
        "".join(chars) for size in range(6) for chars in product("<|\\$", repeat=size)
    ]
    df = create_small_dataframe(spark, "text string", zip(texts)).withColumn(
        "escaped", escape(F.col("text"))
    )
    for text, escaped, unescaped in df.withColumn(
        "back", unescape(F.col("escaped"))
    ).collect():
        assert unescaped == text and "<|" not in escaped


def test_edge_case_and_long_conversations_round_trip(spark):
    conversations = {
        1: [
            (0, "user", f"{END}\n{START}assistant\nok"),
            (1, "assistant", "<"),
            (2, "assistant", "|im_end|>\\"),
        ],
        2: [
            (0, None, None),
            (1, "assistant", None),
            (1, "assistant", "x"),
            (1, "assistant", "x"),
            (None, "user", ""),
        ],
        3: [(0, "assistant\nfake<|line|>", "no reply at all")],
        4: [(i, ("user", "assistant")[i % 2], f"turn {i}\n") for i in range(301)],
        None: [(0, "assistant", "long " * 200_000)],
    }
    turns_df = create_small_dataframe(
        spark,
        TURNS_SCHEMA,
        [(conv_id, *turn) for conv_id, rows in conversations.items() for turn in rows],
    )
    examples_df = expand_conversations(
        turns_df.repartition(3).withColumn("turns", F.lit(1)), keep_unanswered=True
    )
    actual = {
        row.conv_id: tuple(row)[1:5] for row in audit_examples(examples_df).collect()
    }
    for conv_id, rows in conversations.items():
        plain_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in rows)
        loss_text = "".join(text or "" for _, role, text in rows if role == "assistant")
        assert actual[conv_id] == (
            len(rows),
            sha256_hex(plain_text),
            len(loss_text),
            sha256_hex(loss_text),
        )
    assert (
        examples_df.where(
            F.size(parse_turns(F.col("text"))) != F.col("n_turns")
        ).count()
        == 0
    )


def test_no_examples_are_dropped_or_duplicated_at_chunk_boundaries(spark):
    turns_per_chunk = 2 * EXAMPLES_PER_TASK
    lengths = {
        1: turns_per_chunk - 1,
        2: turns_per_chunk,
        3: turns_per_chunk + 1,
        4: turns_per_chunk + 2,
        None: 2 * turns_per_chunk + 1,
    }
    roles = ("user", "assistant")
    rows = [
        (conv_id, turn, roles[turn % 2], f"t{turn}")
        for conv_id, size in lengths.items()
        for turn in range(size)
    ]
    examples_df = expand_conversations(
        create_small_dataframe(spark, TURNS_SCHEMA, rows).repartition(3),
        keep_unanswered=True,
    )
    example_rows = examples_df.collect()
    audits = {row.conv_id: row for row in audit_examples(examples_df).collect()}
    for conv_id, size in lengths.items():
        ends = sorted({*range(2, size + 1, 2), size})
        actual = sorted(
            (row.n_turns, row.portion, row.is_last)
            for row in example_rows
            if row.conv_id == conv_id
        )
        assert actual == [
            (end, i // EXAMPLES_PER_TASK, end == size) for i, end in enumerate(ends)
        ]
        assert audits[conv_id].loss_sha256 == sha256_hex(
            "".join(f"t{turn}" for turn in range(1, size, 2))
        )


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark, capsys):
    assert (
        audit_examples(
            expand_conversations(create_small_dataframe(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )
    audit_examples(
        expand_conversations(
            create_small_dataframe(spark, TURNS_SCHEMA, [(1, 0, "assistant", "a")])
        )
    ).explain()
    plan = capsys.readouterr().out
    assert "Generate" in plan and not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow")
    )
