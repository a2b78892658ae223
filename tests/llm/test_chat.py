"""Tests for perspective rotation against reference SQL and hand-written cases. All chats are synthetic."""

import re

import pytest

from reeltone.llm import jobs, jobs_sql
from reeltone.llm.chat import ChatFormat, render_perspectives
from reeltone.runtime import create_dataframe
from tests.llm.support import DATASET_FIXTURES, assert_same_rows, write_corpus
from tests.support import physical_plan

SCHEMA = jobs.SCHEMAS["conversations"]


def get_loss_span_texts(row) -> list[str]:
    return [row.text[span.start : span.end] for span in row.loss_spans]


@pytest.mark.parametrize("folder", DATASET_FIXTURES)
def test_rendered_perspectives_match_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(
        jobs.chat_perspectives(spark, tables_dir),
        jobs_sql.CHAT_PERSPECTIVES,
        tables_dir,
    )


def test_renders_each_speaker_as_assistant(spark):
    messages = [
        ("system", "Be kind."),
        ("ann", "Tea?"),
        ("bo", "Yes 😀"),
        ("cy", "No."),
        ("ann", "Fine."),
    ]
    turns_df = create_dataframe(
        spark, [(None, n, *message) for n, message in enumerate(messages)], SCHEMA
    )
    rows = render_perspectives(
        turns_df.selectExpr("*", "1 AS part", "2 AS speaker"), ChatFormat("<s>", "</s>")
    ).collect()
    rows_by_perspective = {row.perspective: row for row in rows}
    assert rows_by_perspective["bo"].text == (
        "<s>system\nBe kind.</s>\n<s>user name=ann\nTea?</s>\n<s>assistant\nYes 😀</s>\n"
        "<s>user name=cy\nNo.</s>\n<s>user name=ann\nFine.</s>\n"
    )
    expected = {
        "ann": ["Tea?</s>", "Fine.</s>"],
        "bo": ["Yes 😀</s>"],
        "cy": ["No.</s>"],
    }
    assert {
        speaker: get_loss_span_texts(row)
        for speaker, row in rows_by_perspective.items()
    } == expected


def test_deduplicates_skewed_message_before_shuffling_by_part(spark):
    message_exprs = (
        "IF(id = 0, 0, 1) AS turn",
        "IF(id = 0, 'a', 'b') AS role",
        "'Hi' AS text",
    )
    rendered_df = render_perspectives(
        spark.range(500).selectExpr("1 AS conv_id", *message_exprs),
        ChatFormat(bytes_per_part=2000),
    )
    assert re.search(
        r"hashpartitioning\(part#.*Union.*HashAggregate",
        physical_plan(rendered_df),
        re.DOTALL,
    )
    loss_texts = sorted(
        (row.perspective, text)
        for row in rendered_df.collect()
        for text in get_loss_span_texts(row)
    )
    assert loss_texts == [("a", "Hi<|im_end|>"), ("b", "Hi<|im_end|>")]


def test_byte_limit_split_keeps_consecutive_turns_together_and_matches_sql(
    spark, tmp_path
):
    roles = ["system", "user", "assistant", "user", "assistant", "user"]
    oversized_message_rows = [
        (1, n, role, "x" * 5_000_000 if n == 1 else f"said {n}")
        for n, role in enumerate(roles)
    ]
    long_chat_rows = [(2, n, "ab"[n % 2], "é" * 5000) for n in range(1, 520)]
    skewed_turn_rows = [(3, 0, "a", "Before"), (3, 2, "a", "After")]
    skewed_turn_rows += [(3, 1, ["a", None][n % 2], f"{n:0100000}") for n in range(50)]
    tables_dir = write_corpus(
        tmp_path,
        conversations=oversized_message_rows
        + long_chat_rows
        + long_chat_rows[:100]
        + skewed_turn_rows,
    )
    rendered_df = jobs.chat_perspectives(spark, tables_dir)
    parts_df = rendered_df.filter("perspective IN ('assistant', 'a')").select(
        "conv_id", "first_turn", "slice", "n_messages"
    )
    parts = sorted(map(tuple, parts_df.collect()))
    assert parts[:4] == [(1, 0, 0, 6), (2, 0, 0, 417), (2, 418, 0, 94), (2, 512, 0, 8)]
    assert [part[:3] for part in parts[4:]] == [(3, 0, 0), (3, 0, 1), (3, 2, 0)]
    assert_same_rows(rendered_df, jobs_sql.CHAT_PERSPECTIVES, tables_dir)


def test_duplicate_rows_do_not_split_conversation(spark, as_if_large):
    turns_df = create_dataframe(
        spark, [(None, 0, "a", "Tea?"), (None, 1, "b", "Yes.")] * 100, SCHEMA
    )
    rows = render_perspectives(turns_df, ChatFormat(bytes_per_part=2000)).collect()
    assert sorted((row.perspective, row.n_messages) for row in rows) == [
        ("a", 2),
        ("b", 2),
    ]


def test_splits_large_conversation_without_losing_messages(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("reeltone.llm.chat.PARTS_PER_TASK", 4)
    turns = [(1, n, "ab"[n % 2], f"in order {n}") for n in range(300)]
    turns += [(1, 900, "a", f"all at once {n}") for n in range(400)]
    chat_format = ChatFormat(turns_per_part=20, bytes_per_part=2000)
    rendered_df = render_perspectives(
        create_dataframe(spark, turns, SCHEMA), chat_format
    )
    assert "Python" not in physical_plan(rendered_df)
    rows = sorted(rendered_df.collect(), key=lambda row: row[:4])
    assert max(row.n_messages for row in rows) <= 50 and sum(
        row.n_messages for row in rows
    ) == 2 * len(turns)
    loss_texts = {
        speaker: [
            text
            for row in rows
            if row.perspective == speaker
            for text in get_loss_span_texts(row)
        ]
        for speaker in "ab"
    }
    assert loss_texts["b"] == [
        f"{text}<|im_end|>" for _, _, speaker, text in turns if speaker == "b"
    ]
    assert sorted(loss_texts["a"]) == sorted(
        f"{text}<|im_end|>" for _, _, speaker, text in turns if speaker == "a"
    )
