"""Tests comparing the block-wise EOS token scan with a reference implementation that splits whole files."""

import random

import numpy as np
import pytest

from reeltone.llm.token_counts import document_lengths

EOS_TOKEN_ID = 9


def reference_document_spans(tokens: list[int]) -> list[tuple]:
    spans, start = [], 0
    for position, token in enumerate(tokens):
        if token == EOS_TOKEN_ID:
            spans.append((len(spans), start, position - start, True))
            start = position + 1
    return spans + [(len(spans), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64), ("<u2", 10_000)]
)
def test_document_spans_are_merged_across_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    rng = random.Random(1)
    # 0x0900 followed by a small token ID contains the EOS byte pattern, but not aligned to a token boundary.
    mixed_tokens = rng.choices([EOS_TOKEN_ID, 1, 0x0900, 0], [1, 4, 2, 2], k=300)
    files = {
        "mixed": mixed_tokens,
        "same [again] 100%é": mixed_tokens,
        "one long": [1] * 200 + [EOS_TOKEN_ID],
        "never closed": [1] * 20,
        "separators": [EOS_TOKEN_ID] * 15,
        "empty": [],
    }
    for name, tokens in files.items():
        np.array(tokens, dtype).tofile(tmp_path / name)
    rows = document_lengths(
        spark, str(tmp_path), EOS_TOKEN_ID, dtype, block_tokens
    ).collect()
    expected = [
        (name, *span)
        for name, tokens in files.items()
        for span in reference_document_spans(tokens)
    ]
    assert sorted((row.file.rpartition("/")[2], *row[1:]) for row in rows) == sorted(
        expected
    )


def test_truncated_token_is_ignored(spark, tmp_path):
    (tmp_path / "size=1").mkdir()
    (tmp_path / "size=1" / "cut").write_bytes(
        np.array([1, EOS_TOKEN_ID, 1], "<u2").tobytes() + b"\x09"
    )
    (tmp_path / "one byte").write_bytes(b"\x09")
    rows = document_lengths(spark, str(tmp_path), EOS_TOKEN_ID).collect()
    assert sorted(row[1:] for row in rows) == [(0, 0, 1, True), (1, 2, 1, False)]


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert document_lengths(spark, str(tmp_path), EOS_TOKEN_ID).collect() == []
