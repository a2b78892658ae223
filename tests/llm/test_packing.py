"""Tests that packing includes each token once, respects token, segment and loss-token limits, and keeps padding low."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from reeltone.llm import jobs
from reeltone.llm.arrays import lengths_to_offsets
from reeltone.llm.packing import (
    PackingLimits,
    assemble_sequences,
    pack_documents,
    pack_examples,
    assign_segments,
)
from reeltone.runtime import create_dataframe
from tests.llm.support import DATASET_FIXTURES, documents_table, decode_token_ids
from tests.support import physical_plan, read_rows

EXAMPLE_SCHEMA = "example BIGINT, tokens ARRAY<INT>, learn ARRAY<BOOLEAN>"


def group_by_sequence(segments) -> list[list]:
    """Group segments by sequence in offset order, asserting that they are contiguous."""
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        sequences[segment.sequence_id].append(segment)
    return list(sequences.values())


@pytest.mark.parametrize("folder", DATASET_FIXTURES)
def test_each_token_is_packed_exactly_once(spark, request, library_tokenizer, folder):
    data_dir = request.getfixturevalue(folder)
    texts = {
        row["doc_id"]: row["text"] or "" for row in read_rows(data_dir, "documents")
    }
    tokens_by_doc = {
        doc_id: [*library_tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    segments = jobs.packed_pieces(spark, data_dir).collect()
    packed_counts = Counter()
    for segment in sorted(segments):
        token_ids = tokens_by_doc[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(token_ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            np.array(token_ids[segment.start : segment.start + segment.length], "<u4")
        )
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    sequence_lengths = [
        sum(segment.length for segment in sequence)
        for sequence in group_by_sequence(segments)
    ]
    assert max(sequence_lengths, default=0) <= 2048 and sum(
        sequence_lengths
    ) >= 0.99 * 2048 * (len(sequence_lengths) - 1)


def test_instruction_examples_are_packed_within_limits_without_splitting(spark):
    rng = random.Random(1)
    limits = PackingLimits(tokens=100, segments=4, loss_tokens=40)
    masks = [
        [False] * rng.randrange(40) + [True] * rng.randint(1, 30) for _ in range(400)
    ]
    examples = [(n, [n] * len(mask), mask) for n, mask in enumerate(masks)]
    examples_df = create_dataframe(spark, examples, EXAMPLE_SCHEMA).coalesce(1)
    packed_df = pack_examples(examples_df, "example", "tokens", "learn", limits)
    segments = packed_df.collect()
    assert (
        sorted(
            (segment.example, decode_token_ids(segment), segment.loss_mask)
            for segment in segments
        )
        == examples
    )
    assert "Exchange" not in physical_plan(packed_df)

    sequences = assemble_sequences(packed_df, limits.tokens, pad_id=-1).collect()
    assert (
        len(sequences)
        == len(group_by_sequence(segments))
        <= 1.06 * sum(map(sum, masks)) / limits.loss_tokens
    )
    for row in sequences:
        assert len(row.input_ids) == len(row.segment_ids) == len(row.loss_mask) == 100
        assert (
            max(row.segment_ids) == len(set(row.input_ids) - {-1}) <= 4
            and sum(row.loss_mask) <= 40
        )


def test_packing_balances_total_tokens_and_loss_tokens():
    """Packing by length alone would put both prompts in one sequence and require a separate one for each response."""
    masks = [[False] * 5, [False] * 5, [True] * 4, [True] * 4]
    segments = assign_segments(
        lengths_to_offsets([5, 5, 4, 4]),
        lengths_to_offsets(np.concatenate(masks)),
        PackingLimits(10, 8, 4),
    )
    assert sorted(np.bincount(segments[:, 2], segments[:, 1] - segments[:, 0])) == [
        9,
        9,
    ]


def test_max_gap_splits_documents_to_reduce_padding():
    offsets = lengths_to_offsets([1100] * 60)
    unsplit, split = (
        assign_segments(offsets, np.arange(66_001), PackingLimits(max_gap=gap))
        for gap in (None, 16)
    )
    assert (unsplit[-1, 2] + 1, split[-1, 2] + 1) == (60, 33)
    assert sorted(
        token for start, end, *_ in split for token in range(start, end)
    ) == list(range(66_000))


def test_packing_handles_null_empty_oversized_and_duplicate_examples(spark):
    rows = [
        (1, None, None),
        (2, [], [True]),
        (None, [5, None], [False]),
        (4, [6] * 7, None),
        (4, [6] * 7, None),
    ]
    examples_df = create_dataframe(spark, rows, EXAMPLE_SCHEMA).selectExpr(
        "*", "0 AS key", "0 AS ids", "0 AS offset"
    )
    segments = pack_examples(
        examples_df, "example", "tokens", "learn", PackingLimits(8, 8, 4)
    ).collect()
    actual = Counter(
        (
            segment.example,
            segment.start,
            tuple(decode_token_ids(segment)),
            segment.loss_tokens,
        )
        for segment in segments
    )
    assert actual == {
        (None, 0, (5, 0), 1): 1,
        (4, 0, (6,) * 4, 4): 2,
        (4, 4, (6,) * 3, 3): 2,
    }


def test_packing_is_independent_of_input_order(spark, tokenizer):
    documents_df = documents_table(spark, ["word " * (n % 7) for n in range(200)])
    baseline_df, reordered_df = (
        pack_documents(df.coalesce(1), tokenizer, 1)
        for df in (documents_df, documents_df.orderBy("text"))
    )
    assert baseline_df.collect() == reordered_df.collect()
    assert max(map(len, group_by_sequence(baseline_df.collect()))) == 64


def test_zero_limit_is_rejected():
    with pytest.raises(ValueError, match="at least 1"):
        PackingLimits(loss_tokens=0)
