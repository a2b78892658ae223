"""Pack examples into training sequences with the dot-product heuristic for vector bin packing.

Each sequence has three limits: tokens, segments and loss tokens (tokens that contribute to the loss). It is filled
greedily with the segment whose demand has the largest weighted dot product with the remaining capacity (Panigrahy et
al., "Heuristics for Vector Bin Packing", 2011).

Each task packs its own partition, one bounded pool at a time, so there is no shuffle and no key skew. Rows are
processed in key order, so a retried task produces the same sequences. Only rows in the same input partition are packed
together: repartition first to mix sources.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.llm.arrays import (
    binary_array,
    flatten_texts,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    batch_slices,
    text_batch_slices,
)
from reeltone.llm.tokenization import Tokenizer

POOL_TOKENS = 1 << 20
SEQUENCES_PER_TASK = 1 << 33
SEGMENT_SCHEMA = (
    "key BIGINT, start BIGINT, length BIGINT, total_tokens BIGINT, sequence_id BIGINT, offset BIGINT,"
    " loss_tokens BIGINT, token_bytes BINARY, loss_mask ARRAY<BOOLEAN>"
)


@dataclass(frozen=True)
class PackingLimits:
    """Capacity limits for one sequence.

    An example is split only if it cannot fit in an empty sequence. If `max_gap` is set, a segment is also split to fill
    a sequence that would otherwise have more unused tokens than that, which bounds padding for any example lengths.
    """

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048
    max_gap: int | None = None

    def __post_init__(self):
        if (
            min(self.tokens, self.segments, self.loss_tokens) < 1
            or (self.max_gap or 0) < 0
        ):
            raise ValueError("Every limit must be at least 1, and the gap at least 0.")


@dataclass(frozen=True)
class _ExamplePool:
    """Examples packed together, with flattened token ids. Without a mask, every token contributes to the loss."""

    keys: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    mask: np.ndarray | None = None


def pack_examples(
    examples_df: DataFrame,
    key_col: str,
    token_ids_col: str,
    loss_mask_col: str,
    limits: PackingLimits = PackingLimits(),
) -> DataFrame:
    """Pack tokenized examples, returning one row per segment with its position in its example and its sequence.

    Every token id is stored in exactly one segment's `token_bytes` as a little-endian 32-bit integer. `start` and
    `offset` are the segment's token offsets in its example and its sequence. Examples with null or empty id arrays
    produce no segments, and a null id becomes 0. Where the mask is null or too short, tokens contribute to the loss.
    Rows with null or duplicate integer keys are packed normally, and ties between segments go to the smaller key. Other
    columns are not read.
    """

    def iter_pools(batches: Iterable[pa.RecordBatch]) -> Iterator[_ExamplePool]:
        for batch in batches:
            for pool_slice in batch_slices(np.diff(batch["ids"].offsets), POOL_TOKENS):
                ids, offsets = flatten_lists(batch["ids"][pool_slice], missing=0)
                input_mask, mask_offsets = flatten_lists(
                    batch["mask"][pool_slice], missing=True
                )
                common_lengths = np.minimum(np.diff(offsets), np.diff(mask_offsets))
                mask = np.ones(len(ids), bool)
                mask[concat_ranges(offsets[:-1], common_lengths)] = input_mask[
                    concat_ranges(mask_offsets[:-1], common_lengths)
                ]
                yield _ExamplePool(batch["key"][pool_slice], ids, offsets, mask)

    df = examples_df.select(
        F.col(key_col).cast("long").alias("key"),
        F.col(token_ids_col).cast("array<int>").alias("ids"),
        F.col(loss_mask_col).cast("array<boolean>").alias("mask"),
    ).sortWithinPartitions("key", "ids", "mask")
    return df.mapInArrow(
        lambda batches: _pack_pools(iter_pools(batches), limits), SEGMENT_SCHEMA
    ).withColumnRenamed("key", key_col)


def pack_documents(
    documents_df: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    limits: PackingLimits = PackingLimits(max_gap=16),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append `eos_id`, and pack the results like `pack_examples`, in a single pass.

    Every token contributes to the loss, so `loss_mask` is null. A null or empty text becomes the single token `eos_id`.
    """

    def iter_pools(batches: Iterable[pa.RecordBatch]) -> Iterator[_ExamplePool]:
        automaton = tokenizer.unpack()
        for batch in batches:
            for pool_slice in text_batch_slices(batch["text"]):
                ids, offsets = automaton.encode(batch["text"][pool_slice])
                yield _ExamplePool(
                    batch["key"][pool_slice],
                    np.insert(ids, offsets[1:], eos_id),
                    offsets + np.arange(len(offsets)),
                )

    df = documents_df.select(
        F.col(key_col).cast("long").alias("key"),
        F.make_valid_utf8(text_col).alias("text"),
    )
    df = df.sortWithinPartitions("key", "text")
    return df.mapInArrow(
        lambda batches: _pack_pools(iter_pools(batches), limits), SEGMENT_SCHEMA
    ).withColumnRenamed("key", key_col)


def assemble_sequences(
    segments_df: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Build one row per sequence with `input_ids`, 1-based `segment_ids` and `loss_mask`. Padding is segment 0."""
    segments = F.array_sort(
        F.collect_list(F.struct("offset", "length", "token_bytes", "loss_mask"))
    )

    @F.arrow_udf("array<int>")
    def concat_token_ids(token_bytes: pa.Array) -> pa.Array:
        data, offsets = flatten_texts(token_bytes.flatten())
        return list_array(
            data.view("<i4"),
            offsets[lengths_to_offsets(token_bytes.value_lengths())] // 4,
        )

    def repeat_per_token(value: Column, segment: Column) -> Column:
        return F.array_repeat(value, segment["length"].cast("int"))

    def pad(values: Column, pad_value: int | bool) -> Column:
        return F.concat(
            values,
            F.array_repeat(
                F.lit(pad_value), (sequence_length - F.sum("length")).cast("int")
            ),
        )

    masks = F.transform(
        segments,
        lambda segment: F.coalesce(
            segment.loss_mask, repeat_per_token(F.lit(True), segment)
        ),
    )
    return segments_df.groupBy("sequence_id").agg(
        pad(concat_token_ids(segments.token_bytes), pad_id).alias("input_ids"),
        pad(
            F.flatten(
                F.transform(
                    segments,
                    lambda segment, index: repeat_per_token(index + 1, segment),
                )
            ),
            0,
        ).alias("segment_ids"),
        pad(F.flatten(masks), False).alias("loss_mask"),
    )


def assign_segments(
    offsets: np.ndarray, loss_prefix_sum: np.ndarray, limits: PackingLimits
) -> np.ndarray:
    """Pack the examples delimited by `offsets`. `loss_prefix_sum` counts the loss tokens before each position.

    Returns one (start, end, sequence index, offset in sequence) row per segment.
    """
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])

    def find_split_point(start: int, end: int, remaining: np.ndarray) -> int:
        loss_window = loss_prefix_sum[start : min(end, start + remaining[0]) + 1]
        return (
            start
            + int(np.searchsorted(loss_window, loss_window[0] + remaining[2], "right"))
            - 1
        )

    def compute_demand(start: int, end: int) -> tuple[int, int, int]:
        return end - start, 1, loss_prefix_sum[end] - loss_prefix_sum[start]

    spans = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        while start < end:
            spans.append((start, find_split_point(start, end, capacity)))
            start = spans[-1][1]
    demand = (
        np.array([compute_demand(*span) for span in spans], np.int64)
        .reshape(-1, 3)
        .T.copy()
    )
    # Normalize demand and remaining capacity by the limits, and weight each dimension by the pool's total demand.
    weights = demand.sum(axis=1) / capacity.astype(float) ** 3

    assignments = []
    is_pending = np.ones(len(spans), bool)
    sequence_index = 0
    while is_pending.any():
        remaining, candidates = capacity, np.flatnonzero(is_pending)
        candidate_demand = demand.take(candidates, axis=1)
        while len(candidates):
            best = candidates[np.argmax((weights * remaining) @ candidate_demand)]
            assignments.append(
                (*spans[best], sequence_index, limits.tokens - remaining[0])
            )
            remaining, is_pending[best] = remaining - demand[:, best], False
            feasible = np.flatnonzero(
                (candidate_demand <= remaining[:, None]).all(axis=0)
                & (candidates != best)
            )
            candidates = candidates[feasible]
            candidate_demand = candidate_demand.take(feasible, axis=1)
        if (
            limits.max_gap is not None
            and remaining[0] > limits.max_gap
            and remaining.all()
            and is_pending.any()
        ):
            shortest = np.argmin(np.where(is_pending, demand[0], np.inf))
            start, end = spans[shortest]
            split_point = find_split_point(start, end, remaining)
            assignments.append(
                (start, split_point, sequence_index, limits.tokens - remaining[0])
            )
            spans[shortest], demand[:, shortest] = (split_point, end), compute_demand(
                split_point, end
            )
        sequence_index += 1
    return np.array(assignments, np.int64).reshape(-1, 4)


def _pack_pools(
    pools: Iterable[_ExamplePool], limits: PackingLimits
) -> Iterator[pa.RecordBatch]:
    base_sequence_id = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
    for pool in pools:
        loss_prefix_sum = (
            np.arange(len(pool.ids) + 1)
            if pool.mask is None
            else lengths_to_offsets(pool.mask)
        )
        start, end, sequence_index, offset = assign_segments(
            pool.offsets, loss_prefix_sum, limits
        ).T
        example_index = np.searchsorted(pool.offsets, start, "right") - 1
        token_indices = concat_ranges(start, end - start)
        segment_offsets = lengths_to_offsets(end - start)
        null_masks = pa.nulls(len(start), pa.list_(pa.bool_()))
        yield pa.record_batch(
            {
                "key": pool.keys.take(example_index),
                "start": start - pool.offsets[example_index],
                "length": end - start,
                "total_tokens": np.diff(pool.offsets)[example_index],
                "sequence_id": base_sequence_id + sequence_index,
                "offset": offset,
                "loss_tokens": loss_prefix_sum[end] - loss_prefix_sum[start],
                "token_bytes": binary_array(
                    pool.ids[token_indices].astype("<u4"), 4 * segment_offsets
                ).cast(pa.binary()),
                "loss_mask": (
                    null_masks
                    if pool.mask is None
                    else list_array(pool.mask[token_indices], segment_offsets)
                ),
            }
        )
        base_sequence_id += int(sequence_index.max(initial=-1)) + 1
