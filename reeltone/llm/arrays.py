"""Ragged arrays stored as flat values plus offsets, for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in batches of this many bytes to bound task memory regardless of Spark's batch size.
TEXT_BATCH_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most `max_size`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_batch_slices(
    texts: pa.Array, max_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    return batch_slices(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty strings."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, byte_buffer = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(byte_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_texts`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(
    lists: pa.Array, missing: int | bool
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten lists into values and offsets. Null lists are treated as empty; null values are filled with `missing`."""
    values = lists.flatten().fill_null(missing).to_numpy(zero_copy_only=False)
    return values, lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def find_group_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of groups of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Iterable[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `keys` so that no group spans batches. Yield each batch with its group offsets."""
    pending_rows = None
    for batch in filter(len, batches):
        rows = (
            batch if pending_rows is None else pa.concat_batches([pending_rows, batch])
        )
        offsets = find_group_offsets(*(rows[key].to_numpy() for key in keys))[:-1]
        if offsets[-1]:
            yield rows[: offsets[-1]], offsets
        pending_rows = rows[offsets[-1] :]
    if pending_rows is not None:
        yield pending_rows, np.array([0, len(pending_rows)])
