"""Executor-side helpers that build word shingle sets as sorted 64-bit hashes and count their exact overlaps."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reeltone.llm.arrays import find_group_offsets

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MAX_MATRIX_CELLS = 4 << 20


def shingle_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return each text's distinct word n-gram hashes, splitting on ASCII whitespace.

    A non-blank text with fewer than `ngram_size` words produces a single shingle.
    """
    trimmed = pc.ascii_trim_whitespace(texts.fill_null(""))
    words = pc.ascii_split_whitespace(trimmed)
    encoded = words.values.dictionary_encode()
    vocab = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
        encoded.indices.to_numpy()
    ]
    shingles = _hash_ngrams(hashes, ngram_size)
    offsets = words.offsets.to_pylist()

    sets = []
    for start, end, n_bytes in zip(
        offsets, offsets[1:], pc.binary_length(trimmed).to_pylist()
    ):
        if not n_bytes:
            sets.append(hashes[:0])
        elif end - start < ngram_size:
            sets.append(_hash_ngrams(hashes[start:end], end - start))
        else:
            sorted_shingles = np.sort(shingles[start : end - ngram_size + 1])
            sets.append(
                sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            )
    return sets


def count_pairwise_overlaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the intersection size of every pair of shingle sets. Diagonal entries are not meaningful.

    Multiplies the incidence matrix by its transpose, using only shingles that occur in at least two sets.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    counts = np.diff(find_group_offsets(shingles[order]))
    set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order][
        np.repeat(counts > 1, counts)
    ]
    shared_counts = counts[counts > 1]
    columns = np.repeat(np.arange(len(shared_counts)), shared_counts)

    overlaps = np.zeros((len(sets), len(sets)))
    chunk_size = max(1, MAX_MATRIX_CELLS // len(sets))
    for start in range(0, len(shared_counts), chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), min(chunk_size, len(shared_counts) - start)), np.float32
        )
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps.astype(np.int64)


def _hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    count = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = np.zeros(count, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes += hashes[offset : offset + count]
        ngram_hashes *= HASH_MULTIPLIER
    return ngram_hashes ^ (ngram_hashes >> np.uint64(32))
