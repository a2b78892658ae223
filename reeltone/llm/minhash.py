"""MinHash signatures and Bayesian pruning of candidate pairs (Satuluri and Parthasarathy, 2012)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from reeltone.llm.arrays import lengths_to_offsets, batch_slices

SHINGLE_BATCH_SIZE = 1 << 16
BANDS_PER_PRUNING_ROUND = 6
WIDEST_BAND, LONGEST_SIGNATURE = 6, 320


@dataclass(frozen=True)
class MinHash:
    """Banded MinHash whose signatures store one byte for each of `bands` * `rows` minimum hashes.

    Pairs that match on an entire band are candidates. Their signatures are compared `BANDS_PER_PRUNING_ROUND` bands at
    a time, and a pair is pruned as soon as its cumulative match count is below that round's entry in `least_matches`.
    """

    bands: int
    rows: int
    multipliers: np.ndarray
    least_matches: tuple[int, ...]

    @classmethod
    def for_threshold(
        cls, threshold: float, tolerance: float, seed: int = 1
    ) -> "MinHash":
        """Choose the widest bands whose false negative rate at `threshold` is at most `tolerance`, and the match
        counts below which a pair's posterior probability of reaching `threshold` is less than `tolerance`.
        """
        for rows in range(WIDEST_BAND, 0, -1):
            bands = math.ceil(
                math.log(tolerance) / math.log(max(1 - threshold**rows, tolerance))
            )
            if bands * rows <= LONGEST_SIGNATURE:
                break
        compared_counts = [
            rows * min(start + BANDS_PER_PRUNING_ROUND, bands)
            for start in range(0, bands, BANDS_PER_PRUNING_ROUND)
        ]
        min_matches = (
            min(int((posterior_above_threshold(threshold, n) < tolerance).sum()), n)
            for n in compared_counts
        )
        multipliers = (
            np.random.default_rng(seed).integers(
                1 << 32, size=bands * rows, dtype=np.uint32
            )
            | 1
        )
        return cls(bands, rows, multipliers, tuple(min_matches))

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute one row of signature bytes per shingle set. Empty sets get all zeros."""
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        nonempty_indices = np.flatnonzero(sizes)
        signatures = np.zeros((len(shingle_sets), len(self.multipliers)), np.uint8)
        for batch_slice in batch_slices(sizes[nonempty_indices], SHINGLE_BATCH_SIZE):
            batch_indices = nonempty_indices[batch_slice]
            shingles = np.concatenate([shingle_sets[i] for i in batch_indices]).astype(
                np.uint32
            )
            starts = lengths_to_offsets(sizes[batch_indices])[:-1]
            permuted = np.empty_like(shingles)
            min_hashes = np.empty(
                (len(self.multipliers), len(batch_indices)), np.uint32
            )
            for multiplier, row in zip(self.multipliers, min_hashes):
                np.minimum.reduceat(
                    np.multiply(shingles, multiplier, out=permuted), starts, out=row
                )
            signatures[batch_indices] = (min_hashes.T * self.multipliers) >> 24
        return signatures

    def promising(
        self,
        signatures: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        band_ids: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of the pairs that pass every pruning round. `band_ids` holds the band where each pair
        collided; pairs that also match on an earlier band are dropped, so each is evaluated only once.
        """
        active = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        banded = signatures.reshape(len(signatures), self.bands, self.rows)
        for round_index, min_matches in enumerate(self.least_matches):
            first_band = round_index * BANDS_PER_PRUNING_ROUND
            values = np.ascontiguousarray(
                banded[:, first_band : first_band + BANDS_PER_PRUNING_ROUND].transpose(
                    1, 2, 0
                )
            )
            is_equal = values.take(left[active], axis=2) == values.take(
                right[active], axis=2
            )
            band_matches = is_equal.sum(axis=1, dtype=np.uint8)
            is_earlier = first_band + np.arange(len(values))[:, None] < band_ids[active]
            matches += band_matches.sum(axis=0, dtype=np.uint8)
            keep_mask = (matches >= min_matches) & ~(
                (band_matches == self.rows) & is_earlier
            ).any(axis=0)
            active = active[keep_mask]
            matches = matches[keep_mask]
        return active


def posterior_above_threshold(threshold: float, n_compared: int) -> np.ndarray:
    """Return the posterior probability that similarity is at least `threshold` for each possible match count among
    `n_compared` bytes. Assumes a uniform prior and a 1/256 collision rate between bytes of different minimum hashes.
    """
    similarity = (np.arange(2000) + 0.5) / 2000
    match_prob = similarity + (1 - similarity) / 256
    matches = np.arange(n_compared + 1)[:, None]
    log_likelihood = matches * np.log(match_prob) + (n_compared - matches) * np.log1p(
        -match_prob
    )
    likelihood = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
    return likelihood[:, similarity >= threshold].sum(axis=1) / likelihood.sum(axis=1)
