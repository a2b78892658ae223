"""A character-level BiLSTM-CRF sequence tagger implemented in NumPy.

Arrays have shape (position, feature, text), so each time step is vectorized over a batch of texts. Tag 0 marks
characters outside any span, and tag n marks the n-th span kind.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reeltone.llm.arrays import (
    flatten_texts,
    lengths_to_offsets,
    concat_ranges,
    find_group_offsets,
    batch_slices,
)
from reeltone.llm.pii_patterns import Span

# Each window predicts tags for CORE characters, with MARGIN characters of context on each side.
CORE, MARGIN = 384, 32
WINDOW_BATCH_SIZE = 512
CHARACTER_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.hexdigits,
    string.whitespace + "\0",
)
# Controls how quickly a letter's or digit's embedding can diverge from the rest of its character class.
IDENTITY_FEATURE_WEIGHT = 0.15


@dataclass(frozen=True)
class Tagger:
    """BiLSTM-CRF model. `cells` holds both directions' gate weights; `readout` projects hidden states to tag scores."""

    kinds: tuple[str, ...]
    embedding: np.ndarray
    cells: np.ndarray
    readout: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def find_spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the predicted spans for each full text.

        Overlapping windows are first scored and decoded independently. Each run of consecutive windows with detections
        is then decoded again as one sequence from the concatenated core scores. This resolves conflicts at window
        boundaries and keeps a span intact across any number of windows.
        """
        windows, text_indices, core_starts, core_sizes = _split_into_windows(texts)
        hit_windows, core_scores = [], []
        for batch in batch_slices(np.ones(len(windows), int), WINDOW_BATCH_SIZE):
            scores = self.scores(windows[batch].T)
            hits = np.flatnonzero(viterbi_decode(scores, self.transitions).any(axis=0))
            hit_windows.extend(batch.start + hits)
            core_scores.extend(
                scores[MARGIN : MARGIN + core_sizes[batch.start + hit], :, hit].copy()
                for hit in hits
            )

        hit_windows = np.array(hit_windows, int)
        offsets = find_group_offsets(
            text_indices[hit_windows], hit_windows - np.arange(len(hit_windows))
        )
        segments = [
            np.concatenate(core_scores[first:last])
            for first, last in zip(offsets[:-1], offsets[1:])
        ]
        spans = [[] for _ in texts]
        for window, tags in zip(hit_windows[offsets[:-1]], self._decode_each(segments)):
            run_offsets = find_group_offsets(tags)
            for run in np.flatnonzero(tags[run_offsets[:-1]]):
                start, end = (core_starts[window] + run_offsets[run : run + 2]).tolist()
                spans[text_indices[window]].append(
                    (start, end, self.kinds[tags[run_offsets[run]] - 1])
                )
        return spans

    def scores(self, symbols: np.ndarray) -> np.ndarray:
        """Return the emission score of every tag at every position."""
        return self._read_out(self._run(symbols))

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the weight gradients of the tags' negative log-likelihood using backpropagation through time."""
        cache: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        activations = self._run(symbols, cache)
        size = self.readout.shape[2]
        d_scores, d_transitions = _crf_gradients(
            self._read_out(activations), tags, self.transitions
        )
        d_outputs = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_states = self.readout.mT @ d_outputs

        d_gates = np.empty((len(symbols), *cache[0][0].shape), activations.dtype)
        d_activations = np.zeros_like(activations)
        d_cell = 0
        for step in reversed(range(len(symbols))):
            gates, prev_cell, tanh_cell = cache[step]
            input_gate, forget_gate, output_gate, candidate = gates.reshape(
                2, 4, size, -1
            ).swapaxes(0, 1)
            d_state = d_states[step] + d_activations[step + 1, :, :size]
            d_cell = d_cell + d_state * output_gate * (1 - tanh_cell**2)
            d_gates[step] = np.concatenate(
                [
                    d_cell * candidate,
                    d_cell * prev_cell,
                    d_state * tanh_cell,
                    d_cell * input_gate,
                ],
                1,
            )
            d_gates[step, :, :-size] *= 2 * gates[:, :-size] * (1 - gates[:, :-size])
            d_gates[step, :, -size:] *= 1 - candidate**2
            d_activations[step] = self.cells.mT @ d_gates[step]
            d_cell = d_cell * forget_gate

        d_inputs = d_activations[:-1, 0, size:-1] + d_activations[-2::-1, 1, size:-1]
        d_embedding = [
            np.bincount(symbols.ravel(), row.ravel(), 256)
            for row in d_inputs.swapaxes(0, 1)
        ]
        return {
            "embedding": np.array(d_embedding, activations.dtype),
            "cells": (d_gates @ activations[:-1].mT).sum(axis=0),
            "readout": (d_outputs @ activations[1:, :, :size].mT).sum(axis=0),
            "bias": d_scores.sum(axis=(0, 2)),
            "transitions": d_transitions,
        }

    def _run(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run the LSTM forward pass in both directions at once.

        Row t of the result is the input to step t: the previous hidden state, the character embedding and a bias of 1.
        """
        (n_steps, n_texts), size = symbols.shape, self.readout.shape[2]
        activations = np.empty(
            (n_steps + 1, 2, self.cells.shape[2], n_texts), self.cells.dtype
        )
        inputs = self.embedding.take(symbols, axis=1).swapaxes(0, 1)
        activations[:-1, 0, size:-1], activations[:-1, 1, size:-1] = (
            inputs,
            inputs[::-1],
        )
        activations[0, :, :size], activations[:, :, -1] = 0, 1

        gates = np.empty((2, 4 * size, n_texts), activations.dtype)
        cell = np.zeros((2, size, n_texts), activations.dtype)
        input_gate, forget_gate, output_gate, candidate = gates.reshape(
            2, 4, size, -1
        ).swapaxes(0, 1)
        sigmoid_gates = gates[:, :-size]
        for step in range(n_steps):
            np.tanh(np.matmul(self.cells, activations[step], out=gates), out=gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            prev_cell = cell
            cell = forget_gate * cell + input_gate * candidate
            tanh_cell = np.tanh(cell)
            np.multiply(output_gate, tanh_cell, out=activations[step + 1, :, :size])
            if cache is not None:
                cache.append((gates.copy(), prev_cell, tanh_cell))
        return activations

    def _read_out(self, activations: np.ndarray) -> np.ndarray:
        direction_scores = self.readout @ activations[1:, :, : self.readout.shape[2]]
        return direction_scores[:, 0] + direction_scores[::-1, 1] + self.bias[:, None]

    def _decode_each(self, segments: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Decode the best tags for each segment's score matrix, batching segments with the same window count."""
        decoded = [np.empty(0)] * len(segments)
        n_windows = np.array([-(-len(segment) // CORE) for segment in segments])
        for count in np.unique(n_windows):
            indices = np.flatnonzero(n_windows == count)
            scores = np.zeros((count * CORE, len(self.bias), len(indices)), np.float32)
            scores[:, 1:] = -np.inf
            for column, index in enumerate(indices):
                scores[: len(segments[index]), :, column] = segments[index]
            for index, tags in zip(indices, viterbi_decode(scores, self.transitions).T):
                decoded[index] = tags[: len(segments[index])]
        return decoded


def viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag sequence for each text using the Viterbi algorithm."""
    trellis = scores.copy()
    for step in range(1, len(scores)):
        best_incoming = (trellis[step - 1][:, None] + transitions[:, :, None]).max(
            axis=0
        )
        trellis[step] += best_incoming - best_incoming[0]
    # Skip backtracking when the path ends in tag 0 and the best predecessor of tag 0 is always tag 0.
    follows_span = (trellis[:-1, 1:] + transitions[1:, :1]).max(axis=1) > trellis[
        :-1, 0
    ] + transitions[0, 0]
    backtrack_indices = np.flatnonzero(
        follows_span.any(axis=0) | (trellis[-1].argmax(axis=0) > 0)
    )
    trellis = trellis[:, :, backtrack_indices]
    tags = np.zeros((len(scores), scores.shape[2]), np.uint8)
    tag = tags[-1, backtrack_indices] = trellis[-1].argmax(axis=0)
    for step in reversed(range(len(scores) - 1)):
        tag = tags[step, backtrack_indices] = (
            trellis[step] + transitions.take(tag, axis=1)
        ).argmax(axis=0)
    return tags


def train_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]],
    kinds: Sequence[str],
    hidden_size: int = 8,
    embedding_size: int = 7,
    steps: int = 500,
    batch_size: int = 32,
    learning_rate: float = 0.04,
    seed: int = 1,
) -> Tagger:
    """Train a tagger on short labelled passages with Adam. Training is deterministic for the same arguments."""
    rng = np.random.default_rng(seed)
    features = _character_features()
    n_tags = len(kinds) + 1

    def init_normal(std: float, *shape: int) -> np.ndarray:
        return rng.normal(0, std, shape).astype(np.float32)

    weights = {
        "embedding": init_normal(0.5, embedding_size, len(features)),
        "cells": init_normal(
            0.15, 2, 4 * hidden_size, hidden_size + embedding_size + 1
        ),
        "readout": init_normal(0.1, 2, n_tags, hidden_size),
        "bias": np.eye(n_tags, dtype=np.float32)[0],
        "transitions": 3 * np.eye(n_tags, dtype=np.float32) - 3,
    }
    weights["cells"][:, hidden_size : 2 * hidden_size, -1] = 0.75

    def build_tagger() -> Tagger:
        return Tagger(
            tuple(kinds), **weights | {"embedding": weights["embedding"] @ features}
        )

    first_moments = dict.fromkeys(weights, 0)
    second_moments = dict.fromkeys(weights, 0)
    for step, batch in zip(
        range(1, steps + 1), _training_batches(examples, kinds, batch_size, rng)
    ):
        gradients = build_tagger().gradients(*batch)
        gradients["embedding"] = gradients["embedding"] @ features.T
        norm = max(
            batch_size,
            np.sqrt(sum((gradient**2).sum() for gradient in gradients.values())),
        )
        step_size = (
            learning_rate
            * min(1, 2 * (1 - step / (steps + 1)))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradients.items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient / norm
            second_moments[name] = (
                0.99 * second_moments[name] + 0.01 * (gradient / norm) ** 2
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-5)
            )
    return build_tagger()


def _training_batches(
    examples: Sequence[tuple[str, Sequence[Span]]],
    kinds: Sequence[str],
    size: int,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield padded (symbols, tags) mini-batches of about `size` passages indefinitely, reshuffling every epoch."""
    flat_symbols, offsets = _encode_symbols(
        pa.array([text for text, _ in examples], pa.string())
    )
    lengths = np.diff(offsets)
    symbols, tags = np.zeros((2, len(examples), lengths.max(initial=1)), np.uint8)
    symbols[np.arange(symbols.shape[1]) < lengths[:, None]] = flat_symbols
    for row, (_, spans) in enumerate(examples):
        for start, end, kind in spans:
            tags[row, max(start, 0) : min(max(end, 0), lengths[row])] = (
                kinds.index(kind) + 1
            )
    while examples:
        for rows in np.array_split(
            rng.permutation(len(examples)), max(1, len(examples) // size)
        ):
            yield symbols[rows].T, tags[rows].T


def _crf_gradients(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute expected minus observed counts of each tag and transition using the forward-backward algorithm."""
    exp_scores = np.exp((scores - scores.max(axis=1, keepdims=True)).astype(float))
    exp_transitions = np.exp(transitions.astype(float))
    forward = exp_scores.copy()
    backward = exp_scores.copy()
    for step in range(1, len(exp_scores)):
        forward[step] *= exp_transitions.T @ (
            forward[step - 1] / forward[step - 1].sum(axis=0)
        )
        backward[-step - 1] *= exp_transitions @ (
            backward[-step] / backward[-step].sum(axis=0)
        )
    marginals = forward * backward / exp_scores
    marginals /= marginals.sum(axis=1, keepdims=True)
    scaled_backward = backward[1:] / (
        forward[:-1] * (exp_transitions @ backward[1:])
    ).sum(axis=1, keepdims=True)
    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(float)
    d_transitions = exp_transitions * (forward[:-1] @ scaled_backward.mT).sum(
        axis=0
    ) - (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    return (marginals - one_hot).astype(scores.dtype), d_transitions.astype(
        scores.dtype
    )


def _character_features() -> np.ndarray:
    """Encode each symbol as its character classes plus an identity feature, so training generalizes within a class."""
    class_masks = np.array(
        [
            [chr(symbol) in char_class for symbol in range(256)]
            for char_class in CHARACTER_CLASSES
        ]
        + [np.arange(256) >= 0x80]
    )
    class_masks[CHARACTER_CLASSES.index(string.ascii_lowercase), 0x80:] = True
    return np.vstack(
        [
            class_masks,
            np.diag(np.where(class_masks.any(axis=0), IDENTITY_FEATURE_WEIGHT, 1)),
        ]
    ).astype(np.float32)


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one symbol per code point, and the text offsets.

    A non-ASCII character is encoded as its leading UTF-8 byte, which approximates its script.
    """
    data, offsets = flatten_texts(texts)
    is_continuation = (data & 0xC0) == 0x80
    return data[~is_continuation], offsets - np.searchsorted(
        np.flatnonzero(is_continuation), offsets
    )


def _split_into_windows(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the zero-padded windows of all texts, with each window's text index, core start offset and core size."""
    symbols, offsets = _encode_symbols(texts)
    lengths = np.diff(offsets)
    counts = -(-lengths // CORE)
    padded_offsets = lengths_to_offsets(counts * CORE + MARGIN)
    padded = np.zeros(padded_offsets[-1] + CORE + 2 * MARGIN, np.uint8)
    for padded_start, start, end in zip(
        padded_offsets + MARGIN, offsets[:-1], offsets[1:]
    ):
        padded[padded_start : padded_start + end - start] = symbols[start:end]
    text_indices = np.repeat(np.arange(len(texts)), counts)
    core_starts = CORE * concat_ranges(np.zeros_like(counts), counts)
    windows = np.lib.stride_tricks.sliding_window_view(padded, CORE + 2 * MARGIN)[
        padded_offsets[text_indices] + core_starts
    ]
    return (
        windows,
        text_indices,
        core_starts,
        np.minimum(CORE, lengths[text_indices] - core_starts),
    )
