"""Byte-level BPE implemented as a deterministic finite automaton (DFA) over tokens.

The DFA accepts exactly the token sequences that BPE produces, so each word has a unique accepting path. Encoding finds
that path with table lookups, and decoding concatenates the arc labels. The construction follows Berglund, Martens and
van der Merwe, "Constructing a BPE Tokenization DFA" (2024).
"""

import json
import pickle
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from reeltone.llm.arrays import (
    binary_array,
    flatten_texts,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from reeltone.llm.word_splitting import character_classes, word_offsets

# Token-indexed tables end with a sentinel entry for this ID: an empty label that leads to the start state.
NO_TOKEN = -1
DEAD_END, ROOT = 0, 1


@dataclass(frozen=True)
class Automaton:
    """Lookup tables for a compiled tokenizer. Their size depends only on the vocabulary.

    Every arc for a token leads to state `target[token]`. A state has that arc unless bit `column[token]` is set in its
    row of `removed`. `trie` matches token labels at a given position in a word, one nibble per step.
    """

    labels: pa.LargeBinaryArray
    lengths: np.ndarray
    target: np.ndarray
    column: np.ndarray
    removed: np.ndarray
    trie: np.ndarray
    token_at_node: np.ndarray
    next_shorter: np.ndarray
    classes: np.ndarray
    specials: tuple[bytes, ...]

    def packed(self) -> bytes:
        """Serialize and compress the tables for distribution to executors."""
        buffer = pa.BufferOutputStream()
        with pa.CompressedOutputStream(buffer, "zstd") as stream:
            pickle.dump(vars(self), stream, protocol=5)
        return buffer.getvalue().to_pybytes()

    @classmethod
    def unpacked(cls, payload: bytes) -> "Automaton":
        return cls(
            **pickle.load(pa.CompressedInputStream(pa.BufferReader(payload), "zstd"))
        )

    def has_arc(self, prev_token: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Return whether BPE allows each `token` to follow `prev_token` within a word."""
        column = self.column[token]
        return (
            self.removed[self.target[prev_token], column >> 3] >> (column & 7)
        ) & 1 == 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs and per-text offsets. Each distinct word is encoded only once."""
        data, offsets = flatten_texts(texts)
        word_boundaries = word_offsets(data, offsets, self.classes, self.specials)
        words = binary_array(data, word_boundaries).dictionary_encode()
        paths = self._accepted_paths(*flatten_texts(words.dictionary)).take(
            words.indices
        )
        return (
            paths.values.to_numpy(),
            paths.offsets.to_numpy()[np.searchsorted(word_boundaries, offsets)],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        """Decode token ID sequences to text, skipping unknown IDs and replacing invalid UTF-8 with U+FFFD."""
        label_indices = np.where(
            (ids >= 0) & (ids < len(self.labels)), ids, len(self.labels) - 1
        )
        data, label_offsets = flatten_texts(self.labels.take(label_indices))
        text_bytes = binary_array(data, label_offsets[offsets])
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in text_bytes.to_pylist()],
                pa.string(),
            )

    def _accepted_paths(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Find each word's accepting path using a vectorized longest-match search with backtracking.

        At most one accepted path reaches any position in a word, so no position is entered twice and time is linear.
        """
        longest_match = self._longest_labels(data, offsets)
        word_idx = np.arange(len(offsets) - 1)
        stack_bases = offsets[:-1] + word_idx
        stacks = np.full(len(data) + len(word_idx), NO_TOKEN, np.int32)
        final_tops = stack_bases.copy()
        top = stack_bases
        pos = offsets[:-1]
        end = offsets[1:]
        token = longest_match[pos]
        while len(word_idx):
            prev_token = stacks[top]
            backtrack = token == NO_TOKEN
            advance = self.has_arc(prev_token, token) & ~backtrack
            token = np.where(backtrack, prev_token, token)
            step = advance.astype(np.int8) - backtrack
            pos = pos + step * self.lengths[token]
            top = top + step
            stacks[top[advance]] = token[advance]
            token = np.where(advance, longest_match[pos], self.next_shorter[token])
            active = np.flatnonzero(pos < end)
            if len(active) < len(word_idx):
                final_tops[word_idx] = top
                word_idx = word_idx[active]
                top = top[active]
                pos = pos[active]
                end = end[active]
                token = token[active]
        token_counts = final_tops - stack_bases
        return list_array(
            stacks[concat_ranges(stack_bases + 1, token_counts)],
            lengths_to_offsets(token_counts),
        )

    def _longest_labels(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each position that does not cross a word boundary."""
        longest_match = np.full(len(data) + 1, NO_TOKEN, np.int32)
        is_inside_word = np.ones(len(data) + 1, bool)
        is_inside_word[offsets] = False
        start = pos = np.arange(len(data))
        node = np.full(len(data), ROOT)
        while len(start):
            byte = data[pos]
            node = self.trie.take(
                16 * self.trie.take(16 * node + (byte >> 4)) + (byte & 15)
            )
            token = self.token_at_node.take(node)
            matched = np.flatnonzero(token != NO_TOKEN)
            longest_match[start[matched]] = token[matched]
            active = np.flatnonzero((node != DEAD_END) & is_inside_word[1:][pos])
            start = start[active]
            pos = pos[active] + 1
            node = node[active]
        return longest_match


class _AutomatonBuilder:
    """Builds the DFA incrementally, starting from a single state with a self-loop for every byte.

    Tokens share states and columns until a merge distinguishes them, which keeps the table small.
    """

    def __init__(self, n_tokens: int, alphabet: Iterable[int]):
        self.tokens = set(alphabet)
        self.target = [0] * (n_tokens + 1)
        self.column = [0] * (n_tokens + 1)
        self.has_own_state: set[int] = set()
        self.has_own_column: set[int] = set()
        self.n_states = self.n_columns = 1
        self.removed = np.zeros((1, 1), np.uint8)

    def apply_merge(self, left: int, right: int, merged: int) -> None:
        """Apply one merge rule, replacing every `left`, `right` path with a single `merged` arc."""
        byte, bit = divmod(self.column[right], 8)
        if (
            not self.tokens.issuperset((left, right))
            or (self.removed[self.target[left], byte] >> bit) & 1
        ):
            return
        self.tokens.add(merged)
        self.column[merged], self.target[merged] = self.column[left], self.target[right]
        self.has_own_column.discard(left)
        self.has_own_state.discard(right)
        self._remove_arc(left, right)
        if left == right:
            # Repeated tokens merge left to right, so an unpaired token can only appear at the end of the run.
            self._remove_arc(left, merged)

    def _remove_arc(self, prev_token: int, token: int) -> None:
        if prev_token not in self.has_own_state:
            self.target[prev_token] = self._copy_state(self.target[prev_token])
            self.has_own_state.add(prev_token)
        if token not in self.has_own_column:
            self.column[token] = self._copy_column(self.column[token])
            self.has_own_column.add(token)
        byte, bit = divmod(self.column[token], 8)
        self.removed[self.target[prev_token], byte] |= 1 << bit

    def _copy_state(self, state: int) -> int:
        if self.n_states == len(self.removed):
            self.removed = np.pad(self.removed, ((0, self.n_states), (0, 0)))
        self.removed[self.n_states] = self.removed[state]
        self.n_states += 1
        return self.n_states - 1

    def _copy_column(self, column: int) -> int:
        byte, bit = divmod(self.n_columns, 8)
        if byte == self.removed.shape[1]:
            self.removed = np.pad(self.removed, ((0, 0), (0, byte + 1)))
        if column:
            rows = self.removed[: self.n_states]
            rows[np.flatnonzero(rows[:, column >> 3] & (1 << (column & 7))), byte] |= (
                1 << bit
            )
        self.n_columns += 1
        return self.n_columns - 1


def compile_merges(
    vocabulary: Mapping[bytes, int],
    merges: Sequence[tuple[bytes, bytes]],
    specials: Mapping[bytes, int],
) -> Automaton:
    """Compile merge rules into a DFA in rank order. Each merge must combine two existing tokens into a new one."""
    known_labels = {label for label in vocabulary if len(label) == 1}
    if len(known_labels) < 256:
        raise ValueError("The vocabulary must hold every single byte.")
    id_to_label = {
        token: label for label, token in [*vocabulary.items(), *specials.items()]
    }
    labels = [id_to_label.get(token, b"") for token in range(max(id_to_label) + 2)]
    builder = _AutomatonBuilder(len(labels) - 1, map(vocabulary.get, known_labels))
    for left, right in merges:
        if (
            left not in known_labels
            or right not in known_labels
            or left + right in known_labels
        ):
            raise ValueError(
                f"The merge of {left!r} and {right!r} does not make a new token out of earlier ones."
            )
        known_labels.add(left + right)
        builder.apply_merge(
            vocabulary[left], vocabulary[right], vocabulary[left + right]
        )
    trie, token_at_node, next_shorter = _build_label_trie(
        labels, builder.tokens | set(specials.values())
    )
    return Automaton(
        labels=pa.array(labels, pa.large_binary()),
        lengths=np.array([len(label) for label in labels]),
        target=np.array(builder.target),
        column=np.array(builder.column),
        removed=builder.removed[
            : builder.n_states, : (builder.n_columns + 7) // 8
        ].copy(),
        trie=trie,
        token_at_node=token_at_node,
        next_shorter=next_shorter,
        classes=character_classes(),
        specials=tuple(specials),
    )


def compile_tokenizer(path: str, special_tokens: bool = True) -> Automaton:
    """Compile a local byte-level BPE file in the Hugging Face tokenizers format.

    If `special_tokens` is False, strings such as <|endoftext|> are encoded as ordinary text.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_supported = (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        == ("BPE", "ByteLevel", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_supported:
        raise ValueError(f"{path} is not plain byte-level BPE.")

    # The file stores printable Latin-1 bytes as is and maps the rest to code points starting at U+0100.
    codepoint_to_byte = dict(enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], 0x100))

    def to_bytes(token_str: str) -> bytes:
        return token_str.translate(codepoint_to_byte).encode("latin-1")

    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return compile_merges(
        {to_bytes(token_str): token for token_str, token in model["vocab"].items()},
        [(to_bytes(left), to_bytes(right)) for left, right in merge_pairs],
        {
            token["content"].encode(): token["id"]
            for token in added_tokens
            if special_tokens
        },
    )


def _build_label_trie(
    labels: Sequence[bytes], tokens: Iterable[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a trie of token labels, the token ending at each node, and each token's longest proper prefix token."""
    children: dict[int, int] = {}
    token_at_node = [NO_TOKEN, NO_TOKEN]
    next_shorter = [NO_TOKEN] * len(labels)
    for token in sorted(tokens, key=labels.__getitem__):
        node = ROOT
        for nibble in labels[token].hex():
            if token_at_node[node] != NO_TOKEN:
                next_shorter[token] = token_at_node[node]
            node = children.setdefault(16 * node + int(nibble, 16), len(token_at_node))
            if node == len(token_at_node):
                token_at_node.append(NO_TOKEN)
        token_at_node[node] = token
    trie = np.full(16 * len(token_at_node), DEAD_END, np.int32)
    trie[list(children)] = list(children.values())
    return trie, np.array(token_at_node, np.int32), np.array(next_shorter)
