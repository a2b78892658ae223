r"""Vectorized pre-tokenization for byte-level BPE, operating on the bytes of a batch of texts.

Produces the same splits as this pattern without running it over the texts:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from tokenizers import Regex, normalizers

from reeltone.llm.arrays import concat_ranges

OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def character_classes() -> np.ndarray:
    """Return the class of every code point, derived from the tokenizers library to match its Unicode version."""
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    first_planes = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    for char_class, complement in (
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
        (SPACE, r"\S+"),
    ):
        classes[
            _code_points(
                normalizers.Replace(Regex(complement), "").normalize_str(first_planes)
            )
        ] = char_class
    return classes


def word_offsets(
    data: np.ndarray,
    offsets: np.ndarray,
    classes: np.ndarray,
    specials: Sequence[bytes],
) -> np.ndarray:
    """Return word boundary offsets for texts flattened by `flatten_texts`. Each special token is one word."""
    special_starts, special_ends = _find_special_tokens(data, offsets, specials)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[np.concatenate([offsets, special_starts, special_ends])] = True

    byte_classes = _byte_classes(data, classes)
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
    last_spaces = np.flatnonzero(
        (byte_classes[:-1] == SPACE)
        & (byte_classes[1:] != SPACE)
        & ~is_hard_boundary[1:-1]
    )
    is_boundary[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation_byte := (data[last_spaces] & 0xC0) == 0x80).any():
        last_spaces -= is_continuation_byte
    is_boundary[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        starts = apostrophes
        for distance, letter in enumerate(suffix, 1):
            starts = starts[~is_hard_boundary[starts + distance]]
            starts = starts[data[starts + distance] == letter]
        is_boundary[starts + 1] = False
        is_boundary[starts + 1 + len(suffix)] = True

    is_boundary[
        concat_ranges(special_starts + 1, special_ends - special_starts - 1)
    ] = False
    return np.flatnonzero(is_boundary)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _byte_classes(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Map each byte to the class of the character it belongs to."""
    byte_classes = np.frombuffer(
        bytearray(data).translate(classes[:256].tobytes()), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    encoded = data[non_ascii]
    byte_classes[non_ascii] = classes[_code_points(encoded.tobytes().decode())][
        np.cumsum(encoded >= 0xC0) - 1
    ]
    return byte_classes


def _find_special_tokens(
    data: np.ndarray, offsets: np.ndarray, specials: Sequence[bytes]
) -> np.ndarray:
    """Return the start and end offsets of special tokens as an array of shape (2, n)."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(specials, key=len, reverse=True)))
    )
    text_ranges = pairwise(offsets) if specials and pattern.search(data) else ()
    spans = [
        match.span()
        for start, end in text_ranges
        for match in pattern.finditer(data, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2).T
