"""Encode and decode columns with a tokenization automaton. Neither operation requires a shuffle."""

import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reeltone.llm.arrays import (
    flatten_lists,
    list_array,
    batch_slices,
    text_batch_slices,
)
from reeltone.llm.automaton import Automaton, compile_tokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
DECODE_BATCH_TOKENS = 1 << 20


class Tokenizer:
    """A serialized automaton, broadcast once to each executor. Its size depends on the vocabulary, not the data."""

    def __init__(self, spark: SparkSession, packed: bytes):
        self._packed = spark.sparkContext.broadcast(packed)

    def unpack(self) -> Automaton:
        """Deserialize the broadcast automaton. Intended for use inside tasks."""
        return Automaton.unpacked(self._packed.value)

    def encode(self, text: Column) -> Column:
        """Encode text as token ids without added tokens, truncation or padding. Null or empty text yields no ids.

        Invalid UTF-8 bytes are treated as U+FFFD. Rows are encoded independently, so duplicates get identical results.
        """

        @F.arrow_udf("array<int>")
        def encode_texts(texts: pa.Array) -> pa.Array:
            return _encode_batch(self.unpack(), texts)

        return encode_texts(F.make_valid_utf8(text))

    def decode(self, token_ids: Column) -> Column:
        """Decode token ids to text, including special tokens. Null and empty lists yield an empty string.

        Null and unknown ids are skipped, and incomplete UTF-8 sequences become U+FFFD.
        """

        @F.arrow_udf("string")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return _decode_batch(self.unpack(), id_lists)

        return decode_ids(token_ids)

    def round_trip(self, text: Column) -> Column:
        """Return a struct of encoded `ids` and decoded `text`. Nesting `encode` and `decode` would encode twice."""

        @F.arrow_udf("struct<ids: array<int>, text: string>")
        def encode_and_decode(texts: pa.Array) -> pa.Array:
            automaton = self.unpack()
            id_lists = _encode_batch(automaton, texts)
            return pa.StructArray.from_arrays(
                [id_lists, _decode_batch(automaton, id_lists)], ["ids", "text"]
            )

        return encode_and_decode(F.make_valid_utf8(text))


def load_tokenizer(
    spark: SparkSession, path: str | None = None, special_tokens: bool = True
) -> Tokenizer:
    """Load the tokenizer at `path`, caching its compilation. Defaults to $TOKENIZER_DIR/byte_bpe_50k.json."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return Tokenizer(spark, _packed_automaton(path, special_tokens))


@cache
def _packed_automaton(path: str, special_tokens: bool) -> bytes:
    return compile_tokenizer(path, special_tokens).packed()


def _encode_batch(automaton: Automaton, texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            list_array(*automaton.encode(texts[chunk]))
            for chunk in text_batch_slices(texts)
        ]
    )


def _decode_batch(automaton: Automaton, id_lists: pa.Array) -> pa.Array:
    chunks = batch_slices(np.diff(id_lists.offsets), DECODE_BATCH_TOKENS)
    return pa.concat_arrays(
        [
            automaton.decode(*flatten_lists(id_lists[chunk], missing=-1))
            for chunk in chunks
        ]
    )
