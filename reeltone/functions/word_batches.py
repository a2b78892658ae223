"""Stemming of text columns with an Arrow UDF, since Spark has no built-in stemmer.

A batch contains far fewer distinct words than total words. Since the texts must be serialized to Python anyway, the
per-word filters that immediately precede stemming are applied here too, once per distinct word. That takes less than
half the time of running their regexes over every character in the JVM.
"""

from collections.abc import Callable, Collection, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reeltone.functions.stemming import stem
from reeltone.functions.text import REPLACEMENTS

ArrayTransform = Callable[[pa.Array], pa.Array]


def _transform_distinct_tokens(texts: pa.Array, transform: ArrayTransform) -> pa.Array:
    """Split texts on spaces, transform each distinct token once, and rejoin the nonempty results."""
    tokens = pc.split_pattern(texts, " ")
    encoded = tokens.values.dictionary_encode()
    transformed = transform(encoded.dictionary)
    nonempty_idx = pc.indices_nonzero(
        pc.not_equal(transformed, "").take(encoded.indices)
    )
    offsets = np.searchsorted(
        nonempty_idx.to_numpy().view(np.int64), tokens.offsets.to_numpy()
    ).astype(np.int32)
    lists = pa.ListArray.from_arrays(
        offsets,
        transformed.take(encoded.indices.take(nonempty_idx)),
        mask=texts.is_null(),
    )
    return pc.binary_join(lists, pa.scalar(" ", texts.type))


def _apply_step(
    texts: pa.Array, step: str, stop_words: Collection[str], min_length: int
) -> pa.Array:
    if step in REPLACEMENTS:
        return pc.replace_substring_regex(texts, *REPLACEMENTS[step])
    transforms: dict[str, ArrayTransform] = {
        "stop_words": lambda words: pc.if_else(
            pc.is_in(words, pa.array(stop_words, words.type)), "", words
        ),
        "short_words": lambda words: pc.if_else(
            pc.less(pc.utf8_length(words), min_length), "", words
        ),
        "stems": lambda words: pa.array(
            map(stem, words.to_numpy(zero_copy_only=False)), words.type
        ),
    }
    return _transform_distinct_tokens(
        pc.replace_substring_regex(texts, *REPLACEMENTS["white_space"]),
        transforms[step],
    )


def stem_words(
    text: Column,
    after: Sequence[str] = (),
    stop_words: Collection[str] = (),
    min_length: int = 0,
) -> Column:
    """Apply the per-word steps named in `after`, then stem the words and join with single spaces. Propagates nulls."""
    apply_step = partial(
        _apply_step, stop_words=list(stop_words), min_length=min_length
    )

    def stem_batch(texts: pa.Array) -> pa.Array:
        return _transform_distinct_tokens(
            texts, lambda tokens: reduce(apply_step, [*after, "stems"], tokens)
        )

    return F.arrow_udf(stem_batch, StringType())(text)
