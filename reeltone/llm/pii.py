"""Detect and redact PII with strict patterns and a trained character-level tagger.

The tagger is fitted on a bounded sample and shipped in the task closure, as it has only a few thousand weights. It
scans every character of every text. Detection and redaction need no shuffle.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.llm.arrays import text_batch_slices
from reeltone.llm.pii_examples import PASSAGE_CHARS, generate_synthetic_examples
from reeltone.llm.pii_patterns import (
    PII_KINDS,
    Span,
    is_plausible_pii,
    find_pattern_spans,
)
from reeltone.llm.tagger import Tagger, train_tagger

SAMPLE_PASSAGES = 6_000
SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)
PiiSpan = tuple[str, int, int, bool]


def fit_tagger(
    labelled_df: DataFrame,
    kinds: Sequence[str] = PII_KINDS,
    sample_size: int = SAMPLE_PASSAGES,
    text_col: str = "text",
    spans_col: str = "spans",
    **training: float,
) -> Tagger:
    """Train a tagger on texts labelled with (kind, start, end) spans. `training` is forwarded to `train_tagger`.

    Samples at most `sample_size` short passages by hash, from one candidate centred on each span plus one per text.
    Null texts, incomplete spans and spans of other kinds are ignored.
    """
    valid_spans = F.filter(
        spans_col,
        lambda span: span["kind"].isin(*kinds) & (span["start"] < span["end"]),
    )
    df = labelled_df.select(
        F.make_valid_utf8(text_col).alias("text"),
        F.coalesce(valid_spans, F.array()).alias("spans"),
    )
    centred_starts = F.transform(
        "spans",
        lambda span: ((span["start"] + span["end"] - PASSAGE_CHARS) / 2).cast("int"),
    )
    df = df.withColumn(
        "first",
        F.explode(F.array_append(centred_starts, _sample_passage_start(F.col("text")))),
    )
    offset = F.greatest("first", F.lit(0))
    overlapping_spans = F.filter(
        "spans",
        lambda span: (span["end"] > offset) & (span["start"] < offset + PASSAGE_CHARS),
    )
    relative_spans = F.transform(
        overlapping_spans,
        lambda span: F.struct(
            span["start"] - offset, span["end"] - offset, span["kind"]
        ),
    )
    passages_df = df.select(
        F.substring("text", offset + 1, PASSAGE_CHARS).alias("passage"),
        relative_spans.alias("spans"),
    )
    return train_tagger(_sample_passages(passages_df, sample_size), kinds, **training)


def bootstrap_tagger(
    documents_df: DataFrame, sample_size: int = SAMPLE_PASSAGES, text_col: str = "text"
) -> Tagger:
    """Train a tagger on an unlabelled corpus by injecting synthetic PII into at most `sample_size` passages."""
    valid_text = F.make_valid_utf8(text_col)
    passages_df = documents_df.select(
        F.substring(
            valid_text, _sample_passage_start(valid_text) + 1, PASSAGE_CHARS
        ).alias("passage")
    )
    sample = [row.passage for row in _sample_passages(passages_df, sample_size)]
    return train_tagger(
        generate_synthetic_examples(sample, 2 * SAMPLE_PASSAGES), PII_KINDS
    )


def detect_pii(text: Column, tagger: Tagger) -> Column:
    """Return the PII spans in each full text: kind, start and end in code points, and whether a pattern matched.

    All pattern matches are included. Tagger predictions are added if they overlap no pattern match and pass
    `is_plausible_pii`. Spans are sorted by start, then by kind in `PII_KINDS` order. Null and empty texts have no
    spans, and identical texts have identical spans. No other column is read.
    """

    @F.arrow_udf(
        "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
    )
    def find_pii_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            (spans for _, spans in _scan_texts(texts, tagger)), pa.list_(SPAN_TYPE)
        )

    return find_pii_spans(F.make_valid_utf8(text))


def redact_pii(text: Column, tagger: Tagger) -> Column:
    """Replace each span that `detect_pii` finds with a placeholder for its kind, such as [EMAIL]. Nulls are preserved.

    Overlapping spans are merged into one placeholder, using the first span's kind.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        redacted = (
            _replace_spans(original, spans) if spans else None
            for original, spans in _scan_texts(texts, tagger)
        )
        return pa.array(redacted, pa.string())

    return F.coalesce(redact(F.make_valid_utf8(text)), text)


def _scan_texts(
    texts: pa.Array, tagger: Tagger
) -> Iterator[tuple[str | None, list[PiiSpan]]]:
    for batch_slice in text_batch_slices(texts):
        for text, predicted_spans in zip(
            texts[batch_slice].to_pylist(), tagger.find_spans(texts[batch_slice])
        ):
            plausible_spans = [
                (start, end, kind)
                for start, end, kind in predicted_spans
                if is_plausible_pii(kind, text[start:end])
            ]
            yield text, _merge_spans(find_pattern_spans(text or ""), plausible_spans)


def _merge_spans(
    pattern_spans: list[Span], predicted_spans: list[Span]
) -> list[PiiSpan]:
    pattern_spans = sorted(pattern_spans, key=lambda span: span[0])
    starts = [span[0] for span in pattern_spans]
    max_ends = list(accumulate((span[1] for span in pattern_spans), max, initial=0))
    spans = [(kind, start, end, True) for start, end, kind in pattern_spans]
    spans += [
        (kind, start, end, False)
        for start, end, kind in predicted_spans
        if max_ends[bisect_left(starts, end)] <= start
    ]
    return sorted(spans, key=lambda span: span[1])


def _replace_spans(text: str, spans: list[PiiSpan]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _sample_passage_start(text: Column) -> Column:
    return F.pmod(
        F.hash(text), F.greatest(F.length(text) - PASSAGE_CHARS + 1, F.lit(1))
    )


def _sample_passages(passages_df: DataFrame, count: int) -> list:
    """Deterministically sample up to `count` distinct passages, shuffling only a small multiple of that many."""
    hash_bucket = F.pmod(
        F.xxhash64(*passages_df.columns), F.lit(max(passages_df.count(), 1))
    )
    sampled_df = passages_df.filter(
        (hash_bucket < 4 * count) & (F.col("passage") != "")
    ).distinct()
    return sampled_df.orderBy(hash_bucket, *passages_df.columns).take(count)
