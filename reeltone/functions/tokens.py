"""Tokenizers. Each returns a non-null array; null text yields an empty array."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltone.functions.text import lowercase, not_stop_word

# Artifacts of HTML line breaks and the '&amp;' entity in reviews.
MARKUP_TOKENS = ("<br />", "amp")

ASCII_WHITE_SPACE = " \t\n\v\f\r"


def _empty_token_array() -> Column:
    return F.array().cast("array<string>")


def split_nonempty(text: Column, separator: str) -> Column:
    """Split `text` on the regex `separator` and drop empty tokens."""
    return F.coalesce(
        F.array_remove(F.split(text, separator), ""), _empty_token_array()
    )


def raw_tokens(text: Column, separator: str = r"\s+") -> Column:
    """Lowercase and split into nonempty tokens, on ASCII whitespace by default. Markup and punctuation are kept."""
    return split_nonempty(lowercase(text), separator)


def positional_tokens(text: Column) -> Column:
    """Lowercase and split on each whitespace character, matching MLlib's `Tokenizer`.

    Leading and interior empty tokens are kept; trailing ones are dropped. An empty string yields one empty token.
    """
    trimmed = F.nullif(F.rtrim(text, F.lit(ASCII_WHITE_SPACE)), F.lit(""))
    return F.coalesce(
        F.split(lowercase(F.when(text == "", text).otherwise(trimmed)), r"\s"),
        _empty_token_array(),
    )


def remove_tokens(tokens: Column, excluded_tokens: Iterable[str]) -> Column:
    """Remove the lowercase forms of `excluded_tokens`, preserving order and duplicates among the remaining tokens."""
    # Tokens never contain spaces, so entries with a space cannot match.
    entries = sorted({entry.lower() for entry in excluded_tokens if " " not in entry})
    return (
        F.array_remove(tokens, *entries)
        if len(entries) == 1
        else F.filter(tokens, not_stop_word(entries))
    )
