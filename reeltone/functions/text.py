"""Text cleaning expressions. All run in the JVM and propagate nulls."""

import re
import string
from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x09-\x0D\x1C-\x1F\x85\p{Z}]"

# The regex and replacement for each character filter. These patterns behave the same in Java and Arrow.
REPLACEMENTS = {
    "punctuation": (f"[{re.escape(string.punctuation)}]+", " "),
    "white_space": (f"{WHITE_SPACE}+", " "),
    "digits": ("[0-9]+", ""),
}

# Matches a tag, or captures an unclosed '<' and the remaining text. Consuming the remainder keeps matching linear;
# otherwise every subsequent '<' would rescan to the end of the text.
_TAG_OR_UNCLOSED_TAG_PATTERN = r"<(?:[^>]++>|(?=[^>]*+\z)(?<=(<))([^>]*+))"
_WHITE_SPACE_EXCEPT_SPACE = f"[[^ -~]&&{WHITE_SPACE}]"

WordPredicate = Callable[[Column], Column]


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null if any sequence is invalid."""
    return F.try_validate_utf8(content.cast("string"))


def lowercase(text: Column) -> Column:
    """Lowercase using Unicode's default rules. The collation makes the result independent of the JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def strip_tags(text: Column) -> Column:
    """Remove HTML tags without inserting a separator. Entities and the text between tags are preserved."""
    return F.regexp_replace(text, _TAG_OR_UNCLOSED_TAG_PATTERN, "$1$2")


def count_tags(text: Column) -> Column:
    """Count the tags that `strip_tags` removes."""
    unclosed_markers = F.regexp_extract_all(
        text, F.lit(_TAG_OR_UNCLOSED_TAG_PATTERN), 1
    )
    return F.array_size(F.array_remove(unclosed_markers, "<")).cast("long")


def strip_punctuation(text: Column) -> Column:
    """Replace each run of ASCII punctuation with a single space."""
    return F.regexp_replace(text, *REPLACEMENTS["punctuation"])


def collapse_white_space(text: Column) -> Column:
    """Replace each run of Unicode whitespace with a single space, without trimming."""
    return F.regexp_replace(text, *REPLACEMENTS["white_space"])


def strip_digits(text: Column) -> Column:
    """Remove the digits 0-9, including those inside words."""
    return F.regexp_replace(text, *REPLACEMENTS["digits"])


def split_words(text: Column, predicate: WordPredicate | None = None) -> Column:
    """Split on Unicode whitespace into nonempty words, optionally filtered by `predicate`."""
    tokens = F.split(F.regexp_replace(text, _WHITE_SPACE_EXCEPT_SPACE, " "), " ")
    if predicate is None:
        return F.array_remove(tokens, "")
    return F.filter(tokens, lambda word: predicate(word) & (word != ""))


def not_stop_word(stop_words: Collection[str]) -> WordPredicate:
    """Return a predicate that rejects exact matches of `stop_words`."""
    return lambda word: ~word.isin(*stop_words) if stop_words else F.lit(True)


def has_min_length(min_length: int) -> WordPredicate:
    """Return a predicate that rejects words shorter than `min_length` code points."""
    return lambda word: F.length(word) >= min_length


def filter_words(text: Column, predicate: WordPredicate) -> Column:
    """Keep the words that satisfy `predicate`, joined by single spaces. Order and duplicates are preserved."""
    return F.array_join(split_words(text, predicate), " ")


def truncate_text(text: Column, max_length: int) -> Column:
    """Truncate text longer than `max_length` code points to that length, including a trailing '...'."""
    return F.when(
        F.length(text) > max_length,
        F.concat(F.substring(text, 1, max_length - 3), F.lit("...")),
    ).otherwise(text)
