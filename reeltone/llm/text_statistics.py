"""Document-level text statistics for quality filters, as native column expressions. Null text is treated as empty."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
NGRAM_SIZE = 5


def text_statistics(text: Column) -> Column:
    """Return a struct with the following counts:

    n_words           runs of characters other than ASCII whitespace
    word_chars        code points in words
    n_symbols         characters in `SYMBOLS`
    n_dup_lines       non-blank lines that duplicate an earlier line
    n_repeat_words    words covered by duplicate 5-grams, including the first occurrence
    n_lines           non-blank lines
    n_capital_words   words that start with two uppercase letters
    n_bare_words      words made up of only punctuation or symbols
    n_echo_words      words that repeat the previous word
    """

    def build_counts(words: Column, joined_words: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(joined_words) - F.size(words),
            "n_symbols": F.regexp_count(joined_words, F.lit(f"[{SYMBOLS}]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _let(_count_duplicate_ngram_words, _hash_ngrams(words)),
            "n_lines": F.size(lines),
            "n_capital_words": F.regexp_count(joined_words, F.lit(r" \p{Lu}\p{Lu}")),
            "n_bare_words": F.regexp_count(
                joined_words, F.lit(r" [\p{P}\p{S}]++(?![^ ])")
            ),
            "n_echo_words": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    non_null_text = F.coalesce(text, F.lit(""))
    lines = F.filter(
        F.split(non_null_text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    word_matches = F.regexp_extract_all(non_null_text, F.lit(WORD_PATTERN), 0)
    return _let(
        lambda words: _let(
            build_counts, words, F.concat_ws(" ", F.lit(""), words), lines
        ),
        word_matches,
    )


def _let(body: Callable[..., Column], *values: Column) -> Column:
    """Apply `body` to `values`, evaluating each once. The optimizer would otherwise repeat them in array lambdas."""
    bindings = F.struct(*(value.alias(f"v{n}") for n, value in enumerate(values)))
    return F.transform(
        F.array(bindings), lambda row: body(*(row[f"v{n}"] for n in range(len(values))))
    )[0]


def _hash_ngrams(words: Column) -> Column:
    """Return a 64-bit hash of each word 5-gram, built up from 2-gram and 4-gram hashes."""

    def extend(ngrams: Column, by: int) -> Column:
        return _let(
            lambda arr: F.zip_with(
                arr, F.slice(arr, by + 1, F.size(arr)), lambda a, b: F.xxhash64(a, b)
            ),
            ngrams,
        )

    ngram_hashes = extend(extend(extend(words, 1), 2), 1)
    return F.slice(
        ngram_hashes, 1, F.greatest(F.size(words) - NGRAM_SIZE + 1, F.lit(0))
    )


def _count_duplicate_ngram_words(windows: Column) -> Column:
    """Sort the n-gram hashes to find duplicates, then count the words they cover, counting overlaps only once."""

    def find_duplicate_positions(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                F.get(sorted_ngrams, i - 1).window, F.get(sorted_ngrams, i + 1).window
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).place)

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda pos, i: F.least(pos - F.get(positions, i - 1), F.lit(NGRAM_SIZE)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    indexed = F.transform(
        windows, lambda ngram, pos: F.struct(ngram.alias("window"), pos.alias("place"))
    )
    all_unique = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_unique, 0).otherwise(
        _let(count_covered_words, _let(find_duplicate_positions, F.sort_array(indexed)))
    )
