"""An ordered list of text filters, composed into one column expression."""

import operator
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import takewhile

from pyspark.sql import Column

from reeltone.functions import text as filters
from reeltone.functions.tokens import (
    MARKUP_TOKENS,
    split_nonempty,
    positional_tokens,
    remove_tokens,
)
from reeltone.functions.word_batches import stem_words

Step = str | Callable[[Column], Column]

CHARACTER_STEPS = {
    "lowercase": filters.lowercase,
    "tags": filters.strip_tags,
    "punctuation": filters.strip_punctuation,
    "white_space": filters.collapse_white_space,
    "digits": filters.strip_digits,
}
WORD_FILTERS = ("stop_words", "short_words")
WORD_STEPS = (*WORD_FILTERS, "stems")
STANDARD_STEPS = (*CHARACTER_STEPS, *WORD_STEPS)

# For each word-level step, the steps that can share its tokenization pass if they immediately precede it.
_FUSABLE_STEPS = dict.fromkeys(WORD_FILTERS, WORD_FILTERS) | {
    "stems": (*filters.REPLACEMENTS, *WORD_FILTERS)
}


@dataclass(frozen=True)
class Cleaner:
    """Applies `steps` to a text column in order.

    A step is one of the names in `STANDARD_STEPS` or any function from a text column to a text column. With no steps,
    cleaning is disabled and the text passes through unchanged.
    """

    stop_words: Collection[str] = ()
    steps: Sequence[Step] = STANDARD_STEPS
    min_length: int = 3
    dropped_tokens: Collection[str] = MARKUP_TOKENS

    def __post_init__(self):
        unknown_steps = [
            step
            for step in self.steps
            if not callable(step) and step not in STANDARD_STEPS
        ]
        if unknown_steps:
            raise ValueError(
                f"Unknown cleaning steps {unknown_steps}; choose from {list(STANDARD_STEPS)}."
            )

    def with_steps(self, steps: Sequence[Step]) -> "Cleaner":
        return replace(self, steps=tuple(steps))

    def clean(self, text: Column) -> Column:
        """Return the cleaned text, decoding binary input as UTF-8. Without stemming, everything runs in the JVM."""
        if not self.steps:
            return text.cast("string")
        *earlier, last = self.steps
        fused_steps = list(
            takewhile(
                lambda step: step in _FUSABLE_STEPS.get(last, ()), reversed(earlier)
            )
        )[::-1]
        text = self.with_steps(earlier[: len(earlier) - len(fused_steps)]).clean(text)
        if last == "stems":
            return stem_words(text, fused_steps, self.stop_words, self.min_length)
        if last in WORD_FILTERS:
            predicates = [self._word_test(step) for step in (*fused_steps, last)]
            return filters.filter_words(
                text,
                lambda word: reduce(operator.and_, (pred(word) for pred in predicates)),
            )
        return CHARACTER_STEPS.get(last, last)(text)

    def terms(self, text: Column) -> Column:
        """Return feature terms: the cleaned words (raw tokens if cleaning is disabled), excluding `dropped_tokens`."""
        if not self.steps:
            tokens = positional_tokens(text)
        elif self.steps[-1] in WORD_STEPS:
            tokens = split_nonempty(self.clean(text), " ")
        else:
            tokens = split_nonempty(self.clean(text), filters.WHITE_SPACE)
        return remove_tokens(tokens, self.dropped_tokens)

    def _word_test(self, step: str) -> filters.WordPredicate:
        return (
            filters.not_stop_word(self.stop_words)
            if step == "stop_words"
            else filters.has_min_length(self.min_length)
        )


NO_CLEANING = Cleaner(steps=())
