"""Word statistics that show the effect of cleaning on a corpus."""

from collections.abc import Iterator, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltone.functions.cleaning import STANDARD_STEPS, Cleaner, Step
from reeltone.functions.text import WHITE_SPACE, split_words
from reeltone.functions.word_batches import stem_words
from reeltone.runtime import checkpoint

# These steps never cross whitespace boundaries, so they can run on distinct words instead of full documents.
WORD_LEVEL_STEPS = frozenset(STANDARD_STEPS) - {"tags"}


def _sum_occurrences(occurrences: DataFrame, *keys: str) -> DataFrame:
    return occurrences.groupBy(*keys).agg(F.sum("n_occurrences").alias("n_occurrences"))


def _count_raw_tokens(df: DataFrame, text: Column) -> DataFrame:
    """Return (piece, n_occurrences) per space-delimited token. This is the cheapest split that keeps words intact."""
    tokens = df.select(F.explode(F.split(text, " ")).alias("piece"))
    return tokens.groupBy("piece").agg(F.count("*").alias("n_occurrences"))


def _explode_cleaned_words(token_counts: DataFrame, cleaner: Cleaner) -> DataFrame:
    return token_counts.select(
        F.explode(split_words(cleaner.clean(F.col("piece")))).alias("word"),
        "n_occurrences",
    )


def _count_document_level_steps(steps: Sequence[Step]) -> int:
    """Return the number of leading steps that must run on full documents; the rest can run on distinct words."""
    return max(
        (
            position
            for position, step in enumerate(steps, start=1)
            if step not in WORD_LEVEL_STEPS
        ),
        default=0,
    )


def list_stems(df: DataFrame, text: Column, cleaner: Cleaner) -> DataFrame:
    """Return (word, stem, n_occurrences, n_forms) for the stemmer's input words, stemming each distinct word once."""
    steps = cleaner.steps[: cleaner.steps.index("stems")]
    n_doc_steps = _count_document_level_steps(steps)
    token_counts = _count_raw_tokens(
        df, cleaner.with_steps(steps[:n_doc_steps]).clean(text)
    )
    word_counts = _sum_occurrences(
        _explode_cleaned_words(token_counts, cleaner.with_steps(steps[n_doc_steps:])),
        "word",
    )
    stemmed = word_counts.select(
        "word", stem_words(F.col("word")).alias("stem"), "n_occurrences"
    )
    return stemmed.withColumn("n_forms", F.count("*").over(Window.partitionBy("stem")))


def _word_counts_by_step(texts: DataFrame, cleaner: Cleaner) -> Iterator[DataFrame]:
    """Yield word counts before cleaning and after each step. Only steps that can merge words rescan the texts."""

    @cache
    def count_tokens_after(n_steps: int) -> DataFrame:
        return checkpoint(
            _count_raw_tokens(
                texts, cleaner.with_steps(cleaner.steps[:n_steps]).clean(F.col("text"))
            )
        )

    for step in range(len(cleaner.steps) + 1):
        n_doc_steps = _count_document_level_steps(cleaner.steps[:step])
        cleaned = _explode_cleaned_words(
            count_tokens_after(n_doc_steps),
            cleaner.with_steps(cleaner.steps[n_doc_steps:step]),
        )
        yield cleaned.withColumn("step", F.lit(step))


def _empty_counts_by_step(texts: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Count empty texts per step. Empty texts stay empty, so only the few that end up empty need per-step checks."""

    def is_empty_after(n_steps: int) -> Column:
        return (
            cleaner.with_steps(cleaner.steps[:n_steps])
            .clean(F.col("text"))
            .rlike(rf"\A{WHITE_SPACE}*+\z")
        )

    counts = [
        *(F.count_if(is_empty_after(n_steps)) for n_steps in range(len(cleaner.steps))),
        F.count("*"),
    ]
    empty_texts = texts.filter(is_empty_after(len(cleaner.steps)))
    return empty_texts.agg(F.array(*counts).alias("counts")).select(
        F.posexplode("counts").alias("step", "n_empty")
    )


def compute_step_statistics(df: DataFrame, text: Column, cleaner: Cleaner) -> DataFrame:
    """Return (step, step_name, n_words, n_distinct, n_empty) for non-null texts, raw and after each named step."""
    texts = df.select(text.alias("text")).filter(F.col("text").isNotNull())
    step_name = F.lit(["raw", *cleaner.steps])[F.col("step")]
    return (
        _sum_occurrences(
            reduce(DataFrame.unionByName, _word_counts_by_step(texts, cleaner)),
            "step",
            "word",
        )
        .unionByName(_empty_counts_by_step(texts, cleaner), allowMissingColumns=True)
        .groupBy("step")
        .agg(
            F.coalesce(F.sum("n_occurrences"), F.lit(0)).alias("n_words"),
            F.count("word").alias("n_distinct"),
            F.sum("n_empty").alias("n_empty"),
        )
        .select(
            "step", step_name.alias("step_name"), "n_words", "n_distinct", "n_empty"
        )
    )
