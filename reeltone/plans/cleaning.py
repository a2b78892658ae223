"""Jobs that clean and tokenize the corpus, using either the full cleaning pipeline or individual filters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.functions import text
from reeltone.functions.cleaning import STANDARD_STEPS, Step
from reeltone.functions.tokens import MARKUP_TOKENS, positional_tokens, raw_tokens
from reeltone.operators import word_statistics
from reeltone.sources.tables import read_cleaner, read_reviews

UNSTEMMED_STEPS = (
    "tags",
    "punctuation",
    "white_space",
    "digits",
    "stop_words",
    "short_words",
    "lowercase",
)


def clean_custom_steps(
    spark: SparkSession, tables: str, steps: Sequence[Step] = UNSTEMMED_STEPS
) -> DataFrame:
    """Apply the given cleaning steps to each review. The default steps skip stemming and apply lowercasing last."""
    cleaned = read_cleaner(spark, tables).with_steps(steps).clean(F.col("review"))
    return read_reviews(spark, tables).select("review_id", cleaned.alias("clean_text"))


def clean_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Lowercase and stem each review, removing tags, punctuation, digits, stop words and short words."""
    return clean_custom_steps(spark, tables, STANDARD_STEPS)


def clean_passthrough(spark: SparkSession, tables: str) -> DataFrame:
    """Return the uncleaned reviews with the same schema as the cleaned corpus."""
    return clean_custom_steps(spark, tables, steps=())


def strip_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Strip the HTML tags from each review and count the tags removed."""
    review = F.col("review")
    return read_reviews(spark, tables).select(
        "review_id",
        text.strip_tags(review).alias("stripped"),
        text.count_tags(review).alias("n_tags"),
    )


def normalize_characters(spark: SparkSession, tables: str) -> DataFrame:
    """Apply each character filter independently to every review, with one output column per filter."""
    review = F.col("review")
    return read_reviews(spark, tables).select(
        "review_id",
        text.lowercase(review).alias("lowered"),
        text.strip_punctuation(review).alias("no_punctuation"),
        text.collapse_white_space(review).alias("single_spaced"),
        text.strip_digits(review).alias("no_digits"),
    )


def drop_stop_and_short_words(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the stop word and minimum length filters independently to every lowercased review."""
    cleaner = read_cleaner(spark, tables)
    tokenized = read_reviews(spark, tables).select(
        "review_id", text.split_words(text.lowercase(F.col("review"))).alias("words")
    )
    return tokenized.select(
        "review_id",
        F.array_join(
            F.filter("words", text.not_stop_word(cleaner.stop_words)), " "
        ).alias("without_stop_words"),
        F.array_join(
            F.filter("words", text.has_min_length(cleaner.min_length)), " "
        ).alias("without_short_words"),
    )


def stem_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    """Map each word in the cleaned corpus to its stem, to interpret stemmed features and see which forms merge."""
    return word_statistics.list_stems(
        read_reviews(spark, tables), F.col("review"), read_cleaner(spark, tables)
    )


def cleaning_step_effect(spark: SparkSession, tables: str) -> DataFrame:
    """Count the words, distinct words and empty reviews after each cleaning step."""
    return word_statistics.compute_step_statistics(
        read_reviews(spark, tables), F.col("review"), read_cleaner(spark, tables)
    )


def tokenize_and_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Return the tokens used for features when cleaning is disabled, each with its position and a `kept` flag."""
    tokens = F.posexplode(positional_tokens(F.col("review"))).alias("ordinal", "token")
    is_not_markup = ~F.col("token").isin(*MARKUP_TOKENS)
    return (
        read_reviews(spark, tables)
        .select("review_id", tokens)
        .withColumn("kept", is_not_markup)
    )


def tokenize_regex(spark: SparkSession, tables: str) -> DataFrame:
    """Return the nonempty tokens used by the hashed logistic model and the linear scorer, with their positions."""
    tokens = F.posexplode(raw_tokens(F.col("review"))).alias("ordinal", "token")
    return read_reviews(spark, tables).select("review_id", tokens)
