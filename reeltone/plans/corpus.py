"""Jobs for profiling the corpus, splitting it for experiments and upserting updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.functions.splits import HOLDOUT_TRAIN_FRACTION, assign_fold, assign_split
from reeltone.functions.tokens import raw_tokens
from reeltone.operators import labels, profiling
from reeltone.operators.corpus import StoredCorpus
from reeltone.runtime import create_scratch_folder
from reeltone.sources.tables import read_labelled_reviews, read_reviews, read_table

LENGTH_PERCENTILES = (25, 50, 75, 90, 99)


def preview_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first 20 reviews by ID, with values truncated to 20 characters."""
    reviews = read_table(spark, tables, "reviews").select(
        "review_id", "review", "sentiment"
    )
    return profiling.preview(reviews, "review_id")


def null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count the nulls in each column of the corpus."""
    return profiling.count_nulls(read_table(spark, tables, "reviews"))


def class_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count reviews per raw sentiment value to show class balance and misspelled labels."""
    return labels.count_classes(read_table(spark, tables, "reviews"))


def index_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each review's class as a label index, with 0 for the most frequent class."""
    reviews = read_table(spark, tables, "reviews").select("review_id", "sentiment")
    return labels.with_labels(reviews, labels.number_classes(reviews))


def approx_vocabulary_size(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct raw token count, overall and per class, for sizing a vocabulary or hash space."""
    tokens = read_reviews(spark, tables).select(
        "sentiment", raw_tokens(F.col("review")).alias("tokens")
    )
    return profiling.estimate_vocabulary_sizes(tokens)


def approx_frequent_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Find stop word candidates: all raw tokens that make up at least 0.1% of the corpus, and none under 0.05%."""
    tokens = read_reviews(spark, tables).select(
        raw_tokens(F.col("review")).alias("tokens")
    )
    stop_words = read_table(spark, tables, "stop_words").distinct()
    frequent_tokens = profiling.estimate_frequent_tokens(tokens).join(
        stop_words, F.col("token") == F.col("word"), "left"
    )
    return frequent_tokens.withColumn("is_stop_word", F.col("word").isNotNull()).drop(
        "word"
    )


def approx_length_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate per-class quantiles of review length in tokens to show outliers and length bias."""
    token_count = F.size(raw_tokens(F.col("review"))).cast("long")
    lengths = read_labelled_reviews(spark, tables).select(
        "sentiment", token_count.alias("n_tokens")
    )
    return profiling.estimate_quantiles(
        lengths, "sentiment", "n_tokens", LENGTH_PERCENTILES
    )


def split_train_test(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each review to train or test in the 70/30 split shared by all experiments."""
    reviews = read_table(spark, tables, "reviews")
    return reviews.select(
        "review_id", "sentiment", assign_split(F.col("review_id")).alias("side")
    )


def split_holdout(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each review to train or test in a 75/25 split. Its test set is a subset of the 70/30 test set."""
    reviews = read_table(spark, tables, "reviews")
    return reviews.select(
        "review_id",
        "sentiment",
        assign_split(F.col("review_id"), HOLDOUT_TRAIN_FRACTION).alias("side"),
    )


def assign_folds(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each training review to one of five cross-validation folds."""
    fold = assign_fold(F.col("review_id"), F.col("side"))
    return split_train_test(spark, tables).select(
        "review_id", "side", fold.alias("fold")
    )


def merge_feed_into_corpus(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert each review's latest message and latest label into the stored corpus and return the result."""
    corpus = StoredCorpus(spark, output or create_scratch_folder(spark, "corpus"))
    corpus.create(read_reviews(spark, tables))
    corpus.upsert(
        read_table(spark, tables, "review_feed"),
        read_table(spark, tables, "late_labels"),
    )
    return corpus.read()
