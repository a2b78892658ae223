"""Input preparation shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.functions.cleaning import Cleaner
from reeltone.functions.splits import TRAIN_FRACTION
from reeltone.operators.examples import Examples
from reeltone.operators.features import fit_word_vectors
from reeltone.operators.linear_scorer import LinearScorer
from reeltone.sources.tables import read_cleaner, read_reviews, read_table


def extract_terms(df: DataFrame, cleaner: Cleaner, *passthrough_cols: str) -> DataFrame:
    """Select `passthrough_cols` and the cleaned `terms` extracted from `review`."""
    return df.select(*passthrough_cols, cleaner.terms(F.col("review")).alias("terms"))


def review_terms(spark: SparkSession, tables: str, *passthrough_cols: str) -> DataFrame:
    """Read all reviews and extract their terms with the default cleaner."""
    return extract_terms(
        read_reviews(spark, tables), read_cleaner(spark, tables), *passthrough_cols
    )


def split_reviews(reviews: DataFrame, train_share: float = TRAIN_FRACTION) -> Examples:
    return Examples.split(
        reviews.select("review_id", "review", "sentiment"), "review_id", train_share
    )


def term_examples(spark: SparkSession, tables: str) -> Examples:
    """Split the labelled reviews 70/30 and extract their terms with the default cleaner."""
    return split_reviews(read_reviews(spark, tables)).with_terms(
        read_cleaner(spark, tables)
    )


def word_vector_examples(spark: SparkSession, tables: str) -> Examples:
    """Return the labelled reviews with the default features: averaged word vectors fitted on the training set."""
    return term_examples(spark, tables).with_features(fit_word_vectors)


def load_external_scorer(spark: SparkSession, tables: str) -> LinearScorer:
    return LinearScorer(read_table(spark, tables, "term_weights"))
