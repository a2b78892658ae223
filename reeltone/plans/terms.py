"""Jobs that build vocabularies, hashed counts and TF-IDF features, plus reports for choosing among them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.functions.tokens import raw_tokens
from reeltone.functions.versions import utc_date
from reeltone.operators import hashing, keywords
from reeltone.operators.hashing import NARROW_BUCKETS, WIDE_BUCKETS
from reeltone.operators.vocabulary import (
    VOCABULARY_SIZE,
    count_known_terms,
    rank_vocabulary,
    weigh_terms,
)
from reeltone.plans.inputs import extract_terms, review_terms
from reeltone.runtime import checkpoint, create_scratch_folder
from reeltone.sources.stored import publish
from reeltone.sources.tables import (
    read_cleaner,
    read_labelled_reviews,
    read_messages,
    read_reviews,
)

NETWORK_TERMS = 1_000


def fit_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Return the corpus's 262,144 most frequent terms with their rank, counts and inverse document frequency."""
    return rank_vocabulary(review_terms(spark, tables))


def tfidf_count_features(
    spark: SparkSession, tables: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Compute TF-IDF over the corpus vocabulary, with one row per review and term."""
    documents = checkpoint(review_terms(spark, tables, "review_id"))
    return weigh_terms(documents, "review_id", rank_vocabulary(documents, size))


def count_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-review counts of the 1,000 most frequent terms, the input format of the dense network."""
    return tfidf_count_features(spark, tables, NETWORK_TERMS).drop("tfidf")


def tfidf_frozen_features(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute TF-IDF for the feed using a persisted vocabulary and IDF weights fitted on the corpus."""
    vocabulary = publish(
        fit_vocabulary(spark, tables),
        output or create_scratch_folder(spark, "vocabulary"),
    )
    messages = extract_terms(
        read_messages(spark, tables), read_cleaner(spark, tables), "message_id"
    )
    return weigh_terms(messages, "message_id", vocabulary, drop_copies=True)


def vocabulary_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the daily out-of-vocabulary rate of incoming terms. A rising rate means the vocabulary needs refitting."""
    messages = read_messages(spark, tables).withColumn(
        "received_day", utc_date(F.col("received_at"))
    )
    documents = extract_terms(
        messages, read_cleaner(spark, tables), "message_id", "received_day"
    )
    return (
        count_known_terms(documents, fit_vocabulary(spark, tables))
        .distinct()
        .groupBy("received_day")
        .agg(
            F.count("*").alias("n_messages"),
            F.sum("n_terms").alias("n_terms"),
            F.sum(F.col("n_terms") - F.col("n_known")).alias("n_unknown"),
        )
        .withColumn("unknown_share", F.try_divide("n_unknown", "n_terms"))
    )


def hashed_tf_5000(spark: SparkSession, tables: str) -> DataFrame:
    """Count each review's raw tokens in 5,000 hash buckets, without cleaning or a vocabulary."""
    documents = read_reviews(spark, tables).select(
        "review_id", raw_tokens(F.col("review")).alias("terms")
    )
    return hashing.bucket_counts(documents, "review_id", NARROW_BUCKETS)


def hashed_idf_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the IDF of each non-empty bucket out of 262,144. This is the only state that hashed features need."""
    return hashing.compute_bucket_idf(
        hashing.build_hashing_tf(WIDE_BUCKETS).transform(review_terms(spark, tables))
    )


def tfidf_hashed_features(spark: SparkSession, tables: str) -> DataFrame:
    """Compute TF-IDF over 262,144 hash buckets, with one row per review and bucket."""
    return hashing.compute_bucket_tfidf(
        review_terms(spark, tables, "review_id"), "review_id"
    )


def hash_collision_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count the corpus terms that share a hash bucket at each of the two feature dimensions."""
    return hashing.count_collisions(
        review_terms(spark, tables), [NARROW_BUCKETS, WIDE_BUCKETS]
    )


def top_terms_per_class(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 50 most discriminative terms for each sentiment class."""
    documents = extract_terms(
        read_labelled_reviews(spark, tables), read_cleaner(spark, tables), "sentiment"
    )
    return keywords.distinctive_terms(documents, k=50)


def film_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """Return each film's top ten terms by total TF-IDF."""
    return keywords.group_keywords(
        review_terms(spark, tables, "film_id"), "film_id", k=10
    )
