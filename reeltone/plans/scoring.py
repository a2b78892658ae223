"""Scoring and evaluation jobs for the external linear model, whose weights are in the `term_weights` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.functions.sentiment import POSITIVE, is_labelled
from reeltone.operators import metrics
from reeltone.operators.ranking import top_per_group
from reeltone.plans.inputs import load_external_scorer
from reeltone.sources.tables import (
    read_labelled_reviews,
    read_messages,
    read_reviews,
    read_table,
)

ERRORS_PER_CLASS = 20


def _score_labelled_reviews(spark: SparkSession, tables: str) -> DataFrame:
    reviews = read_labelled_reviews(spark, tables).select(
        "review_id", "sentiment", "review"
    )
    return load_external_scorer(spark, tables).score(reviews)


def score_with_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the score, probability and predicted class of each distinct feed message."""
    return load_external_scorer(spark, tables).score(
        read_messages(spark, tables).select("message_id", "review_id", "review")
    )


def scorer_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the linear model's accuracy on the labelled corpus with the majority-class baseline."""
    return metrics.accuracy_with_baseline(_score_labelled_reviews(spark, tables))


def confusion_precision_recall(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the linear model's confusion counts, precision, recall and F1 for each class."""
    return metrics.confusion(_score_labelled_reviews(spark, tables))


def threshold_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the linear model's precision, recall and accuracy at each probability threshold from 1% to 99%."""
    return metrics.sweep_thresholds(_score_labelled_reviews(spark, tables))


def worst_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Return the linear model's 20 most confident misclassifications per class, with the full review text."""
    errors = _score_labelled_reviews(spark, tables).filter(~metrics.is_correct())
    top_errors = top_per_group(
        errors, "sentiment", [F.abs("score").desc(), "review_id"], ERRORS_PER_CLASS
    )
    texts = read_table(spark, tables, "reviews").select("review_id", "review")
    return texts.join(F.broadcast(top_errors), "review_id").select(
        "sentiment", "rank", "review_id", "score", "review"
    )


def film_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate predicted sentiment per film, with the linear model's accuracy on the film's labelled reviews."""
    scored = load_external_scorer(spark, tables).score(
        read_reviews(spark, tables).drop("posted_at")
    )
    has_label = is_labelled(F.col("sentiment"))
    return scored.groupBy("film_id").agg(
        F.count("*").alias("n_reviews"),
        F.count_if(F.col("predicted") == POSITIVE).alias("n_predicted_positive"),
        F.avg("score").alias("mean_score"),
        F.count_if(has_label).alias("n_labelled"),
        F.avg(F.when(has_label, metrics.is_correct().cast("int"))).alias("accuracy"),
    )
