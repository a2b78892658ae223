"""Streaming jobs, backfilled from the log tables. Each returns its output table after replaying the full log.

Given an `output` folder, a job persists its table and progress there, and reruns do not double-count records.
"""

from pyspark.sql import DataFrame, SparkSession

from reeltone.operators.families import penalised_logistic
from reeltone.plans.inputs import load_external_scorer, split_reviews
from reeltone.runtime import create_scratch_folder
from reeltone.sources.models import load_model, save_model
from reeltone.sources.tables import read_cleaner, read_reviews
from reeltone.streaming.backfill import replay
from reeltone.streaming.files import FileIngestion
from reeltone.streaming.frequencies import DocumentFrequencies
from reeltone.streaming.scores import (
    AccuracyWatch,
    CurrentScores,
    DailySentiment,
    MessagePredictions,
)


def stream_ingest_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest CSV files into a review table as they arrive and return its class counts."""
    return replay(
        FileIngestion(spark, output or create_scratch_folder(spark, "ingestion")),
        tables,
        "review_files",
    )


def stream_score_saved_model(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train and save a logistic model on the corpus's hashed tokens, then score each incoming message with it."""
    folder = output or create_scratch_folder(spark, "predictions")
    examples = split_reviews(
        read_reviews(spark, tables), train_share=1.0
    ).with_hashed_tokens()
    save_model(
        spark, examples.pipeline(examples.fit(penalised_logistic())), f"{folder}/model"
    )
    job = MessagePredictions(spark, folder, load_model(spark, f"{folder}/model"))
    return replay(job, tables, "review_feed").withColumnRenamed("n_terms", "n_tokens")


def stream_upsert_scores(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert each review's latest sentiment score as new reviews and edits arrive."""
    job = CurrentScores(
        spark,
        output or create_scratch_folder(spark, "current-scores"),
        load_external_scorer(spark, tables),
    )
    return replay(job, tables, "review_feed")


def stream_daily_sentiment(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Count positive and negative messages per film and date written, with no cutoff for late data."""
    job = DailySentiment(
        spark,
        output or create_scratch_folder(spark, "daily-sentiment"),
        load_external_scorer(spark, tables),
    )
    return replay(job, tables, "review_feed")


def stream_accuracy(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Track the linear model's daily accuracy as reviews and their labels arrive on separate streams."""
    job = AccuracyWatch(
        spark,
        output or create_scratch_folder(spark, "accuracy"),
        load_external_scorer(spark, tables),
    )
    return replay(job, tables, "review_feed", "late_labels")


def stream_document_frequencies(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain term counts and inverse document frequencies over the corpus and all messages received so far."""
    job = DocumentFrequencies(
        spark,
        output or create_scratch_folder(spark, "frequencies"),
        read_cleaner(spark, tables),
    )
    return replay(job.begin_with(read_reviews(spark, tables)), tables, "review_feed")
