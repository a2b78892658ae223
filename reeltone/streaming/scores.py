"""Streaming jobs that classify messages and maintain tables derived from their scores.

These jobs use no watermark, so late messages and labels are never dropped. Jobs that keep only the latest version need
no streaming state, because duplicate and stale rows are discarded when the table is merged.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.functions.sentiment import NEGATIVE, POSITIVE, is_labelled
from reeltone.functions.versions import label_version, message_version, utc_date
from reeltone.operators import metrics
from reeltone.operators.corpus import LABEL_TYPE, latest_changes
from reeltone.operators.linear_scorer import LinearScorer
from reeltone.operators.stages import supports_streaming
from reeltone.sources.stored import StoredTable, make_sum_merge
from reeltone.streaming.job import StreamingJob


class MessagePredictions(StreamingJob):
    """Appends a trained model's prediction for each message, deduplicated by message ID.

    If the model supports streaming, messages are scored first so that deduplication shuffles only narrow rows.
    """

    def __init__(self, spark: SparkSession, folder: str, model: PipelineModel):
        super().__init__(spark, folder)
        self.model = model
        self.scores_first = supports_streaming(model)
        schema = "message_id BIGINT, review_id BIGINT, n_terms BIGINT, p_positive DOUBLE, predicted STRING"
        self.table = StoredTable(spark, f"{folder}/predictions", schema)

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        texts_df = messages_df.select("message_id", "review_id", "review")
        return (
            self.model.transform(texts_df) if self.scores_first else texts_df
        ).dropDuplicates(["message_id"])

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self.table.add(
            batch_df if self.scores_first else self.model.transform(batch_df), batch
        )


def _latest_scores(scores: DataFrame) -> DataFrame:
    latest_df = scores.groupBy("review_id").agg(
        F.max(message_version("film_id", "score", "predicted")).alias("latest")
    )
    return latest_df.select("review_id", "latest.*")


class CurrentScores(StreamingJob):
    """Maintains the score of each review's latest version."""

    def __init__(self, spark: SparkSession, folder: str, scorer: LinearScorer):
        super().__init__(spark, folder)
        self.scorer = scorer
        schema = "review_id BIGINT, written_at TIMESTAMP, message_id BIGINT, film_id BIGINT, score DOUBLE, predicted STRING"
        self.table = StoredTable(spark, f"{folder}/scores", schema, _latest_scores)

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self.table.add(self.scorer.score(batch_df.drop("received_at")), batch)

    def result(self) -> DataFrame:
        return self.table.read().select(
            "review_id", "message_id", "film_id", "written_at", "score", "predicted"
        )


class DailySentiment(StreamingJob):
    """Maintains counts of positive and negative messages per film and UTC date of `written_at`."""

    def __init__(self, spark: SparkSession, folder: str, scorer: LinearScorer):
        super().__init__(spark, folder)
        self.scorer = scorer
        schema = "film_id BIGINT, written_day DATE, n_positive BIGINT, n_negative BIGINT, score_sum DOUBLE"
        self.table = StoredTable(
            spark,
            f"{folder}/daily_counts",
            schema,
            make_sum_merge("film_id", "written_day"),
        )

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        dated_df = messages_df.filter(F.col("written_at").isNotNull()).withColumn(
            "written_day", utc_date(F.col("written_at"))
        )
        return dated_df.select(
            "message_id", "film_id", "written_day", "review"
        ).dropDuplicates(["message_id"])

    def store(self, batch_df: DataFrame, batch: int) -> None:
        increments_df = self.scorer.score(batch_df).select(
            "film_id",
            "written_day",
            *(
                (F.col("predicted") == label).cast("int").alias(f"n_{label}")
                for label in (POSITIVE, NEGATIVE)
            ),
            F.col("score").alias("score_sum"),
        )
        self.table.add(increments_df, batch)

    def result(self) -> DataFrame:
        mean_score = F.col("score_sum") / (F.col("n_positive") + F.col("n_negative"))
        return self.table.read().withColumn("mean_score", mean_score).drop("score_sum")


class AccuracyWatch(StreamingJob):
    """Tracks each review's latest prediction and latest label, and reports accuracy by labelling date.

    Both streams upsert into the same row, so arrival order does not matter, and a review edit or label correction
    updates the stored pair.
    """

    def __init__(self, spark: SparkSession, folder: str, scorer: LinearScorer):
        super().__init__(spark, folder)
        self.scorer = scorer
        message_type = (
            "STRUCT<written_at: TIMESTAMP, message_id: BIGINT, predicted: STRING>"
        )
        schema = f"review_id BIGINT, message {message_type}, label {LABEL_TYPE}"
        self.table = StoredTable(spark, f"{folder}/pairs", schema, latest_changes)

    def prepare(self, messages_df: DataFrame, labels_df: DataFrame) -> DataFrame:
        return messages_df.drop("film_id", "received_at").unionByName(
            labels_df, allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        changes_df = self.scorer.score(batch_df).select(
            "review_id",
            F.when(F.col("message_id").isNotNull(), message_version("predicted")).alias(
                "message"
            ),
            F.when(F.col("label_id").isNotNull(), label_version()).alias("label"),
        )
        self.table.add(changes_df, batch)

    def result(self) -> DataFrame:
        pairs_df = self.table.read().select(
            utc_date(F.col("label.labelled_at")).alias("labelled_day"),
            "label.sentiment",
            "message.predicted",
        )
        complete_pairs_df = pairs_df.filter(
            is_labelled(F.col("sentiment")) & F.col("predicted").isNotNull()
        )
        return metrics.accuracy(complete_pairs_df, "labelled_day").withColumnRenamed(
            "n_rows", "n_labelled"
        )
