"""Incrementally update the stored corpus with new reviews, edits and late-arriving labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.functions.versions import label_version, message_version
from reeltone.sources.stored import StoredTable
from reeltone.sources.tables import SCHEMAS

LABEL_TYPE = "STRUCT<labelled_at: TIMESTAMP, label_id: BIGINT, sentiment: STRING>"
MESSAGE_TYPE = (
    "STRUCT<written_at: TIMESTAMP, message_id: BIGINT, film_id: BIGINT, review: STRING>"
)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest `message` and `label` for each review, regardless of input order or duplicates."""
    return changes.groupBy("review_id").agg(
        F.max("message").alias("message"), F.max("label").alias("label")
    )


def build_changelog(messages: DataFrame, labels: DataFrame) -> DataFrame:
    """Union messages and labels into (review_id, message, label) rows, each with either `message` or `label` set."""
    edits = messages.select(
        "review_id", message_version("film_id", "review").alias("message")
    )
    return edits.unionByName(
        labels.select("review_id", label_version().alias("label")),
        allowMissingColumns=True,
    )


def apply_changes(corpus: DataFrame, updates: DataFrame) -> DataFrame:
    """(review_id, film_id, review, sentiment, is_new). A label waits unseen until its review exists.

    This is a left join plus an anti join on ids rather than a full outer join, so Spark can leave the corpus's texts
    where they are whenever the changes turn out small enough to broadcast.
    """

    def resolve_field(change_col: str, field: str) -> Column:
        return (
            F.when(F.col(change_col).isNotNull(), F.col(change_col)[field])
            .otherwise(F.col(field))
            .alias(field)
        )

    updated = corpus.join(updates, "review_id", "left").select(
        "review_id",
        resolve_field("message", "film_id"),
        resolve_field("message", "review"),
        resolve_field("label", "sentiment"),
    )
    inserted = (
        updates.join(corpus.select("review_id"), "review_id", "left_anti")
        .filter(F.col("message").isNotNull())
        .select("review_id", "message.film_id", "message.review", "label.sentiment")
    )
    return updated.withColumn("is_new", F.lit(False)).unionByName(
        inserted.withColumn("is_new", F.lit(True))
    )


class StoredCorpus:
    """A base table of reviews and a changelog, merged on read. Upserts write only to the changelog."""

    def __init__(self, spark: SparkSession, folder: str):
        self.base = StoredTable(spark, f"{folder}/reviews", SCHEMAS["reviews"])
        self.changes = StoredTable(
            spark,
            f"{folder}/changes",
            f"review_id BIGINT, message {MESSAGE_TYPE}, label {LABEL_TYPE}",
            latest_changes,
        )

    def create(self, reviews: DataFrame) -> None:
        """Write the initial corpus if it does not already exist."""
        self.base.add(reviews, batch=0)

    def upsert(self, messages: DataFrame, labels: DataFrame) -> None:
        """Upsert messages and labels by review id. Stale or duplicate records have no effect."""
        self.changes.add(build_changelog(messages, labels))

    def read(self) -> DataFrame:
        return apply_changes(self.base.read(), self.changes.read())
