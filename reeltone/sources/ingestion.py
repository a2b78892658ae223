"""Ingest delivered files into a review table exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.functions.sentiment import NEGATIVE, POSITIVE
from reeltone.runtime import checkpoint
from reeltone.sources import deliveries
from reeltone.sources.deliveries import ACCEPTED, MALFORMED
from reeltone.sources.filesystem import find_first_existing_path
from reeltone.sources.stored import StoredTable

RECORDS_SCHEMA = (
    "file_id BIGINT, review STRING, sentiment STRING, raw STRING, status STRING"
)
RECEIPT_STATUS = "receipt"


def record_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the records table, partitioned by status into accepted reviews and quarantined malformed records."""
    return StoredTable(spark, folder, RECORDS_SCHEMA, partition_by=["status"])


class ReviewLoader:
    """Incrementally loads files that have not been ingested yet.

    Each load atomically commits its accepted records, its malformed records and one receipt row per file, so after any
    failure a file is either fully loaded and marked as processed, or neither.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table = record_table(spark, folder)

    def load(self, *paths: str) -> None:
        """Load new files from the first existing path. It is listed once, and processed files are not reopened."""
        folder = find_first_existing_path(self.spark, *paths)
        loaded_files_df = self.table.read().filter(F.col("status") == RECEIPT_STATUS)
        new_files_df = checkpoint(
            deliveries.list_deliveries(self.spark, folder).join(
                loaded_files_df, "file_id", "left_anti"
            )
        )
        if not new_files_df.isEmpty():
            receipts_df = new_files_df.select(
                "file_id", F.lit(RECEIPT_STATUS).alias("status")
            ).distinct()
            self.table.add(
                deliveries.read_listed(new_files_df).unionByName(
                    receipts_df, allowMissingColumns=True
                )
            )

    def reviews(self) -> DataFrame:
        return deliveries.accepted_records(self.table.read())

    def quarantine(self) -> DataFrame:
        return deliveries.malformed_records(self.table.read())

    def report(self) -> DataFrame:
        """Return per-file counts of accepted records, malformed records, null values and each sentiment class."""
        is_accepted = F.col("status") == ACCEPTED
        return (
            self.table.read()
            .groupBy("file_id")
            .agg(
                F.count_if(is_accepted).alias("n_accepted"),
                F.count_if(F.col("status") == MALFORMED).alias("n_malformed"),
                F.count_if(is_accepted & F.col("review").isNull()).alias(
                    "n_null_review"
                ),
                F.count_if(is_accepted & F.col("sentiment").isNull()).alias(
                    "n_null_sentiment"
                ),
                F.count_if(F.col("sentiment") == POSITIVE).alias("n_positive"),
                F.count_if(F.col("sentiment") == NEGATIVE).alias("n_negative"),
            )
        )
