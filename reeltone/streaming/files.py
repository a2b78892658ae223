"""Streaming ingestion of delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.sources.deliveries import accepted_records, read_listed
from reeltone.sources.ingestion import record_table
from reeltone.sources.stored import StoredTable, make_sum_merge
from reeltone.streaming.job import StreamingJob


class FileIngestion(StreamingJob):
    """Appends accepted records to the review table, quarantines malformed ones, and updates the class counts."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.records = record_table(spark, f"{folder}/records")
        schema = "sentiment STRING, n_records BIGINT, n_null_review BIGINT"
        self.table = StoredTable(
            spark, f"{folder}/class_counts", schema, make_sum_merge("sentiment")
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        if not self.records.has_batch(batch):
            self.records.add(read_listed(batch_df), batch)
        accepted_df = accepted_records(self.records.read_since(batch))
        increments_df = accepted_df.select(
            "sentiment",
            F.lit(1).alias("n_records"),
            F.col("review").isNull().cast("int").alias("n_null_review"),
        )
        self.table.add(increments_df, batch)
