"""Term statistics updated incrementally from the review feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.functions.cleaning import Cleaner
from reeltone.operators.vocabulary import (
    STATISTICS_SCHEMA,
    add_statistics,
    term_statistics,
    with_idf,
)
from reeltone.sources.stored import StoredTable
from reeltone.streaming.job import StreamingJob


class DocumentFrequencies(StreamingJob):
    """Adds deduplicated messages to the stored term counts of a corpus, which `begin_with` reads only once."""

    first_batch = 1

    def __init__(self, spark: SparkSession, folder: str, cleaner: Cleaner):
        super().__init__(spark, folder)
        self.cleaner = cleaner
        self.table = StoredTable(
            spark, f"{folder}/term_counts", STATISTICS_SCHEMA, add_statistics
        )

    def begin_with(self, corpus_df: DataFrame) -> "DocumentFrequencies":
        """Seed the table with the corpus's term counts, unless it is already initialised."""
        self.store(corpus_df, batch=0)
        return self

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        return messages_df.select("message_id", "review").dropDuplicates(["message_id"])

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self.table.add(
            term_statistics(
                batch_df.select(self.cleaner.terms(F.col("review")).alias("terms"))
            ),
            batch,
        )

    def result(self) -> DataFrame:
        return with_idf(self.table.read())
