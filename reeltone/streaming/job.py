"""Base class for streaming jobs: checkpointing, query startup and exactly-once batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reeltone.runtime import default_settings
from reeltone.sources.stored import StoredTable

# Exact deduplication without a watermark keeps every message ID in state. RocksDB stores it on disk, not the heap, and
# changelog checkpointing uploads only each batch's changes. Options already set on the session take precedence.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """Incrementally updates a stored `table` from a stream.

    The job's `folder` holds its tables and its checkpoint. On restart, Spark replays the interrupted micro-batch with
    the same ID and rows, and tables skip batches they have already committed.
    """

    table: StoredTable
    # Lower batch IDs are reserved for data that does not come from the stream.
    first_batch = 0

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including stateful ones, that run before `foreachBatch`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch: int) -> None:
        """Write one micro-batch of the prepared stream to `table`. Any other tables must be written first."""

    def result(self) -> DataFrame:
        return self.table.read()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. It triggers at interval `every` (e.g. '1 minute'), or else stops once caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.foreachBatch(self._on_batch)
            .trigger(**trigger)
        )
        with default_settings(self.spark, STATE_DEFAULTS):
            return writer.option(
                "checkpointLocation", f"{self.folder}/progress"
            ).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available input and block until it is committed."""
        # Cap file listing parallelism; Spark would otherwise launch one task per file in the backlog.
        parallelism = self.spark.sparkContext.defaultParallelism
        with default_settings(
            self.spark,
            {
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                    parallelism
                )
            },
        ):
            self.start(*streams).awaitTermination()

    def _on_batch(self, batch_df: DataFrame, epoch_id: int) -> None:
        batch = self.first_batch + epoch_id
        if self.table.has_batch(batch):
            # Stateful operators commit their state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, batch)
