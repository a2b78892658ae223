"""Schemas and readers for the input tables, each stored as a Parquet file or folder under a common directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from reeltone.functions.cleaning import Cleaner
from reeltone.functions.sentiment import is_labelled
from reeltone.runtime import collect_at_most, spread

SCHEMAS = {
    "reviews": "review_id BIGINT, film_id BIGINT, posted_at TIMESTAMP, review STRING, sentiment STRING",
    "review_files": "file_id BIGINT, delivered_at TIMESTAMP, content BINARY",
    "review_feed": (
        "message_id BIGINT, review_id BIGINT, film_id BIGINT, written_at TIMESTAMP, received_at TIMESTAMP,"
        " review STRING"
    ),
    "late_labels": "label_id BIGINT, review_id BIGINT, labelled_at TIMESTAMP, sentiment STRING",
    "review_encodings": "review_id BIGINT, encoder STRING, embedding ARRAY<FLOAT>",
    "pretrained_words": "word STRING, vector ARRAY<FLOAT>",
    "term_weights": "term STRING, weight DOUBLE",
    "stop_words": "word STRING",
    "word_queries": "query_id BIGINT, word STRING, minus_word STRING, plus_word STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
}

# Stop words are configuration: they are compiled into the cleaning expression and saved with each model.
MAX_STOP_WORDS = 100_000
# Streams process a backlog in micro-batches of this size, so at most one batch is reprocessed after a failure.
BYTES_PER_BATCH = 1 << 40


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{tables_dir}/{table_name}.parquet"
    )


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader. Overrides `maxFileAge`, whose default skips files a week older than the newest."""
    return spark.readStream.options(
        maxBytesPerTrigger=BYTES_PER_BATCH, maxFileAge="36500d"
    )


def stream_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Stream Parquet files from `folder` using the schema of `table_name`."""
    return create_file_stream_reader(spark).schema(SCHEMAS[table_name]).parquet(folder)


def read_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all reviews, partitioned for text processing."""
    return spread(read_table(spark, tables_dir, "reviews"), "review_id")


def read_labelled_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the reviews whose sentiment is exactly 'positive' or 'negative'."""
    return read_reviews(spark, tables_dir).filter(is_labelled(F.col("sentiment")))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the review feed log, including redelivered messages, partitioned for text processing."""
    return spread(read_table(spark, tables_dir, "review_feed"), "message_id")


def collect_stop_words(words_df: DataFrame) -> tuple[str, ...]:
    """Collect the sorted, distinct non-null words of a single-column DataFrame without normalising them."""
    rows = words_df.take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        rows = collect_at_most(words_df.distinct(), MAX_STOP_WORDS, "stop words")
    return tuple(sorted({word for (word,) in rows if word is not None}))


def read_cleaner(spark: SparkSession, tables_dir: str) -> Cleaner:
    """Build the default Cleaner using the stop words in `tables_dir`."""
    return Cleaner(collect_stop_words(read_table(spark, tables_dir, "stop_words")))
