"""From raw documents to packed training sequences: filter, deduplicate, redact and pack.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
the input columns, including any extra ones. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.llm import jaccard_join, jobs, pii, quality
from reeltone.llm.frames import stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers within their language and source group.

    Null and empty texts are dropped. A null language or source forms its own group. Duplicate rows get the same result.
    """
    return quality.drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and drop duplicate rows.

    Null ids sort last. Texts without words never match as near-duplicates and are kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type, and recompute n_chars where the text changed.

    No rows are dropped. Rows without PII, including those with null text, are unchanged.
    """
    text = F.col("text")
    redacted = pii.redact_pii(text, pii.bootstrap_tagger(docs))
    n_chars = F.when(redacted != text, F.length(redacted)).otherwise(F.col("n_chars"))
    return docs.withColumns({"text": redacted, "n_chars": n_chars})


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences: one row per chunk, with its token ids and position.

    A null or empty text yields only the end-of-document token. Long texts are split into multiple chunks.
    """
    return jobs.pack_corpus(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in `sf_dir`. Each result is written to shared storage and read back."""
    docs = jobs.read_texts(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
