"""Term counts by hash bucket: features of fixed width that need no vocabulary.

Buckets come from MLlib's `HashingTF`, which is standard MurmurHash3 with seed 42. SQL's `hash` treats the last bytes
of a string differently and gives other buckets.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions.vectors import inverse_document_frequency, sparse_entries
from reeltone.runtime import checkpoint

WIDE_BUCKETS = 1 << 18
NARROW_BUCKETS = 5_000


def build_hashing_tf(n_buckets: int, output: str = "counts") -> HashingTF:
    return HashingTF(numFeatures=n_buckets, inputCol="terms", outputCol=output)


def bucket_counts(documents: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """(key, bucket, tf) for the buckets that each document uses. The documents are not shuffled."""
    return _entries(build_hashing_tf(n_buckets).transform(documents), key)


def _entries(hashed: DataFrame, key: str) -> DataFrame:
    entries = hashed.select(
        key, F.inline(sparse_entries(F.col("counts"))).alias("bucket", "tf")
    )
    return entries.withColumn("tf", F.col("tf").cast("long"))


def bucket_document_frequencies(
    hashed: DataFrame, vectors: str = "counts"
) -> DataFrame:
    """(bucket, doc_freq) for the buckets in use. Bucket -1 counts all documents, if there are any."""
    used = F.array_append(F.unwrap_udt(vectors)["indices"], -1)
    return (
        hashed.select(F.explode(used).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("doc_freq"))
    )


def compute_bucket_idf(hashed: DataFrame) -> DataFrame:
    """(bucket, doc_freq, n_docs, idf) for the buckets in use, from one pass over the `counts` vectors."""
    frequencies = checkpoint(bucket_document_frequencies(hashed))
    n_docs = frequencies.agg(F.max("doc_freq")).first()[0] or 0
    return frequencies.filter(F.col("bucket") >= 0).withColumns(
        {
            "n_docs": F.lit(n_docs).cast("long"),
            "idf": inverse_document_frequency(F.col("doc_freq"), n_docs),
        }
    )


def compute_bucket_tfidf(documents: DataFrame, key: str) -> DataFrame:
    """(key, bucket, tf, tfidf) in `WIDE_BUCKETS` buckets, with weights fitted on these same documents."""
    hashed = checkpoint(
        build_hashing_tf(WIDE_BUCKETS).transform(documents).select(key, "counts")
    )
    weighted = _entries(hashed, key).join(
        F.broadcast(compute_bucket_idf(hashed)), "bucket"
    )
    return weighted.select(
        key, "bucket", "tf", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def count_collisions(documents: DataFrame, widths: Sequence[int]) -> DataFrame:
    """(n_buckets, n_terms, n_used, n_colliding, max_load) of the distinct terms, for each width."""
    distinct = checkpoint(
        documents.select(F.explode_outer("terms").alias("term")).distinct()
    )
    alone = distinct.filter(F.col("term").isNotNull()).select(
        "term", F.array("term").alias("terms")
    )

    def report(n_buckets: int) -> DataFrame:
        load = F.col("count")
        return (
            bucket_counts(alone, "term", n_buckets)
            .groupBy("bucket")
            .count()
            .agg(
                F.lit(n_buckets).alias("n_buckets"),
                F.sum(load).alias("n_terms"),
                F.count("*").alias("n_used"),
                F.sum(F.when(load > 1, load)).alias("n_colliding"),
                F.max(load).alias("max_load"),
            )
        )

    return reduce(DataFrame.unionByName, map(report, widths)).fillna(0)
