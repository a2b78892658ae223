"""Keyword extraction for sentiment classes and document groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions.sentiment import CLASSES
from reeltone.operators.lookup import LookupTable
from reeltone.operators.ranking import top_per_group
from reeltone.operators.vocabulary import add_statistics, term_statistics, with_idf
from reeltone.runtime import checkpoint, task_count

# Each task keeps one counter per (group, term) pair in its documents.
LEAST_DOCUMENTS_PER_TASK = 2_500
MOST_DOCUMENTS_PER_TASK = 25_000


def distinctive_terms(documents: DataFrame, k: int) -> DataFrame:
    """Return the top `k` terms per class by smoothed ratio of in-class to out-of-class document frequency."""
    doc_freqs = (
        documents.select(
            "sentiment", F.explode(F.array_distinct("terms")).alias("term")
        )
        .groupBy("term")
        .agg(
            F.count("*").alias("n_both"),
            *(F.count_if(F.col("sentiment") == name).alias(name) for name in CLASSES),
        )
    )
    ratios = (
        doc_freqs.unpivot(["term", "n_both"], list(CLASSES), "sentiment", "n_own")
        .filter(F.col("n_own") > 0)
        .withColumn("n_other", F.col("n_both") - F.col("n_own"))
        .withColumn("ratio", (F.col("n_own") + 1) / (F.col("n_other") + 1))
    )
    top_terms = top_per_group(ratios, "sentiment", [F.desc("ratio"), "term"], k)
    return top_terms.select("sentiment", "rank", "term", "n_own", "n_other", "ratio")


def _group_statistics(documents: DataFrame, group: str) -> DataFrame:
    """Return checkpointed `term_statistics` per group and salt (`_piece`). The salt is null if a group fits one task.

    Documents are repartitioned by group and salt, so the term counts need no further shuffle.
    """
    sizes = checkpoint(documents.groupBy(group).count())
    n_tasks = task_count(
        sizes.agg(F.sum("count")).first()[0] or 0,
        LEAST_DOCUMENTS_PER_TASK,
        MOST_DOCUMENTS_PER_TASK,
    )
    n_salts = F.ceil(F.col("count") / LEAST_DOCUMENTS_PER_TASK)
    large_groups = sizes.filter(n_salts > 1).select(
        F.col(group).alias("_group"), n_salts.alias("_n_pieces")
    )
    joined = documents.join(
        F.broadcast(large_groups), F.col(group).eqNullSafe(F.col("_group")), "left"
    )
    # Include the partition ID in the hash so that duplicate texts are also spread across salts.
    salt = F.pmod(F.xxhash64("terms", F.spark_partition_id()), "_n_pieces").alias(
        "_piece"
    )
    repartitioned = joined.select(group, salt, "terms").repartition(
        n_tasks, group, "_piece"
    )
    return checkpoint(term_statistics(repartitioned, by=[group, "_piece"]))


def group_keywords(documents: DataFrame, group: str, k: int) -> DataFrame:
    """Return the top `k` terms by total TF-IDF for each non-null group. IDF is computed over all documents.

    The texts are scanned once: corpus document frequencies are summed from the per-group frequencies.
    """
    group_stats = _group_statistics(documents, group)
    idf_lookup = LookupTable(
        with_idf(checkpoint(add_statistics(group_stats))).select("term", "idf"), "term"
    )
    pairs = group_stats.dropna(subset=[group, "term"])
    is_unsalted = F.col("_piece").isNull()
    salted_totals = (
        pairs.filter(~is_unsalted)
        .groupBy(group, "term")
        .agg(F.sum("term_count").alias("tf"))
    )
    counts = (
        pairs.filter(is_unsalted)
        .select(group, "term", F.col("term_count").alias("tf"))
        .unionByName(salted_totals)
    )
    weighted = idf_lookup.attach_to(counts).withColumn(
        "tfidf", F.col("tf") * F.col("idf")
    )
    return top_per_group(weighted, group, [F.desc("tfidf"), "term"], k).select(
        group, "rank", "term", "tf", "tfidf"
    )
