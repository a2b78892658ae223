"""Training word vectors on documents, and averaging them into one vector per document."""

from collections.abc import Callable

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.operators.lookup import LookupTable
from reeltone.operators.negative_sampling import (
    MOST_TERMS_PER_SHARD,
    SkipGram,
    train_by_negative_sampling,
)
from reeltone.runtime import checkpoint, task_count

# MLlib's trainer collects the vocabulary to the driver and broadcasts the whole model, which limits the model size.
MLLIB_MAX_WEIGHTS = 30_000_000
# Spark's array length limit, used as an upper bound on document length to avoid scanning the corpus.
MAX_ARRAY_LENGTH = 2**31 - 1

Trainer = Callable[[DataFrame, str, DataFrame, SkipGram], DataFrame]


def train_by_hierarchical_softmax(
    documents: DataFrame, key: str, vocabulary: DataFrame, settings: SkipGram
) -> DataFrame:
    """Train skip-gram word vectors with MLlib's Word2Vec.

    Results are nondeterministic because tasks on the same executor update shared vectors. Raises ValueError if the
    vocabulary is too large for MLlib; the negative-sampling trainer has no such limit.
    """
    n_words, n_terms = vocabulary.agg(F.count("*"), F.sum("term_count")).first()
    if n_words * settings.size > MLLIB_MAX_WEIGHTS:
        raise ValueError(
            f"MLlib cannot train {n_words:,} word vectors. Raise min_count or use negative sampling."
        )
    if not n_words:
        return vocabulary.withColumn("vector", F.lit(None).cast("array<float>"))
    trainer = Word2Vec(
        vectorSize=settings.size,
        windowSize=settings.window,
        minCount=settings.min_count,
        stepSize=settings.step,
        seed=settings.seed,
        numPartitions=task_count(
            n_terms, settings.least_terms_per_task, MOST_TERMS_PER_SHARD
        ),
        # MLlib would otherwise split long documents into chunks and lose the context pairs that span a boundary.
        maxSentenceLength=MAX_ARRAY_LENGTH,
        inputCol="terms",
    )
    model_vectors = trainer.fit(documents).getVectors()
    vectors = model_vectors.select(
        F.col("word").alias("term"),
        vector_to_array("vector", "float32").alias("vector"),
    )
    return vocabulary.join(vectors, "term")


def learn_word_vectors(
    documents: DataFrame,
    key: str,
    settings: SkipGram = SkipGram(),
    trainer: Trainer = train_by_negative_sampling,
) -> DataFrame:
    """Return checkpointed (term, term_count, vector) rows for terms that occur at least `settings.min_count` times.

    `documents` is scanned several times, so the caller should checkpoint it.
    """
    documents = documents.select(key, "terms")
    counts = (
        documents.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("term_count"))
    )
    vocabulary = checkpoint(counts.filter(F.col("term_count") >= settings.min_count))
    return checkpoint(trainer(documents, key, vocabulary, settings))


def vector_lookup(vectors: DataFrame, size: int) -> LookupTable:
    return LookupTable(
        vectors.select("term", "vector"), "term", value_bytes=32 + 4 * size
    )


def average_vectors(documents: DataFrame, vectors: LookupTable, size: int) -> DataFrame:
    """Replace `terms` with n_terms, n_known and `vector`: the sum of in-vocabulary term vectors divided by n_terms."""
    means_sql = ", ".join(
        f"coalesce(sum(vector[{dim}]) / count(*), 0D)" for dim in range(size)
    )
    aggregated = vectors.summarise(
        documents.drop("n_terms"),
        F.count("term").alias("n_terms"),
        F.count("vector").alias("n_known"),
        F.expr(f"array({means_sql})").alias("vector"),
    )
    counts = {
        name: (F.col(name) / F.col("copies")).cast("long")
        for name in ("n_terms", "n_known")
    }
    return aggregated.withColumns(counts).drop("copies")
