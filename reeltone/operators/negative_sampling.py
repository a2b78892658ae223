"""Distributed training of skip-gram word embeddings with negative sampling.

The model is a DataFrame with one row per term. It is never collected or broadcast, so the vocabulary can be any size.
Documents are hash-partitioned into shards of bounded size, which are trained in rounds (`wave` in the code). In each
round, every shard is joined to the embeddings of its terms and trains a local copy. The per-shard deltas are then
summed by term and damped: the result approaches their sum for a rare term, and their mean for a term that is frequent
in every shard. The number of shards per round grows by 50% up to a fixed limit. The small early rounds stabilize the
frequent terms and the orientation of the embedding space, so that the many local copies in later rounds stay aligned.

Within a shard, neighbouring positions share their negative samples, which turns the updates into small matrix
products (Ji, Satish, Li and Dubey, "Parallelizing Word2Vec in Shared and Distributed Memory", 2016).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.functions.matrices import matrix_to_lists, lists_to_matrix, logistic
from reeltone.runtime import checkpoint, create_scratch_folder, task_count

MOST_TERMS_PER_SHARD = 5_000_000
FIRST_WAVE_SHARDS, WIDEST_WAVE_SHARDS = 4, 8192
# Above this many rounds, partitioning the documents by round once is cheaper than a full scan per round.
MAX_PASSES = 3
# With this many candidate keys per partition, the probability that none hashes to a given partition is exp(-40).
KEYS_PER_PARTITION = 40

# Reorder a shard's documents in blocks of this size to avoid a temporary copy of the whole shard.
DOCUMENTS_PER_BLOCK = 1024

# A run is a group of consecutive positions that share negative samples. Each gradient step uses a batch of runs.
RUN_LENGTH = 16
RUNS_PER_STEP = 64
# An update sums the gradients of all occurrences of a term. Clipping its norm keeps frequent terms stable.
MAX_UPDATE_NORM = 0.5
NOISE_EXPONENT = 0.75
# Width of the uniform range used to initialize input vectors. If it is too wide, noise dominates the embeddings of
# rare terms. If it is too narrow, much of a small corpus is spent just increasing the vectors' magnitude.
INIT_SCALE = 0.2
# After n occurrences, a vector has moved about 1 - exp(-n / SETTLING_OCCURRENCES) of the way to the round's optimum.
SETTLING_OCCURRENCES = 24

# Fraction of the corpus processed before and after a round. The learning rate decays to zero as it approaches one.
Progress = tuple[float, float]


@dataclass(frozen=True)
class SkipGram:
    """Hyperparameters for training word embeddings in a single pass over a corpus."""

    size: int = 30
    window: int = 5
    min_count: int = 2
    step: float = 0.025
    negatives: int = 5
    seed: int = 1
    # Lower values increase parallelism on a small corpus, at some cost in embedding quality.
    least_terms_per_task: int = 250_000


def _apply_updates(matrix: np.ndarray, rows: np.ndarray, updates: np.ndarray) -> None:
    """Sum `updates` by row index, clip each sum's norm and add it to `matrix` in place. `rows` may have duplicates."""
    size = matrix.shape[1]
    unique_rows, inverse_indices = np.unique(rows.ravel(), return_inverse=True)
    totals = np.zeros((len(unique_rows), size), matrix.dtype)
    # Viewing pairs of adjacent floats as complex numbers gives the same sums with half as many scatter-adds.
    acc, addends = (
        arr if size % 2 else arr.view(np.result_type(arr, np.complex64))
        for arr in (totals, updates)
    )
    flat_indices = np.arange(acc.size).reshape(acc.shape).take(inverse_indices, axis=0)
    np.add.at(acc.ravel(), flat_indices.ravel(), addends.ravel())
    norms = np.sqrt(np.einsum("ij,ij->i", totals, totals))
    matrix[unique_rows] += (
        totals * (MAX_UPDATE_NORM / np.maximum(norms, MAX_UPDATE_NORM))[:, None]
    )


def _encode_sequence(
    documents: pa.Table, vocabulary: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the in-vocabulary term IDs, each position's document ID and the term counts, ordering documents by `lot`.

    The sequence is padded to a multiple of `RUN_LENGTH`, plus `window` positions at each end, using document ID -1.
    """
    vocab_indices = pc.index_in(
        pc.list_flatten(documents["terms"]), vocabulary
    ).combine_chunks()
    lengths = pc.list_value_length(documents["terms"]).fill_null(0).to_numpy()
    encoded_docs = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), vocab_indices
    )
    pa.default_memory_pool().release_unused()

    n_positions = (
        math.ceil((len(vocab_indices) - vocab_indices.null_count) / RUN_LENGTH)
        * RUN_LENGTH
        + 2 * window
    )
    terms = np.zeros(n_positions, np.int32)
    doc_ids = np.full(n_positions, -1, np.int32)
    term_counts = np.zeros(len(vocabulary), np.int64)
    order = pc.sort_indices(documents["lot"])
    offset = window
    for start in range(0, len(order), DOCUMENTS_PER_BLOCK):
        block = encoded_docs.take(order[start : start + DOCUMENTS_PER_BLOCK])
        known_terms = block.flatten().drop_null().to_numpy()
        positions = slice(offset, offset := offset + len(known_terms))
        terms[positions] = known_terms
        doc_ids[positions] = (
            start
            + pc.list_parent_indices(block)
            .filter(block.flatten().is_valid())
            .to_numpy()
        )
        np.add.at(term_counts, known_terms, 1)
    return terms, doc_ids, term_counts


def _train_sequence(
    inputs: np.ndarray,
    outputs: np.ndarray,
    terms: np.ndarray,
    documents: np.ndarray,
    seen: np.ndarray,
    settings: SkipGram,
    progress: Progress,
    rng: np.random.Generator,
) -> None:
    """Update the embeddings in place with one pass of gradient ascent over a sequence from `_encode_sequence`."""
    window = settings.window
    span = RUN_LENGTH + 2 * settings.window
    runs = sliding_window_view(terms, span)[::RUN_LENGTH]
    doc_ids = sliding_window_view(documents, span)[::RUN_LENGTH]
    centre_slice = slice(window, window + RUN_LENGTH)

    distance = np.abs(np.arange(span) - np.arange(span)[centre_slice, None])
    in_window = ((distance > 0) & (distance <= window)).astype(np.float32)
    noise_weights = seen**NOISE_EXPONENT
    noise_cdf = np.cumsum(noise_weights / noise_weights.sum())
    noise_cdf /= noise_cdf[-1]
    # Prior log-odds of a positive pair. Without this bias, all vectors would learn it first and point the same way.
    prior = -math.log(settings.negatives)
    learning_rates = settings.step * (
        1 - np.linspace(*progress, len(runs), endpoint=False, dtype=np.float32)
    )

    for start in range(0, len(runs), RUNS_PER_STEP):
        batch = slice(start, start + RUNS_PER_STEP)
        negatives = noise_cdf.searchsorted(
            rng.random((len(runs[batch]), settings.negatives)), side="right"
        )
        centres = runs[batch, centre_slice]
        targets = np.hstack([runs[batch], negatives])
        centre_doc_ids = doc_ids[batch, centre_slice, None]
        pair_mask = in_window * (
            (centre_doc_ids == doc_ids[batch, None, :]) & (centre_doc_ids >= 0)
        )

        centre_vectors = inputs.take(centres, axis=0)
        target_vectors = outputs.take(targets, axis=0)
        probs = logistic(centre_vectors @ target_vectors.transpose(0, 2, 1) + prior)
        positive_error = (1 - probs[:, :, :span]) * pair_mask
        negative_error = -probs[:, :, span:] * pair_mask.sum(axis=2, keepdims=True)
        error = learning_rates[start] * np.concatenate(
            [positive_error, negative_error], axis=2
        )
        _apply_updates(inputs, centres, error @ target_vectors)
        _apply_updates(outputs, targets, error.transpose(0, 2, 1) @ centre_vectors)


def _train_shard(
    documents: pa.Table, model: pa.Table, *, settings: SkipGram, progress: Progress
) -> pa.Table:
    """Train on one shard and return each term's embedding deltas and its count in the shard (`seen`)."""
    order = pc.sort_indices(model["term"]).to_numpy()
    vocabulary = model["term"].take(order).combine_chunks()
    terms, doc_ids, term_counts = _encode_sequence(
        documents, vocabulary, settings.window
    )
    # Arrow's pool would otherwise retain freed memory, leaving it unavailable to NumPy.
    pa.default_memory_pool().release_unused()

    def load_weights(name: str) -> np.ndarray:
        return lists_to_matrix(model[name], settings.size)[order]

    inputs = load_weights("vector")
    outputs = load_weights("context")
    if term_counts.any():
        rng = np.random.default_rng([settings.seed, documents["shard"][0].as_py()])
        _train_sequence(
            inputs, outputs, terms, doc_ids, term_counts, settings, progress, rng
        )
    del terms, doc_ids
    inputs -= load_weights("vector")
    outputs -= load_weights("context")
    deltas = {
        "vector_change": matrix_to_lists(inputs),
        "context_change": matrix_to_lists(outputs),
    }
    return pa.table({"term": vocabulary, "seen": term_counts} | deltas)


def _schedule_rounds(n_shards: int) -> Iterator[range]:
    start, round_size = 0, FIRST_WAVE_SHARDS
    while start < n_shards:
        yield range(start, min(start + round_size, n_shards))
        start = start + round_size
        round_size = min(math.ceil(1.5 * round_size), WIDEST_WAVE_SHARDS)


def _init_embeddings(vocabulary: DataFrame, settings: SkipGram) -> DataFrame:
    """Initialize `vector` deterministically from the term and seed, and `context` (the output embedding) to zeros."""
    vector = F.transform(
        F.sequence(F.lit(1), F.lit(settings.size)),
        lambda dim: (
            F.xxhash64("term", dim, F.lit(settings.seed)) * (INIT_SCALE / 2**64)
        ).cast("float"),
    )
    return vocabulary.withColumns(
        {
            "vector": vector,
            "context": F.array_repeat(F.lit(0).cast("float"), settings.size),
        }
    )


def _train_round(
    documents: DataFrame,
    model: DataFrame,
    settings: SkipGram,
    wave: range,
    n_shards: int,
) -> DataFrame:
    """Train on one round's documents and return the full updated model. The documents are shuffled once."""

    def aggregate_deltas(name: str) -> Column:
        # Estimated convergence from all occurrences combined, divided by the sum of the per-shard estimates.
        damping = f"expm1(-sum(seen) / {SETTLING_OCCURRENCES}) / sum(expm1(-seen / {SETTLING_OCCURRENCES}))"
        sums = ", ".join(f"sum({name}_change[{dim}])" for dim in range(settings.size))
        return F.expr(
            f"transform(array({sums}), total -> float(total * {damping})) AS {name}_change"
        )

    def apply_delta(name: str) -> Column:
        return F.coalesce(
            F.zip_with(name, f"{name}_change", lambda value, delta: value + delta), name
        )

    partition_key = _shard_partition_key(documents.sparkSession, wave, n_shards)
    sharded_docs = documents.repartition(len(wave), partition_key)
    shard_terms = sharded_docs.select(
        partition_key.alias("slot"), F.explode_outer("terms").alias("term")
    ).distinct()
    shard_embeddings = shard_terms.join(
        model.drop("term_count").hint("merge"), "term"
    ).repartition(len(wave), "slot")
    train = partial(
        _train_shard,
        settings=settings,
        progress=(wave.start / n_shards, wave.stop / n_shards),
    )
    deltas = (
        sharded_docs.withColumns({"shard": _shard_id(n_shards), "slot": partition_key})
        .groupBy("slot")
        .cogroup(shard_embeddings.groupBy("slot"))
        .applyInArrow(
            train,
            "term STRING, seen BIGINT, vector_change ARRAY<FLOAT>, context_change ARRAY<FLOAT>",
        )
        # Terms are unique within a shard, so partial aggregation before the shuffle would only widen floats to doubles.
        .repartition("term")
        .groupBy("term")
        .agg(aggregate_deltas("vector"), aggregate_deltas("context"))
    )
    joined = model.join(deltas.hint("merge"), "term", "left")
    return joined.select(
        "term",
        "term_count",
        apply_delta("vector").alias("vector"),
        apply_delta("context").alias("context"),
    )


def _shard_id(n_shards: int) -> Column:
    return F.pmod("lot", n_shards).cast("int")


def _shard_partition_key(spark: SparkSession, wave: range, n_shards: int) -> Column:
    """Return a partition key that hashes each shard in a round to a separate partition.

    Hashing shard IDs directly would put up to three or four shards in one task, a straggler that delays the round.
    """
    candidates = spark.range(KEYS_PER_PARTITION * len(wave), numPartitions=1)
    min_keys = (
        candidates.groupBy(F.pmod(F.hash("id"), len(wave))).agg(F.min("id")).collect()
    )
    return F.get(
        F.lit(sorted(key for _, key in min_keys)).cast("array<long>"),
        _shard_id(n_shards) - wave.start,
    )


def _documents_by_round(
    documents: DataFrame, waves: list[range]
) -> Iterator[DataFrame]:
    """Return each round's documents. With many rounds, write them partitioned by round first to avoid full scans."""
    shard = _shard_id(waves[-1].stop)
    stops = F.lit([wave.stop for wave in waves])
    assigned_docs = documents.withColumn(
        "wave", F.size(F.filter(stops, lambda stop: stop <= shard))
    )
    if len(waves) > MAX_PASSES:
        folder = f"{create_scratch_folder(documents.sparkSession, 'waves')}/documents"
        # Each task writes its own files per round, which avoids a shuffle and lets many tasks read even a small round.
        assigned_docs.write.partitionBy("wave").parquet(folder)
        assigned_docs = documents.sparkSession.read.schema(
            assigned_docs.schema
        ).parquet(folder)
    return (
        assigned_docs.filter(F.col("wave") == index).drop("wave")
        for index in range(len(waves))
    )


def train_by_negative_sampling(
    documents: DataFrame, key: str, vocabulary: DataFrame, settings: SkipGram
) -> DataFrame:
    """Train embeddings for the documents' (term, term_count) vocabulary and return (term, term_count, vector).

    Both input DataFrames should already be materialized.
    """
    n_terms = vocabulary.agg(F.sum("term_count")).first()[0] or 0
    n_shards = task_count(n_terms, settings.least_terms_per_task, MOST_TERMS_PER_SHARD)
    documents = documents.select(
        F.xxhash64(key, F.lit(settings.seed)).alias("lot"), "terms"
    )

    model = _init_embeddings(vocabulary, settings)
    waves = list(_schedule_rounds(n_shards))
    for wave, round_docs in zip(waves, _documents_by_round(documents, waves)):
        model = _train_round(
            round_docs,
            checkpoint(model) if wave.start else model,
            settings,
            wave,
            n_shards,
        )
    return model.drop("context")
