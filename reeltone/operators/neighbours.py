"""Nearest-neighbour search over word vectors by cosine similarity.

`words` has (word, vector) rows and `targets` has (target, vector) rows with a string key; all vectors must be nonzero.
Similarities are computed as matrix products over tiles of bounded size, and each tile emits only its top k words per
target, so the full cross join is never materialized.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reeltone.functions.matrices import matrix_to_lists, lists_to_matrix
from reeltone.functions.vectors import is_nonzero_vector, is_valid_vector
from reeltone.operators.ranking import top_per_group
from reeltone.runtime import checkpoint

MATCH_SCHEMA = "target STRING, word STRING, similarity DOUBLE"

MAX_BROADCAST_TARGETS = 50_000
# Number of targets, and of words, per tile.
TILE_ROWS = 10_000
# Maximum number of similarities that a task holds in memory at once.
MAX_PRODUCT_ELEMENTS = 1 << 18
# Floating-point error in a matrix product varies by position, but stays well below this tolerance.
ROUNDING_TOLERANCE = 1e-12

MAX_CELLS = 1 << 15
# Number of words sampled per cell to fit the centroids.
SAMPLE_PER_CELL = 50
# Number of words whose exact neighbours are computed to calibrate how many cells to probe.
CALIBRATION_WORDS = 600


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = lists_to_matrix(vectors).astype(np.float64)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _first_k_per_key_mask(sorted_keys: np.ndarray, k: int) -> np.ndarray:
    """Return a boolean mask that selects the first `k` entries for each key."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys) < k


def _top_k_matches(targets: pa.Table, words: pa.Table, *, k: int) -> pa.Table:
    """Return the `k` most similar words for each target, breaking ties in code point order."""
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(targets) and len(words):
        words = words.sort_by("word")
        target_matrix = _normalize_rows(targets["vector"])
        word_matrix = _normalize_rows(words["vector"])
        kth = max(len(word_matrix) - k, 0)
        chunk_size = max(MAX_PRODUCT_ELEMENTS // len(word_matrix), 1)
        for start in range(0, len(target_matrix), chunk_size):
            scores = target_matrix[start : start + chunk_size] @ word_matrix.T
            row_idx, col_idx = np.nonzero(
                scores >= np.partition(scores, kth)[:, [kth]] - ROUNDING_TOLERANCE
            )
            # Recompute each pair so that identical vectors get exactly equal similarities and ties break consistently.
            similarity = (
                (target_matrix[start + row_idx] * word_matrix[col_idx])
                .sum(axis=1)
                .clip(-1, 1)
            )
            top_k = np.lexsort((-similarity, row_idx))[
                _first_k_per_key_mask(row_idx, k)
            ]
            matches.append((start + row_idx[top_k], col_idx[top_k], similarity[top_k]))
    row_idx, col_idx, similarity = map(np.concatenate, zip(*matches))
    return pa.table(
        {
            "target": targets["target"].take(row_idx),
            "word": words["word"].take(col_idx),
            "similarity": similarity,
        }
    )


def _match_within_cells(targets: DataFrame, words: DataFrame, k: int) -> DataFrame:
    """Match targets against the words in the same `cell`, splitting large cells into a grid of tiles."""

    def count_strips(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / TILE_ROWS).alias(output_col)
        )

    # Safe to broadcast: one row per cell, so at most MAX_CELLS rows.
    grid = F.broadcast(
        checkpoint(
            count_strips(targets, "target_strips").join(
                count_strips(words, "word_strips"), "cell"
            )
        )
    )

    def group_by_tile(df: DataFrame, key_col: str, other_key_col: str) -> GroupedData:
        replicated = df.join(grid, "cell").select(
            F.col("cell").alias("tile_cell"),
            F.pmod(F.xxhash64(key_col), F.col(f"{key_col}_strips")).alias(
                f"{key_col}_strip"
            ),
            F.explode(
                F.sequence(F.lit(0).cast("long"), F.col(f"{other_key_col}_strips") - 1)
            ).alias(f"{other_key_col}_strip"),
            F.col(key_col).alias(key_col),
            F.col("vector").alias("vector"),
        )
        return replicated.groupBy("tile_cell", "target_strip", "word_strip")

    tiles = group_by_tile(targets, "target", "word").cogroup(
        group_by_tile(words, "word", "target")
    )
    return tiles.applyInArrow(partial(_top_k_matches, k=k), MATCH_SCHEMA)


def _rank_top_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(matches, "target", [F.desc("similarity"), "word"], k)


def _find_exact_matches(targets: DataFrame, words: DataFrame, k: int) -> DataFrame:
    """Return a superset of each target's exact top `k`. Small target sets are broadcast; large ones are tiled."""
    targets = targets.select("target", "vector")
    words = words.select("word", "vector")
    collected_targets = targets.limit(MAX_BROADCAST_TARGETS + 1).toArrow()
    if len(collected_targets) > MAX_BROADCAST_TARGETS:
        return _match_within_cells(
            targets.withColumn("cell", F.lit(0)), words.withColumn("cell", F.lit(0)), k
        )
    broadcast_targets = words.sparkSession.sparkContext.broadcast(collected_targets)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_matches(
                broadcast_targets.value, pa.Table.from_batches([batch]), k=k
            ).to_batches()

    return words.mapInArrow(match_batches, MATCH_SCHEMA)


def filter_valid_vectors(words: DataFrame, size: int) -> DataFrame:
    """Return the rows whose vector is nonzero and has `size` finite elements."""
    return words.filter(
        is_valid_vector(F.col("vector"), size) & is_nonzero_vector(F.col("vector"))
    )


def _rank_excluding_self(matches: DataFrame, k: int) -> DataFrame:
    return _rank_top_matches(matches.filter(F.col("word") != F.col("target")), k)


def _as_neighbours(ranked: DataFrame) -> DataFrame:
    return ranked.select(
        F.col("target").alias("word"),
        "rank",
        F.col("word").alias("neighbour"),
        "similarity",
    )


def find_similar_words(queries: DataFrame, words: DataFrame, k: int) -> DataFrame:
    """Add (rank, neighbour, similarity) of the `k` nearest other words to each query; drop out-of-vocabulary ones."""
    targets = words.join(
        queries.select("word").distinct(), "word", "left_semi"
    ).withColumnRenamed("word", "target")
    return queries.join(
        _as_neighbours(
            _rank_excluding_self(_find_exact_matches(targets, words, k + 1), k)
        ),
        "word",
    )


def solve_analogies(queries: DataFrame, words: DataFrame, k: int) -> DataFrame:
    """Add (rank, answer, similarity) of the `k` words nearest word - minus_word + plus_word, excluding those three."""
    word_cols = ["word", "minus_word", "plus_word"]
    analogies = queries.select(word_cols).dropna().distinct()
    query_words = analogies.select(
        F.explode(F.array(*word_cols)).alias("word")
    ).distinct()
    double_vectors = words.select("word", F.col("vector").cast("array<double>"))
    query_vectors = checkpoint(double_vectors.join(query_words, "word", "left_semi"))
    for word_col in word_cols:
        analogies = analogies.join(
            query_vectors.toDF(word_col, f"{word_col}_vector"), word_col
        )
    vector = F.transform(
        "word_vector",
        lambda x, i: x - F.col("minus_word_vector")[i] + F.col("plus_word_vector")[i],
    )
    targets = analogies.select(
        F.to_json(F.array(*word_cols)).alias("target"), vector.alias("vector")
    )

    matches = _find_exact_matches(
        targets.filter(is_nonzero_vector(F.col("vector"))), words, k + len(word_cols)
    )
    answers = _rank_top_matches(
        matches.filter(
            ~F.array_contains(F.from_json("target", "array<string>"), F.col("word"))
        ),
        k,
    )
    keyed_queries = queries.withColumn("target", F.to_json(F.array(*word_cols)))
    return keyed_queries.join(
        answers.withColumnRenamed("word", "answer"), "target"
    ).drop("target")


def _hash_sample(words: DataFrame, fraction: float, salt: str) -> DataFrame:
    return words.filter(F.xxhash64("word", F.lit(salt)) / 2.0**64 + 0.5 <= fraction)


def _fit_centroids(words: DataFrame, n_words: int) -> np.ndarray:
    """Fit k-means on a sample and return unit-length centroids for about sqrt(n)/2 cells."""
    n_cells = min(max(math.isqrt(n_words) // 2, 2), MAX_CELLS)
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    sample = _hash_sample(
        words, n_cells * SAMPLE_PER_CELL / n_words, "centres"
    ).withColumn("length", norm)
    normalized = sample.select(
        array_to_vector(F.transform("vector", lambda x: x / F.col("length"))).alias(
            "features"
        )
    )
    centroids = np.array(
        KMeans(k=n_cells, initMode="random", maxIter=5, seed=1)
        .fit(normalized)
        .clusterCenters()
    )
    return centroids / np.linalg.norm(centroids, axis=1, keepdims=True).clip(
        min=ROUNDING_TOLERANCE
    )


def _nearest_cells(vectors: Column, centroids: Broadcast, n: int) -> Column:
    """Return the indices of each vector's `n` nearest cells, nearest first."""

    def rank_cells(batch: pa.Array) -> pa.Array:
        chunks = np.array_split(
            _normalize_rows(batch),
            math.ceil(len(batch) * len(centroids.value) / MAX_PRODUCT_ELEMENTS),
        )
        return matrix_to_lists(
            np.vstack(
                [
                    np.argsort(-chunk @ centroids.value.T)[:, :n].astype(np.int32)
                    for chunk in chunks
                ]
            )
        )

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for an inferred filter.
    return F.arrow_udf(rank_cells, "array<int>").asNondeterministic()(vectors)


def _estimate_n_probes(
    words: DataFrame, n_words: int, centroids: Broadcast, k: int, recall: float
) -> int:
    """Estimate how many cells to probe to reach `recall`, using the exact neighbours of a sample of the words."""
    sample = _hash_sample(
        words, CALIBRATION_WORDS / n_words, "calibration"
    ).withColumnRenamed("word", "target")
    true_neighbours = _rank_excluding_self(_find_exact_matches(sample, words, k + 1), k)
    neighbour_cells = true_neighbours.join(words, "word").select(
        "target", _nearest_cells(F.col("vector"), centroids, 1)[0].alias("home")
    )
    probe_orders = sample.select(
        "target", _nearest_cells(F.col("vector"), centroids, MAX_CELLS).alias("cells")
    )
    depth = F.array_position("cells", F.col("home"))
    return math.ceil(
        neighbour_cells.join(probe_orders, "target")
        .agg(F.percentile(depth, recall))
        .first()[0]
        or 1
    )


def approximate_neighbours(words: DataFrame, k: int, recall: float = 0.96) -> DataFrame:
    """Return (word, rank, neighbour, similarity) for each word's `k` approximate nearest neighbours.

    Words are clustered into cells around k-means centroids, and each is compared with the words in its nearest cells.
    The number of probes needed to roughly reach `recall` depends on how clustered the vectors are, so it is calibrated
    on a sample. Words with fewer than `k` neighbours in their probed cells fall back to exact search.
    """
    words = checkpoint(words.select("word", "vector"))
    n_words = words.count()
    if n_words <= CALIBRATION_WORDS:
        return find_similar_words(words.select("word"), words, k)
    centroids = words.sparkSession.sparkContext.broadcast(
        _fit_centroids(words, n_words)
    )
    n_probes = _estimate_n_probes(words, n_words, centroids, k, recall)
    with_cells = checkpoint(
        words.withColumn("cells", _nearest_cells(F.col("vector"), centroids, n_probes))
    )

    # Ties between identical vectors are broken by word, so only the first k + 1 per vector can be neighbours.
    assignments = with_cells.select("word", "vector", F.col("cells")[0].alias("cell"))
    candidates = checkpoint(top_per_group(assignments, "vector", ["word"], k + 1))
    targets = with_cells.select(F.col("word").alias("target"), "vector", "cells")
    probes = targets.withColumn("cell", F.explode("cells"))
    neighbours = checkpoint(
        _as_neighbours(
            _rank_excluding_self(_match_within_cells(probes, candidates, k + 1), k)
        )
    )

    fallback_words = checkpoint(
        words.select("word").join(
            neighbours.filter(F.col("rank") == k), "word", "left_anti"
        )
    )
    if fallback_words.isEmpty():
        return neighbours
    return neighbours.join(fallback_words, "word", "left_anti").unionByName(
        find_similar_words(fallback_words, words, k)
    )
