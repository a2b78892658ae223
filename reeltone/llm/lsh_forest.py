"""Approximate Euclidean nearest neighbour search with an LSH forest (Bawa, Condie and Ganesan, 2005).

Rows are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause skew. Each shard is
indexed by its own forest and searched one block of queries at a time. Only each shard's top-k results are shuffled
again.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltone.functions.matrices import lists_to_matrix
from reeltone.llm.arrays import concat_ranges

HASH_BITS = 48


@dataclass(frozen=True)
class ForestSettings:
    """Forest size and target recall.

    Each shard measures its recall against brute force on at most `probes` of its own rows, and retrieves only as many
    candidates as it needs to reach `recall`. Clustered vectors need few candidates; unstructured vectors need many.
    """

    trees: int = 96
    recall: float = 0.96
    probes: int = 48
    shard_rows: int = 16_384
    block_queries: int = 65_536
    seed: int = 1


class LSHForest:
    """LSH index with one sorted hash array per tree. Each bit encodes a vector's side of a random hyperplane.

    Hyperplanes pass through the midpoint of two random rows, so they adapt to the data's location and scale. Each hash
    is prefixed with its tree index, so a single binary search covers all trees.
    """

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        rng = np.random.default_rng(seed)
        self.vectors = vectors
        self.normals = rng.standard_normal((trees, HASH_BITS, vectors.shape[1]))
        midpoints = vectors[
            rng.integers(len(vectors), size=(2, trees, HASH_BITS))
        ].mean(axis=0)
        self.thresholds = (self.normals * midpoints).sum(axis=2)
        hashes = self.hash(vectors).T
        order = np.argsort(hashes, axis=1)
        self.strings = np.take_along_axis(hashes, order, axis=1).ravel()
        self.rows = order.ravel()

    def hash(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's hash in each tree."""
        packed = np.zeros((len(vectors), len(self.normals), 8), np.uint8)
        for tree, (normals, thresholds) in enumerate(
            zip(self.normals, self.thresholds)
        ):
            packed[:, tree, -HASH_BITS // 8 :] = np.packbits(
                vectors @ normals.T > thresholds, axis=1
            )
        return packed.view(">i8")[:, :, 0] + (np.arange(len(self.normals)) << HASH_BITS)

    def candidates(self, query_hashes: np.ndarray, budget: int) -> np.ndarray:
        """Return candidate row indices for a query. Start from the longest prefix any tree shares with `query_hashes`,
        then shorten it one bit at a time across all trees until at least `budget` entries match or no bits remain.
        """
        positions = np.searchsorted(self.strings, query_hashes)
        adjacent_hashes = self.strings.take([positions - 1, positions], mode="clip")
        min_shift = min(
            int((adjacent_hashes ^ query_hashes).min()).bit_length(), HASH_BITS
        )
        for shift in range(min_shift, HASH_BITS + 1):
            starts, ends = np.searchsorted(
                self.strings,
                [query_hashes >> shift << shift, (query_hashes >> shift) + 1 << shift],
            )
            if (ends - starts).sum() >= budget:
                break
        is_candidate = np.zeros(len(self.vectors), bool)
        is_candidate[self.rows[concat_ranges(starts, ends - starts)]] = True
        return np.flatnonzero(is_candidate)

    def nearest(
        self, vector: np.ndarray, indices: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `k` nearest of the sorted row `indices` and their exact distances. Ties go to the lower index."""
        distances = np.sqrt(np.square(self.vectors[indices] - vector).sum(axis=1))
        order = np.argsort(distances, kind="stable")[:k]
        return indices[order], distances[order]

    def tuned_budget(self, k: int, target_recall: float, n_probes: int) -> int:
        """Return the smallest candidate budget, in 25% steps, that reaches `target_recall` on the probe rows."""
        all_indices = np.arange(len(self.vectors))
        probe_indices = all_indices[:: math.ceil(len(all_indices) / n_probes)]
        ground_truth = [
            self.nearest(self.vectors[i], np.delete(all_indices, i), k)[0]
            for i in probe_indices
        ]
        probe_hashes = self.hash(self.vectors[probe_indices])
        budget = len(self.normals) * (k + 1)
        while True:
            hits = (
                np.isin(expected, self.candidates(hashes, budget)).sum()
                for expected, hashes in zip(ground_truth, probe_hashes)
            )
            if sum(hits) >= target_recall * sum(map(len, ground_truth)):
                return budget
            budget = math.ceil(1.25 * budget)


def nearest_neighbours(
    corpus_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    settings: ForestSettings = ForestSettings(),
    key_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as query_id, 1-based rank, the key column and `score`.

    The score is the exact distance in double precision, and ties go to the smaller key. A query never matches its own
    key, and matches all other rows if there are at most `k`. Only vectors of the same dimension are compared.
    Rows with a null key, a null or zero vector, or any non-finite element are dropped. Duplicate keys are
    deduplicated by keeping the lexicographically smallest vector. Other columns are not read.
    """
    if not 0 < settings.recall <= 1:
        raise ValueError("The recall must lie in (0, 1].")
    n_shards = math.ceil(max(corpus_df.count(), 1) / settings.shard_rows)
    n_blocks = math.ceil(max(queries_df.count(), 1) / settings.block_queries)

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ):
        return (
            _filter_valid_vectors(df, key_col, vector_col)
            .withColumns(
                {
                    "width": F.size("vector"),
                    partition_col: F.pmod(F.xxhash64("id"), F.lit(n_partitions)).cast(
                        "int"
                    ),
                }
            )
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )
            .groupBy("width", "shard", "block")
        )

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(shard, query_block, k, settings)

    shards = partition_and_replicate(corpus_df, "shard", n_shards, "block", n_blocks)
    query_blocks = partition_and_replicate(
        queries_df, "block", n_blocks, "shard", n_shards
    )
    candidates_df = shards.cogroup(query_blocks).applyInArrow(
        search, "query_id BIGINT, id BIGINT, score DOUBLE"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return candidates_df.select(
        "query_id", rank.alias("rank"), F.col("id").alias(key_col), "score"
    ).filter(F.col("rank") <= k)


def _filter_valid_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.abs(value) < math.inf

    vectors_df = df.select(
        F.col(key_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    ).filter("id IS NOT NULL")
    return vectors_df.filter(
        F.forall("vector", is_finite) & F.exists("vector", lambda value: value != 0)
    )


def _deduplicate_by_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and their vectors, so results do not depend on input order."""
    ids = table["id"].to_numpy()
    vectors = lists_to_matrix(table["vector"]).astype(np.float64)
    order = (
        np.lexsort([*vectors.T[::-1], ids])
        if len(np.unique(ids)) < len(ids)
        else np.argsort(ids)
    )
    unique_ids, first_indices = np.unique(ids[order], return_index=True)
    return unique_ids, vectors[order[first_indices]]


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, settings: ForestSettings
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard) and len(query_block):
        (ids, vectors), (query_ids, queries) = _deduplicate_by_id(
            shard
        ), _deduplicate_by_id(query_block)
        forest = LSHForest(vectors, settings.trees, settings.seed)
        budget = forest.tuned_budget(k, settings.recall, settings.probes)
        for query_id, query, query_hashes in zip(
            query_ids, queries, forest.hash(queries)
        ):
            indices = forest.candidates(query_hashes, budget)
            indices, distances = forest.nearest(
                query, indices[ids[indices] != query_id], k
            )
            results.append((np.full(len(indices), query_id), ids[indices], distances))
    return pa.table(
        list(map(np.concatenate, zip(*results))), names=["query_id", "id", "score"]
    )
