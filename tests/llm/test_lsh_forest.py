"""Tests comparing LSH Forest nearest-neighbour search with brute force."""

import math
from collections import defaultdict

import numpy as np
import pytest

from reeltone.llm import jobs
from reeltone.llm.lsh_forest import (
    HASH_BITS,
    LSHForest,
    ForestSettings,
    nearest_neighbours,
)
from reeltone.runtime import create_dataframe
from tests.support import read_rows


def recall(rows, vectors: dict[int, list[float]]) -> float:
    """Validate the structure and distances of the results, then return recall@10 against exact search."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    neighbours_by_query = defaultdict(list)
    for row in sorted(rows):
        neighbours_by_query[row.query_id].append((row.score, row.vec_id))
        assert (
            row.rank == len(neighbours_by_query[row.query_id])
            and row.vec_id != row.query_id
        )
        assert row.score == pytest.approx(
            math.dist(vectors[row.vec_id], vectors[row.query_id]), rel=1e-12
        )
    assert sorted(neighbours_by_query) == sorted(ids[ids % 100 == 0])
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        assert len(neighbours) == 10 and neighbours == sorted(neighbours)
        nearest_ids = ids[
            np.lexsort([ids, np.linalg.norm(matrix - vectors[query_id], axis=1)])
        ]
        hits += len(
            set(nearest_ids[nearest_ids != query_id][:10])
            & {vec_id for _, vec_id in neighbours}
        )
    return hits / (10 * len(neighbours_by_query))


def test_recall_on_sample_embeddings(spark, medium_tables):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_rows(medium_tables, "embeddings")
    }
    assert (
        recall(jobs.embedding_neighbours(spark, medium_tables).collect(), vectors)
        >= 0.9
    )


@pytest.mark.parametrize(
    "shape", ["no structure", "a third alike", "far from the origin", "many lengths"]
)
def test_recall_with_multiple_shards_and_query_blocks(spark, shape):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(2400, 24))
    if shape == "a third alike":
        matrix[::3] = matrix[0]
    elif shape == "far from the origin":
        matrix += 1000
    elif shape == "many lengths":
        matrix *= rng.lognormal(size=(2400, 1))
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_dataframe(
        spark, vectors.items(), "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    )
    input_df = vectors_df.union(vectors_df.limit(300)).selectExpr(
        "*", "1 AS id", "2 AS shard", "3 AS score"
    )
    settings = ForestSettings(shard_rows=1000, block_queries=10)
    neighbours_df = nearest_neighbours(
        input_df, input_df.filter("vec_id % 100 = 0"), settings=settings
    )
    assert recall(neighbours_df.collect(), vectors) >= 0.9


def test_selects_small_candidate_set_by_longest_prefix_on_clustered_vectors():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(100, 32)).repeat(40, axis=0) + 0.1 * rng.normal(
        size=(4000, 32)
    )
    forest = LSHForest(vectors, trees=16, seed=1)
    hashes = forest.hash(vectors)
    candidates = forest.candidates(hashes[7], forest.tuned_budget(10, 0.96, 48))
    prefix_lengths = np.array(
        [
            HASH_BITS - int(diff).bit_length()
            for diff in (hashes ^ hashes[7]).min(axis=1)
        ]
    )
    assert (
        10 < len(candidates) <= 200
        and prefix_lengths[candidates].min()
        > np.delete(prefix_lengths, candidates).max()
    )


def test_invalid_vectors_are_excluded(spark, odd_corpus, empty_corpus):
    actual = sorted(map(tuple, jobs.embedding_neighbours(spark, odd_corpus).collect()))
    assert actual == [
        (300, 1, 350, 0.0),
        (300, 2, 400, 1.0),
        (400, 1, 300, 1.0),
        (400, 2, 350, 1.0),
    ]
    assert jobs.embedding_neighbours(spark, empty_corpus).collect() == []
