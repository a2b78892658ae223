"""Tests for word vector training, averaging, and nearest-neighbour search against a brute-force baseline."""

import random
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.ml.feature import Word2Vec

from reeltone.functions.matrices import matrix_to_lists
from reeltone.operators import negative_sampling, neighbours
from reeltone.operators.families import LOGISTIC
from reeltone.operators.features import fit_word_vectors
from reeltone.operators.word_vectors import (
    average_vectors,
    learn_word_vectors,
    train_by_hierarchical_softmax,
    vector_lookup,
)
from reeltone.plans.inputs import term_examples
from reeltone.plans.text_sql import explode_terms
from reeltone.runtime import checkpoint, create_dataframe
from tests.made_up import make_separable_records
from tests.support import run_sql

DOCUMENT_SCHEMA = "id INT, terms ARRAY<STRING>"


def l2_normalize(vectors):
    vectors = np.asarray(vectors, dtype=float)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def query_term_occurrences(tables_dir):
    return run_sql(
        f"FROM {explode_terms('reviews', 'review_id, sentiment')}", tables_dir
    ).to_pylist()


def test_out_of_vocabulary_terms_count_in_average_denominator(spark):
    vectors = create_dataframe(
        spark,
        [("a", [1.0, 2.0]), ("b", [3.0, 0.0])],
        "term STRING, vector ARRAY<FLOAT>",
    )
    documents = create_dataframe(
        spark, [(1, ["a", "b", "a", "?"])] * 3 + [(2, ["?"]), (3, [])], DOCUMENT_SCHEMA
    )
    averaged = average_vectors(documents, vector_lookup(vectors, 2), 2).collect()
    assert sorted(map(tuple, averaged)) == [
        (1, 4, 3, [1.25, 1.0]),
        (2, 1, 0, [0, 0]),
        (3, 0, 0, [0, 0]),
    ]


def test_distinct_documents_are_averaged_separately_without_key(spark):
    vectors = create_dataframe(
        spark, [("a", [1.0]), ("b", [3.0])], "term STRING, vector ARRAY<FLOAT>"
    )
    documents = create_dataframe(
        spark, [(["a"],), (["b"],), (["a", "b"],)], "terms ARRAY<STRING>"
    )
    averaged = average_vectors(documents, vector_lookup(vectors, 1), 1).collect()
    assert sorted(row.vector for row in averaged) == [[1.0], [2.0], [3.0]]


def make_separable_documents(spark, n):
    return create_dataframe(
        spark,
        enumerate(text.split() for text, _ in make_separable_records(n, seed=5)),
        DOCUMENT_SCHEMA,
    )


def test_vectors_are_independent_of_input_partitioning(spark):
    documents = make_separable_documents(spark, 200)
    expected, actual = (
        sorted(learn_word_vectors(checkpoint(documents.repartition(n)), "id").collect())
        for n in (1, 5)
    )
    assert expected == actual


def test_softmax_training_scans_documents_only_twice(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    documents = create_dataframe(
        spark, enumerate([["good", "film"]] * 20), DOCUMENT_SCHEMA
    )
    vocabulary = create_dataframe(
        spark, [("good", 20), ("film", 20)], "term STRING, term_count BIGINT"
    )
    tracked_df = documents.mapInArrow(count_rows, DOCUMENT_SCHEMA)
    assert (
        len(
            train_by_hierarchical_softmax(
                tracked_df, "id", vocabulary, negative_sampling.SkipGram()
            ).collect()
        )
        == 2
    )
    assert rows_read.value == 2 * 20


def test_softmax_training_does_not_split_long_documents(spark):
    terms = [f"word{n}" for n in random.Random(1).choices(range(40), k=2500)]
    documents = create_dataframe(spark, [(1, terms)], DOCUMENT_SCHEMA)

    def fit_mllib_vectors(max_length: int) -> dict:
        trainer = Word2Vec(
            vectorSize=30,
            minCount=2,
            seed=1,
            maxSentenceLength=max_length,
            inputCol="terms",
        )
        return {
            row.word: list(row.vector)
            for row in trainer.fit(documents).getVectors().collect()
        }

    rows = learn_word_vectors(
        documents, "id", trainer=train_by_hierarchical_softmax
    ).collect()
    assert (
        {row.term: row.vector for row in rows}
        == fit_mllib_vectors(2500)
        != fit_mllib_vectors(2499)
    )


@pytest.fixture(scope="module")
def topics(spark):
    """Synthetic documents on 30 topics, half labelled positive. Each topic has two synonyms that occur 20-194 times."""
    rng, rows = random.Random(1), []
    for topic, doc_index in product(range(30), range(400)):
        terms = [
            f"{rng.choice([topic, topic, 'any'])}:{rng.randrange(12)}"
            for _ in range(30)
        ]
        if doc_index < 2 * (20 + 6 * topic):
            terms[15] = f"synonym {topic} {doc_index % 2}"
        rows.append((len(rows), terms, "positive" if topic % 2 else "negative"))
    return checkpoint(
        create_dataframe(spark, rows, f"{DOCUMENT_SCHEMA}, sentiment STRING")
    )


@pytest.mark.parametrize("n_shards", [1, 8, 64])
def test_rare_synonyms_are_nearest_neighbours_across_shard_counts(
    topics, monkeypatch, n_shards
):
    monkeypatch.setattr(negative_sampling, "task_count", lambda *_: n_shards)
    rows = sorted(
        learn_word_vectors(topics, "id").filter("term LIKE 'synonym%'").collect()
    )
    vectors = l2_normalize([row.vector for row in rows])
    cosines = vectors @ vectors.T - 2 * np.eye(60)
    assert (
        list(cosines.argmax(axis=1)) == [i ^ 1 for i in range(60)]
        and cosines.max(axis=1).min() > 0.8
    )


def test_held_out_accuracy_is_stable_across_shard_counts(
    spark, large_tables, monkeypatch
):
    terms = term_examples(spark, large_tables)
    accuracies = []
    for n_shards in (1, 8, 64):
        monkeypatch.setattr(
            negative_sampling, "task_count", lambda *_, count=n_shards: count
        )
        examples = terms.with_features(fit_word_vectors)
        accuracies.append(examples.measure(examples.fit(LOGISTIC.estimator())).accuracy)
    assert min(accuracies) >= max(0.85, accuracies[0] - 0.01)


def test_multi_round_training_preserves_vocabulary_and_learns_similarity(
    spark, monkeypatch
):
    monkeypatch.setattr(negative_sampling, "MOST_TERMS_PER_SHARD", 10_000)
    monkeypatch.setattr(negative_sampling, "FIRST_WAVE_SHARDS", 1)
    rare_term_docs = create_dataframe(
        spark, [(-n, [f"rare{n}"] * 2) for n in range(1, 30)], DOCUMENT_SCHEMA
    )
    rows = learn_word_vectors(
        checkpoint(make_separable_documents(spark, 4000).union(rare_term_docs)), "id"
    ).collect()

    vectors = {row.term: l2_normalize(row.vector) for row in rows}
    assert len(rows) == len(vectors) == 15 + 29
    assert vectors["good"] @ vectors["great"] > vectors["good"] @ vectors["bad"] + 0.3


def compute_neighbour_recall(rows, vectors: dict, k=10) -> float:
    """Validate the structure of a neighbour table and return its recall@k against brute-force search."""
    index = {word: i for i, word in enumerate(vectors)}
    cosines = (
        l2_normalize(list(vectors.values())) @ l2_normalize(list(vectors.values())).T
    )
    np.fill_diagonal(cosines, -np.inf)
    k = min(k, len(vectors) - 1)
    kth_similarity = np.sort(cosines)[:, -k]

    assert sorted((row.word, row.rank) for row in rows) == [
        (w, r + 1) for w in sorted(vectors) for r in range(k)
    ]
    assert len({(row.word, row.neighbour) for row in rows}) == len(rows)
    assert sorted(rows) == sorted(
        rows, key=lambda row: (row.word, -row.similarity, row.neighbour)
    )
    np.testing.assert_allclose(
        [r.similarity for r in rows],
        [cosines[index[r.word], index[r.neighbour]] for r in rows],
    )
    return np.mean(
        [row.similarity >= kth_similarity[index[row.word]] - 1e-6 for row in rows]
    )


def make_synthetic_vectors(distribution: str) -> np.ndarray:
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 30))
    if distribution == "a third alike":
        vectors[:500] = vectors[0]
    elif distribution == "all alike":
        vectors[:] = vectors[0]
    elif distribution == "tight clusters and outliers":
        vectors[30:] = vectors[30 + rng.integers(4, size=1470)] + 0.001 * vectors[30:]
    return vectors.astype(np.float32)


@pytest.mark.parametrize(
    "shape",
    ["no clusters", "a third alike", "all alike", "tight clusters and outliers"],
)
def test_approximate_neighbours_maintain_recall_on_adversarial_vectors(
    spark, monkeypatch, shape
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 200)
    vectors = {
        f"word{n}": vector.tolist()
        for n, vector in enumerate(make_synthetic_vectors(shape))
    }
    vectors_df = create_dataframe(
        spark, vectors.items(), "word STRING, vector ARRAY<FLOAT>"
    )
    assert (
        compute_neighbour_recall(
            neighbours.approximate_neighbours(vectors_df, k=10).collect(), vectors
        )
        >= 0.9
    )


def train_synthetic_shard(n_documents: int, negatives: int = 5) -> tuple[pa.Table, int]:
    """Train one shard on random 100-term documents that include out-of-vocabulary terms.

    Return the embedding updates and the peak traced memory in bytes, which covers NumPy allocations.
    """
    rng = np.random.default_rng(1)
    words = pa.array([f"word{n}" for n in range(210)])
    term_ids = matrix_to_lists(rng.integers(len(words), size=(n_documents, 100)))
    terms = pa.ListArray.from_arrays(term_ids.offsets, words.take(term_ids.values))
    documents = pa.table(
        {
            "lot": rng.permutation(n_documents),
            "terms": terms,
            "shard": [0] * n_documents,
        }
    )
    vectors = matrix_to_lists(rng.random((200, 4), np.float32))
    model = pa.table({"term": words[:200], "vector": vectors, "context": vectors})
    settings = negative_sampling.SkipGram(size=4, negatives=negatives)
    tracemalloc.start()
    try:
        updates = negative_sampling._train_shard(
            documents, model, settings=settings, progress=(0, 1)
        )
        return updates, tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def measure_marginal_bytes_per_term(negatives: int) -> float:
    _, small_peak_bytes, large_peak_bytes = (
        train_synthetic_shard(n, negatives)[1] for n in (1, 2048, 6144)
    )
    return (large_peak_bytes - small_peak_bytes) / 409_600


def test_shard_training_uses_under_ten_bytes_per_term():
    assert measure_marginal_bytes_per_term(negatives=1) < 10


def test_shard_updates_are_independent_of_block_size(monkeypatch):
    single_block_updates, _ = train_synthetic_shard(50)
    monkeypatch.setattr(negative_sampling, "DOCUMENTS_PER_BLOCK", 7)
    assert train_synthetic_shard(50)[0] == single_block_updates


def test_negative_samples_do_not_increase_memory_per_term():
    assert measure_marginal_bytes_per_term(negatives=20) < 10


def test_each_shard_in_a_round_runs_in_a_separate_task(spark, monkeypatch):
    def encode_partition_id(documents, model, *, settings, progress):
        one_hot = matrix_to_lists(
            np.eye(settings.size, dtype=np.float32)[[TaskContext.get().partitionId()]]
        )
        return pa.table(
            {
                "term": ["film"],
                "seen": [1],
                "vector_change": one_hot,
                "context_change": one_hot,
            }
        )

    monkeypatch.setattr(negative_sampling, "_train_shard", encode_partition_id)
    settings = negative_sampling.SkipGram()
    shard_ids = range(10, 19)
    documents = spark.range(shard_ids.start, shard_ids.stop).selectExpr(
        "id AS lot", "array('film') AS terms"
    )
    vocabulary = create_dataframe(
        spark, [("film", 9)], "term STRING, term_count BIGINT"
    )
    model = negative_sampling._init_embeddings(vocabulary, settings)
    (row,) = negative_sampling._train_round(
        documents, model, settings, shard_ids, shard_ids.stop
    ).collect()
    assert np.count_nonzero(row.context) == len(shard_ids)


def test_materialized_rounds_have_one_file_per_task(spark):
    documents = spark.range(660, numPartitions=5).selectExpr(
        "id AS lot", "array('film') AS terms"
    )
    rounds = list(negative_sampling._schedule_rounds(33))
    assert len(rounds) > negative_sampling.MAX_PASSES
    for shard_ids, round_df in zip(
        rounds, negative_sampling._documents_by_round(documents, rounds), strict=True
    ):
        assert sorted(row.lot for row in round_df.collect()) == [
            key for key in range(660) if key % 33 in shard_ids
        ]
        assert len(set(round_df.selectExpr("input_file_name()").collect())) == 5


@pytest.mark.parametrize("size", [1, 2, 7, 30])
def test_updates_to_duplicate_row_indices_accumulate_in_order(size):
    rng = np.random.default_rng(1)
    row_indices = rng.integers(9, size=(4, 16))
    updates = rng.random((4, 16, size), np.float32) / 1000
    actual, expected = np.zeros((2, 10, size), np.float32)
    np.add.at(expected, row_indices, updates)
    negative_sampling._apply_updates(actual, row_indices, updates)
    np.testing.assert_array_equal(actual, expected)
