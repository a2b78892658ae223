"""Tests for sketch accuracy against exact counts, train/test splits, folds and row numbering."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reeltone.functions.splits import assign_fold, assign_split
from reeltone.operators import metrics
from reeltone.operators.ranking import number_rows, with_record_keys
from reeltone.plans import corpus
from reeltone.runtime import create_dataframe
from tests.support import read_rows

DATASET_FIXTURES = ["medium_tables", "awkward_tables", "empty_tables"]


def read_review_tokens(tables_dir, sentiment=None):
    reviews = [
        row
        for row in read_rows(tables_dir, "reviews")
        if sentiment in (None, row["sentiment"])
    ]
    return [re.findall(r"[^ \t-\r]+", (row["review"] or "").lower()) for row in reviews]


@pytest.mark.parametrize("folder", DATASET_FIXTURES)
def test_approx_vocabulary_size_is_within_tolerance(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    rows_by_scope = {
        row.scope: row
        for row in corpus.approx_vocabulary_size(spark, tables_dir).collect()
    }
    assert set(rows_by_scope) == {"all", "positive", "negative"}
    for scope, row in rows_by_scope.items():
        documents = read_review_tokens(tables_dir, None if scope == "all" else scope)
        counts = Counter(token for tokens in documents for token in tokens)
        assert (row.n_reviews, row.n_tokens) == (len(documents), counts.total())
        assert abs(row.distinct_tokens - len(counts)) <= 0.03 * len(counts)


@pytest.mark.parametrize("folder", DATASET_FIXTURES)
def test_approx_frequent_tokens_finds_all_heavy_hitters(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    counts = Counter(
        token for tokens in read_review_tokens(tables_dir) for token in tokens
    )
    total = counts.total()
    stop_words = {row["word"] for row in read_rows(tables_dir, "stop_words")}
    rows = corpus.approx_frequent_tokens(spark, tables_dir).collect()

    assert len({row.token for row in rows}) == len(rows)
    assert {row.token for row in rows} >= {
        token for token, n in counts.items() if n >= 0.001 * total
    }
    for row in rows:
        assert counts[row.token] >= 0.0005 * total
        assert abs(row.estimated_count - counts[row.token]) <= 0.0005 * total
        assert (row.n_tokens, row.is_stop_word) == (total, row.token in stop_words)


@pytest.mark.parametrize("folder", DATASET_FIXTURES)
def test_approx_length_quantiles_are_within_rank_tolerance(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    lengths = {
        name: [len(doc) for doc in read_review_tokens(tables_dir, name)]
        for name in ("positive", "negative")
    }
    rows = corpus.approx_length_quantiles(spark, tables_dir).collect()
    assert len(rows) == 5 * sum(map(bool, lengths.values()))
    for row in rows:
        class_lengths = lengths[row.sentiment]
        assert row.n_reviews == len(class_lengths) and row.n_tokens in class_lengths
        assert (
            100 * sum(n < row.n_tokens for n in class_lengths) / len(class_lengths)
            <= row.pct + 0.5
        )
        assert (
            100 * sum(n <= row.n_tokens for n in class_lengths) / len(class_lengths)
            >= row.pct - 0.5
        )


def get_split_assignments(ids_df, seed=1):
    split_df = ids_df.withColumn("side", assign_split(F.col("id"), seed=seed))
    return set(
        map(
            tuple,
            split_df.withColumn(
                "fold", assign_fold(F.col("id"), F.col("side"), seed=seed)
            ).collect(),
        )
    )


def test_splits_and_folds_have_expected_sizes(spark):
    n = 20_000
    sizes = Counter(
        (split, fold)
        for _, split, fold in get_split_assignments(spark.range(0, 10 * n, 10))
    )
    n_train = n - sizes.pop(("test", None))
    assert abs(n_train - 0.7 * n) <= 2 * math.sqrt(n)
    assert set(sizes) == {("train", fold) for fold in range(5)}
    assert all(
        abs(size - n_train / 5) <= 2 * math.sqrt(n_train) for size in sizes.values()
    )


def test_splits_and_folds_depend_only_on_key_and_seed(spark):
    baseline = get_split_assignments(spark.range(500, numPartitions=1))
    assert baseline < get_split_assignments(spark.range(1000).repartition(7))
    assert baseline != get_split_assignments(spark.range(500), seed=2)


def test_row_numbers_are_global_across_partitions(spark, session_setting):
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = number_rows(
        spark.range(1000).repartition(5), [(F.col("id") % 3).desc(), "id"], "place"
    )
    assert dict(numbered_df.collect()) == {
        n: i for i, n in enumerate(sorted(range(1000), key=lambda n: -(n % 3)))
    }


def test_record_keys_are_unique_and_independent_of_partitioning(spark):
    records = [("spam", "positive")] * 200 + [
        ("spam", "negative"),
        ("spam", None),
        (None, None),
        ("null", "x"),
    ] * 9
    df = create_dataframe(spark, records, "review STRING, sentiment STRING")
    expected, actual = (
        set(map(tuple, with_record_keys(df.repartition(n), "review", "key").collect()))
        for n in (1, 7)
    )
    assert expected == actual
    assert len({key for key, *_ in actual}) == len(records)
    assert Counter(row[1:] for row in actual) == Counter(records)


def test_accuracy_matches_hand_computed_value(spark):
    pairs = (
        [("positive", "positive")] * 4
        + [("negative", "negative")] * 2
        + [("negative", "positive")]
    )
    actual = metrics.accuracy(
        create_dataframe(spark, pairs, "sentiment STRING, predicted STRING")
    ).first()
    assert tuple(actual) == (7, 6, pytest.approx(6 / 7))
