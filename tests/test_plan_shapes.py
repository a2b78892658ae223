"""Tests for shuffles, broadcasts and scans in the physical plans used for large corpora."""

import re

import pytest
from pyspark.sql import functions as F

from reeltone.operators import keywords
from reeltone.operators.lookup import LookupTable
from reeltone.operators.negative_sampling import SkipGram, train_by_negative_sampling
from reeltone.operators.ranking import with_record_keys
from reeltone.plans import cleaning, corpus, scoring, terms
from reeltone.plans.inputs import review_terms
from reeltone.runtime import checkpoint
from tests.support import physical_plan


@pytest.fixture(autouse=True)
def as_if_large(monkeypatch, session_setting):
    """Simulate a large corpus by disabling scan repartitioning and automatic broadcast joins."""
    monkeypatch.setattr("reeltone.sources.tables.spread", lambda scan, key: scan)
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def nodes_of(capsys):
    def get_plan_nodes(df, node_type=""):
        df.explain("formatted")
        nodes = capsys.readouterr().out.split("\n\n")[1:]
        return [
            node for node in nodes if re.search(rf"^\(\d+\) {node_type}", node, re.M)
        ]

    return get_plan_nodes


@pytest.mark.parametrize(
    "job", [corpus.class_counts, corpus.index_labels, corpus.split_train_test]
)
def test_label_jobs_prune_review_column(spark, small_tables, job):
    assert "review#" not in physical_plan(job(spark, small_tables))


def test_label_filter_is_pushed_down(spark, small_tables):
    assert "PushedFilters: [In(sentiment" in physical_plan(
        scoring.scorer_accuracy(spark, small_tables)
    )


@pytest.mark.parametrize(
    "job", [terms.film_keywords, terms.top_terms_per_class, scoring.worst_errors]
)
def test_top_n_jobs_apply_partial_limit_before_shuffle(spark, small_tables, job):
    assert re.search(
        r"WindowGroupLimit .* Partial", physical_plan(job(spark, small_tables))
    )


def test_long_frequent_key_is_detected_as_hot_key(spark, monkeypatch):
    monkeypatch.setattr("reeltone.operators.lookup.BROADCAST_BYTES", 2000)
    words_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, repeat('x', 300), string(id)) AS word"
    )
    lookup = LookupTable(words_df.distinct(), "word")
    assert not lookup.is_small and [
        row.word for row in lookup._hot_keys(words_df).collect()
    ] == ["x" * 300]


def test_record_key_assignment_does_not_shuffle_text(spark):
    records_df = spark.range(100).selectExpr(
        "string(id % 70) AS review", "'positive' AS sentiment"
    )
    plan = physical_plan(with_record_keys(records_df, "review", "key"))
    assert not re.search("Exchange hashpartitioning|Window", plan)


def test_record_keys_are_unchanged_when_duplicates_exceed_broadcast_limit(
    spark, monkeypatch
):
    columns = "string(IF(id % 3 = 0, 0, id % 901)) AS review", "id % 2 AS sentiment"
    records_df = spark.range(3000, numPartitions=7).selectExpr(*columns)
    broadcast_rows = sorted(with_record_keys(records_df, "review", "key").collect())
    monkeypatch.setattr("reeltone.operators.lookup.BROADCAST_BYTES", 2000)
    assert (
        sorted(with_record_keys(records_df, "review", "key").collect())
        == broadcast_rows
    )
    assert len({row.key for row in broadcast_rows}) == 3000


def test_word_vector_training_shuffles_documents_once_without_broadcast(
    spark, small_tables, nodes_of
):
    docs_df = checkpoint(review_terms(spark, small_tables, "review_id"))
    counts_df = (
        docs_df.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("term_count"))
    )
    settings = SkipGram(least_terms_per_task=5000)
    vectors_df = train_by_negative_sampling(
        docs_df, "review_id", checkpoint(counts_df), settings
    )
    # Both branches of the plan reference the same exchange, which Spark runs once and reuses.
    shuffles = {
        re.sub(r"#\d+|\(\d+\)|plan_id=\d+", "", node)
        for node in nodes_of(vectors_df, "Exchange")
    }
    assert sum("terms" in shuffle for shuffle in shuffles) == 1
    assert nodes_of(vectors_df, "Broadcast") == []
    vectors_df.collect()
    assert "ReusedExchange [lot" in physical_plan(vectors_df)


def test_keyword_aggregation_bounds_partition_size_for_skewed_group(spark, monkeypatch):
    film_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 5 > 0 THEN id % 97 END AS film"
    df = spark.range(2000, numPartitions=1).selectExpr(
        film_expr, "array(string(id), string(id % 13), 'a') AS terms"
    )
    expected = sorted(keywords.group_keywords(df, "film", 5).collect())
    monkeypatch.setattr(keywords, "LEAST_DOCUMENTS_PER_TASK", 100)
    assert sorted(keywords.group_keywords(df, "film", 5).collect()) == expected
    partition_sizes = (
        keywords._group_statistics(df, "film")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        max(row["count"] for row in partition_sizes)
        < sum(row["count"] for row in partition_sizes) / 4
    )


def test_word_vector_updates_are_shuffled_as_floats(spark, nodes_of):
    docs_df = spark.range(10).selectExpr("id", "array('good', 'film') AS terms")
    vocabulary_df = spark.range(1).selectExpr(
        "explode(array('good', 'film')) AS term", "10L AS term_count"
    )
    shuffles = nodes_of(
        train_by_negative_sampling(docs_df, "id", vocabulary_df, SkipGram()), "Exchange"
    )
    assert sum("vector_change#" in shuffle for shuffle in shuffles) == 1
    assert not any("sum#" in shuffle for shuffle in shuffles)
