"""Tests for streaming jobs under restarts, failures and out-of-order data."""

import itertools
import os
import random
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reeltone.operators.families import LOGISTIC, penalised_logistic
from reeltone.plans import corpus_sql, streams, streams_sql
from reeltone.plans.corpus import merge_feed_into_corpus
from reeltone.plans.inputs import (
    load_external_scorer,
    split_reviews,
    word_vector_examples,
)
from reeltone.sources.stored import StoredTable
from reeltone.sources.tables import read_cleaner, read_reviews, read_table, stream_table
from reeltone.streaming.backfill import replay
from reeltone.streaming.frequencies import DocumentFrequencies
from reeltone.streaming.job import STATE_DEFAULTS
from reeltone.streaming.scores import (
    AccuracyWatch,
    CurrentScores,
    DailySentiment,
    MessagePredictions,
)
from tests.made_up import BASE_TIMESTAMP
from tests.support import arrow_table, assert_matches_sql, parse_review_csv, read_rows

FILE_NUMBERS = itertools.count()


def write_stream_file(base_dir, table_name, rows):
    (base_dir / table_name).mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        base_dir / table_name / f"{next(FILE_NUMBERS)}.parquet",
    )


def crash_after_next_write(patch):
    """Inject a failure after a micro-batch is written to a table but before Spark commits it to the checkpoint."""
    original_add = StoredTable.add

    def add_then_crash(*args, **kwargs):
        original_add(*args, **kwargs)
        raise OSError("cluster lost")

    patch.setattr(StoredTable, "add", add_then_crash)


def create_job(job_class, spark, job_dir, tables_dir):
    if job_class is DocumentFrequencies:
        return job_class(spark, job_dir, read_cleaner(spark, tables_dir)).begin_with(
            read_reviews(spark, tables_dir)
        )
    return job_class(spark, job_dir, load_external_scorer(spark, tables_dir))


@pytest.mark.parametrize(
    ("kind", "names", "sql"),
    [
        (CurrentScores, ["review_feed"], streams_sql.CURRENT_SCORES),
        (DailySentiment, ["review_feed"], streams_sql.DAILY_SENTIMENT),
        (AccuracyWatch, ["review_feed", "late_labels"], streams_sql.DAILY_ACCURACY),
        (DocumentFrequencies, ["review_feed"], streams_sql.DOCUMENT_FREQUENCIES),
    ],
    ids=["current scores", "daily sentiment", "accuracy", "frequencies"],
)
def test_jobs_tolerate_out_of_order_data_and_crash(
    spark, awkward_tables, tmp_path, monkeypatch, kind, names, sql
):
    rows_by_table = {
        name: [tuple(row.values()) for row in read_rows(awkward_tables, name)]
        for name in names
    }
    for run_index in range(3):
        for name, rows in rows_by_table.items():
            write_stream_file(
                tmp_path, name, random.Random(1).sample(rows, len(rows))[run_index::3]
            )
        job = create_job(kind, spark, str(tmp_path / "job"), awkward_tables)
        inputs = [stream_table(spark, str(tmp_path / name), name) for name in names]
        if run_index == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="cluster lost"
            ):
                crash_after_next_write(patch)
                job.catch_up(*inputs)
        else:
            job.catch_up(*inputs)
    assert_matches_sql(job.result(), sql, awkward_tables)
    assert [spark.conf.get(key, None) for key in STATE_DEFAULTS] == [None] * len(
        STATE_DEFAULTS
    )


def test_review_edits_and_label_corrections_update_accuracy(
    spark, awkward_tables, tmp_path
):
    job = AccuracyWatch(
        spark, str(tmp_path / "job"), load_external_scorer(spark, awkward_tables)
    )
    day_one = BASE_TIMESTAMP
    day_two = BASE_TIMESTAMP + timedelta(days=1)
    write_stream_file(tmp_path, "review_feed", [])
    write_stream_file(tmp_path, "late_labels", [])
    inputs = [
        stream_table(spark, str(tmp_path / name), name)
        for name in ("review_feed", "late_labels")
    ]

    def ingest_and_get_accuracy(table_name, row):
        write_stream_file(tmp_path, table_name, [row])
        job.catch_up(*inputs)
        return [(row.labelled_day.day, row.accuracy) for row in job.result().collect()]

    assert ingest_and_get_accuracy("late_labels", (1, 7, day_one, "positive")) == []
    assert ingest_and_get_accuracy(
        "review_feed", (1, 7, None, day_one, day_one, "good")
    ) == [(1, 1.0)]
    assert ingest_and_get_accuracy(
        "review_feed", (2, 7, None, day_two, day_two, "bad")
    ) == [(1, 0.0)]
    assert ingest_and_get_accuracy("late_labels", (2, 7, day_two, "negative")) == [
        (2, 1.0)
    ]
    assert ingest_and_get_accuracy("late_labels", (3, 7, day_two, None)) == []


@pytest.mark.parametrize("folder", ["medium_tables", "awkward_tables", "empty_tables"])
def test_file_ingestion_counts_records_by_sentiment(spark, request, folder):
    tables = request.getfixturevalue(folder)
    records = [
        record
        for file in read_rows(tables, "review_files")
        for record in parse_review_csv(file["content"])[0]
    ]
    totals = Counter(s for _, s in records)
    null_counts = Counter(s for review, s in records if review is None)
    rows = streams.stream_ingest_files(spark, tables).collect()
    assert Counter(map(tuple, rows)) == Counter(
        (s, n, null_counts[s]) for s, n in totals.items()
    )


@pytest.mark.parametrize(
    "job", [streams.stream_ingest_files, streams.stream_daily_sentiment]
)
def test_backfill_is_idempotent_and_preserves_its_directory(
    spark, separable_tables, tmp_path, job
):
    first_run, second_run = (
        sorted(job(spark, separable_tables, str(tmp_path)).collect(), key=str)
        for _ in range(2)
    )
    assert first_run == second_run != [] and (tmp_path / "progress").exists()


def assert_same_scores(streamed_df, model, messages_df):
    expected = sorted(
        model.transform(
            messages_df.select("message_id", "review_id", "review").distinct()
        ).collect()
    )
    actual = sorted(streamed_df.collect())
    assert [(*row[:3], row.predicted) for row in actual] == [
        (*row[:3], row.predicted) for row in expected
    ]
    assert [row.p_positive for row in actual] == pytest.approx(
        [row.p_positive for row in expected]
    )


@pytest.mark.parametrize("folder", ["small_tables", "awkward_tables", "empty_tables"])
def test_streamed_scores_equal_batch_scores(spark, request, folder):
    tables = request.getfixturevalue(folder)
    examples = split_reviews(
        read_reviews(spark, tables), train_share=1.0
    ).with_hashed_tokens()
    model = examples.pipeline(examples.fit(penalised_logistic()))
    assert_same_scores(
        streams.stream_score_saved_model(spark, tables),
        model,
        read_table(spark, tables, "review_feed"),
    )


def test_messages_are_scored_before_deduplication(spark, separable_tables, tmp_path):
    examples = split_reviews(read_reviews(spark, separable_tables)).with_hashed_tokens()
    job = MessagePredictions(
        spark,
        str(tmp_path / "job"),
        examples.pipeline(examples.fit(penalised_logistic())),
    )
    prepared_df = job.prepare(stream_table(spark, str(tmp_path), "review_feed"))
    assert prepared_df.columns == job.result().columns


def test_default_model_can_score_a_stream(spark, separable_tables, tmp_path):
    examples = word_vector_examples(spark, separable_tables)
    model = examples.pipeline(examples.fit(LOGISTIC.estimator(max_iterations=3)))
    streamed_df = replay(
        MessagePredictions(spark, str(tmp_path), model),
        separable_tables,
        "review_feed",
        n_periods=3,
    )
    assert_same_scores(
        streamed_df, model, read_table(spark, separable_tables, "review_feed")
    )


def test_merge_feed_into_corpus_is_idempotent(spark, awkward_tables, tmp_path):
    merge_feed_into_corpus(spark, awkward_tables, str(tmp_path))
    rerun_df = merge_feed_into_corpus(spark, awkward_tables, str(tmp_path))
    assert_matches_sql(rerun_df, corpus_sql.MERGED_CORPUS, awkward_tables)
