"""Tests for classifiers: held-out accuracy, NumPy reference checks, data leakage, persistence and degenerate inputs."""

import math
import re
import tracemalloc
from collections import Counter, defaultdict
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from reeltone.functions.cleaning import Cleaner
from reeltone.functions.splits import assign_split
from reeltone.operators import dense_network
from reeltone.operators.boosting import compute_learning_curve
from reeltone.operators.dense_network import DenseNetwork, Training
from reeltone.operators.families import BOOSTED, FAMILIES, FOREST, LOGISTIC
from reeltone.operators.features import (
    FEATURE_MODES,
    get_feature_fitter,
    fit_count_idf,
    fit_word_vectors,
)
from reeltone.operators.negative_sampling import SkipGram
from reeltone.plans import classification, corpus_sql, terms_sql
from reeltone.plans.inputs import split_reviews, term_examples, word_vector_examples
from reeltone.sources.tables import read_table
from tests import made_up
from tests.made_up import BASE_TIMESTAMP
from tests.support import held_out_accuracy, read_rows, run_sql, write_tables

SCORING_JOBS = [
    classification.classify_word_vectors,
    classification.classify_count_idf,
    classification.classify_hashed_idf,
    classification.classify_uncleaned,
    classification.train_tree,
    classification.train_forest,
    classification.train_boosted_trees,
    classification.train_dense_network,
]
REPORT_SIZES = {
    classification.boosting_round_curve: 20,
    classification.compare_models: 4,
    classification.compare_feature_modes: 6,
    classification.predict_sample_sentences: 2,
    classification.fit_logistic_weights: 5001,
    classification.retrain_on_new_labels: 2,
}


def name_of(job):
    return job.__name__


def labelled(tables_dir):
    reviews = read_rows(tables_dir, "reviews")
    return {
        row["review_id"]: row
        for row in reviews
        if row["sentiment"] in ("positive", "negative")
    }


def column_by_id(sql, tables_dir, column):
    return {
        row["review_id"]: row[column] for row in run_sql(sql, tables_dir).to_pylist()
    }


@pytest.fixture(scope="module")
def examples(spark, medium_tables):
    return word_vector_examples(spark, medium_tables)


@pytest.mark.parametrize("job", SCORING_JOBS, ids=name_of)
def test_job_learns_separable_corpus(spark, separable_tables, job):
    rows = job(spark, separable_tables).collect()
    reviews = labelled(separable_tables)
    splits = column_by_id(corpus_sql.SIDES, separable_tables, "side")
    assert sorted(row.review_id for row in rows) == sorted(reviews)
    assert held_out_accuracy(rows) >= 0.95

    score_by_text = {}
    for row in rows:
        assert (row.side, row.sentiment) == (
            splits[row.review_id],
            reviews[row.review_id]["sentiment"],
        )
        assert row.predicted == ("positive" if row.p_positive > 0.5 else "negative")
        first_score = score_by_text.setdefault(
            reviews[row.review_id]["review"], row.p_positive
        )
        assert row.p_positive == pytest.approx(first_score)


@pytest.mark.parametrize(
    "folder", ["empty_tables", "one_class_tables", "wordless_tables"]
)
@pytest.mark.parametrize(
    "job", [*SCORING_JOBS, classification.cross_validate_logistic], ids=name_of
)
def test_job_scores_every_review_in_degenerate_corpus(spark, request, job, folder):
    tables_dir = request.getfixturevalue(folder)
    assert sorted(row.review_id for row in job(spark, tables_dir).collect()) == sorted(
        labelled(tables_dir)
    )


@pytest.mark.parametrize("job", REPORT_SIZES, ids=name_of)
def test_report_has_expected_row_count_on_empty_input(spark, empty_tables, job):
    assert len(job(spark, empty_tables).collect()) == REPORT_SIZES[job]


@pytest.mark.parametrize("family", FAMILIES)
def test_accuracy_matches_mllib_evaluator(examples, family):
    model = examples.fit(FAMILIES[family].estimator())
    expected = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(
        model.transform(examples.test)
    )
    assert examples.measure(model).accuracy == pytest.approx(expected)
    assert expected >= 0.8


def test_logistic_probabilities_match_sigmoid_of_logits(examples):
    model = examples.fit(LOGISTIC.estimator(max_iterations=10))
    features = {row.review_id: row.features for row in examples.rows.collect()}
    for row in examples.scored(model).collect():
        logit = model.intercept + model.coefficients.dot(features[row.review_id])
        assert row.p_positive == pytest.approx(1 / (1 + math.exp(-logit)))


@pytest.mark.parametrize("mode", FEATURE_MODES)
def test_held_out_rows_do_not_leak_into_training(spark, separable_tables, mode):
    reviews_df = read_table(spark, separable_tables, "reviews")
    is_test = assign_split(F.col("review_id")) == "test"
    corrupted_df = reviews_df.withColumns(
        {
            "review": F.when(is_test, "great leak leak bad").otherwise(F.col("review")),
            "sentiment": F.when(is_test, "negative").otherwise(F.col("sentiment")),
        }
    )

    def score_train_split(corpus_df):
        featurized = (
            split_reviews(corpus_df)
            .with_terms(Cleaner())
            .with_features(FEATURE_MODES[mode])
        )
        scored_df = featurized.scored(
            featurized.fit(LOGISTIC.estimator(max_iterations=3))
        )
        return dict(
            scored_df.filter("side = 'train'")
            .select("review_id", "p_positive")
            .collect()
        )

    assert score_train_split(reviews_df) == pytest.approx(
        score_train_split(corrupted_df.repartition(3)), abs=1e-9
    )


def test_tree_probability_equals_leaf_positive_rate(spark, small_tables):
    rows_by_leaf = defaultdict(list)
    for row in classification.train_tree(spark, small_tables).collect():
        rows_by_leaf[row.leaf].append(row)
    assert 1 < len(rows_by_leaf) <= 32
    for rows in rows_by_leaf.values():
        positive_rate = np.mean(
            [row.sentiment == "positive" for row in rows if row.side == "train"]
        )
        assert [row.p_positive for row in rows] == pytest.approx(
            [positive_rate] * len(rows)
        )


def test_learning_curve_matches_model_fitted_with_fewer_trees(examples):
    full_model = examples.fit(BOOSTED.estimator(n_rounds=4))
    curve = {
        row.n_rounds: row
        for row in compute_learning_curve(examples.rows, full_model, 4).collect()
    }
    rows = examples.scored(examples.fit(BOOSTED.estimator(n_rounds=2))).collect()
    p_true = {
        split: [
            r.p_positive if r.sentiment == "positive" else 1 - r.p_positive
            for r in rows
            if r.side == split
        ]
        for split in ("train", "test")
    }
    expected = (
        2,
        len(rows),
        -np.log(p_true["train"]).mean(),
        -np.log(p_true["test"]).mean(),
        held_out_accuracy(rows),
    )
    assert tuple(curve[2]) == pytest.approx(expected)
    assert curve[4].train_loss < curve[1].train_loss


@pytest.mark.parametrize(
    "job",
    [classification.compare_models, classification.compare_feature_modes],
    ids=name_of,
)
def test_comparison_evaluates_all_candidates_on_same_reviews(
    spark, separable_tables, job
):
    splits = column_by_id(corpus_sql.SIDES, separable_tables, "side")
    labelled_splits = [splits[review_id] for review_id in labelled(separable_tables)]
    rows = job(spark, separable_tables).collect()
    assert len({row[:-4] for row in rows}) == REPORT_SIZES[job]
    for row in rows:
        assert (row.n_labelled, row.n_test) == (
            len(labelled_splits),
            labelled_splits.count("test"),
        )
        assert (
            row.accuracy == pytest.approx(row.n_correct / row.n_test)
            and row.accuracy >= 0.95
        )


def test_cross_validation_scores_each_train_review_once(spark, separable_tables):
    rows = classification.cross_validate_logistic(spark, separable_tables).collect()
    folds = column_by_id(corpus_sql.FOLDS, separable_tables, "fold")
    assert sorted(row.review_id for row in rows) == sorted(labelled(separable_tables))
    assert all(
        row.fold == folds[row.review_id]
        and (row.fold is None) == (row.predicted is None)
        for row in rows
    )
    assert (
        np.mean(
            [row.predicted == row.sentiment for row in rows if row.fold is not None]
        )
        >= 0.95
    )


def test_vocabulary_excludes_held_out_fold(spark, small_tables):
    split = term_examples(spark, small_tables).holding_out(2)
    train_terms = {term for row in split.train.collect() for term in row.terms}
    assert {row.fold for row in split.test.collect()} == {2}
    assert (split.n_train, split.n_test) == (split.train.count(), split.test.count())
    assert set(split.with_features(fit_count_idf).stages[1].vocabulary) == train_terms


def test_new_sentences_are_cleaned_like_training_text(spark, separable_tables):
    rows = classification.predict_sample_sentences(spark, separable_tables).collect()
    assert sorted((row.sentence, row.clean_text, row.predicted) for row in rows) == [
        ("I like this movie", "like movi", "positive"),
        ("It is so bad", "bad", "negative"),
    ]


def test_hashed_logistic_weights_are_near_optimal(spark, medium_tables):
    reviews = labelled(medium_tables)
    index_by_id = {review_id: index for index, review_id in enumerate(reviews)}
    counts = np.zeros((len(reviews), 5001))
    counts[:, 0] = 1
    for row in run_sql(terms_sql.HASHED_TOKEN_COUNTS, medium_tables).to_pylist():
        if row["review_id"] in index_by_id:
            counts[index_by_id[row["review_id"]], row["bucket"] + 1] = row["tf"]
    labels = np.array([row["sentiment"] == "positive" for row in reviews.values()])
    variance = counts.var(axis=0, ddof=1)

    def compute_objective(weights):
        logits = counts @ weights
        return (
            np.mean(np.logaddexp(0, logits) - labels * logits)
            + 0.005 * variance @ weights**2
        )

    optimal_weights = np.zeros(5001)
    for _ in range(7):
        p = 1 / (1 + np.exp(-counts @ optimal_weights))
        hessian = (counts.T * (p * (1 - p))) @ counts / len(p) + np.diag(
            0.01 * variance + 1e-12
        )
        optimal_weights -= np.linalg.solve(
            hessian,
            counts.T @ (p - labels) / len(p) + 0.01 * variance * optimal_weights,
        )

    rows = sorted(classification.fit_logistic_weights(spark, medium_tables).collect())
    buckets, n_reviews, weights = map(np.array, zip(*rows))
    assert buckets.tolist() == list(range(-1, 5000))
    assert n_reviews.tolist() == (counts > 0).sum(axis=0).tolist()
    assert not weights[1:][variance[1:] == 0].any()
    assert compute_objective(weights) <= 1.05 * compute_objective(optimal_weights)


def test_saved_model_scores_each_message_once(spark, separable_tables):
    rows = sorted(
        classification.score_with_saved_model(spark, separable_tables).collect()
    )
    texts = {
        row["message_id"]: row["review"]
        for row in read_rows(separable_tables, "review_feed")
    }
    assert [row.message_id for row in rows] == sorted(texts)
    *in_vocab, no_text, out_of_vocab = rows
    assert all(
        (r.predicted == "positive")
        == bool({"great", "good"} & set(texts[r[0]].split()))
        for r in in_vocab
    )
    assert (no_text.n_terms, out_of_vocab.n_terms, no_text.p_positive) == (
        0,
        1,
        out_of_vocab.p_positive,
    )


def test_retraining_evaluates_both_models_on_merged_test_split(spark, medium_tables):
    def count_by_split(corpus):
        sql = corpus_sql.SIDES.replace(
            "FROM reviews", f"FROM {corpus} WHERE sentiment IN ('positive', 'negative')"
        )
        return Counter(run_sql(sql, medium_tables)["side"].to_pylist())

    expected = {
        "old": count_by_split("reviews"),
        "new": count_by_split(f"({corpus_sql.MERGED_CORPUS})"),
    }
    rows = classification.retrain_on_new_labels(spark, medium_tables).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (name, counts.total(), counts["train"], expected["new"]["test"])
        for name, counts in expected.items()
    )
    assert all(row.accuracy >= 0.7 for row in rows)


def test_trains_one_classifier_per_encoder(spark, medium_tables):
    reviews = labelled(medium_tables)
    expected = {
        (row["encoder"], row["review_id"])
        for row in read_rows(medium_tables, "review_encodings")
        if row["review_id"] in reviews
        and np.isfinite(np.array(row["embedding"] or [], dtype=float)).sum() == 32
    }
    rows = classification.train_on_encodings(spark, medium_tables).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for encoder in {encoder for encoder, _ in expected}:
        assert (
            held_out_accuracy([row for row in rows if row.encoder == encoder]) >= 0.65
        )


def test_single_class_encoder_gets_null_scores(spark, tmp_path):
    reviews = made_up.make_separable_tables()["reviews"][:40]
    positive_ids = [review[0] for review in reviews if review[4] == "positive"]
    encodings = [(review_id, "one-sided", [0.0] * 32) for review_id in positive_ids * 2]
    encodings += [
        (0, "broken", None),
        (1, "broken", [1.0]),
        (2, "broken", [math.nan] * 32),
        (-1, "stray", [1.0] * 32),
    ]
    df = classification.train_on_encodings(
        spark, write_tables(tmp_path, reviews=reviews, review_encodings=encodings)
    )
    assert sorted(df.drop("side").collect()) == [
        ("one-sided", n, "positive", None, None) for n in positive_ids
    ]


def test_network_learns_dense_features_across_partitions(examples):
    partitioned = replace(examples, least_rows_per_task=300).laid_out()
    network = DenseNetwork(
        30, hidden=(64,), training=Training(batch_size=16, step=0.01)
    )
    assert partitioned.measure(partitioned.fit(network)).accuracy >= 0.8


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    layer_sizes = (5, 4, 3, 1)
    weights = rng.normal(size=len(dense_network._initial_weights(layer_sizes, seed=1)))
    inputs = rng.normal(size=(7, 5))
    labels = rng.integers(2, size=7).astype(float)

    def loss(params):
        logits = dense_network._forward(
            inputs, dense_network._unpack_layers(params, layer_sizes)
        )[2].ravel()
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    numeric = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(weights))
    ]
    analytic = dense_network._gradient(
        weights, layer_sizes, inputs, labels, keep=lambda shape: 1
    )
    np.testing.assert_allclose(analytic, numeric, atol=1e-6)


def test_unknown_feature_mode_raises():
    with pytest.raises(ValueError, match="bag_of_tricks"):
        get_feature_fitter("bag_of_tricks")


def test_forest_and_network_scores_are_independent_of_core_count(
    spark, small_tables, monkeypatch
):
    monkeypatch.setattr("reeltone.plans.classification.NETWORK_ROWS_PER_TASK", 30)
    scores = []
    for n_cores in (2, 7):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        terms = replace(term_examples(spark, small_tables), least_rows_per_task=30)
        examples = terms.with_features(
            partial(fit_word_vectors, settings=SkipGram(least_terms_per_task=2000))
        )
        forest_scores_df = examples.scored(examples.fit(FOREST.estimator()))
        rows = [
            *forest_scores_df.collect(),
            *classification.train_dense_network(spark, small_tables).collect(),
        ]
        scores.append(
            [
                p_positive
                for _, p_positive in sorted(
                    (row.review_id, row.p_positive) for row in rows
                )
            ]
        )
    assert examples.n_tasks == 4 and scores[0] == pytest.approx(scores[1], abs=1e-4)


def test_classify_uncleaned_learns_large_corpus_and_logs_accuracy(
    spark, large_tables, caplog
):
    caplog.set_level("INFO", "reeltone")
    accuracy = held_out_accuracy(
        classification.classify_uncleaned(spark, large_tables).collect()
    )
    (logged_accuracy,) = re.findall(r"Test accuracy of \w+: ([\d.]+)", caplog.text)
    assert accuracy >= 0.65 and float(logged_accuracy) == pytest.approx(accuracy)


def test_large_corpus_model_classifies_sample_sentences_correctly(spark, large_tables):
    predictions = sorted(
        classification.predict_sample_sentences(spark, large_tables).collect()
    )
    assert [row.predicted for row in predictions] == ["positive", "negative"]


@pytest.mark.parametrize("mode", ["count_idf", "hashed_idf"])
def test_sparse_logistic_fit_skips_checkpoint_and_uses_fewer_partitions(
    spark, small_tables, monkeypatch, mode
):
    terms = term_examples(spark, small_tables)
    terms = replace(terms, least_rows_per_task=terms.n_train // 8)
    estimator = LOGISTIC.estimator(max_iterations=3)
    ordered = terms.with_features(FEATURE_MODES[mode])
    monkeypatch.setattr(
        "reeltone.operators.examples.checkpoint",
        lambda df: pytest.fail("Features were stored."),
    )
    unordered = terms.with_features(FEATURE_MODES[mode], ordered=False)

    assert [
        ordered.train_for(e).rdd.getNumPartitions()
        for e in (estimator, FOREST.estimator())
    ] == [4, 8]
    assert unordered.train_for(estimator).rdd.getNumPartitions() <= 4
    assert sorted(unordered.rows.collect()) == sorted(ordered.rows.collect())
    actual = unordered.fit(estimator).coefficients
    expected = estimator.fit(ordered.train).coefficients
    np.testing.assert_allclose(actual.toArray(), expected.toArray(), atol=1e-9)


def test_cross_validation_on_large_corpus_does_not_checkpoint_folds(
    spark, separable_tables, monkeypatch
):
    terms = replace(term_examples(spark, separable_tables), least_rows_per_task=10)
    monkeypatch.setattr(classification, "term_examples", lambda *_: terms)
    monkeypatch.setattr(
        "reeltone.operators.examples.checkpoint",
        lambda df: pytest.fail("Features were stored."),
    )
    rows = classification.cross_validate_logistic(spark, separable_tables).collect()
    assert sorted(row.review_id for row in rows) == sorted(labelled(separable_tables))
    assert all((row.fold is None) == (row.predicted is None) for row in rows)
    assert (
        np.mean(
            [row.predicted == row.sentiment for row in rows if row.fold is not None]
        )
        >= 0.95
    )


def test_network_scores_large_batch_with_bounded_memory():
    widths = (1000, 64, 64, 1)
    weights = dense_network._initial_weights(widths, seed=1)
    indices = pa.array([[n % 999, 999] for n in range(5000)])
    values = pa.array([[1.0, n % 7] for n in range(5000)])
    layers = dense_network._unpack_layers(weights.astype(np.float64), widths)
    expected = dense_network._forward(
        dense_network._to_dense_matrix(indices, values, widths[0]), layers
    )[2].ravel()
    tracemalloc.start()
    try:
        logits, (_, peak) = (
            dense_network._log_odds(weights, widths, indices, values),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    np.testing.assert_allclose(logits, expected, atol=1e-12)
    assert peak < 8 << 20
