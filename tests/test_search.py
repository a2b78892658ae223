"""Tests for grid search: parameter order, tree pruning and checkpointing of boosted trees."""

import json
from dataclasses import replace

import pytest
from reeltone.operators.families import BOOSTED, FOREST, LOGISTIC, TREE
from reeltone.operators.features import FEATURE_MODES
from reeltone.plans.inputs import term_examples, word_vector_examples

SMALL_GRIDS = {
    LOGISTIC: {
        "penalty": (0.0, 0.5),
        "l1_share": (0.0, 1.0),
        "max_iterations": (2, 12),
    },
    TREE: {"max_depth": (2, 4), "min_node_share": (0.0, 0.49)},
    FOREST: {"max_depth": (2,), "n_trees": (3, 5)},
    BOOSTED: {"max_depth": (2,), "n_rounds": (1, 3)},
}


@pytest.fixture
def small_grids(monkeypatch):
    for family, grid in SMALL_GRIDS.items():
        monkeypatch.setattr(family, "grid", grid)


@pytest.fixture(scope="module")
def examples(spark, small_tables):
    return word_vector_examples(spark, small_tables)


def test_last_grid_parameter_varies_fastest():
    assert [tuple(params.values()) for params in LOGISTIC.points()[2:4]] == [
        (0.0, 0.0, 200),
        (0.0, 0.5, 50),
    ]


@pytest.mark.parametrize(
    ("mode", "impurity"), [("word_vectors", "entropy"), ("count_idf", "gini")]
)
def test_pruned_tree_matches_tree_trained_with_same_limits(
    spark, small_tables, mode, impurity
):
    featurized = term_examples(spark, small_tables).with_features(FEATURE_MODES[mode])
    limits = [
        {"max_depth": max_depth, "min_gain": min_gain}
        for max_depth in (0, 2, 10)
        for min_gain in (0.0, 0.06)
    ]
    candidates = [TREE.defaults | limit | {"impurity": impurity} for limit in limits]
    scored_df = TREE.score_course(featurized.train, featurized.rows, candidates)
    scores_by_id = dict(scored_df.select("review_id", "candidates").collect())
    for index, params in enumerate(candidates):
        for row in featurized.scored(
            featurized.fit(TREE.estimator(**params))
        ).collect():
            assert (scores_by_id[row.review_id][index] > 0.5) == (
                row.predicted == "positive"
            )


def test_deep_boosting_checkpoints_without_changing_model(examples):
    estimator = BOOSTED.estimator(max_depth=10, n_rounds=4)
    assert estimator.getCheckpointInterval() == 2
    models = [
        examples.fit(estimator.copy().setCheckpointInterval(interval))
        for interval in (2, -1)
    ]
    assert (
        models[0].toDebugString.splitlines()[1:]
        == models[1].toDebugString.splitlines()[1:]
    )
