"""The four classifier families: default hyperparameters, tuning grids, and rules for reusing fitted models."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import product

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions.sentiment import sigmoid
from reeltone.functions.splits import SEED
from reeltone.operators.boosting import with_round_scores
from reeltone.operators.leaf_shares import (
    build_forest_with_counts,
    build_tree_with_counts,
    forest_probability,
    pruned_leaf_probabilities,
    array_literal,
)

Hyperparameters = dict[str, int | float | str]

TREE_DEFAULTS = {"max_depth": 5, "max_bins": 32, "min_gain": 0.0}
TREE_GRID = {"max_depth": (5, 10), "max_bins": (16, 32), "min_gain": (0.0, 0.01)}
IMPURITIES = ("gini", "entropy")
# Each bin of a node's histogram stores one double per class.
BIN_BYTES = 16


class ModelFamily(ABC):
    name: str
    defaults: Hyperparameters
    grid: dict[str, tuple]
    # Hyperparameters that act only as stopping criteria.
    limits: tuple[str, ...] = ()
    is_ensemble = False
    # Concurrent tasks per core that a grid search needs to keep cores busy between the stages of its fits.
    tasks_per_core = 2

    def estimator(self, **settings) -> Estimator:
        """Build an estimator from the default hyperparameters, overridden by `settings`."""
        return self._build(**(self.defaults | settings))

    def points(self) -> list[Hyperparameters]:
        """Return every combination in the grid, with the last hyperparameter varying fastest."""
        return [dict(zip(self.grid, values)) for values in product(*self.grid.values())]

    def course(self, settings: Hyperparameters) -> tuple:
        """Return a grouping key shared by settings that train identically until a stopping criterion is met."""
        return tuple(
            value for name, value in settings.items() if name not in self.limits
        )

    @abstractmethod
    def score_course(
        self,
        train_df: DataFrame,
        test_df: DataFrame,
        candidates: Sequence[Hyperparameters],
    ) -> DataFrame:
        """Add a `candidates` array to `test_df` with the positive-class probability under each candidate.

        All candidates must be complete hyperparameter sets with the same `course` key.
        """

    @abstractmethod
    def _build(self, **settings) -> Estimator: ...


def _tree_parameters(max_depth: int, max_bins: int, min_gain: float) -> dict:
    return {
        "maxDepth": max_depth,
        "maxBins": max_bins,
        "minInfoGain": min_gain,
        "seed": SEED,
    }


class LogisticRegressionFamily(ModelFamily):
    """Logistic regression with an intercept and an elastic-net penalty on standardised features."""

    name = "logistic"
    defaults = {"penalty": 0.0, "l1_share": 0.0, "max_iterations": 100}
    grid = {
        "penalty": (0.0, 0.5, 2.0),
        "l1_share": (0.0, 0.5, 1.0),
        "max_iterations": (50, 100, 200),
    }
    limits = ("max_iterations",)

    def _build(self, penalty, l1_share, max_iterations):
        # At aggregation depth 3, no task sums more than 100 gradients, even with a million partitions.
        return LogisticRegression(
            regParam=penalty,
            elasticNetParam=l1_share,
            maxIter=max_iterations,
            aggregationDepth=3,
        )

    def course(self, settings):
        """Return the grouping key, ignoring the L1 ratio when the penalty is zero and it has no effect."""
        return super().course(settings) if settings["penalty"] else ()

    def score_course(self, train_df, test_df, candidates):
        """Score the candidates, reusing a model for every lower iteration limit that it converged within."""
        scored, n_iterations = test_df, float("inf")
        for limit in sorted(
            {settings["max_iterations"] for settings in candidates}, reverse=True
        ):
            if n_iterations > limit:
                model = self.estimator(**candidates[0] | {"max_iterations": limit}).fit(
                    train_df
                )
                n_iterations = model.summary.totalIterations
                scored = model.transform(
                    scored.drop("rawPrediction", "probability", "prediction")
                )
            scored = scored.withColumn(
                f"within_{limit}", vector_to_array("probability")[1]
            )
        return scored.withColumn(
            "candidates",
            F.array(*(f"within_{s['max_iterations']}" for s in candidates)),
        )


class DecisionTreeFamily(ModelFamily):
    """A single decision tree."""

    name = "tree"
    defaults = TREE_DEFAULTS | {"min_node_share": 0.0, "impurity": "gini"}
    grid = TREE_GRID | {"min_node_share": (0.0, 0.49), "impurity": IMPURITIES}
    limits = ("max_depth", "min_gain")

    def _build(self, min_node_share, impurity, **tree_params):
        return DecisionTreeClassifier(
            minWeightFractionPerNode=min_node_share,
            impurity=impurity,
            **_tree_parameters(**tree_params),
        )

    def score_course(self, train_df, test_df, candidates):
        """Fit one tree with the loosest stopping criteria, then look up each candidate's probability by leaf index."""
        depths, gains = (
            [settings[name] for settings in candidates] for name in self.limits
        )
        loosest = candidates[0] | {"max_depth": max(depths), "min_gain": min(gains)}
        model = self.estimator(**loosest).setLeafCol("leaf").fit(train_df)
        root = build_tree_with_counts(model, train_df)
        leaf_probs = (
            pruned_leaf_probabilities(root, *limits, loosest["impurity"])
            for limits in zip(depths, gains)
        )
        probabilities = F.array(
            *(array_literal(probs)[F.col("leaf").cast("int")] for probs in leaf_probs)
        )
        return model.transform(test_df).withColumn("candidates", probabilities)


class RandomForestFamily(ModelFamily):
    """Trees fitted on bootstrap samples, with a random subset of the features at each split.

    Trees grow level by level, so a shallow forest is a truncated deep one. Every other hyperparameter changes the
    random sampling and requires a separate fit.
    """

    name = "forest"
    defaults = TREE_DEFAULTS | {"n_trees": 20, "impurity": "gini"}
    grid = TREE_GRID | {"n_trees": (20, 60), "impurity": IMPURITIES}
    limits = ("max_depth",)
    is_ensemble = True

    def _build(self, n_trees, impurity, **tree_params):
        # For deep trees, caching each row's node ID is cheaper than shipping and traversing the trees at every level.
        caching = {
            "cacheNodeIds": tree_params["max_depth"] > TREE_DEFAULTS["max_depth"],
            "checkpointInterval": -1,
        }
        return RandomForestClassifier(
            numTrees=n_trees,
            impurity=impurity,
            **caching,
            **_tree_parameters(**tree_params),
        )

    def score_course(self, train_df, test_df, candidates):
        """Fit the deepest forest and, where possible, score shallower candidates by pruning its trees."""
        deepest = max(candidates, key=lambda settings: settings["max_depth"])
        model = self.estimator(**deepest).setLeafCol("leaves").fit(train_df)
        roots = (
            build_forest_with_counts(train_df.sparkSession, model)
            if len(candidates) > 1
            else []
        )
        scored = model.transform(test_df)
        probabilities = []
        for index, settings in enumerate(candidates):
            if settings == deepest:
                probabilities.append(vector_to_array("probability")[1])
            elif (
                self._last_level_bytes(settings, model.numFeatures)
                <= model.getMaxMemoryInMB() << 20
            ):
                probabilities.append(
                    forest_probability(
                        roots, vector_to_array("leaves"), settings["max_depth"]
                    )
                )
            else:
                candidate_model = (
                    self.estimator(**settings)
                    .setProbabilityCol(f"probability_{index}")
                    .fit(train_df)
                )
                scored = candidate_model.transform(
                    scored.drop("rawPrediction", "prediction")
                )
                probabilities.append(
                    vector_to_array(candidate_model.getProbabilityCol())[1]
                )
        return scored.withColumn("candidates", F.array(*probabilities))

    @staticmethod
    def _last_level_bytes(settings: Hyperparameters, n_features: int) -> float:
        """Estimate the size of the last level's histograms in bytes.

        Above its memory limit, MLlib trains a level in batches, which changes the random sampling.
        """
        n_nodes = settings["n_trees"] * 2 ** (settings["max_depth"] - 1)
        return (
            n_nodes
            * math.ceil(math.sqrt(n_features))
            * settings["max_bins"]
            * BIN_BYTES
        )


class GradientBoostingFamily(ModelFamily):
    """Gradient-boosted trees with logistic loss."""

    name = "boosted"
    defaults = TREE_DEFAULTS | {"n_rounds": 20, "step_size": 0.1}
    grid = TREE_GRID | {"n_rounds": (10, 20), "step_size": (0.1, 0.2)}
    limits = ("n_rounds",)
    is_ensemble = True
    tasks_per_core = 4

    def _build(self, n_rounds, step_size, **tree_params):
        # Each task receives all trees since the last checkpoint, and deserialising deep trees dominates its run time.
        checkpointing = (
            {"checkpointInterval": 2}
            if tree_params["max_depth"] > TREE_DEFAULTS["max_depth"]
            else {}
        )
        return GBTClassifier(
            maxIter=n_rounds,
            stepSize=step_size,
            **checkpointing,
            **_tree_parameters(**tree_params),
        )

    def score_course(self, train_df, test_df, candidates):
        """Fit once with the most boosting rounds, then score each candidate with the first `n_rounds` trees."""
        model = self.estimator(
            **max(candidates, key=lambda settings: settings["n_rounds"])
        ).fit(train_df)
        scored = with_round_scores(
            test_df, model, [settings["n_rounds"] for settings in candidates]
        )
        return scored.withColumn("candidates", F.transform("scores", sigmoid))


LOGISTIC = LogisticRegressionFamily()
FOREST = RandomForestFamily()
BOOSTED = GradientBoostingFamily()
TREE = DecisionTreeFamily()
FAMILIES = {family.name: family for family in (LOGISTIC, FOREST, BOOSTED, TREE)}


def penalised_logistic() -> Estimator:
    """Build the logistic regression for hashed raw tokens, with a small L2 penalty and a low iteration limit."""
    return LOGISTIC.estimator(penalty=0.01, max_iterations=20)
