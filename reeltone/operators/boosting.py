"""Staged evaluation of a boosted model. Its first n trees are equivalent to a model trained for n rounds."""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions.sentiment import classify_by_threshold, log_loss
from reeltone.functions.splits import TEST, TRAIN


def with_round_scores(
    df: DataFrame, model: GBTClassificationModel, tree_counts: Sequence[int]
) -> DataFrame:
    """Add a `scores` array with the log-odds of 'positive' from the first n trees, for each n in `tree_counts`."""
    weights = model.treeWeights
    scored = model.transform(df)
    margins = {0: F.lit(0.0), len(weights): vector_to_array("rawPrediction")[1]}
    max_partial_trees = max((n for n in tree_counts if n < len(weights)), default=0)
    for i, tree in enumerate(model.trees[:max_partial_trees]):
        scored = tree.setPredictionCol(f"vote_{i}").transform(scored)
        margins[i + 1] = margins[i] + weights[i] * F.col(f"vote_{i}")
    # MLlib's margin is half the log-odds.
    return scored.select(
        *df.columns, F.array(*(2 * margins[n] for n in tree_counts)).alias("scores")
    )


def compute_learning_curve(
    df: DataFrame, model: Transformer, n_rounds: int
) -> DataFrame:
    """Compute (n_rounds, n_labelled, train_loss, test_loss, test_accuracy) for each round in a single pass.

    If no boosted model could be trained, every round is evaluated with a predicted probability of 0.5.
    """
    if isinstance(model, GBTClassificationModel):
        scored = with_round_scores(df, model, range(1, n_rounds + 1))
    else:
        scored = df.withColumn("scores", F.array_repeat(F.lit(0.0), n_rounds))
    loss = log_loss(F.col("score"), F.col("label"))
    is_correct = classify_by_threshold(F.col("score"), 0) == F.col("sentiment")
    round_metrics = (
        scored.select(
            "side",
            "sentiment",
            "label",
            F.posexplode_outer("scores").alias("id", "score"),
        )
        .groupBy("id")
        .agg(
            F.count("*").alias("n_labelled"),
            F.avg(F.when(F.col("side") == TRAIN, loss)).alias("train_loss"),
            F.avg(F.when(F.col("side") == TEST, loss)).alias("test_loss"),
            F.avg(F.when(F.col("side") == TEST, is_correct.cast("int"))).alias(
                "test_accuracy"
            ),
        )
    )
    all_rounds = (
        df.sparkSession.range(n_rounds)
        .join(round_metrics, "id", "left")
        .fillna({"n_labelled": 0})
    )
    return all_rounds.select(
        (F.col("id") + 1).cast("int").alias("n_rounds"), *round_metrics.columns[1:]
    )
