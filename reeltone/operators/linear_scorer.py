"""Scoring with an externally trained linear model that has one weight per raw token and no intercept."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions.sentiment import classify_by_threshold, sigmoid
from reeltone.functions.tokens import raw_tokens
from reeltone.functions.vectors import is_finite
from reeltone.operators.lookup import LookupTable


class LinearScorer:
    """Scores texts with a (term, weight) table. Non-finite weights are ignored."""

    def __init__(self, term_weights: DataFrame):
        self.weights = LookupTable(
            term_weights.filter(is_finite(F.col("weight"))).select("term", "weight"),
            "term",
        )

    def score(self, df: DataFrame, text_col: str = "review") -> DataFrame:
        """Replace the text column with n_matched, score, p_positive and predicted.

        Exact duplicate rows, such as redelivered messages, produce a single result, so no separate shuffle is needed
        to deduplicate the texts.
        """
        documents = df.withColumn("terms", raw_tokens(F.col(text_col))).drop(text_col)
        totals = self.weights.summarise(
            documents,
            F.count("weight").alias("n_matched"),
            F.sum("weight").alias("score"),
        )
        score = F.coalesce(F.col("score") / F.col("copies"), F.lit(0.0))
        return totals.withColumns(
            {
                "n_matched": (F.col("n_matched") / F.col("copies")).cast("long"),
                "score": score,
                "p_positive": sigmoid(score),
                "predicted": classify_by_threshold(score, 0),
            }
        ).drop("copies")
