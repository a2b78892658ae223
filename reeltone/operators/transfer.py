"""Transfer learning: classifiers trained on review embeddings from external encoders."""

import logging
from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.functions.sentiment import is_labelled
from reeltone.functions.vectors import is_valid_vector
from reeltone.operators.examples import Examples
from reeltone.operators.families import LOGISTIC
from reeltone.runtime import (
    checkpoint,
    collect_at_most,
    run_concurrently,
    create_dataframe,
)

log = logging.getLogger(__name__)

MAX_ENCODERS = 1_000
SCORED_SCHEMA = "encoder STRING, review_id BIGINT, sentiment STRING, side STRING, p_positive DOUBLE, predicted STRING"


def classify_per_encoder(
    encodings: DataFrame, reviews: DataFrame, size: int
) -> DataFrame:
    """Fit one logistic regression per encoder on its valid embeddings of labelled reviews, and score them.

    If an encoder's training split is missing a class, no model is fitted and its rows get null scores.
    """
    spark = encodings.sparkSession
    labels = reviews.filter(is_labelled(F.col("sentiment"))).select(
        "review_id", "sentiment"
    )
    valid_encodings = encodings.filter(is_valid_vector(F.col("embedding"), size))
    labelled = checkpoint(
        valid_encodings.join(labels, "review_id").dropDuplicates(
            ["review_id", "encoder"]
        )
    )
    encoders = [
        name
        for (name,) in collect_at_most(
            labelled.select("encoder").distinct(), MAX_ENCODERS, "encoders"
        )
    ]

    def fit_and_score(encoder: str) -> DataFrame:
        features = labelled.filter(F.col("encoder") == encoder).withColumn(
            "features", array_to_vector("embedding")
        )
        examples = Examples.split(features.drop("embedding"), "review_id").laid_out()
        if not examples.can_learn:
            return examples.rows
        model = examples.fit(LOGISTIC.estimator())
        log.info(
            "Test accuracy with encoder %s: %s",
            encoder,
            examples.measure(model).accuracy,
        )
        return examples.scored(model)

    empty_df = create_dataframe(spark, [], SCORED_SCHEMA)
    results = run_concurrently(spark, fit_and_score, encoders)
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), results, empty_df
    ).select(empty_df.columns)
