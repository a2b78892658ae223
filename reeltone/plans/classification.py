"""Jobs that train classifiers on the corpus, evaluate them on held-out reviews, and run inference."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import product
from statistics import fmean

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltone.functions.cleaning import NO_CLEANING
from reeltone.functions.splits import N_FOLDS, TEST
from reeltone.operators.boosting import compute_learning_curve
from reeltone.operators.corpus import apply_changes, build_changelog, latest_changes
from reeltone.operators.dense_network import DenseNetwork
from reeltone.operators.examples import Examples
from reeltone.operators.families import (
    BOOSTED,
    FAMILIES,
    FOREST,
    LOGISTIC,
    TREE,
    penalised_logistic,
)
from reeltone.operators.features import (
    FEATURE_MODES,
    fit_count_idf,
    fit_counts,
    fit_hashed_idf,
    fit_word_vectors,
)
from reeltone.operators.hashing import NARROW_BUCKETS, bucket_document_frequencies
from reeltone.operators.stages import get_prediction_columns
from reeltone.operators.transfer import classify_per_encoder
from reeltone.plans.inputs import split_reviews, term_examples, word_vector_examples
from reeltone.plans.terms import NETWORK_TERMS
from reeltone.runtime import run_concurrently, create_dataframe, create_scratch_folder
from reeltone.sources.models import load_model, save_model
from reeltone.sources.stored import publish
from reeltone.sources.tables import (
    read_cleaner,
    read_messages,
    read_reviews,
    read_table,
)

log = logging.getLogger(__name__)

SAMPLE_SENTENCES = ("I like this movie", "It is so bad")
ENCODING_SIZE = 32
# The network does far more work per row than the other models, so it benefits from smaller tasks.
NETWORK_ROWS_PER_TASK = 1_500
METRICS_SCHEMA = "n_test BIGINT, n_correct BIGINT, accuracy DOUBLE"


def _fit_and_score(examples: Examples, estimator: Estimator) -> DataFrame:
    """Fit on the training split, log the test accuracy, and score both splits."""
    model = examples.fit(estimator)
    metrics = examples.measure(model)
    log.info(
        "Test accuracy of %s: %s on %d reviews",
        type(estimator).__name__,
        metrics.accuracy,
        metrics.n_rows,
    )
    return examples.scored(model)


def _classify(examples: Examples, estimator: Estimator) -> DataFrame:
    return _fit_and_score(examples, estimator).select(
        "review_id", "sentiment", "n_terms", "side", "p_positive", "predicted"
    )


def classify_word_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Classify cleaned reviews with logistic regression on mean word vectors. This is the default job."""
    return _classify(word_vector_examples(spark, tables), LOGISTIC.estimator())


def classify_count_idf(spark: SparkSession, tables: str) -> DataFrame:
    """Classify reviews with logistic regression on TF-IDF features over the training vocabulary."""
    examples = term_examples(spark, tables).with_features(fit_count_idf, ordered=False)
    return _classify(examples, LOGISTIC.estimator())


def classify_hashed_idf(spark: SparkSession, tables: str) -> DataFrame:
    """Classify reviews with logistic regression on hashed TF-IDF features."""
    examples = term_examples(spark, tables).with_features(fit_hashed_idf, ordered=False)
    return _classify(examples, LOGISTIC.estimator())


def classify_uncleaned(spark: SparkSession, tables: str) -> DataFrame:
    """Run the default job with cleaning disabled."""
    tokenized = split_reviews(read_reviews(spark, tables)).with_terms(NO_CLEANING)
    return _classify(tokenized.with_features(fit_word_vectors), LOGISTIC.estimator())


def train_tree(spark: SparkSession, tables: str) -> DataFrame:
    """Train a decision tree on mean word vectors, and return each review's prediction and leaf index."""
    scored = _fit_and_score(
        word_vector_examples(spark, tables), TREE.estimator().setLeafCol("leaf")
    )
    leaf = F.col("leaf").cast("int") if "leaf" in scored.columns else F.lit(0)
    return scored.select(
        "review_id", "sentiment", "side", leaf.alias("leaf"), "p_positive", "predicted"
    )


def train_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Train a random forest of 20 trees on mean word vectors, and score the reviews."""
    return _classify(word_vector_examples(spark, tables), FOREST.estimator()).drop(
        "n_terms"
    )


def train_boosted_trees(spark: SparkSession, tables: str) -> DataFrame:
    """Train 20 gradient-boosted trees on mean word vectors, and score the reviews."""
    return _classify(word_vector_examples(spark, tables), BOOSTED.estimator()).drop(
        "n_terms"
    )


def boosting_round_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Return the loss and accuracy after each boosting round, to help choose the number of trees."""
    examples = word_vector_examples(spark, tables)
    return compute_learning_curve(
        examples.rows, examples.fit(BOOSTED.estimator()), BOOSTED.defaults["n_rounds"]
    )


def train_dense_network(spark: SparkSession, tables: str) -> DataFrame:
    """Train a neural network with two hidden layers of 512 units on counts of the 1,000 most frequent terms."""
    tokenized = replace(
        term_examples(spark, tables), least_rows_per_task=NETWORK_ROWS_PER_TASK
    )
    return _classify(
        tokenized.with_features(partial(fit_counts, size=NETWORK_TERMS)),
        DenseNetwork(NETWORK_TERMS),
    )


def train_on_encodings(spark: SparkSession, tables: str) -> DataFrame:
    """Train one logistic regression per external encoder on its review embeddings."""
    encodings = read_table(spark, tables, "review_encodings")
    return classify_per_encoder(
        encodings, read_table(spark, tables, "reviews"), ENCODING_SIZE
    )


def compare_models(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the test accuracy of the four classifier families on the same features."""
    examples = word_vector_examples(spark, tables)

    def evaluate(family: str) -> tuple:
        return (
            family,
            examples.n_labelled,
            *examples.measure(examples.fit(FAMILIES[family].estimator())),
        )

    rows = run_concurrently(spark, evaluate, FAMILIES)
    return create_dataframe(
        spark, rows, f"model STRING, n_labelled BIGINT, {METRICS_SCHEMA}"
    )


def compare_feature_modes(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the test accuracy of logistic regression across feature modes, with and without cleaning."""
    raw_examples = split_reviews(read_reviews(spark, tables))
    tokenized = {
        True: raw_examples.with_terms(read_cleaner(spark, tables)),
        False: raw_examples.with_terms(NO_CLEANING),
    }

    def evaluate(config: tuple[str, bool]) -> tuple:
        mode, is_cleaned = config
        examples = tokenized[is_cleaned].with_features(
            FEATURE_MODES[mode], ordered=False
        )
        return (
            mode,
            is_cleaned,
            examples.n_labelled,
            *examples.measure(examples.fit(LOGISTIC.estimator())),
        )

    rows = run_concurrently(
        spark, evaluate, product(FEATURE_MODES, tokenized), raw_examples.concurrent_fits
    )
    return create_dataframe(
        spark,
        rows,
        f"feature_mode STRING, cleaned BOOLEAN, n_labelled BIGINT, {METRICS_SCHEMA}",
    )


def cross_validate_logistic(spark: SparkSession, tables: str) -> DataFrame:
    """Return out-of-fold predictions for training reviews, refitting the vocabulary, IDF weights and model per fold."""
    tokenized = term_examples(spark, tables)

    def evaluate_fold(fold: int) -> tuple[float | None, DataFrame]:
        examples = tokenized.holding_out(fold).with_features(
            fit_count_idf, ordered=False
        )
        model = examples.fit(LOGISTIC.estimator())
        return examples.measure(model).accuracy, examples.scored(model).filter(
            F.col("side") == TEST
        )

    accuracies, held_out = zip(
        *run_concurrently(
            spark, evaluate_fold, range(N_FOLDS), tokenized.concurrent_fits
        )
    )
    valid_accuracies = [accuracy for accuracy in accuracies if accuracy is not None]
    log.info(
        "Fold accuracies: %s, with mean %s",
        accuracies,
        fmean(valid_accuracies) if valid_accuracies else None,
    )
    all_reviews = reduce(DataFrame.unionByName, held_out).unionByName(
        tokenized.test, allowMissingColumns=True
    )
    return all_reviews.select(
        "review_id", "sentiment", "fold", "p_positive", "predicted"
    )


def classify_sentences(
    spark: SparkSession, model: PipelineModel, sentences: Sequence[str]
) -> DataFrame:
    """Return the probability and predicted class for each distinct input sentence."""
    input_df = create_dataframe(
        spark,
        [(text, text) for text in dict.fromkeys(sentences)],
        "sentence STRING, review STRING",
    )
    scored = model.transform(input_df)
    return scored.select("sentence", *get_prediction_columns(scored))


def predict_sample_sentences(
    spark: SparkSession, tables: str, sentences: Sequence[str] = SAMPLE_SENTENCES
) -> DataFrame:
    """Train the default model on the corpus and classify the given sentences."""
    examples = word_vector_examples(spark, tables)
    predictions = classify_sentences(
        spark, examples.pipeline(examples.fit(LOGISTIC.estimator())), sentences
    )
    clean_text = read_cleaner(spark, tables).clean(F.col("sentence"))
    return predictions.select(
        "sentence", clean_text.alias("clean_text"), "p_positive", "predicted"
    )


def fit_logistic_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the regularized model on all labelled reviews and return its weights for 5,000 hash buckets.

    Bucket -1 holds the intercept.
    """
    examples = split_reviews(
        read_reviews(spark, tables), train_share=1.0
    ).with_hashed_tokens()
    model = examples.fit(penalised_logistic())
    is_fitted = isinstance(model, LogisticRegressionModel)
    coefficients = (
        [model.intercept, *model.coefficients.toArray()]
        if is_fitted
        else [0.0] * (NARROW_BUCKETS + 1)
    )
    weights = create_dataframe(
        spark, enumerate(coefficients, start=-1), "bucket INT, weight DOUBLE"
    )
    bucket_stats = weights.join(
        bucket_document_frequencies(examples.rows, "features"), "bucket", "left"
    )
    return bucket_stats.select(
        "bucket", F.coalesce("doc_freq", F.lit(0)).alias("n_reviews"), "weight"
    )


def score_messages(messages: DataFrame, model_path: str, output: str) -> DataFrame:
    """Classify each distinct message using only a saved model, and publish the predictions."""
    model = load_model(messages.sparkSession, model_path)
    key_cols = ["message_id", "review_id"]
    scored = model.transform(messages.select(*key_cols, "review")).dropDuplicates(
        key_cols
    )
    return publish(
        scored.select(*key_cols, "n_terms", *get_prediction_columns(scored)), output
    )


def score_with_saved_model(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train and save the default model, then reload it to classify the feed."""
    output_dir = output or create_scratch_folder(spark, "saved-model")
    examples = word_vector_examples(spark, tables)
    save_model(
        spark,
        examples.pipeline(examples.fit(LOGISTIC.estimator())),
        f"{output_dir}/model",
    )
    return score_messages(
        read_messages(spark, tables), f"{output_dir}/model", f"{output_dir}/predictions"
    )


def retrain_on_new_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the hashed logistic model before and after merging the feed and late labels, on the same test set."""
    reviews = read_reviews(spark, tables)
    changes = build_changelog(
        read_table(spark, tables, "review_feed"),
        read_table(spark, tables, "late_labels"),
    )
    corpora = [reviews, apply_changes(reviews, latest_changes(changes))]
    baseline, updated = run_concurrently(
        spark, lambda corpus: split_reviews(corpus).with_hashed_tokens(), corpora
    )

    def evaluate(candidate: tuple[str, Examples]) -> tuple:
        name, examples = candidate
        return (
            name,
            examples.n_labelled,
            examples.n_train,
            *updated.measure(examples.fit(penalised_logistic())),
        )

    rows = run_concurrently(spark, evaluate, [("old", baseline), ("new", updated)])
    return create_dataframe(
        spark,
        rows,
        f"model STRING, n_labelled BIGINT, n_train BIGINT, {METRICS_SCHEMA}",
    )
