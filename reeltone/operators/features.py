"""Feature extraction modes. Each fits the stages that transform `terms` into `features`, on training documents only."""

from collections.abc import Callable

from pyspark.ml import Transformer
from pyspark.ml.feature import IDF
from pyspark.sql import DataFrame

from reeltone.operators.hashing import WIDE_BUCKETS, build_hashing_tf
from reeltone.operators.negative_sampling import SkipGram
from reeltone.operators.stages import MeanWordVector
from reeltone.operators.vocabulary import (
    VOCABULARY_SIZE,
    rank_vocabulary,
    vectorizer_for,
)
from reeltone.operators.word_vectors import learn_word_vectors

FeatureFitter = Callable[[DataFrame, str], list[Transformer]]


def fit_word_vectors(
    documents: DataFrame, key: str, settings: SkipGram = SkipGram()
) -> list[Transformer]:
    """Fit stages for dense features: the mean of each document's learned word vectors."""
    return [MeanWordVector(learn_word_vectors(documents, key, settings), settings.size)]


def fit_counts(
    documents: DataFrame, key: str, size: int = VOCABULARY_SIZE
) -> list[Transformer]:
    """Fit stages for sparse features: raw counts of the `size` most frequent terms."""
    return [vectorizer_for(rank_vocabulary(documents, size), output="features")]


def _fit_idf_stages(vectorizer: Transformer, documents: DataFrame) -> list[Transformer]:
    if documents.isEmpty():
        return [vectorizer.setOutputCol("features")]
    return [
        vectorizer,
        IDF(inputCol="counts", outputCol="features").fit(
            vectorizer.transform(documents)
        ),
    ]


def fit_count_idf(
    documents: DataFrame, key: str, size: int = VOCABULARY_SIZE
) -> list[Transformer]:
    """Fit stages for sparse features: TF-IDF over vocabulary terms."""
    return _fit_idf_stages(vectorizer_for(rank_vocabulary(documents, size)), documents)


def fit_hashed_idf(
    documents: DataFrame, key: str, n_buckets: int = WIDE_BUCKETS
) -> list[Transformer]:
    """Fit stages for sparse features: TF-IDF over hash buckets."""
    return _fit_idf_stages(build_hashing_tf(n_buckets), documents)


FEATURE_MODES: dict[str, FeatureFitter] = {
    "word_vectors": fit_word_vectors,
    "count_idf": fit_count_idf,
    "hashed_idf": fit_hashed_idf,
}
DEFAULT_MODE = "word_vectors"


def get_feature_fitter(mode: str) -> FeatureFitter:
    if mode not in FEATURE_MODES:
        raise ValueError(
            f"Unknown feature mode {mode!r}; choose from {list(FEATURE_MODES)}."
        )
    return FEATURE_MODES[mode]
