"""Split and featurize labelled text, then train and evaluate models on it."""

import logging
import math
from collections import Counter
from dataclasses import dataclass, field, replace

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reeltone.functions.cleaning import Cleaner
from reeltone.functions.sentiment import is_labelled, encode_label
from reeltone.functions.splits import (
    N_FOLDS,
    SEED,
    TEST,
    TRAIN,
    TRAIN_FRACTION,
    assign_fold,
    assign_split,
)
from reeltone.operators import metrics
from reeltone.operators.features import FeatureFitter
from reeltone.operators.hashing import NARROW_BUCKETS, build_hashing_tf
from reeltone.operators.ranking import with_record_keys
from reeltone.operators.stages import (
    ConstantClassifier,
    MulticlassPredictionDecoder,
    TermExtractor,
    TokenExtractor,
    BinaryPredictionDecoder,
    supports_streaming,
)
from reeltone.runtime import checkpoint, collect_at_most, task_count

log = logging.getLogger(__name__)

# Each training iteration has a fixed per-task overhead, so tasks must not be too small.
MIN_ROWS_PER_TASK = 30_000
MAX_ROWS_PER_TASK = 400_000
BASE_TASK_COUNT = 4
# Each regression task sends a dense gradient per iteration. Target this many rows per feature to amortize that cost.
ROWS_PER_FEATURE = 3
# Class names are treated as configuration: they are saved with the model, which holds weights for each class.
MAX_CLASSES = 10_000


@dataclass(frozen=True)
class Examples:
    """Labelled rows with their split (`side`) and `fold`, plus the pipeline stages applied so far.

    All fitting through this class uses only the training set, so test rows cannot leak into a model.
    """

    rows: DataFrame
    key: str
    sizes: Counter[tuple[int | None, str]]
    stages: tuple[Transformer, ...] = ()
    least_rows_per_task: int = MIN_ROWS_PER_TASK
    verdict: BinaryPredictionDecoder | MulticlassPredictionDecoder = field(
        default_factory=BinaryPredictionDecoder
    )

    @classmethod
    def split(
        cls,
        df: DataFrame,
        key: str,
        train_fraction: float = TRAIN_FRACTION,
        seed: int = SEED,
    ) -> "Examples":
        """Split rows labelled exactly 'positive' or 'negative' into training and test sets by their unique `key`."""
        return cls.of_dealt(
            _with_split_and_fold(
                df.filter(is_labelled(F.col("sentiment"))), key, train_fraction, seed
            ),
            key,
        )

    @classmethod
    def split_own_classes(
        cls,
        df: DataFrame,
        key: str,
        train_fraction: float = TRAIN_FRACTION,
        seed: int = SEED,
    ) -> "Examples":
        """Split rows with a non-null `sentiment`, using the sorted distinct training labels as the classes."""
        examples = cls.of_dealt(
            _with_split_and_fold(
                df.filter(F.col("sentiment").isNotNull()), key, train_fraction, seed
            ),
            key,
        )
        return replace(
            examples,
            verdict=MulticlassPredictionDecoder(sorted(examples.train_classes)),
        )

    @classmethod
    def split_records(
        cls,
        records: DataFrame,
        train_fraction: float = TRAIN_FRACTION,
        seed: int = SEED,
    ) -> "Examples":
        """Split (review, sentiment) records that have no key. Copies of a record are dealt one by one."""
        keyed = with_record_keys(
            records.filter(is_labelled(F.col("sentiment"))), "review", "record_key"
        )
        return cls.split(keyed, "record_key", train_fraction, seed)

    @classmethod
    def of_dealt(cls, split_df: DataFrame, key: str) -> "Examples":
        """Create an instance from labelled rows that already have `side` and `fold` columns."""
        counts_df = split_df.groupBy("fold", "sentiment").count()
        counts = collect_at_most(
            counts_df, MAX_CLASSES * (N_FOLDS + 1), "pairs of a class and a fold"
        )
        return cls(
            split_df,
            key,
            Counter({(fold, sentiment): n for fold, sentiment, n in counts}),
        )

    @property
    def classes(self) -> tuple[str, ...]:
        return self.verdict.classes

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("side") == TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("side") == TEST)

    @property
    def n_labelled(self) -> int:
        return self.sizes.total()

    @property
    def n_test(self) -> int:
        return sum(n for (fold, _), n in self.sizes.items() if fold is None)

    @property
    def n_train(self) -> int:
        return self.n_labelled - self.n_test

    @property
    def train_classes(self) -> set[str]:
        return {sentiment for fold, sentiment in self.sizes if fold is not None}

    @property
    def can_learn(self) -> bool:
        return len(self.train_classes) > 1

    @property
    def n_tasks(self) -> int:
        return task_count(self.n_train, self.least_rows_per_task, MAX_ROWS_PER_TASK)

    def few_tasks(self, rows_per_task: int) -> int:
        """Return a task count capped at `n_tasks`, for fits where even a small task sends a large aggregate."""
        return min(
            self.n_tasks, max(math.ceil(self.n_train / rows_per_task), BASE_TASK_COUNT)
        )

    @property
    def concurrent_fits(self) -> int:
        """The maximum number of concurrent fits, given that each holds a working copy of its training data."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return math.ceil(2 * cores * MAX_ROWS_PER_TASK / max(self.n_train, 1))

    @property
    def classes_by_frequency(self) -> list[str]:
        """The classes sorted by descending frequency, with ties broken by code point order."""
        return sorted(
            self.classes,
            key=lambda name: (
                -sum(n for (_, c), n in self.sizes.items() if c == name),
                name,
            ),
        )

    def keeping_text(self, output_col: str) -> "Examples":
        """Copy the review text to `output_col`, since the stages drop the original column."""
        return replace(self, rows=self.rows.withColumn(output_col, F.col("review")))

    def holding_out(self, fold: int) -> "Examples":
        """Split the training set again, holding out `fold` as the test set."""
        is_held_out = F.col("fold") == fold
        df = self.train.withColumn("side", F.when(is_held_out, TEST).otherwise(TRAIN))
        sizes = {
            (None if f == fold else f, sentiment): n
            for (f, sentiment), n in self.sizes.items()
            if f is not None
        }
        return replace(self, rows=df, sizes=Counter(sizes))

    def transformed(self, *stages: Transformer) -> "Examples":
        return replace(
            self,
            rows=PipelineModel(list(stages)).transform(self.rows),
            stages=(*self.stages, *stages),
        )

    def with_terms(self, cleaner: Cleaner) -> "Examples":
        """Replace the text with its terms and checkpoint them, since feature fitting reads them several times."""
        extracted = self.transformed(TermExtractor(cleaner))
        return replace(extracted, rows=checkpoint(extracted.rows))

    def with_features(
        self, fit_features: FeatureFitter, ordered: bool = True
    ) -> "Examples":
        """Fit feature stages on the training terms and apply them to both the training and test sets.

        A single fit without sampling does not need `ordered` rows. In that case, term features for a large corpus are
        computed lazily from the checkpointed terms, with no further shuffle or checkpoint.
        """
        stages = fit_features(self.train, self.key)
        featurized = self.transformed(*stages)
        if (
            ordered
            or self.n_tasks < BASE_TASK_COUNT
            or not supports_streaming(PipelineModel(stages))
        ):
            return featurized.laid_out()
        return replace(featurized, rows=featurized._labelled())

    def with_hashed_tokens(self, n_buckets: int = NARROW_BUCKETS) -> "Examples":
        """Featurize raw text as token counts per hash bucket. No fitting is required."""
        return self.transformed(
            TokenExtractor(), build_hashing_tf(n_buckets, output="features")
        ).laid_out()

    def laid_out(self, n_tasks: int | None = None) -> "Examples":
        """Checkpoint `features` and `label` in evenly sized partitions.

        Training row order depends only on the keys, so seeded samplers select the same rows on every run.
        """
        sorted_df = (
            self._labelled()
            .repartition(n_tasks or self.n_tasks, self.key)
            .sortWithinPartitions(self.key)
        )
        return replace(self, rows=checkpoint(sorted_df))

    def _labelled(self) -> DataFrame:
        # The metadata gives MLlib the number of classes, avoiding an extra scan.
        metadata = {"ml_attr": {"type": "nominal", "vals": list(self.classes)}}
        label = encode_label(F.col("sentiment"), self.classes).alias(
            "label", metadata=metadata
        )
        return self.rows.drop("terms", "counts", "label").select("*", label)

    def train_for(self, estimator: Estimator) -> DataFrame:
        """Return the training set, coalesced for regression on term features to amortize gradient transfer."""
        n_features = (
            self.rows.schema["features"].metadata.get("ml_attr", {}).get("num_attrs")
        )
        if n_features and isinstance(estimator, LogisticRegression):
            return self.train.coalesce(
                self.few_tasks(
                    min(ROWS_PER_FEATURE * n_features, 2 * MAX_ROWS_PER_TASK)
                )
            )
        return self.train

    def fit(self, estimator: Estimator) -> Transformer:
        if not self.can_learn:
            log.warning(
                "The train side holds only the classes %s; nothing can be learned.",
                sorted(self.train_classes),
            )
            return ConstantClassifier(
                float(not self.train_classes.isdisjoint(self.classes[1:]))
            )
        return estimator.fit(self.train_for(estimator))

    def scored(self, classifier: Transformer) -> DataFrame:
        """Score both splits, adding `predicted` and `p_positive` (or `p_predicted` for custom classes)."""
        return self.verdict.transform(classifier.transform(self.rows))

    def measure(self, classifier: Transformer) -> Row:
        """Return (n_rows, n_correct, accuracy) on the test set."""
        return metrics.accuracy(
            self.verdict.transform(classifier.transform(self.test))
        ).first()

    def confusion(self, classifier: Transformer) -> DataFrame:
        """Return per-class confusion counts, precision, recall and F1 on the test set."""
        return metrics.confusion(
            self.verdict.transform(classifier.transform(self.test))
        )

    def pipeline(self, classifier: Transformer) -> PipelineModel:
        """Build a pipeline from raw `review` text to `predicted`, with the same preprocessing as these rows."""
        return PipelineModel([*self.stages, classifier, self.verdict])


def _with_split_and_fold(
    df: DataFrame, key: str, train_fraction: float, seed: int
) -> DataFrame:
    split_df = df.withColumn("side", assign_split(F.col(key), train_fraction, seed))
    return split_df.withColumn(
        "fold", assign_fold(F.col(key), F.col("side"), seed=seed)
    )
