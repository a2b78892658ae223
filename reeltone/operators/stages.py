"""MLlib pipeline stages for applying and saving cleaning, featurization and classification as one `PipelineModel`.

Column flow between stages: review -> terms -> features -> probability -> p_positive and predicted.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.functions.cleaning import Cleaner
from reeltone.functions.sentiment import CLASSES
from reeltone.functions.tokens import raw_tokens
from reeltone.operators.word_vectors import average_vectors, vector_lookup

WORKING_COLUMNS = (
    "terms",
    "counts",
    "features",
    "label",
    "rawPrediction",
    "probability",
    "prediction",
)


class Stage(Transformer, MLReadable, MLWritable):
    """Base transformer that saves its `settings` as JSON and its optional `table` as Parquet."""

    table: DataFrame | None = None

    def settings(self) -> dict:
        """Return the keyword arguments, excluding `table`, that `restore` needs to rebuild this stage."""
        return {}

    @classmethod
    def restore(cls, **kwargs) -> "Stage":
        return cls(**kwargs)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        metadata = {
            "settings": self.stage.settings(),
            "has_table": self.stage.table is not None,
        }
        DefaultParamsWriter.saveMetadata(
            self.stage, path, self.sparkSession, extraMetadata=metadata
        )
        if self.stage.table is not None:
            self.stage.table.write.parquet(f"{path}/data")


class _StageReader(MLReader):
    def __init__(self, kind: type[Stage]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> Stage:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        table_kwargs = (
            {"table": self.sparkSession.read.parquet(f"{path}/data")}
            if metadata["has_table"]
            else {}
        )
        return self.kind.restore(**metadata["settings"], **table_kwargs)


def _with_terms(df: DataFrame, terms: Column) -> DataFrame:
    return (
        df.withColumn("terms", terms)
        .drop("review")
        .withColumn("n_terms", F.size("terms").cast("long"))
    )


def with_probability(df: DataFrame, p_positive: Column) -> DataFrame:
    """Add a binary `probability` vector in the format that MLlib classifiers produce."""
    return df.withColumn(
        "probability", array_to_vector(F.array(1 - p_positive, p_positive))
    )


class TermExtractor(Stage):
    """Replaces `review` with its cleaned `terms` and their count `n_terms`."""

    def __init__(self, cleaner: Cleaner):
        super().__init__()
        self.cleaner = cleaner

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return _with_terms(dataset, self.cleaner.terms(F.col("review")))

    def settings(self) -> dict:
        if any(callable(step) for step in self.cleaner.steps):
            raise ValueError("Only named cleaning steps can be saved with a model.")
        return {
            "stop_words": sorted(self.cleaner.stop_words),
            "steps": list(self.cleaner.steps),
            "min_length": self.cleaner.min_length,
            "dropped_tokens": sorted(self.cleaner.dropped_tokens),
        }

    @classmethod
    def restore(cls, **cleaning) -> "TermExtractor":
        return cls(Cleaner(**cleaning))


class TokenExtractor(Stage):
    """Replaces `review` with its nonempty raw tokens as `terms` and their count `n_terms`."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return _with_terms(dataset, raw_tokens(F.col("review")))


class MeanWordVector(Stage):
    """Replaces `terms` with `features`, the mean of their vectors in a (term, vector) lookup table.

    Out-of-vocabulary terms count as zero vectors. Identical rows are deduplicated, so documents should have a key.
    """

    def __init__(self, table: DataFrame, size: int):
        super().__init__()
        self.table = table
        self.size = size
        self.vectors = vector_lookup(table, size)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        averaged = average_vectors(dataset, self.vectors, self.size)
        return averaged.withColumn("features", array_to_vector("vector")).drop(
            "vector", "n_known"
        )

    def settings(self) -> dict:
        return {"size": self.size}


class ConstantClassifier(Stage):
    """Predicts the same probability for every row. Used as a fallback when the training data is missing a class."""

    def __init__(self, p_positive: float):
        super().__init__()
        self.p_positive = p_positive

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_probability(dataset, F.lit(self.p_positive))

    def settings(self) -> dict:
        return {"p_positive": self.p_positive}


class BinaryPredictionDecoder(Stage):
    """Converts `probability` to `p_positive` and the `predicted` class name, and drops intermediate columns."""

    def __init__(self, classes: Sequence[str] = CLASSES, threshold: float = 0.5):
        super().__init__()
        self.classes = tuple(classes)
        self.threshold = threshold

    def _transform(self, dataset: DataFrame) -> DataFrame:
        negative, positive = self.classes
        return (
            dataset.withColumn("p_positive", vector_to_array("probability")[1])
            .withColumn(
                "predicted",
                F.when(F.col("p_positive") > self.threshold, positive).otherwise(
                    negative
                ),
            )
            .drop(*WORKING_COLUMNS)
        )

    def settings(self) -> dict:
        return {"classes": list(self.classes), "threshold": self.threshold}


class MulticlassPredictionDecoder(Stage):
    """Converts a multiclass `probability` vector to the `predicted` class name and its probability `p_predicted`."""

    def __init__(self, classes: Sequence[str]):
        super().__init__()
        self.classes = tuple(classes)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probabilities = vector_to_array("probability")
        class_names = F.lit(list(self.classes)).cast("array<string>")
        argmax = F.array_position(probabilities, F.array_max(probabilities)).cast("int")
        output_cols = {
            "predicted": F.try_element_at(class_names, argmax),
            "p_predicted": F.array_max(probabilities),
        }
        return dataset.withColumns(output_cols).drop(*WORKING_COLUMNS)

    def settings(self) -> dict:
        return {"classes": list(self.classes)}


def get_prediction_columns(scored: DataFrame) -> list[str]:
    """Return the names of the probability and class columns added by either the binary or the multiclass decoder."""
    return [
        name
        for name in ("p_positive", "p_predicted", "predicted")
        if name in scored.columns
    ]


def supports_streaming(model: PipelineModel) -> bool:
    """Return whether the model can transform a stream directly. Averaging word vectors is a batch-only aggregation."""
    return not any(isinstance(stage, MeanWordVector) for stage in model.stages)
