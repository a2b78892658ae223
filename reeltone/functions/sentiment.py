"""The two sentiment classes, and how scores and probabilities map to them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NEGATIVE, POSITIVE = "negative", "positive"
CLASSES = (NEGATIVE, POSITIVE)


def is_labelled(sentiment: Column) -> Column:
    """Check whether the value exactly matches one of the two classes. Other spellings are not normalized."""
    return sentiment.isin(*CLASSES)


def encode_label(sentiment: Column, classes: Sequence[str] = CLASSES) -> Column:
    """Encode a class as a numeric training label: its index in `classes`, or -1 if not found."""
    return (
        F.array_position(F.lit(list(classes)).cast("array<string>"), sentiment) - 1
    ).cast("double")


def classify_by_threshold(value: Column, threshold: float) -> Column:
    """Return 'positive' for values strictly above the threshold, otherwise 'negative'."""
    return F.when(value > threshold, POSITIVE).otherwise(NEGATIVE)


def sigmoid(score: Column) -> Column:
    return 1 / (1 + F.exp(-score))


def log_loss(score: Column, label: Column) -> Column:
    """Compute the binary cross-entropy between `label` and `sigmoid(score)` in a numerically stable form."""
    negative_margin = score * (1 - 2 * label)
    return F.greatest(negative_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(negative_margin))
    )
