"""Classification metrics for scored rows with a true `sentiment`, a `predicted` class and a `p_positive`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.functions.sentiment import CLASSES, POSITIVE


def is_correct() -> Column:
    return F.col("predicted") == F.col("sentiment")


def accuracy(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Return (n_rows, n_correct, accuracy), overall or per group. Accuracy is null if there are no predictions."""
    return scored.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_correct()).alias("n_correct"),
        F.avg(is_correct().cast("int")).alias("accuracy"),
    )


def accuracy_with_baseline(scored: DataFrame) -> DataFrame:
    """Return one row with the accuracy and the majority-class baseline accuracy (`majority_share`)."""
    majority_count = F.greatest(
        *(F.count_if(F.col("sentiment") == name) for name in CLASSES)
    )
    return scored.agg(
        F.count("*").alias("n_labelled"),
        F.count_if(is_correct()).alias("n_correct"),
        F.avg(is_correct().cast("int")).alias("accuracy"),
        F.try_divide(majority_count, F.count("*")).alias("majority_share"),
    )


def _confusion_counts(
    actual: Column, predicted: Column, weight: Column
) -> list[Column]:
    cells = {
        "tp": actual & predicted,
        "fp": ~actual & predicted,
        "fn": actual & ~predicted,
        "tn": ~actual & ~predicted,
    }
    return [
        F.coalesce(F.sum(F.when(cell, weight)), F.lit(0)).alias(name)
        for name, cell in cells.items()
    ]


def _rates(*metric_names: str) -> dict[str, Column]:
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    fractions = {
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
        "accuracy": (tp + tn, tp + fp + fn + tn),
    }
    return {name: F.try_divide(*fractions[name]) for name in metric_names}


def confusion(scored: DataFrame) -> DataFrame:
    """Return one-vs-rest confusion counts, precision, recall and F1 for each class."""
    class_structs = [
        F.struct(
            F.lit(name).alias("sentiment"),
            *_confusion_counts(
                F.col("sentiment") == name, F.col("predicted") == name, F.lit(1)
            ),
        )
        for name in CLASSES
    ]
    counts = scored.agg(F.array(*class_structs).alias("rows")).select(F.inline("rows"))
    return counts.withColumns(_rates("precision", "recall", "f1"))


def sweep_thresholds(scored: DataFrame) -> DataFrame:
    """Return confusion counts, precision, recall and accuracy at each decision threshold from 1% to 99%.

    A row is predicted positive if its probability is strictly above the threshold. Rows are pre-aggregated by the
    highest threshold they exceed, so the sweep itself processes only about 200 rows.
    """
    thresholds = F.sequence(F.lit(1), F.lit(99))
    nearest_pct = F.rint(F.col("p_positive") * 100)
    max_exceeded_pct = F.when(
        F.col("p_positive") > nearest_pct / 100, nearest_pct
    ).otherwise(nearest_pct - 1)
    histogram = scored.groupBy("sentiment", max_exceeded_pct.alias("cleared")).count()
    counts = _confusion_counts(
        F.col("sentiment") == POSITIVE,
        F.col("cleared") >= F.col("threshold_pct"),
        F.col("count"),
    )
    return (
        histogram.agg(F.collect_list(F.struct(*histogram.columns)).alias("bars"))
        .select(F.explode(thresholds).alias("threshold_pct"), "bars")
        .select("threshold_pct", F.inline_outer("bars"))
        .groupBy("threshold_pct")
        .agg(*counts)
        .withColumns(_rates("precision", "recall", "accuracy"))
    )
