"""Filter out documents whose text statistics are outliers for their language and source.

The text is read once and never shuffled; only its statistics are. Everything runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltone.llm.frames import (
    KeyedTable,
    fingerprint,
    build_row_flags,
    stored,
    drop_flagged_rows,
)
from reeltone.llm.robust_covariance import (
    chi_square_quantile,
    estimate_bytes,
    fit_estimates,
    squared_distance,
)
from reeltone.llm.text_statistics import text_statistics

# Each statistic gets a variance-stabilizing transform and is scaled so that a difference of 1 is negligible.
FEATURES = (
    "ln(word_chars / n_words) / 0.08",
    "asin(sqrt(n_symbols / word_chars)) / 0.04",
    "asin(sqrt(n_capital_words / n_words)) / 0.08",
    "asin(sqrt(n_bare_words / n_words)) / 0.07",
    "asin(sqrt(n_dup_lines / n_lines)) / 0.12",
    "asin(sqrt(n_echo_words / n_words)) / 0.06",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the two base rules, and outlier detection settings for the documents that pass them.

    Each estimate is fitted on the most concentrated `support` fraction of a population with at least `least_population`
    distinct documents. The distance threshold gives a false positive rate of `false_alarms` on normally distributed data.
    Short texts have noisier statistics, so the squared distance threshold doubles for a text of `noisy_words` words.
    """

    least_words: int = 10
    most_repeated_percent: int = 20
    support: float = 0.6
    least_population: int = 50
    false_alarms: float = 1e-5
    noisy_words: int = 15

    def __post_init__(self):
        if not (
            0.5 <= self.support < 1
            and 0 < self.false_alarms < 1
            and self.least_words >= 1
        ):
            raise ValueError(
                "The support must lie in [0.5, 1), false alarms in (0, 1), and one word is the least."
            )


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return doc_id, the `text_statistics` fields, base_failed, kept and the Mahalanobis `distance` for each row.

    Each document is compared with its (language, source) group, falling back to its language and then to the whole
    corpus when there are too few documents. If the corpus is also too small, only the base rules apply and the distance
    is null. It is also null for documents that fail the base rules. A null language or source is a separate grouping
    value, and null or empty text fails. Texts are deduplicated before fitting so that duplicates cannot bias the
    estimate; distinct texts all count, even with equal statistics. Duplicate input rows each get an output row. Only
    doc_id, text, lang and source are read.
    """
    return _compute_verdicts(documents, rules).drop("row_key")


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all columns unchanged."""
    rejection_flags = build_row_flags(
        _compute_verdicts(documents, rules), F.when(~F.col("kept"), True)
    )
    return drop_flagged_rows(documents, _row_key(), rejection_flags)


def _row_key() -> Column:
    return fingerprint("doc_id", "lang", "source", F.xxhash64("text"))


def _compute_verdicts(documents: DataFrame, rules: QualityRules) -> DataFrame:
    counts_df = documents.select(
        "doc_id",
        "lang",
        "source",
        _row_key().alias("row_key"),
        F.xxhash64("text").alias("text_key"),
        text_statistics(F.col("text")).alias("counts"),
    )
    stats_df = stored(counts_df, "statistics").select("*", "counts.*")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.most_repeated_percent * F.col(
        "n_words"
    )
    stats_df = stats_df.withColumn(
        "base_failed", (F.col("n_words") < rules.least_words) | is_repetitive
    )
    stats_df = stats_df.withColumn(
        "point", F.expr(f"IF(base_failed, NULL, array({', '.join(FEATURES)}))")
    )

    n_features = len(FEATURES)
    estimate_lookup = KeyedTable(
        _fit_group_estimates(stats_df, rules),
        "group",
        "n_documents",
        estimate_bytes(n_features),
    )
    joined_df = estimate_lookup.attach(
        stats_df, fingerprint("lang", "source"), "estimate", F.col("row_key")
    )
    threshold = chi_square_quantile(1 - rules.false_alarms, n_features) * (
        1 + rules.noisy_words / F.col("n_words")
    )
    return joined_df.withColumn(
        "squared", squared_distance("point", "estimate", n_features)
    ).select(
        "doc_id",
        "counts.*",
        "base_failed",
        F.when(F.col("base_failed"), False)
        .when(F.col("squared") > threshold, False)
        .otherwise(True)
        .alias("kept"),
        F.sqrt(F.abs("squared")).alias("distance"),
        "row_key",
    )


def _fit_group_estimates(stats_df: DataFrame, rules: QualityRules) -> DataFrame:
    """For each (language, source) group, return the estimate of the most specific population with enough documents."""
    population_keys = F.array(
        fingerprint("lang", "source"),
        fingerprint("lang", F.lit(0)),
        fingerprint(F.lit(0), F.lit(0)),
    )
    members_df = stats_df.filter("NOT base_failed").select(
        F.explode(population_keys).alias("population"), "text_key", "point"
    )
    points_df = stored(members_df.distinct().drop("text_key"), "points")
    estimates_df = fit_estimates(
        points_df, len(FEATURES), rules.support, rules.least_population
    )

    groups_df = stats_df.groupBy("lang", "source").agg(
        F.count("*").alias("n_documents")
    )
    candidates_df = groups_df.select(
        population_keys[0].alias("group"),
        "n_documents",
        F.posexplode(population_keys).alias("level", "wider"),
    )
    estimate_lookup = KeyedTable(
        estimates_df, "population", "n_points", estimate_bytes(len(FEATURES))
    )
    joined_df = estimate_lookup.attach(
        candidates_df, F.col("wider"), "estimate", F.col("group")
    )
    most_specific_estimate = F.min_by(
        "estimate", F.when(F.col("estimate").isNotNull(), F.col("level"))
    )
    selected_df = joined_df.groupBy("group", "n_documents").agg(
        most_specific_estimate.alias("estimate")
    )
    return stored(
        selected_df.select(
            "group", "n_documents", "estimate.centre", "estimate.precision"
        ),
        "estimates",
    )
