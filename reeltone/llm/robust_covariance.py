"""Minimum covariance determinant (MCD) estimates for any number of populations, using native column expressions.

The estimate is the mean and covariance of the most concentrated `support` fraction of a population. Starting from the
coordinate-wise median, each concentration step refits on the points nearest to the current estimate (Rousseeuw and
Van Driessen, 1999). Each step is one aggregation over all points. Tasks pre-aggregate moments into narrow distance
bins, so a population of any size reduces to a few hundred rows, and only two scalars are collected to the driver.

Points must be scaled so that a difference of 1 is negligible. The covariance is regularized by adding the identity
matrix, which keeps it invertible when most of a population has the same value in some coordinate.
"""

import math
from bisect import bisect_left
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltone.llm.frames import KeyedTable, stored

BINS_PER_LOG_UNIT = 16
# The fit has converged when no population's log determinant decreases by more than this.
TOLERANCE = 0.02


def fit_estimates(
    points_df: DataFrame,
    width: int,
    support: float,
    least_points: int,
    max_steps: int = 20,
) -> DataFrame:
    """Estimate `centre`, `precision` (inverse covariance) and `log_determinant` for each population with enough points.

    `points_df` has a `population` fingerprint column and a `point` array column of length `width`.
    """
    medians = [F.median(F.round(F.col("point")[axis], 1)) for axis in range(width)]
    initial_df = points_df.groupBy("population").agg(
        F.count("*").alias("n_points"),
        F.array(*medians).alias("centre"),
        F.expr(_matrix_sql(width, lambda row, column: f"{int(row == column)}D")).alias(
            "precision"
        ),
        F.lit(math.inf).alias("log_determinant"),
    )
    estimates_df = stored(
        initial_df.filter(F.col("n_points") >= least_points), "estimates"
    )
    for _ in range(max_steps):
        estimates_df = stored(
            _run_concentration_step(points_df, estimates_df, width, support),
            "estimates",
        )
        if not estimates_df.agg(F.bool_or(F.col("gain") > TOLERANCE)).first()[0]:
            break
    return estimates_df.drop("gain")


def squared_distance(point_col: str, estimate_col: str, width: int) -> Column:
    """Return the squared Mahalanobis distance of the array column `point_col` from the struct column `estimate_col`."""
    deviations = [
        f"({point_col}[{axis}] - {estimate_col}.centre[{axis}])"
        for axis in range(width)
    ]
    terms = (
        f"{1 + (row != column)} * {deviations[row]} * {deviations[column]} * {estimate_col}.precision[{row}][{column}]"
        for row, column in combinations_with_replacement(range(width), 2)
    )
    return F.expr(" + ".join(terms))


def estimate_bytes(width: int) -> int:
    return 8 * (width + 3) ** 2


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    orders = (dof / 2 + n for n in range(int(value) + 50))
    return sum(
        math.exp(order * math.log(value / 2) - value / 2 - math.lgamma(order + 1))
        for order in orders
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse of `chi_square_cdf` to within 0.001."""
    return (
        bisect_left(
            range(10**6),
            probability,
            lo=1,
            key=lambda value: chi_square_cdf(value / 1000, dof),
        )
        / 1000
    )


def _run_concentration_step(
    points_df: DataFrame, estimates_df: DataFrame, width: int, support: float
) -> DataFrame:
    """Run one concentration step. The boundary bin gets a fractional weight, which avoids tie-breaking."""
    estimate_lookup = KeyedTable(
        estimates_df, "population", "n_points", estimate_bytes(width)
    )
    joined_df = estimate_lookup.attach(
        points_df, F.col("population"), "estimate", F.col("point")
    ).filter("estimate IS NOT NULL")
    distance_bin = F.floor(
        BINS_PER_LOG_UNIT * F.log1p(squared_distance("point", "estimate", width))
    )
    moments = {"n": "1"} | {f"s{axis}": f"point[{axis}]" for axis in range(width)}
    moments |= {
        f"s{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in combinations_with_replacement(range(width), 2)
    }
    bins_df = joined_df.groupBy("population", distance_bin.alias("shell")).agg(
        F.max("estimate.log_determinant").alias("before"),
        *(F.expr(f"sum({value}) AS {name}") for name, value in moments.items()),
    )

    population_window = Window.partitionBy("population")
    n_preceding = F.sum("n").over(population_window.orderBy("shell")) - F.col("n")
    bin_weight = F.least(
        (support * F.sum("n").over(population_window) - n_preceding) / F.col("n"),
        F.lit(1.0),
    )
    support_groups = (
        bins_df.withColumn("share", bin_weight)
        .filter("share > 0")
        .groupBy("population")
    )
    means_df = support_groups.agg(
        F.sum(F.col("share") * F.col("n") / support).alias("n_points"),
        F.max("before").alias("before"),
        *(
            F.expr(f"sum(share * {name}) / sum(share * n) AS {name}")
            for name in moments
        ),
    )

    # Consistency correction: the support subset underestimates a normal population's covariance by a known factor.
    correction = support / chi_square_cdf(
        chi_square_quantile(support, width), width + 2
    )
    covariance = _matrix_sql(
        width,
        lambda i, j: f"{correction}D * (s{min(i, j)}_{max(i, j)} - s{i} * s{j}) + {int(i == j)}",
    )
    return means_df.withColumn("solved", _invert_matrix(covariance, width)).select(
        "population",
        F.round("n_points").cast("long").alias("n_points"),
        F.array(*(f"s{axis}" for axis in range(width))).alias("centre"),
        F.col("solved.matrix").alias("precision"),
        "solved.log_determinant",
        (F.col("before") - F.col("solved.log_determinant")).alias("gain"),
    )


def _matrix_sql(width: int, entry_fn) -> str:
    rows = (
        ", ".join(entry_fn(row, column) for column in range(width))
        for row in range(width)
    )
    return f"array({', '.join(f'array({row})' for row in rows)})"


def _invert_matrix(matrix: str, width: int) -> Column:
    """Compute the inverse and log determinant of a positive definite matrix by in-place Gauss-Jordan elimination."""
    return F.expr(f"""
        aggregate(sequence(0, {width - 1}), struct({matrix} AS matrix, 0D AS log_determinant), (state, k) -> struct(
            transform(state.matrix, (line, i) -> transform(line, (entry, j) -> CASE
                WHEN i = k AND j = k THEN 1 / entry
                WHEN i = k THEN entry / state.matrix[k][k]
                WHEN j = k THEN -entry / state.matrix[k][k]
                ELSE entry - line[k] * state.matrix[k][j] / state.matrix[k][k]
            END)) AS matrix,
            state.log_determinant + ln(state.matrix[k][k]) AS log_determinant))""")
