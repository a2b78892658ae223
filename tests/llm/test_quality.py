"""Tests comparing base quality statistics with SQL, robust estimates with NumPy, and filter decisions with labels."""

from itertools import islice, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltone.llm import jobs, jobs_sql
from reeltone.llm.quality import QualityRules, drop_low_quality, evaluate_quality
from reeltone.llm.robust_covariance import (
    chi_square_quantile,
    chi_square_cdf,
    fit_estimates,
)
from reeltone.runtime import create_dataframe
from tests.llm.support import DATASET_FIXTURES, assert_same_rows, documents_table, prose
from tests.support import physical_plan, read_rows


@pytest.mark.parametrize("folder", DATASET_FIXTURES)
def test_statistics_match_sql_and_decisions_match_labels(
    spark, request, written_plans, folder
):
    data_dir = request.getfixturevalue(folder)
    decisions_df = jobs.quality_verdicts(spark, data_dir)
    assert_same_rows(decisions_df, jobs_sql.BASE_QUALITY_RULES, data_dir)
    assert decisions_df.filter("kept IS NULL OR base_failed AND kept").isEmpty()
    assert not any(
        "Python" in plan or "Arrow" in plan
        for plan in [*written_plans, physical_plan(decisions_df)]
    )
    if folder == "medium_tables":
        kept_by_id = dict(decisions_df.select("doc_id", "kept").collect())
        labels = read_rows(data_dir, "labels")
        for quality in (0, 1):
            assert (
                np.mean(
                    [
                        kept_by_id[row["doc_id"]] == quality
                        for row in labels
                        if row["quality"] == quality
                    ]
                )
                >= 0.95
            )


def test_chi_square_quantiles_match_reference_values():
    assert [
        chi_square_quantile(*args) for args in [(0.95, 1), (0.5, 6), (0.999, 5)]
    ] == [3.842, 5.349, 20.516]


def test_robust_estimate_matches_exact_c_steps_with_one_third_outliers(spark):
    rng = np.random.default_rng(1)
    inliers = rng.multivariate_normal([10, -5], [[100, 90], [90, 100]], 2000)
    points = np.vstack([inliers, rng.normal([45, -40], 1, (1000, 2))])
    rows = [(b"large", point.tolist()) for point in points] + [(b"small", [0.0, 0.0])]
    points_df = create_dataframe(spark, rows, "population BINARY, point ARRAY<DOUBLE>")
    (estimate,) = fit_estimates(
        points_df, width=2, support=0.6, least_points=5
    ).collect()

    centre = np.median(points, axis=0)
    covariance = np.eye(2)
    for _ in range(20):
        support = points[
            np.argsort(
                ((points - centre) @ np.linalg.inv(covariance) * (points - centre)).sum(
                    1
                )
            )[:1800]
        ]
        consistency_factor = 0.6 / chi_square_cdf(chi_square_quantile(0.6, 2), 4)
        centre = support.mean(axis=0)
        covariance = consistency_factor * np.cov(support.T) + np.eye(2)
    np.testing.assert_allclose([estimate.centre, [10, -5]], [centre, centre], atol=0.6)
    np.testing.assert_allclose(np.linalg.inv(estimate.precision), covariance, rtol=0.03)
    assert estimate.log_determinant == pytest.approx(
        np.linalg.slogdet(covariance)[1], abs=0.03
    )


def test_baseline_is_fitted_per_source_and_unaffected_by_duplicates(spark, as_if_large):
    # Synthetic, deliberately corrupted text. Uppercase is normal in one source and an outlier in the other.
    uppercase_text = prose(500).upper()
    web_df = documents_table(spark, [*map(prose, range(60)), *[uppercase_text] * 200])
    cables_df = documents_table(
        spark,
        [prose(n).upper() for n in range(100, 152)] + [uppercase_text],
        "de",
        "cables",
    )
    small_source_df = documents_table(
        spark, [prose(600), uppercase_text], source="tiny"
    )
    extra_cols = {name: F.lit(name) for name in ("kept", "point", "_unwanted")}
    documents_df = (
        web_df.union(cables_df).union(small_source_df).withColumns(extra_cols)
    )
    filtered_df = drop_low_quality(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert dict(filtered_df.groupBy("source").count().collect()) == {
        "web": 60,
        "cables": 53,
        "tiny": 1,
    }


def test_distinct_texts_with_identical_statistics_are_counted_separately(spark):
    # Synthetic data: 600 permutations of the same words, plus deliberately corrupted texts with distinct statistics.
    words = list(dict.fromkeys(prose(1, 40).split()))
    clean_texts = [
        " ".join(permutation) for permutation in islice(permutations(words), 600)
    ]
    corrupted_texts = [prose(n, 30 + n).upper() for n in range(60)]
    filtered_df = drop_low_quality(
        documents_table(spark, clean_texts + corrupted_texts)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(600))


def test_duplicates_across_small_sources_count_once_per_language(spark):
    # Synthetic, deliberately corrupted text.
    rows = [
        (n, prose(n) if n < 60 else prose(500).upper(), "en", f"site {n}")
        for n in range(260)
    ]
    filtered_df = drop_low_quality(
        create_dataframe(
            spark, rows, "doc_id BIGINT, text STRING, lang STRING, source STRING"
        )
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(60))


def test_small_corpus_uses_only_base_rules(spark):
    rows = [
        (None, prose(1), None, None),
        (None, prose(1), None, None),
        (None, None, None, None),
        (1, "short", "", ""),
    ]
    documents_df = create_dataframe(
        spark, rows, "doc_id BIGINT, text STRING, lang STRING, source STRING"
    )
    decisions = evaluate_quality(documents_df).select("kept", "distance").collect()
    assert sorted(row.kept for row in decisions) == [False, False, True, True]
    assert {row.distance for row in decisions} == {None}


def test_support_fraction_below_half_is_rejected():
    with pytest.raises(ValueError, match="support"):
        QualityRules(support=0.4)
