"""Tests for near-duplicate clustering (checked against brute force), Bayesian pruning and connected components."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltone.llm import jaccard_join, jobs, jobs_sql
from reeltone.llm.components import connected_components
from reeltone.llm.minhash import MinHash, posterior_above_threshold
from reeltone.runtime import create_dataframe
from tests.llm.support import DATASET_FIXTURES, assert_same_rows, prose, write_corpus


@pytest.mark.parametrize("folder", DATASET_FIXTURES)
def test_clusters_and_edge_counts_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        jobs.near_copy_classes(spark, data_dir),
        jobs_sql.NEAR_DUPLICATE_CLUSTERS,
        data_dir,
    )


def test_large_cluster_is_split_into_blocks_without_losing_edges(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 16)
    rng = random.Random(1)
    words = prose(1, 150).split()
    chain_words = [f"w{n}" for n in range(300)]
    texts = [
        " ".join(word if rng.random() > 0.012 else f"edit{n}" for word in words)
        for n in range(150)
    ]
    # Consecutive texts have a Jaccard similarity of exactly 0.8; all other pairs score lower.
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 60, 10)]
    data_dir = write_corpus(
        tmp_path, documents=[(-n, text, "en", "web", 0) for n, text in enumerate(texts)]
    )
    assert_same_rows(
        jobs.near_copy_classes(spark, data_dir),
        jobs_sql.NEAR_DUPLICATE_CLUSTERS,
        data_dir,
    )


@pytest.mark.parametrize("is_large", [False, True], ids=["by broadcast", "by shuffle"])
def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    rows = [
        (None, prose(1)),
        (5, prose(1) + " more"),
        (7, prose(1)),
        (7, prose(2)),
        (8, prose(3)),
        (8, prose(3)),
    ]
    rows += [(None, prose(4)), (9, None), (10, ""), (10, "")]
    extra_cols = {
        name: F.create_map(F.lit(name), F.lit(1))
        for name in ("row_key", "node", "mark", "_marked", "_repeated")
    }
    documents_df = create_dataframe(
        spark, rows, "doc_id BIGINT, text STRING"
    ).withColumns(extra_cols)
    deduped_df = jaccard_join.drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert sorted((row[:2] for row in deduped_df.collect()), key=str) == sorted(
        [rows[1], *rows[3:5], *rows[6:]], key=str
    )


def test_pruning_keeps_pairs_at_threshold_once_and_drops_dissimilar_pairs():
    minhash = MinHash.for_threshold(0.8, 1e-6)
    rng = np.random.default_rng(1)

    def count_candidates_per_pair(overlap: int) -> np.ndarray:
        hashes = rng.integers(1 << 63, size=(300, 200), dtype=np.uint64)
        signatures = minhash.signatures(
            [*hashes[:, : 100 + overlap // 2], *hashes[:, 100 - overlap // 2 :]]
        )
        pair_idx, band_idx = np.nonzero(
            (signatures[:300] == signatures[300:])
            .reshape(300, minhash.bands, -1)
            .all(axis=2)
        )
        assert len(pair_idx) > 30
        return np.bincount(
            pair_idx[minhash.promising(signatures, pair_idx, pair_idx + 300, band_idx)],
            minlength=300,
        )

    assert (
        count_candidates_per_pair(160) == 1
    ).all() and not count_candidates_per_pair(90).any()


def test_posterior_increases_with_matches_and_concentrates_with_sample_size():
    small_sample = posterior_above_threshold(0.8, 20)
    large_sample = posterior_above_threshold(0.8, 200)
    assert (np.diff(small_sample) > 0).all() and large_sample[140] < small_sample[
        14
    ] < 0.5 < small_sample[18] < large_sample[180]
    assert small_sample[20] == pytest.approx(1 - 0.8**21, abs=0.001)


def test_connected_components_converges_quickly_on_long_chain(spark, written_plans):
    edges = [(n, n + 1) for n in range(200)] + [(500, 501), (501, 500), (600, 600)]
    components_df = connected_components(
        create_dataframe(spark, edges, "a BIGINT, b BIGINT")
    )
    members = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in members) == [list(range(201)), [500, 501]]
    assert len(written_plans) <= 3 * 10
