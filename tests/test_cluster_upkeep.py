"""Tests for selecting the number of clusters and keeping cluster IDs stable across refits."""

from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from convolytics.jobs import cluster_count, cluster_refit
from convolytics.jobs.clustered_stages import LABELS_FILE, get_model_path
from convolytics.learning.anchors import Anchors
from convolytics.learning.gap_statistic import GapPoint, select_best_k
from convolytics.learning.kmeans import KMeansModel
from convolytics.learning.matching import max_weight_matching
from convolytics.schemas import STAGE_KEY
from tests.building import make_vector_df
from tests.comparing import assert_same_rows, collect_rows


def make_blobs(centroids, cluster_sizes, spread=0.03):
    points = np.repeat(np.array(centroids, float), cluster_sizes, axis=0)
    return points + np.random.default_rng(0).normal(0, spread, points.shape)


def best_inertia(points, k, rng):
    """Return the lowest inertia from ten random k-means restarts, each run to convergence."""
    inertias = []
    for _ in range(10):
        centroids, labels = rng.choice(points, k, replace=False), None
        while True:
            distances = np.square(points[:, None] - centroids).sum(axis=2)
            if np.array_equal(labels, labels := distances.argmin(axis=1)):
                break
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        inertias.append(distances.min(axis=1).sum())
    return min(inertias)


def test_selects_three_clusters_from_embeddings_and_seven_with_scores(spark, tmp_path):
    embeddings = np.eye(3, 6)
    scores = [(0, 0), (0, 1.5), (1.5, 0), (0, 0), (1.5, 1.5), (0, 1.5), (1.5, 0)]
    centroids = [
        [*embeddings[index], *score]
        for index, score in zip([0, 0, 0, 1, 1, 2, 2], scores)
    ]
    points = make_blobs(centroids, 160)
    curves = cluster_count.run(
        make_vector_df(spark, points), 6, str(tmp_path)
    ).collect()
    assert sorted((row.method, row.k) for row in curves if row.is_chosen) == [
        ("a", 3),
        ("b", 7),
    ]
    assert len(curves) == 20 and all(0 < row.std_error < 0.05 for row in curves)

    assert len(KMeansModel.load(spark, get_model_path(str(tmp_path), "b")).centres) == 7
    labels = sorted(collect_rows(spark.read.parquet(f"{tmp_path}/{LABELS_FILE}")))
    assert len({(index // 160, *row[3:]) for index, row in enumerate(labels)}) == 7

    rng = np.random.default_rng(1)
    for row in (row for row in curves if row.k in (1, 4, 10)):
        features = points[:, : 6 if row.method == "a" else 8]
        rotated = (
            features
            @ np.linalg.svd(features - features.mean(axis=0), full_matrices=False).Vh.T
        )
        reference_sets = rng.uniform(
            rotated.min(axis=0), rotated.max(axis=0), (4, *features.shape)
        )
        expected = np.mean(
            [np.log(best_inertia(sample, row.k, rng)) for sample in reference_sets]
        )
        assert row.reference_log_inertia == pytest.approx(expected, abs=0.04)
        assert row.gap == pytest.approx(row.reference_log_inertia - np.log(row.inertia))


@pytest.mark.parametrize(("distinct", "ks"), [(1, []), (3, [1, 2])])
def test_candidate_k_stays_below_distinct_vector_count(spark, tmp_path, distinct, ks):
    vectors_df = make_vector_df(spark, make_blobs(np.eye(distinct, 5), 4, spread=0))
    curves_df = cluster_count.run(vectors_df, 3, str(tmp_path), reference_sets=2)
    assert_same_rows(
        curves_df.select("method", "k"), [(method, k) for method in "ab" for k in ks]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/{LABELS_FILE}").dropna().count() == 4 * distinct
    )


def test_larger_k_requires_gain_above_std_error_and_min_gain():
    def make_curve(*points):
        return [
            GapPoint(k, 0, 0, 0, std_error, gap)
            for k, (gap, std_error) in enumerate(points, 1)
        ]

    assert select_best_k(make_curve((0, 0), (0.5, 0), (0.51, 0), (2, 0))) == 2
    assert select_best_k(make_curve((0, 0), (0.5, 0.5), (2, 0))) == 1
    assert select_best_k(make_curve((0, 9), (0.5, 0), (1, 0))) == 3


def test_max_weight_matching_matches_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(300):
        weights = rng.integers(rng.choice([2, 5, 1_000]), size=rng.integers(1, 7, 2))
        matching, wide_matrix = max_weight_matching(weights), min(
            weights, weights.T, key=len
        )
        assignments = np.array(
            list(permutations(range(wide_matrix.shape[1]), len(wide_matrix)))
        )
        max_weight = (
            wide_matrix[np.arange(len(wide_matrix)), assignments].sum(axis=1).max()
        )
        assert len(set(matching.values())) == len(wide_matrix)
        assert sum(weights[pair] for pair in matching.items()) == max_weight


def test_refit_reports_splits_merges_new_and_retired_ids(spark, tmp_path):
    centroids = [(0, 0), (0, 10), (50, -0.2), (50, 0.2), (100, 0), (100, 30)]
    vectors_df = make_vector_df(spark, make_blobs(centroids, [40, 10, 30, 20, 41, 10]))
    old_anchors = Anchors(
        np.array([3, 5, 6, 8, 20]),
        np.array([[0, 5], [50, -1], [50, 1], [99, 0], [999, 0.0]]),
    )
    labels_df = cluster_refit.run(vectors_df, old_anchors, str(tmp_path))
    overlaps_df = spark.read.parquet(f"{tmp_path}/{cluster_refit.OVERLAPS_FILE}")
    assert_same_rows(
        overlaps_df.select(
            "old_cluster_id", "overlap_count", "is_split", "is_merge", "is_retired"
        ),
        [
            *[(3, 40, True, False, False), (3, 10, True, False, False)],
            *[(5, 30, False, True, False), (6, 20, False, True, False)],
            *[(8, 41, False, False, False), (8, 10, False, False, False)],
            (20, 0, False, False, True),
        ],
    )
    assert_same_rows(
        overlaps_df.filter("is_new").select("cluster_id", "overlap_count"), [(21, 10)]
    )
    assert labels_df.filter("old_cluster_id = cluster_id").count() == 40 + 30 + 41
    contingency = Counter(
        collect_rows(labels_df.select("old_cluster_id", "cluster_id", "overlap_count"))
    )
    assert all(cell[2] == count for cell, count in contingency.items())
    assert {cell[1] for cell in contingency} == {3, 5, 6, 8, 21}
    relabelled_df = KMeansModel.load(spark, f"{tmp_path}/{cluster_refit.MODEL}").label(
        vectors_df
    )
    label_cols = [*STAGE_KEY, "cluster_id"]
    assert_same_rows(
        relabelled_df.select(label_cols), collect_rows(labels_df.select(label_cols))
    )


def test_many_clusters_keep_ids_across_saved_refits(spark, tmp_path):
    vectors_df = make_vector_df(spark, make_blobs(np.eye(36), 10, spread=0.01))
    old_anchors = Anchors(np.arange(36) * 7 + 2**40, np.eye(36))
    cluster_refit.run(vectors_df, old_anchors, str(tmp_path / "first"), k=36, starts=2)
    saved_anchors = cluster_refit.read_centroids(
        spark, f"{tmp_path}/first/{cluster_refit.MODEL}"
    )
    labels_df = cluster_refit.run(
        vectors_df, saved_anchors, str(tmp_path / "second"), k=36, starts=2, seed=7
    )
    assert [row[3:5] for row in sorted(collect_rows(labels_df))] == [
        (i, i) for i in old_anchors.ids.repeat(10)
    ]
