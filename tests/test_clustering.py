"""Tests for clustering and projections against brute-force NumPy implementations."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from convolytics.errors import InputError
from convolytics.learning import anchors, clustering, kmeans, matrices
from convolytics.learning.kmeans import KMeansModel, KMeansProblem, fit_kmeans
from convolytics.learning.matrices import VectorBlocks, normalise_rows
from convolytics.plans import vectors as plans
from tests.brute_force import (
    assert_valid_clusters,
    best_inertia,
    squared_distances,
    run_lloyd,
)
from tests.building import read_rows, read_vectors, make_vector_df
from tests.comparing import assert_same_rows, collect_rows

SYNTHETIC_POINTS = [(0, 0, 0), (0, 2, 0), (10, 0, 0), (10, 2, 0)]


def read_anchors(data_dir):
    rows = sorted(
        read_rows(data_dir, "cluster_anchors"), key=lambda row: row["cluster_id"]
    )
    return [row["cluster_id"] for row in rows], np.array(
        [row["embedding"] for row in rows]
    )


def compute_anchored_labels(data_dir):
    """Return each method's labels at the tenth Lloyd assignment step, and its embeddings."""
    ids, centroids = read_anchors(data_dir)
    initial_centroids = {
        "a": centroids,
        "b": np.hstack([centroids, np.full((len(ids), 2), 0.5)]),
    }
    _, embeddings = read_vectors(data_dir)
    return {
        m: np.array(ids)[run_lloyd(embeddings[m], initial_centroids[m], 9)[1]]
        for m in embeddings
    }, embeddings


def test_elbow_curve_stops_at_distinct_vector_count(spark):
    with VectorBlocks.of(
        make_vector_df(spark, SYNTHETIC_POINTS * 2), 3
    ).cached() as blocks:
        elbow_df = clustering.build_elbow_table(
            spark, clustering.fit_k_sweep(blocks, {"a": 1, "b": 3})
        )
    inertias = {"a": [200, 0], "b": [208, 8, 4, 0]}
    expected = [
        (m, k, 8, inertia) for m in inertias for k, inertia in enumerate(inertias[m], 1)
    ]
    assert_same_rows(elbow_df, expected)


def test_kmeans_finds_small_separated_cluster_for_every_seed(spark, tmp_path):
    true_clusters_by_seed = []
    for seed in range(10):
        rng = np.random.default_rng(seed)
        centroids = normalise_rows(rng.normal(size=(5, 64)))
        true_labels = np.append(np.arange(19_988) % 4, [4] * 12)
        matrix = normalise_rows(
            centroids[true_labels] + rng.normal(0, 0.006, (20_000, 64))
        )
        true_clusters_by_seed.append(
            [matrix[true_labels == label] for label in range(5)]
        )
        vectors = pa.FixedSizeListArray.from_arrays(matrix.ravel(), 64).cast(
            pa.list_(pa.float64())
        )
        sampling_keys = rng.integers(2**62, size=len(matrix))
        columns = {
            "group": [seed] * len(matrix),
            "lot": sampling_keys,
            "embedding": vectors,
        }
        pq.write_table(pa.table(columns), tmp_path / f"{seed}.parquet")

    problems = [KMeansProblem(5, 64, seed) for seed in range(10)]
    with VectorBlocks(spark.read.parquet(str(tmp_path)), 64).cached() as blocks:
        models = fit_kmeans(blocks, problems)
    for problem, true_clusters in zip(problems, true_clusters_by_seed):
        true_inertia = sum(len(rows) * rows.var(axis=0).sum() for rows in true_clusters)
        assert models[problem].inertias.sum() <= 1.001 * true_inertia


def test_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "_MAX_ITERATIONS", 1)
    vectors_df = make_vector_df(
        spark, np.random.default_rng(0).normal(size=(2_000, 16))
    )
    with pytest.raises(InputError, match="did not converge"):
        clustering.fit_clusters(vectors_df, 16)


def test_rare_vectors_get_own_clusters_among_many_duplicates(spark):
    matrix = [(0.0, 0.0)] * 30_000 + [(1, 0), (0, 1), (5, 5), (-3, 2)]
    model = clustering.fit_clusters(make_vector_df(spark, matrix), 2)
    assert model.sizes.tolist() == [30_000, 1, 1, 1, 1]


def test_labels_are_unchanged_by_repartitioning_and_save_load(
    spark, tmp_path, monkeypatch
):
    vectors_df = make_vector_df(spark, np.random.default_rng(0).normal(size=(3_000, 4)))
    clustering.fit_clusters(vectors_df, 4).save(spark, str(tmp_path))
    monkeypatch.setattr(matrices, "_MAX_COLLECTED_SUMMARIES", 2)
    refitted = clustering.fit_clusters(vectors_df.repartition(7), 4)
    loaded = KMeansModel.load(spark, str(tmp_path))
    assert_same_rows(loaded.label(vectors_df), collect_rows(refitted.label(vectors_df)))


def test_cached_partition_assignment_is_independent_of_input_order(spark):
    vectors_df = make_vector_df(spark, np.zeros((5_000, 2)))

    def get_partition_assignment(df):
        with VectorBlocks.of(df, 2).cached() as blocks:
            return blocks.aggregate(
                lambda block: {TaskContext.get().partitionId(): set(block.lots)},
                set.union,
            )

    assert get_partition_assignment(vectors_df) == get_partition_assignment(
        vectors_df.orderBy("fan_id", ascending=False)
    )


def test_elbow_inertia_is_close_to_best_of_ten_restarts(spark, data_dir):
    keys, embeddings = read_vectors(data_dir)
    curve = sorted(collect_rows(plans.elbow_curve(spark, data_dir)))
    assert [row[:3] for row in curve] == [
        (m, k, len(keys)) for m in "ab" for k in range(1, 11)
    ]
    for (method, k, _, inertia), previous_row in zip(curve, [None, *curve]):
        assert inertia <= best_inertia(embeddings[method], k) * (
            1.05 if k > 1 else 1 + 1e-9
        )
        assert k == 1 or inertia <= previous_row[3] * 1.01


def test_stage_clusters(spark, data_dir):
    keys, embeddings = read_vectors(data_dir)
    rows = sorted(collect_rows(plans.kmeans_stage_clusters(spark, data_dir)))
    assert [row[:3] for row in rows] == keys
    centroid_distances = assert_valid_clusters(
        embeddings["a"], [row[3] for row in rows]
    )
    np.testing.assert_allclose([row[4] for row in rows], centroid_distances, atol=1e-12)


def test_each_stage_is_clustered_independently(spark, data_dir):
    keys, embeddings = read_vectors(data_dir)
    rows = sorted(collect_rows(plans.per_stage_clusters(spark, data_dir)))
    assert [row[:3] for row in rows] == keys
    sizes = Counter(row[2:4] for row in rows)
    assert all(row[4] == sizes[row[2:4]] for row in rows)
    for stage in (1, 2, 3):
        stage_indices = [i for i, key in enumerate(keys) if key[2] == stage]
        assert_valid_clusters(
            embeddings["a"][stage_indices], [rows[i][3] for i in stage_indices]
        )


def test_refined_anchors(spark, data_dir):
    ids, initial_centroids = read_anchors(data_dir)
    matrix = read_vectors(data_dir)[1]["a"]
    centroids, labels = run_lloyd(matrix, initial_centroids, 20)
    costs = squared_distances(matrix, centroids).min(axis=1)
    shifts = np.linalg.norm(centroids - initial_centroids, axis=1)
    sizes, inertias = (
        np.bincount(labels, weights, len(ids)).tolist() for weights in (None, costs)
    )
    expected = zip(ids, centroids.tolist(), sizes, inertias, shifts)
    assert_same_rows(plans.kmeans_from_anchors(spark, data_dir), expected)


def test_method_comparison(spark, data_dir):
    labels, _ = compute_anchored_labels(data_dir)
    label_pairs = list(zip(labels["a"].tolist(), labels["b"].tolist()))
    same_cluster = np.array(
        [(x[0] == y[0], x[1] == y[1]) for x, y in combinations(label_pairs, 2)]
    )
    expected_index = same_cluster[:, 0].mean() * same_cluster[:, 1].mean()
    ari = (same_cluster.all(axis=1).mean() - expected_index) / (
        same_cluster.mean() - expected_index
    )
    assert_same_rows(
        plans.cluster_method_comparison(spark, data_dir),
        [
            (a, b, n, n / (labels["a"] == a).sum(), ari)
            for (a, b), n in Counter(label_pairs).items()
        ],
    )


def test_adjusted_rand_is_one_where_undefined_and_does_not_overflow():
    assert anchors.adjusted_rand_index(np.array([[7]])) == 1.0
    assert anchors.adjusted_rand_index(np.diag([10**11, 10**12])) == 1.0


def test_silhouette_scores(spark, data_dir):
    labels, embeddings = compute_anchored_labels(data_dir)
    expected = []
    for method, matrix in embeddings.items():
        distances, clusters = squared_distances(matrix, matrix), set(
            labels[method].tolist()
        )
        for cluster in clusters:
            in_cluster = labels[method] == cluster
            intra_dist = distances[in_cluster][:, in_cluster].sum(axis=1) / max(
                in_cluster.sum() - 1, 1
            )
            other_masks = [labels[method] == other for other in clusters - {cluster}]
            inter_dist = np.min(
                [distances[in_cluster][:, mask].mean(axis=1) for mask in other_masks],
                axis=0,
            )
            score = (
                ((inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)).mean()
                if in_cluster.sum() > 1
                else 0.0
            )
            expected.append((method, cluster, int(in_cluster.sum()), score))
    assert_same_rows(plans.cluster_silhouette(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("plan", "method", "axes"),
    [(plans.projection_3d, "a", "xyz"), (plans.fused_projection_2d, "b", "xy")],
)
def test_projections_match_svd(spark, data_dir, plan, method, axes):
    keys, embeddings = read_vectors(data_dir)
    centred = embeddings[method] - embeddings[method].mean(axis=0)
    components = np.linalg.svd(centred, full_matrices=False)[2][: len(axes)]
    components = np.array([c * np.sign(c[np.abs(c).argmax()]) for c in components])
    assert_same_rows(
        plan(spark, data_dir).select("fan_id", "model_name", "stage", *axes),
        [
            (*key, *coordinates)
            for key, coordinates in zip(keys, centred @ components.T)
        ],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_2d_layout_preserves_more_neighbours_than_pca(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    keys, embeddings = read_vectors(data_dir)
    rows = sorted(collect_rows(plans.neighbour_layout_2d(spark, data_dir)))
    assert [row[:3] for row in rows] == keys

    def find_nearest_neighbours(matrix):
        squared_norms = np.square(matrix).sum(axis=1)
        return [
            set((squared_norms - 2 * (matrix @ row)).argsort()[1:11]) for row in matrix
        ]

    def compute_recall(coordinates):
        neighbour_sets = zip(
            find_nearest_neighbours(embeddings["a"]),
            find_nearest_neighbours(coordinates),
        )
        return np.mean(
            [len(original & projected) / 10 for original, projected in neighbour_sets]
        )

    centred = embeddings["a"] - embeddings["a"].mean(axis=0)
    pca_coordinates = centred @ np.linalg.svd(centred, full_matrices=False)[2][:2].T
    assert compute_recall(np.array([row[3:] for row in rows])) > max(
        0.47, 2 * compute_recall(pca_coordinates)
    )
