"""Clustering initialised from hand-picked anchor vectors, with stable cluster ids."""

from collections.abc import Mapping
from dataclasses import dataclass
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convolytics.errors import InputError
from convolytics.functions.vectors import is_valid_vector
from convolytics.learning.clustering import get_method_dimensions
from convolytics.learning.embeddings import filter_valid_vectors
from convolytics.learning.kmeans import (
    MAX_CLUSTERS,
    AssignmentStats,
    AssignmentStep,
    run_assignment_steps,
    nearest,
    squared_distances,
)
from convolytics.learning.matrices import VectorBlock, VectorBlocks, with_matrix_columns
from convolytics.operators.ordering import top_n_per_group
from convolytics.schemas import STAGE_KEY
from convolytics.sources.tables import collect_bounded, create_literal_df

# Profile scores range from 0 to 1, so the anchors' score dimensions start at the midpoint.
_NEUTRAL_SCORE = 0.5


@dataclass(frozen=True)
class Anchors:
    """One anchor vector per cluster, sorted by cluster id so that ties go to the lower id."""

    ids: np.ndarray
    centres: np.ndarray

    @classmethod
    def read(cls, anchors_df: DataFrame) -> "Anchors":
        """Load anchors from a DataFrame with ``cluster_id`` and ``embedding`` columns."""
        rows = collect_bounded(
            anchors_df.select("cluster_id", "embedding"), MAX_CLUSTERS, "anchors"
        )
        if not rows:
            raise InputError("There are no cluster anchors")
        ids, centres = zip(*sorted(rows))
        return cls(np.array(ids), np.array(centres, dtype=np.float64))

    @property
    def width(self) -> int:
        """The anchors' dimensionality, which input vectors must match."""
        return self.centres.shape[1]

    def score(self, vectors: DataFrame) -> DataFrame:
        """Add the ids of and distances to the two nearest anchors; null for invalid vectors."""
        ids, centres = self.ids, self.centres

        def find_two_nearest(matrix: np.ndarray) -> list:
            distances = np.sqrt(squared_distances(matrix, centres))
            row_indices = np.arange(len(matrix))
            columns = []
            for anchor_indices in np.argsort(distances, axis=1, kind="stable").T[:2]:
                columns += [ids[anchor_indices], distances[row_indices, anchor_indices]]
            return columns + [[None] * len(matrix)] * (4 - len(columns))

        schema = "cluster_id long, distance double, runner_up_id long, runner_up_distance double"
        valid_embedding = F.when(
            is_valid_vector("embedding", self.width), F.col("embedding")
        )
        return with_matrix_columns(
            vectors, find_two_nearest, self.width, schema, valid_embedding
        )

    def label(self, vectors: DataFrame) -> DataFrame:
        """Return the stages with a valid vector, adding the nearest anchor's ``cluster_id``."""

        def assign_cluster_ids(matrix: np.ndarray) -> list[np.ndarray]:
            return [self.ids[nearest(matrix, self.centres)]]

        valid_vectors = filter_valid_vectors(vectors, self.width)
        return with_matrix_columns(
            valid_vectors, assign_cluster_ids, self.width, "cluster_id long"
        )


def _run_lloyd_iterations(
    blocks: VectorBlocks, initial_centres: Mapping[str, np.ndarray], max_iterations: int
) -> dict[str, AssignmentStats]:
    """Run Lloyd's algorithm from each set of initial centres; return its final assignment stats."""
    steps = {name: AssignmentStep(centres) for name, centres in initial_centres.items()}
    latest_stats: dict[str, AssignmentStats] = {}
    for _ in range(max_iterations):
        if not steps:
            break
        results = run_assignment_steps(blocks, steps)
        steps = {
            name: AssignmentStep(result.means, earlier_centres=result.centres)
            for name, result in results.items()
            if result.moved or name not in latest_stats
        }
        latest_stats.update(results)
    return latest_stats


def refine_anchors(
    vectors: DataFrame, anchors: Anchors, iterations: int = 20
) -> DataFrame:
    """Run k-means from the anchors and return each cluster's centre, size, inertia and shift."""
    valid_vectors = filter_valid_vectors(vectors, anchors.width)
    with VectorBlocks.of(valid_vectors, anchors.width).cached() as blocks:
        final_stats = _run_lloyd_iterations(
            blocks, {"a": anchors.centres}, iterations + 1
        ).get("a")
    zeros = np.zeros(len(anchors.ids), int)
    centres = final_stats.centres if final_stats else anchors.centres
    columns = (
        anchors.ids,
        centres,
        final_stats.sizes if final_stats else zeros,
        final_stats.inertias if final_stats else zeros,
        np.linalg.norm(centres - anchors.centres, axis=1),
    )
    return create_literal_df(
        vectors.sparkSession,
        zip(*(column.tolist() for column in columns)),
        "cluster_id long, centre array<double>, stage_count long, inertia double, shift double",
    )


def find_exemplars(vectors: DataFrame, anchors: Anchors, count: int = 5) -> DataFrame:
    """Return the ``count`` stages closest to the mean of each cluster."""
    valid_vectors = filter_valid_vectors(vectors, anchors.width)
    centres = anchors.centres
    stats = run_assignment_steps(
        VectorBlocks.of(valid_vectors, anchors.width), {"a": AssignmentStep(centres)}
    )
    means = stats["a"].means if stats else centres

    def compute_distances(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        labels = nearest(matrix, centres)
        return anchors.ids[labels], np.sqrt(
            np.square(matrix - means[labels]).sum(axis=1)
        )

    distances = with_matrix_columns(
        valid_vectors,
        compute_distances,
        anchors.width,
        "cluster_id long, distance double",
    )
    exemplars = top_n_per_group(
        distances, ["cluster_id"], ["distance", *STAGE_KEY], count, "exemplar_rank"
    )
    return exemplars.select("cluster_id", "exemplar_rank", *STAGE_KEY, "distance")


def _fit_both_methods(
    blocks: VectorBlocks, anchors: Anchors, iterations: int
) -> dict[str, AssignmentStats]:
    initial_centres = {
        method: np.pad(
            anchors.centres,
            [(0, 0), (0, width - anchors.width)],
            constant_values=_NEUTRAL_SCORE,
        )
        for method, width in get_method_dimensions(anchors.width).items()
    }
    return _run_lloyd_iterations(blocks, initial_centres, iterations)


def _labels(block: VectorBlock, stats: AssignmentStats) -> np.ndarray:
    return nearest(block.matrix[:, : stats.centres.shape[1]], stats.centres)


def adjusted_rand_index(contingency: np.ndarray) -> float:
    """Compute the adjusted Rand index (Hubert and Arabie, 1985) of a contingency table.

    Returns 1 if the index is undefined.
    """

    def count_pairs(counts: np.ndarray) -> int:
        return sum(comb(int(count), 2) for count in np.ravel(counts))

    pairs_ab, pairs_a, pairs_b, total_pairs = map(
        count_pairs,
        (contingency, contingency.sum(1), contingency.sum(0), contingency.sum()),
    )
    denominator = (pairs_a + pairs_b) * total_pairs - 2 * pairs_a * pairs_b
    return (
        2 * (pairs_ab * total_pairs - pairs_a * pairs_b) / denominator
        if denominator
        else 1.0
    )


def compare_methods(
    fused_vectors: DataFrame, anchors: Anchors, iterations: int = 10
) -> DataFrame:
    """Cross-tabulate stages by method ``a`` and ``b`` cluster, with the adjusted Rand index."""
    k = len(anchors.ids)
    with VectorBlocks.of(
        fused_vectors, get_method_dimensions(anchors.width)["b"]
    ).cached() as blocks:
        method_stats = _fit_both_methods(blocks, anchors, iterations)

        def count_cells(block: VectorBlock) -> dict[str, np.ndarray]:
            cell_indices = _labels(block, method_stats["a"]) * k + _labels(
                block, method_stats["b"]
            )
            return {"cells": np.bincount(cell_indices, minlength=k * k).reshape(k, k)}

        contingency = blocks.aggregate(count_cells, np.add).get(
            "cells", np.zeros((k, k), int)
        )

    ids = anchors.ids.tolist()
    ari = adjusted_rand_index(contingency)
    rows = [
        (
            ids[a],
            ids[b],
            int(contingency[a, b]),
            float(contingency[a, b] / contingency[a].sum()),
            ari,
        )
        for a, b in np.argwhere(contingency)
    ]
    return create_literal_df(
        fused_vectors.sparkSession,
        rows,
        "cluster_a long, cluster_b long, stage_count long, share_of_a double, adjusted_rand double",
    )


def _compute_silhouette_sums(block: VectorBlock, stats: AssignmentStats) -> np.ndarray:
    """Sum a block's silhouette scores per cluster.

    A vector's mean squared distance to a cluster's members equals its squared distance to the
    cluster mean plus the cluster's variance.
    """
    labels = _labels(block, stats)
    row_indices = np.arange(len(block.matrix))
    variances = np.where(
        stats.sizes > 0, stats.scatter / np.maximum(stats.sizes, 1), np.inf
    )
    mean_distances = (
        squared_distances(block.matrix[:, : stats.centres.shape[1]], stats.means)
        + variances
    )
    sizes = stats.sizes[labels]
    intra_distances = (
        mean_distances[row_indices, labels] * sizes / np.maximum(sizes - 1, 1)
    )
    mean_distances[row_indices, labels] = np.inf
    inter_distances = mean_distances.min(axis=1)
    denominator = np.maximum(intra_distances, inter_distances)
    is_defined = (sizes > 1) & np.isfinite(inter_distances) & (denominator > 0)
    scores = np.divide(
        inter_distances - intra_distances,
        denominator,
        out=np.zeros(len(row_indices)),
        where=is_defined,
    )
    return np.bincount(labels, scores, len(stats.sizes))


def compute_silhouette_scores(
    fused_vectors: DataFrame, anchors: Anchors, iterations: int = 10
) -> DataFrame:
    """Compute the mean squared-Euclidean silhouette score per method and cluster.

    Uses cluster statistics to avoid computing pairwise distances.
    """
    with VectorBlocks.of(
        fused_vectors, get_method_dimensions(anchors.width)["b"]
    ).cached() as blocks:
        method_stats = _fit_both_methods(blocks, anchors, iterations)
        score_sums = blocks.aggregate(
            lambda block: {
                method: _compute_silhouette_sums(block, stats)
                for method, stats in method_stats.items()
            },
            np.add,
        )
    rows = [
        (method, int(cluster_id), int(size), float(total / size))
        for method, stats in method_stats.items()
        for cluster_id, size, total in zip(anchors.ids, stats.sizes, score_sums[method])
        if size
    ]
    schema = "method string, cluster_id long, stage_count long, mean_silhouette double"
    return create_literal_df(fused_vectors.sparkSession, rows, schema)
