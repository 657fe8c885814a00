"""Test k-means assignment steps with shared matrix products against directly computed distances."""

from functools import reduce

import numpy as np
import pytest

from convolytics.learning import kmeans
from convolytics.learning.matrices import VectorBlock


class LocalBlocks:
    def __init__(self, matrix):
        self.blocks = [
            VectorBlock(0, np.arange(len(part)), part)
            for part in np.array_split(matrix, 3)
        ]

    def aggregate(self, summarise, merge):
        partials = [summarise(block) for block in self.blocks]
        return {
            key: reduce(merge, [partial[key] for partial in partials])
            for key in partials[0]
        }


def make_random_steps(matrix, rng):
    shapes = [(k, dim) for k in (1, 2, 7, 300) for dim in (4, 6) for _ in range(3)]
    return {
        step_id: kmeans.AssignmentStep(
            rng.choice(matrix, k)[:, :dim], 0, rng.choice(matrix, k)[:, :dim]
        )
        for step_id, (k, dim) in enumerate(shapes)
    }


@pytest.mark.parametrize(
    "distort",
    [
        np.positive,
        np.sign,
        np.zeros_like,
        lambda m: m + 1e7,
        lambda m: m * 1e30,
        lambda m: m**15,
    ],
)
def test_batched_assignment_steps_match_brute_force(distort):
    rng = np.random.default_rng(0)
    matrix = distort(rng.normal(size=(900, 6)))
    steps = make_random_steps(matrix, rng)
    for step_id, result in kmeans.run_assignment_steps(
        LocalBlocks(matrix), steps
    ).items():
        k, dim = result.centres.shape
        points = matrix[:, :dim]
        distances = kmeans.squared_distances(points, result.centres)
        labels = distances.argmin(axis=1)
        min_distances = distances.min(axis=1)
        previous_labels = kmeans.squared_distances(
            points, steps[step_id].earlier_centres
        ).argmin(axis=1)
        assert result.sizes.tolist() == np.bincount(labels, minlength=k).tolist()
        assert result.moved == (labels != previous_labels).sum()
        assert result.sums == pytest.approx(np.eye(k)[labels].T @ points, rel=1e-10)
        assert result.inertias == pytest.approx(
            np.bincount(labels, min_distances, k), rel=1e-10
        )
        if not result.sizes.all():
            assert result.worst_distance == pytest.approx(
                min_distances.max(), rel=1e-10
            )


def test_batched_steps_avoid_full_nearest_centre_search_per_step(monkeypatch):
    search_sizes = []
    original_nearest = kmeans.nearest
    monkeypatch.setattr(
        kmeans,
        "nearest",
        lambda m, c: search_sizes.append(len(m)) or original_nearest(m, c),
    )
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3_000, 16))
    steps = {
        step_id: kmeans.AssignmentStep(rng.normal(size=(5, 16)))
        for step_id in range(50)
    }
    assert len(kmeans.run_assignment_steps(LocalBlocks(matrix), steps)) == 50
    assert sum(search_sizes) < len(matrix)
