"""Select the number of clusters with the gap statistic (Tibshirani, Walther and Hastie, 2001).

Inertia always decreases with k. The *gap* measures how much better k clusters fit the observed
vectors than a uniform reference set of the same size, and k is selected where the gap levels off.
"""

import math
from collections.abc import Callable, Hashable, Iterator, Mapping
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from convolytics.errors import InputError
from convolytics.functions.hashing import uniform_rows
from convolytics.learning.kmeans import (
    DEFAULT_SEED,
    KMeansModel,
    KMeansProblem,
    fit_kmeans,
)
from convolytics.learning.matrices import VectorBlock, Summary, VectorBlocks
from convolytics.learning.projection import Moments
from convolytics.sources.tables import create_literal_df

NUM_REFERENCE_SETS = 10
# The standard error vanishes on large datasets, so an extra cluster must also add this much gap.
MIN_GAP_GAIN = 0.02

# Fits to uniform data reach similar inertia but converge slowly, so use few starts and stop early.
_REFERENCE_STARTS, _REFERENCE_GAIN = 3, 0.001
_CURVE_SCHEMA = (
    "method string, k int, vector_count long, inertia double, reference_log_inertia double, "
    "std_error double, gap double, is_chosen boolean"
)


class GapPoint(NamedTuple):
    """The gap statistic for one method at one value of k."""

    k: int
    vector_count: int
    inertia: float
    reference_log_inertia: float
    std_error: float
    gap: float


class _ReferenceBlocks(VectorBlocks):
    """Reference sets generated on the fly. For group g, each observed vector maps deterministically
    to one point sampled uniformly from a box with edge lengths ``boxes[g]``."""

    def __init__(self, observed: VectorBlocks, boxes: list[np.ndarray], seed: int):
        self.rows = observed.rows
        self.width = observed.width
        self.packed = observed.packed
        self.boxes = boxes
        self.seed = seed

    def aggregate(
        self,
        summarise: Callable[[VectorBlock], dict[Hashable, Summary]],
        merge: Callable[[Summary, Summary], Summary],
    ) -> dict[Hashable, Summary]:
        boxes, seed = self.boxes, self.seed

        def sample_blocks(key_hashes: np.ndarray) -> Iterator[VectorBlock]:
            for group, edges in enumerate(boxes):
                unit_samples = uniform_rows(key_hashes, len(edges), seed, group) - 0.5
                yield VectorBlock(group, key_hashes, unit_samples * edges)

        def summarise_all(observed: VectorBlock) -> dict[Hashable, Summary]:
            return {
                key: s
                for block in sample_blocks(observed.lots)
                for key, s in summarise(block).items()
            }

        return super().aggregate(summarise_all, merge)


def _compute_bounding_boxes(
    blocks: VectorBlocks, widths: Mapping[str, int], max_distinct: int
) -> dict[str, tuple[np.ndarray, int]]:
    """Return each method's principal-axis extents and distinct count, up to ``max_distinct``."""
    moments = Moments.of(blocks)
    axes = {
        method: moments.leading(width).axes(width) for method, width in widths.items()
    }

    def take_distinct(*matrices: np.ndarray) -> np.ndarray:
        return np.unique(np.vstack(matrices) + 0.0, axis=0)[:max_distinct]

    def compute_bounds(matrix: np.ndarray, rotation: np.ndarray) -> tuple:
        rotated = matrix[:, : len(rotation)] @ rotation
        return (
            rotated.min(axis=0),
            rotated.max(axis=0),
            take_distinct(matrix[:, : len(rotation)]),
        )

    bounds = blocks.aggregate(
        lambda block: {
            method: compute_bounds(block.matrix, rotation)
            for method, rotation in axes.items()
        },
        lambda a, b: (
            np.minimum(a[0], b[0]),
            np.maximum(a[1], b[1]),
            take_distinct(a[2], b[2]),
        ),
    )
    return {
        method: (high - low, len(distinct))
        for method, (low, high, distinct) in sorted(bounds.items())
    }


def compute_gap_curves(
    blocks: VectorBlocks,
    widths: Mapping[str, int],
    models: Mapping[tuple[str, int], KMeansModel],
    num_sets: int = NUM_REFERENCE_SETS,
    seed: int = DEFAULT_SEED,
) -> dict[str, list[GapPoint]]:
    """Compute each method's gap for every fitted k below its number of distinct vectors.

    Each reference set has one point per observed vector, and all sets are fitted in the same
    passes. Points are sampled in the bounding box's coordinates and scaled by its longest edge,
    since k-means is invariant to rotation and uniform scaling.
    """
    if num_sets < 1:
        raise InputError("The gap statistic needs at least one reference set")
    ks = sorted({k for _, k in models})
    bounds = _compute_bounding_boxes(blocks, widths, ks[-1] + 1)
    boxes, problems = [], {}
    for method, (edges, num_distinct) in bounds.items():
        for set_index, k in product(
            range(num_sets), (k for k in ks if k < num_distinct)
        ):
            problems.setdefault((method, k), []).append(
                KMeansProblem(k, len(edges), len(boxes) + set_index)
            )
        boxes += [edges / (edges.max() or 1)] * num_sets

    curves = {method: [] for method in widths}
    if not problems:
        return curves
    all_problems = [
        problem for k_problems in problems.values() for problem in k_problems
    ]
    references = _ReferenceBlocks(blocks, boxes, seed)
    fits = fit_kmeans(
        references, all_problems, _REFERENCE_STARTS, seed, least_gain=_REFERENCE_GAIN
    )
    for (method, k), k_problems in problems.items():
        model = models[method, k]
        scale = bounds[method][0].max()
        log_inertias = np.log(
            [fits[problem].inertias.sum() for problem in k_problems]
        ) + 2 * math.log(scale)
        inertia = model.inertias.sum()
        std_error = log_inertias.std() * math.sqrt(1 + 1 / num_sets)
        gap = log_inertias.mean() - math.log(max(inertia, np.finfo(float).tiny))
        metrics = map(float, (inertia, log_inertias.mean(), std_error, gap))
        curves[method].append(GapPoint(k, int(model.sizes.sum()), *metrics))
    return curves


def select_best_k(curve: list[GapPoint]) -> int:
    """Return the first k where the gap levels off, else the largest k, or 1 for an empty curve."""
    for point, next_point in pairwise(curve):
        if next_point.gap <= point.gap + max(MIN_GAP_GAIN, next_point.std_error):
            return point.k
    return curve[-1].k if curve else 1


def build_gap_table(
    spark: SparkSession, curves: Mapping[str, list[GapPoint]]
) -> DataFrame:
    """Combine the gap curves into one DataFrame, flagging each method's selected k."""
    rows = [
        (method, *point, point.k == select_best_k(curve))
        for method, curve in curves.items()
        for point in curve
    ]
    return create_literal_df(spark, rows, _CURVE_SCHEMA)
