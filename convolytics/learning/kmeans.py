"""Euclidean k-means that batches many fits into each pass over the data.

Selecting k for two methods with ten starts each takes 200 fits. MLlib would scan the vectors once
per iteration of each fit, and does not accept initial centres. Here one Spark job advances all
unconverged fits by one iteration, and tasks return only per-cluster aggregates.
"""

from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, product

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from convolytics.errors import InputError
from convolytics.functions.hashing import uniform
from convolytics.learning.matrices import VectorBlock, VectorBlocks, with_matrix_columns
from convolytics.sources.tables import (
    collect_bounded,
    read_with_fallback_schema,
    create_literal_df,
    write_parquet,
)

DEFAULT_NUM_CLUSTERS = 5
DEFAULT_NUM_STARTS = 10
DEFAULT_SEED = 42
MAX_CLUSTERS = 10_000

# (vector group, number of leading dimensions to use)
FeatureSpace = tuple[int, int]

_INIT_PASSES = 4
_OVERSAMPLING, _MIN_DRAWN = 4, 64
_INIT_ITERATIONS = 12
_MAX_ITERATIONS = 300
_MATMUL_TOLERANCE = 1e-9
_ROUNDING_NOISE = 1e-20
_CENTROIDS_PER_MATMUL = 192
# An inertia below this fraction of its sum of squares has lost too much precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-4
_MODEL_SCHEMA = (
    "label int, centre array<double>, mean array<double>, size long, inertia double"
)
_MODEL_WITH_IDS_SCHEMA = f"{_MODEL_SCHEMA}, cluster_id long"


def squared_distances(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute squared row-to-centre distances elementwise, so equal inputs give equal results."""
    columns = [np.square(matrix - centre).sum(axis=1) for centre in centres]
    return np.stack(columns, axis=1)


def nearest(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each row's nearest centre, breaking ties by lowest index.

    Uses a matrix product, falling back to exact distances for near-ties within its rounding error.
    """
    sq_norms = np.square(centres).sum(axis=1)
    scores = sq_norms[:, None] - 2 * centres @ matrix.T
    labels = scores.argmin(axis=0)
    ambiguous = (scores <= scores.min(axis=0) + _MATMUL_TOLERANCE * sq_norms.max()).sum(
        axis=0
    ) > 1
    if ambiguous.any():
        labels[ambiguous] = squared_distances(matrix[ambiguous], centres).argmin(axis=1)
    return labels


def _compute_cluster_sums(
    matrix: np.ndarray, labels: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    membership = (labels == np.arange(k)[:, None]).astype(matrix.dtype)
    return np.bincount(labels, minlength=k), membership @ matrix


def _compute_cluster_means(
    sizes: np.ndarray, sums: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    return np.divide(sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0)


@dataclass(frozen=True)
class AssignmentStats:
    """Per-cluster statistics from assigning every vector to the nearest of ``centres``.

    ``worst_vector``, the vector farthest from its centre, is only used to reseed an empty cluster
    and is not meaningful otherwise.
    """

    centres: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray
    inertias: np.ndarray
    moved: int
    worst_distance: float
    worst_vector: np.ndarray

    @property
    def means(self) -> np.ndarray:
        """The mean of each cluster; an empty cluster keeps its centre."""
        return _compute_cluster_means(self.sizes, self.sums, self.centres)

    @property
    def scatter(self) -> np.ndarray:
        """Each cluster's sum of squared distances to its own mean."""
        offset = self.sizes * np.square(self.means - self.centres).sum(axis=1)
        return np.maximum(self.inertias - offset, 0.0)

    @property
    def wastes_a_centre(self) -> bool:
        """Whether a cluster is empty while another has a vector that could reseed it."""
        return not self.sizes.all() and self.worst_distance > _ROUNDING_NOISE


@dataclass(frozen=True)
class AssignmentStep:
    """Centres to evaluate on one vector group. Narrower centres use only its leading dimensions."""

    centres: np.ndarray
    group: int = 0
    earlier_centres: np.ndarray | None = None


class _AssignmentAggregator:
    """Runs multiple assignment steps on the same vectors using shared matrix products."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self.origin = matrix.mean(axis=0)
        offsets = matrix - self.origin
        ones = np.ones(len(matrix))
        self.radius = np.sqrt(np.einsum("ij,ij->i", offsets, offsets).max()) or 1.0
        self.coarse = np.column_stack([offsets / self.radius, ones]).astype(np.float32)
        self.terms = np.column_stack(
            [matrix, np.einsum("ij,ij->i", matrix, matrix), ones]
        )

    def memberships(self, centre_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return a boolean mask with one row per centre of each set, marking its assigned vectors.

        Uses single precision, recomputing near-ties within its rounding error in double precision.
        """
        count, width = self.matrix.shape
        centres = (np.vstack(centre_sets) - self.origin) / self.radius
        sq_norms = np.square(centres).sum(axis=1)
        error_bounds = (
            2
            * (width + 4)
            * np.finfo(np.float32).eps
            * (sq_norms + 2 * np.sqrt(sq_norms))
        )
        membership = np.empty((len(centres), count), bool)
        cursor = 0
        with np.errstate(over="ignore", invalid="ignore"):
            scores = (
                np.column_stack([-2 * centres, sq_norms]).astype(np.float32)
                @ self.coarse.T
            )
            for k, group in groupby(centre_sets, len):
                k_sets = list(group)
                rows = slice(cursor, cursor := cursor + k * len(k_sets))
                k_scores, mask = (
                    array[rows].reshape(-1, k, count) for array in (scores, membership)
                )
                tolerance = (
                    error_bounds[rows].reshape(-1, k, 1).max(axis=1).astype(np.float32)
                )
                np.less_equal(
                    k_scores, (k_scores.min(axis=1) + tolerance)[:, None], out=mask
                )
                ambiguous = (
                    mask.view(np.uint8).sum(axis=1, dtype=np.min_scalar_type(k)) != 1
                )
                for set_index in np.flatnonzero(ambiguous.any(axis=1)):
                    ambiguous_indices = np.flatnonzero(ambiguous[set_index])
                    labels = nearest(self.matrix[ambiguous_indices], k_sets[set_index])
                    mask[set_index][:, ambiguous_indices] = (
                        labels == np.arange(k)[:, None]
                    )
        return membership

    def tallies(self, steps: Sequence[AssignmentStep]) -> Iterator[tuple]:
        """Yield ``((sizes, sums, inertias, moved), (worst_distance, worst_vector))`` per step."""
        membership = previous = self.memberships([step.centres for step in steps])
        if any(step.earlier_centres is not None for step in steps):
            centre_sets = [
                s.centres if s.earlier_centres is None else s.earlier_centres
                for s in steps
            ]
            previous = self.memberships(centre_sets)
        centres = np.vstack([step.centres for step in steps])
        reassigned = membership > previous
        totals = membership.astype(np.float64) @ self.terms
        sums = totals[:, :-2]
        sizes = totals[:, -1].astype(int)
        sq_sums = totals[:, -2] + sizes * np.square(centres).sum(axis=1)
        inertias = sq_sums - 2 * np.einsum("ij,ij->i", centres, sums)
        needs_distances = ~(inertias > _CANCELLATION_THRESHOLD * sq_sums)
        cursor = 0

        for step in steps:
            rows = slice(cursor, cursor := cursor + len(step.centres))
            farthest = 0.0, ()
            # A globally empty cluster is empty in every block, so all blocks take this branch.
            if needs_distances[rows].any():
                labels = membership[rows].argmax(axis=0)
                offsets = step.centres[labels] - self.matrix
                distances = np.einsum("ij,ij->i", offsets, offsets)
                inertias[rows] = np.bincount(labels, distances, len(step.centres))
                farthest = distances.max(), tuple(self.matrix[distances.argmax()])
            moved = int(np.count_nonzero(reassigned[rows]))
            yield (sizes[rows], sums[rows], inertias[rows], moved), farthest


def _batch_steps(
    steps: Sequence[AssignmentStep],
) -> dict[FeatureSpace, list[list[int]]]:
    """Batch step indices by feature space, ordered by k, so each batch shares matrix products."""
    batches: dict[FeatureSpace, list[list[int]]] = {}
    for index, step in sorted(
        enumerate(steps), key=lambda entry: len(entry[1].centres)
    ):
        k, width = step.centres.shape
        space_batches = batches.setdefault((step.group, width), [])
        if (
            not space_batches
            or k * (len(space_batches[-1]) + 1) > _CENTROIDS_PER_MATMUL
        ):
            space_batches.append([])
        space_batches[-1].append(index)
    return batches


def run_assignment_steps(
    blocks: VectorBlocks, steps: Mapping[Hashable, AssignmentStep]
) -> dict[Hashable, AssignmentStats]:
    """Run all assignment steps in one pass. Steps with no vectors are omitted from the result."""
    if not steps:
        return {}
    step_list = list(steps.values())
    batches = _batch_steps(step_list)

    def summarise_block(block: VectorBlock) -> dict[int, tuple]:
        block_stats = {}
        for (group, width), space_batches in batches.items():
            if group == block.group:
                aggregator = _AssignmentAggregator(block.matrix[:, :width])
                for batch in space_batches:
                    block_stats.update(
                        zip(batch, aggregator.tallies([step_list[i] for i in batch]))
                    )
        return block_stats

    def merge(a: tuple, b: tuple) -> tuple:
        (sums_a, farthest_a), (sums_b, farthest_b) = a, b
        return tuple(x + y for x, y in zip(sums_a, sums_b)), max(farthest_a, farthest_b)

    stats = blocks.aggregate(summarise_block, merge)
    keys = list(steps)
    return {
        keys[i]: AssignmentStats(
            step_list[i].centres, *sums, distance, np.array(vector)
        )
        for i, (sums, (distance, vector)) in sorted(stats.items())
    }


@dataclass(frozen=True)
class KMeansModel:
    """Fitted centres, with the mean, size and inertia of the cluster assigned to each.

    Clusters are numbered from 0 unless ``ids`` carries over the IDs of an earlier fit.
    """

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    inertias: np.ndarray
    ids: np.ndarray | None = None

    @property
    def cluster_ids(self) -> np.ndarray:
        """The cluster ID of each centre."""
        return np.arange(len(self.centres)) if self.ids is None else self.ids

    @classmethod
    def of(cls, assignment: AssignmentStats) -> "KMeansModel":
        """Build a model of the non-empty clusters, ordered by descending size for any start."""
        order = np.lexsort((*assignment.means.round(9).T[::-1], -assignment.sizes))
        order = order[assignment.sizes[order] > 0]
        columns = (
            assignment.centres,
            assignment.means,
            assignment.sizes,
            assignment.scatter,
        )
        return cls(*(column[order] for column in columns))

    @classmethod
    def unfitted(cls, width: int) -> "KMeansModel":
        """Return an empty model with no clusters."""
        return cls(
            np.empty((0, width)), np.empty((0, width)), np.empty(0, int), np.empty(0)
        )

    def label(
        self,
        df: DataFrame,
        name: str = "cluster_id",
        vector: Column | str = "embedding",
    ) -> DataFrame:
        """Add the cluster ID and ``sq_distance`` to its mean; both are null for an empty model."""
        centres = self.centres
        means = self.means
        ids = self.cluster_ids
        if not len(centres):
            vector = F.lit(None).cast("array<double>")

        def predict(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            labels = nearest(matrix, centres) if len(matrix) else np.empty(0, int)
            return ids[labels], np.square(matrix - means[labels]).sum(axis=1)

        schema = f"{name} {'int' if self.ids is None else 'long'}, sq_distance double"
        return with_matrix_columns(df, predict, centres.shape[1], schema, vector)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a Parquet table with one row per cluster."""
        columns = [
            c.tolist() for c in (self.centres, self.means, self.sizes, self.inertias)
        ]
        rows = [(index, *values) for index, values in enumerate(zip(*columns))]
        schema = _MODEL_SCHEMA
        if self.ids is not None:
            schema, rows = _MODEL_WITH_IDS_SCHEMA, [
                (*row, i) for row, i in zip(rows, self.ids.tolist())
            ]
        write_parquet(create_literal_df(spark, rows, schema), path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, width: int | None = None
    ) -> "KMeansModel":
        """Load a saved model. Raise ``InputError`` if it is unreadable or its ``width`` differs."""
        schemas = map(StructType.fromDDL, (_MODEL_WITH_IDS_SCHEMA, _MODEL_SCHEMA))
        try:
            model_df = read_with_fallback_schema(spark, path, *schemas)
            rows = sorted(collect_bounded(model_df, MAX_CLUSTERS, "clusters"))
        except (PySparkException, Py4JJavaError) as error:
            raise InputError(f"{path} is not a readable cluster model") from error
        if not rows:
            return cls.unfitted(width or 1)
        if width not in (None, len(rows[0].centre)):
            raise InputError(
                f"{path} is a model for width {len(rows[0].centre)}, not {width}"
            )
        _, *columns = zip(*rows)
        return cls(*map(np.array, columns))


@dataclass(frozen=True)
class KMeansProblem:
    """A request for ``k`` clusters over the first ``width`` dimensions of one vector group."""

    k: int
    width: int
    group: int = 0


def _exponential_variates(key_hashes: np.ndarray, *seed: int) -> np.ndarray:
    """Return one exponential variate per vector, determined by its key hash and the seed."""
    return -np.log(uniform(key_hashes, *seed))


def _sample_candidates(
    blocks: VectorBlocks,
    candidates: Mapping[FeatureSpace, np.ndarray],
    count: int,
    *seed: int,
) -> dict[FeatureSpace, np.ndarray]:
    """Add up to ``count`` candidates per space, weighted by squared distance to existing ones."""

    def take_smallest(
        sort_keys: np.ndarray, matrix: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = np.argsort(sort_keys)[:count]
        return sort_keys[indices], matrix[indices]

    def sample_block(
        block: VectorBlock, centres: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        matrix = block.matrix[:, : centres.shape[1]]
        weights = np.ones(len(block.lots))
        if len(centres):
            labels = _AssignmentAggregator(matrix).memberships([centres]).argmax(axis=0)
            weights = np.square(matrix - centres[labels]).sum(axis=1)
        eligible = weights > _ROUNDING_NOISE
        return take_smallest(
            _exponential_variates(block.lots[eligible], *seed) / weights[eligible],
            matrix[eligible],
        )

    samples = blocks.aggregate(
        lambda block: {
            s: sample_block(block, candidates[s])
            for s in candidates
            if s[0] == block.group
        },
        lambda a, b: take_smallest(*map(np.concatenate, zip(a, b))),
    )
    return {
        s: np.unique(np.vstack([candidates[s], new]), axis=0)
        for s, (_, new) in samples.items()
    }


def _compute_candidate_cells(
    blocks: VectorBlocks, problems: Sequence[KMeansProblem], seed: int
) -> dict[FeatureSpace, AssignmentStats]:
    """Sample candidates with k-means|| (Bahmani et al., 2012) and summarise their Voronoi cells."""
    candidates = {
        (problem.group, problem.width): np.empty((0, problem.width))
        for problem in problems
    }
    count = _OVERSAMPLING * max(problem.k for problem in problems)
    for pass_index in range(_INIT_PASSES):
        candidates = _sample_candidates(
            blocks, candidates, max(count, _MIN_DRAWN), seed, pass_index
        )
    return run_assignment_steps(
        blocks,
        {
            space: AssignmentStep(centres, space[0])
            for space, centres in candidates.items()
        },
    )


def _init_centroids(
    cells: AssignmentStats, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007) and Lloyd steps on weighted cells."""
    non_empty = cells.sizes > 0
    points = cells.means[non_empty]
    sizes = cells.sizes[non_empty]
    sums = cells.sums[non_empty]
    centres = points[[rng.choice(len(points), p=sizes / sizes.sum())]]
    min_distances = squared_distances(points, centres)[:, 0]
    while len(centres) < k and min_distances.max() > _ROUNDING_NOISE:
        candidates = rng.choice(
            points,
            2 + int(np.log(k)),
            p=sizes * min_distances / (sizes @ min_distances),
        )
        trial_distances = np.minimum(
            min_distances[:, None], squared_distances(points, candidates)
        )
        best = (sizes @ trial_distances).argmin()
        centres = np.vstack([centres, candidates[best]])
        min_distances = trial_distances[:, best]

    for _ in range(_INIT_ITERATIONS):
        membership = nearest(points, centres) == np.arange(len(centres))[:, None]
        centres = _compute_cluster_means(membership @ sizes, membership @ sums, centres)
    return np.resize(centres[np.lexsort(centres.round(9).T)], (k, points.shape[1]))


def _build_next_step(group: int, assignment: AssignmentStats) -> AssignmentStep:
    centres = assignment.means
    if assignment.wastes_a_centre:
        centres[assignment.sizes.argmin()] = assignment.worst_vector
    return AssignmentStep(centres, group, assignment.centres)


def _run_until_converged(
    blocks: VectorBlocks,
    steps: Mapping[Hashable, AssignmentStep],
    max_moved_fraction: float,
    least_gain: float,
) -> dict[Hashable, AssignmentStats]:
    def should_continue(previous: AssignmentStats, result: AssignmentStats) -> bool:
        improved = (
            not least_gain
            or result.scatter.sum() < (1 - least_gain) * previous.scatter.sum()
        )
        return previous.wastes_a_centre or (
            improved and result.moved > max_moved_fraction * result.sizes.sum()
        )

    latest = run_assignment_steps(blocks, steps)
    unconverged = dict(latest)
    for _ in range(_MAX_ITERATIONS):
        next_steps = {
            run: _build_next_step(steps[run].group, previous)
            for run, previous in unconverged.items()
        }
        unconverged = {
            run: result
            for run, result in run_assignment_steps(blocks, next_steps).items()
            if should_continue(latest[run], result)
        }
        if not unconverged:
            return latest
        latest.update(unconverged)
    raise InputError(f"K-means did not converge within {_MAX_ITERATIONS} iterations")


def fit_kmeans(
    blocks: VectorBlocks,
    problems: Sequence[KMeansProblem],
    starts: int = DEFAULT_NUM_STARTS,
    seed: int = DEFAULT_SEED,
    max_moved_fraction: float = 0.005,
    least_gain: float = 0.0,
) -> dict[KMeansProblem, KMeansModel]:
    """Fit several k-means problems at once, keeping the best of ``starts`` runs for each.

    Each run is initialised from all vectors and iterates until at most ``max_moved_fraction`` of
    them would change cluster. Runs are compared only after convergence. With fewer than ``k``
    distinct vectors, each gets its own cluster. If only the inertia is needed, ``least_gain`` also
    stops a run once the relative improvement per iteration falls below that value.
    """
    cells = _compute_candidate_cells(blocks, problems, seed)
    steps = {}
    for problem, start in product(problems, range(starts)):
        if (space := (problem.group, problem.width)) in cells:
            centres = _init_centroids(
                cells[space], problem.k, np.random.default_rng([seed, start])
            )
            # Deduplicate runs with identical initial centres, as they would give the same result.
            steps[problem, centres.round(9).tobytes()] = AssignmentStep(
                centres, problem.group
            )

    best: dict[KMeansProblem, AssignmentStats] = {}
    for (problem, _), result in _run_until_converged(
        blocks, steps, max_moved_fraction, least_gain
    ).items():
        # A later run must improve by more than the floating-point noise from summation order.
        if problem not in best or result.scatter.sum() < best[problem].scatter.sum() * (
            1 - 1e-9
        ):
            best[problem] = result
    return {
        p: KMeansModel.of(best[p]) if p in best else KMeansModel.unfitted(p.width)
        for p in problems
    }
