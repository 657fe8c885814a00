"""Cluster stages without and with profile scores (methods ``a`` and ``b``), and select k."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convolytics.learning.kmeans import (
    DEFAULT_NUM_CLUSTERS,
    DEFAULT_SEED,
    DEFAULT_NUM_STARTS,
    KMeansModel,
    KMeansProblem,
    fit_kmeans,
)
from convolytics.learning.matrices import VectorBlocks
from convolytics.schemas import PROFILE_SCORES, STAGE_KEY, STAGES
from convolytics.sources.tables import create_literal_df

MAX_K = 10


def get_method_dimensions(text_width: int) -> dict[str, int]:
    """Return the number of leading dimensions of a fused vector that each method uses."""
    return {"a": text_width, "b": text_width + len(PROFILE_SCORES)}


def fit_clusters(
    vectors: DataFrame,
    width: int,
    k: int = DEFAULT_NUM_CLUSTERS,
    num_starts: int = DEFAULT_NUM_STARTS,
    seed: int = DEFAULT_SEED,
) -> KMeansModel:
    """Fit a k-means model with ``k`` clusters to valid vectors."""
    problem = KMeansProblem(k, width)
    with VectorBlocks.of(vectors, width).cached() as blocks:
        return fit_kmeans(blocks, [problem], num_starts, seed)[problem]


def fit_k_sweep(
    fused_blocks: VectorBlocks,
    widths: Mapping[str, int],
    k_values: Iterable[int] = range(1, MAX_K + 1),
    num_starts: int = DEFAULT_NUM_STARTS,
    seed: int = DEFAULT_SEED,
) -> dict[tuple[str, int], KMeansModel]:
    """Fit a model for every method and k, sharing each pass over the fused vectors."""
    problems = {
        (method, k): KMeansProblem(k, width)
        for k in k_values
        for method, width in widths.items()
    }
    models = fit_kmeans(fused_blocks, list(problems.values()), num_starts, seed)
    return {key: models[problem] for key, problem in problems.items()}


def assign_cluster_labels(
    fused_vectors: DataFrame, models: Mapping[str, KMeansModel]
) -> DataFrame:
    """Add ``cluster_<method>`` for each model, using the leading dimensions it was fitted on."""
    for method, model in models.items():
        vector = F.slice("embedding", 1, model.centres.shape[1])
        fused_vectors = model.label(fused_vectors, f"cluster_{method}", vector).drop(
            "sq_distance"
        )
    return fused_vectors


def build_elbow_table(
    spark: SparkSession, models: Mapping[tuple[str, int], KMeansModel]
) -> DataFrame:
    """Return the inertia per method and k, for k up to the number of distinct vectors."""
    rows = [
        (method, k, int(model.sizes.sum()), float(model.inertias.sum()))
        for (method, k), model in sorted(models.items())
        if len(model.centres) == k
    ]
    return create_literal_df(
        spark, rows, "method string, k int, vector_count long, inertia double"
    )


def cluster_by_stage(
    vectors: DataFrame,
    width: int,
    k: int = DEFAULT_NUM_CLUSTERS,
    num_starts: int = DEFAULT_NUM_STARTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster the three lifecycle stages separately; labels are not comparable across stages."""
    problems = [KMeansProblem(k, width, stage) for stage in STAGES]
    with VectorBlocks.of(vectors, width, group="stage").cached() as blocks:
        models = fit_kmeans(blocks, problems, num_starts, seed)

    def assign_labels(problem: KMeansProblem) -> DataFrame:
        model = models[problem]
        cluster_size = F.lit(model.sizes.tolist()).cast("array<long>")[
            F.col("cluster_id")
        ]
        labelled_vectors = model.label(vectors.filter(F.col("stage") == problem.group))
        return labelled_vectors.select(
            *STAGE_KEY, "cluster_id", cluster_size.alias("cluster_size")
        )

    return reduce(DataFrame.union, map(assign_labels, problems))
