"""Cluster saved stage vectors, selecting the number of clusters with the gap statistic."""

import logging

from pyspark.sql import DataFrame

from convolytics.errors import InputError
from convolytics.jobs.clustered_stages import (
    GAP_CURVES_FILE,
    LABELS_FILE,
    get_model_path,
)
from convolytics.learning import clustering, gap_statistic
from convolytics.learning.kmeans import DEFAULT_SEED
from convolytics.learning.matrices import VectorBlocks
from convolytics.sources.tables import write_parquet

logger = logging.getLogger(__name__)


def run(
    fused_vectors: DataFrame,
    text_dim: int,
    output_dir: str,
    max_k: int = clustering.MAX_K,
    reference_sets: int = gap_statistic.NUM_REFERENCE_SETS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write and return both methods' gap curves, and save the selected models and their labels."""
    if max_k < 1:
        raise InputError("The largest k must be at least 1")
    spark = fused_vectors.sparkSession
    dims = clustering.get_method_dimensions(text_dim)
    with VectorBlocks.of(fused_vectors, dims["b"]).cached() as blocks:
        models = clustering.fit_k_sweep(blocks, dims, range(1, max_k + 1), seed=seed)
        curves = gap_statistic.compute_gap_curves(
            blocks, dims, models, reference_sets, seed
        )

    k_by_method = {
        method: gap_statistic.select_best_k(curve) for method, curve in curves.items()
    }
    logger.info("Clusters per method: %s", k_by_method)
    selected_models = {method: models[method, k] for method, k in k_by_method.items()}
    for method, model in selected_models.items():
        model.save(spark, get_model_path(output_dir, method))
    labels = clustering.assign_cluster_labels(fused_vectors, selected_models).drop(
        "embedding"
    )
    write_parquet(labels, f"{output_dir}/{LABELS_FILE}")
    return write_parquet(
        gap_statistic.build_gap_table(spark, curves), f"{output_dir}/{GAP_CURVES_FILE}"
    )
