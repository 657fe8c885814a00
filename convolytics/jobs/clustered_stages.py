"""Phase 4: embed the stage texts and cluster them with and without profile scores."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convolytics.learning import clustering, gap_statistic
from convolytics.learning.embeddings import (
    Encoder,
    append_pair_scores,
    split_and_repartition_long_texts,
)
from convolytics.learning.kmeans import (
    DEFAULT_NUM_CLUSTERS,
    DEFAULT_SEED,
    DEFAULT_NUM_STARTS,
)
from convolytics.learning.matrices import VectorBlocks
from convolytics.learning.projection import Moments, project
from convolytics.operators.joins import broadcast_if_small, is_small
from convolytics.schemas import PAIR_FEATURES, STAGE_KEY, STAGE_PIECES
from convolytics.sources.tables import read_csv, read_table, write_csv, write_parquet
from convolytics.sources.workspace import materialize

logger = logging.getLogger(__name__)

TEXT_VECTORS_FILE = "embeddings_without_profile.parquet"
FUSED_VECTORS_FILE = "embeddings_with_profile.parquet"
ELBOW_CURVES_FILE = "elbow_curves.parquet"
GAP_CURVES_FILE = "gap_curves.parquet"
COORDINATES_2D_FILE = "coordinates_2d.parquet"
COORDINATES_3D_FILE = "coordinates_3d.parquet"
PASSAGES_FILE = "stage_passages.parquet"
LABELS_FILE = "stage_labels.parquet"
LABELLED_STAGES_FILE = "clustered_stages.csv"

_LONG_TEXT_THRESHOLD = 1 << 20


@dataclass(frozen=True)
class ClusterReport:
    """The number of stages in each cluster, per method."""

    cluster_sizes: dict[str, list[int]]


def _build_plot_coordinates(projections: dict[str, DataFrame], axes: str) -> DataFrame:
    """Union both methods' projected points, each labelled with its own method's cluster id."""
    points_a, points_b = (
        points.select(
            F.lit(method).alias("method"),
            *STAGE_KEY,
            F.col(f"cluster_{method}").alias("cluster_id"),
            *axes,
        )
        for method, points in projections.items()
    )
    return points_a.union(points_b)


def get_model_path(output_dir: str, method: str) -> str:
    """Return the path of a method's saved model."""
    return f"{output_dir}/cluster_model_{method}.parquet"


def _join_labels(
    stages: DataFrame, labels: DataFrame, passages: DataFrame
) -> DataFrame:
    """Join labels to stages, broadcasting those of the few long texts to avoid shuffling them."""
    if is_small(labels):
        return stages.join(F.broadcast(labels), STAGE_KEY)
    text_sizes = passages.groupBy(*STAGE_KEY).agg(
        F.sum(F.octet_length("text")).alias("size")
    )
    long_text_labels = materialize(
        labels.join(
            text_sizes.filter(F.col("size") > _LONG_TEXT_THRESHOLD), STAGE_KEY, "semi"
        )
    )
    is_long = F.octet_length("text") > _LONG_TEXT_THRESHOLD
    labelled_long_stages = stages.filter(is_long).join(
        broadcast_if_small(long_text_labels), STAGE_KEY
    )
    return stages.filter(~is_long).join(labels, STAGE_KEY).union(labelled_long_stages)


def run(
    spark: SparkSession,
    stages_path: str,
    pair_features_path: str,
    output_dir: str,
    encoder: Encoder,
    k: int | None = DEFAULT_NUM_CLUSTERS,
    max_k: int = clustering.MAX_K,
    starts: int = DEFAULT_NUM_STARTS,
    seed: int = DEFAULT_SEED,
) -> ClusterReport:
    """Write both methods' vectors, models, elbow curves and coordinates, and the labelled stages.

    The stage table may contain whole texts or pieces; vectors and labels are the same either way.
    For downstream jobs, the texts are also saved as size-limited passages and the labels as a
    narrow table. If ``k`` is None, it is selected per method with the gap statistic, and the gap
    curves are written too.
    """
    stages = read_csv(spark, stages_path, STAGE_PIECES, optional=["text_offset"])
    stages = stages.fillna({"text": ""})
    pair_features = read_table(spark, pair_features_path, PAIR_FEATURES)

    def write_output(df: DataFrame, filename: str) -> DataFrame:
        return write_parquet(df, f"{output_dir}/{filename}")

    passages = write_output(
        split_and_repartition_long_texts(stages.select(*STAGE_KEY, "text")),
        PASSAGES_FILE,
    )
    text_vectors = write_output(
        encoder.encode(passages, STAGE_KEY).drop("known_words"), TEXT_VECTORS_FILE
    )
    fused_vectors = write_output(
        append_pair_scores(text_vectors, pair_features, precision="float"),
        FUSED_VECTORS_FILE,
    )

    dims = clustering.get_method_dimensions(encoder.width)
    with VectorBlocks.of(fused_vectors, dims["b"]).cached() as blocks:
        k_values = sorted({k or 1, *range(1, max_k + 1)})
        models = clustering.fit_k_sweep(blocks, dims, k_values, starts, seed)
        moments = Moments.of(blocks)
        k_by_method = dict.fromkeys(dims, k)
        if k is None:
            curves = gap_statistic.compute_gap_curves(blocks, dims, models, seed=seed)
            k_by_method = {
                method: gap_statistic.select_best_k(curve)
                for method, curve in curves.items()
            }
            write_output(gap_statistic.build_gap_table(spark, curves), GAP_CURVES_FILE)
    write_output(clustering.build_elbow_table(spark, models), ELBOW_CURVES_FILE)
    selected_models = {
        method: models[method, num_clusters]
        for method, num_clusters in k_by_method.items()
    }
    for method, model in selected_models.items():
        model.save(spark, get_model_path(output_dir, method))
    labelled_vectors = materialize(
        clustering.assign_cluster_labels(fused_vectors, selected_models)
    )

    feature_cols = {
        method: F.slice("embedding", 1, dim) for method, dim in dims.items()
    }
    for axes, filename in ("xy", COORDINATES_2D_FILE), ("xyz", COORDINATES_3D_FILE):
        projections = {
            m: project(
                labelled_vectors, moments.leading(dims[m]), axes, feature_cols[m]
            )
            for m in dims
        }
        write_output(_build_plot_coordinates(projections, axes), filename)
    labels = write_output(labelled_vectors.drop("embedding"), LABELS_FILE)
    write_csv(
        _join_labels(stages, labels, passages).select(
            *stages.columns, "cluster_a", "cluster_b"
        ),
        f"{output_dir}/{LABELLED_STAGES_FILE}",
    )
    report = ClusterReport(
        {method: model.sizes.tolist() for method, model in selected_models.items()}
    )
    logger.info("%s", report)
    return report
