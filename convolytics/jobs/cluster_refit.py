"""Refit clusters while keeping their ids stable, so that reports stay comparable."""

import logging
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convolytics.errors import InputError
from convolytics.learning.anchors import Anchors
from convolytics.learning.clustering import fit_clusters
from convolytics.learning.embeddings import filter_valid_vectors
from convolytics.learning.kmeans import (
    DEFAULT_NUM_CLUSTERS,
    DEFAULT_SEED,
    DEFAULT_NUM_STARTS,
    KMeansModel,
)
from convolytics.learning.matching import assign_stable_ids, flag_splits_and_merges
from convolytics.operators.joins import lookup_join
from convolytics.schemas import CLUSTER_ANCHORS, STAGE_KEY
from convolytics.sources.tables import (
    collect_bounded,
    read_parquet,
    require_input,
    create_literal_df,
    write_parquet,
)
from convolytics.sources.workspace import materialize

logger = logging.getLogger(__name__)

MODEL = "cluster_model.parquet"
OVERLAPS_FILE = "cluster_overlaps.parquet"
LABELS_FILE = "stage_labels.parquet"

_MAX_OVERLAPS = 1_000_000
_OVERLAP_SCHEMA = (
    "label int, old_cluster_id long, cluster_id long, overlap_count long, is_new boolean, "
    "is_retired boolean"
)


def read_centroids(spark: SparkSession, path: str) -> Anchors:
    """Read cluster centroids from a table of hand-picked anchors or from a saved model."""
    require_input(spark, path)
    if "embedding" in spark.read.parquet(path).columns:
        return Anchors.read(read_parquet(spark, path, CLUSTER_ANCHORS))
    model = KMeansModel.load(spark, path)
    if not len(model.centres):
        raise InputError(f"{path} holds no clusters")
    return Anchors(model.cluster_ids, model.centres)


def _build_overlap_table(
    spark: SparkSession,
    overlap_counts: dict[tuple[int, int], int],
    old_ids: list[int],
    new_ids: list[int],
) -> DataFrame:
    """Build the table of overlaps between old and new clusters.

    An old cluster with no rows is included as retired, with a null ``cluster_id``.
    """
    old_id_set = set(old_ids)
    new_id_set = set(new_ids)
    rows = [
        (
            label,
            old_id,
            new_ids[label],
            count,
            new_ids[label] not in old_id_set,
            old_id not in new_id_set,
        )
        for (old_id, label), count in sorted(overlap_counts.items())
    ]
    empty_cluster_ids = old_id_set - {old_id for old_id, _ in overlap_counts}
    rows += [
        (None, old_id, None, 0, False, True) for old_id in sorted(empty_cluster_ids)
    ]
    return flag_splits_and_merges(create_literal_df(spark, rows, _OVERLAP_SCHEMA))


def run(
    vectors: DataFrame,
    old_centroids: Anchors,
    output_dir: str,
    k: int = DEFAULT_NUM_CLUSTERS,
    starts: int = DEFAULT_NUM_STARTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit ``k`` clusters from scratch and assign ids that maximize overlap with the old clusters.

    The model is saved with those ids, so it can be the baseline for the next refit. The overlap
    table is written with flags for splits, merges, and new and retired ids. Every stage with a
    valid vector is written and returned with its old and new cluster ids.
    """
    spark = vectors.sparkSession
    valid_vectors = filter_valid_vectors(vectors, old_centroids.width)
    model = fit_clusters(valid_vectors, old_centroids.width, k, starts, seed)
    assignments = model.label(
        old_centroids.label(valid_vectors).withColumnRenamed(
            "cluster_id", "old_cluster_id"
        ),
        "label",
    )
    overlap_key = ["old_cluster_id", "label"]
    assignments = materialize(assignments.select(*STAGE_KEY, *overlap_key))

    overlap_rows = collect_bounded(
        assignments.groupBy(*overlap_key).count(), _MAX_OVERLAPS, "overlapping clusters"
    )
    overlap_counts = {(old_id, label): count for old_id, label, count in overlap_rows}
    new_ids = assign_stable_ids(
        overlap_counts, len(model.centres), int(old_centroids.ids.max()) + 1
    )
    replace(model, ids=np.array(new_ids, np.int64)).save(spark, f"{output_dir}/{MODEL}")
    num_unchanged = sum(
        count
        for (old_id, label), count in overlap_counts.items()
        if new_ids[label] == old_id
    )
    logger.info(
        "%d of %d stages keep their cluster id",
        num_unchanged,
        sum(overlap_counts.values()),
    )

    overlaps = _build_overlap_table(
        spark, overlap_counts, old_centroids.ids.tolist(), new_ids
    )
    overlaps = write_parquet(overlaps, f"{output_dir}/{OVERLAPS_FILE}")
    labels = lookup_join(
        assignments, overlaps.filter(F.col("overlap_count") > 0), overlap_key
    ).select(
        *STAGE_KEY,
        "old_cluster_id",
        "cluster_id",
        "overlap_count",
        "is_split",
        "is_merge",
    )
    return write_parquet(labels, f"{output_dir}/{LABELS_FILE}")
