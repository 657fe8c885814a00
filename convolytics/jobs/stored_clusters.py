"""Persist fitted cluster models so stages can be relabelled without redefining the clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from convolytics.jobs import refresh
from convolytics.jobs.clustered_stages import get_model_path
from convolytics.learning import clustering
from convolytics.learning.embeddings import Encoder, append_pair_scores
from convolytics.learning.kmeans import DEFAULT_NUM_CLUSTERS, KMeansModel
from convolytics.learning.matrices import VectorBlocks
from convolytics.operators.joins import lookup_join
from convolytics.operators.stages import label_stages, stage_messages
from convolytics.operators.updates import apply_changes
from convolytics.schemas import STAGE_KEY, STAGE_LABELS, STAGE_VECTORS
from convolytics.sources.keyed_table import KeyedTable
from convolytics.sources.workspace import materialize

_LABELLED_VECTORS_SCHEMA = StructType([*STAGE_LABELS, STAGE_VECTORS["embedding"]])


class ClusterStore:
    """Stores both methods' models, the stage table, and each stage's vector and labels.

    The stored vector is method ``b``'s; method ``a`` uses its leading dimensions. Redelivered
    messages are deduplicated.
    """

    def __init__(self, spark: SparkSession, base_dir: str, encoder: Encoder):
        self.spark = spark
        self.folder = base_dir
        self.encoder = encoder
        self.widths = clustering.get_method_dimensions(encoder.width)
        self.stages = refresh.stage_table(spark, f"{base_dir}/stages")
        self.labelled = KeyedTable(
            spark, f"{base_dir}/labelled", _LABELLED_VECTORS_SCHEMA, STAGE_KEY
        )

    def fit(
        self, log: DataFrame, pair_features: DataFrame, k: int = DEFAULT_NUM_CLUSTERS
    ) -> None:
        """Embed and cluster all stages of a log, and persist the state needed by ``refresh``."""
        texts = stage_messages(label_stages(log, keep_copies=False))
        fused_vectors = materialize(self._embed(texts, pair_features))
        with VectorBlocks.of(fused_vectors, self.widths["b"]).cached() as blocks:
            sweep_models = clustering.fit_k_sweep(blocks, self.widths, [k])
        models = {method: sweep_models[method, k] for method in self.widths}
        self.stages.build(log)
        self.labelled.replace(clustering.assign_cluster_labels(fused_vectors, models))
        for method, model in models.items():
            model.save(self.spark, get_model_path(self.folder, method))

    def refresh(
        self, log: DataFrame, updates: DataFrame, pair_features: DataFrame
    ) -> DataFrame:
        """Embed and label the stages whose text is added or changed by ``updates`` to ``log``.

        Returns every stage that exists before or after the refresh, with its ``status`` and its
        old and new labels.
        """
        models = {
            method: KMeansModel.load(
                self.spark, get_model_path(self.folder, method), width
            )
            for method, width in self.widths.items()
        }
        old_labels = self._labels().toDF(*STAGE_KEY, "old_cluster_a", "old_cluster_b")
        piece_changes, history = self.stages.changes(log, updates)
        stage_changes = materialize(refresh.get_stages_to_embed(piece_changes))
        texts = stage_messages(label_stages(history, keep_copies=False))
        texts = lookup_join(
            texts, stage_changes.filter("needs_embedding"), STAGE_KEY, "left_semi"
        )
        upserts = clustering.assign_cluster_labels(
            self._embed(texts, pair_features), models
        )
        deletes = stage_changes.filter(F.col("change_type") == "delete").select(
            *STAGE_KEY
        )
        merge_source = upserts.unionByName(deletes, allowMissingColumns=True)

        # Update the stage table last, so a retry after an interruption detects the same changes.
        self.labelled.merge(
            merge_source.withColumn("_deleted", F.col("embedding").isNull())
        )
        apply_changes(self.stages.table, piece_changes)
        status = (
            F.when(F.col("change_type") == "insert", "new")
            .when(F.col("change_type") == "delete", "removed")
            .when(F.col("needs_embedding"), "changed")
            .otherwise("kept")
        )
        labels = old_labels.join(self._labels(), STAGE_KEY, "full")
        return labels.join(stage_changes, STAGE_KEY, "left").select(
            *STAGE_KEY, status.alias("status"), *labels.columns[len(STAGE_KEY) :]
        )

    def _embed(self, texts: DataFrame, pair_features: DataFrame) -> DataFrame:
        return append_pair_scores(
            self.encoder.encode(texts, STAGE_KEY), pair_features, precision="float"
        )

    def _labels(self) -> DataFrame:
        return self.labelled.read().select(*STAGE_LABELS.names)
