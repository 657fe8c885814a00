"""Streaming assignment of stage vectors to fixed cluster centroids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convolytics.learning.anchors import Anchors
from convolytics.schemas import (
    DOUBLE,
    INT,
    LONG,
    STAGE_KEY,
    STAGE_VECTORS,
    TEXT,
    schema_of,
)
from convolytics.sources.keyed_table import KeyedTable
from convolytics.sources.workspace import materialize
from convolytics.streaming.base import UpsertingStreamJob

_LABEL_SCHEMA = schema_of(
    fan_id=TEXT, model_name=TEXT, stage=INT, cluster_id=LONG, distance=DOUBLE
)


class ClusterScoringStream(UpsertingStreamJob):
    """Maintains stage labels, quarantined vectors, and count and distance stats per cluster and stage."""

    input_schema = STAGE_VECTORS
    key = ["cluster_id", "stage"]
    schema = schema_of(
        cluster_id=LONG,
        stage=INT,
        stage_count=LONG,
        avg_distance=DOUBLE,
        max_distance=DOUBLE,
    )

    def __init__(self, spark: SparkSession, folder: str, anchors: Anchors):
        super().__init__(spark, folder)
        self.anchors = anchors
        self.labels = KeyedTable(spark, f"{folder}/labels", _LABEL_SCHEMA, STAGE_KEY)
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", STAGE_VECTORS, STAGE_KEY
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        invalid_embedding = F.when(F.col("cluster_id").isNull(), F.col("embedding"))
        return self.anchors.score(stream_df).withColumn("embedding", invalid_embedding)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        scored = materialize(batch_df)
        labelled = scored.filter(F.col("cluster_id").isNotNull())
        self.quarantine.merge(
            scored.filter(F.col("cluster_id").isNull()), onto=batch_id
        )
        self.labels.merge(labelled, onto=batch_id)

        count = F.col("stage_count")
        cluster_stats = (
            self.table.read(batch_id)
            .union(labelled.select(*self.key, F.lit(1), "distance", "distance"))
            .groupBy(*self.key)
            .agg(
                F.sum(count).alias("stage_count"),
                (F.sum(count * F.col("avg_distance")) / F.sum(count)).alias(
                    "avg_distance"
                ),
                F.max("max_distance").alias("max_distance"),
            )
        )
        self.table.merge(cluster_stats, onto=batch_id)
