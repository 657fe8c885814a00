"""Input loaders shared by the plans."""

from pyspark.sql import DataFrame, SparkSession

from convolytics.learning.anchors import Anchors
from convolytics.learning.embeddings import append_pair_scores, filter_valid_vectors
from convolytics.operators.cleaning import clean_log
from convolytics.operators.sessions import summarise_sessions
from convolytics.schemas import STAGE_VECTOR_WIDTH
from convolytics.sources.tables import load


def load_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the chat log."""
    return clean_log(load(spark, data_dir, "chat_log"))


def load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned chat log and aggregate it to one row per session."""
    return summarise_sessions(load_clean(spark, data_dir))


def load_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored stage vectors, filtering out invalid ones."""
    return filter_valid_vectors(
        load(spark, data_dir, "stage_vectors"), STAGE_VECTOR_WIDTH
    )


def load_fused_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid stage vectors and append their pair's profile scores."""
    return append_pair_scores(
        load_vectors(spark, data_dir), load(spark, data_dir, "pair_features")
    )


def load_anchors(spark: SparkSession, data_dir: str) -> Anchors:
    """Load the manually selected anchor example for each cluster."""
    return Anchors.read(load(spark, data_dir, "cluster_anchors"))


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all stored stages and label each with its nearest anchor."""
    vectors = load(spark, data_dir, "stage_vectors")
    return load_anchors(spark, data_dir).label(vectors).drop("embedding")
