"""Plans for embedding, clustering, projecting and searching conversation stages."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convolytics.jobs import (
    cluster_count,
    cluster_refit,
    cluster_reports,
    clustered_stages,
    learned_embeddings,
    stage_conversations,
)
from convolytics.jobs.full_analysis import FullAnalysis
from convolytics.jobs.stored_clusters import ClusterStore
from convolytics.learning import (
    anchors,
    clustering,
    embeddings,
    layout,
    neighbours,
    search,
    suggestions,
)
from convolytics.learning.embeddings import Encoder, WordVectorEncoder
from convolytics.learning.kmeans import (
    DEFAULT_NUM_CLUSTERS,
    DEFAULT_SEED,
    DEFAULT_NUM_STARTS,
    KMeansModel,
)
from convolytics.learning.matrices import VectorBlocks
from convolytics.learning.projection import Moments, project
from convolytics.operators import pairs, stages
from convolytics.plans.inputs import (
    load_anchors,
    load_clean,
    load_fused_vectors,
    load_vectors,
)
from convolytics.profiling.profiles import get_valid_profiles
from convolytics.schemas import (
    CLUSTERED_STAGES,
    PAIR_KEY,
    STAGE_KEY,
    STAGE_VECTOR_WIDTH,
)
from convolytics.sources.tables import load, read_csv, table_path, write_parquet
from convolytics.sources.workspace import new_scratch_path

logger = logging.getLogger(__name__)

_METHOD_WIDTHS = clustering.get_method_dimensions(STAGE_VECTOR_WIDTH)


def _load_word_encoder(spark: SparkSession, data_dir: str) -> Encoder:
    return WordVectorEncoder(load(spark, data_dir, "word_vectors"))


def clustered_stages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stage table, run the clustering job on it and return the labelled stages."""
    output_dir = new_scratch_path(spark, "clustered-stages")
    stages_path = f"{output_dir}/stages.csv"
    scores_path = table_path(data_dir, "pair_features")
    stage_conversations.run(spark, table_path(data_dir, "chat_log"), None, stages_path)
    clustered_stages.run(
        spark, stages_path, scores_path, output_dir, _load_word_encoder(spark, data_dir)
    )
    return read_csv(
        spark, f"{output_dir}/{clustered_stages.LABELLED_STAGES_FILE}", CLUSTERED_STAGES
    )


def full_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all phases, stopping and resuming after the stages phase, and return the output sizes."""
    output_dir = new_scratch_path(spark, "analysis")
    FullAnalysis(spark, data_dir, output_dir).run(stop_after="stages")
    restarted = FullAnalysis(spark, data_dir, output_dir)
    restarted.run()
    return restarted.summary()


def stage_text_embeddings(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Embed each stage directly from its messages and save the vectors with their stage keys."""
    texts = stages.stage_messages(
        stages.label_stages(load(spark, data_dir, "chat_log"))
    )
    vectors = (encoder or _load_word_encoder(spark, data_dir)).encode(texts, STAGE_KEY)
    return write_parquet(vectors, new_scratch_path(spark, "stage-embeddings"))


def hashed_stage_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each stage with feature hashing, which covers all words and needs no trained weights."""
    return stage_text_embeddings(spark, data_dir, embeddings.HashingEncoder())


def fused_stage_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each pair's profile scores to its valid stage vectors and save the result."""
    vectors = load(spark, data_dir, "stage_vectors")
    scores = load(spark, data_dir, "pair_features")
    valid_vectors = embeddings.filter_valid_vectors(vectors, STAGE_VECTOR_WIDTH)
    fused = embeddings.append_pair_scores(valid_vectors, scores, precision="float")
    written = write_parquet(fused, new_scratch_path(spark, "fused-vectors"))
    logger.info("Skipped %d unusable vectors", vectors.count() - written.count())
    return written


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both methods' within-cluster sum of squares for k from 1 to 10, to help choose k."""
    with VectorBlocks.of(
        load_fused_vectors(spark, data_dir), _METHOD_WIDTHS["b"]
    ).cached() as blocks:
        return clustering.build_elbow_table(
            spark, clustering.fit_k_sweep(blocks, _METHOD_WIDTHS)
        )


def kmeans_stage_clusters(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_NUM_CLUSTERS,
    starts: int = DEFAULT_NUM_STARTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit k-means from several initializations, save the best model and label each stage with it."""
    vectors = load_vectors(spark, data_dir)
    model_path = new_scratch_path(spark, "kmeans-model")
    clustering.fit_clusters(vectors, STAGE_VECTOR_WIDTH, k, starts, seed).save(
        spark, model_path
    )
    return KMeansModel.load(spark, model_path).label(vectors).drop("embedding")


def per_stage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster acquisition, monetization and nurture stages separately."""
    return clustering.cluster_by_stage(
        load_vectors(spark, data_dir), STAGE_VECTOR_WIDTH
    )


def profile_enriched_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append stored profiles' embeddings to the stage vectors, then save and cluster the result."""
    encoder = _load_word_encoder(spark, data_dir)
    profiles = get_valid_profiles(load(spark, data_dir, "profile_cache"))
    enriched = write_parquet(
        embeddings.append_profile_embeddings(
            load_vectors(spark, data_dir), profiles, encoder
        ),
        new_scratch_path(spark, "enriched-vectors"),
    )
    model = clustering.fit_clusters(enriched, STAGE_VECTOR_WIDTH + encoder.width)
    return model.label(enriched).drop("embedding", "sq_distance")


def nearest_anchor_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored vector to its nearest anchor, with the runner-up for comparison."""
    vectors = load(spark, data_dir, "stage_vectors")
    return load_anchors(spark, data_dir).score(vectors).drop("embedding")


def kmeans_from_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means from the hand-picked anchors and save the centroids under the same ids."""
    centroids = anchors.refine_anchors(
        load(spark, data_dir, "stage_vectors"), load_anchors(spark, data_dir)
    )
    return write_parquet(centroids, new_scratch_path(spark, "refined-centres"))


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's five most representative stages, to help describe and name it."""
    return anchors.find_exemplars(
        load(spark, data_dir, "stage_vectors"), load_anchors(spark, data_dir)
    )


def cluster_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stages change cluster when profile scores are added, and method agreement."""
    return anchors.compare_methods(
        load_fused_vectors(spark, data_dir), load_anchors(spark, data_dir)
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores to check whether profile scores improve the clusters."""
    return anchors.compute_silhouette_scores(
        load_fused_vectors(spark, data_dir), load_anchors(spark, data_dir)
    )


def projection_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's first three principal components and its cluster, for the 3-D plot."""
    vectors = load_vectors(spark, data_dir)
    moments = Moments.of(VectorBlocks.of(vectors, STAGE_VECTOR_WIDTH))
    projected = project(load_anchors(spark, data_dir).label(vectors), moments, "xyz")
    return projected.select(*STAGE_KEY, "cluster_id", "x", "y", "z")


def fused_projection_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the fused vectors onto two principal components, with lifetime revenue for colour."""
    fused = load_fused_vectors(spark, data_dir)
    projected = project(
        fused, Moments.of(VectorBlocks.of(fused, _METHOD_WIDTHS["b"])), "xy"
    )
    return projected.join(
        pairs.pair_revenue(load_clean(spark, data_dir)), PAIR_KEY, "left"
    ).select(*STAGE_KEY, "x", "y", F.zeroifnull("total_revenue").alias("pair_revenue"))


def neighbour_layout_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a non-linear 2-D layout of the stages that keeps similar conversations close."""
    vectors = load_vectors(spark, data_dir)
    return layout.lay_out(vectors, STAGE_VECTOR_WIDTH)


def similar_stage_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar past stages for each search request."""
    tables = [
        load(spark, data_dir, name)
        for name in ("search_requests", "stage_vectors", "chat_log")
    ]
    return search.search_stages(*tables, STAGE_VECTOR_WIDTH)


def approx_similar_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stage's five approximate nearest neighbours among the account's other fans."""
    return neighbours.find_similar_stages(
        load(spark, data_dir, "stage_vectors"), STAGE_VECTOR_WIDTH
    )


def cluster_label_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store both methods' clusters, then label only the stages changed by the updates."""
    log = load(spark, data_dir, "chat_log")
    scores = load(spark, data_dir, "pair_features")
    store_dir = new_scratch_path(spark, "stored-clusters")
    encoder = _load_word_encoder(spark, data_dir)
    ClusterStore(spark, store_dir, encoder).fit(log, scores)
    updates = load(spark, data_dir, "chat_updates")
    return ClusterStore(spark, store_dir, encoder).refresh(log, updates, scores)


def fitted_cluster_playbook_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit clusters to the log, write their reports and return each stage with its cluster metrics."""
    output_dir = new_scratch_path(spark, "fitted-playbook")
    encoder = _load_word_encoder(spark, data_dir)
    vectors = stage_text_embeddings(spark, data_dir, encoder)
    labels_path = f"{output_dir}/labels.parquet"
    labelled = clustering.fit_clusters(vectors, encoder.width).label(
        vectors, "cluster_a"
    )
    write_parquet(labelled.select(*STAGE_KEY, "cluster_a"), labels_path)
    return cluster_reports.run(
        spark, table_path(data_dir, "chat_log"), labels_path, output_dir
    )


def reply_suggestions(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """For each fan awaiting a reply, return the replies to five similar messages from buyers."""
    log = load(spark, data_dir, "chat_log")
    encoder = encoder or _load_word_encoder(spark, data_dir)
    return suggestions.suggest_replies(
        log, encoder, new_scratch_path(spark, "reply-examples")
    )


def learned_stage_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a text encoder on the log's vocabulary, save it and embed each stage with it."""
    log = load(spark, data_dir, "chat_log")
    return learned_embeddings.run(log, new_scratch_path(spark, "learned-embeddings"))


def cluster_count_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose each method's number of clusters by the gap statistic, and label the stages."""
    output_dir = new_scratch_path(spark, "cluster-count")
    return cluster_count.run(
        load_fused_vectors(spark, data_dir), STAGE_VECTOR_WIDTH, output_dir
    )


def cluster_refit_job(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Refit the clusters from scratch, reusing the anchor ids, and report splits and merges."""
    vectors = load(spark, data_dir, "stage_vectors")
    output_dir = new_scratch_path(spark, "cluster-refit")
    return cluster_refit.run(vectors, load_anchors(spark, data_dir), output_dir, k)
