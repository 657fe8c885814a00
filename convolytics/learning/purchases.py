"""Predict whether a fan will ever make a purchase from the pair's first messages.

Features use only message text and timestamps, never prices or revenue. The most recently started
pairs are held out as the test set and are never used for fitting.
"""

import logging
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import HashingTF, MaxAbsScaler
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from convolytics.functions import messages
from convolytics.functions.text import words
from convolytics.functions.times import SECOND, elapsed, get_max_timestamp
from convolytics.learning import models
from convolytics.learning.kmeans import DEFAULT_SEED
from convolytics.operators.cleaning import clean_log, clean_timeline
from convolytics.operators.ordering import top_n_per_group
from convolytics.operators.sessions import SESSION_GAP
from convolytics.schemas import PAIR_KEY, MESSAGE_ORDER
from convolytics.sources.tables import create_literal_df, write_parquet
from convolytics.sources.workspace import materialize

logger = logging.getLogger(__name__)

OPENING_MESSAGES = 10
TEST_PERIOD = timedelta(days=40)

# The tree and neural network models keep state per feature, so they use fewer hash buckets.
_SPARSE_SLOTS, _DENSE_SLOTS = 1 << 18, 1 << 10
_CONTRIBUTIONS_SCHEMA = (
    "fan_id string, model_name string, purchase_probability double, "
    "reason string, log_odds double, kind string"
)


def _timing_features(opening_messages: int = OPENING_MESSAGES) -> dict[str, Column]:
    """Return aggregate expressions for the count, length and timing of a pair's first messages."""
    gap = F.col("gap")
    session_gap_seconds = SESSION_GAP.total_seconds()
    hour_angle = F.hour(F.min("datetime")) * (2 * math.pi / 24)
    return {
        "message_count": F.count("*"),
        "full_opening": F.count("*") == opening_messages,
        "fan_message_count": F.count("fan_message"),
        "chatter_message_count": F.count("chatter_message"),
        "fan_message_length": F.log1p(F.avg(F.length("fan_message"))),
        "chatter_message_length": F.log1p(F.avg(F.length("chatter_message"))),
        "time_span": F.log1p(F.sum(gap)),
        "long_pauses": F.count_if(gap > session_gap_seconds),
        "reply_delay": F.avg(F.when(gap <= session_gap_seconds, F.log1p(gap))),
        "morning_start": F.sin(hour_angle),
        "night_start": F.cos(hour_angle),
    }


def build_opening_examples(
    log: DataFrame,
    opening_messages: int = OPENING_MESSAGES,
    test_period: timedelta = TEST_PERIOD,
) -> DataFrame:
    """Build one checkpointed row per pair: ``is_test``, ``bought``, timing features, ``terms``."""
    timeline = clean_timeline(log, "fan_message", "chatter_message", keep_copies=False)
    previous_time = F.lag("datetime").over(
        Window.partitionBy(*PAIR_KEY).orderBy(*MESSAGE_ORDER)
    )

    def collect_terms(sender: str) -> Column:
        text = F.concat_ws(" ", F.collect_list(f"{sender}_message"))
        return F.transform(
            words(text), lambda word: F.concat(F.lit(f"{sender}: "), word)
        )

    timing_features = _timing_features(opening_messages)
    features = (
        top_n_per_group(timeline, PAIR_KEY, MESSAGE_ORDER, opening_messages, "position")
        .withColumn("gap", elapsed(previous_time, "datetime", SECOND))
        .groupBy(*PAIR_KEY)
        .agg(
            F.concat(collect_terms("fan"), collect_terms("chatter")).alias("terms"),
            *[
                F.zeroifnull(value.cast("double")).alias(name)
                for name, value in timing_features.items()
            ],
        )
    )
    labels = (
        clean_log(log)
        .groupBy(*PAIR_KEY)
        .agg(
            F.bool_or(messages.is_purchase()).alias("bought"),
            F.min("datetime").alias("first_time"),
            F.max("datetime").alias("last_time"),
        )
    )
    examples = materialize(
        features.join(labels, PAIR_KEY).sortWithinPartitions(*PAIR_KEY)
    )
    is_test = F.col("first_time") > get_max_timestamp(examples, "last_time") - F.lit(
        test_period
    )
    return examples.select(
        *PAIR_KEY, is_test.alias("is_test"), "bought", "terms", *timing_features
    )


def _with_hashed_terms(df: DataFrame, num_buckets: int) -> DataFrame:
    """Add a ``hashed`` struct with the hash bucket ``indices`` of ``terms`` and their counts."""
    hashed = HashingTF(
        numFeatures=num_buckets, inputCol="terms", outputCol="hashed"
    ).transform(df)
    return hashed.withColumn("hashed", F.unwrap_udt("hashed"))


def _with_features(examples: DataFrame, num_buckets: int = _SPARSE_SLOTS) -> DataFrame:
    """Add a ``features`` vector of the timing features followed by the hashed term counts.

    ``VectorAssembler`` would add schema metadata for every bucket, slowing each downstream step.
    A JSON round trip is the only way to build a sparse vector from column expressions.
    """
    timing_cols = list(_timing_features())
    term_indices = F.transform(
        "hashed.indices", lambda bucket: bucket + len(timing_cols)
    )
    sparse_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(len(timing_cols) + num_buckets).alias("size"),
        F.concat(F.lit(list(range(len(timing_cols)))), term_indices).alias("indices"),
        F.concat(F.array(*timing_cols), "hashed.values").alias("values"),
    )
    vector = F.from_json(F.to_json(F.array(sparse_struct)), ArrayType(VectorUDT()))[0]
    return (
        _with_hashed_terms(examples, num_buckets)
        .withColumn("features", vector)
        .drop("hashed")
    )


def _build_logistic_regression() -> LogisticRegression:
    """Build the estimator without standardisation, so that rare terms keep small weights."""
    return LogisticRegression(
        regParam=0.08, maxIter=25, tol=1e-10, standardization=False
    )


def _fit_logistic(
    examples: DataFrame, model_path: str
) -> tuple[PipelineModel | None, float]:
    """Fit and save the logistic model, and return it with the smoothed training purchase rate.

    The model is ``None`` unless the training set contains both classes.
    """
    train_df = examples.filter(~F.col("is_test"))
    num_rows, num_buyers = models.count_class_balance(train_df, "bought")
    model = None
    if 0 < num_buyers < num_rows:
        model = models.fit_and_save(
            [_build_logistic_regression()],
            _with_features(train_df),
            "bought",
            model_path,
        )
    else:
        logger.warning(
            "Training pairs lack buyers or non-buyers, so no model was fitted"
        )
    return model, models.smoothed_base_rate(num_rows, num_buyers)


def predict_purchases(
    examples: DataFrame, model_path: str
) -> tuple[DataFrame, models.ClassifierMetrics]:
    """Fit and save a model, then return each pair's ``purchase_probability`` and test metrics."""
    model, base_rate = _fit_logistic(examples, model_path)
    if model:
        scored = models.with_probability(
            model, _with_features(examples), "purchase_probability"
        )
    else:
        scored = examples.withColumn("purchase_probability", F.lit(base_rate))
    scored = scored.select(*PAIR_KEY, "is_test", "bought", "purchase_probability")
    metrics = models.evaluate_classifier(
        scored.filter("is_test"), "bought", "purchase_probability"
    )
    logger.info("Purchase prediction on test pairs: %s", metrics)
    return scored, metrics


def _build_candidate_pipelines(num_features: int) -> dict[str, list[Estimator]]:
    gbt = GBTClassifier(
        maxIter=12, maxDepth=3, maxBins=8, stepSize=0.3, seed=DEFAULT_SEED
    )
    mlp = MultilayerPerceptronClassifier(
        featuresCol="scaled", layers=[num_features, 8, 2], maxIter=15, seed=DEFAULT_SEED
    )
    return {
        "logistic": [_build_logistic_regression()],
        "boosted_trees": [gbt],
        "neural": [MaxAbsScaler(inputCol="features", outputCol="scaled"), mlp],
    }


def compare_models(examples: DataFrame, output_dir: str) -> DataFrame:
    """Fit three model types concurrently, write their test predictions and return their metrics."""
    spark = examples.sparkSession
    train_pairs, train_buyers = models.count_class_balance(
        examples.filter(~F.col("is_test")), "bought"
    )
    features_df = materialize(
        _with_features(examples, _DENSE_SLOTS).select(
            *PAIR_KEY, "is_test", "bought", "features"
        )
    )
    train_df = features_df.filter(~F.col("is_test"))
    test_df = features_df.filter("is_test")

    def fit_and_evaluate(name: str, stages: list[Estimator]) -> tuple:
        if not 0 < train_buyers < train_pairs:
            return (
                name,
                train_pairs,
                *models.count_class_balance(test_df, "bought"),
                None,
                None,
            )
        model = models.fit_and_save(
            stages, train_df, "bought", f"{output_dir}/{name}/model"
        )
        scored = models.with_probability(model, test_df, "purchase_probability")
        predictions = write_parquet(
            scored.select(*PAIR_KEY, "bought", "purchase_probability"),
            f"{output_dir}/{name}/predictions",
        )
        metrics = models.evaluate_classifier(
            predictions, "bought", "purchase_probability"
        )
        accuracy = None if metrics.auc is None else metrics.accuracy
        return name, train_pairs, metrics.rows, metrics.positives, metrics.auc, accuracy

    pipelines = _build_candidate_pipelines(len(_timing_features()) + _DENSE_SLOTS)
    with ThreadPoolExecutor(len(pipelines)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(fit_and_evaluate), name, stages
            )
            for name, stages in pipelines.items()
        ]
    return create_literal_df(
        spark,
        [future.result() for future in futures],
        "approach string, train_pairs long, test_pairs long, test_buyers long, "
        "test_auc double, test_accuracy double",
    )


def _compute_feature_contributions(
    examples: DataFrame, model: PipelineModel
) -> DataFrame:
    """Compute the contribution of each term and timing feature to a pair's purchase log-odds."""
    (logistic,) = model.stages
    timing_cols = list(_timing_features())
    weights = logistic.coefficients.toArray().tolist()
    train_means = (
        examples.filter(~F.col("is_test")).agg(*map(F.avg, timing_cols)).first()
    )
    nonzero_weights = [
        (bucket, weight)
        for bucket, weight in enumerate(weights[len(timing_cols) :])
        if weight
    ]
    bucket_weights = create_literal_df(
        examples.sparkSession, nonzero_weights, "slot int, weight double"
    )
    scored = models.with_probability(
        model, _with_features(examples), "purchase_probability"
    )
    keys = [*PAIR_KEY, "purchase_probability"]
    terms = scored.select(*keys, F.explode("terms").alias("reason"))
    term_contributions = (
        _with_hashed_terms(terms.withColumn("terms", F.array("reason")), _SPARSE_SLOTS)
        .withColumn("slot", F.col("hashed.indices")[0])
        .join(F.broadcast(bucket_weights), "slot")
        .groupBy(*keys, "reason")
        .agg(F.sum("weight").alias("log_odds"), F.lit("word").alias("kind"))
    )
    timing_log_odds = {
        name: weight * (F.col(name) - mean)
        for name, weight, mean in zip(timing_cols, weights, train_means)
    }
    timing_contributions = scored.withColumns(timing_log_odds).unpivot(
        keys, timing_cols, "reason", "log_odds"
    )
    return term_contributions.unionByName(
        timing_contributions.withColumn("kind", F.lit("pattern"))
    )


def explain_purchases(
    examples: DataFrame, model_path: str, count: int = 3
) -> DataFrame:
    """Return the words and timing features that most raise and most lower each pair's prediction.

    The model is linear, so the log-odds contributions are exact. The baseline is absence for a word
    and the training mean for a timing feature. The result is empty if no model could be fitted.
    """
    model, _ = _fit_logistic(examples, model_path)
    if model:
        contributions = _compute_feature_contributions(examples, model)
    else:
        contributions = create_literal_df(
            examples.sparkSession, [], _CONTRIBUTIONS_SCHEMA
        )
    effect = F.when(F.col("log_odds") > 0, "raises").otherwise("lowers")
    with_effect = contributions.filter(F.col("log_odds") != 0).withColumn(
        "effect", effect
    )
    order = [F.abs("log_odds").desc(), "reason"]
    return top_n_per_group(
        with_effect, [*PAIR_KEY, "effect"], order, count, "reason_rank"
    ).select(
        *PAIR_KEY,
        "purchase_probability",
        "effect",
        "reason_rank",
        "kind",
        "reason",
        "log_odds",
    )
