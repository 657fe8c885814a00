"""Purchase, churn and value models. Predictions are evaluated on a time-based train/test split."""

from pyspark.sql import DataFrame, SparkSession

from convolytics.learning import openings, purchases, retention
from convolytics.plans.inputs import load_clean
from convolytics.sources.tables import load
from convolytics.sources.workspace import new_scratch_path


def purchase_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each pair's probability of ever purchasing from its first ten messages."""
    examples = purchases.build_opening_examples(load(spark, data_dir, "chat_log"))
    predictions, _ = purchases.predict_purchases(
        examples, new_scratch_path(spark, "purchase-model")
    )
    return predictions


def purchase_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression, boosted trees and a small neural net on one time-based split."""
    examples = purchases.build_opening_examples(load(spark, data_dir, "chat_log"))
    return purchases.compare_models(
        examples, new_scratch_path(spark, "purchase-predictions")
    )


def purchase_prediction_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each prediction to chatters with its most influential word and timing features."""
    examples = purchases.build_opening_examples(load(spark, data_dir, "chat_log"))
    return purchases.explain_purchases(
        examples, new_scratch_path(spark, "purchase-model")
    )


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict 30-day churn for recently active fans, evaluated on the log's last 30 days."""
    log = load(spark, data_dir, "chat_log")
    predictions, _ = retention.predict_churn(
        log, new_scratch_path(spark, "churn-model")
    )
    return predictions


def early_value_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each pair's revenue for the rest of its first month from its first week."""
    log = load(spark, data_dir, "chat_log")
    return retention.predict_early_value(
        log, new_scratch_path(spark, "early-value-model")
    )


def opening_hazard_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate first-purchase and churn hazard ratios for features of a pair's first message."""
    return openings.estimate_opening_effects(load_clean(spark, data_dir))
