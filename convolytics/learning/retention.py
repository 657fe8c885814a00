"""Predict fan churn and first-month revenue."""

import logging
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convolytics.functions import messages
from convolytics.functions.times import DAY, elapsed, get_max_timestamp
from convolytics.learning import models
from convolytics.operators.cleaning import clean_log, clean_timeline
from convolytics.operators.joins import lookup_join
from convolytics.schemas import PAIR_KEY, MESSAGE_ORDER
from convolytics.sources.workspace import materialize

logger = logging.getLogger(__name__)

CHURN_DAYS = 30
FIRST_WEEK = timedelta(days=7)
FIRST_MONTH = timedelta(days=30)


def _churn_features(horizon: int) -> dict[str, Column]:
    """Return aggregates over a pair's daily activity, where ``age`` is days before the cutoff."""
    age = F.col("age")

    def sum_last_days(days: float, value: Column | str) -> Column:
        column = F.col(value) if isinstance(value, str) else value
        return F.zeroifnull(F.sum(F.when((age >= 0) & (age < days), column)))

    days_inactive = F.min(F.when((age >= 0) & (F.col("messages") > 0), age))
    tenure = F.max(age)
    all_time = float("inf")
    active_days = sum_last_days(all_time, F.lit(1))
    message_age = F.when((age >= 0) & (F.col("messages") > 0), age)
    return {
        "silence": days_inactive,
        "tenure": tenure,
        "active_span": tenure - days_inactive,
        "silence_in_usual_gaps": days_inactive
        * active_days
        / (tenure - days_inactive + 1),
        "messages_last_week": sum_last_days(7, "messages"),
        "messages_last_fortnight": sum_last_days(14, "messages"),
        "messages_in_horizon": sum_last_days(horizon, "messages"),
        "messages_ever": sum_last_days(all_time, "messages"),
        "active_days": active_days,
        "active_days_in_horizon": sum_last_days(horizon, F.lit(1)),
        "purchases_in_horizon": sum_last_days(horizon, "purchases"),
        "usual_length": F.expm1(
            F.try_divide(
                sum_last_days(all_time, "log_chars"),
                sum_last_days(all_time, "messages"),
            )
        ),
        "latest_length": F.expm1(
            F.min_by(F.try_divide("log_chars", "messages"), message_age)
        ),
    }


def _build_churn_examples(
    daily_activity: DataFrame, days_back: int, horizon: int
) -> DataFrame:
    """Build features and churn labels as of the cutoff shifted ``days_back`` days earlier.

    Includes only pairs whose fan wrote in the ``horizon`` days before that cutoff. A pair is
    labelled ``churned`` if the fan sent no message after it.
    """
    age = F.col("age")
    has_messages = F.col("messages") > 0
    features = _churn_features(horizon)
    return (
        daily_activity.withColumn("age", age - days_back)
        .groupBy(*PAIR_KEY)
        .agg(
            F.max(F.when(age.between(0, horizon - 1), F.col("last_written"))).alias(
                "last_written"
            ),
            (~F.bool_or(has_messages & (age < 0))).alias("churned"),
            *[F.log1p(value).alias(name) for name, value in features.items()],
        )
        .filter(F.col("last_written").isNotNull())
    )


def predict_churn(
    log: DataFrame, model_path: str, horizon: int = CHURN_DAYS
) -> tuple[DataFrame, models.ClassifierMetrics]:
    """Score and evaluate churn for fans active at a cutoff ``horizon`` days before the log ends.

    The model is trained on the same task shifted one horizon earlier, so neither its features nor
    its labels use data from after the cutoff.
    """
    cutoff = get_max_timestamp(clean_log(log), "datetime") - F.lit(horizon * DAY)
    message_length = F.length("fan_message").alias("chars")
    chars = F.col("chars")
    daily_activity = materialize(
        clean_timeline(log, message_length, "purchased", keep_copies=False)
        .groupBy(*PAIR_KEY, F.floor(elapsed("datetime", cutoff, DAY)).alias("age"))
        .agg(
            F.count(chars).alias("messages"),
            F.sum(F.log1p(chars)).alias("log_chars"),
            F.count_if("purchased").alias("purchases"),
            F.max(F.when(chars.isNotNull(), F.col("datetime"))).alias("last_written"),
        )
    )
    train_df = materialize(
        _build_churn_examples(
            daily_activity.filter(F.col("age") >= 0), horizon, horizon
        )
    )
    test_df = materialize(_build_churn_examples(daily_activity, 0, horizon))

    num_rows, num_churned = models.count_class_balance(train_df, "churned")
    if 0 < num_churned < num_rows:
        assembler = VectorAssembler(
            inputCols=list(_churn_features(horizon)), outputCol="features"
        )
        stages = [assembler, LogisticRegression(regParam=0.005, maxIter=30)]
        model = models.fit_and_save(stages, train_df, "churned", model_path)
        scored = models.with_probability(model, test_df, "churn_probability")
    else:
        logger.warning(
            "The log is too short or uniform to learn churn; predicting the base rate"
        )
        scored = test_df.withColumn(
            "churn_probability", F.lit(models.smoothed_base_rate(num_rows, num_churned))
        )
    scored = scored.select(*PAIR_KEY, "last_written", "churned", "churn_probability")
    metrics = models.evaluate_classifier(scored, "churned", "churn_probability")
    logger.info("Churn prediction after the cutoff: %s", metrics)
    return scored, metrics


def predict_early_value(log: DataFrame, model_path: str) -> DataFrame:
    """Predict each pair's revenue for the rest of its first month from its first week.

    Includes only pairs with a complete first month. The most recent monthly cohort of those is held
    out as the test set.
    """
    clean_df = clean_log(log)
    spans = materialize(
        clean_df.groupBy(*PAIR_KEY).agg(
            F.min("datetime").alias("start"), F.max("datetime").alias("end")
        )
    )
    log_end = get_max_timestamp(spans, "end")
    start = F.col("start")
    month = F.lit(FIRST_MONTH)
    eligible_pairs = spans.filter(start + month <= log_end).select(*PAIR_KEY, start)
    revenue = messages.or_zero("revenue").alias("revenue")
    events = clean_df.select(*PAIR_KEY, *MESSAGE_ORDER, "price", "purchased", revenue)

    in_first_week = F.col("datetime") <= start + F.lit(FIRST_WEEK)
    age = elapsed(start, "datetime", DAY)
    features = {
        "messages": F.count_if(in_first_week),
        "late_messages": F.count_if(in_first_week & (age > 4)),
        "offers": F.count_if(in_first_week & messages.is_offer()),
        "purchases": F.count_if(in_first_week & messages.is_purchase()),
        "spent": F.greatest(F.sum(F.when(in_first_week, F.col("revenue"))), F.lit(0.0)),
        "last_seen_day": F.max(F.when(in_first_week, age)),
        "active_days": F.size(F.collect_set(F.when(in_first_week, F.floor(age)))),
    }
    log1p_features = {f"log_{name}": F.log1p(name) for name in features}
    examples = materialize(
        lookup_join(events, eligible_pairs, PAIR_KEY)
        .filter(F.col("datetime") <= start + month)
        .distinct()
        .groupBy(*PAIR_KEY, (start + month + month > log_end).alias("is_test"))
        .agg(
            F.sum(F.when(in_first_week, 0.0).otherwise(F.col("revenue"))).alias(
                "later_revenue"
            ),
            *[value.alias(name) for name, value in features.items()],
        )
        .withColumns(log1p_features)
    )

    train_df = examples.filter(~F.col("is_test"))
    min_revenue, max_revenue = train_df.agg(
        F.min("later_revenue"), F.max("later_revenue")
    ).first()
    if min_revenue == max_revenue:
        logger.warning(
            "Training pairs do not differ in later revenue; predicting a constant"
        )
        scored = examples.withColumn("prediction", F.lit(min_revenue or 0.0))
    else:
        assembler = VectorAssembler(
            inputCols=[*features, *log1p_features], outputCol="features"
        )
        stages = [assembler, LinearRegression(regParam=1.0, solver="normal")]
        model = models.fit_and_save(stages, train_df, "later_revenue", model_path)
        scored = model.transform(examples)
    predicted_revenue = F.greatest("prediction", F.lit(0.0)).alias("predicted_revenue")
    return scored.select(*PAIR_KEY, "is_test", "later_revenue", predicted_revenue)
