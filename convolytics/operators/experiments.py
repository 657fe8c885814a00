"""Per-cluster A/B experiments: arm assignment, effect estimation and power analysis."""

from collections.abc import Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convolytics.functions import messages
from convolytics.functions.times import HOUR, elapsed, get_max_timestamp
from convolytics.operators.segments import cluster_members
from convolytics.operators.sessions import ACTIVE_WINDOW
from convolytics.schemas import PAIR_KEY

EXPERIMENT_LENGTH = timedelta(days=28)

_METRICS = ["revenue", "purchases", "converted", "churned"]
_CRITICAL_Z = 1.96
# 2 * (z_alpha/2 + z_beta)^2 for a two-sided 5% significance level and 80% power.
_SAMPLE_SIZE_FACTOR = 15.7


class ExperimentProposal(NamedTuple):
    """An experiment's duration in days and its relative minimum detectable effect."""

    days: int
    change: float


# Proposed experiments, keyed by primary metric.
PROPOSALS = {
    "revenue": ExperimentProposal(28, 0.15),
    "churn": ExperimentProposal(28, 0.2),
    "conversion": ExperimentProposal(14, 0.25),
    "hours_to_purchase": ExperimentProposal(21, 0.4),
    "price": ExperimentProposal(21, 0.1),
}


def assign_arms(labels_df: DataFrame, salt: str | None = None) -> DataFrame:
    """Assign each cluster member to control arm ``A`` or test arm ``B``.

    Assignment hashes the cluster ID and pair key, so it is stable when other members are added or
    removed. Changing ``salt`` re-randomizes all assignments.
    """
    hash_inputs = [
        F.lit(salt).cast("string"),
        F.col("cluster_id").cast("string"),
        *PAIR_KEY,
    ]
    arm = F.when(F.sha2(F.concat_ws("|", *hash_inputs), 256) < "8", "A").otherwise("B")
    return cluster_members(labels_df).select("cluster_id", *PAIR_KEY, arm.alias("arm"))


def member_outcomes(
    arms_df: DataFrame,
    clean_df: DataFrame,
    duration: timedelta = EXPERIMENT_LENGTH,
    active_window: timedelta = ACTIVE_WINDOW,
) -> DataFrame:
    """Compute member outcomes over the log's last ``duration``. Inactive members are churned."""
    max_timestamp = get_max_timestamp(clean_df, "datetime")
    is_purchase = messages.is_purchase()
    price_paid = F.when(is_purchase, F.col("price"))
    first_purchase_time = F.min(F.when(is_purchase, F.col("datetime")))
    pair_metrics_df = (
        clean_df.filter(F.col("datetime") >= max_timestamp - F.lit(duration))
        .groupBy(*PAIR_KEY)
        .agg(
            messages.total_revenue().alias("revenue"),
            F.count_if(is_purchase).alias("purchases"),
            F.sum(price_paid).alias("price_sum"),
            F.count(price_paid).alias("price_count"),
            elapsed(F.min("datetime"), first_purchase_time, HOUR).alias(
                "hours_to_purchase"
            ),
            F.max("datetime").alias("last_time"),
        )
    )
    is_active = F.col("last_time") >= max_timestamp - F.lit(active_window)
    return arms_df.join(pair_metrics_df, PAIR_KEY, "left").withColumns(
        {
            "revenue": F.zeroifnull("revenue"),
            "purchases": F.zeroifnull("purchases"),
            "converted": F.when(F.col("purchases") > 0, 1).otherwise(0),
            "churned": F.when(is_active, 0).otherwise(1),
        }
    )


def summarize_arms(outcomes_df: DataFrame) -> DataFrame:
    """Aggregate experiment metrics per cluster and arm."""
    return outcomes_df.groupBy("cluster_id", "arm").agg(
        F.count("*").alias("pair_count"),
        F.avg("revenue").alias("avg_revenue"),
        F.avg("purchases").alias("avg_purchases"),
        F.avg("converted").alias("conversion_rate"),
        F.avg("churned").alias("churn_rate"),
        F.try_divide(F.sum("price_sum"), F.sum("price_count")).alias(
            "avg_price_per_purchase"
        ),
        F.avg("hours_to_purchase").alias("avg_hours_to_purchase"),
    )


def estimate_effects(outcomes_df: DataFrame) -> DataFrame:
    """Compute the test arm's lift over control and Welch's statistic per cluster and metric.

    ``is_significant`` is a two-sided z-test at the 5% level, with no multiple-testing correction.
    """
    value = F.col("value")

    def mean_and_squared_se(arm: str) -> tuple[Column, Column]:
        arm_values = F.when(F.col("arm") == arm, value)
        return F.avg(arm_values), F.try_divide(
            F.var_samp(arm_values), F.count(arm_values)
        )

    (control_mean, control_se_sq), (test_mean, test_se_sq) = mean_and_squared_se(
        "A"
    ), mean_and_squared_se("B")
    z_score = F.try_divide(test_mean - control_mean, F.sqrt(control_se_sq + test_se_sq))
    return (
        outcomes_df.unpivot(["cluster_id", "arm"], _METRICS, "metric", "value")
        .groupBy("cluster_id", "metric")
        .agg(
            control_mean.alias("control_mean"),
            test_mean.alias("test_mean"),
            F.try_divide(test_mean - control_mean, control_mean).alias("lift"),
            z_score.alias("z_score"),
            (F.abs(z_score) > _CRITICAL_Z).eqNullSafe(True).alias("is_significant"),
        )
    )


def _historical_metric(
    metric: str, end_time: Column, days: int
) -> tuple[Column, float | None]:
    """Return a metric's aggregate over the last ``days`` and its default for inactive pairs."""
    timestamp = F.when(
        F.col("datetime") >= end_time - F.lit(timedelta(days)), F.col("datetime")
    )
    is_purchase = timestamp.isNotNull() & messages.is_purchase()
    return {
        "revenue": (
            messages.money_sum(F.when(timestamp.isNotNull(), F.col("revenue"))),
            0.0,
        ),
        "churn": (F.max(timestamp) < end_time - F.lit(ACTIVE_WINDOW), 1.0),
        "conversion": (F.bool_or(is_purchase), 0.0),
        "hours_to_purchase": (
            elapsed(F.min(timestamp), F.min(F.when(is_purchase, timestamp)), HOUR),
            None,
        ),
        "price": (F.avg(F.when(is_purchase, F.col("price"))), None),
    }[metric]


def power_analysis(
    labels_df: DataFrame,
    clean_df: DataFrame,
    proposals: Mapping[str, ExperimentProposal] = PROPOSALS,
) -> DataFrame:
    """Compute the required sample size per arm, and whether it is met, per cluster and proposal.

    The baseline mean and standard deviation are estimated from the end of the log, over a period
    as long as the proposed experiment.
    """
    max_timestamp = get_max_timestamp(clean_df, "datetime")
    max_days = max(days for days, _ in proposals.values())
    metric_specs = {
        metric: _historical_metric(metric, max_timestamp, days)
        for metric, (days, _) in proposals.items()
    }
    pair_metrics_df = (
        clean_df.filter(F.col("datetime") >= max_timestamp - F.lit(timedelta(max_days)))
        .groupBy(*PAIR_KEY)
        .agg(
            *[
                agg_expr.cast("double").alias(metric)
                for metric, (agg_expr, _) in metric_specs.items()
            ]
        )
    )
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.lit(proposals[metric].change).alias("change"),
            F.coalesce(metric, F.lit(default)).alias("value"),
        )
        for metric, (_, default) in metric_specs.items()
    ]
    pair_count = F.count("value")
    baseline = F.avg("value")
    std_dev = F.stddev_samp("value")
    required_per_arm = (
        _SAMPLE_SIZE_FACTOR * F.try_divide(std_dev, baseline * F.col("change")) ** 2
    )
    return (
        cluster_members(labels_df)
        .join(pair_metrics_df, PAIR_KEY, "left")
        .select("cluster_id", F.inline(F.array(*metric_structs)))
        .groupBy("cluster_id", "metric", "change")
        .agg(
            pair_count.alias("pair_count"),
            baseline.alias("baseline"),
            std_dev.alias("std_dev"),
            required_per_arm.alias("pairs_per_arm"),
            (pair_count >= 2 * required_per_arm).eqNullSafe(True).alias("is_powered"),
        )
        .drop("change")
    )
