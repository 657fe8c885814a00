"""Plans for fan engagement, fan value per account, and audience overlap between accounts."""

from pyspark.sql import DataFrame, SparkSession

from convolytics.operators import audiences, engagement, pairs, sketches, vocabulary
from convolytics.plans.inputs import load_clean
from convolytics.sources.tables import load


def pre_purchase_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three messages immediately preceding each purchase."""
    return engagement.purchase_context(load(spark, data_dir, "chat_log"))


def purchase_trigger_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rate and lift for each word in an offer or its preceding message."""
    return vocabulary.trigger_words(load(spark, data_dir, "chat_log"))


def churn_warning_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag fans whose latest session has shorter messages or slower responses than earlier ones."""
    return engagement.churn_signals(load(spark, data_dir, "chat_log"))


def best_contact_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of day with the highest response rate for each fan."""
    return engagement.best_response_hours(load(spark, data_dir, "chat_log"))


def contact_hour_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare response rates at recommended hours and other hours on a 30-day holdout period."""
    return engagement.backtest_best_hours(load(spark, data_dir, "chat_log"))


def top_fans_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top ten fans by revenue, with the days since their last message."""
    return pairs.top_fans(load_clean(spark, data_dir))


def model_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fans and buyers shared by any two accounts."""
    return audiences.audience_overlap(
        audiences.build_audience_edges(load_clean(spark, data_dir))
    )


def cross_sell_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three other accounts to each buyer, with each account's revenue per fan."""
    return audiences.recommend_cross_sell(
        audiences.build_audience_edges(load_clean(spark, data_dir))
    )


def approx_audience_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day distinct fan counts per account."""
    return sketches.audience_counts(load_clean(spark, data_dir))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the time between messages, to validate the four-hour session gap."""
    return sketches.gap_quantiles(load(spark, data_dir, "chat_log"))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ten most frequent words in each account's fan messages, in bounded memory."""
    return sketches.frequent_fan_words(load_clean(spark, data_dir))


def deprioritization_backtest(
    spark: SparkSession, data_dir: str, nudges: int = 3
) -> DataFrame:
    """Backtest dropping fans after ``nudges`` unanswered messages: messages saved, revenue lost."""
    return engagement.backtest_nudge_cutoff(load(spark, data_dir, "chat_log"), nudges)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention, buyer counts and revenue for each weekly cohort of new fans."""
    return pairs.retention_cohorts(load_clean(spark, data_dir))
