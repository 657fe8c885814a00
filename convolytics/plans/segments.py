"""Fan segment reports, with each stage assigned to the cluster of its nearest anchor."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from convolytics.functions.text import STOP_WORDS
from convolytics.operators import (
    bootstrap,
    engagement,
    experiments,
    phrases,
    pricing,
    segments,
    survival,
    vocabulary,
)
from convolytics.operators.pairs import lifetime_totals, pair_revenue
from convolytics.plans.inputs import load_clean, load_labels, load_sessions
from convolytics.profiling.profiles import get_valid_profiles
from convolytics.profiling.traits import common_traits
from convolytics.sources.tables import load, write_parquet
from convolytics.sources.workspace import materialize, new_scratch_path


def _load_cluster_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.cluster_texts(
        load(spark, data_dir, "chat_log"), load_labels(spark, data_dir)
    )


def _load_member_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    arms = experiments.assign_arms(load_labels(spark, data_dir))
    return experiments.member_outcomes(arms, load_clean(spark, data_dir))


def cluster_playbook_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each cluster's size and its mean lifetime revenue, purchases, messages and hours."""
    totals = lifetime_totals(load_sessions(spark, data_dir))
    report = segments.build_playbook(load_labels(spark, data_dir), totals)
    return write_parquet(report, new_scratch_path(spark, "cluster-playbook"))


def cluster_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each cluster's revenue, revenue per fan, revenue share and value rank."""
    revenue = pair_revenue(load_clean(spark, data_dir))
    report = segments.value_summary(load_labels(spark, data_dir), revenue)
    return write_parquet(report, new_scratch_path(spark, "cluster-value"))


def cluster_stage_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each cluster's stage distribution and its count of first stages with no sale."""
    report = segments.stage_mix(
        load_labels(spark, data_dir), load(spark, data_dir, "chat_log")
    )
    return write_parquet(report, new_scratch_path(spark, "cluster-stage-mix"))


def cluster_top_words(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return the ten most frequent words per cluster."""
    return vocabulary.top_words(
        _load_cluster_texts(spark, data_dir), stop_words=stop_words
    )


def cluster_playbook_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the chatter playbook as one Markdown page of metrics and top words per cluster."""
    labels = materialize(load_labels(spark, data_dir))
    totals = materialize(lifetime_totals(load_sessions(spark, data_dir)))
    texts = vocabulary.cluster_texts(load(spark, data_dir, "chat_log"), labels)
    return segments.render_playbook_pages(
        segments.build_playbook(labels, totals),
        segments.value_summary(labels, totals),
        vocabulary.top_words(texts),
    )


def cluster_distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most distinctive words per cluster."""
    return vocabulary.distinctive_words(_load_cluster_texts(spark, data_dir))


def cluster_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cluster transitions between consecutive stages, with mean revenue per transition."""
    revenue = pair_revenue(load_clean(spark, data_dir))
    return segments.transitions(load_labels(spark, data_dir), revenue)


def cluster_engagement_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session count, conversion rate and revenue by cluster, weekday and hour."""
    return segments.engagement_hours(
        load_labels(spark, data_dir), load_sessions(spark, data_dir)
    )


def cluster_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of purchase prices per cluster."""
    return pricing.price_points(
        load_labels(spark, data_dir), load_clean(spark, data_dir)
    )


def offer_conversion_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rate and revenue per offer by cluster and offer price."""
    return pricing.conversion_by_price(
        load_labels(spark, data_dir), load_clean(spark, data_dir)
    )


def revenue_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each cluster's gain from a 20% revenue uplift and from retaining 10% of fans for a year."""
    return segments.project_revenue_scenarios(
        load_labels(spark, data_dir), load_clean(spark, data_dir)
    )


def experiment_arm_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic, hash-based split of each cluster's fans into control and test arms."""
    arms = experiments.assign_arms(load_labels(spark, data_dir))
    return write_parquet(arms, new_scratch_path(spark, "experiment-arms"))


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue, conversion, price, time to purchase and churn per cluster and arm."""
    return experiments.summarize_arms(_load_member_outcomes(spark, data_dir))


def experiment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each metric's lift over control and its statistical significance."""
    return experiments.estimate_effects(_load_member_outcomes(spark, data_dir))


def chatter_style_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response and conversion rates for offers, questions, exclamations and plain messages."""
    chat_log = load(spark, data_dir, "chat_log")
    return engagement.style_outcomes(chat_log, load_labels(spark, data_dir))


def cluster_profile_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common profile statements per cluster, with their lift."""
    profiles = get_valid_profiles(load(spark, data_dir, "profile_cache"))
    return common_traits(load_labels(spark, data_dir), profiles)


def cluster_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kaplan-Meier curves and log-rank scores for time to purchase and lapse per cluster."""
    spells = survival.build_survival_spells(
        load_clean(spark, data_dir), load_labels(spark, data_dir)
    )
    return survival.survival_curves(spells)


def cluster_value_uncertainty(
    spark: SparkSession,
    data_dir: str,
    resamples: int = bootstrap.RESAMPLES,
    seed: int = bootstrap.SEED,
) -> DataFrame:
    """Bootstrap each cluster's revenue-per-fan confidence interval and value rank probabilities."""
    revenue = pair_revenue(load_clean(spark, data_dir))
    return bootstrap.bootstrap_cluster_value(
        load_labels(spark, data_dir), revenue, resamples, seed
    )


def cluster_frequent_phrases(
    spark: SparkSession,
    data_dir: str,
    min_stages: int = phrases.MIN_STAGES,
    min_share: float = phrases.MIN_SHARE,
) -> DataFrame:
    """Mine each cluster's frequent phrases of any length and score their distinctiveness."""
    chat_log = load(spark, data_dir, "chat_log")
    labels = load_labels(spark, data_dir)
    return phrases.mine_frequent_phrases(chat_log, labels, min_stages, min_share)


def experiment_power_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample size for each proposed A/B test and flag adequately powered clusters."""
    return experiments.power_analysis(
        load_labels(spark, data_dir), load_clean(spark, data_dir)
    )
