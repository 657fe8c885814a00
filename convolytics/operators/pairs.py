"""Lifetime metrics per fan-account pair, with account-level and log-level roll-ups."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convolytics.functions import messages
from convolytics.functions.times import DAY, HOUR, elapsed, count_full_periods
from convolytics.operators.cleaning import clean_log
from convolytics.operators.ordering import exact_quantiles, top_n_per_group
from convolytics.operators.sessions import ACTIVE_WINDOW, summarise_sessions
from convolytics.schemas import PAIR_KEY
from convolytics.sources.workspace import materialize


def _time_if(condition: Column) -> Column:
    return F.when(condition, F.col("datetime"))


def pair_revenue(clean_df: DataFrame) -> DataFrame:
    """Compute ``total_revenue`` per pair, for callers that don't need sessionization."""
    return clean_df.groupBy(*PAIR_KEY).agg(
        messages.total_revenue().alias("total_revenue")
    )


def lifetime_totals(sessions_df: DataFrame) -> DataFrame:
    """Aggregate session metrics per pair. ``total_hours`` excludes time between sessions."""
    return sessions_df.groupBy(*PAIR_KEY).agg(
        F.count("*").alias("session_count"),
        messages.money_sum("total_revenue").alias("total_revenue"),
        F.sum("num_purchases").alias("num_purchases"),
        F.sum("message_count").alias("message_count"),
        F.sum(elapsed("session_start", "session_end", HOUR)).alias("total_hours"),
        F.max("session_end").alias("last_time"),
    )


def with_activity(
    totals: DataFrame, active_window: timedelta = ACTIVE_WINDOW
) -> DataFrame:
    """Add ``is_active``: whether ``last_time`` is within ``active_window`` of its global max."""
    totals = materialize(totals)
    max_timestamp = totals.agg(F.max("last_time")).scalar()
    return totals.withColumn(
        "is_active", F.col("last_time") + F.lit(active_window) >= max_timestamp
    )


def milestones(log_df: DataFrame) -> DataFrame:
    """Return each pair's first and last message, offer and purchase times.

    Times are computed from raw rows, but only pairs with at least one clean row are returned.
    """
    offer_time = _time_if(messages.is_offer())
    purchase_time = _time_if(messages.is_purchase())
    pairs_df = (
        log_df.filter(messages.has_timeline_key())
        .groupBy(*PAIR_KEY)
        .agg(
            F.min("datetime").alias("first_time"),
            F.max("datetime").alias("last_time"),
            F.min(offer_time).alias("first_sale_time"),
            F.max(offer_time).alias("last_sale_time"),
            F.min(purchase_time).alias("first_purchase_time"),
            F.max(purchase_time).alias("last_purchase_time"),
            F.bool_or(messages.is_clean()).alias("known"),
        )
    )
    span_days = elapsed("first_purchase_time", "last_purchase_time", DAY)
    return (
        pairs_df.filter("known")
        .drop("known")
        .withColumn("purchase_span_days", span_days)
    )


def summarize_log(log_df: DataFrame) -> DataFrame:
    """Return a single-row log summary. All columns except ``raw_rows`` describe clean rows."""
    pairs_df = materialize(
        summarise_sessions(clean_log(log_df))
        .groupBy(*PAIR_KEY)
        .agg(
            F.sum("row_count").alias("rows"),
            F.count("*").alias("sessions"),
            F.min("session_start").alias("first_time"),
            F.max("session_end").alias("last_time"),
        )
    )
    fans_df = pairs_df.groupBy("fan_id").agg(
        F.count("*").alias("pairs"),
        F.sum("rows").alias("rows"),
        F.sum("sessions").alias("sessions"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
    totals_df = fans_df.agg(
        F.zeroifnull(F.sum("rows")).alias("clean_rows"),
        F.count("*").alias("fan_count"),
        F.zeroifnull(F.sum("pairs")).alias("pair_count"),
        F.zeroifnull(F.sum("sessions")).alias("session_count"),
        F.avg((F.col("pairs") > 1).cast("int")).alias("multi_model_share"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
    return totals_df.select(
        log_df.agg(F.count("*")).scalar().alias("raw_rows"),
        "clean_rows",
        "fan_count",
        pairs_df.agg(F.count_distinct("model_name")).scalar().alias("model_count"),
        "pair_count",
        "session_count",
        "multi_model_share",
        "first_time",
        "last_time",
    )


def conversion_funnel(clean_df: DataFrame) -> DataFrame:
    """Count each account's pairs by funnel step: offer, purchase, repeat purchase and retention."""
    purchase_time = _time_if(messages.is_purchase())
    fan_message_time = _time_if(F.col("fan_message").isNotNull())
    pairs_df = clean_df.groupBy(*PAIR_KEY).agg(
        F.bool_or(messages.is_offer()).alias("offered"),
        (F.max(purchase_time) > F.min(purchase_time)).alias("repeated"),
        (F.max(fan_message_time) > F.max(purchase_time)).alias("retained"),
        elapsed(F.min("datetime"), F.min(purchase_time), HOUR).alias("hours"),
    )
    pairs_df = materialize(pairs_df.drop("fan_id"))
    funnel_df = pairs_df.groupBy("model_name").agg(
        F.count("*").alias("pair_count"),
        F.count_if("offered").alias("offered_pairs"),
        F.count("hours").alias("buying_pairs"),
        F.count_if("repeated").alias("repeat_pairs"),
        F.count_if("retained").alias("retained_pairs"),
    )
    duration_counts_df = (
        pairs_df.filter(F.col("hours").isNotNull())
        .groupBy("model_name", "hours")
        .count()
    )
    medians_df = exact_quantiles(
        duration_counts_df, ["model_name"], "hours", {"median_hours_to_purchase": 0.5}
    )
    return funnel_df.join(medians_df, "model_name", "left")


def top_fans(clean_df: DataFrame, count: int = 10) -> DataFrame:
    """Return each account's top fans by revenue, with revenue share and days since last message."""
    pairs_df = materialize(
        clean_df.groupBy(*PAIR_KEY).agg(
            F.round(messages.total_revenue(), 2).alias("total_revenue"),
            F.max("datetime").alias("last_time"),
        )
    )
    max_timestamp = pairs_df.agg(F.max("last_time")).scalar()
    paying_df = pairs_df.filter(F.col("total_revenue") > 0)
    account_revenue_df = paying_df.groupBy("model_name").agg(
        F.sum("total_revenue").alias("takings")
    )
    top_fans_df = top_n_per_group(
        paying_df,
        ["model_name"],
        [F.desc("total_revenue"), "fan_id"],
        count,
        "fan_rank",
    )
    return top_fans_df.join(account_revenue_df, "model_name").select(
        "model_name",
        "fan_rank",
        "fan_id",
        "total_revenue",
        (F.col("total_revenue") / F.col("takings")).alias("revenue_share"),
        count_full_periods("last_time", max_timestamp, DAY).alias(
            "days_since_last_message"
        ),
    )


def distinct_pairs(df: DataFrame) -> DataFrame:
    """Return the distinct pair keys in ``df`` as a checkpointed DataFrame."""
    return materialize(df.filter(messages.has_pair_key()).select(*PAIR_KEY).distinct())


def retention_cohorts(clean_df: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue per account, with pairs cohorted by their first week."""
    weekly_df = clean_df.groupBy(
        *PAIR_KEY,
        F.date_sub(F.to_date("datetime"), F.weekday("datetime")).alias("week"),
    ).agg(
        F.bool_or(F.isnotnull("fan_message")).alias("wrote"),
        F.bool_or(messages.is_purchase()).alias("bought"),
        messages.total_revenue().alias("revenue"),
    )
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    cohorts_df = (
        weekly_df.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy(*PAIR_KEY))
        )
        .groupBy("model_name", "cohort_week", week_no)
        .agg(
            F.count("*").alias("cohort_pairs"),
            F.count_if("wrote").alias("active_pairs"),
            F.count_if("bought").alias("buying_pairs"),
            messages.total_revenue().alias("total_revenue"),
        )
    )
    cohort_window = Window.partitionBy("model_name", "cohort_week").orderBy("week_no")
    cumulative_revenue = F.sum("total_revenue").over(cohort_window)
    cohort_size = F.col("cohort_pairs")
    return cohorts_df.withColumn(
        "cohort_pairs", F.first(cohort_size).over(cohort_window)
    ).select(
        *cohorts_df.columns[:-1],
        (F.col("active_pairs") / cohort_size).alias("retention_rate"),
        "total_revenue",
        (cumulative_revenue / cohort_size).alias("cumulative_revenue_per_pair"),
    )
