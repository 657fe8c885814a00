"""Fan engagement metrics: purchase context, response rates and churn signals.

Each public function takes the raw log and operates on its clean rows.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convolytics.functions import messages
from convolytics.functions.times import SECOND, elapsed, get_max_timestamp, time_bucket
from convolytics.operators.blocks import block_key
from convolytics.operators.cleaning import clean_log, clean_timeline
from convolytics.operators.joins import lookup_join
from convolytics.operators.ordering import with_lag_values
from convolytics.operators.sessions import SESSION_GAP, summarise_sessions
from convolytics.operators.stages import with_clusters
from convolytics.schemas import PAIR_KEY, MESSAGE_ORDER
from convolytics.sources.workspace import materialize


def purchase_context(
    log_df: DataFrame, depth: int = 3, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return up to ``depth`` messages immediately preceding each purchase in the same session."""
    message = messages.merged_message().alias("message")
    timeline_df = clean_timeline(log_df, message, "purchased", keep_copies=False)
    lagged_df = with_lag_values(
        timeline_df, F.struct("msg_id", "datetime", "message"), depth
    )
    context_df = lagged_df.filter("purchased").select(
        F.col("msg_id").alias("purchase_msg_id"),
        *PAIR_KEY,
        F.array_prepend("previous.datetime", F.col("datetime")).alias("times"),
        F.posexplode("previous").alias("step", "earlier"),
    )
    times, step = F.col("times"), F.col("step")
    in_same_session = F.forall(
        F.sequence(F.lit(0), step), lambda i: times[i] <= times[i + 1] + F.lit(gap)
    )
    return context_df.filter(in_same_session).select(
        "purchase_msg_id",
        (step + 1).alias("steps_back"),
        *PAIR_KEY,
        "earlier.msg_id",
        elapsed("earlier.datetime", times[0], SECOND).alias("seconds_before"),
        "earlier.message",
    )


def churn_signals(log_df: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Compare a fan's message length and response time in their latest session with earlier ones.

    A response is a fan message directly after a chatter message in the same session. Only sessions
    with a fan message are included, and a pair needs at least two of them.
    """
    timeline_df = clean_timeline(
        log_df,
        F.length("fan_message").alias("chars"),
        F.col("chatter_message").isNotNull().alias("prompts"),
        keep_copies=False,
    )
    previous = F.col("previous")[0]
    chars = F.col("chars")
    delay_seconds = elapsed(previous["datetime"], "datetime", SECOND)
    is_response = (
        chars.isNotNull() & previous["prompts"] & (delay_seconds <= gap.total_seconds())
    )
    measures = {
        "messages": (F.sum, F.when(chars.isNotNull(), 1)),
        "chars": (F.sum, chars),
        "answers": (F.sum, F.when(is_response, 1)),
        # Sum as decimal so that rounding errors don't make equal response times compare unequal.
        "answer_seconds": (
            F.sum,
            F.when(is_response, delay_seconds.cast("decimal(18,6)")),
        ),
    }
    lagged_df = with_lag_values(timeline_df, F.struct("datetime", "prompts"))
    sessions_df = summarise_sessions(lagged_df, gap, measures).filter(
        F.col("messages") > 0
    )
    is_recent = F.col("session_start") == F.max("session_start").over(
        Window.partitionBy(*PAIR_KEY)
    )

    def period_mean(total_col: str, count_col: str, recent: bool) -> Column:
        in_period = F.col("is_recent") == recent
        period_total = F.sum(F.when(in_period, F.col(total_col))).cast("double")
        return period_total / F.sum(F.when(in_period, F.col(count_col)))

    comparison_df = (
        sessions_df.withColumn("is_recent", is_recent)
        .groupBy(*PAIR_KEY)
        .agg(
            period_mean("chars", "messages", recent=True).alias("recent_chars"),
            period_mean("chars", "messages", recent=False).alias("earlier_chars"),
            period_mean("answer_seconds", "answers", recent=True).alias(
                "recent_answer_seconds"
            ),
            period_mean("answer_seconds", "answers", recent=False).alias(
                "earlier_answer_seconds"
            ),
        )
    )
    is_slower = F.col("recent_answer_seconds") > F.col("earlier_answer_seconds")
    return comparison_df.filter(F.col("earlier_chars").isNotNull()).withColumns(
        {
            "is_shorter": F.col("recent_chars") < F.col("earlier_chars"),
            "is_slower": is_slower.eqNullSafe(True),
        }
    )


def _flag_subsequent_events(
    df: DataFrame, event_cols: Sequence[str], response_window: timedelta
) -> DataFrame:
    """Filter a blocked DataFrame to ``prompts`` rows and add ``then_<event>`` per event column.

    The flag is true if the pair has that event strictly later and within ``response_window``.
    Time buckets are as wide as the window, so only the last event in the prompt's bucket and the
    first event in the next bucket need to be checked.
    """
    timestamp = F.col("datetime")
    df = df.withColumn("slot", time_bucket(timestamp, response_window))
    join_keys = [*block_key(df, PAIR_KEY), "slot"]
    bucket_window = Window.partitionBy(*PAIR_KEY).orderBy("slot")
    agg_exprs, flags = [], {}
    for event in event_cols:
        event_time = F.when(F.col(event), timestamp)
        last_col = f"last_{event}"
        next_col = f"next_{event}"
        agg_exprs.append(
            F.max(F.max(event_time))
            .over(bucket_window.rangeBetween(0, 0))
            .alias(last_col)
        )
        agg_exprs.append(
            F.min(F.min(event_time))
            .over(bucket_window.rangeBetween(1, 1))
            .alias(next_col)
        )
        has_later_event = (F.col(last_col) > timestamp) | (
            F.col(next_col) <= timestamp + F.lit(response_window)
        )
        flags[f"then_{event}"] = has_later_event.eqNullSafe(True)
    return (
        df.filter("prompts")
        .join(df.groupBy(join_keys).agg(*agg_exprs), join_keys)
        .withColumns(flags)
    )


def _sender_flags() -> list[Column]:
    source_cols = {"prompts": "chatter_message", "fan": "fan_message"}
    return [F.isnotnull(column).alias(name) for name, column in source_cols.items()]


def flag_answered_prompts(
    log_df: DataFrame, response_window: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each chatter message's pair, timestamp and whether the fan replied in the window."""
    prompts_df = _flag_subsequent_events(
        clean_timeline(log_df, *_sender_flags()), ["fan"], response_window
    )
    return prompts_df.select(*PAIR_KEY, "datetime", F.col("then_fan").alias("answered"))


def style_outcomes(
    log_df: DataFrame, labels_df: DataFrame, response_window: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute response and conversion rates per cluster, stage and chatter message style."""
    chatter_message = F.col("chatter_message")
    style = (
        F.when(messages.is_offer(), "offer")
        .when(chatter_message.contains("?"), "question")
        .when(chatter_message.contains("!"), "exclamation")
        .otherwise("plain")
    )
    clustered_df = with_clusters(log_df, labels_df, keep_copies=False).filter(
        messages.is_clean()
    )
    features = [
        style.alias("style"),
        messages.is_purchase().alias("bought"),
        *_sender_flags(),
    ]
    features_df = clustered_df.select(
        *block_key(clustered_df, PAIR_KEY), "datetime", "cluster_id", "stage", *features
    )
    return (
        _flag_subsequent_events(
            materialize(features_df), ["fan", "bought"], response_window
        )
        .filter(F.col("cluster_id").isNotNull())
        .groupBy("cluster_id", "stage", "style")
        .agg(
            F.count("*").alias("approach_count"),
            F.avg(F.col("then_fan").cast("int")).alias("response_rate"),
            F.avg((F.col("bought") | F.col("then_bought")).cast("int")).alias(
                "conversion_rate"
            ),
        )
    )


def backtest_nudge_cutoff(
    log_df: DataFrame, max_nudges: int = 3, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the pairs that a nudge cutoff would have dropped, with their subsequent activity.

    A *nudge* is a row with neither a fan message nor a purchase. A pair with no prior purchase is
    dropped once ``max_nudges`` consecutive nudges are followed by inactivity longer than ``gap``.
    """
    is_nudge = (F.isnull("fan_message") & ~messages.is_purchase()).alias("nudge")
    timeline_df = clean_timeline(
        log_df, is_nudge, *_sender_flags(), "purchased", "revenue", keep_copies=False
    )
    sort_key = F.struct(*MESSAGE_ORDER)
    timeline_df = with_lag_values(
        timeline_df, F.struct(sort_key.alias("place"), "nudge"), max_nudges
    )
    prev_sort_key = F.col("previous")[0]["place"]

    def all_nudges(flags: Column) -> Column:
        return F.forall(
            F.slice(flags, 1, max_nudges), lambda flag: flag.eqNullSafe(True)
        )

    nudges_ignored = all_nudges(F.col("previous.nudge")) & (
        prev_sort_key["datetime"] + gap < F.col("datetime")
    )
    ends_nudge_run = all_nudges(F.array_prepend("previous.nudge", F.col("nudge")))
    pairs_df = materialize(
        timeline_df.groupBy(*PAIR_KEY).agg(
            F.min(F.when(nudges_ignored, prev_sort_key)).alias("ignored"),
            F.max(F.when(ends_nudge_run, sort_key)).alias("last_run"),
            F.max(sort_key).alias("last"),
            F.min(F.when(messages.is_purchase(), sort_key)).alias("first_purchase"),
        )
    )
    is_inactive = F.col("last.datetime") + gap < get_max_timestamp(
        pairs_df, "last.datetime"
    )
    trailing_cutoff = F.when(
        is_inactive & (F.col("last") == F.col("last_run")), F.col("last")
    )
    dropped_df = pairs_df.withColumn("drop", F.coalesce("ignored", trailing_cutoff))
    dropped_df = dropped_df.filter(
        "drop IS NOT NULL AND (first_purchase IS NULL OR drop < first_purchase)"
    )

    is_after_cutoff = sort_key > F.col("drop")
    lost_revenue = F.when(is_after_cutoff, messages.or_zero("revenue")).otherwise(0.0)
    return (
        lookup_join(
            timeline_df.drop("previous"), dropped_df.select(*PAIR_KEY, "drop"), PAIR_KEY
        )
        .groupBy(*PAIR_KEY, F.col("drop.datetime").alias("dropped_at"))
        .agg(
            F.count_if(is_after_cutoff & F.col("prompts")).alias("saved_messages"),
            F.count_if(is_after_cutoff & messages.is_purchase()).alias(
                "lost_purchases"
            ),
            messages.money_sum(lost_revenue).alias("lost_revenue"),
            F.bool_or(is_after_cutoff & ~F.col("nudge")).alias("came_back"),
        )
    )


def _count_responses_by_hour(prompts_df: DataFrame, *period_cols: Column) -> DataFrame:
    return prompts_df.groupBy(
        *PAIR_KEY, *period_cols, F.hour("datetime").alias("hour")
    ).agg(F.count("*").alias("prompts"), F.count_if("answered").alias("answers"))


def _select_best_hour(hourly_df: DataFrame) -> DataFrame:
    rate = F.col("answers") / F.col("prompts")
    best = F.max(
        F.struct(rate.alias("rate"), "prompts", (-F.col("hour")).alias("earliness"))
    )
    return hourly_df.groupBy(*PAIR_KEY).agg(
        (-best["earliness"]).alias("best_hour"),
        best["prompts"].alias("prompt_count"),
        best["rate"].alias("response_rate"),
        (F.sum("answers") / F.sum("prompts")).alias("overall_response_rate"),
    )


def best_response_hours(log_df: DataFrame) -> DataFrame:
    """Return each pair's hour of day with the highest response rate; most prompts breaks ties."""
    return _select_best_hour(_count_responses_by_hour(flag_answered_prompts(log_df)))


def backtest_best_hours(
    log_df: DataFrame, test_period: timedelta = timedelta(days=30)
) -> DataFrame:
    """Measure per account the test-period response lift of best hours chosen from earlier data."""
    in_test_period = F.col("datetime") > get_max_timestamp(
        clean_log(log_df), "datetime"
    ) - F.lit(test_period)
    hourly_df = materialize(
        _count_responses_by_hour(
            flag_answered_prompts(log_df), in_test_period.alias("is_later")
        )
    )
    best_hours_df = _select_best_hour(hourly_df.filter(~F.col("is_later"))).select(
        *PAIR_KEY, "best_hour"
    )
    is_best_hour = F.col("hour") == F.col("best_hour")

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    def response_rate(condition: Column) -> Column:
        return F.try_divide(sum_if("answers", condition), sum_if("prompts", condition))

    return (
        hourly_df.filter("is_later")
        .join(best_hours_df, PAIR_KEY)
        .groupBy("model_name")
        .agg(
            sum_if("prompts", is_best_hour).alias("best_hour_prompts"),
            sum_if("prompts", ~is_best_hour).alias("other_prompts"),
            response_rate(is_best_hour).alias("best_hour_rate"),
            response_rate(~is_best_hour).alias("other_rate"),
            (
                F.try_divide(response_rate(is_best_hour), response_rate(~is_best_hour))
                - 1
            ).alias("lift"),
        )
    )
