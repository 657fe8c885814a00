"""Sessionization: split each pair's clean messages wherever inactivity exceeds the session gap.

Two messages in the same gap-wide time slot always belong to the same session. Rows are therefore
pre-aggregated per slot, before any shuffle where possible, and only these partial sessions
(*spans*) are merged into sessions. At the default gap, a pair has at most about six spans per day
regardless of its message volume.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convolytics.functions import messages
from convolytics.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    SECOND,
    elapsed,
    time_bucket,
    count_full_periods,
)
from convolytics.operators.blocks import GroupSample, block_key
from convolytics.operators.cleaning import clean_timeline
from convolytics.operators.joins import lookup_join
from convolytics.operators.ordering import with_global_running_total
from convolytics.schemas import (
    CONVERSATION_FEATURES,
    PAIR_KEY,
    SESSION_KEY,
    MESSAGE_ORDER,
)
from convolytics.sources.workspace import materialize

SESSION_GAP = timedelta(hours=4)
ACTIVE_WINDOW = timedelta(days=2)
CANDIDATE_GAPS = tuple(hours * HOUR for hours in (0.5, 1, 2, 4, 8, 24))

_TEXT_COLUMNS = ["fan_message", "chatter_message"]
# Upper bound on the difference between any two timestamps.
_MAX_GAP = 3_660_000 * DAY

# Maps an output column to its aggregate function and per-row input. The function also merges
# partial results, so it must be re-aggregatable, like sum, min or max.
Measures = Mapping[str, tuple[Callable[[Column | str], Column], Column]]


def standard_measures() -> Measures:
    """Return the default activity and revenue measures for a session."""
    return {
        "row_count": (F.sum, F.lit(1)),
        "message_count": (F.sum, F.col("fan_message").isNotNull().cast("int")),
        "num_purchases": (F.sum, messages.is_purchase().cast("int")),
        "total_revenue": (messages.money_sum, messages.or_zero("revenue")),
        "first_purchase_time": (
            F.min,
            F.when(messages.is_purchase(), F.col("datetime")),
        ),
    }


def measure_input_columns() -> list[Column | str]:
    """Return only the inputs of the standard measures, to avoid shuffling message text."""
    blanked_message = F.when(F.col("fan_message").isNotNull(), "").alias("fan_message")
    return [blanked_message, "purchased", "revenue"]


def _with_time_slot(
    rows: DataFrame, gap: timedelta | Column
) -> tuple[DataFrame, list[str]]:
    """Return the rows with a time slot column added, and the grouping key of a span."""
    return rows.withColumn("_slot", time_bucket("datetime", gap)), [
        *block_key(rows, PAIR_KEY),
        "_slot",
    ]


def _aggregate_spans(
    slotted: DataFrame, span_key: list[str], measures: Measures
) -> DataFrame:
    return slotted.groupBy(span_key).agg(
        F.min("datetime").alias("session_start"),
        F.max("datetime").alias("session_end"),
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items()],
    )


def build_partial_sessions(
    clean: DataFrame, gap: timedelta = SESSION_GAP, measures: Measures | None = None
) -> DataFrame:
    """Build one partial session per pair and non-empty time slot."""
    return _aggregate_spans(
        *_with_time_slot(clean, gap), measures or standard_measures()
    ).drop("_slot")


def _previous_max_end(keys: Sequence[str], *order: str) -> Column:
    """Return the latest ``session_end`` among the group's preceding spans."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max("session_end").over(preceding)


def assign_session_starts(
    spans: DataFrame, gap: timedelta | Column, keys: Sequence[str]
) -> DataFrame:
    """Set each span's ``session_start`` to the start of the session it belongs to."""
    by_start = Window.partitionBy(*keys).orderBy("session_start")
    is_continuation = F.col("session_start") <= _previous_max_end(
        keys, "session_start"
    ) + F.lit(gap)
    new_start = F.when(is_continuation, None).otherwise(F.col("session_start"))
    marked = spans.withColumn("_opening", new_start)
    return marked.withColumn("session_start", F.max("_opening").over(by_start)).drop(
        "_opening"
    )


def _aggregate_sessions(assigned_spans: DataFrame, measures: Measures) -> DataFrame:
    return assigned_spans.groupBy(*SESSION_KEY).agg(
        F.max("session_end").alias("session_end"),
        *[agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()],
    )


def merge_partial_sessions(
    spans: DataFrame, gap: timedelta = SESSION_GAP, measures: Measures | None = None
) -> DataFrame:
    """Merge partial sessions, which may overlap, into complete sessions."""
    return _aggregate_sessions(
        assign_session_starts(spans, gap, PAIR_KEY), measures or standard_measures()
    )


def summarise_sessions(
    clean: DataFrame, gap: timedelta = SESSION_GAP, measures: Measures | None = None
) -> DataFrame:
    """Return one row per session. Inactivity of exactly ``gap`` does not start a new session."""
    measures = measures or standard_measures()
    return merge_partial_sessions(
        build_partial_sessions(clean, gap, measures), gap, measures
    )


def _conversation_id(session_number: Column) -> Column:
    """Build a conversation id. Session numbers start at 1 and are global, not per pair."""
    return F.concat(
        messages.pair_label(), F.lit("_conv_"), session_number.cast("string")
    )


def _session_first_purchase_time() -> Column:
    return F.min("first_purchase_time").over(Window.partitionBy(*SESSION_KEY))


def _with_account_gap(
    rows: DataFrame, account_gaps: DataFrame, default: timedelta
) -> DataFrame:
    """Add each account's ``gap``. Flooring it is safe, as timestamps are whole microseconds."""
    seconds = messages.nan_to_null("threshold_seconds")
    micros = F.floor(
        F.least(F.min(seconds), F.lit(_MAX_GAP / SECOND)) * (SECOND / MICROSECOND)
    )
    valid_gaps = account_gaps.filter(seconds >= MICROSECOND / SECOND)
    gaps = materialize(
        valid_gaps.groupBy("model_name").agg((F.lit(MICROSECOND) * micros).alias("gap"))
    )
    joined = lookup_join(rows, gaps, ["model_name"], "left")
    return joined.withColumn("gap", F.coalesce("gap", F.lit(default)))


def _sessions_with_pre_purchase_counts(
    rows: DataFrame, gap: timedelta | Column, measures: Measures
) -> DataFrame:
    """Build sessions with ``run_up``, the row count strictly before the first purchase, if any.

    It counts all rows of earlier spans, plus the pre-purchase rows of the span with the purchase.
    """
    rows, span_key = _with_time_slot(rows, gap)
    purchase_time = F.when(messages.is_purchase(), F.col("datetime"))
    is_pre_purchase = F.col("datetime") < F.min(purchase_time).over(
        Window.partitionBy(span_key)
    )
    marked = rows.repartition(*block_key(rows, PAIR_KEY)).withColumn(
        "is_early", is_pre_purchase
    )
    measures = {**measures, "run_up": (F.sum, F.col("is_early").cast("int"))}

    assigned_spans = assign_session_starts(
        _aggregate_spans(marked, span_key, measures), gap, PAIR_KEY
    )
    first_purchase = _session_first_purchase_time()
    pre_purchase_count = F.when(
        F.col("session_end") < first_purchase, F.col("row_count")
    ).when(F.col("first_purchase_time") == first_purchase, F.col("run_up"))
    return _aggregate_sessions(
        assigned_spans.withColumn("run_up", pre_purchase_count), measures
    )


def conversation_features(
    log: DataFrame,
    gap: timedelta = SESSION_GAP,
    active_window: timedelta = ACTIVE_WINDOW,
    probe: GroupSample | None = None,
    account_gaps: DataFrame | None = None,
) -> DataFrame:
    """Clean a log and compute revenue, engagement and recency per session.

    Recency is relative to the latest clean timestamp, not wall-clock time. ``message_count`` counts
    only fan messages, so a session with a purchase but no fan message has an infinite
    ``purchase_rate``. Pass an existing sample of the pairs' timelines as ``probe`` to save a scan.

    ``account_gaps`` overrides the gap per ``model_name`` through ``threshold_seconds``. The
    smallest positive value is used, and accounts without one fall back to ``gap``.
    """
    rows = clean_timeline(log, *measure_input_columns(), probe=probe)
    measures = standard_measures()
    if account_gaps is not None:
        rows = _with_account_gap(rows, account_gaps, gap)
        gap = F.col("gap")
        measures = {**measures, "gap": (F.max, gap)}
    sessions = with_global_running_total(
        _sessions_with_pre_purchase_counts(rows, gap, measures), SESSION_KEY, "number"
    )
    as_of = sessions.agg(F.max("session_end")).scalar()
    fallback_rate = F.when(F.col("num_purchases") > 0, math.inf).otherwise(0.0)
    rate = F.coalesce(F.try_divide("num_purchases", "message_count"), fallback_rate)
    features = sessions.withColumns(
        {
            "conversation_id": _conversation_id(F.col("number")),
            "conversation_start": F.col("session_start"),
            "conversation_end": F.col("session_end"),
            "duration_hours": elapsed("session_start", "session_end", HOUR),
            "purchase_rate": rate,
            "days_since_last_message": count_full_periods("session_end", as_of, DAY),
            "is_active": F.col("session_end") + F.lit(active_window) >= as_of,
            "time_to_first_purchase_hours": elapsed(
                "session_start", "first_purchase_time", HOUR
            ),
            "messages_before_first_purchase": F.col("run_up"),
        }
    )
    return features.select(*CONVERSATION_FEATURES.names)


def sessionize(log: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Tag every clean row with its gap, whether it starts a session, and its conversation id.

    The spans give each block its session number offset and its pair's previous timestamp, so each
    block can then number its sessions independently.
    """
    rows = clean_timeline(log)
    key = block_key(rows, PAIR_KEY)

    def is_new_session(time_col: str, previous_time: Column) -> Column:
        return F.coalesce(F.col(time_col) > previous_time + F.lit(gap), F.lit(True))

    is_first_span = is_new_session(
        "session_start", _previous_max_end(PAIR_KEY, *key, "session_start")
    )
    per_block = (
        _aggregate_spans(*_with_time_slot(rows, gap), measures={})
        .withColumn("opens", is_first_span)
        .groupBy(key)
        .agg(
            F.count_if("opens").alias("opened"),
            F.max("session_end").alias("session_end"),
        )
        .withColumn("lead_in", _previous_max_end(PAIR_KEY, *key))
    )
    block_offsets = with_global_running_total(
        per_block, key, "opened_so_far", F.col("opened")
    )

    in_block = Window.partitionBy(key).orderBy(*MESSAGE_ORDER)
    previous = F.coalesce(F.lag("datetime").over(in_block), "lead_in")
    is_start = is_new_session("datetime", F.col("previous"))
    session_number = (
        F.col("opened_so_far") - F.col("opened") + F.count_if(is_start).over(in_block)
    )
    return (
        rows.join(block_offsets, key)
        .withColumn("previous", previous)
        .select(
            "msg_id",
            *PAIR_KEY,
            "datetime",
            elapsed("previous", "datetime", SECOND).alias("gap_seconds"),
            is_start.alias("new_conversation_start"),
            _conversation_id(session_number).alias("conversation_id"),
        )
    )


def purchasing_messages(log: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return clean rows of sessions with a purchase, flagged if strictly before the first one."""
    rows, span_key = _with_time_slot(
        clean_timeline(log, *_TEXT_COLUMNS, "purchased", "revenue"), gap
    )
    purchasing_spans = (
        assign_session_starts(
            _aggregate_spans(rows, span_key, standard_measures()), gap, PAIR_KEY
        )
        .withColumn("first_purchase_time", _session_first_purchase_time())
        .filter(F.col("first_purchase_time").isNotNull())
    )
    return rows.join(purchasing_spans, span_key).select(
        "msg_id",
        *PAIR_KEY,
        "datetime",
        *_TEXT_COLUMNS,
        "session_start",
        "first_purchase_time",
        (F.col("datetime") < F.col("first_purchase_time")).alias("before_purchase"),
    )


def gap_sensitivity(
    clean: DataFrame, gaps: Sequence[timedelta] = CANDIDATE_GAPS
) -> DataFrame:
    """Compute the session count and average session length for each candidate gap.

    Spans are built once, using the shortest gap, and reused for all candidates: each interval
    between two spans either starts a new session or adds to the current session's duration.
    """
    spans = build_partial_sessions(clean, min(gaps))
    previous_end = F.lag("session_end").over(
        Window.partitionBy(*PAIR_KEY).orderBy("session_start")
    )
    spans_by_gap = spans.select(
        "row_count",
        elapsed("session_start", "session_end", HOUR).alias("hours"),
        elapsed(previous_end, "session_start", HOUR).alias("pause"),
    ).withColumn("gap_hours", F.explode(F.lit(sorted({gap / HOUR for gap in gaps}))))
    in_session_pause = F.when(F.col("pause") <= F.col("gap_hours"), F.col("pause"))
    session_count = F.count_if(in_session_pause.isNull())
    return spans_by_gap.groupBy("gap_hours").agg(
        session_count.alias("session_count"),
        (F.sum("row_count") / session_count).alias("avg_rows"),
        (F.sum(F.col("hours") + F.zeroifnull(in_session_pause)) / session_count).alias(
            "avg_hours"
        ),
    )


def find_label_collisions(
    sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Find labels shared by several pairs, and report how grouping by label would merge sessions."""
    labelled = sessions.withColumn("fan_model_id", messages.pair_label())
    # A label can be split into a pair only at one of its underscores, so these sets are tiny.
    label_sessions = (
        assign_session_starts(labelled, gap, ["fan_model_id"])
        .groupBy("fan_model_id", "session_start")
        .agg(
            F.collect_set("model_name").alias("models"),
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("pair_sessions"),
        )
    )
    all_models = F.array_distinct(F.flatten(F.collect_set("models")))
    per_label = label_sessions.groupBy("fan_model_id").agg(
        F.size(all_models).cast("long").alias("pair_count"),
        F.sum("row_count").alias("row_count"),
        F.sum("pair_sessions").alias("pair_sessions"),
        F.count("*").alias("label_sessions"),
        F.count_if(F.size("models") > 1).alias("mixed_sessions"),
    )
    return per_label.filter(F.col("pair_count") > 1)
