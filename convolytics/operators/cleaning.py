"""Cleaning rules for the message log, and an audit of the rows they drop."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convolytics.functions import messages
from convolytics.functions.parsing import parse_timestamp
from convolytics.operators.blocks import (
    GroupSample,
    block_key,
    with_blocks,
    deduplicate_messages,
)
from convolytics.schemas import PAIR_KEY, MESSAGE_ORDER
from convolytics.sources.tables import create_literal_df

KEPT = "kept"


def _drop_rules() -> dict[str, Column]:
    return {
        "null_fan": F.col("fan_id").isNull(),
        "junk_fan": messages.is_junk_fan(),
        "null_model": F.col("model_name").isNull(),
        "null_time": F.col("datetime").isNull(),
        "system": messages.is_system_notice(),
        "textless": ~messages.has_text(),
    }


def cleaning_outcome() -> Column:
    """Return the name of the first drop rule that matches a row, or ``kept`` if none does."""
    reasons = [F.when(condition, name) for name, condition in _drop_rules().items()]
    return F.coalesce(*reasons, F.lit(KEPT))


def nullify_nan_amounts(log_df: DataFrame) -> DataFrame:
    """Replace NaN in ``price`` and ``revenue`` with null, so missing amounts are always null."""
    return log_df.withColumns(
        {name: messages.nan_to_null(name) for name in ("price", "revenue")}
    )


def clean_log(log_df: DataFrame) -> DataFrame:
    """Drop junk ids, null keys or timestamps, notices and textless rows; set NaN amounts to null."""
    return nullify_nan_amounts(log_df.filter(messages.is_clean()))


def clean_timeline(
    log_df: DataFrame,
    *columns: Column | str,
    keep_copies: bool = True,
    probe: GroupSample | None = None
) -> DataFrame:
    """Select the id, pair key, timestamp and ``columns`` of clean rows for time-ordered processing.

    Blocks are assigned before cleaning so that sampling does not have to read the text columns.
    """
    blocked = with_blocks(
        log_df.filter(messages.has_timeline_key()),
        PAIR_KEY,
        MESSAGE_ORDER,
        keep_copies,
        probe,
    )
    projected = clean_log(blocked).select(
        *block_key(blocked, PAIR_KEY), *MESSAGE_ORDER, *columns
    )
    return projected if keep_copies else deduplicate_messages(projected)


def with_label_and_message(log_df: DataFrame) -> DataFrame:
    """Add the two columns that analysts use most: the pair label and the merged message."""
    return log_df.withColumns(
        {"fan_model_id": messages.pair_label(), "message": messages.merged_message()}
    )


def audit_cleaning(log_df: DataFrame) -> DataFrame:
    """Aggregate rows, purchases and revenue per cleaning outcome, zero-filling absent outcomes."""
    metrics = log_df.select(
        cleaning_outcome().alias("outcome"),
        F.lit(1).alias("row_count"),
        messages.is_purchase().cast("int").alias("num_purchases"),
        messages.or_zero("revenue").alias("total_revenue"),
    )
    zero_rows = [(outcome, 0, 0, 0.0) for outcome in [*_drop_rules(), KEPT]]
    padded = metrics.union(
        create_literal_df(log_df.sparkSession, zero_rows, metrics.schema.toDDL())
    )
    return padded.groupBy("outcome").agg(
        *[F.sum(name).alias(name) for name in metrics.columns[1:]]
    )


def split_by_time_validity(log_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into rows with a valid ``datetime``, parsed if needed, and unmodified invalid rows."""
    timestamp = F.col("datetime")
    if dict(log_df.dtypes)["datetime"] == "string":
        timestamp = parse_timestamp(timestamp)
    return log_df.filter(timestamp.isNotNull()).withColumn(
        "datetime", timestamp
    ), log_df.filter(timestamp.isNull())
