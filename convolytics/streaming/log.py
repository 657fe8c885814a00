"""Streaming log cleaning and running aggregates. Redelivered messages are deduplicated, however late."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import StreamingQueryProgress

from convolytics.functions import messages
from convolytics.functions.times import HOUR, time_bucket_start
from convolytics.operators.cleaning import clean_log
from convolytics.schemas import (
    CHAT_LOG,
    DOUBLE,
    INT,
    LONG,
    PAIR_KEY,
    TEXT,
    TIME,
    schema_of,
)
from convolytics.streaming.base import StreamJob, UpsertingStreamJob
from convolytics.streaming.redelivery import once_each


class CleanLogStream(StreamJob):
    """Appends every clean message to a Parquet table exactly once."""

    input_schema = CHAT_LOG

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        observed_df = stream_df.observe(
            "cleaning", F.count_if(~messages.is_clean()).alias("dropped")
        )
        deduplicated_df = once_each(clean_log(observed_df))
        return deduplicated_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/table"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(CHAT_LOG).parquet(f"{self.folder}/table")

    @staticmethod
    def dropped_rows(progress: Iterable[StreamingQueryProgress]) -> int:
        """Return the number of rows dropped by cleaning across the given micro-batches."""
        batch_metrics = (batch.observedMetrics.get("cleaning") for batch in progress)
        return sum(metrics["dropped"] for metrics in batch_metrics if metrics)


class HourlyRevenueStream(UpsertingStreamJob):
    """Aggregates messages, offers, purchases and revenue per account and clock hour."""

    input_schema = CHAT_LOG
    key = ["model_name", "hour_start"]
    schema = schema_of(
        model_name=TEXT,
        hour_start=TIME,
        row_count=LONG,
        offer_count=LONG,
        num_purchases=LONG,
        total_revenue=DOUBLE,
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            once_each(
                clean_log(stream_df).drop("fan_id", "fan_message", "chatter_message")
            )
            .groupBy(
                "model_name", time_bucket_start("datetime", HOUR).alias("hour_start")
            )
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(messages.is_offer()).alias("offer_count"),
                F.count_if(messages.is_purchase()).alias("num_purchases"),
                messages.total_revenue().alias("total_revenue"),
            )
        )


class PairStateStream(UpsertingStreamJob):
    """Tracks each pair's milestones, revenue and current stage. Uses raw rows, as stage assignment does."""

    input_schema = CHAT_LOG
    key = PAIR_KEY
    schema = schema_of(
        fan_id=TEXT,
        model_name=TEXT,
        first_time=TIME,
        last_time=TIME,
        first_sale_time=TIME,
        last_sale_time=TIME,
        total_revenue=DOUBLE,
        current_stage=INT,
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(
            messages.has_timeline_key() & ~messages.is_junk_fan()
        )
        sale_time = F.when(messages.is_offer(), F.col("datetime"))
        stage = (
            F.when(F.col("last_time") > F.col("last_sale_time"), 3)
            .when(F.col("last_sale_time") > F.col("first_sale_time"), 2)
            .otherwise(1)
        )
        return (
            once_each(
                valid_df.select("msg_id", *PAIR_KEY, "datetime", "price", "revenue")
            )
            .groupBy(*PAIR_KEY)
            .agg(
                F.min("datetime").alias("first_time"),
                F.max("datetime").alias("last_time"),
                F.min(sale_time).alias("first_sale_time"),
                F.max(sale_time).alias("last_sale_time"),
                messages.total_revenue().alias("total_revenue"),
            )
            .withColumn("current_stage", stage)
        )
