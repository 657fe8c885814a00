"""Streaming sessionization and inactivity alerts that handle late-arriving messages.

Spark's ``session_window`` requires a watermark, drops late data and does not emit open sessions.
These jobs keep each pair's sessions in keyed state instead and write only each batch's changes.
They never reread old messages or load the state buckets that a batch does not affect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from convolytics.functions.times import epoch_micros, get_max_timestamp
from convolytics.operators import sessions
from convolytics.operators.cleaning import clean_log
from convolytics.schemas import (
    CHAT_LOG,
    INACTIVITY_ALERTS,
    INT,
    LONG,
    SESSION_KEY,
    SESSIONS,
    TIME,
    schema_of,
)
from convolytics.sources.keyed_table import KeyedTable
from convolytics.sources.workspace import materialize
from convolytics.streaming.base import UpsertingStreamJob
from convolytics.streaming.redelivery import once_each
from convolytics.streaming.session_state import STATE_BUCKETS, compute_session_changes


class SessionStream(UpsertingStreamJob):
    """Maintains all sessions, including open ones. A late message can extend a session or merge two."""

    input_schema = CHAT_LOG
    key = SESSION_KEY
    schema = StructType(
        [field for field in SESSIONS if field.name != "first_purchase_time"]
    )
    gap = sessions.SESSION_GAP
    buckets = STATE_BUCKETS

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Only a null check on fan_message is needed, so blank it to avoid shuffling the text.
        clean_df = clean_log(stream_df).withColumn(
            "fan_message", F.substring("fan_message", 1, 0)
        )
        return compute_session_changes(
            once_each(clean_df.drop("chatter_message")), self.gap, self.buckets
        )


class InactivityAlertStream(SessionStream):
    """Emits an alert each time a fan with a prior purchase is inactive for more than two days.

    Sessions use that inactivity threshold as their gap. The current time is the maximum event time
    across all pairs, stored in a separate table, so a batch also raises alerts for pairs with no new
    messages. Sessions are clustered by end time, so finding newly expired ones needs only a range scan.
    """

    schema = StructType(
        [
            *SessionStream.schema,
            *schema_of(end=LONG, purchases_so_far=LONG, returned_at=TIME),
        ]
    )
    # Session end in epoch microseconds, since Spark does not push TIMESTAMP_NTZ filters down to Parquet.
    cluster_by = "end"
    gap = sessions.ACTIVE_WINDOW

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = StructType([*INACTIVITY_ALERTS, *schema_of(session_start=TIME)])
        self.alerts = KeyedTable(spark, f"{folder}/alerts", schema, SESSION_KEY)
        self.clock = KeyedTable(
            spark, f"{folder}/clock", schema_of(id=INT, now=TIME), ["id"], 0
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = materialize(batch_df.select(*self.schema.names, "_deleted"))
        gap = F.lit(self.gap)
        self.table.merge(changes, batch_id)
        previous_time = get_max_timestamp(self.clock.read(batch_id), "now")
        current_time = F.greatest(
            previous_time, get_max_timestamp(changes, "session_end")
        )
        self.clock.merge(
            self.spark.range(1, numPartitions=1).withColumn("now", current_time),
            batch_id,
        )

        end, (since, until) = F.col("session_end"), map(
            epoch_micros, (previous_time - gap, current_time - gap)
        )
        newly_expired = self.table.read(batch_id).filter(
            F.col("end").between(since, until - 1)
        )
        expired_unchanged = newly_expired.join(changes, SESSION_KEY, "left_anti")
        candidates = changes.unionByName(
            expired_unchanged.withColumn("_deleted", F.lit(False))
        )
        should_alert = ~F.col("_deleted") & (end + gap < current_time)
        alerts = candidates.filter(F.col("purchases_so_far") > 0).withColumns(
            {"last_seen": end, "alert_time": end + gap, "_deleted": ~should_alert}
        )
        self.alerts.merge(alerts, batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read().select(*INACTIVITY_ALERTS.names)
