"""Session plans: each pair's messages are split at inactivity gaps longer than four hours."""

from pyspark.sql import DataFrame, SparkSession

from convolytics.jobs import conversation_features, refresh
from convolytics.learning.session_gaps import learn_session_gaps
from convolytics.operators import pairs, sessions
from convolytics.plans.inputs import load_clean, load_sessions
from convolytics.schemas import CONVERSATION_FEATURES
from convolytics.sources.tables import load, read_csv, table_path, write_parquet
from convolytics.sources.workspace import new_scratch_path


def conversation_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the session job and return its CSV output: revenue, engagement and recency per session."""
    output_path = new_scratch_path(spark, "conversation-features")
    conversation_features.run(spark, table_path(data_dir, "chat_log"), output_path)
    return read_csv(spark, output_path, CONVERSATION_FEATURES)


def sessionized_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned messages with their gap, session start flag and globally numbered conversation ID."""
    return sessions.sessionize(load(spark, data_dir, "chat_log"))


def purchasing_session_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all messages from sessions with a purchase, flagging those before the first purchase."""
    return sessions.purchasing_messages(load(spark, data_dir, "chat_log"))


def cross_model_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ``fan_model_id`` collisions and count the sessions that would mix pairs under that key."""
    return sessions.find_label_collisions(load_sessions(spark, data_dir))


def session_gap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session count and length across gap thresholds from 30 minutes to 24 hours."""
    return sessions.gap_sensitivity(load_clean(spark, data_dir))


def pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime revenue, purchases, messages, hours and activity status per pair."""
    return pairs.with_activity(pairs.lifetime_totals(load_sessions(spark, data_dir)))


def session_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session table, apply the chat log updates and return the changed sessions."""
    chat_log = load(spark, data_dir, "chat_log")
    table = refresh.session_table(spark, new_scratch_path(spark, "sessions"))
    table.build(chat_log)
    return table.refresh(chat_log, load(spark, data_dir, "chat_updates")).drop("before")


def learned_session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the threshold learned from each account's message gaps, with the resulting session stats."""
    thresholds = learn_session_gaps(load(spark, data_dir, "chat_log"))
    return write_parquet(thresholds, new_scratch_path(spark, "session-gaps"))


def learned_gap_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the session job with learned per-account gap thresholds and return its CSV output."""
    output_path = new_scratch_path(spark, "learned-gap-features")
    conversation_features.run(
        spark, table_path(data_dir, "chat_log"), output_path, learn_gaps=True
    )
    return read_csv(spark, output_path, CONVERSATION_FEATURES)
