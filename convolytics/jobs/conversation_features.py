"""Phase 1: aggregate the raw log into one row of features per session."""

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convolytics.functions import messages
from convolytics.learning.session_gaps import learn_thresholds
from convolytics.operators.blocks import GroupSample, sample_groups
from convolytics.operators.sessions import SESSION_GAP, conversation_features
from convolytics.schemas import CHAT_LOG, PAIR_KEY, MESSAGE_ORDER
from convolytics.sources.tables import read_table, require_safe_to_overwrite, write_csv

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DroppedRowCounts:
    """Total and dropped row counts. Each dropped row is counted under its first failed check."""

    log_rows: int
    invalid_fan_id: int
    null_model: int
    null_time: int


def _profile_log(log: DataFrame) -> tuple[GroupSample, DroppedRowCounts]:
    """Sample for skewed pairs and count dropped rows in one scan that skips the text columns."""
    drop_conditions = {
        "invalid_fan_id": F.col("fan_id").isNull() | messages.is_junk_fan(),
        "null_model": F.col("model_name").isNull(),
        "null_time": F.col("datetime").isNull(),
    }
    drop_reason = F.coalesce(
        *[F.when(condition, reason) for reason, condition in drop_conditions.items()]
    )
    sample = sample_groups(log, PAIR_KEY, MESSAGE_ORDER, drop_reason)
    log_rows = int(sample.weights.sum()) + sample.left_out.total()
    return sample, DroppedRowCounts(
        log_rows, **{reason: sample.left_out[reason] for reason in drop_conditions}
    )


def run(
    spark: SparkSession,
    log_path: str,
    output_path: str,
    gap: timedelta = SESSION_GAP,
    learn_gaps: bool = False,
) -> DroppedRowCounts:
    """Clean and sessionize the log, then overwrite the features CSV.

    With ``learn_gaps``, each account's session gap is learned from its inter-message intervals, and
    ``gap`` is the fallback for accounts without a learned threshold.
    """
    log = read_table(spark, log_path, CHAT_LOG)
    require_safe_to_overwrite(spark, output_path)
    sample, dropped_counts = _profile_log(log)
    logger.info("%s", dropped_counts)
    account_gaps = learn_thresholds(log) if learn_gaps else None
    write_csv(
        conversation_features(log, gap, probe=sample, account_gaps=account_gaps),
        output_path,
    )
    return dropped_counts
