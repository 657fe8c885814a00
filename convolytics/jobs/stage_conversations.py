"""Phase 2: aggregate the raw log into one text per lifecycle stage."""

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from convolytics.operators import stages
from convolytics.operators.cleaning import split_by_time_validity
from convolytics.schemas import CHAT_LOG, CONVERSATION_FEATURES, MESSAGE_LOG, PAIR_KEY
from convolytics.sources.tables import (
    read_csv,
    read_with_fallback_schema,
    require_safe_to_overwrite,
    write_csv,
    write_parquet,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageReport:
    """The detected log layout and the number of rows quarantined for invalid timestamps.

    ``quarantined_rows`` is ``None`` if no quarantine path was given.
    """

    layout: str
    quarantined_rows: int | None


def run(
    spark: SparkSession,
    log_path: str,
    features_path: str | None,
    output_path: str,
    quarantine_path: str | None = None,
    piece_chars: int | None = None,
) -> StageReport:
    """Overwrite the stage CSV for the pairs in the features table.

    The log has one message column per side or, in the legacy layout, a single message column. The
    legacy layout has no session features; with ``features_path=None`` the pairs are taken from the
    log itself. Set ``piece_chars`` to split long texts across multiple rows, a format that the
    clustering job also accepts.
    """
    valid_rows, invalid_rows = split_by_time_validity(
        read_with_fallback_schema(spark, log_path, CHAT_LOG, MESSAGE_LOG)
    )
    pairs = None
    if features_path is not None:
        pairs = (
            read_csv(spark, features_path, CONVERSATION_FEATURES)
            .select(*PAIR_KEY)
            .distinct()
        )
    require_safe_to_overwrite(spark, output_path)

    labelled_messages = stages.label_stages(valid_rows, pairs)
    if piece_chars:
        write_csv(stages.stage_text_pieces(labelled_messages, piece_chars), output_path)
    else:
        write_csv(stages.stage_texts(labelled_messages), output_path)
    report = StageReport(
        (
            "two_sided"
            if stages.has_split_message_columns(valid_rows.columns)
            else "single_message"
        ),
        (
            write_parquet(invalid_rows, quarantine_path).count()
            if quarantine_path
            else None
        ),
    )
    logger.info("%s", report)
    return report
