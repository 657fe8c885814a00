"""Ingest raw exports and incremental updates into stored chat logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convolytics.operators import exports
from convolytics.operators.updates import winning_updates
from convolytics.schemas import INGESTED_LOG, MERGED_LOG, QUARANTINED_LINES
from convolytics.sources.keyed_table import KeyedTable
from convolytics.sources.workspace import materialize


class ExportLoader:
    """Loads export lines into a typed log and a quarantine table, both keyed by ``line_id``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.log = KeyedTable(spark, f"{base_dir}/chat_log", INGESTED_LOG, ["line_id"])
        self.quarantine = KeyedTable(
            spark, f"{base_dir}/quarantine", QUARANTINED_LINES, ["line_id"]
        )

    def load(self, lines: DataFrame) -> None:
        """Upsert valid lines into the log and quarantine the rest. Reloading adds no duplicates."""
        validated_lines = materialize(exports.validate_lines(lines))
        self.quarantine.merge(exports.rejected_lines(validated_lines))
        self.log.merge(exports.accepted_rows(validated_lines))


class ChatLogStore:
    """A chat log keyed by ``msg_id`` that accepts new, late-arriving and corrected messages."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, MERGED_LOG, ["msg_id"])

    def create(self, log: DataFrame) -> None:
        """Initialise the table from a log, deduplicating redelivered rows."""
        initial_metadata = {"update_id": F.lit(None), "origin": F.lit("kept")}
        self.table.replace(log.distinct().withColumns(initial_metadata))

    def apply(self, updates: DataFrame) -> None:
        """Upsert a batch of updates. This is idempotent, and batches may arrive in any order."""
        self.table.merge(winning_updates(self.table.read(), updates))

    def read(self) -> DataFrame:
        """Return the log with each message's ``origin``: kept, replaced or inserted."""
        return self.table.read().drop("update_id")
