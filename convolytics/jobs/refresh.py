"""Incrementally refresh stored session and stage tables when the log is corrected."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from convolytics.operators import stages
from convolytics.operators.cleaning import clean_timeline
from convolytics.operators.sessions import measure_input_columns, summarise_sessions
from convolytics.operators.updates import (
    apply_changes,
    diff_tables,
    rows_of_pairs,
    touched_history,
)
from convolytics.schemas import SESSION_KEY, SESSIONS, STAGE_KEY, STAGE_SLICES
from convolytics.sources.keyed_table import KeyedTable
from convolytics.sources.workspace import materialize

_SESSION_COLUMNS = [
    *SESSION_KEY,
    "session_end",
    "row_count",
    "num_purchases",
    "total_revenue",
]


class DerivedTable:
    """A stored table in which each pair's rows depend only on that pair's messages."""

    def __init__(self, table: KeyedTable, derive: Callable[[DataFrame], DataFrame]):
        self.table = table
        self.derive = derive

    def build(self, log: DataFrame) -> None:
        """Rebuild the full table from a log, counting redelivered rows once."""
        self.table.replace(self.derive(log))

    def changes(
        self, log: DataFrame, updates: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the diff that ``updates`` to ``log`` cause and the affected pairs' new history."""
        affected_pairs, history = touched_history(log, updates)
        stored_rows = rows_of_pairs(self.table.read(), affected_pairs)
        history = materialize(history)
        return (
            materialize(diff_tables(stored_rows, self.derive(history), self.table.key)),
            history,
        )

    def refresh(self, log: DataFrame, updates: DataFrame) -> DataFrame:
        """Recompute the pairs affected by ``updates`` to ``log`` and return the changed rows."""
        changes, _ = self.changes(log, updates)
        apply_changes(self.table, changes)
        return changes


def session_table(spark: SparkSession, path: str) -> DerivedTable:
    """Return the session table, with row counts, purchase counts and revenue rounded to cents."""

    def derive_sessions(log: DataFrame) -> DataFrame:
        sessions = summarise_sessions(
            clean_timeline(log, *measure_input_columns(), keep_copies=False)
        )
        rounded_sessions = sessions.withColumn(
            "total_revenue", F.round("total_revenue", 2)
        )
        return rounded_sessions.select(*_SESSION_COLUMNS)

    schema = StructType([SESSIONS[name] for name in _SESSION_COLUMNS])
    return DerivedTable(KeyedTable(spark, path, schema, SESSION_KEY), derive_sessions)


def stage_table(
    spark: SparkSession, path: str, chars: int = stages.PIECE_CHARS
) -> DerivedTable:
    """Return the lifecycle stage table, with time bounds and numbered, size-limited text pieces."""

    def derive_stages(log: DataFrame) -> DataFrame:
        return stages.stage_text_slices(
            stages.label_stages(log, keep_copies=False), chars
        )

    return DerivedTable(
        KeyedTable(spark, path, STAGE_SLICES, [*STAGE_KEY, "piece"]), derive_stages
    )


def get_stages_to_embed(piece_changes: DataFrame) -> DataFrame:
    """Return the changed stages, with ``needs_embedding`` set where the text is new or different.

    Every piece stores its stage's timestamps and text length, so stage-level values are taken from
    the first changed piece.
    """
    stage_metadata = F.struct("change_type", "start_time", "end_time", "text_chars")
    text_changed = F.expr(
        "NOT (text <=> before.text AND text_chars <=> before.text_chars)"
    )
    stage_changes = piece_changes.groupBy(*STAGE_KEY).agg(
        F.min_by(stage_metadata, "piece").alias("first"),
        F.bool_or(text_changed).alias("needs_embedding"),
    )
    return stage_changes.select(*STAGE_KEY, "first.*", "needs_embedding")
