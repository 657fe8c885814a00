"""Persistent log of model calls, which also serves as the reply cache."""

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from convolytics.profiling.inference import CALL
from convolytics.schemas import CHUNK_KEY, INT, TEXT, schema_of
from convolytics.sources import files
from convolytics.sources.tables import create_literal_df

SLOT_SCHEMA = schema_of(
    key=TEXT, fan_id=TEXT, model_name=TEXT, chunk_idx=INT, reply=TEXT
)
LOGGED_CALL_SCHEMA = StructType(
    [*CALL, *schema_of(parcel=TEXT, input_tokens=INT, slots=ArrayType(SLOT_SCHEMA))]
)

MAX_UNCOMPACTED_SAVES = 64

_STORED_CALL_SCHEMA = StructType(
    [*LOGGED_CALL_SCHEMA, *schema_of(run_no=INT, save=TEXT)]
)
_REPLY_SCHEMA = schema_of(key=TEXT, reply=TEXT)
_COMPLETE_MARKER = "_COMPLETE"


class CallJournal:
    """Append-only log with one row per call and one slot per chunk. A missing journal reads as empty.

    A slot's ``key`` identifies the input, and its ``reply`` is null if it was not answered. Each
    save writes to a new directory, so a crash can lose only the save in progress.

    Once there are more than ``max_loose_saves`` uncompacted saves, the next run compacts all replies
    into one snapshot under ``_digests``, and lookups skip the directories it covers. Nothing is
    deleted, so the billing history stays complete. Assumes a single writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_loose_saves: int = MAX_UNCOMPACTED_SAVES,
    ):
        self.spark = spark
        self.path = path
        self.max_loose_saves = max_loose_saves

    def begin_run(self) -> int:
        """Compact the replies if needed, then allocate and return the next run number."""
        last_run_no, (compacted_run_no, _) = (
            max(self._runs(), default=0),
            self._digest(),
        )
        num_uncompacted = sum(
            len(self._saves(run_no)) for run_no in self._runs(compacted_run_no + 1)
        )
        if num_uncompacted > self.max_loose_saves:
            snapshot_dir = f"{self.path}/_digests/{last_run_no:010d}-{uuid.uuid4().hex}"
            self.replies().write.parquet(snapshot_dir)
            files.touch(self.spark, f"{snapshot_dir}/{_COMPLETE_MARKER}")
        files.touch(self.spark, f"{self.path}/run_no={last_run_no + 1}/_STARTED")
        return last_run_no + 1

    def save(self, calls: DataFrame, run_no: int) -> DataFrame:
        """Execute ``calls`` by writing it to the journal, and return the rows read back."""
        save_dir = f"{self.path}/run_no={run_no}/save={uuid.uuid4().hex}"
        calls.write.parquet(save_dir)
        return self.spark.read.schema(LOGGED_CALL_SCHEMA).parquet(save_dir)

    def calls(self, first_run_no: int = 1) -> DataFrame:
        """Return all calls from ``first_run_no`` onward, including failures, with their ``run_no``."""
        run_dirs = [
            f"{self.path}/run_no={run_no}" for run_no in self._runs(first_run_no)
        ]
        if not run_dirs:
            return create_literal_df(self.spark, [], _STORED_CALL_SCHEMA.toDDL()).drop(
                "save"
            )
        reader = self.spark.read.schema(_STORED_CALL_SCHEMA).option(
            "basePath", self.path
        )
        return reader.parquet(*run_dirs).drop("save")

    def replies(self) -> DataFrame:
        """Return one ``reply`` for each answered ``key``."""
        compacted_run_no, snapshot_dir = self._digest()
        slots = self.calls(compacted_run_no + 1).select(F.inline("slots"))
        answered = slots.filter(F.col("reply").isNotNull()).select(*_REPLY_SCHEMA.names)
        if snapshot_dir:
            answered = answered.union(
                self.spark.read.schema(_REPLY_SCHEMA).parquet(snapshot_dir)
            )
        return answered.dropDuplicates(["key"])

    def sent_chunks(self, run_no: int) -> DataFrame:
        """Return the distinct keys of the chunks sent in a run."""
        slots = (
            self.calls(run_no)
            .filter(F.col("run_no") == run_no)
            .select(F.inline("slots"))
        )
        return slots.select(*CHUNK_KEY).distinct()

    def totals(self, run_no: int) -> Row:
        """Return a run's call and failure counts, estimated input tokens and reported billed tokens."""
        usage = F.col("token_usage")
        billed = F.zeroifnull(usage.prompt_tokens) + F.zeroifnull(
            usage.completion_tokens
        )
        return (
            self.calls(run_no)
            .filter(F.col("run_no") == run_no)
            .agg(
                F.count("*").alias("calls"),
                F.count("error_code").alias("failed_calls"),
                F.zeroifnull(F.sum("input_tokens")).alias("input_tokens"),
                F.zeroifnull(F.sum(billed)).alias("billed_tokens"),
            )
            .first()
        )

    def _runs(self, first_run_no: int = 1) -> list[int]:
        names = files.list_names(self.spark, self.path)
        run_numbers = (
            int(name.split("=")[1]) for name in names if name.startswith("run_no=")
        )
        return [run_no for run_no in run_numbers if run_no >= first_run_no]

    def _saves(self, run_no: int) -> list[str]:
        names = files.list_names(self.spark, f"{self.path}/run_no={run_no}")
        return [name for name in names if name.startswith("save=")]

    def _digest(self) -> tuple[int, str | None]:
        """Return the last run number and directory of the latest complete snapshot, or (0, None)."""
        for name in reversed(files.list_names(self.spark, f"{self.path}/_digests")):
            snapshot_dir = f"{self.path}/_digests/{name}"
            if files.exists(self.spark, f"{snapshot_dir}/{_COMPLETE_MARKER}"):
                return int(name.split("-")[0]), snapshot_dir
        return 0, None
