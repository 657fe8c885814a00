"""Materialize intermediate results to shared storage so they survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from convolytics.errors import OutputError

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise OutputError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="convolytics-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_root(spark)}/convolytics/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_shared_root(frame.sparkSession)
    # New expression IDs avoid ambiguous self-joins with the source, whatever the session config.
    return frame.toDF(*frame.columns).checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to Parquet. Use this in iterative algorithms.

    A checkpoint retains its plan's size estimate, which every join multiplies. After several
    iterations the estimate has so many digits that query planning takes longer than execution.
    """
    scratch_path = new_scratch_path(frame.sparkSession, "step")
    frame.write.parquet(scratch_path)
    return frame.sparkSession.read.schema(frame.schema).parquet(scratch_path)
