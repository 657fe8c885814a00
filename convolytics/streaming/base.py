"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from convolytics.sources.keyed_table import KeyedTable

_BATCH_BYTES_PER_CORE = 128 * 2**20
_DEFAULT_SETTINGS = {
    # Late rows are never dropped, so state is never evicted and must live on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.numRecentProgressUpdates": "10000",
}


class StreamJob(ABC):
    """A streaming job that stores its output tables and checkpoint under ``folder``."""

    input_schema: StructType

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the streaming query from the input stream to the sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the job's main output table."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the query or resume it from the checkpoint. Session settings override the defaults."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        if trigger:
            writer = writer.trigger(**trigger)
        conf = self.spark.conf
        cores = self.spark.sparkContext.defaultParallelism
        defaults = {**_DEFAULT_SETTINGS, "spark.sql.shuffle.partitions": str(cores)}
        unset_keys = [name for name in defaults if conf.get(name, None) is None]
        for name in unset_keys:
            conf.set(name, defaults[name])
        try:
            return writer.start()
        finally:
            for name in unset_keys:
                conf.unset(name)

    def watch(self, input_dir: str, **trigger) -> StreamingQuery:
        """Stream Parquet files from a directory, processing any backlog in size-limited batches."""
        max_bytes = _BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.schema(self.input_schema)
        reader = reader.options(
            recursiveFileLookup="true", maxBytesPerTrigger=max_bytes
        )
        return self.start(reader.parquet(input_dir), **trigger)


class UpsertingStreamJob(StreamJob):
    """A job that merges micro-batch ``n`` into keyed table version ``n`` to commit version ``n + 1``.

    A batch replayed after a failure is applied to the same base version, which gives exactly-once
    semantics.
    """

    schema: StructType
    key: list[str]
    cluster_by: str | None = None

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        path = f"{folder}/table"
        self.table = KeyedTable(
            spark, path, self.schema, self.key, cluster_by=self.cluster_by
        )

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables from a micro-batch. By default, merge its rows as they are."""
        self.table.merge(batch_df, onto=batch_id)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
        )

    def read(self) -> DataFrame:
        return self.table.read()
