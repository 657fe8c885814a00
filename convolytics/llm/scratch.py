"""Temporary tables in shared storage that are deleted as soon as they are no longer needed."""

from pyspark.sql import DataFrame, SparkSession

from convolytics.sources.workspace import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Context manager for the temporary tables of one operator call.

    The tables are deleted on exit, so checkpoint any result that must outlive them.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.discard(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new directory and read it back. Spark cleans up its shuffle files."""
        path = new_scratch_path(self._spark, "scratch")
        conf = self._spark.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF, "false")
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(path)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
        stored_df = self._spark.read.schema(df.schema).parquet(path)
        self._folders[stored_df] = path
        return stored_df

    def discard(self, *dfs: DataFrame) -> None:
        """Delete the directories that ``store`` created for these DataFrames."""
        for df in dfs:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folders.pop(df))
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )
