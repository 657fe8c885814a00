"""A versioned Parquet table with one row per key that supports upserts and deletes."""

import re
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from convolytics.errors import InputError
from convolytics.sources import files
from convolytics.sources.tables import (
    conform_to_schema,
    require_input,
    create_literal_df,
)

_COMMIT_MARKER = "_COMMITTED"
_COMMIT_FOLDER_PATTERN = re.compile(r"(\d+)-(full|delta)-[0-9a-f]+")


@dataclass(frozen=True)
class _Commit:
    version: int
    is_full: bool
    path: str


class KeyedTable:
    """A merge-on-read table of versioned commits, each a full snapshot or a delta of changed keys.

    Merge cost scales with the changes, not the table size. Each commit is written to a new
    directory and becomes visible only once its marker exists, so a failure leaves the previous
    version readable. Files are never overwritten or deleted. Assumes a single writer.
    Snapshots are sorted by ``cluster_by`` to enable Parquet data skipping on range filters.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: list[str],
        max_deltas: int = 16,
        cluster_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self.max_deltas = max_deltas
        self.cluster_by = cluster_by

    def version(self) -> int:
        """Return the latest committed version, or 0 if the table has never been written."""
        return max((commit.version for commit in self._live_commits()), default=0)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest version, or version ``as_of``. A missing table reads as empty."""
        commits = self._live_commits(as_of)
        if not commits:
            return create_literal_df(self.spark, [], self.schema.toDDL())
        snapshot, *deltas = commits
        base_df = self._scan(snapshot, self.schema)
        return self._apply(base_df, self._latest_changes(deltas)) if deltas else base_df

    def replace(self, df: DataFrame) -> None:
        """Replace the table contents by committing ``df`` as a full snapshot."""
        self._commit(
            conform_to_schema(df, self.schema, self.path), self.version() + 1, "full"
        )

    def merge(self, changes: DataFrame, onto: int | None = None) -> None:
        """Upsert one row per key; rows whose optional ``_deleted`` column is true are deleted.

        ``onto`` is the base version that the changes apply to. Passing it makes the merge
        idempotent, so a micro-batch can be replayed safely.
        """
        if "_deleted" not in changes.columns:
            changes = changes.withColumn("_deleted", F.lit(False))
        changes = conform_to_schema(changes, self._delta_schema(), self.path)
        commits = self._live_commits(onto)
        if onto is None:
            onto = commits[-1].version if commits else 0
        if not commits:
            self._commit(
                changes.filter(~F.col("_deleted")).drop("_deleted"), onto + 1, "full"
            )
        elif len(commits) > self.max_deltas:
            self._commit(self._apply(self.read(onto), changes), onto + 1, "full")
        else:
            self._commit(changes, onto + 1, "delta")

    def superseded_paths(self) -> list[str]:
        """Return the directories unused by the latest version, for a retention job to delete."""
        live_paths = {commit.path for commit in self._live_commits()}
        return [
            commit.path for commit in self._attempts() if commit.path not in live_paths
        ]

    def _attempts(self) -> list[_Commit]:
        attempts = []
        for name in files.list_names(self.spark, self.path):
            match = _COMMIT_FOLDER_PATTERN.fullmatch(name)
            if match:
                attempts.append(
                    _Commit(int(match[1]), match[2] == "full", f"{self.path}/{name}")
                )
            elif not name.startswith((".", "_")):
                raise InputError(
                    f"{self.path} is not a readable keyed table: found {name}"
                )
        return attempts

    def _live_commits(self, as_of: int | None = None) -> list[_Commit]:
        """Return the latest full snapshot and subsequent deltas, oldest first."""
        by_version: dict[int, _Commit] = {}
        for commit in reversed(self._attempts()):
            is_candidate = commit.version not in by_version and (
                as_of is None or commit.version <= as_of
            )
            if is_candidate and files.exists(
                self.spark, f"{commit.path}/{_COMMIT_MARKER}"
            ):
                by_version[commit.version] = commit
                if commit.is_full:
                    break
        return list(reversed(by_version.values()))

    def _delta_schema(self) -> StructType:
        return StructType([*self.schema, StructField("_deleted", BooleanType())])

    def _scan(self, commit: _Commit, schema: StructType) -> DataFrame:
        require_input(self.spark, f"{commit.path}/part-*")
        reader = self.spark.read.schema(schema).option("ignoreCorruptFiles", "false")
        return reader.parquet(commit.path)

    def _latest_changes(self, deltas: list[_Commit]) -> DataFrame:
        delta_dfs = [self._scan(delta, self._delta_schema()) for delta in deltas]
        if len(delta_dfs) == 1:
            return delta_dfs[0]
        dfs_with_age = [
            df.withColumn("_age", F.lit(age)) for age, df in enumerate(delta_dfs[::-1])
        ]
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy("_age")
        )
        ranked = reduce(DataFrame.union, dfs_with_age).withColumn("_rank", recency_rank)
        return ranked.filter(F.col("_rank") == 1).drop("_age", "_rank")

    def _apply(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = base_df.join(changes.select(*self.key), self.key, "left_anti")
        upserts = changes.filter(~F.col("_deleted")).drop("_deleted")
        return upserts.unionByName(unchanged)

    def _commit(self, df: DataFrame, version: int, commit_type: str) -> None:
        commit_dir = f"{self.path}/{version:010d}-{commit_type}-{uuid.uuid4().hex}"
        if self.cluster_by and commit_type == "full":
            df = df.orderBy(self.cluster_by)
        df.write.parquet(commit_dir)
        files.touch(self.spark, f"{commit_dir}/{_COMMIT_MARKER}")
