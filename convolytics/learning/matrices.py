"""Process vector columns as NumPy matrices inside Spark tasks."""

import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from convolytics.functions.evaluation import with_pushdown_barrier
from convolytics.schemas import STAGE_KEY

Summary = TypeVar("Summary")

_BLOCK_ROWS = 2_048
_MAX_COLLECTED_SUMMARIES = 64


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length, non-null vectors to a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(-1, width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow column of vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Rows must be non-zero."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def with_matrix_columns(
    df: DataFrame,
    compute: Callable[[np.ndarray], Iterable[np.ndarray]],
    width: int,
    ddl: str,
    vector: Column | str = "embedding",
) -> DataFrame:
    """Add the columns that ``compute`` derives from a matrix of vectors; null for a null vector."""
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def derive(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        columns = compute(to_matrix(vectors.drop_null(), width))
        arrays = [
            pa.array(column, field.type) for column, field in zip(columns, fields)
        ]
        indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
        return pa.StructArray.from_arrays(arrays, fields=fields).take(indices)

    derived_df = df.withColumn("_derived", with_pushdown_barrier(derive(vector)))
    return derived_df.select(*df.columns, "_derived.*")


@dataclass(frozen=True)
class VectorBlock:
    """A batch of vectors from one group. ``lots`` holds their key hashes, used for sampling."""

    group: int
    lots: np.ndarray
    matrix: np.ndarray


def _merge_by_key(partials: Iterable[dict], merge: Callable) -> dict:
    merged: dict = {}
    for partial in partials:
        for key, value in partial.items():
            merged[key] = merge(merged[key], value) if key in merged else value
    return merged


def _pack(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = batch["group"].to_numpy()
        key_hashes = batch["lot"].to_numpy()
        matrix = batch["embedding"].flatten().to_numpy().reshape(-1, width)
        for group in np.unique(groups):
            rows = np.flatnonzero(groups == group)
            for chunk in np.array_split(rows, math.ceil(len(rows) / _BLOCK_ROWS)):
                block = pickle.dumps((int(group), key_hashes[chunk], matrix[chunk]))
                yield pa.record_batch({"block": [block]})


class VectorBlocks:
    """Stage vectors packed into matrix blocks for single-pass aggregation."""

    def __init__(self, df: DataFrame, width: int):
        self.rows = df
        self.width = width
        self.packed = df.mapInArrow(
            lambda batches: _pack(batches, width), "block binary"
        )

    @classmethod
    def of(cls, df: DataFrame, width: int, group: str | None = None) -> "VectorBlocks":
        """Pack vectors that are already valid. Without a ``group`` column, all go in group 0."""
        group_col = (F.col(group) if group else F.lit(0)).alias("group")
        key_hash = F.xxhash64(*STAGE_KEY).alias("lot")
        return cls(df.select(group_col, key_hash, "embedding"), width)

    @contextmanager
    def cached(self) -> Iterator["VectorBlocks"]:
        """Yield the blocks repartitioned across all cores and persisted for repeated passes.

        Vectors are hash-partitioned by key before packing, so a partition lost to an executor
        failure is recomputed with exactly the same vectors.
        """
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        repartitioned = VectorBlocks(
            self.rows.repartition(parallelism, "lot"), self.width
        )
        repartitioned.packed.persist()
        try:
            yield repartitioned
        finally:
            repartitioned.packed.unpersist()

    def aggregate(
        self,
        summarise: Callable[[VectorBlock], dict[Hashable, Summary]],
        merge: Callable[[Summary, Summary], Summary],
    ) -> dict[Hashable, Summary]:
        """Summarise every block and merge the summaries by key.

        Keys and summaries must be plain tuples, numbers or fixed-size arrays. They are merged
        within each partition and, on a large cluster or for uncached blocks, in a second stage
        that limits how many are collected to the driver.
        """

        def summarise_packed(block: bytes) -> dict:
            group, key_hashes, matrix = pickle.loads(block)
            return summarise(VectorBlock(group, key_hashes, matrix.astype(np.float64)))

        def reduce_partitions(
            df: DataFrame, to_summary: Callable[[bytes], dict]
        ) -> DataFrame:
            def reduce_batches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                partials = (
                    to_summary(value.as_py()) for batch in batches for value in batch[0]
                )
                yield pa.record_batch(
                    {"summary": [pickle.dumps(_merge_by_key(partials, merge))]}
                )

            return df.mapInArrow(reduce_batches, "summary binary")

        summaries = reduce_partitions(self.packed, summarise_packed)
        parallelism = self.packed.sparkSession.sparkContext.defaultParallelism
        if parallelism > _MAX_COLLECTED_SUMMARIES or not self.packed.is_cached:
            num_partitions = min(parallelism, _MAX_COLLECTED_SUMMARIES)
            summaries = reduce_partitions(
                summaries.repartition(num_partitions), pickle.loads
            )
        return _merge_by_key(
            (pickle.loads(row.summary) for row in summaries.collect()), merge
        )
