"""Mitigate data skew by splitting oversized groups into blocks that fit in one task.

``Window.partitionBy(pair)`` would send a pair's entire history to one task, and a single pair can
account for a third of the log. Groups that are large relative to the average task are therefore
split into *blocks*: contiguous ranges of their sort order. Other groups stay whole, as block 0. If
no group is split, no block column is added and all steps specific to split groups are skipped.
"""

import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convolytics.functions.times import epoch_micros
from convolytics.schemas import PAIR_KEY, MESSAGE_ORDER

BLOCK_COLUMN = "_block"
MIN_BLOCK_ROWS = 125

# Blocks are hash-partitioned, so each task needs many of them for the load to balance.
_BLOCKS_PER_CORE = 32
_SKEW_THRESHOLD_BLOCKS = 8
_MAX_BLOCKS = 65_536
_SAMPLES_PER_BLOCK = 8
_SAMPLES_PER_TASK = 1_024
_COPIES_PER_BATCH = 10_000
# Range bounds are doubles, which represent integers exactly up to this many bits.
_DOUBLE_PRECISION_BITS = 53


class GroupSample(NamedTuple):
    """A weighted sample with one row from each random bucket.

    ``weights`` holds the bucket sizes and ``drawn`` the sampled values of each range column.
    ``block_rows`` is the target rows per block, and ``left_out`` counts excluded rows by reason.
    """

    block_rows: float
    weights: np.ndarray
    drawn: list[np.ndarray]
    left_out: Counter


def has_blocks(df: DataFrame) -> bool:
    """Return whether any group was split into blocks."""
    return BLOCK_COLUMN in df.columns


def block_key(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the columns that identify a block."""
    return [*keys, BLOCK_COLUMN] if has_blocks(df) else list(keys)


def is_split() -> Column:
    """Return a predicate for rows whose group was split into blocks."""
    return F.col(BLOCK_COLUMN) != 0


def sample_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], fault: Column
) -> GroupSample:
    """Sample rows for ``with_blocks``, counting rows with a non-null ``fault`` in the same scan."""
    return _sample_rows(df, _range_columns(df, keys, order_by), fault)


def with_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keep_copies: bool = True,
    probe: GroupSample | None = None,
) -> DataFrame:
    """If any group is skewed, add a block id that increases with the non-null ``order_by`` columns.

    A value is *skewed* if its rows fill more than a few blocks. Skewed groups are range-partitioned
    on the first sort column, skewed values of that column on the next, and so on. Rows skewed in
    every column are duplicates; they are distributed evenly, or deduplicated if ``keep_copies`` is
    false. This spreads out hot pairs, bursts at one timestamp and heavily redelivered messages.
    Range bounds come from a sample, which affects only load balance and never the results.
    """
    range_cols = _range_columns(df, keys, order_by)
    num_blocks = _target_block_count(df)
    block_rows, weights, samples, _ = probe or _sample_rows(df, range_cols)

    skewed_values = _find_skewed_values(samples[0], weights, block_rows)
    if not skewed_values:
        return df
    blocked = df.withColumn("_open", range_cols[0].isin(skewed_values))
    blocked = blocked.withColumn(BLOCK_COLUMN, F.col("_open").cast("long"))

    # A block id has one digit per sort column, plus a final digit for duplicates.
    base = 4 * (num_blocks + 1)
    for range_col, prev_values, values in zip(range_cols[1:], samples, samples[1:]):
        weights = weights * np.isin(prev_values, skewed_values)
        skewed_values = _find_skewed_values(values, weights, block_rows)
        blocked = _split_blocks(
            blocked,
            range_col,
            _compute_range_bounds(values, weights, block_rows),
            skewed_values,
            base,
        )
        if not skewed_values:
            return blocked.drop("_open")

    blocked = blocked.withColumn(BLOCK_COLUMN, F.col(BLOCK_COLUMN) * base)
    duplicates = blocked.filter("_open")
    duplicates = (
        _redistribute_duplicates(duplicates, num_blocks)
        if keep_copies
        else duplicates.distinct()
    )
    return blocked.filter(~F.col("_open")).unionByName(duplicates).drop("_open")


def skewed_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for the keys that ``with_blocks`` would split, or None if there are none."""
    key_hash = _hash_key_as_double(keys)
    block_rows, weights, (values,), _ = _sample_rows(df, [key_hash])
    skewed_values = _find_skewed_values(values, weights, block_rows)
    return key_hash.isin(skewed_values) if skewed_values else None


def deduplicate_messages(
    blocked: DataFrame, order_by: Sequence[str] = MESSAGE_ORDER
) -> DataFrame:
    """Drop redelivered duplicates from messages blocked by ``order_by`` (time order by default).

    Duplicates are adjacent in that order, so this reuses the caller's shuffle and sort.
    """
    block_window = Window.partitionBy(block_key(blocked, PAIR_KEY)).orderBy(*order_by)
    is_first = ~F.col("msg_id").eqNullSafe(F.lag("msg_id").over(block_window))
    return (
        blocked.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")
    )


def _target_block_count(df: DataFrame) -> int:
    """Return enough blocks for all cores, and all shuffle partitions in case the cluster scales up."""
    spark = df.sparkSession
    blocks_for_cores = _BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism
    blocks_for_partitions = _SKEW_THRESHOLD_BLOCKS * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return min(max(blocks_for_cores, blocks_for_partitions), _MAX_BLOCKS)


def _hash_key_as_double(keys: Sequence[str]) -> Column:
    return F.shiftright(F.xxhash64(*keys), 64 - _DOUBLE_PRECISION_BITS).cast("double")


def _range_columns(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[Column]:
    dtypes = dict(df.dtypes)
    numeric_cols = [
        epoch_micros(name) if dtypes[name] == "timestamp_ntz" else F.col(name)
        for name in order_by
    ]
    return [_hash_key_as_double(keys), *(col.cast("double") for col in numeric_cols)]


def _sample_rows(
    df: DataFrame, range_cols: Sequence[Column], fault: Column | None = None
) -> GroupSample:
    """Assign rows with a null ``fault`` to a fixed number of random buckets and sample one of each."""
    names = [f"axis{i}" for i in range(len(range_cols))]
    num_blocks = _target_block_count(df)
    random_slot = F.floor((F.spark_partition_id() + F.rand(1)) * _SAMPLES_PER_TASK)
    bucket = random_slot % (num_blocks * _SAMPLES_PER_BLOCK)
    buckets = (
        df.select(*range_cols, bucket, F.rand(1 << 40), F.lit(fault).cast("string"))
        .toDF(*names, "lot", "luck", "fault")
        .groupBy("fault", F.when(F.isnull("fault"), F.col("lot")))
        .agg(
            F.count("*").alias("size"),
            *[F.min_by(name, "luck").alias(name) for name in names],
        )
        .toArrow()
    )
    valid = buckets.filter(buckets["fault"].is_null())
    invalid = buckets.filter(buckets["fault"].is_valid())
    weights, *samples = (valid[name].to_numpy() for name in ["size", *names])
    excluded_counts = Counter(
        {row["fault"]: row["size"] for row in invalid.to_pylist()}
    )
    return GroupSample(
        max(weights.sum() / num_blocks, MIN_BLOCK_ROWS),
        weights,
        samples,
        excluded_counts,
    )


def _find_skewed_values(
    values: np.ndarray, weights: np.ndarray, block_rows: float
) -> list[float]:
    unique_values, inverse = np.unique(values, return_inverse=True)
    is_skewed = np.bincount(inverse, weights) > _SKEW_THRESHOLD_BLOCKS * block_rows
    return unique_values[
        is_skewed & (np.abs(unique_values) < 2**_DOUBLE_PRECISION_BITS)
    ].tolist()


def _compute_range_bounds(
    values: np.ndarray, weights: np.ndarray, block_rows: float
) -> list[float]:
    sort_indices = np.argsort(values)
    cumulative_weights = np.cumsum(weights[sort_indices])
    row_offsets = np.arange(
        block_rows, cumulative_weights[-1] - block_rows / 2, block_rows
    )
    return values[sort_indices][
        np.searchsorted(cumulative_weights, row_offsets)
    ].tolist()


def _split_blocks(
    blocked: DataFrame,
    axis: Column,
    bounds: list[float],
    skewed_values: list[float],
    base: int,
) -> DataFrame:
    """Append a range digit to the block id of ``_open`` rows. Each skewed value gets its own digit."""
    splits = sorted({-math.inf, *bounds, *skewed_values, math.inf})
    bucketizer = Bucketizer(splits=splits, inputCol="_axis", outputCol="_bucket")
    bucketed = bucketizer.transform(
        blocked.withColumn("_axis", F.when(F.col("_open"), axis))
    )
    is_skewed = axis.isin(skewed_values)
    digit = 2 * F.col("_bucket").cast("long") + (~is_skewed).cast("long")
    return bucketed.withColumns(
        {
            BLOCK_COLUMN: F.col(BLOCK_COLUMN) * base + F.zeroifnull(digit),
            "_open": F.col("_open") & is_skewed,
        }
    ).drop("_axis", "_bucket")


def _redistribute_duplicates(copies: DataFrame, num_blocks: int) -> DataFrame:
    """Count identical rows, then regenerate them in parallel and assign blocks round-robin."""
    parallelism = copies.sparkSession.sparkContext.defaultParallelism
    counts = copies.groupBy(*copies.columns).agg(F.count("*").alias("_copies"))
    batch_starts = F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(_COPIES_PER_BATCH))
    batches = counts.withColumn("_first", F.explode(batch_starts)).repartition(
        parallelism
    )
    indices = F.sequence(
        "_first", F.least(F.col("_first") + _COPIES_PER_BATCH, "_copies") - 1
    )
    indexed = batches.withColumn("_number", F.explode(indices))
    redistributed = indexed.withColumn(
        BLOCK_COLUMN, F.col(BLOCK_COLUMN) + F.col("_number") % num_blocks
    )
    return redistributed.select(*copies.columns)
