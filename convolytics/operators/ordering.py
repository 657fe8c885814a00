"""Skew-safe ordered operations: lags, running totals, text concatenation, ranks and quantiles.

Windows are partitioned by the blocks from ``operators.blocks``, and only a few rows per block are
combined at group level.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from convolytics.operators.blocks import (
    BLOCK_COLUMN,
    block_key,
    has_blocks,
    is_split,
    with_blocks,
)
from convolytics.schemas import PAIR_KEY, MESSAGE_ORDER
from convolytics.sources.tables import create_literal_df
from convolytics.sources.workspace import materialize

# monotonically_increasing_id stores the row index in these low bits and the partition ID above.
_INDEX_BITS = 33


def with_lag_values(blocked_df: DataFrame, value: Column, depth: int = 1) -> DataFrame:
    """Add ``previous``: ``value`` for the pair's preceding ``depth`` messages, most recent first.

    Only the first rows of a block depend on other blocks, and only on the last rows of earlier
    ones, so just these boundary rows go through a window over the whole pair.
    """
    block_window = Window.partitionBy(block_key(blocked_df, PAIR_KEY)).orderBy(
        *MESSAGE_ORDER
    )

    def lag_array(window: WindowSpec) -> Column:
        return F.array(
            *[F.lag(value, offset).over(window) for offset in range(1, depth + 1)]
        )

    lagged_df = blocked_df.withColumn("previous", lag_array(block_window))
    if not has_blocks(blocked_df):
        return lagged_df

    pair_window = Window.partitionBy(*PAIR_KEY).orderBy(BLOCK_COLUMN, "_position")
    is_block_tail = F.lead("msg_id", depth).over(block_window).isNull()
    flagged_df = lagged_df.withColumns(
        {"_position": F.row_number().over(block_window), "_closes": is_block_tail}
    )
    is_block_head = F.col("_position") <= depth
    boundary_df = flagged_df.filter(is_split() & (is_block_head | F.col("_closes")))
    corrected_df = boundary_df.withColumn("previous", lag_array(pair_window)).filter(
        is_block_head
    )
    result_df = flagged_df.filter(~(is_split() & is_block_head)).unionByName(
        corrected_df
    )
    return result_df.drop(BLOCK_COLUMN, "_position", "_closes")


def with_running_total(
    blocked_df: DataFrame, keys: Sequence[str], order_by: Sequence[str], amount: Column
) -> DataFrame:
    """Add ``before``, the exclusive running sum of ``amount`` per group, and the group ``total``."""
    group_window = Window.partitionBy(*keys)
    block_window = Window.partitionBy(block_key(blocked_df, keys))
    preceding_frame = (Window.unboundedPreceding, -1)
    prefix_sum = F.zeroifnull(
        F.sum(amount).over(
            block_window.orderBy(*order_by).rowsBetween(*preceding_frame)
        )
    )
    block_sums_df = blocked_df.withColumns(
        {"before": prefix_sum, "total": F.sum(amount).over(block_window)}
    )
    if not has_blocks(blocked_df):
        return block_sums_df

    offsets_df = (
        blocked_df.filter(is_split())
        .groupBy(*keys, BLOCK_COLUMN)
        .agg(F.sum(amount).alias("_size"))
        .select(
            *keys,
            BLOCK_COLUMN,
            F.sum("_size")
            .over(group_window.orderBy(BLOCK_COLUMN).rowsBetween(*preceding_frame))
            .alias("_offset"),
            F.sum("_size").over(group_window).alias("_total"),
        )
    )
    return block_sums_df.join(offsets_df, [*keys, BLOCK_COLUMN], "left").select(
        *blocked_df.drop(BLOCK_COLUMN).columns,
        (F.zeroifnull("_offset") + F.col("before")).alias("before"),
        F.coalesce("_total", "total").alias("total"),
    )


def concat_in_order(text_col: str, order_by: Sequence[str], separator: str) -> Column:
    """Return an aggregate that concatenates strings in order. Groups must be of bounded size."""
    sorted_structs = F.sort_array(F.collect_list(F.struct(*order_by, text_col)))
    return F.array_join(sorted_structs[text_col], separator).alias(text_col)


def concat_group_texts(
    blocked_df: DataFrame, keys: Sequence[str], order_by: Sequence[str], separator: str
) -> DataFrame:
    """Concatenate each group's non-null ``text`` values in order and add its ``row_count``.

    Rows are sorted and concatenated per block in parallel. The blocks of a split group are then
    merged in a single task to produce one output row; ``chunk_group_texts`` avoids this step.
    """
    block_texts_df = blocked_df.groupBy(block_key(blocked_df, keys)).agg(
        concat_in_order("text", order_by, separator), F.count("*").alias("row_count")
    )
    if not has_blocks(blocked_df):
        return block_texts_df
    merged_df = (
        block_texts_df.filter(is_split())
        .groupBy(*keys)
        .agg(
            concat_in_order("text", [BLOCK_COLUMN], separator),
            F.sum("row_count").alias("row_count"),
        )
    )
    return block_texts_df.filter(~is_split()).drop(BLOCK_COLUMN).unionByName(merged_df)


def chunk_group_texts(
    blocked_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    separator: str,
    chunk_size_fn: Callable[[Column], Column],
    overlap: int = 0,
) -> DataFrame:
    """Return the text ``concat_group_texts`` would produce, as chunks indexed from 0 in ``piece``.

    ``chunk_size_fn`` maps the full text length, ``text_chars``, to the chunk size. A running total
    gives each row's character offset, rows are sliced at chunk boundaries, and each chunk is built
    from its own slices. The full text is never materialized, so it can be of any length. Each chunk
    also includes the ``overlap`` characters that follow it.
    """
    length_with_sep = F.length("text") + len(separator)
    total_length = F.col("total") - len(separator)
    start = F.col("before")
    end = F.col("_end")
    chunk_size = F.col("_width")
    chunk_index = F.col("piece")
    spans_df = with_running_total(
        blocked_df, keys, order_by, length_with_sep
    ).withColumns(
        {
            "_end": F.least(start + length_with_sep, total_length),
            "_width": chunk_size_fn(total_length),
        }
    )
    last_chunk = F.floor(F.greatest(end - 1, F.lit(0)) / chunk_size)
    first_chunk = F.floor(F.greatest(start - overlap, F.lit(0)) / chunk_size)
    chunk_indices = F.sequence(F.least(first_chunk, last_chunk), last_chunk)
    slice_start = F.greatest(start, chunk_index * chunk_size)
    slice_end = F.least(end, (chunk_index + 1) * chunk_size + overlap)
    text_slice = F.concat("text", F.lit(separator)).substr(
        (slice_start - start + 1).cast("int"), (slice_end - slice_start).cast("int")
    )
    return (
        spans_df.withColumn("piece", F.explode(chunk_indices))
        .withColumns({"text": text_slice, "piece": chunk_index.cast("int")})
        .groupBy(*keys, "piece")
        .agg(
            concat_in_order("text", ["before"], ""),
            F.max(total_length).alias("text_chars"),
        )
    )


def with_global_running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    amount: Column | None = None,
) -> DataFrame:
    """Add a global running total of ``amount``, or a row number if ``amount`` is omitted.

    ``order_by`` must define a total order. Collecting one sum per partition avoids a
    single-partition window. The sorted rows are checkpointed because range partition bounds are
    sampled and could change on recomputation.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn(
        "_part", F.shiftright("_id", _INDEX_BITS).cast("int")
    )
    total_expr = F.count("*") if amount is None else F.sum(amount)
    partition_totals = dict(
        sorted(sorted_df.groupBy("_part").agg(total_expr).collect())
    )
    if amount is None:
        local_running_total = F.col("_id") % 2**_INDEX_BITS + 1
    else:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        sorted_df = sorted_df.repartitionById(
            max([parallelism - 1, *partition_totals]) + 1, F.col("_part")
        )
        local_running_total = F.sum(amount).over(
            Window.partitionBy("_part").orderBy("_id")
        )

    offsets = zip(partition_totals, accumulate(partition_totals.values(), initial=0))
    offsets_df = create_literal_df(df.sparkSession, offsets, "_part int, _offset long")
    joined_df = sorted_df.join(F.broadcast(offsets_df), "_part")
    return joined_df.select(
        *df.columns, (F.col("_offset") + local_running_total).alias(output_col)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's top rows, ranked from 1. Spark also applies the limit pre-shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= count)


def exact_quantiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute linearly interpolated quantiles per group from the ``count`` of each distinct value.

    Spark's ``percentile`` keeps all of a group's values in one task; this ranks them in blocks.
    """
    ranked_df = with_running_total(
        with_blocks(counts_df, keys, [value_col]), keys, [value_col], F.col("count")
    )

    def value_at(rank: Column) -> Column:
        contains_rank = (F.col("before") <= rank) & (
            rank < F.col("before") + F.col("count")
        )
        return F.max(F.when(contains_rank, F.col(value_col)))

    def quantile(fraction: float) -> Column:
        position = (F.col("total") - 1) * fraction
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        return F.when(low == high, low).otherwise(
            low + (high - low) * F.max(position % 1)
        )

    return ranked_df.groupBy(*keys).agg(
        *[quantile(q).alias(name) for name, q in quantiles.items()]
    )
