"""Join strategies for skewed keys and for lookup tables that may be too large to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convolytics.operators.blocks import skewed_key_predicate
from convolytics.sources.workspace import materialize

MAX_BROADCAST_ROWS = 500_000
TILE_ROWS = 1_000


def is_small(df: DataFrame, weight: float = 1.0) -> bool:
    """Check if a materialized table fits the broadcast limit. ``weight`` is row bytes / 100."""
    return df.count() * weight <= MAX_BROADCAST_ROWS


def estimate_row_weight(df: DataFrame) -> float:
    """Estimate ``weight`` for a materialized table with unbounded strings from its largest row."""
    string_sizes = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return (
        1
        + (df.agg(F.max(sum(string_sizes, F.lit(0).cast("long")))).first()[0] or 0)
        / 100
    )


def shuffled(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the input, so neither side is broadcast.

    Spark's size estimates ignore the rows added by explode and the lengths of arrays and strings,
    so it can estimate a multi-gigabyte table at a few megabytes.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame, weight: float = 1.0) -> DataFrame:
    """Hint a broadcast join if a materialized table fits the limit, else a sort-merge join."""
    return F.broadcast(df) if is_small(df, weight) else shuffled(df)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str = "inner",
    weight: float = 1.0,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a materialized lookup table with few rows per key.

    A small lookup table is broadcast. For a large one, only the rows for skewed keys are broadcast,
    subject to the same size check. Rows with those keys avoid the shuffle; the rest are shuffled.
    """
    if is_small(lookup_df, weight):
        return df.join(F.broadcast(lookup_df), keys, how)
    is_skewed = skewed_key_predicate(df, keys)
    if is_skewed is None:
        return df.join(shuffled(lookup_df), keys, how)
    skewed_lookup_df = broadcast_if_small(lookup_df.filter(is_skewed), weight)
    skewed_joined_df = df.filter(is_skewed).join(skewed_lookup_df, keys, how)
    return (
        df.filter(~is_skewed)
        .join(shuffled(lookup_df), keys, how)
        .union(skewed_joined_df)
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data with an explicit count to prevent AQE coalescing."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions), *keys
    )


def tiled_skew_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join two DataFrames whose join keys may be skewed on both sides.

    Rows with a skewed key are salted into buckets of about ``TILE_ROWS`` rows and replicated for
    each bucket of the other side. Each left/right bucket combination (a tile) is joined separately,
    so no task processes more than a few tiles.
    """
    key_dfs = [
        df.select(*keys, F.lit(df is left).alias("_is_left")) for df in (left, right)
    ]
    side_filters = {"_left": F.col("_is_left"), "_right": ~F.col("_is_left")}
    bucket_counts = [
        F.ceil(F.count_if(is_side) / TILE_ROWS).alias(name)
        for name, is_side in side_filters.items()
    ]
    skewed_keys_df = (
        key_dfs[0]
        .union(key_dfs[1])
        .groupBy(*keys)
        .agg(*bucket_counts)
        .filter("_left > 1 OR _right > 1")
    )
    skewed_keys_df = materialize(skewed_keys_df)

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        with_counts_df = lookup_join(df, skewed_keys_df, keys, "left").fillna(
            1, list(side_filters)
        )
        salted_df = (
            with_counts_df.filter(F.col(other_salt_col) > 0)
            .withColumn(salt_col, F.pmod(F.xxhash64(*df.columns), F.col(salt_col)))
            .withColumn(
                other_salt_col,
                F.explode(F.sequence(F.lit(0), F.col(other_salt_col) - 1)),
            )
        )
        return shuffled(repartition_by_keys(salted_df, *keys, *side_filters))

    joined_df = add_salt(left, "_left", "_right").join(
        add_salt(right, "_right", "_left"), [*keys, *side_filters]
    )
    return joined_df.drop(*side_filters)
