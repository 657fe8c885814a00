"""Bootstrap confidence intervals and rank probabilities for each cluster's revenue per fan.

Revenue is dominated by a few big spenders, so the normal approximation is poor. The Poisson
bootstrap needs no such assumption and never materializes a resample: each pair's weight in every
resample is derived from a hash of its key, and the weighted sums are computed in a single pass.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convolytics.errors import InputError
from convolytics.functions import messages
from convolytics.functions.hashing import uniform_rows
from convolytics.operators.segments import cluster_members
from convolytics.schemas import PAIR_KEY
from convolytics.sources.workspace import materialize

RESAMPLES = 1_000
SEED = 42

# CDF of Poisson(1), truncated where it becomes indistinguishable from 1 in double precision.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])
_WEIGHTS_PER_CHUNK = 250_000
_SUM_COLUMNS = ["weight", "units", "rest"]


def poisson_weights(
    key_hashes: np.ndarray, num_resamples: int, seed: int
) -> np.ndarray:
    """Return the number of times each hashed key is drawn in each resample."""
    return np.searchsorted(
        _POISSON_CDF, uniform_rows(key_hashes, num_resamples, seed)
    ).astype(np.float64)


def _sum_resamples(
    batches: Iterable[pa.RecordBatch], num_resamples: int, seed: int
) -> Iterator[pa.RecordBatch]:
    totals = {}
    chunk_size = max(_WEIGHTS_PER_CHUNK // num_resamples, 1)
    for chunk in (
        batch[i : i + chunk_size]
        for batch in batches
        for i in range(0, len(batch), chunk_size)
    ):
        weights = poisson_weights(chunk["lot"].to_numpy(), num_resamples, seed)
        cluster_ids = chunk["cluster_id"].to_numpy()
        amounts = np.array([chunk[name] for name in _SUM_COLUMNS])
        for cluster_id in np.unique(cluster_ids):
            mask = cluster_ids == cluster_id
            totals[cluster_id] = (
                totals.get(cluster_id, 0) + amounts[:, mask] @ weights[mask]
            )
    for cluster_id, sums in totals.items():
        keys = {
            "cluster_id": np.full(num_resamples, cluster_id),
            "resample": np.arange(num_resamples),
        }
        yield pa.record_batch(keys | dict(zip(_SUM_COLUMNS, sums)))


def bootstrap_means(
    member_revenue: DataFrame, num_resamples: int, seed: int
) -> DataFrame:
    """Return the mean ``amount`` per cluster and resample, or 0 if none of its pairs is drawn.

    Amounts are summed exactly, so clusters with equal means tie regardless of partitioning.
    """
    units, remainder = messages.split_amount("amount")
    columns = (
        F.col("cluster_id").cast("long"),
        F.xxhash64(*PAIR_KEY),
        F.lit(1.0),
        units,
        remainder,
    )
    partial_sums = (
        member_revenue.select(*columns)
        .toDF("cluster_id", "lot", *_SUM_COLUMNS)
        .mapInArrow(
            lambda batches: _sum_resamples(batches, num_resamples, seed),
            "cluster_id long, resample long, weight double, units double, rest double",
        )
    )
    units, remainder = (
        F.try_divide(F.sum(name), F.sum("weight")) for name in ("units", "rest")
    )
    mean = F.zeroifnull(units / messages.MONEY_SCALE + remainder)
    return partial_sums.groupBy("cluster_id", "resample").agg(mean.alias("value"))


def bootstrap_cluster_value(
    labels: DataFrame,
    revenue: DataFrame,
    num_resamples: int = RESAMPLES,
    seed: int = SEED,
    confidence: float = 0.95,
) -> DataFrame:
    """Return each cluster's confidence interval for mean revenue and its probability of each rank.

    A pair that belongs to several clusters has the same weight in all of them.
    """
    if num_resamples < 1:
        raise InputError("A bootstrap needs at least one resample")
    amount = F.zeroifnull("total_revenue").alias("amount")
    member_revenue = (
        cluster_members(labels)
        .join(revenue, PAIR_KEY, "left")
        .select("cluster_id", *PAIR_KEY, amount)
    )
    member_revenue = materialize(member_revenue)
    mean = messages.money_sum("amount") / F.count("*")
    cluster_stats = member_revenue.groupBy("cluster_id").agg(
        F.count("*").alias("pair_count"), mean.alias("avg_revenue")
    )

    # From here on there is one row per cluster and resample, regardless of the number of pairs.
    rank = F.rank().over(Window.partitionBy("resample").orderBy(F.desc("value")))
    num_clusters = F.count("*").over(Window.partitionBy("resample")).cast("int")
    ranked = bootstrap_means(member_revenue, num_resamples, seed).withColumns(
        {"rank": rank, "last": num_clusters}
    )
    summaries = ranked.groupBy("cluster_id", "last").agg(
        F.percentile("value", (1 - confidence) / 2).alias("ci_low"),
        F.percentile("value", (1 + confidence) / 2).alias("ci_high"),
        F.collect_list("rank").alias("ranks"),
    )
    rank_count = F.size(
        F.filter("ranks", lambda resample_rank: resample_rank == F.col("value_rank"))
    )
    return (
        cluster_stats.join(summaries, "cluster_id")
        .withColumn("value_rank", F.explode(F.sequence(F.lit(1), "last")))
        .select(
            *[
                "cluster_id",
                "value_rank",
                "pair_count",
                "avg_revenue",
                "ci_low",
                "ci_high",
            ],
            (rank_count / num_resamples).alias("rank_probability"),
        )
    )
