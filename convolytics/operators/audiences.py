"""Audience overlap between creator accounts, and cross-sell recommendations.

This is the only module that treats the same fan id on different accounts as one person.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convolytics.functions import messages
from convolytics.operators.joins import broadcast_if_small, is_small, lookup_join
from convolytics.operators.ordering import top_n_per_group, with_global_running_total
from convolytics.schemas import PAIR_KEY
from convolytics.sources.workspace import materialize

_ACCOUNTS_PER_TILE = 64
_CIRCLES_PER_LANE = 64


def build_audience_edges(clean_df: DataFrame) -> DataFrame:
    """Aggregate the log to one checkpointed row per pair, with a purchase flag and total revenue."""
    return materialize(
        clean_df.groupBy(*PAIR_KEY).agg(
            F.bool_or(messages.is_purchase()).alias("bought"),
            messages.total_revenue().alias("revenue"),
        )
    )


def _count_shared_audiences(edges: DataFrame) -> DataFrame:
    """Count shared fans and buyers: the upper triangle of the fan-account co-occurrence matrix.

    Uses tiled sparse matrix multiplication. Each fan's accounts are split into tiles and each pair
    of tiles gets its own join key, so a fan who messages every account is spread across many tasks.
    Products are partially aggregated before the shuffle.
    """
    fan_window = Window.partitionBy("fan_id")
    position = F.row_number().over(fan_window.orderBy("model_name")) - 1
    tiled = edges.select(
        *PAIR_KEY,
        "bought",
        F.count("*").over(fan_window).alias("accounts"),
        F.floor(position / _ACCOUNTS_PER_TILE).alias("tile"),
    ).filter(F.col("accounts") > 1)
    last_tile = F.floor((F.col("accounts") - 1) / _ACCOUNTS_PER_TILE)
    left_tiles = tiled.select(
        "fan_id",
        F.col("tile").alias("tile_a"),
        F.explode(F.sequence("tile", last_tile)).alias("tile_b"),
        F.col("model_name").alias("model_a"),
        F.col("bought").alias("bought_a"),
    )
    right_tiles = tiled.select(
        "fan_id",
        F.explode(F.sequence(F.lit(0), "tile")).alias("tile_a"),
        F.col("tile").alias("tile_b"),
        F.col("model_name").alias("model_b"),
        F.col("bought").alias("bought_b"),
    )
    return (
        left_tiles.join(right_tiles, ["fan_id", "tile_a", "tile_b"])
        .filter(F.col("model_a") < F.col("model_b"))
        .groupBy("model_a", "model_b")
        .agg(
            F.count("*").alias("shared_fans"),
            F.count_if(F.col("bought_a") & F.col("bought_b")).alias("shared_buyers"),
        )
    )


def audience_overlap(edges: DataFrame) -> DataFrame:
    """Return shared fans, shared buyers and the Jaccard index for any two accounts sharing a fan."""
    audience_sizes = broadcast_if_small(
        materialize(edges.groupBy("model_name").count())
    )
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared_fans")
    return (
        _count_shared_audiences(edges)
        .join(audience_sizes.toDF("model_a", "size_a"), "model_a")
        .join(audience_sizes.toDF("model_b", "size_b"), "model_b")
        .withColumn("jaccard", F.col("shared_fans") / union_size)
        .select("model_a", "model_b", "shared_fans", "shared_buyers", "jaccard")
    )


def _rank_candidates(scores: DataFrame, circles: DataFrame, count: int) -> DataFrame:
    """Sum ``shared_fans`` per circle and candidate, and rank the candidates outside the circle."""
    eligible = (
        scores.groupBy("circle", "candidate")
        .agg(F.sum("shared_fans").alias("score"))
        .join(circles.toDF("circle", "candidate"), ["circle", "candidate"], "left_anti")
    )
    return top_n_per_group(
        eligible, ["circle"], [F.desc("score"), "candidate"], count, "suggestion_rank"
    )


def _join_all_links(circles: DataFrame, links: DataFrame) -> DataFrame:
    """Join circles to all links of their accounts, salting popular accounts to avoid skew."""
    if is_small(links):
        return circles.join(F.broadcast(links), "model_name")
    num_salts = F.ceil(F.count("*") / _CIRCLES_PER_LANE).alias("lanes")
    salt_counts = materialize(circles.groupBy("model_name").agg(num_salts))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            lookup_join(df, salt_counts, ["model_name"])
            .withColumn("lane", salt)
            .drop("lanes")
        )

    replicated_links = add_salt(
        links, F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    salted_circles = add_salt(circles, F.pmod(F.xxhash64("circle"), "lanes"))
    return salted_circles.join(replicated_links, ["model_name", "lane"])


def _rank_with_threshold_algorithm(
    circles: DataFrame, links: DataFrame, count: int, shortlist: int
) -> DataFrame:
    """Return the exact top candidates per circle, usually without scoring every account.

    Uses the threshold algorithm of Fagin, Lotem and Naor (2001). Only the top ``shortlist``
    neighbors of each account in a circle are scored. The sum of each account's strongest excluded
    link is an upper bound on any other score, so a circle's ranking is final if its last result
    exceeds that bound. The remaining circles fall back to exhaustive scoring.
    """
    top_links = materialize(
        top_n_per_group(
            links,
            ["model_name"],
            [F.desc("shared_fans"), "candidate"],
            shortlist + 1,
            "rank",
        )
    )
    circle_links = lookup_join(circles, top_links, ["model_name"])
    candidates = (
        circle_links.filter(F.col("rank") <= shortlist)
        .select("circle", "candidate")
        .distinct()
    )
    scores = lookup_join(
        candidates.join(circles, "circle"), links, ["model_name", "candidate"]
    )
    top_candidates = materialize(_rank_candidates(scores, circles, count))

    upper_bounds = (
        circle_links.filter(F.col("rank") > shortlist)
        .groupBy("circle")
        .agg(F.sum("shared_fans").alias("ceiling"))
    )
    last_ranked = top_candidates.filter(F.col("suggestion_rank") == count)
    unresolved_ids = materialize(
        upper_bounds.join(last_ranked, "circle", "left")
        .filter(F.zeroifnull("score") <= F.col("ceiling"))
        .select("circle")
    )
    unresolved_circles = circles.join(unresolved_ids, "circle", "left_semi")
    fallback_ranked = _rank_candidates(
        _join_all_links(unresolved_circles, links), unresolved_circles, count
    )
    return top_candidates.join(unresolved_ids, "circle", "left_anti").unionByName(
        fallback_ranked
    )


def _add_universal_fans(
    ranked: DataFrame,
    circles: DataFrame,
    accounts: DataFrame,
    num_universal_fans: int,
    count: int,
) -> DataFrame:
    """Add the contribution of fans shared by all accounts, which is constant within a circle.

    The existing order is preserved, but accounts with no other link become eligible, in name order.
    """
    circle_sizes = circles.groupBy("circle").agg(F.count("*").alias("size"))
    positions = F.explode(F.sequence(F.lit(1), F.col("size") + count)).alias("place")
    indexed_accounts = with_global_running_total(
        accounts.toDF("candidate"), ["candidate"], "place"
    )
    backfill = lookup_join(
        circle_sizes.select("circle", positions), indexed_accounts, ["place"]
    )
    scores = ranked.select("circle", "candidate", F.col("score").alias("shared_fans"))
    scores = scores.union(backfill.select("circle", "candidate", F.lit(0)))
    reranked = _rank_candidates(scores, circles, count).join(circle_sizes, "circle")
    return reranked.withColumn(
        "score", F.col("score") + num_universal_fans * F.col("size")
    )


def recommend_cross_sell(
    edges: DataFrame, count: int = 3, shortlist: int = 16
) -> DataFrame:
    """Recommend to each buyer the accounts that share the most fans with those they already message.

    Buyers with the same set of accounts share a ``circle`` key and are ranked together.
    ``shortlist`` affects only performance, never the result. Fans present on every account, such as
    a placeholder id, would link all accounts, so they are counted separately to keep links sparse.
    """
    account_revenue = materialize(
        edges.groupBy("model_name").agg(F.avg("revenue").alias("revenue_per_fan"))
    )
    universal_fans = materialize(
        edges.groupBy("fan_id")
        .count()
        .filter(F.col("count") == account_revenue.count())
    )
    edges = edges.join(broadcast_if_small(universal_fans), "fan_id", "left_anti")
    overlap = _count_shared_audiences(edges)
    both_directions = F.array(
        F.array("model_a", "model_b"), F.array("model_b", "model_a")
    )
    links = materialize(
        overlap.select(F.explode(both_directions).alias("link"), "shared_fans").select(
            F.col("link")[0].alias("model_name"),
            F.col("link")[1].alias("candidate"),
            "shared_fans",
        )
    )
    buyers = (
        edges.groupBy("fan_id")
        .agg(
            F.sort_array(F.collect_list("model_name")).alias("accounts"),
            F.bool_or("bought").alias("bought"),
        )
        .filter("bought")
        .withColumn("circle", F.unhex(F.sha2(F.to_json("accounts"), 256)))
    )
    distinct_circles = buyers.select("circle", "accounts").distinct()
    circles = materialize(
        distinct_circles.select("circle", F.explode("accounts").alias("model_name"))
    )
    ranked = _rank_with_threshold_algorithm(circles, links, count, shortlist)
    if num_universal_fans := universal_fans.count():
        ranked = _add_universal_fans(
            ranked,
            circles,
            account_revenue.select("model_name"),
            num_universal_fans,
            count,
        )
    ranked = ranked.withColumnRenamed("candidate", "model_name")
    suggestions = materialize(
        lookup_join(ranked, materialize(account_revenue), ["model_name"])
    )
    return lookup_join(buyers, suggestions, ["circle"]).select(
        "fan_id", "suggestion_rank", "model_name", "score", "revenue_per_fan"
    )
