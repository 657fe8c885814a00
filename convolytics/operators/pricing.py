"""Per-cluster price statistics and conversion rates by offer price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convolytics.functions import messages
from convolytics.operators.ordering import exact_quantiles
from convolytics.operators.segments import cluster_members
from convolytics.schemas import PAIR_KEY
from convolytics.sources.workspace import materialize

_QUARTILES = {"p25_price": 0.25, "median_price": 0.5, "p75_price": 0.75}


def price_points(labels: DataFrame, clean: DataFrame) -> DataFrame:
    """Compute each cluster's mean, exact quartiles and mode of prices paid, and purchase counts."""
    price, count = F.col("price"), F.col("count")
    price_counts = materialize(
        clean.filter(messages.is_purchase())
        .groupBy(*PAIR_KEY, F.when(messages.is_offer(), price).alias("price"))
        .count()
        .join(cluster_members(labels), PAIR_KEY)
        .groupBy("cluster_id", "price")
        .agg(F.sum(count).alias("count"))
    )
    priced_count = F.sum(F.when(price.isNotNull(), count).otherwise(0))
    mode_order = F.when(price.isNotNull(), F.struct(count, -price))
    summary = price_counts.groupBy("cluster_id").agg(
        priced_count.alias("priced_purchases"),
        (F.sum(count) - priced_count).alias("other_purchases"),
        F.try_divide(F.sum(price * count), priced_count).alias("avg_price"),
        F.max_by(price, mode_order).alias("modal_price"),
    )
    quartiles = exact_quantiles(
        price_counts.filter(price.isNotNull()), ["cluster_id"], "price", _QUARTILES
    )
    return summary.join(quartiles, "cluster_id", "left").select(
        "cluster_id",
        "priced_purchases",
        "other_purchases",
        "avg_price",
        *_QUARTILES,
        "modal_price"
    )


def conversion_by_price(labels: DataFrame, clean: DataFrame) -> DataFrame:
    """Compute the conversion rate and revenue per offer for each cluster and offer price."""
    per_pair = (
        clean.filter(messages.is_offer())
        .groupBy(*PAIR_KEY, "price")
        .agg(
            F.count("*").alias("offers"),
            F.count_if(messages.is_purchase()).alias("bought"),
            messages.total_revenue().alias("revenue"),
        )
    )
    return (
        per_pair.join(cluster_members(labels), PAIR_KEY)
        .groupBy("cluster_id", "price")
        .agg(
            F.sum("offers").alias("offer_count"),
            F.sum("bought").alias("bought_count"),
            (F.sum("bought") / F.sum("offers")).alias("conversion_rate"),
            (F.sum("revenue") / F.sum("offers")).alias("revenue_per_offer"),
        )
    )
