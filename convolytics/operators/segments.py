"""Business reports on clusters of stages.

``labels`` has one row per stage with its ``cluster_id``. A pair is a *member* of every cluster that
contains one of its stages, so it can belong to up to three. The log is always aggregated to one row
per pair before it is joined to the labels.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convolytics.functions import messages
from convolytics.functions.times import DAY, elapsed
from convolytics.operators.ordering import concat_in_order
from convolytics.schemas import PAIR_KEY
from convolytics.sources.workspace import materialize

_PAGE_TEMPLATE = """## Cluster %d

Number %d by revenue per fan. It earned %s from %d fans and holds %d stages.

| Lifetime mean | Revenue | Purchases | Messages | Hours |
| --- | --- | --- | --- | --- |
| over its stages | %s | %s | %s | %s |

Most used words:

%s
"""


def cluster_members(labels: DataFrame) -> DataFrame:
    """Return one row per cluster and member, with the member's ``stage_count`` in that cluster."""
    return labels.groupBy("cluster_id", *PAIR_KEY).agg(
        F.count("*").alias("stage_count")
    )


def build_playbook(labels: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute each cluster's size and mean member lifetime totals, weighted by stage count."""
    avg_columns = {
        "avg_revenue": "total_revenue",
        "avg_purchases": "num_purchases",
        "avg_messages": "message_count",
        "avg_hours": "total_hours",
    }
    weight = F.col("stage_count")
    return (
        cluster_members(labels)
        .join(totals, PAIR_KEY, "left")
        .groupBy("cluster_id")
        .agg(
            F.sum(weight).alias("stage_count"),
            F.count("*").alias("pair_count"),
            *[
                (F.sum(weight * F.zeroifnull(total)) / F.sum(weight)).alias(name)
                for name, total in avg_columns.items()
            ],
        )
    )


def value_summary(labels: DataFrame, revenue: DataFrame) -> DataFrame:
    """Compute each cluster's revenue, rank and revenue shares, counting each member once.

    ``pct_of_stage_revenue`` divides by pair revenue counted once per stage, so the shares add up to
    less than 100. ``pct_of_cluster_revenue`` divides by the sum over clusters and adds up to 100.
    """
    amount = F.zeroifnull("total_revenue")
    per_cluster = (
        cluster_members(labels)
        .join(revenue, PAIR_KEY, "left")
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("pair_count"),
            messages.money_sum(amount).alias("total_revenue"),
            (messages.money_sum(amount) / F.count("*")).alias("avg_revenue"),
            F.sum(amount * F.col("stage_count")).alias("stage_revenue"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per cluster.
    all_clusters = Window.partitionBy()
    scaled_revenue = 100 * F.col("total_revenue")
    return per_cluster.withColumns(
        {
            "pct_of_stage_revenue": F.try_divide(
                scaled_revenue, F.sum("stage_revenue").over(all_clusters)
            ),
            "pct_of_cluster_revenue": F.try_divide(
                scaled_revenue, F.sum("total_revenue").over(all_clusters)
            ),
            "value_rank": F.rank().over(all_clusters.orderBy(F.desc("avg_revenue"))),
        }
    ).drop("stage_revenue")


def stage_mix(labels: DataFrame, log: DataFrame) -> DataFrame:
    """Compute each cluster's stage distribution and its count of first stages without a sale."""
    sales = log.filter(messages.has_timeline_key() & messages.is_offer())
    converted_pairs = sales.select(*PAIR_KEY).distinct().withColumn("sold", F.lit(True))
    is_unconverted = (F.col("stage") == 1) & F.col("sold").isNull()
    counts = (
        labels.join(converted_pairs, PAIR_KEY, "left")
        .groupBy("cluster_id", "stage")
        .agg(
            F.count("*").alias("stage_count"),
            F.count_if(is_unconverted).alias("unconverted_count"),
        )
    )
    share = F.col("stage_count") / F.sum("stage_count").over(
        Window.partitionBy("cluster_id")
    )
    return counts.select(
        "cluster_id", "stage", "stage_count", share.alias("share"), "unconverted_count"
    )


def transitions(labels: DataFrame, revenue: DataFrame) -> DataFrame:
    """Count transitions between each pair's consecutive clustered stages, with average revenue."""
    by_stage = Window.partitionBy(*PAIR_KEY).orderBy("stage")
    pair_transitions = labels.select(
        *PAIR_KEY,
        F.col("stage").alias("from_stage"),
        F.lead("stage").over(by_stage).alias("to_stage"),
        F.col("cluster_id").alias("from_cluster"),
        F.lead("cluster_id").over(by_stage).alias("to_cluster"),
    )
    origin_key = ["from_stage", "to_stage", "from_cluster"]
    counts = (
        pair_transitions.filter(F.col("to_stage").isNotNull())
        .join(revenue, PAIR_KEY, "left")
        .groupBy(*origin_key, "to_cluster")
        .agg(
            F.count("*").alias("pair_count"),
            F.avg(F.zeroifnull("total_revenue")).alias("avg_revenue"),
        )
    )
    share = F.col("pair_count") / F.sum("pair_count").over(
        Window.partitionBy(*origin_key)
    )
    return counts.select(
        *origin_key, "to_cluster", "pair_count", share.alias("share"), "avg_revenue"
    )


def project_revenue_scenarios(
    labels: DataFrame, clean: DataFrame, uplift: float = 0.2, retained: float = 0.1
) -> DataFrame:
    """Project each cluster's gain from a spend uplift and from retaining some fans for a year."""
    per_pair = materialize(
        clean.groupBy(*PAIR_KEY).agg(
            messages.total_revenue().alias("revenue"),
            F.min("datetime").alias("first_time"),
            F.max("datetime").alias("last_time"),
        )
    )
    observed_days = per_pair.agg(
        elapsed(F.min("first_time"), F.max("last_time"), DAY)
    ).scalar()
    total = F.col("total_revenue")
    annualised = F.try_divide(total * 365, observed_days)
    return (
        cluster_members(labels)
        .join(per_pair, PAIR_KEY, "left")
        .groupBy("cluster_id")
        .agg(messages.total_revenue().alias("total_revenue"))
        .withColumns(
            {
                "uplift_revenue": total * uplift,
                "annual_revenue": annualised,
                "retained_annual_revenue": annualised * retained,
            }
        )
    )


def engagement_hours(labels: DataFrame, sessions: DataFrame) -> DataFrame:
    """Aggregate sessions, conversion and revenue by cluster, weekday (Monday is 1) and hour."""
    return (
        sessions.join(cluster_members(labels), PAIR_KEY)
        .groupBy(
            "cluster_id",
            (F.weekday("session_start") + 1).alias("start_weekday"),
            F.hour("session_start").alias("start_hour"),
        )
        .agg(
            F.count("*").alias("session_count"),
            F.count_if(F.col("num_purchases") > 0).alias("buying_sessions"),
            F.avg((F.col("num_purchases") > 0).cast("int")).alias("conversion_rate"),
            F.sum("total_revenue").alias("total_revenue"),
        )
    )


def render_playbook_pages(
    summary: DataFrame, value: DataFrame, top_words: DataFrame
) -> DataFrame:
    """Render a Markdown ``page`` per cluster for chatters from playbook, value and word reports."""
    line = F.format_string("- `%s` (%d)", "word", "word_count").alias("line")
    word_lists = (
        top_words.select("cluster_id", "word_rank", line)
        .groupBy("cluster_id")
        .agg(concat_in_order("line", ["word_rank"], "\n"))
    )
    avg_columns = ["avg_revenue", "avg_purchases", "avg_messages", "avg_hours"]
    page = F.format_string(
        _PAGE_TEMPLATE,
        "cluster_id",
        "value_rank",
        F.format_number("total_revenue", 2),
        "pair_count",
        "stage_count",
        *[F.format_number(name, 2) for name in avg_columns],
        F.coalesce("line", F.lit("- none")),
    )
    return (
        summary.join(
            value.select("cluster_id", "value_rank", "total_revenue"), "cluster_id"
        )
        .join(word_lists, "cluster_id", "left")
        .select("cluster_id", "value_rank", page.alias("page"))
    )
