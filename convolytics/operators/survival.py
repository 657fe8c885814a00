"""Survival analysis of the time until a fan purchases or lapses, with right censoring.

Averaging over buyers alone is optimistically biased for every cluster, especially recent ones.
Kaplan-Meier curves keep a fan in the risk set for as long as the log observes them.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convolytics.functions import messages
from convolytics.functions.times import HOUR, get_max_timestamp, count_full_periods
from convolytics.operators.sessions import ACTIVE_WINDOW
from convolytics.schemas import PAIR_KEY
from convolytics.sources.workspace import materialize

SURVIVAL_EVENTS = ("purchase", "lapse")


def milestone_aggregates() -> list[Column]:
    """Return aggregates for the timestamps of a pair's first row, last row and first purchase."""
    time = F.col("datetime")
    return [
        F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
        F.min(F.when(messages.is_purchase(), time)).alias("first_purchase"),
    ]


def spells_from_milestones(pairs: DataFrame, inactivity: timedelta) -> Column:
    """Return a generator column that emits one row per ``event``, with ``hours`` and ``happened``.

    ``pairs`` must be a materialized table of ``milestone_aggregates``.
    """
    as_of = get_max_timestamp(pairs, "last_time")
    lapse_time = F.col("last_time") + F.lit(inactivity)

    def build_spell(event: str, event_time: Column) -> Column:
        hours = count_full_periods("first_time", F.coalesce(event_time, as_of), HOUR)
        return F.struct(
            F.lit(event).alias("event"),
            hours.alias("hours"),
            event_time.isNotNull().alias("happened"),
        )

    event_times = F.col("first_purchase"), F.when(lapse_time < as_of, lapse_time)
    return F.inline(F.array(*map(build_spell, SURVIVAL_EVENTS, event_times)))


def build_survival_spells(
    clean: DataFrame, labels: DataFrame, inactivity: timedelta = ACTIVE_WINDOW
) -> DataFrame:
    """Compute the whole ``hours`` from each pair's first row to each ``event``.

    If the event has not ``happened``, the spell is censored at the end of the log. A pair is
    assigned to the cluster of its first stage, the only stage it has from the start.
    """
    pairs = materialize(clean.groupBy(*PAIR_KEY).agg(*milestone_aggregates()))
    clustered = pairs.join(labels.filter(F.col("stage") == 1), PAIR_KEY)
    return clustered.select("cluster_id", spells_from_milestones(pairs, inactivity))


def survival_curves(spells: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves and one-vs-rest log-rank statistics per cluster and event.

    A positive ``logrank_z`` means the event occurs sooner in that cluster; values above 2 are
    unlikely to be chance. Spells are pre-aggregated by hour, so window sizes scale with the log's
    time range rather than the number of pairs.
    """
    aggregates = F.count("*").alias("ended"), F.count_if("happened").alias(
        "event_count"
    )
    counts = materialize(
        spells.groupBy("event", "cluster_id", "hours").agg(*aggregates)
    )

    # Build a dense grid: a cluster is compared at every hour, even if none of its spells end there.
    event_clusters = counts.groupBy("event").agg(
        F.collect_set("cluster_id").alias("clusters")
    )
    hours = counts.select("event", "hours").distinct().join(event_clusters, "event")
    grid = hours.select("event", F.explode("clusters").alias("cluster_id"), "hours")
    by_curve = Window.partitionBy("event", "cluster_id")
    by_hour = Window.partitionBy("event", "hours")
    grid = (
        grid.join(counts, grid.columns, "left")
        .fillna(0, ["ended", "event_count"])
        .withColumn("at_risk", F.sum("ended").over(by_curve.orderBy(F.desc("hours"))))
        .withColumn("all_at_risk", F.sum("at_risk").over(by_hour))
        .withColumn("all_events", F.sum("event_count").over(by_hour))
        .filter("at_risk > 0")
    )

    at_risk = F.col("at_risk")
    all_at_risk = F.col("all_at_risk")
    all_events = F.col("all_events")
    expected = at_risk / all_at_risk * all_events
    variance = (
        expected
        * ((all_at_risk - at_risk) / all_at_risk)
        * F.try_divide(all_at_risk - all_events, all_at_risk - 1)
    )
    excess_events = F.sum(F.col("event_count") - expected).over(by_curve)
    metrics = {
        "censored_count": F.col("ended") - F.col("event_count"),
        "survival": F.product(1 - F.col("event_count") / at_risk).over(
            by_curve.orderBy("hours")
        ),
        "logrank_z": F.try_divide(
            excess_events, F.sqrt(F.sum(variance).over(by_curve))
        ),
    }
    curves = grid.withColumns(metrics).filter("ended > 0")
    return curves.select(
        "event", "cluster_id", "hours", "at_risk", "event_count", *metrics
    )
