"""Most common profile traits of the fans in each cluster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convolytics.functions.text import strip
from convolytics.operators.joins import lookup_join
from convolytics.operators.ordering import top_n_per_group
from convolytics.profiling.prompts import NOT_MENTIONED
from convolytics.schemas import PAIR_KEY, PROFILE_FIELDS
from convolytics.sources.workspace import materialize

_TRAIT_KEY = ["field_name", "statement"]


def common_traits(labels: DataFrame, profiles: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` most frequent profile statements for each cluster and field.

    ``share`` is the fraction of the cluster's profiled members that have the statement. ``lift``
    divides it by the same fraction over the distinct profiled members of all clusters.
    """
    cluster_ids = F.sort_array(F.collect_set("cluster_id")).alias("clusters")
    pair_clusters = labels.groupBy(*PAIR_KEY).agg(cluster_ids)
    members = materialize(
        profiles.select(*PAIR_KEY, *PROFILE_FIELDS).join(pair_clusters, PAIR_KEY)
    )
    statements = F.transform(
        F.split("note", "[.;]"), lambda sentence: F.lower(strip(sentence))
    )
    trait_counts = materialize(
        members.unpivot("clusters", PROFILE_FIELDS, "field_name", "note")
        .withColumn("statement", F.explode(F.array_distinct(statements)))
        .filter(~F.col("statement").isin("", NOT_MENTIONED.lower()))
        .groupBy("clusters", *_TRAIT_KEY)
        .count()
    )
    cluster_id = F.explode("clusters").alias("cluster_id")
    pair_count = F.sum("count")
    cluster_counts = (
        trait_counts.select(cluster_id, "*")
        .groupBy("cluster_id", *_TRAIT_KEY)
        .agg(pair_count.alias("pair_count"))
    )
    order_by = [F.desc("pair_count"), "statement"]
    top_traits = top_n_per_group(
        cluster_counts, ["cluster_id", "field_name"], order_by, count, "trait_rank"
    )
    top_traits = top_traits.join(
        trait_counts.groupBy(*_TRAIT_KEY).agg(pair_count.alias("holders")), _TRAIT_KEY
    )
    cluster_sizes = materialize(
        members.select(cluster_id).groupBy("cluster_id").count()
    )
    share = F.col("pair_count") / F.col("count")
    lift = share * members.count() / F.col("holders")
    output_columns = [
        "cluster_id",
        "field_name",
        "trait_rank",
        "statement",
        "pair_count",
    ]
    traits_with_sizes = lookup_join(top_traits, cluster_sizes, ["cluster_id"])
    return traits_with_sizes.select(
        *output_columns, share.alias("share"), lift.alias("lift")
    )
