"""Tests for large-data code paths, forced on small data by lowering the broadcast thresholds."""

import pytest
from pyspark.sql import functions as F
from convolytics.learning.embeddings import HashingEncoder
from convolytics.operators import joins
from convolytics.operators.ordering import concat_group_texts
from convolytics.operators.sessions import purchasing_messages
from convolytics.plans import segments, sessions, stages, vectors
from convolytics.schemas import CLUSTERED_STAGES
from convolytics.sources.tables import read_csv
from tests.building import make_df, make_message
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture(autouse=True)
def everything_is_large(monkeypatch, configure, tiny_blocks):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 3)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def largest_share(df):
    partition_sizes = [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(("size", "broadcast"), [(3, True), (4, False)])
def test_only_small_tables_are_broadcast(spark, size, broadcast):
    joined_df = spark.range(99).join(joins.broadcast_if_small(spark.range(size)), "id")
    assert ("Broadcast" in get_physical_plan(joined_df)) == broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_and_spreads_skewed_keys(spark, how):
    join_key = F.expr("CASE id % 5 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 7 END")
    skewed_df = spark.range(20_000).withColumn("key", join_key)
    lookup_df = spark.range(10_000).selectExpr("id AS key", "-id AS fact")
    result_df = joins.lookup_join(skewed_df, lookup_df, ["key"], how)
    assert_same_rows(result_df, collect_rows(skewed_df.join(lookup_df, "key", how)))
    assert largest_share(result_df) < 0.3


def test_session_join_avoids_partition_skew_for_hot_hour(spark):
    rows = [
        make_message(i, "busy" if i % 50 else f"fan{i}", purchased=True)
        for i in range(10_000)
    ]
    result_df = purchasing_messages(make_df(spark, rows))
    assert len(collect_rows(result_df)) == len(rows)
    assert largest_share(result_df) < 0.3


def test_only_split_groups_use_second_text_aggregation(spark):
    rows = [("busy", 1, 1, "a"), ("busy", 2, 2, "b"), ("quiet", 0, 1, "c")]
    blocked_df = spark.createDataFrame(
        rows, "key string, _block long, place int, text string"
    )
    result_df = concat_group_texts(blocked_df, ["key"], ["place"], " ")
    branches = result_df._jdf.queryExecution().optimizedPlan().children()
    assert [str(branches.apply(i)).count("Aggregate [") for i in (0, 1)] == [1, 2]
    assert_same_rows(result_df, [("busy", "a b", 2), ("quiet", "c", 1)])
