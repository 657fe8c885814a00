"""Tests for high-cardinality audience overlap, sketch error bounds and experiment arms."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from convolytics.operators import audiences, experiments, sketches
from convolytics.plans import fans, fans_sql
from convolytics.plans.inputs import load_clean
from tests.building import time_at, make_df, make_message, stored
from tests.comparing import assert_matches_sql, collect_rows, run_sql


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Write a synthetic log with many fans and accounts, where one fan messages every account."""
    rng = random.Random(2)
    accounts = [f"account{n}" for n in range(150)]
    popularity = [1 / (rank + 1) ** 1.5 for rank in range(len(accounts))]
    pairs = [("guest", account) for account in accounts]
    for fan in range(12_000):
        fan_accounts = rng.choices(accounts, popularity, k=rng.randint(1, 4))
        pairs += [(f"fan{fan}", account) for account in fan_accounts]
    rows = []
    for i, pair in enumerate(pairs):
        timestamp = time_at(rng.uniform(0, 240))
        word = f"w{int(rng.paretovariate(0.1))}"
        rows.append(make_message(i, *pair, timestamp, word, purchased=i % 9 == 0))
    output_dir = tmp_path_factory.mktemp("wide")
    stored(output_dir / "chat_log.parquet", rows)
    return str(output_dir)


def test_audience_overlap_matches_sql_across_tiles(spark, wide_dir):
    result_df = fans.model_audience_overlap(spark, wide_dir)
    assert_matches_sql(result_df, wide_dir, fans_sql.MODEL_AUDIENCE_OVERLAP)


@pytest.mark.parametrize("shortlist", [1, 5])
def test_shortlist_size_does_not_change_recommendations(spark, wide_dir, shortlist):
    edges_df = audiences.build_audience_edges(load_clean(spark, wide_dir))
    result_df = audiences.recommend_cross_sell(edges_df, shortlist=shortlist)
    assert_matches_sql(result_df, wide_dir, fans_sql.CROSS_SELL_CANDIDATES)


@pytest.fixture(params=["sample_dir", "odd_dir", "wide_dir"])
def log_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_audience_counts_are_within_tolerance(spark, log_dir):
    exact_rows = sorted(run_sql(log_dir, fans_sql.EXACT_AUDIENCE_COUNTS)[1])
    approx_rows = sorted(collect_rows(fans.approx_audience_counts(spark, log_dir)))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_approx_gap_quantiles_are_within_rank_error(spark, log_dir):
    gaps_by_account = dict(run_sql(log_dir, fans_sql.SORTED_GAPS)[1])
    approx_rows = collect_rows(fans.approx_gap_quantiles(spark, log_dir))
    assert {row[0] for row in approx_rows} == set(gaps_by_account)
    for account, count, long_gap_count, *estimates in approx_rows:
        gaps = gaps_by_account[account]
        assert (count, long_gap_count) == (len(gaps), sum(gap > 14_400 for gap in gaps))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(gaps, estimate) + 1
            max_rank = bisect_right(gaps, estimate)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_approx_top_words_are_within_error_bounds(spark, log_dir):
    exact_counts = defaultdict(dict)
    approx_counts = defaultdict(dict)
    for account, word, count in run_sql(log_dir, fans_sql.EXACT_FAN_WORD_COUNTS)[1]:
        exact_counts[account][word] = count
    for account, _, word, estimate in sorted(
        collect_rows(fans.approx_top_words(spark, log_dir))
    ):
        approx_counts[account][word] = estimate
    assert set(approx_counts) == set(exact_counts)
    for account, counts in exact_counts.items():
        top_words, total = approx_counts[account], sum(counts.values())
        assert len(top_words) == min(10, len(counts))
        assert list(top_words) == sorted(
            top_words, key=lambda word: (-top_words[word], word)
        )
        assert all(
            abs(top_words[word] - counts[word]) <= total / 1000 for word in top_words
        )
        max_omitted_count = max(
            (n for word, n in counts.items() if word not in top_words), default=0
        )
        assert (
            max_omitted_count <= min(counts[word] for word in top_words) + total / 500
        )


def test_returns_ten_words_with_counts_when_none_are_frequent(spark):
    log_df = make_df(
        spark, [make_message(i, said=f"word{i:04d}") for i in range(2_000)]
    )
    rows = sorted(collect_rows(sketches.frequent_fan_words(log_df, counters=16)))
    assert [(row[1], row[3]) for row in rows] == [(rank, 1) for rank in range(1, 11)]
    assert len({row[2] for row in rows}) == 10


def test_small_sketch_stays_within_error_bound(spark, configure, monkeypatch):
    monkeypatch.setattr(sketches, "_WORDS_PER_MERGE", 1)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    words = [f"rare{i}" if i % 5 else "often" for i in range(5_000)]
    log_df = make_df(
        spark, [make_message(i, said=word) for i, word in enumerate(words)]
    )
    _, _, word, estimate = min(
        collect_rows(sketches.frequent_fan_words(log_df, counters=16))
    )
    assert word == "often" and 1_000 - 5_000 / 16 <= estimate <= 1_000


def test_salting_popular_accounts_does_not_change_recommendations(
    spark, wide_dir, monkeypatch
):
    monkeypatch.setattr(audiences, "is_small", lambda df: False)
    monkeypatch.setattr(audiences, "_CIRCLES_PER_LANE", 8)
    result_df = audiences.recommend_cross_sell(
        audiences.build_audience_edges(load_clean(spark, wide_dir)), shortlist=1
    )
    assert_matches_sql(result_df, wide_dir, fans_sql.CROSS_SELL_CANDIDATES)


def test_arms_are_balanced_stable_and_independent_between_clusters(spark):
    num_fans = 4_000
    labels_df = spark.range(num_fans).select(
        F.col("id").cast("string").alias("fan_id"),
        F.lit("m").alias("model_name"),
        F.explode(F.lit([0, 0, 1])).alias("cluster_id"),
    )
    assignments = set(collect_rows(experiments.assign_arms(labels_df)))
    assert len(assignments) == 2 * num_fans
    arm_b_fans = [
        {fan for c, fan, _, arm in assignments if (c, arm) == (cluster, "B")}
        for cluster in (0, 1)
    ]
    for fan_ids in (*arm_b_fans, arm_b_fans[0] ^ arm_b_fans[1]):
        assert abs(len(fan_ids) - num_fans / 2) <= 2 * math.sqrt(num_fans)
    assert (
        set(collect_rows(experiments.assign_arms(labels_df.filter("fan_id LIKE '1%'"))))
        < assignments
    )
    assert (
        set(collect_rows(experiments.assign_arms(labels_df, salt="spring")))
        != assignments
    )
