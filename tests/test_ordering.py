"""Test that ordering operators match a plain sort and stay balanced on skewed input."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from convolytics.operators import ordering
from convolytics.operators.blocks import with_blocks
from convolytics.operators.cleaning import clean_timeline
from convolytics.schemas import PAIR_KEY, MESSAGE_ORDER
from convolytics.sources.tables import create_literal_df
from tests.building import time_at, make_df, make_message
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows

SKEWED_ROW_FACTORIES = {
    "busy_pair": lambda i: make_message(
        i, "hot", time=time_at(seconds=i * 37 % 1000), said=f"t{i}"
    ),
    "one_instant": lambda i: make_message(
        i, "hot", time=time_at(seconds=500), said=f"t{i}"
    ),
    "copies": lambda i: make_message(
        751, "hot", time=time_at(seconds=500), said="again"
    ),
    "huge_ids": lambda i: make_message(
        2**62 + i * 1000, "hot", time=time_at(seconds=500), said=f"t{i}"
    ),
}


@pytest.fixture(params=SKEWED_ROW_FACTORIES)
def skewed_rows(request, tiny_blocks):
    """Return shuffled messages, a third of which are skewed rows for one hot key.

    The hot pair also has regular rows before, among and after the skewed ones.
    """
    rng = random.Random(1)
    rows = [SKEWED_ROW_FACTORIES[request.param](3 * i + 1) for i in range(500)]
    for i, text in enumerate(rng.choices(["", "é", "two words"], k=1000)):
        fan = f"fan{i % 200}" if i % 40 else "hot"
        rows.append(
            make_message(3 * i, fan, time=time_at(seconds=i % 3 * 500), said=text)
        )
    rng.shuffle(rows)
    return rows


def group_by_fan(rows):
    sorted_rows = sorted(rows, key=lambda row: (row[1], row[3], row[0]))
    return {
        fan: list(group) for fan, group in groupby(sorted_rows, key=lambda row: row[1])
    }


def test_blocks_are_small_and_ordered(spark, skewed_rows):
    blocked_rows = collect_rows(
        with_blocks(make_df(spark, skewed_rows), PAIR_KEY, MESSAGE_ORDER)
    )
    assert Counter(row[:-1] for row in blocked_rows) == Counter(skewed_rows)
    assert (
        max(Counter((row[1], row[-1]) for row in blocked_rows).values())
        < len(blocked_rows) / 10
    )
    block_ids = [
        row[-1]
        for row in group_by_fan(sorted(blocked_rows, key=lambda row: row[-1]))["hot"]
    ]
    assert block_ids == sorted(block_ids)


@pytest.mark.parametrize("keep_copies", [True, False])
def test_lag_values_cross_block_boundaries(spark, skewed_rows, keep_copies):
    expected = []
    for rows in group_by_fan(skewed_rows if keep_copies else set(skewed_rows)).values():
        ids = [None] * 3 + [row[0] for row in rows]
        expected += [tuple(reversed(ids[i : i + 4])) for i in range(len(rows))]
    timeline_df = clean_timeline(make_df(spark, skewed_rows), keep_copies=keep_copies)
    lagged_df = ordering.with_lag_values(timeline_df, F.col("msg_id"), 3).select(
        "msg_id", "previous"
    )
    assert Counter(
        (msg_id, *previous) for msg_id, previous in collect_rows(lagged_df)
    ) == Counter(expected)


def test_texts_are_concatenated_and_chunked_in_order(spark, skewed_rows):
    full_texts = {
        fan: "--".join(row[4] for row in rows)
        for fan, rows in group_by_fan(skewed_rows).items()
    }
    texts_df = make_df(spark, skewed_rows).withColumnRenamed("fan_message", "text")
    blocked_df = with_blocks(texts_df, PAIR_KEY, MESSAGE_ORDER)
    concatenated_df = ordering.concat_group_texts(
        blocked_df, PAIR_KEY, MESSAGE_ORDER, "--"
    )
    assert_same_rows(concatenated_df.select("fan_id", "text"), full_texts.items())
    assert_same_rows(
        ordering.chunk_group_texts(
            blocked_df, PAIR_KEY, MESSAGE_ORDER, "--", lambda _: F.lit(4)
        ).drop("model_name"),
        [
            (fan, start // 4, text[start : start + 4], len(text))
            for fan, text in full_texts.items()
            for start in range(0, len(text), 4)
        ],
    )


def test_plan_has_single_shuffle_without_skew(spark):
    log_df = make_df(spark, [make_message(i, f"fan{i % 50}") for i in range(200)])
    blocked_df = with_blocks(
        log_df.withColumnRenamed("fan_message", "text"), PAIR_KEY, MESSAGE_ORDER
    )
    for result_df in (
        ordering.with_lag_values(
            clean_timeline(log_df, keep_copies=False), F.col("msg_id")
        ),
        ordering.concat_group_texts(blocked_df, PAIR_KEY, MESSAGE_ORDER, " "),
        ordering.chunk_group_texts(
            blocked_df, PAIR_KEY, MESSAGE_ORDER, " ", lambda _: F.lit(4)
        ),
    ):
        assert get_physical_plan(result_df).count("Exchange") == 1


def test_row_numbers_and_running_totals_span_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = ordering.with_global_running_total(
        spark.range(1000), [F.desc("id")], "n"
    )
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    assert_same_rows(numbered_df, [(i, 1000 - i) for i in range(1000)])
    totals_df = ordering.with_global_running_total(
        spark.range(1000), ["id"], "total", F.col("id")
    )
    assert_same_rows(totals_df, [(i, i * (i + 1) // 2) for i in range(1000)])


def test_exact_quantiles_match_numpy(spark, tiny_blocks):
    rng = np.random.default_rng(3)
    groups = {"big": rng.normal(size=900).round(2), "two": [1.0, 4.0], "one": [7.0]}
    counts = [
        (g, float(x), n)
        for g, values in groups.items()
        for x, n in Counter(values).items()
    ]
    counts_df = create_literal_df(spark, counts, "name string, x double, count long")
    quantiles = {"least": 0.0, "low": 0.25, "middle": 0.5, "most": 1.0}
    assert_same_rows(
        ordering.exact_quantiles(counts_df, ["name"], "x", quantiles),
        [
            (name, *np.quantile(values, list(quantiles.values())))
            for name, values in groups.items()
        ],
    )
