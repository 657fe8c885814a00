"""Test session and stage boundary rules against hand-computed results."""

import math
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from convolytics.functions import messages
from convolytics.operators import sessions, stages
from convolytics.operators.cleaning import audit_cleaning, clean_log
from tests.building import time_at, make_df, make_message
from tests.comparing import assert_same_rows, collect_rows

MICROSECOND = timedelta(microseconds=1)

# Synthetic chat messages.
LOG = [
    (1, "a", "m1", time_at(0), "hi", "hello", 0.0, False, 0.0),
    (2, "a", "m1", time_at(1), None, "offer", 10.0, False, 0.0),
    (3, "a", "m1", time_at(5), "yes", None, 10.0, True, 10.0),
    (4, "a", "m1", time_at(9) + MICROSECOND, None, "extra", 20.0, True, 20.0),
    (5, "a", "m1", time_at(10), "System: renewed", None, 0.0, False, 0.0),
    (6, "a", "m2", time_at(0.5), None, "welcome", 0.0, False, 0.0),
    (7, "b", "m1", time_at(48), "one", None, 5.0, True, 5.0),
    (8, "b", "m1", time_at(48), "two", None, 5.0, True, 5.0),
    (9, "b", "m1", time_at(49), None, None, 0.0, True, 7.0),
    (10, "b", "m1", time_at(50), "bye", None, 0.0, False, 0.0),
    (11, "c", "m1", time_at(98), "", None, 0.0, False, 0.0),
    (12, None, "m1", time_at(192), "ghost", None, 0.0, False, 0.0),
    (13, " ! ", "m1", time_at(192), "junk", None, 0.0, False, 0.0),
    (14, "d", "m1", time_at(192), "x System: y", None, 0.0, False, 0.0),
]


@pytest.fixture(scope="module")
def log(spark):
    return make_df(spark, LOG)


def test_session_features(log):
    features_df = sessions.conversation_features(log).drop(
        "fan_id",
        "model_name",
        "conversation_start",
        "conversation_end",
        "first_purchase_time",
    )
    assert_same_rows(
        features_df,
        [
            ("a_m1_conv_1", 10, 1, 2, 5, 0.5, 3, False, 5, 2),
            ("a_m1_conv_2", 20, 1, 0, 0, math.inf, 3, False, 0, 0),
            ("a_m2_conv_3", 0, 0, 0, 0, 0, 4, False, None, None),
            ("b_m1_conv_4", 10, 2, 3, 2, 2 / 3, 2, True, 0, 0),
            ("c_m1_conv_5", 0, 0, 1, 0, 0, 0, True, None, None),
        ],
    )


def test_stage_bounds_and_texts(log):
    assert_same_rows(
        stages.stage_texts(stages.label_stages(log)).drop("fan_id", "model_name"),
        [
            ("a_m1", 1, time_at(0), time_at(1), "hi hello offer"),
            (
                "a_m1",
                2,
                time_at(1) + MICROSECOND,
                time_at(9) + MICROSECOND,
                "yes extra",
            ),
            ("a_m1", 3, time_at(9) + 2 * MICROSECOND, time_at(10), "System: renewed"),
            ("a_m2", 1, time_at(0.5), time_at(0.5), "welcome"),
            ("b_m1", 1, time_at(48), time_at(48), "one two"),
            ("b_m1", 3, time_at(48) + MICROSECOND, time_at(50), " bye"),
            ("c_m1", 1, time_at(98), time_at(98), ""),
        ],
    )


def test_sale_predicate_determines_stage_boundary(log):
    labelled_df = stages.label_stages(log, is_sale=messages.is_purchase())
    assert_same_rows(
        labelled_df.filter("msg_id <= 5").select("msg_id", "stage"),
        [(1, 1), (2, 1), (3, 1), (4, 2), (5, 3)],
    )


def test_audit_reports_revenue_dropped_by_cleaning(log):
    assert ("textless", 1, 1, 7.0) in collect_rows(audit_cleaning(log))


def test_clean_log_is_idempotent(log):
    assert_same_rows(clean_log(clean_log(log)), collect_rows(clean_log(log)))


def test_pairs_with_colliding_labels_are_not_merged(spark):
    log_df = make_df(
        spark, [make_message(1, "a_b", "c"), make_message(2, "a", "b_c", time_at(1))]
    )
    sessions_df = sessions.summarise_sessions(clean_log(log_df))
    assert sessions_df.count() == 2
    assert_same_rows(
        sessions.find_label_collisions(sessions_df), [("a_b_c", 2, 2, 2, 1, 1)]
    )


@settings(max_examples=12, deadline=None, database=None)
@given(
    gap_minutes=st.sampled_from([7, 60, 240]),
    offsets=st.lists(
        st.tuples(st.sampled_from("ab"), st.integers(-12, 12), st.integers(-1, 1))
    ),
    years_back=st.sampled_from([0, 54, 80]),
)
def test_time_bucketed_sessions_match_sequential_scan(
    spark, gap_minutes, offsets, years_back
):
    gap = timedelta(minutes=gap_minutes)
    origin = time_at().replace(year=2024 - years_back)
    events = sorted(
        (fan, origin + n * gap / 2 + micros * MICROSECOND) for fan, n, micros in offsets
    )
    expected = []
    for fan, time in events:
        if expected and expected[-1][0] == fan and time - expected[-1][2] <= gap:
            expected[-1][2:] = time, expected[-1][3] + 1
        else:
            expected.append([fan, time, time, 1])

    log_df = make_df(
        spark, [make_message(i, fan, time=time) for i, (fan, time) in enumerate(events)]
    )
    sessions_df = sessions.summarise_sessions(log_df, gap)
    assert_same_rows(
        sessions_df.select("fan_id", "session_start", "session_end", "row_count"),
        expected,
    )
