"""Test pairs that share a streaming state bucket. All messages are synthetic."""

from convolytics.streaming.session_state import compute_session_changes
from convolytics.streaming.sessions import InactivityAlertStream
from tests.building import time_at, make_df, make_message

FANS = ["", "a\0b", "a\0c", "\U0001f600", *map(str, range(40))]


def max_python_calls(progress):
    operators = (operator for batch in progress for operator in batch.stateOperators)
    return max(
        operator.numRowsUpdated
        for operator in operators
        if "Pandas" in operator.operatorName
    )


def test_each_task_shuffles_one_row_per_bucket(spark, monkeypatch):
    events = [(fan, time_at(100 * turn)) for fan in FANS for turn in range(5)]
    log_df = make_df(
        spark, [make_message(i, fan, time=time) for i, (fan, time) in enumerate(events)]
    )
    shuffle_row_counts = []
    original_group_by = type(log_df).groupBy

    def group_by_spy(df, *keys):
        shuffle_row_counts.append(df.count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(log_df), "groupBy", group_by_spy)
    compute_session_changes(log_df.coalesce(1), InactivityAlertStream.gap, buckets=3)
    assert shuffle_row_counts == [3]
