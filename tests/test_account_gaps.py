"""Tests for sessionization with per-account inactivity thresholds."""

import random
from collections import Counter
from datetime import timedelta

from convolytics.operators import joins
from convolytics.operators.sessions import conversation_features
from convolytics.plans import sessions as plans
from convolytics.sources.tables import create_literal_df
from tests.building import START, make_df, make_message
from tests.comparing import assert_same_rows, collect_rows

GAPS = {
    "quick": 90.5,
    "slow": 86_400,
    "unlisted": 3_600,
    "unusable": 3_600,
    "endless": 10**9,
}


def test_sessions_match_sequential_scan_of_each_pair(spark, tiny_blocks, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    rng, rows, expected = random.Random(0), [], []
    for fan, num_messages in ("busy", 400), ("quiet", 12):
        for model, threshold_seconds in sorted(GAPS.items()):
            timestamp, sessions = START, []
            for _ in range(num_messages):
                gap_seconds = rng.choice(
                    [0, 20, 90.5, 90.500001, 3_600, 3_601, 86_400, 86_401]
                )
                timestamp, purchased = (
                    timestamp + timedelta(seconds=gap_seconds),
                    rng.random() < 0.2,
                )
                if not sessions or gap_seconds > threshold_seconds:
                    sessions.append([])
                sessions[-1].append((timestamp, purchased))
                rows.append(
                    make_message(len(rows), fan, model, timestamp, purchased=purchased)
                )
            for turns in sessions:
                first_purchase_at = min(
                    (timestamp for timestamp, purchased in turns if purchased),
                    default=None,
                )
                pre_purchase_count = first_purchase_at and sum(
                    timestamp < first_purchase_at for timestamp, _ in turns
                )
                conversation_id = f"{fan}_{model}_conv_{len(expected) + 1}"
                expected.append(
                    (
                        conversation_id,
                        turns[0][0],
                        turns[-1][0],
                        len(turns),
                        pre_purchase_count,
                    )
                )

    gap_rows = [
        ("quick", 90.5),
        ("quick", 500.0),
        ("slow", 86_400.0),
        ("endless", float("inf")),
    ]
    gap_rows += [
        (None, 1.0),
        *(("unusable", value) for value in (None, float("nan"), 0.0, -1.0)),
    ]
    gaps_df = create_literal_df(
        spark, gap_rows, "model_name string, threshold_seconds double"
    )
    result_df = conversation_features(
        make_df(spark, rows), timedelta(hours=1), account_gaps=gaps_df
    )
    time_cols = "conversation_start", "conversation_end"
    count_cols = "message_count", "messages_before_first_purchase"
    assert_same_rows(
        result_df.select("conversation_id", *time_cols, *count_cols), expected
    )


def test_session_counts_match_learned_gap_report(spark, sample_dir):
    gap_report = plans.learned_session_gaps(spark, sample_dir).collect()
    features_df = plans.learned_gap_session_features(spark, sample_dir)
    session_counts = Counter(
        model for (model,) in collect_rows(features_df.select("model_name"))
    )
    assert session_counts == {row.model_name: row.session_count for row in gap_report}
    assert any(row.session_count != row.session_count_4h for row in gap_report)


def test_empty_log_has_no_sessions(spark, empty_dir):
    assert plans.learned_gap_session_features(spark, empty_dir).count() == 0
