"""Test that each chat stage's short phrases are processed within its task, without a shuffle.

All messages are synthetic.
"""

import pytest

from convolytics.operators import phrases
from convolytics.sources.tables import create_literal_df
from convolytics.sources.workspace import stored
from tests.building import make_df, make_message
from tests.comparing import assert_same_rows
from tests.shuffles import get_shuffle_row_counts
from tests.test_text_mining import find_closed_phrases


@pytest.fixture
def check(spark):
    """Return a helper that compares phrases mined from ``(cluster, fan, text)`` rows with a brute-force count."""

    def assert_matches_brute_force(messages):
        log_df = make_df(
            spark,
            [
                make_message(i, fan, said=text)
                for i, (_, fan, text) in enumerate(messages)
            ],
        )
        stages = {(fan, "m", 1, cluster) for cluster, fan, _ in messages}
        schema = "fan_id string, model_name string, stage int, cluster_id long"
        phrases_df = phrases.mine_frequent_phrases(
            log_df, create_literal_df(spark, stages, schema)
        )
        assert_same_rows(phrases_df, find_closed_phrases(messages))

    return assert_matches_brute_force


def test_phrases_are_not_shuffled_once_per_stage(check, monkeypatch):
    shuffle_sizes = []
    monkeypatch.setattr(
        phrases,
        "stored",
        lambda df: shuffle_sizes.extend(get_shuffle_row_counts(df)) or stored(df),
    )
    canned_message = " ".join(f"word{i}" for i in range(12))
    check([(0, f"fan{i}", canned_message) for i in range(300)])
    # The largest shuffle is of the messages themselves: one fan row and one chatter row per stage.
    assert max(shuffle_sizes) == 2 * 300


def test_oversized_stage_counts_once_and_rare_occurrences_count_towards_lift(
    check, monkeypatch
):
    monkeypatch.setattr(phrases, "_GIANT_STAGE_WORDS", 50)
    messages = [(0, "giant", f"good morning {i}") for i in range(200)]
    messages += [(0, f"fan{i}", "good morning") for i in range(4)]
    check(
        [
            *messages,
            (1, "one", "good morning"),
            (1, "other", "good night"),
            (1, "silent", None),
        ]
    )
