"""Tests for call journal compaction. All replies are synthetic."""

from convolytics.profiling.journal import LOGGED_CALL_SCHEMA, CallJournal
from tests.building import make_df
from tests.comparing import collect_rows


def save(journal, run_no, **replies):
    slots = [{"key": key, "reply": reply} for key, reply in replies.items()]
    call_row = [slots if name == "slots" else None for name in LOGGED_CALL_SCHEMA.names]
    journal.save(make_df(journal.spark, [call_row], LOGGED_CALL_SCHEMA), run_no)


def test_compaction_avoids_rereading_old_files_and_preserves_replies_and_calls(
    spark, tmp_path
):
    journal = CallJournal(spark, str(tmp_path), max_loose_saves=1)
    assert collect_rows(journal.replies()) == []
    first_run = journal.begin_run()
    assert journal.totals(first_run).calls == 0
    save(journal, first_run, a="one", b=None)
    save(journal, first_run, a="one", c="three")

    second_run = journal.begin_run()
    save(journal, second_run, b="two")
    # Simulate the incomplete directory left by a crash during a later compaction.
    (tmp_path / "_digests" / f"{second_run:010d}-unfinished").mkdir()

    assert journal.begin_run() == 3
    replies_df = journal.replies()
    assert sorted(collect_rows(replies_df)) == [
        ("a", "one"),
        ("b", "two"),
        ("c", "three"),
    ]
    assert not any(f"run_no={first_run}" in path for path in replies_df.inputFiles())
    assert [journal.totals(run_no).calls for run_no in (1, 2, 3)] == [2, 1, 0]
    assert journal.calls().count() == 3
