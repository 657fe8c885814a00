"""Test chunking, model calls, and profile merging and storage. All chats and replies are synthetic."""

import io
import json

import pytest
from convolytics.plans import profiles as plans
from convolytics.plans import profiles_sql
from convolytics.profiling import packing, profiles
from convolytics.profiling.prompts import DEFAULT_PROMPT, Prompt, read_prompt
from convolytics.schemas import FAN_PROFILES, PROFILE_ENTRIES
from convolytics.sources.tables import load, read_csv, create_literal_df
from tests.building import time_at, make_df, stored
from tests.comparing import assert_same_rows, collect_rows, run_sql

REQUEST = {
    "fan_id": "a",
    "model_name": "m",
    "chunk_idx": 0,
    "messages": [],
    "input_tokens": 200,
}


def make_profile_entry(entry_id, fan, note="Likes long walks", run_no=1):
    return (entry_id, fan, "m", run_no, time_at(1), note, *["Not mentioned"] * 5)


def test_default_prompt_budget():
    assert DEFAULT_PROMPT.budget == 3619


def test_profile_merging_and_validation(spark):
    cases = {
        "sorted": (
            ["Likes tea; asks.", "Likes tea. Brief"],
            "Brief. Likes tea. asks.",
            True,
        ),
        "nothing": (["Not mentioned", "", None], "Not mentioned", True),
        "other case": (["not mentioned"], "not mentioned.", True),
        "decimal": (["Paid 9.50 once"], "50 once. Paid 9.", True),
        "full stop counts": (["Likes tea"], "Likes tea.", True),
        "short": (["Brief"], "Brief.", False),
    }
    partial_profiles = [
        make_profile_entry(0, fan, note)
        for fan, (notes, _, _) in cases.items()
        for note in notes
    ]
    merged_df = profiles.merge_profiles(
        make_df(spark, partial_profiles, PROFILE_ENTRIES), "used"
    )
    expected = [
        (fan, text, len(notes), is_valid)
        for fan, (notes, text, is_valid) in cases.items()
    ]
    for result_df in (merged_df, profiles.merge_profiles(merged_df, "used")):
        assert_same_rows(
            result_df.select("fan_id", "demographics", "used", "is_valid"), expected
        )


def test_resumed_run_matches_uninterrupted_run(spark, odd_dir):
    outcomes = {
        row[:2]: row[2:]
        for row in collect_rows(plans.fan_profiles_resume(spark, odd_dir))
    }
    log_pairs = {row[1:3] for row in run_sql(odd_dir, profiles_sql.PAIR_TRANSCRIPTS)[1]}
    valid_stored_pairs = {
        row[:2]
        for row in run_sql(odd_dir, profiles_sql.PROFILE_VALIDATION_RESULTS)[1]
        if row[3]
    }
    profiled_pairs = {
        row[1:3] for row in run_sql(odd_dir, profiles_sql.FAN_PROFILES)[1]
    }

    def get_pairs_with_outcome(outcome):
        return {pair for pair, row in outcomes.items() if row[0] == outcome}

    assert set(outcomes) == log_pairs
    assert get_pairs_with_outcome("stored") == valid_stored_pairs & log_pairs
    assert get_pairs_with_outcome("new") == profiled_pairs - valid_stored_pairs
    assert get_pairs_with_outcome("no_reply") and get_pairs_with_outcome("invalid")
    assert {outcomes[pair][1] for pair in get_pairs_with_outcome("new")} == {1, 2}
    assert {row[2] for row in outcomes.values()} == {0}


def test_live_extraction_dry_run_replays_recorded_replies(spark, sample_dir):
    profiles_pdf = plans.live_profile_extraction(spark, sample_dir).toPandas()
    recorded_pairs = {
        row[:2] for row in run_sql(sample_dir, profiles_sql.MERGED_PROFILES)[1]
    }
    assert set(zip(profiles_pdf.fan_id, profiles_pdf.model_name)) <= recorded_pairs
    assert len(profiles_pdf) > 0.9 * len(recorded_pairs)


def test_quote_repair_recovers_only_unparseable_replies(spark, sample_dir):
    columns, rows = run_sql(sample_dir, profiles_sql.PARSED_REPLIES)
    failed_keys = {row[:4] for row in rows if row[columns.index("status")] != "ok"}
    repaired_keys = [
        row[:4] for row in collect_rows(plans.reply_quote_repair(spark, sample_dir))
    ]
    assert repaired_keys and len(set(repaired_keys) & failed_keys) == len(repaired_keys)


def test_packing_matches_hand_computed_requests(spark):
    texts = {"a": "x" * 9, "b": "y" * 9, "c": "z", "d": "w" * 99, "e": "v" * 50}
    rows = [(fan, "m", 0, text) for fan, text in texts.items()] + [
        ("a", "other", 0, "u")
    ]
    ddl = "fan_id string, model_name string, chunk_idx int, chunk_text string"
    prompt = Prompt("Note", "<", ">", max_tokens=20, output_tokens=2)
    packed_df = packing.pack_chunks(
        create_literal_df(spark, rows, ddl), prompt, slots=2
    )
    requests_df = packing.build_packed_requests(packed_df, prompt)
    assert_same_rows(
        requests_df.selectExpr("messages[1].content", "input_tokens", "slots.fan_id"),
        [
            ("<### 1\nxxxxxxxxx\n\n### 2\nyyyyyyyyy>", 11, ["a", "b"]),
            ("<### 1\nz>", 3, ["c"]),
            (f"<### 1\n{texts['e']}>", 18, ["e"]),
            ("<### 1\nu>", 3, ["a"]),
        ],
    )
    assert collect_rows(packed_df.where("fan_id = 'd'"))[0][-3:] == (None, None, None)
    assert packing.estimate_packing_savings(packed_df, prompt)[:3] == (4, 35, 5)


def test_packed_requests_cover_all_chunks_within_slot_and_token_limits(spark, data_dir):
    prompt = read_prompt(load(spark, data_dir, "prompt_templates"))
    packed_df = plans.packed_extraction_requests(spark, data_dir)
    chunks_df = plans.transcript_chunks(spark, data_dir, prompt.budget).drop(
        "est_tokens"
    )
    assert_same_rows(packed_df.select(*chunks_df.columns), collect_rows(chunks_df))
    tokens_by_request = dict(
        collect_rows(packed_df.select("request_id", "input_tokens"))
    )
    for request_id, slots, _, tokens in collect_rows(
        packing.build_packed_requests(packed_df, prompt)
    ):
        assert [slot["slot"] for slot in slots] == list(range(1, len(slots) + 1))
        assert len(slots) <= 20 and len({slot["model_name"] for slot in slots}) == 1
        assert (
            tokens_by_request[request_id]
            == tokens
            <= prompt.max_tokens - prompt.output_tokens
        )
