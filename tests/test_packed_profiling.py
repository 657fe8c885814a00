"""Test profile extraction with packed requests. All chats and model replies are synthetic."""

import json
import math
import re
import time
from collections import defaultdict
from dataclasses import replace

import pytest
from convolytics.plans import profiles as plans
from convolytics.plans import profiles_sql
from convolytics.profiling import packing
from convolytics.profiling.prompts import read_prompt
from convolytics.schemas import PAIR_KEY
from convolytics.sources.tables import load
from tests.building import make_df, make_message, read_rows
from tests.comparing import assert_same_rows, collect_rows, run_sql

NO_BACKOFF = {"min_backoff_seconds": 0, "max_backoff_seconds": 0}


def make_chat_log_df(spark, texts, num_accounts=1):
    rows = [
        make_message(i, f"fan{i:03d}", f"m{i % num_accounts}", said=text)
        for i, text in enumerate(texts)
    ]
    return make_df(spark, rows)


@pytest.mark.parametrize(
    ("reply", "expected"),
    [
        (
            '{"1": "a", "2": {"x": {"3": "inner"}}}',
            {1: "a", 2: '{"x": {"3": "inner"}}'},
        ),
        ('{"2": "b", "9": "c", "0": "d", "1": null, "3": [1], "2": "again"}', {2: "b"}),
        ('{"1": "said "hi" twice", "2": {oops}, "3": "c"}', {3: "c"}),
        ('{"1": "never closed, "2": "b"}', {2: "b"}),
        ('Sure! {"1": "{\\"2\\": \\"x\\"}", "2": {"cut": "sho', {1: '{"2": "x"}'}),
        ('{"1": "\\ud800", "2": ' + "[" * 100_000, {1: "?"}),
        ("I cannot help with that.", {}),
    ],
    ids=range(7),
)
def test_malformed_slot_does_not_affect_other_slots(reply, expected):
    assert packing.split_reply(reply, 3) == expected


def fail_once_after(monkeypatch, target, method_name, successful_calls):
    """Patch a method to raise once, after ``successful_calls`` calls have gone through."""
    original_method = getattr(target, method_name)
    call_counter = iter(range(10**6))

    def flaky_method(*args):
        if next(call_counter) == successful_calls:
            raise RuntimeError("crash")
        return original_method(*args)

    monkeypatch.setattr(target, method_name, flaky_method)


def next_fit_requests(chunks, prompt):
    """Return the request count for next-fit packing and the number of chunks too large to pack."""
    input_budget = prompt.max_tokens - prompt.output_tokens
    num_requests = 0
    num_oversized = 0
    batch = []
    current_account = None
    for model_name, _, _, text in sorted((m, f, i, t) for f, m, i, t, _ in chunks):
        if prompt.input_tokens(len(packing.join_slots([text]))) > input_budget:
            num_oversized += 1
            continue
        fits = (
            prompt.input_tokens(len(packing.join_slots([*batch, text]))) <= input_budget
        )
        if model_name != current_account or len(batch) == 20 or not fits:
            num_requests = num_requests + 1
            batch = []
            current_account = model_name
        batch.append(text)
    return num_requests, num_oversized


def test_packed_replay_matches_unpacked_profiles_with_fewer_calls(spark, data_dir):
    result_df = plans.packed_profiling_run(spark, data_dir)
    columns, expected = run_sql(data_dir, profiles_sql.PENDING_PAIR_OUTCOMES)
    assert_same_rows(result_df.select(*columns), expected)

    prompt = read_prompt(load(spark, data_dir, "prompt_templates"))
    chunks = collect_rows(
        plans.transcript_chunks(spark, data_dir, prompt.budget).join(
            result_df, PAIR_KEY, "semi"
        )
    )
    attempts_by_chunk = defaultdict(dict)
    for call in read_rows(data_dir, "llm_replies"):
        attempts_by_chunk[call["fan_id"], call["model_name"], call["chunk_idx"]][
            call["attempt"]
        ] = call["reply"]
    recorded_attempts = [attempts_by_chunk[chunk[:3]] for chunk in chunks]
    unanswered = [
        attempts
        for attempts in recorded_attempts
        if all(attempts.get(n) is None for n in (1, 2, 3))
    ]
    num_requests, num_oversized = next_fit_requests(chunks, prompt)
    max_calls = (
        math.ceil(1.1 * num_requests)
        + 3 * num_oversized
        + sum(15 if 3 in a else 3 for a in unanswered)
    )
    ((num_calls,),) = collect_rows(result_df.select("run_calls").distinct())
    assert 0 < num_calls <= max_calls
