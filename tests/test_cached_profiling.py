"""Tests for content-defined chunking and the reply cache. All chats are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
from convolytics.plans import profiles as plans
from convolytics.profiling.chunking import content_defined_chunks, rolling_hashes
from convolytics.profiling.prompts import DEFAULT_PROMPT
from tests.building import make_df, make_message, read_rows
from tests.comparing import collect_rows


def make_chat_lines(seed, num_turns, cardinality=10**9):
    rng = random.Random(seed)
    return [f"line {rng.randrange(cardinality)} é😀" for _ in range(num_turns)]


def make_chat_log_df(spark, chats):
    messages = [(fan, text) for fan, lines in chats.items() for text in lines]
    return make_df(
        spark,
        [make_message(n, fan, said=text) for n, (fan, text) in enumerate(messages)] * 2,
    )


def format_transcript(lines):
    return "\n---\n".join(f"Model: \nFan: {text}" for text in lines)


def group_chunks_by_fan(chunks_df):
    chunks_by_fan = defaultdict(list)
    for fan, index, text in sorted(
        collect_rows(chunks_df.select("fan_id", "chunk_idx", "chunk_text"))
    ):
        assert index == len(chunks_by_fan[fan])
        chunks_by_fan[fan].append(text)
    return chunks_by_fan


def test_rolling_hash_depends_only_on_its_window():
    codes = np.random.default_rng(0).integers(3, size=2_000)
    (hashes,) = rolling_hashes(codes, [5])
    pairs = {
        (tuple(codes[end - 4 : end + 1]), hashes[end]) for end in range(4, len(codes))
    }
    assert (
        len(pairs) == len({window for window, _ in pairs}) == len({h for _, h in pairs})
    )


def test_boundaries_are_content_defined_and_edits_change_only_nearby_chunks(
    spark, tiny_blocks
):
    originals = {
        "varied": make_chat_lines(1, 6_000),
        "canned": make_chat_lines(2, 6_000, 3),
        "same": ["hello"] * 3_000,
    }
    chats = {
        **originals,
        "one": ["x" * 100_000],
        "short": ["y" * 1_187],
        "over": ["y" * 1_188],
    }
    chats["glued"] = [format_transcript(chats["varied"]).removeprefix("Model: \nFan: ")]
    for fan, lines in originals.items():
        chats[f"{fan} edited"] = edited_lines = list(lines)
        for position in range(len(lines) - 100, 0, -600):
            edited_lines.insert(position, f"inserted {position}")

    log_df = make_chat_log_df(spark, chats)
    chunks = group_chunks_by_fan(content_defined_chunks(log_df, 1_200, stretch=25))
    for fan, lines in chats.items():
        assert "".join(chunks[fan]) == format_transcript(lines)
        assert all(0 < len(chunk) <= 1_200 for chunk in chunks[fan])
        assert len(chunks[fan]) <= 2 + len(format_transcript(lines)) / 400
    assert (len(chunks["short"]), len(chunks["over"])) == (1, 2)
    assert chunks["glued"] == chunks["varied"]
    assert all(chunk.startswith("Model: ") for chunk in chunks["varied"])
    for fan, lines in originals.items():
        assert (
            len(set(chunks[f"{fan} edited"]) - set(chunks[fan]))
            <= 2 * len(lines) / 600 + 3
        )

    single_task_chunks = group_chunks_by_fan(
        content_defined_chunks(log_df, 1_200, stretch=10_000)
    )
    assert single_task_chunks["varied"] == chunks["varied"]


def test_both_runs_cover_full_log_and_send_each_distinct_chunk_once(spark, data_dir):
    initial_log = {row["msg_id"]: row for row in read_rows(data_dir, "chat_log")}
    updates = sorted(
        read_rows(data_dir, "chat_updates"), key=lambda row: row["update_id"]
    )
    turns = defaultdict(list)
    for run_no, log in (1, initial_log), (
        2,
        initial_log | {row["msg_id"]: row for row in updates},
    ):
        for _, row in sorted(log.items()):
            if None not in (pair := (row["fan_id"], row["model_name"])):
                turn = f"Model: {row['chatter_message'] or ''}\nFan: {row['fan_message'] or ''}"
                turns[(run_no, *pair)].append(turn)

    transcripts = defaultdict(str)
    first_run_by_text = {}
    send_counts = Counter()
    for *key, _, text, reply, was_sent in sorted(
        collect_rows(plans.cached_profiling_run(spark, data_dir))
    ):
        transcripts[tuple(key)] += text
        first_run_by_text.setdefault(text, key[0])
        send_counts[text, key[0]] += was_sent
        assert (
            reply
            == f'{{"personal_details":"{hashlib.sha256(text.encode()).hexdigest()}"}}'
        )
        assert 0 < len(text) <= DEFAULT_PROMPT.longest_chunk == 11_945
    assert transcripts == {key: "\n---\n".join(texts) for key, texts in turns.items()}
    assert +send_counts == Counter(first_run_by_text.items())
