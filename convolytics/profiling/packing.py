"""Pack several short transcripts into one request to amortize the prompt's token cost."""

import json
import re
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from convolytics.operators.ordering import concat_in_order, with_global_running_total
from convolytics.profiling.prompts import Prompt, max_chars_for_tokens
from convolytics.profiling.transcripts import draft_requests
from convolytics.schemas import CHUNK_KEY
from convolytics.sources.workspace import materialize

DEFAULT_SLOTS = 20
SLOT_FORMAT_INSTRUCTIONS = (
    "\n\nThe text holds unrelated chats, each under a line '### <number>'. Answer with one JSON "
    "object that maps every number to the answer for that chat alone."
)

# Packed request format: the heading above each chunk and the separator between chunks.
_HEADING, _SEPARATOR = "### %d\n", "\n\n"
_SLOT_KEY_PATTERN = re.compile(r'"([0-9]{1,9})"\s*:\s*')
# An account's chunks are packed in groups, one per task, sized to fill at least this many requests.
_REQUESTS_PER_GROUP = 250
_SLOT_ASSIGNMENT_SCHEMA = "fan_id string, model_name string, chunk_idx int, request_id string, slot int, input_tokens int"


def with_slot_format(prompt: Prompt) -> Prompt:
    """Return the prompt with reply format instructions for packed requests appended."""
    return replace(prompt, system_text=prompt.system_text + SLOT_FORMAT_INSTRUCTIONS)


def join_slots(texts: Sequence[str]) -> str:
    """Concatenate chunk texts, each under a heading with its slot number."""
    return _SEPARATOR.join(_HEADING % slot + text for slot, text in enumerate(texts, 1))


def split_reply(reply: str, slots: int) -> dict[int, str]:
    """Parse a packed reply into answers by slot. An answer may be a JSON object or a string.

    JSON members are decoded individually, so intact slots survive a code fence, a malformed member
    or a truncated reply. If a slot is answered twice, the first answer is kept.
    """
    answers = {}
    position = 0
    decoder = json.JSONDecoder()
    while key_match := _SLOT_KEY_PATTERN.search(reply, position):
        try:
            value, end = decoder.raw_decode(reply, position := key_match.end())
        except (ValueError, RecursionError):
            continue
        if reply[end:].lstrip()[:1] not in (",", "}", ""):
            continue
        if isinstance(value, str | dict) and 1 <= int(key_match[1]) <= slots:
            answer = value if isinstance(value, str) else reply[position:end]
            answers.setdefault(
                int(key_match[1]), answer.encode(errors="replace").decode()
            )
        position = end
    return answers


def _pack_first_fit(chunks: pd.DataFrame, prompt: Prompt, slots: int) -> pd.DataFrame:
    """Assign each chunk, in order, to the first request with capacity (first-fit bin packing)."""
    system_tokens = replace(prompt, user_prefix="", user_suffix="").input_tokens(0)
    capacity = max_chars_for_tokens(
        prompt.max_tokens - prompt.output_tokens - system_tokens
    )
    capacity -= len(prompt.user_prefix + prompt.user_suffix)
    slot_overhead = np.diff(
        [len(join_slots([""] * count)) for count in range(slots + 2)]
    )

    chunks = chunks.sort_values("position")
    assignments = []
    used_chars, used_slots = np.zeros((2, len(chunks)), int)
    num_requests = 0
    for chars in chunks["chars"]:
        required_chars = (
            used_chars[: num_requests + 1]
            + slot_overhead[used_slots[: num_requests + 1]]
            + chars
        )
        fits = (required_chars <= capacity) & (used_slots[: num_requests + 1] < slots)
        if not fits.any():
            assignments.append((None, None))
            continue
        request_idx = int(fits.argmax())
        used_chars[request_idx], num_requests = required_chars[request_idx], max(
            num_requests, request_idx + 1
        )
        used_slots[request_idx] += 1
        assignments.append((request_idx, int(used_slots[request_idx])))

    request_indices, slot_numbers = zip(*assignments)
    first_position = chunks["position"].iloc[0]
    id_by_request = {
        idx: f"request-{first_position + idx}" for idx in range(num_requests)
    }
    tokens_by_request = {
        idx: prompt.input_tokens(used_chars[idx]) for idx in range(num_requests)
    }
    request_ids = [*map(id_by_request.get, request_indices)]
    token_counts = [*map(tokens_by_request.get, request_indices)]
    return chunks[CHUNK_KEY].assign(
        request_id=request_ids, slot=slot_numbers, input_tokens=token_counts
    )


def pack_chunks(
    chunks: DataFrame,
    prompt: Prompt,
    slots: int = DEFAULT_SLOTS,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Assign chunks to requests, adding ``request_id``, ``slot`` and the request's ``input_tokens``.

    A request holds up to ``slots`` chunks of one account within the prompt's token limit. All three
    columns are null for a chunk that exceeds the limit on its own.
    """
    chunks = materialize(chunks.select(*CHUNK_KEY, "chunk_text", *extra_cols))
    chunk_sizes = chunks.select(*CHUNK_KEY, F.length("chunk_text").alias("chars"))
    numbered = with_global_running_total(
        chunk_sizes, ["model_name", "fan_id", "chunk_idx"], "position"
    )
    groups = numbered.groupBy(
        "model_name", F.floor(F.col("position") / (slots * _REQUESTS_PER_GROUP))
    )
    assignments = groups.applyInPandas(
        lambda pdf: _pack_first_fit(pdf, prompt, slots), _SLOT_ASSIGNMENT_SCHEMA
    )
    return materialize(chunks.join(assignments.toDF(*assignments.columns), CHUNK_KEY))


def build_packed_requests(packed: DataFrame, prompt: Prompt) -> DataFrame:
    """Build one row per request, with its two ``messages`` and the chunk key of each slot."""
    section = F.concat(F.format_string(_HEADING, "slot"), "chunk_text")
    request_texts = (
        packed.where(F.col("request_id").isNotNull())
        .withColumn("chunk_text", section)
        .groupBy("request_id")
        .agg(
            concat_in_order("chunk_text", ["slot"], _SEPARATOR),
            F.sort_array(F.collect_list(F.struct("slot", *CHUNK_KEY))).alias("slots"),
        )
    )
    return draft_requests(request_texts, prompt, ["request_id", "slots"]).drop(
        "sendable"
    )


def _compute_request_cost(requests: DataFrame) -> Row:
    return requests.agg(F.count("*"), F.zeroifnull(F.sum("input_tokens"))).first()


def estimate_unpacked_cost(chunks: DataFrame, prompt: Prompt) -> Row:
    """Estimate the request count and input tokens needed to send each chunk individually."""
    return _compute_request_cost(draft_requests(chunks, prompt))


def estimate_packing_savings(packed: DataFrame, prompt: Prompt) -> Row:
    """Estimate the packed chunks' request count and input tokens, with and without packing."""
    packed_cost = _compute_request_cost(packed.where(F.col("slot") == 1))
    unpacked_cost = estimate_unpacked_cost(
        packed.where(F.col("slot").isNotNull()), prompt
    )
    field_names = (
        "packed_requests",
        "packed_tokens",
        "unpacked_requests",
        "unpacked_tokens",
    )
    return Row(*field_names)(*packed_cost, *unpacked_cost)
