"""Repair the turn structure of chat transcripts for use as training data.

Turns are partitioned by conversation, sorted by Spark and streamed through ``turn_edits``, whose
state persists across Arrow batches. A task holds one *part* (a size-limited chunk) of a
conversation in memory at a time. Most conversations fit in one part and are repaired immediately.
The parts of an oversized conversation are spilled to shared storage with their backpointers and
then backtracked in parallel.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from convolytics.errors import InputError
from convolytics.llm import turn_edits
from convolytics.llm.turn_edits import (
    BLANK,
    DUPLICATE,
    TRUNCATED,
    EditCosts,
    EditSearch,
)
from convolytics.sources.tables import conform_to_schema, write_parquet
from convolytics.sources.workspace import new_scratch_path

PART_CHARS = 4_000_000
COUNT_COLUMNS = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]

_WHITESPACE = " \t\n\v\f\r"
_SENTENCE_TERMINATORS = [".", "!", "?"]
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
# Estimated memory overhead of a turn or result row, excluding its text.
_OVERHEAD_CHARS = 200
_BATCH_CHARS = 2_000_000

# Pass IDs and turn numbers to pandas as strings, because it casts integers with nulls to float.
_TURNS_SCHEMA = "conv_id string, turn long, role string, text string"
_COUNTS_SCHEMA = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
_REPAIRED_SCHEMA = (
    f"conv_id string, part long, is_whole boolean, {_COUNTS_SCHEMA}, audit string, "
    "turns array<string>, roles array<string>, texts array<string>"
)
_SEARCH_RESULT_SCHEMA = f"{_REPAIRED_SCHEMA}, backpointers binary, entry_states binary, end_state int, closing string"


def _map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows as a single iterator spanning its Arrow batches."""
    column_names = StructType.fromDDL(schema).names

    def map_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer, buffered_chars = [], 0
        for result in func(
            row for batch in batches for row in batch.to_dict("records")
        ):
            buffer.append(result)
            buffered_chars += _OVERHEAD_CHARS * (1 + len(result.get("audit", "")))
            buffered_chars += sum(
                _OVERHEAD_CHARS + len(text) for text in result.get("texts", ())
            )
            if buffered_chars >= _BATCH_CHARS:
                yield pd.DataFrame(buffer, columns=column_names)
                buffer, buffered_chars = [], 0
        if buffer:
            yield pd.DataFrame(buffer, columns=column_names)

    return df.mapInPandas(map_batches, schema)


def _sort_and_flag_turns(conversations: DataFrame) -> DataFrame:
    """Sort turns and flag each with its first ``fault``.

    Duplicates are detected by sorting, which avoids an unbounded in-memory set.
    """
    turns = conform_to_schema(
        conversations, StructType.fromDDL(_TURNS_SCHEMA), "conversations"
    )
    turns = turns.fillna("", ["role", "text"])
    occurrence = F.row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    last_character = F.substring(F.rtrim("text", F.lit(_WHITESPACE)), -1, 1)
    fault = (
        F.when(last_character == "", BLANK)
        .when(occurrence > 1, DUPLICATE)
        .when(~last_character.isin(_SENTENCE_TERMINATORS), TRUNCATED)
    )
    return (
        turns.repartition("conv_id")
        .withColumns({"copy": occurrence, "fault": fault})
        .sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
        .select("conv_id", F.col("turn").cast("string"), "role", "text", "fault")
    )


def _new_part(conv_id: str | None, part_index: int) -> dict:
    return {
        **dict(conv_id=conv_id, part=part_index, is_whole=False, audit=""),
        **dict.fromkeys(COUNT_COLUMNS, 0),
        **dict(turns=[], roles=[], texts=[]),
        **dict(
            backpointers=bytearray(),
            entry_states=b"",
            end_state=turn_edits.START,
            closing="",
        ),
    }


def _repair_part(part: dict, search: EditSearch) -> dict:
    """Backtrack from the part's known ``end_state`` and apply the resulting edits."""
    state, cost, audit = search.trace(part["backpointers"], part["end_state"])
    cost = cost + search.costs.insert * len(part["closing"])
    audit = audit + part["closing"]
    originals = zip(part["turns"], part["roles"], part["texts"])
    messages = []
    for edit in audit:
        turn, role, text = (
            (None, None, "") if edit == turn_edits.INSERT else next(originals)
        )
        if edit != turn_edits.DELETE:
            role = role if edit == turn_edits.KEEP else turn_edits.expected_role(state)
            state = turn_edits.next_state(state, role)
            messages.append((turn, role, text))
    turns, roles, texts = ([message[i] for message in messages] for i in range(3))
    return dict(part, cost=cost, audit=audit, turns=turns, roles=roles, texts=texts)


def _spill_part(part: dict, frontier: turn_edits.Frontier, search: EditSearch) -> dict:
    """Prepare an unrepaired part for spilling by recording the entry state for each end state."""
    entry_states = {
        state: search.trace(part["backpointers"], state)[0] for state, _ in frontier
    }
    return dict(
        part,
        entry_states=bytes(entry_states.get(state, 0) for state in turn_edits.STATES),
    )


def _run_forward_pass(
    rows: Iterator[dict], costs: EditCosts, part_chars: int
) -> Iterator[dict]:
    search = EditSearch(costs)
    for conv_id, conversation in groupby(rows, itemgetter("conv_id")):
        part = _new_part(conv_id, 0)
        num_chars = 0
        frontier = turn_edits.INITIAL_FRONTIER
        prev_turn = prev_role = None
        for row in conversation:
            turn = row["turn"]
            role = row["role"]
            text = row["text"]
            fault = row["fault"]
            if num_chars >= part_chars:
                yield _spill_part(part, frontier, search)
                part = _new_part(conv_id, part["part"] + 1)
                num_chars = 0
            if fault:
                part[fault] += 1
            if prev_turn is not None:
                part["gaps"] += max(int(turn) - int(prev_turn) - 1, 0)
            if prev_role is not None:
                part["illegal"] += (
                    prev_role[:1] + role[:1] not in _VALID_ROLE_TRANSITIONS
                )
            frontier, backpointers = search.advance(
                frontier, turn_edits.encode_turn_kind(role, fault)
            )
            part["backpointers"] += backpointers
            for name, value in ("turns", turn), ("roles", role), ("texts", text):
                part[name].append(value)
            prev_turn = turn
            prev_role = role
            num_chars = num_chars + _OVERHEAD_CHARS + len(text)

        part["end_state"], part["closing"] = search.conclude(frontier)
        if part["part"] == 0:
            yield _repair_part(dict(part, is_whole=True), search)
        else:
            yield _spill_part(part, frontier, search)


def _backtrack_end_states(parts: Iterator[dict]) -> Iterator[dict]:
    """Yield the end state of each part. Each conversation's parts must be in reverse order."""
    for _, reversed_parts in groupby(parts, itemgetter("conv_id")):
        state = None
        for part in reversed_parts:
            state = part["end_state"] if state is None else state
            yield dict(of_conv=part["conv_id"], of_part=part["part"], end_state=state)
            state = part["entry_states"][state]


def _repair_spilled(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Repair spilled parts in parallel.

    Only four bytes of state per part go to a conversation's task; the parts stay distributed.
    """
    boundary_states = parts.select(
        "conv_id", "part", "entry_states", "end_state"
    ).repartition("conv_id")
    end_states = _map_partition_rows(
        boundary_states.sortWithinPartitions("conv_id", F.desc("part")),
        _backtrack_end_states,
        "of_conv string, of_part long, end_state int",
    )

    def repair_partition(rows: Iterator[dict]) -> Iterator[dict]:
        search = EditSearch(costs)
        return (_repair_part(part, search) for part in rows)

    join_condition = F.col("conv_id").eqNullSafe(F.col("of_conv")) & (
        F.col("part") == F.col("of_part")
    )
    return _map_partition_rows(
        parts.drop("end_state").join(end_states, join_condition),
        repair_partition,
        _REPAIRED_SCHEMA,
    )


def repair_conversations(
    conversations: DataFrame,
    costs: EditCosts = EditCosts(),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Return the minimum-cost repair of each conversation as ``messages`` with an ``audit``.

    Turns are ordered by ``turn`` (nulls first), then by role and text. Only a turn's first fault is
    counted: ``blank``, ``duplicate`` (same role and text as an earlier turn) or ``truncated`` (no
    sentence terminator at the end). Blank and duplicate turns are always deleted. ``gaps`` counts
    missing turn numbers and ``illegal`` counts invalid role transitions between adjacent turns.
    ``audit`` is the edit script (Keep, Rerole, Delete, Insert); cost ties go to the script that
    sorts first in ASCII order. Inserted messages have empty text and a null ``turn``.

    A conversation of up to ``part_chars`` produces one row, marked ``is_whole``. A longer one
    produces several rows numbered by ``part``; summing their counts and concatenating their audits
    and messages gives the same result. A task needs memory for one part or one turn, whichever is
    larger.

    Null roles and texts are treated as empty, repeated rows count as duplicates, and rows with a
    null ``conv_id`` form one conversation. Empty input returns no rows. Other columns are ignored.
    """
    if min(costs) < 0 or costs.insert == 0:
        raise InputError(
            "No edit may have a negative cost, and inserts may not be free"
        )
    search_results = _map_partition_rows(
        _sort_and_flag_turns(conversations),
        lambda rows: _run_forward_pass(rows, costs, part_chars),
        _SEARCH_RESULT_SCHEMA,
    )
    parts = write_parquet(
        search_results, new_scratch_path(conversations.sparkSession, "conversations")
    )
    multi_part = _repair_spilled(parts.where("NOT is_whole"), costs)
    messages = F.arrays_zip("turns", "roles", "texts")
    return multi_part.union(parts.where("is_whole").select(multi_part.columns)).select(
        F.col("conv_id").cast(conversations.select("conv_id").schema[0].dataType),
        "part",
        "is_whole",
        *COUNT_COLUMNS,
        "audit",
        messages.cast("array<struct<turn: long, role: string, text: string>>").alias(
            "messages"
        ),
    )


def _aggregate_parts(parts: Iterator[dict]) -> Iterator[dict]:
    for conv_id, sorted_parts in groupby(parts, itemgetter("conv_id")):
        totals, audits, digest, separator = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            "",
        )
        for part in sorted_parts:
            totals = {name: total + part[name] for name, total in totals.items()}
            audits.append(part["audit"])
            if part["transcript"]:
                digest.update((separator + part["transcript"]).encode())
                separator = "\n"
        audit = "".join(audits)
        sha256 = digest.hexdigest()
        yield dict(totals, conv_id=conv_id, audit=audit, repaired_sha256=sha256)


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """Return each conversation's counts, audit and the SHA-256 of its ``role:text`` lines.

    The digest is sequential, so all parts of a multi-part conversation stream through one task.
    """
    lines = F.transform(
        "messages", lambda message: F.concat_ws(":", message.role, message.text)
    )
    parts = repaired.withColumn("transcript", F.array_join(lines, "\n")).drop(
        "messages"
    )
    single_part_summaries = parts.where("is_whole").select(
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        F.sha2("transcript", 256).alias("repaired_sha256"),
    )
    multi_part = parts.where("NOT is_whole").withColumn(
        "conv_id", F.col("conv_id").cast("string")
    )
    multi_part_summaries = _map_partition_rows(
        multi_part.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        _aggregate_parts,
        f"conv_id string, {_COUNTS_SCHEMA}, audit string, repaired_sha256 string",
    )
    return single_part_summaries.union(
        conform_to_schema(
            multi_part_summaries, single_part_summaries.schema, "summaries"
        )
    )
