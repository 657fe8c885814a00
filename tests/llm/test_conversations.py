"""Test conversation repair against brute-force alignment. All chat turns are synthetic."""

import random
from collections import defaultdict
from itertools import product

import pytest

from convolytics.errors import InputError
from convolytics.llm.conversations import (
    PART_CHARS,
    repair_conversations,
    summarise_repairs,
)
from convolytics.llm.turn_edits import (
    INITIAL_FRONTIER,
    EditCosts,
    EditSearch,
    encode_turn_kind,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import table, with_conflicting_columns

ROLES = ["system", "user", "user", "assistant", "assistant", "admin", "User", "", None]
TEXTS = ["Yes.", "No!\n", "Why? \t", "cut of", "", " \r", None, "é.\xa0"]


def make_turns_df(spark, rows):
    df = with_conflicting_columns(table(spark, "conversations", rows))
    return df.selectExpr("*", "1 AS fault", "2 AS part", "3 AS cost")


def make_random_rows(seed, num_conversations):
    rng = random.Random(seed)
    return [
        (
            conv_id,
            rng.choice([None, 2**60 + 1, *range(14)]),
            rng.choice(ROLES),
            rng.choice([rng.choice(TEXTS), f"Line {rng.random()}."]),
        )
        for conv_id in [None, 2**60 + 1, *range(num_conversations)]
        for _ in range(rng.randint(1, 12))
    ]


def expected_repairs(rows, costs=EditCosts()):
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    return {
        key: brute_force.repair_conversation(group, costs)
        for key, group in grouped.items()
    }


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(7, 2, 1, 5)]
)
def test_edit_search_matches_brute_force_on_all_short_conversations(costs):
    search = EditSearch(costs)
    turn_kinds = [(role, "{}.") for role in "suat"] + [
        ("u", "{}"),
        ("a", "{}"),
        ("u", ""),
    ]
    for length in range(5):
        for turns in product(turn_kinds, repeat=length):
            rows = [(n, role, text.format(n)) for n, (role, text) in enumerate(turns)]
            frontier, backpointers = INITIAL_FRONTIER, b""
            for (_, role, _), error in zip(rows, brute_force.find_turn_errors(rows)):
                frontier, step = search.advance(frontier, encode_turn_kind(role, error))
                backpointers += step
            state, trailing_inserts = search.conclude(frontier)
            _, cost, audit = search.trace(backpointers, state)
            actual = (
                cost + costs.insert * len(trailing_inserts),
                audit + trailing_inserts,
            )
            assert actual == brute_force.repair_conversation(rows, costs)[0][-2:]


@pytest.mark.parametrize(
    ("batch_rows", "part_chars"), [(10_000, PART_CHARS), (3, 500), (7, 1)]
)
def test_repairs_are_independent_of_batch_and_part_size(
    spark, configure, batch_rows, part_chars
):
    rows = make_random_rows(batch_rows, 60)
    rows += rows[::9]
    df = make_turns_df(spark, rows)
    expected = expected_repairs(rows)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    repaired = repair_conversations(df, part_chars=part_chars)

    messages = defaultdict(list)
    for part in repaired.orderBy("part").collect():
        messages[part.conv_id] += map(tuple, part.messages)
    assert messages == {key: turns for key, (_, turns) in expected.items()}
    digest = brute_force.transcript_digest
    summaries = [
        (key, *metrics, digest(turns)) for key, (metrics, turns) in expected.items()
    ]
    assert_same_rows(summarise_repairs(repaired), summaries)


@pytest.mark.parametrize("length", [30_000, 30_001])
def test_first_edit_depends_on_last_turn_of_long_conversation(spark, length):
    user_turns_df = spark.range(length).selectExpr(
        "7 AS conv_id", "id AS turn", "'user' AS role", "concat(id, '.') AS text"
    )
    repaired = repair_conversations(user_turns_df, part_chars=200_000)
    sizes = [size for (size,) in collect_rows(repaired.selectExpr("size(messages)"))]
    assert len(sizes) > 25 and max(sizes) < 1_010
    (summary,) = summarise_repairs(repaired).collect()
    short_conversation = [(n, "user", f"{n}.") for n in range(6 + length % 2)]
    (*_, cost, audit), _ = brute_force.repair_conversation(short_conversation)
    assert (summary.cost, summary.audit) == (cost + 3 * 14_997, audit + "KR" * 14_997)


def test_repaired_conversation_needs_no_further_edits(spark):
    rows = [
        (1, 0, "user", "Hi."),
        (1, 1, "user", "x" * 5_000_000 + "."),
        (1, 2, "user", "Hi."),
    ]
    (summary,) = summarise_repairs(
        first_pass := repair_conversations(make_turns_df(spark, rows))
    ).collect()
    assert (summary.audit, summary.duplicate, summary.illegal, summary.cost) == (
        "KRD",
        1,
        2,
        7,
    )
    second_pass = repair_conversations(
        first_pass.selectExpr("conv_id", "inline(messages)")
    )
    (second_summary,) = summarise_repairs(second_pass).collect()
    assert (
        second_summary.audit,
        second_summary.cost,
        second_summary.repaired_sha256,
    ) == ("KK", 0, summary.repaired_sha256)


def test_empty_input_returns_no_rows_and_zero_insert_cost_raises(spark):
    assert (
        summarise_repairs(repair_conversations(make_turns_df(spark, []))).count() == 0
    )
    with pytest.raises(InputError):
        repair_conversations(make_turns_df(spark, []), EditCosts(insert=0))
