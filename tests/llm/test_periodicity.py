"""Tests for periodic run detection against a brute-force search over all periods and positions."""

import random
import re
from fractions import Fraction

import numpy as np
import pytest

from convolytics.errors import InputError
from convolytics.llm import arrays, synchronising
from convolytics.llm.periodicity import collapse_runs, most_repeated_run
from tests.comparing import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, prose


def make_nested_repeats(rng, depth):
    """Generate nested repeats over a small alphabet, some ending one symbol short of a full period."""
    if depth == 0:
        return rng.choices(range(3), k=rng.randint(1, 5))
    unit = [
        s
        for _ in range(rng.randint(1, 2))
        for s in make_nested_repeats(rng, rng.randrange(depth))
    ]
    return (unit * 6)[
        : len(unit) * rng.randint(3, 5) + rng.choice([-1, 0, 0, 1, len(unit) - 1])
    ]


def find_runs(sequences, repeats=4):
    lengths = np.array([len(sequence) + 2 for sequence in sequences])
    offsets = arrays.lengths_to_offsets(lengths)
    symbols = np.concatenate(
        [[-2 * n - 1, *s, -2 * n - 2] for n, s in enumerate(sequences)]
    )
    runs_by_sequence = [[] for _ in sequences]
    for start, end, period in zip(*synchronising.find_runs(symbols, lengths, repeats)):
        sequence_index = np.searchsorted(offsets, start, "right") - 1
        runs_by_sequence[sequence_index].append(
            (start - offsets[sequence_index] - 1, end - start, period)
        )
    return runs_by_sequence


@pytest.mark.parametrize("repeats", [4, 5])
def test_finds_all_nested_and_overlapping_runs(repeats):
    rng = random.Random(repeats)
    sequences = [
        make_nested_repeats(rng, n % 4) + make_nested_repeats(rng, n % 3)
        for n in range(600)
    ]
    expected = [
        brute_force.find_periodic_runs(sequence, repeats, 1) for sequence in sequences
    ]
    assert max(period for runs in expected for _, _, period in runs) > 128
    assert find_runs(sequences, repeats) == expected


def test_detects_every_period_at_four_repeats_but_not_fewer():
    periods = [*range(1, 140), 255, 256, 257, 1_023, 1_024, 20_000]
    exact_repeats = [[*range(period)] * 4 for period in periods]
    nearly_constant = [([0] * (period - 1) + [1]) * 4 for period in periods]
    for period, exact_runs, nearly_constant_runs in zip(
        periods, find_runs(exact_repeats), find_runs(nearly_constant)
    ):
        assert exact_runs == [(0, 4 * period, period)]
        assert exact_runs[0] in nearly_constant_runs
    assert not any(find_runs([sequence[:-1] for sequence in exact_repeats]))


def test_detects_long_periods_from_sparse_synchronising_positions(monkeypatch):
    positions_by_scale = {}
    original_positions_fn = synchronising.synchronising_positions

    def positions_spy(hashes, scale, periodic):
        positions_by_scale[scale] = original_positions_fn(hashes, scale, periodic)
        return positions_by_scale[scale]

    sequence = [*range(20_000), *[7] * 20_000, *[*range(100)] * 200]
    monkeypatch.setattr(synchronising, "synchronising_positions", positions_spy)
    assert find_runs([sequence]) == [[(20_000, 20_000, 1), (40_000, 20_000, 100)]]
    # Expect two positions per `scale` symbols, plus about ln(scale) at each end of a periodic run.
    for scale, positions in positions_by_scale.items():
        assert len(positions) < 1.6 * (2 * len(sequence) / scale + 4 * np.log(scale))
    monkeypatch.setattr(
        synchronising, "synchronising_positions", lambda *_: np.empty(0, int)
    )
    assert find_runs([sequence]) == [[(20_000, 20_000, 1)]]


def test_collapse_runs_matches_brute_force(spark):
    rng = random.Random(0)
    vocabulary = ["ha", "Ha", "é\xa0😀"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "a b " * 6 + "c " * 6,
        "x x x",
        "x x x",
    ]
    for i in range(60):
        repeated_words = [
            vocabulary[symbol] for symbol in make_nested_repeats(rng, i % 4)
        ]
        words = prose(i, i) + repeated_words + prose(1, i % 3)
        texts.append(rng.choice(" \n\v").join(words))
    rows = [*enumerate(texts), (None, "b " * 9), (8, texts[8])]
    result_df = collapse_runs(
        make_corpus(spark, {}, *rows).selectExpr("*", "1 AS runs", "2 AS collapsed")
    )

    expected = []
    for doc_id, text in rows:
        tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_force.find_periodic_runs(tokens)
        top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
        expected.append(
            (doc_id, len(tokens), runs, brute_force.collapsed(tokens, runs), top_run)
        )
    assert result_df.withColumn("top", most_repeated_run("runs")).collect() == expected
    assert "Exchange" not in get_physical_plan(result_df)


def test_handles_very_long_run_and_empty_table(spark):
    passage = " ".join(f"w{i}" for i in range(100_003))
    (row,) = collapse_runs(
        make_corpus(spark, {1: "start " + f"{passage} " * 5})
    ).collect()
    assert (row.runs, row.collapsed) == ([(1, 500_015, 100_003)], f"start {passage}")
    assert collapse_runs(make_corpus(spark, {})).count() == 0
    with pytest.raises(InputError):
        collapse_runs(make_corpus(spark, {}), min_repeats=3)
