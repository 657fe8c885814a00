"""Test distributed suffix ranking and repeat removal against naive sorting and a sliding-window scan."""

import random

import pytest

from convolytics.llm.difference_cover import rank_suffixes, remove_repeats_globally
from convolytics.sources.tables import create_literal_df
from tests.comparing import collect_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, replace_random_words, prose


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize(("size", "depth"), [(1, 5), (200, 7), (30, 30)])
def test_suffix_ranks_match_prefix_sort_order(spark, size, depth):
    symbols = random.Random(size).choices([1, 1, 2, 2**40], k=size)
    symbols_df = create_literal_df(spark, enumerate(symbols), "pos long, symbol long")
    ranks = dict(collect_rows(rank_suffixes(symbols_df, depth)))
    prefixes = [symbols[start : start + depth] for start in range(size)]
    assert sorted(ranks) == list(range(size))
    for start, prefix in enumerate(prefixes):
        num_smaller = sum(other < prefix for other in prefixes)
        assert num_smaller < ranks[start] <= num_smaller + prefixes.count(prefix)


def test_removed_spans_match_brute_force_on_edge_cases(spark):
    passage = " ".join(prose(1, 40))
    rng = random.Random(2)
    values = [
        *EDGE_CASE_TEXTS * 2,
        *(f"{' '.join(prose(seed, 9))} {passage} {seed}" for seed in range(10, 16)),
        *(replace_random_words(prose(3, 120), seed, 2) for seed in range(3)),
        *("".join(rng.choices("ab", [30, 1], k=300)) for _ in range(4)),
        *(passage[:size] for size in (50, 99, 100, 101)),
        "z" * 4_000,
    ]
    texts = dict(zip(rng.sample(range(-50, 500), len(values)), values))
    texts |= {600: passage[:60], 601: passage[60:120]}
    result = remove_repeats_globally(
        make_corpus(spark, texts, (None, passage), *texts.items())
    )
    rows = collect_rows(result.select("doc_id", "spans.start", "spans.end", "kept"))
    assert len(rows) == len(texts)
    by_id = {
        doc_id: (list(zip(starts, ends)), remaining)
        for doc_id, starts, ends, remaining in rows
    }
    assert by_id == brute_force.remove_repeated_spans(texts, 100)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats_globally(make_corpus(spark, {})).count() == 0
