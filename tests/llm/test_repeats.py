"""Tests for suffix arrays, and for repeated-span removal against a brute-force window scan."""

import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from convolytics.llm import queries
from convolytics.llm.repeats import remove_repeats
from convolytics.llm.suffixes import build_suffix_array
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    prose,
    read_sample_texts,
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([1, 1, 2, 2**30]), min_size=1, max_size=90),
    st.integers(1, 99),
)
def test_suffixes_are_sorted_to_the_given_depth(symbols, depth):
    suffix_array = build_suffix_array(np.array(symbols), depth).tolist()
    assert sorted(suffix_array) == list(range(len(symbols)))
    prefixes = [symbols[start : start + depth] for start in suffix_array]
    assert prefixes == sorted(prefixes)


def test_query_matches_brute_force_and_shuffles_texts_once(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    expected = []
    for doc_id, (spans, kept_bytes) in brute_force.remove_repeated_spans(
        texts, 100
    ).items():
        size = len(texts[doc_id].encode())
        removed_size = sum(end - start for start, end in spans)
        expected.append(
            (doc_id, size, removed_size, len(spans), sha256(kept_bytes).hexdigest())
        )
    result_df = queries.repeated_passages(spark, sample_dir)
    assert_same_rows(result_df, expected)
    assert get_physical_plan(result_df).count("ReusedExchange") == 2


@pytest.mark.parametrize(
    ("length", "crowd"), [(100, 10_000), (100, 3), (13, 20), (2, 10_000)]
)
def test_edge_case_texts_match_brute_force_across_many_shards(spark, length, crowd):
    passage = " ".join(prose(1, 60))
    rng = random.Random(2)
    values = [
        *EDGE_CASE_TEXTS * 2,
        *(f"{' '.join(prose(seed, 20))} {passage} {seed}" for seed in range(10, 40)),
        *(replace_random_words(prose(3, 200), seed, 3) for seed in range(5)),
        *("".join(rng.choices("ab", [30, 1], k=400)) for _ in range(10)),
        *(passage[:size] for size in (50, 99, 100, 101)),
        passage[50:120],
        " ".join(prose(4, 15_000) + prose(4, 40)),
        "z" * 70_000,
    ]
    texts = dict(zip(rng.sample(range(-50, 500), len(values)), values))
    docs_df = make_corpus(spark, texts, (None, passage), *list(texts.items())[:25])
    result_df = remove_repeats(docs_df, length, crowded_anchor=crowd, block_bytes=9_000)
    rows = collect_rows(result_df.select("doc_id", "spans.start", "spans.end", "kept"))
    assert len(rows) == len(texts)
    by_id = {
        doc_id: (list(zip(starts, ends)), kept_bytes)
        for doc_id, starts, ends, kept_bytes in rows
    }
    assert by_id == brute_force.remove_repeated_spans(texts, length)


def test_text_drops_partially_removed_multibyte_characters(spark):
    texts = {1: "éabcdeñ", 2: "xũabcdeöy", 3: None}
    result_df = remove_repeats(make_corpus(spark, texts), 5).select(
        "doc_id", "kept", "text"
    )
    expected = [
        (1, texts[1].encode(), texts[1]),
        (2, b"x\xc5\xb6y", "xy"),
        (3, b"", None),
    ]
    assert_same_rows(result_df, expected)
