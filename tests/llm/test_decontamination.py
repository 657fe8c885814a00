"""Test the multi-pattern search against a brute-force n-gram lookup."""

import random
from hashlib import sha256

import pytest

from convolytics.llm import queries
from convolytics.llm.decontamination import find_contamination
from tests.building import read_rows
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    prose,
    read_sample_texts,
    table,
)


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    items = [
        (row["item_id"], row["text"]) for row in read_rows(sample_dir, "benchmark")
    ]
    reference = brute_force.contamination(read_sample_texts(sample_dir), items, 10)
    expected = [
        (
            doc_id,
            num_words,
            len(hits),
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, (num_words, hits, ids) in reference.items()
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, sample_dir), expected)


@pytest.mark.parametrize("part_bytes", [1 << 20, 400])
def test_handles_short_duplicate_and_overlapping_items(spark, part_bytes):
    question, rng = prose(1, 25), random.Random(0)
    items = [
        *[("9", " ".join(question))] * 2,
        ("10", ", ".join(question[5:15]).upper()),
        (None, "É É"),
        *((f"odd{index}", text) for index, text in enumerate(EDGE_CASE_TEXTS)),
        *((f"xy{size}", " ".join(rng.choices("xy", k=size))) for size in range(2, 16)),
    ]
    values = [
        *EDGE_CASE_TEXTS,
        "É É!",
        *(
            " ".join(question[a:b])
            for a, b in [(0, 9), (9, 18), (0, 10), (15, 25), (3, 20)]
        ),
        *(" ".join(rng.choices("xy", k=size)) for size in range(0, 200, 9)),
        " ".join(prose(2, 100_000) + question),
    ]
    texts = dict(enumerate(values))
    docs = make_corpus(spark, texts, (12, texts[12]))
    benchmark = table(spark, "benchmark", items)
    result = collect_rows(find_contamination(docs, benchmark, part_bytes=part_bytes))
    assert len(result) == len(texts)
    assert {row[0]: row[1:] for row in result} == brute_force.contamination(
        texts, items, 10
    )


def test_empty_benchmark_produces_no_matches(spark):
    result = find_contamination(
        make_corpus(spark, {1: "a b", None: "c"}), table(spark, "benchmark", [])
    )
    assert_same_rows(result, [(1, 2, [], []), (None, 1, [], [])])
