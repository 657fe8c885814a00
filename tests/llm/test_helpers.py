"""Tests for array helpers, tokenization, shard messaging, scratch tables and connected components."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from convolytics.llm import arrays, texts
from convolytics.llm.scratch import Scratch
from convolytics.operators.components import connected_components
from convolytics.llm.shards import Shard
from convolytics.sources.tables import create_literal_df
from tests.comparing import collect_rows
from tests.llm import brute_force


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(2**63, 2**63 + 9)))
def test_stable_argsort_matches_numpy(values):
    keys = np.array(values, np.uint64)
    assert (
        arrays.stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()
    )


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aA9_ \t\x00é 😀.", max_size=30), max_size=6))
def test_tokens_and_hashes_match_regex_tokenization(values):
    patterns = {
        texts.NON_SPACE: brute_force.WHITESPACE_TOKEN_PATTERN,
        texts.ALPHANUMERIC: brute_force.ALPHANUMERIC_TOKEN_PATTERN,
    }
    for alphabet, pattern in patterns.items():
        expected = [brute_force.words(value, pattern) for value in values]
        words = texts.split_words(pa.array(values, pa.string()), alphabet)
        tokens = words.spell(np.arange(len(words.starts))).to_pylist()
        hashes = words.hashes()
        assert words.counts.tolist() == list(map(len, expected))
        assert tokens == [token for doc_tokens in expected for token in doc_tokens]
        assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(-(2**63), 2**63 - 1)), min_size=1)
)
def test_shard_responses_preserve_request_order(records):
    targets, values = np.array(records).T
    requests = Shard(7).deal("ask", targets, values, values / 3, values > 0)
    responses = []
    for row_index, shard_id in enumerate(requests["shard"].to_pylist()):
        shard = Shard(shard_id, requests.slice(row_index, 1))
        senders, columns = shard.receive("ask")
        responses.insert(0, shard.deal("echo", senders, *columns))
    echoed_columns = Shard(7, pa.concat_tables(responses)).answers("echo", targets)
    assert all(map(np.array_equal, echoed_columns, [values, values / 3, values > 0]))


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), Scratch(spark) as scratch:
        stored_df = scratch.store(spark.range(3))
        table_dir = Path(stored_df.inputFiles()[0].removeprefix("file://")).parent
        assert table_dir.exists() and stored_df.count() == 3
        raise ZeroDivisionError
    assert not table_dir.exists() and table_dir.parent.exists()


@pytest.mark.parametrize("edges_per_task", [1_000, 25])
def test_connected_components_of_chain_star_and_isolated_pair(spark, edges_per_task):
    chain = random.Random(0).sample(range(-25, 25), 50)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (60, 61),
        (61, 60),
    ]
    with Scratch(spark) as scratch:
        edges_df = create_literal_df(spark, edges, "a long, b long")
        actual = collect_rows(
            connected_components(edges_df, scratch.store, edges_per_task)
        )
    nodes = {node for edge in edges for node in edge}
    assert sorted(actual) == sorted(brute_force.components(nodes, edges).items())
