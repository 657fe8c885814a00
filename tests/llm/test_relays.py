"""Tests that relay routing reduces the number of shuffled messages without changing results."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from convolytics.llm import jaccard, shards
from convolytics.llm.perplexity import PitmanYor, score_documents
from convolytics.llm.repeats import remove_repeats
from convolytics.llm.shards import Shard
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, replace_random_words, prose

TEXTS = dict(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            *(replace_random_words(prose(n % 9, 150), n, n % 5) for n in range(60)),
        ]
    )
)


def group_by_key(messages, key_fn):
    indices_by_key = {}
    for index, message in enumerate(messages.drop_columns("payload").to_pylist()):
        indices_by_key.setdefault(key_fn(message), []).append(index)
    return {
        key: messages.take(indices[::-1]) for key, indices in indices_by_key.items()
    }


def forward_via_relays(sent, group_size):
    relays = group_by_key(
        sent, lambda m: (m["topic"], m["sender"] // group_size * group_size, m["shard"])
    )
    return pa.concat_tables(
        shards.relay_messages(*key, messages) for key, messages in relays.items()
    )


@pytest.fixture
def use_relays(spark, monkeypatch):
    """Split the test corpus into many blocks and return a function that enables relays."""
    monkeypatch.setattr(shards, "_MIN_SHARD_BYTES", 1_000)

    def enable_relays():
        monkeypatch.setattr(shards, "DIRECT_BLOCKS", 1)
        assert shards.DocumentBlocks(make_corpus(spark, TEXTS)).exchange.district == 5

    return enable_relays


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 9), st.integers(65_530, 65_540), st.binary()),
        min_size=1,
    ),
    st.integers(2, 12),
)
def test_records_are_delivered_intact_in_sender_order(records, group_size):
    sent = []
    for sender in {record[0] for record in records}:
        _, targets, values = zip(*(record for record in records if record[0] == sender))
        values = pa.array(values, pa.large_binary())
        sent.append(
            Shard(sender, None, group_size).deal("note", np.array(targets), values)
        )

    received = []
    messages_by_shard = group_by_key(
        forward_via_relays(pa.concat_tables(sent), group_size), lambda m: m["shard"]
    )
    for target in sorted(messages_by_shard):
        senders, (values,) = Shard(
            target, messages_by_shard[target], group_size
        ).receive("note")
        received += [
            (s, target, value) for s, value in zip(senders.tolist(), values.to_pylist())
        ]
    assert received == sorted(records, key=lambda record: (record[1], record[0]))


def test_messages_per_shard_scale_with_sqrt_of_shard_count():
    shard_ids = np.arange(400)
    sent = pa.concat_tables(
        Shard(n, None, 20).deal("note", shard_ids, shard_ids) for n in shard_ids
    )
    assert len(sent) == len(forward_via_relays(sent, 20)) == 400 * 20


def test_near_duplicates_match_brute_force_with_relays(spark, use_relays):
    use_relays()
    result_df = jaccard.cluster_near_duplicates(make_corpus(spark, TEXTS))
    assert_same_rows(result_df, brute_force.jaccard_classes(TEXTS, 5, 0.8))


def test_remove_repeats_matches_brute_force_with_relays(spark, use_relays):
    use_relays()
    result_df = remove_repeats(
        make_corpus(spark, TEXTS), crowded_anchor=5, block_bytes=1_000
    )
    expected = brute_force.remove_repeated_spans(TEXTS, 100)
    assert_same_rows(
        result_df.select("doc_id", "kept"), [(i, k) for i, (_, k) in expected.items()]
    )


def test_sampled_model_scores_are_unchanged_by_relays(spark, use_relays):
    def compute_scores():
        model = PitmanYor(burn_in=0, samples=1, tables_at_once=3)
        return sorted(
            collect_rows(
                score_documents(make_corpus(spark, TEXTS), F.col("doc_id") > 50, model)
            )
        )

    direct_scores = compute_scores()
    use_relays()
    assert compute_scores() == direct_scores
