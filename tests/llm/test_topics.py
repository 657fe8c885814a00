"""Tests for topic assignment on synthetic corpora with known topics."""

import random
from itertools import permutations

import pandas as pd
import pytest

from convolytics.llm.topics import assign_topics
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import make_corpus, prose


def make_synthetic_topics(topic_weights, count):
    """Return true topic labels and synthetic texts, with 2/3 of words from a shared vocabulary."""
    rng = random.Random(0)
    shared_words = prose(99, 2_000)
    topic_words = [prose(seed, 400) for seed in range(len(topic_weights))]
    labels = rng.choices(range(len(topic_weights)), topic_weights, k=count)
    texts = [
        rng.choices(shared_words, k=80) + rng.choices(topic_words[label], k=40)
        for label in labels
    ]
    return labels, dict(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize("shares", [[1, 1], [8, 4, 3, 2, 2, 2, 1, 1]])
def test_separates_synthetic_topics(spark, shares):
    true_labels, texts = make_synthetic_topics(shares, 2_000)
    result_pdf = (
        assign_topics(make_corpus(spark, texts)).toPandas().sort_values("doc_id")
    )
    contingency = pd.crosstab(result_pdf.topic.to_numpy(), pd.Series(true_labels))
    assert contingency.max(axis=1).sum() >= 0.95 * len(texts)
    assert contingency.sum(axis=1).idxmax() == 0


@pytest.mark.parametrize(("least_size", "count"), [(0.25, 1), (0, 2)])
def test_duplicate_cluster_below_min_size_is_not_a_topic(spark, least_size, count):
    texts = {
        i: "cheap pills" if i % 4 == 0 else " ".join(prose(1, 50)) for i in range(20)
    }
    result_df = assign_topics(
        make_corpus(spark, texts), passes=1, least_size=least_size
    )
    assert_same_rows(
        result_df.select("topic").distinct(), [(topic,) for topic in range(count)]
    )


def test_topics_are_independent_of_partitioning(spark):
    docs_df = make_corpus(spark, make_synthetic_topics([1], 300)[1])
    expected = collect_rows(assign_topics(docs_df.coalesce(1), passes=1))
    assert_same_rows(assign_topics(docs_df.repartition(7), passes=1), expected)


def test_word_order_is_ignored_and_docs_without_words_get_null_topic(spark):
    texts = [
        *map(" ".join, permutations(["apples", "bananas", "cherries"])),
        None,
        "",
        "?!",
    ]
    result_df = assign_topics(make_corpus(spark, dict(enumerate(texts))), topics=1_000)
    assert_same_rows(
        result_df, [(i, 3, 0) if i < 6 else (i, 0, None) for i in range(9)]
    )


@pytest.mark.parametrize("texts", [{}, {1: None}])
def test_corpus_without_words_has_no_topics(spark, texts):
    assert_same_rows(
        assign_topics(make_corpus(spark, texts)), [(i, 0, None) for i in texts]
    )
