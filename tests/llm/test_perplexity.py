"""Tests for the Gibbs sampler against exact posteriors and for Pitman-Yor language model scores.

Customers, tables and seating are the standard Chinese restaurant process terms.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from convolytics.llm import queries
from convolytics.llm.perplexity import PitmanYor, score_documents
from convolytics.llm.seating import TABLES_PER_CHUNK, init_seating, resample_seating
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    assign_fold,
    read_sample_texts,
)

COUNT_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
SHORT_CHAIN = PitmanYor(burn_in=0, samples=2, tables_at_once=7)


@pytest.mark.parametrize(
    ("customers", "opening", "discount"), [(6, 0.7, 0.8), (9, 3.0, 0.3)]
)
def test_resampling_converges_to_exact_table_count_distribution(
    customers, opening, discount
):
    # Compute the weight of each table count with the generalized Stirling number recurrence.
    weights = np.eye(customers + 1)[0]
    for n_seated in range(customers):
        existing_table_weights = np.maximum(
            n_seated - discount * np.arange(customers + 1), 0
        )
        weights = weights * existing_table_weights + opening * np.roll(weights, 1)

    customer_counts = np.full(20_000, customers)
    rng = np.random.default_rng(0)
    seating = init_seating(customer_counts, discount)
    for _ in range(120):
        seating = resample_seating(seating, customer_counts, opening, discount, rng)
    frequencies = np.bincount(seating.tables, minlength=customers + 1) / len(
        customer_counts
    )
    np.testing.assert_allclose(frequencies, weights / weights.sum(), atol=0.012)


def test_frequent_bigram_table_counts_are_independent_of_chunk_size():
    def sample_log_table_counts(seed, tables_per_chunk):
        customers = np.array([3, 20_000, 0, 5])
        rng = np.random.default_rng(seed)
        seating = init_seating(customers, 0.8)
        history = []
        for _ in range(8):
            seating = resample_seating(
                seating, customers, 300.0, 0.8, rng, tables_per_chunk
            )
            history.append(np.log(seating.tables[1]))
        return history

    unchunked = np.array(
        [sample_log_table_counts(seed, TABLES_PER_CHUNK) for seed in range(80)]
    )
    chunked = np.array([sample_log_table_counts(seed, 200) for seed in range(80, 160)])
    standard_error = np.sqrt((unchunked.var(axis=0) + chunked.var(axis=0)) / 80)
    assert (
        np.abs(unchunked.mean(axis=0) - chunked.mean(axis=0)) < 4 * standard_error
    ).all()
    assert standard_error.max() < 0.01


def test_seating_state_stays_compact_for_very_frequent_bigram():
    customers = np.array([30_000_000])
    rng = np.random.default_rng(0)
    seating = resample_seating(
        init_seating(customers, 0.8), customers, 1e6, 0.8, rng, 100_000
    )
    assert seating.tables[0] > 900_000 and len(seating.sizes) < 500


@pytest.mark.parametrize("tables_at_once", [TABLES_PER_CHUNK, 37])
def test_resampling_tracks_changing_customer_counts(tables_at_once):
    rng = np.random.default_rng(0)
    seating = init_seating(rng.integers(0, 40, 500), 0.5)
    for _ in range(10):
        customers = rng.integers(0, 40, 500)
        seating = resample_seating(seating, customers, 0.4, 0.5, rng, tables_at_once)
        assert (seating.customers() == customers).all() and seating.sizes.min() > 0


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir
):
    expected = brute_force.unigram_scores(
        read_sample_texts(sample_dir), lambda i: assign_fold(i, 7) == 2
    )
    result_df = queries.document_perplexity(spark, sample_dir)
    assert_same_rows(
        result_df.select(COUNT_COLUMNS), [(i, *row) for i, row in expected.items()]
    )
    held_out_pdf = result_df.where("held_out").toPandas()
    assert set(held_out_pdf.doc_id) == {i for i in expected if assign_fold(i, 7) == 2}
    assert (held_out_pdf.score > held_out_pdf.base_score).mean() > 0.9


def test_probability_mass_is_bounded_and_edge_case_texts_are_scored(spark):
    train_texts = dict(enumerate(["a b c", "a b", "a b c a b", "c", None] * 9))
    eval_texts = [
        "",
        "?",
        "a",
        "b",
        "c",
        "a ?",
        "b ?",
        "c ?",
        "? a ?",
        "? b ?",
        "? c ?",
        "? ?",
    ]
    eval_texts += ["a b c", "c b a", "a b " * 100_000, *EDGE_CASE_TEXTS]
    texts = train_texts | dict(enumerate(eval_texts, 100))
    docs_df = make_corpus(spark, texts, (0, texts[0]), (None, "a"))
    result_df = score_documents(
        docs_df, F.col("doc_id") >= 100, SHORT_CHAIN, block_bytes=20_000
    )
    expected = brute_force.unigram_scores(texts, lambda doc_id: doc_id >= 100)
    assert_same_rows(
        result_df.select(COUNT_COLUMNS), [(i, *row) for i, row in expected.items()]
    )

    scores = result_df.toPandas().set_index("doc_id").score
    assert np.isfinite(scores).all() and (scores < 0).all()
    probabilities = {texts[doc_id]: 10**score for doc_id, score in scores.items()}
    assert probabilities["a b c"] > 10 * probabilities["c b a"]
    assert 0.3 < sum(probabilities[text] for text in eval_texts[:14]) < 1


def test_scores_match_closed_form_when_seating_is_unique(spark):
    model = PitmanYor(0.5, 1.0, 0.25, 2.0, burn_in=0, samples=1)
    docs_df = make_corpus(spark, {1: "a b", 2: "b unseen"})
    p_unseen = (2 + 0.25 * 3) / 4 / (2 + 3)
    p_seen = (1 - 0.25) / (2 + 3) + p_unseen
    discounted_bigram = (1 - 0.5) / (1 + 1)
    backoff = (1 + 0.5) / (1 + 1)
    probabilities = [
        (discounted_bigram + backoff * p_seen) ** 3,
        backoff * p_seen * backoff * p_unseen * p_seen,
    ]
    result_df = score_documents(docs_df, F.col("doc_id") == 2, model)
    expected = [(i, np.log10(p), p ** (-1 / 3)) for i, p in enumerate(probabilities, 1)]
    assert_same_rows(result_df.select("doc_id", "score", "perplexity"), expected)


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    result_df = score_documents(
        make_corpus(spark, {1: "a b"}), F.lit(True), PitmanYor(burn_in=0, samples=1)
    )
    assert_same_rows(result_df, [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)])
