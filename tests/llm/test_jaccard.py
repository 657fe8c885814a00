"""Tests for the grouped prefix-filter similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from convolytics.llm import arrays, bitmaps, jaccard, queries
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    prose,
    read_sample_texts,
)


def make_adversarial_texts():
    """Return texts that stress the similarity join, keyed by document ID.

    Covers edge cases, a dense cluster near the threshold, a chain of overlapping texts,
    a pair exactly at the threshold and a tiny vocabulary.
    """
    cluster_words = prose(1, 150)
    chain_words = prose(2, 200)
    threshold_words = prose(3, 24)
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(replace_random_words(cluster_words, seed, seed % 5) for seed in range(60)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 100, 9)),
        *(" ".join(threshold_words[:length]) for length in (24, 20, 16)),
        *(" ".join(rng.choices("xy", k=rng.randint(1, 70))) for _ in range(60)),
        *(" ".join(cluster_words[:60] + prose(seed, 30)) for seed in range(10, 30)),
    ]
    return dict(zip(rng.sample(range(-99, 999), len(texts)), texts))


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    expected = brute_force.jaccard_classes(read_sample_texts(sample_dir), 4, 0.85)
    assert_same_rows(queries.near_duplicate_classes(spark, sample_dir), expected)


@pytest.mark.parametrize("screened_packs", [1, 10])
def test_clusters_are_exact_when_large_groups_are_split_into_batches(
    spark, monkeypatch, screened_packs
):
    monkeypatch.setattr(jaccard, "_SCREENED_PACKS", screened_packs)
    texts = make_adversarial_texts()
    docs_df = make_corpus(spark, texts, (None, "no id"), *list(texts.items())[20:25])
    result_df = jaccard.cluster_near_duplicates(docs_df, pack_shingles=5_000)
    assert_same_rows(result_df, brute_force.jaccard_classes(texts, 5, 0.8))


def test_pairs_and_membership_cover_all_similar_pairs(spark):
    texts = make_adversarial_texts()
    pairs_df, membership_df = jaccard.find_similar_pairs(
        make_corpus(spark, texts), pack_shingles=9_000
    )
    shingles, similar_pairs = brute_force.find_jaccard_pairs(texts, 5, 0.8)
    representatives = dict(
        collect_rows(membership_df.select("doc_id", "representative"))
    )
    assert set(representatives) == set(texts) and all(
        shingles[i] == shingles[representatives[i]] for i in texts
    )
    representative_pairs = {
        tuple(sorted((representatives[a], representatives[b])))
        for a, b in similar_pairs
        if shingles[a] != shingles[b]
    }
    expected = [
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in representative_pairs
    ]
    assert 0.8 in {row[2] for row in expected}
    assert_same_rows(pairs_df, expected)


def test_compares_very_long_texts_without_truncation(spark):
    words = prose(5, 60_000)
    different_end = words[:50_000] + prose(6, 10_000)
    texts = {
        1: " ".join(words),
        2: replace_random_words(words, 0, 20),
        3: " ".join(different_end),
    }
    result_df = jaccard.cluster_near_duplicates(make_corpus(spark, texts))
    assert_same_rows(result_df, [(1, 59_996, 1), (2, 59_996, 1), (3, 59_996, 3)])


def test_only_templated_pages_with_near_duplicates_reach_verification(
    spark, monkeypatch
):
    rng = random.Random(0)
    template_blocks = [prose(seed, 40) for seed in range(300)]
    pages = [sum(rng.sample(template_blocks, 8), []) for _ in range(8_000)]
    near_duplicates = {
        len(pages) + i: replace_random_words(pages[i], i, 2) for i in range(500)
    }
    candidate_counts = []
    original_verify = jaccard._SimilarityJoin._verify

    def verify_spy(join, candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(join, candidates_df, *args)

    monkeypatch.setattr(jaccard._SimilarityJoin, "_verify", verify_spy)
    docs_df = make_corpus(
        spark, dict(enumerate(map(" ".join, pages))) | near_duplicates
    )
    result_df = jaccard.cluster_near_duplicates(docs_df, 4, 0.85).select(
        "doc_id", "component_id"
    )
    assert_same_rows(
        result_df,
        [(i, i % len(pages)) for i in range(len(pages) + len(near_duplicates))],
    )
    assert sum(candidate_counts) == 2 * len(near_duplicates)


@pytest.mark.parametrize("least", [Fraction(1, 3), Fraction(4, 5), Fraction(1)])
def test_mixed_width_bitmaps_never_split_similar_sets_or_merge_posting_lists(least):
    rng = random.Random(1)
    rows = sorted(
        (rng.randrange(3), rng.randint(1, 300), rng.randrange(40)) for _ in range(400)
    )
    sets = [range(start, start + size) for _, size, start in rows]
    list_ids, sizes, _ = np.transpose(rows)
    hashes = [arrays.mix_hash(np.array(elements)).view(np.int64) for elements in sets]
    parity_bitmaps = pa.array(
        map(bitmaps.parity_bitmap, hashes, sizes), pa.large_binary()
    )
    max_match_sizes = sizes * least.denominator / least.numerator
    labels = bitmaps.label_candidate_clusters(
        bitmaps.CandidateSets(list_ids, sizes, sizes, max_match_sizes, parity_bitmaps),
        least,
    )
    for (i, a), (j, b) in combinations(enumerate(map(set, sets)), 2):
        if list_ids[i] != list_ids[j]:
            assert labels[i] != labels[j]
        elif len(a & b) >= least * len(a | b):
            assert labels[i] == labels[j]
