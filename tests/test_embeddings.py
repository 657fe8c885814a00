"""Tests for text encoders and nearest-neighbour search. All texts are synthetic."""

from collections import defaultdict
from datetime import timedelta
from itertools import pairwise
from operator import attrgetter
from types import SimpleNamespace

import numpy as np
import pytest

from convolytics.learning import embeddings, neighbours
from convolytics.plans import profiles_sql, streams_sql
from convolytics.plans import vectors as plans
from convolytics.sources.tables import create_literal_df
from tests.brute_force import assert_valid_clusters, make_word_encoder
from tests.building import read_vectors, make_vector_df
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.shuffles import get_shuffle_row_counts

CHRONOLOGICAL_KEY = attrgetter("datetime", "msg_id")


def make_texts_df(spark, *rows):
    return create_literal_df(spark, rows, "key string, text string")


def test_long_texts_are_chunked_without_losing_or_splitting_words(spark):
    text = "alpha \U0001f600beta_2\ngamma " * 200
    chunks_df = embeddings.split_and_repartition_long_texts(
        make_texts_df(spark, ("long", text), ("empty", "")), chars=37
    )
    rows = collect_rows(chunks_df)
    assert ("empty", "") in rows and len(rows) > 50
    assert sum(len(chunk) for _, chunk in rows) == len(text)
    encoder = embeddings.HashingEncoder(8)
    expected_df = encoder.encode(
        make_texts_df(spark, ("long", text), ("empty", "")), ["key"]
    )
    assert_same_rows(encoder.encode(chunks_df, ["key"]), collect_rows(expected_df))


def test_hashing_ignores_case_order_and_row_boundaries(spark):
    texts_df = make_texts_df(
        spark, ("a", "Tea and cake"), ("b", "CAKE, and"), ("b", "tea"), ("c", "?")
    )
    encoded_df = embeddings.HashingEncoder().encode(texts_df, ["key"])
    actual = {key: rest for key, *rest in collect_rows(encoded_df)}
    assert actual["a"] == actual["b"] and actual["a"][0] == 3
    assert np.linalg.norm(actual["a"][1]) == pytest.approx(1)
    assert actual["c"] == [0, [0.0] * 64]


def test_hashing_shuffles_one_partial_aggregate_per_key(spark):
    text = " ".join(f"word{i}" for i in range(500))
    texts_df = spark.range(20).selectExpr("string(id) AS key", f"'{text}' AS text")
    encoded_df = embeddings.HashingEncoder().encode(texts_df, ["key"])
    assert get_shuffle_row_counts(encoded_df) == [20]
    assert [row[1] for row in collect_rows(encoded_df)] == [500] * 20


def test_model_encoder_encodes_full_text_in_short_passages(spark):
    def load_model():
        def predict(texts):
            assert max(map(len, texts)) <= 12
            return np.array(
                [["x" in text, "y" in text] for text in texts], dtype=np.float32
            )

        return predict

    encoder = embeddings.ModelEncoder(load_model, width=2, passage_chars=10)
    texts_df = make_texts_df(spark, ("long", " x" * 300 + " y" * 400), ("empty", ""))
    expected = [("long", 700, [0.6, 0.8]), ("empty", 0, [0, 0])]
    assert_same_rows(encoder.encode(texts_df, ["key"]), expected)


def test_profile_enriched_clusters(spark, data_dir):
    keys, vectors_by_method = read_vectors(data_dir)
    encode = make_word_encoder(data_dir)
    valid_keys = {
        row[:2]
        for row in run_sql(data_dir, profiles_sql.PROFILE_VALIDATION_RESULTS)[1]
        if row[3]
    }
    profile_texts = {
        row[:2]: " ".join(f for f in row[5:11] if f.strip().lower() != "not mentioned")
        for row in run_sql(data_dir, profiles_sql.CURRENT_PROFILE_ENTRIES)[1]
        if row[:2] in valid_keys
    }
    word_counts, profile_vectors = zip(
        *(encode(profile_texts.get(key[:2], "")) for key in keys)
    )
    rows = sorted(collect_rows(plans.profile_enriched_clusters(spark, data_dir)))
    assert [row[:5] for row in rows] == [
        (*k, k[:2] in valid_keys, n) for k, n in zip(keys, word_counts)
    ]
    assert_valid_clusters(
        np.hstack([vectors_by_method["a"], profile_vectors]), [row[5] for row in rows]
    )


def check_and_compute_recall(neighbours_df, keys, matrix):
    """Validate every neighbour list and return recall@5 against an exact search."""
    nonzero_mask = matrix.any(axis=1)
    keys, matrix = [
        key for key, is_nonzero in zip(keys, nonzero_mask) if is_nonzero
    ], matrix[nonzero_mask]
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    fans, accounts = (np.array([key[i] for key in keys], dtype=object) for i in (0, 1))
    index_by_key = {key: i for i, key in enumerate(keys)}
    neighbours_by_key = defaultdict(list)
    for row in sorted(collect_rows(neighbours_df)):
        neighbours_by_key[row[:3]].append(row[3:])
    assert set(neighbours_by_key) <= set(keys)

    hit_count = relevant_count = 0
    for i, key in enumerate(keys):
        similarities = unit_vectors @ unit_vectors[i]
        exact_top_k = np.sort(similarities[(accounts == key[1]) & (fans != key[0])])[
            ::-1
        ][:5]
        retrieved = neighbours_by_key[key]
        assert [n[0] for n in retrieved] == list(
            range(1, len({n[1:3] for n in retrieved}) + 1)
        )
        assert retrieved == sorted(retrieved, key=lambda n: (-n[3], n[1], n[2]))
        for _, fan, stage, similarity in retrieved:
            assert (
                fan != key[0]
                and abs(similarity - similarities[index_by_key[fan, key[1], stage]])
                < 1e-9
            )
            hit_count += similarity >= exact_top_k[-1] - 1e-12
        relevant_count += len(exact_top_k)
    return hit_count / relevant_count


def test_neighbours_are_exact_in_accounts_that_fit_one_cell(spark, data_dir):
    keys, vectors_by_method = read_vectors(data_dir)
    assert (
        check_and_compute_recall(
            plans.approx_similar_stages(spark, data_dir), keys, vectors_by_method["a"]
        )
        == 1
    )


def test_recall_stays_high_when_large_account_is_split_into_cells(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(neighbours, "_TILE_ROWS", 50)
    matrix = read_vectors(sample_dir)[1]["a"]
    matrix = np.vstack([matrix, np.repeat(matrix[:1], 500, axis=0)])
    vectors_df = make_vector_df(spark, matrix)
    keys = sorted(collect_rows(vectors_df.drop("embedding")))
    assert (
        check_and_compute_recall(
            neighbours.find_similar_stages(vectors_df, 64, cell_size=60), keys, matrix
        )
        >= 0.9
    )


def test_recall_stays_high_on_random_vectors(spark):
    matrix = (
        np.random.default_rng(0)
        .normal(size=(20_000, 64))
        .astype(np.float32)
        .astype(float)
    )
    neighbours_pdf = neighbours.find_similar_stages(
        make_vector_df(spark, matrix), 64
    ).toPandas()
    assert len(neighbours_pdf) == 5 * len(matrix)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    top_k_cutoffs = np.sort(unit_vectors[::40] @ unit_vectors.T, axis=1)[:, [-6]]
    similarities = (
        neighbours_pdf.sort_values("fan_id").similarity.to_numpy().reshape(-1, 5)[::40]
    )
    assert (similarities >= top_k_cutoffs - 1e-9).mean() >= 0.9


def test_reply_suggestions_use_most_similar_answered_buyer_inquiries(spark, data_dir):
    columns, rows = run_sql(data_dir, streams_sql.DISTINCT_CLEAN_LOG)
    encode = make_word_encoder(data_dir)
    timelines = defaultdict(list)
    for row in sorted(
        (SimpleNamespace(**dict(zip(columns, r))) for r in rows), key=CHRONOLOGICAL_KEY
    ):
        row.vector = np.array(
            encode(row.fan_message if row.chatter_message is None else "")[1]
        )
        timelines[row.fan_id, row.model_name].append(row)
    examples = {
        inquiry.msg_id: (inquiry, reply.chatter_message)
        for timeline in timelines.values()
        if any(row.purchased for row in timeline)
        for inquiry, reply in pairwise(timeline)
        if inquiry.vector.any()
        and reply.chatter_message is not None
        and reply.datetime - inquiry.datetime <= timedelta(hours=4)
    }
    expected = []
    for (fan, account), (*_, latest) in timelines.items():
        candidates = [
            e
            for e, _ in examples.values()
            if e.model_name == account and e.fan_id != fan
        ]
        similarities = sorted(
            (float(latest.vector @ e.vector) for e in candidates), reverse=True
        )[:5]
        expected += [
            (fan, account, *ranked)
            for ranked in enumerate(similarities, 1)
            if latest.vector.any()
        ]

    actual = collect_rows(plans.reply_suggestions(spark, data_dir))
    assert expected and len({(*row[:2], row[3]) for row in actual}) == len(actual)
    assert_same_rows([(*row[:3], row[5]) for row in actual], expected)
    for fan, account, _, msg_id, reply, similarity in actual:
        inquiry, expected_reply = examples[msg_id]
        assert (inquiry.model_name, reply) == (
            account,
            expected_reply,
        ) and inquiry.fan_id != fan
        assert (
            abs(similarity - timelines[fan, account][-1].vector @ inquiry.vector) < 1e-6
        )
