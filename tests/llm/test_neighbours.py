"""Tests for graph-based approximate nearest neighbour search against brute force."""

import numpy as np
import pytest

from convolytics.llm import graphs, neighbours, queries
from tests.building import read_rows
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import table, with_conflicting_columns


def check_and_compute_recall(result_df, matrix, query_ids):
    """Validate the top five neighbours of each query and return recall@5."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    rows = sorted(collect_rows(result_df))
    true_positives = 0
    assert [row[:2] for row in rows] == [
        (i, rank) for i in query_ids for rank in range(1, 6)
    ]
    for start, query_id in zip(range(0, len(rows), 5), query_ids):
        _, _, ids, scores, _ = map(list, zip(*rows[start : start + 5]))
        cosines = unit_vectors @ unit_vectors[query_id]
        assert (
            query_id not in ids
            and len(set(ids)) == 5
            and scores == sorted(scores, reverse=True)
        )
        assert scores == pytest.approx(cosines[ids], abs=1e-12)
        true_positives += (
            cosines[ids] >= np.sort(np.delete(cosines, query_id))[-5] - 1e-12
        ).sum()
    return true_positives / len(rows)


def test_query_meets_recall_target_on_sample(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    matrix = np.array([row["embedding"] for row in rows])
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert check_and_compute_recall(result_df, matrix, range(0, len(rows), 50)) >= 0.95


def test_recall_holds_across_shards_with_duplicates_clusters_and_narrow_beam(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6_000, 32))
    matrix[::3] = matrix[0]
    matrix[1::6] = matrix[1] + 0.001 * rng.normal(size=(1_000, 32))
    vectors_df = table(spark, "embeddings", enumerate(matrix.tolist()))
    index_df = neighbours.build_index(
        vectors_df, graphs.GraphParams(degree=12, beam=24), 2_000
    )
    result_df = neighbours.search_index(
        index_df, vectors_df.filter("vec_id % 25 = 0"), beam=6, block_rows=150
    )
    assert check_and_compute_recall(result_df, matrix, range(0, 6_000, 25)) >= 0.93
    assert sum(len(ids) for (ids,) in collect_rows(index_df.select("vec_ids"))) == len(
        matrix
    )


def test_robust_prune_drops_candidate_occluded_by_closer_neighbour():
    angles = np.radians([0, 10, 20, -30])
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbour_ids = graphs.robust_prune(
        unit_vectors, np.array([0]), np.array([[2, 3, 1, -1]]), graphs.GraphParams()
    )
    assert neighbour_ids.tolist() == [[1, 3]]


def test_handles_ties_few_candidates_and_invalid_vectors(spark):
    rows = [
        (0, [1.0, 0.0]),
        (7, [0.0, 2.0]),
        (3, [0.0, -1e300]),
        *[(9, [5.0, 0.0])] * 2,
    ]
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    rows += [*enumerate(invalid_vectors, 10), (None, [1.0, 1.0]), (20, [1.0])]
    vectors_df = with_conflicting_columns(table(spark, "embeddings", rows))
    queries_df = vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    result_df = neighbours.search_index(
        neighbours.build_index(vectors_df), queries_df
    ).drop("shard_recall")
    assert_same_rows(result_df, [(0, 1, 9, 1.0), (0, 2, 3, 0.0), (0, 3, 7, 0.0)])


def test_streamed_query_blocks_are_independent_of_arrow_batch_size(spark, configure):
    matrix = np.random.default_rng(1).normal(size=(600, 8))
    vectors_df = table(spark, "embeddings", enumerate(matrix.tolist()))
    index_df = neighbours.build_index(vectors_df, shard_rows=100)
    expected = collect_rows(
        neighbours.search_index(index_df, vectors_df, block_rows=50)
    )

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    result_df = neighbours.search_index(index_df, vectors_df, block_rows=50)
    assert check_and_compute_recall(result_df, matrix, range(600)) >= 0.99
    assert_same_rows(result_df, expected)


def test_vectors_per_shard_decrease_with_dimensionality(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_BYTES", 100 * 8 * (4 + 64))
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=4 if i % 2 else 208).tolist()) for i in range(400)]
    shards_df = neighbours.build_index(table(spark, "embeddings", rows)).select(
        "width", "shard"
    )
    assert_same_rows(shards_df.distinct().groupBy("width").count(), [(4, 2), (208, 8)])


def test_duplicate_id_indexes_both_vectors_and_queries_with_the_smallest(spark):
    vectors_df = table(
        spark, "embeddings", [(1, [0.0, 1.0]), (1, [1.0, 0.0]), (2, [3.0, 4.0])]
    )
    result_df = neighbours.search_index(
        neighbours.build_index(vectors_df), vectors_df
    ).drop("shard_recall")
    assert_same_rows(result_df, [(1, 1, 2, 0.8), (2, 1, 1, 0.8), (2, 2, 1, 0.6)])
    assert neighbours.search_index(
        neighbours.build_index(vectors_df.limit(0)), vectors_df
    ).isEmpty()
