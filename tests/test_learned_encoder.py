"""Test the learned encoder against NumPy's singular value decomposition. Test words are synthetic."""

import random

import numpy as np
import pytest

from convolytics.cli import main
from convolytics.plans import vectors, vectors_sql
from convolytics.schemas import PAIR_FEATURES
from convolytics.sources.tables import create_literal_df
from tests.comparing import collect_rows, run_sql


def tf_idf(word_counts):
    vocabulary = sorted({word for doc in word_counts for word in doc})
    counts = np.array(
        [[doc.get(word, 0) for word in vocabulary] for doc in word_counts], float
    )
    weights = counts * (
        1 + np.log((1 + len(word_counts)) / (1 + (counts > 0).sum(axis=0)))
    )
    return vocabulary, weights / np.maximum(
        np.linalg.norm(weights, axis=1, keepdims=True), 1e-300
    )


def assert_leading_coordinates(coordinates, matrix):
    dim = coordinates.shape[1]
    singular_values = np.append(np.linalg.svd(matrix, compute_uv=False), np.zeros(dim))[
        :dim
    ]
    norms = np.linalg.norm(coordinates, axis=0)
    assert norms == pytest.approx(singular_values, rel=0.02, abs=1e-5)
    assert np.square(norms).sum() >= 0.995 * np.square(singular_values).sum()
    unit_vectors = coordinates[:, norms > 0] / norms[norms > 0]
    assert unit_vectors.T @ unit_vectors == pytest.approx(
        np.eye(unit_vectors.shape[1]), abs=1e-3
    )


def make_texts_df(spark, texts):
    return create_literal_df(spark, enumerate(texts), "id long, text string")


def test_stage_embeddings_match_exact_svd(spark, data_dir):
    word_counts = {}
    for *stage_key, word, count in run_sql(data_dir, vectors_sql.STAGE_WORD_COUNTS)[1]:
        word_counts.setdefault(tuple(stage_key), {}).update(
            {word: count} if word else {}
        )
    rows = sorted(collect_rows(vectors.learned_stage_embeddings(spark, data_dir)))
    assert [row[:4] for row in rows] == [
        (*key, sum(word_counts[key].values())) for key in sorted(word_counts)
    ]
    _, matrix = tf_idf([word_counts[row[:3]] for row in rows])
    assert_leading_coordinates(np.array([row[4] for row in rows]), matrix)
