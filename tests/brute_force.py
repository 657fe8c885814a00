"""Brute-force reference implementations of the library's Spark computations."""

import re

import numpy as np

from tests.building import read_rows


def squared_distances(matrix, points):
    """Return the pairwise squared Euclidean distances between the matrix rows and ``points``."""
    return np.stack([np.square(matrix - point).sum(axis=1) for point in points], axis=1)


def run_lloyd(matrix, centroids, max_iter):
    """Run up to ``max_iter`` iterations of Lloyd's algorithm and return the centroids and labels."""
    for _ in range(max_iter):
        labels = squared_distances(matrix, centroids).argmin(axis=1)
        new_centroids = np.array(centroids)
        for label in set(labels):
            new_centroids[label] = matrix[labels == label].mean(axis=0)
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return centroids, squared_distances(matrix, centroids).argmin(axis=1)


def best_inertia(matrix, k, n_init=10):
    """Return the lowest within-cluster sum of squares over ``n_init`` converged greedy k-means++ runs."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = [rng.choice(matrix)]
        while len(centroids) < k:
            costs = squared_distances(matrix, centroids).min(axis=1)
            candidates = rng.choice(matrix, 3, p=costs / costs.sum())
            total_costs = np.minimum(
                costs[:, None], squared_distances(matrix, candidates)
            ).sum(axis=0)
            centroids.append(candidates[total_costs.argmin()])
        inertias.append(
            squared_distances(matrix, run_lloyd(matrix, centroids, 300)[0])
            .min(axis=1)
            .sum()
        )
    return min(inertias)


def assert_valid_clusters(matrix, labels, k=5):
    """Assert the k-means invariants and return each point's squared distance to its cluster mean."""
    labels = np.array(labels)
    assert set(labels) == set(range(k))
    assert len(np.unique(np.c_[matrix, labels], axis=0)) == len(
        np.unique(matrix, axis=0)
    )
    distances = squared_distances(
        matrix, [matrix[labels == i].mean(axis=0) for i in range(k)]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assigned_distances = distances[np.arange(len(matrix)), labels]
    assert assigned_distances.sum() <= 1.05 * best_inertia(matrix, k)
    return assigned_distances


def make_word_encoder(data_dir):
    """Return a function that maps a text to its in-vocabulary word count and normalized embedding."""
    embeddings = {
        row["word"]: np.array(row["embedding"])
        for row in read_rows(data_dir, "word_vectors")
    }

    def encode(text):
        vectors = [
            embeddings[word]
            for word in re.findall(r"\w+", text.lower())
            if word in embeddings
        ]
        total = sum(vectors, np.zeros(32))
        return len(vectors), total / (np.linalg.norm(total) or 1)

    return encode
