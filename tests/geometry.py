"""Brute-force reference implementations of TF-IDF and k-means distances on dense matrices."""

import re
from collections import Counter

import numpy as np


def tfidf(documents):
    """Return the sorted vocabulary and a dense matrix with one L2-normalized row per document."""
    bags = [
        Counter(w for w in re.findall(r"\w\w+", text) if w != "english")
        for text in documents
    ]
    vocabulary = sorted({word for bag in bags for word in bag})
    counts = np.array([[bag[word] for word in vocabulary] for bag in bags], dtype=float)
    weights = counts * (np.log((1 + len(bags)) / (1 + (counts > 0).sum(axis=0))) + 1)
    norms = np.linalg.norm(weights, axis=1, keepdims=True)
    return vocabulary, weights / np.where(norms == 0, 1, norms)


def sq_distances(vectors, centroids):
    return np.array(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids]
    ).T


def assert_converged(clustered_pdf):
    """Assert that each row is nearest to its own centroid and any ``sq_distance`` is correct."""
    _, vectors = tfidf(clustered_pdf.title)
    clusters, labels = np.unique(clustered_pdf.job_cluster, return_inverse=True)
    distances = sq_distances(
        vectors, [vectors[labels == c].mean(axis=0) for c in range(len(clusters))]
    )
    assert np.allclose(
        distances[np.arange(len(labels)), labels], distances.min(axis=1), atol=0.005
    )
    if "sq_distance" in clustered_pdf:
        assert np.allclose(
            clustered_pdf.sq_distance,
            distances[np.arange(len(labels)), labels],
            atol=0.005,
        )
        assert np.allclose(clustered_pdf.sq_distance, distances.min(axis=1), atol=0.005)


def single_cluster_cost(vectors):
    return ((vectors - vectors.mean(axis=0)) ** 2).sum()
