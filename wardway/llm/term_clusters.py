"""Discover categories in texts that have only a binary toxicity label by clustering their terms."""

import numpy as np

from wardway.llm.linear_links import Design

# Assign a text to every category whose terms contribute at least this share of its evidence.
MIN_EVIDENCE_SHARE = 0.25

_ITERATIONS = 10


def cluster_terms(
    evidence: Design, weights: np.ndarray, max_clusters: int
) -> list[np.ndarray]:
    """Group co-occurring terms into at most ``max_clusters`` clusters, by descending total weight.

    ``evidence`` holds each term's contribution to each text's toxicity. Texts are clustered with
    spherical k-means, and each term is assigned to the cluster where its weight is highest. Terms
    within a cluster are sorted by descending weight.
    """
    n_texts, n_terms = evidence.shape
    norms = np.sqrt(np.bincount(evidence.rows, evidence.values**2, n_texts))
    normalized = evidence.scaled(1 / np.where(norms > 0, norms, 1)[evidence.rows])

    def cosine_similarities(centroid: np.ndarray) -> np.ndarray:
        return normalized.times(centroid) / (np.linalg.norm(centroid) or 1)

    # Initialize each centroid from the texts containing the term least explained by earlier ones.
    centroids, max_similarity = [], np.zeros(n_texts)
    while len(centroids) < max_clusters:
        residuals = normalized.transposed_times(weights * (1 - max_similarity) ** 2)
        if residuals.max(initial=0) < 1e-9:
            break
        seed_term_values = normalized.times(np.arange(n_terms) == residuals.argmax())
        centroids.append(normalized.transposed_times(weights * seed_term_values))
        max_similarity = np.maximum(max_similarity, cosine_similarities(centroids[-1]))
    if not centroids:
        return []
    for _ in range(_ITERATIONS):
        assignments = np.argmax(list(map(cosine_similarities, centroids)), axis=0)
        centroids = [
            normalized.transposed_times(weights * (assignments == i))
            for i in range(len(centroids))
        ]
    term_weights = np.array(sorted(centroids, key=np.sum, reverse=True))
    order = np.argsort(-term_weights.max(axis=0), kind="stable")[
        : np.count_nonzero(term_weights.any(axis=0))
    ]
    clusters = (
        order[term_weights.argmax(axis=0)[order] == i] for i in range(len(term_weights))
    )
    return [terms for terms in clusters if len(terms)]


def assign_clusters(evidence: Design, clusters: list[np.ndarray]) -> np.ndarray:
    """Return a cluster-by-text membership mask. Any text with evidence gets at least one cluster."""
    terms = np.arange(evidence.shape[1])
    scores = np.array([evidence.times(np.isin(terms, cluster)) for cluster in clusters])
    thresholds = np.minimum(
        MIN_EVIDENCE_SHARE * scores.sum(axis=0), scores.max(axis=0, initial=0)
    )
    return (scores > 0) & (scores >= thresholds)
