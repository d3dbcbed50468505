"""Brute-force, all-pairs reference implementations of the detectors. Ties are broken by input order."""

import numpy as np


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum(
            (left[:, None, axis] - right[:, axis]) ** 2 for axis in range(left.shape[1])
        )
    )


def nearest(
    points: np.ndarray, k: int, queries: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    distances = pairwise_distances(points if queries is None else queries, points)
    if queries is None:
        np.fill_diagonal(distances, np.inf)
    indices = np.argsort(distances.round(10), axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(distances, indices, axis=1)


def outlier_factors(
    points: np.ndarray, k: int, queries: np.ndarray | None = None
) -> np.ndarray:
    train_neighbours, train_distances = nearest(points, k)

    def reachability_density(
        neighbours: np.ndarray, distances: np.ndarray
    ) -> np.ndarray:
        return 1 / (
            1e-10 + np.maximum(distances, train_distances[neighbours, -1]).mean(axis=1)
        )

    neighbours, distances = (
        (train_neighbours, train_distances)
        if queries is None
        else nearest(points, k, queries)
    )
    return reachability_density(train_neighbours, train_distances)[neighbours].mean(
        axis=1
    ) / reachability_density(neighbours, distances)


def components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = np.array([start] if labels[start] < 0 else [], dtype=int)
        while frontier.size:
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def dbscan(
    points: np.ndarray, radius: float, min_points: int
) -> list[tuple[str, int | None]]:
    within_radius = pairwise_distances(points, points) <= radius
    core_mask = within_radius.sum(axis=1) >= min_points
    cluster_ids = (
        np.unique(
            components(within_radius[core_mask][:, core_mask]), return_inverse=True
        )[1]
        + 1
    )
    return [
        (
            ("core" if is_core else "border", int(cluster_ids[core_neighbours].min()))
            if core_neighbours.any()
            else ("noise", None)
        )
        for is_core, core_neighbours in zip(core_mask, within_radius[:, core_mask])
    ]


def pairwise_auc(scores: np.ndarray, is_positive: np.ndarray) -> float:
    """Return the probability that a random positive scores higher than a random negative, counting ties as half."""
    negative_scores = np.sort(scores[~is_positive])
    doubled_wins = np.searchsorted(
        negative_scores, scores[is_positive], "left"
    ) + np.searchsorted(negative_scores, scores[is_positive], "right")
    return float(doubled_wins.mean() / 2 / len(negative_scores))
