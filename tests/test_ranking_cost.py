"""The nearest-neighbour search ranks only the points within a query's radius and still returns exact results."""

import numpy as np
import pytest

from airtrust.scale.box_tree import TIE_TOLERANCE, PointIndex


def test_nearest_ranks_only_a_small_fraction_of_distances(monkeypatch):
    points = np.random.default_rng(0).normal(size=(5000, 5))
    ranked_counts = []
    original_rint = np.rint
    monkeypatch.setattr(
        np,
        "rint",
        lambda values: ranked_counts.append(values.size) or original_rint(values),
    )
    PointIndex(points).nearest(points, 20, np.inf)
    assert 20 * len(points) <= sum(ranked_counts) < 200 * len(points)


@pytest.mark.parametrize("radius", [0.0, 0.25, np.inf])
def test_nearest_matches_brute_force_with_ties_distant_queries_and_radius_limits(
    radius,
):
    points = np.random.default_rng(1).normal(size=(3000, 3)).round(1)
    queries = np.vstack([points[:1500], 30 * points[:200]])
    indices, distances = PointIndex(points).nearest(queries, 20, radius)

    pairwise_distances = np.linalg.norm(queries[:, None] - points, axis=2)
    expected_indices = np.argsort(
        np.rint(pairwise_distances / TIE_TOLERANCE), kind="stable"
    )[:, :20]
    within_radius = (
        np.take_along_axis(pairwise_distances, expected_indices, axis=1) <= radius
    )
    assert np.array_equal(np.isfinite(distances), within_radius) and np.array_equal(
        indices[within_radius], expected_indices[within_radius]
    )
