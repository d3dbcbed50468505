"""Test that the per-cell neighbour search processes queries and bounding boxes in batches of limited size."""

import tracemalloc

import numpy as np
import pyarrow as pa

from airtrust.scale.box_tree import BoxTree
from airtrust.scale.neighbours import find_nearest_in_cell


def points(coords: np.ndarray) -> pa.Table:
    coords_array = pa.FixedSizeListArray.from_arrays(coords.ravel(), coords.shape[1])
    return pa.table({"id": np.arange(len(coords)), "coords": coords_array})


def test_peak_memory_for_many_queries_is_under_twice_the_result_size():
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(300_000, 2))
    targets = rng.normal(size=(30, 2))
    tracemalloc.start()
    try:
        ids, distances = find_nearest_in_cell(
            points(queries), points(targets), 20, skip_self=False
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * (ids.nbytes + distances.nbytes)
    assert np.array_equal(
        ids[::100],
        np.linalg.norm(queries[::100, None] - targets, axis=2).argsort()[:, :20],
    )


def test_batch_size_is_bounded_when_queries_overlap_every_box():
    coords = np.random.default_rng(0).normal(size=(4096, 3))
    batch_sizes = [
        pairs.shape[1]
        for pairs in BoxTree(coords, 4).reaches(coords, np.full(len(coords), np.inf))
    ]
    assert sum(batch_sizes) == 4096 * 1024 and max(batch_sizes) <= 2_000_000
