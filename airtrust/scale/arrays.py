"""NumPy and Arrow helpers for functions that run on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length, non-empty arrays to a matrix with one row per array."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def lists(row_indices: np.ndarray, values: np.ndarray, num_rows: int) -> pa.ListArray:
    """Group ``values`` into ``num_rows`` lists by ``row_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with the indices at which it occurs."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def group_indices_by_name(names: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each distinct string with the indices at which it occurs."""
    encoded = names.dictionary_encode()
    for code, indices in group_indices_by_value(encoded.indices.to_numpy()):
        yield encoded.dictionary[code].as_py(), indices


def squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances.

    Terms are summed axis by axis so that a pair's result is bit-identical regardless of which block contains it.
    """
    total = np.zeros((len(queries), len(points)))
    for query_coords, point_coords in zip(queries.T, np.ascontiguousarray(points.T)):
        diff = query_coords[:, None] - point_coords
        diff *= diff
        total += diff
    return total


def union_labels(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the sets joined by each ``src``-``dst`` edge (vectorized union-find).

    In both the input and the output, a label is the lowest index in its set.
    """
    while True:
        src, dst = labels[src], labels[dst]
        unmerged = src != dst
        if not unmerged.any():
            return labels
        src = src[unmerged]
        dst = dst[unmerged]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
