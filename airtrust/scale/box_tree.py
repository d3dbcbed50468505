"""A k-d tree, built on a sample to partition a space into cells for Spark, or on one cell to prune searches."""

from collections.abc import Iterator

import numpy as np

from airtrust.scale.arrays import group_indices_by_value, squared_distances

# Distances are quantized to this step (about 1e-11) for ranking, so that rounding errors cannot break ties.
TIE_TOLERANCE = 2.0**-36

_LEAF_POINTS = 128
_QUERY_BATCH = 16_384
_QUERIES_PER_BLOCK = 1024
_PAIRS_PER_BATCH = 500_000
# Nearest-neighbour candidates are ranked once this many accumulate, which shrinks the remaining search radii.
_CANDIDATES_PER_BATCH = 50_000
# Limits the (query, box) pairs held in memory. In high dimensions a query radius may intersect most boxes.
_BOX_MATCHES_PER_BATCH = 1_000_000
# Pruning compares squared distances with some slack, so that borderline boxes are still searched.
_TOLERANCE_FACTOR = 1 + 1e-9


class BoxTree:
    """A k-d tree whose boxes cover all of space. Each node is split at the median of its highest-variance axis."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        unbounded = np.full(points.shape[1], np.inf)
        self.order = np.arange(len(points))
        nodes = [(0, len(points), -unbounded, unbounded)]
        splits = []
        while len(splits) < len(nodes):
            start, stop, low, high = nodes[len(splits)]
            point_idx = self.order[start:stop]
            split = (
                _median_split(points[point_idx]) if len(point_idx) > leaf_size else None
            )
            if split is None:
                splits.append((0, 0.0, 0))
                continue
            axis, threshold = split
            is_left = points[point_idx, axis] < threshold
            self.order[start:stop] = np.concatenate(
                [point_idx[is_left], point_idx[~is_left]]
            )
            middle = start + int(is_left.sum())
            axis_mask = np.arange(len(low)) == axis
            splits.append((axis, threshold, len(nodes)))
            nodes.append((start, middle, low, np.where(axis_mask, threshold, high)))
            nodes.append((middle, stop, np.where(axis_mask, threshold, low), high))
        self.start, self.stop, self.low, self.high = map(np.array, zip(*nodes))
        # A node's children are ``child`` and ``child + 1``; ``child`` is 0 for a leaf.
        self.axis, self.cut, self.child = map(np.array, zip(*splits))

    def leaf_of(self, queries: np.ndarray) -> np.ndarray:
        """Return the leaf that contains each query."""
        node = np.zeros(len(queries), dtype=np.int64)
        while (active := np.flatnonzero(self.child[node])).size:
            parent = node[active]
            node[active] = self.child[parent] + (
                queries[active, self.axis[parent]] >= self.cut[parent]
            )
        return node

    def leaves_within(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query index, leaf) pairs for all leaves whose box intersects the query's radius."""
        rows, leaves = np.hstack(
            [np.empty((2, 0), dtype=np.int64), *self.reaches(queries, radii)]
        )
        return rows, leaves

    def reaches(self, queries: np.ndarray, radii: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the pairs of :meth:`leaves_within` in batches of bounded size."""
        step = max(_BOX_MATCHES_PER_BATCH // len(self.child), 1)
        pairs = []
        num_pairs = 0
        for offset in range(0, len(queries), step):
            rows, leaves = self._descend(
                queries[offset : offset + step], radii[offset : offset + step]
            )
            pairs.append(np.stack([rows + offset, leaves]))
            num_pairs += len(rows)
            if num_pairs >= _BOX_MATCHES_PER_BATCH or offset + step >= len(queries):
                yield np.hstack(pairs)
                pairs, num_pairs = [], 0

    def _descend(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))
        node = np.zeros(len(queries), dtype=np.int64)
        # Slack is the squared radius minus the squared distance from the query to the node's box.
        slack, matches = radii**2 * _TOLERANCE_FACTOR, []
        while rows.size or not matches:
            is_internal = self.child[node] > 0
            matches.append((rows[~is_internal], node[~is_internal]))
            rows = rows[is_internal]
            node = node[is_internal]
            slack = slack[is_internal]
            axis, cut = self.axis[node], self.cut[node]
            value = queries[rows, axis]
            box_offset = value - np.clip(
                value, self.low[node, axis], self.high[node, axis]
            )
            far_slack = slack + box_offset**2 - (value - cut) ** 2
            near = self.child[node] + (value >= cut)
            far = self.child[node] + (value < cut)
            crosses = far_slack >= 0
            rows = np.concatenate([rows, rows[crosses]])
            node = np.concatenate([near, far[crosses]])
            slack = np.concatenate([slack, far_slack[crosses]])
        rows, leaves = zip(*matches)
        return np.concatenate(rows), np.concatenate(leaves)


def _median_split(points: np.ndarray) -> tuple[int, float] | None:
    """Return an axis and a threshold between two distinct values near its median, or None if all points are equal."""
    varies = points.max(axis=0) > points.min(axis=0)
    if not varies.any():
        return None
    axis = int(np.argmax(np.where(varies, points.std(axis=0), -1)))
    values = np.sort(points[:, axis])
    boundaries = np.flatnonzero(values[1:] > values[:-1]) + 1
    split_idx = boundaries[np.argmin(np.abs(boundaries - len(values) / 2))]
    midpoint = (values[split_idx - 1] + values[split_idx]) / 2
    return axis, midpoint if midpoint > values[split_idx - 1] else values[split_idx]


class PointIndex:
    """A spatial index over one task's points. Each query scans only the leaves within its search radius."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.tree = BoxTree(points, _LEAF_POINTS)

    def batches(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield query indices grouped by spatial locality, in batches small enough to bound memory use."""
        order = np.argsort(self.tree.start[self.tree.leaf_of(queries)], kind="stable")
        return (
            order[offset : offset + _QUERY_BATCH]
            for offset in range(0, len(order), _QUERY_BATCH)
        )

    def _reaches(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in self.batches(queries):
            for pairs in self.tree.reaches(queries[batch], radii[batch]):
                yield batch, pairs

    def _meetings(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per leaf, the indices of the queries in range, the indices of its points and their distance matrix.

        The caller may shrink ``radii`` in place during iteration.
        """
        for batch, (rows, leaves) in self._reaches(queries, radii):
            for leaf, group in group_indices_by_value(leaves):
                query_idx = batch[rows[group]]
                point_idx = self.tree.order[
                    self.tree.start[leaf] : self.tree.stop[leaf]
                ]
                centres = queries.take(query_idx, axis=0)
                points = self.points.take(point_idx, axis=0)
                gaps = centres - centres.clip(points.min(axis=0), points.max(axis=0))
                in_range = (
                    np.einsum("ij,ij->i", gaps, gaps)
                    <= radii[query_idx] ** 2 * _TOLERANCE_FACTOR
                )
                query_idx = query_idx[in_range]
                centres = centres[in_range]
                for offset in range(0, len(query_idx), _QUERIES_PER_BLOCK):
                    block = slice(offset, offset + _QUERIES_PER_BLOCK)
                    yield query_idx[block], point_idx, np.sqrt(
                        squared_distances(centres[block], points)
                    )

    def radius_holding(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return an upper bound on each query's k-nearest-neighbour radius, including ties, using nearby points."""
        radii = np.full(len(queries), np.inf)
        margin = max(k, _LEAF_POINTS // 2)
        for batch in self.batches(queries) if len(self.points) >= k else ():
            for leaf, group in group_indices_by_value(
                self.tree.leaf_of(queries[batch])
            ):
                nearby_idx = self.tree.order[
                    max(0, self.tree.start[leaf] - margin) : self.tree.stop[leaf]
                    + margin
                ]
                sq_dists = np.partition(
                    squared_distances(queries[batch[group]], self.points[nearby_idx]),
                    k - 1,
                )
                radii[batch[group]] = np.sqrt(sq_dists[:, k - 1]) + TIE_TOLERANCE
        return radii

    def nearest(
        self, queries: np.ndarray, k: int, radii: np.ndarray | float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of each query's ``k`` nearest neighbours within its radius.

        Ties are broken by index. Rows with fewer than ``k`` neighbours are padded with infinite distances.
        """
        radii = np.minimum(radii, self.radius_holding(queries, k))
        # Complex numbers sort by real part, then imaginary part, which gives a (distance, index) sort key.
        top_k = np.full((len(queries), k), complex(np.inf))
        for (query_idx, point_idx), distances in self._close_pairs(
            queries, radii, _CANDIDATES_PER_BATCH
        ):
            _update_k_smallest(
                top_k, query_idx, np.rint(distances / TIE_TOLERANCE) + 1j * point_idx
            )
            np.minimum(radii, (top_k[:, -1].real + 1) * TIE_TOLERANCE, out=radii)
        top_k.sort()
        indices = top_k.imag.astype(np.int64)
        sq_dists = sum(
            (q[:, None] - p[indices]) ** 2 for q, p in zip(queries.T, self.points.T)
        )
        return indices, np.where(np.isfinite(top_k.real), np.sqrt(sq_dists), np.inf)

    def within(self, queries: np.ndarray, radii: np.ndarray) -> Iterator[np.ndarray]:
        """Yield (query index, point index) pairs within each query's radius, in batches of bounded size."""
        return (
            pairs for pairs, _ in self._close_pairs(queries, radii, _PAIRS_PER_BATCH)
        )

    def _close_pairs(
        self, queries: np.ndarray, radii: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Like :meth:`within`, but also yield distances. The caller may shrink ``radii`` in place during iteration."""
        pairs = [np.empty((2, 0), dtype=np.int64)]
        pair_distances = [np.empty(0)]
        num_pairs = 0
        for query_idx, point_idx, distances in self._meetings(queries, radii):
            matches = np.flatnonzero(distances <= radii[query_idx, None])
            rows, cols = np.divmod(matches, len(point_idx))
            pairs.append(np.stack([query_idx[rows], point_idx[cols]]))
            pair_distances.append(distances.take(matches))
            num_pairs += len(matches)
            if num_pairs > batch_size:
                yield np.hstack(pairs), np.concatenate(pair_distances)
                pairs = pairs[:1]
                pair_distances = pair_distances[:1]
                num_pairs = 0
        yield np.hstack(pairs), np.concatenate(pair_distances)


def _update_k_smallest(
    top_k: np.ndarray, rows: np.ndarray, candidates: np.ndarray
) -> None:
    """Merge ``candidates`` into ``top_k`` in place, keeping each row's k smallest values with the largest last."""
    k = top_k.shape[1]
    candidates = candidates[np.argsort(rows)]
    counts = np.bincount(rows)
    active_rows = np.flatnonzero(counts)
    starts = np.cumsum(counts) - counts
    # Bucket rows by candidate count (powers of two), so padding to a common length at most doubles the work.
    for exponent, group in group_indices_by_value(np.frexp(counts[active_rows])[1]):
        bucket = active_rows[group]
        cols = np.arange(2**exponent - 1)
        padded = np.where(
            cols < counts[bucket, None],
            candidates.take(starts[bucket, None] + cols, mode="clip"),
            np.inf,
        )
        top_k[bucket] = np.partition(np.hstack([top_k[bucket], padded]), k - 1)[:, :k]
