"""Spatial partitioning of points into cells of similar, bounded size, even when their distribution is skewed.

Each point is a row with ``space`` (a name; points in different spaces are never compared), a unique ``id`` and
``coords``. Identical points cannot be split apart, so callers must first collapse heavily duplicated ones.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, lit, pmod, xxhash64

from airtrust.scale.arrays import lists, to_matrix, group_indices_by_name
from airtrust.scale.box_tree import BoxTree
from airtrust.scale.ordering import task_rows

# Together these cap the sample, and therefore the trees shipped to tasks, at about a million points.
MAX_LEAVES = 32_768
_SAMPLE_PER_LEAF = 32
# Maximum number of query points sent to a task per point of a full cell.
MAX_REPLICATION_FACTOR = 4


@dataclass(frozen=True)
class CellPartitioner:
    """Assigns points to cells, with a k-d tree for each space too large for one cell. Other spaces use cell 0.

    When there are too many points even for the largest trees, each leaf is hash-partitioned into ``shards`` cells
    by the ``lot`` hash column.
    """

    trees: dict[str, BoxTree]
    shards: int
    cell_points: int
    tasks: int
    lot: Column

    def home(self) -> Column:
        """Return the ID of the cell that each point belongs to."""
        if not self.trees:
            return lit(0)
        trees, shards = self.trees, self.shards

        @arrow_udf("int")
        def assign_cell(space: pa.Array, coords: pa.Array, shard: pa.Array) -> pa.Array:
            cell_ids = np.zeros(len(space), dtype=np.int32)
            for name, rows in group_indices_by_name(space):
                if name in trees:
                    cell_ids[rows] = (
                        trees[name].leaf_of(to_matrix(coords)[rows]) * shards
                        + shard.to_numpy()[rows]
                    )
            return pa.array(cell_ids)

        return assign_cell("space", "coords", pmod(self.lot, lit(shards)))

    def within(self, radius: Column) -> Column:
        """Return all cells that may contain a point within ``radius`` of each point, including its own cell."""
        if not self.trees:
            return array(lit(0))
        find_cells = self.reach()

        @arrow_udf("array<int>")
        def cells_within(
            space: pa.Array, coords: pa.Array, radii: pa.Array
        ) -> pa.Array:
            return find_cells(space, coords, radii.to_numpy())

        return cells_within("space", "coords", radius)

    def reach(self) -> Callable[[pa.Array, pa.Array, np.ndarray], pa.ListArray]:
        """Return an executor-side version of :meth:`within` that takes arrays of spaces, coordinates and radii."""
        return partial(_cells_within_radius, self.trees, self.shards)


def _cells_within_radius(
    trees: Mapping[str, BoxTree],
    shards: int,
    space: pa.Array,
    coords: pa.Array,
    radii: np.ndarray,
) -> pa.ListArray:
    row_chunks = [np.empty(0, np.int64)]
    cell_chunks = [np.empty(0, np.int64)]
    for name, rows in group_indices_by_name(space):
        if name in trees:
            query_idx, leaves = trees[name].leaves_within(
                to_matrix(coords)[rows], radii[rows]
            )
            row_chunks.append(np.repeat(rows[query_idx], shards))
            cell_chunks.append((leaves[:, None] * shards + np.arange(shards)).ravel())
        else:
            row_chunks.append(rows)
            cell_chunks.append(np.zeros_like(rows))
    row_indices = np.concatenate(row_chunks)
    cell_ids = np.concatenate(cell_chunks).astype(np.int32)
    order = np.argsort(row_indices, kind="stable")
    return lists(row_indices[order], cell_ids[order], len(space))


def choose_cell_size(spark: SparkSession, total_points: int, min_size: int) -> int:
    """Choose a cell size that keeps every core busy. Intended for exact searches, whose results do not depend on it.

    A Python worker also holds the query points replicated to its cell and cannot spill them, so their count is what
    must fit in a task.
    """
    target_size = total_points // (2 * spark.sparkContext.defaultParallelism)
    max_rows = task_rows(spark)
    return min(
        max(min(target_size, max_rows // MAX_REPLICATION_FACTOR), min_size), max_rows
    )


def plan_cells(
    points: DataFrame,
    space_sizes: Mapping[str, int],
    cell_points: int,
    keys: Sequence[str] = ("id",),
    seed: int = 0,
    max_leaves: int = MAX_LEAVES,
) -> CellPartitioner:
    """Plan cells of about ``cell_points`` points from a bounded sample, like a multidimensional range partitioner.

    ``space_sizes`` is an upper bound on the number of points in each space. Points are sampled by a hash of the seed
    and their ``keys``, so the partitioning is deterministic.
    """
    total_points = sum(space_sizes.values())
    num_cores = points.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(max(num_cores, 3 * total_points // cell_points), 3 * max_leaves)
    row_hash = xxhash64(lit(seed), "space", *keys)
    large_spaces = [name for name, size in space_sizes.items() if size > cell_points]
    if not large_spaces:
        return CellPartitioner({}, 1, cell_points, num_tasks, row_hash)

    shards = math.ceil(total_points / (cell_points * max_leaves))
    sampled_df = points.filter(
        col("space").isin(large_spaces)
        & (pmod(row_hash, lit(cell_points * shards)) < _SAMPLE_PER_LEAF)
    )
    sample = (
        sampled_df.select("space", row_hash.alias("lot"), "coords")
        .toArrow()
        .sort_by("lot")
    )
    trees = {
        name: BoxTree(to_matrix(sample["coords"])[rows], _SAMPLE_PER_LEAF)
        for name, rows in group_indices_by_name(sample["space"].combine_chunks())
    }
    return CellPartitioner(trees, shards, cell_points, num_tasks, row_hash)
