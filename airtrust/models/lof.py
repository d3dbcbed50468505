"""Local Outlier Factor (Breunig, Kriegel, Ng and Sander, 2000): the ratio of neighbour density to a point's density."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    element_at,
    explode,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    struct,
)

from airtrust.functions.stats import is_true
from airtrust.scale.arrays import to_matrix
from airtrust.scale.cells import CellPartitioner
from airtrust.scale.neighbours import (
    group_by_cell,
    find_nearest_in_cell,
    assign_candidate_cells,
)
from airtrust.scale.ordering import task_rows
from airtrust.scale.parallel import get_parallelism
from airtrust.scale.scratch import materialize, materialize_bucketed

NEIGHBOURS = 20
THRESHOLD = 1.5
# Keeps the density finite for duplicate points.
_MIN_REACHABILITY_DISTANCE = 1e-10
_BLOCK_BITS = 16
_MAX_BUCKETS = 50_000
_SCORE_BATCH_SIZE = 4096


def is_outlier(lof: Column, threshold: float = THRESHOLD) -> Column:
    return is_true(lof >= threshold)


def _local_reachability_density(
    distances: np.ndarray, k_distances: np.ndarray
) -> np.ndarray:
    return 1 / (
        _MIN_REACHABILITY_DISTANCE + np.maximum(distances, k_distances).mean(axis=1)
    )


def _score_block(lists: pa.Table, around: pa.Table) -> pa.Table:
    """Score a block's neighbour lists in batches, since each step allocates as much memory as its input."""
    around, scores = around.sort_by("id"), []
    ids, k_distances, densities = (
        around[name].to_numpy() for name in ("id", "k_distance", "density")
    )
    for batch in lists.to_batches(_SCORE_BATCH_SIZE):
        distances = to_matrix(batch["distances"])
        neighbour_idx = np.searchsorted(ids, to_matrix(batch["neighbour_ids"]))
        density = _local_reachability_density(distances, k_distances[neighbour_idx])
        factors = densities[neighbour_idx].mean(axis=1) / density
        scores.append(
            pa.table(
                {
                    "id": batch["id"],
                    "lof": factors,
                    "density": density,
                    "k_distance": distances[:, -1],
                }
            )
        )
    return pa.concat_tables(scores)


def bucket_neighbour_lists(neighbours: DataFrame, max_rows: int) -> DataFrame:
    """Materialize neighbour lists, assigning a ``block`` id to each run of consecutive rows.

    Bucketing by ``block`` avoids shuffling the lists when joining neighbour statistics. ``max_rows`` bounds the input size.
    """
    spark = neighbours.sparkSession
    # Spark would shuffle a table that has fewer buckets than the session has shuffle partitions.
    num_buckets = min(
        max(math.ceil(max_rows / task_rows(spark)), get_parallelism(spark)),
        _MAX_BUCKETS,
    )
    with_block_ids = neighbours.withColumn(
        "block", shiftright(monotonically_increasing_id(), _BLOCK_BITS)
    )
    return materialize_bucketed(with_block_ids, "block", num_buckets)


@dataclass(frozen=True)
class Neighbourhoods:
    """Neighbour ``lists`` of the points with all k neighbours, and the distinct neighbour ids per block (``mentions``).

    Points in a block are close together and mostly reference each other. A neighbour's statistics are therefore sent
    once per referencing block rather than once per referencing point, and point-neighbour pairs are never shuffled.
    """

    lists: DataFrame
    mentions: DataFrame

    @classmethod
    def of(cls, neighbours: DataFrame, k: int) -> "Neighbourhoods":
        """Build from neighbour lists materialized by :func:`bucket_neighbour_lists`."""
        complete_lists = neighbours.filter(size("distances") == k)
        return cls(
            complete_lists,
            materialize(
                complete_lists.select(
                    "block", explode("neighbour_ids").alias("id")
                ).distinct()
            ),
        )

    def local_densities(self) -> DataFrame:
        """Return each point's ``k_distance`` and ``density``. For training points, this is the fitted model."""
        k_distance = element_at("distances", -1).alias("k_distance")
        k_distances = self.lists.select("id", k_distance, lit(0.0).alias("density"))
        return materialize(self._against(k_distances).drop("lof"))

    def outlier_factors(self, densities: DataFrame) -> DataFrame:
        """Return ``lof`` and ``k_distance`` for training or new points, given the training points' densities."""
        return self._against(densities).drop("density")

    def _against(self, reference_stats: DataFrame) -> DataFrame:
        neighbour_stats = self.mentions.join(
            reference_stats.select("id", "k_distance", "density"), "id"
        )
        blocks = self.lists.groupBy("block").cogroup(
            neighbour_stats.toDF(*neighbour_stats.columns).groupBy("block")
        )
        return blocks.applyInArrow(
            _score_block, "id bigint, lof double, density double, k_distance double"
        )


def estimate_outlier_factors(
    nodes: DataFrame, partitioner: CellPartitioner, k: int = NEIGHBOURS
) -> DataFrame:
    """Compute each node's ``lof_estimate`` from its own cell plus a halo of points replicated from nearby cells.

    Exact LOF materializes and rereads every neighbour list; here the lists stay local to each task. The trade-off
    is a small error near cell boundaries, where a replicated point is missing some of its own neighbours.
    """

    def estimate_cell_lof(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("id")
        if len(cell) <= k:
            return pa.table(
                {"id": cell["id"][:0], "reach": np.empty(0), "lof": np.empty(0)}
            )
        ids, distances = find_nearest_in_cell(cell, cell, k, skip_self=True)
        neighbour_idx = np.searchsorted(cell["id"].to_numpy(), ids)
        density = _local_reachability_density(distances, distances[neighbour_idx, -1])
        factors = density[neighbour_idx].mean(axis=1) / density
        return pa.table({"id": cell["id"], "reach": 1 / density, "lof": factors})

    by_cell = group_by_cell(
        assign_candidate_cells(nodes, k + 1, partitioner), partitioner
    )
    estimates = by_cell.applyInArrow(
        estimate_cell_lof, "id bigint, reach double, lof double"
    )
    # Missing neighbours can only increase the reachability distance, so keep the estimate with the smallest one.
    return estimates.groupBy("id").agg(
        F.min(struct("reach", "lof"))["lof"].alias("lof_estimate")
    )
