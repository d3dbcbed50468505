"""The k-nearest-neighbour graph of the training points, computed once and shared by LOF and DBSCAN."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, row_number, struct, xxhash64

from airtrust.models.lof import bucket_neighbour_lists
from airtrust.scale.neighbours import nearest_neighbours
from airtrust.scale.ordering import with_ordered_ids


@dataclass(frozen=True)
class Nodes:
    """Candidate points for the k-NN search, with ids assigned in key order.

    Among duplicate points only the first k + 1 can ever be a neighbour, and all duplicates get the same scores.
    The rest (``surplus``) are excluded from the search and reuse the result of the last retained duplicate.
    """

    table: DataFrame
    surplus: DataFrame | None
    k: int

    @classmethod
    def of(
        cls,
        points: DataFrame,
        feature_cols: Sequence[str],
        order_cols: Sequence[str],
        k: int,
    ) -> "Nodes":
        """Build from materialized rows of ``space`` and ``feature_cols``; ``order_cols`` is a per-space unique tiebreaker."""
        dedup_keys = [*feature_cols, "space"]
        coords = array(*feature_cols)
        points = points.drop("coords")
        if (
            points.groupBy(xxhash64(*dedup_keys))
            .count()
            .filter(col("count") > k + 1)
            .isEmpty()
        ):
            return cls(
                with_ordered_ids(points, ["space", *order_cols]).withColumn(
                    "coords", coords
                ),
                None,
                k,
            )

        ranked_df = points.withColumn(
            "copy",
            row_number().over(Window.partitionBy(*dedup_keys).orderBy(*order_cols)),
        )
        nodes_df = with_ordered_ids(
            ranked_df.filter(col("copy") <= k + 1), ["space", *order_cols]
        )
        last_retained_df = nodes_df.filter(col("copy") == k + 1).select(
            *dedup_keys, "id", struct(*order_cols).alias("last")
        )
        surplus_df = (
            points.join(last_retained_df, dedup_keys)
            .filter(struct(*order_cols) > col("last"))
            .drop("last")
        )
        return cls(
            nodes_df.drop("copy").withColumn("coords", coords),
            surplus_df.withColumn("coords", coords),
            k,
        )

    def neighbours(
        self, row_counts: Mapping[str, int], max_distance: float = math.inf
    ) -> DataFrame:
        """Find and materialize each node's k nearest neighbours, excluding itself; ``row_counts`` is keyed by space."""
        return bucket_neighbour_lists(
            nearest_neighbours(
                self.table, row_counts, self.k, max_distance=max_distance
            ),
            sum(row_counts.values()),
        )

    def spread(self, results: DataFrame) -> DataFrame:
        """Left-join ``results`` onto all points by node ``id``, including duplicates excluded from the search."""
        all_points = (
            self.table if self.surplus is None else self.table.unionByName(self.surplus)
        )
        return all_points.join(results, "id", "left").drop("id")
