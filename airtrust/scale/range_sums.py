"""Sum daily values over all other places within a radius, without enumerating pairs of places.

Places are partitioned into small cells. When two cells lie entirely within the radius of each other, as in a dense
city, each uses the other's pre-aggregated daily totals. For partially covered cells, a place's rows are replicated to
one block per cell in range, and each block computes all its daily sums as a single product of an adjacency matrix and
a place-by-day matrix.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
    unix_date,
)

from airtrust.scale.arrays import to_matrix, squared_distances
from airtrust.scale.cells import plan_cells
from airtrust.scale.ordering import task_rows
from airtrust.scale.parallel import get_parallelism
from airtrust.scale.scratch import materialize

_CELL_PLACES = 1024
_BLOCK_DAYS = 64


def with_radius_sums(
    places: DataFrame,
    values_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    radius: float,
) -> DataFrame:
    """Add ``<column>_around`` to each row of ``values_df``: the column's sum over the other places within ``radius``.

    ``places`` is a materialized table of distinct points with ``id`` and ``coords``. ``values_df`` has one row per
    ``id``, ``keys`` and ``local_date``; only rows with the same ``keys`` and ``local_date`` are summed together.
    """
    places = places.select(lit("places").alias("space"), "id", "coords")
    cells = plan_cells(
        places,
        {"places": places.count()},
        min(_CELL_PLACES, task_rows(places.sparkSession)),
    )
    assignments_df = places.select(
        "id",
        "coords",
        cells.home().alias("home"),
        explode(cells.within(lit(radius))).alias("reached"),
    ).withColumns(
        {
            "first_cell": least("home", "reached"),
            "second_cell": greatest("home", "reached"),
        }
    )
    row_keys = ["id", *keys, "local_date"]
    sum_cols = [*columns, *(f"{name}_around" for name in columns)]

    def sum_block(block: pa.Table) -> pa.Table:
        _, first_rows, place_idx = np.unique(
            block["id"].to_numpy(), return_index=True, return_inverse=True
        )
        day_idx = block["day"].to_numpy() % _BLOCK_DAYS
        coords = to_matrix(block["coords"].take(first_rows))
        home_cells = block["home"].to_numpy()[first_rows]
        adjacency = np.sqrt(squared_distances(coords, coords)) <= radius
        np.fill_diagonal(adjacency, False)
        row_values = np.column_stack(
            [block[name].to_numpy() for name in columns]
        ).astype(float)
        daily_values = np.zeros((len(first_rows), _BLOCK_DAYS, len(columns)))
        daily_values[place_idx, day_idx] = row_values
        # Avoid double counting: a two-cell block covers only cross-cell pairs; a row's own values count in its home cell.
        if block["first_cell"][0] != block["second_cell"][0]:
            adjacency = adjacency & (home_cells[:, None] != home_cells)
            row_values = np.zeros_like(row_values)
        sums = np.hstack(
            [
                row_values,
                np.tensordot(adjacency.astype(float), daily_values, axes=1)[
                    place_idx, day_idx
                ],
            ]
        )
        return pa.table(
            {
                **{key: block[key] for key in row_keys},
                **dict(zip(sum_cols, np.ascontiguousarray(sums.T))),
            }
        )

    covered_sums_df = None
    if cells.trees:
        assignments_df = materialize(assignments_df)
        homes = assignments_df.filter(col("home") == col("reached")).select(
            "id", "home", "coords"
        )
        covered_pairs_df = materialize(
            _wholly_within(
                assignments_df.select("home", "reached").distinct(), homes, radius
            )
        )
        covered_sums_df = _sum_covered_cells(
            values_df.join(homes.drop("coords"), "id"), covered_pairs_df, keys, columns
        )
        assignments_df = assignments_df.join(
            covered_pairs_df, ["home", "reached"], "left_anti"
        )

    schema = values_df.select(
        *row_keys, *[lit(0.0).alias(name) for name in sum_cols]
    ).schema.toNullable()
    partial_sums_df = (
        values_df.join(assignments_df.drop("reached"), "id")
        .withColumn("day", unix_date("local_date"))
        .withColumn(
            "block",
            struct("first_cell", "second_cell", *keys, floor(col("day") / _BLOCK_DAYS)),
        )
        .repartition(get_parallelism(values_df.sparkSession), "block")
        .groupBy("block")
        .applyInArrow(sum_block, schema)
    )
    partial_sums_df = (
        partial_sums_df
        if covered_sums_df is None
        else partial_sums_df.union(covered_sums_df.select(*row_keys, *sum_cols))
    )
    return partial_sums_df.groupBy(*row_keys).agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )


def _wholly_within(pairs: DataFrame, homes: DataFrame, radius: float) -> DataFrame:
    """Return the (``home``, ``reached``) cell pairs whose farthest corners are within the radius, less a rounding margin."""
    bounds_df = (
        homes.select("home", posexplode("coords"))
        .groupBy("home", "pos")
        .agg(F.min("col"), F.max("col"))
    )
    pair_bounds_df = pairs.join(bounds_df.toDF("home", "axis", "low", "high"), "home")
    pair_bounds_df = pair_bounds_df.join(
        bounds_df.toDF("reached", "axis", "other_low", "other_high"),
        ["reached", "axis"],
    )
    span = greatest(col("high") - col("other_low"), col("other_high") - col("low"))
    max_distance_df = pair_bounds_df.groupBy("home", "reached").agg(
        sqrt(F.sum(span * span)).alias("farthest")
    )
    return max_distance_df.filter(col("farthest") < radius * (1 - 1e-9)).drop(
        "farthest"
    )


def _sum_covered_cells(
    values_df: DataFrame,
    covered_pairs_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Compute each row's partial sums over the cells that its ``home`` cell fully covers.

    A row's own values are counted here only if its home cell covers itself.
    """
    day_keys = [*keys, "local_date"]
    around_cols = {name: f"{name}_around" for name in columns}
    cell_sums_df = values_df.groupBy(col("home").alias("reached"), *day_keys).agg(
        *[F.sum(name).alias(name) for name in columns]
    )
    covers_self = bool_or(col("home") == col("reached")).cast("double").alias("at_home")
    around_sums = covered_pairs_df.join(cell_sums_df, "reached").groupBy(
        "home", *day_keys
    )
    around_sums = around_sums.agg(
        covers_self,
        *[F.sum(name).alias(around_col) for name, around_col in around_cols.items()],
    )
    joined_df = values_df.join(around_sums, ["home", *day_keys]).withColumns(
        {name: col(name) * col("at_home") for name in columns}
    )
    return joined_df.withColumns(
        {
            around_col: col(around_col) - col(name)
            for name, around_col in around_cols.items()
        }
    )
