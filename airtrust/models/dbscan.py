"""Exact DBSCAN (Ester, Kriegel, Sander and Xu, 1996) without range queries.

In dense regions nearly all points are within the radius of each other, so these pairs are never enumerated.
A point is core if its ``min_points - 1`` nearest neighbours are all within the radius. For a non-core point, those
neighbours include every point within the radius, which is enough to tell border points from noise. Only cluster
assignment needs more than the nearest-neighbour lists.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, size, sort_array, try_element_at, when

from airtrust.functions.stats import is_true
from airtrust.scale.components import radius_connected_components
from airtrust.scale.joins import broadcast_if_small
from airtrust.scale.neighbours import nearest_neighbours, explode_neighbours
from airtrust.scale.ordering import add_row_numbers
from airtrust.scale.scratch import materialize
from airtrust.scale.skew import join_lookup

RADIUS = 0.5
MIN_POINTS = 5


def is_core(radius: float, min_points: int) -> Column:
    """Return whether a point is core. Needs at least ``min_points - 1`` neighbours, since the point itself counts."""
    if min_points < 2:
        raise ValueError("min_points must be at least 2")
    return is_true(get(sort_array("distances"), min_points - 2) <= radius)


def _core_neighbours(
    neighbours: DataFrame, cores: DataFrame, radius: float
) -> DataFrame:
    within_radius = explode_neighbours(neighbours).filter(col("distance") <= radius)
    return within_radius.join(
        cores.withColumnRenamed("id", "neighbour_id"), "neighbour_id"
    )


def roles(
    neighbours: DataFrame, radius: float = RADIUS, min_points: int = MIN_POINTS
) -> DataFrame:
    """Return the ``dbscan_role`` of each training point: core, border or noise."""
    core_condition = is_core(radius, min_points)
    borders = _core_neighbours(
        neighbours.filter(~core_condition),
        neighbours.filter(core_condition).select("id"),
        radius,
    )
    borders = borders.select("id", lit(True).alias("is_border")).distinct()
    role = (
        when(col("is_core"), "core").when(col("is_border"), "border").otherwise("noise")
    )
    points = neighbours.select("id", core_condition.alias("is_core"))
    return points.join(borders, "id", "left").select("id", role.alias("dbscan_role"))


def assign_clusters(
    nodes: DataFrame,
    neighbours: DataFrame,
    dimensions: int,
    radius: float = RADIUS,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Return ``dbscan_role`` and ``cluster_no`` for every non-noise point.

    Clusters are numbered within each feature space in order of their first core point. A border point reachable from
    several clusters is assigned the lowest number, so the result does not depend on traversal order.
    """
    core_condition = is_core(radius, min_points)
    cores = materialize(
        nodes.select("space", "id", "coords").join(
            neighbours.filter(core_condition), "id", "left_semi"
        )
    )
    components = materialize(radius_connected_components(cores, radius, dimensions))
    component_roots = cores.join(
        components.filter(col("id") == col("component")), "id"
    ).select("space", "component")
    cluster_numbers = add_row_numbers(
        component_roots, ["space"], ["component"], "cluster_no"
    )
    core_clusters = join_lookup(
        components, cluster_numbers, ["component"], ["id"]
    ).select("id", "cluster_no")
    border_edges = _core_neighbours(
        neighbours.filter(~core_condition), core_clusters, radius
    )
    borders = border_edges.groupBy("id").agg(F.min("cluster_no").alias("cluster_no"))
    return core_clusters.withColumn("dbscan_role", lit("core")).union(
        borders.withColumn("dbscan_role", lit("border"))
    )


def find_points_near_core(
    queries: DataFrame,
    neighbours: DataFrame,
    cores: DataFrame,
    sizes: Mapping[str, int],
    radius: float = RADIUS,
) -> DataFrame:
    """Return the ``id`` of each query point that has a core training point within ``radius``.

    The precomputed neighbours resolve almost every query. A second search over the core points is needed only when
    all of a query's neighbours are within ``radius`` and none is core.
    """
    core_ids = broadcast_if_small(cores.select("id"), sum(sizes.values()))
    matched_ids = materialize(
        _core_neighbours(neighbours, core_ids, radius).select("id").distinct()
    )
    unresolved = neighbours.filter(try_element_at("distances", lit(-1)) <= radius).join(
        matched_ids, "id", "left_anti"
    )
    if unresolved.isEmpty():
        return matched_ids
    nearest_core = nearest_neighbours(
        cores,
        sizes,
        1,
        materialize(queries.join(unresolved, "id", "left_semi")),
        radius,
    )
    return matched_ids.union(nearest_core.filter(size("distances") > 0).select("id"))
