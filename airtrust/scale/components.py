"""Connected components for graphs and for points linked by a distance threshold."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from airtrust.scale.arrays import union_labels, to_matrix
from airtrust.scale.box_tree import PointIndex
from airtrust.scale.ordering import task_rows
from airtrust.scale.parallel import get_parallelism
from airtrust.scale.scratch import materialize
from airtrust.scale.skew import salted_join

# Maximum number of grid boxes spanned by a tile and its margin. Far fewer are occupied in practice.
_MAX_TILE_BOXES = 2**20
_POINTS_PER_SHARD = 4096


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (the component's lowest id) for every node in the ``src``-``dst`` edge list.

    Uses randomized contraction until the graph fits in one task: each node is merged into the node with the lowest
    hash in its closed neighbourhood. This shrinks any graph, including long chains, by a constant factor per
    iteration (Bögeholz, Brand and Todor, 2020).
    """
    edges, contractions = materialize(edges.select("src", "dst")), []
    while edges.count() > task_rows(edges.sparkSession):
        leaders = materialize(_choose_leaders(edges, seed=len(contractions)))
        contractions.append(leaders)
        degrees = {end: edges.groupBy(end).count() for end in ("src", "dst")}
        for end, other_end in (("src", "dst"), ("dst", "src")):
            edges = salted_join(
                edges,
                leaders.toDF(end, f"{end}_leader"),
                [end],
                [other_end],
                sizes=degrees[end],
            )
        edges = edges.select("src_leader", "dst_leader").toDF("src", "dst")
        sorted_ends = least("src", "dst").alias("src"), greatest("src", "dst").alias(
            "dst"
        )
        edges = materialize(
            edges.filter(col("src") != col("dst")).select(*sorted_ends).distinct()
        )

    labels = edges.groupBy().applyInArrow(
        _label_components_locally, "id bigint, component bigint"
    )
    if not contractions:
        return labels
    for leaders in reversed(contractions):
        propagated = salted_join(
            leaders,
            labels.withColumnRenamed("id", "leader"),
            ["leader"],
            ["id"],
            "left",
        )
        labels = materialize(
            propagated.select("id", coalesce("component", "leader").alias("component"))
        )
    min_ids = materialize(
        labels.groupBy("component").agg(
            F.min("id").alias("lowest"), count("*").alias("count")
        )
    )
    with_min_id = salted_join(labels, min_ids, ["component"], ["id"], sizes=min_ids)
    return with_min_id.select("id", col("lowest").alias("component"))


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_end = least(
        *[
            struct(xxhash64(lit(seed), end), col(end).alias("id"))
            for end in ("src", "dst")
        ]
    )
    candidates = edges.select(
        explode(array("src", "dst")).alias("id"), min_hash_end["id"].alias("leader")
    )
    return candidates.groupBy("id").agg(
        min_by("leader", xxhash64(lit(seed), "leader")).alias("leader")
    )


def _label_components_locally(edges: pa.Table) -> pa.Table:
    ids, endpoints = np.unique(
        np.stack([edges["src"].to_numpy(), edges["dst"].to_numpy()]),
        return_inverse=True,
    )
    src, dst = endpoints.reshape(2, -1)
    return pa.table(
        {"id": ids, "component": ids[union_labels(np.arange(len(ids)), src, dst)]}
    )


def radius_connected_components(
    points: DataFrame, radius: float, dimensions: int, shared_ids: bool = False
) -> DataFrame:
    """Return ``id`` and ``component`` (the component's lowest id), linking points at most ``radius`` apart.

    ``points`` must be materialized and have ``space``, ``id`` and ``coords`` columns. With ``shared_ids``, an id may
    occur in two spaces, in which case it connects their components.

    A dense cluster has quadratically many edges, so point-to-point edges are never enumerated. Instead, space is
    divided into grid boxes small enough that all points in a box are linked, and each box is aggregated to one row.
    Two boxes are linked if their anchor points are. Individual points are compared only for the few box pairs that
    are close enough to be linked but are not yet known to be connected.
    """
    box_width = radius / math.sqrt(dimensions) * (1 - 1e-9)
    grid_cols = {
        f"grid_{axis}": floor(col("coords")[axis] / box_width)
        for axis in range(dimensions)
    }
    gridded = points.select("space", "id", "coords").withColumns(grid_cols)
    boxes = materialize(
        gridded.groupBy("space", *grid_cols).agg(
            F.min("id").alias("box"),
            count("*").alias("size"),
            array(
                *[min_by(col("coords")[axis], "id") for axis in range(dimensions)]
            ).alias("anchor"),
            array(*[F.min(col("coords")[axis]) for axis in range(dimensions)]).alias(
                "low"
            ),
            array(*[F.max(col("coords")[axis]) for axis in range(dimensions)]).alias(
                "high"
            ),
        )
    )
    box_points = gridded.join(boxes, ["space", *grid_cols]).select(
        "space", "box", "id", "coords"
    )

    pairs = materialize(
        _find_box_pairs(boxes, list(grid_cols), radius, math.ceil(radius / box_width))
    )
    edges = pairs.filter("linked").select("src", "dst")
    candidates = pairs.filter(~col("linked")).select("space", "src", "dst")
    if not candidates.isEmpty():
        edges = edges.union(
            _verify_candidate_pairs(
                candidates.distinct(), boxes, box_points, radius, dimensions
            )
        )
    if shared_ids:
        box_points = materialize(
            box_points.groupBy("id").agg(
                F.min("box").alias("box"), F.max("box").alias("other_box")
            )
        )
        edges = edges.union(
            box_points.filter(col("box") != col("other_box")).select("box", "other_box")
        )

    labels = materialize(connected_components(edges).withColumnRenamed("id", "box"))
    return box_points.join(labels, "box", "left").select(
        "id", coalesce("component", "box").alias("component")
    )


def _find_box_pairs(
    boxes: DataFrame, grid_cols: list[str], radius: float, margin: int
) -> DataFrame:
    """Find linked box pairs and unverified candidate pairs, tile by tile.

    Boxes more than ``margin`` grid steps apart on any axis cannot be linked. Each tile also receives the boxes up to
    that far beyond its upper bounds, so any two boxes that could be linked share at least one tile.
    """
    tile_width = max(int(_MAX_TILE_BOXES ** (1 / len(grid_cols))) - margin, margin)
    for axis in grid_cols:
        tile_range = [
            floor((col(axis) + tile_width // 2 - shift) / tile_width)
            for shift in (margin, 0)
        ]
        boxes = boxes.withColumn(axis, explode(sequence(*tile_range)))
    boxes = boxes.repartition(get_parallelism(boxes.sparkSession), "space", *grid_cols)
    boxes = boxes.withColumn(
        "company", count("*").over(Window.partitionBy("space", *grid_cols))
    ).filter("company > 1")
    schema = "space string, src bigint, dst bigint, linked boolean"
    return boxes.groupBy("space", *grid_cols).applyInArrow(
        lambda tile: _find_box_pairs_in_tile(tile, radius), schema
    )


def _find_box_pairs_in_tile(tile: pa.Table, radius: float) -> pa.Table:
    anchors, low, high = (to_matrix(tile[name]) for name in ("anchor", "low", "high"))
    index = PointIndex(anchors)
    box_idx = np.arange(len(tile))
    labels = box_idx
    for src, dst in index.within(anchors, np.full(len(tile), radius)):
        labels = union_labels(labels, src, dst)
    merged_idx = np.flatnonzero(labels != box_idx)
    pairs = [(merged_idx, labels[merged_idx])]

    # Any cross-component pair has at least one box outside the largest component, so only query from those boxes.
    largest_label = np.bincount(labels).argmax()
    outside_idx = np.flatnonzero(labels != largest_label)
    extent = np.linalg.norm(np.maximum(anchors - low, high - anchors), axis=1)
    for query_idx, dst in index.within(
        anchors[outside_idx], (radius + extent[outside_idx] + extent.max()) * (1 + 1e-9)
    ):
        src = outside_idx[query_idx]
        is_candidate = (labels[dst] == largest_label) | (labels[dst] > labels[src])
        src, dst = src[is_candidate], dst[is_candidate]
        gap = np.maximum(np.maximum(low[src] - high[dst], low[dst] - high[src]), 0)
        in_range = np.linalg.norm(gap, axis=1) <= radius * (1 + 1e-9)
        pairs.append((src[in_range], dst[in_range]))

    src, dst = map(np.concatenate, zip(*pairs))
    endpoints = {"src": tile["box"].take(src), "dst": tile["box"].take(dst)}
    return pa.table(
        {
            "space": tile["space"].take(src),
            **endpoints,
            "linked": np.arange(len(src)) < len(merged_idx),
        }
    )


def _verify_candidate_pairs(
    candidates: DataFrame,
    boxes: DataFrame,
    box_points: DataFrame,
    radius: float,
    dimensions: int,
) -> DataFrame:
    """Return the candidate box pairs that contain a linked pair of points.

    The semi-join short-circuits at each point's first match.
    """

    def within_radius(other_coords: list[Column]) -> Column:
        diffs = [col("coords")[axis] - coord for axis, coord in enumerate(other_coords)]
        return sqrt(sum(diff * diff for diff in diffs)) <= radius

    axes = range(dimensions)
    num_shards = ceil(col("size") / _POINTS_PER_SHARD).alias("shards")
    candidates = candidates.join(
        boxes.select("space", col("box").alias("dst"), "low", "high", num_shards),
        ["space", "dst"],
    )
    candidates = materialize(candidates)
    nearest_in_box = [
        least(greatest(col("coords")[axis], col("low")[axis]), col("high")[axis])
        for axis in axes
    ]
    src_points = (
        box_points.withColumnRenamed("box", "src")
        .join(candidates, ["space", "src"])
        .filter(within_radius(nearest_in_box))
        .select(
            "space",
            "src",
            "dst",
            "coords",
            explode(sequence(lit(0), col("shards") - 1)).alias("shard"),
        )
    )
    dst_points = (
        box_points.withColumnRenamed("box", "dst")
        .join(candidates.select("space", "dst", "shards").distinct(), ["space", "dst"])
        .select("space", "dst", pmod(xxhash64("id"), col("shards")), "coords")
        .toDF("other_space", "other_dst", "other_shard", "other_coords")
    )
    same_shard = [
        col(name) == col(f"other_{name}") for name in ("space", "dst", "shard")
    ]
    is_linked = within_radius([col("other_coords")[axis] for axis in axes])
    return (
        src_points.join(dst_points, [*same_shard, is_linked], "left_semi")
        .select("src", "dst")
        .distinct()
    )
