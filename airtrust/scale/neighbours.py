"""Exact k-nearest neighbour search without an all-pairs comparison.

Each query first searches its home cell for a radius guaranteed to contain k points. It is then sent only to the
other cells within that radius, each of which replicates its nearest candidates to the query's home cell. The final
search runs in the home cell over its own points (the residents) and the replicas, so neighbour lists are never shuffled.

The number of replicas a cell can receive grows with the number of cells, so workers process them in chunks.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
)

from airtrust.scale.arrays import lists, to_matrix, group_indices_by_name
from airtrust.scale.box_tree import TIE_TOLERANCE, PointIndex
from airtrust.scale.cells import (
    MAX_REPLICATION_FACTOR,
    CellPartitioner,
    choose_cell_size,
    plan_cells,
)
from airtrust.scale.scratch import materialize

MIN_CELL_SIZE = 8192
# Most cells receive fewer replicas than a full cell has points, so they are searched in a single chunk.
_CELLS_PER_CHUNK = 2
_CELL_KEYS = ["space", "cell"]
_CELL_POINTS_SCHEMA = "space string, cell int, id bigint, coords array<double>"
_NEIGHBOUR_LISTS_SCHEMA = (
    "id bigint, neighbour_ids array<bigint>, distances array<double>"
)
_BOUNDED_QUERIES_SCHEMA = "space string, home int, id bigint, coords array<double>, radius double, reached array<int>"

# Row indices of a batch of queries, followed by the ids and distances of their nearest neighbours.
_NeighbourArrays = tuple[np.ndarray, np.ndarray, np.ndarray]
# Takes the build side (held in memory) and an iterator over chunks of the probe side (streamed).
_CellFunction = Callable[[pa.Table, Iterator[pa.Table]], Iterable[pa.Table]]


def nearest_neighbours(
    targets: DataFrame,
    sizes: Mapping[str, int],
    k: int,
    queries: DataFrame | None = None,
    max_distance: float = math.inf,
) -> DataFrame:
    """Return each query's ``id`` with the ``neighbour_ids`` and ``distances`` of the k nearest targets in its space.

    Both inputs must be materialized point tables, and ``sizes`` is an upper bound on the target count per space.
    Neighbours are sorted by distance, with ties (up to rounding error) broken by id. Fewer than k are returned if
    not enough lie within ``max_distance``. If ``queries`` is omitted, each target is matched against the other
    targets. Nearby queries tend to be adjacent in the output.
    """
    cells = plan_cells(
        targets,
        sizes,
        choose_cell_size(targets.sparkSession, sum(sizes.values()), MIN_CELL_SIZE),
    )
    is_self_join = queries is None
    search_fn = partial(_search_neighbours, k, is_self_join, max_distance)
    residents = _assign_home_cell(targets, cells)
    query_df = None if is_self_join else _assign_home_cell(queries, cells)
    if not cells.trees:
        return _apply_per_cell(
            cells,
            search_fn,
            _NEIGHBOUR_LISTS_SCHEMA,
            residents,
            query_df,
            hold_visitors=True,
        )
    if is_self_join:
        bounds_df = materialize(
            _compute_search_bounds(targets, k + 1, cells, max_distance)
        )
        residents = bounds_df.withColumnRenamed("home", "cell")
    else:
        residents = materialize(residents)
        bounds_fn = _make_radius_bounder(k, cells, max_distance)
        query_df = materialize(query_df)
        bounds_df = materialize(
            _apply_per_cell(
                cells, bounds_fn, _BOUNDED_QUERIES_SCHEMA, residents, query_df
            )
        )
    remote_query_df = _explode_candidate_cells(bounds_df).filter(
        col("cell") != col("home")
    )
    replica_df = _apply_per_cell(
        cells,
        partial(_replicate_candidates, k),
        _CELL_POINTS_SCHEMA,
        residents,
        remote_query_df,
    )
    return _apply_per_cell(
        cells,
        search_fn,
        _NEIGHBOUR_LISTS_SCHEMA,
        residents,
        query_df,
        replica_df,
        hold_visitors=True,
    )


def _search_neighbours(
    k: int,
    skip_self: bool,
    max_distance: float,
    queries: pa.Table,
    portions: Iterator[pa.Table],
) -> Iterator[pa.Table]:
    """Yield the neighbour list of each query, searching every chunk of target points in ``portions``."""
    if not len(queries):
        return
    points = next(portions, None)
    if points is None:
        empty = np.empty((len(queries), 0))
        yield _to_neighbour_table(queries["id"], empty.astype(np.int64), empty)
        return
    neighbours = _iter_nearest_batches(queries, points, k, skip_self, max_distance)
    for points in portions:
        neighbours = list(neighbours)
        _update_neighbours(
            neighbours, queries, _Targets(points, k, skip_self), max_distance
        )
    for batch, ids, distances in neighbours:
        yield _to_neighbour_table(queries["id"].take(batch), ids, distances)


def _update_neighbours(
    neighbours: Iterable[_NeighbourArrays],
    queries: pa.Table,
    targets: "_Targets",
    max_distance: float,
) -> None:
    """Merge another chunk of targets into ``neighbours`` in place, keeping the k nearest per query."""
    coords = to_matrix(queries["coords"])
    query_ids = queries["id"].to_numpy()
    for batch, ids, distances in neighbours:
        radii = np.minimum(distances[:, -1] + 2 * TIE_TOLERANCE, max_distance)
        new_ids, new_distances = targets.nearest(coords[batch], query_ids[batch], radii)
        rows = np.flatnonzero(np.isfinite(new_distances[:, 0]))
        merged_ids = np.hstack([ids[rows], new_ids[rows]])
        merged_distances = np.hstack([distances[rows], new_distances[rows]])
        merged_ids, merged_distances = _reorder_neighbours(
            np.lexsort((merged_distances, merged_ids)), merged_ids, merged_distances
        )
        # Deduplicate by id: a point that was replicated twice may appear in two chunks.
        merged_distances[:, 1:][merged_ids[:, 1:] == merged_ids[:, :-1]] = np.inf
        top_k = np.argsort(np.rint(merged_distances / TIE_TOLERANCE), kind="stable")[
            :, : targets.k
        ]
        ids[rows], distances[rows] = _reorder_neighbours(
            top_k, merged_ids, merged_distances
        )


def _reorder_neighbours(
    order: np.ndarray, ids: np.ndarray, distances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.take_along_axis(ids, order, axis=1), np.take_along_axis(
        distances, order, axis=1
    )


def _to_neighbour_table(
    query_ids: pa.ChunkedArray, ids: np.ndarray, distances: np.ndarray
) -> pa.Table:
    is_valid = np.isfinite(distances)
    columns = [
        lists(np.nonzero(is_valid)[0], values[is_valid], len(query_ids))
        for values in (ids, distances)
    ]
    return pa.table([query_ids, *columns], names=["id", "neighbour_ids", "distances"])


def _replicate_candidates(
    k: int, residents: pa.Table, portions: Iterable[pa.Table]
) -> Iterator[pa.Table]:
    """Yield the residents among any remote query's k nearest in this cell, once per home ``cell`` of those queries."""
    if not len(residents):
        return
    residents = residents.sort_by("id")
    index = None
    replica_keys = np.empty(0, dtype=np.int64)
    for queries in portions:
        index = index or PointIndex(to_matrix(residents["coords"]))
        coords = to_matrix(queries["coords"])
        space_name = queries["space"][0]
        radii = queries["radius"].to_numpy()
        home_cells = queries["home"].to_numpy().astype(np.int64)
        for batch in index.batches(coords):
            positions, distances = index.nearest(coords[batch], k, radii[batch])
            replica_keys = np.union1d(
                replica_keys,
                (home_cells[batch, None] * len(residents) + positions)[
                    np.isfinite(distances)
                ],
            )
    for start in range(0, len(replica_keys), len(residents)):
        dest_cells, positions = np.divmod(
            replica_keys[start : start + len(residents)], len(residents)
        )
        replicas = residents.take(positions)
        space = pa.repeat(space_name, len(positions))
        yield pa.table(
            [space, dest_cells.astype(np.int32), replicas["id"], replicas["coords"]],
            names=[*_CELL_KEYS, "id", "coords"],
        )


def _assign_home_cell(points: DataFrame, cells: CellPartitioner) -> DataFrame:
    return points.select("space", cells.home().alias("cell"), "id", "coords")


def _make_radius_bounder(
    count: int, cells: CellPartitioner, max_distance: float
) -> _CellFunction:
    """Build a function that gives each query a radius containing ``count`` residents and the cells it ``reached``."""
    find_reached_cells = cells.reach()

    def compute_bounds(
        residents: pa.Table, portions: Iterable[pa.Table]
    ) -> Iterator[pa.Table]:
        index = None
        for queries in portions:
            radii = np.full(len(queries), float(max_distance))
            if len(residents):
                index = index or PointIndex(
                    to_matrix(residents.sort_by("id")["coords"])
                )
                radii = np.minimum(
                    radii, index.radius_holding(to_matrix(queries["coords"]), count)
                )
            reached_cells = find_reached_cells(
                queries["space"].combine_chunks(), queries["coords"], radii
            )
            query_points = queries.select([*_CELL_KEYS, "id", "coords"]).rename_columns(
                {"cell": "home"}
            )
            yield query_points.append_column("radius", pa.array(radii)).append_column(
                "reached", reached_cells
            )

    return compute_bounds


def _explode_candidate_cells(bounds_df: DataFrame) -> DataFrame:
    return bounds_df.withColumn("cell", explode("reached")).drop("reached")


def assign_candidate_cells(
    points: DataFrame,
    count: int,
    cells: CellPartitioner,
    max_distance: float = math.inf,
) -> DataFrame:
    """Return each point with its ``home`` cell, once per ``cell`` that may contain one of its ``count`` nearest points."""
    if not cells.trees:
        return _assign_home_cell(points, cells).withColumns(
            {"home": col("cell"), "radius": lit(max_distance)}
        )
    return _explode_candidate_cells(
        _compute_search_bounds(points, count, cells, max_distance)
    )


def _compute_search_bounds(
    points: DataFrame, count: int, cells: CellPartitioner, max_distance: float
) -> DataFrame:
    return _apply_per_cell(
        cells,
        _make_radius_bounder(count, cells, max_distance),
        _BOUNDED_QUERIES_SCHEMA,
        _assign_home_cell(points, cells),
        None,
    )


def _apply_per_cell(
    cells: CellPartitioner,
    work: _CellFunction,
    schema: str,
    residents: DataFrame,
    query_df: DataFrame | None,
    replica_df: DataFrame | None = None,
    hold_visitors: bool = False,
) -> DataFrame:
    """Co-partition each cell's queries with its targets (``residents`` plus ``replica_df``) and apply ``work``.

    If ``query_df`` is None, the residents are also the queries. Otherwise queries are counted per cell, and skewed
    cells are salted across several tasks. ``work`` receives the targets as one table and the queries in chunks;
    ``hold_visitors`` swaps the two. Its output is streamed from the task without buffering.
    """

    def tag_targets(points: DataFrame, is_query: bool) -> DataFrame:
        return points.select(
            *_CELL_KEYS,
            "id",
            "coords",
            lit(is_query).alias("visits"),
            lit(True).alias("hosts"),
        )

    points_df = tag_targets(residents, query_df is None)
    points_df = (
        points_df
        if replica_df is None
        else points_df.union(tag_targets(replica_df, False))
    ).withColumn("part", lit(0))
    if query_df is not None:
        num_salts = (
            ceil(F.count("*") / (MAX_REPLICATION_FACTOR * cells.cell_points))
            .cast("int")
            .alias("parts")
        )
        skewed_cells_df = (
            query_df.groupBy(*_CELL_KEYS).agg(num_salts).filter(col("parts") > 1)
        )
        query_df = query_df.withColumns(
            {"visits": lit(True), "hosts": lit(False), "part": lit(0)}
        )
        if not skewed_cells_df.isEmpty():
            query_df, points_df = (
                df.join(skewed_cells_df, _CELL_KEYS, "left").fillna({"parts": 1})
                for df in (query_df, points_df)
            )
            query_df = query_df.withColumn("part", pmod(F.hash("id"), col("parts")))
            points_df = points_df.withColumn(
                "part", explode(sequence(lit(0), col("parts") - 1))
            )
        points_df = points_df.unionByName(query_df, allowMissingColumns=True)
    is_build, is_probe = (
        (col("visits"), col("hosts"))
        if hold_visitors
        else (col("hosts"), col("visits"))
    )
    partitioned_df = _repartition_by_cell(points_df, cells, "part").withColumns(
        {"held": is_build, "passes": is_probe}
    )
    sorted_df = partitioned_df.drop(
        "visits", "hosts", "part", "parts"
    ).sortWithinPartitions("task", desc("held"))
    return sorted_df.mapInArrow(
        partial(_process_cell_groups, work, _CELLS_PER_CHUNK * cells.cell_points),
        schema,
    )


def _process_cell_groups(
    work: _CellFunction, portion: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply ``work`` to each ``task`` group. A group's rows must be contiguous, with the ``held`` rows first."""
    slices = (
        batch.slice(indices[0], len(indices))
        for batch in batches
        for _, indices in group_indices_by_name(batch["task"])
    )
    for _, task_batches in groupby(slices, lambda batch: batch["task"][0].as_py()):
        build_table, probe_batches = _split_build_and_probe(task_batches)
        for result in work(build_table, _rebatch(probe_batches, portion)):
            yield from result.to_batches()


def _split_build_and_probe(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.Table, Iterator[pa.RecordBatch]]:
    """Split a group into its build side (``held``) and probe side (``passes``). Probe-only rows are read lazily."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if batch["held"].false_count:
            break
    build_table = pa.Table.from_batches(
        batch.select(["id", "coords"]).slice(0, batch["held"].true_count)
        for batch in buffered
    )
    probe_batches = (
        batch.drop_columns("task").filter(batch["passes"])
        for batch in chain(iter(buffered), batches)
    )
    return build_table.combine_chunks(), probe_batches


def _rebatch(batches: Iterable[pa.RecordBatch], chunk_size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``chunk_size`` rows. The last table may be smaller but is never empty."""
    buffered, remaining = [], chunk_size
    for batch in batches:
        while len(batch):
            buffered.append(batch[:remaining])
            batch = batch[remaining:]
            remaining = remaining - len(buffered[-1])
            if not remaining:
                yield pa.Table.from_batches(buffered)
                buffered, remaining = [], chunk_size
    if buffered:
        yield pa.Table.from_batches(buffered)


def _repartition_by_cell(
    points: DataFrame, cells: CellPartitioner, *extra_keys: str
) -> DataFrame:
    return points.withColumn(
        "task", concat_ws("/", *_CELL_KEYS, *extra_keys)
    ).repartition(cells.tasks, "task")


def group_by_cell(
    points: DataFrame, cells: CellPartitioner, *extra_keys: str
) -> GroupedData:
    """Group by cell over a fixed number of partitions. The search is CPU-bound, so AQE must not coalesce them."""
    return _repartition_by_cell(points, cells, *extra_keys).groupBy("task")


def find_nearest_in_cell(
    queries: pa.Table,
    points: pa.Table,
    k: int,
    skip_self: bool,
    radii: np.ndarray | float = math.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and distances of each query's k nearest points.

    Ties are broken by id. If there are fewer than k points, the distances are padded with infinity.
    """
    ids = np.empty((len(queries), k), dtype=np.int64)
    distances = np.empty((len(queries), k))
    for batch, *neighbours in _iter_nearest_batches(
        queries, points, k, skip_self, radii
    ):
        ids[batch], distances[batch] = neighbours
    return ids, distances


def _iter_nearest_batches(
    queries: pa.Table,
    points: pa.Table,
    k: int,
    skip_self: bool,
    radii: np.ndarray | float,
) -> Iterator[_NeighbourArrays]:
    """Yield :func:`find_nearest_in_cell` results with their query indices, in batches to bound memory use."""
    targets = _Targets(points, k, skip_self)
    coords = to_matrix(queries["coords"])
    query_ids = queries["id"].to_numpy()
    radii = np.broadcast_to(radii, len(queries))
    for batch in targets.index.batches(coords):
        yield batch, *targets.nearest(coords[batch], query_ids[batch], radii[batch])


class _Targets:
    """Target points of a k-nearest neighbour search, indexed in id order."""

    def __init__(self, points: pa.Table, k: int, skip_self: bool):
        # Deduplicate by id: each task of a salted cell may have replicated the same point.
        self.ids, unique_indices = np.unique(points["id"].to_numpy(), return_index=True)
        self.index = PointIndex(to_matrix(points["coords"])[unique_indices])
        self.k = k
        self.skip_self = skip_self

    def nearest(
        self, coords: np.ndarray, query_ids: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positions, distances = self.index.nearest(
            coords, self.k + self.skip_self, radii
        )
        ids = self.ids[positions]
        if not self.skip_self:
            return ids, distances
        distances[ids == query_ids[:, None]] = np.inf
        return _reorder_neighbours(
            np.argsort(np.isinf(distances), kind="stable")[:, : self.k], ids, distances
        )


def explode_neighbours(neighbours: DataFrame) -> DataFrame:
    """Explode neighbour lists into rows of ``id``, ``neighbour_id`` and ``distance``, up to k per point."""
    exploded_df = neighbours.select(
        "id", "distances", posexplode("neighbour_ids").alias("position", "neighbour_id")
    )
    return exploded_df.select(
        "id", "neighbour_id", col("distances")[col("position")].alias("distance")
    )
