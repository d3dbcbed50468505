"""Detector memory use in a Python worker is bounded, regardless of halo points per cell or neighbours per block."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from airtrust.models import lof
from airtrust.scale import neighbours
from airtrust.scale.cells import plan_cells
from tests import brute_force
from tests.builders import make_df, rows


def to_fixed_size_list_array(values: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(values.ravel(), values.shape[1])


def points(ids: np.ndarray, coords: np.ndarray, **constants) -> pa.Table:
    constant_columns = {
        name: pa.repeat(value, len(ids)) for name, value in constants.items()
    }
    return pa.table(
        {"id": ids, "coords": to_fixed_size_list_array(coords), **constant_columns}
    )


def test_worker_receives_all_query_points_and_candidates_in_bounded_chunks(spark):
    def make_points_df(ids: range):
        records = [("a", 0, point_id, [1.0]) for point_id in ids]
        return make_df(
            spark, "space string, cell int, id bigint, coords array<double>", records
        )

    def count_rows(queries, candidate_chunks):
        return (
            pa.table({"visitors": [len(queries)], "hosts": [len(chunk)]})
            for chunk in candidate_chunks
        )

    local_df = make_points_df(range(10))
    query_df = make_points_df(range(7))
    halo_df = make_points_df(range(10, 105))
    cells = plan_cells(local_df, {"a": 10}, 10)
    schema = "visitors bigint, hosts bigint"
    counts_df = neighbours._apply_per_cell(
        cells, count_rows, schema, local_df, query_df, halo_df, hold_visitors=True
    )
    assert sorted(rows(counts_df)) == [(7, 5)] + [(7, 20)] * 5


def peak_of_borrowing(batches: int) -> int:
    rng = np.random.default_rng(0)
    arrow_bytes = []
    baseline_bytes = pa.total_allocated_bytes()

    def generate_batches():
        for batch_index in range(batches):
            ids = np.arange(1000) + 1000 * batch_index
            coords = rng.normal(size=(1000, 2))
            arrow_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
            yield from points(
                ids, coords, task="a/0", held=batch_index == 0, passes=True
            ).to_batches()

    tracemalloc.start()
    try:
        results = neighbours._process_cell_groups(
            lambda *args: neighbours._search_neighbours(5, True, np.inf, *args),
            2000,
            generate_batches(),
        )
        assert sum(map(len, results)) == 1000 and len(arrow_bytes) == batches
        return tracemalloc.get_traced_memory()[1] + max(arrow_bytes)
    finally:
        tracemalloc.stop()


def test_peak_memory_does_not_grow_with_halo_size():
    _, small_peak, large_peak = map(peak_of_borrowing, (3, 8, 80))
    assert large_peak < 1.2 * small_peak


@pytest.mark.parametrize("radius", [0.0, 0.25, np.inf])
@pytest.mark.parametrize("portions", [1, 4, 150])
def test_neighbours_are_independent_of_chunking_with_ties_and_duplicates(
    portions, radius
):
    rng = np.random.default_rng(1)
    coords = rng.normal(size=(400, 2)).round(1)
    shuffled_ids = rng.permutation(600) % 400
    chunks = (
        points(ids, coords[ids]) for ids in np.array_split(shuffled_ids, portions)
    )
    result = pa.concat_tables(
        neighbours._search_neighbours(
            10, True, radius, points(np.arange(400), coords), chunks
        )
    )

    expected = list(zip(*brute_force.nearest(coords, 10)))
    assert result.sort_by("id")["neighbour_ids"].to_pylist() == [
        ids[distances <= radius].tolist() for ids, distances in expected
    ]
    assert result.sort_by("id")["distances"].to_pylist() == [
        distances[distances <= radius].tolist() for _, distances in expected
    ]


def test_block_scoring_peak_memory_is_a_fraction_of_neighbour_list_size():
    rng = np.random.default_rng(2)
    ids = np.arange(65_536)
    neighbour_ids = rng.choice(ids, (len(ids), 20))
    distances = np.sort(rng.random((len(ids), 20)))
    neighbour_lists = pa.table(
        {
            "id": ids,
            "neighbour_ids": to_fixed_size_list_array(neighbour_ids),
            "distances": to_fixed_size_list_array(distances),
        }
    )
    neighbour_stats = pa.table(
        {"id": ids, "k_distance": distances[:, -1], "density": np.ones(len(ids))}
    )
    tracemalloc.start()
    try:
        scores = lof._score_block(neighbour_lists, neighbour_stats)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < neighbour_lists.nbytes / 4
    assert np.allclose(
        scores["lof"], np.maximum(distances, distances[neighbour_ids, -1]).mean(axis=1)
    )
