"""Tests for the scaling primitives, with limits set low enough that small inputs take the large-group code paths."""

import statistics
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rand, spark_partition_id

from airtrust.scale import range_sums
from airtrust.scale.box_tree import PointIndex
from airtrust.scale.cells import plan_cells
from airtrust.scale.components import radius_connected_components, connected_components
from airtrust.scale.moments import exact_moments
from airtrust.scale.neighbours import nearest_neighbours
from airtrust.scale.ordering import compute_exact_quantiles, add_row_numbers
from airtrust.scale.parallel import run_concurrently
from airtrust.scale.range_sums import with_radius_sums
from airtrust.scale.scratch import materialize, scratch_scope, get_shared_folder
from airtrust.scale.skew import join_lookup, salted_join
from airtrust.sources.files import Folder
from tests import brute_force
from tests.builders import day, make_df, rows


def make_points_df(spark, coords, space="a"):
    data = [(space, point_id, list(point)) for point_id, point in enumerate(coords)]
    return materialize(
        make_df(spark, "space string, id bigint, coords array<double>", data)
    )


@pytest.fixture(scope="module")
def awkward_points():
    """Return a shuffled mix of a dense cluster, a lattice with tied distances, duplicate points and far outliers."""
    rng = np.random.default_rng(3)
    parts = [
        rng.normal(0, 0.3, (400, 3)),
        rng.integers(0, 6, (300, 3)) / 2,
        np.ones((15, 3)),
        np.eye(3) * 500,
    ]
    return rng.permutation(np.vstack(parts))


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(2)))
        assert scoped_df.count() == 2
    assert not any(Folder(spark, path).exists() for path in scoped_df.inputFiles())
    assert outer_df.count() == 1


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, lambda: 1, spark.range(2).count) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_row_numbers_are_consecutive_in_large_groups(with_task_rows):
    data = [
        (group, n % 7, n)
        for group, size in ((None, 300), ("large", 500), ("small", 5))
        for n in range(size)
    ]
    df = make_df(with_task_rows(40), "grp string, score int, id int", data)
    numbered = rows(
        add_row_numbers(df, ["grp"], [-col("score"), "id"], "place"),
        "grp",
        "place",
        "id",
    )
    for group in (None, "large", "small"):
        ordered = sorted(
            (row for row in data if row[0] == group), key=lambda row: (-row[1], row[2])
        )
        assert [row[1:] for row in numbered if row[0] == group] == [
            (n, row[2]) for n, row in enumerate(ordered, 1)
        ]


@pytest.mark.parametrize("task_rows", [30, 10_000])
def test_weighted_quantiles_match_quantiles_of_repeated_values(
    with_task_rows, task_rows
):
    rng = np.random.default_rng(5)
    values = rng.normal(size=400).round(1)
    weights = rng.integers(1, 5, 400)
    data = [("a", value, weight) for value, weight in zip(values, weights)] + [
        ("a", None, 9),
        ("b", 2.0, 1),
    ]
    df = make_df(
        with_task_rows(task_rows), "grp string, value double, weight bigint", data
    )
    probabilities = {"low": 0.0, "middle": 0.5, "odd": 0.377, "high": 1.0}
    large_group, single_row_group = rows(
        compute_exact_quantiles(df, ["grp"], probabilities, col("weight"))
    )
    assert large_group[1:] == pytest.approx(
        np.quantile(np.repeat(values, weights), list(probabilities.values()))
    )
    assert single_row_group == ("b", 2.0, 2.0, 2.0, 2.0)


@settings(max_examples=60, deadline=None, database=None)
@given(
    arrays(
        float, st.tuples(st.integers(1, 400), st.just(2)), elements=st.integers(-9, 9)
    ),
    st.integers(1, 25),
)
def test_point_index_search_matches_brute_force(points, k):
    indices, distances = PointIndex(points).nearest(points + 0.5, k, np.inf)
    expected_indices, expected_distances = brute_force.nearest(points, k, points + 0.5)
    assert np.array_equal(indices[:, : len(points)], expected_indices)
    assert np.array_equal(distances[:, : len(points)], expected_distances)


@pytest.mark.parametrize("task_rows", [64, 10_000])
def test_nearest_neighbours_match_brute_force_including_ties(
    with_task_rows, awkward_points, task_rows
):
    points_df = make_points_df(with_task_rows(task_rows), awkward_points)
    actual = rows(nearest_neighbours(points_df, {"a": len(awkward_points)}, 10))
    expected_ids, expected_distances = brute_force.nearest(awkward_points, 10)
    assert [row[1] for row in actual] == expected_ids.tolist()
    assert [row[2] for row in actual] == expected_distances.tolist()


def test_nearest_neighbours_handle_queries_skewed_to_one_cell(
    with_task_rows, awkward_points
):
    spark = with_task_rows(100)
    cluster = np.random.default_rng(1).normal(2.8, 0.01, (900, 3))
    queries_df = make_points_df(spark, cluster).union(
        make_points_df(spark, [[0, 0, 0]], "unseen").withColumn("id", lit(-1))
    )
    points_df = make_points_df(spark, awkward_points)
    unmatched_row, *actual = rows(
        nearest_neighbours(points_df, {"a": len(awkward_points)}, 5, queries_df)
    )
    assert unmatched_row == (-1, [], [])
    assert [row[1] for row in actual] == brute_force.nearest(
        awkward_points, 5, cluster
    )[0].tolist()


def test_cell_size_stays_bounded_when_max_leaves_is_reached(with_task_rows):
    points_df = make_points_df(
        with_task_rows(100), np.random.default_rng(2).normal(size=(2000, 2))
    )
    cells = plan_cells(points_df, {"a": 2000}, cell_points=100, max_leaves=4)
    assigned_df = materialize(
        points_df.select(
            cells.home().alias("cell"), cells.within(lit(0.0)).alias("reached")
        )
    )
    assert cells.shards == 5
    assert assigned_df.groupBy("cell").count().agg(F.max("count")).first()[0] < 200
    assert assigned_df.filter(
        "NOT array_contains(reached, cell) OR size(reached) < 5"
    ).isEmpty()


@pytest.mark.parametrize("task_rows", [20, 10_000])
def test_connected_components_of_chain_and_star_graphs(with_task_rows, task_rows):
    chain = np.random.default_rng(4).permutation(200).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *[(600, leaf) for leaf in range(500, 560)],
        (900, 901),
        (901, 900),
    ]
    labels_df = connected_components(
        make_df(with_task_rows(task_rows), "src bigint, dst bigint", edges)
    )
    expected = {
        **dict.fromkeys(range(200), 0),
        **dict.fromkeys([*range(500, 560), 600], 500),
        900: 900,
        901: 900,
    }
    assert dict(rows(labels_df)) == expected


@pytest.mark.parametrize("dimensions, extent", [(2, 17), (5, 2.6)])
def test_radius_connected_components_match_brute_force(spark, dimensions, extent):
    # The density is close to forming one giant component, so every edge matters. The line spans multiple tiles.
    scattered = np.random.default_rng(6).uniform(0, extent, (1500, dimensions))
    line = np.outer(np.arange(1000), np.eye(dimensions)[0] * 0.49) - 5
    points = np.vstack([scattered, line, scattered[:50]])
    actual = rows(
        radius_connected_components(make_points_df(spark, points), 0.5, dimensions)
    )
    expected = brute_force.components(
        brute_force.pairwise_distances(points, points) <= 0.5
    )
    assert len(set(expected)) > 20
    assert [component for _, component in actual] == expected.tolist()


@pytest.mark.parametrize("task_rows", [40, 10_000])
def test_radius_sums_match_brute_force(with_task_rows, task_rows):
    spark = with_task_rows(task_rows)
    rng = np.random.default_rng(8)
    coords = rng.uniform(0, 10, (200, 2))
    days = [day(1), day(2), day(65), day(-20_000)]
    amounts = rng.integers(1, 9, (200, len(days))) * (
        rng.random((200, len(days))) < 0.8
    )
    nonzero_indices = list(zip(*np.nonzero(amounts)))
    data = [(i, days[j], amounts[i, j]) for i, j in nonzero_indices]
    values_df = make_df(spark, "id bigint, local_date date, amount bigint", data)
    expected_sums = (
        brute_force.pairwise_distances(coords, coords) <= 2
    ) @ amounts - amounts
    result_df = with_radius_sums(
        make_points_df(spark, coords), values_df, [], ["amount"], 2.0
    )
    assert rows(result_df) == sorted(
        (i, days[j], amounts[i, j], expected_sums[i, j]) for i, j in nonzero_indices
    )


def test_radius_sums_use_cell_totals_for_dense_clusters(with_task_rows, monkeypatch):
    spark = with_task_rows(40)
    rng = np.random.default_rng(9)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    coords = np.concatenate(
        [rng.normal(0, 0.2, (600, 2)), rng.uniform(-4, 4, (100, 2))]
    )
    amounts = rng.integers(1, 9, len(coords))
    captured = []
    original_fn = range_sums._wholly_within
    monkeypatch.setattr(
        range_sums,
        "_wholly_within",
        lambda *args: captured.append(original_fn(*args)) or captured[0],
    )
    values_df = make_df(
        spark,
        "id bigint, local_date date, amount bigint",
        [(n, day(1), x) for n, x in enumerate(amounts)],
    )
    result_df = with_radius_sums(
        make_points_df(spark, coords), values_df, [], ["amount"], 2.0
    )
    expected_sums = (
        brute_force.pairwise_distances(coords, coords) <= 2
    ) @ amounts - amounts
    assert rows(result_df, "id", "amount", "amount_around") == list(
        zip(range(len(coords)), amounts, expected_sums)
    )
    assert {
        home_cell == covered_cell for home_cell, covered_cell in rows(captured[0])
    } == {True, False}


def test_salted_join_spreads_hot_key_across_partitions(with_task_rows):
    spark = with_task_rows(50)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 10 < 2 THEN id % 10 END AS key"
    )
    lookup_df = make_df(
        spark, "key bigint, name string", [(None, "hot"), (0, "cool"), (7, "unused")]
    )
    joined_df = salted_join(
        skewed_df, lookup_df, ["key"], ["id"], "left", null_safe=True
    )
    assert rows(joined_df, "id", "name") == [
        (n, {0: "cool", 1: None}.get(n % 10, "hot")) for n in range(3000)
    ]
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1500
    )


def test_salted_join_spreads_duplicate_rows_across_partitions(with_task_rows):
    spark = with_task_rows(50)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    duplicates_df = spark.range(3000, numPartitions=30).selectExpr(
        "id div 3000 AS key", "7 AS value"
    )
    joined_df = salted_join(
        duplicates_df,
        make_df(spark, "key bigint, name string", [(0, "hot")]),
        ["key"],
        ["value"],
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 1500


def test_all_hot_keys_are_salted_when_too_many_to_broadcast(
    with_task_rows, monkeypatch
):
    monkeypatch.setattr("airtrust.scale.skew._MAX_SHIPPED_ROWS", 4)
    spark = with_task_rows(5)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(3000).selectExpr("id", "least(id % 30, 20) AS key")
    joined_df = join_lookup(
        skewed_df,
        spark.range(21).selectExpr("id AS key", "-id AS name"),
        ["key"],
        ["id"],
    )
    actual = joined_df.select("id", "name", spark_partition_id()).collect()
    assert sorted(row[:2] for row in actual) == [
        (n, -min(n % 30, 20)) for n in range(3000)
    ]
    assert all(
        len({partition_id for _, name, partition_id in actual if name == -key}) > 1
        for key in range(21)
    )


def test_moments_are_exact_for_any_row_order_and_magnitude(spark):
    rng = np.random.default_rng(4)
    groups = {
        "cancelling": [1e17, 0.1, -1e17, 0.2, 0.0],
        "narrow": (1e9 + rng.normal(0, 1e-5, 200)).tolist(),
        "wide": [
            *(rng.normal(size=200) * 10.0 ** rng.integers(-300, 300, 200)).tolist(),
            -1.7e308,
        ],
        "tiny": [5e-324, 1e-310, 2.0**-1022],
        "borders": [
            np.nextafter(2.0**power, direction).item()
            for power in range(-9, 9)
            for direction in (0, np.inf)
        ],
    }
    data = [
        (name, value)
        for name, samples in groups.items()
        for value in [*samples, None, float("nan"), float("inf")]
    ]
    df = make_df(spark, "name string, x double", [*data, ("nulls", None)])
    actual, reshuffled = (
        exact_moments(df.repartition(n, rand(n)), "name", {"x": col("x")})
        for n in (1, 7)
    )
    assert (
        actual == reshuffled
        and actual["nulls"]["x"].mean is actual["nulls"]["x"].deviation is None
    )
    for name, values in groups.items():
        moments = actual[name]["x"]
        assert (moments.rows, moments.count) == (len(values) + 3, len(values))
        assert (moments.mean, moments.deviation) == (
            statistics.mean(values),
            statistics.pstdev(values),
        )
