"""Test that neighbour lists are finalized in the query's home cell and emitted in batches, without a shuffle."""

import numpy as np
import pytest

from airtrust.scale.neighbours import nearest_neighbours
from airtrust.scale.ordering import TASK_ROWS_SETTING
from airtrust.scale.scratch import materialize
from tests.builders import make_df, rows
from tests.shuffles import large_table_session, get_shuffle_partitionings


def make_points_df(spark, coords: np.ndarray):
    data = [("a", *point) for point in enumerate(coords.tolist())]
    return materialize(
        make_df(spark, "space string, id bigint, coords array<double>", data)
    )


@pytest.mark.parametrize("among_themselves", [True, False])
def test_multi_cell_search_is_exact_and_does_not_shuffle_neighbour_lists(
    spark, among_themselves
):
    spark = large_table_session(spark)
    rng = np.random.default_rng(0)
    spark.conf.set(TASK_ROWS_SETTING, "60")
    targets = rng.normal(size=(300, 5))
    queries = targets if among_themselves else rng.normal(1, 0.1, size=(600, 5))
    queries_df = None if among_themselves else make_points_df(spark, queries)
    neighbours_df = nearest_neighbours(
        make_points_df(spark, targets), {"a": len(targets)}, 5, queries_df
    )
    assert get_shuffle_partitionings(neighbours_df, "distances") == []
    expected_ids = np.linalg.norm(queries[:, None] - targets, axis=2).argsort()[
        :, int(among_themselves) :
    ]
    assert rows(neighbours_df, "id", "neighbour_ids") == list(
        enumerate(expected_ids[:, :5].tolist())
    )
