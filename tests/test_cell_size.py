"""The data held by one worker in a neighbour search is capped by the per-task row limit."""

from airtrust.scale.cells import choose_cell_size
from airtrust.scale.neighbours import MIN_CELL_SIZE
from airtrust.scale.ordering import task_rows


def test_cell_size_is_capped_at_quarter_of_max_task_rows(spark):
    assert {
        4 * choose_cell_size(spark, num_points, MIN_CELL_SIZE)
        for num_points in (10**8, 10**10)
    } == {task_rows(spark)}
