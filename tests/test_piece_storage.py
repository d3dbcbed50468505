"""Partial runs are written by the same tasks that compute them."""

import pytest

from airtrust.operators.stuck import longest_runs
from airtrust.plans.scheduled_run import update_summaries
from tests.builders import make_readings, rows
from tests.lake import Lake


@pytest.mark.parametrize("task_rows", [3, 6])
def test_run_lengths_are_preserved_when_day_or_sensor_exceeds_task_row_limit(
    with_task_rows, tmp_path, task_rows
):
    measurements = [
        row
        for length in range(2, 7)
        for row in make_readings(1, [1.0] * length, location_id=length)
    ]
    lake = Lake(with_task_rows(task_rows), tmp_path, measurements, stations=[])
    runs_df = longest_runs(update_summaries(lake.inputs, lake.zones).pieces())
    assert rows(runs_df, "location_id", "longest_run") == [
        (length, length) for length in range(2, 7)
    ]
