"""Drift detection shuffles each series once and returns the same result for series above the per-task row limit."""

from airtrust.operators.drift import weekly_ks_drift
from tests.builders import day, make_df, make_readings, rows
from tests.shuffles import large_table_session, get_shuffle_partitionings

WEEKLY_READINGS = [
    *make_readings(1, [1.0, 2.0, 2.0, 3.0]),
    *make_readings(8, [2.0, 3.0, 4.0, 5.0]),
    *make_readings(1, [1.0], location_id=2),
    *make_readings(8, [2.0], location_id=2),
]


def test_weekly_drift_shuffles_once_and_handles_oversized_series(spark, with_task_rows):
    drift_df = weekly_ks_drift(
        make_df(large_table_session(spark), "measurements", WEEKLY_READINGS)
    )
    assert len(get_shuffle_partitionings(drift_df, "location_id")) == 1
    expected = [(1, day(8), 4, 4, 0.5), (2, day(8), 1, 1, 1.0)]
    for actual_df in (
        drift_df,
        weekly_ks_drift(make_df(with_task_rows(3), "measurements", WEEKLY_READINGS)),
    ):
        assert (
            rows(
                actual_df,
                "location_id",
                "week_start",
                "baseline_count",
                "current_count",
                "ks",
            )
            == expected
        )
