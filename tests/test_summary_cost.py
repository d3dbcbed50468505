"""Summaries shuffle the readings only once, to sort them by time."""

from airtrust.operators.stuck import longest_runs, partial_runs
from airtrust.scale.ordering import TASK_ROWS_SETTING
from tests.builders import day, make_df, make_readings, rows
from tests.shuffles import large_table_session, get_shuffle_partitionings


def test_sort_task_count_scales_with_reading_count(spark):
    spark = large_table_session(spark)
    spark.conf.set(TASK_ROWS_SETTING, "100")
    (shuffle,) = get_shuffle_partitionings(
        partial_runs(
            make_df(spark, "measurements", make_readings(1, [1.0])),
            busiest=1,
            size=500_000,
        )
    )
    assert shuffle.endswith(", 1000)")
