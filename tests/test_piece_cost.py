"""Partial runs are assigned their keys in the task that computes them, avoiding an extra shuffle."""

from airtrust.plans.summarise import _build_partial_runs, _with_utc_date
from airtrust.scale.scratch import materialize
from tests.builders import at, make_df, make_readings, rows
from tests.shuffles import large_table_session, get_shuffle_partitionings


def test_partial_runs_of_unskewed_days_are_not_reshuffled(spark):
    spark = large_table_session(spark)
    silver_df = materialize(
        _with_utc_date(
            make_df(spark, "measurements", make_readings(1, [1.0, 1.0, 2.0, 3.0], 21))
        )
    )
    partial_runs_df = _build_partial_runs(
        silver_df,
        silver_df.withColumn("searched_with", silver_df.local_date).limit(0),
        busiest=3,
        size=4,
    )
    assert len(get_shuffle_partitionings(partial_runs_df, "location_id")) == 1
    actual = rows(partial_runs_df.select("time_slice.start", "value", "run_length"))
    assert actual == [(at(1, 21), 1.0, 2), (at(1, 21), 2.0, 1), (at(2), 3.0, 1)]
