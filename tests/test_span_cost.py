"""Test that sizing the run detection step shuffles one row per day rather than one per sensor and day."""

from airtrust.plans.scheduled_run import update_summaries
from tests.builders import make_readings
from tests.lake import Lake
from tests.shuffles import large_table_session, get_shuffle_partitionings


def test_finding_peak_load_does_not_reshuffle_spans(spark, tmp_path, monkeypatch):
    lake = Lake(
        large_table_session(spark), tmp_path, make_readings(1, [1.0, 1.5]), stations=[]
    )
    df_class, shuffles = type(spark.range(0)), []
    original_first = df_class.first
    monkeypatch.setattr(
        df_class,
        "first",
        lambda df: shuffles.append(get_shuffle_partitionings(df, "sensor_id"))
        or original_first(df),
    )
    update_summaries(lake.inputs, lake.zones)
    assert shuffles and not any(shuffles)
