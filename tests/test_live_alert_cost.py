"""Series that are new to a stream have no existing state, so their counters need no merge."""

from airtrust.sources.files import Folder
from airtrust.sources.inputs import Inputs
from airtrust.streaming.pollution import update_fused_station_alerts
from tests.builders import make_df, make_readings, rows, make_station
from tests.shuffles import large_table_session, shuffles_of_writes


def test_new_series_counters_avoid_self_join(spark, tmp_path):
    spark = large_table_session(spark)
    make_df(spark, "measurements", make_readings(1, [1.0, 3.0])).write.parquet(
        str(tmp_path / "measurements.parquet")
    )
    stream = Inputs(spark, str(tmp_path)).stream("measurements")
    state_folder = Folder(spark, str(tmp_path / "state"))
    with shuffles_of_writes("squared_deviations") as shuffles:
        update_fused_station_alerts(
            stream,
            make_df(spark, "fetch_log", []),
            make_df(spark, "stations", [make_station(1)]),
            state_folder,
        )
    assert not any(
        "sensor_id" in shuffle and "local_date" in shuffle for shuffle in shuffles
    )
    assert rows(
        spark.read.parquet((state_folder / "counters").path),
        "value_count",
        "squared_deviations",
    ) == [(2, 2.0)]
