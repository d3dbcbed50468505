"""Regional windows deduplicate readings without spreading a sensor-day across partitions."""

from airtrust.sources.files import Folder
from airtrust.sources.inputs import Inputs
from airtrust.streaming.pollution import update_regional_windows
from tests.builders import make_df, make_readings, rows, make_station
from tests.shuffles import large_table_session, shuffles_of_writes


def test_deduplication_keeps_sensor_day_in_one_partition(spark, tmp_path):
    spark = large_table_session(spark)
    readings = make_readings(1, [1.0, 2.0]) * 2 + make_readings(1, [6.0])
    make_df(spark, "measurements", readings).write.parquet(
        str(tmp_path / "measurements.parquet")
    )
    stream = Inputs(spark, str(tmp_path)).stream("measurements")
    stations = [make_station(1, region_id=1)]
    with shuffles_of_writes() as shuffles:
        result = update_regional_windows(
            stream,
            make_df(spark, "stations", stations),
            Folder(spark, str(tmp_path / "state")),
        )
    assert shuffles and not any("value" in shuffle for shuffle in shuffles)
    assert rows(result, "readings", "mean_value", "peak") == [(3, 3.0, 6.0)] * 4
