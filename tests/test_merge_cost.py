"""Replacing location-days shuffles the other rows in the partition only for the sorted write."""

from airtrust.sources.files import Folder
from airtrust.sources.silver import SilverZone
from tests.builders import make_df, make_readings, rows
from tests.shuffles import large_table_session, shuffles_of_writes


def test_correction_shuffles_unchanged_readings_once(spark, folder):
    spark = large_table_session(spark)
    silver = SilverZone(Folder(spark, folder.path))
    silver.replace_days(
        make_df(
            spark,
            "measurements",
            make_readings(1, [1.0, 1.5]) + make_readings(1, [2.0], location_id=2),
        )
    )
    with shuffles_of_writes() as shuffles:
        silver.replace_days(make_df(spark, "measurements", make_readings(1, [3.0])))
    assert len(shuffles) == 1
    assert rows(silver.history(), "location_id", "value") == [(1, 3.0), (2, 2.0)]
