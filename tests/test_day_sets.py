"""Location-days are filtered with a compact bitmask table, without shuffling the readings."""

from datetime import date, timedelta

from airtrust.scale.day_sets import DaySet
from airtrust.sources.files import Folder
from airtrust.sources.silver import SilverZone
from tests.builders import day, make_df, make_readings, rows
from tests.shuffles import large_table_session, get_shuffle_partitionings

DAYS_SCHEMA = "location_id bigint, local_date date"


def test_day_set_matches_join_semantics_with_one_bitmask_per_64_days(spark):
    location_days = [
        (location, date(1970, 1, 1) + timedelta(days=n))
        for location in (-1, 2)
        for n in range(-64, 128)
    ]
    null_keys = [(None, location_days[0][1]), (2, None)]
    day_set = DaySet.of(make_df(spark, DAYS_SCHEMA, location_days[::5] * 2 + null_keys))
    all_days_df = make_df(spark, DAYS_SCHEMA, location_days + null_keys)
    assert rows(day_set.inside(all_days_df)) == location_days[::5]
    assert set(rows(day_set.outside(all_days_df))) == {
        *location_days,
        *null_keys,
    } - set(location_days[::5])
    assert day_set.masks.dropna().count() == 6


def test_reads_changed_days_without_shuffling_readings(spark, folder):
    spark = large_table_session(spark)
    silver = SilverZone(Folder(spark, folder.path))
    silver.replace_days(
        make_df(
            spark,
            "measurements",
            make_readings(1, [1.0]) + make_readings(1, [2.0], location_id=2),
        )
    )
    silver.replace_days(make_df(spark, "measurements", make_readings(1, [3.0])))
    assert not get_shuffle_partitionings(silver.read_days(silver.changes(1)))
    assert rows(silver.read_changed(1), "location_id", "local_date", "value") == [
        (1, day(1), 3.0)
    ]
    assert rows(silver.read_changed(0), "location_id", "value") == [(1, 3.0), (2, 2.0)]
