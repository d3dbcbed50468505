"""Test that a late-arriving file does not trigger a re-sort of the rest of a large date partition."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from airtrust.sources.files import Folder
from airtrust.sources.silver import SilverZone
from airtrust.sources.table import PartitionedTable
from tests.builders import make_df, make_readings, rows
from tests.interruptions import stopping_at
from tests.test_silver_files import assert_index_consistent


def make_day_df(
    zone: SilverZone, location_ids: range | list[int], value: float
) -> DataFrame:
    readings = [
        row
        for location_id in location_ids
        for row in make_readings(1, [value], location_id=location_id)
    ]
    return make_df(zone.folder.spark, "measurements", readings[::-1])


def assert_zone_contents(
    zone: SilverZone, file_row_counts: list[int], corrections: dict[int, float]
) -> None:
    assert rows(zone.history(), "location_id", "value") == sorted(
        (dict.fromkeys(range(100), 1.0) | corrections).items()
    )
    ids_per_file = [
        pq.ParquetFile(path).read()["location_id"].to_pylist()
        for path in zone.history().inputFiles()
    ]
    assert sorted(map(len, ids_per_file)) == file_row_counts and all(
        ids == sorted(ids) for ids in ids_per_file
    )
    assert_index_consistent(zone)


@pytest.fixture
def zone(with_task_rows, folder):
    zone = SilverZone(Folder(with_task_rows(100), folder.path))
    zone.replace_days(make_day_df(zone, range(100), 1.0))
    return zone


def test_small_corrections_share_one_extra_file_and_large_ones_are_merged(zone):
    zone.replace_days(make_day_df(zone, [50], 2.0))
    assert_zone_contents(zone, [1, 99], {50: 2.0})
    zone.replace_days(make_day_df(zone, [7, 200], 3.0))
    assert_zone_contents(zone, [3, 98], {7: 3.0, 50: 2.0, 200: 3.0})
    assert rows(zone.read_slice([7, 8]), "value") == [(1.0,), (3.0,)]
    zone.replace_days(make_day_df(zone, range(40), 4.0))
    assert_zone_contents(
        zone, [101], {**dict.fromkeys(range(40), 4.0), 50: 2.0, 200: 3.0}
    )


def test_interruption_after_staging_does_not_lose_or_duplicate_rows(zone):
    with stopping_at(PartitionedTable, "_write", after=True):
        zone.replace_days(make_day_df(zone, [50], 2.0))
    assert_zone_contents(zone, [1, 99], {50: 2.0})
