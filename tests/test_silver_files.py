"""Test that silver files stay near their target size and that the file index maps locations to files."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, rand

from airtrust.queries.ingestion import silver_file_index
from airtrust.sources import silver as silver_module
from airtrust.sources.silver import SilverZone
from airtrust.sources.table import PartitionedTable
from tests.builders import day, make_df, make_readings, rows
from tests.compare import connect_duckdb
from tests.interruptions import stopping_at
from tests.test_zones import snapshot_files


def make_skewed_day(spark, day_number: int, num_rows: int = 30_000) -> DataFrame:
    """Generate synthetic readings for locations -100 to 99, with a third of the rows at location 7."""
    return spark.range(num_rows).select(
        expr("IF(id % 3 = 0, 7, id % 200 - 100)").alias("location_id"),
        col("id").alias("sensor_id"),
        rand(day_number).alias("value"),
        lit(day(day_number)).alias("local_date"),
    )


def get_input_bytes(df: DataFrame) -> int:
    return sum(Path.from_uri(path).stat().st_size for path in df.inputFiles())


def assert_index_consistent(zone: SilverZone) -> None:
    by_file = zone.table.read().groupBy(
        "local_date", "location_bucket", col("_metadata.file_name")
    )
    file_stats_df = by_file.agg(
        F.min("location_id").alias("low"),
        F.max("location_id").alias("high"),
        count("*").alias("n"),
    )
    assert rows(zone.files().drop("size_bytes")) == rows(file_stats_df)
    ranges = rows(
        zone.files(), "local_date", "first_location", "last_location", "location_bucket"
    )
    assert all(
        prev[0] != curr[0] or prev[2] < curr[1] or prev[3] == curr[3]
        for prev, curr in zip(ranges, ranges[1:])
    )


def test_small_partition_is_written_as_one_file(spark, tiny_data):
    with connect_duckdb(tiny_data) as connection:
        query = "SELECT local_date, min(location_id), max(location_id), count(*) FROM measurements GROUP BY ALL"
        expected = sorted(connection.sql(query).fetchall())
    assert (
        rows(silver_file_index(spark, tiny_data).drop("location_bucket", "size_bytes"))
        == expected
    )


@pytest.fixture
def zone(spark, folder):
    zone = SilverZone(folder, file_bytes=15_000)
    zone.replace_days(make_skewed_day(spark, 1))
    return zone


def test_location_reads_and_corrections_touch_small_fraction_of_large_partition(
    spark, zone, monkeypatch
):
    assert_index_consistent(zone)
    file_sizes = [size for (size,) in rows(zone.files(), "size_bytes")]
    assert (
        zone.file_bytes / 2 < sum(file_sizes) / len(file_sizes)
        and max(file_sizes) < 2 * zone.file_bytes
    )
    assert (
        get_input_bytes(zone.read_slice([8])) < 0.08 * sum(file_sizes)
        and zone.read_slice([8]).count() == 100
    )
    assert (
        len(zone.read_slice([7]).inputFiles()) > 4
        and zone.read_slice([7]).count() == 10_100
    )
    assert zone.read_slice([]).isEmpty() and zone.read_slice([500]).inputFiles() == []
    monkeypatch.setattr(silver_module, "_MAX_LISTED_LOCATIONS", 2)
    assert zone.read_slice([-3, 0, 2]).count() == 300

    files_before = snapshot_files(zone.table.folder)
    corrections = make_readings(1, [1], location_id=8) + make_readings(
        1, [2], location_id=-999
    )
    zone.replace_days(make_df(spark, "measurements", corrections))
    assert (
        len(
            {
                path.parent
                for path, _ in files_before.items()
                ^ snapshot_files(zone.table.folder).items()
            }
        )
        == 2
    )
    assert (
        rows(zone.read_slice([8, -999]), "value") == [(1,), (2,)]
        and zone.history().count() == 29_902
    )
    assert_index_consistent(zone)


def test_compaction_merges_small_files_splits_large_files_and_preserves_rows(
    spark, zone
):
    zone.replace_days(make_df(spark, "measurements", make_readings(2, [1])))
    expected = rows(zone.history())
    large_file_zone = replace(zone, file_bytes=10**7)
    change_count = zone.changes().count()
    with stopping_at(PartitionedTable, "_clear"):
        large_file_zone.compact(day(1), day(2))
    assert large_file_zone.compact(day(1), day(2)) == []
    assert (
        large_file_zone.files().count() == 2
        and rows(large_file_zone.history()) == expected
    )

    assert zone.compact(day(1), day(2)) == [day(1)]
    assert (
        zone.files().count() > 15
        and rows(zone.history()) == expected
        and zone.changes().count() == change_count
    )
    assert_index_consistent(zone)


def test_read_slice_is_complete_when_interrupted_update_leaves_index_stale(spark, zone):
    with stopping_at(SilverZone, "_enter"):
        zone.replace_days(make_skewed_day(spark, 2, 6_000))
    assert zone.read_slice([8]).count() == 120
    assert_index_consistent(zone)
