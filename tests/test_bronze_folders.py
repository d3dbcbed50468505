"""Tests for bronze folders of gzip files: in-place queries, streaming ingestion and audits against the source."""

import gzip
import re
from datetime import date
from pathlib import Path

import pytest

from airtrust import cli
from airtrust.operators.raw_files import current_versions, raw_rows
from airtrust.plans import audit
from airtrust.sources import bronze_sql
from airtrust.sources.bounded_sql import UnboundedReadError
from airtrust.sources.bronze import BronzeZone
from airtrust.sources.bronze_sql import Bounds
from airtrust.sources.files import Folder
from airtrust.sources.silver import SilverZone
from airtrust.streaming.files import stream_folder_to_silver
from tests.builders import day, make_df, rows, version
from tests.interruptions import stopping_at
from tests.test_plans import explain_plan
from tests.test_zones import key, snapshot_files

JANUARY = [date(2024, 1, 1)]
FEBRUARY_KEY = (
    "records/csv.gz/locationid=1/year=2024/month=02/location-1-20240201.csv.gz"
)


def make_gzip_file(*values: object) -> bytes:
    return gzip.compress(version(1, 1, 1, values)[-1].encode(), mtime=0)


def corrupt_byte(content: bytes, position: int) -> bytes:
    """Return a copy of `content` with the byte at `position` inverted."""
    corrupted = bytearray(content)
    corrupted[position] ^= 0xFF
    return bytes(corrupted)


def write_files(folder: Folder, files: dict[str, bytes]) -> Folder:
    for name, content in files.items():
        Path(folder.path, name).parent.mkdir(parents=True, exist_ok=True)
        Path(folder.path, name).write_bytes(content)
    return folder


@pytest.fixture
def bronze(spark, tmp_path):
    valid_files = {
        key(1, 1): make_gzip_file(1, 2),
        key(-2, 1): make_gzip_file(3),
        FEBRUARY_KEY: make_gzip_file(4),
        key(1, 3): gzip.compress(b""),
    }
    valid_files[key(1, 2)] = gzip.compress(
        '﻿ VALUE ,units\r\n\r\n5,"µg,m³"\r\n'.encode()
    )
    corrupt_files = {
        key(1, 4): make_gzip_file(6)[:-6],
        key(1, 5): corrupt_byte(make_gzip_file(7), -5),
        key(1, 6): b"",
        key(1, 7): b"no gzip",
    }
    invalid_key_files = {
        f"{key(1, 8)}.tmp": make_gzip_file(8),
        key(1, 9).replace("locationid=1", "locationid=3"): make_gzip_file(9),
    }
    return BronzeZone(
        write_files(
            Folder(spark, str(tmp_path / "with space/bronze")),
            valid_files | corrupt_files | invalid_key_files,
        )
    )


def test_native_reader_returns_rows_from_valid_files_only(bronze):
    files_before = snapshot_files(bronze.folder)
    raw_df = bronze_sql.read_raw_table(bronze, Bounds(months=JANUARY))
    assert rows(raw_df, "file_location_id", "file_date", "value", "units") == [
        (-2, day(1), "3", "ug/m3"),
        (1, day(1), "1", "ug/m3"),
        (1, day(1), "2", "ug/m3"),
        (1, day(2), "5", "µg,m³"),
    ]
    assert snapshot_files(bronze.folder) == files_before
    assert rows(raw_df) == rows(raw_rows(bronze.scan(end=day(31))))


def test_bronze_read_requires_partition_filter_and_prunes_without_python_workers(
    spark, bronze
):
    result_df = bronze_sql.sql(
        bronze,
        "SELECT value FROM bronze WHERE file_location_id > 0",
        Bounds([1, 9], [day(40)]),
    )
    assert rows(result_df) == [("4",)] and [
        Path(path).name for path in result_df.inputFiles()
    ] == [Path(FEBRUARY_KEY).name]
    filters = re.search("PartitionFilters: .*", explain_plan(result_df))[0]
    assert "202402" in filters and re.search(r"locationid#\d+L > 0", filters)
    assert not re.search("Python|Arrow|Exchange", explain_plan(result_df))

    bronze_sql.register_view(bronze, Bounds([-2]), "one_station")
    assert rows(spark.sql("SELECT value FROM one_station")) == [("3",)]
    assert all(
        bronze_sql.read_raw_table(bronze, partition_filter).isEmpty()
        for partition_filter in (Bounds([]), Bounds(months=[day(-40)]))
    )
    with pytest.raises(ValueError):
        Bounds()
    with pytest.raises(UnboundedReadError):
        bronze_sql.sql(bronze, "SELECT * FROM one_station", Bounds([1]))


def test_sql_returns_latest_version_of_corrected_file(spark, tmp_path):
    bronze = BronzeZone(Folder(spark, f"{tmp_path}/bronze"))
    file_versions = [
        version(1, 1, 1, [1]),
        version(2, 1, 2, [2]),
        version(3, 1, 1, [3], 1),
        version(4, 1, 1, [4, 5], 2),
    ]
    for count in (2, 3, 4):
        archive_df = make_df(spark, "archive_files", file_versions[:count])
        bronze.take_in(archive_df, current_versions(archive_df))
    options = [
        "--statement",
        "SELECT value FROM bronze",
        "--months",
        "2024-01",
        "--output",
        f"{tmp_path}/answer",
    ]
    cli.main(["raw-sql", "--zones", str(tmp_path), *options], spark)
    assert rows(spark.read.parquet(f"{tmp_path}/answer")) == [("2",), ("4",), ("5",)]


def test_stream_ingests_each_valid_file_into_silver_exactly_once(spark, bronze, folder):
    silver = SilverZone(folder)
    factors_df = make_df(spark, "unit_factors", [])
    stream_folder_to_silver(bronze.folder, factors_df, silver)
    write_files(bronze.folder, {key(10, 1): make_gzip_file(10)})
    with stopping_at(SilverZone, "merge_files", after=True):
        stream_folder_to_silver(bronze.folder, factors_df, silver)
    stream_folder_to_silver(bronze.folder, factors_df, silver)
    assert rows(silver.history(), "location_id", "value") == [
        (-2, 3),
        (1, 1),
        (1, 2),
        (1, 4),
        (1, 5),
        (10, 10),
    ]
    assert set(rows(silver.changes(after=1), "location_id")) == {(10,)}


def test_audit_detects_corrupt_byte_and_compares_files_only_in_mismatched_folders(
    spark, folder, monkeypatch
):
    intact = make_gzip_file(1, 2, 3)
    compared_keys = []
    original_judge_files = audit._judge_files
    identical_files = {
        key(location, n): make_gzip_file(location, n)
        for location in range(10, 50)
        for n in (1, 2)
    } | {FEBRUARY_KEY: b""}
    cases = {
        key(1, 1): (intact, intact, "identical"),
        key(1, 2): (intact, corrupt_byte(intact, 4), "repacked"),
        key(1, 3): (intact, corrupt_byte(intact, -1), "unreadable"),
        key(1, 4): (intact, corrupt_byte(intact, 30), "unreadable"),
        key(1, 5): (intact, b"", "unreadable"),
        key(1, 6): (intact[:-3], intact, "differs"),
        # Swapped file contents must be detected even though the folder as a whole holds the same bytes.
        key(2, 1): (intact, make_gzip_file(4), "differs"),
        key(2, 2): (make_gzip_file(4), intact, "differs"),
        key(3, 1): (intact, None, "not_copied"),
        f"{key(3, 1)}.tmp": (None, intact, "no_source"),
        "_stray": (None, b"", "no_source"),
    }
    source, bronze = (
        write_files(
            folder / name,
            identical_files
            | {
                object_key: case[side]
                for object_key, case in cases.items()
                if case[side] is not None
            },
        )
        for side, name in enumerate(("source", "bronze"))
    )
    files_before = snapshot_files(folder)
    monkeypatch.setattr(
        audit,
        "_judge_files",
        lambda *args: compared_keys.extend(rows(args[0], "object_key"))
        or original_judge_files(*args),
    )
    result = audit.audit_folders(source, bronze, folder / "report")

    expected = [(object_key, "identical", True) for object_key in identical_files] + [
        (object_key, case[2], False) for object_key, case in cases.items()
    ]
    assert rows(result.files) == sorted(
        (object_key, object_key.rpartition("/")[0], *rest)
        for object_key, *rest in expected
    )
    assert {object_key for (object_key,) in compared_keys} == set(cases)
    report_df = spark.read.parquet((folder / "report/folders").path)
    assert (
        report_df.count() == 45
        and report_df.filter(
            "folder_intact <> (source_digest <=> bronze_digest)"
        ).isEmpty()
    )
    january_df = report_df.filter(f"folder = '{Path(key(1, 1)).parent}'")
    assert rows(
        january_df, "identical", "repacked", "unreadable", "differs", "not_copied"
    ) == [(1, 1, 3, 1, 0)]
    assert files_before == snapshot_files(source) | snapshot_files(bronze)


def test_audit_of_missing_folders_is_empty_and_rejects_output_inside_inputs(folder):
    assert audit.audit_folders(
        folder / "a", folder / "b", folder / "report"
    ).files.isEmpty()
    with pytest.raises(ValueError):
        audit.audit_folders(folder / "a", folder / "b", folder / "b/report")
