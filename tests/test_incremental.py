"""An incremental run processes only the affected partitions and matches a full recompute."""

import gzip
from pathlib import Path

import pytest

from airtrust import cli
from airtrust.operators.delivery import append_publication_fetches
from airtrust.plans import scheduled_run
from airtrust.plans.analysis import Analysis
from airtrust.plans.scheduled_run import RunSettings, Zones
from airtrust.sources.files import Folder
from airtrust.sources.gold import GoldZone
from airtrust.sources.inputs import DELIVERY_TABLES, Inputs
from airtrust.sources.table import PartitionedTable
from tests.builders import at, day, make_df, make_readings, rows, make_station, version
from tests.compare import assert_same_rows
from tests.interruptions import stopping_at
from tests.test_zones import key, snapshot_files

ALL_DELIVERIES_SETTINGS = RunSettings(deliveries=DELIVERY_TABLES)


def get_partition_days(paths) -> set[int]:
    return {
        int(part[-2:])
        for path in paths
        for part in Path(path).parts
        if part.startswith("local_date=")
    }


@pytest.fixture
def zones(spark, tmp_path):
    return Zones.under(spark, str(tmp_path / "zones"))


@pytest.fixture
def inputs(spark, tmp_path):
    """Write twelve days of input data.

    A day 2 reading with a bad timestamp splits a stuck run on day 9. The second delivery corrects day 2.
    """
    history = [
        row
        for n in range(1, 12)
        if n != 9
        for row in make_readings(n, [10 + n % 2, 12, 11, 13, 12, 14])
    ]
    tables = {
        "measurements": history
        + make_readings(9, [50] * 6)
        + make_readings(2, [12], datetime_utc=at(9, 2.5)),
        "archive_files": [version(1, 1, 12, [11, 12, 11, 13, 12, 14])],
        "archive_updates": [
            version(1, 1, 2, [10, 12, 11, 13, 12, 14, 12]),
            version(2, 1, 13, [11, 12, 13] * 2),
        ],
        "unit_factors": [("pm25", "ug/m3", 1.0)],
        "stations": [make_station(1)],
        "fetch_log": [],
    }
    for name, records in tables.items():
        make_df(spark, name, records).coalesce(1).write.parquet(
            f"{tmp_path}/data/{name}.parquet"
        )
    return Inputs(spark, f"{tmp_path}/data")


def test_second_delivery_reads_and_rewrites_only_affected_partitions(
    spark, inputs, zones, tmp_path, monkeypatch
):
    zones.silver.replace_days(inputs.table("measurements"))
    assert rows(scheduled_run.run(inputs, zones), "local_date", "status") == [
        (day(9), "escalated")
    ]

    files_before, scanned_paths, original_scan = (
        snapshot_files(zones.gold.folder),
        [],
        PartitionedTable._scan,
    )

    def spy_scan(table, folders):
        scanned_paths.extend(
            folders if table.folder.path.endswith("measurements") else []
        )
        return original_scan(table, folders)

    with monkeypatch.context() as patch:
        patch.setattr(PartitionedTable, "_scan", spy_scan)
        with stopping_at(GoldZone, "stage"):
            scheduled_run.run(inputs, zones, ALL_DELIVERIES_SETTINGS)
        assert rows(
            scheduled_run.run(inputs, zones, ALL_DELIVERIES_SETTINGS),
            "status",
            "reasons",
        ) == [("quarantined", ["stuck"])]
    assert get_partition_days(scanned_paths) == {2, 9, 13}
    assert get_partition_days(
        path
        for path, _ in snapshot_files(zones.gold.folder).items() ^ files_before.items()
    ) == {2, 9, 13}

    fetch_log_df = append_publication_fetches(
        inputs.table("fetch_log"), zones.bronze.publications.read()
    )
    recomputed_df = Analysis(
        zones.silver.history(), inputs.table("stations"), fetch_log_df
    ).incidents
    assert_same_rows(
        zones.gold.quality_incidents.read()[recomputed_df.columns].toArrow(),
        recomputed_df.toArrow(),
    )

    zones_root = Folder(spark, str(tmp_path / "zones"))
    files_before = snapshot_files(zones_root)
    cli.main(
        [
            "run",
            "--data",
            inputs.folder,
            "--zones",
            zones_root.path,
            "--deliveries",
            *DELIVERY_TABLES,
        ],
        spark,
    )
    assert snapshot_files(zones_root) == files_before
