"""Each streaming view must match the batch result over all rows, regardless of micro-batch splits or interruptions."""

import shutil
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from airtrust.cli import STREAMS
from airtrust.scale.parallel import run_concurrently
from airtrust.sources.files import Folder
from airtrust.sources.gold import GoldZone
from airtrust.sources.inputs import Inputs
from airtrust.sources.silver import SilverZone
from airtrust.sources.table import PartitionedTable
from airtrust.streaming import files, pollution, runner, sensors
from airtrust.streaming.runner import StateLog
from tests.builders import at, day, make_df, make_readings, rows, make_station, version
from tests.compare import assert_same_rows, query_expected_rows
from tests.interruptions import stopping_at
from tests.test_zones import snapshot_files

EXPECTED_QUERY_NAMES = {
    "counters": "stream_station_day_counters",
    "stuck": "stream_stuck_sensors",
    "sessions": "stream_reporting_sessions",
    "deliveries": "stream_delivery_monitor",
    "regions": "stream_regional_windows",
    "alerts": "stream_fused_alerts",
}


@pytest.fixture
def landing(spark, tmp_path):
    return Inputs(spark, str(tmp_path / "landing"))


def write_and_stream(landing, name, records):
    make_df(landing.spark, name, records).coalesce(1).write.parquet(
        f"{landing.folder}/{name}.parquet", mode="append"
    )
    return landing.stream(name)


@pytest.fixture(scope="module")
def views(spark, tiny_dirty_data, tmp_path_factory):
    """Return every view after two batches of randomly split rows, with the second batch interrupted and replayed."""
    root = tmp_path_factory.mktemp("views")
    streamed_tables = ("measurements.parquet", "fetch_log.parquet")
    shutil.copytree(
        tiny_dirty_data,
        root / "landing",
        ignore=shutil.ignore_patterns(*streamed_tables),
    )
    inputs = Inputs(spark, str(root / "landing"))
    updates = [
        partial(update, inputs, Folder(spark, str(root / view)))
        for view, update in STREAMS.items()
    ]

    def write_batch(batch_id: int) -> None:
        for name in streamed_tables:
            table = pq.read_table(Path(tiny_dirty_data, name))
            batch_ids = np.random.default_rng(0).integers(2, size=len(table))
            pq.write_to_dataset(
                table.filter(batch_ids == batch_id), root / "landing" / name
            )

    write_batch(0)
    run_concurrently(spark, *updates)
    write_batch(1)
    for cls, method in (
        (PartitionedTable, "_write"),
        (StateLog, "write"),
        (GoldZone, "upsert_fused"),
    ):
        with stopping_at(cls, method, after=True):
            run_concurrently(spark, *updates)
    return dict(zip(STREAMS, run_concurrently(spark, *updates)))


@pytest.mark.parametrize("view", STREAMS)
def test_streaming_view_matches_batch_result(view, views, tiny_dirty_data):
    expected = query_expected_rows(EXPECTED_QUERY_NAMES[view], tiny_dirty_data)
    assert_same_rows(
        views[view]
        .withColumnRenamed("scope_id", "location_id")[expected.column_names]
        .toArrow(),
        expected,
    )


def test_keeps_latest_file_version_regardless_of_arrival_order(spark, landing, folder):
    silver = SilverZone(folder)
    factors = make_df(spark, "unit_factors", [])
    first_batch = [
        version(5, 1, 1, [5], 9),
        version(1, 1, 2, [1]),
        version(2, 1, 3, [2]),
    ]
    second_batch = [
        version(4, 1, 1, [4]),
        version(6, 1, 2, [6, 6]),
        version(7, 1, 3, [], 1),
    ]
    files.files_to_silver(
        write_and_stream(landing, "archive_files", first_batch), factors, silver
    )
    with stopping_at(SilverZone, "replace_days", after=True):
        files.files_to_silver(
            write_and_stream(landing, "archive_files", second_batch), factors, silver
        )
    files.files_to_silver(landing.stream("archive_files"), factors, silver)
    assert rows(silver.history(), "local_date", "value") == [
        (day(1), 5),
        (day(2), 6),
        (day(2), 6),
    ]


def test_late_reading_splits_stuck_run(landing, folder):
    def process_batch(readings):
        states = sensors.update_stuck_sensors(
            write_and_stream(landing, "measurements", readings), folder
        )
        return rows(states, "run_start", "run_length", "is_stuck")

    assert process_batch(
        make_readings(1, [3, 4, 4, 4], first_hour=20) + make_readings(2, [4] * 4)
    ) == [(at(1, 21), 7, True)]
    assert process_batch(make_readings(2, [9], datetime_utc=at(2, 1.5))) == [
        (at(2, 2), 2, False)
    ]


def test_late_reading_merges_two_sessions(landing, folder):
    def process_batch(readings):
        return rows(
            sensors.update_reporting_sessions(
                write_and_stream(landing, "measurements", readings), folder
            ),
            "start_time",
            "readings",
        )

    assert process_batch(make_readings(1, [1]) + make_readings(3, [None])) == [
        (at(1), 1),
        (at(3), 1),
    ]
    assert process_batch(make_readings(2, [1]) * 2) == [(at(1), 4)]


def test_compacted_state_is_not_rewritten_and_matches_batch_result(
    landing, folder, monkeypatch
):
    monkeypatch.setattr(runner, "_BATCHES_PER_COMPACTION", 4)
    for n in (1, 9, 3, 7, 5, 2, 8, 4):
        write_and_stream(
            landing,
            "measurements",
            [
                row
                for sensor in range(n, 12)
                for row in make_readings(n, [1], sensor_id=sensor)
            ],
        )
    write_and_stream(landing, "measurements", make_readings(20, [1], sensor_id=99))
    sensors.update_reporting_sessions(
        landing.stream("measurements", batch_bytes=1), folder
    )

    before = snapshot_files(folder / "sessions")
    result = sensors.update_reporting_sessions(
        write_and_stream(landing, "measurements", make_readings(6, [1], sensor_id=11)),
        folder,
    )
    assert before.items() <= snapshot_files(folder / "sessions").items()
    assert pq.read_table(Path(folder.path, "sessions", "batch=9"))[
        "readings"
    ].to_pylist() == [9]
    assert {Path(path).parent.name for path in result.inputFiles()} == {
        "batch=8",
        "batch=9",
    }
    assert rows(result) == rows(
        sensors.update_reporting_sessions(
            landing.stream("measurements"), folder / "at_once"
        )
    )


def test_alert_withdrawn_by_late_data_is_soft_deleted(spark, landing, folder):
    def process_batch(readings):
        static_dfs = make_df(spark, "fetch_log", []), make_df(
            spark, "stations", [make_station(1)]
        )
        return rows(
            pollution.update_fused_station_alerts(
                write_and_stream(landing, "measurements", readings), *static_dfs, folder
            ),
            "local_date",
        )

    baseline = [row for n in range(1, 8) for row in make_readings(n, [10 + n % 2])]
    assert process_batch(baseline + make_readings(8, [30])) == [(day(8),)]
    assert process_batch(make_readings(2, [90], first_hour=5)) == []
    assert rows(GoldZone(folder).fused_alerts.read(), "local_date", "withdrawn") == [
        (day(8), True)
    ]
