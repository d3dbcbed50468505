"""Test the health layer against hand-computed expected results."""

import random
import statistics
from datetime import UTC, date, datetime
from itertools import groupby

import pytest

from airtrust.operators import completeness, delivery, drift, evaluation, stuck
from airtrust.operators.readings import SensorDays, with_time_slice, reporting_gaps
from airtrust.plans.analysis import Analysis
from tests.builders import at, day, make_df, make_readings, rows, make_station


def make_analysis(spark, measurements, fetches=()):
    tables = {
        "measurements": measurements,
        "stations": [make_station(1)],
        "fetch_log": fetches,
    }
    return Analysis(
        *(make_df(spark, name, records) for name, records in tables.items())
    )


def test_single_day_metrics(spark):
    subzero_readings = make_readings(1, [-3, -3], parameter="temperature", unit="c")
    metrics_df = make_analysis(
        spark, make_readings(1, [5, 5, 5, -1, 7, None]) + subzero_readings
    ).incidents
    columns = [
        "parameter",
        "readings_received",
        "null_rate",
        "negative_count",
        "max_stuck_run",
        "value_variance",
    ]
    assert rows(metrics_df, *columns, "reasons") == [
        ("pm25", 6, pytest.approx(1 / 6), 1, 3, pytest.approx(9.2), ["validity"]),
        ("temperature", 2, 0.0, 0, 2, 0.0, []),
    ]


def test_variance_pooled_across_sensors_is_numerically_stable(spark):
    first_values = [1e6 + 0.01, 1e6 + 0.02, 1e6 + 0.04]
    second_values = [1e6 + 0.03, 1e6 + 0.07]
    metrics_df = make_analysis(
        spark,
        make_readings(1, first_values)
        + make_readings(1, second_values, sensor_id=2)
        + make_readings(2, [4.0]),
    ).metrics
    assert rows(metrics_df, "local_date", "value_variance") == [
        (
            day(1),
            pytest.approx(statistics.variance(first_values + second_values), rel=1e-7),
        ),
        (day(2), None),
    ]


def test_expected_reading_count_excludes_outage_days_from_baseline(spark):
    counts = {1: 24, 2: 24, 3: 24, 4: 6, 30: 30}
    silver_df = make_df(
        spark,
        "measurements",
        [row for n, count in counts.items() for row in make_readings(n, range(count))],
    )
    completeness_df = completeness.sensor_completeness(SensorDays.of(silver_df))
    actual = rows(completeness_df, "local_date", "readings_expected", "missing_rate")
    assert [row[1:] for row in actual] == [(None, None)] * 3 + [(24, 0.75)] + [
        (24, 1)
    ] * 25 + [(24, -0.25)]


def test_dropouts_are_classified_as_resumed_replaced_or_ongoing(spark):
    reported_days = [
        (1, "pm25", 1),
        (1, "pm25", 3),
        (2, "pm25", 6),
        (2, "pm25", 7),
        (3, "o3", 5),
    ]
    measurements = [
        row
        for sensor_id, parameter, n in reported_days
        for row in make_readings(n, [None], sensor_id=sensor_id, parameter=parameter)
    ]
    sensor_days = SensorDays.of(make_df(spark, "measurements", measurements))
    assert rows(
        completeness.sensor_dropouts(sensor_days),
        "sensor_id",
        "start_date",
        "end_date",
        "outcome",
    ) == [
        (1, day(2), day(2), "resumed"),
        (1, day(4), day(5), "replaced"),
        (3, day(6), day(7), "ongoing"),
    ]


def test_stuck_run_spanning_midnight_reports_full_length_on_both_days(spark):
    incidents_df = make_analysis(
        spark,
        make_readings(1, [1, 4, 4, 4, 4], first_hour=19)
        + make_readings(2, [4, 4, 4, 4, 2]),
    ).incidents
    assert rows(incidents_df, "max_stuck_run", "reasons") == [(8, ["stuck"])] * 2


@pytest.fixture(scope="module")
def tangled_readings():
    """Generate long runs with gaps, duplicates, nulls, conflicting values and dates that do not match the timestamp."""
    rng = random.Random(7)
    value = 1.0
    measurements = []
    for hour in sorted(rng.choices(range(24 * 40), k=700)):
        value = rng.choice([1.0, 2.0, None]) if rng.random() < 0.15 else value
        local_day = hour // 24 + rng.choice([0] * 9 + [3])
        measurements += make_readings(
            local_day, [value], datetime_utc=at(0, hour)
        ) * rng.choice([1, 1, 3])
    return measurements


@pytest.mark.parametrize("task_rows", [3, 100, 100_000])
def test_stuck_runs_are_independent_of_time_slice_size(
    with_task_rows, tangled_readings, task_rows
):
    sorted_readings = sorted(
        tangled_readings, key=lambda row: (row["datetime_utc"], row["value"] or 9)
    )
    runs = [
        list(run)
        for value, run in groupby(sorted_readings, key=lambda row: row["value"])
        if value is not None
    ]
    runs = [
        ({row["datetime_utc"] for row in run}, {row["local_date"] for row in run})
        for run in runs
    ]
    runs = [(times, dates) for times, dates in runs if len(times) > 1]
    longest_by_date = {
        local_date: len(times)
        for times, dates in sorted(runs, key=lambda run: len(run[0]))
        for local_date in dates
    }

    silver_df = make_df(with_task_rows(task_rows), "measurements", tangled_readings)
    partial_runs_df = stuck.partial_runs(silver_df)
    assert rows(
        stuck.stuck_runs(partial_runs_df, 2),
        "start_time",
        "end_time",
        "run_length",
        "day_count",
    ) == sorted(
        (min(times), max(times), len(times), len(dates)) for times, dates in runs
    )
    assert (
        dict(rows(stuck.longest_runs(partial_runs_df), "local_date", "longest_run"))
        == longest_by_date
    )


def test_time_slices_bound_timestamp_and_duplicate_skew_without_splitting_other_sensors(
    with_task_rows,
):
    same_timestamp_rows = [
        row
        for n in range(60)
        for row in make_readings(n, range(5 * n, 5 * n + 5), datetime_utc=at(1))
    ]
    measurements = (
        same_timestamp_rows
        + make_readings(1, [0]) * 500
        + make_readings(1, [299] * 6, 1)
        + make_readings(1, range(20), sensor_id=2)
    )
    silver_df = make_df(with_task_rows(20), "measurements", measurements)
    sliced_df = with_time_slice(
        silver_df,
        ["sensor_id"],
        ["datetime_utc", "value"],
        SensorDays.of(silver_df).busiest,
    )
    slice_sizes = rows(
        sliced_df.groupBy("sensor_id", "time_slice").count(), "sensor_id", "count"
    )
    assert max(size for _, size in slice_sizes) <= 20 and [
        size for sensor_id, size in slice_sizes if sensor_id == 2
    ] == [20]
    assert rows(
        stuck.stuck_runs(stuck.partial_runs(silver_df)), "start_time", "run_length"
    ) == [(at(1), 7)]


def test_gaps_are_counted_across_time_slices(with_task_rows, tangled_readings):
    times = sorted({row["datetime_utc"] for row in tangled_readings})
    gaps = sorted(
        (later - earlier).total_seconds() for earlier, later in zip(times, times[1:])
    )
    silver_df = make_df(with_task_rows(10), "measurements", tangled_readings)
    actual = rows(reporting_gaps(silver_df), "value", "gaps")
    assert actual == [(gap, len(list(group))) for gap, group in groupby(gaps)]


def test_deadline_is_72_elapsed_hours_after_the_local_day_ends(spark):
    stations_df = make_df(
        spark,
        "stations",
        [
            make_station(1, timezone="Australia/Darwin"),
            make_station(2, timezone="Europe/Berlin"),
        ],
    )
    day_before_dst = date(2024, 3, 30)
    fetches = [
        (1, 1, day(5), at(9, 1), 404, None, None),
        (1, 1, day(5), at(9, 1), 404, None, None),
        (2, 1, day(5), at(9, 2), None, None, None),
        (4, 1, day(5), at(9, 20.5), 200, 40, None),
        (3, 1, day(5), at(9, 20.5), 200, 30, None),
        (5, 1, day(5), at(10), 500, None, None),
        (6, 2, day_before_dst, datetime(2024, 4, 2, 22, tzinfo=UTC), 200, 10, None),
        (7, 3, day(5), at(9), 200, 10, None),
    ]
    ledger_df = delivery.arrival_ledger(
        make_df(spark, "fetch_log", fetches), stations_df
    )
    assert rows(
        ledger_df,
        "location_id",
        "size_bytes",
        "due_at",
        "file_lateness_hours",
        "failed_attempts",
    ) == [
        (1, 30, at(8, 14.5), 30.0, 2),
        (2, 10, datetime(2024, 4, 2, 23, tzinfo=UTC), -1.0, 0),
        (3, 10, None, None, 0),
    ]


def test_segments_start_on_relocation_or_sensor_replacement_but_not_on_coordinate_outlier(
    spark,
):
    old_coords = {"lat": 10.0, "lon": 179.9999}
    new_coords = {"lat": 10.01, "lon": 179.9999}
    measurements = (
        make_readings(1, [1, 2], **old_coords)
        + make_readings(1, [3], **new_coords)
        + make_readings(2, [1], lat=10.0, lon=-179.9999)
    )
    measurements += (
        make_readings(3, [1])
        + make_readings(4, [1], **new_coords)
        + make_readings(7, [1], sensor_id=2, **new_coords)
    )
    assert rows(make_analysis(spark, measurements).segments.drop("location_id")) == [
        (1, day(1), day(3), False, False),
        (2, day(4), day(6), True, False),
        (3, day(7), None, False, True),
    ]


@pytest.mark.parametrize("task_rows", [2, 100])
def test_drift_statistics(with_task_rows, task_rows):
    samples = {
        "overlap": ([1, 2, 3, 4], [3, 4, 5, 6]),
        "ties": ([1, 1, 2, 2], [1, 2, 2, 2]),
        "alone": ([1], []),
    }
    records = [
        (name, week, value)
        for name, weeks in samples.items()
        for week in (0, 1)
        for value in weeks[week]
    ]
    samples_df = make_df(
        with_task_rows(task_rows), "name string, week int, value double", records
    )
    drift_df = drift.compare_with_previous(
        samples_df, ["name"], "week", samples_df["week"] + 1
    )
    (_, overlap_ks, _), ties_row = rows(drift_df, "name", "ks", "psi")
    assert overlap_ks == 0.5
    assert ties_row == ("ties", 0.25, pytest.approx(0.274653, abs=1e-6))


def test_known_events_match_signals_with_wildcards_and_open_ended_date_ranges(spark):
    schema = "location_id bigint, parameter string, local_date date, code string"
    signals_df = make_df(spark, schema, [(1, "o3", day(5), "E3")])
    platform_df = make_df(
        spark,
        "fetch_date date, is_discontinuity boolean",
        [(day(9), True), (day(2), False)],
    )
    known_events = [
        (1, " e3 ", None, None, None, None),
        (2, "E3", 1, "o3", day(5), day(5)),
        (3, "E3", 1, "co", day(5), day(5)),
        (4, "E3", 1, None, day(6), day(4)),
        (5, "E1", 77, "co", day(8), None),
        (6, "E1", None, None, None, day(8)),
        (7, None, None, None, None, None),
    ]
    validation_df = evaluation.validate_known_events(
        make_df(spark, "known_events", known_events), signals_df, platform_df
    )
    assert rows(validation_df, "code", "event_count", "detected") == [
        (None, 1, 0),
        ("E1", 2, 1),
        ("E3", 4, 2),
    ]
    scored_df = signals_df.drop("code").selectExpr("*", "true AS is_incident")
    flagged_df = evaluation.known_events_flagged(
        make_df(spark, "known_events", known_events), scored_df
    )
    assert rows(flagged_df, "code", "event_count", "detected") == [("E3", 4, 2)]
