"""Test that a sensor's trailing run of equal values is found without sorting readings from earlier days."""

import random
from itertools import takewhile

from airtrust.schema import SENSOR_KEYS
from airtrust.streaming import sensors
from tests.builders import at, make_df, make_readings, rows


def compute_trailing_runs(spark, readings: list[dict]):
    return sensors._get_trailing_runs(
        make_df(spark, "measurements", readings).select(
            *SENSOR_KEYS, "datetime_utc", "value"
        )
    )


def test_sorts_only_days_since_last_value_change(spark, monkeypatch):
    row_counts = []
    original_join = sensors.join_readings
    monkeypatch.setattr(
        sensors,
        "join_readings",
        lambda df, *args: row_counts.append(df.count()) or original_join(df, *args),
    )
    readings = [
        row
        for day_number in range(1, 30)
        for row in make_readings(day_number, [1.0, 2.0])
    ] + make_readings(30, [2.0, 2.0])
    actual = rows(compute_trailing_runs(spark, readings), "datetime_utc", "in_run")
    assert actual == [
        (at(29), False),
        (at(29, 1), True),
        (at(30), True),
        (at(30, 1), True),
    ]
    assert max(row_counts) == 4


def test_trailing_runs_match_full_history_scan(spark):
    rng = random.Random(0)
    readings = []
    expected = set()
    for sensor_id in range(300):
        values = rng.choices([1.0, 2.0, None], [8, 2, 1], k=rng.randint(1, 8))
        sensor_rows = [
            make_readings(
                rng.randint(1, 5), [value], rng.randint(0, 1), sensor_id=sensor_id
            )[0]
            for value in values
        ]
        sort_keys = sorted(
            {
                (row["datetime_utc"], row["value"] is None, row["value"])
                for row in sensor_rows
            },
            reverse=True,
        )
        trailing_run = list(
            takewhile(lambda key: not key[1] and key[2] == sort_keys[0][2], sort_keys)
        )
        expected |= {
            (sensor_id, key[0], key[2], key in trailing_run)
            for key in sort_keys[: len(trailing_run) + 1]
        }
        readings += sensor_rows
    actual = rows(
        compute_trailing_runs(spark, readings),
        "sensor_id",
        "datetime_utc",
        "value",
        "in_run",
    )
    assert set(actual) == expected and len(actual) == len(expected)
