"""Test that regional outages and drift after a station change reach gold using stored counts, not old readings."""

import pytest

from airtrust.operators import serving
from airtrust.plans.analysis import Analysis
from airtrust.plans.scheduled_run import RunSettings, update_gold
from airtrust.sources.editions import Draft
from tests.builders import day, make_df, make_readings, rows, make_station
from tests.interruptions import stopping_at
from tests.lake import Lake

ALL_SIGNALS_SETTINGS = RunSettings(all_signals=True)
STATIONS = [make_station(1), make_station(2, region_id=1), make_station(3, region_id=1)]


def make_readings_at_level(
    day_numbers, level: float, lat: float = 50.0, **columns
) -> list[dict]:
    daily_values = [
        (n, [level + n % 2, level + 2, level + 3, level + 4]) for n in day_numbers
    ]
    return [
        row
        for n, values in daily_values
        for row in make_readings(n, values, lat=lat, lon=8.0, **columns)
    ]


def history() -> list[dict]:
    """Return readings with two events on day 32.

    Station 1 relocates and its values shift. Station 2 spikes while its only neighbour reports no data.
    """
    baseline = [
        row
        for location_id in (1, 2, 3)
        for row in make_readings_at_level(range(26, 32), 10, location_id=location_id)
    ]
    return (
        baseline
        + make_readings_at_level([32], 50, lat=50.01)
        + make_readings_at_level([32], 50, location_id=2)
    )


def test_drift_and_outages_match_hand_computed_values(spark):
    tables = {"measurements": history(), "stations": STATIONS, "fetch_log": []}
    analysis = Analysis(*(make_df(spark, name, data) for name, data in tables.items()))
    (drift_row,) = rows(analysis.segment_drift)
    # The baseline fills five bins with shares of 1/8 or 1/4. The current values fall in a sixth. Empty bins use 1e-4.
    expected_psi = 2 * 0.1249 * 7.130899 + 3 * 0.2499 * 7.824046 + 0.9999 * 9.210340
    assert drift_row == (
        1,
        "pm25",
        2,
        day(32),
        24,
        4,
        pytest.approx(expected_psi),
        1.0,
        True,
    )
    assert rows(analysis.signals) == [
        (1, "pm25", day(32), "drift", "E8"),
        (2, "pm25", day(32), "volume", "E6"),
        (3, "pm25", day(32), "completeness", "E5"),
        (3, "pm25", day(32), "volume", "E6"),
    ]


def test_signals_quarantine_gold_alerts_and_update_incrementally_after_corrections(
    spark, tmp_path
):
    lake = Lake(spark, tmp_path, history(), stations=STATIONS)
    gold, silver = lake.zones.gold, lake.zones.silver

    def get_day_32_report() -> list[tuple]:
        tables = (
            gold.quality_incidents.read(day(32), day(32)),
            gold.standing_alerts(),
            lake.inputs.table("stations"),
        )
        return rows(
            serving.signal_report(*tables),
            "location_id",
            "codes",
            "station_trust",
            "newly_held",
        )

    update_gold(lake.inputs, lake.zones, ALL_SIGNALS_SETTINGS)
    assert get_day_32_report() == [
        (1, ["E8"], 0.15, 1),
        (2, ["E6"], 0.2, 1),
        (3, ["E5", "E6"], None, 0),
    ]
    assert (
        "`volume` (E6)" in gold.fusion_card().read()
        and "| drift | 0.3 |" in gold.fusion_card().read()
    )

    # Weeks later, readings at the new site match the baseline, and station 3's missing file arrives late.
    new_readings = make_readings_at_level(
        range(60, 70), 10, lat=50.01
    ) + make_readings_at_level([32], 10, location_id=3)
    silver.replace_days(make_df(spark, "measurements", new_readings))
    with lake.watching() as opened_paths:
        with stopping_at(Draft, "commit"):
            update_gold(lake.inputs, lake.zones, ALL_SIGNALS_SETTINGS)
        update_gold(lake.inputs, lake.zones, ALL_SIGNALS_SETTINGS)
    assert get_day_32_report() == [(1, [], 1.0, 0), (2, [], 1.0, 0), (3, [], None, 0)]
    for table_name in ("measurements", "value_counts"):
        scanned_dates = {
            path.partition("local_date=")[2][:10]
            for path in opened_paths
            if table_name in path
        }
        assert scanned_dates == {str(day(n)) for n in (32, *range(60, 70))}
    lake.assert_gold_is_as_if_made_afresh(all_signals=True)
