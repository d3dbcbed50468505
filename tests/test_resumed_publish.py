"""Test that an interrupted publish resumes from its stored incidents and alerts unless they are stale."""

from dataclasses import replace

import pytest

from airtrust.plans import scheduled_run
from tests.builders import day, make_df, make_readings
from tests.lake import Lake


def stop_after_scored_alerts(table: str) -> None:
    if table == "scored_alerts":
        raise InterruptedError


@pytest.fixture
def stopped(spark, tmp_path) -> Lake:
    """Return a lake with a gold alert on day 15 and an interrupted publish that withdraws it and adds one on day 16."""
    baseline_readings = [
        row
        for day_number in range(15)
        for row in make_readings(day_number, [10.0 + day_number % 3])
    ]
    station = (1, "Made-up Road", "made-up", 7, "UTC", 0.0, 0.0, day(0))
    lake = Lake(
        spark,
        tmp_path,
        baseline_readings + make_readings(15, [90.0]),
        stations=[station],
    )
    scheduled_run.update_gold(lake.inputs, lake.zones)
    lake.zones.silver.replace_days(
        make_df(
            spark, "measurements", make_readings(15, [11.0]) + make_readings(16, [80.0])
        )
    )
    failing_zones = replace(
        lake.zones, gold=replace(lake.zones.gold, on_stored=stop_after_scored_alerts)
    )
    with pytest.raises(InterruptedError):
        scheduled_run.update_gold(lake.inputs, failing_zones)
    assert {row.local_date for row in lake.zones.gold.standing_alerts().collect()} == {
        day(15)
    }
    return lake


def test_restart_does_not_rerun_detection(stopped, monkeypatch):
    monkeypatch.setattr(
        scheduled_run, "_detect", lambda *_: pytest.fail("judged again")
    )
    scheduled_run.update_gold(stopped.inputs, stopped.zones)
    stopped.assert_gold_is_as_if_made_afresh()
    fused_alerts = stopped.zones.gold.fused_alerts.read().collect()
    assert {(row.local_date, row.withdrawn) for row in fused_alerts} == {
        (day(15), True),
        (day(16), False),
    }


def test_stored_results_are_invalidated_when_silver_changes(stopped):
    stopped.zones.silver.replace_days(
        make_df(stopped.spark, "measurements", make_readings(16, [11.0]))
    )
    scheduled_run.update_gold(stopped.inputs, stopped.zones)
    assert stopped.zones.gold.standing_alerts().isEmpty()
