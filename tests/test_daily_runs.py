"""Incremental runs evaluate only affected days, read no more partitions as history grows, and match a full rebuild."""

import random
from collections import Counter

import pytest

from airtrust.operators.health import HealthRules
from airtrust.operators.levels import scoped_deviation
from airtrust.plans import scheduled_run
from airtrust.plans.analysis import Analysis, Layers, SummaryAnalysis
from airtrust.plans.scheduled_run import (
    RunSettings,
    advance,
    update_gold,
    update_summaries,
)
from airtrust.scale.parallel import run_concurrently
from airtrust.scale.scratch import materialize
from airtrust.sources.focus import Focus
from tests.builders import at, day, make_df, make_readings, rows, make_station
from tests.compare import assert_same_rows
from tests.lake import Lake
from tests.test_zones import snapshot_files

SIZES_SCHEMA = "location_id bigint, local_date date, row_count bigint"
SCOPE_RANGES_SCHEMA = "scope string, scope_id bigint, first_day date, last_day date"


def make_fetch(
    fetch_id: int,
    location_id: int,
    day_number: int,
    header: str | None,
    days_later: int = 2,
) -> tuple:
    return (
        fetch_id,
        location_id,
        day(day_number),
        at(day_number + days_later),
        200,
        10,
        header,
    )


def make_varying_readings(
    day_numbers, readings_per_day: int = 4, **columns
) -> list[dict]:
    return [
        row
        for n in day_numbers
        for row in make_readings(
            n, [10 + n % 3 + hour / 8 for hour in range(readings_per_day)], **columns
        )
    ]


def test_summary_analysis_matches_full_history_analysis_for_selected_days(
    spark, tmp_path
):
    rng, readings = random.Random(3), []
    day_numbers = [*range(-45, 40), *range(362, 372)]
    for location, sensor in [
        (location, sensor) for location in range(8) for sensor in (1, 2, None)
    ]:
        first, last = sorted(rng.sample(range(len(day_numbers)), 2))
        values = rng.choice([[7.0], [7.0] * 30 + [8.0, None], [1.0, 2.0, 3.0]])
        for n in filter(lambda _: rng.random() < 0.7, day_numbers[first : last + 1]):
            clock_skew_hours = rng.choice([0] * 12 + [22, -30, 24 * 33, 1.5 - 24])
            readings += make_readings(
                n,
                rng.choices(values, k=rng.randint(1, 5)),
                0,
                location_id=location,
                sensor_id=sensor,
            )
            readings[-1]["datetime_utc"] += at(0, clock_skew_hours) - at(0)
    fetch_log = [
        make_fetch(
            n,
            rng.randrange(8),
            rng.choice(day_numbers),
            rng.choice(["a", "b", None]),
            n % 6,
        )
        for n in range(150)
    ]
    lake = Lake(
        spark,
        tmp_path,
        readings,
        fetch_log=fetch_log,
        stations=[make_station(n, region_id=n % 2) for n in range(7)],
    )
    summaries = update_summaries(lake.inputs, lake.zones)
    stations_df = lake.inputs.table("stations")

    def get_results(analysis: Layers) -> tuple:
        return analysis.metrics, scoped_deviation(analysis.level_history, stations_df)

    full_analysis = Analysis(
        make_df(spark, "measurements", readings),
        stations_df,
        lake.inputs.table("fetch_log"),
    )
    full_results = list(map(materialize, get_results(full_analysis)))

    def assert_matches_full_analysis(
        *selected_days: int, scope_ranges: list[tuple] = ()
    ) -> None:
        range_rows = [
            (scope, scope_id, day(first), day(last))
            for scope, scope_id, first, last in scope_ranges
        ]
        focus = Focus(
            set(map(day, selected_days)),
            make_df(spark, SCOPE_RANGES_SCHEMA, range_rows) if scope_ranges else None,
        )
        for actual_df, expected_df in zip(
            get_results(SummaryAnalysis(summaries, stations_df, focus=focus)),
            full_results,
        ):
            assert_same_rows(
                focus.inside(actual_df).toArrow(), focus.inside(expected_df).toArrow()
            )

    scope_ranges = [
        ("region", 1, 20, 22),
        ("station", 1, -3, 22),
        ("station", 3, 20, 365),
        ("station", 5, 20, 22),
    ]
    scope_ranges += [
        ("station", 0, -30, -30),
        ("station", 2, 1, 1),
        ("station", 4, 364, 365),
        ("station", 7, 5, 33),
    ]
    run_concurrently(
        spark,
        lambda: assert_matches_full_analysis(1),
        lambda: assert_matches_full_analysis(200, 371),
        lambda: assert_matches_full_analysis(-44, -20, 0, 31, 32, 366),
        lambda: assert_matches_full_analysis(
            *range(-40, 12), *range(15, 36), 364, 365, scope_ranges=scope_ranges
        ),
    )


def test_gold_matches_full_rebuild_after_random_corrections(spark, tmp_path):
    rng = random.Random(0)
    settings = RunSettings(all_signals=True)

    def make_file_readings(location: int, n: int) -> list[dict]:
        readings = []
        location_columns = {
            "location_id": location,
            "lat": rng.choice([50.0] * 9 + [51.0]),
            "lon": 8.0,
        }
        for sensor in rng.choice(
            [[1], [1], [1], [1, None], [1 + abs(n) // 12], [1, 2]]
        ):
            values = (
                [7.0] * 9 + [None, 8.0]
                if location % 3 == 0
                else [rng.choice([9, 10, 11, 12, 60]), 10.5]
            )
            readings += make_readings(
                n,
                rng.choices(values, k=rng.randint(1, 6)),
                sensor_id=sensor,
                **location_columns
            )
            readings[-1]["datetime_utc"] += at(
                0, rng.choice([0] * 9 + [22, -25.5, 24 * 20])
            ) - at(0)
        return readings

    location_days = [(location, n) for location in range(12) for n in range(-15, 40)]
    history = [
        row
        for location_day in rng.sample(location_days, 400)
        for row in make_file_readings(*location_day)
    ]
    fetch_log = [
        make_fetch(fetch_id, *location_day, rng.choice("aaab"))
        for fetch_id, location_day in enumerate(rng.sample(location_days, 100))
    ]
    stations = [
        make_station(location, region_id=location // 3 or None)
        for location in range(11)
    ]
    lake = Lake(spark, tmp_path, history, fetch_log=fetch_log, stations=stations)
    update_gold(lake.inputs, lake.zones, settings)

    corrections = {
        location_day: make_file_readings(*location_day) * (rng.random() < 0.7)
        for location_day in [*rng.sample(location_days, 10), (0, 43)]
    }
    row_counts = [
        (location, day(n), len(readings))
        for (location, n), readings in corrections.items()
    ]
    lake.zones.silver.replace_days(
        make_df(spark, "measurements", sum(corrections.values(), [])),
        make_df(spark, SIZES_SCHEMA, row_counts),
    )
    lake.write(
        "fetch_log",
        [
            make_fetch(100 + n, *rng.choice(location_days), "c", days_later=1)
            for n in range(3)
        ],
        "append",
    )
    update_gold(lake.inputs, lake.zones, settings)
    lake.assert_gold_is_as_if_made_afresh(all_signals=True)


def test_single_day_job_reads_same_partition_count_regardless_of_history_length(
    spark, tmp_path
):
    def build_lake(first_day: int) -> Lake:
        history = make_varying_readings(
            [*range(first_day, 60, 7), *range(60, 85)]
        ) + make_varying_readings(range(first_day, first_day + 3), location_id=2)
        fetch_log = [make_fetch(n, 1, n, "a") for n in range(first_day, 86, 7)]
        lake = Lake(
            spark,
            tmp_path / str(first_day),
            history,
            fetch_log=fetch_log,
            stations=[make_station(1), make_station(2)],
        )
        update_gold(lake.inputs, lake.zones)
        return lake

    def run_jobs_and_count_reads(lake: Lake) -> Counter:
        with lake.watching() as read_paths:
            changes_df = advance(
                lake.inputs,
                lake.zones,
                make_df(spark, "measurements", make_varying_readings([85])),
                day(85),
            )
            update_gold(lake.inputs, lake.zones, RunSettings(days=(day(80), day(80))))
        assert rows(
            changes_df,
            "location_id",
            "change",
            "readings_received",
            "readings_expected",
        ) == [
            (1, "added", 4, 4),
            (2, "added", 0, 4),
        ]
        assert all("=" in path for path in read_paths)
        return Counter(path.partition("=")[0].rpartition("/")[0] for path in read_paths)

    short_history_reads, long_history_reads = map(
        run_jobs_and_count_reads,
        run_concurrently(spark, lambda: build_lake(53), lambda: build_lake(-101)),
    )
    assert (
        short_history_reads == long_history_reads
        and long_history_reads["silver/summaries/counters"] == 20
        and long_history_reads["silver/measurements"] == 1
    )


@pytest.fixture
def week(spark, tmp_path):
    """Return a lake with one published week for two stations; the first has an alert on the last day."""
    history = (
        make_varying_readings(range(1, 7))
        + make_readings(7, [30, 30, 30, 31])
        + make_varying_readings(range(5, 8), location_id=2)
    )
    lake = Lake(spark, tmp_path, history, stations=[make_station(1, region_id=1)])
    update_gold(lake.inputs, lake.zones)
    return lake


def test_date_range_job_leaves_later_days_stale_until_next_unrestricted_run(
    spark, week
):
    gold = week.zones.gold
    single_day_settings = RunSettings(days=(day(6), day(6)), deliveries=())
    week.zones.silver.replace_days(
        make_df(spark, "measurements", make_readings(6, [-50, 90]))
    )
    changes_df = scheduled_run.refresh(
        week.inputs, week.zones, single_day_settings
    ).filter("scope = 'station'")
    assert rows(changes_df, "local_date", "outcome", "new_status") == [
        (day(6), "new", "quarantined")
    ]
    assert (
        gold.days_changed_since(1) == {day(6)}
        and gold.standing_alerts(day(7)).count() == 2
    )

    changes_df = scheduled_run.refresh(
        week.inputs, week.zones, RunSettings(deliveries=())
    ).filter("scope = 'station'")
    assert rows(changes_df, "local_date", "outcome") == [
        (day(6), "unchanged"),
        (day(7), "unchanged"),
    ]
    assert gold.days_changed_since(2) == {day(7)}
    week.assert_gold_is_as_if_made_afresh()
    files_before = snapshot_files(week.root)
    update_gold(week.inputs, week.zones)
    assert snapshot_files(week.root) == files_before


def test_gold_reflects_rule_changes_station_changes_and_deleted_last_day(spark, week):
    update_gold(week.inputs, week.zones, RunSettings(rules=HealthRules(stuck_run=3)))
    assert rows(week.zones.gold.standing_alerts(), "reasons") == [(["stuck"],)] * 2
    update_gold(week.inputs, week.zones)

    week.write("stations", [make_station(1, region_id=1), make_station(2, region_id=1)])
    update_gold(week.inputs, week.zones)
    assert rows(week.zones.gold.standing_alerts(), "scope", "contributors") == [
        ("region", 2),
        ("station", 1),
    ]

    week.write("stations", [make_station(1, region_id=2), make_station(2, region_id=1)])
    update_gold(week.inputs, week.zones)
    assert rows(week.zones.gold.standing_alerts(), "scope", "scope_id") == [
        ("region", 2),
        ("station", 1),
    ]

    empty_days_df = make_df(spark, SIZES_SCHEMA, [(1, day(7), 0), (2, day(7), 0)])
    week.zones.silver.replace_days(make_df(spark, "measurements", []), empty_days_df)
    update_gold(week.inputs, week.zones, run_date=day(8))
    changes_df = week.zones.gold.run_changes.read()
    assert rows(changes_df, "local_date", "change", "station_status") == [
        (day(7), "removed", None),
        (day(7), "removed", "escalated"),
    ]
    assert week.zones.gold.standing_alerts().isEmpty()
