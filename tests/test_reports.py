"""Test source, feature and result reports against hand-computed expected values."""

import statistics

import pytest
from pyspark.sql.functions import lit

from airtrust.operators import (
    clocks,
    delivery,
    evaluation,
    features,
    health,
    labels,
    levels,
    serving,
)
from airtrust.operators.conform import with_conformed_columns
from airtrust.operators.provider_scale import cross_provider_scale_check
from airtrust.operators.raw_files import raw_rows
from airtrust.plans.analysis import Analysis
from airtrust.scale.scratch import materialize
from airtrust.sources.cards import ReportPage
from tests.builders import at, day, make_df, make_readings, rows, make_station, version

LEVELS_SCHEMA = "location_id bigint, parameter string, local_date date, level double"
ALERTS_SCHEMA = (
    "scope string, scope_id bigint, parameter string, local_date date, z double, status string, "
    "contributors bigint, incidents bigint, reasons array<string>, trust_score double"
)
LABELS_SCHEMA = "location_id bigint, local_date date, label boolean"


def make_alert(
    scope_id: int,
    day_number: int,
    z: float,
    status: str = "escalated",
    scope: str = "station",
    **columns
) -> dict:
    return dict(
        scope=scope,
        scope_id=scope_id,
        parameter="pm25",
        local_date=day(day_number),
        z=z,
        status=status,
        **columns
    )


def compute_incidents(spark, readings):
    stations = make_df(spark, "stations", [])
    fetch_log = make_df(spark, "fetch_log", [])
    return materialize(
        Analysis(
            make_df(spark, "measurements", readings), stations, fetch_log
        ).incidents
    )


def test_scale_check_uses_only_positive_levels_from_other_providers(with_task_rows):
    spark = with_task_rows(2)
    station_data = {
        1: ("a", 9000),
        2: ("a", 8000),
        3: ("b", 10),
        4: ("c", 20),
        5: ("c", 0),
        6: ("d", 0.1),
        7: (None, 5),
    }
    stations = make_df(
        spark,
        "stations",
        [
            make_station(n, provider=provider, region_id=1)
            for n, (provider, _) in station_data.items()
        ],
    )
    daily_levels = make_df(
        spark,
        LEVELS_SCHEMA,
        [
            (n, "o3", day(1), level)
            for n, (_, level) in {**station_data, 8: (None, 1)}.items()
        ],
    )
    assert rows(
        cross_provider_scale_check(daily_levels, stations),
        "location_id",
        "peers",
        "peer_level",
        "verdict",
    ) == [
        (1, 3, 10, "too_high"),
        (2, 3, 10, "too_high"),
        (3, 4, 4010, "too_low"),
        (4, 4, 4005, "too_low"),
        (5, 4, 4005, "unjudged"),
        (6, 4, 4010, "too_low"),
        (7, 0, None, "unjudged"),
        (8, 0, None, "unjudged"),
    ]


def test_threshold_is_calibrated_on_history_only(spark):
    stations = make_df(spark, "stations", [make_station(1, region_id=1)])
    labels_df = make_df(spark, LABELS_SCHEMA, [(1, day(1), True), (1, day(11), True)])
    alerts = [
        make_alert(1, n, 4, scope="region", contributors=10, incidents=count)
        for n, count in {1: 2, 2: 6, 11: 9}.items()
    ]

    def calibrate(split_day: int) -> list[tuple]:
        report = evaluation.calibrate_threshold(
            make_df(spark, ALERTS_SCHEMA, alerts), labels_df, stations, day(split_day)
        )
        return rows(
            report, "period", "policy", "tolerated_percent", "reduction", "retention"
        )

    assert calibrate(10) == [
        ("history", "chosen", 20, 1, 1),
        ("history", "strict", 0, 1, 0),
        ("later", "chosen", 20, None, 0),
        ("later", "strict", 0, None, 0),
    ]
    assert [row[2] for row in calibrate(2)] == [0] * 4


def test_clock_skew_allows_midnight_and_includes_unlisted_stations(spark):
    readings = (
        make_readings(5, [1] * 25)
        + make_readings(6, [1], 25)
        + make_readings(7, [1], -2, sensor_id=None)
    )
    readings += make_readings(5, [1], -14, location_id=9) + make_readings(
        6, [1], 39, location_id=9
    )
    result = clocks.clock_skew_days(
        make_df(spark, "measurements", readings),
        make_df(spark, "stations", [make_station(1)]),
    )
    assert rows(
        result, "location_id", "local_date", "timezone", "hours_early", "hours_late"
    ) == [
        (1, day(6), "UTC", 0, 1),
        (1, day(7), "UTC", 2, 0),
        (9, day(6), None, 0, 3),
    ]


def test_rolling_mean_weights_hours_equally_and_spans_midnight(spark):
    readings = (
        make_readings(1, [10, 40], 22)
        + make_readings(1, [20], 23)
        + make_readings(2, [4])
        + make_readings(2, [1], 2)
    )
    limits = make_df(
        spark,
        "guideline_limits",
        [("two hours", "pm25", 2, 17.0), ("other", "o3", 1, 0.0)],
    )
    result = labels.guideline_exceedance(
        make_df(spark, "measurements", readings), limits
    )
    assert rows(result, "local_date", "worst_mean", "exceeded") == [
        (day(1), 20, True),
        (day(2), 17, False),
    ]


def test_short_window_baseline_uses_same_hours_only(spark):
    readings = [
        row for n in range(1, 6) for row in make_readings(n, [n, 500], 2)
    ] + make_readings(6, [8, 10], 1)
    result = levels.short_window_deviation(
        make_df(spark, "measurements", readings)
    ).filter("z IS NOT NULL")
    expected_z = pytest.approx((9 - 3) / statistics.stdev(range(1, 6)))
    assert rows(
        result, "window_start", "readings", "level", "baseline_windows", "z"
    ) == [(at(6), 2, 9, 5, expected_z)]


def test_comovement_detects_joint_rise_and_is_null_for_constant_series(spark):
    pm25_by_day = dict(enumerate([1, 2, 1, 2, 1, 9], 1))
    data = [
        (location, "pm25", day(n), level)
        for location in (1, 2)
        for n, level in pm25_by_day.items()
    ]
    data += [
        (location, "pm10", day(n), 3 * level if location == 1 else 4)
        for location in (1, 2)
        for n, level in pm25_by_day.items()
    ]
    result = features.parameter_comovement(
        levels.baseline_deviation(make_df(spark, LEVELS_SCHEMA, data))
    )
    last_day_rows = rows(
        result.filter("paired_days = 6"),
        "location_id",
        "local_date",
        "rising_together",
        "correlation",
    )
    assert last_day_rows == [
        (1, day(6), True, pytest.approx(1)),
        (2, day(6), None, None),
    ]


def test_baselines_scorecard_and_timeline_with_negative_readings(spark):
    values_by_day = {1: [-1], 2: [-2, 3], 3: [4, 5, 6], 4: [-7, -8, 9, 1]}
    incidents = compute_incidents(
        spark,
        [
            row
            for n, values in values_by_day.items()
            for row in make_readings(n, values)
        ],
    )
    baselines = health.metric_baselines(incidents).filter(
        "metric IN ('readings_received', 'readings_expected')"
    )
    assert rows(baselines, "value_count", "null_count", "p50", "p95") == [
        (1, 3, 2, 2),
        (4, 0, 2.5, pytest.approx(3.85)),
    ]
    totals = serving.quality_scorecard(incidents).filter("grain <> 'day'")
    assert rows(
        totals, "grain", "location_id", "readings", "negative_values", "healthy_share"
    ) == [
        ("network", None, 10, 4, 0.25),
        ("station", 1, 10, 4, 0.25),
    ]
    episodes = rows(
        serving.incident_timeline(incidents, lit(day(4))),
        "reason",
        "start_date",
        "day_count",
        "ongoing",
    )
    assert episodes == [("validity", day(1), 2, False), ("validity", day(4), 1, True)]


def test_scorecard_has_network_row_for_empty_input(spark):
    assert rows(serving.quality_scorecard(compute_incidents(spark, []))) == [
        ("network", None, None, *[0] * 7, None)
    ]


def test_alert_queue_station_map_and_precision_at_k(spark):
    alerts = [
        make_alert(1, 9, 3),
        make_alert(2, 9, -5),
        make_alert(1, 9, 3.5, scope="region"),
        make_alert(1, 2, 9),
    ]
    fused_alerts = make_df(
        spark, ALERTS_SCHEMA, [*alerts, make_alert(1, 3, 4, "quarantined")]
    )
    stations = make_df(
        spark,
        "stations",
        [
            make_station(1, location_name="Here", lat=0.0, lon=0.0),
            make_station(3, lat=7.0),
        ],
    )
    assert rows(
        serving.alert_queue(fused_alerts, stations),
        "status",
        "queue_position",
        "z",
        "location_name",
    ) == [
        ("escalated", 1, 3.5, None),
        ("escalated", 2, -5, None),
        ("escalated", 3, 3, "Here"),
        ("escalated", 4, 9, "Here"),
        ("quarantined", 1, 4, "Here"),
    ]

    silver = make_df(
        spark,
        "measurements",
        make_readings(8, [1], lat=1.0, lon=2.0) + make_readings(9, [1], lat=5.0),
    )
    map_df = serving.station_map(stations, silver, fused_alerts, lit(day(9)))
    assert rows(map_df) == [(1, 1, 2, day(9), 1, 1), (3, 7, None, None, 0, 0)]

    sustained = make_df(
        spark, LABELS_SCHEMA, [(1, day(2), True), (1, day(9), True), (2, day(9), False)]
    )
    exceeded = make_df(spark, LABELS_SCHEMA, [(2, day(9), True)] * 2).selectExpr(
        "*", "label AS exceeded", "'pm25' AS parameter"
    )
    assert rows(
        evaluation.precision_at_k(fused_alerts, sustained, exceeded, [1, 9])
    ) == [
        ("guideline", 1, 1, 0, 0),
        ("guideline", 9, 4, 1, 0.25),
        ("sustained", 1, 1, 1, 1),
        ("sustained", 9, 4, 2, 0.5),
    ]


def test_missing_files_and_schema_history_from_fetch_log(spark):
    stations = make_df(spark, "stations", [make_station(1)])
    log_rows = [
        (1, 1, day(1), at(3), 200, 1, "a,b"),
        *[(2, 1, day(2), at(4), 404, None, None)] * 2,
    ]
    log_rows += [
        (3, 1, day(2), at(8), 200, 1, "b,a"),
        (4, 1, day(3), at(9), 200, 1, "b,c"),
    ]
    fetch_log = make_df(spark, "fetch_log", log_rows)
    manifest = delivery.expected_manifest(stations, day(1), day(3))
    missing = rows(
        delivery.missing_files(manifest, fetch_log, stations, at(7)),
        "file_date",
        "due_at",
        "status",
        "attempts",
    )
    assert missing == [(day(2), at(6), "overdue", 1), (day(3), at(7), "pending", 0)]
    versions = rows(
        delivery.schema_history(fetch_log),
        "schema_version",
        "added_columns",
        "removed_columns",
    )
    assert versions == [(1, [], []), (2, [], []), (3, ["c"], ["a"])]


def test_bronze_audit_reports_every_verdict(spark):
    archive_rows = [(n, 1, day(n), at(9), "µ") for n in (1, 2, 3, 4)] + [
        (5, 1, day(2), at(8), "old")
    ]
    format_key = "records/csv.gz/locationid=1/year=2024/month=01/location-1-2024010{}.csv.gz".format
    bronze_rows = [
        (format_key(n), at(9), body)
        for n, body in {1: "µ", 2: "old", 3: "µ\n", 5: ""}.items()
    ]
    audit = delivery.audit_bronze(
        make_df(spark, "archive_files", archive_rows),
        make_df(spark, "bronze_files", bronze_rows),
    )
    assert [row[1:] for row in rows(audit)] == [
        ("identical", 2, 2),
        ("superseded", 2, 3),
        ("differs", 2, 3),
        ("not_copied", 2, None),
        ("no_source", None, 0),
    ]


def test_long_report_is_recorded_without_truncation(spark, folder):
    card = ReportPage(folder, "A model")
    card.record_report("Long", spark.range(5))
    assert card.record_report("Long", spark.range(600)).count() == 600
    card.record_report("Short", spark.range(1))
    assert (
        rows(card.report("Long")) == [(n,) for n in range(600)]
        and card.read().count("## Long") == 1
    )
