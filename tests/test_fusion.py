"""The trust score distinguishes a partial outage from real smoke, which look alike to a naive monitor."""

import pytest
from pyspark.sql.functions import col, lit

from airtrust.operators import evaluation, features, fusion, geography
from airtrust.plans.analysis import Analysis, event_features
from airtrust.scale.scratch import materialize
from airtrust.schema import SCOPED_DAY_KEYS
from tests.builders import day, make_df, make_readings, rows, make_station

OUTAGE_TOWN, SMOKE_TOWN = 100, 200
ALERTS_SCHEMA = (
    "scope string, scope_id bigint, parameter string, local_date date, z double"
)
HEALTH_SCHEMA = (
    "location_id bigint, parameter string, local_date date, missing_rate double, null_rate double, "
    "reasons array<string>, is_incident boolean"
)


@pytest.fixture(scope="module")
def two_towns(spark):
    """Build an analysis of two towns with five stations each and a stable 14-day baseline.

    From day 15, the three most polluted stations in one town stop reporting, and smoke raises all levels in the other.
    """
    stations, measurements = [], []
    for town in (OUTAGE_TOWN, SMOKE_TOWN):
        for i, baseline in enumerate([10, 10, 60, 60, 60]):
            stations.append(
                make_station(town + i, region_id=town, lat=town / 10 + i / 100, lon=0.0)
            )
            for day_number in range(1, 17):
                if day_number > 14 and town == OUTAGE_TOWN and baseline == 60:
                    continue
                level = baseline * (
                    10 if day_number > 14 and town == SMOKE_TOWN else 1
                ) + (day_number % 3 - 1) * (day_number < 14)
                for parameter in ("pm25", "pm10"):
                    measurements += make_readings(
                        day_number,
                        [level - 1, level + 1],
                        location_id=town + i,
                        parameter=parameter,
                    )
    tables = {"measurements": measurements, "stations": stations, "fetch_log": []}
    return Analysis(
        *(make_df(spark, name, records) for name, records in tables.items())
    )


@pytest.fixture(scope="module")
def fused(two_towns):
    return materialize(two_towns.fused)


def filter_target_day(df):
    return df.filter((col("parameter") == "pm25") & (col("local_date") == day(15)))


def test_outage_is_quarantined_and_smoke_is_escalated(fused):
    regional_df = filter_target_day(fused).filter("scope = 'region'")
    assert rows(regional_df, "scope_id", "direction", *fusion.VERDICT_COLUMNS) == [
        (OUTAGE_TOWN, "drop", 5, 3, ["completeness"], "quarantined", 0.25),
        (SMOKE_TOWN, "rise", 5, 0, [], "escalated", 1.0),
    ]


def test_apparent_improvement_is_attributed_to_missing_stations(two_towns):
    columns = [
        "region_id",
        "reporting_stations",
        "naive_change",
        "like_for_like_change",
        "composition_effect",
    ]
    assert rows(filter_target_day(two_towns.outages), *columns) == [
        (OUTAGE_TOWN, 2, -30.0, 0.0, -30.0)
    ]


def test_smoke_affects_all_neighbours_and_both_particle_sizes(two_towns):
    features_df = filter_target_day(
        event_features(two_towns.levels, two_towns.stations)
    )
    smoke_df = features_df.filter(f"scope = 'station' AND scope_id >= {SMOKE_TOWN}")
    assert (
        rows(smoke_df, "agreement", "coherence", "comovement") == [(1.0, 1.0, True)] * 5
    )


def test_fusion_removes_false_regional_alerts_and_retains_genuine_alerts(
    two_towns, fused
):
    result_df = evaluation.false_alert_reduction(
        fused, two_towns.labels, two_towns.stations
    )
    assert rows(result_df.filter("scope = 'region'"), "reduction", "retention") == [
        (1.0, 1.0)
    ]


def test_health_model_that_flags_smoke_reduces_genuine_alert_retention(
    two_towns, fused
):
    scored_df = materialize(
        two_towns.metrics.withColumn("is_incident", col("local_date") >= day(15))
    )
    alerts_df = fused.select(*SCOPED_DAY_KEYS, "z").filter("scope = 'region'")
    effect_df = evaluation.health_model_effect(
        alerts_df, scored_df, materialize(two_towns.labels), two_towns.stations
    )
    assert rows(effect_df, "health", "retention") == [
        ("rules", 1.0),
        ("rules_and_model", 0.0),
    ]


def test_smoke_produces_one_event_per_pollutant(two_towns, fused):
    events_df = geography.pollution_event_footprints(fused, two_towns.stations)
    assert rows(
        events_df, "parameter", "start_date", "first_location_id", "station_count"
    ) == [(parameter, day(15), SMOKE_TOWN, 5) for parameter in ("pm10", "pm25")]


def test_each_additional_incident_or_reason_lowers_trust_score(spark):
    both_reasons = ["freshness", "stuck"]
    incidents_by_day = [
        [],
        [["freshness"]],
        [both_reasons],
        [["stuck"], ["freshness"]],
        [both_reasons] * 3,
    ]
    health_rows = [
        (location_id, "pm25", day(n), 0.2, 0.4, reasons, bool(reasons))
        for n, incidents in enumerate(incidents_by_day)
        for location_id, reasons in enumerate((incidents + [[]] * 3)[:3])
    ]
    alerts_df = make_df(
        spark,
        ALERTS_SCHEMA,
        [("region", 7, "pm25", day(n), 4.0) for n in range(len(incidents_by_day) + 1)],
    )
    input_dfs = (
        alerts_df,
        make_df(spark, HEALTH_SCHEMA, health_rows),
        make_df(spark, "stations", [make_station(n, region_id=7) for n in range(3)]),
    )

    _, scores, statuses = zip(
        *rows(fusion.fuse(*input_dfs), "local_date", "trust_score", "status")
    )
    assert statuses == ("escalated", *["quarantined"] * 5)
    assert (
        scores[0]
        > fusion.TRUST_THRESHOLD
        > scores[1]
        > scores[2]
        > scores[3]
        > scores[4]
        > scores[5]
        == 0
    )
    escalated_df = fusion.fuse(*input_dfs, max_incident_share=0.5).filter(
        "status = 'escalated' AND trust_score > 0.5"
    )
    assert rows(escalated_df, "local_date") == [(day(0),), (day(1),), (day(2),)]


@pytest.fixture(scope="module")
def far_flung_stations(spark):
    """Build a station chain across the antimeridian, a pair across the pole, a co-located pair and two with null latitude."""
    coordinates = [
        (0, 179.9),
        (0, -179.95),
        (0, -179.8),
        (89.95, 0),
        (89.95, 180),
        (5, 5),
        (5, 5),
        (None, 5),
        (None, 5),
    ]
    return make_df(
        spark,
        "stations",
        [make_station(n, lat=lat, lon=lon) for n, (lat, lon) in enumerate(coordinates)],
    )


def test_neighbour_search_handles_coordinate_edge_cases(spark, far_flung_stations):
    schema = "location_id bigint, parameter string, local_date date, z double"
    scores_df = make_df(spark, schema, [(n, "o3", day(1), n) for n in range(10)])
    actual = rows(
        features.with_coherence(scores_df, far_flung_stations),
        "location_id",
        "neighbours",
        "neighbour_mean_z",
    )
    assert [row[1:] for row in actual] == [
        (1, 1),
        (2, 1),
        (1, 1),
        (1, 4),
        (1, 3),
        (1, 6),
        (1, 5),
        *[(0, None)] * 3,
    ]


def test_neighbourhoods_are_connected_components(far_flung_stations):
    actual = rows(
        geography.station_neighbourhoods(far_flung_stations),
        "location_id",
        "neighbourhood_id",
    )
    assert [neighbourhood_id for _, neighbourhood_id in actual] == [
        0,
        0,
        0,
        3,
        3,
        5,
        5,
        7,
        8,
    ]


def test_events_link_alerts_one_day_apart_but_not_two(spark, far_flung_stations):
    alert_location_days = [(2, 1), (1, 2), (0, 3), (0, 5), (7, 1), (7, 2), (8, 2)]
    alerts_df = make_df(
        spark,
        ALERTS_SCHEMA,
        [
            ("station", location_id, "o3", day(n), 4.0)
            for location_id, n in alert_location_days
        ],
    )
    events_df = geography.pollution_event_footprints(
        alerts_df.withColumn("status", lit("escalated")), far_flung_stations
    )
    assert rows(events_df, "first_location_id", "start_date", "end_date") == [
        (0, day(5), day(5)),
        (2, day(1), day(3)),
        (7, day(1), day(2)),
        (8, day(2), day(2)),
    ]


def test_reports_return_all_rows_when_there_are_no_alerts(spark, two_towns, fused):
    empty_df = fused.filter("z = 0")
    sweep_df = evaluation.quarantine_threshold_sweep(
        empty_df, two_towns.labels, two_towns.stations
    )
    assert rows(sweep_df, "held_alerts", "reduction") == [(0, None)] * 21
    assert (
        rows(
            evaluation.reviewed_precision(
                empty_df, make_df(spark, "alert_reviews", [])
            ),
            "considered",
        )
        == [(0,)] * 5
    )
