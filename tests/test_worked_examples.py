"""Small test cases with expected results calculated by hand from the definitions."""

import math

import pytest

from airtrust.operators import delivery, evaluation, fusion, levels, reviews
from tests.builders import at, day, make_df, rows, make_station

LEVELS_SCHEMA = "location_id bigint, parameter string, local_date date, level double"
ALERTS_SCHEMA = (
    "scope string, scope_id bigint, parameter string, local_date date, z double"
)
HEALTH_SCHEMA = (
    "location_id bigint, parameter string, local_date date, missing_rate double, null_rate double, "
    "reasons array<string>, is_incident boolean"
)


@pytest.fixture(scope="module")
def stations(spark):
    return make_df(
        spark,
        "stations",
        [
            *(make_station(n, region_id=9, provider="p") for n in (1, 2, 3)),
            make_station(4),
        ],
    )


def make_levels_df(spark, records):
    return make_df(
        spark,
        LEVELS_SCHEMA,
        [(location, "pm25", day(n), level) for location, n, level in records],
    )


def make_reviews_df(spark, records):
    """Build a reviews DataFrame from (location, day, reviewer, verdict, hour) tuples, assigning sequential IDs."""
    review_rows = [
        (row[0], "pm25", day(row[1]), row[2], row[3], at(50, row[4])) for row in records
    ]
    return make_df(
        spark,
        "alert_reviews",
        [(review_id, *row) for review_id, row in enumerate(review_rows)],
    )


def test_regional_level_weights_stations_equally_and_uses_regional_baseline(
    spark, stations
):
    history = [(1, n, level) for n, level in enumerate([8, 10, 12, 10, 10], 1)]
    levels_df = make_levels_df(
        spark, [*history, (1, 7, 10), (2, 7, 14), (3, 7, 30), (4, 7, 99)]
    )
    result = rows(levels.regional_levels(levels_df, stations))
    assert result[4] == (9, "pm25", day(5), 1, 10, 10, 10, None, 0)
    # The five baseline days have a mean of 10 and a variance of 2, and the most recent one is two days earlier.
    assert result[5:] == [
        (9, "pm25", day(7), 3, 18, 14, 30, pytest.approx(8 / math.sqrt(2)), 4)
    ]


def test_rate_of_change_is_computed_per_station_across_date_gaps(spark):
    result = levels.baseline_deviation(
        make_levels_df(spark, [(1, 1, 10), (1, 2, 7), (1, 42, 27), (2, 43, 5)])
    )
    assert [row[2] for row in rows(result, "location_id", "local_date", "rate")] == [
        None,
        -3,
        0.5,
        None,
    ]


def test_seasonal_norm_is_monthly_median_across_years(spark):
    records = [(1, 1, 1), (1, 2, 100), (1, 367, 3), (1, 368, 5), (1, 32, 7), (2, 1, -2)]
    assert rows(levels.seasonal_norms(make_levels_df(spark, records))) == [
        (1, "pm25", 1, 4, 4),
        (1, "pm25", 2, 1, 7),
        (2, "pm25", 1, 1, -2),
    ]


def test_episode_fusion_uses_every_station_day_in_window(spark, stations):
    alerts = make_df(
        spark,
        ALERTS_SCHEMA,
        [
            ("region", 9, "pm25", day(n), z)
            for n, z in ((1, 3), (2, 5), (3, -4), (5, -3))
        ],
    )
    faults = {
        (1, 1): ["stuck"],
        (2, 2): ["freshness", "stuck"],
        (1, 4): ["validity"],
        (4, 3): ["validity"],
    }
    health = [
        (
            location,
            "pm25",
            day(n),
            0.2 * (n == 3),
            0,
            faults.get((location, n), []),
            (location, n) in faults,
        )
        for location in (1, 2, 4)
        for n in range(1, 6)
    ]
    assert [
        row[3:]
        for row in rows(
            fusion.fuse_episodes(
                alerts, make_df(spark, HEALTH_SCHEMA, health), stations
            )
        )
    ] == [
        (
            day(1),
            day(2),
            "rise",
            5,
            4,
            2,
            ["freshness", "stuck"],
            "quarantined",
            pytest.approx(0.5 * (2 + 0.09) / 4),
        ),
        (day(3), day(3), "drop", -4, 2, 0, [], "escalated", 0.9),
        (day(5), day(5), "drop", -3, 2, 0, [], "escalated", 1.0),
    ]


def test_reviewed_precision_uses_latest_non_null_verdict_per_reviewer(spark):
    alerts = [
        ("station", 1, "pm25", day(n), z) for n, z in enumerate([9, -8, 7, 6, 5], 1)
    ]
    verdicts = [
        *[
            (1, 1, "a", False, 1),
            (1, 1, "a", True, 1),
            (1, 1, "b", True, 1),
            (1, 1, "b", None, 2),
        ],
        *[(1, 2, "a", True, 1), (1, 2, "a", True, 2)],
        *[(1, 3, "a", True, 1), (1, 3, "b", False, 2), (1, 3, "b", True, 1)],
        *[(1, 4, "a", False, 1), (1, 4, "A", False, 1)],
        *[(1, 9, "a", True, 1), (1, 9, "b", True, 1)],
    ]
    tables = make_df(
        spark, ALERTS_SCHEMA, [*alerts, ("region", 1, "pm25", day(9), 99)]
    ), make_reviews_df(spark, verdicts)
    assert rows(evaluation.reviewed_precision(*tables, ks=(2, 3, 10))) == [
        (2, 2, 1, 1, 1, 1, 1),
        (3, 3, 2, 1, 1, 0.5, 0.5),
        (10, 5, 3, 2, 1, pytest.approx(1 / 3), pytest.approx(2 / 3)),
    ]


def test_quarantine_review_requires_two_votes_and_counts_each_reviewer_once_per_region(
    spark, stations
):
    alerts = [
        ("station", 1, "pm25", day(n), 4, ["stuck"], "quarantined") for n in range(1, 6)
    ]
    alerts += [
        ("region", 9, "pm25", day(4), 4, [], "quarantined"),
        ("station", 2, "pm25", day(4), 4, [], "escalated"),
    ]
    verdicts = [
        (1, 1, "a", None, 1),
        *[(1, 2, "a", False, 1), (1, 2, "a", True, 2)],
        *[(1, 3, "a", True, 1), (1, 3, "b", True, 3)],
        *[
            (1, 4, "a", False, 1),
            (1, 4, "b", False, 2),
            (2, 4, "a", True, 4),
            (3, 4, "a", False, 5),
        ],
        *[(1, 5, "a", True, 1), (1, 5, "b", False, 1), (4, 4, "c", True, 9)],
    ]
    fused_df = make_df(
        spark, f"{ALERTS_SCHEMA}, reasons array<string>, status string", alerts
    )
    result = reviews.quarantine_review_status(
        fused_df, make_reviews_df(spark, verdicts), stations
    )
    assert [row[5:] for row in rows(result)] == [
        (1, 1, "disputed", at(50, 5)),
        (0, 0, "unreviewed", None),
        (1, 0, "needs_second", at(50, 2)),
        (2, 0, "confirmed", at(50, 3)),
        (0, 2, "dismissed", at(50, 2)),
        (1, 1, "disputed", at(50, 1)),
    ]


def test_commitment_report_uses_four_day_deadline_from_start_of_file_date(
    spark, stations
):
    fetches = [
        (1, 96, 200),
        (1, 200, 200),
        (2, 90, 404),
        (2, 98, 200),
        (3, 106, 200),
        (4, 90, 500),
        (9, 500, 200),
    ]
    fetch_log = [
        (n, 1, day(file_day), at(file_day, hour), status, 1, "")
        for n, (file_day, hour, status) in enumerate(fetches)
    ]
    manifest = delivery.expected_manifest(
        stations.filter("location_id IN (1, 4)"), day(1), day(4)
    )
    assert rows(
        delivery.delivery_commitment_report(
            manifest, make_df(spark, "fetch_log", fetch_log), stations
        )
    ) == [
        (None, day(1), 4, 0, 0, 4, 0, None, None),
        ("p", day(1), 4, 1, 2, 1, 0.25, 6, 10),
    ]


def test_flags_platform_outage_when_half_of_locations_return_http_410(spark):
    fetches = [
        (1, 1, 1, 410),
        (1, 1, 1, 410),
        (2, 1, 2, 410),
        (3, 2, 3, 200),
        (4, 3, 23.9, None),
    ]
    fetches += [(5, 1, 24, 410), (6, 2, 25, 404), (7, 2, 26, 503)]
    fetch_log = [
        (n, location, day(1), at(1, hour), status, 1, "")
        for n, location, hour, status in fetches
    ]
    assert rows(
        delivery.platform_outage_days(make_df(spark, "fetch_log", fetch_log))
    ) == [
        (day(1), 4, 1, 0, 2, 1, 3, 1, False),
        (day(2), 3, 0, 1, 1, 1, 2, 1, True),
    ]
