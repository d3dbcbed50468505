"""Features that distinguish a real air quality event from a single anomalous sensor.

Smoke, dust and industrial incidents affect several stations, and often both particle sizes, at the same time.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_samp,
    least,
    stddev_samp,
    try_divide,
    when,
)

from airtrust.functions.dates import daily_window, in_date_range
from airtrust.functions.expressions import alias_columns
from airtrust.functions.geo import chord_km, to_ecef
from airtrust.functions.stats import MIN_BASELINE_VALUES, MIN_STDDEV, TOLERANCE
from airtrust.operators.levels import (
    BASELINE_DAYS,
    filter_regional_stations,
    scoped_deviation,
    with_region,
)
from airtrust.scale.range_sums import with_radius_sums
from airtrust.scale.scratch import materialize
from airtrust.schema import LOCATION_DAY_KEYS, REGION_DAY_KEYS, SCOPED_DAY_KEYS

NEIGHBOUR_RADIUS_KM = 25.0
# A station counts as rising or falling when it is at least this many standard deviations from its baseline.
MOVEMENT_Z_THRESHOLD = 2.0
PM_PARAMETERS = ("pm25", "pm10")

# SQL expressions for one station-day's contribution to the regional and neighbourhood totals.
_COUNT_EXPRESSIONS = {
    "scored": "IF(z IS NULL, 0, 1)",
    "rising": f"IF(z >= {MOVEMENT_Z_THRESHOLD}, 1, 0)",
    "falling": f"IF(z <= -{MOVEMENT_Z_THRESHOLD}, 1, 0)",
    "z_sum": "coalesce(z, 0)",
}


def _count_aggregates() -> list[Column]:
    return alias_columns(
        **{name: f"sum({expr})" for name, expr in _COUNT_EXPRESSIONS.items()}
    )


def _same_direction_share(peer_totals: Mapping[str, str]) -> str:
    """Build SQL for the share of peers deviating in the row's direction; null if it has no peers or no z-score."""
    same_direction_count = (
        f"IF(z > -{TOLERANCE}, {peer_totals['rising']}, {peer_totals['falling']})"
    )
    return f"CASE WHEN z IS NOT NULL THEN try_divide({same_direction_count}, {peer_totals['scored']}) END"


def with_agreement(
    deviations: DataFrame, stations: DataFrame, target: DataFrame | None = None
) -> DataFrame:
    """Add ``peers``, the number of other stations in the region with a z-score that day, and their ``agreement``.

    Peer totals are the regional totals minus the station's own contribution, which avoids a self-join. The columns
    are added to ``target``, which is ``deviations`` with any additional columns.
    """
    target = deviations if target is None else target
    region_totals = (
        filter_regional_stations(deviations, stations)
        .groupBy(*REGION_DAY_KEYS)
        .agg(*_count_aggregates())
    )
    peer_totals = {
        name: f"{name} - {expr}" for name, expr in _COUNT_EXPRESSIONS.items()
    }
    feature_cols = alias_columns(
        peers=f"coalesce({peer_totals['scored']}, 0)",
        agreement=_same_direction_share(peer_totals),
    )
    return (
        with_region(target, stations)
        .join(region_totals, REGION_DAY_KEYS, "left")
        .select(*target.columns, *feature_cols)
    )


def with_coherence(
    deviations: DataFrame, stations: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Add the count (``neighbours``), mean z-score and ``coherence`` of the other stations within ``radius_km``.

    Only stations with a z-score that day are counted. Any number of stations with identical coordinates are first
    aggregated into one site.
    """
    geolocated = stations.dropna(subset=["lat", "lon"])
    site_day_keys = ["id", "parameter", "local_date"]
    sites = materialize(
        geolocated.groupBy("lat", "lon").agg(F.min("location_id").alias("id"))
    )
    with_site_id = deviations.join(
        geolocated.join(sites, ["lat", "lon"]).select("location_id", "id"),
        "location_id",
        "left",
    )
    site_totals = (
        with_site_id.filter("id IS NOT NULL")
        .groupBy(*site_day_keys)
        .agg(*_count_aggregates())
    )
    site_coords = sites.withColumn("coords", to_ecef("lat", "lon"))
    radius_sums = with_radius_sums(
        site_coords,
        site_totals,
        ["parameter"],
        list(_COUNT_EXPRESSIONS),
        chord_km(radius_km),
    )

    neighbour_totals = {
        name: f"{name}_around + ({name} - {expr})"
        for name, expr in _COUNT_EXPRESSIONS.items()
    }
    feature_cols = alias_columns(
        neighbours=f"CAST(coalesce({neighbour_totals['scored']}, 0) AS BIGINT)",
        neighbour_mean_z=f"try_divide({neighbour_totals['z_sum']}, {neighbour_totals['scored']})",
        coherence=_same_direction_share(neighbour_totals),
    )
    return with_site_id.join(radius_sums, site_day_keys, "left").select(
        *deviations.columns, *feature_cols
    )


def _value_for_parameter(parameter: str, column: str) -> Column:
    return F.max(when(col("parameter") == parameter, col(column)))


def _both_rising(first_z: Column, second_z: Column) -> Column:
    return when(
        first_z.isNotNull() & second_z.isNotNull(),
        least(first_z, second_z) >= MOVEMENT_Z_THRESHOLD,
    )


def parameter_comovement(
    deviations: DataFrame, pair: Sequence[str] = PM_PARAMETERS
) -> DataFrame:
    """Flag whether two pollutants rose together at a station, and compute the rolling correlation of their levels."""
    first, second = pair
    paired = (
        deviations.filter(col("parameter").isin(first, second))
        .groupBy(*LOCATION_DAY_KEYS)
        .agg(
            *[
                _value_for_parameter(name, column).alias(f"{name}_{column}")
                for name in pair
                for column in ("level", "z")
            ]
        )
    )
    level_cols = [f"{name}_level" for name in pair]
    z_scores = [col(f"{name}_z") for name in pair]
    rolling_window = daily_window(["location_id"]).rangeBetween(1 - BASELINE_DAYS, 0)
    day_count = count("*").over(rolling_window)
    stddevs = [stddev_samp(level).over(rolling_window) for level in level_cols]
    # Avoid ``corr``: it raises on a constant series, which is what a stuck sensor produces.
    correlation = try_divide(
        covar_samp(*level_cols).over(rolling_window), stddevs[0] * stddevs[1]
    )
    return paired.dropna(subset=level_cols).select(
        *LOCATION_DAY_KEYS,
        *z_scores,
        _both_rising(*z_scores).alias("rising_together"),
        day_count.alias("paired_days"),
        when(
            (day_count >= MIN_BASELINE_VALUES) & (least(*stddevs) >= MIN_STDDEV),
            correlation,
        ).alias("correlation"),
    )


def with_comovement(scoped: DataFrame) -> DataFrame:
    """Add ``comovement`` to PM rows: whether both sizes rose in that scope and day, null unless both have a z-score."""
    scope_day_window = Window.partitionBy("scope_id", "scope", "local_date")
    both_rising = _both_rising(
        *[
            _value_for_parameter(name, "z").over(scope_day_window)
            for name in PM_PARAMETERS
        ]
    )
    return scoped.withColumn(
        "comovement", when(col("parameter").isin(*PM_PARAMETERS), both_rising)
    )


def build_event_features(
    levels: DataFrame,
    stations: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Build one feature row per station-day and region-day in a date range.

    Only station rows have ``agreement`` and ``coherence``. Earlier levels serve as baselines, but stations are
    compared with each other only within the range.
    """
    base_cols = [*SCOPED_DAY_KEYS, "level", "z", "rate"]
    local_date = col("local_date")
    scoped = scoped_deviation(
        levels.filter(in_date_range(local_date, None, end)), stations
    ).filter(in_date_range(local_date, start, None))
    scoped = materialize(with_comovement(scoped).select(*base_cols, "comovement"))
    deviations = scoped.filter("scope = 'station'").withColumn(
        "location_id", col("scope_id")
    )
    station_features = with_agreement(
        deviations, stations, with_coherence(deviations, stations)
    )
    features = station_features.unionByName(
        scoped.filter("scope = 'region'"), allowMissingColumns=True
    )
    return features.select(*base_cols, "agreement", "coherence", "comovement")
