"""Station and regional pollution levels, and their deviation from a rolling baseline.

Negative, stuck and duplicate readings are deliberately retained. Event detection is expected to raise false alerts
on them, and the fusion step is responsible for identifying those alerts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_diff,
    expr,
    lag,
    lit,
    median,
    month,
    pmod,
    stddev_samp,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
)

from airtrust.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    daily_window,
    time_bucket,
)
from airtrust.functions.stats import z_score
from airtrust.operators.readings import SensorDays, usable_readings
from airtrust.scale.ordering import compute_exact_quantiles
from airtrust.scale.parallel import get_parallelism
from airtrust.schema import (
    REGION_DAY_KEYS,
    SCOPED_DAY_KEYS,
    SERIES_KEYS,
    STATION_DAY_KEYS,
)

BASELINE_DAYS = 14


def with_region(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``region_id``, which is null if the station is missing from ``stations`` or has no region."""
    return df.join(stations.select("location_id", "region_id"), "location_id", "left")


def filter_regional_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``region_id`` and keep only the rows of stations that belong to a region."""
    return with_region(df, stations).filter(col("region_id").isNotNull())


def explode_scopes(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Emit each row with its station's ``scope`` and ``scope_id``, and again with its region's if it has one."""
    scopes = expr(
        "explode(map('station', location_id, 'region', region_id)) AS (scope, scope_id)"
    )
    return with_region(df, stations).select("*", scopes).filter("scope_id IS NOT NULL")


def station_levels(silver: DataFrame) -> DataFrame:
    """Compute the mean ``level``, ``peak`` and number of ``readings`` per station, pollutant and day."""
    aggregates = (
        avg("value").alias("level"),
        F.max("value").alias("peak"),
        count("*").alias("readings"),
    )
    return usable_readings(silver).groupBy(*STATION_DAY_KEYS).agg(*aggregates)


def levels_from_counters(sensor_days: SensorDays) -> DataFrame:
    """Compute the same ``level`` as ``station_levels`` from existing daily counters, without rescanning silver."""
    return aggregate_counter_levels(sensor_days.counters)


def aggregate_counter_levels(counters: DataFrame) -> DataFrame:
    level = (F.sum("usable_sum") / F.sum("usable_count")).alias("level")
    return counters.filter("usable_count > 0").groupBy(*STATION_DAY_KEYS).agg(level)


def latest_levels(levels: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each series' latest level in a period, which is all that later station or regional rates of change need."""
    latest = F.max(struct("local_date", "level")).alias("last")
    return (
        levels.groupBy(*by, *SERIES_KEYS)
        .agg(latest)
        .select(*by, *SERIES_KEYS, "last.*")
    )


def _rolling_z_score(baseline_window: WindowSpec) -> Column:
    level = col("level")
    return z_score(
        level,
        *(
            agg_func(level).over(baseline_window)
            for agg_func in (count, avg, stddev_samp)
        )
    )


def rate_of_change(keys: Sequence[str]) -> Column:
    """Return the change per day since the previous level in the series, regardless of the gap between them."""
    series_window = daily_window(keys)
    elapsed_days = date_diff("local_date", lag("local_date").over(series_window))
    return try_divide(col("level") - lag("level").over(series_window), elapsed_days)


def with_deviation(
    levels: DataFrame, keys: Sequence[str], baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Add each level's ``z`` score against the preceding calendar days of its series, and its ``rate`` of change."""
    baseline_window = daily_window(keys).rangeBetween(-baseline_days, -1)
    return levels.withColumns(
        {
            "baseline_days": count("level").over(baseline_window),
            "baseline_mean": avg("level").over(baseline_window),
            "z": _rolling_z_score(baseline_window),
            "rate": rate_of_change(keys),
        }
    )


def baseline_deviation(
    levels: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Return each station level with its deviation from that station's rolling baseline."""
    return with_deviation(
        levels.select(*STATION_DAY_KEYS, "level"), SERIES_KEYS, baseline_days
    )


def scoped_deviation(
    levels: DataFrame, stations: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Compute the level and deviation of every station and region. Stations are weighted equally within a region."""
    scoped_levels = (
        explode_scopes(levels, stations)
        .groupBy(*SCOPED_DAY_KEYS)
        .agg(avg("level").alias("level"))
    )
    # Co-locate all series of a station or region so that comparing its pollutants downstream needs no extra shuffle.
    partitioned_levels = scoped_levels.repartition(
        get_parallelism(levels.sparkSession), "scope_id", "scope"
    )
    return with_deviation(
        partitioned_levels, ["scope_id", "scope", "parameter"], baseline_days
    )


def regional_levels(
    levels: DataFrame, stations: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Compute each region's daily mean, median and maximum station level and its deviation from materialized levels."""
    station_values = filter_regional_stations(levels, stations).withColumnRenamed(
        "level", "value"
    )
    region_days = station_values.groupBy(*REGION_DAY_KEYS).agg(
        count("*").alias("station_count"), avg("value").alias("level")
    )
    return (
        with_deviation(region_days, ["region_id", "parameter"], baseline_days)
        .join(
            compute_exact_quantiles(
                station_values, REGION_DAY_KEYS, {"median_level": 0.5, "max_level": 1.0}
            ),
            REGION_DAY_KEYS,
        )
        .select(
            *REGION_DAY_KEYS,
            "station_count",
            "level",
            "median_level",
            "max_level",
            "z",
            "rate"
        )
    )


def seasonal_norms(levels: DataFrame) -> DataFrame:
    """Compute the median daily level per station, pollutant and calendar month, across all years."""
    grouped_by_month = levels.groupBy(
        *SERIES_KEYS, month("local_date").alias("month_of_year")
    )
    return grouped_by_month.agg(
        count("*").alias("day_count"), median("level").alias("norm")
    )


def short_window_deviation(
    silver: DataFrame, hours: int = 3, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Compare the level of each short UTC window with the same time of day on previous days.

    A brief plume barely affects a daily mean. Comparing the same hours avoids mistaking rush hour for a plume.
    """
    if hours < 1 or 24 % hours:
        raise ValueError("the window must divide a day")
    window_start = timestamp_seconds(
        time_bucket("datetime_utc", hours * SECONDS_PER_HOUR) * hours * SECONDS_PER_HOUR
    )
    window_levels = (
        usable_readings(silver)
        .filter(col("datetime_utc").isNotNull())
        .groupBy(*SERIES_KEYS, window_start.alias("window_start"))
        .agg(count("*").alias("readings"), avg("value").alias("level"))
    )
    time_of_day = pmod(unix_seconds("window_start"), lit(SECONDS_PER_DAY))
    time_of_day_window = Window.partitionBy(*SERIES_KEYS, time_of_day).orderBy(
        time_bucket("window_start", SECONDS_PER_DAY)
    )
    baseline_window = time_of_day_window.rangeBetween(-baseline_days, -1)
    return window_levels.withColumns(
        {
            "baseline_windows": count("level").over(baseline_window),
            "z": _rolling_z_score(baseline_window),
        }
    )
