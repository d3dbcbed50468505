"""Rule-based proxy labels for real pollution events, used only to evaluate detectors and never to train them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    element_at,
    lag,
    lit,
    month,
    when,
)

from airtrust.functions.dates import SECONDS_PER_HOUR, daily_window, time_bucket
from airtrust.functions.stats import TOLERANCE, is_true
from airtrust.operators.levels import seasonal_norms, with_region
from airtrust.operators.readings import usable_readings
from airtrust.schema import LOCATION_DAY_KEYS, SERIES_KEYS


def weak_labels(
    levels: DataFrame, stations: DataFrame, factor: float = 2.0, min_stations: int = 3
) -> DataFrame:
    """Label sustained, multi-station PM2.5 elevation.

    A station-day is elevated when its level exceeds ``factor`` times the seasonal norm. It is labelled positive if
    at least ``min_stations`` stations in its region are elevated, both on that day and on the day before or after.
    """
    pm25_levels = levels.filter(col("parameter") == "pm25")
    is_elevated = (col("norm") > 0) & (col("level") - factor * col("norm") > TOLERANCE)
    station_days = with_region(
        pm25_levels.withColumn("month_of_year", month("local_date"))
        .join(seasonal_norms(pm25_levels), [*SERIES_KEYS, "month_of_year"])
        .select(*LOCATION_DAY_KEYS, "level", "norm", is_elevated.alias("elevated")),
        stations,
    )
    region_day_keys = ["region_id", "local_date"]
    elevated_region_days = (
        station_days.filter("elevated")
        .groupBy(*region_day_keys)
        .count()
        .filter(col("count") >= min_stations)
    )
    is_sustained = count("*").over(daily_window(["region_id"]).rangeBetween(-1, 1)) > 1
    return station_days.join(
        elevated_region_days.withColumn("sustained", is_sustained),
        region_day_keys,
        "left",
    ).select(
        *LOCATION_DAY_KEYS,
        "level",
        "norm",
        "elevated",
        (col("elevated") & is_true("sustained")).alias("label")
    )


def guideline_exceedance(silver: DataFrame, guidelines: DataFrame) -> DataFrame:
    """Compute the maximum rolling mean per station-day and pollutant guideline, and flag those over the limit.

    Readings are averaged per UTC hour first, so every hour has equal weight regardless of reporting frequency.
    """
    window_lengths = sorted(
        hours for (hours,) in guidelines.select("window_hours").distinct().collect()
    )
    hourly = (
        usable_readings(silver)
        .filter(col("datetime_utc").isNotNull())
        .groupBy(
            *SERIES_KEYS,
            time_bucket("datetime_utc", SECONDS_PER_HOUR).alias("hour"),
            "local_date"
        )
        .agg(F.sum("value").alias("total"), count("*").alias("readings"))
    )
    # A UTC hour that spans two local days has two rows. Set the mean on the first only, to avoid double counting.
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("hour")
    current_hour_window = series_window.rangeBetween(0, 0)
    hourly_mean = F.sum("total").over(current_hour_window) / F.sum("readings").over(
        current_hour_window
    )
    hourly = hourly.withColumn(
        "mean",
        when(~col("hour").eqNullSafe(lag("hour").over(series_window)), hourly_mean),
    )

    rolling_means = array(
        *[
            avg("mean").over(series_window.rangeBetween(1 - hours, 0))
            for hours in window_lengths
        ]
    )
    window_index = array_position(
        lit(window_lengths).cast("array<int>"), col("window_hours")
    ).cast("int")
    return (
        hourly.withColumn("rolling", rolling_means.cast("array<double>"))
        .join(guidelines, "parameter")
        .groupBy("guideline", *LOCATION_DAY_KEYS, "parameter", "limit_value")
        .agg(F.max(element_at("rolling", window_index)).alias("worst_mean"))
        .withColumn("exceeded", col("worst_mean") - col("limit_value") > TOLERANCE)
        .drop("limit_value")
    )
