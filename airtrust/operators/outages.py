"""Detect shifts in regional averages caused by station outages rather than by changes in air quality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide

from airtrust.functions.dates import daily_window
from airtrust.operators.levels import filter_regional_stations
from airtrust.schema import REGION_DAY_KEYS, SERIES_KEYS, STATION_DAY_KEYS


def _change_since_yesterday(keys: Sequence[str]) -> Column:
    return col("level") - F.max("level").over(daily_window(keys).rangeBetween(-1, -1))


def partial_outages(
    calendar: DataFrame, stations: DataFrame, max_reporting_share: float = 0.5
) -> DataFrame:
    """Return region-days where at least one, but at most ``max_reporting_share``, of the expected stations had a level.

    ``naive_change`` is the day-over-day change in the regional mean. ``like_for_like_change`` uses only stations
    that reported on both days. The difference between them is the ``composition_effect`` of the outage.
    """
    level = try_divide(F.sum("usable_sum"), F.sum("usable_count")).alias("level")
    expected_station_days = (
        calendar.groupBy(*STATION_DAY_KEYS)
        .agg(level)
        .withColumn("change", _change_since_yesterday(SERIES_KEYS))
    )
    region_days = (
        filter_regional_stations(expected_station_days, stations)
        .groupBy(*REGION_DAY_KEYS)
        .agg(
            count("*").alias("expected_stations"),
            count("level").alias("reporting_stations"),
            avg("level").alias("level"),
            avg("change").alias("like_for_like_change"),
        )
        .withColumn("naive_change", _change_since_yesterday(["region_id", "parameter"]))
    )
    is_partial_outage = col("reporting_stations").between(
        1, max_reporting_share * col("expected_stations")
    )
    return region_days.filter(is_partial_outage).select(
        *REGION_DAY_KEYS,
        "expected_stations",
        "reporting_stations",
        "naive_change",
        "like_for_like_change",
        (col("naive_change") - col("like_for_like_change")).alias("composition_effect"),
    )
