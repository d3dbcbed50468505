"""Detect clock skew: sensor timestamps that fall outside the date of their source file.

Clock skew leaves daily counts and values unchanged, so no health metric detects it. It does shift every
hourly mean and short-window feature.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, date_add, greatest, lit

from airtrust.functions.dates import SECONDS_PER_HOUR, local_midnight, seconds_between
from airtrust.functions.expressions import alias_columns
from airtrust.schema import SENSOR_KEYS

# The time zones in which a day begins first (UTC+14) and ends last (UTC-12).
_EARLIEST_ZONE = "Etc/GMT-14"
_LATEST_ZONE = "Etc/GMT+12"


def clock_skew_days(silver: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the sensor-days with timestamps outside the local day, and the skew in hours.

    Both midnights are inclusive, since many sensors timestamp an hourly mean at the end of the hour. A station missing
    from ``stations`` has no ``timezone``, so its day gets the widest bounds across all time zones. Readings with a null
    sensor or parameter are grouped separately.
    """
    aggregations = alias_columns(
        readings="count(*)",
        first_time="min(datetime_utc)",
        last_time="max(datetime_utc)",
    )
    sensor_days = (
        silver.dropna(subset="datetime_utc")
        .groupBy(*SENSOR_KEYS, "local_date")
        .agg(*aggregations)
    )
    day_start = local_midnight(
        col("local_date"), coalesce("timezone", lit(_EARLIEST_ZONE))
    )
    day_end = local_midnight(
        date_add("local_date", 1), coalesce("timezone", lit(_LATEST_ZONE))
    )
    skew_seconds = {
        "hours_early": seconds_between("first_time", day_start),
        "hours_late": seconds_between(day_end, "last_time"),
    }
    return (
        sensor_days.join(
            stations.select("location_id", "timezone"), "location_id", "left"
        )
        .filter((col("first_time") < day_start) | (col("last_time") > day_end))
        .withColumns(
            {
                name: greatest(seconds / SECONDS_PER_HOUR, lit(0.0))
                for name, seconds in skew_seconds.items()
            }
        )
    )
