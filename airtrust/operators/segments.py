"""Split each station's history into segments at every relocation or sensor replacement."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from airtrust.functions.dates import daily_window
from airtrust.functions.geo import haversine_km
from airtrust.functions.stats import is_true
from airtrust.operators.completeness import sensor_replacements
from airtrust.operators.readings import SensorDays
from airtrust.scale.ordering import compute_exact_quantiles
from airtrust.scale.scratch import materialize
from airtrust.schema import LOCATION_DAY_KEYS, SENSOR_KEYS

RELOCATION_KM = 0.1


def daily_positions(silver: DataFrame) -> DataFrame:
    """Return the median ``lat`` and ``lon`` per location-day, so a single outlier is not treated as a relocation."""
    position_counts = materialize(
        silver.dropna(subset=["lat", "lon"])
        .groupBy(*LOCATION_DAY_KEYS, "lat", "lon")
        .count()
    )
    unpivoted = position_counts.unpivot(
        [*LOCATION_DAY_KEYS, "count"], ["lat", "lon"], "axis", "value"
    )
    medians = compute_exact_quantiles(
        unpivoted, [*LOCATION_DAY_KEYS, "axis"], {"median": 0.5}, weight=col("count")
    )
    axis_aggs = [
        F.max(when(col("axis") == axis, col("median"))).alias(axis)
        for axis in ("lat", "lon")
    ]
    return medians.groupBy(*LOCATION_DAY_KEYS).agg(*axis_aggs)


def _has_moved(window: WindowSpec, relocation_km: float = RELOCATION_KM) -> Column:
    """Flag positions more than ``relocation_km`` from the previous one. Null for the first position."""
    previous_position = lag("lat").over(window), lag("lon").over(window)
    return haversine_km(*previous_position, col("lat"), col("lon")) > relocation_km


def boundary_positions(positions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Keep each station's first and last daily position per period, plus those flagged as ``relocated``.

    The flag is null while the previous position is unknown, and is filled in once that position is available.
    """
    window = daily_window([*group_cols, "location_id"])
    flagged = positions.withColumn(
        "relocated", coalesce("relocated", _has_moved(window))
    )
    flagged = flagged.withColumn("is_last", lead("local_date").over(window).isNull())
    return flagged.filter("is_last OR relocated IS NOT FALSE").drop("is_last")


def boundary_days(sensor_days: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each sensor's first and last day per period."""
    date_bounds = sensor_days.groupBy(*group_cols, *SENSOR_KEYS).agg(
        array(F.min("local_date"), F.max("local_date")).alias("ends")
    )
    return date_bounds.select(
        *group_cols, *SENSOR_KEYS, explode(array_distinct("ends")).alias("local_date")
    )


def metadata_segments(
    positions: DataFrame, sensor_days: SensorDays, relocation_km: float = RELOCATION_KM
) -> DataFrame:
    """Return numbered segments per station, with inclusive validity dates and cause flags. The last is open-ended."""
    relocated = _has_moved(daily_window(["location_id"]), relocation_km)
    return segments_from_relocations(
        positions.withColumn("relocated", relocated).filter("relocated"), sensor_days
    )


def segments_from_relocations(
    relocations: DataFrame, sensor_days: SensorDays
) -> DataFrame:
    """Build segments from ``relocated`` location-days. ``sensor_days`` only needs each sensor's first and last day."""
    window = daily_window(["location_id"])
    relocations = relocations.select(*LOCATION_DAY_KEYS, "relocated")
    replacements = sensor_replacements(sensor_days).select(
        "location_id",
        col("replaced_on").alias("local_date"),
        lit(True).alias("sensor_replaced"),
    )
    segment_starts = (
        sensor_days.counters.groupBy("location_id")
        .agg(F.min("local_date").alias("local_date"))
        .unionByName(relocations, allowMissingColumns=True)
        .unionByName(replacements, allowMissingColumns=True)
        .groupBy(*LOCATION_DAY_KEYS)
        .agg(
            *[
                is_true(bool_or(cause)).alias(cause)
                for cause in ("relocated", "sensor_replaced")
            ]
        )
    )
    return segment_starts.select(
        "location_id",
        row_number().over(window).cast("bigint").alias("segment_no"),
        col("local_date").alias("valid_from"),
        date_sub(lead("local_date").over(window), 1).alias("valid_to"),
        "relocated",
        "sensor_replaced",
    )
