"""Filters for silver readings, and the daily counters from which most other tables are derived.

Several operators accept ``by``: extra grouping columns that identify independent variants of silver, so that all
variants can be computed in one job.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, floor, lag, lit, when

from airtrust.functions.dates import SECONDS_PER_DAY, seconds_between
from airtrust.functions.expressions import alias_columns
from airtrust.scale.joins import broadcast_if_small, join_null_safe
from airtrust.scale.ordering import repartition_by_keys, add_running_totals, task_rows
from airtrust.scale.scratch import materialize
from airtrust.scale.skew import join_lookup, salted_join
from airtrust.schema import CANONICAL_UNIT, POLLUTANTS, SENSOR_KEYS

IS_POLLUTANT = f"parameter IN {POLLUTANTS}"
# A non-null concentration in the canonical unit, even if the value is implausible.
IS_USABLE = f"{IS_POLLUTANT} AND unit = '{CANONICAL_UNIT}' AND value IS NOT NULL"
# Negative values are invalid only for concentrations; a temperature, for example, can be negative.
IS_IMPOSSIBLE = f"{IS_POLLUTANT} AND value < 0"
# A reading that can be ordered within the time series of a known sensor.
IS_TIMED = (
    "parameter IS NOT NULL AND sensor_id IS NOT NULL AND datetime_utc IS NOT NULL"
)

MAX_SLICE_DAYS = 32

_ADDITIVE_COUNTERS = (
    "readings_received",
    "timed_values",
    "value_count",
    "value_sum",
    "negative_count",
    "foreign_units",
    "usable_count",
    "usable_sum",
)
COUNTERS = (*_ADDITIVE_COUNTERS, "value_min", "value_max", "squared_deviations")


def usable_readings(silver: DataFrame) -> DataFrame:
    return silver.filter(IS_USABLE)


def timed_readings(silver: DataFrame) -> DataFrame:
    return silver.filter(IS_TIMED)


def _repartition_columns(readings: DataFrame) -> list[str]:
    return [
        name
        for name in ("sensor_id", "local_date", "datetime_utc", "value")
        if name in readings.columns
    ]


def join_readings(
    readings: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join readings to a per-station or per-sensor lookup on null-safe keys, salting hot keys by time and value."""
    return salted_join(
        readings, lookup, keys, _repartition_columns(readings), how, null_safe=True
    )


def with_station_column(
    readings: DataFrame, stations: DataFrame, column: str
) -> DataFrame:
    """Add a station column to each reading, null for unknown stations. Skips counting readings if ``stations`` is small."""
    return join_lookup(
        readings,
        stations.select("location_id", column),
        ["location_id"],
        _repartition_columns(readings),
        "left",
    )


def count_readings(
    silver: DataFrame, by: Sequence[str] = (), *extra_aggregates: Column
) -> DataFrame:
    """Compute ``COUNTERS`` for each sensor-day with readings. A null parameter or sensor forms its own group.

    The counters and any ``extra_aggregates`` are partially aggregated before the shuffle, so hot sensors cause no skew.
    """
    # Conditions that depend only on the grouping key are evaluated once per group, outside the aggregates.
    flagged = silver.withColumn("canonical", col("unit").eqNullSafe(CANONICAL_UNIT))
    return flagged.groupBy(*by, *SENSOR_KEYS, "local_date").agg(
        *alias_columns(
            readings_received="count(*)",
            timed_values="IF(sensor_id IS NULL, 0, count(datetime_utc, value))",
            value_count="count(value)",
            value_sum="sum(value)",
            negative_count=f"IF({IS_POLLUTANT}, count_if(value < 0), 0)",
            foreign_units=f"IF({IS_POLLUTANT}, count_if(NOT canonical), 0)",
            usable_count=f"IF({IS_POLLUTANT}, count(IF(canonical, value, NULL)), 0)",
            usable_sum=f"IF({IS_POLLUTANT}, sum(IF(canonical, value, NULL)), NULL)",
            value_min="min(value)",
            value_max="max(value)",
            squared_deviations="var_pop(value) * count(value)",
        ),
        *extra_aggregates,
    )


def counter_merge_aggregates() -> list[Column]:
    """Return aggregate expressions that merge rows of ``COUNTERS`` into the counters of their combined readings."""
    mean = "try_divide(value_sum, value_count)"
    pooled_mean = "try_divide(sum(value_sum), sum(value_count))"
    # Between-group sum of squares, in a numerically stable form that avoids subtracting two large sums of squares.
    between_group_ss = f"count({mean}) * (covar_pop(value_sum, {mean}) - {pooled_mean} * covar_pop(value_count, {mean}))"
    return alias_columns(
        **{name: f"sum({name})" for name in _ADDITIVE_COUNTERS},
        value_min="min(value_min)",
        value_max="max(value_max)",
        squared_deviations=f"sum(squared_deviations) + greatest({between_group_ss}, 0)",
    )


@dataclass(frozen=True)
class SensorDays:
    """Materialized daily counters, with two statistics used to plan downstream steps.

    ``latest_date`` is the last day with readings, used instead of the current date to keep results deterministic.
    ``busiest`` is an upper bound on the reading count of any sensor with a non-null ID. ``window`` optionally holds
    SQL expressions for the first and last dates of generated calendars.
    """

    counters: DataFrame
    by: Sequence[str]
    latest_date: Column
    busiest: int
    window: tuple[str, str] | None = None

    @classmethod
    def of(cls, silver: DataFrame) -> "SensorDays":
        return cls.stored(materialize(count_readings(silver)))

    @classmethod
    def merging(cls, parts: DataFrame, by: Sequence[str] = ()) -> "SensorDays":
        """Build from partial counters, merging rows that belong to the same sensor-day."""
        return cls.stored(
            materialize(
                parts.groupBy(*by, *SENSOR_KEYS, "local_date").agg(
                    *counter_merge_aggregates()
                )
            ),
            by,
        )

    def size(self) -> int:
        """Return the total number of readings."""
        return self.counters.agg(F.sum("readings_received")).first()[0] or 0

    @classmethod
    def stored(cls, stored: DataFrame, by: Sequence[str] = ()) -> "SensorDays":
        """Build from a materialized table with one row of counters per sensor-day."""
        max_daily_readings = "max(IF(sensor_id IS NULL, 0, readings_received))"
        day_count = "date_diff(max(local_date), min(local_date)) + 1"
        aggregates = alias_columns(
            latest="max(local_date)", busiest=f"{max_daily_readings} * ({day_count})"
        )
        variant_stats = stored.groupBy(*by).agg(*aggregates).collect()
        latest_date = lit(None).cast("date")
        for row in variant_stats:
            is_variant = (
                array(*by) == lit([row[name] for name in by]) if by else lit(True)
            )
            latest_date = when(is_variant, row["latest"]).otherwise(latest_date)
        return cls(
            stored,
            by,
            latest_date,
            max((row["busiest"] or 0 for row in variant_stats), default=0),
        )


def with_time_slice(
    readings: DataFrame,
    sensor_keys: Sequence[str],
    order_by: Sequence[Column | str],
    busiest: int | None = None,
    max_days: int = MAX_SLICE_DAYS,
) -> DataFrame:
    """Add a ``time_slice`` that increases with ``order_by`` and splits each sensor into chunks one task can sort.

    Slices span whole UTC days. Their sizes are counted unless ``busiest`` shows that every sensor fits in one task.
    Oversized slices are deduplicated and split by rank, which works even when all timestamps are identical.
    """
    max_rows = task_rows(readings.sparkSession)
    slice_keys = [*sensor_keys, "time_slice"]
    slice_start = f"unix_micros(datetime_utc) - pmod(unix_micros(datetime_utc), {max_days * SECONDS_PER_DAY * 10**6})"
    sliced = readings.withColumn("time_slice", expr(slice_start))
    if busiest is not None and busiest <= max_rows:
        return sliced
    oversized_slices = materialize(
        sliced.groupBy(*slice_keys)
        .count()
        .filter(col("count") > max_rows)
        .drop("count")
    )
    if not (oversized_count := oversized_slices.count()):
        return sliced

    oversized_slices = broadcast_if_small(oversized_slices, oversized_count)
    skewed_rows = materialize(
        join_null_safe(sliced, oversized_slices, slice_keys, "left_semi").distinct()
    ).withColumn("n", lit(1))
    sub_slice = col("time_slice") + floor((col("n_upto") - 1) / max_rows)
    resliced = (
        add_running_totals(skewed_rows, slice_keys, order_by, ["n"])
        .withColumn("time_slice", sub_slice)
        .select(*sliced.columns)
    )
    return join_null_safe(sliced, oversized_slices, slice_keys, "left_anti").union(
        resliced
    )


def reporting_gaps(
    readings: DataFrame, busiest: int | None = None, size: int = 0
) -> DataFrame:
    """Count the ``gaps`` between a sensor's consecutive readings per station, parameter and length (``value``, in seconds).

    Gaps are computed within time slices and then across slice boundaries, so no task has to sort a sensor's
    full history. ``size`` is the number of readings, if known.
    """
    timestamps = readings.filter(col("datetime_utc").isNotNull()).select(
        *SENSOR_KEYS, "datetime_utc"
    )
    sliced = with_time_slice(timestamps, SENSOR_KEYS, ["datetime_utc"], busiest)
    slice_window = Window.partitionBy(*SENSOR_KEYS, "time_slice").orderBy(
        "datetime_utc"
    )
    partitioned = (
        repartition_by_keys(sliced, [*SENSOR_KEYS, "time_slice"], size)
        if size
        else sliced
    )
    within_slice_gaps = partitioned.withColumn(
        "value", seconds_between(lag("datetime_utc").over(slice_window), "datetime_utc")
    )

    slice_bounds = sliced.groupBy(*SENSOR_KEYS, "time_slice").agg(
        *alias_columns(first="min(datetime_utc)", last="max(datetime_utc)")
    )
    sensor_window = Window.partitionBy(*SENSOR_KEYS).orderBy("time_slice")
    boundary_gaps = slice_bounds.withColumn(
        "value", seconds_between(lag("last").over(sensor_window), "first")
    )

    keys = ["location_id", "parameter", "value"]
    gaps = (
        within_slice_gaps.select(*keys)
        .union(boundary_gaps.select(*keys))
        .filter("value > 0")
    )
    return gaps.groupBy(*keys).agg(count("*").alias("gaps"))
