"""Sensor completeness: readings received versus readings expected from each sensor's history.

Days without readings have no rows, so these tables are built on a date spine that runs from a sensor's first day to
the last day of the data, or to the day before its replacement starts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    date_add,
    date_diff,
    expr,
    lead,
    struct,
    try_divide,
    when,
)

from airtrust.functions.expressions import alias_columns
from airtrust.operators.readings import COUNTERS, SensorDays
from airtrust.schema import SENSOR_KEYS, SERIES_KEYS

CADENCE_WINDOW_DAYS = 14
MIN_CADENCE_DAYS = 3


def _cadence_counts_sql(is_reporting_day_sql: str) -> str:
    """Return SQL for the sorted lookback counts. A reporting day's own count is included only for the gap after it."""
    return f"sort_array(slice(reverse(counts), IF({is_reporting_day_sql}, 2, 1), {CADENCE_WINDOW_DAYS}))"


def _expected_count_sql(counts_col: str) -> str:
    median = f"({counts_col}[shiftright(size({counts_col}) - 1, 1)] + {counts_col}[shiftright(size({counts_col}), 1)]) / 2"
    return f"CASE WHEN size({counts_col}) >= {MIN_CADENCE_DAYS} THEN {median} END"


def _identified_sensor_counters(sensor_days: SensorDays) -> DataFrame:
    return sensor_days.counters.filter(
        "parameter IS NOT NULL AND sensor_id IS NOT NULL"
    )


def sensor_replacements(sensor_days: SensorDays) -> DataFrame:
    """Return ``replaced_on``: the first date after a sensor's last report on which another starts in the same series."""
    series_keys = [*sensor_days.by, *SERIES_KEYS]
    active_periods = (
        _identified_sensor_counters(sensor_days)
        .groupBy(*series_keys, "sensor_id")
        .agg(*alias_columns(first_date="min(local_date)", last_date="max(local_date)"))
    )
    # Collect distinct dates so the array size is bounded by the date range, regardless of a station's sensor count.
    start_dates = (
        active_periods.groupBy(*series_keys)
        .agg(collect_set("first_date").alias("starts"))
        .filter("size(starts) > 1")
    )
    replacement_cols = alias_columns(
        replaced_on="array_min(filter(starts, start -> start > last_date))"
    )
    return (
        active_periods.join(start_dates, series_keys)
        .select(*series_keys, "sensor_id", *replacement_cols)
        .filter("replaced_on IS NOT NULL")
    )


def _with_silent_days(sensor_days: SensorDays) -> DataFrame:
    """Return identified sensors' reporting days, with trailing ``counts`` and the following gap (``silent_days``)."""
    sensor_keys = [*sensor_days.by, *SENSOR_KEYS]
    sensor_window = Window.partitionBy(*sensor_keys).orderBy("local_date")
    window_cols = {
        "counts": collect_list("readings_received").over(
            sensor_window.rowsBetween(-CADENCE_WINDOW_DAYS, 0)
        ),
        "resumes_on": lead("local_date").over(sensor_window),
    }
    gap_end_date = coalesce(
        expr("coalesce(resumes_on, replaced_on) - 1"), sensor_days.latest_date
    )
    return (
        _identified_sensor_counters(sensor_days)
        .withColumns(window_cols)
        .join(sensor_replacements(sensor_days), sensor_keys, "left")
        .withColumn("silent_days", date_diff(gap_end_date, "local_date"))
    )


def sensor_calendar(sensor_days: SensorDays) -> DataFrame:
    """Return the daily counters with ``readings_expected``, gap-filled with 0 readings for every missing day.

    The expected count is the median over the sensor's latest reporting days. Missing days are excluded, so an outage
    never lowers the baseline. Readings without a sensor id have no history and no expected count.
    """
    counter_exprs = {name: f"IF(days_later = 0, {name}, NULL)" for name in COUNTERS}
    counter_exprs["readings_received"] = "IF(days_later = 0, readings_received, 0)"
    columns = alias_columns(
        local_date="local_date + days_later",
        readings_expected=_expected_count_sql("earlier"),
        **counter_exprs,
    )
    first_offset, last_offset = "0", "silent_days"
    if sensor_days.window:
        window_start, window_end = (
            f"date_diff({day}, local_date)" for day in sensor_days.window
        )
        first_offset = f"greatest({first_offset}, {window_start})"
        last_offset = f"least({last_offset}, {window_end})"
    calendar = (
        _with_silent_days(sensor_days)
        .withColumn(
            "days_later",
            expr(
                f"explode(IF({first_offset} <= {last_offset}, sequence({first_offset}, {last_offset}), NULL))"
            ),
        )
        .withColumn("earlier", expr(_cadence_counts_sql("days_later = 0")))
        .select(*sensor_days.by, *SENSOR_KEYS, *columns)
    )
    unidentified_df = sensor_days.counters.filter(
        "parameter IS NOT NULL AND sensor_id IS NULL"
    )
    return calendar.unionByName(unidentified_df, allowMissingColumns=True)


def compact_sensor_calendar(sensor_days: SensorDays) -> DataFrame:
    """Return one calendar row per reporting day, with ``readings_expected``, ``silent_days`` and ``expected_after``."""
    lookback_df = _with_silent_days(sensor_days).select(
        "*",
        *alias_columns(
            before=_cadence_counts_sql("true"), after=_cadence_counts_sql("false")
        ),
    )
    expected_cols = alias_columns(
        readings_expected=_expected_count_sql("before"),
        expected_after=_expected_count_sql("after"),
    )
    return lookback_df.select(*SENSOR_KEYS, "local_date", *expected_cols, "silent_days")


def daily_reading_counts(counters: DataFrame) -> DataFrame:
    """Aggregate counters per sensor-day into a single-element ``reports`` array of date and reading count."""
    report = struct("local_date", F.sum("readings_received").alias("readings_received"))
    return counters.groupBy(*SENSOR_KEYS, "local_date").agg(
        array(report).alias("reports")
    )


def boundary_reading_counts(reports: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Merge each sensor's ``reports`` per period, keeping only those near either boundary that can affect other days."""
    merged_df = reports.groupBy(*group_keys, *SENSOR_KEYS).agg(
        *alias_columns(every="sort_array(flatten(collect_list(reports)))")
    )
    boundary_sql = f"slice(every, 1, {CADENCE_WINDOW_DAYS}) || slice(every, -{CADENCE_WINDOW_DAYS}, {CADENCE_WINDOW_DAYS})"
    return merged_df.select(
        *group_keys,
        *SENSOR_KEYS,
        *alias_columns(
            reports=f"IF(size(every) > {2 * CADENCE_WINDOW_DAYS}, {boundary_sql}, every)"
        ),
    )


def missing_rate() -> Column:
    """Return the fraction of expected readings that are missing; negative if more were received than expected."""
    return (1 - try_divide("readings_received", "readings_expected")).alias(
        "missing_rate"
    )


def sensor_completeness(sensor_days: SensorDays) -> DataFrame:
    """Return received and expected reading counts for every sensor and day of its calendar."""
    return sensor_calendar(sensor_days).select(
        *SENSOR_KEYS,
        "local_date",
        "readings_received",
        "readings_expected",
        missing_rate(),
    )


def sensor_dropouts(sensor_days: SensorDays) -> DataFrame:
    """Return each reporting gap with its outcome: ``resumed``, ``replaced`` or ``ongoing``."""
    outcome = (
        when(col("resumes_on").isNotNull(), "resumed")
        .when(col("replaced_on").isNotNull(), "replaced")
        .otherwise("ongoing")
    )
    return (
        _with_silent_days(sensor_days)
        .filter(col("silent_days") > 0)
        .select(
            *SENSOR_KEYS,
            date_add("local_date", 1).alias("start_date"),
            date_add("local_date", "silent_days").alias("end_date"),
            col("silent_days").cast("bigint").alias("day_count"),
            outcome.alias("outcome"),
        )
    )
