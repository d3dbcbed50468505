"""Streaming data quality views: daily counters, stuck sensors and reporting sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    isnull,
    max_by,
    struct,
    var_samp,
    when,
)

from airtrust.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    seconds_between,
    time_bucket,
)
from airtrust.functions.expressions import alias_columns
from airtrust.functions.stats import is_true
from airtrust.operators.readings import IS_IMPOSSIBLE, join_readings, timed_readings
from airtrust.operators.stuck import STUCK_RUN_LENGTH
from airtrust.scale.joins import can_broadcast, join_null_safe
from airtrust.scale.scratch import materialize
from airtrust.schema import SENSOR_KEYS, SERIES_KEYS, STATION_DAY_KEYS
from airtrust.sources.files import Folder
from airtrust.sources.table import daily_table
from airtrust.streaming.runner import run_available_now, open_sensor_state


def update_station_day_counters(readings: DataFrame, folder: Folder) -> DataFrame:
    """Upsert and return the data quality counters per station-day. Streaming state is a few aggregates per key."""
    schema = (
        "location_id bigint, parameter string, local_date date, readings_received bigint, null_count bigint, "
        "negative_count bigint, value_variance double, last_time timestamp"
    )
    table = daily_table(folder / "counters", schema, SERIES_KEYS)
    is_constant = (count("value") > 1) & (F.min("value") == F.max("value"))
    counters = (
        readings.filter(col("parameter").isNotNull())
        .groupBy(*STATION_DAY_KEYS)
        .agg(
            count("*").alias("readings_received"),
            count_if(col("value").isNull()).alias("null_count"),
            count_if(expr(IS_IMPOSSIBLE)).alias("negative_count"),
            when(is_constant, 0.0).otherwise(var_samp("value")).alias("value_variance"),
            F.max("datetime_utc").alias("last_time"),
        )
    )
    run_available_now(
        counters,
        folder,
        lambda batch_df, _: table.upsert(batch_df, STATION_DAY_KEYS),
        "update",
    )
    return table.read()


def _reading_sort_key() -> Column:
    """Return the sort key for a sensor's readings: by time, then by value with nulls last."""
    return struct("datetime_utc", isnull("value").alias("is_null"), "value")


def _filter_since_last_run_break(readings: DataFrame) -> DataFrame:
    """Keep each sensor's readings on or after the last UTC day that has a reading outside its current run.

    The cutoff is computed from daily aggregates, so earlier readings are neither sorted nor held in memory.
    """
    day = time_bucket("datetime_utc", SECONDS_PER_DAY)
    constant_value = alias_columns(
        only_value="IF(count(value) = count(*) AND min(value) = max(value), min(value), NULL)"
    )
    daily_df = readings.groupBy(*SENSOR_KEYS, day.alias("day")).agg(*constant_value)
    daily_df = daily_df.withColumn(
        "last_value", max_by("only_value", "day").over(Window.partitionBy(*SENSOR_KEYS))
    )
    break_days = daily_df.filter("(only_value = last_value) IS NOT TRUE")
    cutoffs = materialize(
        break_days.groupBy(*SENSOR_KEYS).agg(F.max("day").alias("since"))
    )
    if can_broadcast(readings.sparkSession, cutoffs.count()):
        joined_df = join_null_safe(readings, broadcast(cutoffs), SENSOR_KEYS, "left")
    else:
        joined_df = join_readings(readings, cutoffs, SENSOR_KEYS, "left")
    return joined_df.filter(~is_true(day < col("since"))).drop("since")


def _get_trailing_runs(readings: DataFrame) -> DataFrame:
    """Return each sensor's current run and the preceding reading, with an ``in_run`` flag and the ``last`` reading.

    Readings are append-only, so the reading that ends the previous run can only move forward in time.
    Earlier readings cannot affect future results, so these rows are the only state a sensor needs.
    """
    readings = materialize(_filter_since_last_run_break(readings))
    latest_df = materialize(
        readings.groupBy(*SENSOR_KEYS).agg(F.max(_reading_sort_key()).alias("last"))
    )
    flagged_df = join_readings(readings, latest_df, SENSOR_KEYS).withColumn(
        "in_run", is_true(col("value") == col("last.value"))
    )
    run_breaks = materialize(
        flagged_df.filter(~col("in_run"))
        .groupBy(*SENSOR_KEYS)
        .agg(F.max(_reading_sort_key()).alias("break"))
    )
    flagged_df = join_readings(flagged_df, run_breaks, SENSOR_KEYS, "left")
    return (
        flagged_df.filter(~is_true(_reading_sort_key() < col("break")))
        .drop("break")
        .distinct()
    )


def update_stuck_sensors(
    readings: DataFrame, folder: Folder, min_length: int = STUCK_RUN_LENGTH
) -> DataFrame:
    """Update and return each sensor's latest value and current run. A late-arriving reading may split a run."""
    trailing_run_store = open_sensor_state(
        folder / "tails", "datetime_utc timestamp, value double"
    )
    status_store = open_sensor_state(
        folder / "states",
        "last_time timestamp, latest_value double, run_start timestamp, run_length bigint, is_stuck boolean",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        trailing_runs = materialize(
            _get_trailing_runs(
                trailing_run_store.read(
                    batch_id, like=batch_df.select(*SENSOR_KEYS)
                ).unionByName(batch_df)
            )
        )
        status_df = trailing_runs.groupBy(*SENSOR_KEYS).agg(
            F.max("last.datetime_utc").alias("last_time"),
            F.max("last.value").alias("latest_value"),
            F.min(when(col("in_run"), col("datetime_utc"))).alias("run_start"),
            count_if("in_run").alias("run_length"),
        )
        trailing_run_store.write(trailing_runs, batch_id)
        status_store.write(
            status_df.withColumn("is_stuck", col("run_length") >= min_length), batch_id
        )

    run_available_now(
        timed_readings(readings).select(*SENSOR_KEYS, "datetime_utc", "value"),
        folder,
        process_batch,
    )
    return status_store.read()


def merge_sessions(intervals: DataFrame, gap_hours: int) -> DataFrame:
    """Merge each sensor's intervals (``start_time``, ``end_time``, ``readings``) at most ``gap_hours`` apart."""
    sensor_window = Window.partitionBy(*SENSOR_KEYS).orderBy("start_time", "end_time")
    max_previous_end = F.max("end_time").over(
        sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_silence",
            seconds_between(max_previous_end, "start_time")
            > gap_hours * SECONDS_PER_HOUR,
        )
        .withColumn("session", count_if("after_silence").over(sensor_window))
        .groupBy(*SENSOR_KEYS, "session")
        .agg(
            *alias_columns(
                start_time="min(start_time)",
                end_time="max(end_time)",
                readings="sum(readings)",
            )
        )
        .drop("session")
    )


def update_reporting_sessions(
    readings: DataFrame, folder: Folder, gap_hours: int = 24
) -> DataFrame:
    """Update and return each sensor's reporting sessions. A late-arriving reading can merge two sessions."""
    session_store = open_sensor_state(
        folder / "sessions", "start_time timestamp, end_time timestamp, readings bigint"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Readings in the same gap-sized time bucket always share a session, so pre-aggregate them before the shuffle.
        intervals = batch_df.groupBy(
            *SENSOR_KEYS,
            time_bucket("datetime_utc", gap_hours * SECONDS_PER_HOUR).alias("slot")
        ).agg(
            *alias_columns(
                start_time="min(datetime_utc)",
                end_time="max(datetime_utc)",
                readings="count(*)",
            )
        )
        existing_sessions = session_store.read(
            batch_id, like=batch_df.select(*SENSOR_KEYS)
        )
        session_store.write(
            materialize(
                merge_sessions(
                    existing_sessions.unionByName(intervals.drop("slot")), gap_hours
                )
            ),
            batch_id,
        )

    run_available_now(
        timed_readings(readings).select(*SENSOR_KEYS, "datetime_utc"),
        folder,
        process_batch,
    )
    return session_store.read()
