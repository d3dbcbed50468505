"""Streaming air quality views: regional sliding-window levels and trust-scored station alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, window

from airtrust.functions.dates import utc_date
from airtrust.operators.alerts import rule_alerts
from airtrust.operators.delivery import file_health
from airtrust.operators.fusion import fuse
from airtrust.operators.health import HealthRules, rule_incidents, station_day_metrics
from airtrust.operators.levels import (
    baseline_deviation,
    filter_regional_stations,
    levels_from_counters,
)
from airtrust.operators.readings import (
    SensorDays,
    count_readings,
    with_time_slice,
    timed_readings,
    usable_readings,
)
from airtrust.operators.stuck import partial_runs
from airtrust.scale.joins import join_null_safe
from airtrust.scale.ordering import repartition_by_keys
from airtrust.scale.parallel import run_concurrently
from airtrust.scale.scratch import materialize
from airtrust.schema import SENSOR_KEYS, SERIES_KEYS
from airtrust.sources.files import Folder
from airtrust.sources.gold import GoldZone
from airtrust.sources.table import PartitionedTable
from airtrust.streaming.runner import (
    StateLog,
    upsert_aggregates,
    open_reading_log,
    run_available_now,
)

_WINDOW_KEYS = ["region_id", "parameter", "window_start"]
_SENSOR_DAY_KEYS = [*SENSOR_KEYS, "local_date"]


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate materialized readings, co-locating each sensor-day for better compression and partial aggregation."""
    sliced = with_time_slice(
        readings, SENSOR_KEYS, ["datetime_utc", "value"], max_days=1
    )
    return (
        repartition_by_keys(sliced, [*SENSOR_KEYS, "time_slice"], readings.count())
        .distinct()
        .drop("time_slice")
    )


def update_regional_windows(
    readings: DataFrame,
    stations: DataFrame,
    folder: Folder,
    hours: int = 24,
    slide_hours: int = 6,
) -> DataFrame:
    """Update and return the mean and peak of each region's sliding UTC windows. Duplicate readings count once.

    Duplicates can arrive arbitrarily late. A state store cannot hold every reading, so readings are logged
    by day and each batch is deduplicated against only the days it contains.
    """
    if hours % slide_hours:
        raise ValueError("a window must be a whole number of slides long")
    dedup_keys = [*SENSOR_KEYS, "datetime_utc", "value"]
    reading_log = open_reading_log(folder / "readings", "value double")
    schema = (
        "region_id bigint, parameter string, window_start timestamp, "
        "readings bigint, total double, peak double, batch bigint"
    )
    windows = PartitionedTable(
        folder / "windows", schema, {"utc_date": utc_date("window_start")}, _WINDOW_KEYS
    )

    def aggregate_windows(df: DataFrame, group_column: str = "region_id") -> DataFrame:
        aggregates = (
            F.sum("readings").alias("readings"),
            F.sum("total").alias("total"),
            F.max("peak").alias("peak"),
        )
        return df.groupBy(group_column, *_WINDOW_KEYS[1:]).agg(*aggregates)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_readings = reading_log.read_around(batch_df).filter(
            col("batch") < batch_id
        )
        new_readings = materialize(
            join_null_safe(
                _deduplicate_readings(batch_df),
                previous_readings,
                dedup_keys,
                "left_anti",
            )
        )
        # Pre-aggregate by station and slide interval, so only those totals are joined and expanded into windows.
        initial_aggs = {"readings": lit(1), "total": col("value"), "peak": col("value")}
        slide_start = window("datetime_utc", f"{slide_hours} hours")["start"]
        slide_aggs = filter_regional_stations(
            aggregate_windows(
                new_readings.withColumns({**initial_aggs, "window_start": slide_start}),
                "location_id",
            ),
            stations,
        )
        sliding_window = window(
            "window_start", f"{hours} hours", f"{slide_hours} hours"
        )
        window_aggs = aggregate_windows(
            slide_aggs.withColumn("window_start", sliding_window["start"])
        )
        run_concurrently(
            folder.spark,
            lambda: reading_log.overwrite(
                new_readings.withColumn("batch", lit(batch_id))
            ),
            lambda: upsert_aggregates(
                windows, window_aggs, _WINDOW_KEYS, batch_id, aggregate_windows
            ),
        )

    run_available_now(
        usable_readings(readings).dropna(subset="datetime_utc").select(*dedup_keys),
        folder,
        process_batch,
    )
    return windows.read().select(
        *_WINDOW_KEYS,
        "readings",
        (col("total") / col("readings")).alias("mean_value"),
        "peak",
    )


def _log_readings(folder: Folder, readings: DataFrame, batch_id: int) -> DataFrame:
    """Log a batch's timestamped readings and return them with all earlier ones for the same sensors and UTC days."""
    reading_log = open_reading_log(folder, "value double, local_date date")
    utc_day = utc_date("datetime_utc").alias("utc_date")
    batch_readings = (
        timed_readings(readings).drop("unit").withColumn("batch", lit(batch_id))
    )
    previous_readings = (
        reading_log.read_around(batch_readings)
        .filter(col("batch") < batch_id)
        .select("*", utc_day)
    )
    reading_log.overwrite(batch_readings)
    affected_keys = batch_readings.select(*SENSOR_KEYS, utc_day).distinct()
    return (
        previous_readings.join(affected_keys, affected_keys.columns, "left_semi")
        .drop("utc_date")
        .unionByName(batch_readings)
    )


def update_fused_station_alerts(
    readings: DataFrame,
    fetch_log: DataFrame,
    stations: DataFrame,
    folder: Folder,
    rules: HealthRules = HealthRules(),
) -> DataFrame:
    """Update the trust-scored station alerts and return the active ones. Withdrawn alerts remain in the table.

    Late readings can raise, withdraw, release or quarantine an alert. Historical readings are re-read only for
    the days in a batch; the affected series are then re-evaluated from their daily summaries.
    """
    station_scope = {"scope": lit("station"), "scope_id": col("location_id")}
    gold = GoldZone(folder)
    file_health_df = materialize(file_health(fetch_log, stations))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counters, affected_readings = run_concurrently(
            folder.spark,
            lambda: materialize(count_readings(batch_df)),
            lambda: _log_readings(folder / "readings", batch_df, batch_id),
        )
        series = batch_counters.select(*SERIES_KEYS)
        counter_state = StateLog(
            folder / "counters", batch_counters.schema.toDDL(), _SENSOR_DAY_KEYS
        )
        previous_counters = counter_state.read(batch_id, like=series)
        if previous_counters.isEmpty():
            sensor_days, updated_counters = (
                SensorDays.stored(batch_counters),
                batch_counters,
            )
        else:
            sensor_days = SensorDays.merging(
                previous_counters.unionByName(batch_counters)
            )
            updated_counters = materialize(
                join_null_safe(
                    sensor_days.counters, batch_counters, _SENSOR_DAY_KEYS, "left_semi"
                )
            )

        # Counters are additive across batches, whereas a sensor-day's latest partial runs replace its earlier ones.
        runs_df = partial_runs(
            affected_readings,
            sensor_days.busiest,
            max_days=1,
            size=affected_readings.count(),
        )
        runs_df = materialize(runs_df.withColumn("utc_date", utc_date("start_time")))
        run_state = StateLog(
            folder / "run_pieces", runs_df.schema.toDDL(), [*SENSOR_KEYS, "utc_date"]
        )
        run_concurrently(
            folder.spark,
            lambda: counter_state.write(updated_counters, batch_id),
            lambda: run_state.write(runs_df, batch_id),
        )

        incidents = rule_incidents(
            station_day_metrics(
                sensor_days, run_state.read(like=series), file_health_df
            ),
            rules,
        )
        alerts = rule_alerts(
            baseline_deviation(levels_from_counters(sensor_days)).withColumns(
                station_scope
            )
        )
        fused = materialize(fuse(alerts, incidents, stations))
        gold.upsert_fused(
            fused, within=series.withColumns(station_scope).drop("location_id")
        )

    readings_with_parameter = readings.filter(col("parameter").isNotNull())
    run_available_now(
        readings_with_parameter.select(
            *SENSOR_KEYS, "datetime_utc", "value", "unit", "local_date"
        ),
        folder,
        process_batch,
    )
    return gold.standing_alerts()
