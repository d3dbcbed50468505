"""Streaming jobs that start from empty state and process all files of an input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airtrust.operators.profiling import day_totals, version_report
from airtrust.operators.raw_files import current_versions
from airtrust.queries.context import create_populated_bronze, create_empty_zones, load
from airtrust.scale.scratch import new_scratch_path
from airtrust.sources.files import Folder
from airtrust.sources.inputs import Inputs
from airtrust.streaming import files, pollution, sensors


def _create_state_folder(spark: SparkSession) -> Folder:
    return Folder(spark, new_scratch_path(spark, "stream"))


def _stream_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).stream("measurements")


def stream_files_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream archive files into silver and return each file's current version with a summary of its silver rows."""
    silver = create_empty_zones(spark).silver
    versions = Inputs(spark, data_dir).stream("archive_files")
    files.files_to_silver(versions, load(spark, data_dir, "unit_factors"), silver)
    return version_report(current_versions(silver.versions.read()), silver.history())


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream gzip files from bronze into silver and return the totals per location-day."""
    silver = create_empty_zones(spark).silver
    files.stream_folder_to_silver(
        create_populated_bronze(spark, data_dir).folder,
        load(spark, data_dir, "unit_factors"),
        silver,
    )
    return day_totals(silver.history())


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each file's delivery status against the 72-hour SLA by streaming the fetch log."""
    fetch_log = Inputs(spark, data_dir).stream("fetch_log")
    return files.update_delivery_ledger(
        fetch_log, load(spark, data_dir, "stations"), _create_state_folder(spark)
    )


def stream_station_day_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the health counters for each station-day as readings arrive."""
    return sensors.update_station_day_counters(
        _stream_readings(spark, data_dir), _create_state_folder(spark)
    )


def stream_stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensors that are currently stuck."""
    return sensors.update_stuck_sensors(
        _stream_readings(spark, data_dir), _create_state_folder(spark)
    )


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's readings into periods of continuous reporting."""
    return sensors.update_reporting_sessions(
        _stream_readings(spark, data_dir), _create_state_folder(spark)
    )


def stream_regional_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regional levels over sliding 24-hour windows of deduplicated readings."""
    return pollution.update_regional_windows(
        _stream_readings(spark, data_dir),
        load(spark, data_dir, "stations"),
        _create_state_folder(spark),
    )


def stream_fused_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trust-scored station alerts that remain active after processing all available readings."""
    fetch_log = load(spark, data_dir, "fetch_log")
    stations = load(spark, data_dir, "stations")
    active_alerts = pollution.update_fused_station_alerts(
        _stream_readings(spark, data_dir),
        fetch_log,
        stations,
        _create_state_folder(spark),
    )
    location_id = col("scope_id").alias("location_id")
    return active_alerts.select(
        location_id, "parameter", "local_date", "z", "reasons", "status", "trust_score"
    )
