"""Shared helpers for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from airtrust.operators.levels import station_levels
from airtrust.operators.raw_files import current_versions
from airtrust.plans.analysis import Analysis, event_features
from airtrust.plans.scheduled_run import Zones
from airtrust.scale.scratch import materialize, new_scratch_path
from airtrust.sources.bronze import BronzeZone
from airtrust.sources.inputs import Inputs


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Inputs(spark, data_dir).table(name)


def load_analysis(spark: SparkSession, data_dir: str) -> Analysis:
    return Analysis(
        *(
            load(spark, data_dir, name)
            for name in ("measurements", "stations", "fetch_log")
        )
    )


def materialize_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(station_levels(load(spark, data_dir, "measurements")))


def materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_features(
        station_levels(load(spark, data_dir, "measurements")),
        load(spark, data_dir, "stations"),
    )


def materialize_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(load_analysis(spark, data_dir).metrics)


def create_empty_zones(spark: SparkSession) -> Zones:
    return Zones.under(spark, new_scratch_path(spark, "zones"))


def create_zones_with_history(spark: SparkSession, data_dir: str) -> Zones:
    """Create scratch zones with the historical readings loaded into silver."""
    zones = create_empty_zones(spark)
    zones.silver.replace_days(load(spark, data_dir, "measurements"))
    return zones


def create_populated_bronze(spark: SparkSession, data_dir: str) -> BronzeZone:
    """Create a scratch bronze zone containing the current version of every archive file."""
    bronze = create_empty_zones(spark).bronze
    archive = load(spark, data_dir, "archive_files")
    bronze.take_in(archive, current_versions(archive))
    return bronze
