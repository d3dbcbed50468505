"""Data quality queries: health metrics, rules, drift tests and the trained health model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airtrust.operators import (
    clocks,
    completeness,
    drift,
    health,
    provider_scale,
    sketches,
    stuck,
)
from airtrust.plans.training import detect_incidents, fit_health_model, score_health
from airtrust.queries.context import (
    load_analysis,
    create_empty_zones,
    load,
    materialize_levels,
    materialize_metrics,
)
from airtrust.schema import METRICS, STATION_DAY_KEYS

_SCORED = [*STATION_DAY_KEYS, "anomaly_score", "is_incident"]


def sensor_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's daily reading count with its trailing cadence, including days with no readings."""
    return completeness.sensor_completeness(load_analysis(spark, data_dir).days)


def sensor_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a sensor sent no readings, including ongoing dropouts."""
    return completeness.sensor_dropouts(load_analysis(spark, data_dir).days)


def stuck_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every run in which a sensor repeatedly reported the same value."""
    return stuck.stuck_runs(stuck.partial_runs(load(spark, data_dir, "measurements")))


def clock_skew_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sensor-days whose reading timestamps fall outside the date of their file."""
    return clocks.clock_skew_days(
        load(spark, data_dir, "measurements"), load(spark, data_dir, "stations")
    )


def cross_provider_scale_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's level with other providers' stations in its region, to detect incorrectly scaled values."""
    return provider_scale.cross_provider_scale_check(
        materialize_levels(spark, data_dir), load(spark, data_dir, "stations")
    )


def station_day_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the health metrics per station, parameter and day, as stored for the scoring stage."""
    return materialize_metrics(spark, data_dir).select(*STATION_DAY_KEYS, *METRICS)


def metric_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of every health metric per parameter, for choosing thresholds."""
    return health.metric_baselines(materialize_metrics(spark, data_dir))


def rule_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every station-day with the reasons, if any, that the threshold rules flag it as unhealthy."""
    return load_analysis(spark, data_dir).incidents.select(
        *STATION_DAY_KEYS, "reasons", "is_incident"
    )


def partial_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regional averages that shifted because stations stopped reporting."""
    return load_analysis(spark, data_dir).outages


def metadata_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each station's history into segments at relocations and sensor replacements."""
    return load_analysis(spark, data_dir).segments


def psi_drift(
    spark: SparkSession, data_dir: str, baseline_until: date = date(2024, 2, 1)
) -> DataFrame:
    """Compute each station's monthly population stability index (PSI) against its baseline."""
    return drift.monthly_psi_drift(
        load(spark, data_dir, "measurements"), baseline_until
    )


def ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a week-over-week Kolmogorov-Smirnov test for each station."""
    return drift.weekly_ks_drift(load(spark, data_dir, "measurements"))


def segment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether a station's values shifted across each relocation or sensor replacement."""
    return load_analysis(spark, data_dir).segment_drift


def degradation_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all rule, outage and drift findings into one table, each with its degradation type code."""
    return load_analysis(spark, data_dir).signals


def quality_model_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the health model, score every station-day, and write the result to gold."""
    zones = create_empty_zones(spark)
    metrics = materialize_metrics(spark, data_dir)
    scored = detect_incidents(metrics, zones.health_model)
    zones.gold.quality_incidents.overwrite(scored)
    return scored.select(*_SCORED)


def score_new_days_quality(
    spark: SparkSession, data_dir: str, first_new_day: date = date(2024, 3, 1)
) -> DataFrame:
    """Fit and save the health model on the days before ``first_new_day``, then reload it to score the rest."""
    folder = create_empty_zones(spark).health_model
    metrics = materialize_metrics(spark, data_dir)
    is_new = col("local_date") >= first_new_day
    fit_health_model(metrics.filter(~is_new), folder)
    return score_health(metrics.filter(is_new), folder).select(*_SCORED)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate network-wide percentiles per pollutant and month."""
    return sketches.approx_value_quantiles(load(spark, data_dir, "measurements"))


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly counts of active stations, sensors and distinct readings."""
    return sketches.approx_network_coverage(load(spark, data_dir, "measurements"))


def approx_provider_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the month-over-month Kolmogorov-Smirnov statistic for each provider."""
    return sketches.approx_provider_drift(
        load(spark, data_dir, "measurements"), load(spark, data_dir, "stations")
    )
