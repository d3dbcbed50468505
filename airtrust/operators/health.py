"""Data health metrics per station-day, and the rules that flag incidents from them."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    sort_array,
    stddev_samp,
    when,
)

from airtrust.functions.expressions import alias_columns
from airtrust.functions.stats import zero_if_null
from airtrust.operators.completeness import missing_rate, sensor_calendar
from airtrust.operators.levels import with_region
from airtrust.operators.readings import SensorDays, counter_merge_aggregates
from airtrust.operators.stuck import STUCK_RUN_LENGTH, longest_runs
from airtrust.scale.ordering import compute_exact_quantiles
from airtrust.schema import (
    LOCATION_DAY_KEYS,
    METRICS,
    REGION_DAY_KEYS,
    STATION_DAY_KEYS,
)

MODEL_REASON = "anomaly"
OUTAGE_REASON = "volume"
DRIFT_REASON = "drift"

# Maps each signal to the degradation code used in manual reports.
DEGRADATION_CODES = {
    "freshness": "E2",
    "stuck": "E3",
    "validity": "E4",
    "completeness": "E5",
    "volume": "E6",
    "conformance": "E7",
    "drift": "E8",
}
PLATFORM_CODE = "E1"


@dataclass(frozen=True)
class HealthRules:
    """Metric thresholds at or above which a station-day is flagged as an incident."""

    missing_rate: float = 0.25
    null_rate: float = 0.5
    stuck_run: int = STUCK_RUN_LENGTH


def station_day_metrics(
    sensor_days: SensorDays, run_segments: DataFrame, file_health: DataFrame
) -> DataFrame:
    """Compute health metrics per station, parameter and day, including days with no readings.

    Metrics are derived from the daily counters, run segments and daily file health. An additional
    ``foreign_units`` column counts the pollutant readings that are not in the canonical unit.
    """
    keys = [*sensor_days.by, *STATION_DAY_KEYS]
    readings_expected = F.sum("readings_expected").alias("readings_expected")
    station_counters = (
        sensor_calendar(sensor_days)
        .groupBy(*keys)
        .agg(readings_expected, *counter_merge_aggregates())
    )
    value_metrics = alias_columns(
        null_rate="try_divide(readings_received - value_count, readings_received)",
        negative_count="coalesce(negative_count, 0)",
        max_stuck_run="coalesce(longest_run, IF(timed_values > 0, 1, 0))",
        value_variance="IF(value_min = value_max, 0, squared_deviations) / nullif(value_count - 1, 0)",
    )
    return (
        station_counters.join(longest_runs(run_segments, sensor_days.by), keys, "left")
        .join(file_health, LOCATION_DAY_KEYS, "left")
        .select(
            *keys,
            "readings_received",
            "readings_expected",
            missing_rate(),
            *value_metrics,
            "file_lateness_hours",
            "schema_changed",
            zero_if_null("foreign_units").alias("foreign_units"),
        )
    )


def matching_check_names(checks: Mapping[str, str]) -> Column:
    """Return an alphabetically sorted array of the check names whose SQL condition is true."""
    entries = ", ".join(f"IF({checks[name]}, '{name}', '')" for name in sorted(checks))
    return expr(f"array_remove(array({entries}), '')")


def rule_incidents(metrics: DataFrame, rules: HealthRules = HealthRules()) -> DataFrame:
    """Add ``reasons`` (the failed checks) and ``is_incident`` to each station-day. Null metrics never fail a check."""
    is_incomplete = (
        f"missing_rate >= {rules.missing_rate} OR null_rate >= {rules.null_rate}"
    )
    checks = {
        "completeness": f"readings_received = 0 OR {is_incomplete}",
        "conformance": "schema_changed OR foreign_units > 0",
        "freshness": "file_lateness_hours > 0",
        "stuck": f"max_stuck_run >= {rules.stuck_run}",
        "validity": "negative_count > 0",
    }
    return metrics.withColumn("reasons", matching_check_names(checks)).withColumn(
        "is_incident", expr("size(reasons) > 0")
    )


def rule_and_model_incidents(
    scored: DataFrame, rules: HealthRules = HealthRules()
) -> DataFrame:
    """Apply the rules to metrics scored by the health model, treating the model's flag as an additional reason."""
    rule_results = rule_incidents(
        scored.withColumnRenamed("is_incident", "model_flag"), rules
    )
    reasons = when(col("model_flag"), sort_array(array_append("reasons", MODEL_REASON)))
    return rule_results.withColumns(
        {
            "reasons": reasons.otherwise(col("reasons")),
            "is_incident": col("is_incident") | col("model_flag"),
        }
    ).drop("model_flag")


def with_all_signals(
    incidents: DataFrame,
    outages: DataFrame,
    drift_events: DataFrame,
    stations: DataFrame,
) -> DataFrame:
    """Add two more reasons to the health rows: a regional outage, and drift that started on that day."""
    outage_days = outages.select(*REGION_DAY_KEYS, lit(OUTAGE_REASON).alias("outage"))
    drift_days = drift_events.select(
        *STATION_DAY_KEYS, lit(DRIFT_REASON).alias("shift")
    )
    return (
        with_region(incidents.join(drift_days, STATION_DAY_KEYS, "left"), stations)
        .join(outage_days, REGION_DAY_KEYS, "left")
        .withColumn(
            "reasons",
            expr("sort_array(reasons || array_compact(array(outage, shift)))"),
        )
        .withColumn("is_incident", expr("size(reasons) > 0"))
        .select(*incidents.columns)
    )


def degradation_codes() -> Column:
    """Return the degradation codes for a row's ``reasons``, in alphabetical order."""
    return matching_check_names(
        {
            code: f"array_contains(reasons, '{reason}')"
            for reason, code in DEGRADATION_CODES.items()
        }
    )


def degradation_signals(incidents: DataFrame) -> DataFrame:
    """Explode ``reasons`` into one row per station-day and ``signal``, with its degradation ``code``."""
    code_by_signal = map_from_arrays(
        lit(list(DEGRADATION_CODES)), lit(list(DEGRADATION_CODES.values()))
    )
    signals = incidents.select(*STATION_DAY_KEYS, explode("reasons").alias("signal"))
    return signals.withColumn("code", code_by_signal[col("signal")])


def metric_baselines(metrics: DataFrame) -> DataFrame:
    """Compute summary statistics and exact percentiles per parameter and metric from a materialized metrics table."""
    keys = ["parameter", "metric"]
    numeric_metrics = metrics.select(
        "parameter", *[col(name).cast("double") for name in METRICS]
    )
    metric_values = numeric_metrics.unpivot(
        "parameter", list(METRICS), "metric", "value"
    )
    summary_stats = metric_values.groupBy(*keys).agg(
        count("value").alias("value_count"),
        count_if(col("value").isNull()).alias("null_count"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("sd"),
    )
    quantiles = {
        "min_value": 0.0,
        "p50": 0.5,
        "p95": 0.95,
        "p99": 0.99,
        "max_value": 1.0,
    }
    return summary_stats.join(
        compute_exact_quantiles(metric_values, keys, quantiles), keys, "left"
    )
