"""Network-wide estimates from mergeable sketches, using one scan and a shuffle whose size is independent of row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    arrays_zip,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from airtrust.functions.dates import month_start, week_start
from airtrust.operators.drift import compare_with_previous
from airtrust.operators.readings import usable_readings, with_station_column
from airtrust.scale.joins import join_null_safe
from airtrust.scale.scratch import materialize

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_PRECISION = 14
_DRIFT_QUANTILES = 200


def approx_value_quantiles(
    silver: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate network-wide percentiles per pollutant and month, with a rank error of at most 0.1%."""
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    monthly_stats = (
        usable_readings(silver)
        .groupBy("parameter", month_start("local_date").alias("month_start"))
        .agg(count("*").alias("readings"), estimates.alias("estimate"))
    )
    percentile_pairs = inline(
        arrays_zip(lit(list(percentiles)).alias("pct"), "estimate")
    )
    exploded = monthly_stats.select(
        "parameter", "month_start", "readings", percentile_pairs
    )
    return exploded.select("parameter", "month_start", "pct", "readings", "estimate")


def _distinct_estimate(*columns: str) -> Column:
    """Estimate the distinct count of ``columns`` with HyperLogLog, ignoring rows in which any of them is null."""
    all_non_null = ~greatest(lit(False), *[col(column).isNull() for column in columns])
    return hll_sketch_estimate(
        hll_sketch_agg(when(all_non_null, xxhash64(*columns)), _DISTINCT_PRECISION)
    )


def approx_network_coverage(silver: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct stations, sensors and readings per parameter and week."""
    return (
        silver.filter(col("parameter").isNotNull())
        .groupBy("parameter", week_start("local_date").alias("week_start"))
        .agg(
            count("*").alias("readings"),
            _distinct_estimate("location_id").alias("active_stations"),
            _distinct_estimate("location_id", "sensor_id").alias("active_sensors"),
            _distinct_estimate("location_id", "sensor_id", "datetime_utc").alias(
                "distinct_readings"
            ),
        )
    )


def approx_provider_drift(silver: DataFrame, stations: DataFrame) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov statistic between a provider's consecutive months, to within 0.01.

    Each month's distribution is approximated by evenly spaced quantiles, which are then compared exactly.
    """
    group_keys = ["provider", "parameter"]
    month_keys = ["provider", "parameter", "month_start"]
    probabilities = [(i + 0.5) / _DRIFT_QUANTILES for i in range(_DRIFT_QUANTILES)]
    quantiles = percentile_approx("value", probabilities, _QUANTILE_ACCURACY)
    monthly_stats = materialize(
        with_station_column(usable_readings(silver), stations, "provider")
        .groupBy(*group_keys, month_start("local_date").alias("month_start"))
        .agg(count("*").alias("readings"), quantiles.alias("values"))
    )
    next_month = add_months("month_start", 1)
    drift_stats = compare_with_previous(
        monthly_stats.withColumn("value", explode("values")),
        group_keys,
        "month_start",
        next_month,
    )
    baseline_counts = monthly_stats.select(
        *group_keys,
        next_month.alias("month_start"),
        col("readings").alias("baseline_count")
    )
    sample_sizes = join_null_safe(
        baseline_counts,
        monthly_stats.select(*month_keys, col("readings").alias("current_count")),
        month_keys,
    )
    return join_null_safe(
        sample_sizes,
        drift_stats.select(*month_keys, col("ks").alias("ks_estimate")),
        month_keys,
    )
