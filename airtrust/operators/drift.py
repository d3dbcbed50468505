"""Distribution drift: the population stability index (PSI) and the two-sample Kolmogorov-Smirnov (KS) statistic.

Both are exact. They are computed from counts per distinct value, so no sample is ever held in memory.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    inline,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    when,
    zip_with,
)

from airtrust.functions.dates import date_sequence, month_start, week_start
from airtrust.functions.expressions import alias_columns
from airtrust.operators.readings import join_readings, usable_readings
from airtrust.scale.joins import materialize_lookup, join_null_safe
from airtrust.scale.ordering import (
    repartition_by_keys,
    add_running_totals,
    task_rows,
    compute_value_distribution,
    add_window_totals,
)
from airtrust.scale.scratch import materialize
from airtrust.schema import LOCATION_DAY_KEYS, SERIES_KEYS

PSI_BINS = 10
PSI_THRESHOLD = 0.25
_MIN_BIN_SHARE = 1e-4
# Asymptotic critical-value coefficient of the two-sided KS test at the 5% significance level.
KS_COEFFICIENT = 1.358


def _values_at_bin_edges(column: str) -> Column:
    """Aggregate ``column`` into an array, taking it at the first value to reach each inner decile of the baseline."""
    conditions = [
        col("baseline_upto") * PSI_BINS >= col("baseline_total") * edge
        for edge in range(1, PSI_BINS)
    ]
    return array(*[F.min(when(condition, col(column))) for condition in conditions])


def _bin_shares(sample: str) -> Column:
    """Compute a sample's share in each bin from its cumulative counts at the bin edges."""
    cumulative_counts = col(f"{sample}_upto")
    total = col(f"{sample}_count")
    return zip_with(
        array_append(cumulative_counts, total),
        array_prepend(cumulative_counts, lit(0).cast("bigint")),
        lambda upper, lower: greatest(
            try_divide(upper - lower, total), lit(_MIN_BIN_SHARE)
        ),
    )


def _psi() -> Column:
    terms = zip_with(
        _bin_shares("baseline"),
        _bin_shares("current"),
        lambda base, curr: (curr - base) * log(curr / base),
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term).alias("psi")


def _ks_drifted() -> Column:
    n = col("baseline_count").cast("double")
    m = col("current_count").cast("double")
    return col("ks") > KS_COEFFICIENT * sqrt(try_divide(n + m, n * m))


def compare_with_previous(
    values: DataFrame,
    series_keys: Sequence[str],
    period_col: str,
    next_period: Column,
    weight: Column | None = None,
) -> DataFrame:
    """Compute ``psi`` and ``ks`` of each period's ``value`` distribution against the previous period.

    ``next_period`` gives a row's next period, and ``weight`` the number of observations it represents (default one).
    A series that fits in one task is shuffled once, then aggregated and compared within its partition. Larger series
    are pre-aggregated.
    """
    keys = [*series_keys, period_col]
    zero = lit(0).cast("bigint")
    # Each period is the current sample of its own comparison and the baseline of the next. Only counts are duplicated.
    sample_structs = array(
        struct(col(period_col), zero.alias("baseline"), col("count").alias("current")),
        struct(
            next_period.alias(period_col),
            col("count").alias("baseline"),
            zero.alias("current"),
        ),
    )
    count_expr = (count("*") if weight is None else F.sum(weight)).alias("count")

    def count_values(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys, "value")
            .agg(count_expr)
            .select(*series_keys, "value", inline(sample_structs))
        )

    max_task_rows = task_rows(values.sparkSession)
    sample_cols = ["baseline", "current"]
    series_sizes = materialize(values.groupBy(*series_keys).count())
    total_rows, max_series_rows = series_sizes.agg(
        *alias_columns(
            total="coalesce(sum(count), 0)", longest="coalesce(max(count), 0)"
        )
    ).first()

    def compare_within_partitions(df: DataFrame) -> DataFrame:
        return _compute_drift_statistics(
            add_window_totals(
                count_values(repartition_by_keys(df, series_keys, total_rows)),
                keys,
                ["value"],
                sample_cols,
            ),
            keys,
        )

    if max_series_rows <= max_task_rows:
        return compare_within_partitions(values)
    skewed_keys = materialize_lookup(
        series_sizes.filter(col("count") > max_task_rows).select(*series_keys)
    )
    skewed_counts = materialize(
        count_values(join_null_safe(values, skewed_keys, series_keys, "left_semi"))
    )
    non_skewed_stats = compare_within_partitions(
        join_null_safe(values, skewed_keys, series_keys, "left_anti")
    )
    return non_skewed_stats.unionByName(
        _compute_drift_statistics(
            add_running_totals(skewed_counts, keys, ["value"], sample_cols), keys
        )
    )


def _compute_drift_statistics(
    distribution: DataFrame, keys: Sequence[str]
) -> DataFrame:
    cdf_diff = try_divide("baseline_upto", "baseline_total") - try_divide(
        "current_upto", "current_total"
    )
    return (
        distribution.filter("baseline_total > 0 AND current_total > 0")
        .groupBy(*keys)
        .agg(
            F.max("baseline_total").alias("baseline_count"),
            F.max("current_total").alias("current_count"),
            _values_at_bin_edges("baseline_upto").alias("baseline_upto"),
            _values_at_bin_edges("current_upto").alias("current_upto"),
            F.max(F.abs(cdf_diff)).alias("ks"),
        )
        .select(*keys, "baseline_count", "current_count", _psi(), "ks")
    )


def psi_drift(
    baseline: DataFrame, current: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Compute the PSI of each period in ``current`` against one fixed baseline per group.

    Only the baseline is sorted. Current values are counted against its decile edges on the map side.
    """
    deciles = materialize(
        compute_value_distribution(baseline, keys, {"baseline": lit(1)})
        .groupBy(*keys)
        .agg(
            F.max("baseline_total").alias("baseline_count"),
            _values_at_bin_edges("baseline_upto").alias("baseline_upto"),
            _values_at_bin_edges("value").alias("edges"),
        )
    )
    cumulative_counts = [
        count_if(col("value") <= col("edges")[edge]) for edge in range(PSI_BINS - 1)
    ]
    period_counts = (
        join_readings(current, deciles.select(*keys, "edges"), keys)
        .groupBy(*keys, period_col)
        .agg(
            count("*").alias("current_count"),
            array(*cumulative_counts).alias("current_upto"),
        )
    )
    scored = join_null_safe(period_counts, deciles, keys).select(
        *keys, period_col, "baseline_count", "current_count", _psi()
    )
    return scored.withColumn("drifted", col("psi") > PSI_THRESHOLD)


def monthly_psi_drift(silver: DataFrame, baseline_until: date) -> DataFrame:
    """Compute each station's monthly PSI from ``baseline_until`` on, using all earlier readings as the baseline."""
    readings = usable_readings(silver).withColumn(
        "month_start", month_start("local_date")
    )
    in_baseline = col("local_date") < baseline_until
    return psi_drift(
        readings.filter(in_baseline),
        readings.filter(~in_baseline),
        SERIES_KEYS,
        "month_start",
    )


def weekly_ks_drift(silver: DataFrame) -> DataFrame:
    """Run the KS test on each station's weekly readings against the previous calendar week."""
    readings = usable_readings(silver).withColumn(
        "week_start", week_start("local_date")
    )
    weekly_stats = compare_with_previous(
        readings, SERIES_KEYS, "week_start", date_add("week_start", 7)
    )
    return weekly_stats.drop("psi").withColumn("drifted", _ks_drifted())


def segment_drift(
    silver: DataFrame, segments: DataFrame, latest_date: Column
) -> DataFrame:
    """Compare each station segment with the previous one. Drift is flagged only if both PSI and KS detect it."""
    changed = materialize(
        segments.filter((col("segment_no") > 1) | col("valid_to").isNotNull())
    )
    # Equi-join on date rather than range-join, so that a high-volume station is spread across partitions.
    days = explode(
        date_sequence(col("valid_from"), coalesce("valid_to", latest_date))
    ).alias("local_date")
    segment_days = materialize(changed.select("location_id", days, "segment_no"))
    return compare_segments(
        usable_readings(silver).join(segment_days, LOCATION_DAY_KEYS), changed
    )


def compare_segments(
    values: DataFrame, segments: DataFrame, weight: Column | None = None
) -> DataFrame:
    """Compute :func:`segment_drift` from values, or value counts, that already have a ``segment_no``."""
    drift_stats = compare_with_previous(
        values, SERIES_KEYS, "segment_no", col("segment_no") + 1, weight
    )
    return drift_stats.join(segments, ["location_id", "segment_no"]).select(
        *SERIES_KEYS,
        "segment_no",
        "valid_from",
        "baseline_count",
        "current_count",
        "psi",
        "ks",
        ((col("psi") > PSI_THRESHOLD) & _ks_drifted()).alias("drifted"),
    )


def drifted_days(drift_stats: DataFrame) -> DataFrame:
    """Return the first station-day of each drifted segment."""
    return drift_stats.filter("drifted").select(
        *SERIES_KEYS, col("valid_from").alias("local_date")
    )
