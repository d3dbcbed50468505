"""Ranks, running totals and quantiles within groups of any size.

A window sends each group to one task, and ``percentile`` holds each group's values in memory, so this module
checks group sizes first. Groups that fit in one task use a plain window. Larger groups are range-partitioned by
sort order, each range is summed in its own task, and the totals of the preceding ranges are added as an offset.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from airtrust.scale.joins import join_null_safe
from airtrust.scale.parallel import get_parallelism
from airtrust.scale.scratch import materialize

TASK_ROWS_SETTING = "spark.airtrust.taskRows"
_DEFAULT_TASK_ROWS = 200_000
_MAX_RANGES = 50_000
# Number of maximum-size groups that one task can sort in memory.
_SORT_TASK_ROWS_FACTOR = 5


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a group may have before it is split across tasks."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def estimate_sort_tasks(spark: SparkSession, num_rows: int) -> int:
    """Estimate the number of tasks needed to sort ``num_rows`` rows without spilling."""
    return math.ceil(num_rows / (_SORT_TASK_ROWS_FACTOR * task_rows(spark)))


def estimate_parallel_sort_tasks(spark: SparkSession, num_rows: int) -> int:
    """Like :func:`estimate_sort_tasks`, but use every core if there are enough rows, and return at least 1."""
    parallelism = min(
        math.ceil(_SORT_TASK_ROWS_FACTOR * num_rows / task_rows(spark)),
        spark.sparkContext.defaultParallelism,
    )
    return max(estimate_sort_tasks(spark, num_rows), parallelism, 1)


def repartition_by_keys(df: DataFrame, keys: Sequence[str], num_rows: int) -> DataFrame:
    """Repartition by ``keys``, using more partitions than the session default if ``num_rows`` rows would spill."""
    num_tasks = estimate_sort_tasks(df.sparkSession, num_rows)
    return (
        df.repartition(num_tasks, *keys)
        if num_tasks > get_parallelism(df.sparkSession)
        else df.repartition(*keys)
    )


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Sequence[str],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """For each weight column ``w``, add ``w_upto`` (the cumulative sum) and ``w_total`` within the group.

    Rows that tie in ``order_by`` get the same totals. Ties cannot be split across ranges, so they must be few. Group
    sizes are counted on ``sized_by`` (default ``df``), which should be cheap to scan and have at least as many rows
    per group. Without ``keys`` the whole table is one group, which is always range-partitioned.
    """
    max_rows = task_rows(df.sparkSession)
    sized_by = df if sized_by is None else sized_by
    if not keys:
        num_ranges = max(
            math.ceil(2 * sized_by.count() / max_rows),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        return _add_range_partitioned_totals(
            df, keys, order_by, weights, min(num_ranges, _MAX_RANGES)
        )
    hot_keys_df = sized_by.groupBy(*keys).count().filter(col("count") > max_rows)
    num_hot_rows = hot_keys_df.agg(F.sum("count")).first()[0]
    if not num_hot_rows:
        return add_window_totals(df, keys, order_by, weights)

    hot_keys_df = materialize(hot_keys_df.select(*keys))
    small_groups_df = add_window_totals(
        join_null_safe(df, hot_keys_df, keys, "left_anti"), keys, order_by, weights
    )
    num_ranges = min(math.ceil(2 * num_hot_rows / max_rows), _MAX_RANGES)
    large_groups_df = _add_range_partitioned_totals(
        join_null_safe(df, hot_keys_df, keys, "left_semi"),
        keys,
        order_by,
        weights,
        num_ranges,
    )
    return small_groups_df.unionByName(large_groups_df)


def add_window_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Sequence[str],
) -> DataFrame:
    """Like :func:`add_running_totals`, for groups that are known to fit in one task."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    frames = {
        "upto": window.rangeBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{weight}_{suffix}": F.sum(weight).over(frame)
            for weight in weights
            for suffix, frame in frames.items()
        }
    )


def _add_range_partitioned_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Sequence[str],
    num_ranges: int,
) -> DataFrame:
    # Range boundaries are sampled, so materialize the rows to give both downstream branches the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(num_ranges, *keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    range_sums_df = partitioned_df.groupBy(*range_keys).agg(
        *[F.sum(weight).alias(f"_{weight}") for weight in weights]
    )
    range_sums_df = add_window_totals(
        range_sums_df, keys, ["_range"], [f"_{weight}" for weight in weights]
    )
    local_totals_df = add_window_totals(partitioned_df, range_keys, order_by, weights)
    totals = {}
    for weight in weights:
        totals[f"{weight}_upto"] = (
            col(f"{weight}_upto") + col(f"_{weight}_upto") - col(f"_{weight}")
        )
        totals[f"{weight}_total"] = col(f"_{weight}_total")
    return (
        join_null_safe(local_totals_df, range_sums_df, range_keys)
        .withColumns(totals)
        .select(*local_totals_df.columns)
        .drop("_range")
    )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number the rows of each group consecutively from 1. ``order_by`` must be unique within each group."""
    return add_row_numbers_materialized(materialize(df), keys, order_by, output_col)


def add_row_numbers_materialized(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Like :func:`add_row_numbers`, for a DataFrame that is cheap to scan twice."""
    numbered_df = add_running_totals(
        df.withColumn("_row", lit(1)), keys, order_by, ["_row"]
    )
    return numbered_df.withColumnRenamed("_row_upto", output_col).drop(
        "_row", "_row_total"
    )


def compute_value_distribution(
    df: DataFrame, keys: Sequence[str], weights: Mapping[str, Column]
) -> DataFrame:
    """Return one row per group and distinct ``value``, with the sum and running totals of each named weight."""
    values_df = df.groupBy(*keys, "value").agg(
        *[F.sum(weight).alias(name) for name, weight in weights.items()]
    )
    return add_running_totals(values_df, keys, ["value"], list(weights), sized_by=df)


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    weight: Column | None = None,
) -> DataFrame:
    """Compute linearly interpolated quantiles of ``value``, one column each, for every group with a non-null value."""
    non_null_df = df.filter(col("value").isNotNull())
    distribution_df = compute_value_distribution(
        non_null_df, keys, {"n": lit(1) if weight is None else weight}
    )

    def interpolate_quantile(fraction: float) -> Column:
        position = (col("n_total") - 1) * fraction
        lower = F.min(when(col("n_upto") > floor(position), col("value")))
        upper = F.min(when(col("n_upto") > ceil(position), col("value")))
        return lower + (upper - lower) * F.max(position - floor(position))

    return distribution_df.groupBy(*keys).agg(
        *[
            interpolate_quantile(fraction).alias(name)
            for name, fraction in quantiles.items()
        ]
    )


def with_ordered_ids(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Materialize ``df`` with a unique ``id`` that increases with ``order_by``, so ids sort the same way as the keys."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(sorted_df.withColumn("id", monotonically_increasing_id()))
