"""Detect stuck sensors by finding runs of identical values.

A sensor's readings are ordered by time, then by value with nulls last. A run is a maximal sequence of equal,
non-null values; its length counts distinct timestamps, so duplicate rows have no effect. Day boundaries and
time gaps do not end a run.

Sorting a sensor's full history would skew the job, with one huge task for the highest-volume sensor. Instead,
partial runs ("pieces") are found within short time slices, and only those on a slice boundary are merged.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count_if, expr, lag, lead

from airtrust.functions.expressions import alias_columns
from airtrust.operators.readings import MAX_SLICE_DAYS, with_time_slice, timed_readings
from airtrust.scale.ordering import repartition_by_keys
from airtrust.schema import SENSOR_KEYS, STATION_DAY_KEYS

STUCK_RUN_LENGTH = 6

_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def partial_runs(
    silver: DataFrame,
    busiest: int | None = None,
    group_cols: Sequence[str] = (),
    max_days: int = MAX_SLICE_DAYS,
    size: int = 0,
    expand_variants: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Find the partial runs in each time slice that repeat a value or lie at the start or end of the slice.

    A partial run has one row per ``local_date``. ``piece`` is its index in the slice and ``pieces`` the slice's total.
    ``size`` is the approximate row count; if given, the data is repartitioned so that the sort does not spill.
    Readings shared by several variants can be passed once and replicated by ``expand_variants`` after the shuffle.
    """
    sensor_keys = ["sensor_id", *group_cols, "location_id", "parameter"]
    readings = timed_readings(silver).select(
        *sensor_keys, "datetime_utc", "value", "local_date"
    )
    sort_cols = ["datetime_utc", asc_nulls_last("value")]
    window = Window.partitionBy(*sensor_keys, "time_slice").orderBy(
        *sort_cols, "local_date"
    )
    lag_lead_cols = {
        f"{prefix}_{name}": offset_fn(column).over(window)
        for prefix, offset_fn in (("previous", lag), ("next", lead))
        for name, column in (("time", "datetime_utc"), ("value", "value"))
    }
    run_start_count = count_if(expr("(value = previous_value) IS NOT TRUE"))
    frames = {"piece": _RUNNING_FRAME, "pieces": _UNBOUNDED_FRAME}
    partition_keys = SENSOR_KEYS if expand_variants else sensor_keys
    sliced = with_time_slice(readings, partition_keys, sort_cols, busiest, max_days)
    sliced = (
        repartition_by_keys(sliced, [*partition_keys, "time_slice"], size)
        if size
        else sliced
    )
    return (
        (expand_variants(sliced) if expand_variants else sliced)
        .withColumns(lag_lead_cols)
        .filter(
            "previous_time IS NULL OR next_time IS NULL OR value = previous_value OR value = next_value"
        )
        .withColumns(
            {
                name: run_start_count.over(window.rowsBetween(*frame))
                for name, frame in frames.items()
            }
        )
        .groupBy(*sensor_keys, "time_slice", "piece", "pieces", "value", "local_date")
        .agg(
            *alias_columns(
                start_time="min(datetime_utc)",
                end_time="max(datetime_utc)",
                run_length="count_if((value = previous_value AND datetime_utc = previous_time) IS NOT TRUE)",
            )
        )
    )


def _number_runs(partial_runs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a 1-based ``run`` number to each partial run. A partial run with a null value gets its own number."""
    window = Window.partitionBy(*keys).orderBy("time_slice", "piece", "local_date")
    run_start_count = count_if(
        expr("(value = previous_value AND piece IN (1, previous_piece)) IS NOT TRUE")
    )
    lag_cols = {
        f"previous_{name}": lag(name).over(window) for name in ("value", "piece")
    }
    return partial_runs_df.withColumns(lag_cols).withColumn(
        "run", run_start_count.over(window.rowsBetween(*_RUNNING_FRAME))
    )


def _assign_run_keys(
    partial_runs_df: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the partial runs with non-null values, and the key columns that identify a full run."""
    # A partial run in the interior of its slice is already complete, so keep it out of the sensor's cross-slice window.
    keys = [*group_cols, *SENSOR_KEYS, "inside"]
    tagged = partial_runs_df.withColumn(
        "inside", expr("CASE WHEN piece NOT IN (1, pieces) THEN time_slice END")
    )
    return _number_runs(tagged, keys).filter("value IS NOT NULL"), [*keys, "run"]


def boundary_runs(partial_runs_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Collapse each sensor's partial runs in a period into a single slice.

    Only the first and last runs are kept, since no other can extend into an adjacent period.
    """
    keys = [*group_cols, *SENSOR_KEYS]
    period_window = Window.partitionBy(*keys)
    runs = _number_runs(partial_runs_df.filter("piece IN (1, pieces)"), keys)
    runs = runs.withColumns(
        {
            "runs": F.max("run").over(period_window),
            "time_slice": F.min("time_slice").over(period_window),
        }
    )
    run_cols = [
        "time_slice",
        *alias_columns(piece="least(run, 2)", pieces="least(runs, 2)"),
        "value",
        "local_date",
    ]
    return (
        runs.filter("run IN (1, runs)")
        .groupBy(*keys, *run_cols)
        .agg(F.sum("run_length").alias("run_length"))
    )


def stuck_runs(
    partial_runs_df: DataFrame, min_length: int = STUCK_RUN_LENGTH
) -> DataFrame:
    """Return one row per run of at least ``min_length`` readings, with the number of distinct days it covers."""
    if min_length < 2:
        raise ValueError("a stuck run has at least two readings")
    runs, run_keys = _assign_run_keys(partial_runs_df, ())
    aggs = alias_columns(
        start_time="min(start_time)",
        end_time="max(end_time)",
        value="min(value)",
        run_length="sum(run_length)",
        day_count="count(DISTINCT local_date)",
    )
    return (
        runs.groupBy(*run_keys)
        .agg(*aggs)
        .filter(col("run_length") >= min_length)
        .drop("inside", "run")
    )


def longest_runs(
    partial_runs_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``longest_run`` for each station-day with a repeated value.

    Every day that a run covers is assigned its full length, so the first hours of a long run also count as stuck.
    """
    runs, run_keys = _assign_run_keys(partial_runs_df, group_cols)
    repeated = runs.withColumn(
        "whole", F.sum("run_length").over(Window.partitionBy(*run_keys))
    ).filter("whole > 1")
    return repeated.groupBy(*group_cols, *STATION_DAY_KEYS).agg(
        F.max("whole").alias("longest_run")
    )
