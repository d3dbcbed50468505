"""Serving tables for the monitoring dashboard. Quarantined alerts are always shown alongside escalated ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    explode,
    greatest,
    grouping,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from airtrust.functions.dates import streak_id
from airtrust.functions.expressions import alias_columns
from airtrust.functions.stats import zero_if_null
from airtrust.operators.fusion import ESCALATED, QUARANTINED
from airtrust.operators.health import DRIFT_REASON, OUTAGE_REASON
from airtrust.operators.levels import with_region
from airtrust.scale.ordering import add_row_numbers
from airtrust.scale.scratch import materialize
from airtrust.schema import (
    LOCATION_DAY_KEYS,
    SCOPED_DAY_KEYS,
    SERIES_KEYS,
    STATION_DAY_KEYS,
)

ACTIVE_DAYS = 7


def alert_queue(fused: DataFrame, stations: DataFrame) -> DataFrame:
    """Rank alerts within each status: latest day first, then regions before stations, then largest deviation."""
    sort_cols = [
        -unix_date("local_date"),
        "scope",
        -F.abs("z"),
        "scope_id",
        "parameter",
    ]
    alerts = fused.select(*SCOPED_DAY_KEYS, "status", "z", "reasons", "trust_score")
    join_condition = (col("scope") == "station") & (
        col("scope_id") == col("location_id")
    )
    return (
        add_row_numbers(alerts, ["status"], sort_cols, "queue_position")
        .join(
            stations.select("location_id", "location_name", "provider"),
            join_condition,
            "left",
        )
        .select(
            *SCOPED_DAY_KEYS,
            "status",
            "queue_position",
            "z",
            "reasons",
            "location_name",
            "provider",
            "trust_score",
        )
    )


def quality_scorecard(incidents: DataFrame) -> DataFrame:
    """Aggregate data health metrics per station-day, per station and for the whole network."""
    missing_readings = greatest(
        col("readings_expected") - col("readings_received"), lit(0.0)
    )
    aggs = [
        count("*").alias("metric_rows"),
        zero_if_null(F.sum("readings_received")).alias("readings"),
        zero_if_null(F.sum(missing_readings)).alias("missing_readings"),
        zero_if_null(F.sum("negative_count")).alias("negative_values"),
        count_if(array_contains("reasons", "stuck")).alias("stuck_rows"),
        count_if(array_contains("reasons", "freshness")).alias("late_rows"),
        count_if("is_incident").alias("incident_rows"),
        (1 - try_divide(count_if("is_incident"), count("*"))).alias("healthy_share"),
    ]
    incidents = materialize(incidents)
    group_cols = ["location_id", "local_date"]
    grain = when(grouping("local_date") == 0, "day").otherwise("station").alias("grain")
    subtotals = incidents.groupingSets([group_cols, group_cols[:1]], *group_cols).agg(
        grain, *aggs
    )
    # Use a global aggregate for the network total, since it returns a row even for empty input.
    scorecard = subtotals.unionByName(
        incidents.agg(lit("network").alias("grain"), *aggs), allowMissingColumns=True
    )
    return scorecard.select("grain", *scorecard.drop("grain").columns)


def incident_timeline(incidents: DataFrame, today: Column) -> DataFrame:
    """Group consecutive days with the same reason into episodes. An episode is ``ongoing`` if it ends on ``today``."""
    group_cols = [*SERIES_KEYS, "reason"]
    return (
        incidents.select(*SERIES_KEYS, "local_date", explode("reasons").alias("reason"))
        .withColumn("episode", streak_id(group_cols))
        .groupBy(*group_cols, "episode")
        .agg(
            F.min("local_date").alias("start_date"),
            F.max("local_date").alias("end_date"),
            count("*").alias("day_count"),
        )
        .withColumn("ongoing", col("end_date") == today)
        .drop("episode")
    )


def station_map(
    stations: DataFrame,
    silver: DataFrame,
    fused: DataFrame,
    today: Column,
    active_days: int = ACTIVE_DAYS,
) -> DataFrame:
    """Return each listed station's last reported position and alert counts for the ``active_days`` ending ``today``."""
    has_position = (
        col("datetime_utc").isNotNull()
        & col("lat").isNotNull()
        & col("lon").isNotNull()
    )
    latest_reports = silver.groupBy("location_id").agg(
        F.max(when(has_position, struct("datetime_utc", "lat", "lon"))).alias("fix"),
        F.max("local_date").alias("last_date"),
    )
    count_exprs = {
        f"{status}_alerts": count_if(col("status") == status)
        for status in (ESCALATED, QUARANTINED)
    }
    active_alert_counts = (
        fused.filter(
            (col("scope") == "station")
            & date_diff(today, "local_date").between(0, active_days - 1)
        )
        .groupBy(col("scope_id").alias("location_id"))
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    return (
        stations.join(latest_reports, "location_id", "left")
        .join(active_alert_counts, "location_id", "left")
        .select(
            "location_id",
            coalesce("fix.lat", "lat").alias("lat"),
            coalesce("fix.lon", "lon").alias("lon"),
            "last_date",
            *[zero_if_null(name).alias(name) for name in count_exprs],
        )
    )


def with_alerts(
    health: DataFrame, fused: DataFrame, stations: DataFrame, **alert_exprs: str
) -> DataFrame:
    """Add ``station_<name>`` and ``region_<name>`` for each named SQL expression over a station-day's alerts.

    A column is null when there is no alert at that scope.
    """
    joined = with_region(health, stations)
    for scope, join_key in (("station", "location_id"), ("region", "region_id")):
        alert_cols = alias_columns(
            **{join_key: "scope_id"},
            **{f"{scope}_{name}": expr for name, expr in alert_exprs.items()},
        )
        alerts = fused.filter(col("scope") == scope).select(
            "parameter", "local_date", *alert_cols
        )
        joined = joined.join(alerts, [join_key, "parameter", "local_date"], "left")
    return joined.select(
        *health.columns,
        *[f"{scope}_{name}" for scope in ("station", "region") for name in alert_exprs],
    )


def health_overview(
    incidents: DataFrame, fused: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return reading counts, longest stuck run, reasons, and station and region alert statuses per station-day."""
    health = incidents.select(
        *STATION_DAY_KEYS,
        "readings_received",
        "readings_expected",
        "max_stuck_run",
        "reasons",
    )
    return with_alerts(health, fused, stations, status="status")


def overview_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two overviews and return the ``added``, ``revised`` and ``removed`` rows with their latest values."""
    value_struct = struct(*after.drop(*STATION_DAY_KEYS).columns)
    old = before.select(*STATION_DAY_KEYS, value_struct.alias("old"))
    new = after.select(*STATION_DAY_KEYS, value_struct.alias("new"))
    change_type = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'revised' END"
    changed = old.join(new, STATION_DAY_KEYS, "full").filter("NOT old <=> new")
    classified = changed.select(
        *STATION_DAY_KEYS, *alias_columns(change=change_type, last="coalesce(new, old)")
    )
    return classified.select(*STATION_DAY_KEYS, "change", "last.*")


def signal_report(
    incidents: DataFrame, fused: DataFrame, stations: DataFrame
) -> DataFrame:
    """Report signals and alerts per station-day. ``newly_held`` counts alerts quarantined only for outage or drift."""
    other_reasons = f"array_except(reasons, array('{OUTAGE_REASON}', '{DRIFT_REASON}'))"
    held_expr = f"bigint(status = '{QUARANTINED}' AND size(reasons) > 0 AND size({other_reasons}) = 0)"
    health = incidents.select(*STATION_DAY_KEYS, "reasons", "codes", "is_incident")
    report = with_alerts(
        health, fused, stations, status="status", trust="trust_score", held=held_expr
    )
    newly_held = zero_if_null("station_held") + zero_if_null("region_held")
    return report.withColumn("newly_held", newly_held).drop(
        "station_held", "region_held"
    )


def reconform_report(
    readings: DataFrame, outdated: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Report the effect of new unit factors on each station-day in ``readings``, from two :func:`health_overview` tables.

    ``converted`` counts the station-day's lines that had ``outdated`` conversions. ``file_affected`` is true if its
    source file had any.
    """
    report = readings.groupBy(*STATION_DAY_KEYS).agg(
        *alias_columns(readings="count(*)", max_value="max(value)")
    )
    report = report.join(
        outdated.groupBy(*LOCATION_DAY_KEYS).agg(lit(True).alias("file_affected")),
        LOCATION_DAY_KEYS,
        "left",
    )
    report = report.join(
        outdated.groupBy(*STATION_DAY_KEYS).agg(F.sum("lines").alias("converted")),
        STATION_DAY_KEYS,
        "left",
    )
    for suffix, overview in (("before", before), ("after", after)):
        suffixed_cols = alias_columns(
            **{f"reasons_{suffix}": "reasons", f"status_{suffix}": "station_status"}
        )
        report = report.join(
            overview.select(*STATION_DAY_KEYS, *suffixed_cols), STATION_DAY_KEYS, "left"
        )
    comparison_cols = [
        "reasons_before",
        "reasons_after",
        "status_before",
        "status_after",
    ]
    report = report.fillna({"file_affected": False, "converted": 0})
    return report.select(
        *STATION_DAY_KEYS,
        "file_affected",
        "readings",
        "converted",
        "max_value",
        *comparison_cols,
    )
