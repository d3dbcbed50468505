"""Alert trust queries: alert fusion, gold tables, dashboard tables and the end-to-end scheduled job."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airtrust.operators import fusion, geography, reviews, serving
from airtrust.plans import scheduled_run
from airtrust.plans.scheduled_run import RunSettings
from airtrust.queries.context import (
    load_analysis,
    create_empty_zones,
    create_zones_with_history,
)
from airtrust.queries.ingestion import INTAKE_START
from airtrust.scale.parallel import run_concurrently
from airtrust.scale.scratch import materialize
from airtrust.schema import SCOPED_DAY_KEYS
from airtrust.sources.gold import GoldZone
from airtrust.sources.inputs import DELIVERY_TABLES, Inputs

REPORT_START = date(2024, 1, 8)
REPORT_END = date(2024, 3, 24)

GOLD_TALLY = """
SELECT 'quality_incidents' AS table_name, local_date, count(*) AS row_count, count_if(is_incident) AS flagged_count
FROM quality_incidents GROUP BY local_date
UNION ALL
SELECT 'scored_alerts', local_date, count(*), count_if(direction = 'rise') FROM scored_alerts GROUP BY local_date
UNION ALL
SELECT 'fused_alerts', local_date, count(*), count_if(status = 'quarantined') FROM fused_alerts GROUP BY local_date
"""

WEEKLY_REGION_REPORT = """
WITH health AS (
    SELECT region_id, trunc(local_date, 'week') AS week_start, count(*) AS metric_rows,
           count_if(is_incident) AS incident_rows,
           count(DISTINCT CASE WHEN is_incident THEN location_id END) AS stations_affected
    FROM quality_incidents LEFT JOIN stations USING (location_id)
    GROUP BY ALL
), alerts AS (
    SELECT CASE WHEN scope = 'region' THEN scope_id ELSE stations.region_id END AS alert_region,
           trunc(local_date, 'week') AS alert_week,
           count_if(status = 'escalated') AS escalated, count_if(status = 'quarantined') AS quarantined
    FROM fused_alerts LEFT JOIN stations ON scope = 'station' AND scope_id = location_id
    GROUP BY ALL
)
SELECT health.*, coalesce(escalated, 0) AS escalated_alerts, coalesce(quarantined, 0) AS quarantined_alerts
FROM health LEFT JOIN alerts ON region_id <=> alert_region AND week_start = alert_week
"""

ALERTS_BY_STATUS = """
SELECT fused.parameter, direction, status, count(*) AS alerts, count(DISTINCT fused.scope_id) AS stations,
       max(level) AS highest_level, avg(missing_rate) AS mean_missing_rate, max(max_stuck_run) AS longest_stuck_run
FROM fused_alerts AS fused
JOIN scored_alerts USING (scope, scope_id, parameter, local_date)
JOIN quality_incidents AS health
  ON health.location_id = fused.scope_id AND health.parameter = fused.parameter AND health.local_date = fused.local_date
WHERE fused.scope = 'station'
GROUP BY ALL
"""

_FUSED = [*SCOPED_DAY_KEYS, "z", *fusion.VERDICT_COLUMNS]


def _materialize_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(load_analysis(spark, data_dir).fused.select(*_FUSED))


def _publish_gold(spark: SparkSession, data_dir: str) -> GoldZone:
    zones = create_empty_zones(spark)
    scheduled_run.detect_and_publish(
        load_analysis(spark, data_dir), zones, RunSettings()
    )
    return zones.gold


def fuse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rule-based alert a trust score, escalate or quarantine it, and upsert the results into gold."""
    fused = _materialize_alerts(spark, data_dir)
    create_empty_zones(spark).gold.upsert_fused(fused)
    return fused


def fuse_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive daily alerts into episodes and score each using all of its contributing station-days."""
    analysis = load_analysis(spark, data_dir)
    return fusion.fuse_episodes(analysis.alerts, analysis.incidents, analysis.stations)


def pollution_event_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster alerts adjacent in space and time into events, with their extent and share of healthy data."""
    analysis = load_analysis(spark, data_dir)
    return geography.pollution_event_footprints(analysis.fused, analysis.stations)


def alert_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked queues of escalated and quarantined alerts."""
    analysis = load_analysis(spark, data_dir)
    return serving.alert_queue(analysis.fused, analysis.stations)


def quarantine_review_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined alert with its votes and review status.

    An alert is awaiting a first or second reviewer, confirmed, dismissed or disputed.
    """
    analysis = load_analysis(spark, data_dir)
    alert_reviews = Inputs(spark, data_dir).table("alert_reviews")
    return reviews.quarantine_review_status(
        analysis.fused, alert_reviews, analysis.stations
    )


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize data quality per station-day, per station and for the whole network."""
    return serving.quality_scorecard(load_analysis(spark, data_dir).incidents)


def incident_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a timeline of quality incidents, with consecutive days merged into episodes."""
    analysis = load_analysis(spark, data_dir)
    return serving.incident_timeline(analysis.incidents, analysis.days.latest_date)


def station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest position and active alerts."""
    analysis = load_analysis(spark, data_dir)
    return serving.station_map(
        analysis.stations, analysis.silver, analysis.fused, analysis.days.latest_date
    )


def publish_gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three gold tables, register them as SQL views and return their daily row counts."""
    _publish_gold(spark, data_dir).register_views(date.min, date.max)
    return spark.sql(GOLD_TALLY)


def gold_weekly_region_report(
    spark: SparkSession,
    data_dir: str,
    start: date = REPORT_START,
    end: date = REPORT_END,
) -> DataFrame:
    """Query the stored gold tables for weekly health and alert counts per region."""
    return query_gold_sql(spark, data_dir, WEEKLY_REGION_REPORT, start, end)


def query_gold_sql(
    spark: SparkSession,
    data_dir: str,
    query: str = ALERTS_BY_STATUS,
    start: date = REPORT_START,
    end: date = REPORT_END,
) -> DataFrame:
    """Run a SELECT on the gold tables and ``stations`` for a date range. Defaults to station alerts by status."""
    stations = Inputs(spark, data_dir).table("stations")
    return _publish_gold(spark, data_dir).sql(query, start, end, stations=stations)


def scheduled_run_rules_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job on top of existing readings, using rules in both layers, and return the fused alerts."""
    return scheduled_run.run(
        Inputs(spark, data_dir), create_zones_with_history(spark, data_dir)
    ).select(*_FUSED)


def scheduled_run_with_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job with both ML models and return all scored rows, with a verdict for each alert."""
    zones = create_zones_with_history(spark, data_dir)
    scored = scheduled_run.run(
        Inputs(spark, data_dir), zones, RunSettings(use_models=True)
    )
    detector_cols = [
        "lof",
        "dbscan_role",
        "contributors",
        "rule_flagged",
        "votes",
        "is_alert",
    ]
    return scored.select(
        *SCOPED_DAY_KEYS, *detector_cols, "incidents", "status", "trust_score"
    )


def refresh_gold_after_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish current alerts, ingest the archive files and report alerts that were added, removed or changed status."""
    zones, fused = run_concurrently(
        spark,
        lambda: create_zones_with_history(spark, data_dir),
        lambda: _materialize_alerts(spark, data_dir),
    )
    zones.gold.upsert_fused(fused)
    return scheduled_run.refresh(Inputs(spark, data_dir), zones)


def scheduled_run_second_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job before and after the archive's second delivery and return the alerts of both runs from gold."""
    inputs = Inputs(spark, data_dir)
    zones = create_zones_with_history(spark, data_dir)
    first_run = scheduled_run.run(inputs, zones).select(
        *SCOPED_DAY_KEYS, col("status").alias("first_status")
    )
    scheduled_run.run(inputs, zones, RunSettings(deliveries=DELIVERY_TABLES))
    gold_alerts = zones.gold.fused_alerts.read().join(
        first_run, SCOPED_DAY_KEYS, "left"
    )
    return gold_alerts.select(
        *SCOPED_DAY_KEYS, "first_status", "withdrawn", "z", *fusion.VERDICT_COLUMNS
    )


def scheduled_run_saved_models(
    spark: SparkSession, data_dir: str, new_from: date = INTAKE_START
) -> DataFrame:
    """Fit both models on historical data, then ingest files and score, rank, fuse and publish the new days."""
    inputs = Inputs(spark, data_dir)
    zones = create_empty_zones(spark)
    training_settings = RunSettings(days=(date.min, new_from - timedelta(days=1)))
    run_concurrently(
        spark,
        lambda: zones.silver.replace_days(inputs.table("measurements")),
        lambda: scheduled_run.fit_models(
            load_analysis(spark, data_dir), zones, training_settings
        ),
    )
    scoring_settings = RunSettings(
        use_models=True, refit=False, days=(new_from, date.max)
    )
    detector_cols = [
        "z",
        "lof",
        "dbscan_noise",
        "forest_score",
        "forest_flag",
        "votes",
        "is_alert",
        "alert_rank",
    ]
    verdict_cols = [
        "contributors",
        "rule_flagged",
        "incidents",
        "status",
        "trust_score",
    ]
    return scheduled_run.run(inputs, zones, scoring_settings).select(
        *SCOPED_DAY_KEYS, *detector_cols, *verdict_cols
    )


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 3, 11),
    end: date = date(2024, 3, 29),
) -> DataFrame:
    """Publish gold, backfill one date range and return all stored health rows with their alert statuses."""
    inputs = Inputs(spark, data_dir)
    zones = create_zones_with_history(spark, data_dir)
    scheduled_run.update_gold(inputs, zones)
    scheduled_run.run(inputs, zones, RunSettings(days=(start, end)))
    return zones.gold.health_overview(inputs.table("stations"))


def conformance_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report type and unit errors in the raw files as incidents, with the number of alerts each one quarantines."""
    return scheduled_run.run_with_conformance(
        Inputs(spark, data_dir), create_zones_with_history(spark, data_dir)
    )
