"""Air quality event detection queries: levels, features, weak labels and anomaly detectors."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airtrust.models import ensemble
from airtrust.operators import features, geography, labels, levels
from airtrust.operators.alerts import rank_by_deviation
from airtrust.plans.analysis import deviation_alerts
from airtrust.plans.training import detect_events, fit_event_detectors, score_events
from airtrust.queries.context import (
    create_empty_zones,
    load,
    materialize_features,
    materialize_levels,
)
from airtrust.scale.scratch import materialize
from airtrust.schema import SCOPED_DAY_KEYS, STATION_DAY_KEYS


def station_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily level per pollutant."""
    return levels.station_levels(load(spark, data_dir, "measurements"))


def regional_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's daily level and its deviation from the regional baseline."""
    return levels.regional_levels(
        materialize_levels(spark, data_dir), load(spark, data_dir, "stations")
    )


def baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station-day's deviation from the station's rolling baseline, and its rate of change."""
    return levels.baseline_deviation(station_levels(spark, data_dir))


def short_window_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three-hour levels with their time-of-day baseline, to detect brief incidents that daily means hide."""
    return levels.short_window_deviation(load(spark, data_dir, "measurements"))


def _materialize_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        baseline_deviation(spark, data_dir).select(*STATION_DAY_KEYS, "z")
    )


def cross_station_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of a region's other stations that deviate in the same direction on the same day."""
    return features.with_agreement(
        _materialize_z_scores(spark, data_dir), load(spark, data_dir, "stations")
    ).drop("z")


def spatial_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether stations within 25 km deviate together, which distinguishes an event from a faulty sensor."""
    return features.with_coherence(
        _materialize_z_scores(spark, data_dir), load(spark, data_dir, "stations")
    ).drop("z")


def parameter_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether PM2.5 and PM10 rise together at a station, which suggests smoke or dust."""
    return features.parameter_comovement(baseline_deviation(spark, data_dir))


def seasonal_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's typical level per pollutant and month of the year."""
    return levels.seasonal_norms(station_levels(spark, data_dir))


def station_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive regions from coordinates alone, as connected components of stations within 25 km of each other."""
    return geography.station_neighbourhoods(load(spark, data_dir, "stations"))


def build_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station-day and region-day features, as stored for the detectors."""
    return materialize_features(spark, data_dir)


def weak_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label sustained, multi-station PM2.5 elevation above the seasonal norm. For evaluation only."""
    pm25_levels = materialize(
        station_levels(spark, data_dir).filter(col("parameter") == "pm25")
    )
    return labels.weak_labels(pm25_levels, load(spark, data_dir, "stations"))


def guideline_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the station-days on which a rolling mean exceeded a concentration guideline. For evaluation only."""
    return labels.guideline_exceedance(
        load(spark, data_dir, "measurements"), load(spark, data_dir, "guideline_limits")
    )


def rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked station and regional alerts from the deterministic rule."""
    return rank_by_deviation(
        deviation_alerts(
            materialize_levels(spark, data_dir), load(spark, data_dir, "stations")
        )
    )


def scale_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the features to the comparable ranges used by the detectors."""
    features_df = materialize_features(spark, data_dir)
    return ensemble.scale_features(
        features_df, ensemble.fit_scaling(features_df)
    ).select(*SCOPED_DAY_KEYS, *ensemble.FEATURE_COLUMNS)


def isolation_forest_event_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the features with one Isolation Forest per scope and pollutant."""
    return ensemble.forest_scores(materialize_features(spark, data_dir)).select(
        *SCOPED_DAY_KEYS, "forest_score", "forest_flag"
    )


def lof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Local Outlier Factor of every feature row."""
    return ensemble.lof_scores(materialize_features(spark, data_dir)).select(
        *SCOPED_DAY_KEYS, "k_distance", "lof", "lof_flag"
    )


def approx_lof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the Local Outlier Factor, for feature tables too large for the exact computation."""
    return ensemble.approx_lof_scores(materialize_features(spark, data_dir)).select(
        *SCOPED_DAY_KEYS, "lof_estimate", "lof_flag"
    )


def dbscan_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the features into air quality regimes with DBSCAN. Noise points are the anomalies."""
    return ensemble.dbscan_clusters(materialize_features(spark, data_dir)).select(
        *SCOPED_DAY_KEYS, "dbscan_role", "cluster_no"
    )


def ensemble_event_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the three detectors, rank every feature row by their votes, and write the result to gold."""
    zones = create_empty_zones(spark)
    ranked = detect_events(materialize_features(spark, data_dir), zones.event_detectors)
    zones.gold.scored_alerts.overwrite(ranked)
    score_columns = ["lof", "dbscan_role", "forest_score", "forest_flag"]
    return ranked.select(
        *SCOPED_DAY_KEYS, *score_columns, "votes", "is_alert", "alert_rank"
    )


def score_new_days_events(
    spark: SparkSession, data_dir: str, first_new_day: date = date(2024, 3, 1)
) -> DataFrame:
    """Fit and save the detectors on the days before ``first_new_day``, then reload them to score the rest."""
    folder = create_empty_zones(spark).event_detectors
    features_df = materialize_features(spark, data_dir)
    is_new = col("local_date") >= first_new_day
    fit_event_detectors(features_df.filter(~is_new), folder, with_scores=False)
    return score_events(features_df.filter(is_new), folder).select(
        *SCOPED_DAY_KEYS, "lof", "dbscan_noise", "forest_score"
    )
