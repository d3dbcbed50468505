"""Evaluation queries: alert precision, the effect of fusion, and health layer detection of real and injected faults."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airtrust.models.ensemble import Ensemble
from airtrust.models.health import HealthModel
from airtrust.operators import delivery, evaluation, injection, labels
from airtrust.plans import fault_trials, training
from airtrust.plans.analysis import Analysis, deviation_alerts, event_features
from airtrust.plans.training import detect_events, fit_event_detectors, detect_incidents
from airtrust.queries.context import (
    load_analysis,
    create_empty_zones,
    load,
    materialize_features,
    materialize_levels,
    materialize_metrics,
)
from airtrust.scale.parallel import run_concurrently
from airtrust.scale.scratch import materialize


def _load_pm25_analysis(spark: SparkSession, data_dir: str) -> Analysis:
    """Load the analysis filtered to PM2.5 readings, since weak labels exist only for PM2.5."""
    analysis = load_analysis(spark, data_dir)
    return replace(analysis, silver=analysis.silver.filter(col("parameter") == "pm25"))


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise detector agreement and record it on the ensemble's model card."""
    folder = create_empty_zones(spark).event_detectors
    scored = fit_event_detectors(materialize_features(spark, data_dir), folder)
    return Ensemble.card(folder).record_report(
        "Detector agreement", evaluation.detector_agreement(scored)
    )


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@K of the rule-based alerts against both types of weak label."""
    levels = materialize_levels(spark, data_dir)
    stations = load(spark, data_dir, "stations")
    guidelines = load(spark, data_dir, "guideline_limits").filter(
        col("parameter") == "pm25"
    )
    exceedance_labels = labels.guideline_exceedance(
        load(spark, data_dir, "measurements"), guidelines
    )
    sustained_labels = labels.weak_labels(levels, stations)
    return evaluation.precision_at_k(
        deviation_alerts(levels, stations), sustained_labels, exceedance_labels
    )


def ensemble_precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weak-label precision@K for the forest, LOF and combined rankings, and record it on the model card."""
    folder = create_empty_zones(spark).event_detectors
    features = materialize_features(spark, data_dir)
    ranked = detect_events(features, folder)
    weak_labels = labels.weak_labels(
        evaluation.filter_station_scope(features), load(spark, data_dir, "stations")
    )
    return Ensemble.card(folder).record_report(
        "Precision at K", evaluation.ensemble_precision_at_k(ranked, weak_labels)
    )


def reviewed_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision of the top rule-based alerts from independent human reviews, and inter-rater agreement."""
    alerts = deviation_alerts(
        materialize_levels(spark, data_dir), load(spark, data_dir, "stations")
    )
    return evaluation.reviewed_precision(alerts, load(spark, data_dir, "alert_reviews"))


def false_alert_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the false alerts that fusion quarantines and the genuine alerts that it still escalates."""
    analysis = _load_pm25_analysis(spark, data_dir)
    return evaluation.false_alert_reduction(
        analysis.fused, analysis.labels, analysis.stations
    )


def ensemble_false_alert_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare false-alert reduction and event retention for ensemble alerts, with and without the health model."""
    analysis = load_analysis(spark, data_dir)
    levels = analysis.levels
    stations = analysis.stations

    def compute_alerts() -> DataFrame:
        _, scored = Ensemble.fit(
            event_features(levels, stations).filter(col("parameter") == "pm25")
        )
        return materialize(scored.filter("is_alert"))

    def compute_health_scores() -> DataFrame:
        metrics = materialize(analysis.metrics)
        return HealthModel.fit_and_score(metrics)[1]

    return evaluation.health_model_effect(
        *run_concurrently(spark, compute_alerts, compute_health_scores),
        materialize(analysis.labels),
        stations
    )


def quarantine_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare false-alert reduction and event retention as the tolerated share of unhealthy stations per region rises."""
    analysis = _load_pm25_analysis(spark, data_dir)
    return evaluation.quarantine_threshold_sweep(
        analysis.fused, analysis.labels, analysis.stations
    )


def calibrate_quarantine_threshold(
    spark: SparkSession, data_dir: str, later_from: date = date(2024, 3, 1)
) -> DataFrame:
    """Tune the regional threshold on past alerts, validate it on later ones, and record both on the fusion card."""
    return training.calibrate_fusion(
        _load_pm25_analysis(spark, data_dir), create_empty_zones(spark).gold, later_from
    )


def validate_known_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the manually reported faults that the health layer detected, and record the result on its model card."""
    analysis = load_analysis(spark, data_dir)
    known_events = load(spark, data_dir, "known_events")
    outage_days = delivery.platform_outage_days(analysis.fetch_log)
    report = evaluation.validate_known_events(
        known_events, analysis.signals, outage_days
    )
    return HealthModel.card(create_empty_zones(spark).health_model).record_report(
        "Known events found", report
    )


def quality_model_known_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the manually reported faults flagged by the health model alone, and record the result on its model card."""
    folder = create_empty_zones(spark).health_model
    metrics = materialize_metrics(spark, data_dir)
    scored = detect_incidents(metrics, folder)
    report = evaluation.known_events_flagged(
        load(spark, data_dir, "known_events"), scored
    )
    return HealthModel.card(folder).record_report(
        "Known events flagged by the model", report
    )


def quality_model_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the health model alone detects stuck values, negatives and dropouts, and update its model card."""
    folder = create_empty_zones(spark).health_model
    metrics = materialize_metrics(spark, data_dir)
    report = evaluation.quality_model_gate(detect_incidents(metrics, folder))
    return HealthModel.card(folder).record_report("Go/no-go test", report)


def holdout_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 20% sample of location-days, each with a corruption severity (0 for controls)."""
    return injection.holdout_partitions(load(spark, data_dir, "measurements"))


def _load_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return injection.held_out(load(spark, data_dir, "measurements"))


def inject_deletion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout readings with some rows deleted."""
    return injection.inject_deletion(
        injection.with_hits(_load_holdout(spark, data_dir))
    )


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout readings with null values injected."""
    return injection.inject_nulls(injection.with_hits(_load_holdout(spark, data_dir)))


def inject_stuck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout readings with stuck-value runs injected."""
    return injection.inject_stuck(injection.with_hits(_load_holdout(spark, data_dir)))


def inject_unit_flip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout readings with milligram values mislabelled as micrograms."""
    return injection.inject_unit_flip(
        injection.with_hits(_load_holdout(spark, data_dir))
    )


def inject_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout readings with a distribution shift injected."""
    return injection.inject_shift(
        _load_holdout(spark, data_dir), load(spark, data_dir, "measurements")
    )


def inject_partition_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout readings with entire location-days removed."""
    return injection.inject_partition_removal(_load_holdout(spark, data_dir))


def inject_time_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout readings with clock skew injected."""
    return injection.inject_time_skew(
        _load_holdout(spark, data_dir), load(spark, data_dir, "stations")
    )


def rule_detection_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the health rules' precision and recall by type and severity of injected corruption."""
    return fault_trials.rule_detection(load_analysis(spark, data_dir))


def precision_recall_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the health model's precision-recall curves by type and severity of injected corruption."""
    return fault_trials.model_curves(load_analysis(spark, data_dir))
