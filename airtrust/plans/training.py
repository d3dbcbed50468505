"""Fit and save the two models, score with the saved models, and calibrate fusion. These steps can run days apart."""

from datetime import date

from pyspark.sql import DataFrame

from airtrust.models.ensemble import Ensemble, EnsembleSettings, rank_by_votes
from airtrust.models.forest import ForestSettings
from airtrust.models.health import HealthModel
from airtrust.operators.alerts import direction
from airtrust.operators.evaluation import (
    calibrate_threshold,
    detector_agreement,
    quarantine_threshold_sweep,
)
from airtrust.plans.analysis import Layers
from airtrust.scale.parallel import run_concurrently
from airtrust.scale.scratch import materialize
from airtrust.sources.files import Folder
from airtrust.sources.gold import GoldZone


def fit_health_model(
    metrics: DataFrame, folder: Folder, settings: ForestSettings = ForestSettings()
) -> HealthModel:
    """Fit the health model on stored metrics and save it with its scaling, threshold and model card."""
    model = HealthModel.fit(metrics, settings)
    model.save(folder)
    return model


def detect_incidents(
    metrics: DataFrame, folder: Folder, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit and save the health model, and return the training metrics with their scores and incident flags."""
    model, scored = HealthModel.fit_and_score(metrics, settings)
    model.save(folder)
    return scored


def score_health(metrics: DataFrame, folder: Folder) -> DataFrame:
    """Score metrics with the latest saved health model, without refitting."""
    return HealthModel.load(folder).score(metrics)


def fit_event_detectors(
    features: DataFrame,
    folder: Folder,
    settings: EnsembleSettings = EnsembleSettings(),
    with_scores: bool = True,
) -> DataFrame | None:
    """Fit the detectors on stored features, save them with their model card, and return the scored training rows.

    Set ``with_scores=False`` to skip scoring and return ``None``. This is faster and saves the same detectors.
    """
    ensemble, scored = (
        Ensemble.fit(features, settings)
        if with_scores
        else (Ensemble.train(features, settings), None)
    )
    ensemble.save(folder)
    return scored


def score_events(features: DataFrame, folder: Folder) -> DataFrame:
    """Score stored features with the latest saved detectors, without refitting."""
    return Ensemble.load(folder).score(features)


def rank_events(features: DataFrame, folder: Folder) -> DataFrame:
    """Score stored features with the latest saved detectors and rank the rows within this batch."""
    return rank_by_votes(
        materialize(score_events(features, folder)).withColumn("direction", direction())
    )


def detect_events(
    features: DataFrame, folder: Folder, settings: EnsembleSettings = EnsembleSettings()
) -> DataFrame:
    """Fit and save the detectors, record their agreement on the model card, and rank the training rows."""
    ensemble, scored = Ensemble.fit(features, settings)

    def save_ensemble() -> None:
        ensemble.save(folder)
        Ensemble.card(folder).record_report(
            "Detector agreement", detector_agreement(scored)
        )

    _, ranked = run_concurrently(
        folder.spark,
        save_ensemble,
        lambda: rank_by_votes(scored.withColumn("direction", direction())),
    )
    return ranked


def calibrate_fusion(
    analysis: Layers, gold: GoldZone, later_from: date, current_threshold: float = 0.0
) -> DataFrame:
    """Recommend a quarantine threshold and record the results on the fusion card. Alert statuses are not changed."""
    calibration_inputs = (
        materialize(analysis.fused),
        materialize(analysis.labels),
        analysis.stations,
    )
    card = gold.fusion_card()
    card.record_facts(
        "Threshold in force",
        {"tolerated share of contributors with an incident": current_threshold},
    )
    card.record_report(
        "All thresholds", quarantine_threshold_sweep(*calibration_inputs)
    )
    return card.record_report(
        f"Threshold chosen before {later_from}",
        calibrate_threshold(*calibration_inputs, later_from),
    )
