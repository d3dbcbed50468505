"""The scheduled job that turns newly published archive files into trust-scored alerts in gold.

Runs are incremental, so their cost scales with the new data. A run conforms only new and changed files and merges them
into the stored summaries. From the summary changes it determines which days are stale for which locations, recomputes
only those, and rewrites only the gold days that differ. Every stage is idempotent, so an interrupted run can be
restarted without losing or duplicating rows.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from airtrust.functions.dates import in_date_range
from airtrust.models.ensemble import EnsembleSettings
from airtrust.models.forest import ForestSettings
from airtrust.operators import conformance_holds, serving
from airtrust.operators.fusion import alert_changes, fuse
from airtrust.operators.health import (
    HealthRules,
    degradation_codes,
    rule_and_model_incidents,
    rule_incidents,
)
from airtrust.operators.profiling import conformance_violations
from airtrust.plans import training
from airtrust.plans.analysis import (
    Layers,
    SummaryAnalysis,
    deviation_alerts,
    event_features,
)
from airtrust.plans.intake import check_current_files, reconform_files, take_in_files
from airtrust.plans.stale_days import stale_part
from airtrust.plans.summarise import summarise, summary_editions
from airtrust.scale.parallel import run_concurrently
from airtrust.scale.scratch import materialize
from airtrust.schema import LOCATION_DAY_KEYS, STATION_DAY_KEYS
from airtrust.sources.bronze import BronzeZone
from airtrust.sources.editions import Draft, SnapshotStore
from airtrust.sources.files import Folder
from airtrust.sources.focus import Focus
from airtrust.sources.gold import CONFORMANCE_INCIDENTS, GoldZone
from airtrust.sources.inputs import DELIVERY_TABLES, Inputs
from airtrust.sources.silver import SilverZone
from airtrust.sources.summaries import Summaries

ALL_DAYS = (date.min, date.max)


@dataclass(frozen=True)
class Zones:
    """Storage locations for a run. Each zone can be in a different folder or bucket."""

    bronze: BronzeZone
    silver: SilverZone
    gold: GoldZone
    models: Folder

    @classmethod
    def at(
        cls, spark: SparkSession, bronze: str, silver: str, gold: str, models: str
    ) -> "Zones":
        zones = (
            BronzeZone(Folder(spark, bronze)),
            SilverZone(Folder(spark, silver)),
            GoldZone(Folder(spark, gold)),
        )
        return cls(*zones, Folder(spark, models))

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "Zones":
        """Place all zones in subfolders of ``root``."""
        return cls.at(
            spark,
            *(f"{root}/{name}" for name in ("bronze", "silver", "gold", "models")),
        )

    @property
    def health_model(self) -> Folder:
        return self.models / "health"

    @property
    def event_detectors(self) -> Folder:
        return self.models / "events"

    def superseded(self, keep: int = 2) -> list[str]:
        """List the folders that a retention job can expire while keeping the latest ``keep`` snapshots readable."""
        checkpoint = self.gold.edition().notes.get("basis")
        summaries = summary_editions(self.silver).superseded(
            keep, [checkpoint["summaries"]] if checkpoint else []
        )
        return [
            *SnapshotStore(self.gold.folder).superseded(keep),
            *self.silver.index.superseded(keep),
            *summaries,
        ]


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a run.

    By default both layers use deterministic rules. With ``use_models`` they fit and save their models, or score with
    the latest saved ones if ``refit`` is false.

    ``days`` is an inclusive date range that limits ingestion and publishing; data outside it is still used as context.
    ``deliveries`` names the archive tables to read. With ``all_signals``, regional outages and drift after a station
    change also count as incidents.
    """

    use_models: bool = False
    refit: bool = True
    all_signals: bool = False
    days: tuple[date, date] = ALL_DAYS
    deliveries: Sequence[str] = DELIVERY_TABLES[:1]
    rules: HealthRules = HealthRules()
    health_forest: ForestSettings = ForestSettings()
    ensemble: EnsembleSettings = EnsembleSettings()
    max_incident_share: float = 0.0

    def in_days(self) -> Column:
        return in_date_range(col("local_date"), *self.days)

    def judgement(self) -> dict[str, object]:
        """Return the settings that affect rule-based results."""
        return {
            **asdict(self.rules),
            "all_signals": self.all_signals,
            "max_incident_share": self.max_incident_share,
        }


def _ingest_deliveries(inputs: Inputs, zones: Zones, settings: RunSettings) -> None:
    if settings.deliveries:
        archive = inputs.archive(settings.deliveries).filter(
            in_date_range(col("file_date"), *settings.days)
        )
        take_in_files(archive, inputs.table("unit_factors"), zones.bronze, zones.silver)


def update_summaries(
    inputs: Inputs, zones: Zones, settings: RunSettings = RunSettings()
) -> Summaries:
    """Update the summaries with new silver and fetch log data, counting each published file version as an arrival."""
    return summarise(
        inputs, zones.silver, zones.bronze.publications, with_drift=settings.all_signals
    )


def analyse_silver(
    inputs: Inputs, zones: Zones, settings: RunSettings = RunSettings()
) -> Layers:
    """Build both layers from stored silver, for ``settings.days`` or for the full history when refitting models."""
    summaries = update_summaries(inputs, zones, settings)
    focus = _clamp_date_range(settings.days, summaries.days())
    needs_full_history = settings.days == ALL_DAYS or (
        settings.use_models and settings.refit
    )
    return SummaryAnalysis(
        summaries,
        inputs.table("stations"),
        settings.rules,
        None if needs_full_history else focus,
    )


def _clamp_date_range(days: tuple[date, date], known_dates: Sequence[date]) -> Focus:
    """Clamp ``days`` to the span of ``known_dates``. If they do not overlap, use the nearest day of the range."""
    start, end = (
        min(max(bound_fn(known_dates, default=days[1]), days[0]), days[1])
        for bound_fn in (min, max)
    )
    return Focus.between(start, end)


def _filter_to_date_range(
    df: DataFrame, settings: RunSettings, focus: Focus | None
) -> DataFrame:
    return focus.inside(df) if focus else df.filter(settings.in_days())


def _build_incidents(
    analysis: Layers, zones: Zones, settings: RunSettings, focus: Focus | None
) -> DataFrame:
    if not settings.use_models:
        incidents = rule_incidents(
            _filter_to_date_range(analysis.metrics, settings, focus), analysis.rules
        )
    elif settings.refit:
        scored = training.detect_incidents(
            materialize(analysis.metrics), zones.health_model, settings.health_forest
        )
        incidents = rule_and_model_incidents(
            _filter_to_date_range(scored, settings, focus), analysis.rules
        )
    else:
        scored = training.score_health(
            _filter_to_date_range(analysis.metrics, settings, focus), zones.health_model
        )
        incidents = rule_and_model_incidents(scored, analysis.rules)
    return analysis.with_all_signals(incidents) if settings.all_signals else incidents


def _alerts(
    levels: DataFrame, stations: DataFrame, zones: Zones, settings: RunSettings
) -> DataFrame:
    if not settings.use_models:
        return deviation_alerts(levels, stations).withColumn("is_alert", lit(True))
    if settings.refit:
        return training.detect_events(
            event_features(levels, stations), zones.event_detectors, settings.ensemble
        )
    return training.rank_events(
        event_features(levels, stations, *settings.days), zones.event_detectors
    )


def _detect(
    analysis: Layers, zones: Zones, settings: RunSettings, focus: Focus | None = None
) -> list[DataFrame]:
    levels = analysis.level_history if settings.use_models else analysis.levels
    stations = analysis.stations
    return run_concurrently(
        stations.sparkSession,
        lambda: materialize(_build_incidents(analysis, zones, settings, focus)),
        lambda: materialize(
            _filter_to_date_range(
                _alerts(levels, stations, zones, settings), settings, focus
            )
        ),
    )


def _stage_gold(
    incidents: DataFrame,
    alerts: DataFrame,
    stations: DataFrame,
    gold: GoldZone,
    settings: RunSettings,
    focus: Focus,
    job: str | None = None,
) -> tuple[Draft, DataFrame]:
    alert_only_cols = {
        name: when(col("is_alert"), col(name)) for name in ("status", "trust_score")
    }
    fused = materialize(
        fuse(alerts, incidents, stations, settings.max_incident_share).withColumns(
            alert_only_cols
        )
    )
    incidents = incidents.withColumn("codes", degradation_codes())
    return gold.stage(incidents, alerts, fused.filter("is_alert"), focus, job), fused


def detect_and_publish(
    analysis: Layers, zones: Zones, settings: RunSettings
) -> DataFrame:
    """Detect health incidents and alerts, fuse them and publish to gold. Returns all scored rows with their status."""
    detections = _detect(analysis, zones, settings)
    draft, fused = _stage_gold(
        *detections,
        analysis.stations,
        zones.gold,
        settings,
        Focus(zones.gold.days(*settings.days)),
    )
    draft.commit()
    return fused


def _resolve_refresh_scope(
    summaries: Summaries, zones: Zones, settings: RunSettings
) -> Focus | None:
    """Return the configured date range if set, otherwise the stale scope. None means a full refresh."""
    if settings.days != ALL_DAYS:
        return _clamp_date_range(settings.days, [*summaries.days(), *zones.gold.days()])
    checkpoint = zones.gold.edition().notes.get("basis")
    if (
        checkpoint is None
        or checkpoint["judgement"] != settings.judgement()
        or checkpoint["origin"] != summaries.origin
    ):
        return None
    before = Summaries(summary_editions(zones.silver).open(checkpoint["summaries"]))
    stale_scope = stale_part(
        before, summaries, zones.silver.changes(before.last_change)
    )
    # Also recompute days that other jobs (e.g. a date-range run) have published since, as their inputs are unknown.
    externally_changed_days = zones.gold.days_changed_since(checkpoint["gold"])
    return (
        Focus(externally_changed_days.union(stale_scope.days))
        if externally_changed_days
        else stale_scope
    )


def update_gold(
    inputs: Inputs,
    zones: Zones,
    settings: RunSettings = RunSettings(),
    run_date: date | None = None,
) -> None:
    """Incrementally update gold from silver using the rules. If ``run_date`` is given, log the changes under that date.

    The new gold snapshot records which summaries snapshot it reflects, as the checkpoint for the next update. An update
    interrupted after staging its incidents and alerts resumes from them, unless its inputs or settings have changed.
    """
    if settings.use_models:
        raise ValueError(
            "models rank all their days together; run them with detect_and_publish"
        )
    summaries = update_summaries(inputs, zones, settings)
    stations = inputs.table("stations")
    dependencies = (
        summaries.origin,
        summaries.edition.number,
        settings.days,
        settings.judgement(),
    )
    job = hashlib.sha256(repr(dependencies).encode()).hexdigest()[:32]
    if staged := zones.gold.staged(job):
        *detections, focus = staged
    else:
        focus = _resolve_refresh_scope(summaries, zones, settings)
        if focus and not focus.days:
            return
        detections = _detect(
            SummaryAnalysis(summaries, stations, settings.rules, focus),
            zones,
            settings,
            focus,
        )
    draft, _ = _stage_gold(
        *detections,
        stations,
        zones.gold,
        settings,
        focus or Focus(zones.gold.days()),
        job,
    )
    if run_date:
        zones.gold.log_changes(draft, stations, run_date)
    if settings.days == ALL_DAYS:
        checkpoint = {
            "origin": summaries.origin,
            "summaries": summaries.edition.number,
            "gold": draft.number,
        }
        draft.notes["basis"] = {**checkpoint, "judgement": settings.judgement()}
    draft.commit()


def fit_models(
    analysis: Layers, zones: Zones, settings: RunSettings = RunSettings()
) -> None:
    """Fit and save both layers' models on ``settings.days``, for later runs that do not refit."""
    metrics = analysis.metrics.filter(settings.in_days())
    levels = analysis.level_history
    run_concurrently(
        zones.models.spark,
        lambda: training.fit_health_model(
            materialize(metrics), zones.health_model, settings.health_forest
        ),
        lambda: training.fit_event_detectors(
            event_features(levels, analysis.stations, *settings.days),
            zones.event_detectors,
            settings.ensemble,
            with_scores=False,
        ),
    )


def run(
    inputs: Inputs, zones: Zones, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Run all stages once. Returns the current alerts for ``settings.days``, or every scored row when using models."""
    _ingest_deliveries(inputs, zones, settings)
    if settings.use_models:
        return detect_and_publish(
            analyse_silver(inputs, zones, settings), zones, settings
        )
    update_gold(inputs, zones, settings)
    return zones.gold.standing_alerts(*settings.days)


def advance(
    inputs: Inputs,
    zones: Zones,
    readings: DataFrame | None,
    run_date: date,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Run an incremental update and return the station-days added, revised or removed by all runs of ``run_date``.

    Ingests the location-days in the conformed ``readings``, or new archive files if it is None. Unlike :func:`run`,
    this does not list unaffected days, so the number of partitions it opens does not grow with history.
    """
    if readings is None:
        _ingest_deliveries(inputs, zones, settings)
    else:
        zones.silver.replace_days(readings)
    update_gold(inputs, zones, settings, run_date)
    return zones.gold.run_changes.read(run_date, run_date)


def reconform(
    inputs: Inputs,
    zones: Zones,
    unit_factors: DataFrame,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Reprocess silver and gold with new unit factors, and return the conversions that were outdated."""
    outdated = reconform_files(unit_factors, zones.bronze, zones.silver)
    update_gold(inputs, zones, settings)
    return outdated


def reconform_report(
    inputs: Inputs, zones: Zones, outdated: DataFrame, before: GoldZone
) -> DataFrame:
    """Report the effect of :func:`reconform` on each file-sourced station-day, against the gold snapshot ``before``."""
    readings = zones.silver.read_days(
        materialize(zones.silver.lineage().select(*LOCATION_DAY_KEYS))
    )
    overviews = (
        gold.health_overview(inputs.table("stations")) for gold in (before, zones.gold)
    )
    return serving.reconform_report(readings, outdated, *overviews)


def run_with_conformance(
    inputs: Inputs, zones: Zones, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Like :func:`run`, but also quarantine alerts affected by type or unit violations in any current raw file.

    Returns the conformance incidents, which are also written to gold, with the number of alerts each one quarantines.
    """
    _ingest_deliveries(inputs, zones, settings)
    analysis = analyse_silver(inputs, zones, settings)
    gold = zones.gold
    violations = conformance_violations(
        check_current_files(inputs.table("unit_factors"), zones.bronze)
    )
    faults = materialize(
        conformance_holds.faults(violations).filter(settings.in_days())
    )

    (incidents, alerts), stations = (
        _detect(analysis, zones, settings),
        analysis.stations,
    )
    incidents_with_faults = conformance_holds.with_faults(incidents, faults)
    draft, _ = _stage_gold(
        incidents_with_faults,
        alerts,
        stations,
        gold,
        settings,
        Focus(gold.days(*settings.days)),
    )
    fused_without_faults = fuse(
        alerts.filter("is_alert"), incidents, stations, settings.max_incident_share
    )
    report = materialize(
        conformance_holds.hold_report(faults, incidents, fused_without_faults, stations)
    )
    draft.replace_changed(
        CONFORMANCE_INCIDENTS,
        report,
        STATION_DAY_KEYS,
        Focus(draft.keys(CONFORMANCE_INCIDENTS, *settings.days)),
    )
    draft.commit()
    return report


def refresh(
    inputs: Inputs, zones: Zones, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Call :func:`run` and return the gold alerts that were added, were removed or changed status as a result."""
    before = zones.gold.standing_alerts(*settings.days)
    run(inputs, zones, settings)
    return alert_changes(before, zones.gold.standing_alerts(*settings.days))
