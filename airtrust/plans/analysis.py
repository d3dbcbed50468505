"""Build fused alerts from silver by running the health and alert layers on one snapshot of the readings."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from airtrust.operators import (
    alerts,
    delivery,
    drift,
    features,
    fusion,
    health,
    labels,
    levels,
    segments,
)
from airtrust.operators.completeness import sensor_calendar
from airtrust.operators.outages import partial_outages
from airtrust.operators.readings import SensorDays
from airtrust.operators.stuck import partial_runs
from airtrust.scale.scratch import materialize
from airtrust.sources.focus import Focus
from airtrust.sources.summaries import DRIFTED, Summaries


def event_features(
    station_levels: DataFrame,
    stations: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute and materialize the detectors' feature table, for all days or for a date range."""
    return materialize(
        features.build_event_features(station_levels, stations, start, end)
    )


def deviation_alerts(station_levels: DataFrame, stations: DataFrame) -> DataFrame:
    """Return unranked rule-based alerts for stations and regions."""
    return alerts.rule_alerts(levels.scoped_deviation(station_levels, stations))


class Layers:
    """Data health, alert and fused tables derived from daily aggregates. Each is built lazily and cached."""

    days: SensorDays
    pieces: DataFrame
    stations: DataFrame
    fetch_log: DataFrame
    drifted: DataFrame
    rules: health.HealthRules

    @cached_property
    def metrics(self) -> DataFrame:
        return health.station_day_metrics(
            self.days, self.pieces, delivery.file_health(self.fetch_log, self.stations)
        )

    @cached_property
    def incidents(self) -> DataFrame:
        return health.rule_incidents(self.metrics, self.rules)

    @cached_property
    def outages(self) -> DataFrame:
        return partial_outages(sensor_calendar(self.days), self.stations)

    def with_all_signals(self, incidents: DataFrame) -> DataFrame:
        return health.with_all_signals(
            incidents, self.outages, self.drifted, self.stations
        )

    @cached_property
    def levels(self) -> DataFrame:
        return levels.levels_from_counters(self.days)

    @cached_property
    def level_history(self) -> DataFrame:
        """The levels, plus any earlier ones needed for the rate-of-change lookback."""
        return self.levels

    @cached_property
    def labels(self) -> DataFrame:
        return labels.weak_labels(self.levels, self.stations)

    @cached_property
    def alerts(self) -> DataFrame:
        return deviation_alerts(self.levels, self.stations)

    @cached_property
    def fused(self) -> DataFrame:
        return fusion.fuse(self.alerts, self.incidents, self.stations)


@dataclass(eq=False)
class SummaryAnalysis(Layers):
    """Layers computed from stored summaries, without scanning the readings.

    If ``focus`` is set, only that scope and its baseline window are read, and results are valid only within the scope.
    """

    summaries: Summaries
    stations: DataFrame
    rules: health.HealthRules = health.HealthRules()
    focus: Focus | None = None

    @cached_property
    def _with_baselines(self) -> Focus | None:
        return self.focus and self.focus.looking_back(levels.BASELINE_DAYS)

    @cached_property
    def days(self) -> SensorDays:
        return self.summaries.sensor_days(self._with_baselines)

    @cached_property
    def level_history(self) -> DataFrame:
        if self.focus is None:
            return self.levels
        return self.levels.unionByName(
            self.summaries.levels_before(self._with_baselines)
        )

    @cached_property
    def pieces(self) -> DataFrame:
        return self.summaries.pieces(self.focus and self.summaries.in_utc(self.focus))

    @cached_property
    def fetch_log(self) -> DataFrame:
        return self.summaries.fetch_log(self.focus)

    @cached_property
    def drifted(self) -> DataFrame:
        return self.summaries.read(DRIFTED, self.focus)


@dataclass(eq=False)
class Analysis(Layers):
    """Layers computed directly from a table of readings.

    Building the fused alerts scans silver twice: once for the daily counters, which are partially aggregated before
    the shuffle, and once to find stuck runs.
    """

    silver: DataFrame
    stations: DataFrame
    fetch_log: DataFrame
    rules: health.HealthRules = health.HealthRules()

    @cached_property
    def days(self) -> SensorDays:
        return SensorDays.of(self.silver)

    @cached_property
    def pieces(self) -> DataFrame:
        return partial_runs(self.silver, self.days.busiest)

    @cached_property
    def segments(self) -> DataFrame:
        return segments.metadata_segments(
            segments.daily_positions(self.silver), self.days
        )

    @cached_property
    def segment_drift(self) -> DataFrame:
        return drift.segment_drift(self.silver, self.segments, self.days.latest_date)

    @cached_property
    def drifted(self) -> DataFrame:
        return drift.drifted_days(self.segment_drift)

    @cached_property
    def signals(self) -> DataFrame:
        return health.degradation_signals(self.with_all_signals(self.incidents))
