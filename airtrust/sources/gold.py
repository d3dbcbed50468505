"""Gold zone: result tables for SQL and dashboards, published atomically as versioned snapshots (editions).

    quality_incidents   metrics and incident classification for every station-day, including healthy ones
    scored_alerts       ranked alerts, or every scored point when the detector ensemble is used
    fused_alerts        alerts with trust score and status; alerts no longer raised are marked ``withdrawn``

Readers see a consistent snapshot of all three tables, even if a later publish is in progress or has failed.
``conformance_incidents`` holds the issues found in raw files once the conformance check has run, and ``run_changes``
logs the records added or updated by each dated run.

Rule-based and model-based runs share the same schema, with nulls in columns that do not apply. Rule-based alerts are
ranked across all dates, so one new alert shifts the ranks of many existing ones. Their ranks are therefore computed at
read time from ``rank_keys``, a narrow table partitioned by month, instead of being stored with the alerts.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from airtrust.functions.dates import in_date_range
from airtrust.operators import fusion, serving
from airtrust.operators.alerts import compute_global_ranks
from airtrust.scale.parallel import run_concurrently
from airtrust.schema import SCOPED_DAY_KEYS, SERIES_KEYS, STATION_DAY_KEYS
from airtrust.sources.bounded_sql import run_restricted_query
from airtrust.sources.cards import ReportPage
from airtrust.sources.editions import (
    Draft,
    Edition,
    SnapshotStore,
    Layout,
    get_month_partitions,
)
from airtrust.sources.files import Folder
from airtrust.sources.focus import Focus

_ALERT_KEY_SCHEMA = "scope string, scope_id bigint, parameter string, local_date date"
_ALERT_SORT_COLUMNS = ["scope", "scope_id", "parameter"]
_HEALTH_KEY_SCHEMA = "location_id bigint, parameter string, local_date date"

INCIDENTS = Layout(
    "quality_incidents",
    f"{_HEALTH_KEY_SCHEMA}, readings_received bigint, readings_expected double, missing_rate double, null_rate double, "
    "negative_count bigint, max_stuck_run bigint, value_variance double, file_lateness_hours double, "
    "schema_changed boolean, foreign_units bigint, anomaly_score double, reasons array<string>, codes array<string>, "
    "is_incident boolean",
    SERIES_KEYS,
)
SCORED_ALERTS = Layout(
    "scored_alerts",
    f"{_ALERT_KEY_SCHEMA}, level double, z double, rate double, agreement double, coherence double, comovement boolean, "
    "direction string, forest_score double, forest_flag boolean, lof double, dbscan_role string, "
    "dbscan_noise boolean, votes int, is_alert boolean, alert_rank bigint",
    _ALERT_SORT_COLUMNS,
)
FUSED_ALERTS = Layout(
    "fused_alerts",
    f"{_ALERT_KEY_SCHEMA}, z double, contributors bigint, incidents bigint, reasons array<string>, status string, "
    "trust_score double, withdrawn boolean",
    _ALERT_SORT_COLUMNS,
)
CONFORMANCE_INCIDENTS = Layout(
    "conformance_incidents",
    f"{_HEALTH_KEY_SCHEMA}, code string, signals array<string>, rule_flagged boolean, alerts_held bigint, newly_held bigint",
    SERIES_KEYS,
)
RANK_KEYS = Layout.monthly(
    "rank_keys", f"{_ALERT_KEY_SCHEMA}, z double", ["scope", "parameter", "z"]
)
RUN_CHANGES = Layout(
    "run_changes",
    f"run_date date, edition bigint, {_HEALTH_KEY_SCHEMA}, change string, readings_received bigint, readings_expected double, "
    "max_stuck_run bigint, reasons array<string>, station_status string, region_status string",
    STATION_DAY_KEYS,
    "run_date",
)


class UnfusedAlertsError(RuntimeError):
    """Raised on an attempt to publish an alert without a trust score."""


@dataclass(frozen=True)
class GoldTable:
    zone: "GoldZone"
    layout: Layout

    @property
    def folder(self) -> Folder:
        return self.zone.folder / self.layout.name

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read the rows in a date range. Partitions outside the range are pruned before file listing."""
        snapshot = self.zone.edition()
        df = snapshot.read(self.layout, snapshot.keys(self.layout, start, end))
        return _with_ranks(df, snapshot) if self.layout is SCORED_ALERTS else df

    def overwrite(self, df: DataFrame) -> None:
        """Publish a snapshot that overwrites only this table's date partitions present in ``df``."""
        draft = self.zone.edition().draft()
        draft.put(self.layout, df)
        _update_rank_index(draft, df)
        draft.commit()


@dataclass(frozen=True)
class GoldZone:
    """Reads and publishes the gold tables. Reads use the latest snapshot unless ``number`` pins a version.

    ``on_stored`` is called with each table's name after a publish writes it. Write methods scan their inputs more than
    once, so pass materialized DataFrames.
    """

    folder: Folder
    number: int | None = None
    on_stored: Callable[[str], None] = lambda table_name: None

    def edition(self) -> Edition:
        return SnapshotStore(self.folder).open(self.number)

    def pinned(self) -> "GoldZone":
        """Return a zone pinned to the current snapshot, so later publishes do not affect its reads."""
        return (
            self
            if self.number is not None
            else replace(self, number=SnapshotStore(self.folder).latest)
        )

    @property
    def quality_incidents(self) -> GoldTable:
        return GoldTable(self, INCIDENTS)

    @property
    def scored_alerts(self) -> GoldTable:
        return GoldTable(self, SCORED_ALERTS)

    @property
    def fused_alerts(self) -> GoldTable:
        return GoldTable(self, FUSED_ALERTS)

    @property
    def conformance_incidents(self) -> GoldTable:
        return GoldTable(self, CONFORMANCE_INCIDENTS)

    @property
    def run_changes(self) -> GoldTable:
        return GoldTable(self, RUN_CHANGES)

    def standing_alerts(
        self, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Return the active (not withdrawn) fused alerts, including quarantined ones."""
        return (
            self.fused_alerts.read(start, end)
            .filter(~col("withdrawn"))
            .drop("withdrawn")
        )

    def health_overview(self, stations: DataFrame) -> DataFrame:
        """Return a summary of each station-day with the statuses of its active alerts."""
        return _build_health_overview(self.edition(), None, stations)

    def publish(
        self,
        incidents: DataFrame,
        alerts: DataFrame,
        fused_alerts: DataFrame,
        days: tuple[date, date] | None = None,
    ) -> None:
        """Atomically replace all three tables for the inclusive range ``days``, or for all dates if it is omitted."""
        start, end = days or (None, None)
        filtered_dfs = (
            df.filter(in_date_range(col("local_date"), start, end))
            for df in (incidents, alerts, fused_alerts)
        )
        self.stage(*filtered_dfs, Focus(self.days(start, end))).commit()

    def days(self, start: date | None = None, end: date | None = None) -> set[date]:
        """Return the dates in a range for which any of the three tables has rows."""
        snapshot = self.edition()
        return {
            date.fromisoformat(day)
            for table in (INCIDENTS, SCORED_ALERTS, FUSED_ALERTS)
            for day in snapshot.keys(table, start, end)
        }

    def days_changed_since(self, version: int) -> set[date]:
        """Return the dates rewritten in any of the three tables since snapshot ``version``."""
        changed_days = self.edition().changed_since(
            SnapshotStore(self.folder).open(version),
            INCIDENTS,
            SCORED_ALERTS,
            FUSED_ALERTS,
        )
        return set(map(date.fromisoformat, changed_days))

    def staged(self, job_key: str) -> tuple[DataFrame, DataFrame, Focus] | None:
        """Return an interrupted job's staged incidents, unranked alerts and dates, or None unless it wrote both tables."""
        draft = self.edition().draft()
        if not all(
            staged_partitions := [
                draft.resume(table, job_key) for table in (INCIDENTS, SCORED_ALERTS)
            ]
        ):
            return None
        days = set(map(date.fromisoformat, set().union(*staged_partitions)))
        return (
            draft.read(INCIDENTS, days),
            draft.read(SCORED_ALERTS, days).drop("alert_rank"),
            Focus(days),
        )

    def stage(
        self,
        incidents: DataFrame,
        alerts: DataFrame,
        fused_alerts: DataFrame,
        focus: Focus,
        job_key: str | None = None,
    ) -> Draft:
        """Stage the differences between the inputs and gold within ``focus``. Readers see them only after commit.

        Input rows must fall within ``focus`` or on dates not yet in gold. ``job_key`` must identify everything the
        inputs depend on: incidents and alerts staged under the same key by an interrupted publish are reused as is.
        """
        if "is_alert" not in alerts.columns:
            alerts = alerts.withColumn("is_alert", lit(True))
        if (
            unfused_alert := alerts.filter("is_alert")
            .join(fused_alerts, SCOPED_DAY_KEYS, "left_anti")
            .select(*SCOPED_DAY_KEYS)
            .first()
        ):
            raise UnfusedAlertsError(
                f"not every scored alert is among the fused alerts, for example {unfused_alert.asDict()}"
            )
        draft = self.edition().draft()

        def stage_table(table: Layout, df: DataFrame, key_columns: list[str]) -> None:
            if not (job_key and draft.resume(table, job_key)):
                draft.replace_changed(table, df, key_columns, focus)
                if job_key:
                    draft.remember(table, job_key, focus.days)
            self.on_stored(table.name)

        def stage_alerts() -> None:
            stage_table(SCORED_ALERTS, alerts, SCOPED_DAY_KEYS)
            steps = lambda: _update_rank_index(
                draft, alerts
            ), lambda: self._store_fused(draft, fused_alerts, focus)
            run_concurrently(self.folder.spark, *steps)
            self.on_stored(FUSED_ALERTS.name)

        run_concurrently(
            self.folder.spark,
            lambda: stage_table(INCIDENTS, incidents, STATION_DAY_KEYS),
            stage_alerts,
        )
        return draft

    def upsert_fused(
        self, fused_alerts: DataFrame, within: DataFrame | None = None
    ) -> None:
        """Upsert ``fused_alerts`` and withdraw all other alerts, or only those matching the keys in ``within``."""
        draft = self.edition().draft()
        self._store_fused(draft, fused_alerts, None, within)
        draft.commit()

    def _store_fused(
        self,
        draft: Draft,
        fused_alerts: DataFrame,
        focus: Focus | None,
        within: DataFrame | None = None,
    ) -> None:
        """Stage fused alerts. Those no longer raised are soft-deleted as withdrawn, since users may have acted on them."""
        self.fusion_card()
        active_df = fused_alerts.select(
            *SCOPED_DAY_KEYS,
            "z",
            *fusion.VERDICT_COLUMNS,
            lit(False).alias("withdrawn"),
        )
        existing_df = (
            focus.inside(draft.read(FUSED_ALERTS, focus.days))
            if focus
            else draft.read(FUSED_ALERTS)
        )
        stale_df = existing_df.join(active_df, SCOPED_DAY_KEYS, "left_anti")
        if within is not None:
            active_df = active_df.unionByName(
                stale_df.join(within, within.columns, "left_anti")
            )
            stale_df = stale_df.join(within, within.columns, "left_semi")
        draft.replace_changed(
            FUSED_ALERTS,
            active_df.unionByName(stale_df.withColumn("withdrawn", lit(True))),
            SCOPED_DAY_KEYS,
            focus,
        )

    @staticmethod
    def log_changes(draft: Draft, stations: DataFrame, run_date: date) -> None:
        """Log added, updated and removed station-days in the same draft, so the data and its log commit atomically."""
        if not (
            changed_days := draft.changed_since(draft.base, INCIDENTS, FUSED_ALERTS)
        ):
            return
        before, after = (
            _build_health_overview(snapshot, changed_days, stations)
            for snapshot in (draft.base, draft)
        )
        run_columns = {"run_date": lit(run_date), "edition": lit(draft.number)}
        changes = serving.overview_changes(before, after).withColumns(run_columns)
        draft.put(
            RUN_CHANGES,
            draft.read(RUN_CHANGES, [run_date]).unionByName(changes),
            [run_date],
        )

    def fusion_card(self) -> ReportPage:
        """Return the report on the trust function and the evidence for its threshold, initializing it if needed."""
        report = ReportPage(self.folder, "Trust score", "trust_score.md")
        if (
            not self.folder.holds(report.file_name)
            or "## Reason weights" not in report.read()
        ):
            report.record_text("Function and threshold", fusion.TRUST_FUNCTION_DOC)
            report.record_text("Outages and drift", fusion.OUTAGES_AND_DRIFT_DOC)
            report.record_facts("Reason weights", fusion.REASON_WEIGHTS)
        return report

    def tables(self, start: date, end: date) -> dict[str, DataFrame]:
        """Return one snapshot's tables by SQL name for an inclusive date range, with withdrawn alerts split out."""
        if start is None or end is None or start > end:
            raise ValueError(
                "a read of gold needs a date range whose start is not after its end"
            )
        gold = self.pinned()
        fused_alerts = gold.fused_alerts.read(start, end)
        return {
            "quality_incidents": gold.quality_incidents.read(start, end),
            "scored_alerts": gold.scored_alerts.read(start, end),
            "fused_alerts": fused_alerts.filter(~col("withdrawn")).drop("withdrawn"),
            "withdrawn_alerts": fused_alerts.filter("withdrawn").drop("withdrawn"),
        }

    def register_views(self, start: date, end: date) -> None:
        """Register the tables for a date range as temporary views in the current Spark session."""
        for name, df in self.tables(start, end).items():
            df.createOrReplaceTempView(name)

    def sql(
        self, query: str, start: date, end: date, **dimensions: DataFrame
    ) -> DataFrame:
        """Run a single SELECT against the gold tables, limited to the date range regardless of the query's filters.

        The only other tables the query may reference are the named ``dimensions``.
        """
        return run_restricted_query(
            self.folder.spark, query, {**dimensions, **self.tables(start, end)}
        )


def _build_health_overview(
    snapshot: Edition, days: Collection[str] | None, stations: DataFrame
) -> DataFrame:
    active_alerts = snapshot.read(FUSED_ALERTS, days).filter(~col("withdrawn"))
    return serving.health_overview(
        snapshot.read(INCIDENTS, days), active_alerts, stations
    )


def _update_rank_index(draft: Draft, alerts: DataFrame) -> None:
    """Update the rank index for the dates rewritten in a draft, skipping alerts already ranked by a model."""
    changed_days = draft.changed_since(draft.base, SCORED_ALERTS)
    is_ranked = "alert_rank" in alerts.columns
    months = get_month_partitions(changed_days)
    if changed_days and (draft.paths(RANK_KEYS, months) or not is_ranked):
        unchanged_df = draft.read(RANK_KEYS, months).filter(
            ~SCORED_ALERTS.key().isin(changed_days)
        )
        updated_df = (
            draft.read(SCORED_ALERTS, changed_days)
            .filter("alert_rank IS NULL")
            .select(*unchanged_df.columns)
        )
        draft.put(RANK_KEYS, unchanged_df.union(updated_df), months)


def _with_ranks(alerts: DataFrame, snapshot: Edition) -> DataFrame:
    """Fill null ``alert_rank`` values from the rank index. The optimizer drops the join if the column is unused."""
    ranks = compute_global_ranks(
        alerts.filter("alert_rank IS NULL"), snapshot.read(RANK_KEYS)
    )
    ranks = ranks.groupBy(*SCOPED_DAY_KEYS).agg(F.min("alert_rank").alias("resolved"))
    ranked_df = alerts.join(ranks, SCOPED_DAY_KEYS, "left").withColumn(
        "alert_rank", coalesce("alert_rank", "resolved")
    )
    return ranked_df.select(*alerts.columns)
