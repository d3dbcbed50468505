"""Command-line interface: ``python -m airtrust <command> --data <folder> --zones <folder> ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airtrust.functions.archive_keys import KEY_PREFIX
from airtrust.functions.dates import in_date_range
from airtrust.models.ensemble import EnsembleSettings
from airtrust.models.forest import ForestSettings
from airtrust.operators.evaluation import detector_agreement, quality_model_gate
from airtrust.operators.reviews import quarantine_review_status
from airtrust.plans import audit, intake, scheduled_run, training
from airtrust.plans.analysis import Layers, event_features
from airtrust.plans.scheduled_run import RunSettings, Zones, analyse_silver
from airtrust.queries import (
    evaluation,
    events,
    health,
    ingestion,
    streams,
    trust,
    upkeep,
)
from airtrust.scale.scratch import materialize
from airtrust.session import build_session
from airtrust.sources import bronze_sql
from airtrust.sources.files import Folder
from airtrust.sources.inputs import DELIVERY_TABLES, Inputs
from airtrust.sources.silver import FILE_BYTES
from airtrust.streaming import files, pollution, sensors

_ZONES = ("bronze", "silver", "gold", "models")

QUERIES = {
    name: function
    for module in (ingestion, health, events, trust, upkeep, evaluation, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS: dict[str, Callable[[Inputs, Folder], DataFrame]] = {
    "counters": lambda inputs, state: sensors.update_station_day_counters(
        inputs.stream("measurements"), state
    ),
    "stuck": lambda inputs, state: sensors.update_stuck_sensors(
        inputs.stream("measurements"), state
    ),
    "sessions": lambda inputs, state: sensors.update_reporting_sessions(
        inputs.stream("measurements"), state
    ),
    "deliveries": lambda inputs, state: files.update_delivery_ledger(
        inputs.stream("fetch_log"), inputs.table("stations"), state
    ),
    "regions": lambda inputs, state: pollution.update_regional_windows(
        inputs.stream("measurements"), inputs.table("stations"), state
    ),
    "alerts": lambda inputs, state: pollution.update_fused_station_alerts(
        inputs.stream("measurements"),
        inputs.table("fetch_log"),
        inputs.table("stations"),
        state,
    ),
}


class Commands:
    """CLI commands, one per public method. Parameters become options, and the result is displayed or written."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self._spark, self._folders = spark, args

    @property
    def _inputs(self) -> Inputs:
        if not self._folders.data:
            raise SystemExit("this command needs --data")
        return Inputs(self._spark, self._folders.data)

    @property
    def _zones(self) -> Zones:
        overrides = {name: getattr(self._folders, name) for name in _ZONES}
        if not self._folders.zones and not all(overrides.values()):
            raise SystemExit(
                "this command needs --zones, or else all of --bronze, --silver, --gold and --models"
            )
        return Zones.at(
            self._spark,
            *(
                path or f"{self._folders.zones}/{name}"
                for name, path in overrides.items()
            ),
        )

    @property
    def _dimensions(self) -> dict[str, DataFrame]:
        return (
            {"stations": self._inputs.table("stations")} if self._folders.data else {}
        )

    def _analysis(self, start: date | None, end: date | None) -> Layers:
        return analyse_silver(
            self._inputs,
            self._zones,
            RunSettings(days=(start or date.min, end or date.max)),
        )

    def _metrics(self, start: date | None, end: date | None) -> DataFrame:
        return materialize(
            self._analysis(start, end).metrics.filter(
                in_date_range(col("local_date"), start, end)
            )
        )

    def _features(self, start: date | None, end: date | None) -> DataFrame:
        analysis = self._analysis(start, end)
        return event_features(analysis.level_history, analysis.stations, start, end)

    def backfill(self) -> None:
        """Load the measurements table into silver, overwriting the location-days it contains."""
        self._zones.silver.replace_days(self._inputs.table("measurements"))

    def ingest(
        self, start: date, end: date, locations: Sequence[int] | None = None
    ) -> DataFrame:
        """Ingest archive files in a date range into bronze, for the given locations or for all stations."""
        archive_df = self._inputs.table("archive_files")
        return self._zones.bronze.ingest(
            archive_df, locations or self._inputs.table("stations"), start, end
        )

    def crawl(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Crawl the bronze files and catalogue their schemas."""
        bronze = self._zones.bronze
        bronze.crawl(bronze.scan(start=start, end=end))
        return bronze.structures()

    def sync(self, source: str) -> DataFrame:
        """Load a folder of gzip files in the archive layout into bronze and silver, and report each file's status."""
        zones = self._zones
        unit_factors_df = self._inputs.table("unit_factors")
        return intake.sync_folder(
            Folder(self._spark, source), unit_factors_df, zones.bronze, zones.silver
        )

    def run(
        self,
        start: date = date.min,
        end: date = date.max,
        deliveries: Sequence[str] = DELIVERY_TABLES[:1],
        use_models: bool = False,
        saved_models: bool = False,
        check_raw_files: bool = False,
        all_signals: bool = False,
        seed: int = 0,
    ) -> DataFrame:
        """Run the full pipeline from archive files to gold, for all dates or a range, and report alert changes."""
        forest_settings = ForestSettings(seed=seed)
        settings = RunSettings(
            use_models=use_models or saved_models,
            refit=not saved_models,
            all_signals=all_signals,
            days=(start, end),
            deliveries=deliveries,
            health_forest=forest_settings,
            ensemble=EnsembleSettings(forest_settings),
        )
        job = (
            scheduled_run.run_with_conformance
            if check_raw_files
            else scheduled_run.refresh
        )
        return job(self._inputs, self._zones, settings)

    def advance(
        self,
        run_date: date,
        deliveries: Sequence[str] = DELIVERY_TABLES[:1],
        all_signals: bool = False,
    ) -> DataFrame:
        """Ingest new files, incrementally update the affected dates in gold, and log and report the changes."""
        settings = RunSettings(deliveries=deliveries, all_signals=all_signals)
        return scheduled_run.advance(
            self._inputs, self._zones, None, run_date, settings
        )

    def reconform(self, all_signals: bool = False) -> DataFrame:
        """Reprocess the bronze files affected by a change to unit_factors and update gold."""
        unit_factors_df = self._inputs.table("unit_factors")
        return scheduled_run.reconform(
            self._inputs,
            self._zones,
            unit_factors_df,
            RunSettings(all_signals=all_signals),
        )

    def audit(self, source: str, report: str) -> DataFrame:
        """Compare bronze with a source folder byte for byte, save all results, and show the mismatched files."""
        folders = (
            Folder(self._spark, source),
            self._zones.bronze.folder,
            Folder(self._spark, report),
        )
        return audit.audit_folders(*folders, KEY_PREFIX).files.filter(
            "verdict <> 'identical'"
        )

    def compact(
        self, start: date, end: date, file_bytes: int = FILE_BYTES
    ) -> DataFrame:
        """Compact the silver files in a date range to a target size and list the resulting files."""
        silver = replace(self._zones.silver, file_bytes=file_bytes)
        silver.compact(start, end)
        return silver.files(start, end)

    def superseded(self, keep: int = 2) -> DataFrame:
        """List folders not referenced by the latest editions (snapshots), for a retention job. Nothing is deleted."""
        return self._spark.createDataFrame(
            [(path,) for path in self._zones.superseded(keep)], "path string"
        )

    def reviews(self, start: date, end: date) -> DataFrame:
        """Show the review status of each quarantined gold alert in a date range."""
        tables = self._inputs.table("alert_reviews"), self._inputs.table("stations")
        return quarantine_review_status(
            self._zones.gold.standing_alerts(start, end), *tables
        )

    def calibrate(self, start: date) -> DataFrame:
        """Tune the quarantine threshold on alerts before a date, validate it on the rest, and save both to gold."""
        return training.calibrate_fusion(
            analyse_silver(self._inputs, self._zones), self._zones.gold, start
        )

    def fit_health(
        self, start: date | None = None, end: date | None = None, seed: int = 0
    ) -> DataFrame:
        """Fit and save the health model on a date range of silver, and report its go/no-go test result."""
        metrics_df = self._metrics(start, end)
        model_folder = self._zones.health_model
        model = training.fit_health_model(
            metrics_df, model_folder, ForestSettings(seed=seed)
        )
        return model.card(model_folder).record_report(
            "Go/no-go test", quality_model_gate(model.score(metrics_df))
        )

    def score_health(self, start: date, end: date | None = None) -> DataFrame:
        """Score a date range of silver with the saved health model."""
        return training.score_health(
            self._metrics(start, end), self._zones.health_model
        )

    def fit_events(
        self, start: date | None = None, end: date | None = None, seed: int = 0
    ) -> DataFrame:
        """Fit and save the event detectors on a date range of silver, and report their agreement rate."""
        settings = EnsembleSettings(ForestSettings(seed=seed))
        model_folder = self._zones.event_detectors
        return detector_agreement(
            training.fit_event_detectors(
                self._features(start, end), model_folder, settings
            )
        )

    def score_events(self, start: date, end: date | None = None) -> DataFrame:
        """Score a date range of silver with the saved event detectors."""
        return training.score_events(
            self._features(start, end), self._zones.event_detectors
        )

    def slice(
        self,
        locations: Sequence[int] | None = None,
        start: date | None = None,
        end: date | None = None,
    ) -> DataFrame:
        """Read silver filtered by location or date range; unfiltered reads are rejected."""
        return self._zones.silver.read_slice(locations, start, end)

    def sql(
        self, statement: str, start: date, end: date, edition: int | None = None
    ) -> DataFrame:
        """Run a SELECT on the gold tables within a date range; with --data, the stations table is also available."""
        return replace(self._zones.gold, number=edition).sql(
            statement, start, end, **self._dimensions
        )

    def raw_sql(
        self,
        statement: str,
        locations: Sequence[int] | None = None,
        months: Sequence[date] | None = None,
    ) -> DataFrame:
        """Run a SELECT on the raw lines in the bronze table, filtered by location, month or both."""
        return bronze_sql.sql(
            self._zones.bronze,
            statement,
            bronze_sql.Bounds(locations, months),
            **self._dimensions,
        )

    def follow_bronze(self) -> None:
        """Stream the files added under archive keys in bronze since the last run into silver."""
        zones = self._zones
        files.stream_folder_to_silver(
            zones.bronze.folder, self._inputs.table("unit_factors"), zones.silver
        )

    def follow_files(self) -> None:
        """Stream the archive files added since the last run directly into silver, bypassing bronze."""
        inputs = self._inputs
        files.files_to_silver(
            inputs.stream("archive_files"),
            inputs.table("unit_factors"),
            self._zones.silver,
        )

    def follow(self, view: str, state: str) -> DataFrame:
        """Update a streaming view with the data that has arrived since the last run."""
        return STREAMS[view](self._inputs, Folder(self._spark, state))

    def query(self, name: str) -> DataFrame:
        """Run a predefined query on the input tables."""
        return QUERIES[name](self._spark, self._inputs.folder)


_OPTIONS = {
    "start": {"type": date.fromisoformat, "help": "first day, as YYYY-MM-DD"},
    "end": {"type": date.fromisoformat, "help": "last day, inclusive"},
    "run_date": {
        "type": date.fromisoformat,
        "help": "the day under which the changes are logged",
    },
    "months": {
        "type": lambda month: date.fromisoformat(f"{month}-01"),
        "nargs": "+",
        "help": "as YYYY-MM",
    },
    "all_signals": {
        "action": "store_true",
        "help": "also hold alerts for regional outages and drift",
    },
    "edition": {"type": int, "help": "read gold as this edition left it"},
    "keep": {"type": int, "help": "how many of the newest editions must stay readable"},
    "file_bytes": {"type": int, "help": "target size of a file"},
    "report": {"help": "new folder for the verdicts"},
    "locations": {"type": int, "nargs": "+", "help": "location ids"},
    "seed": {"type": int, "help": "seed of the forests"},
    "use_models": {
        "action": "store_true",
        "help": "fit and use the learned models beside the rules",
    },
    "saved_models": {
        "action": "store_true",
        "help": "use the newest saved models, and fit nothing",
    },
    "check_raw_files": {
        "action": "store_true",
        "help": "also hold alerts for faults in raw files, and report those",
    },
    "deliveries": {
        "choices": DELIVERY_TABLES,
        "nargs": "*",
        "help": "the archive's tables to take in; none after a sync",
    },
    "source": {"help": "folder that holds records/csv.gz"},
    "statement": {"help": "one SELECT statement"},
    "view": {"choices": list(STREAMS)},
    "state": {"help": "folder for the view's checkpoint and tables"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}


def _parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--data", help="folder of the input tables")
    common_parser.add_argument(
        "--zones", help="folder that holds bronze, silver, gold and models"
    )
    for zone in _ZONES:
        common_parser.add_argument(f"--{zone}", help=f"a separate folder for {zone}")
    common_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )

    parser = argparse.ArgumentParser(
        prog="airtrust", description="Trust-aware air-quality alerts on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, method in vars(Commands).items():
        if name.startswith("_"):
            continue
        doc = method.__doc__
        subparser = subparsers.add_parser(
            name.replace("_", "-"), parents=[common_parser], help=doc, description=doc
        )
        options = list(inspect.signature(method).parameters.values())[1:]
        for option in options:
            kwargs = (
                {"required": True}
                if option.default is option.empty
                else {"default": option.default}
            )
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}", **kwargs, **_OPTIONS[option.name]
            )
        subparser.set_defaults(
            method=method, options=[option.name for option in options]
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    args = _parser().parse_args(argv)
    commands = Commands(spark or build_session(), args)
    result_df = args.method(
        commands, **{name: getattr(args, name) for name in args.options}
    )
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(truncate=False)
