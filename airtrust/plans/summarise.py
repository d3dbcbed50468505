"""Incrementally update the stored summaries from silver and the fetch log, processing only what has changed."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count_if,
    expr,
    lit,
    pmod,
    struct,
    unix_date,
    xxhash64,
)

from airtrust.functions.dates import SECONDS_PER_DAY, utc_date
from airtrust.functions.expressions import alias_columns
from airtrust.operators.delivery import compact_fetch_log, append_publication_fetches
from airtrust.operators.readings import count_readings, timed_readings
from airtrust.operators.stuck import partial_runs
from airtrust.plans.station_changes import update_drift
from airtrust.scale.day_sets import DaySet
from airtrust.scale.joins import materialize_lookup
from airtrust.scale.ordering import repartition_by_keys, task_rows
from airtrust.scale.parallel import run_concurrently
from airtrust.scale.scratch import materialize
from airtrust.schema import FILE_KEYS, LOCATION_DAY_KEYS, SENSOR_KEYS
from airtrust.sources.digests import location_months
from airtrust.sources.editions import Draft, SnapshotStore
from airtrust.sources.files import Folder
from airtrust.sources.focus import Focus
from airtrust.sources.inputs import SCHEMAS, Inputs
from airtrust.sources.silver import SilverZone
from airtrust.sources.summaries import (
    CADENCES,
    COUNTERS,
    FETCHES,
    HEADERS,
    LAST_LEVELS,
    OPEN_RUNS,
    PIECES,
    SPANS,
    STATIONS,
    Summaries,
)
from airtrust.sources.table import AppendOnlyTable, create_empty_df

_SPAN_KEYS = [*SENSOR_KEYS, "local_date", "utc_date"]
_SENSOR_UTC_DAY = [*SENSOR_KEYS, "utc_date"]
_LOAD_AGGREGATES = ["max(busiest)", "max(size)", "sum(size)", "any(reread)"]


def summary_editions(silver: SilverZone) -> SnapshotStore:
    return SnapshotStore(silver.folder / "summaries")


def summarise(
    inputs: Inputs,
    silver: SilverZone,
    publications: AppendOnlyTable,
    with_drift: bool = False,
) -> Summaries:
    """Commit the changes in silver, the fetch log, ``publications`` and the stations as a single snapshot.

    An interrupted call leaves the previous snapshot intact. Nothing is written if there are no changes.
    """
    draft = summary_editions(silver).open().draft()
    draft.notes.setdefault("origin", uuid.uuid4().hex)
    silver.recover()
    steps = [
        lambda: _update_readings(draft, silver),
        lambda: _update_fetches(draft, inputs, publications),
        lambda: draft.replace_changed(
            STATIONS, inputs.table("stations"), ["location_id"]
        ),
        *([lambda: update_drift(draft, silver)] if with_drift else []),
    ]
    run_concurrently(inputs.spark, *steps)
    return Summaries(draft.commit())


def _with_utc_date(readings: DataFrame) -> DataFrame:
    return readings.withColumn("utc_date", utc_date("datetime_utc"))


def _update_readings(draft: Draft, silver: SilverZone) -> None:
    last_applied, draft.notes["readings"] = (
        draft.notes.get("readings", 0),
        silver.last_change,
    )
    if last_applied == draft.notes["readings"]:
        return
    changed_keys = silver.changes(last_applied).select(*LOCATION_DAY_KEYS)
    days = COUNTERS.keys_of(changed_keys)
    readings = _with_utc_date(silver.read_changed(last_applied))
    time_bounds = alias_columns(
        first_time="min(datetime_utc)", last_time="max(datetime_utc)"
    )
    reading_counts = count_readings(readings, ["utc_date"], *time_bounds).hint(
        "rebalance", "local_date"
    )
    replaced_days = DaySet.of(changed_keys)
    stored_counters = draft.read(COUNTERS, days)
    draft.amend(COUNTERS, replaced_days.outside(stored_counters), reading_counts, days)
    counters = draft.read(COUNTERS, days)
    new_counters = replaced_days.inside(counters) if last_applied else counters
    old_counters = replaced_days.inside(stored_counters)
    affected_months = (
        location_months(changed_keys, "local_date") if last_applied else None
    )
    run_concurrently(
        silver.folder.spark,
        lambda: CADENCES.update(draft, counters, "local_date", days, affected_months),
        lambda: LAST_LEVELS.update(
            draft, counters, "local_date", days, affected_months
        ),
        lambda: _update_runs(
            draft,
            silver,
            replaced_days,
            readings,
            _sensor_spans(new_counters),
            _sensor_spans(old_counters),
        ),
    )


def _sensor_spans(counters: DataFrame) -> DataFrame:
    return counters.dropna(subset=_SPAN_KEYS).select(*SPANS.struct.names)


def _group_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Assign the same group ID (``tangle``) to directly or transitively overlapping spans, per sensor and UTC day."""
    window = Window.partitionBy(*_SENSOR_UTC_DAY).orderBy(
        "first_time", "last_time", "local_date"
    )
    prev_max_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_group = expr("(first_time <= reach) IS NOT TRUE")
    return (
        spans.withColumn("reach", prev_max_end)
        .withColumn("tangle", count_if(is_new_group).over(window))
        .drop("reach")
    )


def _update_runs(
    draft: Draft,
    silver: SilverZone,
    replaced_days: DaySet,
    readings: DataFrame,
    new_spans: DataFrame,
    old_spans: DataFrame,
) -> None:
    """Recompute the partial runs of the files in ``replaced_days`` from their ``readings`` and new and old spans.

    Runs are detected in timestamp order. A file's partial runs depend only on that file, unless clock skew interleaves
    its readings with those of another file. Only then is the other file reread and the two processed together.
    """
    changed_spans = new_spans.union(old_spans)
    if not (affected_days := SPANS.keys_of(changed_spans)):
        return
    unchanged_spans = replaced_days.outside(draft.read(SPANS, affected_days))
    group_keys = [*_SENSOR_UTC_DAY, "tangle"]
    pending_spans = new_spans.withColumn("changed", lit(True))
    if draft.paths(SPANS, affected_days):
        same_day_spans = DaySet.of(changed_spans, "utc_date").inside(unchanged_spans)
        flagged_spans = same_day_spans.withColumn("changed", lit(False)).unionByName(
            changed_spans.withColumn("changed", lit(True))
        )
        flagged_spans = _group_overlapping_spans(flagged_spans).withColumn(
            "touched", bool_or("changed").over(Window.partitionBy(*group_keys))
        )
        pending_spans = (
            flagged_spans.filter("touched AND NOT changed")
            .select(*pending_spans.columns)
            .union(pending_spans)
        )
    group_window = Window.partitionBy(*group_keys)
    group_columns = {
        "searched_with": F.min("local_date").over(group_window),
        "load": F.sum("readings_received").over(group_window),
    }
    pending_spans = materialize(
        _group_overlapping_spans(pending_spans)
        .withColumns(group_columns)
        .drop("first_time", "last_time", "tangle")
    )

    daily_aggs = alias_columns(
        busiest="max(load)", size="sum(readings_received)", reread="any(NOT changed)"
    )
    max_group_rows, max_day_rows, total_rows, must_reread = (
        pending_spans.groupBy("utc_date")
        .agg(*daily_aggs)
        .selectExpr(*_LOAD_AGGREGATES)
        .first()
    )
    retained_runs = replaced_days.outside(draft.read(PIECES, affected_days))
    if must_reread:
        overlapping_keys = pending_spans.filter("NOT changed").select(*_SPAN_KEYS)
        reread_readings = _with_utc_date(silver.read_days(overlapping_keys))
        overlapping_keys = materialize_lookup(overlapping_keys)
        readings = readings.unionByName(
            reread_readings.join(overlapping_keys, _SPAN_KEYS, "left_semi")
        )
        retained_runs = retained_runs.join(overlapping_keys, _SPAN_KEYS, "left_anti")
    new_runs = _build_partial_runs(
        readings,
        pending_spans.filter("searched_with < local_date"),
        max_group_rows or 0,
        total_rows or 0,
        max_day_rows or 0,
    )

    def write_partial_runs() -> None:
        partitioned_runs = (
            new_runs
            if (max_group_rows or 0) <= task_rows(new_runs.sparkSession)
            else new_runs.hint("rebalance", "utc_date")
        )
        draft.amend(
            PIECES,
            retained_runs,
            partitioned_runs.select(*retained_runs.columns),
            affected_days,
        )
        affected_months = (
            location_months(changed_spans, "utc_date")
            if draft.base.keys(PIECES)
            else None
        )
        OPEN_RUNS.update(
            draft,
            draft.read(PIECES, affected_days),
            "utc_date",
            affected_days,
            affected_months,
        )

    run_concurrently(
        silver.folder.spark,
        write_partial_runs,
        lambda: draft.amend(SPANS, unchanged_spans, new_spans, affected_days),
    )


def _build_partial_runs(
    readings: DataFrame,
    overlapping_spans: DataFrame,
    busiest: int,
    size: int,
    max_day_rows: int = 0,
) -> DataFrame:
    """Build partial runs with one time slice per span, or per group of ``overlapping_spans``, keyed by its start time.

    Unless a sensor-day is too large for one task, each UTC day is hash-partitioned by sensor, with the bucket count
    derived from ``max_day_rows``. Each task then covers only a few days and can write its output without a shuffle.
    """
    grouped = readings.join(
        materialize_lookup(overlapping_spans.select(*_SPAN_KEYS, "searched_with")),
        _SPAN_KEYS,
        "left",
    )
    grouped = grouped.withColumn(
        "searched_with", coalesce("searched_with", "local_date")
    )
    if busiest <= (max_task_rows := task_rows(readings.sparkSession)):
        num_buckets = max_day_rows // max_task_rows + 1
        bucket_id = unix_date("utc_date").cast("bigint") * num_buckets + pmod(
            F.hash(*SENSOR_KEYS), lit(num_buckets)
        )
        repartitioned = repartition_by_keys(
            timed_readings(grouped).withColumn("lot", bucket_id), ["lot"], size
        )
        runs = partial_runs(
            repartitioned, busiest, ["lot", "searched_with"], max_days=1
        )
        day_key = "lot"
    else:
        runs = partial_runs(grouped, busiest, ["searched_with"], max_days=1, size=size)
        day_key = "utc_date"
    runs = runs.withColumn("utc_date", utc_date("start_time"))
    slice_start = F.min("start_time").over(
        Window.partitionBy(*SENSOR_KEYS, day_key, "searched_with")
    )
    slice_offset = pmod("time_slice", lit(SECONDS_PER_DAY * 10**6))
    return runs.withColumn(
        "time_slice", struct(slice_start.alias("start"), slice_offset.alias("part"))
    )


def _update_fetches(
    draft: Draft, inputs: Inputs, publications: AppendOnlyTable
) -> None:
    """Update the fetch summaries from new log files only, as the logs grow by whole files.

    Falls back to a full reload if an already processed file was rewritten or removed.
    """
    log_folders = {
        SCHEMAS["fetch_log"]: inputs.location("fetch_log"),
        publications.schema: publications.folder,
    }
    files_by_schema = {
        schema: _parquet_paths_by_fingerprint(folder)
        for schema, folder in log_folders.items()
    }
    processed_files, current_files = set(draft.notes.get("log_files", ())), set().union(
        *files_by_schema.values()
    )
    if processed_files == current_files:
        return
    draft.notes["log_files"] = sorted(current_files)
    processed_files = processed_files if processed_files <= current_files else set()
    new_logs = (
        _read_files(
            log_folders[schema],
            schema,
            [
                path
                for fingerprint, path in paths.items()
                if fingerprint not in processed_files
            ],
        )
        for schema, paths in files_by_schema.items()
    )
    fetches = materialize(compact_fetch_log(append_publication_fetches(*new_logs)))
    focus = None
    if processed_files:
        focus = Focus(FETCHES.keys_of(fetches))
        fetches = materialize(
            compact_fetch_log(draft.read(FETCHES, focus.days).unionByName(fetches))
        )
    draft.replace_changed(FETCHES, fetches, [*FILE_KEYS, "fetch_id"], focus)
    changed_days = draft.changed_since(draft.base, FETCHES)
    HEADERS.update(
        draft,
        fetches.filter(FETCHES.key().isin(changed_days)),
        "file_date",
        changed_days,
    )


def _parquet_paths_by_fingerprint(table: Folder) -> dict[str, str]:
    """Return a table's file paths, keyed by a hash of path, size and modification time. No file is opened."""
    if not table.exists():
        return {}
    fingerprint = F.hex(xxhash64("path", "length", "modificationTime"))
    return dict(
        table.spark.read.format("binaryFile")
        .load(table.path)
        .select(fingerprint, "path")
        .collect()
    )


def _read_files(table: Folder, schema: str, paths: Sequence[str]) -> DataFrame:
    """Read the given files of a table, including any partition columns encoded in their paths."""
    empty_df = create_empty_df(table.spark, schema)
    if not paths:
        return empty_df
    options = {} if table.is_file() else {"basePath": table.path}
    return (
        table.spark.read.schema(schema)
        .options(**options)
        .parquet(*paths)
        .select(*empty_df.columns)
    )
