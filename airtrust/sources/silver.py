"""Silver zone: all readings in one typed, Snappy-compressed Parquet table, partitioned by date and location bucket.

A partition per location-day would hold only a few dozen rows, so each partition holds a contiguous range of one day's
locations, sized to fill a file of the target size. An update rewrites only the affected partitions and splits those
that exceed the target. When a few rows are added to a large file, they are written to a second file in the same
partition to avoid re-sorting it. A file index locates a location's data without listing directories. Layout::

    measurements/local_date=<day>/location_bucket=<number>/
    index/                    size and location range of each file
    changes/change=<number>/  location-days of each update, with their source bronze file and unit conversion factors
    versions/                 archive versions that have already been processed

Each update is recorded in the change log before it starts and committed to the index when it finishes. If an update
is interrupted, its staged writes are applied and its days are reindexed before the next update starts.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from airtrust.functions.dates import in_date_range
from airtrust.functions.expressions import alias_columns
from airtrust.operators.conform import conform_measurements, conversion_lineage
from airtrust.operators.raw_files import (
    current_versions,
    file_structures,
    raw_rows,
    with_default_delivery,
)
from airtrust.scale.day_sets import DaySet
from airtrust.scale.ordering import task_rows
from airtrust.scale.parallel import run_concurrently
from airtrust.scale.scratch import materialize
from airtrust.scale.skew import salted_join
from airtrust.schema import (
    FILE_KEYS,
    LOCATION_DAY_KEYS,
    SENSOR_KEYS,
    SILVER_SCHEMA,
    VERSION_KEYS,
    VERSION_SCHEMA,
)
from airtrust.sources import location_ranges
from airtrust.sources.editions import Edition, SnapshotStore, get_month_partitions
from airtrust.sources.files import Folder
from airtrust.sources.inputs import to_locations_df
from airtrust.sources.location_ranges import (
    BUCKET_KEYS,
    FILE_INDEX,
    SPLIT_THRESHOLD_RATIO,
)
from airtrust.sources.table import (
    AppendOnlyTable,
    PartitionedTable,
    conform_to_schema,
    create_empty_df,
)

FILE_BYTES = 128 * 2**20

_CHANGES_SCHEMA = (
    "location_id bigint, local_date date, row_count bigint, object_key string, "
    "conversions array<struct<parameter:string, unit_spelling:string, factor:double, lines:bigint>>"
)
# Prior for the bytes-per-row estimate. Measured sizes dominate once the index covers more than _ASSUMED_ROWS rows.
_ASSUMED_ROW_BYTES = 12
_ASSUMED_ROWS = 100_000
# Slices with more locations than this are pruned by min and max location ID only.
_MAX_LISTED_LOCATIONS = 1000
# A bucket is re-sorted once the rows outside its largest file exceed this fraction of that file's row count.
_MAX_SHARE_BESIDE = 0.25


class RowCountMismatchError(RuntimeError):
    """Raised when the silver row count differs from the number of data lines in the merged files."""


@dataclass(frozen=True)
class SilverZone:
    folder: Folder
    file_bytes: int = FILE_BYTES

    @property
    def table(self) -> PartitionedTable:
        """The readings table, including the ``location_bucket`` column."""
        return self._table(None)

    def _table(self, rows_per_file: int | None) -> PartitionedTable:
        schema = f"{SILVER_SCHEMA}, location_bucket int"
        partitions = {name: col(name) for name in BUCKET_KEYS}
        return PartitionedTable(
            self.folder / "measurements",
            schema,
            partitions,
            [*SENSOR_KEYS, "datetime_utc"],
            rows_per_file,
        )

    @property
    def index(self) -> SnapshotStore:
        return SnapshotStore(self.folder / "index")

    @property
    def versions(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.folder / "versions", VERSION_SCHEMA, VERSION_KEYS)

    @property
    def last_change(self) -> int:
        """The latest change ID, used by downstream tables to catch up with silver incrementally."""
        return max(
            (int(name.partition("=")[2]) for name in (self.folder / "changes").names()),
            default=0,
        )

    def changes(self, after: int = 0) -> DataFrame:
        """Return the location-days updated since change ID ``after``, each with its ID in the ``change`` column."""
        return self._noted(after).filter(col("location_id").isNotNull())

    def _noted(self, after: int) -> DataFrame:
        change_log = self.folder / "changes"
        schema = f"{_CHANGES_SCHEMA}, change int"
        if not (
            paths := [
                (change_log / f"change={change_id}").path
                for change_id in range(after + 1, self.last_change + 1)
            ]
        ):
            return create_empty_df(change_log.spark, schema)
        return (
            change_log.spark.read.schema(schema)
            .option("basePath", change_log.path)
            .parquet(*paths)
        )

    def _note(self, days: DataFrame) -> DataFrame:
        last_id = self.last_change
        schema = create_empty_df(self.folder.spark, _CHANGES_SCHEMA).schema
        conform_to_schema(days, schema).write.parquet(
            (self.folder / f"changes/change={last_id + 1}").path
        )
        return self._noted(last_id)

    def lineage(self) -> DataFrame:
        """Return the source ``object_key`` and applied ``conversions`` of each location-day loaded from bronze."""
        completed = self.changes().filter(
            ~col("change").isin(self.recover().notes.get("stopped", []))
        )
        latest = completed.groupBy(*LOCATION_DAY_KEYS).agg(
            F.max("change").alias("change")
        )
        from_files = completed.filter(col("object_key").isNotNull())
        return from_files.join(latest, latest.columns, "left_semi").drop("change")

    def files(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Return the file index for a date range: each file's size, row count, and first and last location."""
        return _read_file_index(self.recover(), start, end)

    def recover(self) -> Edition:
        """Apply the staged writes of any interrupted update and return an index that matches the files on disk."""
        index = self.index.open()
        committed_id = index.notes.get("change", 0)
        last_id = self.last_change
        if committed_id == last_id:
            return index
        self.table.recover()
        dates = materialize(self._noted(committed_id).select("local_date").distinct())
        interrupted_ids = [
            *index.notes.get("stopped", []),
            *range(committed_id + 1, last_id + 1),
        ]
        return self._enter(
            index,
            self.table.read_around(dates),
            dates,
            FILE_INDEX.keys_of(dates),
            stopped=interrupted_ids,
        )

    def _enter(
        self,
        index: Edition,
        written_df: DataFrame,
        replaced_keys: DataFrame,
        months: Collection[str],
        **notes: object,
    ) -> Edition:
        """Commit an update, replacing the index entries matching ``replaced_keys`` with the files of ``written_df``."""
        draft = index.draft()
        if months:
            files = index.read(FILE_INDEX, months).join(
                replaced_keys, replaced_keys.columns, "left_anti"
            )
            files = (
                files.unionByName(location_ranges.build_file_index(written_df))
                if written_df.inputFiles()
                else files
            )
            draft.put(FILE_INDEX, files, months)
        draft.notes.update(notes, change=self.last_change)
        return draft.commit()

    def _rows_per_file(self, index: Edition) -> int:
        """Estimate how many rows fit in a file of the target size, based on the latest month."""
        total_bytes = total_rows = 0
        if latest_month := index.keys(FILE_INDEX)[-1:]:
            total_bytes, total_rows = (
                index.read(FILE_INDEX, latest_month)
                .agg(F.sum("size_bytes"), F.sum("row_count"))
                .first()
            )
        return max(
            self.file_bytes
            * (total_rows + _ASSUMED_ROWS)
            // (total_bytes + _ASSUMED_ROWS * _ASSUMED_ROW_BYTES),
            1,
        )

    def replace_days(self, df: DataFrame, days: DataFrame | None = None) -> DataFrame:
        """Overwrite whole location-days: those in ``days`` (which needs a ``row_count``), or by default those in ``df``.

        Returns the written partitions, read back from storage.
        """
        index = self.recover()
        days = self._note(
            _count_rows_by(df, LOCATION_DAY_KEYS) if days is None else days
        ).select(*LOCATION_DAY_KEYS, "row_count")
        table = self._table(self._rows_per_file(index))
        added_rows = dict(days.groupBy("local_date").sum("row_count").collect())
        files = index.read(FILE_INDEX, get_month_partitions(added_rows))

        bucketed_days = location_ranges.assign_buckets(days, files)
        buckets = bucketed_days.select(*BUCKET_KEYS).distinct()
        bucket_files = defaultdict(dict)
        affected_files = files.join(buckets, BUCKET_KEYS, "left_semi")
        for day, bucket, file_name, row_count in affected_files.select(
            *BUCKET_KEYS, "file_name", "row_count"
        ).collect():
            bucket_files[day, bucket][
                f"{_partition_path(day, bucket)}/{file_name}"
            ] = row_count
        affected_partitions = {_partition_path(*bucket) for bucket in bucket_files}
        reusable_files = {
            _find_reusable_file(table, counts, added_rows[day])
            for (day, _), counts in bucket_files.items()
        } - {None}
        retained_df = table.read_named(
            set().union(*bucket_files.values()) - reusable_files
            if reusable_files
            else affected_partitions
        )
        presorted_df = None
        if affected_partitions:
            replaced_days = DaySet.of(days)
            retained_df = replaced_days.outside(retained_df)
            presorted_df = (
                replaced_days.outside(table.read_named(reusable_files))
                if reusable_files
                else None
            )
        df = (
            conform_to_schema(df, retained_df.schema)
            .union(retained_df)
            .drop("location_bucket")
        )
        bucketed_days = bucketed_days.fillna({"location_bucket": 0})

        # Skip bucket planning when every day has a single bucket both before and after the update.
        max_bucket_rows = max(
            [
                0,
                *added_rows.values(),
                *(
                    sum(counts.values()) + added_rows[day]
                    for (day, _), counts in bucket_files.items()
                ),
            ]
        )
        if max_bucket_rows < SPLIT_THRESHOLD_RATIO * table.rows_per_file and not any(
            bucket for _, bucket in bucket_files
        ):
            # Avoid a literal: Spark drops the pre-write sort when a partition column is constant.
            df = df.withColumn("location_bucket", F.hash("local_date").bitwiseAND(0))
        else:
            sizes = bucketed_days.unionByName(
                _count_rows_by(retained_df, [*LOCATION_DAY_KEYS, "location_bucket"])
            )
            df = _rebucket_rows(df, sizes, files, table.rows_per_file)
        written_df = table.read_named(
            table.rewrite(df, affected_partitions, presorted_df)
        )
        self._enter(index, written_df, buckets, get_month_partitions(added_rows))
        return written_df

    def compact(self, start: date, end: date) -> list[date]:
        """Rebucket the days in a range whose files are far from the target size, and return them. Data is unchanged.

        Updates never merge buckets, so run this after corrections have removed many rows or the target size changes.
        """
        index = self.recover()
        table = self._table(self._rows_per_file(index))
        files = _read_file_index(index, start, end)
        fill_ratio = f"sum(row_count) / {table.rows_per_file}"
        buckets = files.groupBy(*BUCKET_KEYS).agg(
            *alias_columns(
                load=fill_ratio, shared="min(first_location) < max(last_location)"
            )
        )
        needs_compaction = (
            "count(*) > 2 * greatest(sum(load), 0.5) OR bool_or(shared AND load > 4)"
        )
        dates = (
            buckets.groupBy("local_date")
            .agg(*alias_columns(ill_cut=needs_compaction))
            .filter("ill_cut")
        )
        affected_buckets = (
            buckets.join(dates, "local_date", "left_semi")
            .select(*BUCKET_KEYS)
            .collect()
        )
        if not affected_buckets:
            return []

        dates = self._note(dates).select("local_date")
        affected_partitions = {_partition_path(*bucket) for bucket in affected_buckets}
        df = table.read_named(affected_partitions).drop("location_bucket")
        sizes = _count_rows_by(df, LOCATION_DAY_KEYS).withColumn(
            "location_bucket", lit(0)
        )
        written_partitions = table.rewrite(
            _rebucket_rows(df, sizes, files.limit(0), table.rows_per_file),
            affected_partitions,
        )
        days = sorted({day for day, _ in affected_buckets})
        self._enter(
            index,
            table.read_named(written_partitions),
            dates,
            get_month_partitions(days),
        )
        return days

    def merge_files(self, files: DataFrame, unit_factors: DataFrame) -> None:
        """Conform files (one per location-day), overwrite their location-days, and reconcile the row counts.

        A file with no data lines clears its day. An unreadable file (null body) leaves its day unchanged.
        Files that carry their bronze ``object_key`` can be reprocessed when the unit factors change.
        """
        files = files.filter(col("body").isNotNull()).select(
            *FILE_KEYS, "body", *{"object_key"} & set(files.columns)
        )
        file_stats = (
            file_structures(files)
            .drop("column_names")
            .withColumnRenamed("file_date", "local_date")
        )
        line_counts, conformed_df = run_concurrently(
            self.folder.spark,
            lambda: materialize(file_stats),
            lambda: materialize(
                conform_measurements(
                    raw_rows(files), unit_factors, "unit_spelling", "factor"
                )
            ),
        )
        written_df = self.replace_days(
            conformed_df,
            line_counts.join(
                conversion_lineage(conformed_df), LOCATION_DAY_KEYS, "left"
            ),
        )

        written_counts = written_df.groupBy(*LOCATION_DAY_KEYS).count()
        mismatches = line_counts.join(written_counts, LOCATION_DAY_KEYS, "left").filter(
            coalesce("count", lit(0)) != col("row_count")
        )
        if example := mismatches.first():
            raise RowCountMismatchError(
                f"data lines and stored rows differ, for example in {example.asDict()}"
            )

    def newer_versions(self, archive: DataFrame) -> DataFrame:
        """Return the current version of each file in ``archive``, unless it or a newer version is already merged."""
        candidates = with_default_delivery(archive).select(
            *VERSION_KEYS, *FILE_KEYS, "published_at"
        )
        merged = self.versions.near(candidates).join(candidates, FILE_KEYS, "left_semi")
        return self.versions.unknown(current_versions(candidates.unionByName(merged)))

    def history(self) -> DataFrame:
        """Return all readings, for jobs that evaluate a day against its full history. Other jobs should read a slice."""
        self.recover()
        return self.table.read().drop("location_bucket")

    def read_days(self, days: DataFrame) -> DataFrame:
        """Read the location-days in a materialized DataFrame, scanning only their partitions."""
        days = days.select(*LOCATION_DAY_KEYS)
        files = self.recover().read(FILE_INDEX, FILE_INDEX.keys_of(days))
        return DaySet.of(days).inside(
            self._read_buckets(location_ranges.assign_buckets(days, files))
        )

    def read_changed(self, after: int) -> DataFrame:
        """Read the location-days replaced since change ID ``after``, or the full history if ``after`` is 0."""
        return self.read_days(self.changes(after)) if after else self.history()

    def read_slice(
        self,
        locations: DataFrame | Sequence[int] | None = None,
        start: date | None = None,
        end: date | None = None,
    ) -> DataFrame:
        """Read the given locations and date range, pruning partitions that cannot contain them.

        Files are sorted by location, so Parquet statistics skip most of each file. This method is read-only:
        while an update is uncommitted, it bypasses the index instead of running recovery.
        """
        if locations is None and (start is None or end is None):
            raise ValueError(
                "a read of silver must name its locations or both ends of a date range"
            )
        if locations is None:
            return self.table.read(start, end).drop("location_bucket")
        locations_df = (
            to_locations_df(self.folder.spark, locations).select("location_id").dropna()
        )
        ids = [location for (location,) in locations_df.take(_MAX_LISTED_LOCATIONS + 1)]
        if not ids:
            return create_empty_df(self.folder.spark, SILVER_SCHEMA)
        ranges = [(location, location) for location in ids]
        location_filter = col("location_id").isin(ids)
        if len(ids) > _MAX_LISTED_LOCATIONS:
            ranges = [
                tuple(
                    locations_df.agg(F.min("location_id"), F.max("location_id")).first()
                )
            ]
            location_filter = col("location_id").between(*ranges[0])

        index = self.index.open()
        if index.notes.get("change", 0) == self.last_change:
            df = self._read_buckets(
                location_ranges.find_overlapping_files(
                    _read_file_index(index, start, end), ranges
                )
            )
        else:
            df = self.table.read(start, end).drop("location_bucket")
        return df.filter(location_filter).join(locations_df, "location_id", "left_semi")

    def _read_buckets(self, buckets: DataFrame) -> DataFrame:
        """Read the given buckets. Collects about one path per file, which the driver needs to plan the scan anyway."""
        paths = [
            _partition_path(*bucket)
            for bucket in buckets.select(*BUCKET_KEYS).dropna().distinct().collect()
        ]
        return self.table.read_named(paths).drop("location_bucket")


def _partition_path(day: date, bucket: int) -> str:
    return f"local_date={day}/location_bucket={bucket}"


def _find_reusable_file(
    table: PartitionedTable, sizes: Mapping[str, int], added_rows: int
) -> str | None:
    """Return the file that still holds most of a bucket after adding ``added_rows``, unless it is cheap to re-sort."""
    largest_file = max(sizes, key=sizes.get)
    total_rows = sum(sizes.values()) + added_rows
    is_dominant = (
        total_rows - sizes[largest_file] <= _MAX_SHARE_BESIDE * sizes[largest_file]
    )
    is_large = sizes[largest_file] >= _MAX_SHARE_BESIDE * task_rows(table.folder.spark)
    return (
        largest_file
        if is_dominant
        and is_large
        and total_rows < SPLIT_THRESHOLD_RATIO * table.rows_per_file
        else None
    )


def _count_rows_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias("row_count"))


def _read_file_index(index: Edition, start: date | None, end: date | None) -> DataFrame:
    return index.read(FILE_INDEX, index.keys(FILE_INDEX, start, end)).filter(
        in_date_range(col("local_date"), start, end)
    )


def _rebucket_rows(
    df: DataFrame, sizes: DataFrame, taken: DataFrame, rows_per_file: int
) -> DataFrame:
    bucket_plan = materialize(
        location_ranges.split_oversized_buckets(
            materialize(sizes), taken, rows_per_file
        )
    )
    counts = bucket_plan.withColumnRenamed("row_count", "count")
    salt_columns = ["sensor_id", "datetime_utc", "value"]
    return salted_join(
        df, bucket_plan.drop("row_count"), LOCATION_DAY_KEYS, salt_columns, sizes=counts
    )
