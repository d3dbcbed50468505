"""Plain Parquet tables that recover from interrupted updates and can be queried by any Parquet reader."""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    lit,
    regexp_substr,
    replace,
    xxhash64,
)
from pyspark.sql.types import StructType

from airtrust.scale.joins import join_null_safe
from airtrust.scale.ordering import estimate_sort_tasks, task_rows
from airtrust.scale.parallel import run_concurrently, get_parallelism
from airtrust.scale.scratch import materialize
from airtrust.sources.files import Folder

_READY_MARKER = "ready"
_DONE_MARKER = "done"
# Writes stream their rows, so a file can hold this multiple of the per-task row limit.
_FILE_ROWS_FACTOR = 25
# A few large partitions hash unevenly. Extra tasks make it less likely that two share a task and spill its sort.
_TASKS_PER_SORT = 4
# Up to this many tasks, Spark streams rows straight to shuffle files. Above it, Spark sorts them first and may spill.
_MAX_STREAMED_TASKS = 200
# Concurrent output writers let a task write several partitions without sorting its rows by partition.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, filling those missing from ``df`` with nulls."""
    source_exprs = dict.fromkeys(schema.names, "NULL") | {
        name: name for name in df.columns
    }
    types = {column.name: column.dataType.simpleString() for column in schema}
    return df.selectExpr(
        *[
            f"CAST({source_exprs[name]} AS {data_type}) AS {name}"
            for name, data_type in types.items()
        ]
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as empty."""
    return conform_to_schema(
        spark.range(0).drop("id").limit(0), StructType.fromDDL(schema)
    )


def repartition_for_write(
    df: DataFrame,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    row_counts: Collection[int],
    rows_per_file: int | None = None,
    partition_hashes: Sequence[int] = (),
) -> DataFrame:
    """Repartition and sort so that each table partition becomes one file, or several if ``row_counts`` shows it is large.

    Given ``partition_hashes`` (the ``mark`` column of :func:`count_partition_rows`), large partitions get exactly one
    task each, unless there are too many of them.
    """
    rows_per_file = rows_per_file or _FILE_ROWS_FACTOR * task_rows(df.sparkSession)
    num_files = math.ceil(sum(row_counts) / rows_per_file)
    sort_columns = [*partition_by, *sort_by]
    if max(row_counts, default=0) <= 2 * rows_per_file:
        num_sorts = min(
            estimate_sort_tasks(df.sparkSession, sum(row_counts)), len(row_counts)
        )
        num_tasks = max(
            get_parallelism(df.sparkSession), num_files, _TASKS_PER_SORT * num_sorts
        )
        if (
            1
            < len(partition_hashes)
            <= min(_TASKS_PER_SORT * num_sorts, _MAX_STREAMED_TASKS)
        ):
            task_id = (
                array_position(
                    lit(list(partition_hashes)).cast("array<bigint>"),
                    xxhash64(*partition_by),
                )
                - 1
            )
            return df.repartitionById(
                len(partition_hashes), task_id.cast("int")
            ).sortWithinPartitions(*sort_columns)
        return df.repartition(num_tasks, *partition_by).sortWithinPartitions(
            *sort_columns
        )
    return df.repartitionByRange(num_files, *sort_columns).sortWithinPartitions(
        *sort_columns
    )


def count_partition_rows(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Return each partition's row ``count`` and a hash of its key, ``mark``, for fast lookups."""
    return df.groupBy(*partition_by).count().withColumn("mark", xxhash64(*partition_by))


def _clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides, so that they do not affect concurrent jobs."""
    session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


@dataclass(eq=False)
class PartitionedTable:
    """A table with Hive-style ``column=value`` partitions. Supports one writer at a time.

    ``partitions`` maps each partition column (a date or an integer) to the expression that derives it from the
    columns of ``schema``. Write methods evaluate their input more than once, so pass materialized DataFrames.
    """

    folder: Folder
    schema: str
    partitions: Mapping[str, Column]
    sort_by: Sequence[str]
    rows_per_file: int | None = None

    @cached_property
    def _struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @cached_property
    def _empty(self) -> DataFrame:
        return create_empty_df(self.folder.spark, self.schema).withColumns(
            dict(self.partitions)
        )

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read the rows whose first partition column, a date, is in the range, without listing other partitions' files."""
        date_column = next(iter(self.partitions))
        names = self.top_folders()
        names = [
            name for name in names if start is None or name >= f"{date_column}={start}"
        ]
        names = [
            name for name in names if end is None or name <= f"{date_column}={end}"
        ]
        return self.read_named(names)

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Run recovery and read the top-level partitions that ``keys`` fall in, for a job about to update them."""
        self.recover()
        name, expression = next(iter(self.partitions.items()))
        requested = {
            f"{name}={value}"
            for (value,) in keys.select(expression.cast("string")).distinct().collect()
        }
        return self._scan(requested.intersection(self.top_folders())).select(
            *self._struct.names
        )

    def read_named(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partition directories, which must exist."""
        return self._scan(partitions).select(*self._struct.names)

    def is_empty(self) -> bool:
        return not self.top_folders()

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``.

        The result does not depend on existing data, so an interrupted call can simply be retried.
        """
        self.recover()
        self._write(self._laid_out(df), set())

    def upsert(
        self, df: DataFrame, keys: Sequence[str], replaced_keys: DataFrame | None = None
    ) -> None:
        """Replace the existing rows that match ``replaced_keys`` (by default ``df``) on ``keys`` with ``df``.

        The keys must determine the partition. Only the affected partitions are rewritten. Their new content
        is staged first, so the other rows in those partitions are not lost if the write is interrupted.
        """
        self.recover()
        if self.is_empty():
            self._write(self._laid_out(df), set())
            return
        replaced_keys = (df if replaced_keys is None else replaced_keys).select(*keys)
        if affected_partitions := self._partitions_of(replaced_keys):
            existing_partitions = [
                name for name in affected_partitions if self.folder.holds(name)
            ]
            retained_df = join_null_safe(
                self.read_named(existing_partitions),
                replaced_keys.distinct(),
                keys,
                "left_anti",
            )
            self.rewrite(
                retained_df.unionByName(conform_to_schema(df, self._struct)),
                existing_partitions,
            )

    def rewrite(
        self,
        df: DataFrame,
        existing_partitions: Collection[str],
        presorted_df: DataFrame | None = None,
    ) -> set[str]:
        """Replace ``existing_partitions`` with ``df``, which may be derived from them. Returns the partitions written.

        ``presorted_df`` holds additional rows, filtered from at most one file per partition. They are written to
        separate files without being shuffled or re-sorted.
        """
        if not existing_partitions:
            return self._write(self._laid_out(df), set())
        with (self.folder / "_staging").staging(_READY_MARKER) as staged:
            self._laid_out(df).write.parquet((staged / "rows").path)
            if presorted_df is not None:
                self._laid_out(presorted_df).write.parquet((staged / "in_order").path)
            staged.write_text("partitions", "\n".join(sorted(existing_partitions)))
            staged.write_text(_READY_MARKER, "")
            return self._apply(staged)

    def recover(self) -> None:
        """Complete any upsert that was interrupted after staging its rows."""
        staging = self.folder / "_staging"
        for staged in (staging / name for name in staging.names()):
            if staged.holds(_READY_MARKER) and not staged.holds(_DONE_MARKER):
                self._apply(staged)
                staged.write_text(_DONE_MARKER, "")

    def _apply(self, staged: Folder) -> set[str]:
        spark, subdirs = self.folder.spark, ["rows"]
        if staged.holds("in_order"):
            spark, subdirs = _clone_session(spark, _UNSORTED_WRITE_SETTINGS), [
                "rows",
                "in_order",
            ]
        df, *presorted_dfs = (
            spark.read.schema(self._empty.schema).parquet((staged / subdir).path)
            for subdir in subdirs
        )
        return self._write(
            df, set(staged.read_text("partitions").split()), *presorted_dfs
        )

    def _write(
        self,
        df: DataFrame,
        stale_partitions: set[str],
        presorted_df: DataFrame | None = None,
    ) -> set[str]:
        stats = count_partition_rows(df, list(self.partitions)).selectExpr(
            self._partition_name, "count", "mark"
        )
        stats = stats.collect()
        row_counts = {name: row_count for name, row_count, _ in stats}
        hashes = [key_hash for *_, key_hash in stats]
        output_df = repartition_for_write(
            df,
            list(self.partitions),
            self.sort_by,
            row_counts.values(),
            self.rows_per_file,
            hashes,
        )
        written_partitions = set(row_counts)
        if presorted_df is not None:
            output_df, written_partitions = presorted_df.union(
                output_df
            ), written_partitions.union(self._partition_sizes(presorted_df))
        writer = output_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self.folder.path,
            mode="overwrite",
            partitionBy=list(self.partitions),
            compression="snappy",
        )
        # Dynamic overwrite skips partitions that receive no rows, so overwrite those with an empty file.
        run_concurrently(
            self.folder.spark,
            *[
                partial(self._clear, name)
                for name in stale_partitions - written_partitions
            ],
        )
        return written_partitions

    def _clear(self, partition: str) -> None:
        if self.folder.holds(partition):
            self._empty.drop(*self.partitions).write.parquet(
                (self.folder / partition).path, mode="overwrite"
            )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self._struct).withColumns(dict(self.partitions))

    @property
    def _partition_name(self) -> str:
        """SQL expression for a row's partition path."""
        return " || '/' || ".join(
            f"'{name}=' || string({name})" for name in self.partitions
        )

    def _partitions_of(self, keys: DataFrame) -> set[str]:
        return set(self._partition_sizes(keys.withColumns(dict(self.partitions))))

    def _partition_sizes(self, df: DataFrame) -> dict[str, int]:
        """Collect row counts by partition path. This is no more entries than Spark keeps in memory to write them."""
        counts_df = df.groupBy(*self.partitions).count()
        return dict(counts_df.selectExpr(self._partition_name, "count").collect())

    def top_folders(self) -> list[str]:
        """List the top-level partition directories."""
        prefix = f"{next(iter(self.partitions))}="
        return [name for name in self.folder.names() if name.startswith(prefix)]

    def _scan(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return self._empty
        reader = self.folder.spark.read.schema(self._empty.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*[(self.folder / name).path for name in sorted(folders)])


def daily_table(
    folder: Folder, schema: str, sort_by: Sequence[str], day: str = "local_date"
) -> PartitionedTable:
    """Return a table partitioned by day."""
    return PartitionedTable(folder, schema, {day: col(day)}, sort_by)


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table of daily file metadata, with at most one row per key.

    It is partitioned by file month, so looking up new files does not scan the full history.
    Appends are idempotent, so an interrupted one can simply be retried.
    """

    folder: Folder
    schema: str
    keys: Sequence[str]

    def _month(self) -> Column:
        if "object_key" not in self.keys:
            return expr("left(string(file_date), 7)")
        year_month = regexp_substr(
            col("object_key"), lit("(?<=/year=)[0-9]{4}/month=[0-9]{2}")
        )
        return coalesce(replace(year_month, lit("/month="), lit("-")), lit("none"))

    def read(self) -> DataFrame:
        return self._scan(
            [name for name in self.folder.names() if name.startswith("month=")]
        )

    def near(self, df: DataFrame) -> DataFrame:
        """Read the month partitions that the rows of ``df`` fall in."""
        if not (existing_partitions := set(self.folder.names())):
            return self._scan([])
        return self._scan(
            existing_partitions
            & {
                f"month={month}"
                for (month,) in df.select(self._month()).distinct().collect()
            }
        )

    def _scan(self, partitions: Collection[str]) -> DataFrame:
        spark = self.folder.spark
        paths = [(self.folder / name).path for name in sorted(partitions)]
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(spark, self.schema)
        )

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table yet."""
        return (
            df.join(self.near(df), list(self.keys), "left_anti")
            if self.folder.exists()
            else df
        )

    def add(self, df: DataFrame) -> None:
        """Append the rows with new keys, leaving existing rows unchanged."""
        df = conform_to_schema(df, StructType.fromDDL(self.schema))
        if (
            not self.folder.exists()
            or not (df := materialize(self.unknown(df))).isEmpty()
        ):
            by_month = df.withColumn("month", self._month()).hint("rebalance", "month")
            by_month.write.parquet(self.folder.path, mode="append", partitionBy="month")
