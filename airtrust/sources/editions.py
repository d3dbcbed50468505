"""Atomic commits across multiple Parquet tables, using numbered snapshots (editions).

Data files are immutable. Each write goes to a new directory, and a snapshot is a small manifest that maps each table
partition to a write ID. A job's writes are invisible until its manifest is committed atomically, and an open snapshot
stays readable regardless of later commits. Layout::

    editions/<number>.json
    progress/<number>-<job>-<table>.json
    <table>/write=<id>/<partition column>=<value>/

This module never deletes data. :meth:`SnapshotStore.superseded` lists the directories a retention job may expire.
"""

import copy
import json
import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, StructType

from airtrust.functions.stats import TOLERANCE
from airtrust.scale.ordering import task_rows
from airtrust.sources.files import Folder
from airtrust.sources.focus import Focus
from airtrust.sources.table import (
    conform_to_schema,
    create_empty_df,
    repartition_for_write,
)

_MANIFESTS_DIR = "editions"
_PROGRESS_DIR = "progress"
# Up to this many partitions, one task writes the files fast enough that counting their rows first is not worthwhile.
_SMALL_PARTITION_COUNT = 16
# Compact amended partitions once they exceed this many files both per partition and per full task of rows.
_MAX_FILES = 8


class ConcurrentCommitError(RuntimeError):
    """Another job committed a snapshot after this job started its draft."""


@dataclass(frozen=True, eq=False)
class Layout:
    """A table's schema and partitioning: by a column, or by a string computed by the SQL expression ``derived``."""

    name: str
    schema: str
    sort_by: Sequence[str]
    partition: str = "local_date"
    derived: str | None = None

    @classmethod
    def whole(cls, name: str, schema: str, sort_by: Sequence[str]) -> "Layout":
        return cls(name, schema, sort_by, "part", "'all'")

    @classmethod
    def monthly(cls, name: str, schema: str, sort_by: Sequence[str]) -> "Layout":
        return cls(name, schema, sort_by, "month", "left(string(local_date), 7)")

    @cached_property
    def struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def key(self) -> Column:
        """Return a row's partition key as a string column."""
        return expr(self.derived or self.partition).cast("string")

    def keys_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition keys of ``df``. Partitions span at least a day, so the result stays small."""
        return {key for (key,) in df.select(self.key()).distinct().collect()}


def get_month_partitions(days: Iterable[date | str]) -> set[str]:
    """Return the monthly partition keys for the given days."""
    return {str(day)[:7] for day in days}


@dataclass(frozen=True)
class Edition:
    """A snapshot of all tables. ``writes`` maps each table's partitions to write IDs; ``notes`` holds job metadata."""

    folder: Folder
    number: int
    writes: dict[str, dict[str, str]]
    notes: dict[str, Any]

    def keys(
        self, table: Layout, start: date | None = None, end: date | None = None
    ) -> list[str]:
        """Return the sorted keys of non-empty partitions. Daily and monthly tables can be filtered by date range."""
        lower = str(start or date.min)
        upper = str(end or date.max)
        all_keys = sorted(self.writes.get(table.name, ()))
        return (
            [key for key in all_keys if lower[: len(key)] <= key <= upper]
            if start or end
            else all_keys
        )

    def paths(
        self, table: Layout, keys: Iterable[date | str] | None = None
    ) -> list[str]:
        writes = self.writes.get(table.name, {})
        selected = writes if keys is None else writes.keys() & set(map(str, keys))
        return [
            (
                self.folder
                / table.name
                / f"write={writes[key]}/{table.partition}={key}"
            ).path
            for key in selected
        ]

    def read(
        self, table: Layout, keys: Iterable[date | str] | None = None
    ) -> DataFrame:
        """Read the given partitions, or all by default. Only their directories are listed."""
        if not (paths := self.paths(table, keys)):
            return create_empty_df(self.folder.spark, table.schema)
        schema = f"{table.schema}, write string" + (
            f", {table.partition} string" if table.derived else ""
        )
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", (self.folder / table.name).path
        )
        return reader.parquet(*sorted(paths)).select(*table.struct.names)

    def changed_since(self, earlier: "Edition", *tables: Layout) -> set[str]:
        """Return the partition keys added, rewritten or dropped in any of ``tables`` since ``earlier``."""
        pairs = [
            [
                snapshot.writes.get(table.name, {}).items()
                for snapshot in (self, earlier)
            ]
            for table in tables
        ]
        return {key for current, previous in pairs for key, _ in current ^ previous}

    def draft(self) -> "Draft":
        return Draft(
            self.folder,
            self.number + 1,
            copy.deepcopy(self.writes),
            copy.deepcopy(self.notes),
            self,
        )


@dataclass(frozen=True)
class Draft(Edition):
    """An uncommitted snapshot, visible only to the job that creates it. Different tables may be written concurrently."""

    base: Edition

    def put(
        self,
        table: Layout,
        df: DataFrame,
        replacing: Collection[date | str] = (),
        shuffle: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``df``, and drop any other partitions listed in ``replacing``.

        With ``shuffle=False``, each task writes a file for every partition it has rows for.
        """
        write_id = uuid.uuid4().hex[:16]
        target = self.folder / table.name / f"write={write_id}"
        df = conform_to_schema(df, table.struct).withColumn(
            table.partition, table.key()
        )
        if not shuffle:
            df = df.sortWithinPartitions(table.partition, *table.sort_by)
        elif 0 < len(replacing) <= _SMALL_PARTITION_COUNT or table.derived:
            df = df.hint("rebalance", table.partition).sortWithinPartitions(
                table.partition, *table.sort_by
            )
        else:
            row_counts = [
                count for _, count in df.groupBy(table.partition).count().collect()
            ]
            df = repartition_for_write(df, [table.partition], table.sort_by, row_counts)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.parquet(target.path, partitionBy=table.partition, compression="snappy")

        dropped = set(map(str, replacing))
        prefix = f"{table.partition}="
        retained = {
            key: old_id
            for key, old_id in self.writes.get(table.name, {}).items()
            if key not in dropped
        }
        written = {
            name.removeprefix(prefix): write_id
            for name in target.names()
            if name.startswith(prefix)
        }
        self.writes[table.name] = retained | written

    def amend(
        self,
        table: Layout,
        retained_df: DataFrame,
        new_df: DataFrame,
        partitions: Collection[date | str],
    ) -> None:
        """Overwrite ``partitions`` with their ``retained_df`` rows, plus ``new_df`` in separate files.

        Both are computed once and written without a shuffle, unless the retained rows need compaction. To avoid small
        files, each task of ``new_df`` should cover only a few partitions.
        """
        stored = self.read(table, partitions)
        ratio = len(stored.inputFiles()) / _MAX_FILES
        if ratio > len(
            self.paths(table, partitions)
        ) and ratio > stored.count() / task_rows(self.folder.spark):
            retained_df = retained_df.hint("rebalance", table.partition)
        self.put(table, retained_df.unionByName(new_df), partitions, shuffle=False)

    def replace_changed(
        self,
        table: Layout,
        df: DataFrame,
        keys: Sequence[str],
        focus: Focus | None = None,
    ) -> None:
        """Replace all rows, or only those selected by ``focus``, with ``df``, which must be unique on ``keys``.

        Only changed partitions are rewritten. Doubles are compared with a tolerance, because floating-point sums vary
        slightly between runs.
        """
        df = conform_to_schema(df, table.struct)
        if not self.paths(table, focus and focus.days):
            if table.name not in self.writes or not df.isEmpty():
                self.put(table, df)
            return
        stored = (
            focus.inside(self.read(table, focus.days), table.partition)
            if focus
            else self.read(table)
        )
        if changed_partitions := table.keys_of(_find_changed_keys(df, stored, keys)):
            df = df.filter(table.key().isin(changed_partitions))
            if focus and focus.reach is not None:
                df = df.union(
                    focus.beyond_reach(
                        self.read(table, changed_partitions), table.partition
                    )
                )
            self.put(table, df, changed_partitions)

    def remember(self, table: Layout, job: str, days: Collection[date | str]) -> None:
        """Checkpoint a table that ``job`` wrote for ``days``, so the job can resume if it fails before the commit."""
        if self.changed_since(self.base, table):
            progress = json.dumps(
                {"writes": self.writes[table.name], "days": sorted(map(str, days))}
            )
            (self.folder / _PROGRESS_DIR).create_text(
                self._progress_name(table, job), progress
            )

    def resume(self, table: Layout, job: str) -> set[str]:
        """Restore a table that ``job`` checkpointed for this snapshot. Returns the affected days, or an empty set."""
        folder = self.folder / _PROGRESS_DIR
        name = self._progress_name(table, job)
        if not folder.holds(name):
            return set()
        progress = json.loads(folder.read_text(name))
        self.writes[table.name] = progress["writes"]
        return self.changed_since(self.base, table).union(progress["days"])

    def _progress_name(self, table: Layout, job: str) -> str:
        return f"{self.number:010d}-{job}-{table.name}.json"

    def commit(self) -> Edition:
        """Atomically publish all writes to new readers. Committing an unchanged draft is a no-op."""
        if (self.writes, self.notes) == (self.base.writes, self.base.notes):
            return self.base
        manifest = json.dumps(
            {"writes": self.writes, "notes": self.notes}, sort_keys=True
        )
        if not (self.folder / _MANIFESTS_DIR).create_text(
            _manifest_name(self.number), manifest
        ):
            raise ConcurrentCommitError(
                f"edition {self.number} of {self.folder.path} exists already"
            )
        return Edition(self.folder, self.number, self.writes, self.notes)


@dataclass(frozen=True)
class SnapshotStore:
    folder: Folder

    @property
    def latest(self) -> int:
        """The latest snapshot number, or 0 if nothing has been committed."""
        names = (self.folder / _MANIFESTS_DIR).names()
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )

    def open(self, number: int | None = None) -> Edition:
        """Open a snapshot by number, or the latest by default."""
        number = self.latest if number is None else number
        if number == 0:
            return Edition(self.folder, 0, {}, {})
        return Edition(
            self.folder,
            number,
            **json.loads(
                (self.folder / _MANIFESTS_DIR).read_text(_manifest_name(number))
            ),
        )

    def superseded(self, keep: int = 2, pinned: Collection[int] = ()) -> list[str]:
        """List committed write directories that neither the latest ``keep`` snapshots nor ``pinned`` ones reference."""

        def get_write_paths(numbers: Iterable[int]) -> set[str]:
            tables = (
                table
                for number in numbers
                for table in self.open(number).writes.items()
            )
            return {
                (self.folder / name / f"write={write}").path
                for name, ids in tables
                for write in set(ids.values())
            }

        if keep < 1:
            raise ValueError("the newest edition is always kept")
        numbers = range(1, self.latest + 1)
        return sorted(
            get_write_paths(numbers[:-keep])
            - get_write_paths([*numbers[-keep:], *pinned])
        )


def _manifest_name(number: int) -> str:
    return f"{number:010d}.json"


def _find_changed_keys(
    new_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys of rows that were inserted, deleted or updated."""
    matches = ["fresh IS NOT NULL AND stored IS NOT NULL"]
    for column in stored_df.schema:
        new = f"fresh.{column.name}"
        old = f"stored.{column.name}"
        tolerance_sql = (
            f" OR abs({new} - {old}) <= {TOLERANCE} * abs({new})"
            if column.dataType == DoubleType()
            else ""
        )
        matches.append(f"({new} <=> {old}{tolerance_sql})")
    dfs_by_alias = {"fresh": new_df, "stored": stored_df}
    new_df, stored_df = (
        df.select(*keys, F.struct("*").alias(alias))
        for alias, df in dfs_by_alias.items()
    )
    return (
        new_df.join(stored_df, list(keys), "full")
        .filter(f"({' AND '.join(matches)}) IS NOT TRUE")
        .select(*keys)
    )
