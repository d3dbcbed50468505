"""Helpers for running streaming queries and persisting their output and state to tables."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from airtrust.functions.dates import utc_date
from airtrust.scale.joins import join_null_safe
from airtrust.scale.scratch import materialize, scratch_scope
from airtrust.schema import SENSOR_KEYS
from airtrust.sources.files import Folder
from airtrust.sources.table import PartitionedTable

_BATCHES_PER_COMPACTION = 16
_COMPLETE = "_complete"


def run_available_now(
    stream: DataFrame,
    folder: Folder,
    batch_handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Materialize each unprocessed micro-batch and pass it to ``batch_handler`` with its batch ID, then stop."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(folder.spark):
            batch_handler(materialize(batch, folder.spark), batch_id)

    query = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", (folder / "checkpoint").path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_aggregates(
    table: PartitionedTable,
    delta_df: DataFrame,
    keys: Sequence[str],
    batch: int,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge ``delta_df`` with the existing rows for the same keys using ``combine``, and upsert the result.

    Each row records the batch that last updated it, so retrying an interrupted batch does not double count.
    """
    delta_df = materialize(delta_df)
    existing_df = table.read_around(delta_df).join(delta_df, list(keys), "left_semi")
    already_updated_df = existing_df.filter(col("batch") >= batch)
    pending_df = (
        existing_df.drop("batch")
        .unionByName(delta_df)
        .join(already_updated_df, list(keys), "left_anti")
    )
    table.upsert(materialize(combine(pending_df).withColumn("batch", lit(batch))), keys)


@dataclass(frozen=True)
class StateLog:
    """An append-only log of keyed state. Each batch writes rows only for the keys it changed.

    A key's state is its rows from the latest batch that wrote it. Periodically a batch compacts the log into a full
    snapshot, which bounds how far back readers scan. A batch depends only on earlier batches and overwrites its own
    output when replayed.
    """

    folder: Folder
    schema: str
    keys: Sequence[str]

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(
            self.folder,
            f"{self.schema}, batch bigint",
            {"batch": col("batch")},
            self.keys,
        )

    def _batches(self, before: float) -> list[str]:
        """List the batch partitions from the latest full snapshot up to, but excluding, batch ID ``before``."""
        snapshot_id = max(
            (n for n in map(int, (self.folder / _COMPLETE).names()) if n < before),
            default=0,
        )
        return [
            name
            for name in self._table.top_folders()
            if snapshot_id <= int(name.partition("=")[2]) < before
        ]

    def read(
        self, before: float = math.inf, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the state as it was prior to batch ID ``before``, optionally filtered to rows that match ``like``."""
        batches = self._batches(before)
        df = self._table.read_named(batches)
        df = (
            df
            if like is None
            else join_null_safe(df, like.distinct(), like.columns, "left_semi")
        )
        if len(batches) > 1:
            latest = df.groupBy(*self.keys).agg(F.max("batch").alias("batch"))
            df = join_null_safe(df, latest, latest.columns, "left_semi")
        return df.drop("batch")

    def write(self, df: DataFrame, batch: int) -> None:
        """Replace the state of the keys in ``df``, which must be materialized."""
        should_compact = len(self._batches(batch)) >= _BATCHES_PER_COMPACTION
        if should_compact:
            unchanged_df = join_null_safe(
                self.read(batch),
                df.select(*self.keys).distinct(),
                self.keys,
                "left_anti",
            )
            df = unchanged_df.unionByName(df.select(*unchanged_df.columns))
        self._table.overwrite(df.withColumn("batch", lit(batch)))
        if should_compact:
            (self.folder / _COMPLETE).write_text(str(batch), "")


def open_sensor_state(folder: Folder, columns: str) -> StateLog:
    """Return a state log keyed by sensor."""
    return StateLog(
        folder,
        f"location_id bigint, parameter string, sensor_id bigint, {columns}",
        SENSOR_KEYS,
    )


def open_reading_log(folder: Folder, columns: str) -> PartitionedTable:
    """Return a log partitioned by UTC day and batch, so late readings scan only their day and replays are idempotent."""
    partitions = {"utc_date": utc_date("datetime_utc"), "batch": col("batch")}
    schema = f"location_id bigint, parameter string, sensor_id bigint, datetime_utc timestamp, {columns}, batch bigint"
    return PartitionedTable(folder, schema, partitions, [*SENSOR_KEYS, "datetime_utc"])
