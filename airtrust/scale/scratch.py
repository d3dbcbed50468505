"""Materialize intermediate tables in the cluster's shared folder.

A result that several branches of a job read is written once as Parquet. It then survives executor loss,
supports column pruning, and gives the planner accurate size statistics for choosing a join strategy.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from airtrust.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_PROCESS_TOKEN = uuid.uuid4().hex[:12]
_TEMP_FOLDER_LOCK = threading.Lock()
_SCRATCH_SCOPE: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the folder shared by all executors. It must be configured unless the session runs in local mode."""
    path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return Folder(spark, path)
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_or_create_temp_folder(
        Folder(spark, Path(tempfile.gettempdir()).as_uri())
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for a job that has no output folder configured."""
    return (get_shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}").path


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, using the ``spark`` session if one is given."""
    spark = spark or rows.sparkSession
    path = (_get_scratch_folder(spark) / uuid.uuid4().hex).path
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize ``rows`` bucketed by ``key``, so that grouping or joining on it avoids a shuffle.

    Each task writes one file per bucket it has rows for, so each input partition should hold few keys. The table is
    dropped from the catalogue once it has been loaded; its files stay with the other intermediate tables.
    """
    spark = rows.sparkSession
    table_name = f"airtrust_{uuid.uuid4().hex}"
    path = (_get_scratch_folder(spark) / table_name).qualified_path
    rows.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet", path=path, compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized inside the block when it exits, rather than at application shutdown."""
    with _get_scratch_folder(spark).staging() as folder:
        token = _SCRATCH_SCOPE.set(folder)
        try:
            yield
        finally:
            _SCRATCH_SCOPE.reset(token)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each job in the block as soon as it finishes, without waiting for garbage collection.

    Peak disk usage for a chain of materialized steps is then that of the largest step, not the sum of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _get_scratch_folder(spark: SparkSession) -> Folder:
    return _SCRATCH_SCOPE.get() or _get_or_create_temp_folder(get_shared_folder(spark))


def _get_or_create_temp_folder(parent: Folder) -> Folder:
    """Return this application's temporary sub-folder, creating it if needed. It is deleted at application shutdown."""
    folder = (
        parent / f"airtrust-{parent.spark.sparkContext.applicationId}-{_PROCESS_TOKEN}"
    )
    with _TEMP_FOLDER_LOCK:
        if not folder.exists():
            folder.create_until_exit()
    return folder
