"""Stream daily files into silver and track their delivery against the SLA."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from airtrust.functions.archive_keys import KEY_PREFIX
from airtrust.operators.delivery import HTTP_OK, has_status, with_deadline
from airtrust.scale.parallel import get_parallelism
from airtrust.scale.scratch import materialize
from airtrust.schema import FILE_KEYS
from airtrust.sources.bronze_sql import stream_folder
from airtrust.sources.files import Folder
from airtrust.sources.inputs import DEFAULT_BATCH_BYTES
from airtrust.sources.silver import SilverZone
from airtrust.sources.table import daily_table
from airtrust.streaming.runner import run_available_now


def files_to_silver(
    versions: DataFrame, unit_factors: DataFrame, silver: SilverZone
) -> None:
    """Merge incoming daily file versions into silver. Each overwrites its location-day unless a newer version has."""

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        new_versions = materialize(silver.newer_versions(batch_df))
        files = batch_df.join(new_versions, "version_id", "left_semi")
        silver.merge_files(
            files.repartition(get_parallelism(batch_df.sparkSession), "version_id"),
            unit_factors,
        )
        silver.versions.add(new_versions)

    run_available_now(versions, silver.folder, merge_batch)


def stream_folder_to_silver(
    source: Folder,
    unit_factors: DataFrame,
    silver: SilverZone,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> None:
    """Merge into silver the gzip files that have landed under archive keys in a folder, such as bronze.

    Each file is read once and overwrites its location-day. A corrupt file leaves its day unchanged.
    """
    if source.holds(KEY_PREFIX):
        # Coalesce, or Spark would start a task for every few small input files and each task would write a small file.
        files = stream_folder(source, batch_bytes).coalesce(
            get_parallelism(source.spark)
        )
        run_available_now(
            files,
            silver.folder / "followed",
            lambda batch_df, _: silver.merge_files(batch_df, unit_factors),
        )


def update_delivery_ledger(
    fetches: DataFrame, stations: DataFrame, folder: Folder
) -> DataFrame:
    """Update and return the ledger of each file's fetch attempts, last status, first arrival and ``delivery`` status."""
    schema = "location_id bigint, file_date date, attempts bigint, last_status int, arrived_at timestamp, delivery string"
    ledger = daily_table(folder / "ledger", schema, ["location_id"], day="file_date")
    fetch_stats = (
        fetches.select("fetch_id", *FILE_KEYS, "fetched_at", "http_status")
        .dropDuplicates(["fetch_id"])
        .groupBy(*FILE_KEYS)
        .agg(
            count("*").alias("attempts"),
            F.max(struct("fetched_at", "fetch_id", "http_status"))["http_status"].alias(
                "last_status"
            ),
            F.min(when(has_status(HTTP_OK), col("fetched_at"))).alias("arrived_at"),
        )
    )
    delivery_status = (
        when(col("arrived_at").isNull(), "absent")
        .when(col("due_at").isNull(), "unlisted")
        .when(col("arrived_at") > col("due_at"), "late")
        .otherwise("on_time")
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        ledger.upsert(
            with_deadline(batch_df, stations).withColumn("delivery", delivery_status),
            FILE_KEYS,
        )

    run_available_now(fetch_stats, folder, upsert_batch, "update")
    return ledger.read()
