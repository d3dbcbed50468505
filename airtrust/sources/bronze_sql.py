"""Query the raw gzip files in place with Spark's built-in file source, as a SQL table or as a stream.

The directories in an archive key are partitions, so location and month filters prune what is listed and read. Files are
decompressed by Spark and parsed with native expressions, each using its own header. No Python worker is started and
nothing is written. Files that are corrupt, empty or lack a valid archive key produce no rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, regexp_extract, year

from airtrust.functions.archive_keys import KEY_PREFIX, archive_key, parse_file_date
from airtrust.operators.raw_files import raw_rows
from airtrust.schema import FILE_KEYS
from airtrust.sources.bounded_sql import run_restricted_query
from airtrust.sources.bronze import REVISIONS_PREFIX, BronzeZone
from airtrust.sources.files import Folder
from airtrust.sources.inputs import DEFAULT_BATCH_BYTES
from airtrust.sources.table import create_empty_df

TABLE_NAME = "bronze"

_PARTITIONED_TEXT_SCHEMA = "value string, locationid bigint, year int, month int"
_FILES_SCHEMA = "location_id bigint, file_date date, object_key string, body string"
_READ_OPTIONS = {
    "wholetext": "true",
    "ignoreCorruptFiles": "true",
    "pathGlobFilter": "location-*.csv.gz",
}


@dataclass(frozen=True)
class Bounds:
    """Restricts a read by ``locations``, ``months`` or both. A month is given by any date within it."""

    locations: Sequence[int] | None = None
    months: Sequence[date] | None = None

    def __post_init__(self) -> None:
        if self.locations is None and self.months is None:
            raise ValueError(
                "a read of bronze must name its locations, its months or both"
            )

    @property
    def folders(self) -> str:
        """A glob pattern for the month directories that match the filter."""
        locations = (
            ["*"]
            if self.locations is None
            else sorted({f"{location:d}" for location in self.locations})
        )
        months = {
            f"year={month.year:04d}/month={month.month:02d}"
            for month in self.months or ()
        }
        months = ["year=*/month=*"] if self.months is None else sorted(months)
        return (
            f"{KEY_PREFIX}/locationid={{{','.join(locations)}}}/{{{','.join(months)}}}"
        )

    @property
    def is_empty(self) -> bool:
        return any(
            values is not None and not values
            for values in (self.locations, self.months)
        )

    def partition_filter(self) -> Column:
        """Return the filter as a predicate on the partition columns."""
        months = [month.year * 100 + month.month for month in self.months or ()]
        in_months = (
            lit(True)
            if self.months is None
            else expr("year * 100 + month").isin(months)
        )
        return (
            in_months
            if self.locations is None
            else in_months & col("locationid").isin(list(self.locations))
        )


def _parse_daily_files(text_df: DataFrame) -> DataFrame:
    """Keep the whole-file rows that have a valid archive key, with the location and date parsed from the path."""
    parsed = text_df.select(
        col("locationid").alias("location_id"),
        parse_file_date(col("_metadata.file_name")).alias("file_date"),
        col("_metadata.file_path").alias("path"),
        col("value").alias("body"),
    )
    valid = parsed.withColumn("object_key", archive_key(*FILE_KEYS)).filter(
        col("path").endswith(col("object_key"))
    )
    return valid.select(*FILE_KEYS, "object_key", "body")


def read_folder(root: Folder, filters: Bounds) -> DataFrame:
    """Read a folder in the archive layout as ``location_id``, ``file_date``, ``object_key`` and ``body`` per file."""
    empty_df = create_empty_df(root.spark, _FILES_SCHEMA)
    if filters.is_empty:
        return empty_df
    reader = (
        root.spark.read.format("text")
        .schema(_PARTITIONED_TEXT_SCHEMA)
        .options(**_READ_OPTIONS)
    )
    try:
        text_df = reader.load(
            (root / filters.folders).path, basePath=(root / KEY_PREFIX).path
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_df
    return _parse_daily_files(text_df.filter(filters.partition_filter()))


def stream_folder(root: Folder, batch_bytes: int = DEFAULT_BATCH_BYTES) -> DataFrame:
    """Stream all files in the :func:`read_folder` format. Each file is read once, so it must be written atomically."""
    reader = (
        root.spark.readStream.format("text")
        .schema(_PARTITIONED_TEXT_SCHEMA)
        .options(**_READ_OPTIONS)
    )
    month_dirs = root / f"{KEY_PREFIX}/locationid=*/year=*/month=*"
    base_dir = root / KEY_PREFIX
    return _parse_daily_files(
        reader.load(
            month_dirs.path, basePath=base_dir.path, maxBytesPerTrigger=batch_bytes
        )
    )


def read_current_files(bronze: BronzeZone, filters: Bounds) -> DataFrame:
    """Read a bronze zone with :func:`read_folder`, replacing each corrected file with its current version."""
    files = read_folder(bronze.folder, filters)
    if not bronze.folder.holds(REVISIONS_PREFIX):
        return files
    partition_cols = {
        "locationid": col("location_id"),
        "year": year("file_date"),
        "month": F.month("file_date"),
    }
    current = (
        bronze.current_keys()
        .withColumns(partition_cols)
        .filter(filters.partition_filter())
    )
    revised = current.filter(col("object_key").startswith(REVISIONS_PREFIX)).select(
        *FILE_KEYS, "object_key"
    )
    # Safe to collect: one path per file, which the driver needs to plan the scan anyway.
    if not (
        paths := [
            (bronze.folder / key).path
            for (key,) in revised.select("object_key").collect()
        ]
    ):
        return files
    text_df = (
        bronze.folder.spark.read.format("text").options(**_READ_OPTIONS).load(paths)
    )
    key = regexp_extract(
        "_metadata.file_path", f"{REVISIONS_PREFIX}/[^/]+/{KEY_PREFIX}/.*", 0
    ).alias("object_key")
    corrections = text_df.select(key, col("value").alias("body")).join(
        revised, "object_key"
    )
    return files.join(revised, FILE_KEYS, "left_anti").unionByName(corrections)


def read_raw_table(bronze: BronzeZone, filters: Bounds) -> DataFrame:
    """Return one row of unparsed string fields per data line of the current files that match ``filters``."""
    return raw_rows(read_current_files(bronze, filters))


def register_view(bronze: BronzeZone, filters: Bounds, name: str = TABLE_NAME) -> None:
    """Register the result of :func:`read_raw_table` as a temporary view for ``spark.sql``."""
    read_raw_table(bronze, filters).createOrReplaceTempView(name)


def sql(
    bronze: BronzeZone, query: str, filters: Bounds, **dimensions: DataFrame
) -> DataFrame:
    """Run a single SELECT over ``bronze`` and the named ``dimensions``. The query cannot bypass ``filters``."""
    return run_restricted_query(
        bronze.folder.spark,
        query,
        {**dimensions, TABLE_NAME: read_raw_table(bronze, filters)},
    )
