"""Readers for the input tables, each stored as a ``<table>.parquet`` file or directory in one data directory."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airtrust.schema import SILVER_SCHEMA
from airtrust.sources.files import Folder

# Tables that list the archive's file versions, in delivery order.
DELIVERY_TABLES = ("archive_files", "archive_updates")
_ARCHIVE_SCHEMA = "version_id bigint, location_id bigint, file_date date, published_at timestamp, body string"

SCHEMAS = {
    "measurements": SILVER_SCHEMA,
    **dict.fromkeys(DELIVERY_TABLES, _ARCHIVE_SCHEMA),
    "bronze_files": "object_key string, stored_at timestamp, body string",
    "fetch_log": (
        "fetch_id bigint, location_id bigint, file_date date, fetched_at timestamp, http_status int, "
        "size_bytes bigint, header_line string"
    ),
    "stations": (
        "location_id bigint, location_name string, provider string, region_id bigint, timezone string, "
        "lat double, lon double, monitored_from date"
    ),
    "known_events": (
        "event_id bigint, code string, location_id bigint, parameter string, start_date date, end_date date"
    ),
    "alert_reviews": (
        "review_id bigint, location_id bigint, parameter string, local_date date, reviewer string, "
        "genuine boolean, reviewed_at timestamp"
    ),
    "unit_factors": "parameter string, unit string, factor double",
    "guideline_limits": "guideline string, parameter string, window_hours int, limit_value double",
}

DEFAULT_BATCH_BYTES = 64 * 2**30


@dataclass(frozen=True)
class Inputs:
    """Reads input tables from a data directory. Explicit schemas avoid a Spark job for schema inference."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.folder}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read a table's current contents as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name).path)

    def archive(self, table_names: Sequence[str] = DELIVERY_TABLES[:1]) -> DataFrame:
        """Union the file versions from the given tables, tagging each row with its ``delivery`` index."""
        delivery_dfs = [
            self.table(name).withColumn("delivery", lit(DELIVERY_TABLES.index(name)))
            for name in table_names
        ]
        return reduce(DataFrame.union, delivery_dfs)

    def stream(self, name: str, batch_bytes: int = DEFAULT_BATCH_BYTES) -> DataFrame:
        """Read a table as a file stream, in micro-batches of about ``batch_bytes``."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")


def to_locations_df(
    spark: SparkSession, locations: DataFrame | Sequence[int]
) -> DataFrame:
    """Convert a DataFrame or a list of location IDs to a DataFrame deduplicated on ``location_id``."""
    if not isinstance(locations, DataFrame):
        locations = spark.createDataFrame(
            [(location_id,) for location_id in locations], "location_id bigint"
        )
    return locations.dropDuplicates(["location_id"])
