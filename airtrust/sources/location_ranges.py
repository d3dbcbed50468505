"""Range bucketing and file indexing by location for silver date partitions.

Each date partition is split into buckets, each covering a range of location IDs that fills about one file of the target
size. A small partition has a single bucket. A location that exceeds the target size gets its own multi-file bucket.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count_if,
    expr,
    lead,
    lit,
    row_number,
    split,
    when,
    zip_with,
)

from airtrust.functions.expressions import alias_columns
from airtrust.scale.ordering import add_running_totals
from airtrust.scale.scratch import materialize
from airtrust.schema import LOCATION_DAY_KEYS
from airtrust.sources.editions import Layout

BUCKET_KEYS = ["local_date", "location_bucket"]
FILE_INDEX = Layout.monthly(
    "files",
    "local_date date, location_bucket int, file_name string, size_bytes bigint, "
    "first_location bigint, last_location bigint, row_count bigint",
    ["local_date", "first_location"],
)
# Split a bucket once it reaches this multiple of the target file size.
SPLIT_THRESHOLD_RATIO = 1.5


def build_file_index(silver_df: DataFrame) -> DataFrame:
    """Build file index rows from a silver scan. ``location_id`` is the only data column read."""
    file_columns = alias_columns(
        file_name="_metadata.file_name", size_bytes="_metadata.file_size"
    )
    file_stats = alias_columns(
        first_location="min(location_id)",
        last_location="max(location_id)",
        row_count="count(*)",
    )
    return (
        silver_df.select(*BUCKET_KEYS, "location_id", *file_columns)
        .groupBy(*BUCKET_KEYS, "file_name", "size_bytes")
        .agg(*file_stats)
    )


def assign_buckets(location_days: DataFrame, file_index: DataFrame) -> DataFrame:
    """Add the ``location_bucket`` whose range covers each location-day, or null if its date has no files."""
    date_window = Window.partitionBy("local_date").orderBy("first_location")
    buckets = file_index.groupBy(*BUCKET_KEYS).agg(
        F.min("first_location").alias("first_location")
    )
    ranges = buckets.select(
        col("local_date").alias("range_date"),
        "location_bucket",
        when(row_number().over(date_window) > 1, col("first_location")).alias(
            "range_start"
        ),
        lead("first_location").over(date_window).alias("range_stop"),
    )
    in_range = "(location_id < range_start OR location_id >= range_stop) IS NOT TRUE"
    bucketed_df = location_days.join(
        ranges, expr(f"local_date = range_date AND {in_range}"), "left"
    )
    return bucketed_df.select(*location_days.columns, "location_bucket")


def find_overlapping_files(
    file_index: DataFrame, ranges: Sequence[tuple[int, int]]
) -> DataFrame:
    """Return the index rows of files that overlap any of the given inclusive location ID ranges."""
    starts, ends = (lit(",".join(map(str, bounds))) for bounds in zip(*ranges))
    starts, ends = (
        split(bounds, ",").cast("array<bigint>") for bounds in (starts, ends)
    )
    overlaps = zip_with(
        starts,
        ends,
        lambda start, end: (start <= col("last_location"))
        & (end >= col("first_location")),
    )
    return file_index.filter(array_contains(overlaps, True))


def split_oversized_buckets(
    row_counts: DataFrame, existing_buckets: DataFrame, rows_per_file: int
) -> DataFrame:
    """Split oversized buckets into evenly sized ranges and return each location-day with its new bucket.

    ``row_counts`` must be materialized and hold the ``row_count`` of every location-day in the affected buckets. The
    first range keeps the original bucket ID. The rest get IDs above the highest in ``existing_buckets`` for that date.
    """
    num_files_expr = f"IF(row_count_total < {SPLIT_THRESHOLD_RATIO * rows_per_file}, 1, round(row_count_total / {rows_per_file}))"
    # Assign by the midpoint of each location's rows so that a very large location gets its own range.
    part_expr = (
        f"floor((row_count_upto - row_count / 2) / row_count_total * {num_files_expr})"
    )
    totals_df = add_running_totals(
        row_counts.filter("row_count > 0"), BUCKET_KEYS, ["location_id"], ["row_count"]
    )
    parts_df = materialize(
        totals_df.select(*row_counts.columns, *alias_columns(part=part_expr))
    )

    is_new_bucket = (
        row_number().over(Window.partitionBy(*BUCKET_KEYS).orderBy("part")) > 1
    )
    bucket_offset = count_if("is_further").over(
        Window.partitionBy("local_date").orderBy("location_bucket", "part")
    )
    max_bucket_df = existing_buckets.groupBy("local_date").agg(
        F.max("location_bucket").alias("highest")
    )
    ranges = (
        parts_df.select(*BUCKET_KEYS, "part")
        .distinct()
        .withColumn("is_further", is_new_bucket)
    )
    ranges = ranges.withColumn("further", bucket_offset).join(
        max_bucket_df, "local_date", "left"
    )
    bucket_id = alias_columns(
        location_bucket="int(IF(is_further, coalesce(highest, 0) + further, location_bucket))"
    )
    return parts_df.join(ranges, [*BUCKET_KEYS, "part"]).select(
        *LOCATION_DAY_KEYS, "row_count", *bucket_id
    )
