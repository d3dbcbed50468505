"""Track expected daily files, their arrival times, and compliance with the delivery SLA."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    octet_length,
    sha2,
    sort_array,
    split,
    struct,
    when,
)

from airtrust.functions.archive_keys import archive_key
from airtrust.functions.csv_text import header_names
from airtrust.functions.dates import (
    SECONDS_PER_HOUR,
    date_sequence,
    delivery_deadline,
    month_start,
    seconds_between,
    utc_date,
)
from airtrust.functions.stats import is_true, zero_if_null
from airtrust.operators.raw_files import previous_header
from airtrust.scale.joins import join_null_safe
from airtrust.scale.ordering import compute_exact_quantiles
from airtrust.scale.scratch import materialize
from airtrust.schema import FILE_KEYS

HTTP_OK = 200
HTTP_NOT_FOUND = 404
HTTP_GONE = 410


def has_status(status: int) -> Column:
    """Check whether a fetch returned this HTTP status. Null-safe, because a timeout has no status."""
    return col("http_status").eqNullSafe(status)


def expected_manifest(locations: DataFrame, start: date, end: date) -> DataFrame:
    """List the object key of each location-day from ``start`` to ``end``, skipping days before ``monitored_from``."""
    first_date = (
        greatest("monitored_from", lit(start))
        if "monitored_from" in locations.columns
        else lit(start)
    )
    days = locations.select(
        "location_id", explode(date_sequence(first_date, lit(end))).alias("file_date")
    )
    return days.withColumn("object_key", archive_key("location_id", "file_date"))


def with_deadline(files: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``due_at``, which is null for a location whose time zone is not listed."""
    with_timezone = files.join(
        stations.select("location_id", "timezone"), "location_id", "left"
    )
    return with_timezone.withColumn(
        "due_at", delivery_deadline("file_date", "timezone")
    ).drop("timezone")


def _lateness_hours() -> Column:
    return (seconds_between("due_at", "arrived_at") / SECONDS_PER_HOUR).alias(
        "file_lateness_hours"
    )


def _first_deliveries(fetch_log: DataFrame) -> DataFrame:
    """Return the time and size of each file's first successful fetch, and its first non-null header."""
    order_cols = ("fetched_at", "fetch_id")
    header_fetch = when(
        col("header_line").isNotNull(), struct(*order_cols, "header_line")
    )
    return (
        fetch_log.filter(col("http_status") == HTTP_OK)
        .groupBy(*FILE_KEYS)
        .agg(
            F.min("fetched_at").alias("arrived_at"),
            F.min(struct(*order_cols, "size_bytes"))["size_bytes"].alias("size_bytes"),
            F.min(header_fetch)["header_line"].alias("header_line"),
        )
    )


def compact_fetch_log(fetch_log: DataFrame) -> DataFrame:
    """Keep only the rows :func:`file_health` needs: each file's first successful fetch, and the first with a header."""
    fetch = struct("fetched_at", "fetch_id", "header_line", "size_bytes", "http_status")
    first_fetches = array(
        F.min(fetch), F.min(when(col("header_line").isNotNull(), fetch))
    ).alias("firsts")
    files = (
        fetch_log.filter(col("http_status") == HTTP_OK)
        .groupBy(*FILE_KEYS)
        .agg(first_fetches)
    )
    return files.select(*FILE_KEYS, inline(array_distinct(array_compact("firsts"))))


def boundary_header_fetches(fetches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the first and last fetch with a header per location and period, given a compacted fetch log."""
    keys = [*group_cols, "location_id"]
    fetch = struct("file_date", *fetches.drop(*keys, "file_date").columns)
    boundaries = array_distinct(array(F.min(fetch), F.max(fetch))).alias("ends")
    return (
        fetches.filter(col("header_line").isNotNull())
        .groupBy(*keys)
        .agg(boundaries)
        .select(*keys, inline("ends"))
    )


def _with_schema_changes(deliveries: DataFrame) -> DataFrame:
    header = col("header_line")
    with_previous = deliveries.withColumn(
        "earlier_line", coalesce(previous_header(header), header)
    )
    return with_previous.withColumn("schema_changed", header != col("earlier_line"))


def arrival_ledger(fetch_log: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each file's first arrival time, its lateness in hours, and the number of earlier failed attempts."""
    arrivals = materialize(
        with_deadline(_first_deliveries(fetch_log).drop("header_line"), stations)
    )
    # Inner-join two materialized tables so that a key skewed by a retry storm can be split across tasks.
    failures = (
        fetch_log.filter(~has_status(HTTP_OK))
        .join(arrivals, FILE_KEYS)
        .filter(col("fetched_at") < col("arrived_at"))
        .groupBy(*FILE_KEYS)
        .agg(count_distinct("fetch_id").alias("failed_attempts"))
    )
    return arrivals.join(failures, FILE_KEYS, "left").select(
        *arrivals.columns,
        _lateness_hours(),
        zero_if_null("failed_attempts").alias("failed_attempts"),
    )


def schema_history(fetch_log: DataFrame) -> DataFrame:
    """Number each location's schema versions and list the columns added and removed by each change."""
    current_cols = split("header_line", ",")
    previous_cols = split("earlier_line", ",")
    running_window = Window.partitionBy("location_id").orderBy("file_date")
    headers = _first_deliveries(fetch_log.filter(col("header_line").isNotNull()))
    return _with_schema_changes(headers).select(
        *FILE_KEYS,
        current_cols.alias("column_names"),
        "schema_changed",
        (count_if("schema_changed").over(running_window) + 1).alias("schema_version"),
        sort_array(array_except(current_cols, previous_cols)).alias("added_columns"),
        sort_array(array_except(previous_cols, current_cols)).alias("removed_columns"),
    )


def file_health(fetch_log: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the file-level health metrics for each location-day: lateness and whether the schema changed."""
    files = with_deadline(_with_schema_changes(_first_deliveries(fetch_log)), stations)
    return files.select(
        "location_id",
        col("file_date").alias("local_date"),
        _lateness_hours(),
        "schema_changed",
    )


def missing_files(
    manifest: DataFrame, fetch_log: DataFrame, stations: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the expected files not received by ``as_of``: ``overdue`` if past their deadline, else ``pending``."""
    fetches = (
        fetch_log.filter(col("fetched_at") <= as_of)
        .groupBy(*FILE_KEYS)
        .agg(
            count_distinct("fetch_id").alias("attempts"),
            bool_or(has_status(HTTP_OK)).alias("arrived"),
        )
    )
    missing = manifest.join(fetches, FILE_KEYS, "left").filter(~is_true("arrived"))
    status = when(col("due_at") < as_of, "overdue").otherwise("pending").alias("status")
    attempts = zero_if_null("attempts").alias("attempts")
    return with_deadline(missing, stations).select(
        *FILE_KEYS, "object_key", "due_at", status, attempts
    )


def delivery_commitment_report(
    manifest: DataFrame, fetch_log: DataFrame, stations: DataFrame
) -> DataFrame:
    """Count on-time, late and missing files per provider and month, with the median and maximum delay."""
    keys = ["provider", "month_start"]
    lateness = col("file_lateness_hours")
    expected = with_deadline(manifest, stations).join(
        stations.select("location_id", "provider"), "location_id", "left"
    )
    files = materialize(
        expected.join(_first_deliveries(fetch_log), FILE_KEYS, "left").select(
            "provider", month_start("file_date").alias("month_start"), _lateness_hours()
        )
    )
    counts = files.groupBy(*keys).agg(
        count("*").alias("expected_files"),
        count_if(lateness <= 0).alias("on_time"),
        count_if(lateness > 0).alias("late"),
        count_if(lateness.isNull()).alias("never_arrived"),
        (count_if(lateness <= 0) / count("*")).alias("on_time_share"),
    )
    late_files = files.filter(lateness > 0).withColumn("value", lateness)
    delays = compute_exact_quantiles(
        late_files, keys, {"median_late_hours": 0.5, "worst_late_hours": 1.0}
    )
    return join_null_safe(counts, delays, keys, "left")


def platform_outage_days(fetch_log: DataFrame) -> DataFrame:
    """Count fetch outcomes per UTC day. A day is a discontinuity if at least half of the locations get HTTP 410."""
    outcomes = {"succeeded": HTTP_OK, "not_found": HTTP_NOT_FOUND, "gone": HTTP_GONE}
    fetches = fetch_log.select(
        "fetch_id",
        "location_id",
        utc_date("fetched_at").alias("fetch_date"),
        "http_status",
    )
    counts = [count_if(has_status(code)).alias(name) for name, code in outcomes.items()]
    per_location = (
        fetches.distinct()
        .groupBy("fetch_date", "location_id")
        .agg(count("*").alias("attempts"), *counts)
    )
    per_day = per_location.groupBy("fetch_date").agg(
        *[F.sum(name).alias(name) for name in ("attempts", *outcomes)],
        F.sum(col("attempts") - sum(col(name) for name in outcomes)).alias(
            "other_failures"
        ),
        count("*").alias("locations"),
        count_if(col("gone") > 0).alias("gone_locations"),
    )
    return per_day.withColumn(
        "is_discontinuity", 2 * col("gone_locations") >= col("locations")
    )


def publications(archive: DataFrame) -> DataFrame:
    """Replace the ``body`` of each archived version with its size in bytes and its normalised header line."""
    column_names = header_names("body")
    metadata_cols = {
        "size_bytes": octet_length("body").cast("bigint"),
        "header_line": when(F.size(column_names) > 0, array_join(column_names, ",")),
    }
    return archive.withColumns(metadata_cols).drop("body")


def append_publication_fetches(fetch_log: DataFrame, published: DataFrame) -> DataFrame:
    """Append a synthetic successful fetch for each row of :func:`publications`, timestamped at its publication.

    Synthetic ids are offset beyond the 64-bit range, so on timestamp ties they sort after logged fetches, by version.
    """
    fetch_cols = {
        "fetch_id": expr(f"version_id + {2**64}"),
        "fetched_at": col("published_at"),
        "http_status": lit(HTTP_OK),
    }
    return fetch_log.union(published.withColumns(fetch_cols).select(*fetch_log.columns))


def audit_bronze(archive: DataFrame, bronze: DataFrame) -> DataFrame:
    """Reconcile the bronze files, given as ``object_key`` and ``body``, with the archive, byte for byte.

    Bodies are hashed with SHA-256 on the map side, so file contents are never shuffled.
    """
    digest = sha2("body", 256).alias("digest")
    size = octet_length("body").cast("bigint").alias("bytes")
    versions = archive.select(
        archive_key(*FILE_KEYS).alias("object_key"),
        "published_at",
        "version_id",
        digest,
        size,
    )
    latest_versions = versions.groupBy("object_key").agg(
        F.max(struct("published_at", "version_id", "digest", "bytes")).alias("current")
    )
    published = versions.select(
        "object_key", "digest", lit(True).alias("was_published")
    ).distinct()
    bronze_files = bronze.select("object_key", digest, size).join(
        published, ["object_key", "digest"], "left"
    )
    verdict = (
        when(col("digest").isNull(), "not_copied")
        .when(col("current").isNull(), "no_source")
        .when(col("digest") == col("current.digest"), "identical")
        .when(col("was_published"), "superseded")
        .otherwise("differs")
    )
    return latest_versions.join(bronze_files, "object_key", "full").select(
        "object_key",
        verdict.alias("verdict"),
        col("current.bytes").alias("source_bytes"),
        col("bytes").alias("bronze_bytes"),
    )
