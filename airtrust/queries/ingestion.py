"""Queries for ingestion from the archive to silver, plus source profiling and delivery reports."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airtrust.operators import conform, delivery, profiling, raw_files
from airtrust.queries.context import (
    create_populated_bronze,
    create_empty_zones,
    load,
    create_zones_with_history,
)
from airtrust.scale.parallel import get_parallelism
from airtrust.sources import bronze_sql
from airtrust.sources.bronze import BronzeZone

# Default date ranges for the queries: the historical period, followed by the days still to be ingested.
HISTORY_START = date(2023, 12, 25)
HISTORY_END = date(2024, 3, 26)
INTAKE_START = date(2024, 3, 27)
INTAKE_END = date(2024, 4, 2)

LINES_BY_UNIT = """
SELECT file_location_id, parameter, units, count(*) AS line_count, count_if(value IS NULL) AS empty_values,
       count(DISTINCT file_date) AS file_count, min(file_date) AS first_date, max(file_date) AS last_date
FROM bronze GROUP BY ALL
"""


def _load_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current files and repartition across all cores, since they are much larger once decompressed."""
    files = raw_files.current_files(load(spark, data_dir, "archive_files"))
    return files.repartition(get_parallelism(spark), "version_id")


def _ingest_bronze_files(
    spark: SparkSession, data_dir: str, bronze: BronzeZone
) -> DataFrame:
    archive = load(spark, data_dir, "archive_files")
    return bronze.take_in(archive, raw_files.current_versions(archive))


def expected_manifest(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    end: date = INTAKE_END,
) -> DataFrame:
    """List the archive key of every location-day for which a file is expected."""
    return delivery.expected_manifest(load(spark, data_dir, "stations"), start, end)


def ingest_archive_to_bronze(
    spark: SparkSession,
    data_dir: str,
    start: date = INTAKE_START,
    end: date = INTAKE_END,
) -> DataFrame:
    """Resume an interrupted copy of a date range into bronze, and report each file as kept, copied or missing."""
    bronze = create_empty_zones(spark).bronze
    bronze.adopt(load(spark, data_dir, "bronze_files"))
    return bronze.ingest(
        load(spark, data_dir, "archive_files"),
        load(spark, data_dir, "stations"),
        start,
        end,
    )


def read_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all bronze files into one raw table, parsing each file with its own header."""
    return raw_files.raw_rows(
        _ingest_bronze_files(spark, data_dir, create_empty_zones(spark).bronze)
    )


def bronze_month_report(
    spark: SparkSession, data_dir: str, month: date = date(2024, 3, 1)
) -> DataFrame:
    """Summarise each location's raw data for one month, using SQL over only that month's gzip files."""
    return bronze_sql.sql(
        create_populated_bronze(spark, data_dir),
        LINES_BY_UNIT,
        bronze_sql.Bounds(months=[month]),
    )


def crawl_bronze_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue the schema of every bronze file and report schema changes."""
    bronze = create_empty_zones(spark).bronze
    bronze.crawl(_ingest_bronze_files(spark, data_dir, bronze))
    return bronze.structures()


def audit_bronze_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bronze copies with the archive byte for byte, marking each identical, superseded, damaged, absent or stray."""
    return delivery.audit_bronze(
        load(spark, data_dir, "archive_files"), load(spark, data_dir, "bronze_files")
    )


def conform_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all bronze files into a new silver table, and return the stored table."""
    zones = create_empty_zones(spark)
    zones.silver.merge_files(
        _ingest_bronze_files(spark, data_dir, zones.bronze),
        load(spark, data_dir, "unit_factors"),
    )
    return zones.silver.history()


def merge_files_into_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new, late and corrected files into the existing silver table, and report the outcome per location-day."""
    silver = create_zones_with_history(spark, data_dir).silver
    files = _load_archive_files(spark, data_dir)
    silver.merge_files(files, load(spark, data_dir, "unit_factors"))
    return profiling.merge_report(
        load(spark, data_dir, "measurements"), files, silver.history()
    )


def unit_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each parameter and unit spelling in silver, its conversion factor, and the files and lines that use it."""
    zones = create_empty_zones(spark)
    zones.silver.merge_files(
        _ingest_bronze_files(spark, data_dir, zones.bronze),
        load(spark, data_dir, "unit_factors"),
    )
    return conform.conversion_report(zones.silver.lineage())


def silver_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver and list its files, each with its size, row count and location range."""
    return create_zones_with_history(spark, data_dir).silver.files().drop("file_name")


def read_silver_slice(
    spark: SparkSession,
    data_dir: str,
    timezone: str = "Europe/Berlin",
    start: date = date(2024, 2, 26),
    end: date = date(2024, 3, 3),
) -> DataFrame:
    """Return the readings of one time zone's stations in a date range, using partition pruning."""
    stations = load(spark, data_dir, "stations").filter(col("timezone") == timezone)
    return create_zones_with_history(spark, data_dir).silver.read_slice(
        stations, start, end
    )


def arrival_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily file's first arrival time with the 72-hour delivery SLA."""
    return delivery.arrival_ledger(
        load(spark, data_dir, "fetch_log"), load(spark, data_dir, "stations")
    )


def missing_files(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
    as_of: datetime = datetime(2024, 3, 29, 12, tzinfo=UTC),
) -> DataFrame:
    """List the expected files that had not arrived by ``as_of``, each marked as pending or overdue."""
    manifest = expected_manifest(spark, data_dir, start, end)
    stations = load(spark, data_dir, "stations")
    return delivery.missing_files(
        manifest, load(spark, data_dir, "fetch_log"), stations, as_of
    )


def schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each location's header versions over time, with the columns added and removed."""
    return delivery.schema_history(load(spark, data_dir, "fetch_log"))


def delivery_commitment_report(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
) -> DataFrame:
    """Report delivery SLA compliance per provider and month."""
    manifest = expected_manifest(spark, data_dir, start, end)
    stations = load(spark, data_dir, "stations")
    return delivery.delivery_commitment_report(
        manifest, load(spark, data_dir, "fetch_log"), stations
    )


def platform_outage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fetch outcomes per day, flagging platform-wide outages such as a retired endpoint."""
    return delivery.platform_outage_days(load(spark, data_dir, "fetch_log"))


def profile_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the time span, cadence, duplicates and obvious failures of every station and parameter."""
    return profiling.profile_source(load(spark, data_dir, "measurements"))


def reconcile_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spellings, units, value types and cadence across providers."""
    conformed_df = conform.with_conformed_columns(
        raw_files.raw_rows(_load_archive_files(spark, data_dir))
    )
    return profiling.reconcile_providers(
        conformed_df, load(spark, data_dir, "stations")
    )


def conformance_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unconvertible units, unit changes and unparseable fields in the raw files per station, parameter and day."""
    raw_df = raw_files.raw_rows(_load_archive_files(spark, data_dir))
    counts = profiling.spelling_counts(conform.with_conformed_columns(raw_df))
    return profiling.conformance_violations(
        profiling.conformance_counts(counts, load(spark, data_dir, "unit_factors"))
    )
