"""Zone guarantees: bronze is append-only, silver never loses or duplicates rows, and gold retains every alert."""

import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.errors import ParseException, SparkRuntimeException
from pyspark.sql.functions import col

from airtrust.operators.raw_files import current_versions
from airtrust.sources import silver as silver_module
from airtrust.sources.bounded_sql import UnboundedReadError
from airtrust.sources.bronze import BronzeZone
from airtrust.sources.files import Folder
from airtrust.sources.gold import GoldZone, UnfusedAlertsError
from airtrust.sources.silver import RowCountMismatchError, SilverZone
from airtrust.sources.table import AppendOnlyTable, PartitionedTable
from tests.builders import at, day, make_df, make_readings, rows, version
from tests.interruptions import SimulatedInterruption, stopping_at

FUSED_SCHEMA = (
    "scope string, scope_id bigint, parameter string, local_date date, z double, contributors bigint, "
    "incidents bigint, reasons array<string>, status string, trust_score double"
)


def key(location: int, day_of_month: int) -> str:
    return f"records/csv.gz/locationid={location}/year=2024/month=01/location-{location}-202401{day_of_month:02d}.csv.gz"


def snapshot_files(folder: Folder) -> dict[Path, tuple[int, bytes]]:
    files = filter(Path.is_file, Path(folder.path).rglob("*"))
    return {path: (path.stat().st_mtime_ns, path.read_bytes()) for path in files}


def test_ingest_reports_kept_copied_and_missing_files_and_is_idempotent(
    spark, tmp_path, caplog
):
    folder = Folder(spark, str(tmp_path / "with space and é"))
    bronze = BronzeZone(folder)
    versions = [
        version(1, 1, 1, [1]),
        version(2, 1, 2, [2]),
        version(3, 1, 2, ["µ\r"], 1),
    ]
    archive = make_df(spark, "archive_files", versions)
    # Simulate files left by an interrupted copy, including one whose key attempts path traversal out of the zone.
    leftover_files = [
        (key(1, 1), at(20), "cut o"),
        (key(1, 2) + ".tmp", at(20), "x"),
        ("../escape", at(20), "x"),
    ]
    bronze.adopt(make_df(spark, "bronze_files", leftover_files))

    first_run = rows(
        bronze.ingest(archive, [1], day(1), day(3)),
        "file_date",
        "status",
        "arrived_at",
        "text_sha256",
    )
    assert first_run == [
        (day(1), "kept", at(20), hashlib.sha256(b"cut o").hexdigest()),
        (
            day(2),
            "copied",
            at(4, 1),
            hashlib.sha256(versions[2][-1].encode()).hexdigest(),
        ),
        (day(3), "missing", None, None),
    ]
    assert (
        gzip.decompress(Path(folder.path, key(1, 2)).read_bytes())
        == versions[2][-1].encode()
    )
    assert key(1, 3) in caplog.text and not (tmp_path / "escape").exists()

    before = snapshot_files(folder / "records")
    second_run = rows(
        bronze.ingest(archive, [1], day(1), day(3)),
        "file_date",
        "status",
        "arrived_at",
        "text_sha256",
    )
    assert second_run == [
        first_run[0],
        (day(2), "kept", *first_run[1][2:]),
        first_run[2],
    ]
    assert snapshot_files(folder / "records") == before
    assert rows(bronze.scan(), "object_key", "body") == [
        (key(1, 1), "cut o"),
        (key(1, 2), versions[2][-1]),
    ]


def test_files_copied_by_interrupted_ingest_keep_original_arrival_time(spark, folder):
    bronze = BronzeZone(folder)
    archive = make_df(spark, "archive_files", [version(1, 1, 1, [1])])
    with stopping_at(AppendOnlyTable, "add"):
        bronze.ingest(archive, [1], day(1), day(1))
    republished = archive.union(
        make_df(spark, "archive_files", [version(2, 1, 1, [2], 9)])
    )
    assert rows(
        bronze.ingest(republished, [1], day(1), day(1)), "status", "arrived_at"
    ) == [("kept", at(3))]


def test_revision_is_stored_alongside_original_and_crawled_once(spark, folder):
    bronze = BronzeZone(folder)
    versions = [version(1, 1, 1, [1]), version(2, 1, 1, [5, 6], 9)]
    for available_versions in (versions[:1], versions, versions):
        archive = make_df(spark, "archive_files", available_versions)
        bronze.crawl(bronze.take_in(archive, current_versions(archive)))
    arrival_times = dict(rows(bronze.ledger.read(), "object_key", "arrived_at"))
    assert arrival_times == {key(1, 1): at(3), f"revisions/2/{key(1, 1)}": at(3, 9)}
    assert rows(bronze.scan(), "body") == [(versions[0][-1],)]
    assert bronze.catalogue.read().count() == 2
    assert rows(bronze.structures(), "row_count") == [(2,)]


def test_scan_tolerates_empty_and_corrupt_files(spark, folder):
    bronze = BronzeZone(folder)
    assert bronze.scan().isEmpty()
    existing_files = [
        (key(1, 1), at(1), ""),
        (key(1, 2), at(1), "a"),
        (key(2, 2), at(1), "b"),
    ]
    bronze.adopt(make_df(spark, "bronze_files", existing_files))
    # Simulate a corrupt file with bytes that are not valid gzip.
    Path(folder.path, key(1, 3)).write_bytes(b"not gzip")
    assert rows(bronze.scan([1]), "file_date", "body") == [
        (day(1), ""),
        (day(2), "a"),
        (day(3), None),
    ]
    assert rows(bronze.scan(start=day(2), end=day(2)), "body") == [("a",), ("b",)]
    assert rows(
        bronze.load(make_df(spark, "object_key string", [(key(1, 3),)])),
        "body",
        "unreadable",
    ) == [(None, True)]
    assert rows(bronze.unreadable.read(), "object_key") == [(key(1, 3),)]
    with pytest.raises(SparkRuntimeException, match="does not hold"):
        bronze.load(make_df(spark, "object_key string", [(key(9, 9),)])).collect()


@pytest.fixture
def silver(spark, folder):
    """Return a silver zone with stations 1 to 6 on days 1 and 2, in two buckets, and only station 1 on day 3."""
    zone = SilverZone(folder, file_bytes=40)
    readings = [
        row
        for location in range(1, 7)
        for n in (1, 2)
        for row in make_readings(n, [n], location_id=location)
    ]
    zone.replace_days(make_df(spark, "measurements", readings + make_readings(3, [3])))
    return zone


def merge(spark, silver):
    files = make_df(
        spark,
        "archive_files",
        [version(1, 1, 1, [7, 7]), version(2, 1, 3, []), version(3, 2, 4, [8])],
    )
    silver.merge_files(files, make_df(spark, "unit_factors", []))


EXPECTED_MERGED_ROWS = sorted(
    [
        (location, day(n), n)
        for location in range(1, 7)
        for n in (1, 2)
        if (location, n) != (1, 1)
    ]
    + [(1, day(1), 7), (1, day(1), 7), (2, day(4), 8)]
)


def test_merge_idempotently_replaces_deletes_and_inserts_station_days(spark, silver):
    before = snapshot_files(silver.table.folder / "local_date=2024-01-02")
    for _ in range(2):
        merge(spark, silver)
        assert (
            rows(
                spark.read.parquet(silver.table.folder.path),
                "location_id",
                "local_date",
                "value",
            )
            == EXPECTED_MERGED_ROWS
        )
    assert snapshot_files(silver.table.folder / "local_date=2024-01-02") == before


def test_merge_interrupted_after_deleting_partitions_recovers_without_data_loss(
    spark, silver, monkeypatch
):
    original_write = PartitionedTable._write

    def truncate_partitions_and_fail(table, staged, stale):
        original_write(table, staged.limit(0), stale)
        raise SimulatedInterruption

    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(PartitionedTable, "_write", truncate_partitions_and_fail)
        merge(spark, silver)
    assert silver.table.read(day(1), day(1)).count() < 5
    merge(spark, silver)
    assert (
        rows(silver.history(), "location_id", "local_date", "value")
        == EXPECTED_MERGED_ROWS
    )


def test_corrupt_bronze_file_is_skipped_by_merge_and_refetched(spark, silver, tmp_path):
    bronze = BronzeZone(Folder(spark, str(tmp_path / "bronze")))
    factors = make_df(spark, "unit_factors", [])
    archive = make_df(
        spark, "archive_files", [version(1, 1, 3, [7, 7]), version(2, 1, 4, [8])]
    )
    bronze.take_in(archive, current_versions(archive))
    # Truncate the first file to corrupt it.
    corrupt_path = Path(bronze.folder.path, key(1, 3))
    corrupt_path.write_bytes(corrupt_path.read_bytes()[:-6])

    silver.merge_files(bronze.scan(), factors)
    assert rows(silver.read_slice([1], day(3)), "value") == [(3,), (8,)]
    assert rows(bronze.unreadable.read(), "object_key") == [(key(1, 3),)]
    silver.merge_files(bronze.take_in(archive, current_versions(archive)), factors)
    assert rows(silver.read_slice([1], day(3)), "value") == [(7,), (7,), (8,)]


def test_bucket_count_grows_with_partition_size_so_location_reads_scan_few_files(
    spark, folder
):
    zone = SilverZone(folder, file_bytes=400)
    zone.replace_days(
        make_df(spark, "measurements", make_readings(1, [0], location_id=0))
    )
    readings = [
        row
        for location in range(1, 500)
        for n in (1, 2)
        for row in make_readings(n, [location], location_id=location)
    ]
    zone.replace_days(make_df(spark, "measurements", readings))
    zone.replace_days(
        make_df(spark, "measurements", make_readings(1, [-7], location_id=7))
    )

    assert zone.history().count() == len(readings) + 1 and rows(
        zone.read_slice([0]), "value"
    ) == [(0,)]
    slice_df = zone.read_slice([7])
    assert rows(slice_df, "value") == [(-7,), (7,)]
    scan = slice_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert (
        scan.selectedPartitions().totalNumberOfFiles()
        <= len(zone.history().inputFiles()) / 10
    )


def test_merge_raises_on_row_count_mismatch(spark, silver, monkeypatch):
    original_raw_rows = silver_module.raw_rows
    monkeypatch.setattr(
        silver_module,
        "raw_rows",
        lambda files: original_raw_rows(files).filter("value <> '8'"),
    )
    with pytest.raises(RowCountMismatchError):
        merge(spark, silver)


def test_read_slice_prunes_partitions_and_requires_bounds(silver):
    reopened = SilverZone(silver.folder)
    slice_df = reopened.read_slice([2, 2, 99], day(2), day(9))
    assert rows(slice_df, "location_id", "local_date") == [(2, day(2))]
    assert [Path(path).parts[-3:-1] for path in slice_df.inputFiles()] == [
        ("local_date=2024-01-02", "location_bucket=0")
    ]
    for unbounded_kwargs in ({}, {"start": day(1)}):
        with pytest.raises(ValueError):
            reopened.read_slice(**unbounded_kwargs)


def publish(spark, gold, status_by_day, days=None):
    records = [
        ("station", 1, "o3", day(n), 4.0, 1, 0, [], status, 0.9)
        for n, status in status_by_day.items()
    ]
    fused_df = make_df(spark, FUSED_SCHEMA, records)
    gold.publish(
        fused_df.withColumn("location_id", col("scope_id")), fused_df, fused_df, days
    )


def test_republishing_date_range_preserves_other_dates_and_withdrawn_alerts(
    spark, folder
):
    gold = GoldZone(folder)
    publish(spark, gold, {1: "escalated", 2: "quarantined", 3: "escalated"})
    publish(spark, gold, {1: "quarantined", 2: "escalated"}, days=(day(2), day(3)))

    tables = gold.tables(day(1), day(9))
    assert rows(tables["fused_alerts"], "local_date", "status") == [
        (day(1), "escalated"),
        (day(2), "escalated"),
    ]
    assert rows(tables["withdrawn_alerts"], "local_date") == [(day(3),)]
    for name in ("scored_alerts", "quality_incidents"):
        assert rows(tables[name], "local_date") == [(day(1),), (day(2),)]
    assert "quarantined" in folder.read_text("trust_score.md")

    before = snapshot_files(gold.fused_alerts.folder)
    publish(spark, gold, {1: "escalated", 2: "escalated"})
    assert snapshot_files(gold.fused_alerts.folder) == before
    publish(spark, gold, {3: "escalated"})
    assert (
        rows(gold.standing_alerts(), "local_date")
        == rows(gold.scored_alerts.read(), "local_date")
        == [(day(3),)]
    )


def test_publish_rejects_unfused_alerts(spark, folder):
    alerts = make_df(
        spark,
        FUSED_SCHEMA,
        [("station", 1, "o3", day(1), 4.0, 1, 0, [], "escalated", 0.9)],
    )
    with pytest.raises(UnfusedAlertsError):
        GoldZone(folder).publish(alerts, alerts, alerts.filter("z < 0"))
    assert not folder.exists()


def test_sql_is_restricted_to_date_range_and_rejects_commands(spark, folder):
    gold = GoldZone(folder)
    publish(spark, gold, {1: "escalated", 2: "quarantined", 3: "escalated"})
    query = "WITH shown AS (SELECT status, '{x}' AS mark FROM fused_alerts) SELECT * FROM shown ORDER BY status DESC;"
    result = gold.sql(query, day(2), day(3))
    assert [tuple(row) for row in result.collect()] == [
        ("quarantined", "{x}"),
        ("escalated", "{x}"),
    ]
    assert not any("2024-01-01" in path for path in result.inputFiles())
    with pytest.raises(ParseException):
        gold.sql("DROP VIEW fused_alerts", day(1), day(2))
    with pytest.raises(ValueError):
        gold.sql("SELECT * FROM fused_alerts", None, day(2))


def test_sql_cannot_bypass_date_range_via_path_or_view(spark, folder):
    gold = GoldZone(folder)
    publish(spark, gold, {1: "escalated", 2: "quarantined"})
    gold.fused_alerts.read().createOrReplaceTempView("all_days")
    for source in (
        f"parquet.`{gold.fused_alerts.folder.path}`",
        "all_days",
        "IDENTIFIER('all' || '_days')",
    ):
        nested_query = f"SELECT (SELECT max((SELECT count(*) FROM {source})) FROM scored_alerts) FROM fused_alerts"
        for query in (
            f"SELECT * FROM {source}",
            f"WITH own AS (FROM {source} SELECT z) SELECT * FROM own",
            nested_query,
        ):
            with pytest.raises(UnboundedReadError):
                gold.sql(query, day(2), day(2))
    allowed_query = "SELECT n, (SELECT count(*) FROM fused_alerts) AS alerts FROM VALUES (1) AS own(n) JOIN extra ON id = n"
    assert rows(gold.sql(allowed_query, day(2), day(2), extra=spark.range(3))) == [
        (1, 1)
    ]
