"""The bronze zone: raw archive files exactly as published, with an arrival ledger and a file catalogue.

Bronze files are immutable: they are never overwritten or deleted. Layout::

    records/csv.gz/...     each file under its archive key
    revisions/<version>/   later versions of files that were already stored
    strays/                imported files whose key is not a valid archive key
    ledger/                arrival time and checksum of each stored file
    publications/          every version published by the archive, including superseded ones
    holdings/              mapping from each ingested version to the stored file with its content
    synced/                already processed files of an archive folder, by size and modification time
    unreadable/            stored files that were found to be corrupt
    catalogue/             column names and row count of each stored file
    checks/                unparseable fields and units of each checked file, per parameter and unit spelling
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    sha2,
    struct,
    substring,
    substring_index,
    when,
    xxhash64,
)

from airtrust.functions.archive_keys import KEY_PREFIX, archive_key, parse_file_date
from airtrust.functions.dates import in_date_range
from airtrust.operators.delivery import expected_manifest
from airtrust.operators.raw_files import (
    current_versions,
    file_structures,
    structural_changes,
    with_default_delivery,
)
from airtrust.scale.parallel import run_concurrently
from airtrust.scale.scratch import materialize
from airtrust.schema import FILE_KEYS, VERSION_KEYS, VERSION_SCHEMA
from airtrust.sources.files import Folder
from airtrust.sources.inputs import to_locations_df
from airtrust.sources.objects import fetch_objects, list_objects, store_objects
from airtrust.sources.table import AppendOnlyTable

logger = logging.getLogger(__name__)

REVISIONS_PREFIX = "revisions"

_LEDGER_SCHEMA = "object_key string, arrived_at timestamp, text_sha256 string"
_PUBLICATIONS_SCHEMA = f"{VERSION_SCHEMA}, size_bytes bigint, header_line string"
_STORED_VERSIONS_SCHEMA = f"{VERSION_SCHEMA}, object_key string, text_sha256 string"
_SYNCED_SCHEMA = (
    "object_key string, size_bytes bigint, modified_at timestamp, status string"
)
_CATALOGUE_SCHEMA = (
    "object_key string, location_id bigint, file_date date, stored_at timestamp, "
    "column_names array<string>, row_count bigint"
)
_CHECKS_SCHEMA = (
    "object_key string, counts array<struct<parameter:string, unit_spelling:string, readings:bigint, "
    "bad_values:bigint, bad_times:bigint, bad_sensor_ids:bigint>>"
)
_ARCHIVE_KEY_PATTERN = rf"\A{KEY_PREFIX}/locationid=-?[0-9]+/year=[0-9]{{4}}/month=[0-9]{{2}}/\w[\w.-]{{0,200}}\z"
_MAX_LOGGED_MISSING_KEYS = 5
# Folder sources have no version IDs, so these are derived from each file's key, size and modification time.
_FOLDER_DELIVERY_ID = -1


def _body_sha256() -> Column:
    return sha2("body", 256).alias("text_sha256")


def list_daily_files(root: Folder, locations: Sequence[int] | None = None) -> DataFrame:
    """List the key, location, date, size and modification time of each file in ``root`` with a valid archive key."""
    names = (
        (root / KEY_PREFIX).names()
        if locations is None
        else {f"locationid={location}" for location in locations}
    )
    listing = list_objects(
        root,
        [f"{KEY_PREFIX}/{name}" for name in names if name.startswith("locationid=")],
    )
    key_columns = {
        "location_id": regexp_extract("object_key", "locationid=([^/]*)", 1).try_cast(
            "bigint"
        ),
        "file_date": parse_file_date(substring_index("object_key", "/", -1)),
    }
    return listing.withColumns(key_columns).filter(
        col("object_key") == archive_key(*FILE_KEYS)
    )


@dataclass(frozen=True)
class BronzeZone:
    folder: Folder

    @property
    def ledger(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.folder / "ledger", _LEDGER_SCHEMA, ["object_key"])

    @property
    def publications(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.folder / "publications", _PUBLICATIONS_SCHEMA, VERSION_KEYS
        )

    @property
    def holdings(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.folder / "holdings", _STORED_VERSIONS_SCHEMA, VERSION_KEYS
        )

    @property
    def synced(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.folder / "synced",
            _SYNCED_SCHEMA,
            ["object_key", "size_bytes", "modified_at"],
        )

    @property
    def unreadable(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.folder / "unreadable",
            "object_key string, stored_at timestamp",
            ["object_key"],
        )

    @property
    def catalogue(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.folder / "catalogue", _CATALOGUE_SCHEMA, ["object_key"]
        )

    @property
    def checks(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.folder / "checks", _CHECKS_SCHEMA, ["object_key"])

    def current_keys(self) -> DataFrame:
        """Return the ``object_key`` of the current stored version of each location-day."""
        stored = self.holdings.read()
        return stored.join(current_versions(stored), VERSION_KEYS, "left_semi").select(
            *FILE_KEYS, "object_key"
        )

    def ingest(
        self,
        archive: DataFrame,
        locations: DataFrame | Sequence[int],
        start: date,
        end: date,
    ) -> DataFrame:
        """Copy the current version of every location-day in the date range that is not in bronze yet.

        Returns one row per location-day with status ``kept``, ``copied`` or ``missing``. A missing file is a
        completeness issue, not an error. An interrupted run can be completed by rerunning it.
        """
        manifest = expected_manifest(
            to_locations_df(self.folder.spark, locations), start, end
        )
        archive = archive.filter(col("file_date").between(start, end))
        is_stored = col("stored_at").isNotNull()
        is_published = col("version_id").isNotNull()
        status = (
            when(is_stored, "kept")
            .when(is_published, "copied")
            .otherwise("missing")
            .alias("status")
        )
        expected = fetch_objects(
            self.folder, manifest.join(current_versions(archive), FILE_KEYS, "left")
        )
        file_cols = [*FILE_KEYS, "object_key", "stored_at", "text_sha256"]
        plan = materialize(
            expected.select("*", _body_sha256()).select(
                *file_cols, "unreadable", "version_id", status
            )
        )

        to_copy = plan.filter(col("status") == "copied").select(
            *FILE_KEYS, "object_key", "version_id"
        )
        copied = self.load(
            store_objects(
                self.folder,
                archive.select("version_id", "body").join(to_copy, "version_id"),
            )
        )
        self.unreadable.add(plan.filter("unreadable"))
        self._record_arrivals(
            plan.filter(is_stored).select(*file_cols).union(copied.select(*file_cols)),
            archive,
        )
        missing = plan.filter(col("status") == "missing")
        if count := missing.count():
            examples = [
                row["object_key"] for row in missing.take(_MAX_LOGGED_MISSING_KEYS)
            ]
            logger.warning(
                "%d expected files are not in the archive, among them %s",
                count,
                ", ".join(examples),
            )
        report = plan.drop("text_sha256").join(self.ledger.read(), "object_key", "left")
        return report.select(
            *FILE_KEYS, "object_key", "status", "arrived_at", "text_sha256"
        )

    def take_in(self, archive: DataFrame, versions: DataFrame) -> DataFrame:
        """Ensure the given versions (at most one per file) are stored, and return them in the :meth:`load` format.

        Stored files are never overwritten, so a correction is stored separately as a revision. The same applies to a
        version whose existing copy is corrupt.
        """
        versions = with_default_delivery(versions).withColumn(
            "object_key", archive_key(*FILE_KEYS)
        )
        rev_id = concat_ws("-", "version_id", nullif("delivery", lit(0)))
        to_store = (
            with_default_delivery(archive)
            .select(*VERSION_KEYS, "body")
            .join(versions, VERSION_KEYS)
        )
        has_existing_files = self.folder.holds(KEY_PREFIX)
        files = stored = self.load(
            store_objects(
                self.folder, to_store.withColumn("revision_key", _revision_key(rev_id))
            )
        )
        if has_existing_files:
            # An interrupted run may have left the original of a revised file without a ledger entry.
            revised = self.ledger.unknown(
                versions.select(*FILE_KEYS, "object_key").join(
                    files, "object_key", "left_anti"
                )
            )
            originals = fetch_objects(self.folder, revised).select("*", _body_sha256())
            stored = files.unionByName(originals, allowMissingColumns=True)
        run_concurrently(
            self.folder.spark,
            lambda: self._record_arrivals(stored, archive),
            lambda: self.holdings.add(files.filter(~col("unreadable"))),
        )
        return files

    def mirror(self, source: Folder, listing: DataFrame) -> DataFrame:
        """Copy files listed by :func:`list_daily_files` byte for byte, and return them in the :meth:`load` format."""
        fetched = materialize(
            fetch_objects(source, listing).select("*", _body_sha256())
        )
        revision_key = _revision_key(substring(sha2("content", 256), 1, 32)).alias(
            "revision_key"
        )
        stored_keys = store_objects(
            self.folder,
            fetched.select(*FILE_KEYS, "object_key", "content", revision_key),
        )
        version_columns = {
            "delivery": lit(_FOLDER_DELIVERY_ID),
            "version_id": xxhash64(*FILE_KEYS, "size_bytes", "modified_at"),
            "published_at": col("modified_at"),
        }
        files = (
            fetched.drop("object_key", "content")
            .join(stored_keys, FILE_KEYS)
            .withColumns(version_columns)
        )
        run_concurrently(
            self.folder.spark,
            lambda: self.ledger.add(files.withColumn("arrived_at", col("modified_at"))),
            lambda: self.holdings.add(files.filter(~col("unreadable"))),
            lambda: self.unreadable.add(files.filter("unreadable")),
        )
        return files

    def adopt(self, files: DataFrame) -> None:
        """Import externally copied files unchanged, given as ``object_key``, ``stored_at`` and ``body``."""
        key = col("object_key")
        safe_key = when(key.rlike(_ARCHIVE_KEY_PATTERN), key).otherwise(
            concat(lit("strays/"), sha2(key, 256))
        )
        files = files.withColumn("object_key", safe_key)
        stored = self.load(
            store_objects(self.folder, files.select("object_key", "body"))
        )
        self._record(
            stored,
            files.select(
                "object_key", _body_sha256(), col("stored_at").alias("sent_at")
            ),
        )

    def _record_arrivals(self, stored: DataFrame, archive: DataFrame) -> None:
        """Record each file's publication time as its arrival time. Copy times would make every backfill look late."""
        self._record(
            stored,
            archive.groupBy(*FILE_KEYS, _body_sha256()).agg(
                F.max("published_at").alias("sent_at")
            ),
        )

    def _record(self, stored: DataFrame, sources: DataFrame) -> None:
        """Add files to the ledger as read back from storage, so that it reflects the actual contents of bronze.

        This also picks up files that an interrupted run copied but did not record. A file with no match in
        ``sources`` falls back to its file system timestamp.
        """
        joined = stored.join(sources, sources.drop("sent_at").columns, "left")
        self.ledger.add(
            joined.withColumn("arrived_at", coalesce("sent_at", "stored_at"))
        )

    def load(self, files: DataFrame) -> DataFrame:
        """Read the given files once and materialize the rows with ``stored_at``, ``body`` and ``text_sha256``.

        No directory listing is needed. A corrupt file does not fail the load: it is recorded, flagged ``unreadable``
        and has a null body.
        """
        missing_error = raise_error(concat(lit("bronze does not hold "), "object_key"))
        fetched = fetch_objects(self.folder, files).withColumn(
            "stored_at", coalesce("stored_at", missing_error)
        )
        loaded = materialize(fetched.drop("content").select("*", _body_sha256()))
        if not (corrupt := loaded.filter("unreadable")).isEmpty():
            logger.warning(
                "some bronze files are damaged; they are listed in %s",
                self.unreadable.folder.path,
            )
            self.unreadable.add(corrupt)
        return loaded

    def scan(
        self,
        locations: Sequence[int] | None = None,
        start: date | None = None,
        end: date | None = None,
    ) -> DataFrame:
        """List and :meth:`load` every file with a valid archive key, without using the ledger.

        Other files, such as temporary files from an interrupted copy, are skipped.
        """
        listing = list_daily_files(self.folder, locations).filter(
            in_date_range(col("file_date"), start, end)
        )
        return self.load(listing.select("object_key", *FILE_KEYS))

    def crawl(self, files: DataFrame) -> None:
        """Add the structure of each loaded, readable file to the catalogue, skipping existing entries."""
        self.catalogue.add(file_structures(files.filter(col("body").isNotNull())))

    def structures(self) -> DataFrame:
        """Return each location-day's current file structure and its drift from the expected and previous ones.

        Unversioned files are ordered by their file system timestamp.
        """
        version_order = struct("published_at", "version_id", "delivery")
        versions = (
            self.holdings.read()
            .groupBy("object_key")
            .agg(F.max(version_order).alias("version"))
        )
        latest = F.max(
            struct("version", "stored_at", "column_names", "row_count")
        ).alias("latest")
        entries = self.catalogue.read().join(versions, "object_key", "left")
        return structural_changes(
            entries.groupBy(*FILE_KEYS).agg(latest).select(*FILE_KEYS, "latest.*")
        )


def _revision_key(revision_id: Column) -> Column:
    return concat_ws("/", lit(REVISIONS_PREFIX), revision_id, "object_key")
