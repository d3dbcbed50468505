"""Parse daily CSV files into raw rows and catalogue each file's schema."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    explode,
    expr,
    get,
    last,
    lit,
    size,
    struct,
    when,
)

from airtrust.functions.csv_text import data_lines, header_names, split_fields, unquote
from airtrust.functions.stats import is_true
from airtrust.functions.text import null_if_empty
from airtrust.schema import FILE_KEYS, RAW_COLUMNS


def with_default_delivery(versions: DataFrame) -> DataFrame:
    """Default ``delivery`` to 0 (the first delivery) if the column is missing."""
    return (
        versions
        if "delivery" in versions.columns
        else versions.withColumn("delivery", lit(0))
    )


def current_versions(versions: DataFrame) -> DataFrame:
    """Return each file's latest version, breaking ties by highest ``version_id`` and then latest ``delivery``."""
    order_by = [
        name
        for name in ("published_at", "version_id", "delivery")
        if name in versions.columns
    ]
    latest = F.max(struct(*order_by)).alias("latest")
    return versions.groupBy(*FILE_KEYS).agg(latest).select(*FILE_KEYS, "latest.*")


def current_files(archive: DataFrame) -> DataFrame:
    """Filter the archive to the current version of each file, using only metadata and not file bodies."""
    return archive.join(current_versions(archive), "version_id", "left_semi")


def raw_rows(files: DataFrame) -> DataFrame:
    """Parse files (``location_id``, ``file_date``, ``body``) into one row of string fields per data line.

    Columns are resolved by name from each file's header. Missing columns, missing fields and empty fields
    become null; unknown columns and extra fields are ignored. No line is ever rejected.
    """
    column_positions = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in RAW_COLUMNS
    )
    lines = (
        files.withColumn("names", header_names("body"))
        .withColumnRenamed("location_id", "file_location_id")
        .withColumn("positions", expr(f"array({column_positions})"))
        .select(
            "file_location_id",
            "file_date",
            "positions",
            explode(data_lines("body")).alias("line"),
        )
        .withColumn("fields", split_fields(col("line")))
    )
    fields = [
        null_if_empty(unquote(get("fields", col("positions")[index]))).alias(name)
        for index, name in enumerate(RAW_COLUMNS)
    ]
    return lines.select("file_location_id", "file_date", *fields)


def file_structures(files: DataFrame) -> DataFrame:
    """Replace each file's ``body`` with its ``column_names`` and ``row_count``."""
    structure_columns = {
        "column_names": header_names("body"),
        "row_count": array_size(data_lines("body")).cast("bigint"),
    }
    return files.withColumns(structure_columns).drop("body")


def structural_changes(structures: DataFrame) -> DataFrame:
    """Compare each file's columns with the expected schema and with the location's previous header."""
    header = when(size("column_names") > 0, col("column_names"))
    return structures.select(
        *FILE_KEYS,
        "column_names",
        "row_count",
        array_except(_expected_columns(), "column_names").alias("missing_columns"),
        F.filter("column_names", lambda name: ~name.isin(*RAW_COLUMNS)).alias(
            "extra_columns"
        ),
        is_true(header != previous_header(header)).alias("schema_changed"),
    )


def previous_header(header: Column) -> Column:
    """Return the most recent non-null header among the location's earlier files."""
    preceding_window = (
        Window.partitionBy("location_id")
        .orderBy("file_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return last(header, ignorenulls=True).over(preceding_window)


def _expected_columns() -> Column:
    return lit(list(RAW_COLUMNS))
