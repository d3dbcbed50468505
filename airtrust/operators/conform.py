"""Conform raw rows to the silver schema: typed columns, UTC timestamps and one unit per pollutant.

Nothing is dropped, clipped or flagged here, because the data-health layer needs invalid readings to report them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StructType

from airtrust.functions import parsing
from airtrust.functions.expressions import alias_columns
from airtrust.schema import (
    CANONICAL_UNIT,
    LOCATION_DAY_KEYS,
    RAW_COLUMNS,
    SILVER_SCHEMA,
)

_UNIT_JOIN_KEYS = ["parameter", "unit_spelling"]


def rename_to_silver(raw: DataFrame) -> DataFrame:
    """Take location and date from the file metadata, which is always present, and keep the source fields in ``raw``."""
    return raw.select(
        col("file_location_id").alias("location_id"),
        col("file_date").alias("local_date"),
        col("location").alias("location_name"),
        struct(*RAW_COLUMNS).alias("raw"),
    )


def parse_to_utc(rows: DataFrame) -> DataFrame:
    """Add ``datetime_utc``, the parsed timestamp of each reading."""
    return rows.withColumn("datetime_utc", parsing.parse_instant(col("raw.datetime")))


def enforce_types(rows: DataFrame) -> DataFrame:
    """Add the numeric columns; unparseable values become null and their rows are kept."""
    numeric_cols = {
        name: parsing.parse_decimal(col("raw")[name])
        for name in ("lat", "lon", "value")
    }
    return rows.withColumns(
        {"sensor_id": parsing.parse_id(col("raw.sensors_id")), **numeric_cols}
    )


def harmonise_parameters(rows: DataFrame) -> DataFrame:
    """Add ``parameter`` and ``unit_spelling``, normalised across providers."""
    parameter = parsing.normalize_parameter_name(col("raw.parameter"))
    normalized_unit = parsing.normalize_unit(col("raw.units"))
    return rows.withColumns({"parameter": parameter, "unit_spelling": normalized_unit})


def convert_units(rows: DataFrame, unit_factors: DataFrame) -> DataFrame:
    """Convert to the canonical unit. Rows without a matching ``factor`` keep their source value and unit."""
    factors = unit_factors.select(
        "parameter", col("unit").alias("unit_spelling"), "factor"
    )
    source_unit = parsing.null_if_empty(trim("raw.units"))
    return rows.join(factors, _UNIT_JOIN_KEYS, "left").withColumns(
        {
            "value": parsing.finite_or_null(
                col("value") * coalesce("factor", lit(1.0))
            ),
            "unit": when(col("factor").isNotNull(), CANONICAL_UNIT).otherwise(
                source_unit
            ),
        }
    )


def with_conformed_columns(
    raw: DataFrame, unit_factors: DataFrame | None = None
) -> DataFrame:
    """Return the conformed columns alongside the ``raw`` struct, for reporting changed values and parse failures."""
    typed_df = (
        raw.transform(rename_to_silver).transform(parse_to_utc).transform(enforce_types)
    )
    typed_df = harmonise_parameters(typed_df)
    return typed_df if unit_factors is None else convert_units(typed_df, unit_factors)


def conform_measurements(
    raw: DataFrame, unit_factors: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return exactly one silver row per raw row, including any ``extra_cols`` from :func:`with_conformed_columns`."""
    return with_conformed_columns(raw, unit_factors).select(
        *StructType.fromDDL(SILVER_SCHEMA).names, *extra_cols
    )


def conversion_lineage(rows: DataFrame) -> DataFrame:
    """Collect, per location-day, the ``factor`` applied and the line count for each parameter and unit spelling."""
    line_counts = (
        rows.dropna(subset=_UNIT_JOIN_KEYS)
        .groupBy(*LOCATION_DAY_KEYS, *_UNIT_JOIN_KEYS, "factor")
        .agg(count("*").alias("lines"))
    )
    return line_counts.groupBy(*LOCATION_DAY_KEYS).agg(
        collect_list(struct(*_UNIT_JOIN_KEYS, "factor", "lines")).alias("conversions")
    )


def conversion_report(lineage: DataFrame) -> DataFrame:
    """Return the file count, line count and date range for each parameter, unit spelling and factor."""
    aggregations = alias_columns(
        file_count="count(*)",
        lines="sum(lines)",
        first_date="min(local_date)",
        last_date="max(local_date)",
    )
    return (
        lineage.select("local_date", inline("conversions"))
        .groupBy(*_UNIT_JOIN_KEYS, "factor")
        .agg(*aggregations)
    )


def outdated_conversions(lineage: DataFrame, unit_factors: DataFrame) -> DataFrame:
    """Return the recorded ``conversions`` whose factor has since been added, changed or removed, with ``new_factor``."""
    current_factors = unit_factors.select("parameter", "unit", "factor").toDF(
        *_UNIT_JOIN_KEYS, "new_factor"
    )
    applied_df = lineage.select(*LOCATION_DAY_KEYS, "object_key", inline("conversions"))
    return (
        applied_df.join(current_factors, _UNIT_JOIN_KEYS, "left")
        .filter("NOT factor <=> new_factor")
        .select(*applied_df.columns, "new_factor")
    )
