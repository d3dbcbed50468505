"""Test data builders. All readings, files and stations built with these helpers are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtrust.schema import CANONICAL_UNIT, RAW_COLUMNS
from airtrust.sources.inputs import SCHEMAS

HEADER = ",".join(RAW_COLUMNS)


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 1 January 2024."""
    return date(2023, 12, 31) + timedelta(days=number)


def at(number: int, hour: float = 0) -> datetime:
    return datetime(2023, 12, 31, tzinfo=UTC) + timedelta(days=number, hours=hour)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Build a DataFrame. ``schema`` is a DDL string or an input table name. Columns missing from a dict are null."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    selected_df = df.select(*(columns or df.columns))
    return [
        tuple(row.values())
        for row in selected_df.orderBy(*selected_df.columns).toArrow().to_pylist()
    ]


def make_readings(
    number: int, values: Iterable[float | None], first_hour: int = 0, **columns: object
) -> list[dict]:
    """Build hourly readings for one day, defaulting to PM2.5 from sensor 1 at station 1."""
    defaults = {
        "location_id": 1,
        "sensor_id": 1,
        "parameter": "pm25",
        "unit": CANONICAL_UNIT,
        "local_date": day(number),
    }
    hourly_values = enumerate(values, first_hour)
    return [
        {**defaults, "datetime_utc": at(number, hour), "value": value, **columns}
        for hour, value in hourly_values
    ]


def make_station(location_id: int, **columns: object) -> dict:
    return {
        "location_id": location_id,
        "timezone": "UTC",
        "monitored_from": day(1),
        **columns,
    }


def version(
    version_id: int,
    location_id: int,
    number: int,
    values: Iterable[object],
    delay_hours: int = 0,
) -> tuple:
    """Build an archive row for one day's PM2.5 file, published two days plus ``delay_hours`` after the day starts."""
    lines = [
        f"{location_id},1,Here,{at(number, hour).isoformat()},1.0,2.0,pm25,ug/m3,{value}"
        for hour, value in enumerate(values)
    ]
    return (
        version_id,
        location_id,
        day(number),
        at(number + 2, delay_hours),
        "\n".join([HEADER, *lines, ""]),
    )
