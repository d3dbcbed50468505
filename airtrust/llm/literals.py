"""Build small constant tables and arrays as Spark expressions to avoid starting a Python worker."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def constant_array(values: Sequence[float]) -> Column:
    """Return an ``array<double>`` column built from a single literal, regardless of the array's length."""
    return from_json(lit(json.dumps(list(values))), "array<double>")


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(row_type.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(row_type)))
    )
