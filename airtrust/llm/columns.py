"""Helpers for adding result columns to DataFrames with arbitrary schemas."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from airtrust.llm.words import text_or_empty


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def text_as_utf8() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as an empty string."""
    return text_or_empty().cast("binary")


def apply_arrow_udf(
    fn_factory: Callable[[], Callable[..., Any]], result_type: str, *cols: Column | str
) -> Column:
    """Apply a row function to Arrow batches of ``cols``. ``fn_factory`` creates the function once per task.

    Rows are converted to Python objects one at a time, so memory scales with the longest text, not the batch size.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_fn = fn_factory()
        for batch in batches:
            rows = zip(
                *[(value.as_py() for value in column) for column in batch.flatten()]
            )
            yield pa.array([row_fn(*row) for row in rows], arrow_type)

    input_struct = F.struct(
        *[
            (col(c) if isinstance(c, str) else c).alias(f"_{i}")
            for i, c in enumerate(cols)
        ]
    )
    # The UDF is pure. Mark it nondeterministic so the optimizer does not evaluate it in both a filter and a projection.
    return arrow_udf(apply, spark_type).asNondeterministic()(input_struct)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add each of its fields as a column."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left join the non-key columns of ``lookup_df`` onto ``df``.

    ``join_keys`` maps lookup column names to expressions over ``df``. The lookup must be unique on these columns.
    """
    key_aliases = {key: temp_column_name() for key in join_keys}
    values_col = temp_column_name()
    values = F.struct(
        *[column for column in lookup_df.columns if column not in join_keys]
    ).alias(values_col)
    lookup_df = lookup_df.select(
        *[col(key).alias(alias) for key, alias in key_aliases.items()], values
    )
    joined_df = df.join(
        lookup_df,
        [join_keys[key] == col(alias) for key, alias in key_aliases.items()],
        "left",
    )
    return expand_struct(joined_df, col(values_col)).drop(
        values_col, *key_aliases.values()
    )
