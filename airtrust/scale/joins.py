"""Join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from airtrust.scale.scratch import materialize

# About 100 MB as a hash table, assuming each row holds an id and a few numeric columns.
_MAX_BROADCAST_ROWS = 2_000_000


def can_broadcast(spark: SparkSession, max_rows: int) -> bool:
    """Return whether ``max_rows`` narrow rows fit in a broadcast. Always false if broadcast joins are disabled."""
    broadcast_enabled = not spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return broadcast_enabled and max_rows <= _MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow table if ``max_rows`` is within the limit; otherwise leave it to a shuffle join."""
    return broadcast(df) if can_broadcast(df.sparkSession, max_rows) else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and choose its join strategy by row count rather than Parquet size."""
    lookup_df = materialize(df)
    row_count = lookup_df.count()
    if not row_count:
        return lookup_df.limit(0)
    return (
        broadcast(lookup_df)
        if can_broadcast(df.sparkSession, row_count)
        else lookup_df.hint("merge")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping only the left side's join key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
