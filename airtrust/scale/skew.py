"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from airtrust.scale.joins import can_broadcast, join_null_safe
from airtrust.scale.ordering import task_rows
from airtrust.scale.scratch import materialize

# Maximum row count for broadcasting a lookup table or a list of hot keys. Allows for string keys.
_MAX_SHIPPED_ROWS = 100_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[Column | str],
    how: str = "inner",
    *,
    sizes: DataFrame | None = None,
    limit: int | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has few rows per key, salting hot keys to spread them across tasks.

    Keys with more than ``limit`` rows are salted with a hash of ``salt_by`` and the source partition id, which spreads
    even duplicate rows. Their lookup rows are replicated once per salt value. ``sizes`` optionally provides a
    precomputed row ``count`` per key. ``how`` can be any join type that does not return unmatched lookup rows.
    """
    limit = limit or task_rows(df.sparkSession)
    hot_keys_df = (df.groupBy(*keys).count() if sizes is None else sizes).filter(
        col("count") > limit
    )
    if hot_keys_df.isEmpty():
        return _join(df, lookup_df, keys, how, null_safe)

    hot_keys_df = materialize(hot_keys_df.select(*keys, "count"))
    num_hot_keys, num_hot_rows = hot_keys_df.agg(count("*"), F.sum("count")).first()
    num_salts_col = f"_shares_of_{limit}"
    salt_col = f"_share_of_{limit}"
    salt_counts_df = hot_keys_df.select(
        *keys, ceil(col("count") / limit).alias(num_salts_col)
    )
    if num_hot_keys <= _MAX_SHIPPED_ROWS:
        salt_counts_df = broadcast(salt_counts_df)
        annotated_df = join_null_safe(df, salt_counts_df, keys, "left")
    else:
        # Too many hot keys to broadcast: salt this join too, with a limit high enough that few keys exceed it.
        higher_limit = num_hot_rows // _MAX_SHIPPED_ROWS
        annotated_df = salted_join(
            df,
            salt_counts_df,
            keys,
            salt_by,
            "left",
            sizes=hot_keys_df,
            limit=higher_limit,
            null_safe=True,
        )

    num_salts = coalesce(num_salts_col, lit(1))
    # The partition id is stable across task retries, unlike a row's position within its partition.
    salted_df = annotated_df.withColumn(
        salt_col, pmod(xxhash64(*salt_by, spark_partition_id()), num_salts)
    )
    replicated_df = join_null_safe(lookup_df, salt_counts_df, keys, "left").withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return _join(
        salted_df.drop(num_salts_col),
        replicated_df.drop(num_salts_col),
        [*keys, salt_col],
        how,
        null_safe,
    ).drop(salt_col)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[Column | str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Like :func:`salted_join`, for a narrow lookup that is cheap to count. Small lookups are broadcast, saving a scan."""
    num_lookup_rows = lookup_df.count()
    if num_lookup_rows <= _MAX_SHIPPED_ROWS and can_broadcast(
        lookup_df.sparkSession, num_lookup_rows
    ):
        return _join(df, broadcast(lookup_df), keys, how, null_safe)
    return salted_join(df, lookup_df, keys, salt_by, how, null_safe=null_safe)


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    return (
        join_null_safe(left, right, keys, how)
        if null_safe
        else left.join(right, list(keys), how)
    )
