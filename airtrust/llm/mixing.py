"""Upsample or downsample documents so that sources match target weights. Spark SQL only.

Sizes are summed per source and converted to a sampling rate. Each document is emitted ``floor(rate)`` times, plus once
more with probability equal to the rate's fractional part. The random draw is a hash of the document, so reruns and
task retries are deterministic, and no source is ever shuffled into a single partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from airtrust.llm.columns import temp_column_name, expand_struct
from airtrust.llm.words import word_count
from airtrust.scale.joins import join_null_safe
from airtrust.scale.scratch import materialize
from airtrust.scale.skew import salted_join

_MAX_BROADCAST_BYTES = 64 * 2**20
_RATE_ROW_BYTES = 100


def compute_source_sizes(documents: DataFrame, size: Column | None = None) -> DataFrame:
    """Return ``source_size`` and row ``count`` per ``source``. A row's ``size`` defaults to its word count."""
    aggregates = F.sum(_size_or_word_count(size)).alias("source_size"), count(
        "*"
    ).alias("count")
    return materialize(documents.groupBy("source").agg(*aggregates))


def compute_sampling_rates(
    sizes: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add each source's ``target`` size, sampling ``rate`` and ``seed``, given rows of ``source`` and ``weight``.

    ``total_share`` of the total size is allocated to sources by weight. Each target is capped at ``max_repeats`` times
    its source's size, and the excess is redistributed to the other sources until none exceeds its cap. Null is a valid
    source. Duplicate weights for a source are summed, and a source without a positive weight gets a target of 0.
    """
    weights = weights.groupBy("source").agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    sources = materialize(join_null_safe(sizes, weights, ["source"], "left"))
    weight = greatest("weight", lit(0.0))
    max_target = col("source_size") * float(max_repeats)

    size_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (max_target <= weight * size_per_weight)
        remaining_budget = F.sum("source_size") * total_share - F.sum(
            when(is_capped, max_target).otherwise(0)
        )
        next_size_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            break
        size_per_weight = next_size_per_weight

    sources = sources.withColumn("target", least(weight * size_per_weight, max_target))
    rate = least(
        coalesce(try_divide("target", "source_size"), lit(0.0)), lit(float(max_repeats))
    )
    return sources.withColumns({"rate": rate, "seed": lit(seed).cast("bigint")})


def with_copy_counts(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the source's ``source_size``, ``target``, ``rate`` and ``seed``, and the number of ``copies`` to emit.

    Sampling is keyed on the seed and ``doc_id``, so rows with the same id and source get the same count. Rows without
    an id are keyed on their text. A source without a rate gets no copies, and empty input gives empty output. A null or
    empty text has size 0 and is sampled like any other. Texts are never truncated, and added columns overwrite existing
    columns of the same name.
    """
    return _join_rates(documents, rates).withColumn("copies", _copy_count(documents))


def mix(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat each row of :func:`with_copy_counts` ``copies`` times, adding a one-based ``copy`` number."""
    sampled = with_copy_counts(documents, rates).filter(col("copies") > 0)
    return sampled.withColumn("copy", explode(sequence(lit(1), "copies")))


def _size_or_word_count(size: Column | None) -> Column:
    return coalesce(word_count() if size is None else size, lit(0))


def _sampling_key(documents: DataFrame) -> Column:
    return coalesce(
        *[
            col(name).cast("string")
            for name in ("doc_id", "text")
            if name in documents.columns
        ]
    )


def _copy_count(documents: DataFrame) -> Column:
    uniform_draw = (
        shiftrightunsigned(xxhash64("seed", _sampling_key(documents)), 11) / 2**53
    )
    rate = coalesce("rate", lit(0))
    return floor(rate) + (uniform_draw < rate - floor(rate)).cast("bigint")


def _join_rates(documents: DataFrame, rates: DataFrame) -> DataFrame:
    struct_col = temp_column_name()
    lookup = rates.select(
        "source", struct("source_size", "target", "rate", "seed").alias(struct_col)
    )
    rows = documents.select(
        "source", _sampling_key(documents).alias("identity"), struct("*").alias("row")
    )
    lookup_bytes = (
        rates.agg(
            F.sum(coalesce(octet_length("source"), lit(0)) + _RATE_ROW_BYTES)
        ).first()[0]
        or 0
    )
    if lookup_bytes <= _MAX_BROADCAST_BYTES:
        joined = join_null_safe(rows, broadcast(lookup), ["source"], "left")
    else:
        joined = salted_join(
            rows, lookup, ["source"], ["identity"], "left", sizes=rates, null_safe=True
        )
    return expand_struct(joined.select("row.*", struct_col), col(struct_col)).drop(
        struct_col
    )
