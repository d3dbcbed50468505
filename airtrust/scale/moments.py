"""Bitwise-reproducible means and standard deviations, independent of row order and partitioning.

Floating-point addition rounds at every step, so a sum depends on the order of its terms. However, every double is an
integer mantissa times a power of two. The mantissas and their squares are summed exactly per exponent, and the result
is rounded once at the end.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from airtrust.functions.expressions import alias_columns
from airtrust.functions.parsing import finite_or_null

# Base-2 exponent that scales the value to an integer mantissa below 2^62. Eight adjacent magnitudes share an exponent.
_EXPONENT = "greatest(8 * floor((floor(log2(abs(value))) - 53) / 8), -1074)"
_LOW_BITS = 31


@dataclass
class Moments:
    """Exact counts and sums for one column. ``rows`` includes nulls; the other fields cover non-null values only."""

    rows: int = 0
    count: int = 0
    total: Fraction = Fraction()
    squares: Fraction = Fraction()

    @property
    def mean(self) -> float | None:
        return float(self.total / self.count) if self.count else None

    @property
    def deviation(self) -> float | None:
        """The population standard deviation."""
        if not self.count:
            return None
        variance = self.squares / self.count - (self.total / self.count) ** 2
        return float((Decimal(variance.numerator) / variance.denominator).sqrt())


def exact_moments(
    df: DataFrame, key: str, inputs: Mapping[str, Column]
) -> dict[Any, dict[str, Moments]]:
    """Compute the moments of each named input, grouped by ``key``, in one pass. Non-finite values count as null.

    At most 263 rows per key and input are collected to the driver, one for each distinct exponent.
    """
    values_df = df.select(
        key, *[value.cast("double").alias(name) for name, value in inputs.items()]
    )
    decomposed_df = (
        values_df.unpivot(key, list(inputs), "input", "value")
        .withColumn("value", finite_or_null(col("value")))
        .withColumn("exponent", expr(_EXPONENT))
        .withColumn("whole", expr("bigint(value / pow(2, exponent))"))
        .select(
            "*",
            *alias_columns(
                high=f"shiftright(whole, {_LOW_BITS})",
                low=f"whole & {2**_LOW_BITS - 1}",
            ),
        )
    )
    sum_exprs = [
        F.sum(expr(term).cast("decimal(28)"))
        for term in ("whole", "high * high", "high * low", "low * low")
    ]
    totals_df = decomposed_df.groupBy(key, "input", "exponent").agg(
        F.count("*"), F.count("value"), *sum_exprs
    )

    moments_by_group = defaultdict(lambda: defaultdict(Moments))
    for (
        group,
        name,
        exponent,
        row_count,
        non_null_count,
        *partial_sums,
    ) in totals_df.collect():
        total, high_squares, cross_products, low_squares = (
            int(term or 0) for term in partial_sums
        )
        moments = moments_by_group[group][name]
        scale = Fraction(2) ** exponent
        moments.rows += row_count
        moments.count += non_null_count
        moments.total += total * scale
        moments.squares += (
            (high_squares << 2 * _LOW_BITS)
            + (2 * cross_products << _LOW_BITS)
            + low_squares
        ) * scale**2
    return {
        group: dict(moments_by_input)
        for group, moments_by_input in moments_by_group.items()
    }
