"""Statistical and null-handling expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    greatest,
    least,
    lit,
    signum,
    try_divide,
    when,
)

MIN_BASELINE_VALUES = 5
# A standard deviation below this indicates a stuck sensor or floating-point noise, and is unsafe as a divisor.
MIN_STDDEV = 1e-6
# A mean must pass a threshold by this margin, so that floating-point summation order cannot affect the comparison.
TOLERANCE = 1e-9


def z_score(value: Column, count: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score against a baseline, or null if the baseline has too few values or near-zero variance."""
    return when(
        (count >= MIN_BASELINE_VALUES) & (stddev >= MIN_STDDEV),
        try_divide(value - mean, stddev),
    )


def signed_asinh(value: Column | str) -> Column:
    """Compute asinh as ``sign(x) * asinh(abs(x))``, since Spark's built-in loses precision on large negative values."""
    return signum(value) * asinh(F.abs(value))


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to ``[lower, upper]``; null becomes ``lower``."""
    return least(greatest(value, lit(lower)), lit(upper))


def zero_if_null(count: Column | str) -> Column:
    """Replace a null count with zero."""
    return coalesce(count, lit(0))


def is_true(condition: Column | str) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))
