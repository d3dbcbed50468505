"""Parse raw string fields into typed values. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, regexp_replace, translate, trim, when

from airtrust.functions.text import lower_case, null_if_empty

_DIGITS_PATTERN = r"\A[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_LOCAL_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
)
_UTC_OFFSET_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def finite_or_null(value: Column) -> Column:
    """Replace infinity and NaN with null."""
    return when(F.abs(value) < float("inf"), value)


def parse_id(text: Column) -> Column:
    """Parse a digits-only identifier as a bigint."""
    return when(trim(text).rlike(_DIGITS_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number. A plain cast would also accept ``NaN``, ``1d`` and hexadecimal."""
    return when(
        trim(text).rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to UTC when it has no offset."""
    text = trim(text)
    with_offset = when(
        text.rlike(rf"{_LOCAL_TIMESTAMP_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text
    )
    return with_offset.when(
        text.rlike(rf"{_LOCAL_TIMESTAMP_PATTERN}\z"), concat(text, lit("Z"))
    ).try_cast("timestamp")


def normalize_parameter_name(text: Column) -> Column:
    """Normalise a parameter name to its canonical form: ``PM2.5`` and ``pm2_5`` both become ``pm25``."""
    return null_if_empty(regexp_replace(lower_case(text), "[^a-z0-9]", ""))


def normalize_unit(text: Column) -> Column:
    """Normalise a unit to the lowercase ASCII form used in conversion tables. The micro sign and Greek mu become u."""
    return null_if_empty(translate(lower_case(trim(text)), "µμ³", "uu3"))
