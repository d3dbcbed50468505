"""String expressions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, translate, when

_NON_ASCII_UPPERCASE_PATTERN = r"[[\p{IsUppercase}\p{IsTitlecase}]&&[^A-Z]]"


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def lower_case(text: Column) -> Column:
    """Lowercase with an ASCII fast path: the first ``lower`` call per executor takes seconds to load Unicode tables."""
    ascii_lowered = translate(text, ascii_uppercase, ascii_lowercase)
    return when(text.rlike(_NON_ASCII_UPPERCASE_PATTERN), lower(text)).otherwise(
        ascii_lowered
    )
