"""Spark column expressions for word tokenization."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    translate,
)

# Matches a token delimited by ASCII whitespace.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# WORD_PATTERN with its ranges expanded. Java tests ranges one by one, but uses a lookup table for single characters.
_EXPANDED_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{c:02X}" for c in range(128) if not re.match(WORD_PATTERN, chr(c)))
    + "]+"
)


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_EXPANDED_WORD_PATTERN), 0)


def word_count() -> Column:
    """Count the whitespace-delimited words in ``text``. Null text has a count of 0."""
    return regexp_count(text_or_empty(), lit(WHITESPACE_TOKEN_PATTERN)).cast("bigint")
