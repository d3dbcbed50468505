"""Parse CSV text into headers, lines and fields.

Spark's CSV source maps columns by position, using one schema for all files. Each daily file has its own
header, so the files are read as text and parsed with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

from airtrust.functions.text import lower_case, null_if_empty

# Skips an optional byte-order mark and leading empty lines, then captures the header line.
_HEADER_PATTERN = r"\A\x{FEFF}?(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
# Matches a field and its trailing comma. A field with malformed quoting ends at the next comma.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled inner quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(is_quoted, unescaped).otherwise(field)


def header_names(body: Column | str) -> Column:
    """Return a file's column names, unquoted, trimmed and lowercased, or an empty array if it has no header."""
    fields = split_fields(null_if_empty(regexp_extract(body, _HEADER_PATTERN, 1)))
    names = transform(fields, lambda name: trim(unquote(trim(name))))
    return coalesce(transform(names, lower_case), array())


def data_lines(body: Column | str) -> Column:
    """Return the non-empty lines after the header."""
    return array_remove(split(regexp_replace(body, _HEADER_PATTERN, ""), r"\r?\n"), "")
