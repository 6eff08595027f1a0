"""Column expressions for parsing and validating individual CSV lines.

Spark's CSV reader requires a single schema for all lines and silently repairs malformed quoting.
Delivered files each have their own header and need line-level validation, so they are parsed here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from tierscope.functions.numbers import matches_whole

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_WITHIN_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_WITHIN_QUOTES}"|[^",]*+)'
_FIELD_CONTENT = rf'"?+((?<="){_WITHIN_QUOTES}|[^,]*+)"?+,'


def is_well_quoted(line: Column) -> Column:
    """Check that every field either has no quotes or is fully quoted with inner quotes doubled."""
    return ~line.contains('"') | matches_whole(line, rf"{_FIELD}(?:,{_FIELD})*+")


def opens_quotes(line: Column) -> Column:
    """Check whether the line could start a multiline record, ending inside a quoted field."""
    return matches_whole(line, rf'(?:{_FIELD},)*+"{_WITHIN_QUOTES}')


def closes_quotes(line: Column) -> Column:
    """Check whether the line could end a multiline record, starting inside a quoted field."""
    return matches_whole(line, rf'{_WITHIN_QUOTES}"(?:,{_FIELD})*+')


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip outer quotes. A field with malformed quoting ends at the next comma."""
    quote_aware = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_CONTENT), 1)
    return when(line.contains('"'), quote_aware).otherwise(split(line, ",", -1))


def field_value(field: Column) -> Column:
    """Unescape doubled quotes in a field from ``split_fields``. Empty fields become null."""
    return when(field != "", replace(field, lit('""'), lit('"')))


def header_names(line: Column) -> Column:
    """Parse the column names from a header line. Empty names become null."""
    return transform(split_fields(line), field_value)


def is_integer(value: Column) -> Column:
    """Check for an optionally signed 32-bit integer string: '+5' is valid, ' 5' and '5.0' are not."""
    return matches_whole(value, "[+-]?[0-9]++") & value.try_cast("int").isNotNull()
