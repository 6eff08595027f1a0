"""Numeric parsing helpers. Sentinel values such as 'N/A' or '-999999' become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when


def matches_whole(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire string. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def whole_number(name: str, most_digits: int = 9) -> Column:
    """Parse an unsigned integer of up to ``most_digits`` digits. Other values become null."""
    text = col(name)
    return when(
        matches_whole(text, f"[0-9]{{1,{most_digits}}}"), text.try_cast("bigint")
    )


def percentage(name: str) -> Column:
    """Parse an unsigned decimal from 0 to 100 inclusive. Other values become null."""
    text = col(name)
    percentage_pattern = r"0*(?:[0-9]{1,2}(?:\.[0-9]+)?|100(?:\.0+)?)"
    return when(matches_whole(text, percentage_pattern), text.try_cast("double"))


def lenient_float(name: str) -> Column:
    """Parse to the nearest 32-bit float, ignoring surrounding spaces. Non-numeric values become null.

    A plain cast would also accept Java literals such as '12.5d', '0x1p3' and 'NaN'.
    """
    text = col(name)
    float_pattern = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"
    return when(matches_whole(text, float_pattern), text.try_cast("float"))


def zero_if_null(name: str) -> Column:
    """Replace nulls (e.g. from an outer join or an empty sum) with 0, preserving the column name."""
    return coalesce(name, lit(0)).alias(name)


def sum_if(condition: Column, weight_col: str) -> Column:
    """Sum ``weight_col`` over the rows matching the condition, like a weighted ``count_if``."""
    return F.sum(when(condition, col(weight_col)).otherwise(0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to the range ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))
