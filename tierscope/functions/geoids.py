"""Column expressions for geoid strings. Leading zeros are significant and values are never trimmed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, substring

from tierscope.domain import ALL_STATES, BLOCKS, Level, state_scope
from tierscope.functions.numbers import matches_whole


def geoid_at(level: Level, geoid_col: str = "geoid") -> Column:
    """Truncate the geoid to its enclosing geography at ``level``. Shorter geoids are unchanged."""
    return substring(geoid_col, 1, level.digits)


def is_block_code(geoid_col: str = "geoid") -> Column:
    """Check whether the geoid matches the block code format of exactly 15 digits."""
    return matches_whole(col(geoid_col), f"[0-9]{{{BLOCKS.digits}}}")


def in_state(state: str | int, geoid_col: str = "geoid") -> Column:
    """Check whether the geoid's first two characters, parsed as an integer, equal the state code.

    Enumerating the possible prefixes instead of casting enables predicate pushdown: a columnar
    reader can skip row groups for ``startswith``, but must decode every value for a cast.
    """
    code = state_scope(state)
    if code == ALL_STATES:
        return lit(True)
    column = col(geoid_col)
    condition = column.startswith(code)
    if code.startswith("0"):
        digit = code[1]
        condition |= column == digit
        for prefix in (f" {digit}", f"{digit} ", f"+{digit}"):
            condition |= column.startswith(prefix)
    return condition
