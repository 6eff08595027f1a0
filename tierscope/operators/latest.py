"""Deduplication to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_columns``. Null keys are treated as equal.

    Uses an aggregate instead of a ranking window to avoid skew: partial aggregation emits one row
    per key per task, so a hot key costs no more after the shuffle than any other.
    """
    value_columns = [
        name for name in df.columns if name not in (*keys, *version_columns)
    ]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*version_columns, *value_columns)).alias("latest")
    )
    return latest_df.select(*keys, "latest.*").select(*df.columns)
