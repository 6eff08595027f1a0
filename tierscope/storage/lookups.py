"""Bucketed tables that let a small batch look up its keys without a full scan.

Rows are clustered by ``bucket``, a hash of their key. A filter on ``bucket`` is pushed down to the
Parquet reader, which skips row groups and pages using their dictionaries and statistics.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from tierscope.storage.columnar import Staging

_NUM_BUCKETS = 2**20

# A batch with more buckets touches nearly every row group anyway.
_MAX_FILTER_BUCKETS = 4_096


def bucket_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``bucket`` column hashed from ``keys`` and cluster the rows by it for writing."""
    return (
        df.withColumn("bucket", _bucket_id(keys))
        .hint("rebalance", "bucket")
        .sortWithinPartitions("bucket")
    )


def stage_bucketed_table(
    spark: SparkSession, path: str, keys: Sequence[str], build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``path``, first building it and staging it bucketed by ``keys`` if it does not exist."""
    return Staging().read_through(spark, path, lambda: bucket_by_keys(build(), keys))


def build_bucket_filter(batch_df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate on ``bucket`` that matches every stored row whose key appears in the batch."""
    bucket_ids = [
        str(row[0])
        for row in batch_df.select(_bucket_id(keys))
        .distinct()
        .take(_MAX_FILTER_BUCKETS + 1)
    ]
    if not 0 < len(bucket_ids) <= _MAX_FILTER_BUCKETS:
        return lit(bool(bucket_ids))
    return expr(f"bucket IN ({', '.join(bucket_ids)})")


def within(bucketed_df: DataFrame, bucket_filter: Column) -> DataFrame:
    """Apply a ``build_bucket_filter`` predicate and drop ``bucket``. Keys outside the batch may also match."""
    return bucketed_df.filter(bucket_filter).drop("bucket")


def _bucket_id(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(_NUM_BUCKETS)).cast("int")
