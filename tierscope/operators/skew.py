"""An equi-join that handles skewed keys on its left side.

Bulk accounts, placeholder ids and default blocks are common in this data. Adaptive query execution
splits a skewed join only when both sides come directly from a shuffle, and most joins here have
an aggregate on one side. This module therefore detects hot keys and salts only those.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache, partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tierscope.session import get_shuffle_partitions

# Session config key for the row count above which a join key is eligible for salting.
HOT_KEY_ROWS = "spark.tierscope.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000

# Expected number of sampled rows for a key at the threshold. Determines the sampling fraction.
_SAMPLES_PER_HOT_KEY = 50

# Above this size ratio, most rows on the larger side of a join are expected to be unmatched.
_SIZE_RATIO_THRESHOLD = 20


@dataclass(frozen=True)
class KeyFrequencies:
    """Estimated row counts for a whole table and for each of its most frequent keys."""

    total: float
    frequent: dict[Any, float]


@dataclass(frozen=True)
class KeyScan:
    """A scan of a table's key as ``value``. Scans with the same plan and size are equal and share a cached sample."""

    plan: int
    size: int
    values: DataFrame = field(compare=False)

    @classmethod
    def of(cls, values: DataFrame) -> KeyScan:
        return cls(values.semanticHash(), estimated_bytes(values), values)


def balanced_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_equal: bool = False,
) -> DataFrame:
    """Compute ``rows.join(table, on, how)``, salting the hot keys of ``rows`` across tasks.

    If ``table`` is under the session's broadcast threshold, it is broadcast. If ``rows`` is, it is too
    small to overload a task, and its keys prefilter a much larger ``table`` before the shuffle.
    Otherwise the join keys of ``rows`` are sampled eagerly. Since ``rows`` may be read twice, it
    should be a scan or a materialized table rather than an expensive plan.

    Args:
        how: 'left', 'inner', 'left_semi' or 'left_anti'.
        nulls_equal: Compare join keys with null-safe equality.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched rows of a salted table"
        )
    keys = [on] if isinstance(on, str) else list(on)
    if how in ("left_semi", "left_anti"):
        table = table.select(*keys)
    join = partial(_equi_join, nulls_equal=nulls_equal)
    spark = rows.sparkSession
    table_bytes = estimated_bytes(table)
    broadcast_threshold = spark._jconf.autoBroadcastJoinThreshold()
    if table_bytes <= broadcast_threshold:
        return join(rows, broadcast(table), keys, how)
    if (rows_bytes := estimated_bytes(rows)) <= broadcast_threshold:
        if table_bytes > _SIZE_RATIO_THRESHOLD * rows_bytes:
            table = join(table, broadcast(rows.select(*keys)), keys, "left_semi")
        return join(rows, table, keys, how)
    if table_bytes <= broadcast_threshold * get_shuffle_partitions(spark):
        # Each partition of the table is small enough for a hash join, which avoids sorting both sides.
        table = table.hint("shuffle_hash")
    num_buckets = _salt_buckets_per_key(rows, keys)
    if num_buckets is None:
        return join(rows, table, keys, how)
    # Salt by input partition id, which spreads even identical rows and is stable across task retries.
    salted_df = rows.withColumn("_salt", spark_partition_id() % num_buckets)
    replicated_df = table.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


@lru_cache(maxsize=32)
def sample_frequencies(scan: KeyScan, more_than: int, limit: int) -> KeyFrequencies:
    """Return up to ``limit`` values whose estimated row count exceeds ``more_than``.

    The counts come from a sample, so use them only to choose an execution strategy, never in
    a result. The total is 0 if it does not exceed ``more_than`` either.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / more_than)
    # The rollup adds the grand total under the null value, which always sorts first.
    estimates = dict(
        scan.values.sample(fraction, seed=0)
        .rollup("value")
        .agg((count("*") / fraction).alias("rows"))
        .filter(col("rows") > more_than)
        .orderBy(desc("rows"), "value")
        .take(limit + 1)
    )
    return KeyFrequencies(total=estimates.pop(None, 0.0), frequent=estimates)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the size Spark estimates from the input files and uses for its own broadcast decisions."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _salt_buckets_per_key(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the salt bucket count for each row's key, or None if no hot key exceeds an average partition."""
    hot_key_threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS))
    )
    # Cast to a common type before hashing, so that both sides agree on which keys are salted.
    key_hash = xxhash64(
        *(col(key.name).try_cast(key.dataType) for key in rows.select(*keys).schema)
    )
    # The partition count bounds how many keys can exceed the average partition size.
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    frequencies = sample_frequencies(
        KeyScan.of(rows.select(key_hash.alias("value"))),
        hot_key_threshold,
        num_partitions,
    )
    rows_per_bucket = max(hot_key_threshold, frequencies.total / num_partitions)
    # Power-of-two bucket counts keep the expression to a few set lookups, however many keys are hot.
    keys_by_bucket_count = defaultdict(list)
    for key, row_count in frequencies.frequent.items():
        if row_count > rows_per_bucket:
            keys_by_bucket_count[
                2 ** math.ceil(1 + math.log2(row_count / rows_per_bucket))
            ].append(key)
    cases = [
        when(key_hash.isin(hot_keys), num_buckets)
        for num_buckets, hot_keys in keys_by_bucket_count.items()
    ]
    return coalesce(*cases, lit(1)) if cases else None


def _equi_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, nulls_equal: bool
) -> DataFrame:
    if not nulls_equal:
        return left.join(right, keys, how)
    right_names = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(name)) for key, name in right_names.items()]
    return left.join(right.withColumnsRenamed(right_names), conditions, how).drop(
        *right_names.values()
    )
