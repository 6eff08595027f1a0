"""A many-to-many join that handles output skew, where a key with few input rows has a large fan-out.

For example, a placeholder id may appear in every block and match every business. Neither row sampling nor
Spark's own skew handling detects this, since both rely on input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
)

from tierscope.operators.skew import balanced_join
from tierscope.session import get_shuffle_partitions
from tierscope.storage.workspace import materialize

PAIRS_PER_SPLIT = 1_000_000

# Keys with at most this many left rows have a low fan-out relative to their right row count.
_SMALL_GROUP_ROWS = 8


def pair_join(
    left: DataFrame, right: DataFrame, key: str, pairs_per_piece: int = PAIRS_PER_SPLIT
) -> DataFrame:
    """Inner join two deduplicated DataFrames on ``key``. Both inputs are read more than once.

    Every key with more than ``pairs_per_piece`` pairs, however many such keys there are, is salted into
    buckets of about that size: left rows are hashed to one bucket and right rows are replicated to all.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    candidate_keys = (
        left.groupBy(key)
        .agg(count("*").alias("n_left"))
        .filter(col("n_left") > min(_SMALL_GROUP_ROWS, pairs_per_piece))
    )
    candidate_keys = materialize(candidate_keys, "wide-keys")
    right_counts = (
        right.join(candidate_keys, key, "left_semi")
        .groupBy(key)
        .agg(count("*").alias("n_right"))
    )
    required_buckets = least(
        ceil(col("n_left") / pairs_per_piece * col("n_right")),
        "n_left",
        lit(num_partitions),
    )
    hot_keys = (
        candidate_keys.join(right_counts, key)
        .select(key, required_buckets.cast("int").alias("_pieces"))
        .filter(col("_pieces") > 1)
    )
    hot_keys = materialize(hot_keys, "heavy-keys")
    if hot_keys.isEmpty():
        return left.join(right, key)

    num_buckets = coalesce("_pieces", lit(1))
    salted_df = balanced_join(left, hot_keys, key).withColumn(
        "_piece", pmod(F.hash(*left.columns), num_buckets)
    )
    replicated_df = balanced_join(right, hot_keys, key).withColumn(
        "_piece", explode(sequence(lit(0), num_buckets - 1))
    )
    # An explicit partition count stops AQE from coalescing the small salted partitions.
    salted_df, replicated_df = (
        df.drop("_pieces").repartition(num_partitions, key, "_piece")
        for df in (salted_df, replicated_df)
    )
    return salted_df.join(replicated_df, [key, "_piece"]).drop("_piece")
