"""Interleave sources according to target weights using Pfair scheduling (Baruah et al., 1996).

Each source is shuffled and split into blocks. For a source with share ``w``, block ``j`` (zero-based) is released
at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``. Each slot is assigned to the released block
with the earliest deadline. After any number of slots, each source is less than one block off its target share.

The schedule repeats with a period equal to the sum of the weights, so a single period of bounded length is
precomputed, and each document's slot is calculated from its rank within its source.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    try_divide,
)

from tierscope.llm.corpus import pack_documents, hash_to_uniform
from tierscope.operators.skew import balanced_join
from tierscope.session import get_shuffle_partitions
from tierscope.sources.literals import create_local_dataframe
from tierscope.storage.workspace import materialize

# These limits bound the size of the single-period schedule, which is broadcast.
MAX_SOURCES = 2**16
_QUOTA_RESOLUTION = 2**16
_MAX_PERIOD = _QUOTA_RESOLUTION + MAX_SOURCES

_SCHEDULE_COLUMNS = (
    "target_share",
    "epoch",
    "source_block",
    "release",
    "deadline",
    "slot",
    "position",
    "in_mixture",
)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    n_slots: int | None = None,
    block_size: int = 4,
    epochs: int = 1,
    seed: int = 0,
    size_column: str | None = None,
) -> DataFrame:
    """Add schedule columns to every row of ``docs``. For training, filter on ``in_mixture`` and sort by ``position``.

    A null source is treated as a regular source, and sources without a positive weight get no slots. The schedule
    does not depend on the text. Duplicate rows are scheduled separately, and rows that share an id get adjacent
    ranks in arbitrary order. Deadline ties are broken by source name, with nulls last.

    Args:
        weights: Relative share of blocks per source. Ratios with up to 131,072 parts in total, such as
            0.7 : 0.2 : 0.1, are met exactly at any length. Finer ratios are first rounded to 65,536 parts.
        n_slots: Mixture length in blocks. By default, the mixture ends when the first source is exhausted.
            In a longer mixture, the slots of exhausted sources stay empty.
        block_size: Number of documents per block. Only a source's last block may be smaller.
        epochs: Maximum number of passes over a source. Each reuse of a document adds an output row.
        size_column: Measure blocks and positions in this column's units, such as tokens, instead of in
            documents. A document has a size of at least 1, is assigned to the slot where it starts, and may
            extend into its source's next slots.

    Returns:
        The columns of ``docs``, then the source's ``target_share`` of the slots, ``epoch``, ``source_block``,
        ``release``, ``deadline``, ``slot``, ``position`` and ``in_mixture``. Existing columns with these names
        are replaced.
    """
    if min(block_size, epochs) < 1:
        raise ValueError(
            "a mixture needs blocks of size 1 or more, and at least one epoch"
        )
    spark = docs.sparkSession
    quotas = _compute_integer_quotas(weights)
    period = sum(quotas.values())
    source_slots = dict(zip(quotas, earliest_deadline_first(list(quotas.values()))))
    if n_slots is None:
        sizes = source_sizes(docs, size_column)
        block_counts = {
            source: -(-epochs * size // block_size) for source, size in sizes.items()
        }
        n_slots = min(
            (
                _slot_for_block(block_counts.get(source, 0), slots, period)
                for source, slots in source_slots.items()
            ),
            default=0,
        )

    quotas_df = create_local_dataframe(
        spark, quotas.items(), "share_of string, quota bigint"
    )
    schedule = [
        (source, index, slot)
        for source, slots in source_slots.items()
        for index, slot in enumerate(slots)
    ]
    schedule = create_local_dataframe(
        spark, schedule, "turn_of string, turn bigint, slot_in_period bigint"
    )
    source = col("source")
    quota = col("quota")
    block = col("source_block")
    source_offset = col("epoch") * col("source_size") + col("rank")
    slot = _div(block, quota) * period + col("slot_in_period")
    scheduled_df = (
        _rank_within_source(docs, seed, size_column)
        .withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
        .withColumn("source_block", _div(source_offset, lit(block_size)))
        .join(broadcast(quotas_df), source.eqNullSafe(col("share_of")), "left")
        .join(
            broadcast(schedule),
            [source.eqNullSafe(col("turn_of")), block % quota == col("turn")],
            "left",
        )
        .withColumns(
            {
                "target_share": coalesce(try_divide(quota, lit(period)), lit(0.0)),
                "release": _div(block * period, quota),
                "deadline": _div((block + 1) * period + quota - 1, quota),
                "slot": slot,
                "position": slot * block_size + source_offset % block_size,
                "in_mixture": coalesce(slot < n_slots, lit(False)),
            }
        )
        .filter(col("in_mixture") | (col("epoch") == 0))
    )
    return scheduled_df.withColumn(
        "doc", col("doc").dropFields(*_SCHEDULE_COLUMNS)
    ).select("doc.*", *_SCHEDULE_COLUMNS)


def mix_tempered(
    docs: DataFrame, exponent: float = 0.5, block_size: int = 4
) -> DataFrame:
    """Run ``mix_sources`` with temperature-scaled weights so that large sources do not dominate.

    Sources up to the mean size are used in full. A source ``k`` times the mean size is downsampled to
    ``k ** exponent`` times the mean.
    """
    weights, n_slots = tempered_weights(source_sizes(docs), exponent, block_size)
    return mix_sources(docs, weights, n_slots, block_size)


def tempered_weights(
    sizes: Mapping[str | None, int], exponent: float, block_size: int
) -> tuple[dict[str | None, int], int]:
    """Return the temperature-scaled weights and the mixture length in slots for the given source sizes.

    Each weight is the source's number of blocks per period, rounded up. This lets even the smallest source
    reach its target, and each source leaves fewer empty slots than the mixture has periods.
    """
    mean = sum(sizes.values()) / max(len(sizes), 1)
    targets = {
        source: min(size, mean * (size / mean) ** exponent) / block_size
        for source, size in sizes.items()
    }
    n_periods = math.ceil(sum(targets.values()) / _QUOTA_RESOLUTION)
    weights = {
        source: math.ceil(n_blocks / n_periods) for source, n_blocks in targets.items()
    }
    return weights, n_periods * sum(weights.values())


def source_sizes(
    docs: DataFrame, size_column: str | None = None
) -> dict[str | None, int]:
    """Return the total size of each source.

    Raises:
        ValueError: If there are more than ``MAX_SOURCES`` sources. Group them into fewer sources first.
    """
    sizes = dict(
        docs.groupBy(col("source").cast("string"))
        .agg(F.sum(_row_size(size_column)))
        .take(MAX_SOURCES + 1)
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"a mixture has at most {MAX_SOURCES} sources")
    return sizes


def earliest_deadline_first(quotas: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each source in one period, where source ``i`` gets ``quotas[i]`` slots."""
    period = sum(quotas)
    slots = [[] for _ in quotas]
    release_heap = [(0, source) for source in range(len(quotas))]
    deadline_heap = []
    for slot in range(period):
        while release_heap and release_heap[0][0] <= slot:
            _, source = heapq.heappop(release_heap)
            deadline = -(-(len(slots[source]) + 1) * period // quotas[source])
            heapq.heappush(deadline_heap, (deadline, source))
        _, source = heapq.heappop(deadline_heap)
        slots[source].append(slot)
        heapq.heappush(
            release_heap, (len(slots[source]) * period // quotas[source], source)
        )
    return slots


def _compute_integer_quotas(
    weights: Mapping[str | None, float],
) -> dict[str | None, int]:
    """Return the number of slots per period for each source with a positive weight, ordered by source name."""
    if len(weights) > MAX_SOURCES or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            f"a mixture has at most {MAX_SOURCES} weights, all finite and none negative"
        )
    sources = sorted(
        (source for source in weights if weights[source] > 0),
        key=lambda name: (name is None, name),
    )
    # Convert via str so that 0.1 is exactly one tenth rather than the nearest binary fraction.
    exact_weights = [Fraction(str(weights[source])) for source in sources]
    total = sum(exact_weights)
    period = 1
    for weight in exact_weights:
        if (period := math.lcm(period, (weight / total).denominator)) > _MAX_PERIOD:
            period = _QUOTA_RESOLUTION
            break
    return {
        source: max(1, round(period * weight / total))
        for source, weight in zip(sources, exact_weights)
    }


def _slot_for_block(block: int, slots: Sequence[int], period: int) -> int:
    full_periods, index = divmod(block, len(slots))
    return full_periods * period + slots[index]


def _row_size(size_column: str | None) -> Column:
    return greatest(size_column or lit(1), lit(1)).cast("bigint")


def _rank_within_source(
    docs: DataFrame, seed: int, size_column: str | None
) -> DataFrame:
    """Return packed rows with ``source_size`` and ``rank``, the total size of preceding rows in the shuffled source.

    Each source is split into as many buckets as there are shuffle partitions, so ranking a large source is
    distributed across all tasks.
    """
    sort_key = hash_to_uniform("doc_id", lit(seed))
    packed_df = pack_documents(
        docs,
        col("source").cast("string").alias("source"),
        floor(sort_key * get_shuffle_partitions(docs.sparkSession)).alias("stretch"),
        sort_key.alias("draw"),
        _row_size(size_column).alias("size"),
    )
    source_window = Window.partitionBy("source")
    bucket_window = Window.partitionBy("source", "stretch")

    def sum_preceding(window: WindowSpec) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    buckets_df = (
        packed_df.groupBy("source", "stretch")
        .agg(F.sum("size").alias("size"))
        .withColumns(
            {
                "before": sum_preceding(source_window.orderBy("stretch")),
                "source_size": F.sum("size").over(source_window),
            }
        )
        .drop("size")
    )
    joined_df = balanced_join(
        packed_df,
        materialize(buckets_df, "stretches"),
        ["source", "stretch"],
        nulls_equal=True,
    )
    return joined_df.withColumn(
        "rank",
        col("before") + sum_preceding(bucket_window.orderBy("draw", "doc.doc_id")),
    )


def _div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
