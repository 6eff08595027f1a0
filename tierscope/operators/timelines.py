"""Skew-resistant operations on each key's ordered events, avoiding a window over the whole key.

Events are first range-partitioned by key and sort order into slices of about equal size. A typical
key fits in one slice, while a hot key spans many. Windows run within each slice, and a second, much
smaller window combines the results across a key's slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    last,
    lead,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tierscope.storage.workspace import materialize


def collapse_runs(
    events: DataFrame, key: str, order_by: Sequence[str], value_column: str
) -> DataFrame:
    """Collapse each run of consecutive events with the same non-null value to its first event.

    ``order_by`` must be unique within a key. The added ``ended`` column holds the first ``order_by``
    column of the event after the run, or null if there is none.
    """
    current_value = col(value_column)
    time_column = order_by[0]
    slice_window = Window.partitionBy(key, "slice").orderBy(*order_by)
    runs = (
        _range_partition(events, key, order_by)
        .withColumn("opens_slice", F.row_number().over(slice_window) == 1)
        .withColumn(
            "differs", ~lag(value_column).over(slice_window).eqNullSafe(current_value)
        )
        .filter(col("opens_slice") | col("differs"))
        .withColumn("ended", lead(time_column).over(slice_window))
    )
    # Only a slice's first and last runs can cross a boundary. Interior runs stay partitioned by slice.
    inner_slice = when(~col("opens_slice") & col("ended").isNotNull(), col("slice"))
    boundary_window = Window.partitionBy(key, "inner_slice")
    asc_window = boundary_window.orderBy(*order_by)
    desc_window = boundary_window.orderBy(*map(desc, order_by))
    next_change_time = when(
        ~lead(value_column).over(asc_window).eqNullSafe(current_value),
        lead(time_column).over(asc_window),
    )
    return (
        runs.withColumn("inner_slice", inner_slice)
        .withColumns(
            {
                "continues": col("opens_slice")
                & lag(value_column).over(asc_window).eqNullSafe(current_value),
                "ended": coalesce("ended", next_change_time),
            }
        )
        .withColumn("ended", F.min("ended").over(desc_window))
        .filter(current_value.isNotNull() & ~col("continues"))
        .select(*events.columns, "ended")
    )


def backward_fill(
    events: DataFrame, key: str, order_by: Sequence[str], value_column: str
) -> DataFrame:
    """Fill nulls in ``value_column`` with the next non-null value for the same key."""
    partitioned_df = materialize(_range_partition(events, key, order_by), "timeline")
    later_slices_window = (
        Window.partitionBy(key)
        .orderBy(desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fill_values = (
        partitioned_df.groupBy(key, "slice")
        .agg(
            min_by(
                value_column, when(col(value_column).isNotNull(), struct(*order_by))
            ).alias("first")
        )
        .select(
            key,
            "slice",
            last("first", ignorenulls=True).over(later_slices_window).alias("carried"),
        )
    )
    later_events_window = (
        Window.partitionBy(key, "slice")
        .orderBy(*map(desc, order_by))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.join(
            fill_values.filter(col("carried").isNotNull()), [key, "slice"], "left"
        )
        .withColumn(
            value_column,
            coalesce(
                last(value_column, ignorenulls=True).over(later_events_window),
                "carried",
            ),
        )
        .select(*events.columns)
    )


def with_row_numbers(
    events: DataFrame, key: str, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add ``output_column`` with each event's 1-based row number within its key."""
    partitioned_df = materialize(_range_partition(events, key, order_by), "timeline")
    preceding_count = F.sum("count").over(
        Window.partitionBy(key).orderBy("slice")
    ) - col("count")
    offsets = (
        partitioned_df.groupBy(key, "slice")
        .count()
        .select(key, "slice", preceding_count.alias("before"))
    )
    row_number = col("before") + F.row_number().over(
        Window.partitionBy(key, "slice").orderBy(*order_by)
    )
    return partitioned_df.join(offsets, [key, "slice"]).select(
        *events.columns, row_number.alias(output_column)
    )


def _range_partition(events: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    return events.repartitionByRange(key, *order_by).withColumn(
        "slice", spark_partition_id()
    )
