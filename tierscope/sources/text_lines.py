"""Line numbering for text files whose splits are read in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from tierscope.storage.workspace import materialize

_SPLIT_KEY = ["file_path", "file_block_start"]


def number_scanned_lines(text_df: DataFrame) -> DataFrame:
    """Number the rows of a ``spark.read.text`` scan using ``add_line_numbers``."""
    position_cols = [
        *(f"_metadata.{name}" for name in _SPLIT_KEY),
        monotonically_increasing_id().alias("position"),
    ]
    return add_line_numbers(text_df.select("*", *position_cols))


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Replace ``file_block_start`` and ``position`` with a 1-based ``line_no`` within each file.

    Positions are already consecutive within a split, so the window over each ``file_path`` only needs
    per-split line counts to compute the offset of each split.
    """
    lines_df = materialize(lines_df, "text-lines")
    preceding_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    ) - col("lines")
    offsets_df = (
        lines_df.groupBy(*_SPLIT_KEY)
        .agg(F.min("position").alias("first"), count("*").alias("lines"))
        .select(*_SPLIT_KEY, (preceding_lines - col("first") + 1).alias("offset"))
    )
    return (
        lines_df.join(materialize(offsets_df, "splits"), _SPLIT_KEY)
        .withColumn("line_no", col("position") + col("offset"))
        .drop("file_block_start", "position", "offset")
    )
