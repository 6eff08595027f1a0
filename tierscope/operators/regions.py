"""Connected-component labelling of grid cells in three passes, regardless of region size.

The first pass labels regions within small tiles in parallel. Cells in different tiles can only be
adjacent at tile boundaries, so later passes merge regions within larger tiles using boundary cells
alone, until one tile covers the globe. The tile sizes bound each task's input: 65,536 cells in the
first pass, 261,120 in the second and under a million in the last.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor

from tierscope.operators.skew import balanced_join
from tierscope.storage.workspace import materialize

# Tile side lengths in cells. The last covers every coordinate within 32,767 of zero, enough for
# the globe at 100 cells per degree.
_TILE_SIDES = (1, 256, 4_096, 65_536)
_GRID_WIDTH = _TILE_SIDES[-1]
_GRID_ORIGIN = _GRID_WIDTH // 2


def label_regions(cells: DataFrame) -> DataFrame:
    """Label each cell with ``region_y`` and ``region_x``, the smallest cell in its connected region.

    ``cells`` must be unique on ``cell_y`` and ``cell_x``. Cells sharing an edge or a corner are adjacent.
    """
    row = col("cell_y").cast("bigint") + _GRID_ORIGIN
    column = col("cell_x").cast("bigint") + _GRID_ORIGIN
    cell_id = row * _GRID_WIDTH + column
    labelled_df = materialize(cells.withColumn("region", cell_id), "region-cells")
    for inner_size, outer_size in pairwise(_TILE_SIDES):
        boundary_cells = labelled_df.where(
            _is_on_tile_boundary(row, inner_size)
            | _is_on_tile_boundary(column, inner_size)
        ).select(
            floor(row / outer_size).alias("tile_y"),
            floor(column / outer_size).alias("tile_x"),
            cell_id.alias("cell"),
            "region",
        )
        merged_df = balanced_join(
            labelled_df, _merge_within_tiles(boundary_cells), "region"
        )
        labelled_df = materialize(
            merged_df.withColumn("region", coalesce("into", "region")).drop("into"),
            "region-cells",
        )
    region = col("region")
    return labelled_df.select(
        *cells.columns,
        (floor(region / _GRID_WIDTH) - _GRID_ORIGIN).cast("int").alias("region_y"),
        (region % _GRID_WIDTH - _GRID_ORIGIN).cast("int").alias("region_x"),
    )


def _is_on_tile_boundary(coordinate: Column, tile_size: int) -> Column:
    return (coordinate % tile_size).isin(0, tile_size - 1)


def _merge_within_tiles(boundary_cells: DataFrame) -> DataFrame:
    """Map each ``region`` to the smallest connected label in its tile (``into``), omitting unchanged labels."""

    # Nested so that it is pickled by value; executors do not need this package installed.
    def merge_regions(tile: pd.DataFrame) -> pd.DataFrame:
        regions, region_indices = np.unique(tile["region"], return_inverse=True)
        cells = pd.Index(tile["cell"])
        neighbours = np.concatenate(
            [
                cells.get_indexer(cells + offset)
                for offset in (1, _GRID_WIDTH - 1, _GRID_WIDTH, _GRID_WIDTH + 1)
            ]
        )
        src = np.tile(region_indices, 4)[neighbours >= 0]
        dst = region_indices[neighbours[neighbours >= 0]]
        root = np.arange(len(regions))
        while (root[src] != root[dst]).any():
            low = np.minimum(root[src], root[dst])
            high = np.maximum(root[src], root[dst])
            np.minimum.at(root, high, low)
            while (root != root[root]).any():
                root = root[root]
        is_relabelled = root != np.arange(len(regions))
        return pd.DataFrame(
            {"region": regions[is_relabelled], "into": regions[root[is_relabelled]]}
        )

    return boundary_cells.groupBy("tile_y", "tile_x").applyInPandas(
        merge_regions, "region bigint, into bigint"
    )
