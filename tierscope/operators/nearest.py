"""Exact nearest-neighbour search within a radius, with bounded work per task at any point density.

Positions are converted to 3D Cartesian coordinates, where chord distance ranks neighbours the same
as great-circle distance and the poles and date line need no special handling. Space is partitioned
into cubes, and each position emits a probe row for every cube within its search radius (``reach``).
A task matches one cube's probes against its sites.

A cube with too many probes is salted across tasks. One with too many sites is subdivided, and each
probe goes only to the subcubes that could still contain its nearest site. No step emits the cross
product of positions and sites.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    hypot,
    least,
    lit,
    pmod,
    rint,
    sequence,
    struct,
    transform,
    when,
)

from tierscope.functions.positions import arc_m, cartesian_m, degrees
from tierscope.operators.skew import balanced_join
from tierscope.storage.workspace import materialize

_POSITION_COLUMNS = ["latitude", "longitude"]
_AXES = ("x", "y", "z")

# Initial cube width in search radii, large enough that most positions probe only one cube.
_RADII_PER_CUBE = 16

# Number of subdivisions along each axis of a dense cube.
_SPLITS_PER_AXIS = 4

# Tolerance below which sites are treated as duplicates and distances as ties.
_RESOLUTION_M = 1e-6

# Use brute-force search once the number of position-site pairs is at most this.
_MAX_BRUTE_FORCE_PAIRS = 16_384


def with_nearest_site(
    df: DataFrame, sites: DataFrame, within_m: float, rows_per_task: int = 50_000
) -> DataFrame:
    """Add the nearest ``site`` and its great-circle ``distance_m`` to each row, or nulls if none is in range.

    Args:
        df: Rows with a valid ``latitude`` and ``longitude``. Read twice.
        sites: Rows of ``site``, ``latitude`` and ``longitude``. Ties go to the smallest ``site``.
        rows_per_task: Maximum number of sites, and approximate maximum number of positions, per
            search. Does not affect the result.
    """
    cube_size = float(_RADII_PER_CUBE * within_m)
    probes = _build_initial_probes(
        _with_cartesian_coordinates(df.select(*_POSITION_COLUMNS).distinct()),
        within_m,
        cube_size,
    )
    sites = _deduplicate_sites(sites)
    is_site, search_dfs = col("reach").isNull(), []
    while True:
        indexed_sites = sites.select("site", *_AXES, _cube_key(cube_size).alias("cube"))
        points = materialize(
            probes.unionByName(indexed_sites, allowMissingColumns=True),
            "nearest-points",
        )
        hot_cubes = (
            points.groupBy("cube")
            .agg(
                (count_if(is_site) > rows_per_task).alias("crowded"),
                ceil(count_if(~is_site) / rows_per_task).alias("tasks"),
            )
            .filter(col("crowded") | (col("tasks") > 1))
        )
        if hot_cubes.isEmpty():
            search_dfs.append(points.withColumn("task", lit(0)))
            break
        points = balanced_join(points, materialize(hot_cubes, "busy-cubes"), "cube")
        points = points.fillna({"crowded": False, "tasks": 1})
        search_dfs.append(_salt_by_cube(points.filter(~col("crowded")), is_site))
        cube_size /= _SPLITS_PER_AXIS
        sites = points.filter(col("crowded") & is_site & (col("tasks") > 0))
        probes = _subdivide_dense_cubes(
            points.filter(col("crowded") & ~is_site), sites, cube_size
        )

    sort_key = struct(rint(col("chord") / _RESOLUTION_M), "site", "chord")
    nearest_df = (
        _find_nearest_in_cubes(reduce(DataFrame.unionByName, search_dfs))
        .filter(arc_m(col("chord")) <= within_m)
        .groupBy(*_POSITION_COLUMNS)
        .agg(F.min(sort_key).alias("best"))
        .select(
            *_POSITION_COLUMNS,
            "best.site",
            arc_m(col("best.chord")).alias("distance_m"),
        )
    )
    return balanced_join(df, nearest_df, _POSITION_COLUMNS)


def _with_cartesian_coordinates(positions: DataFrame) -> DataFrame:
    return positions.withColumns(cartesian_m(*map(degrees, _POSITION_COLUMNS)))


def _cube_key(
    cube_size: float, index_fn: Callable[[str], Column] | None = None
) -> Column:
    """Build a cube key by applying ``index_fn`` to each axis. Defaults to the cube containing the row."""
    index_fn = index_fn or (lambda axis: floor(col(axis) / cube_size))
    return struct(
        lit(cube_size).alias("edge"), *(index_fn(axis).alias(axis) for axis in _AXES)
    )


def _deduplicate_sites(sites: DataFrame) -> DataFrame:
    """Keep the smallest ``site`` at each location, so that subdividing dense cubes always terminates."""
    deduplicated_df = (
        _with_cartesian_coordinates(sites)
        .groupBy(_cube_key(_RESOLUTION_M))
        .agg(F.min(struct("site", *_AXES)).alias("first"))
    )
    return deduplicated_df.select("first.*")


def _build_initial_probes(
    positions: DataFrame, within_m: float, cube_size: float
) -> DataFrame:
    """Explode each position into one probe per cube within its search radius (at most eight)."""
    for axis in _AXES:
        low, high = (
            floor((col(axis) + offset) / cube_size) for offset in (-within_m, within_m)
        )
        positions = positions.withColumn(f"index_{axis}", explode(sequence(low, high)))
    cube = _cube_key(cube_size, lambda axis: col(f"index_{axis}"))
    return positions.select(
        *_POSITION_COLUMNS,
        *_AXES,
        lit(float(within_m)).alias("reach"),
        cube.alias("cube"),
    )


def _salt_by_cube(points: DataFrame, is_site: Column) -> DataFrame:
    """Hash each probe to one of its cube's ``tasks`` and replicate each site to all of them."""
    site_salts = sequence(lit(0), col("tasks") - 1)
    probe_salts = array(pmod(F.hash(*_POSITION_COLUMNS), "tasks"))
    salt = explode(when(is_site, site_salts).otherwise(probe_salts))
    return points.withColumn("task", salt).drop("crowded", "tasks")


def _subdivide_dense_cubes(
    probes: DataFrame, sites: DataFrame, cube_size: float
) -> DataFrame:
    """Turn visits to crowded cubes into visits to those of their parts that are still within reach.

    Each part is known by the box around its sites. Some site is at most as far as the farthest
    corner of any box, so a position's reach shrinks to the closest such corner.
    """
    bounds = [
        struct(F.min(axis).alias("low"), F.max(axis).alias("high")).alias(axis)
        for axis in _AXES
    ]
    cubes = (
        sites.groupBy("cube", _cube_key(cube_size).alias("part_cube"))
        .agg(*bounds)
        .groupBy("cube")
        .agg(collect_list(struct("part_cube", *_AXES)).alias("parts"))
    )

    def max_distance(bbox: Column) -> Column:
        spans = (
            greatest(col(axis) - bbox[axis].low, bbox[axis].high - col(axis))
            for axis in _AXES
        )
        return reduce(hypot, spans)

    def min_distance(bbox: Column) -> Column:
        gaps = (
            greatest(bbox[axis].low - col(axis), col(axis) - bbox[axis].high, lit(0))
            for axis in _AXES
        )
        return reduce(hypot, gaps)

    is_within_radius = col("closest") <= col("reach")
    return (
        balanced_join(probes, cubes, "cube", "inner")
        .withColumn(
            "reach",
            least("reach", array_min(transform("parts", max_distance)) + _RESOLUTION_M),
        )
        .withColumn("part", explode("parts"))
        .withColumns(
            {"cube": col("part.part_cube"), "closest": min_distance(col("part"))}
        )
        .filter(is_within_radius)
        .withColumn(
            "reach", F.min("reach").over(Window.partitionBy(*_POSITION_COLUMNS))
        )
        .filter(is_within_radius)
        .select(*_POSITION_COLUMNS, *_AXES, "reach", "cube")
    )


def _find_nearest_in_cubes(points: DataFrame) -> DataFrame:
    """Find the nearest ``site`` in each probe's cube and the ``chord`` distance to it."""

    # Nested so that they are pickled by value; executors do not need this package installed.
    def find_nearest_indices(positions: np.ndarray, sites: np.ndarray) -> np.ndarray:
        """Return the index of each position's nearest site, breaking ties by the lowest index."""
        if len(positions) == 1 or len(positions) * len(sites) <= _MAX_BRUTE_FORCE_PAIRS:
            chords = np.sqrt(
                sum((positions[:, [axis]] - sites[:, axis]) ** 2 for axis in range(3))
            )
            return np.rint(chords / _RESOLUTION_M).argmin(axis=1)
        # Prune by the triangle inequality: a candidate's distance to the centre of the positions' bounding
        # box exceeds the minimum by at most the box diagonal. Each bisection tightens this bound.
        low = positions.min(axis=0)
        high = positions.max(axis=0)
        centre_distances = np.linalg.norm(sites - (low + high) / 2, axis=1)
        candidates = np.flatnonzero(
            centre_distances
            <= centre_distances.min() + np.linalg.norm(high - low) + _RESOLUTION_M
        )
        nearest_indices = np.empty(len(positions), dtype=np.int64)
        for half in np.array_split(np.argsort(positions[:, np.argmax(high - low)]), 2):
            nearest_indices[half] = candidates[
                find_nearest_indices(positions[half], sites[candidates])
            ]
        return nearest_indices

    def search_cube(cube: pa.Table) -> pa.Table:
        sites = cube.filter(cube["reach"].is_null()).sort_by("site")
        probes = cube.filter(cube["reach"].is_valid()) if len(sites) else sites
        probe_coords, site_coords = (
            np.column_stack([table[axis].to_numpy() for axis in _AXES])
            for table in (probes, sites)
        )
        nearest_indices = (
            find_nearest_indices(probe_coords, site_coords)
            if len(probes)
            else np.empty(0, dtype=np.int64)
        )
        chords = np.linalg.norm(probe_coords - site_coords[nearest_indices], axis=1)
        probe_columns = {name: probes[name] for name in _POSITION_COLUMNS}
        return pa.table(
            {
                **probe_columns,
                "site": sites["site"].take(nearest_indices),
                "chord": chords,
            }
        )

    output_schema = points.select(
        *_POSITION_COLUMNS, "site", col("reach").alias("chord")
    ).schema
    flattened_df = points.withColumns(
        {f"cube_{field}": col("cube")[field] for field in ("edge", *_AXES)}
    ).drop("cube")
    return flattened_df.groupBy(
        "cube_x", "cube_y", "cube_z", "cube_edge", "task"
    ).applyInArrow(search_cube, output_schema)
