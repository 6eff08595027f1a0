"""Coverage by coordinates instead of Census boundaries. Customers without valid coordinates are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, floor, inline, lit, struct

from tierscope.domain import BRONZE, GOLD
from tierscope.functions.positions import to_grid_index, is_valid_position
from tierscope.operators.counts import count_columns, sum_columns, tier_counts
from tierscope.operators.nearest import with_nearest_site
from tierscope.operators.regions import label_regions
from tierscope.operators.skew import balanced_join
from tierscope.operators.tiers import rank_customers
from tierscope.sources.tables import Tables
from tierscope.storage.workspace import materialize

_FINEST_GRID = 100
CELLS_PER_DEGREE = (1, 10, _FINEST_GRID)


def count_tiers_by_grid_cell(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Count customers by tier in each non-empty grid cell, at 1, 10 and 100 cells per degree."""
    cells = [
        struct(
            lit(resolution).alias("cells_per_degree"),
            *(
                floor(col(axis) / (_FINEST_GRID // resolution)).cast("int").alias(axis)
                for axis in ("cell_y", "cell_x")
            ),
        )
        for resolution in CELLS_PER_DEGREE
    ]
    return (
        _count_by_finest_cell(customers, products)
        .select(inline(array(*cells)), *count_columns())
        .groupBy("cells_per_degree", "cell_y", "cell_x")
        .agg(*sum_columns(count_columns()))
    )


def find_gap_regions(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Label each majority-Bronze cell on the finest grid with its connected region.

    A region is identified by its smallest cell. Each row includes the region's cell and Bronze customer counts.
    """
    gap_cells = _count_by_finest_cell(customers, products).filter(
        2 * col("bronze_customers") > col("total_customers")
    )
    labelled = label_regions(gap_cells.select("cell_y", "cell_x", "bronze_customers"))
    region_keys = ["region_y", "region_x"]
    region_sizes = labelled.groupBy(*region_keys).agg(
        count("*").alias("region_cells"),
        F.sum("bronze_customers").alias("region_bronze"),
    )
    return balanced_join(labelled, region_sizes, region_keys).select(
        "cell_y", "cell_x", *region_sizes.columns
    )


def compute_distance_to_gold(
    customers: DataFrame, products: DataFrame, max_distance_m: float = 1_000
) -> DataFrame:
    """Compute each Bronze customer row's distance to the nearest Gold customer; null beyond ``max_distance_m``."""
    ranked = materialize(
        _rank_located_customers(customers, products).filter(
            col("rank").isin(BRONZE, GOLD)
        ),
        "ranked-customers",
    )
    gold_sites = ranked.filter(col("rank") == GOLD).select(
        col("rank").alias("site"), "latitude", "longitude"
    )
    distances = with_nearest_site(
        ranked.filter(col("rank") == BRONZE), gold_sites, max_distance_m
    )
    return distances.select("customer_id", "latitude", "longitude", "distance_m")


def coverage_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by tier on latitude/longitude grids at three resolutions."""
    tables = Tables(spark, data_dir)
    return count_tiers_by_grid_cell(tables.customers(), tables.products())


def coverage_gap_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected regions where most customers are below the Bronze standard, as expansion targets."""
    tables = Tables(spark, data_dir)
    return find_gap_regions(tables.customers(), tables.products())


def bronze_distance_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each Bronze customer's distance to the nearest Gold customer, as a proxy for upgrade cost."""
    tables = Tables(spark, data_dir)
    return compute_distance_to_gold(tables.customers(), tables.products())


def _rank_located_customers(customers: DataFrame, products: DataFrame) -> DataFrame:
    return rank_customers(customers.drop("geoid"), products).filter(is_valid_position())


def _count_by_finest_cell(customers: DataFrame, products: DataFrame) -> DataFrame:
    cell_keys = [
        to_grid_index("latitude").alias("cell_y"),
        to_grid_index("longitude").alias("cell_x"),
    ]
    return (
        _rank_located_customers(customers, products)
        .groupBy(*cell_keys)
        .agg(*tier_counts())
    )
