"""Business footprints: the customers and distinct blocks that each business reaches in each state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tierscope.analytics.market import join_geographies_to_reach
from tierscope.domain import BLOCKS, GOLD, STATES
from tierscope.functions.geoids import geoid_at
from tierscope.functions.numbers import sum_if
from tierscope.operators.counts import sum_columns
from tierscope.operators.pairs import PAIRS_PER_SPLIT
from tierscope.sources.tables import Tables


def compute_footprints(
    customers: DataFrame, products: DataFrame, pairs_per_piece: int = PAIRS_PER_SPLIT
) -> DataFrame:
    """Count customers reached, those reached with a Gold product, and distinct blocks per business and state."""
    return (
        join_geographies_to_reach(customers, products, BLOCKS, pairs_per_piece)
        .groupBy("business_id", "geoid")
        .agg(
            F.sum("customers").alias("reached_customers"),
            sum_if(col("rank") == GOLD, "customers").alias("gold_customers"),
        )
        .groupBy("business_id", geoid_at(STATES).alias("state_fips"))
        .agg(
            *sum_columns(["reached_customers", "gold_customers"]),
            count("*").alias("blocks"),
        )
    )


def business_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers and blocks that each business reaches in each state."""
    tables = Tables(spark, data_dir)
    return compute_footprints(tables.customers(), tables.products())
