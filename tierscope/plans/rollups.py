"""Count rollups for every geography that has customers, including those missing from the base data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tierscope.domain import ANY_MODEL, BLOCKS, BRONZE, MODEL_SCOPES, STATES, TIER_NAMES
from tierscope.functions.geoids import geoid_at
from tierscope.functions.numbers import sum_if, zero_if_null
from tierscope.operators.counts import (
    explode_levels,
    count_column,
    count_columns,
    count_tiers,
    roll_up_all_levels,
    sum_columns,
)
from tierscope.operators.skew import balanced_join
from tierscope.operators.tiers import is_flagged, rank_customers, ranks_above_bronze
from tierscope.sources.tables import Tables


def rollup_customer_totals(locations: DataFrame) -> DataFrame:
    """Count the non-null customer ids in the flagged rows for each geography, at all levels."""
    grouped_by_block = locations.filter(is_flagged()).groupBy(
        geoid_at(BLOCKS).alias("geoid")
    )
    return roll_up_all_levels(
        grouped_by_block.agg(count("customer_id").alias("total_customers"))
    )


def rollup_tier_counts(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the thirteen count columns for each geography at all levels. Every level sums to the same totals."""
    ranked = rank_customers(customers, products, MODEL_SCOPES)
    return roll_up_all_levels(count_tiers(ranked, BLOCKS, MODEL_SCOPES))


def count_tiers_by_state(
    customers: DataFrame, products: DataFrame, state_codes: DataFrame
) -> DataFrame:
    """Return tier counts for each state code in the lookup table or the customer data. Unmatched codes have a null name."""
    ranked = rank_customers(customers.filter(col("geoid").isNotNull()), products)
    counts = count_tiers(ranked, STATES).withColumnRenamed("geoid", "state_fips")
    return (
        state_codes.withColumnRenamed("statefp20", "state_fips")
        .join(counts, "state_fips", "full")
        .select(
            "state_fips",
            "state_name",
            "state_abbr",
            *map(zero_if_null, count_columns()),
        )
    )


def rollup_distinct_customers(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Count rows and distinct customer ids (total and per tier) for each geography at all levels.

    Distinct counts are not additive across levels, but only duplicate ids can be double-counted.
    All other rows are pre-aggregated per block, and only the few duplicate ids are tracked
    individually across the five levels.
    """
    geocoded_customers = customers.filter(col("geoid").isNotNull()).select(
        "customer_id", geoid_at(BLOCKS).alias("geoid")
    )
    customer_ranks = (
        geocoded_customers.groupBy("customer_id")
        .agg((count("*") > 1).alias("repeated"))
        .join(ranks_above_bronze(products), "customer_id", "left")
        .fillna(BRONZE, ["rank"])
    )
    block_counts = (
        balanced_join(geocoded_customers, customer_ranks, "customer_id")
        .groupBy(
            "geoid",
            "rank",
            when(col("repeated"), col("customer_id")).alias("repeated_id"),
        )
        .agg(count("*").alias("customer_rows"))
    )
    tier_aggs = [
        sum_if(col("rank") == rank, "ids").alias(count_column(rank, ANY_MODEL))
        for rank in TIER_NAMES
    ]
    return (
        explode_levels(block_counts)
        .groupBy("geo_level", "geoid", "rank", "repeated_id")
        .agg(*sum_columns(["customer_rows"]))
        .withColumn(
            "ids", when(col("repeated_id").isNull(), col("customer_rows")).otherwise(1)
        )
        .groupBy("geo_level", "geoid")
        .agg(
            *sum_columns(["customer_rows"]),
            F.sum("ids").alias("total_customers"),
            *tier_aggs,
        )
    )


def geography_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer totals at all five levels, using only the customer file."""
    return rollup_customer_totals(Tables(spark, data_dir).locations())


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tier counts at all five levels in one long-format table."""
    tables = Tables(spark, data_dir)
    return rollup_tier_counts(tables.customers(), tables.products())


def named_state_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tier counts per state, with the state's name and abbreviation."""
    tables = Tables(spark, data_dir)
    return count_tiers_by_state(
        tables.customers(), tables.products(), tables.state_codes()
    )


def coverage_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tier counts at all five levels without double-counting duplicate rows or additional addresses."""
    tables = Tables(spark, data_dir)
    return rollup_distinct_customers(tables.customers(), tables.products())
