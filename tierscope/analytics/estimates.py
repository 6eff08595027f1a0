"""Fast approximate metrics for a product version, using sketches and samples with known error bounds."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    rand,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from tierscope.domain import COUNTIES, STANDARDS, STATES, TIER_NAMES
from tierscope.functions.geoids import geoid_at
from tierscope.functions.quality import meets_standard
from tierscope.operators.counts import sum_columns
from tierscope.operators.skew import balanced_join
from tierscope.operators.tiers import rank_customers
from tierscope.sources.tables import Tables
from tierscope.storage.workspace import materialize

PERCENTILES = (10, 25, 50, 75, 90)
KEY_COLUMNS = ("customer_id", "block_geoid", "business_id")

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# A frequent-items sketch of this size has an error below 0.1% of the row count.
_MAX_ITEMS_TRACKED = 2_000

# Per-task sketches are pre-merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def estimate_reach(products: DataFrame) -> DataFrame:
    """Count adequate product rows and estimate their distinct customer ids per county, state and nation.

    One HyperLogLog sketch is built per filing county, then merged for the state and national totals.
    """
    adequate = products.filter(meets_standard(STANDARDS.bronze)).dropna(
        subset=["customer_id", "block_geoid"]
    )
    geoid_by_level = {
        COUNTIES.name: col("geoid"),
        STATES.name: geoid_at(STATES),
        "Nation": lit("All"),
    }
    rollup_keys = [
        struct(lit(name).alias("geo_level"), geoid.alias("geoid"))
        for name, geoid in geoid_by_level.items()
    ]
    return (
        adequate.groupBy(geoid_at(COUNTIES, "block_geoid").alias("geoid"))
        .agg(
            count("*").alias("product_rows"),
            # Hash the id first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("customer_id"), _DISTINCT_SKETCH_BITS).alias(
                "sketch"
            ),
        )
        .select(inline(array(*rollup_keys)), "product_rows", "sketch")
        .groupBy("geo_level", "geoid")
        .agg(
            *sum_columns(["product_rows"]),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"),
        )
    )


def estimate_power_quantiles(products: DataFrame) -> DataFrame:
    """Estimate five percentiles of maximum and minimum power per filing state and product model."""
    fractions = [pct / 100 for pct in PERCENTILES]
    quantile_aggs = [
        struct(
            lit(kind).alias("power_kind"),
            count(f"product_{kind}_power").alias("value_count"),
            percentile_approx(
                f"product_{kind}_power", fractions, _QUANTILE_ACCURACY
            ).alias("powers"),
        )
        for kind in ("max", "min")
    ]
    return (
        products.groupBy(
            geoid_at(STATES, "block_geoid").alias("state_fips"), "product_model"
        )
        .agg(array(*quantile_aggs).alias("kinds"))
        .select("state_fips", "product_model", inline("kinds"))
        .select("*", posexplode("powers").alias("position", "approx_power"))
        .withColumn("pct", get(lit(list(PERCENTILES)), "position"))
        .select(
            "state_fips",
            "product_model",
            "power_kind",
            "pct",
            "value_count",
            "approx_power",
        )
    )


def find_dominant_keys(products: DataFrame) -> DataFrame:
    """Find the customer ids, blocks and businesses in at least 1% of rows, with estimated row counts.

    A single scan builds a frequent-items sketch per column. The 0.75% threshold allows for sketch
    error: every key at or above 1% is returned, and no key below 0.5% is.
    """
    min_share = 0.0075
    max_items = math.ceil(1 / min_share)
    sketches = [
        expr(f"approx_top_k_accumulate({key}, {_MAX_ITEMS_TRACKED})").alias(key)
        for key in KEY_COLUMNS
    ]
    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_ITEMS_TRACKED}), {max_items})"
    )
    return (
        products.select(*KEY_COLUMNS)
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(count("*").alias("rows"), *sketches)
        .unpivot("rows", list(KEY_COLUMNS), "key_column", "sketch")
        .groupBy("key_column")
        .agg(*sum_columns(["rows"]), top_items.alias("leaders"))
        .select(
            "key_column", "rows", inline("leaders").alias("key_value", "approx_rows")
        )
        .filter(
            col("key_value").isNotNull()
            & (col("approx_rows") >= min_share * col("rows"))
        )
        .drop("rows")
    )


def estimate_state_tier_shares(
    customers: DataFrame,
    products: DataFrame,
    states: DataFrame,
    sample_size: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Estimate each state's tier shares from a uniform sample of its customers, using all their products.

    The sample is drawn before the products are read, so only the products of sampled customers
    are shuffled.
    """
    customer_states = customers.select("customer_id", geoid_at(STATES).alias("geoid"))
    totals = (
        customer_states.groupBy("geoid")
        .agg(count("*").alias("total_customers"))
        .join(states, "geoid")
    )
    sample = materialize(
        _sample_per_state(
            customer_states, materialize(totals, "state-totals"), sample_size, seed
        ),
        "customer-sample",
    )
    adequate = products.filter(meets_standard(STANDARDS.bronze))
    sample_products = balanced_join(
        adequate, sample.select("customer_id"), "customer_id", "left_semi"
    )
    shares = [
        avg((col("rank") == rank).cast("int")).alias(f"{name.lower()}_share")
        for rank, name in TIER_NAMES.items()
    ]
    return (
        rank_customers(sample, sample_products)
        .groupBy("geoid", "total_customers")
        .agg(count("*").alias("sampled_customers"), *shares)
    )


def _sample_per_state(
    customer_states: DataFrame, totals: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows per state by keeping those with the lowest random sort keys.

    Rows with high keys are filtered out before the shuffle. The oversampling margin exceeds ten
    standard deviations, so the probability that too few rows remain is below 1e-20.
    """
    oversample_size = sample_size + 10 * math.sqrt(sample_size) + 100
    return (
        balanced_join(
            customer_states.withColumn("ticket", rand(seed)), totals, "geoid", "inner"
        )
        .filter(col("ticket") * col("total_customers") < oversample_size)
        .withColumn(
            "draw", row_number().over(Window.partitionBy("geoid").orderBy("ticket"))
        )
        .filter(col("draw") <= sample_size)
        .select("customer_id", "geoid", "total_customers")
    )


def approx_reached_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many customer ids are offered an adequate product, using only the products table."""
    return estimate_reach(Tables(spark, data_dir).products())


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the power distribution per state and model, for evaluating the quality thresholds."""
    return estimate_power_quantiles(Tables(spark, data_dir).products())


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot keys in the product version: bulk accounts, default blocks and dominant businesses."""
    return find_dominant_keys(Tables(spark, data_dir).products())


def sampled_coverage_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tier shares from 1000 sampled customers per state, as a preview of the full run."""
    tables = Tables(spark, data_dir)
    return estimate_state_tier_shares(
        tables.customers(), tables.products(), tables.base(STATES, "geoid")
    )
