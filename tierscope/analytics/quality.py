"""Analytics on the drivers of customer tiers: power thresholds, warranty, product model and best product."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from tierscope.domain import (
    BRONZE,
    COUNTIES,
    GOLD,
    MODEL_CODES,
    MODEL_SCOPES,
    SILVER,
    STANDARDS,
    STATES,
    Standard,
)
from tierscope.functions.geoids import geoid_at
from tierscope.functions.quality import (
    meets_power_standard,
    has_warranty,
    meets_standard,
    power_rank,
    product_rank,
    tier_name,
)
from tierscope.operators.counts import attach_counts
from tierscope.operators.skew import balanced_join
from tierscope.operators.tiers import attach_ranks, rank_customers, tier_names
from tierscope.sources.tables import Tables

MAX_POWER_THRESHOLDS = (25, 100, 250, 500, 1000, 2000)
MIN_POWER_THRESHOLDS = (3, 20, 50, 100, 200, 500)


def count_coverage_by_threshold(
    customers: DataFrame,
    products: DataFrame,
    states: DataFrame,
    max_thresholds: Sequence[int] = MAX_POWER_THRESHOLDS,
    min_thresholds: Sequence[int] = MIN_POWER_THRESHOLDS,
) -> DataFrame:
    """Count customers with a warranted product meeting both thresholds, per state and threshold pair.

    For each max-power threshold, aggregate the customer's highest min power among the products that
    meet it. This evaluates every pair in a single scan, without duplicating product or customer rows.
    """
    min_power_aggs = [
        F.max(
            when(col("product_max_power") >= threshold, col("product_min_power"))
        ).alias(f"floor_{i}")
        for i, threshold in enumerate(max_thresholds)
    ]
    best_min_powers = (
        products.filter(
            meets_standard(Standard(min(max_thresholds), min(min_thresholds)))
        )
        .groupBy("customer_id")
        .agg(*min_power_aggs)
    )
    pairs = list(product(enumerate(max_thresholds), min_thresholds))
    counts = (
        balanced_join(customers, best_min_powers, "customer_id")
        .groupBy(geoid_at(STATES).alias("geoid"))
        .agg(
            count("*").alias("total_customers"),
            array(
                *(
                    expr(f"count_if(floor_{i} >= {int(min_power)})")
                    for (i, _), min_power in pairs
                )
            ).alias("covered"),
        )
    )
    thresholds = arrays_zip(
        lit([max_power for (_, max_power), _ in pairs]).alias("max_limit"),
        lit([min_power for _, min_power in pairs]).alias("min_limit"),
    )
    return (
        states.join(counts, "geoid", "left")
        .select("*", posexplode(thresholds).alias("pair", "limits"))
        .select(
            "geoid",
            "limits.*",
            "total_customers",
            get("covered", "pair").alias("covered_customers"),
        )
        .fillna(0, ["total_customers", "covered_customers"])
    )


def count_warranty_gap(
    customers: DataFrame, products: DataFrame, counties: DataFrame
) -> DataFrame:
    """Count the customers per county who would move to a higher tier if warranties were ignored."""
    ranks = (
        products.filter(meets_power_standard(STANDARDS.bronze))
        .groupBy("customer_id")
        .agg(
            F.max(product_rank()).alias("actual"), F.max(power_rank()).alias("possible")
        )
    )
    upgrades = {
        "bronze_to_silver": (BRONZE, SILVER),
        "bronze_to_gold": (BRONZE, GOLD),
        "silver_to_gold": (SILVER, GOLD),
    }
    upgrade_aggs = [
        count_if((col("actual") == actual) & (col("possible") == possible)).alias(name)
        for name, (actual, possible) in upgrades.items()
    ]
    counts = (
        attach_ranks(customers, ranks)
        .groupBy(geoid_at(COUNTIES).alias("geoid"))
        .agg(count("*").alias("total_customers"), *upgrade_aggs)
    )
    return attach_counts(counties, counts)


def count_bronze_causes(
    customers: DataFrame, products: DataFrame, counties: DataFrame
) -> DataFrame:
    """Count each county's Bronze customers by the first cause that applies to any of their products.

    In priority order, a product lacks only the warranty, only minimum power, only maximum power, or
    several of these. The remaining Bronze customers have no products.
    """
    meets_max_power = col("product_max_power") >= STANDARDS.bronze.max_power
    meets_min_power = col("product_min_power") >= STANDARDS.bronze.min_power
    cause_conditions = {
        "lacks_warranty": meets_max_power & meets_min_power,
        "lacks_min_power": has_warranty() & meets_max_power,
        "lacks_max_power": has_warranty() & meets_min_power,
        "lacks_several": lit(True),
    }
    cause_code = when(meets_standard(STANDARDS.bronze), 0)
    for code, condition in enumerate(cause_conditions.values(), 1):
        cause_code = cause_code.when(condition, code)
    customer_causes = products.groupBy("customer_id").agg(
        F.min(cause_code).alias("shortfall")
    )
    min_cause_code = col("shortfall")
    counts = (
        balanced_join(customers, customer_causes, "customer_id")
        .filter(~min_cause_code.eqNullSafe(0))
        .groupBy(geoid_at(COUNTIES).alias("geoid"))
        .agg(
            count("*").alias("bronze_customers"),
            *(
                count_if(min_cause_code == code).alias(cause)
                for code, cause in enumerate(cause_conditions, 1)
            ),
            count_if(min_cause_code.isNull()).alias("no_products"),
        )
    )
    return attach_counts(counties, counts)


def count_tier_combinations(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Count customers per state and combination of overall tier and tiers for models C, B and A."""
    return (
        rank_customers(
            customers.filter(col("geoid").isNotNull()), products, MODEL_SCOPES
        )
        .groupBy(
            geoid_at(STATES).alias("state_fips"),
            *(scope.column("rank") for scope in MODEL_SCOPES),
        )
        .agg(count("*").alias("customers"))
        .select("state_fips", *tier_names(MODEL_SCOPES), "customers")
    )


def pick_best_products(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Return the best product and the product row count for each customer id that has products.

    Products are ordered by highest quality, then model (A, B, C, any other), then highest maximum and
    minimum power, then smallest business id and model code, with nulls last throughout. Using an
    aggregate lets Spark partially aggregate bulk accounts before the shuffle.
    """
    model_quality = coalesce(
        array_position(lit(list(MODEL_CODES)), col("product_model")), lit(0)
    )
    sort_key = struct(
        (-product_rank()).alias("rank_down"),
        -model_quality,
        _desc_nulls_last_key("product_max_power"),
        _desc_nulls_last_key("product_min_power"),
        isnull("business_id"),
        "business_id",
        isnull("product_model"),
        "product_model",
        "product_max_power",
        "product_min_power",
    )
    return (
        products.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(sort_key).alias("best"), count("*").alias("product_rows"))
        .join(customers.select("customer_id").distinct(), "customer_id")
        .withColumn("rank", -col("best.rank_down"))
        .select(
            "customer_id",
            tier_name("rank").alias("quality"),
            "best.business_id",
            "best.product_model",
            "best.product_max_power",
            "best.product_min_power",
            "product_rows",
        )
    )


def _desc_nulls_last_key(power_col: str) -> Column:
    """Return a sort key that orders 32-bit power values descending, with nulls last."""
    return coalesce(-col(power_col).cast("bigint"), lit(2**32))


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers per state who would be covered under each of 36 alternative power standards."""
    tables = Tables(spark, data_dir)
    return count_coverage_by_threshold(
        tables.customers(), tables.products(), tables.base(STATES, "geoid")
    )


def warranty_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers per county who miss a higher tier only because of a missing warranty."""
    tables = Tables(spark, data_dir)
    return count_warranty_gap(
        tables.customers(), tables.products(), tables.base(COUNTIES, "geoid")
    )


def bronze_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each county's Bronze customers by unmet requirement, showing what an upgrade would need."""
    tables = Tables(spark, data_dir)
    return count_bronze_causes(
        tables.customers(), tables.products(), tables.base(COUNTIES, "geoid")
    )


def model_tier_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each state's customers by tier combination to show how the product models overlap."""
    tables = Tables(spark, data_dir)
    return count_tier_combinations(tables.customers(), tables.products())


def best_product_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's best product, which determines their tier."""
    tables = Tables(spark, data_dir)
    return pick_best_products(tables.customers(), tables.products())
