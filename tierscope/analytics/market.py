"""Market analytics: business choice, concentration, churn and dependence on single suppliers.

A business reaches a customer if it offers them a product that meets the Bronze standard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from tierscope.domain import BRONZE, COUNTIES, GOLD, SILVER, STANDARDS, TRACTS, Level
from tierscope.functions.geoids import geoid_at
from tierscope.functions.numbers import sum_if
from tierscope.functions.quality import meets_standard, power_rank
from tierscope.operators.counts import attach_counts, sum_columns
from tierscope.operators.pairs import PAIRS_PER_SPLIT, pair_join
from tierscope.operators.skew import balanced_join
from tierscope.sources.tables import Tables


def get_business_reach(products: DataFrame) -> DataFrame:
    """Return one row per customer id and business that reaches it, with the highest ``rank`` offered."""
    adequate = products.filter(meets_standard(STANDARDS.bronze)).dropna(
        subset=["customer_id", "business_id"]
    )
    return adequate.groupBy("customer_id", "business_id").agg(
        F.max(power_rank()).alias("rank")
    )


def get_customer_geographies(customers: DataFrame, level: Level) -> DataFrame:
    """Return one row per customer id and geography, with the row count in ``customers``."""
    geocoded = customers.filter(col("geoid").isNotNull())
    return geocoded.groupBy("customer_id", geoid_at(level).alias("geoid")).agg(
        count("*").alias("customers")
    )


def join_geographies_to_reach(
    customers: DataFrame,
    products: DataFrame,
    level: Level,
    pairs_per_piece: int = PAIRS_PER_SPLIT,
) -> DataFrame:
    """Join ``get_customer_geographies`` rows to every business that reaches the customer, with its ``rank``."""
    geographies = get_customer_geographies(customers, level)
    reach = get_business_reach(products)
    return pair_join(geographies, reach, "customer_id", pairs_per_piece)


def leading_business() -> Column:
    """Return an aggregate for the ``business_id`` with the most ``customers``, breaking ties by smallest id."""
    return F.min(
        struct((-col("customers")).alias("behind"), "business_id", "customers")
    )


def count_business_choices(
    customers: DataFrame, products: DataFrame, tracts: DataFrame
) -> DataFrame:
    """Count the customers per tract reached by zero, one, two, or more than two businesses."""
    business_counts = (
        get_business_reach(products)
        .groupBy("customer_id")
        .agg(count("*").alias("businesses"))
    )
    businesses = col("businesses")
    counts = (
        balanced_join(customers, business_counts, "customer_id")
        .groupBy(geoid_at(TRACTS).alias("geoid"))
        .agg(
            count("*").alias("total_customers"),
            count_if(businesses.isNull()).alias("no_business"),
            count_if(businesses == 1).alias("one_business"),
            count_if(businesses == 2).alias("two_businesses"),
            count_if(businesses > 2).alias("more_businesses"),
        )
    )
    return attach_counts(tracts, counts)


def compute_market_concentration(
    customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each county's Herfindahl-Hirschman index (sum of squared reach shares) and leading business."""
    reach = col("customers").cast("double")
    return (
        join_geographies_to_reach(customers, products, COUNTIES)
        .groupBy("geoid", "business_id")
        .agg(*sum_columns(["customers"]))
        .groupBy("geoid")
        .agg(
            count("*").alias("businesses"),
            (F.sum(reach * reach) / (F.sum(reach) * F.sum(reach))).alias(
                "concentration"
            ),
            leading_business()["business_id"].alias("top_business_id"),
            (F.max(reach) / F.sum(reach)).alias("top_share"),
        )
    )


def compute_exit_impact(customers: DataFrame, products: DataFrame) -> DataFrame:
    """For each business, count the customers who would drop to a lower tier if only that business exited.

    A customer is downgraded only if all products qualifying for their tier come from one business,
    so a single aggregation per customer covers every business without recomputing tiers.
    """
    is_gold = col("rank") == GOLD
    # min() on strings requires a sort aggregate, so reduce the input with a hash aggregate first.
    suppliers = (
        products.filter(meets_standard(STANDARDS.bronze))
        .groupBy("customer_id", "business_id")
        .agg(F.max(power_rank()).alias("rank"))
        .groupBy("customer_id")
        .agg(
            bool_or(is_gold).alias("gold"),
            _sole_business(is_gold).alias("sole_gold"),
            _sole_business(lit(True)).alias("sole_adequate"),
        )
    )
    has_gold = col("gold")
    has_fallback = col("sole_adequate").isNull()
    downgrades = {
        "gold_to_silver": has_gold & has_fallback,
        "gold_to_bronze": has_gold & ~has_fallback,
        "silver_to_bronze": ~has_gold,
    }
    impact = (
        _count_rows_per_id(customers)
        .join(suppliers, "customer_id")
        .groupBy(
            when(has_gold, col("sole_gold"))
            .otherwise(col("sole_adequate"))
            .alias("business_id")
        )
        .agg(
            *(
                sum_if(condition, "customers").alias(name)
                for name, condition in downgrades.items()
            )
        )
    )
    businesses = products.select("business_id").dropna().distinct()
    return businesses.join(impact, "business_id", "left").fillna(0, list(downgrades))


def compute_churn(
    customers: DataFrame, previous: DataFrame, current: DataFrame
) -> DataFrame:
    """Compute the change in reach for each business that reaches a customer in either product version.

    Customers reached in only one version are ``gained`` or ``lost``. Those reached in both are
    ``upgraded`` to Gold, ``downgraded`` from Gold, or ``kept`` if their rank is unchanged.
    """
    versions = [
        products.filter(meets_standard(STANDARDS.bronze)).select(
            "customer_id", "business_id", power_rank().alias(rank_col)
        )
        for products, rank_col in ((previous, "old_rank"), (current, "new_rank"))
    ]
    old_rank = col("old_rank")
    new_rank = col("new_rank")
    transitions = {
        "gained": old_rank == BRONZE,
        "lost": new_rank == BRONZE,
        "upgraded": (old_rank == SILVER) & (new_rank == GOLD),
        "downgraded": (old_rank == GOLD) & (new_rank == SILVER),
        "kept": old_rank == new_rank,
    }
    return (
        versions[0]
        .unionByName(versions[1], allowMissingColumns=True)
        .filter(col("business_id").isNotNull())
        .groupBy("customer_id", "business_id")
        .agg(
            *(
                coalesce(F.max(rank_col), lit(BRONZE)).alias(rank_col)
                for rank_col in ("old_rank", "new_rank")
            )
        )
        .join(_count_rows_per_id(customers), "customer_id")
        .groupBy("business_id")
        .agg(
            *(
                sum_if(condition, "customers").alias(name)
                for name, condition in transitions.items()
            )
        )
    )


def _count_rows_per_id(customers: DataFrame) -> DataFrame:
    return customers.groupBy("customer_id").agg(count("*").alias("customers"))


def _sole_business(condition: Column) -> Column:
    """Return an aggregate for the business id shared by all matching rows; null if ids differ or any is null."""
    business_id = when(condition, col("business_id"))
    is_unique = (F.min(business_id) == F.max(business_id)) & (
        count(business_id) == count_if(condition)
    )
    return when(is_unique, F.min(business_id))


def business_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each tract's customers by the number of businesses available to them."""
    tables = Tables(spark, data_dir)
    return count_business_choices(
        tables.customers(), tables.products(), tables.base(TRACTS, "geoid")
    )


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market concentration for adequate products in each county."""
    tables = Tables(spark, data_dir)
    return compute_market_concentration(tables.customers(), tables.products())


def business_exit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tier downgrades each business would cause by withdrawing all its products."""
    tables = Tables(spark, data_dir)
    return compute_exit_impact(tables.customers(), tables.products())


def business_version_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down coverage changes since the previous product version by business."""
    tables = Tables(spark, data_dir)
    return compute_churn(
        tables.customers(), tables.previous_products(), tables.products()
    )
