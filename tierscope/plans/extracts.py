"""Row-level extracts: one state's customers or products, products by quality, customers by tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierscope.domain import MODEL_SCOPES, STANDARDS, Standards, tier_rank
from tierscope.functions.geoids import in_state
from tierscope.functions.quality import is_of_model, meets_standard
from tierscope.operators.tiers import is_flagged, rank_customers, tier_names
from tierscope.sources.tables import Tables

DEFAULT_STATE = "11"


def filter_products_by_quality(
    products: DataFrame,
    quality: str = "Bronze",
    model: str | int = "All",
    standards: Standards = STANDARDS,
) -> DataFrame:
    """Return the products under warranty that meet or exceed the 'Bronze' or 'Gold' standard.

    ``model`` is 'All', a letter or a code. 'Silver' has no thresholds and raises ``ValueError``.
    """
    return products.filter(
        meets_standard(standards.named(quality)) & is_of_model(model)
    )


def filter_customers_by_tier(
    customers: DataFrame, products: DataFrame, tier: str, model: str | int = "All"
) -> DataFrame:
    """Return the customer rows in the given tier ('Bronze', 'Silver' or 'Gold') for one model, or for 'All'."""
    in_tier = col("rank") == tier_rank(tier)
    return (
        rank_customers(customers, products.filter(is_of_model(model)))
        .filter(in_tier)
        .drop("rank")
    )


def label_customers(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Label each customer row with its tier name, overall and per product model."""
    ranked = rank_customers(
        customers.select("customer_id", "geoid"), products, MODEL_SCOPES
    )
    return ranked.select("customer_id", "geoid", *tier_names(MODEL_SCOPES))


def state_customer_extract(
    spark: SparkSession, data_dir: str, state: str | int = DEFAULT_STATE
) -> DataFrame:
    """Return the id and block of every flagged customer row in one state, or in 'All'."""
    locations = Tables(spark, data_dir).locations()
    return locations.filter(is_flagged() & in_state(state)).select(
        "customer_id", "geoid"
    )


def state_product_extract(
    spark: SparkSession, data_dir: str, state: str | int = DEFAULT_STATE
) -> DataFrame:
    """Return the products filed in one state, or in 'All', regardless of customer location."""
    return (
        Tables(spark, data_dir)
        .products()
        .filter(in_state(state, "block_geoid"))
        .drop("business_id")
    )


def bronze_quality_products(
    spark: SparkSession, data_dir: str, model: str | int = "All"
) -> DataFrame:
    """Return the products that meet or exceed the Bronze standard."""
    return filter_products_by_quality(
        Tables(spark, data_dir).products(), "Bronze", model
    ).drop("business_id")


def gold_quality_products_of_model(
    spark: SparkSession, data_dir: str, model: str | int = "A"
) -> DataFrame:
    """Return the products of one model that meet the Gold standard."""
    return filter_products_by_quality(
        Tables(spark, data_dir).products(), "Gold", model
    ).drop("business_id")


def customer_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer with their tiers: the row-level detail behind the report counts."""
    tables = Tables(spark, data_dir)
    return label_customers(tables.customers(), tables.products())


def tier_customer_extract(
    spark: SparkSession, data_dir: str, tier: str = "Silver", model: str | int = "B"
) -> DataFrame:
    """Return the id and block of every customer counted in the report column for the given tier and model."""
    tables = Tables(spark, data_dir)
    return filter_customers_by_tier(
        tables.customers().select("customer_id", "geoid"),
        tables.products(),
        tier,
        model,
    )
