"""Derive each customer's tier from their products, overall and per product model.

Products are aggregated to one row per customer before the join to customers. This takes one scan
and one join for all tiers and models, and avoids fan-out for customers with multiple products.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, bit_or, col, when

from tierscope.domain import BRONZE, OVERALL, STANDARDS, ModelScope, Standards
from tierscope.functions.quality import is_of_model, meets_standard, tier_name
from tierscope.operators.skew import balanced_join


def is_flagged() -> Column:
    """Check whether ``customer_flag`` is exactly the string 'True'."""
    return col("customer_flag") == "True"


def active_customers(locations: DataFrame) -> DataFrame:
    """Filter to the rows counted in reports: flagged, with a non-null id. Duplicate rows and ids are kept."""
    return locations.filter(is_flagged() & col("customer_id").isNotNull()).drop(
        "customer_flag"
    )


def best_ranks(
    products: DataFrame,
    scopes: Sequence[ModelScope] = OVERALL,
    standards: Standards = STANDARDS,
) -> DataFrame:
    """Return the best rank in each scope for each customer id in ``products``. Supports streaming input.

    This is the largest shuffle in most jobs, so all ranks are packed into one integer. Each scope has
    two bits, and a product sets as many as its rank, so a bitwise OR yields the best rank.
    """
    lowest_bits = {scope: 4**position for position, scope in enumerate(scopes)}
    scope_mask = sum(
        when(is_of_model(scope.name), bit).otherwise(0)
        for scope, bit in lowest_bits.items()
    )
    rank_bits = (
        when(meets_standard(standards.gold), 0b11)
        .when(meets_standard(standards.bronze), 0b01)
        .otherwise(0b00)
    )
    rank_exprs = [
        bit_count(col("ranks").bitwiseAND(0b11 * bit)).alias(scope.column("rank"))
        for scope, bit in lowest_bits.items()
    ]
    return (
        products.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(bit_or(rank_bits * scope_mask).alias("ranks"))
        .select("customer_id", *rank_exprs)
    )


def ranks_above_bronze(
    products: DataFrame,
    scopes: Sequence[ModelScope] = OVERALL,
    standards: Standards = STANDARDS,
) -> DataFrame:
    """Return ``best_ranks`` without Bronze-only customers, whose products are filtered out at the scan."""
    return best_ranks(
        products.filter(meets_standard(standards.bronze)), scopes, standards
    )


def attach_ranks(customers: DataFrame, ranks: DataFrame) -> DataFrame:
    """Left join ``ranks`` onto the customers, defaulting missing ranks to Bronze."""
    rank_columns = [name for name in ranks.columns if name != "customer_id"]
    return balanced_join(customers, ranks, "customer_id").fillna(BRONZE, rank_columns)


def rank_customers(
    customers: DataFrame,
    products: DataFrame,
    scopes: Sequence[ModelScope] = OVERALL,
    standards: Standards = STANDARDS,
) -> DataFrame:
    """Add a tier rank column per scope (``rank``, ``rank_c``, etc.) to each customer row."""
    return attach_ranks(customers, ranks_above_bronze(products, scopes, standards))


def tier_names(scopes: Sequence[ModelScope]) -> list[Column]:
    """Map each scope's rank to a tier name column (``tier``, ``tier_c``, etc.)."""
    return [
        tier_name(scope.column("rank")).alias(scope.column("tier")) for scope in scopes
    ]
